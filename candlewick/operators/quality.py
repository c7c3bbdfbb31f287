"""Data-quality checks: the landed price table, the bar rules and the listing file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.scalars import is_nan, leading_date

PRICE_TABLE_COLUMNS = ["date", "open", "high", "low", "close", "adj_close", "volume", "symbol"]
DOUBLES = ["open", "high", "low", "close", "adj_close"]


def price_table_quality(price_rows: DataFrame) -> DataFrame:
    """Per symbol (NULL symbols as one group): rows, all-NULL rows, bad dates, NaN rows, exact repeats,
    and dates with more than one qualifying row.

    One aggregation chain: per distinct row (grouping on every column treats NULL as equal to NULL
    and NaN as equal to NaN, so rows minus distinct rows counts exact repeats), then per
    (symbol, day), then per symbol.
    """
    all_null = F.lit(True)
    for c in PRICE_TABLE_COLUMNS:
        all_null = all_null & F.col(c).isNull()
    any_nan = F.lit(False)
    for c in DOUBLES:
        any_nan = any_nan | is_nan(c)
    per_row = price_rows.groupBy(*PRICE_TABLE_COLUMNS).agg(F.count(F.lit(1)).alias("_n")).select(
        "symbol", leading_date("date").alias("_day"), "_n", all_null.alias("_all_null"), any_nan.alias("_nan"))
    per_day = per_row.groupBy("symbol", "_day").agg(
        F.sum("_n").alias("_rows"),
        F.sum(F.when(F.col("_all_null"), F.col("_n")).otherwise(0)).alias("_all_null_rows"),
        F.sum(F.when(F.col("_nan"), F.col("_n")).otherwise(0)).alias("_nan_rows"),
        F.sum(F.col("_n") - 1).alias("_dups"),
    )
    qualifies = F.col("symbol").isNotNull() & F.col("_day").isNotNull()
    return per_day.groupBy("symbol").agg(
        F.sum("_rows").alias("rows"),
        F.sum("_all_null_rows").alias("all_null_rows"),
        F.sum(F.when(F.col("_day").isNull(), F.col("_rows")).otherwise(0)).alias("bad_date_rows"),
        F.sum("_nan_rows").alias("nan_rows"),
        F.sum("_dups").alias("duplicate_rows"),
        F.count_if(qualifies & (F.col("_rows") > 1)).alias("repeated_keys"),
    ).select("symbol", *[F.col(c).cast("long").alias(c) for c in
                         ["rows", "all_null_rows", "bad_date_rows", "nan_rows", "duplicate_rows", "repeated_keys"]])


def invalid_bars(bars: DataFrame) -> DataFrame:
    """Bars that break a rule, with every broken rule in a fixed order.

    missing_price, non_positive_price, high_below_low, high_below_open_close, low_above_open_close,
    bad_volume. Comparisons skip NULL operands.
    """
    o, h, low, c, v = (F.col(x) for x in ("open", "high", "low", "close", "volume"))

    def flag(cond, name):
        return F.when(F.coalesce(cond, F.lit(False)), F.lit(name))

    missing = o.isNull() | h.isNull() | low.isNull() | c.isNull()
    non_positive = F.lit(False)
    for x in (o, h, low, c):
        non_positive = non_positive | F.coalesce(x <= 0, F.lit(False))
    high_below_oc = F.coalesce(h < o, F.lit(False)) | F.coalesce(h < c, F.lit(False))
    low_above_oc = F.coalesce(low > o, F.lit(False)) | F.coalesce(low > c, F.lit(False))
    reasons = F.array_compact(F.array(
        flag(missing, "missing_price"),
        flag(non_positive, "non_positive_price"),
        flag(h < low, "high_below_low"),
        flag(high_below_oc, "high_below_open_close"),
        flag(low_above_oc, "low_above_open_close"),
        flag(v.isNull() | (v < 0), "bad_volume"),
    ))
    return bars.select("symbol", "date", reasons.alias("reasons")).where(F.size("reasons") > 0)


def listing_quality(listings: DataFrame) -> DataFrame:
    """One row for the listing: rows, NULL and padded symbols, exact repeated rows, symbols on more
    than one row, and the Active / Delisted status mix.

    Three aggregation levels in one chain: per distinct row, per symbol, then the whole listing.
    """
    s = F.col("symbol")
    padded = s.isNotNull() & (s != F.regexp_replace(s, r"(?U)^\s+|\s+$", ""))
    per_row = listings.groupBy(*listings.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_symbol = per_row.groupBy("symbol").agg(
        F.sum("_n").alias("_rows"),
        F.sum(F.when(padded, F.col("_n")).otherwise(0)).alias("_padded"),
        F.sum(F.col("_n") - 1).alias("_dups"),
        F.sum(F.when(F.col("status") == "Active", F.col("_n")).otherwise(0)).alias("_active"),
        F.sum(F.when(F.col("status") == "Delisted", F.col("_n")).otherwise(0)).alias("_delisted"),
    )
    totals = per_symbol.agg(
        F.sum("_rows").alias("rows"),
        F.sum(F.when(s.isNull(), F.col("_rows")).otherwise(0)).alias("null_symbols"),
        F.sum("_padded").alias("padded_symbols"),
        F.sum("_dups").alias("duplicate_rows"),
        F.count_if(s.isNotNull() & (F.col("_rows") > 1)).alias("repeated_symbols"),
        F.sum("_active").alias("active"),
        F.sum("_delisted").alias("delisted"),
    )
    return totals.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
                           ["rows", "null_symbols", "padded_symbols", "duplicate_rows", "repeated_symbols",
                            "active", "delisted"]])
