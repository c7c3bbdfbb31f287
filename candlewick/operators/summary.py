"""Price summary over the newest bars of each series, and its display labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.scalars import money_label, percent_label
from candlewick.operators.series import SYMBOL, Keys, by_date_desc


def price_summary(bars: DataFrame, n: int | Column = 30, keys: Keys = SYMBOL) -> DataFrame:
    """Latest close, one-day change, period high and low over the newest ``n`` bars of each series.

    The window that cuts the newest bars is partitioned by the series key, and the aggregate groups by
    the same key, so both run on one shuffle.
    """
    limit = F.lit(n) if isinstance(n, int) else n
    rn = F.row_number().over(by_date_desc(keys))
    cut = bars.withColumn("_rn", rn).where(F.col("_rn") <= limit)
    agg = cut.groupBy(*keys).agg(
        F.max("date").alias("last_date"),
        F.max(F.when(F.col("_rn") == 1, F.col("close"))).alias("last_close"),
        F.max(F.when(F.col("_rn") == 2, F.col("close"))).alias("prev_close"),
        F.max("high").alias("period_high"),
        F.min("low").alias("period_low"),
        F.count(F.lit(1)).cast("int").alias("bars"),
    )
    change = F.col("last_close") - F.col("prev_close")
    change_pct = (F.try_divide(F.col("last_close"), F.col("prev_close")) - 1) * 100
    return agg.select(*keys, "last_date", "last_close", "prev_close", change.alias("change"),
                      change_pct.alias("change_pct"), "period_high", "period_low", "bars")


def with_labels(summary: DataFrame) -> DataFrame:
    """Adds the screen's labels: money with two decimals and the percent change."""
    return summary.select(
        "*",
        money_label("last_close").alias("price_label"),
        money_label("change").alias("change_label"),
        percent_label("change_pct").alias("change_pct_label"),
        money_label("period_high").alias("high_label"),
        money_label("period_low").alias("low_label"),
    )
