"""Name landed bars that were stored without a symbol, by their exact prices."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.scalars import leading_date, nan_to_null

PRICES = ["open", "high", "low", "close"]


def identify_bars(price_rows: DataFrame, *known: DataFrame) -> DataFrame:
    """One row per distinct unnamed bar in ``price_rows``: (date, open, high, low, close, rows, candidates, symbol).

    A candidate is a symbol with a bar of that date and those four prices in one of the ``known`` tables; the
    bar gets a symbol only if there is exactly one. Both sides are reduced to one row per date and prices
    before they meet.
    """
    key = ["date", *PRICES]
    unnamed = price_rows.where("symbol IS NULL").select(leading_date("date").alias("date"), *[nan_to_null(c).alias(c) for c in PRICES])
    unnamed = unnamed.dropna().groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
    named = reduce(DataFrame.unionByName, [bars.select("symbol", *key) for bars in known]).distinct()
    named = named.groupBy(*key).agg(F.count(F.lit(1)).alias("candidates"), F.min("symbol").alias("symbol"))
    return unnamed.join(named, key, "left").select(
        *key, "rows", F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"), F.when(F.col("candidates") == 1, F.col("symbol")).alias("symbol"))
