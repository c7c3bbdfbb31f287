"""Every version of each bar with the time it was current, so that past analyses can be repeated."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.bars import BAR_COLUMNS


def bar_versions(keyed: DataFrame) -> DataFrame:
    """Versions of each (symbol, date) from its keyed topic records: the bar's values with valid_from and valid_to.

    At any moment the newest record so far is current (by timestamp, partition, offset). A record that
    repeats the current values starts no version; one that goes back to older values does. ``valid_to`` is
    when the next version begins, NULL for the newest.
    """
    last = F.max(F.struct("partition", "offset", F.struct(*BAR_COLUMNS).alias("bar"))).alias("last")
    moments = keyed.groupBy("symbol", "date", "timestamp").agg(last).select("symbol", "date", F.col("timestamp").alias("valid_from"), "last.bar")
    in_time = Window.partitionBy("symbol", "date").orderBy("valid_from")
    changed = ~F.col("bar").eqNullSafe(F.lag("bar").over(in_time))
    starts = moments.withColumn("changed", changed).where("changed")
    return starts.select("symbol", "date", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"), "bar.*")


def bars_as_of(versions: DataFrame, moment: datetime) -> DataFrame:
    """The bars that were current at ``moment``; both conditions reach the scan of a stored version table."""
    known = (F.col("valid_from") <= F.lit(moment)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment)))
    return versions.where(known).select("symbol", "date", *BAR_COLUMNS)
