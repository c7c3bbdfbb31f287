"""Global ordinal positions without moving all rows into one partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.workspace import shared_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def numbered(df: DataFrame, order_col: str, name: str) -> DataFrame:
    """Rows sorted by ``order_col`` with a 1-based global position in ``name``.

    The sort is a range-partitioned shuffle (with a per-row tiebreaker, so a key repeated on many rows
    still spreads over tasks); each row's id encodes its partition and its index within it. The sorted rows are checkpointed to the shared checkpoint folder so that ids stay fixed,
    then each partition's offset comes from a per-partition count (one row per partition, so the
    offsets table is bounded by the partition count and is broadcast).
    """
    shared_root(df.sparkSession)
    # A per-row tiebreaker lets the range partitioner split many rows with one key across tasks;
    # rows with equal keys take interchangeable positions.
    tagged = df.withColumn("_tie", F.monotonically_increasing_id())
    ordered = tagged.orderBy(order_col, "_tie").withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftrightunsigned("_id", _LOCAL_BITS)
    local = F.col("_id").bitwiseAND((1 << _LOCAL_BITS) - 1)
    staged = ordered.select("*", part.alias("_part"), local.alias("_local"))
    counts = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    out = staged.join(F.broadcast(offsets), "_part")
    position = (F.col("_offset") + F.col("_local") + 1).cast("int")
    return out.select(position.alias(name), *df.columns)
