"""Ingest that resumes from recorded offsets, whether or not its stream checkpoint survived.

Every micro-batch first records the offset range that it will read from each partition, then lands its rows,
then records that they have landed. A new run starts each partition behind the last range that landed. Rows
of a batch that was stopped in between have no commit record, so readers pass over them, and the next run
lands them again.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.streaming.ingest import FULL_TABLE_DDL, land_batch, read_batches, trigger

COORDINATES = ["topic", "partition", "offset"]
ROWS_DDL = f"topic string, partition int, offset bigint, {FULL_TABLE_DDL}"
LEDGER_DDL = ("run string, batch_id bigint, topic string, partition int, from_offset bigint, until_offset bigint, "
              "planned_at timestamp, committed_at timestamp")


def start_offsets(log: DataFrame) -> DataFrame:
    """(topic, partition, start): the end of the furthest range that landed; partitions without one are left out."""
    return log.where("committed_at IS NOT NULL").groupBy("topic", "partition").agg(F.max("until_offset").alias("start"))


def kafka_start_offsets(log: DataFrame, partitions: dict[str, int]) -> str:
    """The ``startingOffsets`` of a Kafka source that reads ``partitions`` (their number by topic); new ones start at their earliest record."""
    found = {(r.topic, r.partition): r.start for r in start_offsets(log.where(F.col("topic").isin(*partitions))).collect()}
    return json.dumps({topic: {str(p): found.get((topic, p), -2) for p in range(count)} for topic, count in partitions.items()})


def records_to_land(topic: DataFrame, log: DataFrame) -> DataFrame:
    """The records of a topic, streamed or not, that have not landed by ``log``; it has one start a partition, so they fit every task."""
    starts = F.broadcast(start_offsets(log).select(F.col("topic").alias("_t"), F.col("partition").alias("_p"), "start"))
    rows = topic.join(starts, (F.col("topic") == F.col("_t")) & (F.col("partition") == F.col("_p")), "left")
    return rows.where("start IS NULL OR offset >= start").select(*topic.columns)


def _record_plan(batch: DataFrame, path: str) -> None:
    ranges = batch.groupBy("topic", "partition").agg(F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"))
    ranges.withColumn("planned_at", F.current_timestamp()).coalesce(1).write.mode("overwrite").parquet(path)


def _record_commit(spark: SparkSession, path: str) -> None:
    spark.range(1).select(F.current_timestamp().alias("committed_at")).coalesce(1).write.mode("overwrite").parquet(path)


def start_resumed_ingest(topic: DataFrame, log: DataFrame, table_dir: str, checkpoint_dir: str, run: str, preview: bool = True,
                         available_now: bool = False) -> StreamingQuery:
    """Land every record of the ``topic`` stream that ``log`` doesn't show as landed, one price-table row each, under ``table_dir``.

    ``run`` names the checkpoint: a restart from the same one keeps the name, and replaces what its last batch
    left behind; a new checkpoint needs a new name and, in ``log``, the ledger of earlier runs (``read_ledger``).
    Each partition's records must reach the stream in offset order, as they do from Kafka.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        at = f"run={run}/batch={batch_id}"
        _record_plan(batch, f"{table_dir}/planned/{at}")
        land_batch(batch, f"{table_dir}/rows/{at}", keep=COORDINATES, title=f"batch {batch_id} of {run}" if preview else None)
        _record_commit(batch.sparkSession, f"{table_dir}/committed/{at}")

    writer = records_to_land(topic, log).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    return trigger(writer, available_now).start()


def read_ledger(spark: SparkSession, table_dir: str) -> DataFrame:
    """The offset range of every batch and partition, with the time it was planned and, once its rows had landed, committed."""
    planned = read_batches(spark, f"{table_dir}/planned")
    if planned is None:
        return spark.createDataFrame([], LEDGER_DDL)
    committed = read_batches(spark, f"{table_dir}/committed")
    if committed is None:
        committed = planned.select("run", "batch", F.lit(None).cast("timestamp").alias("committed_at")).limit(0)
    return planned.join(committed, ["run", "batch"], "left").select(
        F.col("run").cast("string").alias("run"), F.col("batch").cast("long").alias("batch_id"), "topic", "partition", "from_offset", "until_offset", "planned_at", "committed_at")


def read_resumed(spark: SparkSession, table_dir: str) -> DataFrame:
    """The landed rows of all committed batches, with their record's topic, partition and offset."""
    rows, committed = (read_batches(spark, f"{table_dir}/{name}") for name in ("rows", "committed"))
    if rows is None or committed is None:
        return spark.createDataFrame([], ROWS_DDL)
    landed = rows.join(F.broadcast(committed.select("run", "batch")), ["run", "batch"], "left_semi")  # one row a batch
    return landed.select(*[c.split(" ")[0] for c in ROWS_DDL.split(", ")])
