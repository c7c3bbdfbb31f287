"""Streaming ingest of the bar topic.

Every sink here is a ``foreachBatch`` that writes the micro-batch into a folder named after the
batch id with mode overwrite. A batch replayed after a failure has the same id and the same offsets,
so it replaces its own earlier output: together with the query checkpoint, each record lands exactly
once however the stream is cut into batches or restarted.

* Append ingest lands one price-table row per record (the running ingest job).
* Upsert keeps one current bar per (symbol, day): each batch writes its per-key winners as a delta,
  bucketed by symbol, and the table is resolved on read by the same "newest record wins" rule, which
  is associative, so the result equals a batch run over the whole topic.
* Trend refresh recomputes trend rows only for the symbols a batch touched; reading their bars joins
  on the symbol bucket, so dynamic partition pruning skips the other buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.functions.messages import decode_basic, decode_full, keyed_date, to_table_columns
from candlewick.operators import bars as B
from candlewick.operators import series as S
from candlewick.operators import topic_health as H
from candlewick.sources.jdbc import append_price_rows
from candlewick.workspace import path_exists

BUCKETS = 64


def _bucket(symbol: str = "symbol", buckets: int = BUCKETS):
    return F.pmod(F.xxhash64(symbol), F.lit(buckets)).cast("int")


def trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def _numbered(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """The numbers of the folders ``<folder>/<prefix>=<number>``, ascending."""
    if not path_exists(spark, folder):
        return []
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    names = [status.getPath().getName() for status in root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(root)]
    return sorted(int(name.split("=", 1)[1]) for name in names if name.startswith(f"{prefix}="))


def read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """All batch folders under ``path`` as one table with a ``batch`` column, or None before the first."""
    if not path_exists(spark, path):
        return None
    return spark.read.option("basePath", path).parquet(path)


def read_batches_after(spark: SparkSession, path: str, after: int, schema: str) -> DataFrame | None:
    """The batch folders under ``path`` numbered above ``after``, or None without any; older ones are not opened."""
    folders = [f"{path}/batch={k}" for k in _numbered(spark, path, "batch") if k > after]
    return spark.read.schema(f"{schema}, batch bigint").option("basePath", path).parquet(*folders) if folders else None


# ---- append ingest -------------------------------------------------------------------------------


def price_rows_of(batch: DataFrame, basic: bool = False) -> DataFrame:
    """Price-table rows of a batch of topic records, one per record."""
    if basic:
        return decode_basic(batch).drop("is_corrupt")
    return to_table_columns(decode_full(batch))


def land_batch(batch: DataFrame, path: str, basic: bool = False, keep: list[str] | None = None, title: str | None = None) -> None:
    """Write the price-table rows of a batch to ``path``, in place of what an earlier try left there.

    With a ``title``, print it with the number of records, of corrupt ones and (but for the basic decoder,
    whose rows have no symbol) of usable bars, then the rows' schema and the first 5. The counts are taken
    while the rows are written, so nothing is decoded twice.
    """
    counts = [F.count(F.lit(1)).alias("records"), F.count_if("is_corrupt").alias("corrupt")]
    if basic:
        rows = decode_basic(batch, keep=keep)
    else:
        rows = to_table_columns(decode_full(batch, keep=keep), keep=keep, extra=["is_corrupt"])
        counts.append(F.count_if(F.col("symbol").isNotNull() & keyed_date("date").isNotNull()).alias("keyed"))
    seen = Observation()
    rows.observe(seen, *counts).drop("is_corrupt").write.mode("overwrite").parquet(path)
    if title:
        print(title, *[f"{name}={n}" for name, n in seen.get.items()])
        landed = batch.sparkSession.read.parquet(path)
        landed.printSchema()
        landed.show(5, truncate=False)


def start_append_ingest(stream: DataFrame, table_dir: str | None, checkpoint_dir: str, basic: bool = False,
                        preview: bool = True, available_now: bool = False,
                        jdbc_options: dict | None = None) -> StreamingQuery:
    """Append every record of the topic stream to the price table at ``table_dir``.

    With ``preview`` each landed batch's counts, schema and first 5 rows are printed. With
    ``jdbc_options`` each batch is appended to the relational price table instead; a database append
    cannot be replaced by batch id, so a replayed batch may land twice there, and readers resolve
    repeats (``operators.bars.price_table_bars``).
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if jdbc_options is not None:
            append_price_rows(price_rows_of(batch, basic), jdbc_options)
        else:
            land_batch(batch, f"{table_dir}/batch={batch_id}", basic, title=f"batch {batch_id}" if preview else None)

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    return trigger(writer, available_now).start()


FULL_TABLE_DDL = ("date string, open double, high double, low double, close double, adj_close double, "
                  "volume bigint, symbol string")
BASIC_TABLE_DDL = "Date string, Open double, High double, Low double, Close double, Volume string"


def read_landed(spark: SparkSession, table_dir: str, basic: bool = False) -> DataFrame:
    """The landed table: the rows of every committed batch."""
    ddl = BASIC_TABLE_DDL if basic else FULL_TABLE_DDL
    landed = read_batches(spark, table_dir)
    if landed is None:
        return spark.createDataFrame([], ddl)
    return landed.select(*[c.split(" ")[0] for c in ddl.split(", ")])


# ---- upsert --------------------------------------------------------------------------------------


def _committed_snapshots(spark: SparkSession, folder: str, before: int | None = None) -> list[int]:
    """Batch ids of the committed snapshots ``<folder>/upto=<id>`` (those with a _SUCCESS marker), or of those before a batch."""
    ids = [k for k in _numbered(spark, folder, "upto") if path_exists(spark, f"{folder}/upto={k}/_SUCCESS")]
    return [k for k in ids if before is None or k < before]


def _bucket_count(spark: SparkSession, table_dir: str, buckets: int) -> int:
    """The number of buckets that the table was begun with: ``buckets`` if it is new."""
    layout = f"{table_dir}/layout"
    if not path_exists(spark, f"{layout}/_SUCCESS"):
        spark.range(1).select(F.lit(buckets).alias("buckets")).write.mode("overwrite").parquet(layout)
    return spark.read.parquet(layout).first()["buckets"]


def record_outcomes(batch: DataFrame) -> DataFrame:
    """What a batch of topic records gives: its newest record for each (symbol, day), marked ``keyed``, and
    every record that gives no keyed bar, with its text.

    The latter are each a group of their own, so one decode and one aggregation serve both. Copies collapse
    before the shuffle, and the result is spread evenly whatever the sizes of the files that the batch was read from.
    """
    lone = F.when(~F.col("keyed"), F.monotonically_increasing_id())
    status = H.with_record_status(B.decoded_topic(batch)).withColumn("_lone", lone)
    rows = status.withColumn("value", F.when(~F.col("keyed"), F.col("value")))
    outcomes = B.newest_per_key(B.with_table_names(rows, keep=["_lone", "not_json"]), keys=["_lone"], keep=["value", "not_json"])
    return outcomes.withColumn("keyed", F.col("_lone").isNull()).drop("_lone")


def start_bar_upsert(stream: DataFrame, table_dir: str, checkpoint_dir: str, trend_dir: str | None = None,
                     available_now: bool = False, compact_every: int = 10, buckets: int = BUCKETS) -> StreamingQuery:
    """Merge each batch into the bar table by (symbol, day), newest record winning; records that give no
    keyed bar go to the quarantine table. With ``trend_dir``, refresh the touched symbols' trends.

    Every ``compact_every`` batches the resolved table (and trend table) is written as a snapshot, so
    readers merge one snapshot with the few deltas after it instead of every delta ever written.
    ``buckets`` sets how many folders a delta is spread over; a table keeps the number it was begun with.
    """
    buckets = _bucket_count(stream.sparkSession, table_dir, buckets)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        outcomes = record_outcomes(batch).persist()
        try:
            # Winners are one row per key, so spreading them by bucket is cheap and gives one file per
            # bucket instead of one per bucket per task; only a bucket too large for one task is split.
            winners = outcomes.where("keyed").select(*UPSERT_COLUMNS, _bucket(buckets=buckets).alias("bucket"))
            (winners.hint("rebalance", F.col("bucket")).write.mode("overwrite").partitionBy("bucket")
             .parquet(f"{table_dir}/delta/batch={batch_id}"))
            unusable = outcomes.where(~F.col("keyed")).withColumnsRenamed(
                {"date": "day", "src_partition": "partition", "src_offset": "offset", "src_ts": "timestamp"})
            H.quarantine(unusable).write.mode("overwrite").parquet(f"{table_dir}/quarantine/batch={batch_id}")
        finally:
            outcomes.unpersist()
        if trend_dir:
            delta = spark.read.parquet(f"{table_dir}/delta/batch={batch_id}")
            touched = delta.select("bucket", "symbol").distinct()
            bars = current_bars(spark, table_dir, with_bucket=True, only=touched, before=batch_id)
            S.trend_signals(bars).write.mode("overwrite").parquet(f"{trend_dir}/batch/batch={batch_id}")
        if compact_every and (batch_id + 1) % compact_every == 0:
            # A replayed batch overwrites its own snapshot, so it must not read it.
            snapshot = current_bars(spark, table_dir, with_bucket=True, before=batch_id)
            snapshot.write.mode("overwrite").partitionBy("bucket").parquet(f"{table_dir}/base/upto={batch_id}")
            if trend_dir:
                current_trends(spark, trend_dir, before=batch_id).write.mode("overwrite").parquet(f"{trend_dir}/base/upto={batch_id}")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    return trigger(writer, available_now).start()


UPSERT_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "adj_close", "volume",
                  "src_partition", "src_offset", "src_ts"]
UPSERT_DDL = ("symbol string, date date, open double, high double, low double, close double, adj_close double, "
              "volume bigint, src_partition int, src_offset bigint, src_ts timestamp")

TREND_DDL = "symbol string, date date, close double, trend string"


def current_bars(spark: SparkSession, table_dir: str, with_bucket: bool = False,
                 only: DataFrame | None = None, before: int | None = None) -> DataFrame:
    """The bar table as of the last committed batch: per key, the newest record over the latest
    snapshot and the deltas written after it.

    ``only`` (bucket, symbol) restricts the rows before they are resolved; joining on the bucket
    partition column lets Spark skip the other buckets' files.
    """
    snapshots = _committed_snapshots(spark, f"{table_dir}/base", before)
    upto = snapshots[-1] if snapshots else -1
    parts = []
    if snapshots:
        parts.append(spark.read.option("basePath", f"{table_dir}/base/upto={upto}")
                     .parquet(f"{table_dir}/base/upto={upto}"))
    deltas = read_batches_after(spark, f"{table_dir}/delta", upto, f"{UPSERT_DDL}, bucket int")
    if deltas is not None:
        parts.append(deltas.drop("batch"))
    if not parts:
        empty = spark.createDataFrame([], UPSERT_DDL)
        return empty.withColumn("bucket", _bucket()) if with_bucket else empty
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    if only is not None:
        rows = rows.join(only, ["bucket", "symbol"], "left_semi")
    keys = ["bucket", "symbol", "date"] if with_bucket else ["symbol", "date"]
    if len(snapshots[-1:]) + sum(k > upto for k in _numbered(spark, f"{table_dir}/delta", "batch")) == 1:
        return rows.select(*keys, *UPSERT_COLUMNS[2:])  # a snapshot or delta by itself has each key once
    newest = F.max(F.struct("src_ts", "src_partition", "src_offset", *B.BAR_COLUMNS)).alias("w")
    return rows.groupBy(*keys).agg(newest).select(
        *keys, *[F.col(f"w.{c}").alias(c) for c in B.BAR_COLUMNS],
        F.col("w.src_partition").alias("src_partition"), F.col("w.src_offset").alias("src_offset"),
        F.col("w.src_ts").alias("src_ts"))


def quarantined(spark: SparkSession, table_dir: str) -> DataFrame | None:
    q = read_batches(spark, f"{table_dir}/quarantine")
    return None if q is None else q.drop("batch")


def current_trends(spark: SparkSession, trend_dir: str, before: int | None = None) -> DataFrame:
    """Trend rows of every symbol from the latest batch that refreshed it (snapshot plus later batches)."""
    snapshots = _committed_snapshots(spark, f"{trend_dir}/base", before)
    upto = snapshots[-1] if snapshots else -1
    parts = []
    if snapshots:
        parts.append(spark.read.parquet(f"{trend_dir}/base/upto={upto}").withColumn("batch", F.lit(upto)))
    batches = read_batches_after(spark, f"{trend_dir}/batch", upto, TREND_DDL)
    if batches is not None:
        parts.append(batches)
    if not parts:
        return spark.createDataFrame([], TREND_DDL)
    trends = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    trends = trends.select("symbol", "date", "close", "trend", F.col("batch").cast("long").alias("batch"))
    latest = trends.groupBy("symbol").agg(F.max("batch").alias("batch"))
    return trends.join(latest, ["symbol", "batch"]).select("symbol", "date", "close", "trend")
