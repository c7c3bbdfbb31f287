"""Jobs over the bar topic read as a batch: decoding, quarantine, health measures and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.messages import decode_basic, decode_demo, decode_full, keyed_date, to_table_columns
from candlewick.operators import bars as B
from candlewick.operators import reconcile as R
from candlewick.operators import topic_health as H
from candlewick.operators.identify import identify_bars
from candlewick.operators.recovery import recovered_bars
from candlewick.operators.versions import bar_versions as versions_of
from candlewick.sources.tables import add_once, read_table, table_path
from candlewick.sources.topic import read_topic
from candlewick.workspace import new_run_dir, written


def topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bar topic's records as landed (key, value, topic, partition, offset, timestamp)."""
    return read_topic(spark, table_path(data_dir, "bar_messages"))


def decoded_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record decoded as the eight-field bar message, with a corrupt flag."""
    d = decode_full(topic(spark, data_dir), keep=["partition", "offset"])
    return to_table_columns(d, keep=["partition", "offset"], extra=["is_corrupt"])


def decoded_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record decoded with the six-field basic schema, volume kept as text."""
    return decode_basic(topic(spark, data_dir), keep=["partition", "offset"])


def demo_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stray {symbol, price} records of the demo producer."""
    return decode_demo(topic(spark, data_dir), keep=["partition", "offset"])


def _status(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.with_record_status(B.decoded_topic(topic(spark, data_dir)))


def corrupt_messages(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Records that cannot become a keyed bar, written to a quarantine table and read back."""
    found = H.quarantine(_status(spark, data_dir))
    path = quarantine_dir or new_run_dir(spark, "corrupt_messages")
    found.write.mode("overwrite").parquet(f"{path}/quarantine")
    return spark.read.parquet(f"{path}/quarantine")


def recover_messages(spark: SparkSession, data_dir: str, repair_dir: str | None = None) -> DataFrame:
    """Bars recovered from the quarantined records, added once to the price table's repairs under ``repair_dir``.

    Records that stay unusable are written to the quarantine beside them. Returns the repairs.
    """
    path = repair_dir or new_run_dir(spark, "recover_messages")
    unusable = written(H.quarantine(_status(spark, data_dir)), "quarantine")
    repairs = add_once(recovered_bars(unusable), f"{path}/repairs", ["partition", "offset"])
    left = unusable.join(repairs, ["partition", "offset"], "left_anti")
    left.write.mode("overwrite").parquet(f"{path}/quarantine")
    return repairs


def keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records that can become a bar (a symbol and a valid date), with their coordinates."""
    return B.keyed_records(topic(spark, data_dir))


def duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: how often bars are republished or retried on the topic."""
    return H.duplicate_stats(keyed(spark, data_dir))


def adj_close_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars whose adjusted close was restated across republished copies."""
    return H.adj_close_revisions(keyed(spark, data_dir))


def ingest_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily health counts of the topic by UTC day of arrival."""
    return H.daily_stats(_status(spark, data_dir))


def approx_distinct_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheap daily estimate of distinct symbols on the topic (HyperLogLog, 1% relative error)."""
    return H.approx_daily_symbols(_status(spark, data_dir))


def late_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: bars that arrived after a newer day of the same symbol, and how late."""
    arrivals = keyed(spark, data_dir).select("symbol", "date", "timestamp", "partition", "offset")
    return H.late_arrivals(written(arrivals, "late_bars"))  # read several times, decoded once


def topic_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic's current bars, newest record per (symbol, day) winning (batch over the whole topic)."""
    return B.topic_bars(topic(spark, data_dir))


def topic_table_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars missing on either side, or with different closes, between the topic and the price table."""
    table = B.price_table_bars(read_table(spark, data_dir, "price_rows"))
    return R.topic_vs_table(topic_bars(spark, data_dir), table)


def identified_bars(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """The landed bars without a symbol, with the symbol that their prices point to.

    Those with exactly one candidate are added once, under that symbol, to the price rows at ``table_dir``.
    """
    rows = read_table(spark, data_dir, "price_rows")
    found = written(identify_bars(rows, B.price_table_bars(rows), topic_bars(spark, data_dir)), "identified_bars")
    named = found.where("symbol IS NOT NULL").select(
        F.col("date").cast("string").alias("date"), "open", "high", "low", "close", F.lit(None).cast("double").alias("adj_close"),
        F.lit(None).cast("long").alias("volume"), "symbol")
    add_once(named, f"{table_dir or new_run_dir(spark, 'identified_bars')}/price_rows", ["symbol", "date", "open", "high", "low", "close"])
    return found


def ingest_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ingest run and partition: the records it read, unreadable and usable ones, those already gone, and whether it landed."""
    rows = decode_full(topic(spark, data_dir), keep=["topic", "partition", "offset"])
    keyed = F.col("symbol").isNotNull() & keyed_date("Date").isNotNull()
    records = written(rows.select("topic", "partition", "offset", "is_corrupt", keyed.alias("keyed")), "ingest_run_report")
    return H.ingest_runs(read_table(spark, data_dir, "offset_log"), records)


def unlisted_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traded symbols missing from the listing, and listed symbols with no bars anywhere."""
    listings = read_table(spark, data_dir, "listings")
    traded = B.price_table_symbols(read_table(spark, data_dir, "price_rows")).unionByName(
        B.topic_symbols(topic(spark, data_dir)))
    return R.listing_gaps(listings, traded)


def price_rows_from_topic(topic_df: DataFrame) -> DataFrame:
    """Price-table rows for topic records: decoded, renamed to table columns, one per record."""
    return to_table_columns(decode_full(topic_df))


def backfill(spark: SparkSession, data_dir: str, table_dir: str) -> DataFrame:
    """Rebuild the price table from every record in the topic; a rerun replaces the table."""
    price_rows_from_topic(topic(spark, data_dir)).write.mode("overwrite").parquet(table_dir)
    return spark.read.parquet(table_dir)


def backfill_price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the price table from the whole topic into a new run folder and return it."""
    return backfill(spark, data_dir, f"{new_run_dir(spark, 'backfill_price_table')}/price_rows")


def bar_versions(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Every version of each topic bar with the time it was current, written to a table that ``bars_as_of`` reads."""
    path = f"{run_dir or new_run_dir(spark, 'bar_versions')}/versions"
    versions_of(B.keyed_records(topic(spark, data_dir))).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
