"""Streaming jobs over the bar topic, each run to completion over what the topic holds now.

Each run gets its own folder under the shared checkpoint folder for its tables and the query
checkpoint. ``available_now`` processes everything available in as many micro-batches as the source
yields, then stops; a deployment starts the same queries with a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.sources.tables import read_table, table_path
from candlewick.sources.topic import read_topic_stream
from candlewick.streaming import ingest as I
from candlewick.streaming import resume as R
from candlewick.workspace import new_run_dir


def _stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int = 100) -> DataFrame:
    """The landed topic; a backlog of many files is worked off in micro-batches of ``max_files_per_trigger``."""
    return read_topic_stream(spark, table_path(data_dir, "bar_messages"), max_files_per_trigger=max_files_per_trigger)


def ingest_to_table(spark: SparkSession, data_dir: str, basic: bool = False, run_dir: str | None = None) -> DataFrame:
    """Stream the topic into a landed price table (full or basic decoder) and return the table."""
    run_dir = run_dir or new_run_dir(spark, "stream_ingest_basic" if basic else "stream_ingest_full")
    query = I.start_append_ingest(_stream(spark, data_dir), f"{run_dir}/price_rows", f"{run_dir}/checkpoint",
                                  basic=basic, available_now=True)
    query.awaitTermination()
    return I.read_landed(spark, f"{run_dir}/price_rows", basic=basic)


def stream_ingest_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every topic record as a price-table row with the eight-field decoder."""
    return ingest_to_table(spark, data_dir, basic=False)


def stream_ingest_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every topic record with the six-field basic decoder."""
    return ingest_to_table(spark, data_dir, basic=True)


def upsert(spark: SparkSession, data_dir: str, trends: bool = False, run_dir: str | None = None) -> str:
    """Stream the topic into the upserted bar table (and trend table); returns the run folder."""
    run_dir = run_dir or new_run_dir(spark, "stream_trend_refresh" if trends else "stream_upsert_bars")
    query = I.start_bar_upsert(_stream(spark, data_dir), f"{run_dir}/bars", f"{run_dir}/checkpoint",
                               trend_dir=f"{run_dir}/trends" if trends else None, available_now=True)
    query.awaitTermination()
    return run_dir


def stream_upsert_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current bar per (symbol, day) from the topic stream, the newest record winning."""
    return I.current_bars(spark, f"{upsert(spark, data_dir)}/bars")


def stream_trend_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend signals kept current from the stream, refreshed for the symbols each batch touched."""
    return I.current_trends(spark, f"{upsert(spark, data_dir, trends=True)}/trends")


def resumed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the topic records that earlier runs have not landed, from the offsets they recorded for each partition."""
    run_dir = new_run_dir(spark, "resumed_ingest")
    log = read_table(spark, data_dir, "offset_log")
    query = R.start_resumed_ingest(_stream(spark, data_dir), log, f"{run_dir}/price_rows", f"{run_dir}/checkpoint", run="first", available_now=True)
    query.awaitTermination()
    return R.read_resumed(spark, f"{run_dir}/price_rows")
