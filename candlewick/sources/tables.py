"""Landed tables: one Parquet dataset per name under a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.columns import normalize_columns


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table; Catalyst prunes columns and pushes filters into the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


HISTORY_CSV_COLUMNS = {"date": "timestamp_ntz", "open": "double", "high": "double", "low": "double",
                       "close": "double", "adj_close": "double", "volume": "bigint"}


def read_history_csv(spark: SparkSession, path: str, symbol: str | None = None) -> DataFrame:
    """Downloaded daily histories landed as CSV, with canonical columns and types.

    Headers may use any case, 'Adj Close', or flattened two-level names; a file without an
    'Adj Close' column gets a NULL adj_close. Values are read as text and cast explicitly, so no
    schema is inferred from a sample; text that is not a number or date becomes NULL. ``symbol`` tags
    files that do not carry one.
    """
    raw = normalize_columns(spark.read.option("header", True).option("inferSchema", False).csv(path))
    cols = [(F.col(c).try_cast(t) if c in raw.columns else F.lit(None).cast(t)).alias(c)
            for c, t in HISTORY_CSV_COLUMNS.items()]
    tag = F.col("symbol") if "symbol" in raw.columns else F.lit(symbol)
    return raw.select(*cols, tag.cast("string").alias("symbol"))


def add_once(rows: DataFrame, table_dir: str, keys: list[str]) -> DataFrame:
    """Append to the table at ``table_dir`` the rows whose ``keys`` are not in it yet, so that a rerun adds nothing; returns the table."""
    spark = rows.sparkSession
    rows.limit(0).write.mode("append").parquet(table_dir)  # makes the table on the first run
    known = spark.read.schema(rows.schema).parquet(table_dir).select(*keys)
    rows.join(known, keys, "left_anti").select(*rows.columns).write.mode("append").parquet(table_dir)
    return spark.read.schema(rows.schema).parquet(table_dir)
