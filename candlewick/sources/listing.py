"""The symbol listing file as landed text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_listing_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a listing CSV with a header, every column as text.

    Only an empty field is NULL, so the ticker 'NA' and the text 'null' stay as written; no schema is
    inferred, so codes with leading zeros are kept.
    """
    return (spark.read.option("header", True).option("inferSchema", False).option("nullValue", "")
            .option("multiLine", True).option("escape", '"').csv(path))
