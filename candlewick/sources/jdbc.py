"""The price table in a relational database, read and appended over JDBC.

Connection settings (url, user, password, driver) are the caller's; nothing is built in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_price_table(spark: SparkSession, options: dict, table: str = "stock_prices",
                     partition_column: str | None = None, bounds: tuple[int, int] | None = None,
                     num_partitions: int = 1) -> DataFrame:
    """Read the table; pass a numeric ``partition_column`` and ``bounds`` to read it in parallel."""
    reader = spark.read.format("jdbc").options(**options).option("dbtable", table)
    if partition_column and bounds:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", bounds[0])
                  .option("upperBound", bounds[1]).option("numPartitions", num_partitions))
    return reader.load()


def append_price_rows(df: DataFrame, options: dict, table: str = "stock_prices") -> None:
    """Append rows; the table has no key, so repeats are resolved when the bars are read."""
    df.write.format("jdbc").options(**options).option("dbtable", table).mode("append").save()
