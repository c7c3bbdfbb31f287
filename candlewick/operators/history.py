"""Downloaded histories as one table: adjusted closes on one basis, and storage by month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.operators.bars import BAR_COLUMNS, history_bars, history_rows
from candlewick.operators.series import by_date, by_date_desc
from candlewick.workspace import path_exists, written


def adjusted_history(history_files: DataFrame) -> DataFrame:
    """(symbol, date, close, adj_close, linked) of every downloaded bar, adjusted to the symbol's newest close.

    Adjusted closes of different downloads can't be mixed, but within one download the ratio of two days is
    right. So each bar is linked to the one before it by the latest download that holds both, and the steps are
    multiplied from the newest bar back. A bar that no download links to the one before it starts without a step.
    """
    usable = lambda c: (F.col(c) > 0) & (F.col(c) < float("inf"))
    rows = history_rows(history_files).where(usable("close") & usable("adj_close"))
    rows = rows.select("symbol", "date", "downloaded_at", "download_id", (F.col("adj_close") / F.col("close")).alias("factor"))
    within = Window.partitionBy("symbol", "download_id").orderBy("date")
    links = rows.withColumn("before", F.lag("date").over(within)).withColumn("step", F.lag("factor").over(within) / F.col("factor"))
    links = links.where("before IS NOT NULL").groupBy("symbol", "date", "before").agg(
        F.max_by("step", F.struct("downloaded_at", "download_id")).alias("step"))
    bars = history_bars(history_files).select("symbol", "date", "close").withColumn("before", F.lag("date").over(by_date()))
    later = by_date_desc().rowsBetween(Window.unboundedPreceding, -1)
    return bars.join(links, ["symbol", "date", "before"], "left").select(
        "symbol", "date", "close", (F.col("close") * F.coalesce(F.product(F.coalesce("step", F.lit(1.0))).over(later), F.lit(1.0))).alias("adj_close"),
        F.col("step").isNotNull().alias("linked"))


# ---- the history table, stored by month ------------------------------------------------------------

STORED = ["symbol", "date", *BAR_COLUMNS, "downloaded_at", "download_id"]
STORED_DDL = ("symbol string, date date, open double, high double, low double, close double, adj_close double, volume bigint, "
              "downloaded_at timestamp, download_id bigint, month date")


def read_history(spark: SparkSession, table_dir: str, start: date | None = None, end: date | None = None) -> DataFrame:
    """Bars of the history table from ``start`` up to but not including ``end``; only the months in between are opened."""
    if not path_exists(spark, table_dir):
        return spark.createDataFrame([], STORED_DDL)
    rows = spark.read.schema(STORED_DDL).parquet(table_dir)
    if start is not None:
        rows = rows.where((F.col("month") >= F.lit(start.replace(day=1))) & (F.col("date") >= F.lit(start)))
    if end is not None:
        rows = rows.where((F.col("month") <= F.lit(end.replace(day=1))) & (F.col("date") < F.lit(end)))
    return rows


def load_downloads(history_files: DataFrame, table_dir: str) -> DataFrame:
    """Merge downloaded rows into the table at ``table_dir``; per month: (month, bars, added, changed).

    Per symbol and day the copy of the latest download wins, in whatever order the downloads are loaded, so a
    repeated load changes nothing. Only months that the rows touch are read, and only those with a difference
    are replaced; rows of a month lie sorted by symbol, for readers of few symbols to skip the others.
    """
    spark = history_files.sparkSession
    new = history_rows(history_files).withColumn("month", F.trunc("date", "month"))
    touched = [r.month for r in new.select("month").distinct().collect()]  # one value a calendar month
    stored = read_history(spark, table_dir)
    values = F.struct(*BAR_COLUMNS)
    both = (new.select(*STORED, "month", F.lit(None).cast(stored.select(values.alias("v")).schema["v"].dataType).alias("old"), F.lit(False).alias("had"))
            .unionByName(stored.where(F.col("month").isin(touched)).select(*STORED, "month", values.alias("old"), F.lit(True).alias("had"))))
    newest = F.max(F.struct("downloaded_at", "download_id", *BAR_COLUMNS)).alias("new")
    merged = both.groupBy("symbol", "date", "month").agg(newest, F.max("had").alias("had"), F.max("old").alias("old"))
    differs = ~F.col("old").eqNullSafe(F.struct(*[F.col(f"new.{c}").alias(c) for c in BAR_COLUMNS]))
    merged = written(merged.select("symbol", "date", *[F.col(f"new.{c}").alias(c) for c in STORED[2:]], "month",
                                   (~F.col("had")).alias("added"), (F.col("had") & differs).alias("changed")), "history_months")
    counts = merged.groupBy("month").agg(F.count(F.lit(1)).alias("bars"), F.count_if("added").alias("added"), F.count_if("changed").alias("changed"))
    others = stored.where(~F.col("month").isin(touched)).groupBy("month").agg(F.count(F.lit(1)).alias("bars"))
    report = written(counts.unionByName(others.select("*", F.lit(0).cast("long").alias("added"), F.lit(0).cast("long").alias("changed"))), "history_report")
    replaced = [r.month for r in report.where("added + changed > 0").select("month").collect()]
    rows = merged.where(F.col("month").isin(replaced)).select(*STORED, "month")
    (rows.repartitionByRange("month", "symbol", "date").sortWithinPartitions("month", "symbol", "date")
     .write.partitionBy("month").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(table_dir))
    return report
