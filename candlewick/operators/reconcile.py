"""Comparisons across bar sources: topic vs table, listed vs traded symbols, close conflicts, merge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def topic_vs_table(topic: DataFrame, table: DataFrame) -> DataFrame:
    """Keys on one side only, or on both with different closes (NULL equals NULL, exact doubles)."""
    t = topic.select("symbol", "date", F.col("close").alias("topic_close"), F.lit(True).alias("in_topic"))
    p = table.select("symbol", "date", F.col("close").alias("table_close"), F.lit(True).alias("in_table"))
    both = t.join(p, ["symbol", "date"], "full_outer")
    in_topic = F.coalesce("in_topic", F.lit(False))
    in_table = F.coalesce("in_table", F.lit(False))
    same = in_topic & in_table & F.col("topic_close").eqNullSafe(F.col("table_close"))
    return both.where(~same).select("symbol", "date", in_topic.alias("in_topic"), in_table.alias("in_table"),
                                    "topic_close", "table_close")


def listing_gaps(listed: DataFrame, traded: DataFrame) -> DataFrame:
    """Symbols with bars that are not listed ('unlisted') and listed symbols without bars ('no_bars')."""
    a = listed.where(F.col("symbol").isNotNull()).select("symbol").distinct().withColumn("_listed", F.lit(True))
    b = traded.select("symbol").distinct().withColumn("_traded", F.lit(True))
    both = a.join(b, "symbol", "full_outer")
    status = (F.when(F.col("_listed").isNull(), "unlisted")
              .when(F.col("_traded").isNull(), "no_bars"))
    return both.select("symbol", status.alias("status")).where(F.col("status").isNotNull())


def close_conflicts(sources: list[DataFrame], rel_tol: float = 1e-6) -> DataFrame:
    """Symbol-days whose non-NULL closes from two or more sources differ by more than ``rel_tol`` of
    the larger magnitude. Each source is (symbol, date, close) with one row per key."""
    closes = None
    for s in sources:
        part = s.select("symbol", "date", "close").where(F.col("close").isNotNull())
        closes = part if closes is None else closes.unionByName(part)
    agg = closes.groupBy("symbol", "date").agg(
        F.count(F.lit(1)).cast("int").alias("sources"), F.min("close").alias("min_close"),
        F.max("close").alias("max_close"))
    spread = F.col("max_close") - F.col("min_close")
    scale = F.greatest(F.abs("max_close"), F.abs("min_close"))
    return agg.where((F.col("sources") >= 2) & (spread > F.lit(rel_tol) * scale))


def merge_sources(ranked: list[tuple[str, DataFrame]]) -> DataFrame:
    """One bar per (symbol, date) from several sources, the first source in ``ranked`` that holds
    the key winning; each value that it lacks comes from the next source that has it. Columns: symbol, date, open, high, low, close, adj_close, volume, source, sources."""
    rows = None
    for rank, (name, df) in enumerate(ranked):
        cols = df.columns
        part = df.select(
            "symbol", "date", *[(F.col(c) if c in cols else F.lit(None)).cast(t).alias(c) for c, t in
                                [("open", "double"), ("high", "double"), ("low", "double"), ("close", "double"),
                                 ("adj_close", "double"), ("volume", "long")]],
            F.lit(rank).alias("_rank"), F.lit(name).alias("source"))
        rows = part if rows is None else rows.unionByName(part)
    fields = ["open", "high", "low", "close", "adj_close", "volume"]
    fill = [F.min(F.when(F.col(c).isNotNull(), F.struct("_rank", c))).alias(f"_{c}") for c in fields]
    best = F.min(F.struct("_rank", "source", "open", "high", "low", "close", "adj_close", "volume")).alias("b")
    return rows.groupBy("symbol", "date").agg(best, *fill, F.count(F.lit(1)).cast("int").alias("sources")).select(
        "symbol", "date", *[F.coalesce(f"b.{c}", f"_{c}.{c}").alias(c) for c in fields], F.col("b.source").alias("source"), "sources")
