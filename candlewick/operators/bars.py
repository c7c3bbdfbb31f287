"""Canonical bars: one row per (symbol, day) from each source of prices.

Every resolver here is a ``groupBy`` on (symbol, date) with an ordering aggregate (``min``/``max`` of a
struct, or ``max_by``), so repeats collapse in the map-side partial aggregate before the shuffle and
a symbol that carries a third of the rows is still spread over its many days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.messages import decode_full, keyed_date
from candlewick.functions.scalars import leading_date, nan_to_null

BAR_COLUMNS = ["open", "high", "low", "close", "adj_close", "volume"]
PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close"]


def _nulls_last(c: str) -> list[Column]:
    return [F.col(c).isNull().alias(f"{c}_missing"), F.col(c).alias(c)]


def price_table_bars(price_rows: DataFrame) -> DataFrame:
    """The price bars: qualifying price-table rows resolved to one copy per (symbol, day).

    A row qualifies with a symbol and a 'YYYY-MM-DD[ |T...]' date. NaN becomes NULL. Among the copies
    of a key the one with the fewest NULL fields wins, then the smallest adj_close, close, open, high,
    low and volume (NULL last); ``copies`` counts the qualifying rows of the key.
    """
    rows = price_rows.select(
        F.col("symbol"),
        leading_date("date").alias("date"),
        *[nan_to_null(c).alias(c) for c in PRICE_COLUMNS],
        F.col("volume").cast("long").alias("volume"),
    ).where(F.col("symbol").isNotNull() & F.col("date").isNotNull())
    nulls = sum(F.col(c).isNull().cast("int") for c in BAR_COLUMNS)
    order = [nulls.alias("n_null")]
    for c in ["adj_close", "close", "open", "high", "low", "volume"]:
        order += _nulls_last(c)
    best = F.min(F.struct(*order)).alias("best")
    return (rows.groupBy("symbol", "date")
            .agg(best, F.count(F.lit(1)).alias("copies"))
            .select("symbol", "date", *[F.col(f"best.{c}").alias(c) for c in BAR_COLUMNS], "copies"))


def price_table_symbols(price_rows: DataFrame) -> DataFrame:
    """Distinct symbols that have at least one price bar (a symbol and a valid date on some row)."""
    return (price_rows.where(F.col("symbol").isNotNull() & leading_date("date").isNotNull())
            .select("symbol").distinct())


def topic_symbols(topic: DataFrame) -> DataFrame:
    """Distinct symbols that have at least one keyed record on the topic."""
    return keyed_records(topic).select("symbol").distinct()


def decoded_topic(topic: DataFrame) -> DataFrame:
    """Every topic record decoded, with its coordinates, raw value and the day of its Date when valid."""
    decoded = decode_full(topic, keep=["partition", "offset", "timestamp", "value"], status=True)
    return decoded.withColumn("day", keyed_date(F.col("Date")))


def keyed_records(topic: DataFrame) -> DataFrame:
    """Records that can become a bar: a decoded symbol and a valid Date.

    Columns: symbol, date, open, high, low, close, adj_close, volume (NaN as NULL), partition,
    offset, timestamp, value.
    """
    return keyed_from_decoded(decoded_topic(topic))


def keyed_from_decoded(decoded: DataFrame) -> DataFrame:
    """The keyed records of a decoded topic (see ``decoded_topic``), with table column names."""
    return with_table_names(decoded.where(F.col("symbol").isNotNull() & F.col("day").isNotNull()))


def with_table_names(decoded: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The records of a decoded topic with table column names and NaN as NULL, and the ``keep`` columns."""
    return decoded.select(
        "symbol", F.col("day").alias("date"),
        *[nan_to_null(F.col(f"`{src}`")).alias(dst) for src, dst in
          [("Open", "open"), ("High", "high"), ("Low", "low"), ("Close", "close"), ("Adj Close", "adj_close")]],
        F.col("Volume").alias("volume"), "partition", "offset", "timestamp", "value", *keep,
    )


def newest_per_key(keyed: DataFrame, keys: Sequence[str] = (), keep: Sequence[str] = ()) -> DataFrame:
    """Per (symbol, date) and further ``keys`` the newest record: greatest timestamp, then partition, then offset.

    The ``keep`` columns of that record follow its bar.
    """
    winner = F.max(F.struct(
        F.col("timestamp").alias("src_ts"), F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"), *[F.col(c) for c in [*BAR_COLUMNS, *keep]],
    )).alias("w")
    return (keyed.groupBy("symbol", "date", *keys).agg(winner)
            .select("symbol", "date", *keys, *[F.col(f"w.{c}").alias(c) for c in BAR_COLUMNS],
                    F.col("w.src_partition").alias("src_partition"), F.col("w.src_offset").alias("src_offset"),
                    F.col("w.src_ts").alias("src_ts"), *[F.col(f"w.{c}").alias(c) for c in keep]))


def topic_bars(topic: DataFrame) -> DataFrame:
    """The topic's current bars: one row per (symbol, date), the newest keyed record winning."""
    return newest_per_key(keyed_records(topic))


def history_rows(history_files: DataFrame) -> DataFrame:
    """Downloaded rows with calendar dates and NaN as NULL."""
    return history_files.select(
        "symbol", F.col("date").cast("date").alias("date"),
        *[nan_to_null(c).alias(c) for c in PRICE_COLUMNS], F.col("volume").cast("long").alias("volume"),
        "download_id", "downloaded_at",
    )


def history_bars(history_files: DataFrame) -> DataFrame:
    """Bars from downloaded histories: per (symbol, day) the copy of the latest download wins.

    Columns: symbol, date, open, high, low, close, adj_close, volume, download_id, downloads.
    """
    rows = history_rows(history_files)
    winner = F.max(F.struct("downloaded_at", "download_id", *BAR_COLUMNS)).alias("w")
    return (rows.groupBy("symbol", "date").agg(winner, F.count(F.lit(1)).alias("downloads"))
            .select("symbol", "date", *[F.col(f"w.{c}").alias(c) for c in BAR_COLUMNS],
                    F.col("w.download_id").alias("download_id"), "downloads"))


def latest_payload_bars(payload_bars: DataFrame) -> DataFrame:
    """Per (symbol, date) the entry of the most recently fetched payload, then the largest request id."""
    winner = F.max(F.struct("requested_at", "request_id", "open", "high", "low", "close", "volume")).alias("w")
    return (payload_bars.groupBy("symbol", "date").agg(winner)
            .select("symbol", "date", *[F.col(f"w.{c}").alias(c) for c in ["open", "high", "low", "close", "volume"]],
                    F.col("w.request_id").alias("request_id")))


def period_bars(bars: DataFrame) -> DataFrame:
    """Weekly (Monday to Sunday) and monthly bars per symbol; ``start_date`` is the period's first calendar day.

    Open is the earliest and close the latest that is not NULL; a value that all daily bars lack is NULL.
    """
    period = lambda name: F.struct(F.lit(name).alias("period"), F.trunc("date", name).alias("start_date"))
    rows = bars.withColumn("p", F.explode(F.array(period("week"), period("month"))))
    priced = lambda c: F.when(F.col(c).isNotNull(), F.col("date"))
    return rows.groupBy("symbol", "p.period", "p.start_date").agg(
        F.min_by("open", priced("open")).alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", priced("close")).alias("close"), F.sum("volume").alias("volume"), F.count("*").alias("bars"))
