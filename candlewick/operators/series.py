"""Per-series window operators over canonical bars, oldest first.

A series is identified by ``keys`` (``("symbol",)`` for price bars, a request or download id for
screen data). Windows are partitioned by the series key and ordered by date. A series holds at most
one bar per calendar day, so a partition is bounded by the length of the history, not by the data
volume, however many repeats a popular symbol has on the topic. Frames count bars, not days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Keys = Sequence[str]
SYMBOL: tuple[str, ...] = ("symbol",)


def partition_series(df: DataFrame, keys: Keys = SYMBOL) -> DataFrame:
    """Hash-partition rows by series with an explicit partition count, for series that feed a
    CPU-heavy per-series step (model fits).

    Series rows are few bytes, so adaptive execution would coalesce an ordinary shuffle of them into
    a handful of partitions and leave most workers idle; an explicit count is never coalesced. It
    must be the first shuffle by these keys: Spark drops a repartition whose input is already
    partitioned the same way, keeping the earlier (coalescible) exchange.
    """
    spark = df.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return df.repartition(n, *keys)


def by_date(keys: Keys = SYMBOL):
    return Window.partitionBy(*keys).orderBy("date")


def by_date_desc(keys: Keys = SYMBOL):
    return Window.partitionBy(*keys).orderBy(F.col("date").desc())


def newest_n(bars: DataFrame, n: int | Column, keys: Keys = SYMBOL, position: str | None = None) -> DataFrame:
    """The ``n`` newest bars of each series (all when fewer); ``n`` may be a per-row column.

    With a literal ``n`` Spark plans a WindowGroupLimit that trims each partition before the
    shuffle. ``position`` names an optional column numbering the kept bars from 1 (oldest).
    """
    limit = F.lit(n) if isinstance(n, int) else n
    rn = F.row_number().over(by_date_desc(keys))
    kept = bars.withColumn("_rn", rn).where(F.col("_rn") <= limit)
    if position:
        total = F.count(F.lit(1)).over(Window.partitionBy(*keys))
        kept = kept.withColumn(position, (total - F.col("_rn") + 1).cast("int"))
    return kept.drop("_rn")


def recent_bars(bars: DataFrame, n: int = 30, keys: Keys = SYMBOL) -> DataFrame:
    """The lookback window: the newest ``n`` bars with their position, oldest = 1."""
    kept = newest_n(bars, n, keys, position="position")
    return kept.select(*keys, "date", "open", "high", "low", "close", "volume", "position")


def with_returns(bars: DataFrame, keys: Keys = SYMBOL) -> DataFrame:
    """Adds ``ret``: simple return of the close carried forward over gaps.

    f is the latest non-NULL close at or before the bar; ret = f / previous f - 1, NULL for the
    first bar, for a NULL f, and when the previous f is 0.
    """
    w = by_date(keys)
    carried = F.last("close", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    staged = bars.withColumn("_f", carried)
    return staged.withColumn("ret", F.try_divide(F.col("_f"), F.lag("_f").over(w)) - 1).drop("_f")


def five_bar_mean(keys: Keys = SYMBOL) -> Column:
    """Mean close of the bar and the four before it; NULL unless all five exist and are non-NULL."""
    frame = by_date(keys).rowsBetween(-4, 0)
    return F.when(F.count("close").over(frame) == 5, F.avg("close").over(frame))


def with_moving_average(bars: DataFrame, keys: Keys = SYMBOL) -> DataFrame:
    """Adds ``ma_5`` and ``ma_diff`` (ma_5 minus the previous bar's ma_5)."""
    staged = bars.withColumn("ma_5", five_bar_mean(keys))
    return staged.withColumn("ma_diff", F.col("ma_5") - F.lag("ma_5").over(by_date(keys)))


def trend_label(keys: Keys = SYMBOL) -> Column:
    """'Up' when the close exceeds the close five bars earlier and all six closes are present.

    This is the sign of the five-bar mean's change, (c[t] - c[t-5]) / 5, decided without rounding
    noise; the first five bars, flat bars and bars near a NULL close are 'Down'.
    """
    w = by_date(keys)
    six_present = F.count("close").over(w.rowsBetween(-5, 0)) == 6
    rising = F.col("close") > F.lag("close", 5).over(w)
    return F.when(six_present & F.coalesce(rising, F.lit(False)), "Up").otherwise("Down")


def with_trend(bars: DataFrame, keys: Keys = SYMBOL) -> DataFrame:
    return bars.withColumn("trend", trend_label(keys))


def trend_signals(bars: DataFrame, lookback: int = 30, show: int = 10, keys: Keys = SYMBOL) -> DataFrame:
    """Trend of the newest ``show`` bars, computed within the newest ``lookback`` bars."""
    window = newest_n(bars.select(*keys, "date", "close"), lookback, keys)
    labelled = with_trend(window, keys)
    return newest_n(labelled, show, keys).select(*keys, "date", "close", "trend")


def trend_flips(bars: DataFrame, keys: Keys = SYMBOL) -> DataFrame:
    """Bars where the trend label changes, with the bars since the previous change (or the start)."""
    w = by_date(keys)
    labelled = with_trend(bars.select(*keys, "date", "close"), keys).withColumn("_pos", F.row_number().over(w))
    flips = labelled.withColumn("_prev", F.lag("trend").over(w)).where(
        F.col("_prev").isNotNull() & (F.col("trend") != F.col("_prev")))
    since = F.coalesce(F.lag("_pos").over(w), F.lit(1))
    return flips.withColumn("run_bars", (F.col("_pos") - since).cast("int")).select(
        *keys, "date", "close", "trend", "run_bars")


def trend_breadth(labelled: DataFrame) -> DataFrame:
    """Per date: symbols with an 'Up' bar, with a 'Down' bar, their total and the Up share."""
    agg = labelled.groupBy("date").agg(
        F.count_if(F.col("trend") == "Up").alias("up"),
        F.count_if(F.col("trend") == "Down").alias("down"),
    )
    total = F.col("up") + F.col("down")
    return agg.select("date", "up", "down", total.alias("symbols"), (F.col("up") / total).alias("up_share"))


def trend_backtest(bars: DataFrame) -> DataFrame:
    """Per symbol, what 1 grows to when held throughout and when invested only after 'Up' bars, with the moves behind both.

    A move is a bar's return; its signal is the trend label of the bar before, which is known by then.
    """
    labelled = with_trend(with_returns(bars.select("symbol", "date", "close")))
    signal = F.coalesce(F.lag("trend").over(by_date()) == "Up", F.lit(False))
    moves = labelled.select("symbol", "ret", F.when(signal, F.col("ret")).alias("up_ret"))
    growth = lambda c: F.coalesce(F.product(1 + F.col(c)), F.lit(1.0))
    return moves.groupBy("symbol").agg(
        F.count("ret").alias("moves"), F.count_if(F.col("ret") > 0).alias("rises"),
        F.count("up_ret").alias("up_moves"), F.count_if(F.col("up_ret") > 0).alias("up_rises"),
        growth("ret").alias("hold_growth"), growth("up_ret").alias("trend_growth"))
