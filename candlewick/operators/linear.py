"""Next-day linear model per series: pairs, chronological split, least-squares fit, forecast, R².

Everything is a window or an aggregate keyed by the series, so fitting thousands of series is one
job: ``regr_slope``/``regr_intercept`` with map-side partial aggregation, not one model per call.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.series import SYMBOL, Keys, by_date

ALL_BAR_COLUMNS = ("open", "high", "low", "close", "adj_close", "volume")


def lag_lead_pairs(bars: DataFrame, keys: Keys = SYMBOL, required: Sequence[str] | Column = ALL_BAR_COLUMNS) -> DataFrame:
    """Training pairs: previous close against next close, by position, complete rows only.

    ``required`` lists the bar columns that must be non-NULL (or is a boolean column). Each pair row
    also carries the series' newest date and close (``last_date``, ``last_close``), which the forecast
    needs and which share this window's sort.
    """
    w = by_date(keys)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    staged = bars.select(
        *keys, "date", "close",
        F.lag("close").over(w).alias("prev_close"),
        F.lead("close").over(w).alias("target"),
        F.last("date").over(whole).alias("last_date"),
        F.last("close").over(whole).alias("last_close"),
        (required if isinstance(required, Column) else _all_present(required)).alias("_complete"),
    )
    return staged.where(F.col("_complete") & F.col("prev_close").isNotNull() & F.col("target").isNotNull()).drop("_complete")


def _all_present(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def chrono_split(pairs: DataFrame, keys: Keys = SYMBOL, test_fraction: float = 0.2, min_pairs: int = 10) -> DataFrame:
    """Series with at least ``min_pairs`` pairs; the newest ceil(test_fraction * n) are 'test'."""
    w = by_date(keys)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    staged = pairs.withColumn("_n", n).where(F.col("_n") >= min_pairs).withColumn("_rn", F.row_number().over(w))
    n_test = F.ceil(F.lit(test_fraction) * F.col("_n"))
    part = F.when(F.col("_rn") > F.col("_n") - n_test, "test").otherwise("train")
    return staged.withColumn("part", part).drop("_n", "_rn")


def linear_fit(split: DataFrame, keys: Keys = SYMBOL) -> DataFrame:
    """Least squares with intercept of target on prev_close over the 'train' rows.

    A constant prev_close gives slope 0 and the mean target as intercept.
    """
    train = split.where(F.col("part") == "train")
    agg = train.groupBy(*keys).agg(
        F.regr_slope("target", "prev_close").alias("_slope"),
        F.regr_intercept("target", "prev_close").alias("_intercept"),
        F.avg("target").alias("_mean_y"),
        (F.min("prev_close") == F.max("prev_close")).alias("_flat"),
        F.count(F.lit(1)).cast("int").alias("n_train"),
    )
    slope = F.when(F.col("_flat"), F.lit(0.0)).otherwise(F.col("_slope"))
    intercept = F.when(F.col("_flat"), F.col("_mean_y")).otherwise(F.col("_intercept"))
    return agg.select(*keys, slope.alias("slope"), intercept.alias("intercept"), "n_train")


def test_predictions(split: DataFrame, fit: DataFrame, keys: Keys = SYMBOL) -> DataFrame:
    """The model's prediction and residual on each held-out pair."""
    test = split.where(F.col("part") == "test")
    joined = test.join(fit, list(keys))
    predicted = F.col("intercept") + F.col("slope") * F.col("prev_close")
    return joined.select(*keys, "date", "prev_close", "target", predicted.alias("predicted"),
                         (F.col("target") - predicted).alias("residual"))


def r_squared(actual: str, predicted: str) -> list[Column]:
    """Aggregates for held-out R²: 1 - SSres / SStot; a constant target scores 1 if exact, else 0."""
    return [
        F.sum((F.col(actual) - F.col(predicted)) ** 2).alias("_ss_res"),
        (F.var_pop(actual) * F.count(actual)).alias("_ss_tot"),
        (F.min(actual) == F.max(actual)).alias("_flat_y"),
    ]


def r_squared_value() -> Column:
    return (F.when(F.col("_flat_y"), F.when(F.col("_ss_res") == 0, 1.0).otherwise(0.0))
            .otherwise(1 - F.col("_ss_res") / F.col("_ss_tot")))


def linear_forecast(split: DataFrame, fit: DataFrame, keys: Keys = SYMBOL) -> DataFrame:
    """Forecast of the next close from the newest pair's close, held-out R², change and forecast date.

    The input close is that of the newest pair row (the second-newest bar when nothing is missing);
    with the two-bar-ahead target the two offsets cancel into a forecast of the bar after the newest.
    """
    preds = test_predictions(split, fit, keys)
    scores = preds.groupBy(*keys).agg(*r_squared("target", "predicted")).select(*keys, r_squared_value().alias("r2"))
    newest = split.groupBy(*keys).agg(
        F.max_by("close", "date").alias("x"),
        F.first("last_close").alias("current_close"),
        F.first("last_date").alias("last_date"),
    )
    out = newest.join(fit, list(keys)).join(scores, list(keys), "left")
    prediction = F.col("intercept") + F.col("slope") * F.col("x")
    change = F.try_divide(prediction - F.col("current_close"), F.col("current_close")) * 100
    return out.select(*keys, prediction.alias("prediction"), "r2", "current_close",
                      change.alias("change_pct"), F.date_add("last_date", 1).alias("forecast_date"))


def backtest(bars: DataFrame, keys: Keys = SYMBOL, test_fraction: float = 0.2, min_pairs: int = 10) -> DataFrame:
    """The forecast that ``linear_forecast`` would have made on every past day from the bars known by then: (keys, date,
    prediction, last_close, actual), where ``actual`` is the close of the next bar.

    A day's model is fitted to the oldest pairs known that day, so it is one of the fits of a running aggregate
    over the pairs: each series is passed over once, and every day looks up its fit by the number of pairs.
    """
    w = by_date(keys)
    so_far, earlier = w.rowsBetween(Window.unboundedPreceding, 0), w.rowsBetween(Window.unboundedPreceding, -1)
    staged = bars.select(*keys, "date", "close", F.lag("close").over(w).alias("x"), F.lead("close").over(w).alias("y"),
                         F.lead("date").over(w).isNotNull().alias("_past"), _all_present(ALL_BAR_COLUMNS).alias("_complete"))
    pair = F.col("_complete") & F.col("x").isNotNull() & F.col("y").isNotNull()
    only = lambda c: F.when(pair, F.col(c))
    flat = F.min(only("x")).over(so_far) == F.max(only("x")).over(so_far)
    staged = staged.select(
        *keys, "date", "close", "y", "_past", pair.alias("_pair"), F.count_if(pair).over(so_far).alias("_size"),
        F.count_if(pair).over(earlier).alias("_n"), F.last(only("close"), ignorenulls=True).over(earlier).alias("_input"),
        F.when(flat, 0.0).otherwise(F.regr_slope(only("y"), only("x")).over(so_far)).alias("slope"),
        F.when(flat, F.avg(only("y")).over(so_far)).otherwise(F.regr_intercept(only("y"), only("x")).over(so_far)).alias("intercept"))
    fits = staged.where("_pair").select(*keys, "_size", "slope", "intercept")
    days = staged.where(F.col("_past") & (F.col("_n") >= min_pairs)).select(
        *keys, "date", "close", "y", "_input", (F.col("_n") - F.ceil(F.lit(test_fraction) * F.col("_n"))).alias("_size"))
    return days.join(fits, [*keys, "_size"]).select(
        *keys, "date", (F.col("intercept") + F.col("slope") * F.col("_input")).alias("prediction"), F.col("close").alias("last_close"), F.col("y").alias("actual"))


def backtest_errors(tested: DataFrame, keys: Keys = SYMBOL) -> DataFrame:
    """Per series the mean absolute error of the forecast and of repeating the last close, over the days that have all three."""
    error = lambda c: F.avg(F.abs(F.col(c) - F.col("actual")))
    return tested.dropna(subset=["last_close", "actual"]).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("days"), error("prediction").alias("model_error"), error("last_close").alias("repeat_error"))
