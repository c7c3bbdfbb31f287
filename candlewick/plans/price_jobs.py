"""Jobs over the landed price table: canonical bars, series analytics, summaries and models.

Each job takes ``(spark, data_dir)`` where ``data_dir`` holds the tables as ``<name>.parquet``, and
returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.messages import encode_bar
from candlewick.operators import bars as B
from candlewick.operators import forest as FO
from candlewick.operators import linear as L
from candlewick.operators import market_model as M
from candlewick.operators import quality as Q
from candlewick.operators import series as S
from candlewick.operators import summary as SU
from candlewick.operators.cross_validation import cross_validated_fit as cross_validate
from candlewick.operators.joint_forest import compare_forests
from candlewick.operators.peers import closest_peers
from candlewick.operators.regression import fit_least_squares, r2_score
from candlewick.sources.tables import read_table
from candlewick.workspace import new_run_dir, written


def price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price bars every price-table analysis starts from (see ``price_table_bars``)."""
    return B.price_table_bars(read_table(spark, data_dir, "price_rows"))


def price_table_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical bars from the landed price table, one per (symbol, day), with the copies count."""
    return price_bars(spark, data_dir)


def price_table_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol data-quality counts for the landed price table."""
    return Q.price_table_quality(read_table(spark, data_dir, "price_rows"))


def invalid_bars(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Bars breaking an OHLCV rule, written to a quarantine table and read back from it."""
    found = Q.invalid_bars(price_bars(spark, data_dir))
    path = quarantine_dir or new_run_dir(spark, "invalid_bars")
    found.write.mode("overwrite").parquet(f"{path}/quarantine")
    return spark.read.parquet(f"{path}/quarantine")


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly and monthly bars of every symbol, for long-range charts."""
    return B.period_bars(price_bars(spark, data_dir))


def recent_bars(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    """The newest ``n`` bars of every symbol with their position, oldest = 1."""
    return S.recent_bars(price_bars(spark, data_dir), n)


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar-to-bar return of the close carried forward, for every bar."""
    return S.with_returns(price_bars(spark, data_dir)).select("symbol", "date", "close", "ret")


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-bar mean of the close and its bar-to-bar change, for every bar."""
    return S.with_moving_average(price_bars(spark, data_dir)).select("symbol", "date", "close", "ma_5", "ma_diff")


def trend_signals(spark: SparkSession, data_dir: str, lookback: int = 30, show: int = 10) -> DataFrame:
    """Up/Down trend of the newest ``show`` bars within the newest ``lookback`` bars of each symbol."""
    return S.trend_signals(price_bars(spark, data_dir), lookback, show)


def trend_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trend label of every bar over the whole history."""
    return S.with_trend(price_bars(spark, data_dir).select("symbol", "date", "close"))


def trend_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars where a symbol's trend turns, with the run length before the turn."""
    return S.trend_flips(price_bars(spark, data_dir))


def trend_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trading day, the number of symbols in an Up and in a Down trend."""
    return S.trend_breadth(trend_full_history(spark, data_dir))


def trend_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether following the Up/Down trend would have beaten holding, over each symbol's whole history."""
    return S.trend_backtest(price_bars(spark, data_dir))


def symbol_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every symbol the five others whose daily moves are most alike."""
    return closest_peers(price_bars(spark, data_dir))


def price_summary(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    """Latest close, one-day change and period range over the newest ``n`` bars of each symbol."""
    return SU.price_summary(price_bars(spark, data_dir), n)


def summary_labels(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    """Display labels of the price summary."""
    return SU.with_labels(price_summary(spark, data_dir, n)).select(
        "symbol", "price_label", "change_label", "change_pct_label", "high_label", "low_label")


def lag_lead_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training pairs of the next-day linear model."""
    return L.lag_lead_pairs(price_bars(spark, data_dir)).select("symbol", "date", "close", "prev_close", "target")


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.chrono_split(L.lag_lead_pairs(price_bars(spark, data_dir)))


def chrono_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chronological train/test split of each symbol's pairs; the newest fifth is held out."""
    return _split(spark, data_dir).select("symbol", "date", "prev_close", "target", "part")


def linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol least-squares line of the next close on the previous close."""
    return L.linear_fit(_split(spark, data_dir))


def linear_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day forecast per symbol with held-out R² and the change from the latest close."""
    split = _split(spark, data_dir)
    return L.linear_forecast(split, L.linear_fit(split))


def linear_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions and residuals of the linear model on each symbol's held-out pairs."""
    split = _split(spark, data_dir)
    return L.test_predictions(split, L.linear_fit(split))


def history_with_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's close history with its forecast point appended (the prediction chart's data)."""
    bars = price_bars(spark, data_dir)
    split = L.chrono_split(L.lag_lead_pairs(bars))
    forecast = L.linear_forecast(split, L.linear_fit(split))
    history = bars.select("symbol", "date", F.lit("history").alias("kind"), F.col("close").alias("value"))
    point = forecast.select("symbol", F.col("forecast_date").alias("date"), F.lit("forecast").alias("kind"),
                            F.col("prediction").alias("value"))
    return history.unionByName(point)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next-day linear forecast replayed for every past day of every symbol, with what the close then was.

    Each symbol's mean errors, of the forecast and of repeating the last close, are written beside the result.
    """
    run_dir = new_run_dir(spark, "forecast_backtest")
    L.backtest(price_bars(spark, data_dir)).write.parquet(f"{run_dir}/days")
    tested = spark.read.parquet(f"{run_dir}/days")
    L.backtest_errors(tested).write.parquet(f"{run_dir}/errors")
    return tested


def market_forecast(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Next-close forecasts for the newest fifth of all dates and for every symbol's newest bar, from one model of the market.

    The model learns from the bars before those dates and is saved in the run's folder as ``model``;
    ``PipelineModel.load`` gives it back to ``forecast_market``.
    """
    rows = written(M.market_rows(price_bars(spark, data_dir)), "market_rows")
    until = M.held_out_from(rows)
    model = M.fit_market_model(rows, until) if until else None
    if model is None:
        return spark.createDataFrame([], "symbol string, date date, prediction double, last_close double, actual double")
    model.save(f"{run_dir or new_run_dir(spark, 'market_forecast')}/model")
    return M.forecast_market(model, rows.where((F.col("date") >= F.lit(until)) | F.col("next_date").isNull()))


MODEL_DDL = ("symbol string, slope double, intercept double, n_train int, r2 double, fitted_at timestamp, run_id string")


def store_models(spark: SparkSession, data_dir: str, model_dir: str, run_id: str) -> DataFrame:
    """Append this run's fits (with R² and the fit time) to the model table; returns this run's rows."""
    split = _split(spark, data_dir)
    fit = L.linear_fit(split)
    scores = L.linear_forecast(split, fit).select("symbol", "r2")
    rows = fit.join(scores, "symbol").select(
        "symbol", F.lit(run_id).alias("run_id"), "slope", "intercept", F.col("n_train").cast("int").alias("n_train"), "r2",
        F.lit(datetime.now(timezone.utc)).cast("timestamp").alias("fitted_at"))
    rows.write.mode("append").partitionBy("run_id").parquet(model_dir)
    return (spark.read.schema(MODEL_DDL).parquet(model_dir).where(F.col("run_id") == run_id)
            .select("symbol", "run_id", "slope", "intercept", "n_train", "r2"))


def latest_models(spark: SparkSession, model_dir: str) -> DataFrame:
    """The newest stored fit of each symbol."""
    table = spark.read.schema(MODEL_DDL).parquet(model_dir)
    newest = F.max_by(F.struct("run_id", "slope", "intercept", "n_train", "r2"), F.struct("fitted_at", "run_id"))
    return table.groupBy("symbol").agg(newest.alias("m")).select("symbol", "m.*")


def model_store(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Fit and store the linear models of one run under the shared model table."""
    from candlewick.workspace import shared_root
    model_dir = f"{shared_root(spark)}/candlewick/model_store/models"
    run_id = run_id or f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    return store_models(spark, data_dir, model_dir, run_id)


def forest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows of the per-symbol forest: newest 30 bars with their five-bar mean."""
    return FO.forest_features(price_bars(spark, data_dir))


def forest_forecast(spark: SparkSession, data_dir: str, trees: int = 100) -> DataFrame:
    """Per-symbol random-forest estimate of the close with in-sample R²."""
    return FO.forest_forecast(forest_features(spark, data_dir), trees=trees)


def forest_comparison(spark: SparkSession, data_dir: str, trees: int = 100) -> DataFrame:
    """The estimates of two independently written forests for every symbol, to bound how far chance can move one."""
    return compare_forests(forest_features(spark, data_dir), trees)


def cross_validated_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, held-out R² of a forecast from the last close alone and from more inputs."""
    return cross_validate(price_bars(spark, data_dir))


def regression_generic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol OLS of the close on the forest's five features, with in-sample R²."""
    return FO.ols_five_features(forest_features(spark, data_dir))


def pooled_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """One least-squares model of the close on the five forest features over every symbol's training
    rows (MLlib, normal equations), with its in-sample R² and row count: a market-wide baseline for
    the per-symbol fits."""
    rows = forest_features(spark, data_dir).cache()
    try:
        model = fit_least_squares(rows, list(FO.FEATURES), "close")
        summary = model.summary  # in-sample figures, computed from the same pass over the rows
        r2, n = summary.r2, summary.numInstances
        coef = [float(c) for c in model.coefficients.toArray()]
    finally:
        rows.unpersist()
    return spark.createDataFrame(
        [(float(model.intercept), *coef, float(r2), int(n))],
        "intercept double, b_open double, b_high double, b_low double, b_volume double, b_ma_5 double, "
        "r2 double, n bigint")


def pooled_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well one least-squares model of the close for all symbols explains the rows that it learned from and those of
    the newest fifth of dates, which it has not seen: (part, r2, n). Empty if all rows have the same date."""
    rows = written(forest_features(spark, data_dir), "forest_features")
    until = M.held_out_from(rows)
    parts = {"train": rows.where(F.col("date") < F.lit(until)), "test": rows.where(F.col("date") >= F.lit(until))}
    scores = []
    if parts["train"].take(1):
        model = fit_least_squares(parts["train"], list(FO.FEATURES), "close")
        scores = [(name, float(r2_score(model, part, list(FO.FEATURES), "close")), part.count()) for name, part in parts.items()]
    return spark.createDataFrame(scores, "part string, r2 double, n bigint")


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: history span and gaps, and whether the linear model and the forest can be fitted."""
    bars = price_bars(spark, data_dir)
    gap = F.datediff(F.col("date"), F.lag("date").over(S.by_date()))
    spans = bars.withColumn("_gap", gap).groupBy("symbol").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("bars"), F.count_if(F.col("close").isNull()).alias("null_close_bars"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("int").alias("max_gap_days"))
    pairs = L.lag_lead_pairs(bars).groupBy("symbol").agg(F.count(F.lit(1)).alias("pairs"))
    rows = FO.sizes(FO.forest_features(bars))
    out = spans.join(pairs, "symbol", "left").join(rows, "symbol", "left")
    n_pairs = F.coalesce("pairs", F.lit(0)).cast("long")
    n_rows = F.coalesce("forest_rows", F.lit(0)).cast("int")
    return out.select("symbol", "first_date", "last_date", "bars", "null_close_bars", "max_gap_days",
                      n_pairs.alias("pairs"), (n_pairs >= 10).alias("eligible_linear"),
                      n_rows.alias("forest_rows"), (n_rows >= 1).alias("eligible_forest"))


def symbol_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One overview row per symbol: price summary, latest trend and linear forecast."""
    bars = price_bars(spark, data_dir)
    summary = SU.price_summary(bars, 30).select("symbol", "last_date", "last_close", "change_pct",
                                                 "period_high", "period_low")
    latest_trend = (S.trend_signals(bars).groupBy("symbol")
                    .agg(F.max_by("trend", "date").alias("trend")))
    split = L.chrono_split(L.lag_lead_pairs(bars))
    forecast = L.linear_forecast(split, L.linear_fit(split)).select("symbol", "prediction", "r2", "forecast_date")
    return (summary.join(latest_trend, "symbol", "left").join(forecast, "symbol", "left")
            .select("symbol", "last_date", "last_close", "change_pct", "period_high", "period_low", "trend",
                    "prediction", "r2", "forecast_date"))


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price bars encoded as topic messages that decode back to the same bar."""
    bars = price_bars(spark, data_dir)
    value = encode_bar(F.col("symbol"), F.col("date"), F.col("open"), F.col("high"), F.col("low"),
                       F.col("close"), F.col("adj_close"), F.col("volume"))
    return bars.select("symbol", "date", value.alias("value"))
