"""Jobs behind the dashboard screens: vendor payloads, downloaded histories, the listing, and the
per-request analytics computed for every request at once."""

from __future__ import annotations

import os
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.functions.columns import normalize_columns
from candlewick.functions.messages import encode_bar
from candlewick.functions.payloads import classify_payloads, newest_entries, payload_bars as explode_payload_bars
from candlewick.functions.scalars import is_nan, money_label, nan_to_null, percent_label, utc_day
from candlewick.operators import bars as B
from candlewick.operators import forest as FO
from candlewick.operators import history as H
from candlewick.operators import linear as L
from candlewick.operators import reconcile as R
from candlewick.operators import series as S
from candlewick.operators import summary as SU
from candlewick.operators.ordering import numbered
from candlewick.operators.quality import listing_quality as check_listing
from candlewick.sources.tables import read_table
from candlewick.sources.topic import publish_messages
from candlewick.workspace import new_run_dir, shared_root

# ---- vendor payloads --------------------------------------------------------------------------


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload rows with their classification and parsed series."""
    return classify_payloads(read_table(spark, data_dir, "daily_payloads"))


def payload_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars of every usable vendor payload; a payload with any bad value yields none."""
    return explode_payload_bars(_classified(spark, data_dir))


def errors_of(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("kind").isNotNull()).select("request_id", "symbol", "requested_at", "kind", "note")


def payload_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per payload that yields no bars, with the kind of failure and the vendor's note."""
    return errors_of(_classified(spark, data_dir))


def _analytics_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dashboard_requests").where(F.col("screen") == "analytics")


def payload_fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every analytics request: bars received, the vendor error kind, or missing."""
    classified = _classified(spark, data_dir)
    counts = classified.select(
        "request_id", F.coalesce(F.col("kind"), F.lit("bars")).alias("outcome"),
        F.when(F.col("kind").isNull(), F.size(F.col("series"))).otherwise(0).cast("long").alias("bars"))
    requests = _analytics_requests(spark, data_dir).select("request_id", "symbol", "requested_at")
    out = requests.join(counts, "request_id", "left")
    return out.select("request_id", "symbol", "requested_at",
                      F.coalesce("outcome", F.lit("missing")).alias("outcome"),
                      F.coalesce("bars", F.lit(0)).cast("long").alias("bars"))


def payload_latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One bar per (symbol, day) over all payloads, the most recently fetched winning."""
    return B.latest_payload_bars(explode_payload_bars(_classified(spark, data_dir), keep=["requested_at"]))


def _request_bars(spark: SparkSession, data_dir: str, classified: DataFrame | None = None) -> DataFrame:
    """Each analytics request's newest days_to_show payload bars, keyed by request_id."""
    classified = classified if classified is not None else _classified(spark, data_dir)
    requests = _analytics_requests(spark, data_dir).where("days_to_show > 0").select("request_id", "days_to_show", "show_volume")
    # A payload may hold years of days for a request that shows a month: they are cut before they become rows.
    asked = classified.where("kind IS NULL").select("request_id", "symbol", "kind", "series").join(requests, "request_id")
    return explode_payload_bars(asked.withColumn("series", newest_entries(F.col("series"), F.col("days_to_show"))),
                                keep=["days_to_show", "show_volume"])


def ohlc_of(request_bars: DataFrame) -> DataFrame:
    shown = F.when(F.coalesce(F.col("show_volume"), F.lit(False)), F.col("volume"))
    return request_bars.select("request_id", "date", "open", "high", "low", "close", shown.alias("volume"))


def request_ohlc_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bars each analytics request draws; volume only when the request shows it."""
    return ohlc_of(_request_bars(spark, data_dir))


def summaries_of(request_bars: DataFrame) -> DataFrame:
    summary = SU.with_labels(SU.price_summary(request_bars, F.col("days_to_show"), keys=("request_id", "symbol")))
    return summary.select("request_id", "symbol", "last_date", "last_close", "prev_close", "change",
                          "change_pct", "period_high", "period_low", "bars", "price_label", "change_label",
                          "change_pct_label")


def request_price_summary(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The analytics screen for every request: writes the payload error rows and the drawn bar series
    beside the summaries, and returns the summaries.

    Payload bodies are parsed once: the classified payloads are written to the run folder and the
    three outputs are derived from that table.
    """
    run_dir = run_dir or new_run_dir(spark, "request_price_summary")
    _classified(spark, data_dir).drop("body").write.mode("overwrite").parquet(f"{run_dir}/classified")
    classified = spark.read.parquet(f"{run_dir}/classified")
    errors_of(classified).write.mode("overwrite").parquet(f"{run_dir}/payload_errors")
    bars = _request_bars(spark, data_dir, classified)
    ohlc_of(bars).write.mode("overwrite").parquet(f"{run_dir}/ohlc_series")
    summaries_of(bars).write.mode("overwrite").parquet(f"{run_dir}/summaries")
    return spark.read.parquet(f"{run_dir}/summaries")


def request_forest_estimate(spark: SparkSession, data_dir: str, trees: int = 100) -> DataFrame:
    """The forest estimate of every analytics request from the bars its payload returned."""
    keys = ("request_id", "symbol")
    features = FO.forest_features(_request_bars(spark, data_dir), keys=keys)
    return FO.forest_forecast(features, keys=keys, trees=trees)


# ---- downloaded histories ----------------------------------------------------------------------


def downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of all downloads, whichever way the vendor's client wrote their column names."""
    return normalize_columns(read_table(spark, data_dir, "history_files"))


def history_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical bars from downloads: one per (symbol, day), the latest download winning."""
    return B.history_bars(downloads(spark, data_dir))


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date ranges that history screens asked for and no download delivered, so that only those are fetched again.

    A request asks for all calendar days from its start up to, but not including, its end. ``end_date``
    is exclusive too, as a download takes it.
    """
    asked = read_table(spark, data_dir, "dashboard_requests").where("screen = 'history'").select(
        "request_id", "symbol", F.to_date("start_date").alias("first"), F.to_date("end_date").alias("end")).where("first < end")
    delivered = downloads(spark, data_dir).select(F.col("download_id").alias("request_id")).distinct()
    asked = asked.join(delivered.withColumn("delivered", F.lit(True)), "request_id", "left")
    # Only the days on which a request begins or ends are looked at, not every day between them.
    edge = lambda day, step: F.struct(F.col(day).alias("day"), F.lit(step).alias("asked"), F.when(F.col("delivered"), step).otherwise(0).alias("covered"))
    edges = asked.select("symbol", F.explode(F.array(edge("first", 1), edge("end", -1))).alias("e")).select("symbol", "e.*")
    edges = edges.groupBy("symbol", "day").agg(F.sum("asked").alias("asked"), F.sum("covered").alias("covered"))
    by_day = Window.partitionBy("symbol").orderBy("day")
    missing = (F.sum("asked").over(by_day) > 0) & (F.sum("covered").over(by_day) == 0)
    spans = edges.select("symbol", "day", F.lead("day").over(by_day).alias("until"), missing.alias("missing"))
    # Missing spans that follow each other have the same number of other spans before them.
    runs = spans.withColumn("run", F.count_if(~F.col("missing")).over(by_day)).where("missing").groupBy("symbol", "run")
    found = runs.agg(F.min("day").alias("start_date"), F.max("until").alias("end_date")).drop("run")
    return found.withColumn("days", F.datediff("end_date", "start_date"))


def bars_in_range(spark: SparkSession, data_dir: str, symbols: tuple[str, ...] = ("VELQ", "KORV", "TAMZ"),
                  start: date = date(2024, 1, 1), end: date = date(2024, 7, 1)) -> DataFrame:
    """Bars of the chosen symbols with start <= date < end, as a history download returns them.

    The symbol and date predicates are also applied to the raw rows so they reach the Parquet scan.
    """
    files = downloads(spark, data_dir)
    files = files.where(F.col("symbol").isin(list(symbols))
                        & (F.col("date") >= F.lit(start).cast(files.schema["date"].dataType))
                        & (F.col("date") < F.lit(end).cast(files.schema["date"].dataType)))
    bars = B.history_bars(files)
    return bars.where((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end))).select(
        "symbol", "date", "open", "high", "low", "close", "volume")


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per download, the drawn price line (adjusted close if the download has it) and volume."""
    files = downloads(spark, data_dir)
    has_adj = F.max(F.col("adj_close").isNotNull().cast("int")).over(Window.partitionBy("download_id")) == 1
    return files.select(
        "download_id", "symbol", F.col("date").cast("date").alias("date"),
        F.when(has_adj, F.col("adj_close")).otherwise(F.col("close")).alias("price"),
        F.when(has_adj, "adj_close").otherwise("close").alias("price_source"), "close", "volume")


def history_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every downloaded row as a JSON bar message (no deduplication)."""
    files = downloads(spark, data_dir)
    day = F.col("date").cast("date")
    value = encode_bar(F.col("symbol"), day, F.col("open"), F.col("high"), F.col("low"), F.col("close"),
                       F.col("adj_close"), F.col("volume"))
    return files.select("download_id", day.alias("date"), "symbol", value.alias("value"))


def publish_history_messages(spark: SparkSession, data_dir: str, topic_path: str | None = None,
                             kafka_options: dict | None = None) -> DataFrame:
    """Publish every downloaded row to the bar topic and return the published messages.

    Without Kafka settings the topic is a landed folder in this run's workspace.
    """
    messages = history_messages(spark, data_dir)
    if kafka_options is None and topic_path is None:
        topic_path = f"{new_run_dir(spark, 'publish_history_messages')}/topic"
    publish_messages(messages, path=topic_path, kafka_options=kafka_options)
    return messages


def _download_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downloaded rows as series keyed by download, with the completeness rule of the history screen:
    OHLCV present and not NaN, and adj_close too when the download has any adjusted close."""
    files = downloads(spark, data_dir).select(
        F.col("download_id").alias("request_id"), "symbol", F.col("date").cast("date").alias("date"),
        "open", "high", "low", "close", "adj_close", "volume")
    # A download holds one symbol; the same keys as the model's windows keep one partitioning.
    has_adj = F.max(F.col("adj_close").isNotNull().cast("int")).over(Window.partitionBy("request_id", "symbol")) == 1
    ok = F.lit(True)
    for c in ("open", "high", "low", "close"):
        ok = ok & F.col(c).isNotNull() & ~is_nan(c)
    ok = ok & F.col("volume").isNotNull()
    ok = ok & (~has_adj | (F.col("adj_close").isNotNull() & ~is_nan("adj_close")))
    # A missing value must not reach the neighbouring bars as a number.
    cleaned = {c: nan_to_null(c) for c in ("open", "high", "low", "close")}
    return files.withColumn("_complete", ok).withColumns(cleaned)


def download_forecasts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(fits, forecasts) of the next-day linear model for every download, from its own bars."""
    keys = ("request_id", "symbol")
    series = _download_series(spark, data_dir)
    pairs = L.lag_lead_pairs(series, keys=keys, required=F.col("_complete"))
    split = L.chrono_split(pairs, keys=keys)
    fit = L.linear_fit(split, keys=keys)
    return fit, L.linear_forecast(split, fit, keys=keys)


def request_linear_forecast(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                            kafka_options: dict | None = None, model_dir: str | None = None) -> DataFrame:
    """The history screen for every download: publishes the downloaded rows to the bar topic, writes
    the chart series, stores each download's fitted model with this run, and returns the forecasts."""
    run_dir = run_dir or new_run_dir(spark, "request_linear_forecast")
    run_id = os.path.basename(run_dir)
    publish_history_messages(spark, data_dir, topic_path=None if kafka_options else f"{run_dir}/topic",
                             kafka_options=kafka_options)
    chart_series(spark, data_dir).write.mode("overwrite").parquet(f"{run_dir}/chart_series")
    fit, forecasts = download_forecasts(spark, data_dir)
    forecasts.write.mode("overwrite").parquet(f"{run_dir}/forecasts")
    stored = spark.read.parquet(f"{run_dir}/forecasts")
    (fit.join(stored.select("request_id", "r2"), "request_id")
     .select("request_id", "symbol", F.lit(run_id).alias("run_id"), "slope", "intercept", "n_train", "r2",
             F.lit(datetime.now(timezone.utc)).cast("timestamp").alias("fitted_at"))
     .write.mode("append").parquet(model_dir or f"{shared_root(spark)}/candlewick/model_store/download_models"))
    return stored


def forecast_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labels beside each download's forecast: current and predicted price, percent change and the
    model's accuracy (held-out R² as a percentage). A missing value gives no label."""
    _, forecasts = download_forecasts(spark, data_dir)
    return forecasts.select(
        "request_id", "symbol", money_label("current_close").alias("current_label"),
        money_label("prediction").alias("predicted_label"), percent_label("change_pct").alias("change_label"),
        percent_label(F.col("r2") * 100, 1).alias("accuracy_label"))


# ---- listing -------------------------------------------------------------------------------------

FALLBACK_TICKERS = ("AAPL", "MSFT")


def ticker_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted tickers of the listing, numbered from 1; AAPL and MSFT if it has no symbol column."""
    listings = read_table(spark, data_dir, "listings")
    if "symbol" not in listings.columns:
        return spark.createDataFrame([(i + 1, s) for i, s in enumerate(FALLBACK_TICKERS)], "position int, symbol string")
    symbols = listings.where(F.col("symbol").isNotNull()).select("symbol")
    return numbered(symbols, "symbol", "position")


def listing_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation counts of the listing file."""
    return check_listing(read_table(spark, data_dir, "listings"))


# ---- all sources ---------------------------------------------------------------------------------


def _all_bar_sets(spark: SparkSession, data_dir: str) -> list[tuple[str, DataFrame]]:
    from candlewick.plans.topic_jobs import topic_bars
    return [
        ("topic", topic_bars(spark, data_dir)),
        ("history", history_bars(spark, data_dir)),
        ("price_table", B.price_table_bars(read_table(spark, data_dir, "price_rows"))),
        ("payload", payload_latest_bars(spark, data_dir)),
    ]


def bar_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbol-days whose close disagrees across the four bar sources beyond float noise."""
    return R.close_conflicts([df for _, df in _all_bar_sets(spark, data_dir)])


def merge_canonical_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One canonical bar per (symbol, day) from all sources.

    Priority: the topic's newest record (it carries the current adjusted close), then the latest
    download, then the landed table, then vendor payloads (rounded to 4 places, no adjusted close).
    """
    return R.merge_sources(_all_bar_sets(spark, data_dir))


def adjusted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted closes of every symbol's whole downloaded history on the basis of its newest bar."""
    return H.adjusted_history(downloads(spark, data_dir))


def history_table_update(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Load the newest UTC day's downloads into the monthly history table, built from all earlier ones; per month, what changed."""
    files = downloads(spark, data_dir)
    table_dir = table_dir or f"{new_run_dir(spark, 'history_table')}/bars"
    newest = files.agg(F.max(utc_day("downloaded_at"))).first()[0]  # one date
    H.load_downloads(files.where(utc_day("downloaded_at") < F.lit(newest)), table_dir)
    return H.load_downloads(files.where(utc_day("downloaded_at") == F.lit(newest)), table_dir)
