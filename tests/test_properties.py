"""Properties: encoding round trips, invariance to row order and partitioning, time zones, and plans."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candlewick.functions import messages as M
from candlewick.operators import bars as B
from candlewick.operators import series as S
from candlewick.plans import price_jobs as P
from candlewick.plans import screen_jobs as SJ
from candlewick.plans import topic_jobs as T

finite = st.floats(allow_nan=False, allow_infinity=False, width=64)


def maybe(values):
    return st.one_of(st.none(), values)


bar = st.tuples(
    st.text(min_size=1, max_size=8),
    st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2090, 12, 31)),
    maybe(finite), maybe(finite), maybe(finite), maybe(finite), maybe(finite),
    maybe(st.integers(min_value=-(2**63), max_value=2**63 - 1)),
)
BAR_DDL = ("symbol string, date date, open double, high double, low double, close double, adj_close double, "
           "volume bigint")


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(bar, min_size=1, max_size=40))
def test_encoded_bars_decode_to_the_same_values(spark, rows):
    df = spark.createDataFrame(rows, BAR_DDL).withColumn("i", F.monotonically_increasing_id())
    enc = df.select("i", M.encode_bar(F.col("symbol"), F.col("date"), F.col("open"), F.col("high"), F.col("low"),
                                      F.col("close"), F.col("adj_close"), F.col("volume")).alias("value"))
    dec = {r["i"]: r for r in M.decode_full(enc, keep=["i"]).collect()}
    for r in df.collect():
        d = dec[r["i"]]
        assert not d["is_corrupt"]
        assert (d["symbol"], d["Date"]) == (r["symbol"], r["date"].isoformat())
        assert (d["Open"], d["High"], d["Low"], d["Close"], d["Adj Close"], d["Volume"]) == \
            (r["open"], r["high"], r["low"], r["close"], r["adj_close"], r["volume"])


def _as_set(df):
    return sorted(tuple(r) for r in df.collect())


def test_bars_and_trends_ignore_row_order_repeats_and_partitioning(spark, sf001):
    rows = spark.read.parquet(os.path.join(sf001, "price_rows.parquet"))
    shuffled = rows.unionByName(rows.sample(fraction=0.3, seed=7)).orderBy(F.rand(3)).repartition(13)
    base, messy = B.price_table_bars(rows), B.price_table_bars(shuffled)
    assert _as_set(base.drop("copies")) == _as_set(messy.drop("copies"))
    assert _as_set(S.trend_signals(base)) == _as_set(S.trend_signals(messy))


def test_results_do_not_depend_on_session_time_zone(spark, sf001):
    before = _as_set(T.ingest_daily_stats(spark, sf001))
    hist_before = _as_set(SJ.history_bars(spark, sf001))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert _as_set(T.ingest_daily_stats(spark, sf001)) == before
        assert _as_set(SJ.history_bars(spark, sf001)) == hist_before
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


PYTHON_OPS = re.compile(r"FlatMapGroupsInPandas|ArrowEvalPython|BatchEvalPython|MapInPandas")
MODEL_JOBS = {"forest_forecast", "regression_generic"}


@pytest.mark.parametrize("name", [
    "price_table_bars", "recent_bars", "daily_returns", "moving_average", "trend_signals", "trend_full_history",
    "trend_flips", "trend_breadth", "price_summary", "summary_labels", "lag_lead_pairs", "chrono_split",
    "linear_fit", "linear_forecast", "linear_test_predictions", "history_with_forecast", "forest_features",
    "forest_forecast", "regression_generic", "symbol_coverage", "symbol_dashboard", "price_table_quality",
    "encode_messages",
])
def test_price_plans_stay_partitioned_and_jvm_side(spark, sf001, name):
    plan = getattr(P, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert bool(PYTHON_OPS.search(plan)) == (name in MODEL_JOBS)


@pytest.mark.parametrize("name", ["decoded_full", "decoded_basic", "duplicate_messages", "adj_close_revisions",
                                  "ingest_daily_stats", "late_bars", "topic_bars", "topic_table_reconcile"])
def test_topic_plans_stay_partitioned_and_jvm_side(spark, sf001, name):
    plan = getattr(T, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert not PYTHON_OPS.search(plan)
