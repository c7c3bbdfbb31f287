"""Topic jobs against record-by-record Python versions of the same rules."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from candlewick.plans import topic_jobs as T
from tests import topic_rules as TR


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    d = os.path.join(data_root, request.param)
    table = pq.read_table(os.path.join(d, "bar_messages.parquet")).to_pylist()
    return d, TR.records(table)


def _same(a, b):
    return TR.R.same(a, b) or (a is None and b is None)


def test_topic_bars_equal_newest_record_per_key(spark, case):
    d, recs = case
    want = TR.upsert(recs)
    got = {(r["symbol"], r["date"]): (r["open"], r["high"], r["low"], r["close"], r["adj_close"], r["volume"],
                                      r["src_partition"], r["src_offset"])
           for r in T.topic_bars(spark, d).collect()}
    assert got.keys() == want.keys()
    assert all(all(_same(x, y) for x, y in zip(got[k], want[k])) for k in want)


def test_corrupt_messages_reasons_and_text(spark, case, scratch_dir):
    d, recs = case
    want = TR.quarantine(recs)
    got = {(r["partition"], r["offset"]): (r["reason"], r["text"])
           for r in T.corrupt_messages(spark, d, quarantine_dir=scratch_dir).collect()}
    assert got == want


def test_duplicate_messages(spark, case):
    d, recs = case
    want = TR.duplicates(recs)
    got = {r["symbol"]: (r["records"], r["bars"], r["max_copies"], r["identical_repeats"], r["replay_ratio"])
           for r in T.duplicate_messages(spark, d).collect()}
    assert got == want


def test_adj_close_revisions(spark, case):
    d, recs = case
    want = TR.revisions(recs)
    got = {(r["symbol"], r["date"]): (r["first_adj"], r["last_adj"], r["distinct_values"], r["records"])
           for r in T.adj_close_revisions(spark, d).collect()}
    assert got == want


def test_ingest_daily_stats_and_estimate(spark, case):
    d, recs = case
    want = TR.daily(recs)
    got = {r["day"]: (r["records"], r["null_or_empty"], r["not_json"], r["corrupt"], r["keyed"], r["symbols"])
           for r in T.ingest_daily_stats(spark, d).collect()}
    assert got == want
    for r in T.approx_distinct_symbols(spark, d).collect():
        exact = want[r["day"]][5]
        assert r["records"] == want[r["day"]][0]
        allowed = 1 if exact < 20 else 0.05 * exact
        assert abs(r["approx_symbols"] - exact) <= allowed


def test_late_bars(spark, case):
    d, recs = case
    want = TR.late(recs)
    got = {r["symbol"]: (r["records"], r["late_records"], r["max_lag_days"]) for r in T.late_bars(spark, d).collect()}
    assert got == want


def test_demo_messages(spark, case):
    d, recs = case
    got = {(r["partition"], r["offset"]): (r["symbol"], r["price"]) for r in T.demo_messages(spark, d).collect()}
    want = {}
    for r in recs:
        v = r["value"]
        if not v:
            continue
        fields = TR.R.parse_object(v.decode("utf-8", "replace"))
        if fields is None or "Date" in fields:
            continue
        s, p = fields.get("symbol"), fields.get("price")
        if s and s[0] == "string" and p and p[0] == "number":
            want[(r["partition"], r["offset"])] = (s[1], float(p[1].replace("Infinity", "inf").replace("NaN", "nan")))
    assert got.keys() == want.keys()
    assert all(_same(got[k][1], want[k][1]) and got[k][0] == want[k][0] for k in want)


def test_late_bars_across_hours_minutes_and_ties(spark):
    import datetime as dt

    from candlewick.operators.topic_health import late_arrivals

    # Made-up arrivals: equal timestamps ordered by partition then offset, several in one minute,
    # and lateness carried across minutes and hours.
    t0 = dt.datetime(2024, 3, 1, 10, 0, 5, tzinfo=dt.timezone.utc)
    rows = [
        ("A", dt.date(2024, 1, 10), t0, 0, 1),
        ("A", dt.date(2024, 1, 8), t0, 0, 2),                                  # late by 2, same instant
        ("A", dt.date(2024, 1, 12), t0 + dt.timedelta(seconds=20), 1, 1),
        ("A", dt.date(2024, 1, 11), t0 + dt.timedelta(minutes=3), 0, 3),      # late by 1, next minutes
        ("A", dt.date(2024, 1, 2), t0 + dt.timedelta(hours=2), 0, 4),         # late by 10, later hour
        ("A", dt.date(2024, 1, 13), t0 + dt.timedelta(hours=3), 0, 5),
        ("B", dt.date(2024, 1, 5), t0, 1, 7),
        ("B", dt.date(2024, 1, 6), t0, 0, 9),                                  # arrives first (partition 0)
    ]
    df = spark.createDataFrame(rows, "symbol string, date date, timestamp timestamp, partition int, offset bigint")
    got = {r["symbol"]: (r["records"], r["late_records"], r["max_lag_days"]) for r in late_arrivals(df).collect()}
    assert got == {"A": (6, 3, 10), "B": (2, 1, 1)}
