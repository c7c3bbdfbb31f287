"""Bar-message decoding and encoding against a direct Python statement of the rules."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from candlewick.functions import messages as M
from candlewick.plans import topic_jobs
from tests import message_rules as R


def _spark_rows(df, cols):
    return {(r["partition"], r["offset"]): tuple(r[c] for c in cols) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_full_matches_rules_on_every_record(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = _spark_rows(topic_jobs.decoded_full(spark, d),
                      ["date", "open", "high", "low", "close", "adj_close", "volume", "symbol", "is_corrupt"])
    table = pq.read_table(os.path.join(d, "bar_messages.parquet"), columns=["partition", "offset", "value"]).to_pylist()
    assert len(got) == len(table)
    bad = []
    for rec in table:
        want = R.decode_full(rec["value"])
        have = got[(rec["partition"], rec["offset"])]
        if not all(R.same(a, b) for a, b in zip(have, want)):
            bad.append((rec["value"][:120] if rec["value"] else rec["value"], have, want))
    assert not bad, bad[:5]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_basic_matches_rules_on_every_record(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = _spark_rows(topic_jobs.decoded_basic(spark, d), ["Date", "Open", "High", "Low", "Close", "Volume", "is_corrupt"])
    table = pq.read_table(os.path.join(d, "bar_messages.parquet"), columns=["partition", "offset", "value"]).to_pylist()
    bad = []
    for rec in table:
        want = R.decode_basic(rec["value"])
        have = got[(rec["partition"], rec["offset"])]
        if not all(R.same(a, b) for a, b in zip(have, want)):
            bad.append((rec["value"][:120] if rec["value"] else rec["value"], have, want))
    assert not bad, bad[:5]


# Hand-made records covering each rule; none of them comes from a real producer.
EDGE_CASES = [
    b'{"Date":"2024-01-02","Open":1.5,"Close":2,"Volume":100,"symbol":"AAA"}',
    b"{'Date':'2024-01-02','Open':1.5,'Volume':100,'symbol':'AAA'}",
    b'{"Open":"NaN","Volume":1}',
    b'{"Open":NaN,"High":Infinity,"Low":-Infinity}',
    b'{"Volume":100.0}',
    b'{"Volume":29520329.0,"Open":1}',
    b'{"Volume":2.5E7}',
    b'{"Volume":"123"}',
    b'{"Open":"x","symbol":"ZZ"}',
    b'{"Open":1} trailing',
    b'\xef\xbb\xbf{"Open":1}',
    b"{'Date': Timestamp('2024-05-21 00:00:00'), 'Open': 1}",
    b"{('Date', ''): '2024-01-02'}",
    b"{'Open': nan}",
    b"not json",
    b"[1, 2]",
    b"{",
    b"",
    None,
    b'{"date":"2024-01-02","open":1.0,"symbol":"low"}',
    b'{"Open":true}',
    b'{}',
    b'{"symbol":"X","Date":"2024-02-30"}',
]


def test_decoders_on_edge_cases(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(EDGE_CASES)], "offset bigint, value binary")
    full = {r["offset"]: r for r in M.decode_full(df, keep=["offset"]).collect()}
    basic = {r["offset"]: r for r in M.decode_basic(df, keep=["offset"]).collect()}
    for i, v in enumerate(EDGE_CASES):
        have = tuple(full[i][c] for c in R.FULL) + (full[i]["is_corrupt"],)
        assert all(R.same(a, b) for a, b in zip(have, R.decode_full(v))), (v, have, R.decode_full(v))
        have_b = tuple(basic[i][c] for c in R.BASIC) + (basic[i]["is_corrupt"],)
        assert all(R.same(a, b) for a, b in zip(have_b, R.decode_basic(v))), (v, have_b, R.decode_basic(v))


def test_basic_volume_keeps_number_as_written(spark):
    df = spark.createDataFrame([(b'{"Volume": 29520329.0}',), (b'{"Volume": "7"}',), (b'{"Volume": 12}',)], "value binary")
    assert [r["Volume"] for r in M.decode_basic(df).collect()] == ["29520329.0", "7", "12"]


def test_encode_round_trips_through_decoder(spark, sf001):
    from candlewick.plans import price_jobs
    enc = price_jobs.encode_messages(spark, sf001).select(
        F.col("symbol").alias("k_symbol"), F.col("date").alias("k_date"), "value")
    dec = M.decode_full(enc, keep=["k_symbol", "k_date"]).select(
        "k_symbol", "k_date", *[F.col(f"`{c}`").alias("m_" + c.replace(" ", "_")) for c in R.FULL], "is_corrupt")
    bars = price_jobs.price_bars(spark, sf001)
    j = bars.join(dec, (bars.symbol == dec.k_symbol) & (bars.date == dec.k_date))
    assert j.count() == bars.count()
    mismatch = j.where(
        ~(F.col("m_Date") == F.date_format("date", "yyyy-MM-dd")) | ~(F.col("m_symbol") == F.col("symbol"))
        | ~F.col("open").eqNullSafe(F.col("m_Open")) | ~F.col("high").eqNullSafe(F.col("m_High"))
        | ~F.col("low").eqNullSafe(F.col("m_Low")) | ~F.col("close").eqNullSafe(F.col("m_Close"))
        | ~F.col("adj_close").eqNullSafe(F.col("m_Adj_Close")) | ~F.col("volume").eqNullSafe(F.col("m_Volume"))
        | F.col("is_corrupt"))
    assert mismatch.count() == 0
