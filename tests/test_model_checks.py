"""Two forests against each other, held-out fits against refitting each part, and the report of ingest runs."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlewick.operators.cross_validation import INPUTS, cross_validated_fit
from candlewick.operators.topic_health import ingest_runs
from candlewick.plans import price_jobs as P
from candlewick.plans import topic_jobs as T
from candlewick.sources.tables import read_table


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_two_forests_agree_within_chance(spark, folder):
    closes = defaultdict(list)
    for r in P.forest_features(spark, folder).orderBy("date").collect():
        closes[r.symbol].append(r.close)
    found = P.forest_comparison(spark, folder).collect()
    assert {r.symbol for r in found} == closes.keys() and len(found) == len(closes)
    spreads = []
    for r in found:
        own = closes[r.symbol]
        slack = 1e-9 * max(own)
        assert r.last_close == own[-1] and r.n_train == len(own) and r.close_range == max(own) - min(own)
        for estimate in (r.estimate, r.other_estimate):
            assert min(own) - slack <= estimate <= max(own) + slack
        assert r.spread == abs(r.estimate - r.other_estimate) <= r.close_range / 2 + slack
        spreads += [r.spread / r.close_range] if r.close_range else []
    assert np.median(spreads) < 0.05


def test_held_out_fits_match_plain_least_squares(spark, folder):
    bars = P.price_bars(spark, folder)
    series = defaultdict(list)
    for r in bars.orderBy("date").collect():
        series[r.symbol].append(r)
    got = {r.symbol: r for r in cross_validated_fit(bars).collect()}
    doubled = {r.symbol: r for r in cross_validated_fit(bars.withColumn("volume", F.col("volume") * 2)).collect()}
    seen = 0
    for symbol, rows in series.items():
        data = []
        for i in range(4, len(rows) - 1):
            last5 = [r.close for r in rows[i - 4:i + 1]]
            if None in last5:
                continue
            row = [*[getattr(rows[i], c) for c in INPUTS[:-1]], sum(last5) / 5, rows[i + 1].close]
            data += [row] if None not in row else []
        assert (symbol in got) == (len(data) >= 10)
        if len(data) < 10:
            continue
        data, r = np.array(data, float), got[symbol]
        part = [5 * i // len(data) for i in range(len(data))]
        assert r.bars == len(data)
        for columns, value, again in ((1, r.r2_close, doubled[symbol].r2_close), (6, r.r2_all, doubled[symbol].r2_all)):
            design = np.column_stack([np.ones(len(data)), data[:, :columns] / data[:, :columns].max(axis=0)])
            if value is None:
                ranks = [np.linalg.matrix_rank(design[np.array(part) != k]) for k in range(5)]
                assert again is None and (min(ranks) <= columns or np.ptp(data[:, -1]) == 0)
                continue
            errors = 0
            for k in range(5):
                unseen = np.array(part) == k
                q, upper = np.linalg.qr(design[~unseen])
                errors += ((design[unseen] @ np.linalg.solve(upper, q.T @ data[~unseen, -1]) - data[unseen, -1]) ** 2).sum()
            want = 1 - errors / ((data[:, -1] - data[:, -1].mean()) ** 2).sum()
            assert value == pytest.approx(want, rel=1e-6, abs=1e-6) and again == pytest.approx(value, rel=1e-9, abs=1e-9)
            seen += 1
    assert seen > 5


def test_runs_report_what_their_ranges_hold(spark, folder):
    records = {(r.partition, r.offset): r.is_corrupt for r in T.decoded_full(spark, folder).collect()}
    usable = {(r.partition, r.offset) for r in T.keyed(spark, folder).select("partition", "offset").collect()}
    topic = read_table(spark, folder, "bar_messages").first().topic
    want = {}
    for r in read_table(spark, folder, "offset_log").collect():
        inside = [(r.partition, o) for o in range(r.from_offset, r.until_offset) if r.topic == topic and (r.partition, o) in records]
        want[r.topic, r.partition, r.batch_id] = (r.committed_at is not None, len(inside), sum(records[k] for k in inside), len(usable.intersection(inside)),
                                                  max(0, r.until_offset - r.from_offset) - len(inside))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in T.ingest_run_report(spark, folder).collect()} == want


def test_ranges_far_beyond_the_topic(spark):
    log = spark.createDataFrame([("t", 0, 1, -2**60, 2**60, None), ("t", 0, 2, 5, 5, None), ("t", 0, 3, 9, 2, None), ("u", 0, 1, 0, 3, None)],
                                "topic string, partition int, batch_id long, from_offset long, until_offset long, committed_at timestamp")
    records = spark.createDataFrame([("t", 0, o, o == 3, o > 3) for o in range(8)], "topic string, partition int, offset long, is_corrupt boolean, keyed boolean")
    got = {tuple(r)[:3]: tuple(r)[4:] for r in ingest_runs(log, records, block=3).collect()}
    assert got == {("t", 0, 1): (8, 1, 4, 2**61 - 8), ("t", 0, 2): (0, 0, 0, 0), ("t", 0, 3): (0, 0, 0, 0), ("u", 0, 1): (0, 0, 0, 3)}
