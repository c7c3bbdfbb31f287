"""Peers by correlation against a plain computation of every pair, with blocks small enough to meet each other."""

from __future__ import annotations

import random
import re
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from candlewick.operators.peers import block_peers, closest_peers, price_moves


def market() -> dict[str, dict[date, float | None]]:
    rng = random.Random(8)
    days = [date(2024, 1, 1) + timedelta(days=k) for k in range(70)]
    common = [rng.gauss(0, .01) for _ in days]
    closes = {}
    for s in range(14):
        price, weight, series = 10.0 * (s + 1), rng.random(), {}
        for day, shock in zip(days, common):
            price *= 1 + weight * shock + rng.gauss(0, .004)
            if rng.random() > .05:
                series[day] = price
        closes[f"S{s:02}"] = series
    closes["DOUBLE"] = {d: 2 * c for d, c in closes["S03"].items()}  # as like S03 as can be
    closes["double"] = {d: 4 * c for d, c in closes["S03"].items()}
    closes["STILL"] = dict.fromkeys(days, 7.0)
    closes["YOUNG"] = {d: closes["S01"].get(d, 5.0) for d in days[-30:]}
    closes["HALTED"] = {d: 3.0 if k < 40 else 3.0 + rng.random() for k, d in enumerate(days)}
    closes["LATE"] = {d: c for k, (d, c) in enumerate(closes["HALTED"].items()) if k < 35}  # shares only still moves with HALTED
    closes["LATE"][days[60]] = 9.0
    closes["ODD"] = {d: [None, 0.0, -1.0, float("inf"), 5.0 + k % 3][min(k % 40, 4)] for k, d in enumerate(days)}
    return closes


def plain_peers(closes) -> dict[str, list[tuple]]:
    moves = {}
    for symbol, series in closes.items():
        days = sorted(series)
        usable = lambda c: c is not None and 0 < c < float("inf")
        moves[symbol] = {(a, b): series[b] / series[a] - 1 for a, b in zip(days, days[1:]) if usable(series[a]) and usable(series[b])}
    out = {}
    for s, mine in moves.items():
        found = []
        for p, theirs in moves.items():
            both = sorted(mine.keys() & theirs.keys())
            x, y = [mine[k] for k in both], [theirs[k] for k in both]
            if p != s and len(both) >= 30 and min(x) < max(x) and min(y) < max(y):
                r = float(np.corrcoef(x, y)[0, 1])
                found.append((-round(r, 6), p, r, len(both)))
        out[s] = [(p, k, r, n) for k, (_, p, r, n) in enumerate(sorted(found)[:5], 1)]
    return out


@pytest.mark.parametrize("block", [3, 256])
def test_peers_equal_a_comparison_of_every_pair(spark, block):
    closes = market()
    bars = spark.createDataFrame([(s, d, c) for s, series in closes.items() for d, c in series.items()], "symbol string, date date, close double")
    got = {}
    for r in closest_peers(bars, block_symbols=block).orderBy("symbol", "rank").collect():
        got.setdefault(r.symbol, []).append((r.peer, r["rank"], r.correlation, r.shared))
    want = {s: peers for s, peers in plain_peers(closes).items() if peers}
    assert got.keys() == want.keys() and "STILL" not in got
    for s in want:
        assert [(p, k, n) for p, k, _, n in got[s]] == [(p, k, n) for p, k, _, n in want[s]]
        assert np.allclose([r for _, _, r, _ in got[s]], [r for _, _, r, _ in want[s]], atol=1e-9)


def test_no_bars_no_peers(spark):
    assert closest_peers(spark.createDataFrame([], "symbol string, date date, close double")).count() == 0


def test_series_are_copied_as_often_in_a_larger_market(spark):
    days = [date(2024, 1, 1) + timedelta(days=k) for k in range(32)]
    copies = []
    for symbols in (20, 60):
        rng = random.Random(symbols)
        bars = spark.createDataFrame([(f"S{s}", d, 5 + rng.random()) for s in range(symbols) for d in days], "symbol string, date date, close double")
        peers = closest_peers(bars, block_symbols=5, most_blocks=4)
        copies.append(int(re.search(r"pmod\(xxhash64\(symbol#\d+, 42\), (\d+)", peers._jdf.queryExecution().optimizedPlan().toString())[1]))
        assert peers.count() == 5 * symbols
    assert copies == [4, 4]


@pytest.mark.parametrize("at_once", [2, 3, 256])
def test_steps_within_a_block_find_the_same_peers(spark, at_once):
    closes = {s: series for s, series in market().items() if s not in ("STILL", "YOUNG", "ODD")}
    bars = spark.createDataFrame([(s, d, c) for s, series in closes.items() for d, c in series.items()], "symbol string, date date, close double")
    moves = price_moves(bars).toPandas().sort_values(["symbol", "span"]).groupby("symbol")
    series = pd.DataFrame({"symbol": list(moves.groups), "spans": [g["span"].to_numpy() for _, g in moves], "moves": [g["move"].to_numpy() for _, g in moves]})
    want = {s: [p for p, *_ in peers] for s, peers in plain_peers(closes).items() if peers}
    odd, even = series[1::2], series[::2]
    halves = pd.concat([block_peers(odd, None, 5, at_once), block_peers(even, None, 5, at_once), block_peers(odd, even, 5, at_once)])
    for got in (block_peers(series, None, 5, at_once), halves):
        got = got.sort_values(["rounded", "peer"], ascending=[False, True]).groupby("symbol")["peer"].apply(lambda p: list(p[:5]))
        assert got.to_dict() == want
