"""The replayed forecast against the one-off forecast refitted to cut-off histories."""

from __future__ import annotations

import random
from datetime import date, timedelta

from candlewick.operators import linear as L

BARS = "symbol string, date date, open double, high double, low double, close double, adj_close double, volume long"


def series(symbol, closes, gaps=()):
    return [(symbol, date(2024, 1, 1) + timedelta(days=k), c, c, c, None if k in gaps else c, c, 5) for k, c in enumerate(closes)]


def test_each_day_equals_a_refit_of_what_was_known(spark):
    rng = random.Random(4)
    rows = (series("LARGE", [4e7 + rng.random() for _ in range(30)]) + series("FLAT", [3.0] * 25)
            + series("GAPS", [10 + rng.random() * k for k in range(40)], gaps=(3, 17, 18, 30)) + series("SHORT", [1.0, 2.0, 4.0] * 4))
    bars = spark.createDataFrame(rows, BARS)
    got = {(r.symbol, r.date): r for r in L.backtest(bars).collect()}
    days = sorted({r[1] for r in rows})
    cuts = spark.createDataFrame([(d,) for d in days], "until date")
    known = bars.join(cuts, bars.date <= cuts.until)  # one series for every day that its history could end
    keys = ("symbol", "until")
    split = L.chrono_split(L.lag_lead_pairs(known, keys), keys)
    want = {(r.symbol, r.until): r.prediction for r in L.linear_forecast(split, L.linear_fit(split, keys), keys).collect()}
    newest = {s: max(r[1] for r in rows if r[0] == s) for s in ("LARGE", "FLAT", "GAPS", "SHORT")}
    want = {k: p for k, p in want.items() if k[1] < newest[k[0]]}
    assert got.keys() == want.keys() and len({s for s, _ in got}) == 3
    closes = {(r[0], r[1]): r[5] for r in rows}
    for (s, d), r in got.items():
        assert abs(r.prediction - want[s, d]) <= 1e-9 * abs(want[s, d])
        assert (r.last_close, r.actual) == (closes[s, d], closes[s, d + timedelta(days=1)])


def test_errors_compare_the_model_with_repeating_the_close(spark):
    day = date(2024, 1, 1)
    tested = spark.createDataFrame([("A", day, 5.0, 4.0, 8.0), ("A", day, 9.0, 8.0, 8.0), ("A", day, 9.0, None, 8.0)],
                                   "symbol string, date date, prediction double, last_close double, actual double")
    assert L.backtest_errors(tested).collect() == [("A", 2, 2.0, 2.0)]
