"""Composite jobs against plain Python/NumPy versions computed from the raw tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from candlewick.functions import messages as M
from candlewick.plans import price_jobs as P
from candlewick.plans import screen_jobs as SJ
from candlewick.plans import topic_jobs as T
from tests import message_rules as R


def close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _read(d, name):
    return pq.read_table(os.path.join(d, f"{name}.parquet")).to_pylist()


def linear_series(rows):
    """rows: (date, close, complete) oldest first -> (prediction, r2, current_close, change_pct, forecast_date)."""
    closes = [r[1] for r in rows]
    pairs = []
    for t in range(1, len(rows) - 1):
        prev, target = closes[t - 1], closes[t + 1]
        if rows[t][2] and prev is not None and target is not None:
            pairs.append((rows[t][0], rows[t][1], prev, target))
    n = len(pairs)
    if n < 10:
        return None
    n_test = math.ceil(0.2 * n)
    train, test = pairs[: n - n_test], pairs[n - n_test:]
    x = np.array([p[2] for p in train])
    y = np.array([p[3] for p in train])
    if x.min() == x.max():
        slope, intercept = 0.0, y.mean()
    else:
        slope, intercept = np.polyfit(x, y, 1)
    ty = np.array([p[3] for p in test])
    tp = intercept + slope * np.array([p[2] for p in test])
    ss_res = float(((ty - tp) ** 2).sum())
    ss_tot = float(((ty - ty.mean()) ** 2).sum())
    r2 = (1.0 if ss_res == 0 else 0.0) if ty.min() == ty.max() else 1 - ss_res / ss_tot
    pred = intercept + slope * pairs[-1][1]
    cur = closes[-1]
    change = None if not cur else (pred - cur) / cur * 100
    return pred, r2, cur, change, rows[-1][0] + dt.timedelta(days=1)


def test_request_linear_forecast(spark, folder):
    by_download = defaultdict(list)
    for r in _read(folder, "history_files"):
        by_download[r["download_id"]].append(r)
    want = {}
    for dl, rows in by_download.items():
        rows.sort(key=lambda r: r["date"])
        has_adj = any(r["adj_close"] is not None for r in rows)

        def ok(v):
            return v is not None and not (isinstance(v, float) and math.isnan(v))

        series = [(r["date"].date(), None if not ok(r["close"]) else r["close"],
                   all(ok(r[c]) for c in ("open", "high", "low", "close", "volume"))
                   and (not has_adj or ok(r["adj_close"]))) for r in rows]
        out = linear_series(series)
        if out:
            want[dl] = out
    got = {r["request_id"]: (r["prediction"], r["r2"], r["current_close"], r["change_pct"], r["forecast_date"])
           for r in SJ.request_linear_forecast(spark, folder).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert all(close(a, b, 1e-6) if isinstance(b, float) else a == b for a, b in zip(got[k], want[k])), (k, got[k], want[k])


def test_regression_generic_matches_lstsq(spark, folder):
    feats = defaultdict(list)
    for r in P.forest_features(spark, folder).collect():
        feats[r["symbol"]].append(r)
    got = {r["symbol"]: r for r in P.regression_generic(spark, folder).collect()}
    for sym, rows in feats.items():
        x = np.array([[1.0, r["open"], r["high"], r["low"], float(r["volume"]), r["ma_5"]] for r in rows])
        y = np.array([r["close"] for r in rows])
        scaled = x / np.abs(x).max(0).clip(min=1e-300)
        if len(rows) < 6 or np.linalg.matrix_rank(scaled) < 6:
            assert sym not in got
            continue
        coef = np.linalg.lstsq(scaled, y, rcond=None)[0] / np.abs(x).max(0)
        fitted = x @ coef
        g = got[sym]
        assert np.allclose(fitted, x @ np.array([g["intercept"], g["b_open"], g["b_high"], g["b_low"],
                                                 g["b_volume"], g["b_ma_5"]]), rtol=1e-6, atol=1e-6)
        assert g["n"] == len(rows)


def test_reconcile_and_unlisted(spark, folder):
    topic = {(r["symbol"], r["date"]): r["close"] for r in T.topic_bars(spark, folder).collect()}
    table = {(r["symbol"], r["date"]): r["close"] for r in P.price_table_bars(spark, folder).collect()}
    want = {}
    for k in topic.keys() | table.keys():
        if k in topic and k in table and topic[k] == table[k]:
            continue
        want[k] = (k in topic, k in table, topic.get(k), table.get(k))
    got = {(r["symbol"], r["date"]): (r["in_topic"], r["in_table"], r["topic_close"], r["table_close"])
           for r in T.topic_table_reconcile(spark, folder).collect()}
    assert got == want
    listed = {r["symbol"] for r in _read(folder, "listings") if r["symbol"] is not None}
    traded = {k[0] for k in topic} | {k[0] for k in table}
    want_u = {s: "unlisted" for s in traded - listed} | {s: "no_bars" for s in listed - traded}
    assert {r["symbol"]: r["status"] for r in T.unlisted_symbols(spark, folder).collect()} == want_u


def test_bar_source_conflicts(spark, folder):
    sets = [T.topic_bars(spark, folder), P.price_table_bars(spark, folder), SJ.history_bars(spark, folder),
            SJ.payload_latest_bars(spark, folder)]
    closes = defaultdict(list)
    for df in sets:
        for r in df.select("symbol", "date", "close").collect():
            if r["close"] is not None:
                closes[(r["symbol"], r["date"])].append(r["close"])
    want = {k: (len(v), min(v), max(v)) for k, v in closes.items()
            if len(v) >= 2 and max(v) - min(v) > 1e-6 * max(abs(max(v)), abs(min(v)))}
    got = {(r["symbol"], r["date"]): (r["sources"], r["min_close"], r["max_close"])
           for r in SJ.bar_source_conflicts(spark, folder).collect()}
    assert got == want


def test_publish_history_messages_law(spark, folder):
    msgs = SJ.publish_history_messages(spark, folder)
    decoded = M.decode_full(msgs.select(F_col("download_id").alias("dl"), F_col("date").alias("day"), "value"),
                            keep=["dl", "day"])
    got = {(r["dl"], r["day"]): r for r in decoded.collect()}
    rows = _read(folder, "history_files")
    assert len(got) == len(rows)
    for h in rows:
        g = got[(h["download_id"], h["date"].date())]
        assert g["Date"] == h["date"].date().isoformat() and g["symbol"] == h["symbol"] and not g["is_corrupt"]
        for src, dst in (("open", "Open"), ("high", "High"), ("low", "Low"), ("close", "Close"),
                         ("adj_close", "Adj Close"), ("volume", "Volume")):
            v = h[src]
            if isinstance(v, float) and math.isnan(v):
                v = None
            assert R.same(g[dst], v)


def F_col(name):
    from pyspark.sql import functions as F
    return F.col(name)


def test_summary_labels_match_python_formatting(spark, folder):
    for r in P.price_summary(spark, folder).join(P.summary_labels(spark, folder), "symbol").collect():
        for value, label, fmt in ((r["last_close"], r["price_label"], "${:.2f}"),
                                  (r["change"], r["change_label"], "${:.2f}"),
                                  (r["change_pct"], r["change_pct_label"], "{:.2f}%"),
                                  (r["period_high"], r["high_label"], "${:.2f}"),
                                  (r["period_low"], r["low_label"], "${:.2f}")):
            assert label == (None if value is None else fmt.format(value))


def test_dashboard_and_coverage_are_consistent(spark, folder):
    dash = {r["symbol"]: r for r in P.symbol_dashboard(spark, folder).collect()}
    bars = P.price_table_bars(spark, folder)
    assert set(dash) == {r["symbol"] for r in bars.select("symbol").distinct().collect()}
    fc = {r["symbol"]: r for r in P.linear_forecast(spark, folder).collect()}
    cov = {r["symbol"]: r for r in P.symbol_coverage(spark, folder).collect()}
    for s, d in dash.items():
        assert (d["prediction"] is None) == (s not in fc)
        assert cov[s]["eligible_linear"] == (s in fc)
    hist = P.history_with_forecast(spark, folder)
    assert hist.where("kind = 'forecast'").count() == len(fc)
    assert hist.where("kind = 'history'").count() == bars.count()


def test_model_store_latest_run_wins(spark, folder, scratch_dir):
    models = os.path.join(scratch_dir, "models")
    first = P.store_models(spark, folder, models, "run-1")
    P.store_models(spark, folder, models, "run-2")
    latest = P.latest_models(spark, models)
    assert {r["run_id"] for r in latest.collect()} == {"run-2"}
    assert latest.count() == first.count() == P.linear_fit(spark, folder).count()


def test_merge_canonical_bars_takes_first_source_by_priority(spark, folder):
    sets = [("topic", T.topic_bars(spark, folder)), ("history", SJ.history_bars(spark, folder)),
            ("price_table", P.price_table_bars(spark, folder)), ("payload", SJ.payload_latest_bars(spark, folder))]
    holders = defaultdict(list)
    for name, df in sets:
        for r in df.select("symbol", "date", "close").collect():
            holders[(r["symbol"], r["date"])].append((name, r["close"]))
    got = {(r["symbol"], r["date"]): r for r in SJ.merge_canonical_bars(spark, folder).collect()}
    assert got.keys() == holders.keys()
    for k, hs in holders.items():
        assert got[k]["source"] == hs[0][0] and got[k]["sources"] == len(hs)
        assert R.same(got[k]["close"], next((close for _, close in hs if close is not None), None))


def test_price_table_quality_counts(spark, folder):
    from tests.topic_rules import leading_day
    rows = _read(folder, "price_rows")
    cols = ["date", "open", "high", "low", "close", "adj_close", "volume", "symbol"]

    def key(r):
        return tuple("NaN" if isinstance(r[c], float) and math.isnan(r[c]) else r[c] for c in cols)

    per = defaultdict(lambda: {"rows": 0, "all_null": 0, "bad_date": 0, "nan": 0, "distinct": set(),
                               "days": defaultdict(int)})
    for r in rows:
        g = per[r["symbol"]]
        g["rows"] += 1
        g["all_null"] += all(r[c] is None for c in cols)
        day = leading_day(r["date"])
        g["bad_date"] += day is None
        g["nan"] += any(isinstance(r[c], float) and math.isnan(r[c]) for c in cols[1:6])
        g["distinct"].add(key(r))
        if r["symbol"] is not None and day is not None:
            g["days"][day] += 1
    want = {s: (g["rows"], g["all_null"], g["bad_date"], g["nan"], g["rows"] - len(g["distinct"]),
                sum(1 for n in g["days"].values() if n > 1)) for s, g in per.items()}
    got = {r["symbol"]: (r["rows"], r["all_null_rows"], r["bad_date_rows"], r["nan_rows"], r["duplicate_rows"],
                         r["repeated_keys"]) for r in P.price_table_quality(spark, folder).collect()}
    assert got == want
