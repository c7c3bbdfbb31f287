"""The market-wide forecast: which bars it covers, what it may know, and how far it may err."""

from __future__ import annotations

import math
import os
import random
import statistics
from datetime import date, timedelta

import pytest
from pyspark.ml import PipelineModel

from candlewick.operators import market_model as M
from candlewick.plans import price_jobs as P

DAYS = [date(2024, 1, 1) + timedelta(days=k) for k in range(52)]
BARS = "symbol string, date date, high double, low double, close double"


def made_up_market(spark, change=lambda symbol, day, close: close):
    """Prices of which every move is half of the one before, and a little noise."""
    rng, rows = random.Random(3), []
    for symbol in ("A", "B", "C", "NEW"):
        price, move = 50.0, .01
        for day in DAYS[-4:] if symbol == "NEW" else DAYS:
            move = .5 * move + rng.gauss(0, .01)
            price *= 1 + move
            rows.append((symbol, day, price, price, change(symbol, day, price)))
    return spark.createDataFrame(rows, BARS)


def forecasts(bars):
    rows = M.market_rows(bars)
    until = M.held_out_from(rows)
    model = M.fit_market_model(rows, until)
    return until, model, {(r.symbol, r.date): r for r in M.forecast_market(model, rows).collect()}


def test_later_bars_change_no_forecast_and_the_pattern_is_learned(spark):
    until, model, got = forecasts(made_up_market(spark))
    assert until == DAYS[-11]  # a fifth of 52 days, rounded up
    assert model.stages[1].coefficients[0] > .1
    _, _, changed = forecasts(made_up_market(spark, lambda symbol, day, close: close * 3 if day > DAYS[-6] else close))
    assert all(changed[k].prediction == r.prediction for k, r in got.items() if k[1] <= DAYS[-6])
    assert got["NEW", DAYS[-4]].actual == got["NEW", DAYS[-3]].last_close and got["NEW", DAYS[-1]].actual is None


def test_markets_without_usable_bars(spark):
    unusable = made_up_market(spark, lambda symbol, day, close: close if day >= DAYS[-4] else None)
    assert all(r.prediction == r.last_close for r in forecasts(unusable)[2].values())
    short = M.market_rows(spark.createDataFrame([("A", DAYS[0], 1.0, 1.0, 1.0), ("A", DAYS[1], 1.0, 1.0, 2.0)], BARS))
    assert M.fit_market_model(short, M.held_out_from(short)) is None
    assert M.held_out_from(short.limit(0)) is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecasts_of_the_landed_table(spark, data_root, scratch_dir, folder):
    data = os.path.join(data_root, folder)
    got = {(r.symbol, r.date): r for r in P.market_forecast(spark, data, scratch_dir).collect()}
    bars = {}
    for r in P.price_bars(spark, data).collect():
        bars.setdefault(r.symbol, []).append((r.date, r.close))
    days = sorted({d for series in bars.values() for d, _ in series})
    until = days[-math.ceil(len(days) / 5)]
    want = {}
    for symbol, series in bars.items():
        series.sort()
        for k, (day, close) in enumerate(series):
            newest = k == len(series) - 1
            if close and 0 < close < math.inf and (day >= until or newest):
                want[symbol, day] = (close, None if newest else series[k + 1][1])
    assert {k: (r.last_close, r.actual) for k, r in got.items()} == want
    assert all(math.isfinite(r.prediction) for r in got.values())
    known = [r for r in got.values() if r.actual is not None]
    error = statistics.median(abs(r.prediction - r.actual) / r.last_close for r in known)
    assert error <= max(.001, 1.1 * statistics.median(abs(r.last_close - r.actual) / r.last_close for r in known))
    assert PipelineModel.load(f"{scratch_dir}/model").stages[1].numFeatures == len(M.INPUTS)
