"""Listing CSV reading, the topic sink, and the pooled MLlib least-squares fit."""

from __future__ import annotations

import os

import numpy as np

from candlewick.operators.regression import fit_least_squares, r2_score
from candlewick.plans import price_jobs as P
from candlewick.plans import screen_jobs as SJ
from candlewick.sources.listing import read_listing_csv

FEATURES = ["open", "high", "low", "volume", "ma_5"]


def test_pooled_least_squares_matches_numpy(spark, sf001):
    rows = P.forest_features(spark, sf001)
    model = fit_least_squares(rows, FEATURES, "close")
    data = np.array([[r[c] for c in FEATURES] + [r["close"]] for r in rows.collect()], dtype=float)
    x = np.column_stack([np.ones(len(data)), data[:, :5]])
    coef = np.linalg.lstsq(x, data[:, 5], rcond=None)[0]
    assert np.allclose(model.intercept, coef[0], rtol=1e-6, atol=1e-6)
    assert np.allclose(model.coefficients.toArray(), coef[1:], rtol=1e-5, atol=1e-9)
    fitted = x @ coef
    r2 = 1 - ((data[:, 5] - fitted) ** 2).sum() / ((data[:, 5] - data[:, 5].mean()) ** 2).sum()
    assert abs(r2_score(model, rows, FEATURES, "close") - r2) < 1e-9
    pooled = P.pooled_least_squares(spark, sf001).collect()[0]
    assert abs(pooled["r2"] - r2) < 1e-9 and pooled["n"] == len(data)
    assert np.allclose([pooled["b_open"], pooled["b_ma_5"]], [coef[1], coef[5]], rtol=1e-5, atol=1e-9)


def test_listing_csv_keeps_na_ticker_and_text(spark, scratch_dir):
    path = os.path.join(scratch_dir, "listing.csv")
    # A made-up listing file in the vendor's layout.
    with open(path, "w", encoding="utf-8") as f:
        f.write("symbol,name,exchange,assetType,ipoDate,delistingDate,status\n")
        f.write('NA,"Nord, Ädel & Co",NYSE,Stock,2001-01-02,null,Active\n')
        f.write("ZZZ ,Zed,NASDAQ,ETF,2010-05-05,null,Active\n")
        f.write(",Nameless,NYSE,Stock,2012-01-01,2020-01-01,Delisted\n")
    rows = read_listing_csv(spark, path).collect()
    assert [r["symbol"] for r in rows] == ["NA", "ZZZ ", None]
    assert rows[0]["name"] == "Nord, Ädel & Co" and rows[0]["delistingDate"] == "null"


def test_publish_lands_messages_without_key(spark, sf001, scratch_dir):
    topic = os.path.join(scratch_dir, "topic")
    published = SJ.publish_history_messages(spark, sf001, topic_path=topic)
    landed = spark.read.parquet(topic)
    assert landed.count() == published.count()
    assert landed.where("key IS NOT NULL OR value IS NULL").count() == 0
