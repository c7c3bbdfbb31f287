"""Plans that must stay cheap at scale: rows are cut before they are shuffled, and old files are not opened."""

from __future__ import annotations

import math
import os
import re

import numpy as np
import pytest

from candlewick.operators import forest as FO
from candlewick.plans import price_jobs as P
from candlewick.plans import screen_jobs as SJ
from candlewick.streaming import ingest as I


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_forest_rows_are_cut_before_the_shuffle_and_spread_after_it(spark, sf001):
    steps = re.findall(r"WindowGroupLimit \[_at.*?(Partial|Final)|(REPARTITION_BY_NUM)|Exchange hashpartitioning\((_at)", plan_of(P.forest_features(spark, sf001)))
    assert ["".join(s) for s in steps] == ["REPARTITION_BY_NUM", "Final", "_at", "Partial"]


def test_request_bars_are_cut_within_their_payload(spark, sf001):
    assert "Window" not in plan_of(SJ.request_ohlc_series(spark, sf001))


def test_only_deltas_after_the_snapshot_are_opened(spark, scratch_dir):
    rows = lambda symbol: spark.createDataFrame([(symbol, None, "Up", 1.0)], "symbol string, date date, trend string, close double")
    for batch in range(3):
        rows(f"S{batch}").write.parquet(f"{scratch_dir}/batch={batch}")
    new = I.read_batches_after(spark, scratch_dir, 1, I.TREND_DDL)
    assert {os.path.basename(os.path.dirname(f)) for f in new.inputFiles()} == {"batch=2"}
    assert [tuple(r) for r in new.collect()] == [("S2", None, 1.0, "Up", 2)]
    assert I.read_batches_after(spark, scratch_dir, 2, I.TREND_DDL) is None


def test_bars_are_merged_only_where_several_batches_hold_them(spark, scratch_dir):
    for batch in range(2):
        row = spark.sql(f"SELECT 'AAA' symbol, DATE'2024-01-02' date, {batch}D close, {batch}L src_offset, 7 bucket")
        (row.selectExpr("*", "1D open", "1D high", "1D low", "1D adj_close", "1L volume", "0 src_partition", "TIMESTAMP'2024-01-03 00:00:00' src_ts")
         .write.partitionBy("bucket").parquet(f"{scratch_dir}/delta/batch={batch}"))
        bars = I.current_bars(spark, scratch_dir)
        assert ("Exchange" in plan_of(bars)) == (batch > 0)
        assert [(r.symbol, r.close, r.src_offset) for r in bars.collect()] == [("AAA", batch, batch)]


def test_a_table_keeps_its_number_of_buckets(spark, scratch_dir):
    assert [I._bucket_count(spark, scratch_dir, n) for n in (16, 64)] == [16, 16]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pooled_model_on_seen_and_unseen_days(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    got = {r.part: r for r in P.pooled_holdout(spark, data).collect()}
    rows = P.forest_features(spark, data).toPandas()
    days = np.sort(rows["date"].unique())
    unseen = (rows["date"] >= days[-math.ceil(len(days) / 5)]).to_numpy()
    x = rows[list(FO.FEATURES)].to_numpy(float)
    x = np.column_stack([np.ones(len(x)), x / np.abs(x).max(axis=0)])
    y = rows["close"].to_numpy(float)
    fit = np.linalg.lstsq(x[~unseen], y[~unseen], rcond=None)[0]
    for part, chosen in (("train", ~unseen), ("test", unseen)):
        error = y[chosen] - x[chosen] @ fit
        want = 1 - (error @ error) / ((y[chosen] - y[chosen].mean()) ** 2).sum()
        assert got[part].n == chosen.sum() and abs(got[part].r2 - want) < 1e-6
