"""The command-line runner."""

from __future__ import annotations

import os

from candlewick.__main__ import jobs, main


def test_lists_jobs_including_streaming(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    for name in ("trend_signals", "decoded_full", "stream_upsert_bars", "request_linear_forecast"):
        assert name in out
    assert "price_bars" in jobs()


def test_runs_a_job_and_writes_it(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "trend")
    assert main(["trend_signals", "--data", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["symbol", "date", "close", "trend"]
