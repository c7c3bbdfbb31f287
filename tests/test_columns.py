"""Header normalisation and landed history CSV files (made-up rows)."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from candlewick.functions.columns import canonical_name, normalize_columns
from candlewick.sources.tables import read_history_csv


def test_canonical_names():
    assert canonical_name("Adj Close") == "adj_close"
    assert canonical_name("('Close', 'AAPL')") == "close"
    assert canonical_name("('Date', '')") == "date"
    assert canonical_name("Volume") == "volume"


def test_normalize_columns_rejects_collisions(spark):
    with pytest.raises(ValueError):
        normalize_columns(spark.createDataFrame([(1, 2)], "Close int, close int"))


def test_read_history_csv(spark, scratch_dir):
    path = os.path.join(scratch_dir, "hist.csv")
    with open(path, "w") as f:
        f.write("\"('Date', '')\",\"('Open', 'ZZZ')\",\"('High', 'ZZZ')\",\"('Low', 'ZZZ')\",\"('Close', 'ZZZ')\","
                "\"('Volume', 'ZZZ')\"\n")
        f.write("2024-01-02 00:00:00,1.5,2.0,1.0,1.75,100\n")
    rows = read_history_csv(spark, path, symbol="ZZZ").collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["date"] == dt.datetime(2024, 1, 2) and r["close"] == 1.75 and r["adj_close"] is None
    assert r["volume"] == 100 and r["symbol"] == "ZZZ"
