"""Recovering bars from messages that are not the JSON the ingest decodes; messages are made up."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import date

import pytest

from candlewick.operators.recovery import json_of_python, recovered_bars
from candlewick.plans import topic_jobs as T

DAY = date(2024, 1, 2)
CASES = {
    """{'Date': Timestamp('2024-01-02 00:00:00'), 'Open': 1.5, 'Volume': 7, 'symbol': 'ABC'}""": ("ABC", 1.5, None, 7),
    """{('Date', ''): Timestamp('2024-01-02 00:00:00'), ('Open', 'ABC'): nan, ('Adj Close', 'ABC'): 2, ('symbol', ''): 'A"B'}""": ('A"B', None, 2.0, None),
    """ { 'symbol' : 'ABC' , 'adj_close' : -2.5 , 'DATE' : '2024-01-02' , 'open' : None , }\n""": ("ABC", None, -2.5, None),
    '{"symbol": "ABC", "date": "2024-01-02T00:00", "OPEN": 3, "Adj_Close": 4.5, "volume": 8, "more": {"Open": 9}}': ("ABC", 3.0, 4.5, 8),
    '{"Symbol": "ABC", "date": "2024-01-02", "open": "3", "volume": 8.0, "adj close": NaN}': ("ABC", None, None, None),  # wrongly typed values
    """{'symbol': 'ABC', 'Date': Timestamp('2024-01-02'), 'Open': '3', 'Volume': 8.0, 'Adj Close': 1}""": ("ABC", None, 1.0, None),
    """{'symbol': 'É\\'s', 'Date': Timestamp('2024-01-02')}""": ("É's", None, None, None),
    """{'symbol': 'ABC', 'Date': Timestamp('2024-01-02')} {}""": None,
    """{'symbol': 'ABC', 'Date': Timestamp('2024-01-02'), 'Open': 1 + 1}""": None,
    """{'symbol': 'ABC', 'Date': open('2024-01-02')}""": None,
    """{'symbol': 'ABC', 'Date': '2 January'}""": None,
    """{'symbol': None, 'Date': Timestamp('2024-01-02')}""": None,
    """﻿{"symbol": "ABC", "date": "2024-01-02"}""": None,
    """[{'symbol': 'ABC', 'Date': Timestamp('2024-01-02')}]""": None,
    "junk " * 5000: None, "(" * 5000: None, "": None, None: None,
}


def test_each_spelling(spark):
    rows = [(0, k, text) for k, text in enumerate(CASES)]
    got = {r.offset: r for r in recovered_bars(spark.createDataFrame(rows, "partition int, offset long, text string")).collect()}
    assert {k: None if w is None else (DAY, *w) for k, w in enumerate(CASES.values())} == {
        k: (r.date, r.symbol, r.open, r.adj_close, r.volume) if (r := got.get(k)) else None for k in range(len(CASES))}


def plain(text: str):
    """A message of the made-up tables evaluated as Python, where names of JSON and timestamps are defined."""
    names = {"Timestamp": lambda t: t, "nan": math.nan, "NaN": math.nan, "null": None, "true": True, "false": False, "__builtins__": {}}
    try:
        found = eval(text, names)
    except Exception:
        return None
    if not isinstance(found, dict):
        return None
    found = {(k[0] if isinstance(k, tuple) else k).lower().replace("adj_close", "adj close"): v for k, v in found.items()}
    day = str(found.get("date"))[:10]
    number = lambda v: float(v) if isinstance(v, (int, float)) and v == v else None
    if not isinstance(found.get("symbol"), str) or len(day) != 10 or day[4] != "-":
        return None
    volume = found.get("volume")
    return (found["symbol"], date.fromisoformat(day), *[number(found.get(c)) for c in ("open", "high", "low", "close", "adj close")],
            volume if isinstance(volume, int) else None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repairs_are_added_once_and_the_rest_stays_in_quarantine(spark, data_root, folder, scratch_dir):
    folder = os.path.join(data_root, folder)
    unusable = {(r.partition, r.offset): r.text for r in T.corrupt_messages(spark, folder).collect()}
    want = {k: bar for k, text in unusable.items() if text and (bar := plain(text))}
    assert want
    for _ in range(2):
        repairs = T.recover_messages(spark, folder, repair_dir=scratch_dir)
        assert Counter(tuple(r) for r in repairs.collect()) == Counter((*k, *bar) for k, bar in want.items())
    left = spark.read.parquet(f"{scratch_dir}/quarantine").collect()
    assert {(r.partition, r.offset) for r in left} == unusable.keys() - want.keys()


def test_deep_and_foreign_text_is_refused():
    assert json_of_python("{'a': " + "[" * 3000 + "]" * 3000 + "}") is None
    assert json_of_python("{**{'a': 1}}") is None and json_of_python("{'a': b'x'}") is None and json_of_python("{'a\x00': 1}") is None
