"""Bar versions against the current bars of the records known at a moment."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from candlewick.operators import bars as B
from candlewick.operators.versions import bar_versions, bars_as_of
from candlewick.plans import topic_jobs as T

KEYED = ("symbol string, date date, open double, high double, low double, close double, adj_close double, volume long, "
         "partition int, offset long, timestamp timestamp")


def test_only_changes_start_a_version(spark):
    day, at = date(2024, 3, 1), lambda minute: datetime(2024, 3, 2, 0, minute)
    record = lambda close, minute, partition, offset: ("A", day, 1.0, None, 1.0, close, close, 5, partition, offset, at(minute))
    rows = [record(2.0, 1, 0, 1), record(2.0, 2, 1, 0), record(3.0, 3, 0, 2), record(4.0, 3, 1, 1), record(2.0, 5, 0, 3), record(2.0, 9, 0, 4)]
    got = bar_versions(spark.createDataFrame(rows[::-1], KEYED)).orderBy("valid_from").collect()
    assert [(r.valid_from, r.valid_to, r.close) for r in got] == [(at(1), at(3), 2.0), (at(3), at(5), 4.0), (at(5), None, 2.0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_any_moment_gives_the_bars_known_then(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    versions = T.bar_versions(spark, data).cache()
    keyed = B.keyed_records(T.topic(spark, data)).drop("value").cache()
    first, last = keyed.agg(F.min("timestamp"), F.max("timestamp")).first()
    for share in (0, .3, .7, 1):
        moment = first + (last - first) * share
        known = B.newest_per_key(keyed.where(F.col("timestamp") <= F.lit(moment))).select("symbol", "date", *B.BAR_COLUMNS)
        then = bars_as_of(versions, moment)
        assert then.count() == known.count() > 0
        assert not then.exceptAll(known).take(1)
    spans = versions.where("valid_to <= valid_from").count()
    assert spans == 0
