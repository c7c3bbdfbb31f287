"""Ingest from recorded offsets: every record lands once, whatever was stopped, lost or replayed."""

from __future__ import annotations

import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from candlewick.plans import stream_jobs as J
from candlewick.plans import topic_jobs as T
from candlewick.sources.topic import publish_messages, read_topic, read_topic_stream
from candlewick.streaming import ingest as I
from candlewick.streaming import resume as R
from tests.test_streaming import _multiset, _split_topic

LOG = "batch_id long, topic string, partition int, from_offset long, until_offset long, planned_at timestamp, committed_at timestamp"
NOW = datetime(2025, 1, 1)


def decoded(spark, folder):
    rows = T.decode_full(T.topic(spark, folder), keep=["topic", "partition", "offset"])
    return T.to_table_columns(rows, keep=["topic", "partition", "offset"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lands_what_the_log_lacks(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    ends = {}
    for r in pq.read_table(os.path.join(folder, "offset_log.parquet")).to_pylist():
        if r["committed_at"] is not None:
            key = r["topic"], r["partition"]
            ends[key] = max(ends.get(key, 0), r["until_offset"])
    want = {k: n for k, n in _multiset(decoded(spark, folder)).items() if k[2] >= ends.get(k[:2], 0)}
    got = J.resumed_ingest(spark, folder)
    assert _multiset(got) == want and want
    assert got.dtypes == [tuple(c.split(" ")) for c in R.ROWS_DDL.split(", ")]


@pytest.mark.parametrize("lost", [False, True])
def test_a_stop_between_landing_and_commit_loses_and_repeats_nothing(spark, sf001, scratch_dir, monkeypatch, lost):
    landing, table = os.path.join(scratch_dir, "topic"), os.path.join(scratch_dir, "table")
    _split_topic(os.path.join(sf001, "bar_messages.parquet"), landing, 4)
    for k, name in enumerate(sorted(os.listdir(landing))):
        os.utime(os.path.join(landing, name), (k + 1, k + 1))  # files are streamed oldest first
    log = spark.createDataFrame([], LOG)
    start = lambda log, run: R.start_resumed_ingest(read_topic_stream(spark, landing, max_files_per_trigger=1), log, table,
                                                    os.path.join(scratch_dir, run), run, preview=False, available_now=True)
    commit, calls = R._record_commit, []

    def stop_at_third(session, path):
        calls.append(path)
        if len(calls) == 3:
            raise RuntimeError("stopped")
        commit(session, path)

    monkeypatch.setattr(R, "_record_commit", stop_at_third)
    with pytest.raises(Exception, match="stopped"):
        start(log, "one").awaitTermination()
    monkeypatch.undo()
    ledger = R.read_ledger(spark, table)
    assert ledger.where("committed_at IS NULL").select("batch_id").distinct().collect() == [(2,)]
    if lost:  # the checkpoint is gone; only the ledger tells where to go on
        start(ledger, "two").awaitTermination()
    else:
        start(log, "one").awaitTermination()
    assert _multiset(R.read_resumed(spark, table)) == _multiset(decoded(spark, sf001))


def test_start_offsets_for_kafka(spark):
    rows = [(1, "a", 0, 0, 5, NOW, NOW), (2, "a", 0, 5, 9, NOW, None), (0, "a", 0, 0, 3, NOW, NOW), (1, "A", 1, 0, 7, NOW, NOW), (1, "b", 1, 0, 4, NOW, NOW)]
    log = spark.createDataFrame(rows, LOG)
    assert R.kafka_start_offsets(log, {"a": 2, "b": 2}) == '{"a": {"0": 5, "1": -2}, "b": {"0": -2, "1": 4}}'


class Recorder:
    """Stands in for a session or writer and keeps the format and options it is given."""

    def __init__(self):
        self.said = {}

    read = readStream = write = property(lambda self: self)
    sparkContext = type("Context", (), {"defaultParallelism": 8})

    def format(self, name):
        self.said["format"] = name
        return self

    def option(self, key, value):
        self.said[key] = value
        return self

    def options(self, **given):
        self.said |= given
        return self

    def load(self):
        return self

    save = load


def test_kafka_options():
    servers = {"kafka.bootstrap.servers": "broker:9092", "subscribe": "daily_bars"}
    stream = read_topic_stream(Recorder(), kafka_options=servers, max_offsets_per_trigger=1000, starting_offsets='{"daily_bars": {"0": 5}}')
    assert stream.said == {"format": "kafka", **servers, "startingOffsets": '{"daily_bars": {"0": 5}}', "minPartitions": 8,
                           "failOnDataLoss": "false", "maxOffsetsPerTrigger": 1000}
    assert read_topic_stream(Recorder(), kafka_options=servers).said == {"format": "kafka", **servers, "startingOffsets": "earliest", "minPartitions": 8}
    assert read_topic(Recorder(), kafka_options=servers).said == {"format": "kafka", **servers, "startingOffsets": "earliest", "endingOffsets": "latest"}


def test_messages_are_written_to_kafka_without_a_key(spark, monkeypatch):
    recorder, sent = Recorder(), []
    frame = type(spark.range(1))
    monkeypatch.setattr(frame, "write", property(lambda self: sent.append(self) or recorder))
    publish_messages(spark.createDataFrame([(b"{}",)], "value binary"), kafka_options={"kafka.bootstrap.servers": "broker:9092"}, topic="bars")
    assert recorder.said == {"format": "kafka", "kafka.bootstrap.servers": "broker:9092"}
    assert sent[0].collect() == [(None, b"{}", "bars")]


def test_preview_shows_counts_schema_and_five_rows(spark, scratch_dir, capsys):
    good = '{"Date": "2024-01-02", "Open": 1.5, "Close": 2.5, "Volume": 7, "symbol": "ABC"}'
    records = spark.createDataFrame([(t.encode(),) for t in [good] * 6 + ["junk", '{"symbol": "ABC"}']], "value binary").coalesce(1)
    I.land_batch(records, os.path.join(scratch_dir, "rows"), title="batch 3")
    shown = capsys.readouterr().out
    assert "batch 3 records=8 corrupt=1 keyed=6" in shown
    assert " |-- adj_close: double (nullable = true)" in shown and "only showing top 5 rows" in shown
    assert shown.count("|2024-01-02|1.5 |") == 5
    assert spark.read.parquet(os.path.join(scratch_dir, "rows")).where(F.col("symbol") == "ABC").count() == 7
