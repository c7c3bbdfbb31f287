"""Streaming ingest: results equal the batch jobs, independent of batch cuts, stops and replays."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from candlewick.operators import series as S
from candlewick.plans import topic_jobs as T
from candlewick.sources.topic import read_topic_stream
from candlewick.streaming import ingest as I


def _split_topic(src: str, folder: str, parts: int) -> list[str]:
    """Copy the topic into ``parts`` files, in offset order, as a producer would land them."""
    table = pq.read_table(src).sort_by([("partition", "ascending"), ("offset", "ascending")])
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _multiset(df):
    from collections import Counter
    return Counter(tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.collect())


def _drop_last_commit(checkpoint: str) -> None:
    """Forget that the last batch was committed, so a restart replays it."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


@pytest.fixture
def staged_topic(sf001, scratch_dir):
    src = os.path.join(sf001, "bar_messages.parquet")
    staging = os.path.join(scratch_dir, "staging")
    _split_topic(src, staging, 4)
    landing = os.path.join(scratch_dir, "topic")
    os.makedirs(landing)
    return staging, landing, scratch_dir


def _land(staging, landing, names):
    for n in names:
        os.link(os.path.join(staging, n), os.path.join(landing, n))


@pytest.mark.parametrize("basic", [False, True])
def test_append_ingest_survives_stop_restart_and_replay(spark, sf001, staged_topic, basic):
    staging, landing, run = staged_topic
    names = sorted(os.listdir(staging))
    table, ckpt = os.path.join(run, "table"), os.path.join(run, "ckpt")
    _land(staging, landing, names[:2])
    q = I.start_append_ingest(read_topic_stream(spark, landing, max_files_per_trigger=1), table, ckpt,
                              basic=basic, preview=False, available_now=True)
    q.awaitTermination()
    _land(staging, landing, names[2:])
    _drop_last_commit(ckpt)
    q = I.start_append_ingest(read_topic_stream(spark, landing, max_files_per_trigger=1), table, ckpt,
                              basic=basic, preview=False, available_now=True)
    q.awaitTermination()
    got = I.read_landed(spark, table, basic=basic)
    want = T.decoded_basic(spark, sf001).drop("partition", "offset", "is_corrupt") if basic else \
        T.price_rows_from_topic(T.topic(spark, sf001))
    assert _multiset(got) == _multiset(want)


def test_upsert_and_trend_refresh_equal_batch(spark, sf001, staged_topic):
    staging, landing, run = staged_topic
    names = sorted(os.listdir(staging))
    table, ckpt, trends = os.path.join(run, "bars"), os.path.join(run, "ckpt"), os.path.join(run, "trends")
    _land(staging, landing, names[:1])
    q = I.start_bar_upsert(read_topic_stream(spark, landing, max_files_per_trigger=1), table, ckpt,
                           trend_dir=trends, available_now=True, compact_every=2)
    q.awaitTermination()
    _land(staging, landing, names[1:])
    _drop_last_commit(ckpt)
    q = I.start_bar_upsert(read_topic_stream(spark, landing, max_files_per_trigger=1), table, ckpt,
                           trend_dir=trends, available_now=True, compact_every=2)
    q.awaitTermination()
    assert os.path.isdir(os.path.join(table, "base", "upto=1")) and os.path.isdir(os.path.join(table, "base", "upto=3"))
    batch_bars = T.topic_bars(spark, sf001)
    assert _multiset(I.current_bars(spark, table)) == _multiset(batch_bars.select(*I.UPSERT_COLUMNS))
    assert _multiset(I.current_trends(spark, trends)) == _multiset(S.trend_signals(batch_bars))
    quarantined = I.quarantined(spark, table).select("partition", "offset", "reason")
    batch_quarantine = T.corrupt_messages(spark, sf001, quarantine_dir=os.path.join(run, "q"))
    assert _multiset(quarantined) == _multiset(batch_quarantine.select("partition", "offset", "reason"))


def test_backfill_rerun_replaces(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "price_rows")
    first = T.backfill(spark, sf001, out).count()
    second = T.backfill(spark, sf001, out).count()
    assert first == second == pq.read_metadata(os.path.join(sf001, "bar_messages.parquet")).num_rows


def test_only_records_without_a_bar_are_held_with_their_text(spark, sf001):
    held = I.record_outcomes(T.topic(spark, sf001))
    assert held.where("keyed AND value IS NOT NULL").isEmpty() and not held.where("NOT keyed AND value IS NOT NULL").isEmpty()


def test_a_batch_is_held_as_one_row_for_each_bar_and_each_record_without_one(spark):
    # Messages made up for this test: one bar sent three times, text that is no message sent twice.
    bar = '{"Date": "2024-01-02", "Close": %d.0, "symbol": "AAA"}'
    texts = [bar % 1, "not a message", bar % 2, "not a message", bar % 3, None]
    topic = spark.createDataFrame([(0, k, text and text.encode()) for k, text in enumerate(texts)], "partition int, offset bigint, value binary")
    held = I.record_outcomes(topic.selectExpr("*", "timestamp'2024-01-03 00:00:00' AS timestamp")).collect()
    assert sorted((r.src_offset, r.keyed, r.close, r.value and bytes(r.value)) for r in held) == [
        (1, False, None, b"not a message"), (3, False, None, b"not a message"), (4, True, 3.0, None), (5, False, None, None)]


def test_a_single_landed_file_is_streamed_whatever_scheme_its_path_has(spark, scratch_dir):
    records = pa.table({"value": [b"{}", None], "offset": pa.array([1, 2], pa.int64())})
    pq.write_table(records, f"{scratch_dir}/topic.parquet")
    stream = read_topic_stream(spark, f"file://{scratch_dir}/topic.parquet")
    I.start_append_ingest(stream, f"{scratch_dir}/table", f"{scratch_dir}/ckpt", preview=False, available_now=True).awaitTermination()
    assert I.read_landed(spark, f"{scratch_dir}/table").count() == 2
