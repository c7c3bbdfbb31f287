"""Downloaded histories: one basis for adjusted closes, monthly storage, and naming bars by their prices."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from datetime import date, timezone

import pytest
from pyspark.sql import functions as F

from candlewick.operators import history as H
from candlewick.plans import price_jobs as P
from candlewick.plans import screen_jobs as SJ
from candlewick.plans import topic_jobs as T
from candlewick.sources.tables import read_table

BARS = ["open", "high", "low", "close", "adj_close", "volume"]


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def resolved(rows):
    """The latest download's values of every symbol and day."""
    best = {}
    for r in rows:
        key, rank = (r.symbol, r.date.date()), (r.downloaded_at, r.download_id)
        if key not in best or rank > best[key][0]:
            best[key] = rank, tuple(None if isinstance(v, float) and math.isnan(v) else v for v in (r[c] for c in BARS))
    return {k: v for k, (_, v) in best.items()}


def test_scaling_one_download_changes_no_adjusted_close(spark, folder):
    files = read_table(spark, folder, "history_files")
    plain = {(r.symbol, r.date): r for r in H.adjusted_history(files).collect()}
    some = files.agg(F.max("download_id")).first()[0]
    scaled = files.withColumn("adj_close", F.when(F.col("download_id") == some, F.col("adj_close") * 7).otherwise(F.col("adj_close")))
    newest = {s: max(d for t, d in plain if t == s) for s, _ in plain}
    for r in H.adjusted_history(scaled).collect():
        before = plain[r.symbol, r.date]
        assert r.linked == before.linked and (r.adj_close is None) == (before.close is None)
        assert r.adj_close is None or math.isclose(r.adj_close, before.adj_close, rel_tol=1e-9)
        assert r.date < newest[r.symbol] or r.adj_close == r.close


def test_a_load_replaces_only_months_that_change(spark, folder, scratch_dir):
    rows = read_table(spark, folder, "history_files").collect()
    days = [r.downloaded_at.astimezone(timezone.utc).date() for r in rows]
    old, new = resolved([r for r, d in zip(rows, days) if d < max(days)]), resolved(rows)
    want = defaultdict(lambda: [0, 0, 0])
    for (symbol, day), values in new.items():
        counts = want[day.replace(day=1)]
        counts[0] += 1
        counts[1] += (symbol, day) not in old
        counts[2] += (symbol, day) in old and old[symbol, day] != values
    table = os.path.join(scratch_dir, "bars")
    report = SJ.history_table_update(spark, folder, table)
    assert report.columns == ["month", "bars", "added", "changed"]
    assert {r[0]: list(r)[1:] for r in report.collect()} == want
    stored = lambda: {(r.symbol, r.date): tuple(r[c] for c in BARS) for r in H.read_history(spark, table).collect()}
    files = lambda: {os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns for at, _, names in os.walk(table) for name in names if name.startswith("part-")}
    assert stored() == new
    before = files()
    again = H.load_downloads(read_table(spark, folder, "history_files"), table)
    assert again.where("added + changed > 0").isEmpty() and files() == before
    restated = read_table(spark, folder, "history_files").limit(1).withColumn("open", F.lit(0.25)).withColumn("download_id", F.lit(2**60)).withColumn("downloaded_at", F.lit("2090-01-01").cast("timestamp"))
    month = f"month={restated.first().date.date().replace(day=1)}"
    assert [tuple(r)[2:] for r in H.load_downloads(restated, table).where("added + changed > 0").collect()] == [(0, 1)]
    kept = {name for name in files() if month not in name}
    assert kept == {name for name in before if month not in name} < before.keys() and len(stored()) == len(new)


def test_a_range_opens_only_its_months(spark, sf001, scratch_dir):
    table = os.path.join(scratch_dir, "bars")
    SJ.history_table_update(spark, sf001, table)
    start, end = date(2024, 2, 10), date(2024, 4, 5)
    found = H.read_history(spark, table, start, end)
    months = {os.path.basename(os.path.dirname(name)) for name in found.select(F.input_file_name()).distinct().toPandas().iloc[:, 0]}
    assert months == {"month=2024-02-01", "month=2024-03-01", "month=2024-04-01"}
    assert "PartitionFilters: [isnotnull(month" in found._jdf.queryExecution().toString()
    everything = SJ.history_bars(spark, sf001).where(F.col("date").between("2024-02-10", "2024-04-04"))
    assert Counter(map(tuple, found.select("symbol", "date", "close").collect())) == Counter(map(tuple, everything.select("symbol", "date", "close").collect()))


def test_unnamed_bars_get_the_only_symbol_with_their_prices(spark, folder, scratch_dir):
    prices = ["open", "high", "low", "close"]
    symbols = defaultdict(set)
    for bars in (P.price_table_bars(spark, folder), T.topic_bars(spark, folder)):
        for r in bars.collect():
            symbols[(r.date, *[r[c] for c in prices])].add(r.symbol)
    unnamed = Counter()
    for r in read_table(spark, folder, "price_rows").where("symbol IS NULL").collect():
        values = [r[c] for c in prices]
        if r.date and len(r.date) >= 10 and all(v is not None and v == v for v in values):
            unnamed[(date.fromisoformat(r.date[:10]), *values)] += 1
    assert unnamed
    want = {k: (n, len(symbols[k]), min(symbols[k]) if len(symbols[k]) == 1 else None) for k, n in unnamed.items()}
    for _ in range(2):
        found = T.identified_bars(spark, folder, scratch_dir)
        assert {tuple(r)[:5]: tuple(r)[5:] for r in found.collect()} == want
    added = spark.read.parquet(f"{scratch_dir}/price_rows")
    assert added.dtypes == [(n, t) for n, t in read_table(spark, folder, "price_rows").dtypes]
    assert Counter((r.symbol, r.date) for r in added.collect()) == Counter((s, str(k[0])) for k, (_, _, s) in want.items() if s)
