"""Similarity digests of whole texts from their most improbable features.

Every window of ``WINDOW`` bytes is ranked by its collision entropy: the fewer equal pairs of bytes it
has, the rarer it is, and a hash of its content decides between equals. A window that outranks all
others that begin within ``WINDOW - 1`` bytes of it is a feature. Features go into Bloom filters of 2,048 bits; a
filter that has ``FILTER_FEATURES`` is closed and the next one is chained to it. Which windows are
chosen depends only on the bytes around them, so texts that share passages share features.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.workspace import ship_package

WINDOW = 16
FILTER_BITS = 2048
FILTER_FEATURES = 160
SLICE = 1 << 19
_BYTES = np.random.default_rng(11).integers(0, 2 ** 63, 256, np.uint64)
_LAST = np.uint64(0xFFFFFFFFFFFFFFFF)


def _ranks(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rank (lowest is rarest) and content hash of every window of ``data``."""
    n = len(data) - WINDOW + 1
    before, after = np.zeros(len(data), np.int16), np.zeros(len(data), np.int16)
    for gap in range(1, WINDOW):
        same = data[gap:] == data[:-gap]
        before[gap:] += same
        after[:-gap] += same
    # Moving on by a byte loses the first byte's pairs and gains the new one's.
    pairs = np.zeros(n, np.int64)
    first = data[:WINDOW]
    pairs[0] = (np.bincount(first) * (np.bincount(first) - 1) // 2).sum()
    pairs[1:] = before[WINDOW:].astype(np.int64) - after[:n - 1]
    pairs = pairs.cumsum().astype(np.uint64)
    content, width = _BYTES[data], 1
    while width < WINDOW:
        content = content[:-width] * np.uint64(0x9E3779B97F4A7C15 + 2 * width) + (content[width:] ^ (content[width:] >> np.uint64(29)))
        width *= 2
    content ^= content >> np.uint64(32)
    return pairs << np.uint64(56) | content >> np.uint64(8), content


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(text number, content hash) of all features, in order; a text shorter than a window is one feature."""
    padded = [t.ljust(WINDOW, b"\0") for t in texts]
    data = np.frombuffer(b"".join(padded), np.uint8)
    ends = np.cumsum([len(t) for t in padded])
    reach = WINDOW - 1
    owners, hashes = [], []
    for start in range(0, len(data) - reach, SLICE):
        low, high = max(0, start - reach), min(len(data), start + SLICE + reach + WINDOW)
        rank, content = _ranks(data[low:high])
        place = np.arange(low, low + len(rank))
        owner = np.searchsorted(ends, place, side="right")
        rank[place + WINDOW > ends[owner]] = _LAST  # windows that reach into the next text
        least, width = np.r_[np.full(reach, _LAST), rank, np.full(reach, _LAST)], 1
        while width < WINDOW:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[:len(rank)], least[reach:reach + len(rank)])
        chosen = (rank == least) & (rank != _LAST) & (place >= start) & (place < start + SLICE)
        owners.append(owner[chosen])
        hashes.append(content[chosen])
    return np.concatenate(owners), np.concatenate(hashes)


def digests(texts: list[bytes]) -> list[bytes]:
    """The chained Bloom filters of each text, as bytes."""
    if not texts:
        return []
    owner, content = features(texts)
    counts = np.bincount(owner, minlength=len(texts))
    filters = -(-counts // FILTER_FEATURES)
    first = np.r_[0, filters.cumsum()]
    order = np.arange(len(owner)) - np.repeat(np.r_[0, counts.cumsum()[:-1]], counts)
    chain = first[owner] + order // FILTER_FEATURES
    bits = np.zeros((int(first[-1]), FILTER_BITS), np.uint8)
    mixed = content * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    for k in range(5):
        bits[chain, (mixed >> np.uint64(11 * k) & np.uint64(FILTER_BITS - 1)).astype(np.int64)] = 1
    packed = np.packbits(bits, axis=1)
    return [packed[a:b].tobytes() for a, b in zip(first, first[1:])]


def likeness(one: bytes, two: bytes) -> float:
    """Overlap of two digests from 0 (no more than chance) to 1 (all features of the smaller one are in the other)."""
    a, b = sorted((np.frombuffer(x, np.uint64).reshape(-1, FILTER_BITS // 64) for x in (one, two)), key=len)
    ones_a, ones_b = np.bitwise_count(a).sum(axis=1, dtype=np.int64), np.bitwise_count(b).sum(axis=1, dtype=np.int64)
    total = 0.0
    for row, ones in zip(a, ones_a):
        shared = np.bitwise_count(b & row).sum(axis=1, dtype=np.int64)
        chance = ones * ones_b / FILTER_BITS
        best = ((shared - chance) / np.maximum(np.minimum(ones, ones_b) - chance, 1e-9)).max()
        total += ones * min(1.0, max(0.0, float(best)))
    return total / float(ones_a.sum())


def _below(values: list[int], value: Column) -> Column:
    """How many of the sorted ``values`` are below ``value``, by binary search."""
    steps = max(1, len(values).bit_length())
    padded = F.lit(values + [2 ** 63 - 1] * (2 ** steps - len(values)))
    found = F.lit(0)
    return F.aggregate(F.lit([1 << k for k in reversed(range(steps))]), found,
                       lambda at, step: F.when(F.get(padded, at + step - 1) < value, at + step).otherwise(at))


def with_next(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows (bucket, guest, id, text), dealt and sorted so that the row after each one, in ascending order of a whole-number
    id, follows it in the same bucket. A bucket ends with a guest, the first row of the next one; the last bucket's is the very first row.

    Only the limits of the buckets, a few numbers for each shuffle partition, pass through the driver.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.agg(F.percentile_approx("id", [k / buckets for k in range(1, buckets)], 100 * buckets)).first()[0] or []
    bucket = F.coalesce(_below(sorted(set(cuts)), F.col("id")), F.lit(0))
    firsts = {r[0]: r[1] for r in rows.groupBy(bucket.alias("bucket")).agg(F.min(F.coalesce("id", F.lit(-2 ** 63)))).collect()}
    if not firsts:
        return rows.select(F.lit(0).alias("bucket"), F.lit(False).alias("guest"), "id", "text")
    present = sorted(firsts)
    before = {b: present[k - 1] for k, b in enumerate(present)}
    known = range(present[-1] + 1)
    is_first = F.coalesce("id", F.lit(-2 ** 63)) == F.get(F.lit([firsts.get(b, 0) for b in known]), F.col("bucket"))
    own = F.struct(F.col("bucket").alias("bucket"), F.lit(False).alias("guest"))
    visit = F.struct(F.get(F.lit([before.get(b, 0) for b in known]), F.col("bucket")).alias("bucket"), F.lit(True).alias("guest"))
    placed = rows.withColumn("bucket", bucket)
    placed = placed.select(F.explode(F.when(is_first, F.array(own, visit)).otherwise(F.array(own))).alias("to"), "id", "text")
    return placed.select("to.bucket", "to.guest", "id", "text").repartition("bucket").sortWithinPartitions("bucket", "guest", "id", "text")


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the beginning of ``following``."""
    quarter = len(text) // 4
    return text[:len(text) - quarter] + following[:quarter]


def digest_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Digest of every text and, as a measure of its strength, of an edited copy whose last quarter comes from the next document.

    Returns (id long, n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary,
    near_edited double, near_next double): the last two are the likeness of a text's digest to that of its
    edited copy and of the next document by ascending id (after the last comes the first). A null text is
    empty; equal texts have equal digests; rows that share an id are ordered by text; null ids come first.
    An empty table gives an empty result; other columns of ``docs`` are ignored.
    """
    ship_package(docs.sparkSession)

    def digest(frames):
        held = None
        for frame in frames:
            rows, size = [], 0
            for bucket, guest, doc, text in frame.itertuples(index=False):
                if held and held[0] == bucket:
                    rows.append((held[1], held[2], text))
                    size += len(text)
                    if size > SLICE:
                        yield compared(rows)
                        rows, size = [], 0
                held = None if guest else (bucket, doc, text)
            if rows:
                yield compared(rows)

    def compared(rows):
        ids, texts, following = zip(*rows)
        changed = [edited(a, b).encode() for a, b in zip(texts, following)]
        # Each text but the first is the one that follows the text before it, unless a bucket ends there.
        after = [k + 1 if k + 1 < len(rows) and texts[k + 1] is following[k] else None for k in range(len(rows))]
        extra = [following[k].encode() for k, a in enumerate(after) if a is None]
        found = digests([t.encode() for t in texts] + changed + extra)
        own, new, rest = found[:len(rows)], found[len(rows):2 * len(rows)], iter(found[2 * len(rows):])
        nexts = [next(rest) if a is None else own[a] for a in after]
        return pd.DataFrame({
            id_col: pd.array(ids, "Int64") if None in ids or any(i != i for i in ids) else ids, "n_chars": [len(t) for t in texts],
            "edited_sha256": [hashlib.sha256(t).hexdigest() for t in changed], "fingerprint": own, "edited_fingerprint": new,
            "near_edited": [likeness(a, b) for a, b in zip(own, new)], "near_next": [likeness(a, b) for a, b in zip(own, nexts)]})

    return with_next(docs, id_col, text_col).mapInPandas(
        digest, f"`{id_col}` long, n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double")
