"""Near-duplicate detection by SimHash fingerprints, compared bit plane by bit plane."""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.batches import in_slices
from candlewick.llm.components import connected_components, join_hot
from candlewick.workspace import ship_package, written

ONES = np.uint64(0xFFFFFFFFFFFFFFFF)
BUCKET_ROWS = 4096
BLOCK_ROWS = 512


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text's word shingles (A-Z lower-cased, repeats included); no words give 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    digest, width = xxhash.xxh64_digest, min(shingle_words, len(words))
    hashes = b"".join([digest(joined[a:b - 1], 42) for a, b in zip([0, *ends], ends[width - 1:])])
    n = len(hashes) // 8
    counts = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):  # in slices, so that a very long text needs little memory
        part = np.frombuffer(hashes, np.uint8, min(n - at, 1 << 16) * 8, at * 8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


def within(prints: np.ndarray, radius: int) -> np.ndarray:
    """Which fingerprints differ in at most ``radius`` bits: row i has bit j (little-endian uint64 lanes) set if i and j do.

    The bits are stored vertically: a plane holds one bit position of all fingerprints, 64 to a word. For
    every row, the planes it differs in are added to carry-save counters, which count 64 distances at
    once; a row's block is abandoned as soon as its distance from all others exceeds the radius.
    """
    n = len(prints)
    lanes = -(-n // 64)
    bits = np.unpackbits(prints.astype(">u8").view(np.uint8).reshape(n, 8), axis=1)
    padded = np.zeros((lanes * 64, 64), np.uint8)
    padded[:n] = bits
    planes = np.packbits(padded.T.copy(), axis=1, bitorder="little").view("<u8").astype(np.uint64)
    valid = np.packbits(np.arange(lanes * 64) < n, bitorder="little").view("<u8").astype(np.uint64)
    place = np.arange(n)
    out = np.zeros((n, lanes), np.uint64)
    out[place, place >> 6] = np.uint64(1) << (place & 63).astype(np.uint64)  # every fingerprint is near itself
    step = max(1, (1 << 16) // lanes)
    for start in range(0, n, step):
        rows = place[start:start + step]
        own = np.where(bits[rows], ONES, np.uint64(0))
        counters = [np.zeros((len(rows), lanes), np.uint64) for _ in range((radius + 1).bit_length())]
        far = np.zeros((len(rows), lanes), np.uint64)
        for k in range(64):
            carry = planes[k] ^ own[:, k, None]
            for counter in counters:
                counter ^= carry  # what was 1 and is now 0 carries over
                carry &= ~counter
            far |= carry
            if k % 16 == 15:
                near = ~(far | _exceeds(counters, radius)) & valid
                going = (near != out[rows]).any(axis=1)
                rows, own, far, near = rows[going], own[going], far[going], near[going]
                counters = [counter[going] for counter in counters]
                if not len(rows):
                    break
        else:
            out[rows] = near
    return out


def _exceeds(counters: list[np.ndarray], radius: int) -> np.ndarray:
    """Lanes whose count is above ``radius``, compared from the highest bit down."""
    above, equal = np.zeros_like(counters[0]), np.full_like(counters[0], ONES)
    for k in reversed(range(len(counters))):
        if radius >> k & 1:
            equal &= counters[k]
        else:
            above |= equal & counters[k]
            equal &= ~counters[k]
    return above


def stars(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """(fingerprint, least fingerprint of its group) for all linked ones; a group's links are walked, never listed in pairs."""
    near = within(prints, radius)
    linked = np.flatnonzero(np.bitwise_count(near).sum(axis=1) > 1)
    if not len(linked):
        return []
    waiting = np.zeros(near.shape[1] * 64, bool)
    waiting[linked] = True
    open_lanes = np.packbits(waiting, bitorder="little").view("<u8").astype(np.uint64)
    found = []
    for first in linked[np.argsort(prints[linked])]:
        if not open_lanes[first >> 6] >> np.uint64(first & 63) & np.uint64(1):
            continue
        wave = np.array([first])
        open_lanes[first >> 6] &= ~(np.uint64(1) << np.uint64(first & 63))
        while len(wave):
            reached = np.bitwise_or.reduce(near[wave], axis=0) & open_lanes
            open_lanes &= ~reached
            wave = np.flatnonzero(np.unpackbits(reached.astype("<u8").view(np.uint8), bitorder="little"))
            found += [(int(prints[i]), int(prints[first])) for i in wave]
    return found


def _link_buckets(radius: int):
    """Compare sorted (bucket, print) rows: small buckets are packed into one block, a large bucket is a block of its own."""
    def link(frames):
        rest = pd.DataFrame({"bucket": [], "print": []}, dtype="int64")
        for frame in frames:
            rest = pd.concat([rest, frame]) if len(rest) else frame
            buckets, prints = rest["bucket"].to_numpy(), rest["print"].to_numpy()
            starts = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]])
            yield from blocks(prints[:starts[-1]], starts)
            rest = rest.iloc[starts[-1]:]  # the last bucket may go on in the next batch
        if len(rest) > 1:
            yield from blocks(rest["print"].to_numpy(), np.array([0]))

    def blocks(prints, starts):
        ends, at = [*starts[1:], len(prints)], 0
        for end in ends:
            if end <= len(prints) and (end - at >= BLOCK_ROWS or end == len(prints)) and end > at:
                pairs = stars(np.unique(prints[at:end]).view(np.uint64), radius)
                if pairs:
                    yield pd.DataFrame(np.array(pairs, np.uint64).view(np.int64), columns=["a", "b"])
                at = end

    return link


def near_links(prints: DataFrame, radius: int = 2, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links (a long, b long) that join all of ``prints`` (distinct longs in column ``print``) within ``radius`` bits.

    Fingerprints are cut into radius + 2 parts. Two that differ in at most ``radius`` bits agree in two of
    them at least, so only those that agree in some two parts are compared. A bucket of more than
    ``bucket_rows`` rows is dealt into pieces, and every two pieces meet in a task of their own.
    """
    ship_package(prints.sparkSession)
    parts = radius + 2
    edges = [64 * k // parts for k in range(parts + 1)]
    part = lambda k: F.shiftrightunsigned("print", edges[k]).bitwiseAND(F.lit((1 << (edges[k + 1] - edges[k])) - 1))
    keys = F.array(*[F.xxhash64(F.lit(k), part(x), part(y)) for k, (x, y) in enumerate(combinations(range(parts), 2))])
    keyed = prints.select(F.explode(keys).alias("key"), "print")
    large = keyed.groupBy("key").count().where(F.col("count") > bucket_rows)
    pieces = F.coalesce(F.ceil(F.col("count") / bucket_rows), F.lit(1)).cast("int")
    placed = join_hot(keyed, large, ["key"], "left").select("key", "print", pieces.alias("pieces"))
    own = F.pmod(F.xxhash64("print"), F.col("pieces"))
    meets = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    placed = placed.select("key", "print", own.alias("own"), meets.alias("other"))
    bucket = F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))
    dealt = placed.select(bucket.alias("bucket"), "print").repartition("bucket").sortWithinPartitions("bucket")
    return dealt.mapInPandas(_link_buckets(radius), "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    radius: int = 2) -> DataFrame:
    """One row per row of ``docs``: (id, fingerprint string, component_id), where a component holds all documents
    that links of at most ``radius`` differing bits connect, and is named by its smallest id.

    A null or blank text has fingerprint 0 and links like any other; equal texts always share a component;
    an empty table gives an empty result; null ids never name a component that has another id. Other
    columns of ``docs`` are ignored.
    """
    digits = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return _grouped(docs, id_col, text_col, shingle_words, radius).select(
        F.col("id").alias(id_col), digits.alias("fingerprint"), F.col("first.id").alias("component_id"))


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """(id, hash of the text, print, first) of every row, where ``first`` has the smallest id of the row's component and,
    of the texts with that id, the smallest hash."""
    ship_package(docs.sparkSession)
    kind = dict(docs.dtypes)[id_col]

    def prints(batches):
        for batch in in_slices(batches):
            values = np.array([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(values.view(np.int64))], names=["id", "hash", "print"])

    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), F.xxhash64(text_col).alias("_hash"))
    rows = written(texts.mapInArrow(prints, f"id {kind}, hash long, print long"), "fingerprints")
    order = F.struct(F.col("id").isNull().alias("unnamed"), "id", "hash")
    distinct = written(rows.groupBy("print").agg(F.min(order).alias("least")), "fingerprints")
    roots = connected_components(near_links(distinct.select("print"), radius)).withColumnRenamed("node", "print")
    rooted = distinct.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    rooted = written(rooted, "fingerprints")
    named = join_hot(rooted, rooted.groupBy("root").agg(F.min("least").alias("first")), ["root"]).select("print", "first")
    return join_hot(rows, named, ["print"]).select("id", "hash", "print", "first")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One document of each component, with all its columns: the one with the smallest id, or any if none has an id.

    Rows are told apart by id and text, so those that repeat both stay or go together.
    """
    found = _grouped(docs, id_col, text_col, **options)
    stays = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("hash") == F.col("first.hash"))
    gone = written(found.where(~stays).select(F.col("id").alias("_id"), F.col("hash").alias("_hash")).distinct(), "near_duplicates")
    same = docs[id_col].eqNullSafe(gone["_id"]) & (F.xxhash64(docs[text_col]) == gone["_hash"])
    return docs.join(gone, same, "left_anti")
