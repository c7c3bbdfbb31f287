"""Ranked lexical search: the best-scoring documents for every query, over all documents.

Documents are dealt into blocks. In each, the grid of terms by documents is kept as a k²-treap: a quadtree
with only its non-empty cells, each holding the largest impact below it. A query walks down from the root
with one path for every term it has. The paths share their range of documents, and the sum of their weighted
maxima bounds every score in it, so ranges that cannot reach the best documents found so far are never opened.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from heapq import nsmallest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.batches import in_slices
from candlewick.workspace import ship_package, written

SCALE = 1_000_000_000
BLOCK_ENTRIES = 2_000_000  # of the grid, about 50 MB
QUERY_BLOCK = 10_000
WIDTH = 64  # ranges of documents opened at a time, the most promising first

#: A-Z in lower case; other ASCII characters but letters and digits part the terms.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a whole text in order, as UTF-8."""
    return (text or "").encode().translate(_FOLD).split()


#: Which of a cell's children comes where: for a mask of those that are there, how many stand before each.
_RANK = np.array([[bin(mask & (1 << q) - 1).count("1") for q in range(4)] for mask in range(16)])


@dataclass
class Treap:
    """Levels from the root to the single cells. The children of a cell lie together on the next level, from its ``starts``; its
    ``masks`` tells which of the four exist: 2 stands for the later half of the terms, 1 for that of the documents."""

    bits: int
    maxima: list[np.ndarray]
    masks: list[np.ndarray]
    starts: list[np.ndarray]

    @classmethod
    def of(cls, terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray, size: int) -> Treap:
        """From the grid's non-empty cells, each (term, document) once, both below ``size``."""
        bits = max(1, int(size - 1).bit_length())
        codes = np.zeros(len(terms), np.int64)
        for k in range(bits):
            codes |= ((docs.astype(np.int64) >> k & 1) << 2 * k) | ((terms.astype(np.int64) >> k & 1) << 2 * k + 1)
        order = np.argsort(codes)
        codes, maxima = codes[order], [impacts[order]]
        masks, starts = [], []
        for _ in range(bits if len(codes) else 0):
            first = np.flatnonzero(np.r_[True, codes[1:] >> 2 != codes[:-1] >> 2])
            masks.append(np.bitwise_or.reduceat(1 << (codes & 3), first).astype(np.int8))
            starts.append(first.astype(np.int32))
            maxima.append(np.maximum.reduceat(maxima[-1], first))
            codes = codes[first] >> 2
        return cls(bits, maxima[::-1], masks[::-1], starts[::-1])

    def child(self, level: int, cells: np.ndarray, quadrants: np.ndarray) -> np.ndarray:
        """The place of a child of each cell on the next level, -1 if the cell or the child is empty."""
        masks = self.masks[level][cells]
        there = (cells >= 0) & (masks >> quadrants & 1 > 0)
        return np.where(there, self.starts[level][cells] + _RANK[masks, quadrants], -1)

    def best(self, terms: np.ndarray, weights: np.ndarray, count: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """(documents, scores) of the ``count`` highest scores that reach ``least``, with all that equal the last of them."""
        docs, scores = np.array([], np.int64), np.array([], np.int64)
        if not self.masks or not len(terms):
            return docs, scores
        root = (weights.sum(keepdims=True) * self.maxima[0], np.zeros(1, np.int64), np.zeros((1, len(terms)), np.int64))
        waiting = [root] + [None] * (self.bits - 1)  # by level: bounds, ranges of documents, and each term's cell there
        while True:
            tops = [w[0].max() if w is not None and len(w[0]) else 0 for w in waiting]
            level = max(range(self.bits), key=lambda k: (tops[k], k))
            if tops[level] < least:
                return docs, scores
            bounds, ranges, cells = waiting[level]
            if len(bounds) > WIDTH:
                order = np.argpartition(-bounds, WIDTH)
                rest = order[WIDTH:][bounds[order[WIDTH:]] >= least]
                waiting[level] = bounds[rest], ranges[rest], cells[rest]
                ranges, cells = ranges[order[:WIDTH]], cells[order[:WIDTH]]
            else:
                waiting[level] = None
            rows = 2 * (terms >> self.bits - level - 1 & 1)
            below = np.concatenate([self.child(level, cells, rows), self.child(level, cells, rows + 1)])
            bounds = np.where(below >= 0, self.maxima[level + 1][below], 0) @ weights
            keep = bounds >= least
            opened = bounds[keep], np.concatenate([ranges * 2, ranges * 2 + 1])[keep], below[keep]
            if level + 1 < self.bits:
                old = waiting[level + 1]
                waiting[level + 1] = opened if old is None else tuple(map(np.concatenate, zip(old, opened)))
                continue
            docs, scores = np.concatenate([docs, opened[1]]), np.concatenate([scores, opened[0]])
            if len(scores) > count:
                least = int(np.partition(scores, -count)[-count])
                docs, scores = docs[scores >= least], scores[scores >= least]


def _occurrences(docs: DataFrame, id_col: str, text_col: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """(id, n, terms, counts): the number of terms in each document that has any, and how often it holds those of ``vocabulary``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches):
        known = shared.value
        for batch in in_slices(batches):
            lengths, found = [], []
            for text in batch.column(1).to_pylist():
                words = terms_of(text)
                lengths.append(len(words))
                found.append(Counter(filter(known.__contains__, words)))
            ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            terms = pa.array([known[w] for f in found for w in f], pa.int32())
            counts = pa.array([c for f in found for c in f.values()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), pa.ListArray.from_arrays(ends, terms),
                                              pa.ListArray.from_arrays(ends, counts)], names=["id", "n", "terms", "counts"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("_text"))
    return texts.mapInArrow(count, f"id {dict(docs.dtypes)[id_col]}, n long, terms array<int>, counts array<long>").where("n > 0")


def _blocks(batches, size: int) -> Iterator[pa.Table]:
    """Rows in blocks of at most ``size`` documents and about BLOCK_ENTRIES grid cells."""
    held, rows, cells = [], 0, 0
    for batch in in_slices(batches, size // 8):
        held.append(batch)
        rows, cells = rows + batch.num_rows, cells + len(batch.column(2).flatten())
        if rows > size - size // 8 or cells > BLOCK_ENTRIES:
            yield pa.Table.from_batches(held).combine_chunks()
            held, rows, cells = [], 0, 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _neighbours(rows: np.ndarray, terms: np.ndarray, strength: np.ndarray) -> np.ndarray:
    """A new place for each document with terms: those with the same leading term lie together, so that the maxima of a range
    say more about each of its documents."""
    order = np.lexsort((strength, rows))
    leading = order[np.flatnonzero(np.r_[rows[order][1:] != rows[order][:-1], True])] if len(rows) else order
    places = np.zeros(rows.max(initial=-1) + 1, np.int64)
    places[rows[leading]] = np.argsort(np.argsort(terms[leading], kind="stable"))
    return places


def _totals(grid: DataFrame, terms: int) -> tuple[int, int, np.ndarray]:
    """The number of documents in ``grid``, of their terms, and of the documents that hold each term searched for."""
    def count(batches):
        held = np.zeros(terms, np.int64)
        for batch in batches:
            held += np.bincount(batch.column(0).flatten().to_numpy(), minlength=terms)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(held)), pa.array(held[held > 0])], names=["term", "docs"])

    size = grid.agg(F.count("*").alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    held = np.zeros(terms, np.int64)
    for row in grid.select("terms").mapInArrow(count, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).collect():
        held[row.term] = row.docs
    return size.docs, size.terms, held


def _search(docs: DataFrame, texts: list[str], id_col: str, text_col: str, count: int, block_docs: int) -> DataFrame:
    """(query int, doc, score): for the queries in ``texts``, by their place, the best documents of every task."""
    sets = [sorted(set(terms_of(text))) for text in texts]
    vocabulary = {term: k for k, term in enumerate(sorted(set().union(*sets)))}
    grid = written(_occurrences(docs, id_col, text_col, vocabulary), "search_grid")
    total, length, held = _totals(grid, len(vocabulary))
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * int(df) + 1))) for df in held], np.int64)
    rarity = np.argsort(np.argsort(weights, kind="stable"))  # terms of like weight lie together in the grid
    weights = np.sort(weights)
    wanted = docs.sparkSession.sparkContext.broadcast([rarity[[vocabulary[t] for t in terms]].astype(np.int64) for terms in sets])

    def find(batches):
        best: list[list[tuple]] = [[] for _ in wanted.value]  # (-score, whether the id is null, id), the best first
        kind = None
        for block in _blocks(batches, block_docs):
            kind = block.schema.field("id").type
            ids, n = block.column("id").to_pylist(), block.column("n").to_pylist()
            size = np.array([10 + 90 * k * total // length for k in n], np.int64)
            terms, times = (block.column(c).chunk(0).flatten().to_numpy() for c in ("terms", "counts"))
            rows, terms = np.repeat(np.arange(len(ids)), block.column("terms").chunk(0).value_lengths().to_numpy()), rarity[terms]
            places = _neighbours(rows, terms, times * np.minimum(weights[terms], 3000))
            ids = {int(places[k]): ids[k] for k in np.unique(rows)}
            treap = Treap.of(terms, places[rows], SCALE * times // (1000 * times + 8 * size[rows]), max(len(places), len(weights)))
            for k, own in enumerate(wanted.value):
                least = -best[k][-1][0] if len(best[k]) == count else 1
                found, scores = treap.best(own, weights[own], count, least)
                if len(found):
                    best[k] = nsmallest(count, best[k] + [(-s, ids[d] is None, ids[d]) for d, s in zip(found.tolist(), scores.tolist())],
                                        key=lambda b: b if b[2] is not None else b[:2])
        if kind is not None:
            rows = [(k, *b) for k, found in enumerate(best) for b in found]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[3] for r in rows], kind),
                                              pa.array([-r[1] for r in rows], pa.int64())], names=["query", "doc", "score"])

    return grid.mapInArrow(find, f"query int, doc {dict(grid.dtypes)['id']}, score long")


def search(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text", query_id: str = "item_id",
           query_text: str = "text", count: int = 10, block_docs: int = 8192) -> DataFrame:
    """The ``count`` highest-scoring documents of every query: (query id, rank from 1, id, score).

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z in lower case. A term's weight grows with
    its rarity over all documents; its occurrences count less the more there are and the longer the document
    is. Scores are whole numbers above 0, equal ones ordered by id; a query that fewer documents match has fewer rows.

    A null or empty text holds no term. Documents that share an id or have none are ranked each; queries that
    share an id are searched as one, with the terms of all. Empty tables give an empty result; other columns
    are ignored.

    Queries are taken in blocks of ``QUERY_BLOCK``, each searched over all documents, so what a task holds of them is bounded;
    ``block_docs`` documents at a time share a treap.
    """
    ship_package(docs.sparkSession)
    asked = queries.groupBy(F.col(query_id).alias("item")).agg(F.array_join(F.sort_array(F.collect_set(query_text)), " ").alias("text"))
    asked = written(asked, "search_queries")
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    found = []
    for k in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == k).collect()
        items = docs.sparkSession.createDataFrame([(n, r.item) for n, r in enumerate(rows)], f"query int, item {dict(asked.dtypes)['item']}")
        found.append(_search(docs, [r.text for r in rows], id_col, text_col, count, block_docs).join(items, "query"))
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc").asc_nulls_last())
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select(F.col("item").alias(query_id), "rank", F.col("doc").alias(id_col), "score")
