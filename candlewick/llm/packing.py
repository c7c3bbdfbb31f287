"""Pack tokenised documents into training sequences of equal length and balanced cost."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.batches import in_slices
from candlewick.workspace import ship_package

CACHED_WORDS = 300_000  # about 60 MB
CACHED_CHARS = 40  # longer words, such as whole texts in scripts without spaces, are not remembered
GROUP_TOKENS = 1 << 20
SLICE_CHARS = 1 << 20
#: A plain letter or digit, then any ASCII punctuation but the apostrophe. Letters that normalisation may turn into a
#: letter and a mark are left out, for marks join the punctuation after them.
_PUNCTUATED = re.compile(r"([0-9a-zß-öø-ÿ])([!-&(-/:-@\[-`{-~])")


class WordTokenizer:
    """Token ids as little-endian uint32 bytes, from a vocabulary that ignores case and white space and whose tokens
    never join a letter or digit with the punctuation after it (contractions excepted).

    Each distinct word is encoded once and remembered, up to ``CACHED_WORDS`` of at most ``CACHED_CHARS``. Words
    count as the same in any case and before any punctuation.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(vocabulary)
        tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.encode_batch = tokenizer.encode_batch_fast
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        out = []
        for at in self._slices(text):
            lowered = text[at].encode().lower().decode()  # A-Z only, the rest is up to the vocabulary
            words = _PUNCTUATED.sub(r"\1 \2", lowered).replace("\n", " ").split(" ")
            missing = list(set(words).difference(self.known))
            if len(self.known) + len(missing) > CACHED_WORDS:
                # Frequent words were met first, so the older half is the one to keep.
                self.known = dict(islice(self.known.items(), CACHED_WORDS // 2))
                missing = list(set(words).difference(self.known))
            if missing:
                encoded = self.encode_batch(missing, add_special_tokens=False)
                self.known.update(zip(missing, (array("I", e.ids).tobytes() for e in encoded)))
            out.append(b"".join(map(self.known.__getitem__, words)))
            for word in missing:
                if len(word) > CACHED_CHARS:
                    del self.known[word]
        return b"".join(out)

    @staticmethod
    def _slices(text: str):
        """Slices of about ``SLICE_CHARS`` that end at a space."""
        start = 0
        while len(text) - start > SLICE_CHARS and (cut := text.find(" ", start + SLICE_CHARS)) >= 0:
            yield slice(start, cut)
            start = cut + 1
        yield slice(start, None)


@lru_cache(maxsize=1)
def _tokenizer(vocabulary: str) -> WordTokenizer:
    return WordTokenizer(vocabulary)


def assign(lengths: list[int], capacities: list[int], linear: float = 1.0, quadratic: float = 1.0 / 2048) -> list[tuple[int, int, int, int]]:
    """Place documents in sequences: (document, start, length, sequence), in the order of their placing.

    A piece costs ``linear * n + quadratic * n * n``, for attention stays within a document. The longest
    piece goes first, to the cheapest sequence that has room for it. If none has, the roomiest one takes
    its head and the rest waits for its turn. Every sequence is filled if there are tokens enough; what
    is left over is placed nowhere.
    """
    room, cost = np.array(capacities, np.int64), np.zeros(len(capacities))
    waiting: dict[int, list[tuple[int, int]]] = {}  # by length
    for k, n in enumerate(lengths):
        waiting.setdefault(n, []).append((k, 0))
    heads = sorted(waiting)
    placed, free = [], int(room.sum())
    while heads and free:
        n = heads.pop()
        for k, start in waiting.pop(n):
            fits = np.where(room >= n, cost, np.inf)
            to = int(fits.argmin())
            size = n
            if room[to] < n:
                to = int(room.argmax())
                size = int(room[to])
                if not size:
                    return placed
                rest = n - size
                if rest not in waiting:
                    waiting[rest] = []
                    at = int(np.searchsorted(heads, rest))
                    heads.insert(at, rest)
                waiting[rest].append((k, start + size))
            placed.append((k, start, size, to))
            room[to] -= size
            cost[to] += linear * size + quadratic * size * size
            free -= size
    return placed


def pack_documents(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text", length: int = 2048,
                   end_id: int = 1) -> DataFrame:
    """Pieces of all documents: (id, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary).

    A document is its token ids (without special tokens) and ``end_id``, so a null or empty text has one
    id. Documents may be cut; each id lies in one piece. ``ids`` holds a piece's ids as little-endian
    uint32, ``start`` counts its document's ids before it, and ``offset`` its place in the sequence.

    Each task packs the documents that it reads, about a million tokens at a time, and hands the rest on
    to its next group. Sequences are full, except for a task's last ones: those have the powers of two
    that add up to what is left, so no sequence needs padding. An empty table gives an empty result;
    other columns of ``docs`` are ignored.
    """
    ship_package(docs.sparkSession)
    with open(vocabulary_path, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())  # one file, of fixed size
    end = np.array([end_id], "<u4").tobytes()
    names = [id_col, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]

    def pack(batches):
        encode, id_type = _tokenizer(vocabulary.value).encode, None
        sequence = TaskContext.get().partitionId() << 33
        pieces, total = [], 0  # (document id, start, tokens of the document, ids)

        def flush(last: bool):
            nonlocal pieces, total, sequence
            rest = total % length
            capacities = [length] * (total // length) + [1 << k for k in range(rest.bit_length()) if last and rest >> k & 1]
            offsets, done, out = [0] * len(capacities), [0] * len(pieces), []
            for k, start, size, to in assign([len(p[3]) // 4 for p in pieces], capacities):
                doc, before, tokens, ids = pieces[k]
                out.append((doc, before + start, size, tokens, sequence + to, offsets[to], ids[4 * start:4 * (start + size)]))
                offsets[to] += size
                done[k] = start + size
            sequence += len(capacities)
            pieces = [(doc, before + n, tokens, ids[4 * n:]) for n, (doc, before, tokens, ids) in zip(done, pieces) if 4 * n < len(ids)]
            total = sum(len(p[3]) // 4 for p in pieces)
            types = [id_type, *[pa.int64()] * 5, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

        for batch in in_slices(batches):
            id_type = batch.column(0).type
            for doc, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids = encode(text or "") + end
                pieces.append((doc, 0, len(ids) // 4, ids))
                total += len(ids) // 4
                if total >= GROUP_TOKENS:
                    yield flush(False)
        if pieces:
            yield flush(True)

    return docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).mapInArrow(
        pack, f"`{id_col}` {dict(docs.dtypes)[id_col]}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
