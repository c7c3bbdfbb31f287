"""Byte-level BPE: ranked merges are folded over the bytes of distinct words, and ids are decoded by joining their tokens' bytes."""

from __future__ import annotations

import base64
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.workspace import ship_package

KNOWN_WORDS = 1_000_000  # about 200 MB
SLICE_CHARS = 1 << 20

#: Contractions, then letters, numbers and other characters with the space before them, then white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


def merged(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of a word's tokens: of all adjacent pieces the leftmost pair of lowest rank is merged, until no pair has a rank."""
    if (whole := ranks.get(word)) is not None:
        return [whole]
    n = len(word)
    ends, before = list(range(1, n + 1)), list(range(-1, n))  # of the piece that starts here; where the piece before it starts
    pairs = [(ranks[word[i:i + 2]], i, i + 2) for i in range(n - 1) if word[i:i + 2] in ranks]
    heapify(pairs)
    while pairs:
        _, start, stop = heappop(pairs)
        middle = ends[start]
        if not 0 < middle < n or ends[middle] != stop:
            continue  # one of its pieces has been merged since
        ends[start], ends[middle], before[stop] = stop, 0, start
        for a, b in ((start, ends[stop] if stop < n else 0), (before[start], stop)):
            if a >= 0 and b and (rank := ranks.get(word[a:b])) is not None:
                heappush(pairs, (rank, a, b))
    out, at = [], 0
    while at < n:
        out.append(ranks[word[at:ends[at]]])
        at = ends[at]
    return out


class ByteTokenizer:
    """Remembers the ids of the words it has met, as int32 bytes, so that each distinct word is merged once."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        out, known = [], self.known
        words: list[str] = []
        for match in WORDS.finditer(text) if len(text) > SLICE_CHARS else ():
            words.append(match[0])
            if len(words) == SLICE_CHARS // 4:  # a very long text needs little memory beside its ids
                out.append(self._look_up(words))
                words = []
        out.append(self._look_up(words if len(text) > SLICE_CHARS else WORDS.findall(text)))
        if len(known) > KNOWN_WORDS:  # frequent words were met first
            self.known = dict(islice(known.items(), KNOWN_WORDS // 2))
        return b"".join(out)

    def _look_up(self, words: list[str]) -> bytes:
        for word in set(words).difference(self.known):
            self.known[word] = np.array(merged(word.encode(), self.ranks), np.int32).tobytes()
        return b"".join(map(self.known.__getitem__, words))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=1)
def _tokenizer(rank_file: bytes) -> ByteTokenizer:
    return ByteTokenizer(rank_file)


def _shared(spark: SparkSession, path: str):
    """The rank file, one of fixed size, on every executor."""
    ship_package(spark)
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def encode_documents(docs: DataFrame, rank_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: (id, ids array<int>), the token ids of the whole text without special tokens.

    A null or empty text has no ids. An empty table gives an empty result; other columns of ``docs`` are ignored.
    """
    ranks = _shared(docs.sparkSession, rank_path)

    def encode(batches):
        tokenizer = _tokenizer(ranks.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                found = [tokenizer.encode(t or "") for t in part.column(1).to_pylist()]
                ends = np.cumsum([0, *(len(f) // 4 for f in found)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.int32)))
                yield pa.RecordBatch.from_arrays([part.column(0), ids], names=[id_col, "ids"])

    texts = docs.select(F.col(id_col), F.col(text_col).alias("_text"))
    return texts.mapInArrow(encode, f"`{id_col}` {dict(docs.dtypes)[id_col]}, ids array<int>")


def decode_documents(encoded: DataFrame, rank_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """(id, ids, decoded binary): the bytes of all tokens of each row, joined; null ids count as none."""
    ranks = _shared(encoded.sparkSession, rank_path)

    def decode(batches):
        tokenizer = _tokenizer(ranks.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):  # ids take ten times their size as Python numbers
                part = batch.slice(at, 200)
                ends = np.cumsum(pc.fill_null(pc.list_value_length(part.column(1)), 0).to_numpy())
                ids = part.column(1).flatten().to_numpy().tolist()
                texts = [tokenizer.decode(ids[a:b]) for a, b in zip([0, *ends], ends)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], names=[id_col, "ids", "decoded"])

    rows = encoded.select(F.col(id_col), F.col(ids_col).alias("ids"))
    return rows.mapInArrow(decode, f"`{id_col}` {dict(encoded.dtypes)[id_col]}, ids array<int>, decoded binary")
