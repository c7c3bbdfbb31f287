"""Credentials in texts: strings of a known format, and strings near sensitive words that do not compress.

A compressor primed with the corpus's most frequent identifiers measures how many bytes a candidate adds to
the text around it. Names and prose repeat what the dictionary or the surroundings hold and add little;
a random string has to be spelled out.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.batches import in_slices
from candlewick.workspace import ship_package, written

KINDS = ("assign", "access", "hex", "novel")
FOUND = "array<struct<kind string, start int, end int, novelty double>>"

_ASSIGN = re.compile(r"""(?a)(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")

_NAMES = ("password", "passwd", "secret", "token", "api")
_STEMS = ("pass", "pwd", "secret", "token", "credential", "bearer", "authori", "private", "signature", "cookie", "key")
_HEX_MASK = bytes(120 if chr(b) in "0123456789abcdef" else 32 for b in range(256))
_CUE = re.compile(r"(?ai)passw|passphrase|passcode|pwd|secret|token|credential|bearer|authori[sz]ation|private|signature|cookie"
                  r"|(?:api|access|account|auth|client|encryption|master|shared|ssh|signing)[ _-]?key")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=~!$%^&*@#-]{10,}")
_MIXED = re.compile(r"[A-Za-z].*[0-9]|[0-9].*[A-Za-z]|[a-z][A-Z]")
_IDENTIFIER = re.compile(r"[^\W\d]\w{3,39}")

#: Words that names in source code are made of.
CODE_WORDS = """
    access account action address admin application array async auth backup base binary body buffer build cache callback
    certificate channel check class client cloud cluster code collection column command config connection constructor container
    content context cookie count create credential current data database date debug default delete deploy device directory
    document domain download element email enable encode encrypt endpoint entry environment error event example exception
    expire export factory false feature field file filter format function generate global group handler hash header host
    identifier image import index input instance integer interface item iterator key label length level library limit link list
    load local location lock logger login manager map master message metadata method model module name namespace network node
    number object offset operation option order output package page parameter parser password path pattern permission platform
    policy pool port prefix private process profile project property provider proxy public query queue random record refresh
    register release remote request reset resource response result return role route schema script search secret section
    security select server service session setting signature size source start state status storage string subject system
    table target task template test thread time timeout token type update upload user validate value version view worker
""".split()

REACH = 80  # characters after a sensitive word in which a candidate may begin
AROUND = 24  # characters on either side; with more, the compressor recodes the surroundings and drowns the candidate's share
COUNTED = 300_000  # distinct identifiers that a task holds before it passes their counts on


def identifier_dictionary(docs: DataFrame, text_col: str = "text", size: int = 1 << 16) -> bytes:
    """The identifiers that fill most of the corpus, at most ``size`` bytes, the most frequent last.

    They are counted over all texts; only the few that fit the dictionary reach the driver.
    """
    def count(batches):
        counts = Counter()
        for batch in in_slices(batches):
            for text in batch.column(0).to_pylist():
                counts.update(_IDENTIFIER.findall(text or ""))
                if len(counts) > COUNTED:
                    yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])
                    counts = Counter()
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    ship_package(docs.sparkSession)
    counts = docs.select(F.col(text_col).alias("_text")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    weight = F.col("n") * F.char_length("word")
    top = counts.where("n > 1").orderBy(weight.desc(), "word").limit(size // 5)  # a word and its space take 5 bytes at least
    words, room = [], size
    for row in sorted(written(top, "identifiers").collect(), key=lambda r: (-r.n * len(r.word), r.word)):  # collected unwritten, every task sends as many
        room -= len(row.word.encode()) + 1
        if room < 0:
            break
        words.append(row.word)
    return " ".join(reversed(words)).encode()


class Novelty:
    """Measures how many bytes a string adds to a text, for each of its own."""

    def __init__(self, dictionary: bytes, level: int = 12):
        names = " ".join(CODE_WORDS).encode() + b" " + dictionary
        primed = zstandard.ZstdCompressionDict(names, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        primed.precompute_compress(level)
        self._compress = zstandard.ZstdCompressor(level=level, dict_data=primed, write_content_size=False).compress

    def __call__(self, text: str, start: int, end: int) -> float:
        around = (text[max(0, start - AROUND):start] + "\n" + text[end:end + AROUND] + "\n").encode("utf-8", "replace")
        body = text[start:end].encode("utf-8", "replace")
        return (len(self._compress(around + body)) - len(self._compress(around))) / len(body)


@lru_cache(maxsize=1)
def _novelty(dictionary: bytes) -> Novelty:
    return Novelty(dictionary)


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, place in KINDS, end) of strings of a known format, leftmost and non-overlapping within each kind."""
    spans, low = [], text.lower()
    if any(name in low for name in _NAMES):  # plain searches are much faster than the patterns, and most texts hold nothing
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    if b"x" * 16 in text.encode("utf-8", "replace").translate(_HEX_MASK):
        spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(spans)


def candidates(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Strings that begin soon after a sensitive word and overlap no span of ``taken``."""
    low = text.lower()
    if not any(stem in low for stem in _STEMS):
        return []
    found: dict[int, int] = {}
    for cue in _CUE.finditer(text):
        at = cue.end()
        while (m := _CANDIDATE.search(text, at)) and m.start() <= cue.end() + REACH:
            if _MIXED.search(m[0]):  # neither a plain word nor a rule of dashes
                found[m.start()] = max(m.end(), found.get(m.start(), 0))
            at = m.end()
    ends, out = 0, []
    for start, end in sorted(found.items()):
        if start >= ends and not any(start < e and b < end for b, _, e in taken):
            out.append((start, end))
            ends = end
    return out


def secrets_in(text: str, novelty: Novelty, threshold: float) -> list[dict]:
    """All spans by start; a candidate is reported if it adds ``threshold`` bytes or more for each of its own."""
    plain = plain_spans(text)
    found = [(start, kind, end, None) for start, kind, end in plain]
    for start, end in candidates(text, plain):
        if (added := novelty(text, start, end)) >= threshold:
            found.append((start, 3, end, added))
    return [{"kind": KINDS[kind], "start": start, "end": end, "novelty": added} for start, kind, end, added in sorted(found, key=lambda s: s[:3])]


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.9,
                 dictionary: bytes | None = None) -> DataFrame:
    """One row per row of ``docs``: (id, secrets), the spans in the whole text by start, then kind.

    ``assign`` is a value assigned to a password-like name, ``access`` an access key id, ``hex`` a long run of
    hexadecimal digits; ``novel`` strings stand near a sensitive word and are about as incompressible as random
    ones. Positions are code points, ends exclusive. ``dictionary`` defaults to the identifiers of ``docs``.
    A null or empty text has no secrets; repeated rows and null ids each keep their row; an empty table gives
    an empty result. Other columns of ``docs`` are ignored.
    """
    ship_package(docs.sparkSession)
    primed = identifier_dictionary(docs, text_col) if dictionary is None else dictionary
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("novelty", pa.float64())]))

    def find(batches):
        novelty = _novelty(primed)
        for batch in in_slices(batches):
            found = [secrets_in(text or "", novelty, threshold) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], names=[id_col, "secrets"])

    return docs.select(F.col(id_col), F.col(text_col).alias("_text")).mapInArrow(find, f"`{id_col}` {dict(docs.dtypes)[id_col]}, secrets {FOUND}")
