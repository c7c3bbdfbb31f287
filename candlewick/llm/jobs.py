"""Corpus jobs: each applies one operator to a whole table of ``data_dir``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.byte_bpe import decode_documents, encode_documents
from candlewick.llm.digests import digest_documents
from candlewick.llm.exact import exact_duplicates
from candlewick.llm.html import extract_main_text
from candlewick.llm.licences import scan_licences
from candlewick.llm.packing import pack_documents
from candlewick.llm.pii import KINDS, find_personal_data
from candlewick.llm.quality import score_quality
from candlewick.llm.search import search
from candlewick.llm.secrets import KINDS as SECRET_KINDS
from candlewick.llm.secrets import find_secrets
from candlewick.llm.simhash import near_duplicates
from candlewick.llm.urls import judge_urls

#: Hosts and paths that the page filter blocks or, within a blocked domain, allows.
URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict of every document, from heuristics that vote and a scorer trained on their consensus."""
    return score_quality(_table(spark, data_dir, "documents"))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the documents with equal text (but for the case of A-Z) stays, for every document."""
    return exact_duplicates(_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the near-duplicate component it belongs to."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: how many spans of each plain format, their digest, and all spans to redact."""
    found = find_personal_data(_table(spark, data_dir, "documents"))
    count = lambda kind: F.regexp_count("plain", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2("plain", 256).alias("base_sha256"), "spans")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where the token ids of every document lie in training sequences of 2,048 tokens, with a checksum of each piece."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(_table(spark, data_dir, "documents"), vocabulary)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, without menus, adverts, comments and other surroundings."""
    return extract_main_text(_table(spark, data_dir, "pages")).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the URL filter allows or blocks each page, and by which rule."""
    return judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def document_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Similarity digest of every document, with its likeness to an edited copy and to the next document."""
    digits = {name: F.lower(F.hex(name)) for name in ("fingerprint", "edited_fingerprint")}
    return digest_documents(_table(spark, data_dir, "documents")).withColumns(digits)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document's text names or quotes."""
    return scan_licences(_table(spark, data_dir, "documents"))


def byte_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level BPE token count of every document, with digests of its ids and of the bytes they decode to."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = encode_documents(_table(spark, data_dir, "documents"), ranks)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decode_documents(encoded, ranks).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
                                          F.sha2("decoded", 256).alias("decoded_sha256"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: how many of each known format, their digest, and all spans found."""
    found = find_secrets(_table(spark, data_dir, "documents"))
    known = F.filter("secrets", lambda s: s["kind"] != "novel")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    spell = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *map(count, SECRET_KINDS[:3]), F.sha2(spell(known), 256).alias("base_sha256"), spell(F.col("secrets")).alias("spans"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that score highest for the words of each benchmark item, to find leaked or related passages."""
    return search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
