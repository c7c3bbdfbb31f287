"""Corpus preparation from raw documents to packed training sequences.

Each stage takes the documents that the stage before it left and returns a table; all but the last
return documents with unchanged columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from candlewick.llm.exact import drop_exact_duplicates
from candlewick.llm.packing import pack_documents
from candlewick.llm.pii import redact_documents
from candlewick.llm.quality import drop_low_quality
from candlewick.llm.simhash import drop_near_duplicates
from candlewick.workspace import written


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of equal texts keep the document with the largest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate component."""
    return drop_near_duplicates(docs)


def pii(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact personal data."""
    return redact_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences; one row per piece, with its token ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [("quality", quality), ("exact_dedup", exact_dedup), ("near_dedup", near_dedup), ("pii", pii), ("packing", packing)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the documents of ``data_dir``; each result is written and read back by the next."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"pipeline_{name}")
    return docs
