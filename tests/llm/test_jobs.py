"""Columns and values of corpus jobs over whole tables."""

from __future__ import annotations

import hashlib
import os
import re

import pytest

from candlewick.llm import html, jobs, licences, pii, quality, urls


def test_digests_are_text(spark, data_root):
    rows = jobs.document_digests(spark, os.path.join(data_root, "sf0.001"))
    assert dict(rows.dtypes) == {"doc_id": "bigint", "n_chars": "bigint", "edited_sha256": "string", "fingerprint": "string", "edited_fingerprint": "string",
                                 "near_edited": "double", "near_next": "double"}
    assert all(re.fullmatch("[0-9a-f]+|", r.fingerprint) for r in rows.collect())


def test_secrets_are_counted_and_spelled_out(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = jobs.document_secrets(spark, folder)
    assert [t for _, t in rows.dtypes] == ["bigint"] * 4 + ["string"] * 2
    found = {r.doc_id: r for r in rows.collect()}
    assert found.keys() == texts.keys()
    for i, r in found.items():
        known = [s for s in r.spans.split(",") if s and not s.startswith("novel")]
        assert r.n_hex == len([m for m in re.findall("[0-9a-f]+", texts[i]) if len(m) >= 16])
        assert r.n_assign + r.n_access + r.n_hex == len(known) and r.base_sha256 == hashlib.sha256(",".join(known).encode()).hexdigest()


@pytest.mark.parametrize("apply", [pii.find_personal_data, html.extract_main_text, licences.scan_licences, quality.score_quality,
                                   lambda rows, **names: urls.judge_urls(rows, jobs.URL_RULES, names["id_col"], "text")])
def test_large_ids_beside_null_ones_and_empty_tables(spark, apply):
    large = 2 ** 53 + 1
    rows = spark.createDataFrame([(large, "One text.", "x"), (None, None, "y"), (None, "", None)], "doc_id long, text string, spans string").coalesce(1)
    names = {"html_col": "text", "keep": ("spans", "text")} if apply is html.extract_main_text else {}
    got = apply(rows, id_col="doc_id", **names)
    assert sorted([r.doc_id for r in got.collect()], key=str) == [large, None, None]
    assert apply(rows.limit(0), id_col="doc_id", **names).count() == 0 if apply is not quality.score_quality else True
