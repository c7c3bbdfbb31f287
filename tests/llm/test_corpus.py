"""Corpus operators on small made-up rows: brute-force versions, exact round trips, held-out accuracy and odd tables."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from candlewick.llm import byte_bpe, digests, exact, html, licences, packing, pii, quality, simhash, urls
from candlewick.llm.components import connected_components

TOKENIZERS = os.environ.get("TOKENIZER_DIR")
RNG = random.Random(3)
WORDS = ["".join(RNG.choice("abcdeilmnorstu") for _ in range(RNG.randint(2, 8))) for _ in range(400)]


def prose(n: int) -> str:
    return ". ".join(" ".join(RNG.choices(WORDS, k=9)).capitalize() for _ in range(n // 9 + 1)) + "."


BASE = [prose(n) for n in (20, 60, 200, 900)]
#: Nulls, empty and blank texts, ties in case, exact and near copies, a very long text, and characters beyond ASCII.
TEXTS = [None, "", " \n", *BASE, BASE[1].upper(), BASE[2], BASE[2], BASE[3] + " end", "É é ÀB", "é é àb", "x" * 30_000, prose(9000), "a b", "word"]
SCHEMA = "doc_id long, text string, id string, `_text` int, bucket string, name double"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k * 7, t, "id", 1, "b", 0.5) for k, t in enumerate(TEXTS)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lowered(text: str | None) -> bytes:
    return (text or "").encode().lower()


@pytest.mark.parametrize("bits, block", [(62, 1024), (3, 64)])
def test_equal_texts_share_a_name_even_if_all_hashes_clash(docs, bits, block):
    groups = defaultdict(list)
    for k, t in enumerate(TEXTS):
        groups[lowered(t)].append(k * 7)
    want = {i: (max(g), len(g), i == max(g), hashlib.sha256(t).hexdigest()) for t, g in groups.items() for i in g}
    assert {r[0]: tuple(r)[1:] for r in exact.exact_duplicates(docs, block_bytes=block, hash_bits=bits).collect()} == want


def test_exact_copies_go_with_their_columns_kept(spark, docs):
    rows = exact.drop_exact_duplicates(docs.union(docs.where("doc_id = 21")))
    assert rows.columns == docs.columns
    assert rows.count() == len({lowered(t) for t in TEXTS})


def test_components_match_union_find(spark):
    edges = [(RNG.randrange(300), RNG.randrange(300)) for _ in range(200)] + [(k, k + 1) for k in range(1000, 1100)] + [(5000, k) for k in range(4900, 5000)]
    parent = {n: n for e in edges if e[0] != e[1] for n in e}
    find = lambda n: n if parent[n] == n else find(parent[n])
    for a, b in edges:
        if a != b:
            low, high = sorted((find(a), find(b)))
            parent[high] = low
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {n: find(n) for n in parent}


def test_bit_planes_give_the_same_neighbours_as_counting():
    prints = np.random.default_rng(1).integers(0, 2 ** 63, 150, np.uint64)
    prints[50:100] = prints[:50] ^ np.uint64(5)
    prints[100:120] = prints[:20] ^ np.uint64(7)
    for radius in (1, 2, 3, 5):
        near = np.unpackbits(simhash.within(prints, radius).astype("<u8").view(np.uint8), axis=1, bitorder="little")[:, :150]
        assert (near == (np.bitwise_count(prints[:, None] ^ prints) <= radius)).all()


def test_near_links_lose_nothing_in_divided_buckets(spark):
    prints = {(k * 2654435761 % 997) ^ (1 << k % 11) for k in range(500)}
    frame = spark.createDataFrame([(p,) for p in prints], "print long")
    count = lambda size: sorted(map(tuple, connected_components(simhash.near_links(frame, 2, size)).collect()))
    assert count(16) == count(4096) != []


def test_near_copies_share_a_component(docs):
    rows = {r["doc_id"] // 7: r for r in simhash.near_duplicates(docs).collect()}
    assert rows[0]["fingerprint"] == "0" * 16 and rows[2]["component_id"] == 0
    assert rows[8]["component_id"] == rows[9]["component_id"] == rows[5]["component_id"]
    assert simhash.drop_near_duplicates(docs).columns == docs.columns


def test_copies_are_told_from_other_texts_with_the_same_id(spark):
    table = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    left = exact.drop_exact_duplicates(table([(1, "a b"), (1, "c d"), (1, "C d"), (2, "A b"), (None, "a b"), (None, "e")])).collect()
    assert sorted((r["doc_id"] or 0, r["text"].lower()) for r in left) == [(0, "e"), (1, "c d"), (2, "a b")]
    near, other = BASE[3] + " end", BASE[2]
    left = simhash.drop_near_duplicates(table([(1, BASE[3]), (7, near), (7, other), (None, near), (None, "alone")]), radius=5).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in left) == [(0, "alone"), (1, BASE[3]), (7, other)]


def test_plain_spans_match_their_patterns():
    text = "a@b.c@d.e.f 1.2.3.4.5.6.7.8 999.1.1.1 4111 1111-1111 1111 +49 (30) 1234-5678 +1 2 x@y @z.a 01.002.3.4 +1234567890-" * 3
    spans = []
    for kind, pattern in enumerate([r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                                    r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = (True, kind == 1 and max(map(int, m[0].split("."))) <= 255 if kind == 1 else True, 14 <= len(digits) <= 19 and pii.luhn(digits), 10 <= len(digits) <= 15)
            if good[kind]:
                spans.append((m.start(), kind, m.end()))
    assert pii.plain_spans(text) == sorted(spans)


def test_redaction_keeps_other_columns_and_nulls(spark):
    rows = spark.createDataFrame([(1, "mail bob@example.com, call (555) 123-4567", 9), (2, None, None), (3, "clean 12", 8)], "doc_id int, text string, n_chars int")
    got = [tuple(r) for r in pii.redact_documents(rows).orderBy("doc_id").collect()]
    assert got == [(1, "mail [EMAIL], call [PHONE]", 26), (2, None, None), (3, "clean 12", 8)]


def test_main_text_of_unseen_layouts():
    model, rng, right = html.element_model(), random.Random(1234), 0
    for _ in range(200):
        page = html.Page(html._training_page(rng))
        right += [t for _, t in page.blocks if t[0] == html.MARK] == html.decode(page, model.predict(html.describe(page)))
    assert right >= 180
    assert html.main_texts([None, "", "<article><p>A &amp; b\n c</p><script>x</script><p>D</article><footer>E</footer>"], model) == ["", "", "A & b c\n\nD"]


@pytest.mark.parametrize("tag", sorted(html.HIDDEN - html.RAW))
def test_hidden_elements_without_a_closing_tag_hide_nothing_after_them(tag):
    texts = lambda page: [t for _, t in html.Page(page).blocks]
    assert texts(f"<div><{tag} class='x'></div><p>One</p><p>Two</p>") == ["One", "Two"]
    assert texts(f"<{tag}><p>One</p><{tag}>no</{tag.upper()} ><p>Two</p>") == ["One", "Two"]
    assert texts(f"<p>One</p><{tag}>no<{tag}>no</{tag}>no<{tag}/></{tag}><p>Two</p>") == ["One", "Two"]


def test_most_specific_rule_wins():
    trie = urls.RuleTrie([("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"), ("block", "org/fr/ab")])
    cases = {"http://a.Example.NET/en/1?x": "example.net/en/", "https://example.net/en": "net/", "http://example.net": None, "x://b.org/fr/abc": "org/fr/ab",
             "x://b.org/fr/a#/fr/abc": "org/fr/", "http://notexample.com/de/": None, None: None, "example.net/en/": None}
    for url, rule in cases.items():
        assert (trie.find(*urls.split_url(url)) or (None,))[0] == rule


def test_digests_follow_the_next_document(docs):
    rows = {r["doc_id"] // 7: r for r in digests.digest_documents(docs).collect()}
    texts = [t or "" for t in TEXTS]
    for k, text in enumerate(texts):
        changed = digests.edited(text, texts[(k + 1) % len(texts)]).encode()
        assert rows[k]["edited_sha256"] == hashlib.sha256(changed).hexdigest()
        assert [rows[k]["fingerprint"], rows[k]["edited_fingerprint"]] == [*digests.digests([text.encode()]), *digests.digests([changed])]
    assert rows[8]["near_next"] == 1 and rows[6]["near_edited"] > 0.6 > 0.3 > rows[5]["near_next"]


def test_licences_in_notices_and_wrapped_texts():
    names = lambda text: [x for *_, x in licences.licences(text)]
    assert names("Hi.\nReleased under the MIT License.\nLicensed under CC BY-NC 4.0. The MIT License is short.") == ["MIT", "CC-BY-NC-4.0"]
    mit = ". ".join(licences.SENTENCES[s].replace(" the ", "\nthe ") for s in ("mit-grant", "mit-condition"))
    assert names(f"Copyright 2020 X\n\n{mit}.") == ["MIT"]
    bsd = ".\n".join(licences.SENTENCES[s] for s in ("bsd-grant", "bsd-source", "bsd-binary"))
    assert names(bsd + ".") == ["BSD-2-Clause"] and names(f"{bsd}.\n{licences.SENTENCES['bsd-names']}.") == ["BSD-3-Clause"]


@pytest.mark.parametrize("text, found", [
    ("Licensed under the MIT License, see LICENSE", ["MIT"]),
    ("This project is licensed under the MIT License - see the file", ["MIT"]),
    ("Released under the Apache License 2.0 (the text is below)", ["Apache-2.0"]),
    ("Licensed under the MIT license or the Apache License, Version 2.0, at your option.", ["MIT", "Apache-2.0"]),
    ("SPDX-License-Identifier: MIT OR BSD-3-Clause", ["MIT", "BSD-3-Clause"]),
    ("Licensed under GPLv2 or later.", ["GPL-2.0-or-later"]),
    ("Licensed under the MIT style guide.", []),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.", ["CC-BY-SA-3.0"]),
    ("This library is free software; you can redistribute it and/or\n * modify it under the terms of the GNU Lesser General Public\n * License as published by the Free "
     "Software Foundation; either\n * version 2.1 of the License, or (at your option) any later version.", ["LGPL-2.1-or-later"]),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free "
     "Software Foundation, either version 3 of the License, or (at your option) any later version.", ["AGPL-3.0-or-later"]),
    (".\n".join([licences.SENTENCES[s] for s in ("bsd-grant", "bsd-source", "bsd-binary")] + [
        licences.SENTENCES["bsd-names"].replace("the copyright holder", "Google Inc.") + "."]), ["BSD-3-Clause"]),
])
def test_licences_in_common_headers_and_longer_notices(text, found):
    assert [x for *_, x in licences.licences(text)] == found


def test_many_kinds_of_bare_symbols_count_by_their_share():
    symbols = [chr(0x2190 + k) for k in range(60)]
    share = lambda text: quality.measure(text)[quality.MEASURES.index("bare_symbols")]
    assert share(" ".join(["word"] * 9940 + symbols)) == 0.006
    assert share(" ".join(["word"] * 60 + symbols)) == 0.5


def test_quality_is_learnt_without_labels(spark):
    # Each kind of junk offends several heuristics: symbols and word length, repeats, and capitals with symbols.
    junk = [lambda: " ".join(w + "$$$$$" for w in RNG.choices(WORDS, k=80)), lambda: (RNG.choice(WORDS) + " ") * 200, lambda: prose(90).upper().replace(" ", "!! ")]
    rows = [(k, prose(90) if k % 5 else junk[k // 5 % 3]()) for k in range(300)]
    judged = quality.score_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sum(r["kept"] == bool(r["doc_id"] % 5) for r in judged) >= 295


def test_copies_of_one_text_do_not_crowd_out_the_scorer_s_sample(spark):
    # Two texts whose hashes are the smallest, by all bits and by the low ones, so that a sample by hash holds them.
    hashes = {xxhash.xxh64_intdigest(t.encode(), 42): t for t in (prose(90) for _ in range(20_000))}
    copied = [hashes[min(hashes, key=lambda h: (h + (1 << 63)) % (1 << 64))], hashes[min(hashes, key=lambda h: h % (1 << 30))]]
    rows = [(k, copied[k % 2]) for k in range(3000)]
    rows += [(k, prose(90) if k % 2 else " ".join(w + "$$$$$" for w in RNG.choices(WORDS, k=80))) for k in range(3000, 3300)]
    table = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    judged = quality.score_quality(table, sample_rows=150).where("doc_id >= 3000").collect()
    assert sum(r["kept"] == bool(r["doc_id"] % 2) for r in judged) >= 295


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
def test_packing_holds_every_token_once(docs):
    from tokenizers import Tokenizer

    path = f"{TOKENIZERS}/word_bpe_49k.json"
    encode = Tokenizer.from_file(path).encode
    pieces = packing.pack_documents(docs, path, length=512).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"] // 7].append((p["start"], bytes(p["ids"])))
        by_sequence[p["sequence_id"]].append((p["offset"], p["length"]))
    for k, text in enumerate(TEXTS):
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        assert zlib.crc32(b"".join(i for _, i in sorted(by_doc[k]))) == zlib.crc32(ids)
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 512 and at & (at - 1) == 0


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
@pytest.mark.parametrize("text", [
    "it's 'S x.'s don't. A.B.C., 1,000.50!", "a_b_. _x, ½. ²,3.14", "E\u0301, e\u0301. \u0130.I \u0958. \u212a,", "x\t.y\r\n z .q 'll.'ll a.'re", "a=\u0338b", "<|endoftext|>. a"])
def test_remembered_words_have_the_ids_of_the_whole_text(text):
    from tokenizers import Tokenizer

    path = f"{TOKENIZERS}/word_bpe_49k.json"
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    with open(path, encoding="utf-8") as f:
        found = packing.WordTokenizer(f.read()).encode(text)
    assert np.frombuffer(found, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
def test_byte_tokens_match_the_library_and_decode_back(docs):
    import tiktoken

    path = f"{TOKENIZERS}/byte_bpe_50k.tiktoken"
    with open(path, "rb") as f:
        ranks = byte_bpe.ByteTokenizer(f.read()).ranks
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    for r in byte_bpe.decode_documents(byte_bpe.encode_documents(docs, path), path).collect():
        text = TEXTS[r["doc_id"] // 7] or ""
        assert r["ids"] == library.encode_ordinary(text) and bytes(r["decoded"]) == text.encode()


def test_empty_tables_give_empty_results(empty):
    for run in (exact.exact_duplicates, exact.drop_exact_duplicates, simhash.near_duplicates, simhash.drop_near_duplicates, pii.find_personal_data,
                pii.redact_documents, licences.scan_licences, quality.score_quality, quality.drop_low_quality, digests.digest_documents):
        assert run(empty).count() == 0, run.__name__
