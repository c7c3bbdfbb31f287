"""Licence texts, personal data and near copies in forms that no training data or generator made; all names and numbers are made up."""

from __future__ import annotations

import numpy as np
import pytest

from candlewick.llm import simhash
from candlewick.llm.licences import SENTENCES, WORDINGS, licences
from candlewick.llm.pii import KINDS, span_model

GRANT, CONDITION = SENTENCES["mit-grant"], SENTENCES["mit-condition"]


@pytest.mark.parametrize("text, known", [
    (f"{GRANT}:\n\n{CONDITION}.", ["MIT"]),
    (f"{GRANT}:\n\n{WORDINGS[0][1]}.", ["MIT"]),
    (f"{WORDINGS[1][1]}.\n\nTHE SOFTWARE IS PROVIDED \"AS IS\"", ["MIT-0"]),
    ("                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Everyone may copy", ["GPL-3.0"]),
    ("                                 Apache License\n                           Version 2.0, January 2004\n\n   TERMS", ["Apache-2.0"]),
])
def test_full_licence_texts(text, known):
    assert [name for *_, name in licences(text)] == known


@pytest.mark.parametrize("text, kind, body", [
    ("Tel. 030 1234567", "phone", "030 1234567"),
    ("You can phone us: (030) 7654321.", "phone", "(030) 7654321"),
    ("the server has ip fe80:0:0:0:1:2:3:4 today", "ip", "fe80:0:0:0:1:2:3:4"),
    ("Please write to jane.roe (at) example (dot) org soon", "email", "jane.roe (at) example (dot) org"),
])
def test_personal_data_in_common_forms(text, kind, body):
    assert [(KINDS[k], text[a:b]) for a, k, b in span_model().select(text)] == [(kind, body)]


@pytest.mark.parametrize("text", ["Order no. 030 1234567 was sent", "on 12 10 2024 and 2024-12-10", "splits 10:11:12:13:14:15:16:17", "chapter 12.345.678"])
def test_other_numbers_are_left_alone(text):
    assert span_model().select(text) == []


def test_comparison_ends_early_where_nothing_is_near(monkeypatch):
    seen, exceeds = [], simhash._exceeds
    monkeypatch.setattr(simhash, "_exceeds", lambda counters, radius: seen.append(len(counters[0])) or exceeds(counters, radius))
    prints = np.random.default_rng(1).integers(0, 2 ** 64, 300, np.uint64)
    alone = simhash.within(prints, 2)
    assert len(seen) < 4 and np.bitwise_count(alone).sum() == 300
    seen.clear()
    prints[7] = prints[250] ^ np.uint64(5)
    near = np.unpackbits(simhash.within(prints, 2).astype("<u8").view(np.uint8), axis=1, bitorder="little")[:, :300]
    assert seen[-1] == 2 and len(seen) == 4  # only the two near rows are compared to the end
    assert (near == (np.bitwise_count(prints[:, None] ^ prints) <= 2)).all()
