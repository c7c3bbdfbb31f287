"""The credential scan; all credentials and texts here are made up for the tests."""

from __future__ import annotations

import random
import string

import pytest
import regex

from candlewick.llm.secrets import Novelty, find_secrets, identifier_dictionary, secrets_in

RNG = random.Random(11)
ASSIGN = regex.compile(r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS, HEX = regex.compile("AKIA[A-Z0-9]+"), regex.compile("[0-9a-f]+")


def plain(text: str | None) -> list[tuple[int, int, str, int]]:
    spans = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text or "") if len(m[2]) >= 12]
    spans += [(m.start(), 1, "access", m.end()) for m in ACCESS.finditer(text or "") if len(m[0]) >= 18]
    return sorted(spans + [(m.start(), 2, "hex", m.end()) for m in HEX.finditer(text or "") if len(m[0]) >= 16])


def random_text() -> str:
    parts = ["password", "PassWd", "secret", "toKen", "toKen", "ſecret", "api_key", "APIKEY", "apikey", '"', "'", " ", "  ", ":", "=", "AKIA", "é", "\n",
             "AKIAQ7Q7Q7Q7Q7Q7Q7", "0123456789abcdef", "deadbeef", "x-y.z/", "ABCDEFGH1234", "😀", "==", "short", "-"]
    return "".join(RNG.choices(parts, k=RNG.randint(1, 25)))


def test_known_formats_match_plain_patterns(spark):
    texts = [None, "", " ", "a" * 100_000, "token = " + "b" * 50_000, *[random_text() for _ in range(2000)]]
    rows = [(2**53 + 1 + k if k % 7 else None, t, "x") for k, t in enumerate(texts)] * 2
    frame = spark.createDataFrame(rows, "doc_id long, text string, secrets string").repartition(3)
    got = find_secrets(frame, dictionary=b"")
    assert got.columns == ["doc_id", "secrets"]
    found = [(r.doc_id, tuple((s.start, s.kind, s.end) for s in r.secrets if s.kind != "novel")) for r in got.collect()]
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(found, key=key) == sorted([(i, tuple((a, k, b) for a, _, k, b in plain(t))) for i, t, _ in rows], key=key)


@pytest.fixture(scope="module")
def names():
    parts = ["customer", "ledger", "invoice", "billing", "reader", "parcel", "Total", "Handler", "weekly", "report", "archive", "Region"]
    return ["_".join(RNG.choices(parts, k=RNG.randint(2, 3))) + str(RNG.randint(1, 9)) for _ in range(150)]


def test_random_strings_near_sensitive_words_are_told_from_names(spark, names):
    corpus = spark.createDataFrame([(" ".join(RNG.choices(names, k=40)),) for _ in range(200)], "text string")
    novelty = Novelty(identifier_dictionary(corpus))
    leads = ["the client key is ", "Authorization: Bearer ", "-----BEGIN PRIVATE KEY-----\n", "session cookie "]
    novel = lambda text: [text[s["start"]:s["end"]] for s in secrets_in(text, novelty, 0.9) if s["kind"] == "novel"]
    made = ["".join(RNG.choices(string.ascii_letters + string.digits + "+/", k=RNG.randint(24, 64))) for _ in range(200)]
    caught = sum(novel(f"{RNG.choice(leads)}{s} and {RNG.choice(names)}") == [s] for s in made)
    alarms = sum(bool(novel(f"{RNG.choice(leads)}{n} and {RNG.choice(names)}")) for n in names)
    assert caught >= 190 and alarms <= 3
    assert not novel(f"a random string {made[0]} far from any cue")


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert identifier_dictionary(empty) == b""
    assert find_secrets(empty).dtypes[0] == ("doc_id", "bigint") and find_secrets(empty).isEmpty()
