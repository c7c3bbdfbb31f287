"""Texts in scripts without spaces are judged like others. The texts are made up from frequent characters and syllables."""

from __future__ import annotations

import os
import random

import pytest

from candlewick.llm.packing import WordTokenizer
from candlewick.llm.quality import measure, score_quality, words_of

RNG = random.Random(8)
HAN = [chr(0x4E00 + k * 13) for k in range(1200)]
KANA = [chr(c) for c in range(0x3042, 0x3094)]
THAI = [a + b for a in "กขคงจชดตทนบปพมยรลวสห" for b in ("า", "ี", "ู", "อ", "่", "ัน", "าม", "ง", "ก")]
COMMON = [1 / (k + 8) for k in range(1200)]


def clean(script: str, sentences: int) -> str:
    if script == "thai":
        return " ".join("".join(RNG.choices(THAI, k=RNG.randint(12, 40))) for _ in range(sentences))
    kinds = {"chinese": lambda: RNG.choices(HAN, COMMON)[0], "japanese": lambda: RNG.choice(KANA) if RNG.random() < .6 else RNG.choices(HAN, COMMON)[0]}
    clause = lambda: "".join(kinds[script]() for _ in range(RNG.randint(5, 15)))
    return "".join(f"{clause()}{RNG.choice(['', '，' + clause()])}。{RNG.choice(['', '', chr(10)])}" for _ in range(sentences))


def test_words_of_unspaced_scripts():
    assert words_of("你好，世界。 abc def") == ["你好，", "世界。", "abc", "def"]
    assert words_of("plain, words\n") == ["plain,", "words"]
    assert max(map(len, words_of("ก" * 5000))) <= 5 and measure("")[0] == 0


@pytest.mark.parametrize("script", ["chinese", "japanese", "thai"])
def test_clean_texts_stay_and_junk_goes(spark, data_root, script):
    corpus = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "text")
    good = [clean(script, RNG.choice([5, 12, 40, 300])) for _ in range(60)]
    phrase = clean(script, 1).strip()
    junk = [f"{phrase}\n" * 60, phrase[:4] * 400, "".join(f"{clean(script, 1)} ### $$ %% || {{}} " for _ in range(40))]
    rows = [(10**6 + k, t) for k, t in enumerate(good)] + [(2 * 10**6 + k, t) for k, t in enumerate(junk)]
    kept = {r.doc_id for r in score_quality(corpus.union(spark.createDataFrame(rows, corpus.schema))).where("kept").collect()}
    assert sum(10**6 <= i < 2 * 10**6 for i in kept) >= 57
    assert not any(i >= 2 * 10**6 for i in kept)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_the_tokenizer_remembers_no_long_words():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as f:
        tokenizer = WordTokenizer(f.read())
    texts = [clean("chinese", 40).replace("\n", "") for _ in range(50)] + ["short words here"]
    ids = [tokenizer.encode(t) for t in texts]
    assert ids == [tokenizer.encode(t) for t in texts] and len(ids[0]) > 400
    assert 3 <= len(tokenizer.known) < 20 and max(map(len, tokenizer.known)) <= 40
