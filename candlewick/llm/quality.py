"""Text quality classifier trained without labels.

Overlapping heuristics vote on every document. Expectation-maximisation over the counts of all vote
patterns estimates how accurate each heuristic is, which turns a pattern into a probability that the
document is good. Those posteriors label a bounded sample, on which a hashed linear scorer is trained;
the scorer then judges every document. It sees the text itself (hashed byte trigrams) beside the
heuristics' measurements, so it also judges documents on which the heuristics abstain or disagree.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.batches import in_slices, with_results
from candlewick.workspace import ship_package

TRIGRAM_BITS = 11
BINS = 16
MOST_COPIES = 10
MEASURES = ("symbol_share", "capital_share", "distinct_words", "repeated_neighbours", "distinct_lines", "word_bytes",
            "longest_word", "bare_symbols")
#: Per measure: the value up to which it votes one way and from which it votes the other way (between the
#: two it abstains), and the vote of the low side: 1 good, -1 bad.
VOTES = {
    "symbol_share": (0.01, 0.03, 1),
    "capital_share": (0.12, 0.4, 1),
    "distinct_words": (0.3, 0.5, -1),
    "repeated_neighbours": (0.1, 0.25, 1),
    "distinct_lines": (0.4, 0.7, -1),
    "word_bytes": (8.5, 9.5, 1),
    "longest_word": (60, 400, 1),
    "bare_symbols": (0.03, 0.1, 1),
}
#: How often a heuristic is expected to vote bad, abstain and vote good on a bad and on a good document.
BELIEF = ((0.25, 0.1, 0.65), (0.0005, 0.05, 0.9495))
_SYMBOLS = np.frombuffer(b"!*#$%&|<>{}[]=~^_\\", np.uint8)

# Scripts written without spaces: Chinese and Japanese words have about two characters, Thai, Lao, Burmese and Khmer ones
# about five. As in spaced text, punctuation belongs to the word beside it.
_SHORT, _LONG = r"\u3041-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\U00020000-\U0003FFFF", r"\u0E01-\u0EFF\u1000-\u109F\u1780-\u17FF"
_MARKS = r"[\u2010-\u2027\u3001-\u301F\uFF01-\uFF0F\uFF1A-\uFF20\uFF5F-\uFF65!-/:-?]*"
_UNSPACED = re.compile(f"[{_SHORT}{_LONG}]")
_WORDS = re.compile(rf"{_MARKS}(?:[{_SHORT}]{{1,2}}|[{_LONG}]{{1,5}}){_MARKS}|[^\s{_SHORT}{_LONG}]+")


def words_of(text: str) -> list[str]:
    """The words of a text; where a script has no spaces, pieces as long as its words are."""
    return _WORDS.findall(text) if _UNSPACED.search(text) else text.split()


def measure(text: str) -> list[float]:
    """The heuristics' measurements of one text, in the order of ``MEASURES``; all of them need the whole text."""
    raw = text.encode()
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    upper, lower = counts[65:91].sum(), counts[97:123].sum()
    words = words_of(text)
    lines = [line for line in text.split("\n") if line.strip()]
    n = max(1, len(words))
    distinct = set(words)
    bare = {w for w in distinct if len(w) < 4 and not any(map(str.isalnum, w))}
    # A long text reuses its common words, so distinct words are measured against the square root beyond 2,000 words.
    expected = n if n <= 2000 else (2000 * n) ** 0.5
    return [
        float(counts[_SYMBOLS].sum()) / max(1, len(raw)),
        float(upper) / max(40, upper + lower),  # a few capitals say little in a text of a few words
        len(distinct) / expected,
        sum(map(str.__eq__, words, words[1:])) / n,
        len(set(lines)) / max(1, len(lines)),
        (len(raw) + 120) / (n + 20),  # drawn towards six bytes in short texts
        float(max(map(len, words), default=0)),
        sum(map(bare.__contains__, words)) / max(30, n),
    ]


def votes(measures: np.ndarray, empty: np.ndarray) -> np.ndarray:
    """Votes of every heuristic (columns) on every document: 1 good, -1 bad, 0 abstains; on empty texts all vote bad."""
    out = np.zeros(measures.shape, np.int8)
    for k, name in enumerate(MEASURES):
        low, high, sign = VOTES[name]
        out[:, k] = np.where(measures[:, k] <= low, sign, np.where(measures[:, k] >= high, -sign, 0))
    out[empty] = -1
    return out


@dataclass(frozen=True)
class LabelModel:
    """Each heuristic's chance of voting good, abstaining or bad on a good and on a bad document."""

    prior: float
    chances: np.ndarray  # [bad or good document, heuristic, vote + 1]

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Probability that a document with these votes is good."""
        index = np.arange(patterns.shape[1])
        logs = [np.log(self.chances[side][index, patterns + 1]).sum(axis=1) for side in (0, 1)]
        gap = logs[1] - logs[0] + np.log(self.prior / (1 - self.prior))
        return 1 / (1 + np.exp(-np.clip(gap, -500, 500)))


def fit_label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> LabelModel:
    """Expectation-maximisation over distinct vote patterns and how many documents show each.

    It starts from the heuristics' own claim (a document is suspect as soon as one objects). Every estimate
    is drawn towards ``BELIEF`` by a tenth of the documents: objections are rare on good documents, and a
    bad one need not offend more than a few heuristics. Agreement is all the evidence there is: a kind of
    fault that only ever one heuristic objects to may pass for that heuristic's own mistake.
    """
    good = np.where((patterns < 0).any(axis=1), 0.1, 0.9)
    model, drawn = None, 0.1 * counts.sum()
    for _ in range(rounds):
        chances = np.empty((2, patterns.shape[1], 3))
        for side, weight in ((0, counts * (1 - good)), (1, counts * good)):
            for vote in (-1, 0, 1):
                chances[side, :, vote + 1] = ((patterns == vote) * weight[:, None]).sum(axis=0) + drawn * BELIEF[side][vote + 1]
            chances[side] /= chances[side].sum(axis=1, keepdims=True)
        model = LabelModel(float(((counts * good).sum() + 1) / (counts.sum() + 2)), chances)
        good = model.posterior(patterns)
    return model


def hashed(text: str, measures: np.ndarray) -> np.ndarray:
    """Feature vector of one text: shares of its hashed byte trigrams, then one-hot bins of its measurements."""
    size = 1 << TRIGRAM_BITS
    raw = np.frombuffer(text.encode(), np.uint8)
    out = np.zeros(size + len(MEASURES) * BINS, np.float32)
    if len(raw) >= 3:
        key = raw[:-2].astype(np.uint32)
        key *= np.uint32(961)
        key += raw[1:-1] * np.uint32(31)
        key += raw[2:]
        key *= np.uint32(2654435761)
        key >>= np.uint32(32 - TRIGRAM_BITS)
        shares = np.bincount(key, minlength=size) / len(key)
        out[:size] = np.sqrt(shares)
    # Bins are finest around each heuristic's own thresholds, on a scale where those lie at a third and two thirds.
    for k, name in enumerate(MEASURES):
        low, high, _ = VOTES[name]
        place = (measures[k] - low) / (high - low) / 3 + 1 / 3
        out[size + k * BINS + int(np.clip(place * BINS, 0, BINS - 1))] = 1
    return out


def fit_scorer(features: np.ndarray, good: np.ndarray, copies: np.ndarray, rounds: int = 300, rate: float = 1.0,
               decay: float = 1e-4) -> np.ndarray:
    """Weights of a logistic scorer (the last is the intercept) for soft labels, both classes weighing the same.

    Within its class, a text weighs as much as it has copies, up to ``MOST_COPIES``.
    """
    weight = np.minimum(copies, MOST_COPIES) / np.minimum(copies, MOST_COPIES).mean()
    share = (weight * (good >= 0.5)).mean()
    weight = weight * np.where(good >= 0.5, 0.5 / max(1e-9, share), 0.5 / max(1e-9, 1 - share))
    x = np.hstack([features, np.ones((len(features), 1), np.float32)])
    w, speed = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = x.T @ ((p - good) * weight).astype(np.float32) / len(x) + decay * w
        speed = 0.9 * speed + step
        w -= rate * speed
    return w


@dataclass(frozen=True)
class QualityModel:
    label_model: LabelModel
    weights: np.ndarray
    threshold: float

    def judge(self, texts: list[str | None]) -> pd.DataFrame:
        """Votes, label-model posterior, score and verdict of each text."""
        values = [t or "" for t in texts]
        measures, cast = _votes_of(values)
        margin = np.array([hashed(t, m) @ self.weights[:-1] for t, m in zip(values, measures)]).reshape(-1) + self.weights[-1]
        score = 1 / (1 + np.exp(-np.clip(margin, -500, 500).astype(float)))
        score[[not t.strip() for t in values]] = 0
        return pd.DataFrame({"votes": _spelled(cast), "weak_label": self.label_model.posterior(cast), "score": score,
                             "kept": score >= self.threshold})


def _votes_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    measures = np.array([measure(t) for t in texts]).reshape(-1, len(MEASURES))
    return measures, votes(measures, np.array([not t.strip() for t in texts], bool))


def _spelled(cast: np.ndarray) -> list[str]:
    return ["".join("-0+"[v + 1] for v in row) for row in cast]


def _read_votes(column) -> np.ndarray:
    return np.array([["-0+".index(c) - 1 for c in v] for v in column])


def fit_quality(docs: DataFrame, text_col: str = "text", sample_rows: int = 3000, threshold: float = 0.5) -> QualityModel | None:
    """Fit both models on ``docs``; None if it has no rows.

    Vote patterns are counted over all documents. Only the scorer is fitted on a sample: the ``sample_rows``
    distinct texts with the smallest hashes, so copies take no other text's place and every run draws the same.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("_text"))

    def cast_votes(batches):
        for batch in in_slices(batches):
            yield pa.RecordBatch.from_pydict({"votes": pa.array(_spelled(_votes_of(batch.column(0).to_pylist())[1]), pa.string())})

    def with_features(batches):
        seen = set()  # never more than the sample
        for batch in in_slices(batches):
            new = {h: k for k, h in enumerate(batch.column(0).to_pylist()) if h not in seen}
            seen.update(new)
            values = batch.column(1).take(pa.array(new.values(), pa.int64())).to_pylist()
            measures, cast = _votes_of(values)
            rows = [hashed(t, m).astype(np.float16).tobytes() for t, m in zip(values, measures)]
            yield pa.RecordBatch.from_pydict({"hash": pa.array(new, pa.int64()), "votes": pa.array(_spelled(cast), pa.string()),
                                              "features": pa.array(rows, pa.binary())})

    # One row per distinct pattern reaches the driver: at most 3 to the power of the number of heuristics.
    counts = texts.mapInArrow(cast_votes, "votes string").groupBy("votes").count().toPandas()
    if counts.empty:
        return None
    label_model = fit_label_model(_read_votes(counts["votes"]), counts["count"].to_numpy(float))
    texts = texts.select(F.xxhash64("_text").alias("hash"), "_text")
    drawn = texts.groupBy("hash").agg(F.count("*").alias("copies")).orderBy("hash").limit(sample_rows).toPandas()
    chosen = texts.where(F.col("hash") <= int(drawn["hash"].max()))
    sample = chosen.mapInArrow(with_features, "hash long, votes string, features binary").dropDuplicates(["hash"]).toPandas()
    sample = drawn.merge(sample, on="hash")
    features = np.stack([np.frombuffer(f, np.float16) for f in sample["features"]]).astype(np.float32)
    good = label_model.posterior(_read_votes(sample["votes"]))
    return QualityModel(label_model, fit_scorer(features, good, sample["copies"].to_numpy(float)), threshold)


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Judge every document: (id, votes string, weak_label double, score double, kept boolean).

    ``weak_label`` is the label model's posterior and ``score`` the linear scorer's probability that the
    document is good; it is kept from the threshold on. A null or blank text is bad (score 0), equal
    texts get equal scores, repeated rows give repeated rows, and an empty table gives an empty result.
    Other columns of ``docs`` are ignored. ``options`` are those of ``fit_quality``.
    """
    model = fit_quality(docs, text_col, **options)

    return with_results(docs, [id_col], text_col, lambda texts: model.judge(texts).to_dict("list"),
                        "votes string, weak_label double, score double, kept boolean")


def drop_low_quality(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` whose text is judged good, with all their columns as they are."""
    model = fit_quality(docs, text_col, **options)
    place = docs.columns.index(text_col)

    def keep(batches):
        for batch in in_slices(batches):
            yield batch.filter(pa.array(model.judge(batch.column(place).to_pylist())["kept"].to_numpy(bool)))

    return docs.mapInArrow(keep, docs.schema)
