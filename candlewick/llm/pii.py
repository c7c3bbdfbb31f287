"""Personal data: find it in whole texts and redact it.

Generators of high recall propose spans that may overlap. Spans of an unmistakable format are personal
data as they stand; boosted trees judge all others by their format and the words around them, and a
threshold per kind, calibrated for precision on held-out examples, selects those to redact.
"""

from __future__ import annotations

import random
import re
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candlewick.llm.batches import in_slices, with_results
from candlewick.llm.trees import BoostedTrees, fit_trees
from candlewick.workspace import ship_package

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, place in KINDS, end

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile(r"[0-9]")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Proposals beyond the plain formats: numbers written in groups without a country code, card numbers with
# other separators, addresses spelled with "(at)" and "(dot)", and addresses of eight hexadecimal groups.
_GROUPED = re.compile(r"(?<![0-9.,/+-])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,5}\)|[0-9]{2,}+)(?:[ ./-]{1,2}[0-9]{2,}+){1,5}(?![0-9.,/-]?[0-9])")
_SPELLED = re.compile(r"[\[(] ?at ?[\])] ?([A-Za-z0-9-]{1,63}(?: ?(?:[\[(] ?dot ?[\])]|\.) ?[A-Za-z0-9-]{1,63}){1,5})", re.IGNORECASE)
_HEX_GROUPS = re.compile(r"(?<![0-9A-Fa-f:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){7}(?![0-9A-Fa-f:])")

CUES = (
    r"mail|contact|write to|reach|escribe|schreib|écri",
    r"\bip\b|host|server|address|login|client",
    r"card|visa|credit|debit|pay|tarjeta|karte|carte",
    r"phone|\btel|call|mobile|\bfax|whatsapp|cell|ring|anruf|llama|appel",
    r"order|invoice|isbn|serial|version|ref\b|\bid\b|article|part|page|date|score|total|price|chapter|section|build|code",
)


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [d * 2 - 9 * (d > 4) for d in values[1::2]]) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Spans of unmistakable format, leftmost and non-overlapping within each kind."""
    spans: list[Span] = []
    at, end = text.find("@"), 0
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            spans.append((start, 0, end))
        at = text.find("@", max(at + 1, end))
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
                spans.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                spans.append((m.start(), 2, m.end()))
        for m in _PHONE.finditer(text):
            if 10 <= sum(map(str.isdigit, m[0])) <= 15:
                spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def proposals(text: str) -> list[Span]:
    """Further spans that may be personal data; they may overlap each other and the plain ones."""
    spans: list[Span] = []
    if _DIGIT.search(text):
        for m in _GROUPED.finditer(text):
            n = sum(map(str.isdigit, m[0]))
            if 7 <= n <= 12:
                spans.append((m.start(), 3, m.end()))
            elif 13 <= n <= 19:
                spans.append((m.start(), 2, m.end()))
    if "(" in text or "[" in text:
        for m in _SPELLED.finditer(text):
            end = start = m.start() - (text[m.start() - 1:m.start()] == " ")
            while start > 0 and text[start - 1] in _LOCAL:
                start -= 1
            if start < end:
                spans.append((start, 0, m.end()))
    if ":" in text:
        spans += [(m.start(), 1, m.end()) for m in _HEX_GROUPS.finditer(text)]
    return spans


def describe(text: str, span: Span) -> list[float]:
    """Format and context features of one proposed span."""
    start, kind, end = span
    body, before, after = text[start:end], text[max(0, start - 40):start].lower(), text[end:end + 20].lower()
    digits = "".join(c for c in body if c.isdigit())
    groups = [len(g) for g in re.findall(r"[0-9]+", body)] or [0]
    separators = set(re.sub(r"[0-9A-Za-z]", "", body))
    dated = re.search(r"(?:19|20)[0-9]{2}[ ./-][0-9]{2}[ ./-][0-9]{2}(?![0-9])|(?<![0-9])[0-9]{2}[ ./-][0-9]{2}[ ./-](?:19|20)[0-9]{2}", body)
    return [float(kind == k) for k in range(4)] + [
        float(len(digits)), float(len(body)), float(len(groups)), float(max(groups)), float(min(groups)), float(groups[-1]),
        float(len(separators)), float("(" in separators), float("." in separators), float("/" in separators),
        float(bool(digits) and luhn(digits)), float(bool(dated)), float("dot" in body.lower()), float(bool(re.search("[A-Fa-f]", body))),
        float(before[-1:].isalnum() or before[-1:] in ("#", "$", "€", "£")), float(after[:1].isalnum() or after[:1] in ("%", "€")),
    ] + [float(bool(re.search(cue, before))) for cue in CUES]


@dataclass(frozen=True)
class SpanModel:
    trees: BoostedTrees
    thresholds: tuple[float, ...]  # log-odds from which a span of each kind is personal data

    def select(self, text: str) -> list[Span]:
        """All plain spans, and the best-scored proposals that pass their threshold and overlap nothing chosen before."""
        chosen = plain_spans(text)
        found = [s for s in proposals(text) if not any(s[0] < e and b < s[2] for b, _, e in chosen)]
        if found:
            scores = self.trees.predict(np.array([describe(text, s) for s in found]))
            added: list[Span] = []
            for score, span in sorted(zip(-scores, found)):
                if -score >= self.thresholds[span[1]] and not any(span[0] < e and b < span[2] for b, _, e in added):
                    added.append(span)
            chosen = sorted(chosen + added)
        return chosen


def _examples(rng: random.Random, count: int) -> list[tuple[str, Span, int]]:
    """Sentences made up for training, each with a proposed span and whether it is personal data."""
    d = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    word = lambda: "".join(rng.choice("abcdefghilmnoprstuv") for _ in range(rng.randint(3, 9)))
    say = lambda *cues: f"{word()} {word()} {rng.choice(cues)}{rng.choice([' ', ': ', ' is ', ' no. '])}"

    def card(valid: bool) -> str:
        number = d(15)
        check = next(c for c in "0123456789" if luhn(number + c) == valid)
        number, mark = number + check, rng.choice("./ -")
        return mark.join(number[i:i + 4] for i in range(0, 16, 4))

    makers = [
        (1, lambda: (say("call", "phone", "tel", "mobile", "fax", "whatsapp"), rng.choice([f"({d(3)}) {d(3)}-{d(4)}", f"{d(3)}-{d(3)}-{d(4)}", f"0{d(3)} {d(6)}", f"0{d(2)} {d(7)}", f"0{d(3)}/{d(7)}", f"0{d(2)} {d(4)} {d(4)}"]))),
        (1, lambda: (f"{word()} {word()} ", f"({d(3)}) {d(3)}-{d(4)}")),
        (0, lambda: (say("order", "invoice", "serial", "ref", "isbn", "version", "id", "part", "total"), rng.choice([f"{d(3)}-{d(3)}-{d(4)}", f"{d(4)} {d(4)}", f"{d(2)}.{d(3)}.{d(3)}", f"{d(3)} {d(3)} {d(3)}", f"{d(3)} {d(7)}", f"{d(2)}/{d(8)}"]))),
        (0, lambda: (f"{word()} {word()} ", rng.choice([f"20{d(2)}-{d(2)}-{d(2)}", f"{d(2)}/{d(2)}/19{d(2)}", f"{d(3)} {d(3)} {d(3)}", f"{d(4)}-{d(4)}", f"{d(2)}.{d(2)}.20{d(2)}"]))),
        (1, lambda: (say("card", "visa", "credit", "pay"), card(True))),
        (0, lambda: (say("order", "serial", "code", "id"), card(False))),
        (0, lambda: (f"{word()} {word()} ", card(False))),
        (1, lambda: (say("mail", "contact", "reach", word()), f"{word()}{rng.choice(['', '.' + word()])} {rng.choice(['(at)', '[at]', '( at )'])} {word()}{rng.choice([' (dot) ', ' [dot] ', '.'])}com")),
        (0, lambda: (say("meet", "arrive", "sold"), f"{word()} (at) {word()}. {word().title()}")),
        (1, lambda: (say("ip", "host", "server", word()), ":".join([f"{rng.randrange(0xa000, 0x10000):x}"] + [f"{rng.getrandbits(bits):x}" for bits in rng.choices([1, 4, 16, rng.choice([1, 16])], k=7)]))),
        (0, lambda: (say("time", "score", "code"), ":".join(d(2) for _ in range(8)))),
    ]
    out = []
    while len(out) < count:
        label, make = rng.choice(makers)
        lead, body = make()
        text = f"{lead}{body} {word()}."
        out += [(text, s, label) for s in proposals(text) if s[0] <= len(lead) + 1 and s[2] >= len(lead) + len(body) - 1]
    return out


@cache
def span_model(examples: int = 4000, precision: float = 0.98, seed: int = 7) -> SpanModel:
    """Fit the trees on half of ``examples`` made-up spans and set each kind's threshold on the other half: the lowest
    score from which at least ``precision`` of the spans are personal data."""
    rows = _examples(random.Random(seed), examples)
    x = np.array([describe(text, span) for text, span, _ in rows])
    y = np.array([label for *_, label in rows], float)
    trees = fit_trees(x[::2], y[::2])
    scores, truth, kinds = trees.predict(x[1::2]), y[1::2], np.array([span[1] for _, span, _ in rows[1::2]])
    thresholds = []
    for kind in range(len(KINDS)):
        order = np.argsort(-scores[kinds == kind])
        right = truth[kinds == kind][order].cumsum() / np.arange(1, len(order) + 1)
        good = np.flatnonzero(right >= precision)
        thresholds.append(max(0.0, float(scores[kinds == kind][order][good[-1]])) if len(good) else np.inf)
    return SpanModel(trees, tuple(thresholds))


def spell(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: (id, plain string, spans string), each listing ``kind:start:end`` by start, comma-joined.

    Positions are code points, ends exclusive. ``plain`` has the spans of unmistakable format and ``spans``
    those and the ones the trees add. A null or empty text has none; an empty table gives an empty
    result. Other columns of ``docs`` are ignored.
    """
    ship_package(docs.sparkSession)
    model = span_model()

    def find(texts):
        texts = [t or "" for t in texts]
        return {"plain": [spell(plain_spans(t)) for t in texts], "spans": [spell(model.select(t)) for t in texts]}

    return with_results(docs, [id_col], text_col, find, "plain string, spans string")


def redact(text: str, spans: list[Span]) -> str:
    """Replace every span by its kind in brackets; spans that overlap become one, named by the first."""
    out, end = [], 0
    for start, kind, stop in spans:
        if start >= end:
            out += [text[end:start], f"[{KINDS[kind].upper()}]"]
        end = max(end, stop)
    return "".join(out) + text[end:]


def redact_documents(docs: DataFrame, text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """``docs`` with personal data replaced in ``text_col`` and the new length in ``length_col``, if there is such a column.

    Null texts stay null, and all other columns stay as they are.
    """
    ship_package(docs.sparkSession)
    model, columns = span_model(), docs.columns
    at, length_at = columns.index(text_col), columns.index(length_col) if length_col in columns else None

    def clean(batches):
        for batch in in_slices(batches):
            texts = batch.column(at).to_pylist()
            new = [t and redact(t, model.select(t)) for t in texts]
            arrays = list(batch.columns)
            arrays[at] = pa.array(new, batch.schema.field(at).type)
            if length_at is not None:
                old = arrays[length_at].to_pylist()
                arrays[length_at] = pa.array([n if a == b else len(b) for n, a, b in zip(old, texts, new)], batch.schema.field(length_at).type)
            yield pa.RecordBatch.from_arrays(arrays, schema=batch.schema)

    return docs.mapInArrow(clean, docs.schema)
