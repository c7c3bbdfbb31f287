"""A slow, direct Python statement of the bar-message rules, used to check the Spark decoders.

It parses one JSON object allowing single-quoted strings and NaN/Infinity literals, then applies the
field typing rules record by record.
"""

from __future__ import annotations

import math
import re

WS = " \t\r\n"


class NotJson(Exception):
    pass


class _Parser:
    def __init__(self, text: str):
        self.s, self.i = text, 0

    def ws(self):
        while self.i < len(self.s) and self.s[self.i] in WS:
            self.i += 1

    def peek(self):
        return self.s[self.i] if self.i < len(self.s) else ""

    def value(self):
        self.ws()
        c = self.peek()
        if c == "{":
            return ("object", self.obj())
        if c == "[":
            return ("array", self.arr())
        if c in "\"'":
            return ("string", self.string())
        for lit, kind, v in (("true", "bool", True), ("false", "bool", False), ("null", "null", None),
                             ("NaN", "number", "NaN"), ("Infinity", "number", "Infinity"),
                             ("-Infinity", "number", "-Infinity"), ("+Infinity", "number", "Infinity")):
            if self.s.startswith(lit, self.i):
                self.i += len(lit)
                return (kind, v)
        m = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?").match(self.s, self.i)
        if not m or m.end() == self.i:
            raise NotJson
        self.i = m.end()
        return ("number", m.group(0))

    def string(self):
        q = self.s[self.i]
        self.i += 1
        out = []
        while True:
            if self.i >= len(self.s):
                raise NotJson
            c = self.s[self.i]
            if c == q:
                self.i += 1
                return "".join(out)
            if c == "\\":
                self.i += 1
                e = self.s[self.i : self.i + 1]
                if e == "u":
                    out.append(chr(int(self.s[self.i + 1 : self.i + 5], 16)))
                    self.i += 5
                    continue
                out.append({"n": "\n", "t": "\t", "r": "\r", "b": "\b", "f": "\f"}.get(e, e))
                self.i += 1
                continue
            if ord(c) < 32:
                raise NotJson
            out.append(c)
            self.i += 1

    def obj(self):
        self.i += 1
        fields = {}
        self.ws()
        if self.peek() == "}":
            self.i += 1
            return fields
        while True:
            self.ws()
            if self.peek() not in "\"'" or not self.peek():
                raise NotJson
            k = self.string()
            self.ws()
            if self.peek() != ":":
                raise NotJson
            self.i += 1
            fields[k] = self.value()
            self.ws()
            c = self.peek()
            self.i += 1
            if c == "}":
                return fields
            if c != ",":
                raise NotJson

    def arr(self):
        self.i += 1
        items = []
        self.ws()
        if self.peek() == "]":
            self.i += 1
            return items
        while True:
            items.append(self.value())
            self.ws()
            c = self.peek()
            self.i += 1
            if c == "]":
                return items
            if c != ",":
                raise NotJson


def parse_object(text: str) -> dict | None:
    """The fields of ``text`` when it is exactly one JSON object, else None."""
    p = _Parser(text)
    try:
        p.ws()
        if p.peek() != "{":
            return None
        kind, fields = p.value()
        p.ws()
        if p.i != len(p.s):
            return None
        return fields
    except (NotJson, IndexError, ValueError):
        return None


def _double(tok):
    kind, v = tok
    if kind == "null":
        return None, False
    if kind == "number":
        return float(v) if v not in ("NaN", "Infinity", "-Infinity") else float(v.replace("Infinity", "inf").replace("NaN", "nan")), False
    return None, True


def _long(tok):
    kind, v = tok
    if kind == "null":
        return None, False
    if kind == "number" and re.fullmatch(r"-?[0-9]+", v) and -(2**63) <= int(v) < 2**63:
        return int(v), False
    return None, True


def _text(tok):
    kind, v = tok
    if kind == "null":
        return None
    if kind == "string":
        return v
    if kind == "number":
        return v
    if kind == "bool":
        return "true" if v else "false"
    return None


FULL = ["Date", "Open", "High", "Low", "Close", "Adj Close", "Volume", "symbol"]
BASIC = ["Date", "Open", "High", "Low", "Close", "Volume"]


def decode_full(value: bytes | None) -> tuple:
    """(Date, Open, High, Low, Close, Adj Close, Volume, symbol, is_corrupt)."""
    if value is None or len(value) == 0:
        return (None,) * 8 + (False,)
    fields = parse_object(value.decode("utf-8", "replace"))
    if fields is None:
        return (None,) * 8 + (True,)
    out, bad = [], False
    for f in FULL:
        tok = fields.get(f, ("null", None))
        if f in ("Date", "symbol"):
            out.append(_text(tok))
        elif f == "Volume":
            v, b = _long(tok)
            out.append(v)
            bad |= b
        else:
            v, b = _double(tok)
            out.append(v)
            bad |= b
    return tuple(out) + (bad,)


def decode_basic(value: bytes | None) -> tuple:
    """(Date, Open, High, Low, Close, Volume-as-text, is_corrupt)."""
    if value is None or len(value) == 0:
        return (None,) * 6 + (False,)
    fields = parse_object(value.decode("utf-8", "replace"))
    if fields is None:
        return (None,) * 6 + (True,)
    out, bad = [], False
    for f in BASIC:
        tok = fields.get(f, ("null", None))
        if f == "Date":
            out.append(_text(tok))
        elif f == "Volume":
            out.append(_text(tok))
        else:
            v, b = _double(tok)
            out.append(v)
            bad |= b
    return tuple(out) + (bad,)


def same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b
