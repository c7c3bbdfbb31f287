"""Bars out of messages that the ingest cannot decode: Python text, and other spellings of the field names.

Both are rewritten as the JSON that the decoder knows, and then decoded like any other message, so that
their values obey the same rules.
"""

from __future__ import annotations

import ast
import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.messages import TABLE_NAMES, decode_full, keyed_date
from candlewick.functions.scalars import nan_to_null
from candlewick.operators.series import partition_series
from candlewick.workspace import ship_package

#: Field names as the decoder knows them, by their spelling in lower case.
FIELDS = {name.lower(): name for name in TABLE_NAMES} | {"adj_close": "Adj Close"}
PRICES = ["open", "high", "low", "close", "adj_close"]


def with_known_names(text: Column) -> Column:
    """JSON text with every field name in the spelling that the decoder knows."""
    for spelling, name in FIELDS.items():
        text = F.regexp_replace(text, rf"""(?i)([{{,]\s*)(["']){spelling}\2(\s*:)""", rf"$1$2{name}$2$3")
    return text


def _value(node: ast.expr):
    """What a literal stands for; a timestamp stands for its text. Raises ValueError for anything else."""
    match node:
        case ast.Constant(value=str() | int() | float() | None as value):
            return value
        case ast.Name(id="nan"):
            return float("nan")
        case ast.UnaryOp(op=ast.USub() | ast.UAdd() as sign, operand=ast.Constant(value=int() | float() as value)) if not isinstance(value, bool):
            return -value if isinstance(sign, ast.USub) else value
        case ast.Call(func=ast.Name(id="Timestamp"), args=[ast.Constant(value=str() as value)], keywords=[]):
            return value
        case ast.List(elts=items) | ast.Tuple(elts=items):
            return [_value(item) for item in items]
        case ast.Dict(keys=keys, values=values) if None not in keys:
            return {_name(key): _value(value) for key, value in zip(keys, values)}
    raise ValueError("not a literal")


def _name(node: ast.expr) -> str:
    """A key; of a tuple its first item."""
    key = _value(node.elts[0]) if isinstance(node, ast.Tuple) and node.elts else _value(node)
    return key if isinstance(key, str) else json.dumps(key)


def json_of_python(text: str | None) -> str | None:
    """A Python dict literal as JSON with known field names, or None if the whole text is not one."""
    try:
        found = _value(ast.parse((text or "").strip(" \t\r\n"), mode="eval").body)
    except (SyntaxError, ValueError, RecursionError, MemoryError):
        return None
    return json.dumps({FIELDS.get(key.lower(), key): value for key, value in found.items()}) if isinstance(found, dict) else None


def recovered_bars(quarantined: DataFrame) -> DataFrame:
    """The bars in quarantined messages (``partition``, ``offset``, ``text``) that turn out to have a symbol and a valid date.

    A message is read if its whole text is one JSON object or one Python dict literal, in which a value may
    also be ``Timestamp('...')`` or ``nan``, and a key a tuple that starts with the field's name. Names
    match in any case. Only text that is not JSON goes through Python.
    """
    ship_package(quarantined.sparkSession)
    keep = ["partition", "offset", "text"]
    rewrite = F.pandas_udf(lambda texts: texts.map(json_of_python).astype(object).where(lambda t: t.notna(), None), "string")
    quarantined = partition_series(quarantined, ["partition", "offset"])  # few bytes, but much work for each
    as_json = decode_full(quarantined.where("text IS NOT NULL").withColumn("value", with_known_names(F.col("text"))), keep=keep, status=True)
    python = as_json.where("_not_object").select(*keep).withColumn("value", rewrite("text"))
    found = as_json.where("NOT _not_object").unionByName(decode_full(python.where("value IS NOT NULL"), keep=keep, status=True))
    day = keyed_date("Date")
    names = {column: field for field, column in TABLE_NAMES.items()}
    return found.where(F.col("symbol").isNotNull() & day.isNotNull()).select(
        "partition", "offset", "symbol", day.alias("date"), *[nan_to_null(F.col(f"`{names[c]}`")).alias(c) for c in PRICES], F.col("Volume").alias("volume"))
