"""Bar messages on the topic: decoding the producer formats and encoding bars back into messages.

Decoding is one ``from_json`` pass in permissive mode with partial results, so a wrongly typed field
becomes NULL while the rest of the record is kept. Three gaps between Jackson's behaviour and the
message rules are closed with cheap expressions that only run on the rare rows that need them:

* a quoted ``"NaN"`` or ``"Infinity"`` is a string, so it must not decode as a number;
* text with anything after the closing brace is not one JSON object;
* the basic decoder keeps a numeric ``Volume`` exactly as written (Jackson would print
  ``29520329.0`` as ``2.9520329E7``).
"""

from __future__ import annotations

import json
import re
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.functions.scalars import col_, leading_date

CORRUPT = "_corrupt_record"
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "true",
    "allowNonNumericNumbers": "true",
}

# Message field -> price-table column.
TABLE_NAMES = {
    "Date": "date",
    "Open": "open",
    "High": "high",
    "Low": "low",
    "Close": "close",
    "Adj Close": "adj_close",
    "Volume": "volume",
    "symbol": "symbol",
}
PRICE_FIELDS = ["Open", "High", "Low", "Close"]


def message_schema() -> T.StructType:
    """The eight-field bar message, read from the schema document shipped with the package."""
    text = resources.files("candlewick.sources").joinpath("bar_message.schema.json").read_text()
    return T.StructType.fromJson(json.loads(text))


def basic_schema() -> T.StructType:
    """The six-field basic message: no symbol or adjusted close, volume kept as text."""
    return T.StructType(
        [T.StructField("Date", T.StringType())]
        + [T.StructField(f, T.DoubleType()) for f in PRICE_FIELDS]
        + [T.StructField("Volume", T.StringType())]
    )


def _with_corrupt(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])


# A nested object or array that holds no other, with what stands before it. Braces inside strings don't count.
_INNERMOST = r"""([:\[,][ \t\r\n]*)[{\[](?:[^{}\[\]"']++|"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+')*+[}\]]"""


def _top_level(text: Column) -> Column:
    """The text with all nested objects and arrays replaced by null, so that a search finds only the record's own fields."""
    openings = F.regexp_count(text, F.lit(r"[{\[]"))
    flat = F.reduce(F.sequence(F.lit(2), openings), text, lambda t, _: F.regexp_replace(t, _INNERMOST, "$1null"))
    return F.when(openings > 1, flat).otherwise(text)


def _key_pattern(key: str) -> str:
    return "[{,]\\s*[\"']" + re.escape(key) + "[\"']\\s*:\\s*"


def _quoted_value(text: Column, key: str) -> Column:
    """The key's value is a quoted string in the raw text."""
    return _top_level(text).rlike(_key_pattern(key) + "[\"']")


def _is_blank(value: Column) -> Column:
    return value.isNull() | (F.length(value) == 0)


def _parse_once(df: DataFrame, keep: list[str], value: str, parsed: Column) -> DataFrame:
    """Parse each record once and expose the result as ``_m``, with ``_blank`` and ``_text``.

    The parsed struct leaves through a one-element generator. Catalyst pushes a later filter on
    decoded fields through projections by inlining them, which would re-run the JSON parser once per
    field reference and below any repartition; it does not push such filters below a generator.
    """
    staged = df.select(*keep, _is_blank(F.col(value)).alias("_blank"),
                       F.col(value).cast("string").alias("_text"), F.array(parsed).alias("_parsed"))
    return staged.select(*keep, "_blank", "_text", F.explode_outer("_parsed").alias("_m"))


def _not_one_object(text: Column, parsed: Column, fields: list[str]) -> Column:
    """Non-blank text that is not exactly one JSON object.

    Trailing text after the last brace disqualifies at once. Otherwise a record whose typed parse
    failed with every field NULL is parsed again with a schema that cannot fail on types, which
    separates syntax errors from an object whose fields are all wrongly typed.
    """
    all_null = F.lit(True)
    for f in fields:
        all_null = all_null & parsed[f].isNull()
    probe = F.from_json(text, T.StructType([T.StructField("_object_probe", T.StringType()),
                                             T.StructField(CORRUPT, T.StringType())]), JSON_OPTIONS)
    syntax_error = F.when(all_null & parsed[CORRUPT].isNotNull(), probe[CORRUPT].isNotNull()).otherwise(False)
    # A flat object has one closing brace. Where there are more, the text may go on after its first object:
    # as the content of an array it must be exactly one element.
    elements = F.from_json(F.concat(F.lit('{"all":['), text, F.lit("]}")), "all array<string>", JSON_OPTIONS)["all"]
    several = F.when(text.rlike("\\}[^}]*\\}"), F.coalesce(F.size(elements), F.lit(0)) != 1).otherwise(False)
    return ~text.rlike("\\}[ \\t\\r\\n]*$") | syntax_error | several


def _number_field(text: Column, parsed: Column, field: str) -> tuple[Column, Column]:
    """(value, quoted_special): a quoted NaN/Infinity is a wrongly typed string, not a number."""
    v = parsed[field]
    special = v.isNotNull() & (F.isnan(v) | (F.abs(v) == float("inf")))
    quoted = F.when(special, _quoted_value(text, field)).otherwise(False)
    return F.when(quoted, F.lit(None).cast("double")).otherwise(v), quoted


def decode_full(df: DataFrame, value: str = "value", keep: list[str] | None = None,
                status: bool = False) -> DataFrame:
    """Decode each record into the eight message fields plus ``is_corrupt``.

    Output columns: ``keep`` columns, then Date, Open, High, Low, Close, Adj Close, Volume, symbol,
    is_corrupt, and with ``status`` also ``_not_object`` (non-blank text that is not one JSON object).
    NULL or empty values give all-NULL fields and ``is_corrupt = false``.
    """
    keep = keep or []
    schema = message_schema()
    fields = [f.name for f in schema.fields]
    parsed = F.from_json(F.col(value).cast("string"), _with_corrupt(schema), JSON_OPTIONS)
    staged = _parse_once(df, keep, value, parsed)
    t, m = F.col("_text"), F.col("_m")
    staged = staged.withColumn("_bad", ~F.col("_blank") & _not_one_object(t, m, fields))
    usable = ~F.col("_blank") & ~F.col("_bad")
    out = [*keep]
    quoted_any = F.lit(False)
    for f in fields:
        if isinstance(schema[f].dataType, T.DoubleType):
            v, quoted = _number_field(t, m, f)
            quoted_any = quoted_any | quoted
        else:
            v = m[f]
        out.append(F.when(usable, v).alias(f))
    corrupt = F.when(F.col("_blank"), False).otherwise(
        F.col("_bad") | m[CORRUPT].isNotNull() | quoted_any
    )
    extra = [F.col("_bad").alias("_not_object")] if status else []
    return staged.select(*out, corrupt.alias("is_corrupt"), *extra)


_VOLUME_NUMBER = _key_pattern("Volume") + r"(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"


def decode_basic(df: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Decode each record with the basic message schema: Date, Open, High, Low, Close, Volume (text)."""
    keep = keep or []
    schema = basic_schema()
    fields = [f.name for f in schema.fields]
    parsed = F.from_json(F.col(value).cast("string"), _with_corrupt(schema), JSON_OPTIONS)
    staged = _parse_once(df, keep, value, parsed)
    t, m = F.col("_text"), F.col("_m")
    staged = staged.withColumn("_bad", ~F.col("_blank") & _not_one_object(t, m, fields))
    usable = ~F.col("_blank") & ~F.col("_bad")
    out = [*keep, F.when(usable, m["Date"]).alias("Date")]
    quoted_any = F.lit(False)
    for f in PRICE_FIELDS:
        v, quoted = _number_field(t, m, f)
        quoted_any = quoted_any | quoted
        out.append(F.when(usable, v).alias(f))
    vol = m["Volume"]
    as_written = F.nullif(F.regexp_extract(_top_level(t), _VOLUME_NUMBER, 1), F.lit(""))
    vol = F.when(vol.rlike("[.eE]"), F.coalesce(as_written, vol)).otherwise(vol)
    out.append(F.when(usable, vol).alias("Volume"))
    corrupt = F.when(F.col("_blank"), False).otherwise(
        F.col("_bad") | m[CORRUPT].isNotNull() | quoted_any
    )
    return staged.select(*out, corrupt.alias("is_corrupt"))


def to_table_columns(decoded: DataFrame, keep: list[str] | None = None, extra: list[str] | None = None) -> DataFrame:
    """Rename decoded message fields to the price-table columns, in table order, between ``keep`` and
    ``extra`` columns."""
    renamed = [F.col(f"`{k}`").alias(v) for k, v in TABLE_NAMES.items()]
    return decoded.select(*(keep or []), *renamed, *(extra or []))


def decode_demo(df: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Stray demo records {symbol, price}: a string symbol, a numeric price and no Date key."""
    keep = keep or []
    schema = T.StructType([T.StructField("symbol", T.StringType()), T.StructField("price", T.DoubleType()),
                           T.StructField(CORRUPT, T.StringType())])
    staged = _parse_once(df, keep, value, F.from_json(F.col(value).cast("string"), schema, JSON_OPTIONS))
    t, m = F.col("_text"), F.col("_m")
    price, quoted = _number_field(t, m, "price")
    # The raw text may have the word in a value, so the keys themselves are asked.
    dated = F.when(t.contains("Date"), F.map_contains_key(F.from_json(t, "map<string,string>", JSON_OPTIONS), "Date")).otherwise(False)
    qualifies = (
        ~F.col("_blank")
        & m["symbol"].isNotNull()
        & price.isNotNull()
        & _quoted_value(t, "symbol")
        & ~_quoted_value(t, "price")
        & ~F.coalesce(dated, F.lit(True))
        & ~_not_one_object(t, m, ["symbol", "price"])
    )
    return staged.where(qualifies).select(*keep, m["symbol"].alias("symbol"), price.alias("price"))


def keyed_date(date_text: str | Column) -> Column:
    """Day of a decoded Date when it is 'YYYY-MM-DD' alone or followed by a space or 'T' and more."""
    return leading_date(col_(date_text))


def encode_bar(symbol: Column, day: Column, open_: Column, high: Column, low: Column, close: Column,
               adj_close: Column, volume: Column) -> Column:
    """One bar as UTF-8 JSON bytes that ``decode_full`` reads back exactly.

    Doubles are written in Java's shortest round-trip form; NULL (and NaN, which JSON cannot carry
    portably) is written as JSON null; Volume is an integer literal.
    """
    def clean(c: Column) -> Column:
        return F.nanvl(c, F.lit(None).cast("double"))

    body = F.struct(
        F.date_format(day, "yyyy-MM-dd").alias("Date"),
        clean(open_).alias("Open"),
        clean(high).alias("High"),
        clean(low).alias("Low"),
        clean(close).alias("Close"),
        clean(adj_close).alias("Adj Close"),
        volume.cast("long").alias("Volume"),
        symbol.alias("symbol"),
    )
    return F.to_json(body, {"ignoreNullFields": "false"}).cast("binary")
