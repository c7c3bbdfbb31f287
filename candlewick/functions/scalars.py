"""Column expressions shared by every job: text, dates, NaN handling, rounding and labels.

All of these are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A bar date is written YYYY-MM-DD, alone or followed by a space or 'T' and a time part.
DATE_PREFIX_PATTERN = r"(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?\z"

MICROS_PER_DAY = 86_400_000_000


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(value: str | Column) -> Column:
    """Bytes as UTF-8 text, invalid sequences replaced by U+FFFD; NULL stays NULL."""
    return F.make_valid_utf8(col_(value).cast("string"))


def leading_date(text: str | Column) -> Column:
    """The calendar day of a 'YYYY-MM-DD[ |T...]' string, or NULL when it is not a real date."""
    t = col_(text)
    return F.when(t.rlike(DATE_PREFIX_PATTERN), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))


def strict_date(text: str | Column) -> Column:
    """The day of a string that is exactly 'YYYY-MM-DD', else NULL."""
    t = col_(text)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(t, "yyyy-MM-dd"))


def nan_to_null(c: str | Column) -> Column:
    return F.nanvl(col_(c), F.lit(None).cast("double"))


def is_nan(c: str | Column) -> Column:
    """True for NaN, false for NULL or a number."""
    return F.coalesce(F.isnan(col_(c)), F.lit(False))


def utc_day(ts: str | Column) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(ts)) / MICROS_PER_DAY).cast("int"))


def round2(c: str | Column) -> Column:
    """Round to 2 places half-to-even on the scaled binary value, the way NumPy's round does."""
    return F.rint(col_(c) * 100.0) / 100.0


def fixed(c: str | Column, decimals: int = 2) -> Column:
    """Text with exactly so many decimals, rounded from the exact binary value, no grouping separators; NaN gives NULL."""
    return F.regexp_replace(F.format_number(nan_to_null(c), decimals), ",", "")


def money_label(c: str | Column) -> Column:
    """'$' then the amount with two decimals; a minus sign follows the '$' ($-1.25)."""
    return F.concat(F.lit("$"), fixed(c))


def percent_label(c: str | Column, decimals: int = 2) -> Column:
    return F.concat(fixed(c, decimals), F.lit("%"))
