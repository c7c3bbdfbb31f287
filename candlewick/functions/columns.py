"""Column-name normalisation for landed price data.

Downloads and exports name the same fields differently: 'Close' or 'close', 'Adj Close', and
two-level headers flattened to text such as "('Close', 'AAPL')". Names are normalised once at the
boundary so every job sees the canonical lower-case columns.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

_TWO_LEVEL = re.compile(r"^\(\s*'([^']*)'\s*,\s*'[^']*'\s*\)$")


def canonical_name(name: str) -> str:
    """'Adj Close' -> 'adj_close'; "('Close', 'AAPL')" -> 'close'; 'Date' -> 'date'."""
    m = _TWO_LEVEL.match(name.strip())
    first = m.group(1) if m else name
    return re.sub(r"\s+", "_", first.strip()).lower()


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its canonical name; two columns mapping to one name is an error."""
    names = [canonical_name(c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"columns {df.columns} collide after normalisation: {names}")
    return df.toDF(*names)
