"""Run reference SQL in DuckDB over the landed tables and compare with Spark results."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["bar_messages", "price_rows", "dashboard_requests", "history_files", "daily_payloads", "listings"]


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, pd.Timestamp):
        return v.date()
    return v


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(v, (list, tuple)) and not hasattr(v, "tolist") and pd.isna(v)) else v)
                         for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def diff(spark_rows: list[tuple], sql_rows: list[tuple]) -> list:
    a = sorted(spark_rows, key=_key)
    b = sorted(sql_rows, key=_key)
    if len(a) != len(b):
        return [("count", len(a), len(b))]
    return [(x, y) for x, y in zip(a, b) if not all(_close(p, q) for p, q in zip(x, y))]
