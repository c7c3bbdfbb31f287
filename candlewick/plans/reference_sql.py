"""Reference SQL kept beside the jobs as ``<query>.sql`` files: an independent statement of what a
query returns, used to test the Spark jobs against DuckDB over the same tables."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("candlewick.plans").joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files("candlewick.plans").iterdir() if p.name.endswith(".sql"))
