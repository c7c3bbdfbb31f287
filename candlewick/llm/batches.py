"""Arrow batches of whole texts, in portions that fit a Python worker."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema


def in_slices(batches: Iterable[pa.RecordBatch], rows: int = 200) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, for texts take several times their size as Python objects."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def with_results(docs: DataFrame, keep: list[str], text_col: str, work: Callable[[list[str | None]], dict[str, list]], results: str) -> DataFrame:
    """The columns ``keep`` of every row beside the columns that ``work`` gives for a portion of texts.

    Kept values stay in their Arrow arrays: a large id beside a null one would lose digits as a pandas column.
    """
    added = StructType.fromDDL(results)
    types = to_arrow_schema(added)

    def run(batches):
        for batch in in_slices(batches):
            found = work(batch.column(len(keep)).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *[pa.array(found[f.name], f.type) for f in types]], names=[*keep, *types.names])

    chosen = docs.select(*[docs[c] for c in keep], F.col(text_col).alias("_text"))
    return chosen.mapInArrow(run, StructType([*[docs.schema[c] for c in keep], *added]))
