"""Helpers shared by the text operators: Arrow batches as NumPy arrays, and written intermediates."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakeops.session import fresh_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in the shared work folder: later reads start from the files, so a
    lost executor repeats no earlier work."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, make: Callable, schema: str) -> DataFrame:
    """Apply to every Arrow batch the function that ``make()`` returns; ``make`` runs once a task, so
    tables it builds are shared by the task's batches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            if batch.num_rows:
                yield from work(batch)

    return df.mapInArrow(run, schema)


def texts(column: pa.Array) -> list[str]:
    """The strings of an Arrow column; null is the empty text."""
    return ["" if t is None else t for t in column.to_pylist()]


def blocks(lengths: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``limit`` bytes together; one longer text is a range."""
    start, size = 0, 0
    for i, n in enumerate(lengths.tolist()):
        if size and size + n > limit:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(lengths):
        yield start, len(lengths)
