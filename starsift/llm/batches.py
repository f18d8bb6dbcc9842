"""Replacing a column by values that Python works out in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from starsift.session import ship_package


_MEMORY: dict[Any, Any] = {}  # of this Python worker, which runs tasks of many stages


def remembered(key: Hashable, make: Callable[[], Any]) -> Any:
    """What an operator keeps between the tasks of a worker, made at its first call.

    A worker keeps only the last one asked for, so that stages that follow each other don't add
    up in its memory.
    """
    if key not in _MEMORY:
        _MEMORY.clear()
        _MEMORY[key] = make()
    return _MEMORY[key]


def _values(array: pa.Array) -> list:
    """The values of a column; lists of whole numbers come as NumPy arrays, which is much faster."""
    if not pa.types.is_list(array.type) or not pa.types.is_integer(array.type.value_type):
        return array.to_pylist()
    numbers = array.values.to_numpy(zero_copy_only=False)
    ends = array.offsets.to_numpy()
    return [numbers[a:b] if there else None for a, b, there in zip(ends, ends[1:], array.is_valid().to_pylist())]


def replace_column(df: DataFrame, column: str, fields: list[T.StructField],
                   convert: Callable[[list], list[pa.Array]], rows: int = 256) -> DataFrame:
    """``df`` with ``fields`` in place of ``column``.

    ``convert`` gets the values of up to ``rows`` rows at a time and returns one array for
    each field.  All other columns pass through as they are; those named like a new field go.
    """
    ship_package(df.sparkSession)
    names = [f.name for f in fields]
    kept = [c for c in df.columns if c != column and c not in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                made = convert(_values(part.column(len(kept))))
                yield pa.RecordBatch.from_arrays([*part.columns[:len(kept)], *made], [*kept, *names])

    return df.select(*kept, column).mapInArrow(run, T.StructType([*(df.schema[c] for c in kept), *fields]))
