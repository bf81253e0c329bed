"""Small helpers for operators that work on Arrow batches of documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

# Text handled at once inside a task. It bounds the memory that word lists
# and n-gram arrays take, however many rows an Arrow batch holds.
SLICE_BYTES = 4 << 20


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``limit`` bytes of text, or list elements, each.

    A single longer text comes alone; no text is cut.
    """
    for batch in batches:
        held = batch.column(column)
        size = pc.list_value_length if pa.types.is_list(held.type) else pc.binary_length
        sizes = pc.fill_null(size(held), 0)
        total = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = int(total[start - 1]) if start else 0
            stop = max(start + 1, int(np.searchsorted(total, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def with_columns(batch: pa.RecordBatch, drop: tuple = ("text",), **columns) -> pa.RecordBatch:
    """The batch without ``drop`` and with the given arrays appended."""
    names = [n for n in batch.schema.names if n not in drop]
    arrays = [batch.column(batch.schema.get_field_index(n)) for n in names]
    return pa.RecordBatch.from_arrays([*arrays, *columns.values()], [*names, *columns])


def schema_with(frame: DataFrame, added: str, drop: tuple = ("text",)) -> StructType:
    """The schema of ``frame`` without ``drop`` and with the ``added`` columns behind."""
    kept = [StructField(f.name, f.dataType) for f in frame.schema if f.name not in drop]
    return StructType([*kept, *StructType.fromDDL(added)])


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of all elements of the runs ``[start, start + length)``, in order."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)
