"""Arrow batches inside Spark tasks: small slices and appended columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

# Text bytes that one slice holds at most, unless a single row is longer.
SLICE_BYTES = 500_000


def slices(batches: Iterator[pa.RecordBatch], column: str,
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of ``column`` in a slice stay within
    ``max_bytes``; memory then depends on the longest text, not on how many
    rows Spark puts in a batch."""
    for batch in batches:
        sizes = np.asarray(batch.column(column).fill_null("").cast(pa.large_binary()).buffers()[1])
        ends = np.frombuffer(sizes, np.int64)[:batch.num_rows + 1] - np.frombuffer(sizes, np.int64)[0]
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(ends, ends[start] + max_bytes, side="right")) - 1
            stop = max(stop, start + 1)
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array, with the offsets between
    them; a null is an empty text."""
    binary = pa.concat_arrays([column.fill_null("").cast(pa.large_binary())])
    _, offsets, data = binary.buffers()
    ends = np.frombuffer(offsets, np.int64)[binary.offset:binary.offset + len(binary) + 1]
    body = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return body[ends[0]:ends[-1]], ends - ends[0]


def append_columns(df: DataFrame, column: str, fields: list[StructField],
                   make: Callable[[], Callable[[pa.RecordBatch], list[pa.Array]]]) -> DataFrame:
    """``df`` with ``fields`` computed from slices of its rows.

    ``make`` runs once per task and returns the function of a slice.  Input
    columns named like a new field are replaced by it."""
    new = {f.name.lower() for f in fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in new]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for part in slices(batches, column):
            yield pa.RecordBatch.from_arrays([part.column(n) for n in names] + compute(part),
                                             names + [f.name for f in fields])

    return df.mapInArrow(run, StructType(kept + fields))
