"""Bundle rows with the same key into arrays before a stream-stream join.

The state store performs several reads and writes for each row that a join buffers, regardless of row
size. Bundling acts as a map-side combine: each task packs the rows of its own partition, so the
join shuffles and stores a few large rows instead of many small ones. Spark has no stateless way to
group a stream, so this step runs on Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline
from pyspark.sql.types import ArrayType, StructField, StructType

BUNDLE = "_bundle"
# Input bytes that a task sorts at a time. Sorting uses about four times this much memory, outside the JVM heap.
_CHUNK_BYTES = 16 << 20


def bundle_rows(df: DataFrame, keys: Sequence[str], max_rows: int = 256) -> DataFrame:
    """Return `keys` and a `BUNDLE` array holding the other columns of up to `max_rows` rows with those keys.

    Every row goes into exactly one bundle, and a key may span several bundles. No shuffle is needed.
    """
    value_schema = StructType(
        [column for column in df.schema if column.name not in keys]
    )
    schema = StructType(
        [
            *(df.schema[key] for key in keys),
            StructField(BUNDLE, ArrayType(value_schema)),
        ]
    )

    # These functions are nested so they are serialised with the task; executors don't need this package installed.
    def sort_into_bundles(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices sorted by encoded key, and the bundle offsets into that order."""
        key_codes = [
            chunk[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
            for key in keys
        ]
        order = np.lexsort(key_codes)
        is_boundary = np.zeros(len(order) + 1, bool)
        is_boundary[::max_rows] = is_boundary[-1] = True
        for codes in key_codes:
            is_boundary[1:-1] |= np.diff(codes[order]) != 0
        return order, np.flatnonzero(is_boundary)

    def flush(buffer: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Drain `buffer` into bundles, yielding them in batches to avoid a sorted copy of the whole chunk."""
        chunk = pa.concat_batches(buffer)
        n_batches = len(buffer)
        buffer.clear()
        order, offsets = sort_into_bundles(chunk)
        split_points = np.unique(
            np.searchsorted(offsets, np.linspace(0, len(order), n_batches + 1))
        )
        for start, end in pairwise(split_points):
            values = (
                chunk.select(value_schema.names)
                .take(order[offsets[start] : offsets[end]])
                .to_struct_array()
            )
            bundles = pa.ListArray.from_arrays(
                offsets[start : end + 1] - offsets[start], values
            )
            yield chunk.select(keys).take(order[offsets[start:end]]).append_column(
                BUNDLE, bundles
            )

    def bundle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in filter(len, batches):
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= _CHUNK_BYTES:
                yield from flush(buffer)
                buffered_bytes = 0
        if buffer:
            yield from flush(buffer)

    return df.mapInArrow(bundle_partition, schema)


def explode_bundles(df: DataFrame) -> DataFrame:
    """Return one row per element of `BUNDLE`, replacing the array with the element's fields."""
    return df.select("*", inline(BUNDLE)).drop(BUNDLE)
