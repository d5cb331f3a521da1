"""Running NumPy and Arrow code inside tasks, on slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Working arrays take up to some fifty times the bytes of the text that they describe.
SLICE_BYTES = 1 << 20
_MAX_BUFFERED_ROWS = 64


def slices(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut a sequence into runs whose sizes add up to less than `budget` plus the size of their last member."""
    return (
        slice(start, end)
        for start, end in pairwise(
            run_offsets(sizes_to_offsets(sizes)[:-1] // budget).tolist()
        )
    )


def sanitize_text(text: Column | str) -> Column:
    """Null as the empty text, and bytes that are not UTF-8 as U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about `SLICE_BYTES` of the column `text`. No text is cut."""
    for batch in batches:
        yield from (
            batch[part] for part in slices(byte_lengths(batch["text"]), SLICE_BYTES)
        )


def make_text_udf(
    compute: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column | str], Column]:
    """A column function from one that maps a slice of texts to one value each. It gets them as `sound_text`."""

    @arrow_udf(result_type)
    def on_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(texts[part]) for part in slices(byte_lengths(texts), SLICE_BYTES)]
        )

    return lambda text: on_texts(sanitize_text(text))


def map_rows(
    rows: DataFrame, convert: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Pass each partition through a generator of dictionaries, of which only a few exist at a time."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def on_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            batch.slice(at, _MAX_BUFFERED_ROWS)
            for batch in batches
            for at in range(0, len(batch), _MAX_BUFFERED_ROWS)
        )
        converted = convert(row for part in parts for row in part.to_pylist())
        while some := list(islice(converted, _MAX_BUFFERED_ROWS)):
            yield pa.RecordBatch.from_pylist(some, arrow_schema)

    return rows.mapInArrow(on_batches, schema)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """For batches sorted by the integer column `key`: the rows of each key, as a stream of batches."""
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(run_offsets(batch[key].to_numpy()))
    )
    return (group for _, group in groupby(runs, lambda run: run[key][0].as_py()))


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts end to end, and the bounds of each text among them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def list_offsets(lists: pa.Array) -> np.ndarray:
    """The bounds of each list among `lists.flatten()`; a null list is empty."""
    return sizes_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def to_list_array(values: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where runs of these sizes start when they are laid end to end, followed by the total."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, followed by the number of values."""
    starts = np.ones(len(values) + 1, bool)
    starts[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(starts)


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each place, the number of the run that holds it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])
