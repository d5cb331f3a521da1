"""Remove passages duplicated from earlier documents using super-k-mer partitioning (Li et al., 2013).

A window's minimiser is the minimum hash of its short word n-grams. Identical windows share a
minimiser, and adjacent windows usually do, so they are shuffled as one string (a super-k-mer) to
the minimiser's bucket. This shuffles 3x the text instead of 13x, in compressed payloads. Each
bucket sorts its windows and compares the actual words, so hash collisions cannot affect results.

Bucket skew is mitigated in two ways. Strings are deduplicated across documents before the shuffle
and again as they accumulate in a bucket, with later copies emitted directly as repeated spans. If
sampling shows that a bucket would still be skewed, its windows are redistributed individually by
their full-window hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, octet_length, struct, substring

from millrace.llm.batches import (
    sizes_to_offsets,
    list_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    iter_sorted_groups,
    text_bytes,
    slice_text_batches,
)
from millrace.llm.lookups import deduplicate_by_key
from millrace.llm.words import KarpRabin, TokenisedTexts, mix64
from millrace.session import task_count

# Word spans: `start` is a word index within the document, and `end` is exclusive.
_SPANS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int32(), "end": pa.int32()}
)
_SPANS_DDL = "doc_id long, start int, end int"
# A shuffle row is either a compressed payload of strings or a span already known to be repeated.
_SHUFFLE_SCHEMA = pa.schema(
    [("bucket", pa.int64()), ("parcel", pa.binary()), *_SPANS_SCHEMA]
)
_SAMPLE_SHARE = 0.02
_EXCERPTS = 2_000
_EXCERPT_BYTES = 2_048
_DICTIONARY_BYTES = 110_000


@dataclass(frozen=True)
class _WindowPartitioner:
    """Assigns each window to a bucket based only on its words."""

    width: int
    buckets: int
    overfull: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def strings(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Split documents into super-k-mers, returning the span, `text` and `bucket` of each."""
        words = TokenisedTexts.of(docs["text"])
        windows = words.window_starts(self.width)
        buckets = self._buckets(words, windows)
        is_boundary = np.ones(len(windows) + 1, bool)
        is_boundary[1:-1] = (buckets[1:] != buckets[:-1]) | (np.diff(windows) != 1)
        is_boundary[np.searchsorted(windows, words.bounds)] = True
        runs = np.flatnonzero(is_boundary)
        global_starts = windows[runs[:-1]]
        sizes = np.diff(runs) + self.width - 1
        rows = np.searchsorted(words.bounds, global_starts, "right") - 1
        starts = global_starts - words.bounds[rows]
        spans = _build_span_batch(
            docs["doc_id"].to_numpy()[rows], starts, starts + sizes
        )
        texts = words.spell(
            concat_ranges(global_starts, sizes), sizes_to_offsets(sizes)
        )
        return spans.append_column("text", texts).append_column(
            "bucket", pa.array(buckets[runs[:-1]])
        )

    def _buckets(self, words: TokenisedTexts, windows: np.ndarray) -> np.ndarray:
        hasher = KarpRabin(words.hashes())
        ngram_size = min(3, self.width)
        minimisers = mix64(
            hasher.at(np.arange(len(words.ids) - ngram_size + 1), ngram_size)
        )
        for _ in range(self.width - ngram_size):
            minimisers = np.minimum(minimisers[:-1], minimisers[1:])
        buckets = self._bucket_of(minimisers[windows])
        is_skewed = np.isin(buckets, self.overfull)
        buckets[is_skewed] = self._bucket_of(
            mix64(hasher.at(windows[is_skewed], self.width))
        )
        return buckets

    def _bucket_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(self.buckets)).astype(np.int64)


def find_repeated_spans(
    docs: DataFrame, width: int = 13, bucket_bytes: int = 4 << 20
) -> DataFrame:
    """Return word spans (`doc_id`, `start`, `end`) covered by windows that also occur in a smaller `doc_id`.

    Word indices are zero-based and `end` is exclusive. Spans may overlap. `bucket_bytes` is the target
    amount of corpus text per bucket; sorting a bucket needs about 40x that much memory.
    Rows with a null `doc_id` are dropped, and the rest are deduplicated by `doc_id`.
    """
    return _find_repeated_spans(
        deduplicate_by_key(docs.select(col("doc_id").cast("long"), "text")),
        width,
        bucket_bytes,
    )


def _find_repeated_spans(docs: DataFrame, width: int, bucket_bytes: int) -> DataFrame:
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 1
    partitioner = _WindowPartitioner(width, math.ceil(total_bytes / bucket_bytes))
    partitioner = replace(
        partitioner, overfull=_find_skewed_buckets(docs, partitioner, bucket_bytes)
    )
    dictionary = _build_compression_dictionary(docs)

    def map_to_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _PayloadCodec(dictionary)
        for batch in _coalesce_batches(
            map(partitioner.strings, slice_text_batches(batches)), 8 * bucket_bytes
        ):
            strings, duplicate_spans = _deduplicate_strings(batch)
            yield _to_shuffle_batch(
                duplicate_spans.append_column(
                    "bucket",
                    pa.array(
                        duplicate_spans["doc_id"].to_numpy() % partitioner.buckets
                    ),
                )
            )
            yield _to_shuffle_batch(codec.pack(strings))

    def reduce_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _PayloadCodec(dictionary)
        for bucket in iter_sorted_groups(batches, "bucket"):
            buffer, remaining_bytes = [], 8 * bucket_bytes
            for batch in bucket:
                yield batch.select(_SPANS_SCHEMA.names).drop_null()
                for payload in batch["parcel"].drop_null():
                    buffer.append(codec.unpack(payload.as_py()))
                    remaining_bytes -= buffer[-1].get_total_buffer_size()
                    if remaining_bytes < 0:
                        strings, duplicate_spans = _deduplicate_strings(
                            pa.concat_batches(buffer)
                        )
                        buffer = [strings]
                        remaining_bytes = max(strings.nbytes, 4 * bucket_bytes)
                        yield duplicate_spans
            if buffer:
                yield _find_repeated_windows(pa.concat_batches(buffer), width)

    # Map-side deduplication depends on row order, so sort to keep task retries deterministic.
    shuffle_df = docs.sortWithinPartitions("doc_id").mapInArrow(
        map_to_buckets, f"bucket long, parcel binary, {_SPANS_DDL}"
    )
    num_partitions = max(task_count(docs.sparkSession), partitioner.buckets // 16)
    return (
        shuffle_df.repartition(num_partitions, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(reduce_buckets, _SPANS_DDL)
    )


def remove_repeated_passages(
    docs: DataFrame, width: int = 13, bucket_bytes: int = 4 << 20
) -> DataFrame:
    """Remove repeated passages, returning `doc_id`, `n_words`, `n_removed` and `text` for each document.

    Words are compared without normalisation. A word is removed if a window of `width` words covering it
    also occurs in an input document with a smaller `doc_id`; repeats within one document are kept.
    The remaining words are joined with single spaces. Null text has no words and yields an empty string.
    Rows with a null `doc_id` are dropped, and the rest are deduplicated by `doc_id`.
    """
    docs = deduplicate_by_key(docs.select(col("doc_id").cast("long"), "text"))
    spans = _find_repeated_spans(docs, width, bucket_bytes)
    spans = spans.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("spans")
    )

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words, flat_spans = (
                TokenisedTexts.of(batch["text"]),
                batch["spans"].flatten(),
            )
            doc_offsets = words.bounds[parent_indices(list_offsets(batch["spans"]))]
            endpoints = (
                doc_offsets + endpoint.to_numpy() for endpoint in flat_spans.flatten()
            )
            start_counts, end_counts = (
                np.bincount(positions, minlength=len(words.ids) + 1)
                for positions in endpoints
            )
            keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
            offsets = sizes_to_offsets(keep_mask)[words.bounds]
            columns = [
                words.counts,
                words.counts - np.diff(offsets),
                words.spell(np.flatnonzero(keep_mask), offsets),
            ]
            yield pa.record_batch(
                [batch["doc_id"], *columns], ["doc_id", "n_words", "n_removed", "text"]
            )

    docs_with_spans = docs.join(spans, "doc_id", "left")
    return docs_with_spans.mapInArrow(
        remove_spans, "doc_id long, n_words long, n_removed long, text string"
    )


def _find_skewed_buckets(
    docs: DataFrame, partitioner: _WindowPartitioner, bucket_bytes: int
) -> np.ndarray:
    """Use a sample to find buckets over 4x the expected size. At most a quarter of buckets can be that large."""

    def measure_string_sizes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(
            map(partitioner.strings, slice_text_batches(batches)), 8 * bucket_bytes
        ):
            strings, _ = _deduplicate_strings(batch)
            yield pa.record_batch(
                {"bucket": strings["bucket"], "size": pc.binary_length(strings["text"])}
            )

    sizes = docs.sample(_SAMPLE_SHARE, seed=0).mapInArrow(
        measure_string_sizes, "bucket long, size int"
    )
    loads = sizes.groupBy("bucket").agg((F.sum("size") / _SAMPLE_SHARE).alias("load"))
    return (
        loads.where(col("load") > 4 * 3 * bucket_bytes).toArrow()["bucket"].to_numpy()
    )


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            combined = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield combined
    if buffer:
        yield pa.concat_batches(buffer)


def _deduplicate_strings(
    strings: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the strings not found in an earlier document in this batch, and the spans of the duplicates."""
    is_duplicate = _has_earlier_occurrence(
        strings["text"].dictionary_encode().indices.to_numpy(),
        strings["doc_id"].to_numpy(),
    )
    return strings.filter(~is_duplicate), _merge_overlapping_spans(
        *(strings[name].to_numpy()[is_duplicate] for name in _SPANS_SCHEMA.names)
    )


def _find_repeated_windows(strings: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return the spans of windows that also occur in an earlier document in this batch."""
    words = TokenisedTexts.of(strings["text"])
    windows = words.window_starts(width)
    # Sort by fingerprint to filter out unique windows, then sort the rest by their actual words.
    fingerprints = KarpRabin(
        mix64(np.arange(len(words.vocabulary), dtype=np.uint64))[words.ids]
    ).at(windows, width)
    order = np.argsort(fingerprints)
    counts = np.diff(run_offsets(fingerprints[order]))
    windows = windows[order[np.repeat(counts > 1, counts)]]
    window_keys = (
        words.ids[windows[:, None] + np.arange(width)]
        .view(f"V{width * words.ids.itemsize}")
        .ravel()
    )
    rows = np.searchsorted(words.bounds, windows, "right") - 1
    doc_ids = strings["doc_id"].to_numpy()[rows]
    is_duplicate = _has_earlier_occurrence(
        np.unique(window_keys, return_inverse=True)[1], doc_ids
    )
    starts = (strings["start"].to_numpy()[rows] + windows - words.bounds[rows])[
        is_duplicate
    ]
    return _merge_overlapping_spans(doc_ids[is_duplicate], starts, starts + width)


def _has_earlier_occurrence(group_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    min_doc_ids = np.full(len(group_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return doc_ids > min_doc_ids[group_ids]


def _merge_overlapping_spans(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Merge overlapping or adjacent spans within each document."""
    order = np.lexsort((starts, doc_ids))
    doc_ids, starts = doc_ids[order], starts[order]
    doc_offsets = parent_indices(run_offsets(doc_ids)) << 32
    running_max_end = np.maximum.accumulate(doc_offsets + ends[order])
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (doc_offsets + starts)[1:] > running_max_end[:-1]
    return _build_span_batch(
        doc_ids[is_boundary[:-1]],
        starts[is_boundary[:-1]],
        (running_max_end - doc_offsets)[is_boundary[1:]],
    )


def _build_span_batch(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        [doc_ids, starts.astype(np.int32), ends.astype(np.int32)], schema=_SPANS_SCHEMA
    )


class _PayloadCodec:
    """Encodes and decodes compressed shuffle payloads: a count, each string's span and size, then the texts.

    Payloads shrink as the number of buckets grows. A shared dictionary keeps small payloads compressible.
    """

    def __init__(self, dictionary: bytes):
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        self._compressor = zstandard.ZstdCompressor(
            level=3, dict_data=zstd_dict, write_dict_id=False
        )
        self._decompressor = zstandard.ZstdDecompressor(dict_data=zstd_dict)

    def pack(self, strings: pa.RecordBatch) -> pa.RecordBatch:
        """Serialise and compress the strings into one payload per bucket."""
        strings = strings.take(np.argsort(strings["bucket"].to_numpy(), kind="stable"))
        buckets, (data, offsets) = strings["bucket"].to_numpy(), text_bytes(
            strings["text"]
        )
        metadata = np.stack(
            [
                *(strings[name].to_numpy() for name in _SPANS_SCHEMA.names),
                np.diff(offsets),
            ],
            1,
        ).astype("<i8")
        runs, payloads = run_offsets(buckets), []
        for start, end in pairwise(runs.tolist()):
            # Group bytes by significance so that the many zero bytes compress well.
            byte_planes = metadata[start:end].view(np.uint8).T.tobytes()
            text = data[offsets[start] : offsets[end]].tobytes()
            payloads.append(
                self._compressor.compress(
                    (end - start).to_bytes(4) + byte_planes + text
                )
            )
        return pa.record_batch(
            {"bucket": buckets[runs[:-1]], "parcel": pa.array(payloads, pa.binary())}
        )

    def unpack(self, parcel: bytes) -> pa.RecordBatch:
        content = self._decompressor.decompress(parcel)
        count = int.from_bytes(content[:4])
        byte_planes = np.frombuffer(content, np.uint8, 32 * count, 4).reshape(32, count)
        *span_columns, sizes = byte_planes.T.copy().view("<i8").T
        offsets = pa.py_buffer(sizes_to_offsets(sizes).astype(np.int32))
        text = pa.py_buffer(content)[4 + byte_planes.size :]
        return _build_span_batch(*span_columns).append_column(
            "text", pa.StringArray.from_buffers(count, offsets, text)
        )


def _build_compression_dictionary(docs: DataFrame) -> bytes:
    """Train a Zstandard dictionary on a bounded number of excerpts. It only affects payload size."""
    excerpts = docs.where("text != ''").select(
        substring(col("text").cast("binary"), 1, _EXCERPT_BYTES)
    )
    samples = [bytes(excerpt) for (excerpt,) in excerpts.take(_EXCERPTS)]
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=200, d=8, level=3, split_point=1.0
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough text to train a dictionary.
        return b""


def _to_shuffle_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    column_names = batch.schema.names
    columns = [
        (
            batch[column.name]
            if column.name in column_names
            else pa.nulls(len(batch), column.type)
        )
        for column in _SHUFFLE_SCHEMA
    ]
    return pa.record_batch(columns, schema=_SHUFFLE_SCHEMA)
