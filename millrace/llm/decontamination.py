"""Detect benchmark contamination in documents using greedy string tiling.

Word n-grams serve as seeds. Joining document seeds to benchmark seeds gives an upper bound on item
coverage for each document-item pair. Candidate pairs that can reach the threshold are then
tiled, so an item is detected even if its sentences were reordered or separated.

A benchmark within the size limit is sent to every task for a map-side join. A larger one uses a
shuffle join, with document seeds prefiltered by a fixed-size Bloom filter. Both give the same result.

Word comparison ignores case and punctuation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    flatten,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.llm.batches import (
    to_list_array,
    parent_indices,
    concat_ranges,
    run_offsets,
    sanitize_text,
    make_text_udf,
    slice_text_batches,
)
from millrace.llm.lookups import prepare_lookup, deduplicate_by_key, anti_join_on_doc_id
from millrace.llm.string_tiling import greedy_tiles
from millrace.llm.words import KarpRabin, TokenisedTexts
from millrace.session import materialize

MIN_MATCH = 4
MIN_COVERAGE = 0.5

_OVERLAP_SCHEMA = """
    doc_id long, item_id long, coverage double, tiles array<struct<item_start: int, doc_start: int, words: int>>
"""
_SEED_FILTER_WORDS = 1 << 18

# (doc_id, item_id, document word hashes, item word hashes)
_Pair = tuple[int | None, int | None, np.ndarray, np.ndarray]


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
    broadcast_bytes: int = 16 << 20,
) -> DataFrame:
    """Return `doc_id`, `item_id`, `coverage` and `tiles` for each matching document-item pair.

    Tile starts are zero-based word offsets. Null and empty texts never match, nor do items shorter
    than `min_match`. Benchmark rows are deduplicated, and a null `item_id` is preserved.

    Args:
        benchmark: Items with an integer `item_id` and a `text` column.
        min_match: Minimum tile length in words.
        min_coverage: Minimum fraction of an item's words that tiles must cover.
        broadcast_bytes: Maximum benchmark text size sent to tasks. Above it, they get a Bloom filter of this size.
    """
    text = sanitize_text("text").alias("text")
    docs = docs.select(col("doc_id").cast("long"), text)
    items = (
        benchmark.select(col("item_id").cast("long"), text)
        .where("text != ''")
        .distinct()
    )
    benchmark_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 0
    if benchmark_bytes <= broadcast_bytes:
        return _compute_overlaps(
            docs,
            _SeedIndex(items.toArrow(), min_match, min_coverage).pairs,
            min_match,
            min_coverage,
        )
    pairs = _join_candidate_pairs(
        docs, items, min_match, min_coverage, max(1, broadcast_bytes // 8)
    )
    return _compute_overlaps(pairs, _iter_joined_pairs, min_match, min_coverage)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return each document's `doc_id`, `contaminated`, `n_items`, and its best match's `item_id` and `coverage`.

    The highest coverage wins, then the smallest `item_id`. Clean documents have a null item and a coverage of 0.
    Documents are deduplicated by `doc_id`, and rows with a null `doc_id` are dropped.
    """
    docs = deduplicate_by_key(docs.select("doc_id", "text"))
    best_item = F.min(struct((-col("coverage")).alias("lack"), "item_id"))[
        "item_id"
    ].alias("item_id")
    matches = find_overlaps(docs, benchmark, **options).groupBy("doc_id")
    matches = matches.agg(
        count("*").alias("n_items"), best_item, F.max("coverage").alias("coverage")
    )
    flagged = (
        docs.select("doc_id")
        .join(matches, "doc_id", "left")
        .fillna(0, ["n_items", "coverage"])
    )
    return flagged.select(
        "doc_id",
        (col("n_items") > 0).alias("contaminated"),
        "n_items",
        "item_id",
        "coverage",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return the documents that `flag_contaminated` considers clean, with their columns unchanged."""
    docs = deduplicate_by_key(docs)
    return anti_join_on_doc_id(docs, find_overlaps(docs, benchmark, **options))


def _compute_overlaps(
    df: DataFrame,
    iter_pairs: Callable[[pa.RecordBatch], Iterator[_Pair]],
    min_match: int,
    min_coverage: float,
) -> DataFrame:
    """Tile the candidate pairs that `iter_pairs` yields for each slice of `df`, keeping those with enough coverage."""
    schema = to_arrow_schema(StructType.fromDDL(_OVERLAP_SCHEMA))

    def tile_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            overlaps = []
            for doc_id, item_id, doc_hashes, item_hashes in iter_pairs(batch):
                tiles = greedy_tiles(item_hashes, doc_hashes, min_match)
                coverage = sum(length for *_, length in tiles) / len(item_hashes)
                if tiles and coverage >= min_coverage:
                    overlaps.append(
                        {
                            "doc_id": doc_id,
                            "item_id": item_id,
                            "coverage": coverage,
                            "tiles": tiles,
                        }
                    )
            yield pa.RecordBatch.from_pylist(overlaps, schema)

    return df.mapInArrow(tile_partition, _OVERLAP_SCHEMA)


@dataclass(frozen=True)
class _HashedTexts:
    """Hashes of the normalized words in a batch of texts, stored as a flat array with offsets."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _HashedTexts:
        words = TokenisedTexts.of(texts).folded()
        return cls(words.hashes(), words.bounds)

    def __getitem__(self, row: int) -> np.ndarray:
        return self.hashes[self.bounds[row] : self.bounds[row + 1]]

    def seeds(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprint and start offset of each n-gram of `ngram_size` words."""
        starts = concat_ranges(
            self.bounds[:-1], np.maximum(np.diff(self.bounds) - ngram_size + 1, 0)
        )
        return KarpRabin(self.hashes).at(starts, ngram_size).view(np.int64), starts

    def rows_at(self, offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, offsets, "right") - 1


class _SeedFilter:
    """A single-hash Bloom filter over benchmark seeds that rejects most non-matching seeds."""

    def __init__(self, size: int):
        self._words = np.zeros(size, np.int64)

    def add(self, seeds: np.ndarray) -> None:
        np.bitwise_or.at(
            self._words, (seeds >> 6) % len(self._words), 1 << (seeds & 63)
        )

    def add_table(self, seeds_df: DataFrame) -> None:
        """Add the `seed` column to the filter, collecting at most one row per 64-bit word to the driver."""
        word_index = pmod(shiftright("seed", 6), lit(len(self._words))).alias("word")
        masks = (
            seeds_df.groupBy(word_index)
            .agg(expr("bit_or(shiftleft(1L, int(seed & 63))) AS bits"))
            .toArrow()
        )
        self._words[masks["word"].to_numpy()] |= masks["bits"].to_numpy()

    def passing(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of the seeds that pass the filter."""
        return np.flatnonzero(
            self._words[(seeds >> 6) % len(self._words)] >> (seeds & 63) & 1
        )


class _SeedIndex:
    """An in-memory index of benchmark items, with seeds sorted for binary search."""

    def __init__(self, items: pa.Table, min_match: int, min_coverage: float):
        self._min_match = min_match
        self._min_coverage = min_coverage
        self._ids = items["item_id"].to_pylist()
        self._items = _HashedTexts.of(items["text"].combine_chunks())
        seeds, starts = self._items.seeds(min_match)
        order = np.argsort(seeds)
        self._seeds = seeds[order]
        self._starts = starts[order]
        self._sieve = _SeedFilter(_SEED_FILTER_WORDS)
        self._sieve.add(seeds)

    def pairs(self, docs: pa.RecordBatch) -> Iterator[_Pair]:
        texts = _HashedTexts.of(docs["text"])
        seeds, starts = texts.seeds(self._min_match)
        hits = self._sieve.passing(seeds)
        hits = hits[
            self._seeds.take(np.searchsorted(self._seeds, seeds[hits]), mode="clip")
            == seeds[hits]
        ]
        rows = texts.rows_at(starts[hits])
        group_offsets = run_offsets(rows)
        for row, shared_seeds in zip(
            rows[group_offsets[:-1]],
            np.split(seeds[hits], group_offsets[1:-1]),
            strict=False,
        ):
            for item_row in self._within_reach(np.unique(shared_seeds)):
                yield docs["doc_id"][row].as_py(), self._ids[item_row], texts[
                    row
                ], self._items[item_row]

    def _within_reach(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of items whose seed coverage, an upper bound on tile coverage, meets the threshold."""
        left, right = (
            np.searchsorted(self._seeds, seeds, side) for side in ("left", "right")
        )
        starts = np.sort(self._starts[concat_ranges(left, right - left)])
        item_offsets = self._items.bounds
        n_covered = np.minimum(
            np.diff(starts, append=item_offsets[-1]), self._min_match
        )
        item_rows = self._items.rows_at(starts)
        group_offsets = run_offsets(item_rows)
        item_rows = item_rows[group_offsets[:-1]]
        n_covered = np.bincount(parent_indices(group_offsets), n_covered)
        return item_rows[
            n_covered / (item_offsets[item_rows + 1] - item_offsets[item_rows])
            >= self._min_coverage
        ]


def _join_candidate_pairs(
    docs: DataFrame, items: DataFrame, min_match: int, min_coverage: float, size: int
) -> DataFrame:
    """Return `doc_id`, `text`, `item_id` and `item_text` for pairs whose shared seeds could reach `min_coverage`."""
    items = materialize(items.withColumn("number", monotonically_increasing_id()))
    join_seeds = materialize(_select_join_seeds(items, min_match, min_coverage))
    seed_filter = _SeedFilter(size)
    seed_filter.add_table(join_seeds)

    def extract_filtered_seeds(batch: pa.Array) -> pa.Array:
        texts = _HashedTexts.of(batch)
        seeds, starts = texts.seeds(min_match)
        hits = seed_filter.passing(seeds)
        return to_list_array(seeds[hits], np.searchsorted(starts[hits], texts.bounds))

    seed = explode(
        array_distinct(make_text_udf(extract_filtered_seeds, "array<long>")("text"))
    ).alias("seed")
    matches = docs.select(col("doc_id").alias("holder"), seed).join(join_seeds, "seed")
    matches = matches.groupBy("holder", "number", "words", "granted").agg(
        collect_set("start").alias("starts")
    )
    covered = array_distinct(
        flatten(
            transform("starts", lambda start: sequence(start, start + min_match - 1))
        )
    )
    is_candidate = (col("granted") + F.size(covered)) / col("words") >= min_coverage
    pairs = materialize(matches.where(is_candidate).select("holder", "number"))

    # Join the documents last, so a long document is shuffled once regardless of how many candidate items it has.
    join_condition = col("doc_id").eqNullSafe(col("holder"))
    candidate_docs = docs.join(
        prepare_lookup(pairs.select("holder").distinct()), join_condition, "left_semi"
    )
    candidate_items = pairs.join(items.withColumnRenamed("text", "item_text"), "number")
    return candidate_docs.join(candidate_items, join_condition).select(
        "doc_id", "text", "item_id", "item_text"
    )


def _select_join_seeds(
    items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Select the seeds to use as join keys: `seed`, its `start`, and its item's `number`, `words` and `granted`.

    A common phrase would pair every document containing it with every item containing it. To limit this
    fan-out, each item drops its most frequent seeds, provided they cannot reach `min_coverage` on their own.
    Their word count (`granted`) is credited to every document matching a remaining seed, so no overlap is missed.
    """

    def extract_seeds(batch: pa.Array) -> pa.Array:
        texts = _HashedTexts.of(batch)
        seeds, starts = texts.seeds(min_match)
        return to_list_array(seeds, np.searchsorted(starts, texts.bounds))

    exploded_seeds = posexplode(
        make_text_udf(extract_seeds, "array<long>")("text")
    ).alias("start", "seed")
    seeds = materialize(items.select("number", exploded_seeds))
    seed_counts = prepare_lookup(
        seeds.groupBy("seed").agg(count("*").alias("crowd")).where("crowd > 1")
    )
    seeds = materialize(seeds.join(seed_counts, "seed", "left").fillna(1, "crowd"))

    # Assign each word the frequency of the most frequent seed that covers it.
    word_offset = explode(sequence("start", col("start") + min_match - 1)).alias("word")
    words = (
        seeds.select("number", word_offset, "crowd")
        .groupBy("number", "word")
        .agg(F.max("crowd").alias("limit"))
    )
    item_window = Window.partitionBy("number")
    coverage_df = (
        words.groupBy("number", "limit")
        .count()
        .withColumns(
            {
                "words": F.sum("count").over(item_window),
                "reached": F.sum("count").over(item_window.orderBy(desc("limit"))),
            }
        )
    )
    qualifying = coverage_df.where(
        col("reached") / col("words") >= min_coverage
    ).groupBy("number", "words")
    cutoffs = qualifying.agg(
        F.max("limit").alias("limit"),
        F.min(col("reached") - col("count")).alias("granted"),
    )
    return (
        seeds.join(cutoffs, "number")
        .where(col("crowd") <= col("limit"))
        .drop("crowd", "limit")
    )


def _iter_joined_pairs(pairs: pa.RecordBatch) -> Iterator[_Pair]:
    doc_hashes = _HashedTexts.of(pairs["text"])
    item_hashes = _HashedTexts.of(pairs["item_text"])
    for row, ids in enumerate(pairs.select(["doc_id", "item_id"]).to_pylist()):
        yield ids["doc_id"], ids["item_id"], doc_hashes[row], item_hashes[row]
