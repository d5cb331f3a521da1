"""Near-duplicate detection by locality-sensitive hashing (LSH) over bands of SetSketch registers.

Documents that match on a band of registers share a bucket. Candidate pairs are filtered by a likelihood-based
similarity estimate, then verified on their full shingle sets. No group is ever expanded into all its pairs:

1. Documents with identical shingle sets are represented by the one with the smallest `doc_id`.
2. Each document is compared with its centre: the document that is best connected in most of its buckets.
   Matching documents form the centre's cluster, and pairs within a cluster need no further comparison.
3. Small buckets that still contain several clusters generate their cross-cluster pairs.
4. Documents in larger multi-cluster buckets are rebucketed by their rarest shingles. This prefix
   filter is exact, and it separates documents that only share boilerplate.
5. If many pairs still remain, they are verified in growing batches. Clusters linked by one batch
   are merged before the next, so a dense group needs only a few comparisons per document.

Only banding and the estimate can cause false negatives: with the default settings, about one pair in 100,000
at the threshold itself, and one in ten million at a similarity of 0.8.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    row_number,
    struct,
    substring,
    xxhash64,
)

from millrace.llm import set_sketch
from millrace.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    text_bytes,
    make_text_udf,
    slice_text_batches,
)
from millrace.llm.lookups import prepare_lookup, deduplicate_by_key, anti_join_on_doc_id
from millrace.llm.words import KarpRabin, TokenisedTexts
from millrace.operators.components import connected_components
from millrace.session import materialize

_HASH_RANGE = 1 << 40


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and candidate search settings.

    Attributes:
        width: Words per shingle. A shorter text is one shingle. ASCII letters are lower-cased first.
        percent: Minimum Jaccard similarity of near duplicates, as a percentage.
        bands, band_rows: The sketch has `bands * band_rows` registers.
        small_bucket: Maximum candidates compared at once per document and bucket. Does not affect results.
        block_shingles: Approximate number of shingles a task holds per side while verifying pairs.
    """

    width: int = 5
    percent: int = 75
    bands: int = 32
    band_rows: int = 4
    small_bucket: int = 16
    block_shingles: int = 20_000

    @property
    def registers(self) -> int:
        return self.bands * self.band_rows

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit fingerprints, and the per-text offsets."""
        words = TokenisedTexts.of(pc.ascii_lower(texts))
        widths = np.minimum(words.counts, self.width)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        hashes = KarpRabin(words.hashes()).at(
            concat_ranges(words.bounds[:-1], counts), np.repeat(widths, counts)
        )
        offsets = sizes_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        return hashes[is_first[:-1]], sizes_to_offsets(is_first)[offsets]

    def reached_by(
        self, overlap: Column | int, size: Column | int, other_size: Column | int
    ) -> Column | bool:
        """Return whether sets of these sizes with `overlap` shingles in common meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` for each document.

    `component_id` is the smallest `doc_id` in the connected component, and only that document is kept.
    A text that is null or has no words has no shingles and matches nothing, not even other such texts.
    Rows with a null `doc_id` are dropped, and the rest are deduplicated by `doc_id`.
    """
    return _compute_groups(
        deduplicate_by_key(docs.select("doc_id", "text")), similarity
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that `group_near_duplicates` keeps, with their columns unchanged."""
    docs = deduplicate_by_key(docs)
    return anti_join_on_doc_id(
        docs, _compute_groups(docs, similarity).where(~col("kept"))
    )


def _compute_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    docs = docs.select(col("doc_id").cast("long"), "text")
    sketches = materialize(
        docs.select("doc_id", _sketch_text("text", similarity).alias("set")).select(
            "doc_id", "set.*"
        )
    )
    digests = (
        sketches.where("size > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"), count("*").alias("n"))
    )
    exact_dups = sketches.join(prepare_lookup(digests.where("n > 1")), "digest").where(
        "doc_id != first"
    )
    exact_dups = prepare_lookup(exact_dups.select("doc_id", "first"))

    edges = _find_duplicate_pairs(
        docs,
        sketches.where("size > 0").join(exact_dups, "doc_id", "left_anti"),
        similarity,
    )
    components = materialize(connected_components(edges))
    min_ids = prepare_lookup(
        components.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    roots = prepare_lookup(
        components.join(min_ids, "component").select(
            col("node").alias("first"), "smallest"
        )
    )

    canonical_ids = sketches.join(exact_dups, "doc_id", "left").withColumn(
        "first", coalesce("first", "doc_id")
    )
    grouped = canonical_ids.join(roots, "first", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("smallest", "first").alias("component_id"),
    )
    return grouped.withColumn("kept", col("doc_id") == col("component_id"))


def _sketch_text(text: str, similarity: SimilarityConfig) -> Column:
    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingles, offsets = similarity.shingles(texts)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        registers = [
            row.tobytes()
            for row in set_sketch.compute_sketches(
                shingles, offsets, similarity.registers
            )
        ]
        return pa.StructArray.from_arrays(
            [np.diff(offsets), digests, registers], ["size", "digest", "registers"]
        )

    return make_text_udf(
        sketch_batch, "struct<size: long, digest: binary, registers: binary>"
    )(text)


def _find_duplicate_pairs(
    docs: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough verified pairs of distinct shingle sets to connect every near-duplicate group."""
    band_bytes = similarity.band_rows * set_sketch.REGISTER.itemsize
    bands = (
        xxhash64(lit(band), substring("registers", 1 + band * band_bytes, band_bytes))
        for band in range(similarity.bands)
    )
    members = materialize(
        _filter_shared_buckets(
            sketches.select("doc_id", explode(array(*bands)).alias("bucket"))
        )
    )
    centres = prepare_lookup(_assign_centres(members, sketches, similarity))
    # From here on, only documents that share a bucket are read.
    texts = materialize(docs.join(centres, "doc_id", "left_semi"))
    profiles = materialize(
        sketches.join(centres, "doc_id").select(
            "doc_id", "size", "registers", "centre", "block"
        )
    )

    centre_pairs = profiles.where("doc_id != centre").select(
        "doc_id", col("centre").alias("other")
    )
    verify_pairs = partial(
        _confirmed, profiles=profiles, texts=texts, similarity=similarity
    )
    centre_edges = verify_pairs(centre_pairs)
    clusters = profiles.join(centre_edges, "doc_id", "left")
    clusters = prepare_lookup(
        clusters.select("doc_id", "size", coalesce("other", "doc_id").alias("cluster"))
    )

    members = members.join(clusters, "doc_id")
    mixed_buckets = (
        members.groupBy("bucket")
        .agg((F.min("cluster") != F.max("cluster")).alias("mixed"))
        .where("mixed")
    )
    unresolved = materialize(
        members.join(prepare_lookup(mixed_buckets), "bucket", "left_semi")
    )
    is_small = col("crowd") <= similarity.small_bucket
    entries = unresolved.where(is_small).select(
        "bucket", "doc_id", "size", "cluster", col("size").alias("rest")
    )
    to_rebucket = (
        unresolved.where(~is_small).select("doc_id", "size", "cluster").distinct()
    )
    if not to_rebucket.isEmpty():
        entries = entries.unionByName(
            _rarest_shingles(
                texts.join(prepare_lookup(to_rebucket), "doc_id"), similarity
            )
        )
    return reduce(
        DataFrame.union,
        _find_cross_cluster_pairs(entries, verify_pairs, similarity),
        centre_edges,
    )


def _filter_shared_buckets(entries: DataFrame) -> DataFrame:
    """Keep entries whose `bucket` has more than one member, adding the bucket size as `crowd`."""
    bucket_sizes = (
        entries.groupBy("bucket").agg(count("*").alias("crowd")).where("crowd > 1")
    )
    return entries.join(prepare_lookup(bucket_sizes), "bucket")


def _assign_centres(
    members: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign each member a `centre` and a bounded-size `block` of documents with the same centre."""
    degree = F.sum("crowd").over(Window.partitionBy("doc_id"))
    ranked = members.select(
        "bucket", struct((-degree).alias("rank"), "doc_id").alias("standing")
    )
    bucket_centres = prepare_lookup(
        ranked.groupBy("bucket").agg(F.min("standing").alias("standing"))
    )
    votes = (
        members.join(bucket_centres, "bucket")
        .repartition("doc_id")
        .groupBy("doc_id", "standing")
        .count()
    )
    top_centre = F.min(struct((-col("count")).alias("lack"), "standing"))["standing"][
        "doc_id"
    ]
    assignments = votes.groupBy("doc_id").agg(top_centre.alias("centre"))
    assignments = materialize(
        assignments.join(sketches.select("doc_id", "size"), "doc_id")
    )
    block_counts = assignments.groupBy("centre").agg(
        ceil(F.sum("size") / similarity.block_shingles).alias("blocks")
    )
    block_id = xxhash64("centre", pmod(xxhash64("doc_id"), "blocks"))
    return assignments.join(prepare_lookup(block_counts), "centre").select(
        "doc_id", "centre", block_id.alias("block")
    )


def _rarest_shingles(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Apply a prefix filter: bucket each document by the shingles that could be the rarest it shares with a match.

    With a document's shingles ordered from rare to frequent, `rest` counts the current one and all that follow.
    """

    def extract_shingles(texts: pa.Array) -> pa.Array:
        shingles, offsets = similarity.shingles(texts)
        return to_list_array(shingles.view(np.int64), offsets)

    bucket = explode(make_text_udf(extract_shingles, "array<long>")("text")).alias(
        "bucket"
    )
    shared_shingles = _filter_shared_buckets(
        docs.select("doc_id", "size", "cluster", bucket)
    )
    suffix_length = (
        row_number()
        .over(Window.partitionBy("doc_id").orderBy(desc("crowd"), "bucket"))
        .cast("long")
    )
    entries = shared_shingles.select(
        "bucket", "doc_id", "size", "cluster", suffix_length.alias("rest")
    )
    return materialize(
        entries.where(similarity.reached_by(col("rest"), col("size"), col("rest")))
    )


def _find_cross_cluster_pairs(
    entries: DataFrame,
    verify_pairs: Callable[[DataFrame], DataFrame],
    similarity: SimilarityConfig,
) -> Iterator[DataFrame]:
    """Yield batches of verified pairs that share a bucket but belong to different clusters.

    A pair is only compared if its maximum overlap, bounded by `rest`, would meet the threshold. Entries are first
    joined to per-cluster aggregates, so intra-cluster pairs are never enumerated and the others can be counted
    before they are generated. Each pass handles the pairs whose smaller document falls in the next hash range.
    """
    size, rest, other_size, other_rest = map(
        col, ("size", "rest", "other_size", "other_rest")
    )
    may_match = (other_size <= size) & similarity.reached_by(
        least(rest, other_rest), size, other_size
    )
    pair_budget = similarity.small_bucket * entries.count()
    cutoff = 0
    while True:
        # `other` is the smaller document of a pair, so it must be able to match a document of its own size.
        others = entries.where(
            similarity.reached_by(rest, size, size) & (_hash_doc_id("doc_id") >= cutoff)
        ).selectExpr(
            "bucket",
            "doc_id AS other",
            "cluster AS other_cluster",
            "size AS other_size",
            "rest AS other_rest",
        )
        bounds = others.groupBy("bucket", "other_cluster").agg(
            F.min(other_size).alias("other_size"),
            F.max(other_rest).alias("other_rest"),
            count("*").alias("members"),
        )
        candidates = (
            entries.join(prepare_lookup(bounds), "bucket")
            .where(may_match)
            .where("cluster != other_cluster")
        )
        remaining_pairs = candidates.agg(F.sum("members")).first()[0]
        if not remaining_pairs:
            return
        cutoff += max(
            cutoff, math.ceil((_HASH_RANGE - cutoff) * pair_budget / remaining_pairs)
        )
        batch = others.where(_hash_doc_id("other") < min(cutoff, _HASH_RANGE))
        pairs = (
            candidates.drop("other_size", "other_rest")
            .join(batch, ["bucket", "other_cluster"])
            .where(may_match)
        )
        is_canonical_order = (other_size < size) | (col("other") < col("doc_id"))
        edges = verify_pairs(
            pairs.where(is_canonical_order).select("doc_id", "other").distinct()
        )
        yield edges
        if cutoff >= _HASH_RANGE:
            return
        entries = _merge_clusters(entries, edges)


def _hash_doc_id(doc_id: str) -> Column:
    return pmod(xxhash64(doc_id), lit(_HASH_RANGE))


def _merge_clusters(entries: DataFrame, edges: DataFrame) -> DataFrame:
    """Relabel entries so that clusters connected by `edges` share one `cluster` id."""
    membership = (
        entries.select("doc_id", "cluster").where("doc_id != cluster").distinct()
    )
    components = prepare_lookup(
        connected_components(edges.union(membership)).withColumnRenamed(
            "node", "cluster"
        )
    )
    relabelled = entries.join(components, "cluster", "left").withColumn(
        "cluster", coalesce("component", "cluster")
    )
    return materialize(relabelled.drop("component"))


def _confirmed(
    pairs: DataFrame,
    profiles: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the (`doc_id`, `other`) pairs that pass both the sketch prefilter and the exact Jaccard check.

    All pairs between two blocks form a tile. Each text is shuffled once per tile rather than once per pair.
    """
    profiles = profiles.select("doc_id", "size", "registers", "block")
    pairs = pairs.join(profiles, "doc_id").join(
        profiles.toDF("other", "other_size", "other_registers", "to"), "other"
    )
    candidates = pairs.where(_is_candidate_pair(similarity)).select(
        xxhash64("block", "to").alias("tile"), "doc_id", "other"
    )
    endpoints_sql = "struct(other AS doc_id, false AS asks, NULL AS other), struct(doc_id, true AS asks, other)"
    tile_docs = candidates.selectExpr(
        "tile", f"inline(array({endpoints_sql}))"
    ).groupBy("tile", "doc_id", "asks")
    tile_docs = tile_docs.agg(collect_list("other").alias("others"))

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle_cache, current_tile = {}, None
        for batch in slice_text_batches(batches):
            shingles, offsets = similarity.shingles(batch["text"])
            edges = []
            for row, left in zip(
                batch.drop_columns("text").to_pylist(),
                np.split(shingles, offsets[1:-1]),
                strict=True,
            ):
                if row["tile"] != current_tile:
                    shingle_cache, current_tile = {}, row["tile"]
                if not row["asks"]:
                    shingle_cache[row["doc_id"]] = left
                for other_id in row["others"]:
                    right = shingle_cache[other_id]
                    overlap = np.count_nonzero(
                        right.take(np.searchsorted(right, left), mode="clip") == left
                    )
                    if similarity.reached_by(overlap, len(left), len(right)):
                        edges.append((row["doc_id"], other_id))
            yield pa.record_batch(
                list(np.array(edges, np.int64).reshape(-1, 2).T), ["doc_id", "other"]
            )

    tiles = (
        tile_docs.join(texts, "doc_id")
        .repartition("tile")
        .sortWithinPartitions("tile", "asks")
    )
    return materialize(tiles.mapInArrow(verify_partition, "doc_id long, other long"))


def _is_candidate_pair(similarity: SimilarityConfig) -> Column:
    """Return a predicate for pairs whose estimated similarity is at most five standard errors below the threshold."""

    @arrow_udf("double")
    def estimate(
        left: pa.Array, right: pa.Array, left_sizes: pa.Array, right_sizes: pa.Array
    ) -> pa.Array:
        registers = (
            text_bytes(side)[0].view(set_sketch.REGISTER).reshape(len(side), -1)
            for side in (left, right)
        )
        return pa.array(
            set_sketch.estimate_jaccard(
                *registers, left_sizes.to_numpy(), right_sizes.to_numpy()
            )
        )

    threshold = similarity.percent / 100
    std_error = math.sqrt(threshold * (1 - threshold) / similarity.registers)
    return (
        estimate("registers", "other_registers", "size", "other_size")
        >= threshold - 5 * std_error
    )
