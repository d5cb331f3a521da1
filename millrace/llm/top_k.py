"""Exact top-k inner product search using columnar branch and bound (de Vries et al., 2002).

Candidates are stored in dimension-major layout, and scores are accumulated one block of dimensions
at a time. The contribution of the remaining dimensions is bounded by the product of the two
remaining norms. Pairs whose upper bound cannot reach the query's k-th best score are pruned and
the rest are compacted, so later blocks process progressively less data.

Queries and candidates are hash-partitioned into blocks of bounded size, with at least as many block
pairs as tasks. Each block pair emits up to k rows per query. No vector is collected or broadcast.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from millrace.llm.batches import list_offsets, parent_indices, concat_ranges
from millrace.llm.lookups import deduplicate_by_key
from millrace.session import task_count

_BLOCK_DIMENSIONS = 16
# Pairs are processed in strips that fit in the CPU cache.
_STRIP_QUERIES, _STRIP_CANDIDATES = 64, 2048
# While more than this fraction of a strip's pairs are active, a dense matrix product is cheaper than gathering them.
_DENSE_SHARE = 1 / 16
_NO_SCORE = np.iinfo(np.int64).min


def quantise(vector: Column | str, scale: int = 256) -> Column:
    """Return floor(scale * x) per component, or null if the vector is null or has a null or non-finite component."""
    doubles = transform(vector, lambda x: x.cast("double"))
    all_finite = forall(doubles, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return when(all_finite, transform(doubles, lambda x: floor(x * scale)))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    exclude_self: bool = True,
    block_cells: int = 1 << 21,
) -> DataFrame:
    """Return up to `k` top-scoring candidates per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`. Ties go to the smaller `vec_id`. Rows with a
    null id, vector or component are dropped, the rest are deduplicated by id, and shorter vectors are
    zero-padded. Vectors whose scores could overflow 64 bits raise an error.

    Args:
        exclude_self: Whether to exclude the candidate with the same id as the query.
        block_cells: Approximate number of vector components a task holds from each input.
    """
    queries, candidates = (_clean_vectors(df) for df in (queries, candidates))
    num_query_blocks, num_candidate_blocks = (
        _block_count(df, block_cells) for df in (queries, candidates)
    )
    min_tasks = task_count(queries.sparkSession)
    num_candidate_blocks = max(
        num_candidate_blocks, math.ceil(min_tasks / num_query_blocks)
    )

    def search_block_pair(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_block(
            query_block, candidate_block.sort_by("vec_id"), k, exclude_self
        )

    num_partitions = max(min_tasks, num_query_blocks * num_candidate_blocks // 4)
    replicated_dfs = (
        _replicate_across_blocks(
            queries,
            "query_block",
            num_query_blocks,
            "candidate_block",
            num_candidate_blocks,
        ),
        _replicate_across_blocks(
            candidates,
            "candidate_block",
            num_candidate_blocks,
            "query_block",
            num_query_blocks,
        ),
    )
    block_keys = ("query_block", "candidate_block")
    grouped_queries, grouped_candidates = (
        df.repartition(num_partitions, *block_keys).groupBy(*block_keys)
        for df in replicated_dfs
    )
    block_results = grouped_queries.cogroup(grouped_candidates).applyInArrow(
        search_block_pair, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return block_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(col("rank") <= k)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    vectors = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    return deduplicate_by_key(
        vectors.where(forall("vector", lambda x: x.isNotNull())), "vec_id", "vector"
    )


def _block_count(vectors: DataFrame, block_cells: int) -> int:
    total_cells = vectors.agg(
        count("*") * greatest(F.max(size("vector")), lit(1))
    ).first()[0]
    return max(1, math.ceil(total_cells / block_cells))


def _replicate_across_blocks(
    vectors: DataFrame,
    block_col: str,
    num_blocks: int,
    other_block_col: str,
    num_other_blocks: int,
) -> DataFrame:
    """Assign each vector to a block by hash, then replicate it for every block of the other input."""
    assigned_df = vectors.withColumn(
        block_col, pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")
    )
    return assigned_df.withColumn(
        other_block_col, explode(sequence(lit(0), lit(num_other_blocks - 1)))
    )


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    """Return the top `k` candidates for each query. Candidates must be sorted by id."""
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    query_matrix, candidate_matrix = _to_dimension_major(
        queries["vector"].combine_chunks(), candidates["vector"].combine_chunks()
    )
    query_norms = _remaining_norms(query_matrix)
    candidate_norms = _remaining_norms(candidate_matrix)
    top_scores = np.full((len(query_ids), k), _NO_SCORE)
    top_ids = np.zeros((len(query_ids), k), np.int64)

    for query_start in range(0, len(query_ids), _STRIP_QUERIES):
        rows = slice(query_start, query_start + _STRIP_QUERIES)
        start = 0
        while start < len(candidate_ids):
            # Start with narrow strips, since nothing can be pruned until there is a score threshold.
            strip = slice(start, start + min(max(start, 4 * k), _STRIP_CANDIDATES))
            strip_inputs = (
                query_matrix[:, rows],
                query_norms[:, rows],
                candidate_matrix[:, strip],
                candidate_norms[:, strip],
            )
            query_idx, candidate_idx, pair_scores = _find_pairs_above_threshold(
                *strip_inputs, top_scores[rows, -1]
            )
            vec_ids = candidate_ids[strip][candidate_idx]
            is_eligible = (vec_ids != query_ids[rows][query_idx]) | (not exclude_self)
            _merge_top_k(
                top_scores[rows],
                top_ids[rows],
                query_idx[is_eligible],
                pair_scores[is_eligible],
                vec_ids[is_eligible],
            )
            start = strip.stop

    has_score = top_scores != _NO_SCORE
    return pa.table(
        {
            "query_id": query_ids[has_score.nonzero()[0]],
            "vec_id": top_ids[has_score],
            "score": top_scores[has_score],
        }
    )


def _to_dimension_major(
    queries: pa.Array, candidates: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Build both matrices with one row per dimension, highest energy first, in a dtype that keeps scores exact."""
    input_offsets = [list_offsets(vectors) for vectors in (queries, candidates)]
    num_dimensions = max(np.diff(offsets).max(initial=1) for offsets in input_offsets)
    matrices = [
        np.zeros((num_dimensions, len(offsets) - 1), np.int64)
        for offsets in input_offsets
    ]
    for matrix, vectors, offsets in zip(
        matrices, (queries, candidates), input_offsets, strict=True
    ):
        columns = parent_indices(offsets)
        matrix[np.arange(len(columns)) - offsets[columns], columns] = (
            vectors.flatten().to_numpy()
        )
    squares = [np.square(matrix, dtype=np.float64) for matrix in matrices]
    score_bound = math.sqrt(
        math.prod(square.sum(axis=0).max(initial=0) for square in squares)
    )
    if score_bound >= 2**62:
        raise OverflowError(
            "these vectors' inner products may not fit 64 bits; quantise them on a smaller scale"
        )
    order = np.argsort(-squares[0].sum(axis=1) * squares[1].sum(axis=1), kind="stable")
    dtype = (
        np.float32
        if score_bound < 2**23
        else np.float64 if score_bound < 2**52 else np.int64
    )
    return matrices[0][order].astype(dtype), matrices[1][order].astype(dtype)


def _remaining_norms(matrix: np.ndarray) -> np.ndarray:
    """Return each vector's norm over the dimensions after block b in row b, rounded up to remain an upper bound."""
    squared_norms = np.add.reduceat(
        np.square(matrix, dtype=np.float64),
        np.arange(0, len(matrix), _BLOCK_DIMENSIONS),
    )
    return np.sqrt(np.cumsum(squared_norms[:0:-1], axis=0))[::-1] * (1 + 1e-9)


def _find_pairs_above_threshold(
    queries: np.ndarray,
    query_norms: np.ndarray,
    candidates: np.ndarray,
    candidate_norms: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, candidate index and score of each pair that exceeds its query's threshold."""
    blocks = [
        slice(start, start + _BLOCK_DIMENSIONS)
        for start in range(0, len(queries), _BLOCK_DIMENSIONS)
    ]
    # Allow for rounding error in scores too large to represent exactly as a double.
    cutoffs = thresholds - np.abs(thresholds * 1e-12)
    columns = np.arange(candidates.shape[1])
    scores = queries[blocks[0]].T @ candidates[blocks[0]]
    next_block = 1
    while next_block < len(blocks):
        is_active = (
            scores
            + query_norms[next_block - 1][:, None]
            * candidate_norms[next_block - 1, columns]
            > cutoffs[:, None]
        )
        if np.count_nonzero(is_active) <= _DENSE_SHARE * is_active.size:
            break
        has_active_pair = is_active.any(axis=0)
        if not has_active_pair.all():
            columns = columns[has_active_pair]
            scores = scores.compress(has_active_pair, axis=1)
        scores += queries[blocks[next_block]].T @ candidates[blocks[next_block]].take(
            columns, axis=1
        )
        next_block += 1
    else:
        is_active = scores >= cutoffs[:, None]

    query_idx, column_idx = np.divmod(np.flatnonzero(is_active), max(len(columns), 1))
    candidate_idx = columns[column_idx]
    pair_scores = scores[query_idx, column_idx]
    for block_idx in range(next_block, len(blocks)):
        is_active = (
            pair_scores
            + query_norms[block_idx - 1, query_idx]
            * candidate_norms[block_idx - 1, candidate_idx]
            > cutoffs[query_idx]
        )
        query_idx = query_idx[is_active]
        candidate_idx = candidate_idx[is_active]
        block = blocks[block_idx]
        pair_scores = pair_scores[is_active] + (
            queries[block].take(query_idx, axis=1)
            * candidates[block].take(candidate_idx, axis=1)
        ).sum(0)
    pair_scores = pair_scores.astype(np.int64)
    above_threshold = pair_scores > thresholds[query_idx]
    return (
        query_idx[above_threshold],
        candidate_idx[above_threshold],
        pair_scores[above_threshold],
    )


def _merge_top_k(
    top_scores: np.ndarray,
    top_ids: np.ndarray,
    query_idx: np.ndarray,
    pair_scores: np.ndarray,
    vec_ids: np.ndarray,
) -> None:
    """Merge new pairs into each query's top-k scores and ids in place."""
    num_queries, k = top_scores.shape
    query_idx = np.concatenate([np.repeat(np.arange(num_queries), k), query_idx])
    pair_scores = np.concatenate([top_scores.ravel(), pair_scores])
    vec_ids = np.concatenate([top_ids.ravel(), vec_ids])
    order = np.lexsort((vec_ids, ~pair_scores, query_idx))
    top_idx = order[
        concat_ranges(
            np.searchsorted(query_idx[order], np.arange(num_queries)),
            np.full(num_queries, k),
        )
    ].reshape(num_queries, k)
    top_scores[:], top_ids[:] = pair_scores[top_idx], vec_ids[top_idx]
