import random

import pyarrow as pa
import pytest

from millrace.llm.top_k import _search_block, quantise, top_k
from tests.llm import plain
from tests.llm.corpus import create_df
from tests.topics import collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def random_vectors(count: int, dimensions: int, max_value: int) -> dict[int, list[int]]:
    """Generate variable-length vectors, a third of which are identical."""
    rng = random.Random(dimensions)
    sizes = rng.choices([dimensions] * 8 + [0, dimensions // 2], k=count)
    vectors = [
        [rng.randint(-max_value, max_value) for _ in range(size)] for size in sizes
    ]
    return {
        n - 40: vector if n % 3 else [max_value] * dimensions
        for n, vector in enumerate(vectors)
    }


@pytest.mark.parametrize(
    ("dimensions", "largest"), [(3, 1), (16, 100), (40, 1), (70, 10**4), (50, 10**8)]
)
def test_pruned_search_matches_brute_force_at_any_magnitude(dimensions, largest):
    candidates = random_vectors(700, dimensions, largest)
    queries = {
        vec_id: vector for vec_id, vector in candidates.items() if vec_id % 10 == 0
    }
    tables = (
        pa.table({"vec_id": list(vectors), "vector": list(vectors.values())})
        for vectors in (queries, candidates)
    )
    actual = {
        tuple(row.values()) for row in _search_block(*tables, 5, True).to_pylist()
    }
    assert actual == {
        (query_id, *hit) for query_id, _, *hit in plain.top_k(queries, candidates, 5)
    }


def test_raises_when_scores_may_overflow():
    large_vectors = pa.table({"vec_id": [1, 2], "vector": [[2**40], [2**40]]})
    with pytest.raises(OverflowError):
        _search_block(large_vectors, large_vectors, 1, True)


def test_blocked_search_matches_brute_force(spark):
    candidates = random_vectors(200, 20, 3)
    vectors_df = create_df(
        spark,
        [*candidates.items(), (500, None), (505, [1, None]), (None, [9])],
        VECTORS_SCHEMA,
    )
    result_df = top_k(
        vectors_df.where("vec_id % 5 = 0"), vectors_df, k=3, block_cells=500
    )
    assert set(collect_sorted_rows(result_df)) == plain.top_k(
        {n: v for n, v in candidates.items() if n % 5 == 0}, candidates, 3
    )


def test_handles_small_and_empty_inputs(spark):
    small_df = create_df(spark, [(1, [2]), (2, [-3])], VECTORS_SCHEMA)
    empty_df = create_df(spark, [], VECTORS_SCHEMA)
    assert collect_sorted_rows(
        top_k(small_df.where("vec_id = 1"), small_df, exclude_self=False)
    ) == [(1, 1, 1, 4), (1, 2, 2, -6)]
    assert top_k(small_df, empty_df).count() == top_k(empty_df, small_df).count() == 0


def test_quantise_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.001], [], None, [1.0, None], [float("nan")], [float("-inf")]]
    df = create_df(
        spark, list(enumerate(vectors)), "vec_id long, embedding array<float>"
    )
    assert [
        v for _, v in collect_sorted_rows(df.select("vec_id", quantise("embedding")))
    ] == [[128, -1], [], *[None] * 4]
