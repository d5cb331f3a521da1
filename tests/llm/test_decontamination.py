import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm.decontamination import (
    _select_join_seeds,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from millrace.llm.queries import benchmark_contamination
from millrace.llm.string_tiling import greedy_tiles
from millrace.llm.words import mix64
from tests.llm import plain
from tests.llm.corpus import (
    create_documents_df,
    create_df,
    get_executed_plan,
    random_words,
    load_sample_rows,
    load_sample_texts,
)
from tests.topics import collect_sorted_rows

ITEMS_SCHEMA = "item_id long, text string"
SEQUENCES = st.lists(st.integers(1, 3), max_size=24)


@settings(deadline=None, database=None, max_examples=200)
@given(SEQUENCES, SEQUENCES, st.integers(1, 4))
def test_greedy_tiles_match_brute_force(item, text, min_match):
    hashed = (mix64(np.array(sequence, np.uint64)) for sequence in (item, text))
    assert greedy_tiles(*hashed, min_match) == plain.greedy_tiles(item, text, min_match)


def test_flags_exactly_the_sample_documents_containing_a_benchmark_item(
    spark, sample_corpus
):
    items = [
        " ".join(plain.words(row["text"]))
        for row in load_sample_rows(sample_corpus, "benchmark")
    ]
    texts = {
        doc_id: " ".join(plain.words(text))
        for doc_id, text in load_sample_texts(sample_corpus).items()
    }
    actual = dict(
        collect_sorted_rows(
            benchmark_contamination(spark, sample_corpus), "doc_id", "contaminated"
        )
    )
    assert actual == {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }


@pytest.mark.parametrize("broadcast_bytes", [200, 1 << 20])
def test_handles_reordered_fragmented_and_edge_case_texts(spark, broadcast_bytes):
    item = random_words(1, 40)
    other_item = random_words(2, 8)
    filler = random_words(3, 200_000)
    texts = [
        item[30:] + filler[:9] + item[:12] + ["--"] + item[20:30],
        [f"{word.upper()}," for word in item[:20]],
        item[:19] * 5,
        item[::-1],
        filler + item + other_item,
        ["la"] * 50_000,
    ]
    docs = create_documents_df(spark, [*map(" ".join, texts), None, ""])
    items = [
        (7, " ".join(item)),
        (7, " ".join(item)),
        (3, " ".join(other_item)),
        (None, "la " * 30),
    ]
    benchmark_df = create_df(
        spark, [*items, (4, None), (5, ""), (6, filler[0])], ITEMS_SCHEMA
    )
    assert collect_sorted_rows(
        flag_contaminated(docs, benchmark_df, broadcast_bytes=broadcast_bytes)
    ) == [
        (0, True, 1, 7, 0.8),
        (1, True, 1, 7, 0.5),
        (2, False, 0, None, 0.0),
        (3, False, 0, None, 0.0),
        (4, True, 2, 3, 1.0),
        (5, True, 1, None, 1.0),
        (6, False, 0, None, 0.0),
        (7, False, 0, None, 0.0),
    ]
    [(tiles,)] = collect_sorted_rows(
        find_overlaps(docs, benchmark_df).where("doc_id = 0"), "tiles"
    )
    assert [tuple(tile.values()) for tile in tiles] == [
        (0, 19, 12),
        (20, 31, 10),
        (30, 0, 10),
    ]
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns and collect_sorted_rows(
        clean_df, "doc_id"
    ) == [(2,), (3,), (6,), (7,)]


@pytest.mark.parametrize("broadcast_bytes", [800, 1 << 20])
def test_overlaps_match_all_pairs_tiling(spark, broadcast_bytes):
    rng = random.Random(0)
    boilerplate = random_words(-1, 12)
    items = [
        boilerplate[: rng.randrange(13)] + random_words(n, rng.randrange(1, 16), 9)
        for n in range(2, 42)
    ]
    excerpts = (item[rng.randrange(3) : rng.randrange(6, 24)] for item in items)
    # Include duplicate and null document IDs.
    texts = [
        (n % 30 or None, excerpt + boilerplate[: rng.randrange(9)])
        for n, excerpt in enumerate(excerpts)
    ]
    coverage_rows = (
        (
            doc_id,
            item_id,
            sum(length for *_, length in plain.greedy_tiles(item, text, 4)) / len(item),
        )
        for doc_id, text in texts
        for item_id, item in enumerate(items)
    )
    expected = sorted((row for row in coverage_rows if row[-1] >= 0.5), key=repr)

    docs = create_df(
        spark,
        [(doc_id, " ".join(text)) for doc_id, text in texts],
        "doc_id long, text string",
    )
    benchmark_df = create_df(spark, list(enumerate(map(" ".join, items))), ITEMS_SCHEMA)
    overlaps_df = find_overlaps(docs, benchmark_df, broadcast_bytes=broadcast_bytes)
    assert ("Join" in get_executed_plan(overlaps_df)) == (broadcast_bytes == 800)
    assert (
        len(expected) > 100
        and sorted(
            collect_sorted_rows(overlaps_df, "doc_id", "item_id", "coverage"), key=repr
        )
        == expected
    )


def test_join_seeds_exclude_boilerplate(spark):
    items = [
        (n, " ".join(random_words(-1, 8) + random_words(n, 12))) for n in range(2, 52)
    ]
    seeds = _select_join_seeds(
        create_df(spark, items, "number long, text string"), 4, 0.5
    ).collect()
    assert {(row.start, row.words, row.granted) for row in seeds} == {
        (start, 20, 8) for start in range(5, 17)
    }
    assert len({row.seed for row in seeds}) == len(seeds) == 50 * 12


def test_handles_empty_inputs(spark):
    assert (
        find_overlaps(
            create_documents_df(spark, []),
            create_df(spark, [(1, "a b")], ITEMS_SCHEMA),
            broadcast_bytes=0,
        ).count()
        == 0
    )
    assert (
        flag_contaminated(
            create_documents_df(spark, []),
            create_df(spark, [(1, "a b c d")], ITEMS_SCHEMA),
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            create_documents_df(spark, ["a b c d"]), create_df(spark, [], ITEMS_SCHEMA)
        ).count()
        == 1
    )
