import random

import numpy as np

from millrace.llm import lookups, near_duplicates, set_sketch
from millrace.llm.batches import sizes_to_offsets
from millrace.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from millrace.llm.queries import near_duplicate_groups
from tests.llm import plain
from tests.llm.corpus import create_documents_df, random_words, load_sample_texts
from tests.topics import collect_sorted_rows


def sketches(*sets: range) -> np.ndarray:
    elements = np.concatenate([np.array(values, np.uint64) for values in sets])
    return set_sketch.compute_sketches(
        elements, sizes_to_offsets(np.array([len(values) for values in sets])), 128
    )


def test_sketches_are_mergeable_and_batch_independent():
    first, second, union, singleton, empty = sketches(
        range(900), range(400, 3000), range(3000), range(1), range(0)
    )
    assert (set_sketch.merge(first, second) == union).all()
    assert (
        (sketches(range(1))[0] == singleton).all()
        and singleton.all()
        and not empty.any()
    )


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_collision_rate():
    starts = range(0, 10**6, 2000)
    left, right = (
        sketches(*(range(start, start + size) for start in starts))
        for size in (300, 400)
    )
    estimates = set_sketch.estimate_jaccard(
        left, right, np.full(len(left), 300), np.full(len(left), 400)
    )
    collision_rates = (left == right).mean(axis=1)
    assert (
        abs(collision_rates.mean() - 0.75) < 0.01
        and abs(estimates.mean() - 0.75) < 0.01
    )
    assert estimates.std() < collision_rates.std()


def test_sample_corpus_groups_match_brute_force(spark, sample_corpus):
    actual = set(collect_sorted_rows(near_duplicate_groups(spark, sample_corpus)))
    assert actual == plain.near_duplicate_groups(load_sample_texts(sample_corpus))


def test_handles_large_groups_chains_boilerplate_and_edge_cases_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(lookups, "BROADCAST_ROWS", -1)
    rng = random.Random(0)
    base = random_words(1, 120)
    passage = random_words(2, 64)
    chain_words = random_words(3, 400)
    edited = [
        [f"x{rng.random()}" if rng.random() < 0.02 else word for word in base]
        for _ in range(150)
    ]
    with_boilerplate = [
        passage + random_words(100 + n, rng.randrange(7, 20)) for n in range(80)
    ]
    chain = [chain_words[start : start + 100] for start in range(0, 300, 12)]
    at_threshold = [random_words(4, 4 + size) for size in (75, 100)] + [
        random_words(5, 4 + size) for size in (74, 100)
    ]
    long_texts = [random_words(6, 200_000), random_words(6, 190_000)]
    texts = [
        " ".join(words)
        for words in (*edited, *with_boilerplate, *chain, *at_threshold, *long_texts)
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "a b",
        "A\tB",
        "a b c",
        "É",
        "é",
        "a a a a a",
        "a " * 50,
        *["same text"] * 150,
    ]
    rng.shuffle(texts)
    texts = {7 * i - 2**40: text for i, text in enumerate(texts)}
    groups_df = group_near_duplicates(
        create_documents_df(spark, texts), SimilarityConfig(block_shingles=2_000)
    )
    assert set(collect_sorted_rows(groups_df)) == plain.near_duplicate_groups(texts)


def test_dense_group_without_centre_avoids_all_pairs_comparison(spark, monkeypatch):
    def verify_spy(pairs, **kwargs):
        pair_counts.append(pairs.count())
        return original_verify(pairs, **kwargs)

    pair_counts = []
    original_verify = near_duplicates._confirmed
    rng = random.Random(0)
    base = random_words(1, 190)
    monkeypatch.setattr(near_duplicates, "_confirmed", verify_spy)
    edits = (set(rng.sample(range(4, 186, 5), 3)) for _ in range(500))
    texts = {
        n: " ".join("x" if i in positions else word for i, word in enumerate(base))
        for n, positions in enumerate(edits)
    }
    groups_df = group_near_duplicates(
        create_documents_df(spark, texts), SimilarityConfig(small_bucket=2)
    )
    assert set(collect_sorted_rows(groups_df)) == plain.near_duplicate_groups(texts)
    assert len(pair_counts) > 2 and sum(pair_counts) < 0.1 * len(texts) ** 2 / 2


def test_drop_near_duplicates_preserves_columns_of_empty_input(spark):
    empty_df = create_documents_df(spark, [])
    deduplicated_df = drop_near_duplicates(empty_df)
    assert deduplicated_df.columns == empty_df.columns and deduplicated_df.count() == 0
