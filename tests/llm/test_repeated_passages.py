import random

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm import repeated_passages
from millrace.llm.repeated_passages import remove_repeated_passages
from tests.llm import plain
from tests.llm.corpus import create_documents_df, random_words
from tests.topics import collect_sorted_rows


@pytest.mark.parametrize(("width", "bucket_bytes"), [(13, 300), (2, 1 << 20)])
def test_handles_duplicates_shared_passages_and_edge_cases(
    spark, monkeypatch, width, bucket_bytes
):
    monkeypatch.setattr(repeated_passages, "_SAMPLE_SHARE", 1.0)
    rng = random.Random(0)
    passage = random_words(1, 30)
    with_passage = [
        random_words(n, 15) + passage[: rng.randrange(10, 30)] + random_words(-n, 9)
        for n in range(2, 200)
    ]
    low_entropy = [random_words(n, 60, vocabulary=2) for n in range(30)]
    texts = [
        " ".join(words)
        for words in (
            *with_passage,
            *low_entropy,
            random_words(500, 14) * 3,
            *[passage] * 150,
        )
    ]
    texts += [
        None,
        "",
        " \t\n",
        "one",
        "\n".join(passage).upper(),
        "\u00a0".join(passage),
        *["é 日本\x0b" * 9] * 2,
    ]
    rng.shuffle(texts)
    texts = {3 * i - 2**40: text for i, text in enumerate(texts)}
    result_df = remove_repeated_passages(
        create_documents_df(spark, texts), width, bucket_bytes
    )
    assert set(collect_sorted_rows(result_df)) == plain.without_repeats(texts, width)


def test_long_texts_are_compared_without_truncation(spark):
    words = random_words(1, 200_000)
    texts = {
        1: " ".join(words[-13:]),
        2: " ".join(words),
        3: "la " * 50_000,
        4: "la " * 60_000,
    }
    result_df = remove_repeated_passages(create_documents_df(spark, texts))
    assert collect_sorted_rows(result_df, "doc_id", "n_removed") == [
        (1, 0),
        (2, 13),
        (3, 0),
        (4, 60_000),
    ]


def test_skewed_bucket_is_redistributed():
    texts = [
        " ".join(random_words(n, 2) + random_words(1, 9) + random_words(9_000 + n, 2))
        for n in range(2, 3_000)
    ]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    skewed_sizes = np.bincount(
        repeated_passages._WindowPartitioner(13, 100).strings(batch)["bucket"]
    )
    balanced_sizes = np.bincount(
        repeated_passages._WindowPartitioner(
            13, 100, np.array([skewed_sizes.argmax()])
        ).strings(batch)["bucket"]
    )
    assert (
        balanced_sizes.sum() == skewed_sizes.sum()
        and balanced_sizes.max() < 2 * balanced_sizes.mean() < skewed_sizes.max()
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).count() == 0
