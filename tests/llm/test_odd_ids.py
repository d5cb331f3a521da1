"""Tests for rows with null or duplicate IDs. The texts and the email address are synthetic."""

import pytest

from millrace.llm.decontamination import flag_contaminated
from millrace.llm.language import identify_languages, train_languages
from millrace.llm.near_duplicates import drop_near_duplicates
from millrace.llm.personal_data import BootstrapConfig, redact_personal_data
from millrace.llm.queries import tokenise_documents
from millrace.llm.repeated_passages import remove_repeated_passages
from millrace.llm.top_k import top_k
from millrace.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.corpus import create_df
from tests.topics import collect_sorted_rows

TEXT = "write to a@b.org today"


@pytest.fixture
def docs(spark):
    rows = [
        (None, TEXT, "en"),
        (1, TEXT, "en"),
        (1, TEXT, "en"),
        (2, None, None),
        (2, TEXT, None),
        (3, "other", None),
    ]
    return create_df(spark, rows, "doc_id int, text string, lang string")


def test_row_wise_operators_preserve_all_rows(spark, docs):
    model = train_toxicity(
        docs, create_df(spark, [(1, 0), (None, 1)], "doc_id long, toxic int")
    )
    for result_df in (
        identify_languages(docs, train_languages(docs)),
        score_toxicity(docs, model),
        tokenise_documents(docs),
    ):
        assert [row[0] for row in collect_sorted_rows(result_df)] == [
            None,
            1,
            1,
            2,
            2,
            3,
        ]


def test_cross_row_operators_deduplicate_by_id(spark, docs):
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and collect_sorted_rows(
        deduplicated_df, "doc_id"
    ) == [(1,), (3,)]
    assert collect_sorted_rows(
        remove_repeated_passages(docs, width=3), "doc_id", "n_removed"
    ) == [(1, 0), (2, 4), (3, 0)]
    flagged_df = flag_contaminated(
        docs, create_df(spark, [(9, TEXT)], "item_id long, text string")
    )
    assert collect_sorted_rows(flagged_df, "doc_id", "n_items") == [
        (1, 1),
        (2, 1),
        (3, 0),
    ]
    redacted = collect_sorted_rows(
        redact_personal_data(docs, BootstrapConfig(passes=1)), "doc_id", "text"
    )
    assert redacted == [
        (1, "write to <EMAIL> today"),
        (2, "write to <EMAIL> today"),
        (3, "other"),
    ]


def test_top_k_deduplicates_by_vector_id(spark):
    vectors_df = create_df(
        spark,
        [(1, [2]), (1, [2]), (2, [3]), (2, [1])],
        "vec_id long, vector array<long>",
    )
    assert collect_sorted_rows(top_k(vectors_df, vectors_df)) == [
        (1, 1, 2, 6),
        (2, 1, 1, 6),
    ]
