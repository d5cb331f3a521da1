import pytest
from pyspark.sql.functions import col

from millrace.llm import lookups
from millrace.llm.lookups import join_on_doc_id, anti_join_on_doc_id
from millrace.session import session_settings
from tests.llm.corpus import create_df, get_executed_plan
from tests.topics import collect_sorted_rows


@pytest.mark.parametrize(
    ("broadcast_rows", "sieve_words"), [(1_000, 1_000), (10, 1_000), (10, 7), (10, 1)]
)
def test_join_results_are_independent_of_broadcast_limit_and_filter_size(
    spark, monkeypatch, broadcast_rows, sieve_words
):
    monkeypatch.setattr(lookups, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(lookups, "SIEVE_WORDS", sieve_words)
    docs = create_df(
        spark,
        [*((n, str(n)) for n in range(1_000)), (None, "no id")],
        "doc_id long, text string",
    )
    lookup_df = create_df(
        spark,
        [(n, 1) for n in (*range(0, 1_000, 10), 0, None, -5)],
        "doc_id int, mark int",
    )
    lookup_df = lookup_df.select("doc_id", "mark")

    assert collect_sorted_rows(join_on_doc_id(docs, lookup_df), "doc_id", "mark") == [
        (n, 1) for n in (0, *range(0, 1_000, 10))
    ]
    unmatched_df = anti_join_on_doc_id(docs, lookup_df)
    assert unmatched_df.columns == docs.columns
    assert sorted(row.text for row in unmatched_df.collect()) == sorted(
        ["no id", *(str(n) for n in range(1_000) if n % 10)]
    )


def test_small_lookup_uses_single_scan_without_shuffle(spark):
    docs = spark.range(100).select(col("id").alias("doc_id"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(anti_join_on_doc_id(docs, docs.where("doc_id < 5")))
    assert "Union" not in plan and "hashpartitioning" not in plan


def test_large_lookup_filters_out_most_unmatched_documents_before_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(lookups, "BROADCAST_ROWS", 10)
    docs = spark.range(100_000).select(col("id").alias("doc_id"))
    _, may_match = lookups._prepare_lookup_and_filter(docs.where("doc_id < 1000"))
    assert 1_000 <= docs.where(may_match).count() < 2_000
