import numpy as np

from millrace.llm.queries import toxicity_scores
from millrace.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.corpus import (
    create_documents_df,
    create_df,
    get_executed_plan,
    random_words,
    load_sample_rows,
)
from tests.topics import collect_sorted_rows

LABELS_SCHEMA = "doc_id long, toxic int"


def test_classifies_held_out_documents(spark, sample_corpus):
    labels = {
        row["doc_id"]: row["toxic"] for row in load_sample_rows(sample_corpus, "labels")
    }
    scores_df = toxicity_scores(spark, sample_corpus)
    assert "Exchange" not in get_executed_plan(scores_df)
    rows = scores_df.collect()
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert len(rows) == 1000 and all(
        row.predicted == (row.score >= 0.7) for row in rows
    )
    assert (
        outcomes.count((1, 1)) >= 2 * outcomes.count((1, 0))
        and outcomes.count((0, 1)) <= 1
    )


def test_handles_unseen_misspellings_and_edge_case_rows(spark):
    # The insult is made up for the test.
    texts = [
        " ".join(random_words(n, 30, 500) + ["grumblewort"] * (n % 4 == 0))
        for n in range(200)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(202)] + [
        (0, 1),
        (1, None),
        (2, 7),
        (None, 1),
        (999, 1),
    ]
    model = train_toxicity(
        create_documents_df(spark, [*texts, None, ""]),
        create_df(spark, labels, LABELS_SCHEMA),
        sample_rows=150,
    )

    clean = " ".join(random_words(-1, 20, 500))
    toxic_at_end = f"{clean} " * 5_000 + "grumblewort " * 5_000
    docs = create_documents_df(
        spark,
        [
            f"{clean} GRUMBLEWORTT!",
            f"{clean} grrumblewort",
            toxic_at_end,
            clean,
            None,
            "",
            " ",
            "\0 😀",
        ],
    )
    scored = collect_sorted_rows(score_toxicity(docs, model))
    assert [predicted for *_, predicted in scored] == [1, 1, 1, 0, 0, 0, 0, 0]
    assert 0 < scored[4][1] == scored[5][1] == scored[6][1] < 0.5
    non_toxic_df = drop_toxic(docs, model)
    assert non_toxic_df.columns == docs.columns and collect_sorted_rows(
        non_toxic_df, "doc_id"
    ) == [(n,) for n in range(3, 8)]
    assert score_toxicity(create_documents_df(spark, []), model).count() == 0


def test_duplicates_of_one_toxic_text_do_not_mask_other_insults(spark):
    # The insults are made up for the test.
    insults = ["grumblewort", "snarfblat", "muckwhistle"]
    texts = [
        " ".join(random_words(n, 30, 500) + [insults[n % 3]] * (n % 4 == 0))
        for n in range(520)
    ]
    toxic_text = " ".join([*random_words(-1, 300), "dribblesnout"])
    duplicates = [toxic_text] * 100 + [f"{toxic_text} w{n}" for n in range(100)]
    labels = [(n, int(n % 4 == 0 or n >= 400)) for n in range(600)]
    model = train_toxicity(
        create_documents_df(spark, texts[:400] + duplicates),
        create_df(spark, labels, LABELS_SCHEMA),
    )

    scored = collect_sorted_rows(
        score_toxicity(
            create_documents_df(spark, [*texts[400:], f"{toxic_text} again"]), model
        )
    )
    assert [predicted for *_, predicted in scored] == [1, 0, 0, 0] * 30 + [1]


def test_duplicate_texts_are_counted_and_sampled_once(spark):
    # The insult is made up for the test.
    texts = [
        " ".join(random_words(n, 30, 500) + ["grumblewort"] * (n % 4 == 0))
        for n in range(100)
    ]

    def train_model(corpus):
        labels = [(n, int("grumblewort" in text)) for n, text in enumerate(corpus)]
        return train_toxicity(
            create_documents_df(spark, corpus),
            create_df(spark, labels, LABELS_SCHEMA),
            sample_rows=80,
        )

    baseline = train_model(texts)
    with_duplicates = train_model(texts + texts[:2] * 100)
    assert len(baseline.slots) and np.array_equal(baseline.slots, with_duplicates.slots)
    assert np.allclose(baseline.vectors, with_duplicates.vectors) and np.allclose(
        baseline.biases, with_duplicates.biases
    )


def test_empty_training_set_predicts_non_toxic(spark):
    model = train_toxicity(
        create_documents_df(spark, []), create_df(spark, [], LABELS_SCHEMA)
    )
    assert collect_sorted_rows(
        score_toxicity(create_documents_df(spark, ["any text", None]), model)
    ) == [(0, 0.5, 0), (1, 0.5, 0)]


def test_invalid_utf8_bytes_are_treated_as_replacement_characters(spark):
    docs = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert (
        score_toxicity(
            docs, train_toxicity(docs, create_df(spark, [(1, 0)], LABELS_SCHEMA))
        )
        .first()
        .predicted
        == 0
    )
