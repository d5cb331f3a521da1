import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm.language import (
    LanguageModel,
    SuffixAutomaton,
    identify_languages,
    encode_symbols,
    train_languages,
)
from millrace.llm.queries import document_languages
from tests.llm.corpus import (
    create_documents_df,
    create_df,
    get_executed_plan,
    load_sample_rows,
)
from tests.topics import collect_sorted_rows

LABELLED_SCHEMA = "text string, lang string"


def count_phrases_brute_force(symbols: bytes, reference: bytes) -> int:
    phrase_count, phrase = 0, None
    for i, symbol in enumerate(symbols):
        if i and phrase + bytes([symbol]) in reference:
            phrase += bytes([symbol])
        else:
            phrase_count = phrase_count + 1
            phrase = bytes([symbol])
    return phrase_count


def generate_synthetic_text(seed: int, alphabet: str, num_words: int) -> str:
    """Generate text in a synthetic language, with six bytes per word including the trailing space."""
    rng = random.Random(f"{seed} {alphabet}")
    return "".join("".join(rng.choices(alphabet, k=5)) + " " for _ in range(num_words))


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.text("abé ", min_size=1, max_size=80),
    st.lists(st.text("abcÉ ,", max_size=40), min_size=1, max_size=4),
)
def test_automaton_finds_longest_matches(reference, texts):
    texts = [*texts, texts[0] * 30]
    phrase_counts, _ = LanguageModel(
        {"xx": SuffixAutomaton(reference.encode())}
    ).cross_parse(pa.array(texts))
    encoded = [encode_symbols(pa.array([text]))[0].tobytes() for text in texts]
    assert phrase_counts[0].tolist() == [
        count_phrases_brute_force(symbols, reference.encode()) for symbols in encoded
    ]


def test_phrases_span_multiple_chunks_of_periodic_text():
    reference = b" " + b"abc" * 333
    texts = pa.array(["abc" * 5_000, "", "cab" * 700 + "x" + "abc" * 700])
    phrase_counts, _ = LanguageModel({"xx": SuffixAutomaton(reference)}).cross_parse(
        texts
    )
    encoded = [encode_symbols(texts[i : i + 1])[0].tobytes() for i in range(len(texts))]
    assert phrase_counts[0].tolist() == [
        count_phrases_brute_force(symbols, reference) for symbols in encoded
    ]


def test_identifies_language_of_held_out_documents(spark, sample_corpus):
    labels = {
        row["doc_id"]: row["lang"]
        for row in load_sample_rows(sample_corpus, "documents")
    }
    predictions_df = document_languages(spark, sample_corpus)
    assert "Exchange" not in get_executed_plan(predictions_df)
    rows = predictions_df.collect()
    held_out_correct = [
        row.lang_pred == labels[row.doc_id] for row in rows if row.held_out
    ]
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert len(held_out_correct) > 200 and sum(held_out_correct) >= 0.98 * len(
        held_out_correct
    )


@pytest.mark.parametrize(("texts", "header_words"), [(200, 50), (3, 6_000)])
def test_training_samples_text_beyond_long_headers(spark, texts, header_words):
    alphabets = {"aa": "abcdef", "bb": "ghijkl", "cc": "mnopqr"}
    rows = [
        (
            generate_synthetic_text(n, "uvwxyz", header_words)
            + generate_synthetic_text(n, alphabet, 2 * header_words),
            lang,
        )
        for lang, alphabet in alphabets.items()
        for n in range(texts)
    ]
    model = train_languages(create_df(spark, rows, LABELLED_SCHEMA))
    bodies_df = create_documents_df(
        spark,
        [generate_synthetic_text(-1, alphabet, 30) for alphabet in alphabets.values()],
    )
    assert collect_sorted_rows(
        identify_languages(bodies_df, model), "doc_id", "lang_pred"
    ) == list(enumerate(alphabets))


def test_every_sampled_text_contributes_within_byte_limit(spark):
    texts = [
        generate_synthetic_text(n, "abcdefghijklmnopqrstuvwxyz", 2) * 50
        for n in range(400)
    ]
    model = train_languages(
        create_df(spark, [(text, "aa") for text in texts], LABELLED_SCHEMA)
    )
    phrase_counts, _ = model.cross_parse(pa.array([text[:11] for text in texts]))
    assert phrase_counts[0].tolist() == [1] * len(texts)
    assert round(2 ** model.automata["aa"].phrase_bits) == 32_000 + 256


def test_handles_edge_case_texts_and_labels(spark):
    duplicates = [("ja und nein", "de"), ("ja und nein", "de"), ("ja und nein", "lb")]
    labelled_df = create_df(
        spark,
        [*duplicates, ("да и нет", "ru"), (None, "fr"), ("42", "es"), ("oui", None)],
        LABELLED_SCHEMA,
    )
    model = train_languages(labelled_df)
    texts = [None, "", "12 + 3 ✓", "NEIN!", "ja " * 2_000 + "да нет " * 200_000]
    predictions = collect_sorted_rows(
        identify_languages(create_documents_df(spark, texts), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert list(model.automata) == ["de", "lb", "ru"]
    assert [lang for _, lang, _ in predictions] == ["und", "und", "und", "de", "ru"]
    assert [round(score, 1) for *_, score in predictions] == [0, 0, 0, 0.5, 1]
    assert identify_languages(create_documents_df(spark, []), model).count() == 0
    with pytest.raises(ValueError, match="max_languages"):
        train_languages(labelled_df, max_languages=2)


def test_empty_training_set_predicts_undetermined(spark):
    model = train_languages(create_df(spark, [], LABELLED_SCHEMA))
    assert collect_sorted_rows(
        identify_languages(create_documents_df(spark, ["some words"]), model)
    ) == [(0, "und", 0.0, None)]
