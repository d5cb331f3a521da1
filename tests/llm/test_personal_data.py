"""Tests for PII detection and redaction. All addresses, numbers and identifiers are synthetic."""

import random
import re

from millrace.llm.personal_data import (
    BootstrapConfig,
    _extract_mentions,
    redact_personal_data,
    spans_by_document,
)
from tests.llm import plain
from tests.llm.corpus import create_documents_df, get_executed_plan
from tests.topics import collect_sorted_rows


def collect_spans(docs, **config_kwargs) -> list[list[tuple]]:
    rows = collect_sorted_rows(
        spans_by_document(docs, BootstrapConfig(**config_kwargs))
    )
    return [[tuple(span.values()) for span in spans] for _, spans in rows]


def test_seeds_are_leftmost_matches_that_pass_validation(spark):
    fragments = [
        *"a_@.-+ (\n😀é",
        "12",
        "0",
        "255.",
        "256.",
        "1.",
        "b.c",
        "x@y.z",
        "0007.",
    ]
    fragments += ["+49 ", "4111 1111 1111 1111"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(1500)]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "9" * 30 + ".1.1.1",
        "1 " * 30_000,
        "a@b" + ".c" * 30_000,
    ]
    texts += ["word " * 200_000 + "10.0.0.1", "a@b.c " * 5_000]
    actual = collect_spans(create_documents_df(spark, texts), passes=1)
    actual = [[span for span in spans if span[0] != "identifier"] for spans in actual]
    assert actual == list(map(plain.seed_spans, texts))
    assert {span[0] for spans in actual for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_bootstrapping_propagates_confidence_from_seeds_to_patterns_and_values(spark):
    numbers = [f"0171/55501{n:02d}" for n in range(20)]
    seed_texts = [f"please call +1 202 555 {n:04d} today" for n in range(200)]
    texts = [
        "Call: 0171/5550199, thanks",
        "mobile 0171/5559999",
        "invoice 2024-000123",
        "copied 2024-000124",
        *(f"call {number} or mobile {number}" for number in numbers),
        *seed_texts,
        *["copied a@example.com"] * 50,
    ]
    docs = create_documents_df(spark, texts)
    assert collect_spans(docs, passes=1)[:4] == [[("identifier", 6, 18)], [], [], []]
    actual = collect_spans(docs, passes=2)
    assert actual[:4] == [[("identifier", 6, 18)], [("identifier", 7, 19)], [], []]
    assert actual[texts.index(seed_texts[0])] == [("phone", 12, 27)]


def test_redaction_replaces_only_detected_spans(spark):
    texts = ["😀 a@b.org\nand 10.0.0.1", "u@10.0.0.1.example.org!", "+4222222222222 é"]
    texts += ["clean", "", None, "1" * 500_000]
    docs = create_documents_df(spark, texts)
    redacted_df = redact_personal_data(docs, BootstrapConfig(passes=1))
    expected = ["😀 <EMAIL>\nand <IP>", "<EMAIL>!", "<PHONE> é", *texts[3:]]
    assert redacted_df.columns == docs.columns
    assert collect_sorted_rows(redacted_df, "doc_id", "text", "edits") == [
        (n, text, "extra") for n, text in enumerate(expected)
    ]
    assert not re.search(
        "Python|Pandas|InArrow",
        get_executed_plan(redacted_df) + get_executed_plan(_extract_mentions(docs)),
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_spans(create_documents_df(spark, []), passes=2) == []
