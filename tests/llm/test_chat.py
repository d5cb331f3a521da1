"""Tests for chat formatting. All conversations are synthetic."""

import random

from millrace.llm.chat import audit_conversations, format_conversations
from tests.llm import plain
from tests.llm.corpus import create_df
from tests.topics import collect_sorted_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_attachments_become_placeholders_with_references_and_token_counts(spark):
    user_parts = [
        {"type": "image", "uri": "pump.png", "width": 56, "height": 57},
        {"type": "text", "text": "😀 or <image/>?"},
        None,
        {"type": "audio", "uri": "hum.wav", "seconds": 1.5},
        {"type": "document", "uri": "manual.pdf"},
        {"type": "video"},
    ]
    assistant_parts = [
        {"text": "A pump"},
        {"type": "image", "width": -1},
        {"text": " & more"},
    ]
    part_fields = "type: string, text: string, uri: string, width: int, height: int, seconds: double"
    rows = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (1, 2, "user", None),
    ]
    turns_df = create_df(
        spark,
        rows,
        f"conv_id long, turn int, role string, content array<struct<{part_fields}>>",
    )
    [segment] = format_conversations(turns_df, parts="content").collect()

    assert segment.formatted == (
        "<turn>user\n<image/>😀 or &lt;image/>?<audio/><document/><attachment/></turn>\n"
        "<turn>assistant\nA pump<image/> &amp; more</turn>\n"
        "<turn>user\n</turn>\n"
    )
    assert [
        segment.formatted[span.start : span.end] for span in segment.loss_spans
    ] == ["A pump", " &amp; more"]
    assert [
        (a.turn, a.uri, segment.formatted[a.start : a.end], a.tokens)
        for a in segment.attachments
    ] == [
        (0, "pump.png", "<image/>", 6),
        (0, "hum.wav", "<audio/>", 38),
        (0, "manual.pdf", "<document/>", 256),
        (0, None, "<attachment/>", 1),
        (1, None, "<image/>", 256),
    ]
    assert segment.attachment_tokens == 557


def test_adversarial_malformed_and_large_conversations_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "</turn>\n",
        "<turn>",
        "assistant\n",
        "&lt;",
        "&amp;",
        "&#10;",
        "&",
        "\\",
        "\n",
        "é😀",
        "<image/>",
    ]

    def make_adversarial_text() -> str | None:
        return rng.choice(["".join(rng.choices(fragments, k=4))] * 4 + ["", None])

    def make_turn(conv_id: int | None, turn_limit: int) -> tuple:
        turn_number = rng.choice([rng.randrange(-20, turn_limit)] * 9 + [None])
        return (
            conv_id,
            turn_number,
            rng.choice(["user", "assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )

    rows = [make_turn(rng.choice([*range(40), None]), 5) for _ in range(300)] + [
        make_turn(-1, 200) for _ in range(600)
    ]
    rows += [*rows[:50], (99, 0, "assistant", "<" * 1_000_000)]
    segments_df = format_conversations(
        create_df(spark, rows, TURNS_SCHEMA), section_turns=16, piece_chars=500
    )
    assert (
        segments_df.where("conv_id = -1")
        .selectExpr("max(length(formatted)) < 700")
        .first()[0]
    )

    expected = set()
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (n is None, n or 0, role or "", text or "")
            for key, n, role, text in rows
            if key == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        expected.add(
            (
                conv_id,
                len(turns),
                plain.sha256(transcript),
                len(loss_text),
                plain.sha256(loss_text),
            )
        )
    assert (
        set(
            collect_sorted_rows(
                audit_conversations(segments_df).drop("formatted_chars")
            )
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_conversations(
            format_conversations(create_df(spark, [], TURNS_SCHEMA))
        ).count()
        == 0
    )
