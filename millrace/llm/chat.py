"""Format conversations for supervised training. Each turn is a list of typed content parts.

    <turn>user
    What is in this picture? <image/></turn>
    <turn>assistant
    A pump &amp; its valve.</turn>

A visitor processes each turn's parts in order. Text is copied. Image, audio and document parts are
replaced with a placeholder and recorded with their URI and the number of tokens they will
expand to. Every control string starts with `<`, which is escaped in texts and roles, so content can
neither end a turn nor spoof an attachment, and `parse_turns` recovers it exactly.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    lit,
    struct,
    transform,
)

from millrace.llm.batches import map_rows

TURN_START, TURN_END = "<turn>", "</turn>\n"
# `type` is text, image, audio or document. The other fields may be omitted when they do not apply.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
SEGMENT_SCHEMA = """
    conv_id long, section long, piece int, n_turns long, formatted string,
    loss_spans array<struct<start: long, end: long>>,
    attachments array<struct<turn: long, type: string, uri: string, start: long, end: long, tokens: long>>,
    attachment_tokens long
"""
AUDIT_SCHEMA = """
    conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long
"""

_ESCAPES = (("&", "&amp;"), ("<", "&lt;"))
_ROLE_ESCAPES = (*_ESCAPES, ("\n", "&#10;"))


@dataclass(frozen=True)
class ChatTemplate:
    """Roles included in the loss, and token costs of attachments. Missing or non-positive sizes use the defaults.

    Attributes:
        patch_pixels: Side length of a square image patch. Each patch costs one token.
    """

    learned_roles: tuple[str, ...] = ("assistant",)
    patch_pixels: int = 28
    usual_image_side: int = 448
    tokens_per_second: float = 25
    usual_seconds: float = 30
    tokens_per_page: int = 256


class _SegmentWriter:
    """Visitor that renders turns and records loss spans and placeholder spans as code point offsets."""

    def __init__(
        self,
        template: ChatTemplate,
        conv_id: int | None,
        section: int | None,
        piece: int,
    ):
        self.key = (conv_id, section)
        self.piece = piece
        self.length = 0
        self._template, self._turns = template, 0
        self._written: list[str] = []
        self._loss_spans: list[dict] = []
        self._attachments: list[dict] = []

    def visit_turn(self, turn: dict) -> None:
        self._write(f"{TURN_START}{escape(turn['role'], _ROLE_ESCAPES)}\n")
        handlers = {
            "image": self.visit_image,
            "audio": self.visit_audio,
            "document": self.visit_document,
        }
        for part in turn["parts"] or ():
            if part["type"] in ("text", None):
                self.visit_text(turn, part)
            else:
                handlers.get(part["type"], self.visit_other)(turn, part)
        self._write(TURN_END)
        self._turns += 1

    def visit_text(self, turn: dict, part: dict) -> None:
        span = self._write(escape(part["text"] or ""))
        if part["text"] and turn["role"] in self._template.learned_roles:
            self._loss_spans.append(span)

    def visit_image(self, turn: dict, part: dict) -> None:
        sides = (
            _size_or_default(part[side], self._template.usual_image_side)
            for side in ("width", "height")
        )
        self._attach(
            turn,
            part,
            "image",
            math.prod(math.ceil(side / self._template.patch_pixels) for side in sides),
        )

    def visit_audio(self, turn: dict, part: dict) -> None:
        seconds = _size_or_default(part["seconds"], self._template.usual_seconds)
        self._attach(
            turn, part, "audio", math.ceil(seconds * self._template.tokens_per_second)
        )

    def visit_document(self, turn: dict, part: dict) -> None:
        self._attach(
            turn,
            part,
            "document",
            _size_or_default(part["pages"], 1) * self._template.tokens_per_page,
        )

    def visit_other(self, turn: dict, part: dict) -> None:
        self._attach(turn, part, "attachment", 1)

    def as_row(self) -> dict:
        return {
            "conv_id": self.key[0],
            "section": self.key[1],
            "piece": self.piece,
            "n_turns": self._turns,
            "formatted": "".join(self._written),
            "loss_spans": self._loss_spans,
            "attachments": self._attachments,
            "attachment_tokens": sum(
                attachment["tokens"] for attachment in self._attachments
            ),
        }

    def _attach(self, turn: dict, part: dict, placeholder: str, n_tokens: int) -> None:
        attachment = {
            "turn": turn["turn"],
            "type": part["type"],
            "uri": part["uri"],
            "tokens": n_tokens,
        }
        self._attachments.append(attachment | self._write(f"<{placeholder}/>"))

    def _write(self, text: str) -> dict:
        self._written.append(text)
        self.length += len(text)
        return {"start": self.length - len(text), "end": self.length}


def _size_or_default(size: float | None, default: float) -> float:
    return size if size is not None and 0 < size < 2**31 else default


def escape(text: str, escapes: tuple = _ESCAPES) -> str:
    for plain, escaped in escapes:
        text = text.replace(plain, escaped)
    return text


def unescape(text: str) -> str:
    for plain, escaped in reversed(_ROLE_ESCAPES):
        text = text.replace(escaped, plain)
    return text


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and text of each turn, leaving placeholders in the text."""
    for turn in formatted.split(TURN_END)[:-1]:
        role, _, text = turn.removeprefix(TURN_START).partition("\n")
        yield unescape(role), unescape(text)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    parts: str | None = None,
    section_turns: int = 1024,
    piece_chars: int = 1 << 20,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` into rows of `SEGMENT_SCHEMA`.

    A typical conversation produces one row. A very long one is partitioned across tasks in sections of
    `section_turns` turn numbers, and a section starts a new piece after the turn that reaches `piece_chars`.
    Concatenating the rows ordered by section (nulls last) and piece reconstructs the conversation.

    Null turn numbers sort last, ties are broken by role and content, and duplicate rows are preserved.
    A null role or text is treated as empty, and rows with a null `conv_id` form one conversation.

    Args:
        parts: Name of a column to use instead of `text`, holding each turn's content as an array of structs
            with `PART_FIELDS`. Null parts are skipped, a part without a type is treated as text, and a part
            with an unknown type becomes `<attachment/>` with one token.
    """
    if parts:
        input_fields, content = turns.select(parts).schema[
            0
        ].dataType.elementType.names, col(parts)
    else:
        input_fields, content = ["text"], array(struct("text"))

    def normalize_part(part: Column) -> Column:
        fields = (
            (part[name] if name in input_fields else lit(None), name, dtype)
            for name, dtype in PART_FIELDS.items()
        )
        return struct(*(field.cast(dtype).alias(name) for field, name, dtype in fields))

    normalized_df = turns.select(
        col("conv_id").cast("long"),
        col("turn").cast("long"),
        call_function("div", col("turn").cast("long"), lit(section_turns)).alias(
            "section"
        ),
        coalesce("role", lit("")).alias("role"),
        transform(content, normalize_part).alias("parts"),
    )

    def build_segments(sorted_turns: Iterator[dict]) -> Iterator[dict]:
        writer = None
        for turn in sorted_turns:
            key = (turn["conv_id"], turn["section"])
            if writer is None:
                writer = _SegmentWriter(template, *key, 0)
            elif writer.key != key or writer.length >= piece_chars:
                yield writer.as_row()
                writer = _SegmentWriter(
                    template, *key, writer.piece + 1 if writer.key == key else 0
                )
            writer.visit_turn(turn)
        if writer:
            yield writer.as_row()

    sorted_df = normalized_df.repartition("conv_id", "section")
    sorted_df = sorted_df.sortWithinPartitions(
        "conv_id", asc_nulls_last("turn"), "role", "parts"
    )
    return map_rows(sorted_df, build_segments, SEGMENT_SCHEMA)


def audit_conversations(segments: DataFrame) -> DataFrame:
    """Compute counts and checksums to verify that formatting is lossless and the loss spans are correct.

    Returns per conversation: `conv_id`, `n_turns`, `turns_sha256` (of role, newline, text and newline per turn),
    `loss_chars` and `loss_sha256` (of the unescaped text in the loss spans), and `formatted_chars`.
    Each conversation must be hashed in order, but hashing needs only one segment at a time.
    """

    def audit_partition(sorted_segments: Iterator[dict]) -> Iterator[dict]:
        for conv_id, conv_segments in groupby(sorted_segments, itemgetter("conv_id")):
            turns_hash = sha256()
            loss_hash = sha256()
            counts = Counter(n_turns=0, loss_chars=0)
            for segment in conv_segments:
                formatted = segment["formatted"]
                turns = [f"{role}\n{text}\n" for role, text in parse_turns(formatted)]
                loss_text = "".join(
                    unescape(formatted[span["start"] : span["end"]])
                    for span in segment["loss_spans"]
                )
                turns_hash.update("".join(turns).encode())
                loss_hash.update(loss_text.encode())
                counts.update(
                    n_turns=len(turns),
                    loss_chars=len(loss_text),
                    formatted_chars=len(formatted),
                )
            yield {
                "conv_id": conv_id,
                "turns_sha256": turns_hash.hexdigest(),
                "loss_sha256": loss_hash.hexdigest(),
                **counts,
            }

    sorted_df = segments.select(
        "conv_id", "section", "piece", "formatted", "loss_spans"
    ).repartition("conv_id")
    sorted_df = sorted_df.sortWithinPartitions(
        "conv_id", asc_nulls_last("section"), "piece"
    )
    return map_rows(sorted_df, audit_partition, AUDIT_SCHEMA)
