"""Compare the envelope parsers with Python's JSON parser on synthetic, deliberately corrupted messages."""

import json
import random

import pytest

from millrace import fleet
from millrace.jobs.quarantine import find_dead_letters
from millrace.operators import envelopes
from millrace.schema import Leaf
from tests.topics import create_messages_df, make_ordered_messages, collect_sorted_rows

LEAVES = [Leaf("id"), Leaf("note")]
SCALARS = [
    "null",
    "true",
    "7",
    "-12.5",
    "12345678901234567890",
    '""',
    '" a "',
    '"}"',
    '"[1]"',
    r'"\"é\n"',
    '"日本"',
]
CORRUPTION_TOKENS = [
    "{",
    "}",
    "[",
    "]",
    ",",
    ":",
    '"',
    "'",
    "\\",
    " ",
    "\n",
    "x",
    "0",
    "NaN",
    "{}",
    ",null",
    ',"id":1',
    "\x01",
]
WRAPPER_INJECTION_MESSAGES = [
    f"{message},null]{suffix}"
    for message in (
        '{"id":"a"}',
        '{"payload":[{"id":"a"}]}',
        '{"payload":{"after":{"id":"a"}}}',
    )
    for suffix in (',"closed":true}', ',"x":[1', f',"items":[{message}', "}")
]
EDGE_CASE_MESSAGES = [
    None,
    "",
    " ",
    "null",
    "{}",
    ' {"id":"padded"}\n',
    '{"id":"a"}{"id":"b"}',
    '{"id":"a"} trailing',
    '{"id":"a"},{"id":"b"}',
    '{"id":"a"},null',
    *WRAPPER_INJECTION_MESSAGES,
    '{"id":"a",}',
    '{"id":"cut',
    '{"id":NaN}',
    '{"id":01}',
    "{'id':'a'}",
    '[{"id":"a"}]',
    json.dumps('{"id":"a"}'),
    '{"ID":"a","id":"b","Id":"c"}',
    '{"id":"first","id":null}',
    '{"id":"first","note":"id","id":"last"}',
    '{"id":"first","id":7}',
    '{"myid":"a","id:":"b","":":","note":"id"}',
    '{"other":{"id":"inner"}}',
    r'{"note":"\"id\":\"inner\""}',
    r'{"\u0069d":"escaped name"}',
    '{"id":"a","other":-07}',
    '{"id":"a","other":1.}',
    '{"id":"a""note":"b"}',
    '{,"id":"a"}',
    '{"id":"tab\there"}',
    '{"fault":"x","closed":1,"items":2,"id":"a"}',
    '{"payload":[{"id":"a"}],"payload":5}',
    '{"payload":5,"payload":[{"id":"a"}]}',
    '{"payload":[{"id":"a"},5]}',
    '{"payload":[{"id":"a"},""]}',
    '{"payload":[[{"id":"a"}]]}',
    '{"payload":[null,{}]}',
    '{"payload":"[{}]"}',
    '{"payload":""}',
    '{"payload":{"before":"{}","after":{"id":"a"}}}',
    '{"payload":{"before":[],"after":{}}}',
    b'{"id":"caf\xe9"}',
    b'\xef\xbb\xbf{"id":"a"}',
]


def random_messages(count: int) -> list[str]:
    rng = random.Random(7)

    def make_value(depth: int) -> str:
        if depth and rng.random() < 0.3:
            return rng.choice([make_record, make_array])(depth - 1)
        return rng.choice(SCALARS)

    def make_biased_value(preferred_factory, depth: int) -> str:
        return preferred_factory(depth) if rng.random() < 0.8 else make_value(depth)

    def make_object(names: list[str], value_factory) -> str:
        return (
            "{"
            + rng.choice([",", " , "]).join(
                f'"{name}":{value_factory()}' for name in names
            )
            + "}"
        )

    def make_record(depth: int) -> str:
        names = rng.sample(["id", "note", "Id", "other"], rng.randint(0, 3))
        return make_object(names, lambda: make_value(depth))

    def make_array(depth: int) -> str:
        return (
            "["
            + ",".join(
                make_biased_value(make_record, depth) for _ in range(rng.randint(0, 3))
            )
            + "]"
        )

    def make_change_images(depth: int) -> str:
        return make_object(
            rng.choices(["before", "after", "op"], k=rng.randint(0, 3)),
            lambda: make_biased_value(make_record, depth),
        )

    def make_envelope(depth: int) -> str:
        names = rng.choices(["payload", "payload", "id"], k=rng.randint(1, 2))
        return make_object(
            names,
            lambda: make_biased_value(
                rng.choice([make_array, make_change_images]), depth
            ),
        )

    def corrupt(text: str) -> str:
        position = rng.randint(0, len(text))
        return (
            text[:position]
            + rng.choice(["", *CORRUPTION_TOKENS])
            + text[position + rng.choice([0, 0, 1, len(text)]) :]
        )

    texts = [rng.choice([make_record, make_envelope])(1) for _ in range(count)]
    return [corrupt(text) if rng.random() < 0.3 else text for text in texts]


def parse_document(raw: bytes | None) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return dict_or_none(
            json.loads(
                (raw or b"").decode(errors="replace"), parse_constant=reject_constant
            )
        )
    except ValueError:
        return None


def dict_or_none(value: object) -> dict | None:
    return value if isinstance(value, dict) else None


def assert_fields_match(actual: tuple, expected: dict | None, raw: bytes) -> None:
    for text, leaf in zip(actual, LEAVES, strict=True):
        value = (expected or {}).get(leaf.name)
        assert (
            text if value is None or isinstance(value, str) else json.loads(text)
        ) == value, raw


@pytest.fixture(scope="module")
def messages() -> list[dict]:
    return make_ordered_messages(*EDGE_CASE_MESSAGES, *random_messages(6000))


def test_parse_flat_records_matches_python_json(spark, messages):
    parsed_df = envelopes.parse_flat_records(
        create_messages_df(spark, messages), LEAVES, keep_unreadable=True
    )
    rows = collect_sorted_rows(parsed_df, "msg_offset", "readable", "id", "note")
    for (_, readable, *actual), message in zip(rows, messages, strict=True):
        expected = parse_document(message["msg_value"])
        assert readable == (expected is not None), message["msg_value"]
        assert_fields_match(actual, expected, message["msg_value"])


def test_parse_list_records_matches_python_json(spark, messages):
    parsed_df = envelopes.parse_list_records(
        create_messages_df(spark, messages), LEAVES, keep_empty=True
    )
    rows_by_offset = {}
    for offset, *row in collect_sorted_rows(
        parsed_df, "msg_offset", "item_index", "list_size", "id", "note"
    ):
        rows_by_offset.setdefault(offset, []).append(row)

    for message in messages:
        payload = (parse_document(message["msg_value"]) or {}).get("payload")
        is_valid = isinstance(payload, list) and all(
            item is None or isinstance(item, dict) for item in payload
        )
        elements = list(enumerate(payload)) if is_valid and payload else [(None, None)]
        actual = rows_by_offset[message["msg_offset"]]
        assert [row[:2] for row in actual] == [
            [i, len(payload) if is_valid else None] for i, _ in elements
        ], message
        for row, (_, element) in zip(actual, elements, strict=True):
            assert_fields_match(row[2:], element, message["msg_value"])


def test_parse_change_images_matches_python_json(spark, messages):
    parsed_df = envelopes.parse_change_images(
        create_messages_df(spark, messages), LEAVES
    )
    for (_, *images), message in zip(
        collect_sorted_rows(parsed_df, "msg_offset", "before", "after"),
        messages,
        strict=True,
    ):
        payload = (
            dict_or_none((parse_document(message["msg_value"]) or {}).get("payload"))
            or {}
        )
        for image, name in zip(images, ("before", "after"), strict=True):
            expected = dict_or_none(payload.get(name))
            assert (image is None) == (expected is None), message["msg_value"]
            if image:
                assert_fields_match(
                    tuple(image.values()), expected, message["msg_value"]
                )


@pytest.mark.parametrize("shape", [fleet.REGISTRATION, fleet.READING, fleet.DEVICE])
def test_json_wrapper_injection_is_dead_lettered(spark, shape):
    dead_letters_df = find_dead_letters(
        create_messages_df(spark, make_ordered_messages(*WRAPPER_INJECTION_MESSAGES)),
        shape,
    )
    assert collect_sorted_rows(dead_letters_df, "reason") == [("not_json",)] * len(
        WRAPPER_INJECTION_MESSAGES
    )


def test_non_string_values_are_returned_as_compact_json(spark):
    messages_df = create_messages_df(
        spark,
        make_ordered_messages('{"id": 145, "note": { "b": [1, "x"], "a": null }}'),
    )
    assert collect_sorted_rows(
        envelopes.parse_flat_records(messages_df, LEAVES), "id", "note"
    ) == [("145", '{"b":[1,"x"],"a":null}')]


def test_field_names_support_special_characters(spark):
    names = ["a.b", "it's", "back`tick", "back\\slash", "größe €"]
    messages_df = create_messages_df(
        spark, make_ordered_messages({name: name for name in names})
    )
    parsed_df = envelopes.parse_flat_records(
        messages_df, [Leaf(name) for name in names]
    )
    assert {name: parsed_df.first()[name] for name in names} == {
        name: name for name in names
    }


def test_long_values_are_not_truncated(spark):
    note = 'a "quoted" line\n' * 40_000
    messages_df = create_messages_df(
        spark,
        make_ordered_messages(
            {"note": note}, {"payload": [{"note": note}], "payload ": 1}
        ),
    )
    assert collect_sorted_rows(
        envelopes.parse_flat_records(messages_df, LEAVES), "note"
    ) == [(None,), (note,)]
    assert collect_sorted_rows(
        envelopes.parse_list_records(messages_df, LEAVES), "note"
    ) == [(note,)]
