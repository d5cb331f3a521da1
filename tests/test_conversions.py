import math
from datetime import UTC, date, datetime

import pytest

from millrace.functions.conversions import (
    as_date,
    as_number,
    as_time,
    detect_time_format,
)
from millrace.functions.instants import DAY, HOUR, period_start, add_duration, utc_day
from millrace.operators.envelopes import parse_flat_records
from millrace.schema import Leaf
from millrace.session import create_local_df
from tests.topics import (
    create_messages_df,
    at,
    make_ordered_messages,
    collect_sorted_rows,
)


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


VALID_TIMESTAMPS = {
    "1741064767": (utc(2025, 3, 4, 5, 6, 7), "epoch_s"),
    "0": (utc(1970, 1, 1), "epoch_s"),
    "9999999999": (utc(2286, 11, 20, 17, 46, 39), "epoch_s"),
    "1741064767123": (utc(2025, 3, 4, 5, 6, 7, 123000), "epoch_ms"),
    "00000000001": (utc(1970, 1, 1, 0, 0, 0, 1000), "epoch_ms"),
    "253402300799999": (utc(9999, 12, 31, 23, 59, 59, 999000), "epoch_ms"),
    "2025-03-04": (utc(2025, 3, 4), "iso"),
    "2025-03-04T05:06": (utc(2025, 3, 4, 5, 6), "iso"),
    "2025-03-04 05:06Z": (utc(2025, 3, 4, 5, 6), "iso"),
    "2025-03-04T05:06+02:00": (utc(2025, 3, 4, 3, 6), "iso"),
    "2025-03-04 05:06:07": (utc(2025, 3, 4, 5, 6, 7), "iso"),
    "2025-03-04T05:06:07.123456": (utc(2025, 3, 4, 5, 6, 7, 123456), "iso"),
    "2025-03-04T05:06:07.123456789Z": (utc(2025, 3, 4, 5, 6, 7, 123456), "iso"),
    "2025-03-04T05:06:07-0330": (utc(2025, 3, 4, 8, 36, 7), "iso"),
    "2025-03-04T05:06:07+01": (utc(2025, 3, 4, 4, 6, 7), "iso"),
    "2025-03-09T02:30:00": (utc(2025, 3, 9, 2, 30), "iso"),
    "0001-01-01T00:00:00Z": (utc(1, 1, 1), "iso"),
    None: (None, "missing"),
}
INVALID_TIMESTAMPS = [
    "",
    " 1741064767",
    "1741064767\n",
    "-5",
    "1741064767.5",
    "253402300800000",
    "9" * 25,
    "١٧٤١٠٦٤٧٦٧",
    "2025-02-30",
    "2025-3-4",
    "2025-03-04T",
    "2025-03-04T25:00:00Z",
    "2025-03-04T05:06:07 Europe/Oslo",
    "04.03.2025 05:06",
    "0000-12-31",
    "0001-01-01T00:00:00+01:00",
    "9999-12-31T23:30:00-01:00",
    "now",
]
VALID_NUMBERS = {
    "11.9": 11.9,
    " 7 ": 7.0,
    "-1": -1.0,
    "+.5": 0.5,
    "5.": 5.0,
    "1.127e+01": 11.27,
    "-Infinity": -math.inf,
}
INVALID_NUMBERS = [
    None,
    "",
    " ",
    "11,9",
    "11.9 V",
    "12f",
    "1d",
    "0x1p3",
    "\t7",
    "inf",
    "nan",
    "true",
    "1e",
    ".",
]


@pytest.fixture
def converted(spark):
    def convert(texts, *expressions):
        df = create_local_df(
            spark, [(text,) for text in texts], "text string"
        ).selectExpr("text", *expressions)
        return {text: tuple(results) for text, *results in collect_sorted_rows(df)}

    return convert


def test_parses_timestamps_and_detects_formats(converted):
    expected = {
        **VALID_TIMESTAMPS,
        **dict.fromkeys(INVALID_TIMESTAMPS, (None, "invalid")),
    }
    time_expr = as_time("text")
    assert (
        converted(
            expected,
            f"{time_expr} AS time",
            f"{detect_time_format('text', time_expr)} AS form",
        )
        == expected
    )


def test_parses_numbers(converted):
    actual = converted([*VALID_NUMBERS, *INVALID_NUMBERS, "NaN"], as_number("text"))
    assert math.isnan(actual.pop("NaN")[0])
    assert actual == {
        text: (VALID_NUMBERS.get(text),) for text in [*VALID_NUMBERS, *INVALID_NUMBERS]
    }


def test_parses_dates(converted):
    invalid_dates = [
        "2023-02-29",
        "2024-2-9",
        "2024",
        "2024-02-29T00:00",
        "0000-01-01",
        "",
    ]
    expected = {
        "2024-02-29": (date(2024, 2, 29),),
        **dict.fromkeys(invalid_dates, (None,)),
    }
    assert converted(expected, as_date("text")) == expected


def test_replaces_invalid_utf8_bytes(spark):
    # Synthetic invalid UTF-8: Latin-1, a truncated multibyte sequence, and bytes that are never valid.
    raw_values = [b"caf\xe9", b"\xe2\x82 left", b"\xff\xfe", "größe €".encode()]
    messages_df = create_messages_df(
        spark, make_ordered_messages(*(b'{"note":"%s"}' % raw for raw in raw_values))
    )
    actual = collect_sorted_rows(
        parse_flat_records(messages_df, [Leaf("note")]), "msg_offset", "note"
    )
    assert actual == list(enumerate(raw.decode(errors="replace") for raw in raw_values))


def test_date_arithmetic_uses_utc_across_dst_transition(spark):
    timestamps_df = create_local_df(
        spark, [(at(24.75),), (utc(1969, 12, 31, 23, 30),)], "instant timestamp"
    )
    result_df = timestamps_df.select(
        utc_day("instant"), period_start("instant", HOUR), add_duration("instant", DAY)
    )
    assert collect_sorted_rows(result_df) == [
        (date(1969, 12, 31), utc(1969, 12, 31, 23), utc(1970, 1, 1, 23, 30)),
        (date(2025, 3, 9), at(24), at(48.75)),
    ]
