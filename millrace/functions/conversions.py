"""Lenient type conversions for string fields. Invalid values become null instead of failing the job."""

from __future__ import annotations

from millrace.functions.literals import sql_string

# Ten digits of epoch seconds cover dates up to the year 2286; longer numbers are treated as milliseconds.
_SECONDS_DIGITS = 10
# 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z.
_FIRST_MILLIS = -62_135_596_800_000
_LAST_MILLIS = 253_402_300_799_999

_DIGITS = r"\d+"
_DAY = r"\d{4}-\d\d-\d\d"
_SECONDS = r":\d\d(?:\.\d+)?"
_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_ISO = rf"{_DAY}(?:[T ]\d\d:\d\d(?:{_SECONDS})?{_ZONE}?)?"
# Fast path for the common case: a full timestamp far enough from the year limits to skip the range check.
_COMPLETE_ISO = rf"(?!000[01]|9999){_DAY}[T ]\d\d:\d\d{_SECONDS}{_ZONE}"
# Patterns for ISO strings with no time, seconds or zone, mapped to the default to insert.
_ISO_DEFAULTS = {
    r"\A.{10}\z": "T00:00",
    r"\A.{16}(?!:)": ":00",
    r"\A.{19}[.\d]*+\z": "Z",
}
_NUMBER = r" *+(?:[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|Infinity)|NaN) *+"


def matches(text: str, pattern: str) -> str:
    """Check whether `text` fully matches a regular expression."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {sql_string(anchored)})"


def as_time(text: str) -> str:
    """Parse epoch seconds, epoch milliseconds or an ISO 8601 string as a timestamp in the years 1 to 9999.

    ISO strings default to UTC if they have no offset, and to midnight if they have no time.
    """
    epoch = f"try_cast({text} AS BIGINT)"
    normalized = text
    for pattern, default in _ISO_DEFAULTS.items():
        normalized = (
            f"regexp_replace({normalized}, {sql_string(pattern)}, '$0{default}')"
        )
    ts = f"try_cast({normalized} AS TIMESTAMP)"
    return f"""CASE
        WHEN {matches(text, _COMPLETE_ISO)} THEN try_cast({text} AS TIMESTAMP)
        WHEN {matches(text, _DIGITS)} THEN CASE
            WHEN length({text}) <= {_SECONDS_DIGITS} THEN timestamp_seconds({epoch})
            WHEN {epoch} <= {_LAST_MILLIS} THEN timestamp_millis({epoch})
        END
        WHEN {matches(text, _ISO)} AND unix_millis({ts}) BETWEEN {_FIRST_MILLIS} AND {_LAST_MILLIS} THEN {ts}
    END"""


def detect_time_format(text: str, ts: str) -> str:
    """Classify `text`, given its parsed timestamp `ts`, as 'missing', 'invalid', 'iso', 'epoch_s' or 'epoch_ms'."""
    return f"""CASE
        WHEN {text} IS NULL THEN 'missing'
        WHEN {ts} IS NULL THEN 'invalid'
        WHEN NOT {matches(text, _DIGITS)} THEN 'iso'
        WHEN length({text}) <= {_SECONDS_DIGITS} THEN 'epoch_s'
        ELSE 'epoch_ms'
    END"""


def as_number(text: str, number_type: str = "double") -> str:
    """Parse decimal or scientific notation, NaN or Infinity, allowing surrounding spaces.

    A plain cast would also accept Java literals such as `12f` and `0x1p3`.
    """
    return f"if({matches(text, _NUMBER)}, try_cast({text} AS {number_type}), NULL)"


def as_date(text: str) -> str:
    """Parse a date in yyyy-mm-dd format."""
    return f"if({matches(text, f'(?!0000){_DAY}')}, try_cast({text} AS DATE), NULL)"
