"""Schemas and record parsers for the device fleet's topics.

Each parser takes a streaming or batch DataFrame of raw messages and the names of the columns
to extract. Other fields are skipped. If no columns are given, all declared fields are parsed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, lower, nullif, trim

from millrace.messages import LOG_ORDER, MESSAGE_SCHEMA
from millrace.operators import envelopes
from millrace.operators.merging import DELETED, select_with_version
from millrace.schema import Leaf, column_names

_NAME = Leaf("device_name")
_TIME = Leaf("timestamp", to_type="timestamp")
_VOLTAGE = Leaf("battery_voltage", to_type="double")
_DETAILS = (Leaf("manufacturer"), Leaf("model"), Leaf("description"), Leaf("location"))


@dataclass(frozen=True)
class TopicSchema:
    """A topic's envelope format and declared fields. The first field is the device id."""

    envelope: Literal["flat", "list", "change"]
    leaves: Sequence[Leaf]

    @property
    def columns(self) -> tuple[str, ...]:
        return column_names(self.leaves)

    def only(self, columns: Sequence[str]) -> Sequence[Leaf]:
        leaves_by_name = dict(zip(self.columns, self.leaves, strict=True))
        return [leaves_by_name[name] for name in columns] or self.leaves


REGISTRATION = TopicSchema("flat", (Leaf("device_id"), _NAME, *_DETAILS))
STATUS_REPORT = TopicSchema("flat", (Leaf("device_id"), _TIME, Leaf("status")))
READING = TopicSchema(
    "list", (Leaf("device_id", alias="id"), _NAME, _TIME, *_DETAILS, _VOLTAGE)
)
ANNOUNCEMENT = TopicSchema("list", (Leaf("id"), _NAME, *_DETAILS, _VOLTAGE))
DEVICE = TopicSchema("change", (Leaf("id"), _NAME, _TIME, *_DETAILS, _VOLTAGE))
DEVICE_VALUES = DEVICE.columns[1:]

TOPIC_SCHEMAS = {
    "device_messages": REGISTRATION,
    "reading_batches": READING,
    "device_lists": ANNOUNCEMENT,
    "status_messages": STATUS_REPORT,
    "device_changes": DEVICE,
}


def parse_registrations(
    messages: DataFrame, *columns: str, keep_unreadable: bool = False
) -> DataFrame:
    """Parse device registrations, one flat object per message."""
    return envelopes.parse_flat_records(
        messages, REGISTRATION.only(columns), keep_unreadable
    )


def status_reports(
    messages: DataFrame, *columns: str, keep_unreadable: bool = False
) -> DataFrame:
    """Parse device status reports, one flat object per message."""
    return envelopes.parse_flat_records(
        messages, STATUS_REPORT.only(columns), keep_unreadable
    )


def readings(messages: DataFrame, *columns: str, keep_empty: bool = False) -> DataFrame:
    """Parse battery readings from the lists sent by gateways."""
    return envelopes.parse_list_records(messages, READING.only(columns), keep_empty)


def announcements(
    messages: DataFrame, *columns: str, keep_empty: bool = False
) -> DataFrame:
    """Parse the lists of attached devices announced by gateways."""
    return envelopes.parse_list_records(
        messages, ANNOUNCEMENT.only(columns), keep_empty
    )


def device_images(
    messages: DataFrame, *columns: str, keep_others: bool = False
) -> DataFrame:
    """Parse the `after` images of the device table's CDC events."""
    return envelopes.parse_after_images(messages, DEVICE.only(columns), keep_others)


def device_changes(messages: DataFrame, *columns: str) -> DataFrame:
    """Parse CDC events with their `before` and `after` images."""
    return envelopes.parse_change_images(messages, DEVICE.only(columns))


def device_events(messages: DataFrame, *columns: str) -> DataFrame:
    """Return one row per device id upserted or deleted by each change. `after` is null for deletes."""
    return envelopes.to_key_events(
        device_changes(messages, *(("id", *columns) if columns else ())), "id"
    )


def normalize_snapshot(snapshot: DataFrame) -> DataFrame:
    """Align a device table snapshot's columns with those of the CDC topic."""
    renamed = snapshot.withColumnsRenamed(
        {"device_ts": "timestamp", "device_location": "location"}
    )
    return renamed.select(*DEVICE.columns)


def build_change_versions(messages: DataFrame, *columns: str) -> DataFrame:
    """Return the id, new `columns` values, `DELETED` flag and `VERSION` for each upsert or delete."""
    after_cols = (f"after.{name}" for name in columns)
    events = device_events(messages, *columns).selectExpr(
        "id", *LOG_ORDER, *after_cols, f"after IS NULL AS {DELETED}"
    )
    return select_with_version(events, ["id", *columns, DELETED], LOG_ORDER)


def build_snapshot_versions(snapshot: DataFrame, *columns: str) -> DataFrame:
    """Convert snapshot rows to the `build_change_versions` schema, with a version lower than any change."""
    null_order = [
        f"CAST(NULL AS {MESSAGE_SCHEMA[name].dataType.simpleString()}) AS {name}"
        for name in LOG_ORDER
    ]
    devices = normalize_snapshot(snapshot).withColumn(DELETED, lit(False))
    return select_with_version(devices, ["id", *columns, DELETED], null_order)


def normalize_status(status: Column | str) -> Column:
    """Trim and lowercase a status, returning null if the result is empty."""
    return nullif(lower(trim(status)), lit(""))
