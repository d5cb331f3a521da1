"""Jobs that read from one topic and write to another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace import fleet
from millrace.functions.json_text import (
    STRING_MARKER,
    json_kind,
    mark_strings,
    get_marked_member,
)
from millrace.functions.literals import sql_name
from millrace.messages import MESSAGE_SCHEMA, POSITION
from millrace.operators.envelopes import VALUE_TEXT, with_parsed_json
from millrace.operators.merging import get_latest_by_key
from millrace.operators.records import to_json_records
from millrace.schema import Leaf, build_raw_schema
from millrace.sinks import StreamSink
from millrace.sources import Topic
from millrace.streaming import Run

_RAW_RECORD = ("msg_key AS key", "msg_value AS value")


def relay_topic(run: Run, source: Topic, target: StreamSink) -> None:
    """Copy every message's key and value to another topic, byte for byte."""
    run.append(
        run.read(source.having(as_stored=True)).selectExpr(*_RAW_RECORD),
        target,
        "relay",
    )


def split_batches_to_topic(run: Run, source: Topic, target: StreamSink) -> None:
    """Republish each reading in a list message as a separate JSON record, keyed by device id."""
    readings = fleet.readings(run.read(source)).select(*fleet.READING.columns)
    run.append(to_json_records(readings, key="id"), target, "single-readings")


def route_mixed_topic(run: Run, source: Topic, target: StreamSink) -> None:
    """Route each message in a mixed topic by its schema, unchanged and with its source position.

    The `route` column selects the destination. A Kafka target appends it to the topic name, and a
    Parquet target should be partitioned by it.
    """
    run.append(
        with_route(run.read(source)).selectExpr(*POSITION, "route", *_RAW_RECORD),
        target,
        "routes",
    )


def compact_change_topic(spark: SparkSession, source: Topic, target: str) -> None:
    """Export the latest message per partition and key to the new folder `target`, to bootstrap consumers.

    A tombstone deletes its key, and messages without a key are dropped. Positions are preserved, so the
    folder can be read as a topic.
    """
    keys = ("partition_no", "msg_key")
    value_columns = [name for name in MESSAGE_SCHEMA.names if name not in keys]
    latest_df = get_latest_by_key(
        source.scan(spark).where("msg_key IS NOT NULL"),
        keys,
        ["msg_offset"],
        value_columns,
    )
    latest_df.where("msg_value IS NOT NULL").select(
        *MESSAGE_SCHEMA.names
    ).write.parquet(target)


def with_route(messages: DataFrame) -> DataFrame:
    """Add a `route` column with the first match of 'readings', 'changes', 'status', 'registrations' or 'other'."""
    field_names = [STRING_MARKER + name for name in ("payload", "status", "device_id")]
    payload, status, device_id = (f"document.{sql_name(name)}" for name in field_names)
    before_type, after_type = (
        json_kind(get_marked_member(payload, image)) for image in ("before", "after")
    )
    route_expr = f"""CASE
        WHEN {json_kind(payload)} = 'array' THEN 'readings'
        WHEN {json_kind(payload)} = 'object' AND ({after_type} = 'object' OR {before_type} = 'object') THEN 'changes'
        WHEN {status} IS NOT NULL THEN 'status'
        WHEN {device_id} IS NOT NULL THEN 'registrations'
        ELSE 'other'
    END"""
    parsed_df = with_parsed_json(
        messages,
        build_raw_schema([Leaf(name) for name in field_names]),
        mark_strings(VALUE_TEXT),
    )
    return parsed_df.selectExpr("*", f"{route_expr} AS route").drop("document")
