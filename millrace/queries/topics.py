"""Queries that copy, transform and profile topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace import fleet
from millrace.jobs import metrics, relays
from millrace.messages import POSITION
from millrace.operators.envelopes import to_key_events
from millrace.queries.workspace import Workspace
from millrace.reports import topics
from millrace.sources import FileTopic

_ALL_TOPICS = (*fleet.TOPIC_SCHEMAS, "mixed_messages")


def relay_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the mixed topic's keys and values byte for byte, without parsing or repairing them."""
    ws = Workspace(spark, data_dir)
    sink = ws.parquet("copy")
    with ws.run() as run:
        relays.relay_topic(run, ws.topic("mixed_messages"), sink)
    return sink.read()


def split_batches_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one JSON record per reading to a topic keyed by device, for consumers that cannot handle arrays."""
    ws = Workspace(spark, data_dir)
    sink = ws.parquet("readings")
    with ws.run() as run:
        relays.split_batches_to_topic(run, ws.topic("reading_batches"), sink)
    return sink.read()


def route_mixed_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the mixed topic to one topic per message type, and return the routed messages.

    Each output topic can then be loaded with its own schema.
    """
    ws = Workspace(spark, data_dir)
    sink = ws.parquet("routes", partition_by="route")
    with ws.run() as run:
        relays.route_mixed_topic(run, ws.topic("mixed_messages"), sink)
    return sink.read().select(*POSITION, "route", "key", "value")


def compact_change_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the CDC topic to the latest message per key and partition, for bootstrapping new consumers."""
    ws = Workspace(spark, data_dir)
    relays.compact_change_topic(spark, ws.topic("device_changes"), ws.path("compacted"))
    return (
        FileTopic(ws.path("compacted"))
        .scan(spark)
        .select(*POSITION, "msg_ts", "msg_key", "msg_value")
    )


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the mixed topic's keys and values to strings for inspection, flagging invalid UTF-8."""
    ws = Workspace(spark, data_dir)
    return topics.decode_records(ws.topic("mixed_messages").scan(spark))


def partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the offset range, gaps, volume and share of each topic partition."""
    ws = Workspace(spark, data_dir)
    return topics.partition_summary(
        {name: ws.topic(name).scan(spark) for name in _ALL_TOPICS}
    )


def hot_message_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that make up at least 1% of one of the three busiest topics and would cause partition skew."""
    ws = Workspace(spark, data_dir)
    topic_names = ("status_messages", "reading_batches", "device_changes")
    return topics.hot_message_keys(
        {name: ws.topic(name).scan(spark) for name in topic_names}
    )


def keys_across_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find message keys that span multiple partitions of a topic and so have no ordering guarantee."""
    ws = Workspace(spark, data_dir)
    return topics.find_cross_partition_keys(
        {name: ws.topic(name).scan(spark) for name in _ALL_TOPICS}, "msg_key"
    )


def ids_across_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices whose registrations or changes span multiple partitions and may be applied out of order.

    Keyless messages and renames cause this even when each key always maps to the same partition.
    """
    ws = Workspace(spark, data_dir)
    registrations_df = fleet.parse_registrations(
        ws.messages("device_messages"), "device_id"
    )
    dfs_by_topic = {
        "device_messages": registrations_df.withColumnRenamed("device_id", "id"),
        "device_changes": to_key_events(
            fleet.device_changes(ws.messages("device_changes"), "id"), "id"
        ),
    }
    return topics.find_cross_partition_keys(dfs_by_topic, "id")


def verify_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the status archive with the live topic per partition, and report the safely archived offsets."""
    ws = Workspace(spark, data_dir)
    return topics.verify_archive(
        ws.topic("status_archive").scan(spark), ws.topic("status_messages").scan(spark)
    )


def topic_throughput_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and bytes per topic and hour."""
    ws = Workspace(spark, data_dir)
    sink = ws.keyed("throughput")
    with ws.run() as run:
        metrics.topic_throughput_hourly(
            run, {name: ws.topic(name) for name in fleet.TOPIC_SCHEMAS}, sink
        )
    return sink.read()
