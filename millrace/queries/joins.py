"""Queries that join status reports with device data.

An export is a static backlog with no latency requirement, so these joins disable the jobs' default
limit on device lists per batch. The limit would only turn a single pass into one per thousand lists.
"""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, timestamp_millis, unix_millis

from millrace import fleet
from millrace.jobs import joins
from millrace.messages import union_with_source
from millrace.operators.records import from_json_records
from millrace.queries.workspace import Workspace
from millrace.reports import devices
from millrace.session import create_local_df
from millrace.sources import FileTopic
from millrace.streaming.supervision import REPORT_SCHEMA, StreamFailed


def join_status_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join announcements and status reports on device id, and return the resulting table.

    The join has no time bound and either side may arrive first. Duplicates on either side multiply the output.
    """
    ws = Workspace(spark, data_dir)
    sink = ws.parquet("pairs")
    with ws.run() as run:
        joins.join_status_to_table(run, *_get_join_topics(ws), sink, list_limit=None)
    return sink.read()


def join_status_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join announcements and status reports into a topic of JSON records keyed by device id."""
    ws = Workspace(spark, data_dir)
    sink = ws.parquet("pairs")
    with ws.run() as run:
        joins.join_status_to_topic(run, *_get_join_topics(ws), sink, list_limit=None)
    return sink.read()


def join_status_within_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each announcement to the status reports that follow it within one day.

    The time bound lets the join evict old rows, so it can run indefinitely with bounded state. The backlog
    is processed in at least three batches, so the state never holds all of it.
    """
    ws = Workspace(spark, data_dir)
    sink = ws.parquet("pairs")
    with ws.run() as run:
        joins.join_status_within(
            run,
            ws.topic("device_lists"),
            ws.topic_in_periods("status_messages", 3),
            sink,
        )
    return sink.read()


def fan_out_joined_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one joined stream to a table and a topic, and return metrics per sink and device id.

    The metrics are computed by reading each sink back, so matching values show that the sinks are consistent.
    """
    ws = Workspace(spark, data_dir)
    table_sink = ws.table("table")
    topic_sink = ws.table("topic")
    with ws.run() as run:
        joins.fan_out_joined_status(
            run, *_get_join_topics(ws), table_sink, topic_sink, list_limit=None
        )

    columns = ("id", "battery_voltage", "timestamp")
    dfs_by_sink = {
        "table": table_sink.read().select(*columns),
        "topic": from_json_records(topic_sink.read(), fleet.DEVICE.only(columns)),
    }
    return (
        union_with_source(dfs_by_sink)
        .groupBy(col("source").alias("sink"), "id")
        .agg(
            count("*").alias("row_count"),
            count("battery_voltage").alias("with_voltage"),
            timestamp_millis(unix_millis(F.max("timestamp"))).alias("newest"),
        )
    )


def supervise_running_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a join with table, topic and console sinks, and return each stream's final status.

    If a stream fails, the others are stopped and the failed stream's row reports the cause.
    """
    ws = Workspace(spark, data_dir)
    sinks = ws.parquet("table"), ws.parquet("topic")
    try:
        with ws.run() as run:
            joins.join_status_side_by_side(
                run, *_get_join_topics(ws), *sinks, list_limit=None
            )
        reports = run.reports
    except StreamFailed as exc:
        reports = exc.reports
    return create_local_df(spark, list(map(astuple, reports)), REPORT_SCHEMA)


def enrich_status_from_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every status report with device attributes from the snapshot; `known` is false if there is no match."""
    ws = Workspace(spark, data_dir)
    sink = ws.parquet("enriched")
    with ws.run() as run:
        joins.enrich_status_from_snapshot(
            run, ws.topic("status_messages"), ws.snapshot(), sink
        )
    return sink.read()


def enrich_status_latest_announcement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each status report to its device's latest announcement, so that no report is duplicated."""
    ws = Workspace(spark, data_dir)
    return devices.enrich_status_latest_announcement(
        ws.messages("device_lists"), ws.messages("status_messages")
    )


def enrich_status_as_of_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each status report to the device version valid as of its event time, ignoring later changes."""
    ws = Workspace(spark, data_dir)
    return devices.enrich_status_as_of_change(
        ws.messages("status_messages"), ws.snapshot(), ws.messages("device_changes")
    )


def join_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the state rows and output rows of the stream-stream join for each device id."""
    ws = Workspace(spark, data_dir)
    return devices.join_key_census(
        ws.messages("device_lists"), ws.messages("status_messages")
    )


def _get_join_topics(ws: Workspace) -> tuple[FileTopic, FileTopic]:
    return ws.topic("device_lists"), ws.topic("status_messages")
