"""Queries that load topics into tables and maintain those tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from millrace import fleet
from millrace.functions.literals import map_lookup
from millrace.jobs import archive, evolving, loads, maintenance, retention, upserts
from millrace.messages import POSITION
from millrace.queries.workspace import Workspace


def load_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per device message; a malformed message produces a row of nulls."""
    ws = Workspace(spark, data_dir)
    sink = ws.parquet("registrations")
    with ws.run() as run:
        loads.load_registrations(run, ws.topic("device_messages"), sink)
    return sink.read()


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all readings, exploding each list message into one typed row per element.

    A timestamp or voltage that fails conversion becomes null, and the row is kept.
    """
    ws = Workspace(spark, data_dir)
    sink = ws.parquet("readings")
    with ws.run() as run:
        loads.load_readings(run, ws.topic("reading_batches"), sink)
    return sink.read()


def load_status_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all parseable status messages with their source partition and offset."""
    ws = Workspace(spark, data_dir)
    sink = ws.parquet("status_reports")
    with ws.run() as run:
        loads.load_status_reports(run, ws.topic("status_messages"), sink)
    return sink.read()


def throttled_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load device lists at 1000 messages per batch, and return each list's batch and announcement count."""
    ws = Workspace(spark, data_dir)
    audit_table = ws.table("receipts")
    with ws.run() as run:
        loads.throttled_catch_up(
            run, ws.topic("device_lists"), ws.table("announcements"), audit_table
        )
    return audit_table.read()


def stream_progress_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load status messages in several batches, and return each batch's offsets, row count, duration and backlog."""
    ws = Workspace(spark, data_dir)
    log_table = ws.table("progress")
    with ws.run() as run:
        loads.load_with_progress_log(
            run,
            ws.topic_in_batches("status_messages", 3),
            ws.table("reports"),
            log_table,
        )
    return log_table.read()


def drop_resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate status reports by message key and value, keeping the first in log order."""
    ws = Workspace(spark, data_dir)
    sink = ws.table("status_reports")
    with ws.run() as run:
        upserts.drop_resent_messages(run, ws.topic("status_messages"), sink)
    return sink.read().drop("load_day")


def upsert_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each device's latest reading by event time, so that late data cannot overwrite a newer reading."""
    ws = Workspace(spark, data_dir)
    sink = ws.keyed("latest_readings")
    with ws.run() as run:
        upserts.upsert_latest_readings(run, ws.topic("reading_batches"), sink)
    return sink.read()


def device_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one wide row per device with its latest registration, voltage and status."""
    ws = Workspace(spark, data_dir)
    sink = ws.keyed("device_state")
    sources = map(ws.topic, ("device_messages", "reading_batches", "status_messages"))
    with ws.run() as run:
        upserts.device_current_state(run, *sources, sink)
    return sink.read()


def backfill_status_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill status reports from the archive, then load the live topic without duplicating the overlap."""
    ws = Workspace(spark, data_dir)
    sink = ws.table("status_reports")
    with ws.run() as run:
        maintenance.backfill_status_from_archive(
            run, ws.topic("status_archive"), ws.topic("status_messages"), sink
        )
    return sink.read()


def reload_one_day(
    spark: SparkSession, data_dir: str, day: date = date(2025, 3, 12)
) -> DataFrame:
    """Return the status table after reloading one day with the additional field `signal_dbm`."""
    ws = Workspace(spark, data_dir)
    source = ws.topic("status_messages")
    sink = ws.table("status_by_day")
    with ws.run() as run:
        maintenance.load_status_by_day(run, source, sink)
    maintenance.reload_one_day(
        spark, source, sink, day, load_no=2, new_members=["signal_dbm"]
    )
    return sink.read().select(
        *POSITION, "load_day", *fleet.STATUS_REPORT.columns, "signal_dbm", "load_no"
    )


def compact_loaded_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a status table in batches, compact it, and return row, device and file counts per day."""
    ws = Workspace(spark, data_dir)
    sink = ws.table("status_by_day")
    with ws.run() as run:
        maintenance.load_status_by_day(
            run, ws.topic_in_batches("status_messages", 3), sink
        )

    def count_files_per_day() -> Column:
        file_counts = {
            day: sink.file_count(folders) for day, folders in sink.partitions().items()
        }
        return map_lookup(
            file_counts, col("load_day").cast("string"), "map<string, long>"
        )

    files_before = count_files_per_day()
    maintenance.compact_table(sink)
    return (
        sink.read()
        .groupBy("load_day")
        .agg(
            count("*").alias("row_count"), count_distinct("device_id").alias("devices")
        )
        .withColumns(
            {"files_before": files_before, "files_after": count_files_per_day()}
        )
    )


def evolve_target_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load registrations with schema evolution, adding a column per new field, and unpivot the non-null values."""
    ws = Workspace(spark, data_dir)
    sink = ws.table("registrations")
    with ws.run() as run:
        evolving.evolve_target_schema(run, ws.topic("device_messages"), sink)
    return evolving.unpivot_members(sink)


def expire_old_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily metrics per device from the last week's raw readings and the rollup of all older ones."""
    ws = Workspace(spark, data_dir)
    raw_table = ws.table("readings")
    summary_table = ws.keyed("daily_readings")
    with ws.run() as run:
        retention.load_readings_by_day(run, ws.topic("reading_batches"), raw_table)
    retention.expire_old_readings(raw_table, summary_table)
    return retention.readings_by_tier(raw_table, summary_table)


def maintain_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the raw status archive from a faulty backup, backfilling and repairing it from the live topic."""
    ws = Workspace(spark, data_dir)
    sink = ws.table("archive")
    with ws.run() as run:
        archive.maintain_raw_archive(
            run, ws.topic("status_backup"), ws.topic("status_messages"), sink
        )
    return sink.read().select(
        *POSITION, "archive_day", "msg_ts", "ts_type", "msg_key", "msg_value", "action"
    )
