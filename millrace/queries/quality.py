"""Queries that check the data quality of messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from millrace import fleet
from millrace.jobs import alerts, quarantine
from millrace.messages import ITEM_POSITION, POSITION
from millrace.operators.envelopes import IS_BLANK
from millrace.queries.workspace import Workspace
from millrace.reports import quality


def load_registrations_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load device messages with validation, and return the outcome for each message.

    The outcome is 'loaded', 'skipped' (no value), or a quarantine reason: 'unreadable' or 'no_id'.
    """
    ws = Workspace(spark, data_dir)
    source = ws.topic("device_messages")
    sink = ws.table("registrations")
    dlq = ws.table("quarantine")
    with ws.run() as run:
        quarantine.load_registrations_validated(run, source, sink, dlq)

    loaded_df = sink.read().select(
        *POSITION, lit("loaded").alias("outcome"), *fleet.REGISTRATION.columns
    )
    skipped_df = (
        source.scan(spark)
        .where(IS_BLANK)
        .select(*POSITION, lit("skipped").alias("outcome"))
    )
    return loaded_df.unionByName(
        skipped_df.union(dlq.read().select(*POSITION, "reason")),
        allowMissingColumns=True,
    )


def dead_letter_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages from all topics that cannot be loaded, with their raw bytes and rejection reason."""
    ws = Workspace(spark, data_dir)
    sink = ws.parquet("dead_letters")
    with ws.run() as run:
        quarantine.dead_letter_messages(
            run, {name: ws.topic(name) for name in fleet.TOPIC_SCHEMAS}, sink
        )
    return sink.read()


def recover_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay quarantined messages and return the recovered status reports.

    These are reports that producers double-encoded or wrapped in an array.
    """
    ws = Workspace(spark, data_dir)
    sink = ws.table("status_reports")
    dlq = ws.table("quarantine")
    with ws.run() as run:
        quarantine.load_status_validated(run, ws.topic("status_messages"), sink, dlq)
    quarantine.recover_dead_letters(dlq, sink)
    return (
        sink.read()
        .dropna(subset="repair")
        .select(*ITEM_POSITION, "repair", *fleet.STATUS_REPORT.columns)
    )


def late_status_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the status reports that a one-hour watermark would drop, to assess its impact before enabling it."""
    ws = Workspace(spark, data_dir)
    sink = ws.table("late_reports")
    with ws.run() as run:
        alerts.late_status_reports(run, ws.topic("status_messages"), sink)
    return sink.read()


def arrival_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily arrival delay percentiles for status reports, to help choose a watermark delay."""
    return quality.arrival_delay_percentiles(
        Workspace(spark, data_dir).messages("status_messages")
    )


def explode_readings_keep_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode readings, keeping one row for each message without any so that every message is represented."""
    return quality.explode_readings_keep_empty(
        Workspace(spark, data_dir).messages("reading_batches")
    )


def normalize_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each status report's raw timestamp, detected format and parsed event time."""
    return quality.normalize_event_times(
        Workspace(spark, data_dir).messages("status_messages")
    )


def failed_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw timestamps and voltages that the readings load silently converts to null."""
    return quality.failed_conversions(
        Workspace(spark, data_dir).messages("reading_batches")
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fields missing from the declared schemas, by topic and JSON type, and when they appeared."""
    ws = Workspace(spark, data_dir)
    return quality.schema_drift_report(
        {name: ws.messages(name) for name in fleet.TOPIC_SCHEMAS}
    )


def load_audit_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per topic and day, split into those that produced records and, by reason, those that did not."""
    ws = Workspace(spark, data_dir)
    return quality.load_audit_daily(
        {name: ws.messages(name) for name in fleet.TOPIC_SCHEMAS}
    )


def profile_reading_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null count, maximum length and cardinality per readings column, for table sizing and key selection."""
    ws = Workspace(spark, data_dir)
    return quality.profile_columns(
        fleet.readings(ws.messages("reading_batches")).select(*fleet.READING.columns)
    )
