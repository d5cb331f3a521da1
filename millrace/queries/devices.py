"""Queries on device health and activity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs import alerts, fault_risk, metrics
from millrace.operators.records import from_json_records
from millrace.queries.workspace import Workspace
from millrace.reports import devices


def daily_reporting_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of reporting devices for each day and its trailing week."""
    workspace = Workspace(spark, data_dir)
    target = workspace.keyed("sketches")
    with workspace.run() as run:
        metrics.daily_reporting_devices(run, workspace.topic("status_messages"), target)
    return metrics.count_active_devices(target.read())


def status_counts_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status reports by event-time hour, location and state. Late reports count toward their event hour."""
    workspace = Workspace(spark, data_dir)
    target = workspace.keyed("counts")
    with workspace.run() as run:
        metrics.status_counts_by_location(
            run, workspace.topic("status_messages"), workspace.snapshot(), target
        )
    return target.read()


def voltage_sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate voltages per model over one-hour windows that slide every 15 minutes."""
    workspace = Workspace(spark, data_dir)
    target = workspace.keyed("windows")
    with workspace.run() as run:
        metrics.voltage_sliding_windows(run, workspace.topic("reading_batches"), target)
    return target.read()


def silent_device_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gap of more than two days in a device's status reports. `back_at` is null until they resume."""
    workspace = Workspace(spark, data_dir)
    target = workspace.keyed("alerts")
    with workspace.run() as run:
        alerts.silent_device_alerts(run, workspace.topic("status_messages"), target)
    return target.read()


def announcements_without_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return announcements that were not followed by a status report within a day.

    The inner join silently drops these, but they indicate devices that never came online.
    """
    workspace = Workspace(spark, data_dir)
    target = workspace.keyed("alerts")
    with workspace.run() as run:
        alerts.announcements_without_status(
            run,
            workspace.topic("device_lists"),
            workspace.topic("status_messages"),
            target,
        )
    return target.read()


def low_voltage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish battery alerts and read them back from the output topic.

    An alert fires when a device drops below 11.5 V. Further alerts are suppressed until it recovers to 12 V.
    """
    workspace = Workspace(spark, data_dir)
    target = workspace.table("alerts")
    with workspace.run() as run:
        alerts.low_voltage_alerts(run, workspace.topic("reading_batches"), target)
    return from_json_records(target.read(), alerts.VOLTAGE_ALERT)


def status_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's intervals of unchanged state, for calculating uptime and downtime."""
    return devices.status_episodes(
        Workspace(spark, data_dir).messages("status_messages")
    )


def battery_drain_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's voltage trend since its last recharge, in volts per day, to plan battery service."""
    return devices.battery_drain_rates(
        Workspace(spark, data_dir).messages("reading_batches")
    )


def predict_next_day_fault(
    spark: SparkSession, data_dir: str, first_scored_day: date = date(2025, 3, 13)
) -> DataFrame:
    """Return each device's predicted next-day fault risk alongside the actual outcome.

    The model is trained on the days before `first_scored_day`, so all returned rows are out of sample.
    """
    workspace = Workspace(spark, data_dir)
    sources = (workspace.topic("status_messages"), workspace.topic("reading_batches"))
    target = workspace.table("risks")
    fault_risk.predict_next_day_fault(
        spark, *sources, workspace.path("model"), target, first_scored_day
    )
    return target.read()
