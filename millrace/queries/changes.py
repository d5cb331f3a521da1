"""Queries on the device table's change data capture (CDC) topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace import fleet
from millrace.jobs import evolving, history, loads, replication
from millrace.queries.workspace import Workspace
from millrace.reports import changes


def append_after_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an append-only log of all after-images with their log positions.

    Every row version is retained for historical queries. Deletes and tombstones add no rows.
    """
    workspace = Workspace(spark, data_dir)
    target = workspace.parquet("images")
    with workspace.run() as run:
        loads.append_after_images(run, workspace.topic("device_changes"), target)
    return target.read()


def load_despite_lost_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the after-images and return any missing offset ranges.

    The timestamps on either side of a gap identify the period to backfill.
    """
    workspace = Workspace(spark, data_dir)
    offset_gaps = workspace.table("losses")
    with workspace.run() as run:
        loads.load_despite_lost_offsets(
            run,
            workspace.topic("device_changes"),
            workspace.table("images"),
            offset_gaps,
        )
    return offset_gaps.read()


def replicate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the device table, keeping each device's latest after-image in log order.

    Before-images are ignored, so a deleted or renamed device keeps its last row.
    """
    workspace = Workspace(spark, data_dir)
    target = workspace.keyed("devices")
    with workspace.run() as run:
        replication.replicate_changes(run, workspace.topic("device_changes"), target)
    return target.read()


def merge_changes_into_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all inserts, updates, deletes and renames into the device snapshot and return the result."""
    workspace = Workspace(spark, data_dir)
    target = workspace.keyed("devices")
    with workspace.run() as run:
        replication.merge_changes_into_snapshot(
            run, workspace.snapshot(), workspace.topic("device_changes"), target
        )
    return target.read()


def replicate_changes_soft_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every device with a change event, flagging soft-deleted ones as `deleted`.

    Deleted devices keep their last known values so historical readings and reports can still be interpreted.
    """
    workspace = Workspace(spark, data_dir)
    target = workspace.keyed("devices")
    with workspace.run() as run:
        replication.replicate_changes_soft_delete(
            run, workspace.topic("device_changes"), target
        )
    return target.read()


def fleet_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean voltage of existing devices per model, per manufacturer and overall."""
    workspace = Workspace(spark, data_dir)
    target = workspace.table("summary")
    with workspace.run() as run:
        replication.fleet_rollup(
            run, workspace.snapshot(), workspace.topic("device_changes"), target
        )
    return target.read()


def device_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 device history: versions numbered per id, each valid until the next change."""
    workspace = Workspace(spark, data_dir)
    target = workspace.table("history")
    history.device_version_history(spark, workspace.topic("device_changes"), target)
    return target.read()


def daily_device_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day snapshots of the device table for reproducible reporting."""
    workspace = Workspace(spark, data_dir)
    target = workspace.table("snapshots")
    history.daily_device_snapshots(
        spark, workspace.snapshot(), workspace.topic("device_changes"), target
    )
    return target.read()


def publish_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the net changes since the snapshot and read them back from the output topic.

    There is one row per changed device; `op` indicates whether it was created, updated or deleted.
    """
    workspace = Workspace(spark, data_dir)
    target = workspace.table("net_changes")
    history.publish_net_changes(
        spark, workspace.snapshot(), workspace.topic("device_changes"), target
    )
    published_df = target.read().selectExpr(
        "get_json_object(value, '$.payload.op') AS op", "value AS msg_value"
    )
    return fleet.device_events(published_df).select(
        "id", "op", *(f"after.{name}" for name in fleet.DEVICE_VALUES)
    )


def changed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail with one row per field changed by an update, with old and new values as strings."""
    return changes.changed_fields(Workspace(spark, data_dir).messages("device_changes"))


def broken_change_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return change events whose before-image is inconsistent with the previous event.

    Each indicates a lost or redelivered event.
    """
    return changes.broken_change_chains(
        Workspace(spark, data_dir).messages("device_changes")
    )


def audit_replaced_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return upsert-only replica rows whose device no longer exists or that were overwritten by stale values."""
    return changes.audit_replaced_rows(
        Workspace(spark, data_dir).messages("device_changes")
    )


def resolve_renamed_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest id of each renamed device, so rows loaded under old ids can be joined to it."""
    return changes.resolve_renamed_devices(
        Workspace(spark, data_dir).messages("device_changes")
    )


def reconcile_device_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mismatches between each device's latest registration and its row in the device table."""
    workspace = Workspace(spark, data_dir)
    return changes.reconcile_device_sources(
        workspace.messages("device_messages"),
        workspace.snapshot(),
        workspace.messages("device_changes"),
    )


def sync_captured_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync each source table in the CDC topic to its own replica and return the rows of all replicas."""
    workspace = Workspace(spark, data_dir)
    warehouse = workspace.path("replicas")
    with workspace.run() as run:
        evolving.sync_captured_tables(
            run,
            workspace.topic("device_changes"),
            warehouse,
            workspace.table("quarantine"),
        )
    return evolving.read_captured_rows(spark, warehouse)
