"""Batch jobs that reconstruct the device table's history from its CDC topic."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lead, lit, struct

from millrace import fleet
from millrace.functions.instants import utc_day
from millrace.messages import LOG_ORDER, POSITION
from millrace.operators.merging import DELETED, VERSION, MergeRule, get_latest_by_key
from millrace.operators.records import to_change_records
from millrace.operators.timeline import Timeline, count_before, next_value, last_before
from millrace.session import materialize
from millrace.sinks import Batch, BatchSink, Table
from millrace.sources import Topic


def device_version_history(spark: SparkSession, source: Topic, target: Table) -> None:
    """Write every version of each device row with its validity period (SCD Type 2).

    No-op updates do not create a new version. A delete closes the current version.
    """
    events = materialize(
        fleet.device_events(source.read(spark)).select("id", *LOG_ORDER, "after")
    )
    after = col("after")
    versions = (
        Timeline.of(events, "id", LOG_ORDER)
        .look(previous=last_before(struct("after")))
        .where(~after.eqNullSafe(col("previous.after")))
        .look(
            earlier_versions=count_before(after.isNotNull()),
            valid_to=next_value(col("msg_ts")),
        )
        .where(after.isNotNull())
        .select(
            "after.*",
            (col("earlier_versions") + 1).cast("int").alias("version_no"),
            col("msg_ts").alias("valid_from"),
            "valid_to",
            *POSITION,
        )
    )
    target.overwrite(versions)


def daily_device_snapshots(
    spark: SparkSession, snapshot: DataFrame, source: Topic, target: Table
) -> None:
    """Write an end-of-day snapshot of the device table for each day on which the topic has messages."""
    changes = fleet.build_change_versions(source.read(spark), *fleet.DEVICE_VALUES)
    versions = fleet.build_snapshot_versions(
        snapshot, *fleet.DEVICE_VALUES
    ).unionByName(changes)
    # Rows from the initial snapshot have a null date, so they sort first.
    versions = versions.withColumn("since", utc_day(col(VERSION)["msg_ts"]))
    end_of_day_versions = MergeRule.replacing(versions, ["id", "since"]).merge(versions)
    # Rows are already deduplicated per device and day, so a hot device cannot skew this window.
    validity_periods = end_of_day_versions.withColumn(
        "until", lead("since").over(Window.partitionBy("id").orderBy("since"))
    )

    snapshot_days = [
        row.day
        for row in source.scan(spark)
        .select(utc_day("msg_ts").alias("day"))
        .distinct()
        .collect()
    ]
    valid_days = F.filter(
        lit(snapshot_days).cast("array<date>"),
        lambda day: coalesce(day >= col("since"), lit(True))
        & coalesce(day < col("until"), lit(True)),
    )
    daily_snapshots = validity_periods.where(~col(DELETED)).select(
        explode(valid_days).alias("snapshot_day"), *fleet.DEVICE.columns
    )
    target.laid_out_by("snapshot_day").overwrite(daily_snapshots)


def publish_net_changes(
    spark: SparkSession, snapshot: DataFrame, source: Topic, target: BatchSink
) -> None:
    """Publish the net changes between `snapshot` and the end of the CDC topic, at most one per device.

    A replica restored from the snapshot can apply these instead of replaying the full history. Unlike
    a compacted topic, they retain deletes and the old IDs of renamed devices, and omit devices with no
    net change. Applying them is idempotent.
    """
    before_images = fleet.normalize_snapshot(snapshot).select(
        "id", struct("*").alias("before")
    )
    after_images = get_latest_by_key(
        fleet.device_events(source.read(spark)), ["id"], LOG_ORDER, ["after"]
    )
    changes = after_images.join(before_images, "id", "left").where(
        "before IS DISTINCT FROM after"
    )
    target.append(
        to_change_records(changes, key="id"), Batch(f"net-changes-{uuid.uuid4()}")
    )
