"""Jobs that maintain a replica of the device table from its CDC topic.

The latest change in log order takes precedence, regardless of the row image's own timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, grouping, lit, struct, when

from millrace import fleet
from millrace.functions.measures import is_finite
from millrace.messages import LOG_ORDER
from millrace.operators.merging import MergeRule, select_with_version
from millrace.sinks import Batch, KeyedSink, KeyedTable, Table
from millrace.sources import Topic
from millrace.streaming import Run
from millrace.streaming.memory import foreach_batch_with_state


def replicate_changes(run: Run, source: Topic, target: KeyedSink) -> None:
    """Upsert each after-image by id, tolerating missing offsets. Deletes are ignored."""
    images = fleet.device_images(run.read(source.having(fail_on_loss=False))).dropna(
        subset="id"
    )
    changes = select_with_version(images, fleet.DEVICE.columns, LOG_ORDER)
    run.upsert(changes, MergeRule.replacing(changes, ["id"]), target, "replica")


def merge_changes_into_snapshot(
    run: Run, snapshot: DataFrame, source: Topic, target: KeyedTable
) -> None:
    """Load a snapshot of the device table once, then apply inserts, updates, deletes and renames to it."""
    changes = fleet.build_change_versions(run.read(source), *fleet.DEVICE_VALUES)
    rule = MergeRule.replacing(changes, ["id"])
    target.upsert(
        fleet.build_snapshot_versions(snapshot, *fleet.DEVICE_VALUES),
        rule,
        Batch("snapshot"),
    )
    run.upsert(changes, rule, target, "merged-replica")


def replicate_changes_soft_delete(run: Run, source: Topic, target: KeyedTable) -> None:
    """Replicate changes with soft deletes: deleted devices are flagged and keep their last known values."""
    after_image = col("after")
    version = struct(*LOG_ORDER)
    changes = fleet.device_events(run.read(source)).select(
        "id",
        *(after_image[name].alias(name) for name in fleet.DEVICE_VALUES),
        after_image.isNull().alias("deleted"),
        col("msg_ts").alias("changed_at"),
        when(after_image.isNotNull(), version).alias("_set"),
        version.alias("_changed"),
    )
    rule = MergeRule(
        ["id"],
        latest={"_set": fleet.DEVICE_VALUES, "_changed": ["deleted", "changed_at"]},
    )
    run.upsert(changes, rule, target, "flagged-replica")


def fleet_rollup(run: Run, snapshot: DataFrame, source: Topic, target: Table) -> None:
    """Maintain device counts and mean voltages by manufacturer and model, with subtotals, in `target`.

    Each batch retracts its devices' previous contributions and adds their current ones, so the full
    fleet is never re-aggregated. The state holds device counts per voltage, which stay exact, whereas
    running sums of voltages would accumulate floating-point error indefinitely.
    """
    columns = ("manufacturer", "model", "battery_voltage")
    changes = fleet.build_change_versions(run.read(source), *columns)
    rule = MergeRule.replacing(changes, ["id"])
    counts_table = KeyedTable(run.spark, run.folder("fleet-counts").path)

    def to_count_deltas(versions: DataFrame, weight: int) -> DataFrame:
        return rule.present(versions).select(
            *columns, lit(weight).cast("long").alias("devices")
        )

    def update_rollup(batch_df: DataFrame, state_df: DataFrame, batch: Batch) -> None:
        previous_df = rule.merge(state_df.join(batch_df, "id", "left_semi"))
        deltas = to_count_deltas(
            rule.merge(previous_df.unionByName(batch_df)), 1
        ).union(to_count_deltas(previous_df, -1))
        counts_table.upsert(
            deltas,
            MergeRule(columns, totals={"devices": "sum"}, spent="devices = 0"),
            batch,
        )
        target.overwrite(summarize_fleet(counts_table.read()), batch)

    initial_state = fleet.build_snapshot_versions(snapshot, *columns)
    foreach_batch_with_state(
        run,
        changes,
        update_rollup,
        "fleet-rollup",
        rule=rule,
        condense=rule.merge,
        initial=initial_state,
    )


def summarize_fleet(counts: DataFrame) -> DataFrame:
    """Roll up `devices` per manufacturer, model and voltage into a count and mean finite voltage at each level."""
    voltage = col("battery_voltage")
    device_count = col("devices")
    weight = when(is_finite(voltage) & (device_count > 0), device_count)
    level = when(grouping("manufacturer") == 1, "all").when(
        grouping("model") == 1, "manufacturer"
    )
    # A rollup over empty input has no grand total, so add a zero-count row to guarantee one.
    padded_df = counts.unionByName(
        counts.sparkSession.sql("SELECT 0L AS devices"), allowMissingColumns=True
    )
    rollup_df = padded_df.rollup("manufacturer", "model").agg(
        level.otherwise("model").alias("level"),
        F.sum(device_count).alias("devices"),
        (F.sum(weight * voltage) / F.sum(weight)).alias("mean_voltage"),
    )
    return rollup_df.where("devices > 0 OR level = 'all'").select(
        "level", "manufacturer", "model", "devices", "mean_voltage"
    )
