"""Reports on the device table's change data capture (CDC) topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from millrace import fleet
from millrace.messages import LOG_ORDER, POSITION
from millrace.operators.components import connected_components
from millrace.operators.envelopes import parse_change_images
from millrace.operators.lanes import SAMPLE_FRACTION, join_lookup_table
from millrace.operators.merging import MergeRule, get_latest_by_key
from millrace.operators.timeline import Timeline, last_before
from millrace.schema import Leaf
from millrace.session import materialize


def changed_fields(messages_df: DataFrame) -> DataFrame:
    """Build an audit trail of updates: one row per field whose text changed, with its old and new values."""
    before, after = col("before"), col("after")
    field_structs = [
        struct(
            lit(name).alias("member"),
            before[name].alias("old_value"),
            after[name].alias("new_value"),
        )
        for name in fleet.DEVICE.columns
    ]
    return (
        parse_change_images(messages_df, [Leaf(name) for name in fleet.DEVICE.columns])
        .where(before.isNotNull() & after.isNotNull())
        .select(
            *POSITION,
            after["id"].alias("id"),
            col("msg_ts").alias("changed_at"),
            _has_values(before).alias("has_old_values"),
            inline(array(*field_structs)),
        )
        .where(
            "(has_old_values OR member = 'id') AND old_value IS DISTINCT FROM new_value"
        )
        .select(*POSITION, "member", "id", "changed_at", "old_value", "new_value")
    )


def broken_change_chains(messages_df: DataFrame) -> DataFrame:
    """Find changes whose before-image differs from the previous after-image, suggesting lost or replayed events."""
    events_df = materialize(
        fleet.device_events(messages_df).select("id", *LOG_ORDER, "before", "after")
    )
    before = col("before")
    previous_after = col("previous.after")
    return (
        Timeline.of(events_df, "id", LOG_ORDER)
        .look(previous=last_before(struct(*POSITION, "after")))
        .where(
            _has_values(before)
            & col("previous").isNotNull()
            & ~before.eqNullSafe(previous_after)
        )
        .select(
            *POSITION,
            "id",
            when(previous_after.isNull(), "after_removal")
            .otherwise("mismatch")
            .alias("problem"),
            col("previous.partition_no").alias("previous_partition"),
            col("previous.msg_offset").alias("previous_offset"),
        )
    )


def audit_replaced_rows(messages_df: DataFrame) -> DataFrame:
    """Find rows that a naive upsert by key gets wrong: deleted devices ('removed') and outdated values ('stale')."""
    log_order = struct(*LOG_ORDER)
    event_time = col("after.timestamp")
    upsert_version = when(
        col("after").isNotNull(),
        struct(log_order.alias("order"), event_time.alias("time")),
    )
    per_id_df = (
        fleet.device_events(messages_df, "timestamp")
        .groupBy("id")
        .agg(
            F.max(upsert_version).alias("kept"),
            F.max(log_order).alias("last_change"),
            F.max(event_time).alias("newest_time"),
        )
    )
    problem = when(col("last_change") > col("kept.order"), "removed").when(
        col("kept.time") < col("newest_time"), "stale"
    )
    return per_id_df.select(
        "id",
        problem.alias("problem"),
        *(f"kept.order.{name}" for name in POSITION),
        col("kept.time").alias("kept_time"),
        "newest_time",
    ).dropna(subset="problem")


def resolve_renamed_devices(messages_df: DataFrame) -> DataFrame:
    """Map every id involved in a rename to the latest id in its connected component of the rename graph."""
    cdc_df = fleet.device_changes(messages_df, "id").selectExpr(
        "before.id AS old_id", "after.id AS id", *LOG_ORDER
    )
    renames_df = materialize(cdc_df.where("old_id != id"))
    nodes_df = materialize(
        connected_components(renames_df.select("old_id", "id")).toDF("id", "family")
    )

    rename_event = struct(*LOG_ORDER, "id")
    latest_renames_df = renames_df.groupBy("id").agg(
        F.max(rename_event).alias("last_rename")
    )
    components_df = (
        nodes_df.join(latest_renames_df, "id", "left")
        .groupBy("family")
        .agg(F.max("last_rename").alias("last_rename"), count("*").alias("family_size"))
        .selectExpr(
            "family",
            "last_rename.id AS latest_id",
            "last_rename.msg_ts AS renamed_at",
            "family_size",
        )
    )
    sample_df = nodes_df.sample(SAMPLE_FRACTION, seed=0)
    return join_lookup_table(
        nodes_df,
        materialize(components_df),
        "family",
        identity=["id"],
        sample=sample_df,
    ).drop("family")


def reconcile_device_sources(
    registrations_df: DataFrame, snapshot_df: DataFrame, cdc_df: DataFrame
) -> DataFrame:
    """Find mismatches between each device's latest registration and its row in the replicated table."""
    id_col, *value_cols = fleet.REGISTRATION.columns
    valid_df = fleet.parse_registrations(registrations_df).dropna(subset=id_col)
    registered_df = get_latest_by_key(valid_df, [id_col], LOG_ORDER, value_cols)
    versions_df = fleet.build_snapshot_versions(snapshot_df, *value_cols).unionByName(
        fleet.build_change_versions(cdc_df, *value_cols)
    )
    merge_rule = MergeRule.replacing(versions_df, ["id"])
    stored_df = merge_rule.present(merge_rule.merge(versions_df))

    stored = col("stored")
    registered = col("registered")
    joined_df = registered_df.select(
        col(id_col).alias("id"), struct(*value_cols).alias("registered")
    ).join(stored_df.select("id", struct(*value_cols).alias("stored")), "id", "full")
    diff_type = (
        when(stored.isNull(), "only_registered")
        .when(registered.isNull(), "only_stored")
        .otherwise("differs")
    )
    diff_cols = concat_ws(
        ",",
        *(
            when(~stored[name].eqNullSafe(registered[name]), name)
            for name in value_cols
        ),
    )
    return joined_df.where(~stored.eqNullSafe(registered)).select(
        "id",
        diff_type.alias("verdict"),
        when(diff_type == "differs", diff_cols).alias("differing"),
    )


def _has_values(image: Column) -> Column:
    """Check whether a row image has any non-key values; some databases capture only the key of the old row."""
    return greatest(*(image[name].isNotNull() for name in fleet.DEVICE_VALUES))
