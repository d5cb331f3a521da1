"""Jobs that maintain a table with one row per device or message.

Every row carries a version that determines its precedence, so results do not depend on
batch boundaries or on the order in which partitions are read.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    length,
    lit,
    pmod,
    sha2,
    struct,
    unhex,
    when,
)

from millrace import fleet
from millrace.functions.instants import DAY, period_index, utc_day
from millrace.functions.measures import is_finite
from millrace.jobs.maintenance import replace_positions
from millrace.messages import ITEM_ORDER, LOG_ORDER, POSITION
from millrace.operators.merging import VERSION, MergeRule, select_with_version
from millrace.session import cached
from millrace.sinks import Batch, KeyedTable, Table
from millrace.sources import Topic
from millrace.streaming import Run
from millrace.streaming.memory import foreach_batch_with_state

# Device clocks can report any date, so days map to a fixed number of buckets. Null timestamps use one extra bucket.
_INDEX_BUCKETS = 1024


def upsert_registrations(run: Run, source: Topic, target: KeyedTable) -> None:
    """Upsert each device's latest registration, along with its log position and the device's registration count."""
    device_id, *value_columns = fleet.REGISTRATION.columns
    registrations = fleet.parse_registrations(run.read(source)).dropna(subset=device_id)
    versioned_df = select_with_version(
        registrations, [device_id, *value_columns, *POSITION], LOG_ORDER
    )
    rule = MergeRule(
        [device_id],
        latest={VERSION: [*value_columns, *POSITION]},
        totals={"registrations": "sum"},
    )
    run.upsert(
        versioned_df.withColumn("registrations", lit(1).cast("long")),
        rule,
        target,
        "last-registrations",
    )


def upsert_latest_readings(run: Run, source: Topic, target: KeyedTable) -> None:
    """Upsert each device's latest reading by event time, so late messages never overwrite newer values."""
    readings = fleet.readings(run.read(source)).dropna(subset="id")
    versioned_df = select_with_version(
        readings, fleet.READING.columns, ["timestamp", *ITEM_ORDER]
    )
    run.upsert(
        versioned_df,
        MergeRule.replacing(versioned_df, ["id"]),
        target,
        "latest-readings",
    )


def drop_resent_messages(run: Run, source: Topic, target: Table) -> None:
    """Load status reports, deduplicating by message key and value with no time limit.

    The job's state is an index from the SHA-256 digest of the key and value to the position of the first
    occurrence in log order. Each batch writes only unseen messages. If an earlier occurrence arrives late,
    it replaces the stored row, whose `load_day` partition is rewritten, so the table never has duplicates.

    Duplicates have the same event time, so the index is bucketed by event date. Each batch reads only
    the buckets for its own event dates, regardless of how long the job has been running.
    """
    target = target.laid_out_by("load_day")
    # Duplicates match on these columns and differ only in log position, which is stored in the version.
    shared_columns = ["bucket", *fleet.STATUS_REPORT.columns]
    dedup_rule = MergeRule(
        ["digest"], totals=dict.fromkeys([*shared_columns, VERSION], "max")
    )
    index_rule = MergeRule(["bucket", "digest"], {VERSION: []})

    def unpack_version(version_column: str) -> list[Column]:
        position = (expr(f"-{version_column}.{name} AS {name}") for name in POSITION)
        return [
            *position,
            expr(f"timestamp_micros(-{version_column}.micros) AS msg_ts"),
        ]

    def write_batch(batch_df: DataFrame, state_df: DataFrame, batch: Batch) -> None:
        seen_df = index_rule.merge(
            state_df.join(batch_df, "digest", "left_semi")
        ).withColumnRenamed(VERSION, "stored")
        with cached(
            seen_df.join(batch_df.select("digest", VERSION), "digest")
        ) as matches:
            df = (
                batch_df.join(
                    matches.where(f"stored >= {VERSION}"), "digest", "left_anti"
                )
                if matches.count()
                else batch_df
            )
            df = df.select(
                *unpack_version(VERSION), *fleet.STATUS_REPORT.columns
            ).withColumn("load_day", utc_day("msg_ts"))
            superseded_df = matches.where(f"stored < {VERSION}").select(
                *unpack_version("stored")
            )
            replace_positions(target, superseded_df, df, batch)

    # The length prefix distinguishes a null key from an empty one and makes the key/value boundary unambiguous.
    length_prefix = concat(
        coalesce(length("msg_key"), lit(-1)).cast("string"), lit(":")
    ).cast("binary")
    content = concat(length_prefix, coalesce("msg_key", lit(b"")), "msg_value")
    reports = fleet.status_reports(run.read(source)).withColumn(
        "digest", unhex(sha2(content, 256))
    )
    bucket = coalesce(
        pmod(period_index("timestamp", DAY), lit(_INDEX_BUCKETS)), lit(_INDEX_BUCKETS)
    )
    earliest_first = [
        "-unix_micros(msg_ts) AS micros",
        *(f"-{name} AS {name}" for name in POSITION),
    ]
    foreach_batch_with_state(
        run,
        select_with_version(
            reports.withColumn("bucket", bucket),
            ["digest", *shared_columns],
            earliest_first,
        ),
        write_batch,
        "first-copies",
        rule=index_rule,
        condense=dedup_rule.merge,
        remember=lambda df: df.select("bucket", "digest", VERSION).sortWithinPartitions(
            *index_rule.keys
        ),
        laid_out_by="bucket",
        own_folders_only=True,
        merged=True,
    )


def device_current_state(
    run: Run, registrations: Topic, readings: Topic, status: Topic, target: KeyedTable
) -> None:
    """Maintain one wide row per device, with each of the three topics updating only its own columns.

    Name, model and location are versioned by log order; voltage and status are versioned by event time.
    """
    registrations_df = fleet.parse_registrations(
        run.read(registrations), "device_id", "device_name", "model", "location"
    )
    readings_df = fleet.readings(
        run.read(readings), "id", "timestamp", "battery_voltage"
    )
    status_df = fleet.status_reports(run.read(status))
    columns_by_version = {
        "_registered": ["device_name", "model", "location"],
        "_measured": ["battery_voltage", "voltage_at"],
        "_reported": ["status", "status_at"],
    }

    def build_update(
        df: DataFrame, version_column: str, order_by: Sequence[str], is_valid: Column
    ) -> DataFrame:
        """Select one topic's updates. An invalid record gets a null version, so it adds its device but sets no columns."""
        df = df.withColumnRenamed("device_id", "id").dropna(subset="id")
        return df.select(
            "id",
            *columns_by_version[version_column],
            when(is_valid, struct(*order_by)).alias(version_column),
        )

    has_timestamp = col("timestamp").isNotNull()
    updates = [
        build_update(registrations_df, "_registered", LOG_ORDER, lit(True)),
        build_update(
            readings_df.withColumn("voltage_at", col("timestamp")),
            "_measured",
            ["timestamp", *ITEM_ORDER],
            has_timestamp & is_finite(col("battery_voltage")),
        ),
        build_update(
            status_df.withColumn("status_at", col("timestamp")),
            "_reported",
            ["timestamp", *LOG_ORDER],
            has_timestamp & col("status").isNotNull(),
        ),
    ]
    updates_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), updates
    )
    run.upsert(
        updates_df,
        MergeRule(["id"], latest=columns_by_version),
        target,
        "current-state",
    )
