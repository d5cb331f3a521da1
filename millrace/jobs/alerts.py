"""Streaming alert jobs. All timing is based on event time, never on processing time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    lead,
    least,
    lit,
    struct,
    timestamp_micros,
)

from millrace import fleet
from millrace.functions.instants import (
    DAY,
    HOUR,
    to_micros,
    micros_between,
    period_index,
    add_duration,
)
from millrace.functions.measures import is_finite
from millrace.messages import ITEM_ORDER, ITEM_POSITION, POSITION
from millrace.operators.merging import DELETED, VERSION, MergeRule, select_with_version
from millrace.operators.records import to_json_records
from millrace.operators.timeline import Timeline, max_before, last_before
from millrace.schema import Leaf, column_names
from millrace.sinks import Batch, BatchSink, KeyedTable
from millrace.sources import Topic
from millrace.streaming import Run
from millrace.streaming.memory import foreach_batch_with_state

# Schema of the records published by `low_voltage_alerts`.
VOLTAGE_ALERT = (
    Leaf("partition_no", "int"),
    Leaf("msg_offset", "long"),
    Leaf("item_index", "int"),
    *fleet.DEVICE.only(["id", "timestamp", "battery_voltage"]),
)

# First and last report time per device and period. Messages without a device are grouped under a null id.
_LAST_SEEN_RULE = MergeRule(
    ["id", "period"], totals={"first_heard": "min", "last_heard": "max"}
)
# Sentinel period that stores a device's first and last report time across all periods.
_ALL_TIME = 2**62


def late_status_reports(
    run: Run, source: Topic, target: BatchSink, limit: timedelta = HOUR
) -> None:
    """Write the reports that lag their partition's high-water mark by more than `limit` and would be dropped as late."""
    high_water_rule = MergeRule(
        ["partition_no"], totals={"msg_offset": "max", "timestamp": "max"}
    )

    def process_batch(reports: DataFrame, state_df: DataFrame, batch: Batch) -> None:
        combined_df = reports.unionByName(
            high_water_rule.merge(state_df), allowMissingColumns=True
        )
        lag_micros = micros_between("timestamp", "high_water")
        lag_seconds = call_function("div", lag_micros, lit(10**6)).alias(
            "behind_seconds"
        )
        late_reports = (
            Timeline.of(combined_df, "partition_no", ["msg_offset"])
            .look(high_water=max_before(col("timestamp")))
            .where(lag_micros > to_micros(limit))
            .select(*reports.columns, "high_water", lag_seconds)
        )
        target.append(late_reports, batch)

    reports = fleet.status_reports(
        run.read(source.having(offset_order=True)), "device_id", "timestamp"
    )
    foreach_batch_with_state(
        run,
        reports.select(*POSITION, "device_id", "timestamp"),
        process_batch,
        "late-reports",
        rule=high_water_rule,
        condense=lambda df: df.dropna(subset="timestamp"),
        remember=lambda df: df.drop("device_id"),
    )


def low_voltage_alerts(
    run: Run,
    source: Topic,
    target: BatchSink,
    low: float = 11.5,
    recovered: float = 12.0,
) -> None:
    """Publish an alert when a device's voltage falls below `low`, suppressing repeats until it reaches `recovered`.

    Readings between the two thresholds (the hysteresis band) are ignored, so a low reading raises
    an alert if and only if the previous reading outside that band was not low.
    """
    if recovered < low:
        raise ValueError("the level of recovery cannot be below the level of alert")
    last_level_rule = MergeRule(["id"], latest={VERSION: ["is_low"]})

    def process_batch(readings: DataFrame, state_df: DataFrame, batch: Batch) -> None:
        previous_levels = last_level_rule.merge(
            state_df.join(readings.select("id").distinct(), "id", "left_semi")
        )
        combined_df = readings.withColumn("is_new", lit(1)).unionByName(
            previous_levels.select(
                "id", "is_low", f"{VERSION}.*", lit(0).alias("is_new")
            ),
            allowMissingColumns=True,
        )
        alerts = (
            Timeline.of(combined_df, "id", ["is_new", *ITEM_ORDER])
            .look(was_low=last_before(col("is_low")))
            .where(
                (col("is_new") == 1) & col("is_low") & ~col("was_low").eqNullSafe(True)
            )
            .select(*column_names(VOLTAGE_ALERT))
        )
        target.append(to_json_records(alerts, key="id", fraction_digits=6), batch)

    voltage = col("battery_voltage")
    readings = (
        fleet.readings(
            run.read(source.having(log_order=True)),
            "id",
            "timestamp",
            "battery_voltage",
        )
        .where(
            col("id").isNotNull()
            & is_finite(voltage)
            & ((voltage < low) | (voltage >= recovered))
        )
        .select(
            "id", *ITEM_ORDER, "timestamp", voltage, (voltage < low).alias("is_low")
        )
    )
    foreach_batch_with_state(
        run,
        readings,
        process_batch,
        "low-voltage",
        rule=last_level_rule,
        remember=lambda df: select_with_version(df, ["id", "is_low"], ITEM_ORDER),
    )


def silent_device_alerts(
    run: Run, source: Topic, target: KeyedTable, silence: timedelta = 2 * DAY
) -> None:
    """Maintain one alert per gap longer than `silence` in a device's status reports; `back_at` closes the alert.

    Such a gap cannot fit inside a period of length `silence`, so only the first and last report per
    period are needed. A device's alerts are recomputed whenever it reports or times out, which
    also retracts any alerts invalidated by late-arriving reports.
    """

    def find_gaps(activity_df: DataFrame, watermark: Column) -> DataFrame:
        back_at = lead("first_heard").over(Window.partitionBy("id").orderBy("period"))
        gaps = _LAST_SEEN_RULE.merge(activity_df).select(
            col("id").alias("device_id"),
            col("last_heard").alias("last_seen"),
            back_at.alias("back_at"),
        )
        return gaps.where(
            micros_between("last_seen", coalesce("back_at", watermark))
            > to_micros(silence)
        )

    def process_batch(
        activity_df: DataFrame,
        state_df: DataFrame,
        batch: Batch,
        newest: int | None = None,
    ) -> dict:
        min_micros, max_micros = _aggregate_micros(
            activity_df, "min(first_heard)", "max(last_heard)"
        )
        prev_watermark = _timestamp_literal(newest)
        watermark = _timestamp_literal(_max_timestamp(newest, max_micros))
        activity_df = activity_df.dropna(subset="id")
        all_time_df = state_df.where(col("period") == _ALL_TIME)
        timed_out_df = all_time_df.where(
            col("last_heard").between(
                add_duration(prev_watermark, -silence),
                add_duration(watermark, -silence),
            )
        )
        affected_df = activity_df.select("id", "first_heard").unionByName(
            timed_out_df.select("id"), allowMissingColumns=True
        )
        devices = all_time_df.join(
            affected_df.groupBy("id").agg(F.min("first_heard").alias("first_new")), "id"
        )
        # In-order reports only affect the time after a device's last known report.
        history_df = _to_last_seen_rows(
            devices.selectExpr("id AS device_id", "last_heard AS msg_ts"), silence
        )
        if None not in (min_micros, newest) and min_micros < newest:
            history_df = _extend_history_for_late_reports(
                history_df,
                devices,
                state_df,
                period_index(_timestamp_literal(min_micros), silence) - 1,
            )
        old_gaps = find_gaps(history_df, prev_watermark)
        new_gaps = find_gaps(history_df.unionByName(activity_df), watermark)
        retractions = old_gaps.join(
            new_gaps, ["device_id", "last_seen"], "left_anti"
        ).withColumn(DELETED, lit(True))
        changes = (
            new_gaps.subtract(old_gaps)
            .withColumn(DELETED, lit(False))
            .unionByName(retractions)
        )
        _upsert_alerts(target, changes, ["device_id", "last_seen"], batch)
        return {"newest": _max_timestamp(newest, max_micros)}

    def to_state_rows(activity_df: DataFrame) -> DataFrame:
        return activity_df.dropna(subset="id").withColumn(
            "period", explode(array("period", lit(_ALL_TIME)))
        )

    _validate_checkpoint_period(run, "silent-devices", silence)
    messages = fleet.status_reports(run.read(source), "device_id", keep_unreadable=True)
    state_options = {
        "rule": _LAST_SEEN_RULE,
        "condense": _LAST_SEEN_RULE.merge,
        "remember": to_state_rows,
        "laid_out_by": "period",
    }
    foreach_batch_with_state(
        run,
        _to_last_seen_rows(messages, silence),
        process_batch,
        "silent-devices",
        **state_options,
    )


def _extend_history_for_late_reports(
    history_df: DataFrame, devices: DataFrame, state_df: DataFrame, start_period: Column
) -> DataFrame:
    """Extend each device's history back to the report preceding its `first_new` report.

    That report is usually in `start_period` or later. Older periods are read only if a late report falls inside a gap.
    """
    periods = state_df.where(col("period") < _ALL_TIME)
    history_df = history_df.unionByName(
        periods.where(col("period") >= start_period).join(devices, "id", "left_semi")
    )
    coverage_df = devices.join(
        history_df.groupBy("id").agg(F.min("first_heard").alias("known_from")), "id"
    )
    incomplete_df = coverage_df.where("greatest(first_new, first_heard) < known_from")
    return (
        history_df
        if incomplete_df.isEmpty()
        else history_df.unionByName(periods.join(incomplete_df, "id", "left_semi"))
    )


def announcements_without_status(
    run: Run, lists: Topic, status: Topic, target: KeyedTable, within: timedelta = DAY
) -> None:
    """Maintain one alert per announcement that is not followed by a status report `within` the given time.

    An announcement is evaluated once the status topic's watermark passes its deadline, and again if
    a late-arriving report could match it. No range join is needed: the window spans two periods, so
    it is enough to check the last report of the first period and the first report of the second.
    """

    def at_or_after(column: str, start: Column) -> Column:
        return (col("period") >= period_index(start, within)) & (col(column) >= start)

    def process_batch(
        batch_df: DataFrame,
        state_df: DataFrame,
        batch: Batch,
        newest: int | None = None,
    ) -> dict:
        time_bounds = _aggregate_micros(
            batch_df, "min(first_heard)", "max(last_heard)", "min(announced_at)"
        )
        prev_watermark, min_report_ts, max_report_ts, min_announced_ts = map(
            _timestamp_literal, (newest, *time_bounds)
        )
        # Prune the state to the periods that this batch can affect.
        recompute_from = least(prev_watermark, min_report_ts)
        pending_df = (
            state_df
            if newest is None
            else state_df.where(at_or_after("deadline", recompute_from))
        )
        recent_df = state_df.where(
            at_or_after(
                "last_heard",
                least(add_duration(recompute_from, -within), min_announced_ts),
            )
        )

        due_df = batch_df.unionByName(pending_df).where(
            col("deadline") < greatest(prev_watermark, max_report_ts)
        )
        activity_df = batch_df.unionByName(recent_df).dropna(subset="last_heard")
        changes = _with_answered_flag(
            due_df.select(*announcements.columns), activity_df, within
        ).withColumnRenamed("answered", DELETED)
        # An answered announcement needs a tombstone only if an earlier batch may have raised an alert for it.
        _upsert_alerts(
            target,
            changes.where(~col(DELETED) | (col("deadline") < prev_watermark)),
            ITEM_POSITION,
            batch,
        )
        return {"newest": _max_timestamp(newest, time_bounds[1])}

    _validate_checkpoint_period(run, "unanswered", within)
    announcements = fleet.announcements(run.read(lists), "id", "location").dropna(
        subset="id"
    )
    deadline = add_duration("msg_ts", within).alias("deadline")
    announcements = announcements.select(
        *ITEM_POSITION, "id", "location", col("msg_ts").alias("announced_at"), deadline
    )
    reports = _to_last_seen_rows(
        fleet.status_reports(run.read(status), "device_id", keep_unreadable=True),
        within,
    )
    # Reports have null position columns, so they are aggregated per device and period while announcements stay distinct.
    rule = MergeRule([*announcements.columns, "period"], totals=_LAST_SEEN_RULE.totals)
    events = announcements.withColumn(
        "period", period_index("deadline", within)
    ).unionByName(reports, allowMissingColumns=True)
    foreach_batch_with_state(
        run,
        events,
        process_batch,
        "unanswered",
        rule=rule,
        condense=rule.merge,
        laid_out_by="period",
    )


def _with_answered_flag(
    announcements: DataFrame, activity_df: DataFrame, within: timedelta
) -> DataFrame:
    """Add an `answered` column that is true if the device reported between `announced_at` and `deadline`, inclusive."""
    # Pair each period's last report with the next period's first, giving one row per device and period.
    current_period_df = activity_df.select(
        "id", "period", lit(None).alias("first_heard"), "last_heard"
    )
    next_period_df = activity_df.select(
        "id", col("period") - 1, "first_heard", lit(None)
    )
    is_answered = (col("last_heard") >= col("announced_at")) | (
        col("first_heard") <= col("deadline")
    )
    # A new join key forces a shuffle of both sides, which lets AQE split partitions skewed by a hot device.
    reports = _LAST_SEEN_RULE.merge(current_period_df.union(next_period_df)).selectExpr(
        "(id, period) AS slot", *_LAST_SEEN_RULE.totals
    )
    return (
        announcements.withColumn(
            "slot", struct("id", period_index("announced_at", within).alias("period"))
        )
        .join(reports, "slot", "left")
        .select(*announcements.columns, is_answered.eqNullSafe(True).alias("answered"))
    )


def _to_last_seen_rows(messages: DataFrame, period: timedelta) -> DataFrame:
    """Convert status messages to the schema expected by `_LAST_SEEN_RULE`."""
    return messages.select(
        col("device_id").alias("id"),
        period_index("msg_ts", period).alias("period"),
        col("msg_ts").alias("first_heard"),
        col("msg_ts").alias("last_heard"),
    )


def _validate_checkpoint_period(run: Run, name: str, period: timedelta) -> None:
    if run.decide_once(f"{name}-period", lambda: to_micros(period)) != to_micros(
        period
    ):
        raise ValueError(
            "this checkpoint remembers reports by another length of time; start a new one to change it"
        )


def _aggregate_micros(df: DataFrame, *agg_exprs: str) -> Sequence[int | None]:
    return df.selectExpr(
        *(f"unix_micros({agg_expr})" for agg_expr in agg_exprs)
    ).first()


def _timestamp_literal(since_epoch: int | None) -> Column:
    """Convert epoch microseconds to a timestamp literal, which allows predicate pushdown."""
    return timestamp_micros(lit(since_epoch).cast("long"))


def _max_timestamp(*timestamps: int | None) -> int | None:
    return max((ts for ts in timestamps if ts is not None), default=None)


def _upsert_alerts(
    target: KeyedTable, changes: DataFrame, keys: Sequence[str], batch: Batch
) -> None:
    """Upsert or delete alerts, versioned by batch number so that later batches take precedence."""
    versioned_df = changes.withColumn(VERSION, lit(batch.number).cast("long"))
    target.upsert(versioned_df, MergeRule.replacing(versioned_df, keys), batch)
