"""Device-level reports built from status reports, announcements and readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    regr_intercept,
    regr_slope,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from millrace import fleet
from millrace.functions.instants import DAY, HOUR, to_micros, micros_between
from millrace.messages import ITEM_ORDER, LOG_ORDER, POSITION
from millrace.operators.lanes import SAMPLE_FRACTION, join_lookup_table
from millrace.operators.merging import get_latest_by_key
from millrace.operators.timeline import Timeline, count_before, next_value, last_before
from millrace.session import materialize

_RECHARGE_THRESHOLD_VOLTS = 0.5
_MIN_SLOPE = 1e-9


def enrich_status_latest_announcement(
    device_lists_df: DataFrame, status_df: DataFrame
) -> DataFrame:
    """Join each status report to its device's latest announcement, avoiding fan-out from repeated announcements."""
    announcements_df = fleet.announcements(device_lists_df).dropna(subset="id")
    latest_df = materialize(
        get_latest_by_key(
            announcements_df, ["id"], ITEM_ORDER, fleet.ANNOUNCEMENT.columns[1:]
        )
    )

    def parse_reports(messages_df: DataFrame) -> DataFrame:
        return fleet.status_reports(messages_df).withColumnRenamed("device_id", "id")

    sample_df = parse_reports(status_df.sample(SAMPLE_FRACTION, seed=0))
    joined_df = join_lookup_table(
        parse_reports(status_df),
        latest_df,
        "id",
        identity=POSITION,
        sample=sample_df,
        how="inner",
    )
    return joined_df.select(
        *POSITION, *fleet.ANNOUNCEMENT.columns, "timestamp", "status"
    )


def enrich_status_as_of_change(
    status_df: DataFrame, snapshot_df: DataFrame, cdc_df: DataFrame
) -> DataFrame:
    """Join each status report to the device version valid as of its event time.

    `basis` gives the source of that version ('change' or 'snapshot') or the reason there is none
    ('removed' or 'unknown'). Reports and changes are sorted into one timeline per device, which
    avoids joining each report to all of its device's changes.
    """
    attributes = ("device_name", "model", "location")

    def build_device_struct(basis: Column, *columns: str) -> Column:
        return struct(basis.alias("basis"), *columns).alias("device")

    def build_sort_cols(epoch_micros: Column, is_report: int) -> list[Column]:
        return [epoch_micros.alias("at"), lit(is_report).alias("is_report")]

    min_sort_key = [
        *build_sort_cols(lit(-(2**62)), 0),
        *(lit(0).alias(name) for name in POSITION),
    ]
    initial_df = fleet.normalize_snapshot(snapshot_df).select(
        "id", *min_sort_key, build_device_struct(lit("snapshot"), *attributes)
    )
    basis = when(col("after").isNull(), "removed").otherwise("change")
    events_df = fleet.device_events(cdc_df, *attributes).select(
        "id",
        *build_sort_cols(unix_micros("msg_ts"), 0),
        *POSITION,
        build_device_struct(basis, *(f"after.{name}" for name in attributes)),
    )
    reports_df = fleet.status_reports(status_df).select(
        col("device_id").alias("id"),
        *build_sort_cols(unix_micros("timestamp"), 1),
        *POSITION,
        "status",
    )
    combined_df = initial_df.unionByName(events_df).unionByName(
        reports_df.dropna(subset=["id", "at"]), allowMissingColumns=True
    )
    return (
        Timeline.of(materialize(combined_df), "id", ["at", "is_report", *POSITION])
        .look(valid=last_before(col("device")))
        .where(col("is_report") == 1)
        .select(
            *POSITION,
            col("id").alias("device_id"),
            timestamp_micros("at").alias("timestamp"),
            "status",
            coalesce("valid.basis", lit("unknown")).alias("basis"),
            *(f"valid.{name}" for name in attributes),
        )
    )


def join_key_census(device_lists_df: DataFrame, status_df: DataFrame) -> DataFrame:
    """Count the state rows and output rows of the stream-stream join per device id, without running the join."""
    announcement_keys_df = fleet.announcements(device_lists_df, "id").select(
        "id", lit(True).alias("announced")
    )
    report_keys_df = fleet.status_reports(status_df, "device_id").select(
        "device_id", lit(False)
    )
    n_announcements = col("announcements")
    n_reports = col("reports")
    join_side = (
        when(n_reports == 0, "announced_only")
        .when(n_announcements == 0, "reported_only")
        .otherwise("both")
    )
    return (
        announcement_keys_df.union(report_keys_df)
        .dropna()
        .groupBy("id")
        .agg(
            count_if("announced").alias("announcements"),
            count_if(~col("announced")).alias("reports"),
        )
        .withColumns({"pairs": n_announcements * n_reports, "side": join_side})
    )


def status_episodes(status_df: DataFrame) -> DataFrame:
    """Group each device's reports into episodes of unchanged state by event time, for uptime and downtime metrics."""
    state = fleet.normalize_status("status").alias("state")
    states_df = fleet.status_reports(status_df).select(
        "device_id", "timestamp", *LOG_ORDER, state
    )
    is_episode_start = ~col("state").eqNullSafe(col("previous_state"))
    boundary = struct("timestamp", "rank", is_episode_start.alias("starts"))
    end_rank_exclusive = when(col("next.starts"), col("next.rank")).otherwise(
        coalesce("next.rank", "rank") + 1
    )
    return (
        Timeline.of(
            materialize(states_df.dropna()), "device_id", ["timestamp", *LOG_ORDER]
        )
        .look(
            previous_state=last_before(col("state")),
            rank=count_before(lit(True)),
            more=next_value(lit(1)),
        )
        # Only each episode's first row and the device's last row are needed to compute episode lengths.
        .where(is_episode_start | col("more").isNull())
        .look(
            earlier_episodes=count_before(is_episode_start), next=next_value(boundary)
        )
        .where(is_episode_start)
        .select(
            "device_id",
            (col("earlier_episodes") + 1).alias("episode_no"),
            "state",
            col("timestamp").alias("started_at"),
            when(col("next.starts"), col("next.timestamp")).alias("ended_at"),
            (end_rank_exclusive - col("rank")).alias("reports"),
        )
    )


def battery_drain_rates(messages_df: DataFrame) -> DataFrame:
    """Fit a least-squares voltage trend for each device since its last recharge, to plan battery service.

    Readings with an implausible voltage or more than a week of clock skew are excluded. A trend
    requires at least three readings spanning at least an hour.
    """
    voltage = col("battery_voltage")
    is_valid = (
        (voltage > 0)
        & (voltage < 100)
        & (F.abs(micros_between("timestamp", "msg_ts")) <= to_micros(7 * DAY))
    )
    valid_df = fleet.readings(messages_df, "id", "timestamp", "battery_voltage").where(
        col("id").isNotNull() & is_valid
    )
    deduplicated_df = materialize(
        get_latest_by_key(
            valid_df, ["id", "timestamp"], ITEM_ORDER, ["battery_voltage"]
        )
    )

    charged_at = when(
        coalesce(voltage - col("previous") > _RECHARGE_THRESHOLD_VOLTS, lit(True)),
        col("timestamp"),
    )
    days = micros_between("first_at", "timestamp") / to_micros(DAY)
    charge_cycles_df = (
        Timeline.of(deduplicated_df, "id", ["timestamp"])
        .look(previous=last_before(voltage))
        .look(charged_before=last_before(charged_at))
        .select(
            "id",
            "timestamp",
            voltage,
            coalesce(charged_at, "charged_before").alias("first_at"),
        )
        .groupBy("id", "first_at")
        .agg(
            count("*").alias("readings"),
            F.max("timestamp").alias("last_at"),
            regr_slope(voltage, days).alias("slope"),
            (
                regr_intercept(voltage, days) + regr_slope(voltage, days) * F.max(days)
            ).alias("fitted_voltage"),
        )
    )
    slope = when(F.abs("slope") < _MIN_SLOPE, 0.0).otherwise(col("slope"))
    return (
        get_latest_by_key(
            charge_cycles_df, ["id"], ["first_at"], charge_cycles_df.columns[1:]
        )
        .where(
            (col("readings") >= 3)
            & (micros_between("first_at", "last_at") >= to_micros(HOUR))
        )
        .select(
            "id",
            "readings",
            "first_at",
            "last_at",
            slope.alias("volts_per_day"),
            "fitted_voltage",
        )
    )
