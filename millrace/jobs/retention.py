"""Jobs that roll up old readings into daily aggregates per device and delete the raw rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from millrace import fleet
from millrace.functions.instants import utc_day
from millrace.functions.measures import is_finite
from millrace.messages import ITEM_POSITION
from millrace.operators.merging import MergeRule
from millrace.sinks import Batch, KeyedTable, Table
from millrace.sinks.table import HELD
from millrace.sources import Topic
from millrace.streaming import Run

_DAILY_ROLLUP_RULE = MergeRule(
    ["id", "event_day"],
    totals={
        "readings": "sum",
        "with_voltage": "sum",
        "min_voltage": "min",
        "voltage_sum": "sum",
        "max_voltage": "max",
    },
    view=[
        *("id", "event_day", "readings", "with_voltage"),
        *(
            "min_voltage",
            "try_divide(voltage_sum, with_voltage) AS mean_voltage",
            "max_voltage",
        ),
    ],
)


def load_readings_by_day(run: Run, source: Topic, raw: Table) -> None:
    """Load readings into a table partitioned by `load_day`, the UTC date of their message."""
    load_day = utc_day("msg_ts").alias("load_day")
    df = fleet.readings(run.read(source)).select(
        *ITEM_POSITION, *fleet.READING.columns, load_day
    )
    run.append(df, raw.laid_out_by("load_day"), "readings-by-day")


def expire_old_readings(raw: Table, summary: KeyedTable, keep_days: int = 7) -> None:
    """Retain `keep_days` calendar days of `raw`, ending at its latest day, and roll up older ones into `summary`.

    A single commit removes the expired folders from `raw` and marks them as pending under an expiry number.
    The summary applies each number exactly once, and only then are the folders released. An interrupted
    expiry is completed by the next one. Files loaded by this run are deleted; others remain as obsolete folders.
    """
    if keep_days < 1:
        raise ValueError("at least the newest day must be kept")
    _roll_up_pending_expiry(raw, summary)
    folders_by_day = {
        date.fromisoformat(day): folders for day, folders in raw.partitions().items()
    }
    expired_folders = [
        folder
        for day, folders in folders_by_day.items()
        if (max(folders_by_day) - day).days >= keep_days
        for folder in folders
    ]
    if expired_folders:
        raw.drop(
            expired_folders, **{HELD: expired_folders}, expiry_no=raw.current().number
        )
        _roll_up_pending_expiry(raw, summary)


def readings_by_tier(raw: Table, summary: KeyedTable) -> DataFrame:
    """Return aggregates per `tier`, device and event date. Results are complete even during an expiry."""
    pending_folders, expiry_batch = _get_pending_expiry(raw)
    rollup_df = _to_rollup_rows(
        raw.read(
            [] if summary.parts.current().includes(expiry_batch) else pending_folders
        )
    )
    if summary.parts.exists():
        rollup_df = rollup_df.unionByName(summary.parts.read())
    tiers = {"raw": _to_rollup_rows(raw.read()), "summary": rollup_df}
    raw_df, summary_df = (
        _DAILY_ROLLUP_RULE.present(_DAILY_ROLLUP_RULE.merge(tier_df)).select(
            lit(tier).alias("tier"), "*"
        )
        for tier, tier_df in tiers.items()
    )
    return raw_df.union(summary_df)


def _roll_up_pending_expiry(raw: Table, summary: KeyedTable) -> None:
    pending_folders, expiry_batch = _get_pending_expiry(raw)
    if pending_folders:
        summary.upsert(
            _to_rollup_rows(raw.read(pending_folders)), _DAILY_ROLLUP_RULE, expiry_batch
        )
        raw.drop([], **{HELD: []})
        raw.erase(pending_folders)


def _get_pending_expiry(raw: Table) -> tuple[list[str], Batch]:
    properties = raw.current().properties
    return properties.get(HELD, []), Batch("expiry", properties.get("expiry_no", 0))


def _to_rollup_rows(readings: DataFrame) -> DataFrame:
    """Convert each reading to an input row for `_DAILY_ROLLUP_RULE`."""
    voltage = when(is_finite(col("battery_voltage")), col("battery_voltage"))
    return readings.select(
        "id",
        utc_day("timestamp").alias("event_day"),
        lit(1).cast("long").alias("readings"),
        voltage.isNotNull().cast("long").alias("with_voltage"),
        *(
            voltage.alias(name)
            for name in ("min_voltage", "voltage_sum", "max_voltage")
        ),
    )
