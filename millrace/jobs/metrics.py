"""Jobs that maintain running aggregates in a table.

Each batch is reduced to partial aggregates that are merged into the table. There is no watermark,
so late messages are always counted, and the streaming queries themselves are stateless.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    sequence,
    when,
)

from millrace import fleet
from millrace.functions.instants import (
    HOUR,
    MINUTE,
    period_index,
    period_start,
    add_duration,
    utc_day,
)
from millrace.functions.measures import distinct_sketch, is_finite
from millrace.jobs.joins import enrich_status_with_devices
from millrace.messages import union_with_source
from millrace.operators.merging import MergeRule
from millrace.sinks import Batch, KeyedTable
from millrace.sources import Topic
from millrace.streaming import Run


def topic_throughput_hourly(
    run: Run, sources: Mapping[str, Topic], target: KeyedTable
) -> None:
    """Track message count, bytes and peak messages per minute by topic and hour, to size limits and clusters."""
    # A minute's messages can span batches, so the table stores a count per minute and exposes the maximum.
    minute_columns = [f"minute_{minute}" for minute in range(60)]
    aggregations = {"messages": "sum", "value_bytes": "sum", "largest_value": "max"}
    rule = MergeRule(
        ["source", "hour_start"],
        totals={**aggregations, **dict.fromkeys(minute_columns, "sum")},
        view=[
            "source",
            "hour_start",
            *aggregations,
            f"greatest({', '.join(minute_columns)}) AS peak_per_minute",
        ],
    )

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        per_minute_df = batch_df.groupBy("source", "hour_start", "minute").agg(
            count("*").alias("messages"),
            F.sum("size").alias("value_bytes"),
            F.max("size").alias("largest_value"),
        )
        count_exprs = (
            f"if(minute = {minute}, messages, 0) AS {name}"
            for minute, name in enumerate(minute_columns)
        )
        target.upsert(
            per_minute_df.selectExpr(*rule.keys, *aggregations, *count_exprs),
            rule,
            batch,
        )

    message_sizes = union_with_source(
        {
            name: run.read(topic.having(as_stored=True))
            for name, topic in sources.items()
        }
    ).select(
        "source",
        period_start("msg_ts", HOUR).alias("hour_start"),
        pmod(period_index("msg_ts", MINUTE), lit(60)).alias("minute"),
        coalesce(F.length("msg_value"), lit(0)).alias("size"),
    )
    run.each_batch(message_sizes, upsert_batch, "throughput")


def daily_reporting_devices(run: Run, source: Topic, target: KeyedTable) -> None:
    """Maintain a daily status report count and a HyperLogLog sketch of the reporting devices.

    Use `count_active_devices` to derive daily and weekly estimates from the table.
    """
    rule = MergeRule(["load_day"], totals={"reports": "sum", "sketch": "hll_union_agg"})

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        sketch = distinct_sketch(col("device_id")).alias("sketch")
        target.upsert(
            batch_df.groupBy("load_day").agg(count("*").alias("reports"), sketch),
            rule,
            batch,
        )

    reports = fleet.status_reports(run.read(source), "device_id").dropna(
        subset="device_id"
    )
    run.each_batch(
        reports.select(utc_day("msg_ts").alias("load_day"), "device_id"),
        upsert_batch,
        "reporting-devices",
    )


def count_active_devices(sketches: DataFrame) -> DataFrame:
    """For each day with reports, return the report count and daily and trailing 7-day distinct device estimates."""
    is_same_day = col("age") == 0
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("load_day", "age").alias("load_day"))
        .agg(
            F.sum(when(is_same_day, col("reports"))).alias("reports"),
            F.max(when(is_same_day, hll_sketch_estimate("sketch"))).alias("devices"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("devices_7d"),
        )
        .dropna(subset="reports")
    )


def status_counts_by_location(
    run: Run, source: Topic, snapshot: DataFrame, target: KeyedTable
) -> None:
    """Count status reports by event-time hour, location and state. Unknown devices have a null location."""
    df = enrich_status_with_devices(run, source, snapshot, "location").select(
        period_start("timestamp", HOUR).alias("hour_start"),
        "location",
        fleet.normalize_status("status").alias("state"),
        lit(1).cast("long").alias("reports"),
    )
    rule = MergeRule(["hour_start", "location", "state"], totals={"reports": "sum"})
    run.upsert(df.dropna(subset=["hour_start", "state"]), rule, target, "status-counts")


def voltage_sliding_windows(
    run: Run,
    source: Topic,
    target: KeyedTable,
    length: timedelta = HOUR,
    slide: timedelta = 15 * MINUTE,
) -> None:
    """Track the min, mean and max finite voltage per model over sliding event-time windows."""
    if length < slide or length % slide:
        raise ValueError("the length of a window must be a multiple of its slide")
    aggregations = {
        "readings": "sum",
        "min_voltage": "min",
        "sum_voltage": "sum",
        "max_voltage": "max",
    }
    view_exprs = [
        "readings",
        "min_voltage",
        "sum_voltage / readings AS mean_voltage",
        "max_voltage",
    ]
    rule = MergeRule(
        ["window_start", "model"],
        totals=aggregations,
        view=["window_start", "model", *view_exprs],
    )

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        # Pre-aggregate per slide interval so that only partial aggregates are exploded into the overlapping windows.
        window_starts = array(
            *(
                add_duration("window_start", -steps * slide)
                for steps in range(length // slide)
            )
        )
        target.upsert(
            rule.merge(batch_df).withColumn("window_start", explode(window_starts)),
            rule,
            batch,
        )

    voltage = col("battery_voltage")
    readings = fleet.readings(run.read(source), "timestamp", "model", "battery_voltage")
    df = readings.where(col("timestamp").isNotNull() & is_finite(voltage)).select(
        period_start("timestamp", slide).alias("window_start"),
        "model",
        lit(1).cast("long").alias("readings"),
        *(
            voltage.alias(name)
            for name in ("min_voltage", "sum_voltage", "max_voltage")
        ),
    )
    run.each_batch(df, upsert_batch, "voltage-windows")
