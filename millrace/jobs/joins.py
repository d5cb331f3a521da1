"""Jobs that join the status stream with device metadata."""

from __future__ import annotations

from dataclasses import asdict
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, col, explode, lit, sequence

from millrace import fleet
from millrace.functions.instants import DAY, HOUR, period_index, add_duration
from millrace.messages import POSITION
from millrace.operators.bundles import BUNDLE, bundle_rows, explode_bundles
from millrace.operators.lanes import (
    SALT_COLUMN,
    SAMPLE_FRACTION,
    SaltPlan,
    join_lookup_table,
)
from millrace.operators.records import to_json_records
from millrace.session import cached, session_settings, task_count
from millrace.sinks import Batch, BatchSink, Console, StreamSink
from millrace.sources import Topic
from millrace.streaming import Run

DEFAULT_LIST_LIMIT = 1000
# Salt buckets per id when hot keys cannot be predicted. Each bucket holds a copy of the id's announcements.
_DEFAULT_SALT_BUCKETS = 16
PAIR_COLUMNS = (*fleet.ANNOUNCEMENT.columns, "timestamp", "status")

_LIST_ORIGIN = {
    "partition_no": "list_partition",
    "msg_offset": "list_offset",
    "msg_ts": "announced_at",
}
_STATUS_ORIGIN = {
    "partition_no": "status_partition",
    "msg_offset": "status_offset",
    "msg_ts": "reported_at",
}
_LIST_POSITION = ("list_partition", "list_offset", "item_index")
_STATUS_POSITION = ("status_partition", "status_offset")


def join_status_to_table(
    run: Run,
    lists: Topic,
    status: Topic,
    target: StreamSink,
    list_limit: int | None = DEFAULT_LIST_LIMIT,
    least_lanes: int = 1,
    run_no: int | None = None,
) -> None:
    """Join announcements to status reports on device id and append every matching pair to a table.

    The join has no time bound, so both sides stay in the checkpointed state to match later rows.

    Args:
        list_limit: Maximum device-list messages per batch, unless `lists` sets its own limit.
            If None, batches are bounded only by size.
        least_lanes: Minimum number of salt buckets for each id's reports. Ids that are hot on the first run
            get more. All ids get several in follow mode, or if the topics are still too small to detect skew.
        run_no: If set, rows also include the source positions of both sides and this run number.
    """
    pairs = explode_bundles(
        _join_announcements_to_reports(
            run, lists, status, list_limit, least_lanes, located=run_no is not None
        )
    )
    if run_no is not None:
        pairs = pairs.select(
            *_LIST_POSITION,
            *_STATUS_POSITION,
            *PAIR_COLUMNS,
            lit(run_no).alias("run_no"),
        )
    run.append(pairs, target, "pairs-table")


def join_status_to_topic(
    run: Run,
    lists: Topic,
    status: Topic,
    target: StreamSink,
    list_limit: int | None = DEFAULT_LIST_LIMIT,
    least_lanes: int = 1,
) -> None:
    """Run the same join as `join_status_to_table` and publish JSON records keyed by device id."""
    pairs = explode_bundles(
        _join_announcements_to_reports(run, lists, status, list_limit, least_lanes)
    )
    run.append(to_json_records(pairs, key="id"), target, "pairs-topic")


def fan_out_joined_status(
    run: Run,
    lists: Topic,
    status: Topic,
    table: BatchSink,
    topic: BatchSink,
    list_limit: int | None = DEFAULT_LIST_LIMIT,
    least_lanes: int = 1,
) -> None:
    """Write joined rows to a table and a topic from one query, so input is read and state is stored once."""

    def write_batch(joined_df: DataFrame, batch: Batch) -> None:
        with cached(joined_df):
            pairs = explode_bundles(joined_df)
            table.append(pairs, batch)
            # The broker cannot deduplicate a replay. Publish last so a failed table write causes no duplicates.
            topic.append(to_json_records(pairs, key="id"), batch)

    run.each_batch(
        _join_announcements_to_reports(run, lists, status, list_limit, least_lanes),
        write_batch,
        "pairs-fan-out",
    )


def join_status_side_by_side(
    run: Run,
    lists: Topic,
    status: Topic,
    table: StreamSink,
    topic: StreamSink,
    list_limit: int | None = DEFAULT_LIST_LIMIT,
    least_lanes: int = 1,
) -> None:
    """Write joined rows to a table, a topic and the console using three independent streaming queries.

    The join runs once and writes to a log next to the checkpoint, which all three queries read. Join state
    is not duplicated and a slow sink does not block the others. If any query fails, the run stops them all.
    """
    pairs = run.share(
        explode_bundles(
            _join_announcements_to_reports(run, lists, status, list_limit, least_lanes)
        ),
        "pairs",
    )
    run.append(pairs, table, "pairs-table")
    run.append(to_json_records(pairs, key="id"), topic, "pairs-topic")
    run.append(pairs, Console("pairs", shown_rows=5), "pairs-console")


def join_status_within(
    run: Run,
    lists: Topic,
    status: Topic,
    target: StreamSink,
    within: timedelta = DAY,
    lateness: timedelta = HOUR,
    least_lanes: int = 1,
) -> None:
    """Join each announcement to the reports sent up to `within` after it, with both bounds inclusive.

    Rows are evicted once both topics have advanced past their join window, so state stays bounded.
    Both topics are split into batches at the same message timestamps. A message may arrive up to
    `lateness` behind the latest messages of earlier backlogs. Announcements and report bundles that
    arrive later than that are dropped and counted as `late_rows` in the run's report.
    """
    list_messages, status_messages = run.read_together(lists, status)
    salt_plan = _get_or_create_salt_plan(run, lists, status, least_lanes)
    delay = f"{lateness.total_seconds():f} seconds"
    # Including the period in the join key compares each row only with rows close in time, not the whole backlog.
    period = max(within, HOUR)
    candidate_periods = sequence(
        period_index("announced_at", period),
        period_index(add_duration("announced_at", within), period),
    )
    join_keys = ["id", SALT_COLUMN, "period"]
    announcements = _salted_announcements(run, list_messages, salt_plan).withColumn(
        "period", explode(candidate_periods)
    )
    reports = _salted_reports(run, status_messages, salt_plan).withColumn(
        "period", period_index("reported_at", period)
    )
    # A bundle's event time is that of its latest report, which is less than one period after any other in it.
    bundles = bundle_rows(reports.drop(*_STATUS_POSITION), join_keys)
    bundles = bundles.withColumn("reported_at", array_max(f"{BUNDLE}.reported_at"))

    def is_reported_within(interval: timedelta) -> Column:
        return col("reported_at").between(
            col("announced_at"), col("announced_at") + lit(interval)
        )

    # Spark derives its state eviction bounds from this form of the condition. In UTC every day has 24 hours.
    with session_settings(run.spark, {"spark.sql.session.timeZone": "UTC"}):
        joined_df = announcements.withWatermark("announced_at", delay).join(
            bundles.withWatermark("reported_at", delay), join_keys
        )
        candidates = joined_df.where(is_reported_within(within + period)).drop(
            "reported_at"
        )
        pairs = explode_bundles(candidates).where(is_reported_within(within))
    # An empty micro-batch cannot emit matches, so state eviction can wait for the next batch with data.
    with session_settings(
        run.spark,
        {"spark.sql.streaming.noDataMicroBatches.enabled": "false"},
        keep_choices=True,
    ):
        run.append(
            pairs.select(*PAIR_COLUMNS, "announced_at", "reported_at"),
            target,
            "timely-pairs",
        )


def enrich_status_from_snapshot(
    run: Run, source: Topic, snapshot: DataFrame, target: StreamSink
) -> None:
    """Load status reports enriched with device attributes. Reports from unknown devices are kept and flagged."""
    device_columns = ("device_name", "manufacturer", "model", "location")
    df = enrich_status_with_devices(run, source, snapshot, *device_columns)
    run.append(
        df.select(*POSITION, *fleet.STATUS_REPORT.columns, "known", *device_columns),
        target,
        "enriched-status",
    )


def enrich_status_with_devices(
    run: Run, source: Topic, snapshot: DataFrame, *columns: str
) -> DataFrame:
    """Return the status stream with a `known` flag and the given columns from a static device table."""
    devices = fleet.normalize_snapshot(snapshot).select(
        col("id").alias("device_id"), *columns, lit(1).alias("found")
    )
    sample = fleet.status_reports(
        source.sample(run.spark, SAMPLE_FRACTION), "device_id"
    )
    df = join_lookup_table(
        fleet.status_reports(run.read(source)),
        devices,
        "device_id",
        identity=POSITION,
        sample=sample,
    )
    return df.withColumn("known", col("found").isNotNull())


def _join_announcements_to_reports(
    run: Run,
    lists: Topic,
    status: Topic,
    list_limit: int | None,
    least_lanes: int,
    located: bool = False,
) -> DataFrame:
    """Join announcements to report bundles by device. If `located`, include both sides' source positions."""
    salt_plan = _get_or_create_salt_plan(run, lists, status, least_lanes)
    announcements = _salted_announcements(
        run, run.read(lists.with_default_limit(list_limit)), salt_plan
    )
    reports = _salted_reports(run, run.read(status), salt_plan).drop(
        "reported_at", *(() if located else _STATUS_POSITION)
    )
    joined_df = announcements.join(
        bundle_rows(reports, ["id", SALT_COLUMN]), ["id", SALT_COLUMN]
    )
    return joined_df.select(
        *(_LIST_POSITION if located else ()), *fleet.ANNOUNCEMENT.columns, BUNDLE
    )


def _get_or_create_salt_plan(
    run: Run, lists: Topic, status: Topic, least_lanes: int
) -> SaltPlan:
    """Return the salt plan chosen on the first run. It cannot change because join state is keyed by salt."""
    fallback_buckets = max(
        least_lanes, min(task_count(run.spark), _DEFAULT_SALT_BUCKETS)
    )

    def build_salt_plan() -> dict:
        announcements = fleet.announcements(
            lists.sample(run.spark, SAMPLE_FRACTION), "id"
        )
        reports = fleet.status_reports(
            status.sample(run.spark, SAMPLE_FRACTION), "device_id"
        )
        reports = reports.withColumnRenamed("device_id", "id")
        return asdict(
            SaltPlan.from_samples(
                announcements,
                reports,
                "id",
                fallback_buckets if run.follow else least_lanes,
                fallback_buckets,
            )
        )

    return SaltPlan(**run.decide_once("lanes", build_salt_plan))


def _salted_announcements(
    run: Run, messages: DataFrame, salt_plan: SaltPlan
) -> DataFrame:
    df = fleet.announcements(messages).withColumnsRenamed(_LIST_ORIGIN)
    df = df.select(*fleet.ANNOUNCEMENT.columns, *_LIST_POSITION, "announced_at")
    return salt_plan.left(run.shown(df, "announcements"), "id", _LIST_POSITION)


def _salted_reports(run: Run, messages: DataFrame, salt_plan: SaltPlan) -> DataFrame:
    df = fleet.status_reports(messages).withColumnsRenamed(
        {**_STATUS_ORIGIN, "device_id": "id"}
    )
    df = df.select("id", "timestamp", "status", *_STATUS_POSITION, "reported_at")
    return salt_plan.right(
        run.shown(df, "status-reports").dropna(subset="id"), "id", _STATUS_POSITION
    )
