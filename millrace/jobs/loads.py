"""Jobs that append a topic's records to a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from millrace import fleet
from millrace.messages import ITEM_POSITION, POSITION
from millrace.operators.merging import MergeRule
from millrace.operators.timeline import Timeline, last_before
from millrace.session import cached
from millrace.sinks import Batch, BatchSink, StreamSink, Table, append_together
from millrace.sources import Topic
from millrace.streaming import Run
from millrace.streaming.memory import foreach_batch_with_state
from millrace.streaming.progress import ProgressLog

STATUS_COLUMNS = (*POSITION, "msg_ts", *fleet.STATUS_REPORT.columns)
IMAGE_COLUMNS = (*POSITION, "msg_ts", *fleet.DEVICE.columns)


class MissingOffsetsError(RuntimeError):
    """Raised when a strict load detects missing offsets in its source topic."""


def load_registrations(run: Run, source: Topic, target: StreamSink) -> None:
    """Load one row per flat device message. A malformed message produces a row of nulls."""
    df = fleet.parse_registrations(run.read(source), keep_unreadable=True)
    run.append(df.select(*fleet.REGISTRATION.columns), target, "registrations")


def load_readings(
    run: Run, source: Topic, target: StreamSink, run_no: int | None = None
) -> None:
    """Load list messages as one typed row per reading.

    If `run_no` is set, rows also include their source position and the run number.
    """
    columns = fleet.READING.columns
    if run_no is not None:
        columns = (*ITEM_POSITION, *columns, lit(run_no).alias("run_no"))
    run.append(fleet.readings(run.read(source)).select(*columns), target, "readings")


def load_status_reports(run: Run, source: Topic, target: StreamSink) -> None:
    """Load parseable status messages with their source position and message timestamp."""
    run.append(
        fleet.status_reports(run.read(source)).select(*STATUS_COLUMNS),
        target,
        "status-reports",
    )


def append_after_images(run: Run, source: Topic, target: StreamSink) -> None:
    """Append every after-image from a CDC topic, preserving all versions of each row."""
    run.append(
        fleet.device_images(run.read(source)).select(*IMAGE_COLUMNS),
        target,
        "after-images",
    )


def throttled_catch_up(
    run: Run, source: Topic, target: BatchSink, receipts: BatchSink, limit: int = 1000
) -> None:
    """Load announcements in small batches to avoid overloading the target while catching up.

    Messages per batch are capped by the source's `batch_limit`, or by `limit` if that is unset.
    `receipts` gets one audit row per message with its announcement count and batch number.
    """

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        announcements = batch_df.where("item_index IS NOT NULL").select(
            *fleet.ANNOUNCEMENT.columns
        )
        receipts_df = batch_df.where("coalesce(item_index, 0) = 0").selectExpr(
            *POSITION,
            "coalesce(list_size, 0) AS announcements",
            f"{batch.number}L AS batch_no",
        )
        with cached(batch_df):
            append_together(batch, (target, announcements), (receipts, receipts_df))

    messages = run.read(source.with_default_limit(limit))
    run.each_batch(
        fleet.announcements(messages, keep_empty=True), write_batch, "announcements"
    )


def load_despite_lost_offsets(
    run: Run, source: Topic, target: BatchSink, losses: BatchSink, strict: bool = False
) -> None:
    """Append after-images from a CDC topic and record each range of missing offsets in `losses`.

    The last offset of each partition is kept in state, so gaps between batches or runs are also detected.
    If `strict`, a gap raises `MissingOffsetsError` before any of its batch is written.
    """
    latest_offset_rule = MergeRule(["partition_no"], latest={"msg_offset": ["msg_ts"]})

    def select_positions(df: DataFrame) -> DataFrame:
        return df.select(*POSITION, "msg_ts")

    def write_batch(batch_df: DataFrame, state_df: DataFrame, batch: Batch) -> None:
        gaps = find_offset_gaps(
            select_positions(batch_df).unionByName(latest_offset_rule.merge(state_df))
        )
        if strict and (gap := gaps.first()):
            raise MissingOffsetsError(
                f"partition {gap.partition_no} lacks offsets {gap.first_lost} to {gap.last_lost}"
            )
        append_together(
            batch,
            (target, batch_df.where("has_image").select(*IMAGE_COLUMNS)),
            (losses, gaps),
        )

    images = fleet.device_images(
        run.read(source.having(fail_on_loss=strict, offset_order=True)),
        keep_others=True,
    )
    foreach_batch_with_state(
        run,
        images,
        write_batch,
        "images-and-losses",
        rule=latest_offset_rule,
        remember=select_positions,
    )


def load_with_progress_log(
    run: Run, source: Topic, target: BatchSink, log: Table
) -> None:
    """Load status reports and record each batch's offsets, row counts, duration and backlog in `log`."""

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        target.append(batch_df.where("readable").drop("readable"), batch)

    df = fleet.status_reports(run.read(source), keep_unreadable=True).select(
        *STATUS_COLUMNS, "readable"
    )
    run.each_batch(
        df,
        ProgressLog(run, source, log, written=col("readable")).around(write_batch),
        "logged-status-reports",
    )


def find_offset_gaps(positions: DataFrame) -> DataFrame:
    """Return one row per range of missing offsets between consecutive messages in a partition."""
    first_missing_offset = col("previous.msg_offset") + 1
    return (
        Timeline.of(positions, "partition_no", ["msg_offset"])
        .look(previous=last_before(struct("msg_offset", "msg_ts")))
        .where(first_missing_offset < col("msg_offset"))
        .select(
            "partition_no",
            first_missing_offset.alias("first_lost"),
            (col("msg_offset") - 1).alias("last_lost"),
            (col("msg_offset") - first_missing_offset).alias("lost"),
            col("previous.msg_ts").alias("before_ts"),
            col("msg_ts").alias("after_ts"),
        )
    )
