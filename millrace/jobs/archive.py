"""Archive a complete raw copy of a topic beyond the broker's retention period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from millrace.functions.instants import utc_day
from millrace.jobs.maintenance import estimate_bytes_by_day, replace_positions
from millrace.messages import MESSAGE_SCHEMA, POSITION
from millrace.operators.sizing import get_task_count, estimate_total_bytes
from millrace.session import cached
from millrace.sinks import Batch, Table
from millrace.sources import Topic
from millrace.streaming import Run

_CONTENT = "struct(msg_ts, ts_type, msg_key, msg_value)"
_BACKUP = Batch("backup")


def maintain_raw_archive(
    run: Run, backup: Topic, source: Topic, archive: Table
) -> None:
    """Bootstrap an archive from a backup, then add missing messages and replace corrupt ones from the live topic.

    The archive is partitioned by `archive_day` and has one row per position. Its `action` column records whether
    a message was 'kept' from the backup, 'added' or 'replaced'. Only days that contain a corrupt message are
    rewritten. Use `ArchivedTopic` to read the archive as the source of a load.
    """
    archive = archive.laid_out_by("archive_day")

    def to_archive_rows(messages: DataFrame, action_expr: str) -> DataFrame:
        day = utc_day("msg_ts").alias("archive_day")
        return messages.select(
            *MESSAGE_SCHEMA.names, expr(action_expr).alias("action"), day
        )

    def process_batch(live_df: DataFrame, batch: Batch) -> None:
        offset_ranges = _get_offset_ranges(live_df)
        archived_df = _within(offset_ranges, archive.read()).selectExpr(
            *POSITION, f"{_CONTENT} AS stored"
        )
        # Deduplication and the join share one shuffle, so each task holds two copies of its live messages.
        live_df = live_df.repartition(
            get_task_count(run.spark, 2 * sum(row.size for row in offset_ranges)),
            *POSITION,
        ).distinct()
        # Live rows are the build side of the hash join. Archived rows are only streamed, so they need no size estimate.
        changes = (
            live_df.hint("shuffle_hash")
            .join(archived_df, list(POSITION), "left")
            .where(f"NOT stored <=> {_CONTENT}")
        )
        # Restore offset order after the join for better compression and tighter min/max statistics.
        with cached(changes.sortWithinPartitions("msg_offset")) as changes:
            corrupt_positions = changes.where("stored IS NOT NULL").select(
                *POSITION, "stored.msg_ts"
            )
            upserts = to_archive_rows(
                changes, "if(stored IS NULL, 'added', 'replaced')"
            )
            replace_positions(
                archive, corrupt_positions, upserts, batch, bytes_by_folder
            )

    bytes_by_folder: dict[str, int] = {}
    if not archive.current().includes(_BACKUP):
        backup_df = backup.scan(run.spark)
        bytes_by_day = estimate_bytes_by_day(to_archive_rows(backup_df, "'kept'"))
        backup_df = backup_df.repartition(
            get_task_count(run.spark, sum(bytes_by_day.values())), *POSITION
        ).distinct()
        # Sorting tightens min/max statistics, so a batch can skip files outside its offset ranges.
        archive.append(
            to_archive_rows(backup_df, "'kept'").sortWithinPartitions(
                "archive_day", *POSITION
            ),
            _BACKUP,
        )
        # Folders are immutable, so these sizes are still valid when a day from the backup is repaired.
        bytes_by_folder = {
            folders[-1]: bytes_by_day[day]
            for day, folders in archive.partitions().items()
            if day in bytes_by_day
        }
    run.each_batch(
        run.read(source.having(as_stored=True)), process_batch, "raw-archive"
    )


def _get_offset_ranges(messages: DataFrame) -> list[Row]:
    """Return the partition number, min offset, max offset and estimated `size` in bytes for each partition."""
    size = estimate_total_bytes(messages).alias("size")
    return (
        messages.groupBy("partition_no")
        .agg(F.min("msg_offset"), F.max("msg_offset"), size)
        .collect()
    )


def _within(offset_ranges: Sequence[Row], archived_df: DataFrame) -> DataFrame:
    """Filter archived rows to the given inclusive offset ranges."""
    predicates = [
        f"partition_no = {n} AND msg_offset >= {first} AND msg_offset <= {last}"
        for n, first, last, _ in offset_ranges
    ]
    return archived_df.where(_build_balanced_or(predicates or ["false"]))


def _build_balanced_or(predicates: Sequence[str]) -> str:
    """Combine predicates into an OR that supports pushdown, balanced to stay shallow for any number of partitions."""
    mid = len(predicates) // 2
    return (
        f"({_build_balanced_or(predicates[:mid])}) OR ({_build_balanced_or(predicates[mid:])})"
        if mid
        else predicates[0]
    )
