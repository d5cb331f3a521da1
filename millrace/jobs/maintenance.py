"""Jobs that backfill, reload and compact a table of status reports."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from millrace import fleet
from millrace.functions.instants import DAY, utc_day
from millrace.functions.literals import exact_column, map_lookup
from millrace.jobs.loads import STATUS_COLUMNS
from millrace.messages import POSITION
from millrace.operators.envelopes import parse_flat_records
from millrace.operators.sizing import get_task_count, estimate_total_bytes
from millrace.schema import Leaf, column_names
from millrace.sinks import Batch, KeyedTable, Table
from millrace.sources import Topic
from millrace.streaming import Run


def backfill_status_from_archive(
    run: Run, archive: Topic, source: Topic, target: Table
) -> None:
    """Load an archive of the status topic once, then stream the live topic, skipping archived positions.

    The archive may contain duplicates and gaps. Live messages fill the gaps.
    """

    def append_reports(messages: DataFrame, origin: str, batch: Batch) -> None:
        target.append(
            fleet.status_reports(messages).select(
                *STATUS_COLUMNS, lit(origin).alias("origin")
            ),
            batch,
        )

    archived_positions = archive.scan(run.spark).select(*POSITION)
    # Only live messages up to their partition's maximum archived offset can be in the archive.
    max_offsets = dict(
        archived_positions.groupBy("partition_no").max("msg_offset").collect()
    )
    in_archive_range = (
        col("msg_offset")
        <= map_lookup(max_offsets, col("partition_no"), "map<int, long>")
    ).eqNullSafe(True)

    def write_live_batch(messages: DataFrame, batch: Batch) -> None:
        overlap_df = messages.where(in_archive_range)
        if not overlap_df.isEmpty():
            messages = messages.where(~in_archive_range).unionByName(
                overlap_df.join(archived_positions, list(POSITION), "left_anti")
            )
        append_reports(messages, "live", batch)

    required_columns = (*POSITION, "msg_ts", "msg_value")
    append_reports(
        archive.read(run.spark).select(*required_columns).distinct(),
        "archive",
        Batch("archive"),
    )
    run.each_batch(
        run.read(source).select(*required_columns), write_live_batch, "live-status"
    )


def load_status_by_day(
    run: Run, source: Topic, target: Table, load_no: int = 1
) -> None:
    """Load status reports into a table partitioned by `load_day`, the UTC date of the message."""
    run.append(
        _build_daily_rows(run.read(source), (), load_no),
        target.laid_out_by("load_day"),
        "status-by-day",
    )


def reload_one_day(
    spark: SparkSession,
    source: Topic,
    target: Table,
    day: date,
    load_no: int,
    new_members: Sequence[str] = (),
) -> None:
    """Overwrite a partition completed by `load_status_by_day`, also parsing `new_members` as string columns.

    Other partitions are not rewritten and return null for the new columns. A replay must not delete
    rows that the broker has since dropped, so a day with no messages is left unchanged and a replay
    that is missing any stored position raises `ValueError`.
    """
    start = datetime.combine(day, time(), UTC)
    messages = source.read_between(spark, start, start + DAY)
    df = _build_daily_rows(messages, new_members, load_no)
    # With no messages nothing is replaced, but the empty write still adds the new columns to the schema.
    folders = [] if messages.isEmpty() else target.partitions().get(day.isoformat(), [])
    if (
        folders
        and not target.read(folders).join(df, list(POSITION), "left_anti").isEmpty()
    ):
        raise ValueError(f"the topic no longer holds all messages of {day}")
    target.laid_out_by("load_day").write(df, replacing=folders)


def estimate_bytes_by_day(df: DataFrame) -> dict[str | None, int]:
    """Estimate the in-memory size in bytes for each UTC date of `msg_ts`. Scans the input once."""
    sizes = df.groupBy(utc_day("msg_ts").alias("day")).agg(
        estimate_total_bytes(df).alias("size")
    )
    return dict(sizes.select(col("day").cast("string"), "size").collect())


def replace_positions(
    table: Table,
    stale_df: DataFrame,
    df: DataFrame,
    batch: Batch,
    folder_bytes: Mapping[str, int] | None = None,
) -> None:
    """Atomically delete the positions in `stale_df` and insert `df` into a table partitioned by `msg_ts` date.

    Only partitions for the dates in `stale_df.msg_ts` are rewritten. The in-memory size of their
    folders is estimated first, except for those already listed in `folder_bytes`.
    """
    partitions = table.partitions()
    known_sizes = folder_bytes or {}
    days = stale_df.select(utc_day("msg_ts").cast("string")).distinct().collect()
    folders = [folder for (day,) in days for folder in partitions.get(day, ())]
    if folders:
        total_bytes = sum(known_sizes.get(folder, 0) for folder in folders)
        if unmeasured_folders := [
            folder for folder in folders if folder not in known_sizes
        ]:
            total_bytes += sum(
                estimate_bytes_by_day(table.read(unmeasured_folders)).values()
            )
        # Unless the positions are few enough to broadcast, Spark shuffles the stored rows to the same partition count.
        positions = (
            stale_df.select(*POSITION)
            .repartition(get_task_count(table.spark, total_bytes), *POSITION)
            .distinct()
        )
        df = (
            table.read(folders)
            .join(positions, list(POSITION), "left_anti")
            .unionByName(df)
        )
    table.write(df, batch, replacing=folders)


def compact_table(table: Table, file_bytes: int = 128 << 20) -> None:
    """Atomically compact each daily partition's small files into files of about `file_bytes`.

    Folders whose files already average at least half that size are skipped. Loads may run concurrently;
    their new files are left for the next compaction. For a keyed table, its parts are merged instead.
    """
    if KeyedTable.keeps(table):
        KeyedTable(table.spark, table.files.path).compact()
        return
    folders_to_compact: list[str] = []
    # Use one task per output file. Maps each day to [first task index, task count].
    tasks_by_day: dict[str, list[int]] = {}
    num_tasks = 0
    for day, folders in table.partitions().items():
        sizes = {folder: table.files.size(folder) for folder in folders}
        small_file_folders = [
            folder
            for folder in folders
            if 2 * sizes[folder] < file_bytes * table.file_count([folder])
        ]
        num_output_files = max(
            1,
            math.ceil(sum(sizes[folder] for folder in small_file_folders) / file_bytes),
        )
        if num_output_files < table.file_count(small_file_folders):
            folders_to_compact += small_file_folders
            tasks_by_day[day] = [num_tasks, num_output_files]
            num_tasks += num_output_files
    if not folders_to_compact:
        return
    df = table.read(folders_to_compact)
    day = col(table.partition_by).cast("string") if table.partition_by else lit("")
    task_range = map_lookup(tasks_by_day, day, "map<string, array<int>>")
    partition_id = task_range[0] + pmod(
        F.hash(*map(exact_column, df.columns)), task_range[1]
    )
    table.write(
        df.repartitionById(num_tasks, partition_id), replacing=folders_to_compact
    )


def _build_daily_rows(
    messages: DataFrame, new_members: Sequence[str], load_no: int
) -> DataFrame:
    leaf_fields = (*fleet.STATUS_REPORT.leaves, *map(Leaf, new_members))
    return parse_flat_records(messages, leaf_fields).select(
        *POSITION,
        utc_day("msg_ts").alias("load_day"),
        *column_names(leaf_fields),
        lit(load_no).alias("load_no"),
    )
