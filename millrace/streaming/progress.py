"""A persistent log of per-batch load metrics and consumer lag."""

from __future__ import annotations

import math
import time
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from millrace.session import cached, create_local_df
from millrace.sinks import Batch, Table
from millrace.sources import Topic
from millrace.streaming.run import Run

LOG_SCHEMA = """
    batch_no long, partition_no int, first_offset long, last_offset long, rows_read long,
    rows_written long, newest_message timestamp, backlog long, started_at timestamp, duration_ms long
"""


class ProgressLog:
    """Writes one row per batch and partition, skipping partitions that are idle and have no lag.

    `backlog` is the consumer lag: the partition's latest offset minus the last offset read. Finding the
    latest offsets requires scanning messages newer than those already seen. This happens every
    `refresh_seconds` in follow mode, and only once otherwise. Only a few numbers per partition
    are held in memory.
    """

    def __init__(
        self,
        run: Run,
        source: Topic,
        log: Table,
        written: Column,
        refresh_seconds: float = 300,
    ):
        self.run = run
        self.source = source
        self.log = log
        self.written = written
        self.refresh_seconds = refresh_seconds
        self._read_up_to: dict[int, int] = {}
        self._ends: dict[int, int] = {}
        self._refresh_due = -math.inf
        self._seen_until: datetime | None = None
        if log.exists():
            by_partition = log.read().where("rows_read > 0").groupBy("partition_no")
            logged_progress = by_partition.agg(
                F.max("last_offset"), F.max("newest_message")
            ).collect()
            self._read_up_to = {
                partition: offset for partition, offset, _ in logged_progress
            }
            self._seen_until = min(
                (latest_ts for *_, latest_ts in logged_progress), default=None
            )

    def around(
        self, handler: Callable[[DataFrame, Batch], None]
    ) -> Callable[[DataFrame, Batch], None]:
        """Wrap a batch handler with progress logging. Its input must have one row per message."""

        def load_and_log(df: DataFrame, batch: Batch) -> None:
            started_at = datetime.now(UTC)
            timer_start = time.monotonic()
            with cached(df):
                handler(df, batch)
                duration_ms = round(1000 * (time.monotonic() - timer_start))
                batch_stats = _collect_offset_ranges(
                    df, count_if(self.written).alias("written")
                )
            entries = [
                (batch.number, *metrics, started_at, duration_ms)
                for metrics in self._account_for(batch_stats)
            ]
            self.log.append(create_local_df(self.run.spark, entries, LOG_SCHEMA), batch)

        return load_and_log

    def _account_for(self, batch_stats: dict[int, Row]) -> list[tuple]:
        self._refresh_ends()
        for partition, row in batch_stats.items():
            self._read_up_to[partition] = max(
                row.last, self._read_up_to.get(partition, row.last)
            )
        metrics = []
        for partition, last_read_offset in sorted(self._read_up_to.items()):
            lag = max(0, self._ends.get(partition, last_read_offset) - last_read_offset)
            if row := batch_stats.get(partition):
                metrics.append(
                    (
                        partition,
                        row.first,
                        row.last,
                        row.messages,
                        row.written,
                        row.newest,
                        lag,
                    )
                )
            elif lag:
                metrics.append((partition, None, None, 0, 0, None, lag))
        return metrics

    def _refresh_ends(self) -> None:
        now = time.monotonic()
        if now < self._refresh_due:
            return
        self._refresh_due = now + self.refresh_seconds if self.run.follow else math.inf
        spark, since = self.run.spark, self._seen_until
        new_df = (
            self.source.read_since(spark, since) if since else self.source.scan(spark)
        )
        for partition, row in _collect_offset_ranges(new_df).items():
            self._ends[partition] = max(row.last, self._ends.get(partition, row.last))
            self._read_up_to.setdefault(partition, row.first - 1)
            self._seen_until = max(row.newest, self._seen_until or row.newest)


def _collect_offset_ranges(
    messages_df: DataFrame, *extra_aggs: Column
) -> dict[int, Row]:
    ranges_df = messages_df.groupBy("partition_no").agg(
        F.min("msg_offset").alias("first"),
        F.max("msg_offset").alias("last"),
        F.max("msg_ts").alias("newest"),
        count("*").alias("messages"),
        *extra_aggs,
    )
    return {row.partition_no: row for row in ranges_df.collect()}
