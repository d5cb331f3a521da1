"""Manage the checkpoint directory, trigger and streaming queries for one job run."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from contextlib import ExitStack
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millrace.folders import Folder, safe_folder_name
from millrace.operators.merging import MergeRule
from millrace.session import (
    PARQUET_DEFAULTS,
    session_defaults,
    session_settings,
    task_count,
)
from millrace.sinks import Batch, KeyedSink, ParquetSink, StreamSink
from millrace.sinks.console import with_console_metrics
from millrace.sinks.sink import batch_writer
from millrace.sources import Topic
from millrace.streaming.feed import Feed
from millrace.streaming.pacing import pacing
from millrace.streaming.supervision import StreamReport, StreamSupervisor

logger = logging.getLogger(__name__)

Decision = TypeVar("Decision")

# Defaults applied when a query starts, unless explicitly configured on the session.
_STREAM_DEFAULTS = {
    # Join state grows with topic size, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The state row count is only used for a metric, and tracking it costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a mounted disk, the default checkpoint file manager spawns several processes per file rename.
_MOUNTED_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


class Run:
    """Starts a job's streaming queries and manages them as a group.

        with Run(spark, checkpoint="/checkpoints/readings") as run:
            load_readings(run, source, target)

    Exiting the block waits for the queries. Each has its own checkpoint under `checkpoint`, from which
    later runs resume. After their first batch, topics read through a `Feed` only advance during `wait`.

    Args:
        follow: Keep processing new messages instead of stopping once the backlog is consumed.
        interval: Trigger interval in follow mode, such as "30 seconds".
        console: Also print the row count and a few sample rows for each output batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        *,
        follow: bool = False,
        interval: str = "0 seconds",
        console: bool = False,
    ):
        self.spark = spark
        self.checkpoint = Folder(spark, checkpoint)
        self.follow = follow
        self.interval = interval
        self.console = console
        self.streams: dict[str, StreamingQuery] = {}
        self.reports: list[StreamReport] = []
        self._file_defaults = PARQUET_DEFAULTS | (
            _MOUNTED_DISK_DEFAULTS if self.checkpoint.is_mounted() else {}
        )
        self._cleanup = ExitStack()
        self._feeds: dict[str, Feed] = {}
        self._fed_streams: list[StreamingQuery] = []
        # Whether the next query may read from a feed, in which case the feed must wait for its commits.
        self._may_be_fed = False
        self._supervisor = StreamSupervisor()

    def __enter__(self) -> Run:
        # File sources and sinks keep reading their config from this session while the queries run.
        self._cleanup.enter_context(session_defaults(self.spark, self._file_defaults))
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        with self._cleanup:
            if exc_type:
                self.stop()
            else:
                self.wait()

    def read(self, topic: Topic) -> DataFrame:
        """Read a topic as a streaming DataFrame."""
        if topic.needs_pacing:
            return self._paced(topic)[0]
        self._hold_pacing(topic)
        return topic.stream(self)

    def read_together(self, *topics: Topic) -> list[DataFrame]:
        """Read topics as aligned streams whose batches share the same timestamp boundaries."""
        return self._paced(*(topic.having(log_order=True) for topic in topics))

    def append(self, df: DataFrame, target: StreamSink, name: str) -> None:
        """Start a query that appends `df` to `target`."""
        self._start(target.writer(self.shown(df, name)), name)

    def upsert(
        self, df: DataFrame, rule: MergeRule, target: KeyedSink, name: str
    ) -> None:
        """Start a query that upserts `df` into `target`."""
        self.each_batch(
            df, lambda batch_df, batch: target.upsert(batch_df, rule, batch), name
        )

    def each_batch(
        self, df: DataFrame, handler: Callable[[DataFrame, Batch], None], name: str
    ) -> None:
        """Start a query that calls `handler` per batch. The handler must be idempotent, as batches can be replayed."""
        self._start(batch_writer(self.shown(df, name), handler), name)

    def share(self, df: DataFrame, name: str) -> DataFrame:
        """Materialize `df` once in a separate query and return a stream that multiple queries can read."""
        sink = ParquetSink(self.spark, self.folder(name).path)
        self._start(sink.writer(df), name)
        self._may_be_fed = False
        # Outside follow mode, a query only reads data available at startup, so the upstream query must finish first.
        if not self.follow:
            self.wait()
        return self.spark.readStream.schema(df.schema).parquet(sink.path)

    def copy_available(self, df: DataFrame, name: str) -> str:
        """Incrementally copy a stream's available data to Parquet and return the output path."""
        sink = ParquetSink(self.spark, self.folder(name).path)
        self._launch(sink.writer(df), name, availableNow=True).awaitTermination()
        return sink.path

    def shown(self, df: DataFrame, name: str) -> DataFrame:
        """Attach console metrics to `df` if console output is enabled. The rows are unchanged."""
        return with_console_metrics(df, name) if self.console else df

    def folder(self, name: str) -> Folder:
        """Return the directory for auxiliary data stored alongside the checkpoint of query `name`."""
        return Folder(
            self.spark, self.checkpoint.child(f"{safe_folder_name(name)}.data")
        )

    def decide_once(self, name: str, compute: Callable[[], Decision]) -> Decision:
        """Compute a value on the first run and persist it as JSON, fixing it for the checkpoint's lifetime."""
        folder = self.folder(name)
        if not folder.exists("decision.json"):
            folder.publish_text("decision.json", json.dumps(compute()))
        return json.loads(folder.read_text("decision.json"))

    def wait(self) -> list[StreamReport]:
        """Wait for all queries to terminate. The first failure stops the others and raises `StreamFailed`."""
        feeds = list(self._feeds.values())
        feed_queries = self._fed_streams
        self._feeds, self._fed_streams, self._may_be_fed = {}, [], False
        with pacing(self.spark, feeds, feed_queries, endless=self.follow):
            self.reports = self._supervisor.wait(self.streams, endless=self.follow)
        return self.reports

    def stop(self) -> None:
        for query in self.streams.values():
            query.stop()

    def _paced(self, *topics: Topic) -> list[DataFrame]:
        for topic in topics:
            self._hold_pacing(topic)
        name = "-".join(["feed", *(topic.tag for topic in topics)])
        if name not in self._feeds:
            self._feeds[name] = Feed(self, self.folder(name), topics)
            self._feeds[name].offer()
        self._may_be_fed = True
        return self._feeds[name].streams()

    def _hold_pacing(self, topic: Topic) -> None:
        """Reject a change of pacing mode. Checkpoints track files by path, so switching would reprocess messages."""
        mode = topic.needs_pacing and "feed"
        if self.decide_once(f"segmented-{topic.tag}", lambda: mode) != mode:
            raise ValueError(
                f"a limit or order on {topic.identity} cannot be switched on or off under one checkpoint"
            )

    def _start(self, writer: DataStreamWriter, name: str) -> None:
        if name in self.streams:
            raise ValueError(
                f"this run already has a stream named {name}; the two would share a checkpoint"
            )
        if self.follow or self._may_be_fed:
            # Outside follow mode, a paced query is stopped once its feeds are exhausted.
            trigger = {"processingTime": self.interval if self.follow else "0 seconds"}
        else:
            trigger = {"availableNow": True}
        self.streams[name] = self._launch(writer, name, **trigger)
        if self._may_be_fed:
            self._fed_streams.append(self.streams[name])
        logger.info(
            "started stream %s with its checkpoint under %s", name, self.checkpoint.path
        )

    def _launch(
        self, writer: DataStreamWriter, name: str, **trigger: object
    ) -> StreamingQuery:
        writer = writer.trigger(**trigger).option(
            "checkpointLocation", self.checkpoint.child(safe_folder_name(name))
        )
        shuffle_conf = {"spark.sql.shuffle.partitions": str(task_count(self.spark))}
        with session_settings(
            self.spark,
            _STREAM_DEFAULTS | self._file_defaults | shuffle_conf,
            keep_choices=True,
        ):
            return writer.start()
