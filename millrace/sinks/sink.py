"""Sink interfaces for streaming writes, batch appends and keyed upserts."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from millrace.operators.merging import MergeRule

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Batch:
    """A batch identifier that lets a sink detect replays.

    For a stream, `writer` is the query id stored in its checkpoint. It is stable across restarts, while a stream
    with a new checkpoint, whose batch ids restart at 0, gets a new id and is not mistaken for a replay.
    """

    writer: str
    number: int = 0
    streamed: bool = False

    def skip(self, df: DataFrame) -> None:
        """Skip a batch that was already written. A streaming batch must still be evaluated to commit its state."""
        logger.info(
            "batch %d of %s was delivered before and is skipped",
            self.number,
            self.writer,
        )
        if self.streamed:
            df.write.format("noop").mode("append").save()


def batch_writer(
    df: DataFrame, handler: Callable[[DataFrame, Batch], None]
) -> DataStreamWriter:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if not query_id:
            raise RuntimeError(
                "the stream's id is not visible here; PYSPARK_PIN_THREAD must not be switched off"
            )
        handler(batch_df, Batch(query_id, batch_id, streamed=True))

    return df.writeStream.foreachBatch(process_batch)


class StreamSink(ABC):
    """A sink that consumes an entire stream."""

    @abstractmethod
    def writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a writer that is fully configured except for its checkpoint and trigger."""


class BatchSink(StreamSink):
    """A sink that is written one batch at a time, so a single stream can fan out to several sinks."""

    @abstractmethod
    def append(self, df: DataFrame, batch: Batch) -> None:
        """Append `df` to the sink."""

    def writer(self, df: DataFrame) -> DataStreamWriter:
        return batch_writer(df, self.append)


class KeyedSink(ABC):
    """A sink that stores one row per key."""

    @abstractmethod
    def upsert(self, df: DataFrame, rule: MergeRule, batch: Batch) -> None:
        """Merge `df` into the stored rows according to `rule`."""


def append_together(batch: Batch, *writes: tuple[BatchSink, DataFrame]) -> None:
    """Append to several sinks concurrently. The first failure is raised after all writes have finished."""
    spark = writes[0][1].sparkSession
    with ThreadPoolExecutor(len(writes)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(sink.append), df, batch)
            for sink, df in writes
        ]
    for future in futures:
        future.result()
