"""Synchronize feeds with the streaming queries that consume them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from concurrent.futures import Executor, ThreadPoolExecutor, wait
from contextlib import contextmanager, suppress
from threading import Event

from pyspark import inheritable_thread_target
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace.streaming.feed import Feed
from millrace.streaming.supervision import iter_recent_progress

_POLL_SECONDS = 1.0


@contextmanager
def pacing(
    spark: SparkSession,
    feeds: Sequence[Feed],
    streams: Sequence[StreamingQuery],
    endless: bool,
) -> Iterator[None]:
    """Publish feed batches one at a time in a background thread while the `with` block awaits the queries.

    Unless `endless` is set, the queries are stopped after they consume the last batch. If a feed
    fails, the queries are stopped and its exception is re-raised.
    """
    if not (feeds and streams):
        yield
        return
    stop_event = Event()
    executors = {query: ThreadPoolExecutor(1) for query in streams}

    def publish_batches() -> None:
        try:
            while all(
                _wait_for_commit(query, executor)
                for query, executor in executors.items()
            ):
                if sum(feed.offer() for feed in feeds):
                    continue
                if not endless:
                    # Topics read without a feed may still have pending batches.
                    with suppress(StreamingQueryException):
                        for query in streams:
                            query.processAllAvailable()
                        return
                stop_event.wait(_POLL_SECONDS)
            # A query has terminated. The caller is responsible for reporting it and stopping the others.
            stop_event.wait()
        finally:
            for query, executor in executors.items():
                query.stop()
                executor.shutdown()

    with ThreadPoolExecutor(1) as pool:
        publish_future = pool.submit(inheritable_thread_target(spark)(publish_batches))
        try:
            yield
        finally:
            stop_event.set()
    publish_future.result()


def _wait_for_commit(query: StreamingQuery, executor: Executor) -> bool:
    """Block until the query commits the currently published data. Return False if it terminates first.

    The data is committed once the query goes idle. A query kept busy by another source never goes idle,
    but the second batch to complete from now is guaranteed to have started after the data was published.
    """
    idle_future = executor.submit(query.processAllAvailable)
    batch_ids = set()
    while not idle_future.done() and len(batch_ids) < 3:
        batch_ids.add(next(iter_recent_progress(query), {}).get("batchId"))
        wait([idle_future], _POLL_SECONDS)
    if idle_future.done():
        with suppress(StreamingQueryException):
            idle_future.result()
    idle_future.cancel()
    return query.isActive and query.exception() is None
