"""Monitor a group of streaming queries and stop them all if one fails."""

from __future__ import annotations

import json
import logging
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from itertools import takewhile

from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from millrace.sinks.console import print_console_metrics

logger = logging.getLogger(__name__)

REPORT_SCHEMA = "stream string, outcome string, last_batch long, last_batch_rows long, problem string, late_rows long"
_POLL_SECONDS = 0.2


@dataclass(frozen=True)
class StreamReport:
    """The final status of a streaming query: 'finished' (backlog consumed), 'failed' or 'stopped'.

    `late_rows` is the number of rows dropped by its watermarks during this run.
    """

    stream: str
    outcome: str
    last_batch: int | None
    last_batch_rows: int | None
    problem: str | None
    late_rows: int


class StreamFailed(RuntimeError):
    """Raised after a query fails and the others are stopped. `reports` has an entry for every query."""

    def __init__(self, first: StreamReport, reports: Sequence[StreamReport]):
        super().__init__(f"stream {first.stream} failed: {first.problem}")
        self.first = first
        self.reports = reports


class StreamSupervisor:
    """Waits for streaming queries while reporting each batch's console metrics and dropped late rows."""

    def __init__(self) -> None:
        self._noted: dict[str, int] = {}
        self._late_rows: Counter[str] = Counter()

    def wait(
        self, queries: Mapping[str, StreamingQuery], endless: bool
    ) -> list[StreamReport]:
        """Wait for all queries. On the first failure, stop the others and raise `StreamFailed`.

        If `endless` is set, stopping any query externally also stops the others.
        """
        running = dict(queries)
        failed = None
        try:
            while (
                running and not failed and not (endless and len(running) < len(queries))
            ):
                with suppress(StreamingQueryException):
                    next(iter(running.values())).awaitTermination(_POLL_SECONDS)
                terminated = [
                    name for name, query in running.items() if not query.isActive
                ]
                for name, query in running.items():
                    self._note_batches(name, query)
                failed = next(
                    (name for name in terminated if queries[name].exception()), None
                )
                running = {
                    name: query
                    for name, query in running.items()
                    if name not in terminated
                }
        finally:
            for query in running.values():
                query.stop()

        reports = {
            name: self._report(name, query, name in running, endless)
            for name, query in queries.items()
        }
        if failed:
            logger.error("stream %s failed: %s", failed, reports[failed].problem)
            raise StreamFailed(reports[failed], list(reports.values())) from queries[
                failed
            ].exception()
        return list(reports.values())

    def _note_batches(self, name: str, query: StreamingQuery) -> None:
        new_batches = takewhile(
            lambda batch: batch["batchId"] > self._noted.get(name, -1),
            iter_recent_progress(query),
        )
        for batch in reversed(list(new_batches)):
            self._noted[name] = batch["batchId"]
            print_console_metrics(batch["batchId"], batch.get("observedMetrics", {}))
            if late_count := sum(
                operator["numRowsDroppedByWatermark"]
                for operator in batch["stateOperators"]
            ):
                logger.warning(
                    "stream %s dropped %d late rows in batch %d",
                    name,
                    late_count,
                    batch["batchId"],
                )
                self._late_rows[name] += late_count

    def _report(
        self,
        name: str,
        query: StreamingQuery,
        stopped_by_supervisor: bool,
        endless: bool,
    ) -> StreamReport:
        last_progress = next(iter_recent_progress(query), {})
        outcome = "stopped" if stopped_by_supervisor or endless else "finished"
        error_message = None
        # Stopping a query interrupts its in-flight batch, which should not be reported as a failure.
        if not stopped_by_supervisor and query.exception():
            outcome = "failed"
            error_message = _get_root_cause(query)
        last_batch = last_progress.get("batchId"), last_progress.get("numInputRows")
        return StreamReport(
            name, outcome, *last_batch, error_message, self._late_rows[name]
        )


def iter_recent_progress(query: StreamingQuery) -> Iterator[dict]:
    """Iterate over progress reports for executed batches, newest first, skipping idle triggers."""
    # Fetch each report lazily, as JSON in a single call.
    reports = query._jsq.recentProgress()
    parsed = (
        json.loads(reports[index].json()) for index in reversed(range(len(reports)))
    )
    return (report for report in parsed if "addBatch" in report["durationMs"])


def _get_root_cause(query: StreamingQuery) -> str:
    """Return a failed query's root cause as a single line, without Spark's stack traces and query plan."""
    error = query._jsq.exception().get()
    while cause := error.getCause():
        error = cause
    first_line, *other_lines = error.toString().splitlines()
    if first_line.endswith("Traceback (most recent call last):"):
        return next(
            (line for line in other_lines if line and not line[0].isspace()), first_line
        )
    return first_line
