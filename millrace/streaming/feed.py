"""Deliver topic messages to a stream in ordered, bounded micro-batches.

Spark's sources read whole files or offset ranges as they arrive. For jobs that need stronger guarantees,
a feed splits each backlog into slices: timestamp ranges, or per-partition offset ranges, sized to the
batch byte limit. It sorts one slice at a time and moves its files, batch by batch, into the stream's
input directory. The next batch is published only after the stream has consumed the previous one.
This alone guarantees ordering, regardless of backlog size.

    plans/<n>.json          file list and slice boundaries for backlog n
    slices/<n>-<i>-<t>/     sorted messages for topic t in slice i, staged for publishing
    hatch/<t>/              stream input directory containing the current batch
"""

from __future__ import annotations

import json
import math
import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import chain, zip_longest
from typing import TYPE_CHECKING
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    percentile_approx,
    size,
    unix_micros,
)

from millrace.folders import Folder
from millrace.functions.literals import map_lookup
from millrace.messages import LOG_ORDER, MESSAGE_SCHEMA, POSITION
from millrace.session import task_count
from millrace.sources import Topic
from millrace.sources.files import UNLIMITED_FILE_AGE_OPTIONS

if TYPE_CHECKING:
    from millrace.streaming.run import Run

_MIN_MESSAGES_PER_FILE = 5_000
# With a small batch limit, each batch is one file, so this caps the number of files staged at once.
_BATCHES_PER_SLICE = 2_000


@dataclass(frozen=True)
class _BacklogPlan:
    """A plan for splitting a backlog into `slices` key ranges.

    Attributes:
        cuts: Inclusive upper bounds of all slices but the last, keyed by partition ("0" for global bounds).
        files: For each topic, a mapping from file path to the first and last slice the file overlaps.
    """

    slices: int
    cuts: dict[str, list[int]]
    files: list[dict[str, Sequence[int]]]


class Feed:
    """Publishes batches one at a time for a single topic, or for several topics aligned by timestamp."""

    def __init__(self, run: Run, folder: Folder, topics: Sequence[Topic]):
        self._run = run
        self._spark = run.spark
        self._folder = folder
        self._topics = topics
        by_time = topics[0].log_order
        self._order = LOG_ORDER if by_time else POSITION
        self._group = (lit(0) if by_time else col("partition_no")).cast("string")
        self._key = unix_micros("msg_ts") if by_time else col("msg_offset")
        self._planned: list[set[str]] = [set() for _ in topics]
        self._plan_no, self._unfinished = -1, None
        for name in folder.names("plans"):
            self._adopt(_BacklogPlan(**json.loads(folder.read_text(f"plans/{name}"))))
        for topic_no in range(len(topics)):
            folder.make(f"hatch/{topic_no}")
        self._offers = self._backlog()

    def streams(self) -> list[DataFrame]:
        """Return one streaming DataFrame per topic."""
        reader = self._spark.readStream.schema(MESSAGE_SCHEMA).options(
            **UNLIMITED_FILE_AGE_OPTIONS
        )
        return [
            reader.parquet(self._folder.child(f"hatch/{topic_no}"))
            for topic_no in range(len(self._topics))
        ]

    def offer(self) -> bool:
        """Publish the next batch and return whether there was one. The previous batch must already be consumed."""
        if next(self._offers, False):
            return True
        self._offers = self._backlog()
        return False

    def _backlog(self) -> Iterator[bool]:
        """Resume any unfinished plan, then process new files, yielding after each batch is published."""
        if self._unfinished:
            if any(
                self._folder.names(f"hatch/{topic_no}")
                for topic_no in range(len(self._topics))
            ):
                yield True
            yield from self._work_off()
        new_files = [
            sorted(set(topic.files(self._run)) - self._planned[i])
            for i, topic in enumerate(self._topics)
        ]
        if any(new_files):
            plan = self._plan(new_files)
            if not self._folder.publish_text(
                f"plans/{self._plan_no + 1:012d}.json", json.dumps(asdict(plan))
            ):
                raise RuntimeError(f"another run is using {self._folder.path}")
            self._adopt(plan)
            yield from self._work_off()

    def _adopt(self, plan: _BacklogPlan) -> None:
        self._plan_no, self._unfinished = self._plan_no + 1, plan
        for planned_files, files in zip(self._planned, plan.files, strict=True):
            planned_files.update(files)

    def _plan(self, inputs: list[list[str]]) -> _BacklogPlan:
        """Split the backlog at key quantiles. Reads only the key columns, or none if one slice is enough."""
        scans = [
            (topic, self._read(topic, paths))
            for topic, paths in zip(self._topics, inputs, strict=True)
            if paths
        ]
        slices = max(_slice_count(topic, df) for topic, df in scans)
        bounds, slice_ranges = {}, {}
        if slices > 1:
            dfs_with_path = (
                df.withColumn("file", col("_metadata.file_path")) for _, df in scans
            )
            backlog_df = reduce(DataFrame.union, dfs_with_path)
            quantiles = percentile_approx(
                self._key,
                [n / slices for n in range(1, slices)],
                max(10_000, 10 * slices),
            )
            bounds = dict(backlog_df.groupBy(self._group).agg(quantiles).collect())
            slice_ranges = self._reach(backlog_df, bounds)
        files = [
            {
                path: slice_ranges.get(_normalize_path(path), (0, slices - 1))
                for path in paths
            }
            for paths in inputs
        ]
        return _BacklogPlan(slices, bounds, files)

    def _reach(
        self, backlog_df: DataFrame, bounds: dict[str, list[int]]
    ) -> dict[str, tuple[int, int]]:
        """Return the first and last slice that each file overlaps, for file pruning."""
        group_bounds = from_json(lit(json.dumps(bounds)), "map<string, array<long>>")[
            col("group")
        ]

        def get_slice_no(key_col: str) -> Column:
            return size(F.filter(group_bounds, lambda bound: bound < col(key_col)))

        min_max_aggs = F.min(self._key).alias("least"), F.max(self._key).alias("most")
        by_file = (
            backlog_df.groupBy("file", self._group.alias("group"))
            .agg(*min_max_aggs)
            .groupBy("file")
        )
        slice_ranges = by_file.agg(
            F.min(get_slice_no("least")), F.max(get_slice_no("most"))
        ).collect()
        return {
            _normalize_path(unquote(path)): (first, last)
            for path, first, last in slice_ranges
        }

    def _work_off(self) -> Iterator[bool]:
        plan, folder = self._unfinished, self._folder
        for slice_no in range(plan.slices):
            staged = [
                self._stage(plan, slice_no, topic_no)
                for topic_no in range(len(self._topics))
            ]
            for moves in zip_longest(*staged, fillvalue=()):
                for staged_path, published_path, _ in chain(*moves):
                    folder.publish(staged_path, published_path)
                yield True
                for _, published_path, staged_in_this_run in chain(*moves):
                    if staged_in_this_run:
                        folder.remove(published_path)
        self._unfinished = None

    def _stage(
        self, plan: _BacklogPlan, slice_no: int, topic_no: int
    ) -> list[list[tuple[str, str, bool]]]:
        """Sort and stage one topic's slice unless it is already staged. Return the file moves for each batch."""
        topic = self._topics[topic_no]
        folder = self._folder
        name = f"{self._plan_no:012d}-{slice_no:06d}-{topic_no}"
        paths = [
            path
            for path, (first, last) in plan.files[topic_no].items()
            if first <= slice_no <= last
        ]
        if not paths:
            return []
        limit = topic.batch_limit or 0
        is_new = not folder.exists(f"slices/{name}")
        if is_new:
            messages_per_file = limit // min(
                task_count(self._spark), max(1, limit // _MIN_MESSAGES_PER_FILE)
            )
            sorted_df = (
                self._read(topic, paths)
                .where(self._within(plan, slice_no))
                .orderBy(*self._order)
            )
            temp_dir = f"drafts/{uuid.uuid4().hex}"
            sorted_df.write.option("maxRecordsPerFile", messages_per_file).parquet(
                folder.child(temp_dir)
            )
            folder.publish_text(f"{temp_dir}/_file_messages", str(messages_per_file))
            folder.make("slices")
            folder.publish(temp_dir, f"slices/{name}")

        files = sorted(
            (_file_sort_key(file), file) for file in folder.names(f"slices/{name}")
        )
        moves = [
            (f"slices/{name}/{file}", f"hatch/{topic_no}/{name}-{key}.parquet", is_new)
            for key, file in files
        ]
        if not (moves and limit):
            return [moves] if moves else []
        messages_per_file = int(folder.read_text(f"slices/{name}/_file_messages"))
        if not 0 < messages_per_file <= limit:
            raise ValueError(
                "an earlier run left a slice that is cut for larger batches; finish it at the old limit"
            )
        files_per_batch = limit // messages_per_file
        return [
            moves[start : start + files_per_batch]
            for start in range(0, len(moves), files_per_batch)
        ]

    def _within(self, plan: _BacklogPlan, slice_no: int) -> Column:
        def exceeds_bound(bound_no: int) -> Column:
            if not 0 <= bound_no < plan.slices - 1:
                return lit(bound_no < 0)
            upper_bounds = {
                group: bounds[bound_no] for group, bounds in plan.cuts.items()
            }
            return self._key > map_lookup(
                upper_bounds, self._group, "map<string, long>"
            )

        return exceeds_bound(slice_no - 1) & ~exceeds_bound(slice_no)

    def _read(self, topic: Topic, paths: list[str]) -> DataFrame:
        if not topic.fail_on_loss:
            paths = [path for path in paths if Folder(self._spark, path).exists()]
        reader = self._spark.read.schema(MESSAGE_SCHEMA).option(
            "ignoreMissingFiles", not topic.fail_on_loss
        )
        return reader.parquet(*paths)


def _slice_count(topic: Topic, df: DataFrame) -> int:
    # For a plain file scan, sizeInBytes is the total size of the files Spark has already listed.
    stored_bytes = int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes()))
    batches = df.count() / topic.batch_limit if topic.batch_limit else 1
    return max(
        1,
        math.ceil(
            max(
                stored_bytes / topic.bytes_per_batch(df.sparkSession),
                batches / _BATCHES_PER_SLICE,
            )
        ),
    )


def _normalize_path(path: str) -> str:
    """Normalize a URI without a host to a single slash, since Spark may use either one or three."""
    return path.replace(":///", ":/", 1)


def _file_sort_key(filename: str) -> str:
    """Return a part file's sort key: its task number, then its sequence number within that task."""
    return "-".join(
        number.zfill(6)
        for number in re.match(r"part-(\d+)-.*c(\d+)\.", filename).groups()
    )
