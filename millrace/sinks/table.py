"""Parquet tables with atomic, idempotent commits.

Spark's Parquet sink only supports appends from a single stream. Jobs that also backfill, overwrite or compact use
this layout instead:

    <table>/millrace_write=<id>/...            immutable Parquet files written by Spark
    <table>/_commits/<number>.json             the folders that a commit added and dropped
    <table>/_commits/<number>.folders.json     periodic manifest of all live folders, to avoid a full log replay

A write creates new folders and then publishes the next commit, so readers see all of it or none.
Commits also record each writer's last batch, which is how replayed batches are detected.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.folders import Folder
from millrace.functions.literals import sql_name
from millrace.session import PARQUET_DEFAULTS, session_defaults
from millrace.sinks.sink import Batch, BatchSink

_WRITE = "millrace_write"
_MIN_COMMITS_PER_MANIFEST = 16
# Table property listing dropped folders that must be retained because a job has yet to read them.
HELD = "held"


class ConcurrentWriteError(RuntimeError):
    """Another writer replaced folders that this commit was about to replace."""


@dataclass(frozen=True)
class Commit:
    """A table snapshot. Folders are relative to the table, oldest first; `listed` is the latest manifest's version."""

    number: int = -1
    listed: int = -1
    schema: dict = field(default_factory=lambda: StructType().jsonValue())
    partition_by: str | None = None
    folders: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    properties: dict = field(default_factory=dict)

    def includes(self, batch: Batch | None) -> bool:
        return batch is not None and batch.number <= self.batches.get(batch.writer, -1)


class Table(BatchSink):
    """A table of Parquet files, optionally partitioned by the `partition_by` column.

    Columns are matched by name, and later writes may add new ones. Files made obsolete by a commit
    are retained for readers that still use them; `obsolete_folders` lists them.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self._partition_by = partition_by
        self.files = Folder(spark, path)
        self._log = Folder(spark, self.files.child("_commits"))
        self._seen = Commit()
        self._written: set[str] = set()

    @property
    def partition_by(self) -> str | None:
        """The table's partition column, fixed by the first write."""
        commit = self.current()
        if commit.number >= 0 and self._partition_by not in (None, commit.partition_by):
            raise ValueError(
                f"{self.files.path} is not laid out by {self._partition_by}"
            )
        return self._partition_by or commit.partition_by

    def laid_out_by(self, partition_col: str) -> Table:
        table = copy.copy(self)
        table._partition_by = partition_col
        return table

    def current(self) -> Commit:
        """Return the latest commit. Versions are contiguous, so an exponential search finds it in a few probes."""
        commit = self._seen
        version, stride = commit.number, 1
        while stride:
            if self._log.exists(_commit_file_name(version + stride)):
                version, stride = version + stride, 2 * stride
            else:
                stride //= 2
        if version != commit.number:
            commit = self._seen = self._replayed(commit, version)
        return commit

    def exists(self) -> bool:
        return self.current().number >= 0

    def read(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Read the current snapshot, or only the given folders. Later commits do not affect the result."""
        commit = self.current()
        if commit.number < 0:
            raise FileNotFoundError(f"nothing has been written to {self.files.path}")
        schema = StructType.fromJson(commit.schema)
        paths = [
            self.files.child(folder)
            for folder in (commit.folders if folders is None else folders)
        ]
        reader = self.spark.read.schema(schema)
        if paths:
            reader = reader.option("basePath", self.files.path)
        return reader.parquet(*paths).selectExpr(*map(sql_name, schema.names))

    def partitions(self) -> dict[str, list[str]]:
        """Return the current folders grouped by partition value, such as `2025-03-12`."""
        folders_by_partition: dict[str, list[str]] = {}
        for folder in self.current().folders:
            folders_by_partition.setdefault(
                folder.partition("/")[2].partition("=")[2], []
            ).append(folder)
        return folders_by_partition

    def file_count(self, folders: Sequence[str]) -> int:
        return sum(len(self.files.names(folder)) for folder in folders)

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        self.write(df, batch)

    def overwrite(self, df: DataFrame, batch: Batch | None = None) -> None:
        self.write(df, batch, replacing=self.current().folders)

    def write(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        replacing: Sequence[str] = (),
        **properties: object,
    ) -> None:
        """Atomically append `df` and drop the folders in `replacing`, unless `batch` is already committed."""
        commit = self.current()
        if commit.includes(batch):
            batch.skip(df)
            return
        added = self._write_files(df, self.partition_by)
        self._written.update(added)
        self._publish(df.schema, added, replacing, batch, properties)

    def drop(self, folders: Sequence[str], **properties: object) -> None:
        """Atomically remove folders from the table without deleting their files."""
        self._publish(StructType(), [], folders, None, properties)

    def erase(self, folders: Sequence[str]) -> None:
        """Delete the files of dropped folders that this instance wrote. Other folders remain as obsolete."""
        for folder in self._written.intersection(folders) - self._used_folders():
            self.files.remove(folder)

    def obsolete_folders(self) -> list[str]:
        """List unreferenced folders, which a retention job can delete while no writer is active."""
        referenced = self._used_folders()
        write_dirs = [
            name
            for name in self.files.names()
            if name.startswith(f"{_WRITE}=") and name not in referenced
        ]
        partly_referenced = {folder.partition("/")[0] for folder in referenced}
        candidates = [
            write_dir for write_dir in write_dirs if write_dir not in partly_referenced
        ]
        candidates += [
            f"{write_dir}/{name}"
            for write_dir in write_dirs
            if write_dir in partly_referenced
            for name in self.files.names(write_dir)
        ]
        return [
            self.files.child(folder)
            for folder in candidates
            if folder not in referenced
        ]

    def _used_folders(self) -> set[str]:
        commit = self.current()
        return {*commit.folders, *commit.properties.get(HELD, ())}

    def _publish(
        self,
        schema: StructType,
        added: list[str],
        dropped: Sequence[str],
        batch: Batch | None,
        properties: dict,
    ) -> None:
        while not (commit := self.current()).includes(batch):
            if not set(dropped).issubset(commit.folders):
                raise ConcurrentWriteError(
                    f"{self.files.path} changed while a part of it was being rewritten"
                )
            manifest_version = commit.listed
            # Write manifests less often as they grow, so the amortised cost per commit stays constant.
            if commit.number - manifest_version >= max(
                _MIN_COMMITS_PER_MANIFEST, len(commit.folders) // 2
            ):
                manifest_version = commit.number
                self._log.publish_text(
                    _manifest_file_name(manifest_version), json.dumps(commit.folders)
                )
            entry = {
                "number": commit.number + 1,
                "listed": manifest_version,
                "schema": _merge_schemas(
                    StructType.fromJson(commit.schema), schema
                ).jsonValue(),
                "partition_by": self.partition_by,
                "added": added,
                "dropped": list(dropped),
                "batches": (
                    {**commit.batches, batch.writer: batch.number}
                    if batch
                    else commit.batches
                ),
                "properties": {**commit.properties, **properties},
            }
            if self._log.publish_text(
                _commit_file_name(commit.number + 1), json.dumps(entry)
            ):
                return

    def _replayed(self, base_commit: Commit, version: int) -> Commit:
        """Replay the log up to `version`, starting from `base_commit` or the latest manifest, whichever is newer."""
        last_entry = json.loads(self._log.read_text(_commit_file_name(version)))
        start, folders = base_commit.number, base_commit.folders
        if last_entry.get("listed", -1) > start:
            start, folders = last_entry["listed"], json.loads(
                self._log.read_text(_manifest_file_name(last_entry["listed"]))
            )
        prior_entries = [
            json.loads(self._log.read_text(_commit_file_name(v)))
            for v in range(start + 1, version)
        ]
        live_folders = dict.fromkeys(folders)
        for entry in (*prior_entries, last_entry):
            # The legacy log format listed all folders in every commit.
            if "folders" in entry:
                live_folders = dict.fromkeys(entry.pop("folders"))
            for folder in entry.pop("dropped", ()):
                live_folders.pop(folder, None)
            live_folders.update(dict.fromkeys(entry.pop("added", ())))
        return Commit(**last_entry, folders=list(live_folders))

    def _write_files(self, df: DataFrame, partition_by: str | None) -> list[str]:
        write_dir = f"{_WRITE}={uuid.uuid4()}"
        # The commit marks a write as complete, so no _SUCCESS file is needed.
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        with session_defaults(df.sparkSession, PARQUET_DEFAULTS):
            writer.parquet(self.files.child(write_dir), partitionBy=partition_by)
        return (
            [f"{write_dir}/{name}" for name in self.files.names(write_dir)]
            if partition_by
            else [write_dir]
        )


def _commit_file_name(version: int) -> str:
    return f"{version:012d}.json"


def _manifest_file_name(version: int) -> str:
    return f"{version:012d}.folders.json"


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Return the existing columns followed by any new ones. Raise `TypeError` if a column's type changes."""
    types = {column.name: column.dataType.simpleString() for column in existing}
    for column in incoming:
        if (
            types.get(column.name, column.dataType.simpleString())
            != column.dataType.simpleString()
        ):
            raise TypeError(
                f"column {column.name} is {types[column.name]}, not {column.dataType.simpleString()}"
            )
    return StructType(
        [*existing, *(column for column in incoming if column.name not in types)]
    )
