"""Tables with one row per key, maintained by streaming upserts."""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.merging import MergeRule
from millrace.sinks.sink import Batch, KeyedSink
from millrace.sinks.table import Table


class KeyedTable(KeyedSink):
    """A merge-on-read `Table` whose rows are merged by key using the `MergeRule` stored in its properties.

    Each batch is reduced to one row per key and appended as a new part, so write cost depends on the batch
    size, not the table size. Reads merge the parts. Once `max_parts` is exceeded, the newest parts
    are compacted into one, along with older parts that are not much larger. If the table is
    partitioned by one of its keys, each partition has its own parts, and inactive partitions are not rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_parts: int = 8,
        partition_by: str | None = None,
    ):
        self.parts = Table(spark, path, partition_by)
        self.max_parts = max_parts

    @staticmethod
    def keeps(table: Table) -> bool:
        """Return whether `table` stores the parts of a keyed table, which must be read through their merge rule."""
        return "rule" in table.current().properties

    def upsert(
        self,
        df: DataFrame,
        rule: MergeRule,
        batch: Batch | None = None,
        merged: bool = False,
        **properties: object,
    ) -> None:
        """Merge `df` into the table. Set `merged` to skip pre-merging when it already has one row per key."""
        serialized_rule = json.loads(json.dumps(asdict(rule)))
        if self.keeps(self.parts) and self._rule() != MergeRule(**serialized_rule):
            raise ValueError(f"{self.parts.files.path} is kept by another merge rule")
        self.parts.write(
            df if merged else rule.merge(df), batch, rule=serialized_rule, **properties
        )
        self._fold(
            [
                folder
                for parts in self._crowded(self.max_parts)
                for folder in self._cheap_to_fold(parts)
            ]
        )

    def read(self) -> DataFrame:
        """Return the current snapshot, with one row per key."""
        folders = self.parts.current().folders
        df = self.parts.read(folders)
        rule = self._rule()
        return rule.present(rule.merge(df) if len(folders) > 1 else df)

    def compact(self) -> None:
        """Compact all parts into one so that reads need no shuffle."""
        self._fold([folder for parts in self._crowded(1) for folder in parts])

    def _crowded(self, max_parts: int) -> list[list[str]]:
        return [
            parts
            for parts in self.parts.partitions().values()
            if len(parts) > max_parts
        ]

    def _rule(self) -> MergeRule:
        return MergeRule(**self.parts.current().properties["rule"])

    def _cheap_to_fold(self, folders: list[str]) -> list[str]:
        sizes = [self.parts.files.size(folder) for folder in folders]
        start = len(folders) - 2
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        return folders[start:]

    def _fold(self, folders: list[str]) -> None:
        if folders:
            self.parts.write(
                self._rule().merge(self.parts.read(folders)), replacing=folders
            )
