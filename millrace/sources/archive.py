"""Raw archives exposed as topics, so they can be replayed into a load job."""

from __future__ import annotations

from dataclasses import dataclass
from typing import TYPE_CHECKING
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from millrace.messages import MESSAGE_SCHEMA
from millrace.sinks import Table
from millrace.sources.topic import Topic

if TYPE_CHECKING:
    from millrace.streaming import Run


@dataclass(frozen=True)
class ArchivedTopic(Topic):
    """A topic backed by a `Table` with the `MESSAGE_SCHEMA` columns, such as one written by `maintain_raw_archive`.

    Repairs move messages between files, so a stream replays the snapshot taken when it first started.
    """

    path: str

    @property
    def identity(self) -> str:
        return str(self.path).rstrip("/")

    @property
    def needs_pacing(self) -> bool:
        return True

    def stream(self, run: Run) -> DataFrame:
        return run.read(self)

    def files(self, run: Run) -> list[str]:
        return run.decide_once(
            f"files-{self.tag}",
            lambda: sorted(map(unquote, self.scan(run.spark).inputFiles())),
        )

    def scan(self, spark: SparkSession) -> DataFrame:
        return Table(spark, self.path).read().select(*MESSAGE_SCHEMA.names)
