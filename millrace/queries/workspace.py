"""Sources and temporary sinks for a single query."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from millrace.folders import Folder
from millrace.session import scratch_folder
from millrace.sinks import KeyedTable, ParquetSink, Table
from millrace.sources import FileTopic
from millrace.streaming import Run


class Workspace:
    """Resolves sources by name in `data_dir`, and stores sinks and checkpoints in a new shared scratch directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.root = scratch_folder(spark)

    def topic(self, name: str, **options: object) -> FileTopic:
        return FileTopic(f"{self.data_dir}/{name}.parquet", **options)

    def topic_in_batches(self, name: str, batches: int) -> FileTopic:
        """Return the topic rate-limited to take at least `batches` micro-batches. The byte limit still applies."""
        topic = self.topic(name)
        return topic.having(
            batch_limit=max(1, math.ceil(topic.scan(self.spark).count() / batches))
        )

    def topic_in_periods(self, name: str, min_periods: int) -> FileTopic:
        """Return the topic in log order, with a byte limit that splits it into at least `min_periods` time ranges."""
        topic = self.topic(name, log_order=True)
        bytes_per_period = max(
            1, math.ceil(Folder(self.spark, topic.path).size() / min_periods)
        )
        return topic.having(
            batch_bytes=min(bytes_per_period, topic.bytes_per_batch(self.spark))
        )

    def messages(self, name: str) -> DataFrame:
        return self.topic(name).read(self.spark)

    def snapshot(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.data_dir}/device_snapshot.parquet")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def run(self) -> Run:
        return Run(self.spark, self.path("checkpoint"))

    def parquet(self, name: str, partition_by: str | None = None) -> ParquetSink:
        return ParquetSink(self.spark, self.path(name), partition_by)

    def table(self, name: str) -> Table:
        return Table(self.spark, self.path(name))

    def keyed(self, name: str) -> KeyedTable:
        return KeyedTable(self.spark, self.path(name))
