"""Wrapper for Spark's built-in Parquet sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from millrace.sinks.sink import StreamSink


class ParquetSink(StreamSink):
    """A Parquet folder that a single stream appends to exactly once, readable with `spark.read.parquet`.

    It stores table rows, or a topic's key/value records when no broker is available.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = str(path)
        self.partition_by = partition_by
        self._schema: StructType | None = None

    def writer(self, df: DataFrame) -> DataStreamWriter:
        self._schema = df.schema
        writer = df.writeStream.format("parquet").option("path", self.path)
        return writer.partitionBy(self.partition_by) if self.partition_by else writer

    def read(self) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(self.path)
