"""Kafka topic source. Requires the `spark-sql-kafka-0-10` package on the Spark session."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession

from millrace.messages import MESSAGE_SCHEMA
from millrace.session import task_count
from millrace.sources.files import FileTopic
from millrace.sources.topic import Topic

if TYPE_CHECKING:
    from millrace.streaming import Run

DEFAULT_MESSAGES_PER_TASK = 500_000
_SAMPLE_WINDOW = timedelta(hours=1)

# Maps Kafka connector column names to their MESSAGE_SCHEMA equivalents.
_KAFKA_COLUMN_MAPPING = {
    "offset": "msg_offset",
    "partition": "partition_no",
    "key": "msg_key",
    "value": "msg_value",
    "timestamp": "msg_ts",
    "timestampType": "ts_type",
}


def to_messages(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka connector to `MESSAGE_SCHEMA`."""
    return kafka_df.withColumnsRenamed(_KAFKA_COLUMN_MAPPING).select(
        *MESSAGE_SCHEMA.names
    )


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic. `options` are passed to the connector unchanged and may contain secrets.

    If `batch_limit` is unset, batches are capped at `DEFAULT_MESSAGES_PER_TASK` per task. Any rate
    limit can cause timestamp skew between partitions, so jobs that require log order first copy the
    messages alongside the checkpoint, and a `Feed` then delivers them in timestamp order.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def identity(self) -> str:
        return self.name

    @property
    def needs_pacing(self) -> bool:
        return self.log_order

    def batch_options(self, num_tasks: int) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": str(self.fail_on_loss).lower(),
            # Splitting a Kafka partition across tasks would lose its message ordering.
            **({} if self.as_stored else {"minPartitions": str(num_tasks)}),
            **self.options,
        }

    def stream_options(self, num_tasks: int) -> dict[str, str]:
        limit = self.batch_limit or DEFAULT_MESSAGES_PER_TASK * num_tasks
        return {"maxOffsetsPerTrigger": str(limit), **self.batch_options(num_tasks)}

    def stream(self, run: Run) -> DataFrame:
        options = self.stream_options(task_count(run.spark))
        return to_messages(
            run.spark.readStream.format("kafka").options(**options).load()
        )

    def files(self, run: Run) -> list[str]:
        return FileTopic(
            run.copy_available(self.stream(run), f"copy-of-{self.name}")
        ).files(run)

    def sample(self, spark: SparkSession, fraction: float) -> DataFrame:
        """Sample only the last hour of offsets, since brokers cannot skip individual messages."""
        return self.read_since(spark, datetime.now(UTC) - _SAMPLE_WINDOW).sample(
            fraction, seed=0
        )

    def scan(self, spark: SparkSession) -> DataFrame:
        return to_messages(
            spark.read.format("kafka")
            .options(**self.batch_options(task_count(spark)))
            .load()
        )

    def read_since(self, spark: SparkSession, start: datetime) -> DataFrame:
        # The broker seeks to the first message at or after `start`. With producer timestamps, older ones may follow.
        seek = {
            "startingTimestamp": str(int(start.timestamp() * 1000)),
            "startingOffsetsByTimestampStrategy": "latest",
        }
        return Topic.read_since(
            self.having(options={**self.options, **seek}), spark, start
        )
