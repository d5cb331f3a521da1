"""Abstract base class for topic sources."""

from __future__ import annotations

import hashlib
from abc import ABC, abstractmethod
from dataclasses import dataclass, replace
from datetime import datetime
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.session import task_count

if TYPE_CHECKING:
    from millrace.streaming import Run

BATCH_BYTES_PER_TASK = 512 << 20


@dataclass(frozen=True, kw_only=True)
class Topic(ABC):
    """A partitioned message log. Streaming reads use bounded micro-batches regardless of configuration.

    Attributes:
        batch_limit: Maximum number of messages per micro-batch.
        batch_bytes: Approximate maximum stored bytes per micro-batch. Defaults to 512 MiB per task.
        fail_on_loss: Whether to fail the stream if messages are deleted before they are read.
        offset_order: Whether batches must be ordered by offset within each partition.
        log_order: Whether batches must be ordered by message timestamp across all partitions.
        as_stored: Whether a stream must preserve the source's partitioning and message order.
    """

    batch_limit: int | None = None
    batch_bytes: int | None = None
    fail_on_loss: bool = True
    offset_order: bool = False
    log_order: bool = False
    as_stored: bool = False

    def __post_init__(self) -> None:
        if any(
            limit is not None and limit < 1
            for limit in (self.batch_limit, self.batch_bytes)
        ):
            raise ValueError("a batch must be allowed at least one message")

    @property
    @abstractmethod
    def identity(self) -> str:
        """An identifier that is unique within a job and stable across runs."""

    @property
    def tag(self) -> str:
        """A short hash of `identity` that is safe to use in checkpoint directory names."""
        return hashlib.sha256(self.identity.encode()).hexdigest()[:12]

    @property
    @abstractmethod
    def needs_pacing(self) -> bool:
        """Whether a `Feed` is required because Spark's native source cannot enforce these settings."""

    @abstractmethod
    def stream(self, run: Run) -> DataFrame:
        """Return Spark's native stream, starting from the earliest message unless resuming from a checkpoint."""

    @abstractmethod
    def files(self, run: Run) -> list[str]:
        """List Parquet files containing every message so far exactly once. Later calls only add files."""

    @abstractmethod
    def scan(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic, using the source's partitioning."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the same messages as `scan`, partitioned for workloads that parse every message."""
        return self.scan(spark)

    def read_since(self, spark: SparkSession, start: datetime) -> DataFrame:
        """Read messages with a timestamp at or after `start`."""
        return self.read(spark).where(col("msg_ts") >= start)

    def read_between(
        self, spark: SparkSession, start: datetime, end: datetime
    ) -> DataFrame:
        """Read messages from `start` (inclusive) to `end` (exclusive)."""
        return self.read_since(spark, start).where(col("msg_ts") < end)

    def sample(self, spark: SparkSession, fraction: float) -> DataFrame:
        """Return a random sample of messages for planning how to distribute work."""
        return self.scan(spark).sample(fraction, seed=0)

    def bytes_per_batch(self, spark: SparkSession) -> int:
        return self.batch_bytes or BATCH_BYTES_PER_TASK * task_count(spark)

    def having(self, **overrides: object) -> Topic:
        """Return a copy of this topic with the given settings overridden."""
        return replace(self, **overrides)

    def with_default_limit(self, limit: int | None) -> Topic:
        """Return a copy that uses the job's `limit` unless `batch_limit` is already set."""
        return self.having(batch_limit=self.batch_limit or limit)
