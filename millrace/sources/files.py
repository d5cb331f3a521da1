"""Topics exported to Parquet: a single file, or a folder that may keep receiving new files."""

from __future__ import annotations

import math
import random
from dataclasses import dataclass
from typing import TYPE_CHECKING
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from millrace.folders import Folder
from millrace.messages import MESSAGE_SCHEMA, POSITION
from millrace.sources.topic import Topic

if TYPE_CHECKING:
    from millrace.streaming import Run

# Spark reads files in splits of at least 4 MiB, which is a lot of compressed JSON for one task.
_MIN_SPLIT_BYTES = 4 << 20
_PARSE_TASK_BYTES = 256 << 10
_LEAST_SAMPLED_FILES = 500
# By default Spark ignores files a week older than the newest, which can skip copies with preserved timestamps.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "1000000d"}


@dataclass(frozen=True)
class FileTopic(Topic):
    """A topic backed by Parquet files with the `MESSAGE_SCHEMA` columns.

    Files discovered together may be in any order; files that arrive later are assumed to hold later messages.
    Spark's file source limits a batch by whole files, using `max_files` if set and `batch_bytes` otherwise. It
    supports neither ordering nor a message limit, so a topic that needs either is batched by a `Feed`.
    """

    path: str
    max_files: int | None = None

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.max_files and self.needs_pacing:
            raise ValueError(
                f"this job reads {self.path} in order or by messages, for which max_files cannot bound a batch; "
                "set batch_bytes or batch_limit instead"
            )

    @property
    def identity(self) -> str:
        return str(self.path).rstrip("/")

    @property
    def needs_pacing(self) -> bool:
        return bool(self.batch_limit or self.offset_order or self.log_order)

    def with_default_limit(self, limit: int | None) -> Topic:
        return self if self.max_files else super().with_default_limit(limit)

    def stream(self, run: Run) -> DataFrame:
        options = {
            **UNLIMITED_FILE_AGE_OPTIONS,
            "ignoreMissingFiles": not self.fail_on_loss,
        }
        if self.max_files:
            options["maxFilesPerTrigger"] = self.max_files
        else:
            options["maxBytesPerTrigger"] = self.bytes_per_batch(run.spark)
        reader = run.spark.readStream.schema(MESSAGE_SCHEMA).options(**options)
        folder = Folder(run.spark, self.path)
        # The file source rejects a single file path, but accepts a glob that matches only that file.
        messages = reader.parquet(
            f"{folder.path[:-1]}[{folder.path[-1]}]"
            if folder.is_file()
            else folder.path
        )
        # In follow mode the topic is unbounded, so its initial size does not predict batch sizes.
        return messages if run.follow or self.as_stored else self._spread(messages)

    def files(self, run: Run) -> list[str]:
        return self._paths(run.spark)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._spread(self.scan(spark))

    def scan(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(str(self.path))

    def sample(self, spark: SparkSession, share: float) -> DataFrame:
        """Sample a fraction of the messages. If there are many files, read only a subset to avoid a full scan."""
        files = self._paths(spark)
        num_sampled_files = max(_LEAST_SAMPLED_FILES, math.ceil(share * len(files)))
        if num_sampled_files >= len(files):
            return super().sample(spark, share)
        subset_df = spark.read.schema(MESSAGE_SCHEMA).parquet(
            *random.Random(0).sample(files, num_sampled_files)
        )
        return subset_df.sample(share * len(files) / num_sampled_files, seed=0)

    def _paths(self, spark: SparkSession) -> list[str]:
        return sorted(map(unquote, self.scan(spark).inputFiles()))

    def _spread(self, messages: DataFrame) -> DataFrame:
        """Repartition a topic that is too small to give every core an input split. Larger topics are not shuffled."""
        spark = messages.sparkSession
        size_bytes = Folder(spark, self.path).size()
        num_partitions = min(
            spark.sparkContext.defaultParallelism, size_bytes // _PARSE_TASK_BYTES
        )
        return (
            messages.repartition(num_partitions, *POSITION)
            if num_partitions > math.ceil(size_bytes / _MIN_SPLIT_BYTES)
            else messages
        )
