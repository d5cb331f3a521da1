"""Console output of each batch's row count and sample rows.

Spark's built-in console sink collects the whole batch to the driver before printing a few rows. This module
samples with a single-pass aggregation instead, so it needs no caching, second scan or second streaming query.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    left,
    lit,
    pmod,
    struct,
    to_json,
    when,
)

from millrace.sinks.sink import Batch, BatchSink

_TEXT, _DRAW = "_millrace_shown", "_millrace_draw"
_METRIC_PREFIX = "console:"
_MAX_DISPLAY_CHARS = 400


@dataclass(frozen=True)
class Console(BatchSink):
    """A sink that prints each batch's row count and up to `shown_rows` sample rows."""

    title: str = "rows"
    shown_rows: int = 10

    def append(self, df: DataFrame, batch: Batch) -> None:
        _print_batch_sample(
            self.title,
            batch.number,
            _with_text_and_hash(df)
            .agg(*_build_sample_aggregates(self.shown_rows))
            .first()
            .asDict(),
        )


def with_console_metrics(df: DataFrame, title: str, sample_size: int = 10) -> DataFrame:
    """Attach the observed metrics that `print_console_metrics` prints, leaving the stream's rows unchanged."""
    return (
        _with_text_and_hash(df)
        .observe(_METRIC_PREFIX + title, *_build_sample_aggregates(sample_size))
        .drop(_TEXT, _DRAW)
    )


def print_console_metrics(
    batch_id: int, observed_metrics: Mapping[str, Mapping]
) -> None:
    for name, metrics in observed_metrics.items():
        if name.startswith(_METRIC_PREFIX):
            _print_batch_sample(name.removeprefix(_METRIC_PREFIX), batch_id, metrics)


def _with_text_and_hash(df: DataFrame) -> DataFrame:
    text = left(to_json(struct("*"), {"timeZone": "UTC"}), lit(_MAX_DISPLAY_CHARS))
    return df.withColumn(_TEXT, text).withColumn(_DRAW, F.hash(_TEXT))


def _build_sample_aggregates(sample_size: int) -> list[Column]:
    """Build aggregates for the row count and the first row of each hash bucket."""
    buckets = (
        when(pmod(_DRAW, lit(sample_size)) == n, col(_TEXT)) for n in range(sample_size)
    )
    return [
        count("*").alias("rows"),
        *(first(bucket, True).alias(f"row_{n}") for n, bucket in enumerate(buckets)),
    ]


def _print_batch_sample(title: str, batch_id: int, metrics: Mapping) -> None:
    sample_rows = (text for name, text in metrics.items() if name != "rows" and text)
    print(
        f"{title}, batch {batch_id}: {metrics['rows']} rows",
        *sample_rows,
        sep="\n  ",
        flush=True,
    )
