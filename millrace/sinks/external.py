"""Sinks for external systems: Kafka topics and Doris tables.

Delivery is at-least-once: neither can detect a replayed batch, so it may be written twice after a crash.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, expr, lit, struct
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DataType

from millrace.messages import LOG_ORDER
from millrace.operators.merging import DELETED, MergeRule
from millrace.sinks.sink import Batch, BatchSink, KeyedSink


@dataclass(frozen=True)
class KafkaSink(BatchSink):
    """A sink that publishes the `key` and `value` columns to Kafka; extra columns become record headers.

    If there is a `route` column, each row goes to the topic `<topic>.<route>`.
    """

    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def connector_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def records(self, df: DataFrame) -> DataFrame:
        """Convert the rows to the schema that Spark's Kafka connector expects."""
        topic = (
            concat(lit(f"{self.topic}."), "route")
            if "route" in df.columns
            else lit(self.topic)
        )
        headers = [
            struct(
                lit(name).alias("key"),
                col(name).cast("string").cast("binary").alias("value"),
            )
            for name in df.columns
            if name not in ("key", "value", "route")
        ]
        header_cols = [array(*headers).alias("headers")] if headers else []
        return df.select(topic.alias("topic"), "key", "value", *header_cols)

    def writer(self, df: DataFrame) -> DataStreamWriter:
        return (
            self.records(df)
            .writeStream.format("kafka")
            .options(**self.connector_options())
        )

    def append(self, df: DataFrame, batch: Batch) -> None:
        self.records(df).write.format("kafka").options(**self.connector_options()).mode(
            "append"
        ).save()


@dataclass(frozen=True)
class DorisTable(BatchSink, KeyedSink):
    """A Doris table, `database.table`, written by column name. The session needs the Doris connector.

    Doris replaces rows in batch arrival order unless the table has a sequence column. Set
    `sequence_column` to that LARGEINT column, and `upsert` populates it with each row's log order.
    """

    frontends: str
    table: str
    user: str = field(default="", repr=False)
    password: str = field(default="", repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    sequence_column: str = ""

    def connector_options(self) -> dict[str, str]:
        return {
            "doris.fenodes": self.frontends,
            "doris.table.identifier": self.table,
            "user": self.user,
            "password": self.password,
            **self.options,
        }

    def writer(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.format("doris").options(**self.connector_options())

    def append(self, df: DataFrame, batch: Batch) -> None:
        df.write.format("doris").options(**self.connector_options()).mode(
            "append"
        ).save()

    def upsert(self, df: DataFrame, rule: MergeRule, batch: Batch) -> None:
        """Upsert the batch's latest row per key into a unique-key table, replacing the stored row."""
        if rule.totals or len(rule.latest) != 1 or DELETED in df.columns:
            raise ValueError(
                f"{self.table} can only replace whole rows; this job needs a KeyedTable"
            )
        merged_df = rule.merge(df)
        if self.sequence_column:
            [version_col] = rule.latest
            merged_df = merged_df.withColumn(
                self.sequence_column,
                _to_sequence_number(version_col, df.schema[version_col].dataType),
            )
        self.append(rule.present(merged_df), batch)


def _to_sequence_number(version_col: str, version_type: DataType) -> Column:
    """Encode log order as one number: microseconds, then five digits for the partition and fifteen for the offset."""
    field_names = tuple(getattr(version_type, "names", ()))
    # All elements of a message arrive in the same batch, so their relative order is already resolved.
    if field_names == ("parent", "item_index"):
        return _to_sequence_number(
            f"{version_col}.parent", version_type["parent"].dataType
        )
    if field_names != LOG_ORDER:
        raise ValueError(
            "only rows that replace each other in log order can have a sequence column"
        )
    micros_expr = f"CAST(unix_micros({version_col}.msg_ts) AS decimal(18, 0))"
    sequence_expr = f"{micros_expr} * {10**20} + {version_col}.partition_no * {10**15}BD + {version_col}.msg_offset"
    return expr(f"CAST({sequence_expr} AS decimal(38, 0))")
