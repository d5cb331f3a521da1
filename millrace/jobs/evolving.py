"""Streaming loads with schema evolution, adding columns and tables as messages arrive."""

from __future__ import annotations

import hashlib
import re
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    inline,
    lit,
    map_keys,
    struct,
    try_element_at,
)
from pyspark.sql.types import MapType, StringType

from millrace import fleet
from millrace.folders import Folder
from millrace.functions.json_text import distinct_entries
from millrace.messages import LOG_ORDER, MESSAGE_SCHEMA, POSITION
from millrace.operators.envelopes import (
    parse_change_images,
    to_key_events,
    with_parsed_json,
)
from millrace.operators.merging import DELETED, MergeRule, select_with_version
from millrace.schema import Leaf
from millrace.session import cached
from millrace.sinks import Batch, BatchSink, KeyedTable, Table
from millrace.sources import Topic
from millrace.streaming import Run

_ORIGIN = (Leaf("db", alias="source_db"), Leaf("table", alias="source_table"))
_HAS_ORIGIN = "source_db IS NOT NULL AND source_table IS NOT NULL"
_MAX_CONCURRENT_TABLES = 8


def evolve_target_schema(
    run: Run, source: Topic, target: Table, max_columns: int = 2000
) -> None:
    """Load registrations, adding a string column for each JSON field the first time it has a non-null value.

    Existing files are not rewritten and return null for new columns. The commit that adds a column also records its
    source field. If producers use data as field names, the job fails beyond `max_columns` instead of dropping data.
    """
    declared_mapping = {name: name for name in fleet.REGISTRATION.columns}

    def append_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            batch_fields = (
                batch_df.select(explode(map_keys("members")))
                .distinct()
                .limit(max_columns + 1)
                .collect()
            )
            column_mapping = target.current().properties.get(
                "members", declared_mapping
            )
            column_mapping = column_mapping | {
                name: _to_storage_name(name)
                for (name,) in sorted(batch_fields)
                if name not in column_mapping
            }
            if len(column_mapping) > max_columns:
                raise ValueError(
                    f"the table would have more than max_columns={max_columns} members"
                )
            field_columns = (
                try_element_at("members", lit(name)).alias(column)
                for name, column in column_mapping.items()
            )
            target.write(
                batch_df.select(*POSITION, *field_columns),
                batch,
                members=column_mapping,
            )

    parsed_df = with_parsed_json(
        run.read(source), MapType(StringType(), StringType())
    ).where("document IS NOT NULL")
    non_null_fields_expr = f"map_from_entries(filter({distinct_entries('document')}, entry -> entry.value IS NOT NULL)) AS members"
    run.each_batch(
        parsed_df.selectExpr(*POSITION, non_null_fields_expr),
        append_batch,
        "evolving-registrations",
    )


def unpivot_members(table: Table) -> DataFrame:
    """Unpivot an evolved table's non-null values to position, `member` (source field name), `value` and an `added` flag."""
    field_structs = (
        struct(lit(field_name).alias("member"), col(column).alias("value"))
        for field_name, column in table.current().properties["members"].items()
    )
    unpivoted_df = (
        table.read()
        .select(*POSITION, inline(array(*field_structs)))
        .dropna(subset="value")
    )
    return unpivoted_df.withColumn(
        "added", ~col("member").isin(*fleet.REGISTRATION.columns)
    )


def sync_captured_tables(
    run: Run,
    source: Topic,
    warehouse: str,
    quarantine: BatchSink,
    max_tables: int = 1000,
) -> None:
    """Replicate each source table in a shared CDC topic to its own keyed table under `warehouse`.

    A table is created when its first change arrives. Changes missing a source database or table are written
    to `quarantine` unmodified. The job fails if a batch references more than `max_tables` tables.
    """

    def process_batch(changes: DataFrame, batch: Batch) -> None:
        versions = _build_origin_versions(changes)

        def upsert_table(origin: Row) -> None:
            table_versions = versions.where(
                (col("source_db") == origin[0]) & (col("source_table") == origin[1])
            )
            open_captured_table(run.spark, warehouse, *origin).upsert(
                table_versions, MergeRule.replacing(table_versions, ["id"]), batch
            )

        with cached(changes), ThreadPoolExecutor(_MAX_CONCURRENT_TABLES) as pool:
            origins = (
                changes.where(_HAS_ORIGIN)
                .select("source_db", "source_table")
                .distinct()
            )
            origins = origins.limit(max_tables + 1).collect()
            if len(origins) > max_tables:
                raise ValueError(
                    f"a batch names more than max_tables={max_tables} tables"
                )
            quarantine.append(
                changes.where("sent IS NOT NULL").select(*POSITION, "msg_ts", "sent.*"),
                batch,
            )
            list(
                pool.map(
                    inheritable_thread_target(changes.sparkSession)(upsert_table),
                    origins,
                )
            )

    run.each_batch(
        _parse_changes_with_origin(run.read(source)), process_batch, "captured-tables"
    )


def open_captured_table(
    spark: SparkSession, warehouse: str, source_db: str, source_table: str
) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{warehouse}/{_to_storage_name(source_db)}.{_to_storage_name(source_table)}",
    )


def read_captured_rows(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the current rows of all tables replicated by `sync_captured_tables`."""
    folder = Folder(spark, warehouse)
    tables = (KeyedTable(spark, folder.child(name)) for name in folder.names())
    empty_versions = _build_origin_versions(
        _parse_changes_with_origin(spark.createDataFrame([], MESSAGE_SCHEMA))
    ).limit(0)
    empty_df = MergeRule.replacing(empty_versions, ["id"]).present(empty_versions)
    return reduce(
        DataFrame.union,
        (table.read() for table in tables if table.parts.exists()),
        empty_df,
    )


def _parse_changes_with_origin(messages: DataFrame) -> DataFrame:
    """Parse CDC events. Only those missing a source database or table retain their raw key and value in `sent`."""
    changes = parse_change_images(
        messages.withColumn("sent", struct("msg_key", "msg_value")),
        fleet.DEVICE.leaves,
        _ORIGIN,
    )
    changes = changes.where("before IS NOT NULL OR after IS NOT NULL")
    return changes.withColumn("sent", expr(f"if({_HAS_ORIGIN}, NULL, sent)"))


def _build_origin_versions(changes: DataFrame) -> DataFrame:
    keys = ("source_db", "source_table", "id")
    values = (f"after.{name}" for name in fleet.DEVICE_VALUES)
    events = to_key_events(changes, "id").selectExpr(
        *keys, *LOG_ORDER, *values, f"after IS NULL AS {DELETED}"
    )
    return select_with_version(
        events, [*keys, *fleet.DEVICE_VALUES, DELETED], LOG_ORDER
    )


def _to_storage_name(name: str) -> str:
    """Return a short, sanitized column or folder name that stays unique on case-insensitive systems."""
    if (
        re.fullmatch("[a-z][a-z0-9_]{0,59}", name)
        and "__" not in name
        and name not in (*POSITION, "millrace_write")
    ):
        return name
    return f"x_{re.sub('[^a-z0-9]+', '_', name.lower())[:40]}__{hashlib.sha256(name.encode()).hexdigest()[:16]}"
