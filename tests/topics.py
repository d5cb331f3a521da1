"""Helpers for building small test topics. All test messages are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from millrace.messages import MESSAGE_SCHEMA
from millrace.sources import FileTopic

START_TIME = datetime(2025, 3, 8, tzinfo=UTC)


def at(hours: float = 0, **timedelta_kwargs: float) -> datetime:
    return START_TIME + timedelta(hours=hours, **timedelta_kwargs)


def make_message(
    value: object,
    offset: int = 0,
    timestamp: datetime = START_TIME,
    partition: int = 0,
    key: object = None,
) -> dict:
    """Build a message. The value and key may be bytes, strings or JSON-serializable objects."""
    return {
        "msg_offset": offset,
        "partition_no": partition,
        "topic": "test",
        "msg_key": _to_bytes(key),
        "msg_value": _to_bytes(value),
        "msg_ts": timestamp,
        "ts_type": 1,
    }


def make_ordered_messages(*values: object, first: int = 0) -> list[dict]:
    """Build one message per value, with consecutive offsets and timestamps one second apart."""
    return [
        make_message(value, offset, at(seconds=offset))
        for offset, value in enumerate(values, first)
    ]


def make_list_payload(*elements: dict | None) -> dict:
    return {"payload": list(elements)}


def change(before: dict | None, after: dict | None) -> dict:
    return {"payload": {"before": before, "after": after}}


def create_messages_df(spark: SparkSession, messages: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(messages), MESSAGE_SCHEMA)


def append_to_topic(folder: Path, messages: Iterable[dict] | pa.Table) -> FileTopic:
    """Append the messages to the topic in `folder` as a single Parquet file."""
    folder.mkdir(parents=True, exist_ok=True)
    table = messages if isinstance(messages, pa.Table) else _to_arrow_table(messages)
    # Write to a hidden file and rename it, so a running stream never reads a partial file.
    file_name = f"{len(list(folder.iterdir())):04d}.parquet"
    pq.write_table(table, folder / f".{file_name}")
    (folder / f".{file_name}").rename(folder / file_name)
    return FileTopic(str(folder))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _to_arrow_table(messages: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(messages), to_arrow_schema(MESSAGE_SCHEMA))


def _to_bytes(value: object) -> bytes | None:
    if value is None or isinstance(value, bytes):
        return value
    return (value if isinstance(value, str) else json.dumps(value)).encode()
