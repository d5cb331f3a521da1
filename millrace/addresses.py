"""Create sources and sinks from the address strings accepted on the command line.

    kafka://host:port,host:port/topic?kafka.security.protocol=SSL
    doris://host:port/database.table        credentials come from SINK_USER and SINK_PASSWORD
    /any/path or hdfs://... or s3a://...    Parquet files

Sources also accept `?batch_limit=N`, `?batch_bytes=N` and `?fail_on_loss=false`. File sources accept `?max_files=N`,
and Doris tables accept `?sequence_column=NAME`. A path with `?archive=true` is read as a raw archive.
"""

from __future__ import annotations

import os
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession

from millrace.sinks import (
    BatchSink,
    DorisTable,
    KafkaSink,
    KeyedSink,
    KeyedTable,
    ParquetSink,
    StreamSink,
    Table,
)
from millrace.sources import ArchivedTopic, FileTopic, KafkaTopic, Topic


def open_topic(address: str) -> Topic:
    location, options = _parse_address(address)
    fail_on_loss = options.pop("fail_on_loss", "true")
    if fail_on_loss not in ("true", "false"):
        raise ValueError("fail_on_loss must be true or false")
    read_options = {
        name: _pop_int_option(options, name) for name in ("batch_limit", "batch_bytes")
    }
    read_options["fail_on_loss"] = fail_on_loss == "true"
    url = urlsplit(location)
    if url.scheme == "kafka":
        return KafkaTopic(url.netloc, url.path.strip("/"), options, **read_options)
    if options.get("archive") == "true":
        del options["archive"]
        topic = ArchivedTopic(location, **read_options)
    else:
        topic = FileTopic(
            location, _pop_int_option(options, "max_files"), **read_options
        )
    _reject_unknown_options(options, location)
    return topic


def open_target(
    spark: SparkSession, address: str, kind: type = StreamSink
) -> StreamSink | KeyedSink:
    """Open the sink at `address`, which must be of type `kind`. Paths use the simplest compatible Parquet sink."""
    location, options = _parse_address(address)
    url = urlsplit(location)
    if url.scheme == "kafka":
        target = KafkaSink(url.netloc, url.path.strip("/"), options)
    elif url.scheme == "doris":
        credentials = (
            os.environ.get(name, "") for name in ("SINK_USER", "SINK_PASSWORD")
        )
        sequence_column = options.pop("sequence_column", "")
        target = DorisTable(
            url.netloc, url.path.strip("/"), *credentials, options, sequence_column
        )
    else:
        _reject_unknown_options(options, location)
        sink_cls = (
            KeyedTable
            if issubclass(kind, KeyedSink)
            else Table if issubclass(kind, BatchSink) else ParquetSink
        )
        target = sink_cls(spark, location)
    if not isinstance(target, kind):
        raise ValueError(
            f"{location} cannot serve as the {kind.__name__} that this job needs"
        )
    return target


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of a Parquet table written by a job, or read plain Parquet files."""
    table = Table(spark, path)
    if not table.exists():
        return spark.read.parquet(path)
    return KeyedTable(spark, path).read() if KeyedTable.keeps(table) else table.read()


def _parse_address(address: str) -> tuple[str, dict[str, str]]:
    location, _, query = address.partition("?")
    return location, dict(parse_qsl(query))


def _pop_int_option(options: dict[str, str], name: str) -> int | None:
    return int(options.pop(name)) if name in options else None


def _reject_unknown_options(options: dict[str, str], location: str) -> None:
    if options:
        raise ValueError(f"unknown options for {location}: {', '.join(options)}")
