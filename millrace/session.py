"""Spark session helpers for configuration, sizing and shared scratch space."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cache
from itertools import accumulate
from pathlib import Path
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.folders import Folder

# Unlike legacy INT96, this encoding is fast to write and has statistics that let timestamp filters skip data.
PARQUET_DEFAULTS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

_SETTINGS_LOCK = threading.RLock()


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a builder with the recommended settings for the jobs. Job results do not depend on them."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config(map=PARQUET_DEFAULTS)
        # Capturing the Python call site of each expression costs several JVM calls.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str], keep_choices: bool = False
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit.

    With `keep_choices`, values already set on the session are not overridden.
    """
    with _SETTINGS_LOCK:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                if previous_settings[key] is None or not keep_choices:
                    spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for settings that are not set on the session.

    Unlike `session_settings`, this does not block other threads, so one that exits earlier may unset a
    default. Use it for long-running work, and only for settings that do not affect results.
    """
    with _SETTINGS_LOCK:
        missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in missing_keys:
            spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            for key in missing_keys:
                spark.conf.unset(key)


def task_count(spark: SparkSession) -> int:
    """Return the post-shuffle task count: the configured shuffle partitions, but at least one per core.

    Spark's default of 200 only applies when dynamic allocation is enabled, as the cluster may still scale up.
    """
    dynamic_allocation = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false") == "true"
    )
    shuffle_partitions = spark.conf.get(
        "spark.sql.shuffle.partitions", "200" if dynamic_allocation else "1"
    )
    return max(int(shuffle_partitions), spark.sparkContext.defaultParallelism)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes; negative if auto-broadcast is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def can_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame read directly from files fits the broadcast threshold, based on file size.

    A DataFrame with no input files has an unknown size and returns False.
    """
    spark, files = df.sparkSession, df.inputFiles()
    threshold = get_broadcast_threshold(spark)
    running_totals = accumulate(Folder(spark, unquote(path)).size() for path in files)
    return bool(files) and all(total <= threshold for total in running_totals)


def scratch_folder(spark: SparkSession) -> str:
    """A fresh path under the shared folder that the cluster names in `spark.checkpoint.dir`.

    Only a local session may go without that setting; it gets a temporary folder, which ends with the process.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = Path(_get_local_temp_dir().name).as_uri()
    return f"{base_dir.rstrip('/')}/millrace-{uuid.uuid4().hex}"


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="millrace-", ignore_cleanup_errors=True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to shared scratch space and read them back.

    The result is cheap to scan repeatedly, has a known size and survives executor loss.
    """
    path = scratch_folder(rows.sparkSession)
    with session_defaults(rows.sparkSession, PARQUET_DEFAULTS):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few metadata rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
    return spark.createDataFrame(table, schema).coalesce(1)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame and unpersist it on exit. Lost cache blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
