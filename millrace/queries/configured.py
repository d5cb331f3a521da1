"""Queries for jobs defined in settings files."""

from __future__ import annotations

from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, count, lit

from millrace import fleet
from millrace.functions.literals import exact_column
from millrace.jobs.configured import (
    JobOutcome,
    SiteConfig,
    run_many_settings,
    run_settings_file,
)
from millrace.plans import compare_settings, infer_fields, load_settings
from millrace.queries.workspace import Workspace
from millrace.session import create_local_df

EXAMPLES = Path(__file__).parent.parent / "plans" / "examples"

_REPORT_SCHEMA = """
    job_name string, outcome string, sink_table string, column_names string,
    row_count long, filled_values long, problem string
"""


def load_readings_from_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of all readings, loaded by the steps and fields in `readings.yaml` alone."""
    return _run_example(spark, data_dir, "readings.yaml")


def replicate_changes_from_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's last after-image, replicated by `devices.yaml` alone.

    That file declares the voltage as a JSON number, so a quoted one loads as null.
    """
    return _run_example(spark, data_dir, "devices.yaml")


def flatten_nested_from_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per sensor, with members of its reading and its gateway, as `sensors.yaml` describes."""
    return _run_example(spark, data_dir, "sensors.yaml")


def derive_columns_from_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive cleaned ids and states for all status messages using the SQL in `device_states.yaml`."""
    return _run_example(spark, data_dir, "device_states.yaml")


def run_configured_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each settings file in the `job_settings` table and report its outcome and load statistics.

    All files are validated before any stream starts. Invalid ones are rejected with a reason, and
    valid ones run concurrently, each writing to its own table.
    """
    workspace = Workspace(spark, data_dir)
    yaml_by_job = dict(
        spark.read.parquet(f"{data_dir}/job_settings.parquet")
        .select("job_name", "settings_yaml")
        .collect()
    )
    site = SiteConfig(
        exports=data_dir,
        warehouse=workspace.path("warehouse"),
        topics=list(fleet.TOPIC_SCHEMAS),
    )
    results = run_many_settings(spark, yaml_by_job, workspace.path("checkpoints"), site)

    error_rows = [
        (result.name, result.outcome, None, None, None, None, result.problem)
        for result in results
        if not result.job
    ]
    errors_df = create_local_df(spark, error_rows, _REPORT_SCHEMA)
    return reduce(
        DataFrame.union,
        (_summarize_load(result) for result in results if result.job),
        errors_df,
    )


def infer_topic_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every field in the readings topic, at any depth, with its inferred type."""
    fields_df = infer_fields(Workspace(spark, data_dir).messages("reading_batches"))
    return fields_df.withColumn("path", array_join("path", "."))


def preview_settings_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the device replica would gain or lose, per column, by moving to `devices_lenient.yaml`."""
    current = load_settings(EXAMPLES / "devices.yaml")
    proposed = load_settings(EXAMPLES / "devices_lenient.yaml")
    return compare_settings(
        Workspace(spark, data_dir).messages("device_changes"), current, proposed
    )


def _summarize_load(result: JobOutcome) -> DataFrame:
    df = result.job.target.read()
    labels = (
        result.name,
        result.outcome,
        result.job.settings.sink.table,
        ",".join(df.columns),
    )
    non_null_count = sum(count(exact_column(name)) for name in df.columns)
    return df.agg(*map(lit, labels), count("*"), non_null_count, lit(None))


def _run_example(spark: SparkSession, data_dir: str, file_name: str) -> DataFrame:
    workspace = Workspace(spark, data_dir)
    with workspace.run() as run:
        target = run_settings_file(
            run,
            EXAMPLES / file_name,
            SiteConfig(exports=data_dir, warehouse=workspace.path("warehouse")),
        )
    return target.read()
