"""Run jobs defined in settings files, individually or concurrently."""

from __future__ import annotations

import logging
import os
import re
from collections.abc import Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from millrace.folders import safe_folder_name
from millrace.operators.merging import MergeRule
from millrace.plans import (
    JobSettings,
    SettingsError,
    apply_steps,
    check_steps,
    load_settings,
    parse_settings,
)
from millrace.plans.settings import SinkSettings, SourceSettings
from millrace.session import PARQUET_DEFAULTS, session_defaults
from millrace.sinks import DorisTable, KeyedTable, ParquetSink
from millrace.sources import FileTopic, KafkaTopic, Topic
from millrace.streaming import Run, StreamFailed

logger = logging.getLogger(__name__)

Target = DorisTable | KeyedTable | ParquetSink


@dataclass(frozen=True)
class SiteConfig:
    """Deployment configuration that resolves the topics and tables named in job settings.

    Attributes:
        exports: A folder of `<topic>.parquet` to read instead of the brokers in the settings.
        warehouse: A folder for Parquet tables to write instead of the Doris cluster in the settings.
        topics: An allowlist of topics that jobs may read, or None to allow all topics.
    """

    exports: str | None = None
    warehouse: str | None = None
    topics: Collection[str] | None = None

    def source(self, source: SourceSettings) -> Topic:
        if self.topics is not None and source.topic not in self.topics:
            raise SettingsError(
                f"source has unknown topic '{source.topic}'; known are {', '.join(self.topics)}"
            )
        read_options = {
            "batch_limit": source.batch_limit,
            "fail_on_loss": source.fail_on_loss,
        }
        if self.exports:
            return FileTopic(
                f"{self.exports}/{safe_folder_name(source.topic)}.parquet",
                **read_options,
            )
        if not source.servers:
            raise SettingsError("source lacks bootstrapServers")
        return KafkaTopic(
            _expand_env_vars(source.servers),
            source.topic,
            _resolve_options(source.options),
            **read_options,
        )

    def target(
        self, spark: SparkSession, sink: SinkSettings, job_name: str = ""
    ) -> Target:
        """Return the sink's target table. In a warehouse, each named job gets its own folder."""
        if self.warehouse:
            path = "/".join(
                [
                    str(self.warehouse),
                    *(
                        safe_folder_name(name)
                        for name in (job_name, sink.table)
                        if name
                    ),
                ]
            )
            return KeyedTable(spark, path) if sink.key else ParquetSink(spark, path)
        if not sink.frontends:
            raise SettingsError("sink lacks feNodes")
        frontends, user, password = map(
            _expand_env_vars, (sink.frontends, sink.user, sink.password)
        )
        return DorisTable(
            frontends,
            sink.table,
            user,
            password,
            _resolve_options(sink.options),
            sink.sequence_column,
        )


@dataclass(frozen=True)
class ConfiguredJob:
    """Validated job settings with their resolved source and target."""

    settings: JobSettings
    source: Topic
    target: Target

    @classmethod
    def checked(
        cls,
        spark: SparkSession,
        settings: JobSettings,
        site: SiteConfig,
        name: str = "",
    ) -> ConfiguredJob:
        source = site.source(settings.source)
        check_steps(spark, settings)
        return cls(settings, source, site.target(spark, settings.sink, name))

    def start(self, run: Run) -> None:
        """Start the job's streaming query, using the target table name as the checkpoint name."""
        sink = self.settings.sink
        df = apply_steps(run.read(self.source), self.settings)
        if sink.key:
            run.upsert(df, MergeRule.replacing(df, sink.key), self.target, sink.table)
        else:
            run.append(df, self.target, sink.table)


@dataclass(frozen=True)
class JobOutcome:
    """The result of one configured job: 'loaded', 'rejected' during validation, or 'failed' at runtime."""

    name: str
    outcome: str
    problem: str | None = None
    job: ConfiguredJob | None = None


def run_settings_file(run: Run, path: str, site: SiteConfig = SiteConfig()) -> Target:
    """Validate a settings file, start the job it defines, and return the job's target."""
    job = ConfiguredJob.checked(run.spark, load_settings(path), site)
    job.start(run)
    return job.target


def run_many_settings(
    spark: SparkSession,
    texts: Mapping[str, str],
    checkpoint: str,
    site: SiteConfig = SiteConfig(),
    **run_options: object,
) -> list[JobOutcome]:
    """Validate the settings of all named jobs, then run the valid jobs concurrently.

    Each job has its own run and checkpoint, so one failure does not stop the other jobs.
    """
    outcomes: dict[str, JobOutcome] = {}
    jobs: dict[str, ConfiguredJob] = {}
    for name, text in texts.items():
        try:
            jobs[name] = ConfiguredJob.checked(spark, parse_settings(text), site, name)
        except SettingsError as error:
            outcomes[name] = JobOutcome(name, "rejected", str(error))

    runs = {
        name: Run(spark, f"{checkpoint}/{safe_folder_name(name)}", **run_options)
        for name in jobs
    }

    def await_job(name: str) -> JobOutcome:
        try:
            runs[name].wait()
        except StreamFailed as failure:
            return JobOutcome(name, "failed", failure.first.problem)
        except PySparkException as error:
            return JobOutcome(name, "failed", str(error).strip().splitlines()[0])
        return JobOutcome(name, "loaded", job=jobs[name])

    # Await each job in its own thread so that a failure is logged immediately, even if other jobs never terminate.
    with ThreadPoolExecutor(max(1, len(runs))) as pool, ExitStack() as cleanup:
        cleanup.enter_context(session_defaults(spark, PARQUET_DEFAULTS))
        for name, run in runs.items():
            cleanup.callback(run.stop)
            try:
                jobs[name].start(run)
            except (PySparkException, SettingsError, StreamFailed) as error:
                outcomes[name] = JobOutcome(
                    name, "failed", str(error).strip().splitlines()[0]
                )
        for outcome in outcomes.values():
            logger.warning("job %s did not start: %s", outcome.name, outcome.problem)
        started_names = [name for name in runs if name not in outcomes]
        outcomes.update(
            zip(started_names, pool.map(await_job, started_names), strict=True)
        )
    return [outcomes[name] for name in texts]


def _resolve_options(options: Mapping[str, str]) -> dict[str, str]:
    return {name: _expand_env_vars(value) for name, value in options.items()}


def _expand_env_vars(text: str) -> str:
    """Expand `${NAME}` placeholders from the environment, so credentials can stay out of settings files."""

    def resolve_placeholder(placeholder: re.Match) -> str:
        if placeholder[1] not in os.environ:
            raise SettingsError(f"the environment variable {placeholder[1]} is not set")
        return os.environ[placeholder[1]]

    return re.sub(r"\$\{(\w+)\}", resolve_placeholder, text)
