"""Command-line interface. Job options are generated from function signatures, so the two stay in sync."""

from __future__ import annotations

import argparse
import inspect
import logging
import re
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date, timedelta
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from millrace.addresses import open_target, open_topic, read_table
from millrace.catalog import JOBS, QUERIES
from millrace.jobs.configured import SiteConfig, run_many_settings
from millrace.plans import (
    SettingsError,
    check_steps,
    compare_settings,
    draft_fields,
    load_settings,
)
from millrace.session import session_builder
from millrace.sinks import KeyedSink, StreamSink, Table
from millrace.sources import Topic
from millrace.streaming import Run, StreamFailed

_TIME_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def main(argv: Sequence[str] | None = None) -> int:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    spark = (
        session_builder(f"millrace {options.command}")
        .config("spark.ui.enabled", options.web_ui)
        .getOrCreate()
    )
    try:
        return options.action(spark, options) or 0
    except (ValueError, FileNotFoundError, AnalysisException, StreamFailed) as error:
        print(f"millrace: {str(error).splitlines()[0]}", file=sys.stderr)
        return 1


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="millrace", description="Move JSON message streams into tables and topics."
    )
    parser.add_argument(
        "--web-ui",
        action="store_true",
        help="serve Spark's web page while the command runs",
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, action: Callable) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    jobs = add_command("run", _run_job).add_subparsers(
        dest="job", metavar="JOB", required=True
    )
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        help_args = {"help": doc.splitlines()[0], "description": doc}
        _add_job_options(
            jobs.add_parser(
                name, formatter_class=argparse.RawDescriptionHelpFormatter, **help_args
            ),
            job,
        )

    settings = add_command("settings", _run_settings)
    settings.add_argument("files", nargs="+", type=Path)
    settings.add_argument(
        "--exports", help="read <topic>.parquet from this folder instead of the brokers"
    )
    settings.add_argument(
        "--warehouse", help="write Parquet tables under this folder instead of Doris"
    )
    _add_run_options(settings)

    add_command("check", _check_settings).add_argument("files", nargs="+", type=Path)

    draft = add_command("draft", _draft_fields)
    draft.add_argument("source", metavar="ADDRESS")
    draft.add_argument(
        "--least-share",
        type=float,
        default=0.01,
        help="leave out members that are filled less often",
    )

    preview = add_command("preview", _preview_settings)
    preview.add_argument("current", type=Path)
    preview.add_argument("proposed", type=Path)
    preview.add_argument(
        "--exports", help="read <topic>.parquet from this folder instead of the brokers"
    )

    query = add_command("query", _run_query)
    query.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="one of: %(choices)s"
    )
    query.add_argument(
        "--exports",
        required=True,
        help="the folder with one <name>.parquet per topic or table",
    )
    query.add_argument(
        "--output",
        help="a new folder for the result; without it the first rows are printed",
    )

    add_command("show", _show_table).add_argument("table")
    add_command("obsolete", _list_obsolete).add_argument("table")
    return parser


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one job with the given sources and targets."""
    job = JOBS[options.job]
    parameters = _parameters(job)
    arguments = {
        name: _resolve_argument(
            spark, parameter.annotation, getattr(options, name, None)
        )
        for name, parameter in parameters.items()
        if name != "run"
    }
    if "run" not in parameters:
        job(**arguments)
        return
    with Run(spark, options.checkpoint, **_run_options(options)) as run:
        job(run, **arguments)


def _run_settings(spark: SparkSession, options: argparse.Namespace) -> int:
    """Validate settings files, then run the valid ones concurrently."""
    settings_by_job = {
        path.stem: path.read_text(encoding="utf-8") for path in options.files
    }
    if len(settings_by_job) < len(options.files):
        raise ValueError(
            "jobs are named after their files, so no two files may have the same name"
        )
    site = SiteConfig(options.exports, options.warehouse)
    results = run_many_settings(
        spark, settings_by_job, options.checkpoint, site, **_run_options(options)
    )
    for result in results:
        print(
            f"{result.name}: {result.outcome}"
            + (f" ({result.problem})" if result.problem else "")
        )
    return int(any(result.problem for result in results))


def _check_settings(spark: SparkSession, options: argparse.Namespace) -> int:
    """Validate settings files without reading any data, and print their output schemas."""
    error_count = 0
    for path in options.files:
        try:
            print(f"{path}: {check_steps(spark, load_settings(path)).simpleString()}")
        except SettingsError as error:
            print(f"{path}: rejected ({error})")
            error_count += 1
    return int(error_count > 0)


def _draft_fields(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print a `fields` section inferred from a topic's messages."""
    print(
        draft_fields(open_topic(options.source).read(spark), options.least_share),
        end="",
    )


def _preview_settings(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show how a settings change would affect each output column, without writing any data."""
    current = load_settings(options.current)
    proposed = load_settings(options.proposed)
    diff_df = compare_settings(
        SiteConfig(options.exports).source(current.source).read(spark),
        current,
        proposed,
    )
    print(diff_df.toPandas().to_string(index=False))


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a job or report on a folder of exported topics and write or print the result."""
    result = QUERIES[options.name](spark, options.exports)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _show_table(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the first rows of a Parquet table written by a job."""
    read_table(spark, options.table).show()


def _list_obsolete(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the folders that a Parquet table no longer uses."""
    for path in Table(spark, options.table).obsolete_folders():
        print(path)


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    kwargs_by_type = {
        bool: {"action": "store_true"},
        int: {"type": int, "metavar": "N"},
        int | None: {"type": _parse_optional_int, "metavar": "N|none"},
        float: {"type": float, "metavar": "X"},
        date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
        timedelta: {"type": _parse_duration, "metavar": "N(s|m|h|d)"},
        str: {"metavar": "PATH"},
        Sequence[str]: {"nargs": "+", "metavar": "NAME"},
        Mapping[str, Topic]: {
            "nargs": "+",
            "type": _parse_named_address,
            "metavar": "NAME=ADDRESS",
        },
    }
    for name, parameter in _parameters(job).items():
        if parameter.annotation is Run:
            _add_run_options(parser)
        elif parameter.annotation is not SparkSession:
            optional = parameter.default is not parameter.empty
            kwargs = (
                {"default": parameter.default, "help": "default: %(default)s"}
                if optional
                else {"required": True}
            )
            type_kwargs = kwargs_by_type.get(
                parameter.annotation, {"metavar": "ADDRESS"}
            )
            parser.add_argument("--" + name.replace("_", "-"), **kwargs, **type_kwargs)


def _add_run_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint",
        required=True,
        metavar="PATH",
        help="where a restart continues from",
    )
    parser.add_argument(
        "--follow",
        action="store_true",
        help="keep running after the backlog is worked off",
    )
    parser.add_argument(
        "--interval",
        default="0 seconds",
        help="with --follow, the time between batches",
    )
    parser.add_argument(
        "--console", action="store_true", help="also print the first rows of each batch"
    )


def _run_options(options: argparse.Namespace) -> dict[str, object]:
    return {
        "follow": options.follow,
        "interval": options.interval,
        "console": options.console,
    }


def _parameters(job: Callable) -> Mapping[str, inspect.Parameter]:
    return inspect.signature(job, eval_str=True).parameters


def _resolve_argument(spark: SparkSession, param_type: object, value: object) -> object:
    """Convert a command-line value to a job argument of type `param_type`."""
    if param_type is SparkSession:
        return spark
    if param_type is Topic:
        return open_topic(value)
    if param_type == Mapping[str, Topic]:
        return {name: open_topic(address) for name, address in value}
    if param_type is DataFrame:
        return read_table(spark, value)
    if inspect.isclass(param_type) and issubclass(param_type, (StreamSink, KeyedSink)):
        return open_target(spark, value, param_type)
    return value


def _parse_optional_int(text: str) -> int | None:
    return None if text == "none" else int(text)


def _parse_duration(text: str) -> timedelta:
    match = re.fullmatch(r"(\d+)([smhd])", text)
    if not match:
        raise argparse.ArgumentTypeError("write a duration like 90s, 15m, 24h or 2d")
    return timedelta(**{_TIME_UNITS[match[2]]: int(match[1])})


def _parse_named_address(text: str) -> tuple[str, str]:
    name, _, address = text.partition("=")
    if not address:
        raise argparse.ArgumentTypeError("write NAME=ADDRESS")
    return name, address
