import inspect

import pytest

from millrace import jobs
from millrace.addresses import read_table
from millrace.catalog import JOBS
from millrace.cli import build_parser, main
from millrace.queries.configured import EXAMPLES
from tests.topics import (
    change,
    append_to_topic,
    make_ordered_messages,
    make_list_payload,
    collect_sorted_rows,
)

pytestmark = pytest.mark.usefixtures("spark")


def command(*args: object) -> int:
    return main([str(arg) for arg in args])


def test_job_help_includes_docstring(capsys):
    parser = build_parser()
    for name, job in JOBS.items():
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args(["run", name, "--help"])
        assert (
            exc_info.value.code == 0 and inspect.getdoc(job) in capsys.readouterr().out
        )
        assert job.__module__.startswith(jobs.__name__)


def test_run_job_and_show_target_table(tmp_path, capsys):
    source = append_to_topic(
        tmp_path / "in",
        make_ordered_messages(
            *(change(None, {"id": "P1", "model": m}) for m in ("old", "new"))
        ),
    )
    path_args = (
        "--source",
        source.path,
        "--target",
        tmp_path / "devices",
        "--checkpoint",
        tmp_path / "checkpoint",
    )
    assert command("run", "replicate_changes", *path_args) == 0
    assert command("show", tmp_path / "devices") == 0
    output = capsys.readouterr().out
    assert "new" in output and "old" not in output


def test_settings_runs_valid_config_and_rejects_invalid_config(spark, tmp_path, capsys):
    append_to_topic(
        tmp_path / "reading_batches.parquet",
        make_ordered_messages(make_list_payload({"device_id": "P1"})),
    )
    invalid_config = tmp_path / "faulty.yaml"
    invalid_config.write_text("source: {}")
    path_args = (
        "--exports",
        tmp_path,
        "--warehouse",
        tmp_path / "tables",
        "--checkpoint",
        tmp_path / "checkpoints",
    )
    assert (
        command("settings", EXAMPLES / "readings.yaml", invalid_config, *path_args) == 1
    )
    assert capsys.readouterr().out.startswith(
        "readings: loaded\nfaulty: rejected (process is missing"
    )
    assert collect_sorted_rows(
        read_table(spark, str(tmp_path / "tables/readings/fleet.readings")), "id"
    ) == [("P1",)]


def test_example_configs_pass_validation(capsys):
    assert command("check", *sorted(EXAMPLES.glob("*.yaml"))) == 0
    assert "level:decimal(9,2)" in capsys.readouterr().out


def test_draft_infers_fields_and_preview_compares_configs(tmp_path, capsys):
    source = append_to_topic(
        tmp_path / "device_changes.parquet",
        make_ordered_messages(change(None, {"id": "P1", "battery_voltage": "12"})),
    )
    assert command("draft", source.path) == 0
    assert (
        "{name: battery_voltage, from_type: string, to_type: double}"
        in capsys.readouterr().out
    )
    assert (
        command(
            "preview",
            EXAMPLES / "devices.yaml",
            EXAMPLES / "devices_lenient.yaml",
            "--exports",
            tmp_path,
        )
        == 0
    )
    assert capsys.readouterr().out.split()[-5:] == [
        "battery_voltage",
        "0",
        "0",
        "0",
        "1",
    ]


def test_query_writes_result(spark, small_fleet, tmp_path):
    assert (
        command(
            "query",
            "partition_summary",
            "--exports",
            small_fleet,
            "--output",
            tmp_path / "summary",
        )
        == 0
    )
    assert (
        spark.read.parquet(str(tmp_path / "summary"))
        .select("source")
        .distinct()
        .count()
        == 6
    )


def test_missing_source_reports_single_line_error(tmp_path, capsys):
    path_args = (
        "--source",
        tmp_path / "absent",
        "--target",
        tmp_path / "out",
        "--checkpoint",
        tmp_path / "checkpoint",
    )
    assert command("run", "relay_topic", *path_args) == 1
    [line] = capsys.readouterr().err.splitlines()
    assert line.startswith("millrace: ") and "absent" in line
