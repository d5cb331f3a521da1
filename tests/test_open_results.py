"""Check approximate and batch-dependent query results against exact values and invariants."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
import yaml

from millrace import fleet
from millrace.catalog import QUERIES
from millrace.queries import sql
from millrace.queries.workspace import Workspace
from millrace.streaming.supervision import iter_recent_progress
from tests.expected import select

TESTED_HERE = {
    "arrival_delay_percentiles",
    "compact_loaded_table",
    "daily_reporting_devices",
    "predict_next_day_fault",
    "profile_reading_columns",
    "run_configured_jobs",
    "stream_progress_log",
    "supervise_running_jobs",
    "throttled_catch_up",
}
TESTED_WITH_SETTINGS_TOOLS = {"infer_topic_fields"}


@pytest.fixture
def result(spark):
    return lambda name, data_dir: QUERIES[name](spark, data_dir).toArrow().to_pylist()


@pytest.fixture
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("data_dir", ["larger_fleet", "unruly_fleet"], indirect=True)
def test_arrival_delay_percentiles(result, data_dir):
    daily_delays = select(
        """SELECT msg_ts::DATE AS day, list((epoch_us(msg_ts) - epoch_us("timestamp")) / 1e6) AS delays
           FROM reports WHERE "timestamp" IS NOT NULL GROUP BY day""",
        data_dir,
    )
    actual = {
        row["load_day"]: row for row in result("arrival_delay_percentiles", data_dir)
    }
    assert len(actual) == len(daily_delays)
    for day in daily_delays:
        row, sorted_delays = actual[day["day"]], np.sort(day["delays"])
        assert (row["reports"], row["max_seconds"]) == (
            len(sorted_delays),
            sorted_delays[-1],
        )
        for percentile in (50, 95, 99):
            ranks = 1 + np.flatnonzero(sorted_delays == row[f"p{percentile}_seconds"])
            assert (
                np.abs(ranks - percentile / 100 * len(sorted_delays)).min()
                <= 0.002 * len(sorted_delays) + 1
            )


@pytest.mark.parametrize("data_dir", ["larger_fleet", "unruly_fleet"], indirect=True)
def test_daily_reporting_devices(result, data_dir):
    reports = select(
        "SELECT msg_ts::DATE AS day, device_id FROM reports WHERE device_id IS NOT NULL",
        data_dir,
    )
    actual = result("daily_reporting_devices", data_dir)
    assert {row["load_day"]: row["reports"] for row in actual} == Counter(
        report["day"] for report in reports
    )
    for row in actual:
        for column, days in (("devices", 1), ("devices_7d", 7)):
            cutoff = row["load_day"] - timedelta(days)
            assert is_close(
                row[column],
                len(
                    {
                        r["device_id"]
                        for r in reports
                        if cutoff < r["day"] <= row["load_day"]
                    }
                ),
            )


@pytest.mark.parametrize("data_dir", ["larger_fleet", "unruly_fleet"], indirect=True)
def test_profile_reading_columns(result, data_dir):
    actual = result("profile_reading_columns", data_dir)
    assert [row["column_name"] for row in actual] == list(fleet.READING.columns)
    for row in actual:
        column = f'"{row["column_name"]}"'
        max_bytes_expr = (
            "NULL"
            if row["column_name"] in ("timestamp", "battery_voltage")
            else f"max(strlen({column}))"
        )
        aggregates_sql = f"count(*) AS n, count({column}) AS filled, {max_bytes_expr} AS longest, count(DISTINCT {column}) AS kinds"
        [expected] = select(f"SELECT {aggregates_sql} FROM readings", data_dir)
        assert (row["row_count"], row["nulls"]) == (
            expected["n"],
            expected["n"] - expected["filled"],
        )
        assert row["max_bytes"] == expected["longest"] and is_close(
            row["distinct_values"], expected["kinds"]
        )


@pytest.mark.parametrize("data_dir", ["small_fleet", "unruly_fleet"], indirect=True)
def test_compact_loaded_table(result, data_dir):
    expected_sql = "SELECT msg_ts::DATE, count(*), count(DISTINCT device_id) FROM reports GROUP BY ALL"
    actual = result("compact_loaded_table", data_dir)
    assert {tuple(row.values())[:3] for row in actual} == {
        tuple(row.values()) for row in select(expected_sql, data_dir)
    }
    assert all(row["files_after"] == 1 < row["files_before"] for row in actual)


@pytest.mark.parametrize("data_dir", ["small_fleet", "unruly_fleet"], indirect=True)
def test_throttled_catch_up(result, data_dir):
    expected = select(
        "SELECT partition_no, msg_offset, coalesce(len(items), 0) FROM list_messages WHERE source = 'device_lists'",
        data_dir,
    )
    actual = result("throttled_catch_up", data_dir)
    assert sorted(tuple(row.values())[:3] for row in actual) == sorted(
        tuple(row.values()) for row in expected
    )


@pytest.mark.parametrize("data_dir", ["small_fleet", "unruly_fleet"], indirect=True)
def test_stream_progress_log(result, data_dir):
    log = pd.DataFrame(result("stream_progress_log", data_dir)).sort_values("batch_no")
    expected = select(
        """SELECT partition_no, count(*) AS messages, count(doc) AS readable, max(msg_offset) AS last_offset
           FROM flat_messages WHERE source = 'status_messages' GROUP BY ALL""",
        data_dir,
    )
    assert log.batch_no.nunique() >= 3 and (log.duration_ms > 0).all()
    for partition in expected:
        entries = log[log.partition_no == partition["partition_no"]]
        assert (entries.rows_read.sum(), entries.rows_written.sum()) == (
            partition["messages"],
            partition["readable"],
        )
        nonempty_batches = entries[entries.rows_read > 0]
        assert (
            nonempty_batches.last_offset + nonempty_batches.backlog
            == partition["last_offset"]
        ).all()
        assert entries.backlog.is_monotonic_decreasing and entries.backlog.iloc[-1] == 0


def test_single_interval_join_run_evicts_state_and_has_no_late_rows(
    result, small_fleet, monkeypatch
):
    runs, original_run = [], Workspace.run
    monkeypatch.setattr(
        Workspace,
        "run",
        lambda workspace: runs.append(original_run(workspace)) or runs[-1],
    )
    result("join_status_within_day", small_fleet)
    [stream], [report] = runs[0].streams.values(), runs[0].reports
    assert (
        sum(
            progress["stateOperators"][0]["numRowsRemoved"]
            for progress in iter_recent_progress(stream)
        )
        > 0
    )
    assert report.late_rows == 0


def test_supervise_running_jobs(result, small_fleet):
    [pairs] = select("SELECT count(*) AS n FROM pairs", small_fleet)
    actual = {
        row["stream"]: row for row in result("supervise_running_jobs", small_fleet)
    }
    assert {row["outcome"] for row in actual.values()} == {"finished"}
    assert [
        actual[f"pairs-{target}"]["last_batch_rows"]
        for target in ("table", "topic", "console")
    ] == [pairs["n"]] * 3


def test_run_configured_jobs(result, small_fleet):
    yaml_by_job = dict(
        zip(
            *pq.read_table(f"{small_fleet}/job_settings.parquet").to_pydict().values(),
            strict=True,
        )
    )
    actual = {
        row["job_name"]: row for row in result("run_configured_jobs", small_fleet)
    }
    loaded_jobs = {name for name, row in actual.items() if row["outcome"] == "loaded"}
    assert set(actual) == set(yaml_by_job)
    assert loaded_jobs == {
        "asset_register",
        "battery_log",
        "change_feed",
        "floor_plan",
        "gateway_sites",
        "shift_board",
    }
    for name, row in actual.items():
        if name in loaded_jobs:
            assert (row["sink_table"], row["problem"]) == (
                yaml.safe_load(yaml_by_job[name])["sink"]["table"],
                None,
            )
        else:
            assert [column for column, value in row.items() if value] == [
                "job_name",
                "outcome",
                "problem",
            ]

    sql_by_job = {
        "battery_log": 'count(*), count(id) + count("timestamp") + count(battery_voltage) FROM readings',
        "floor_plan": "count(*), count(id) + count(location) FROM announcements",
        "shift_board": """(SELECT count(*) FROM status_messages), count(device_id) + count("timestamp") + count(status)
                          FROM reports""",
    }
    for name, aggregates_sql in sql_by_job.items():
        [row] = select(f"SELECT {aggregates_sql}", small_fleet)
        assert (actual[name]["row_count"], actual[name]["filled_values"]) == tuple(
            row.values()
        )
    assert actual["battery_log"]["column_names"] == "unit,seen_at,volts"


def validate_predictions(run_query, data_dir) -> pd.DataFrame:
    """Validate prediction rows and labels, and return them joined with each device's cumulative fault count."""
    daily_faults_sql = """SELECT device_id, msg_ts::DATE AS load_day, count(*) FILTER (state = 'fault') AS faults
              FROM reports WHERE device_id IS NOT NULL GROUP BY ALL"""
    history = pd.DataFrame(select(daily_faults_sql, data_dir)).sort_values("load_day")
    history["faults_so_far"] = history.groupby("device_id").faults.cumsum()
    fault_days = {
        (row.device_id, row.load_day) for row in history.itertuples() if row.faults
    }
    held_out = history[
        (history.load_day >= date(2025, 3, 13))
        & (history.load_day < history.load_day.max())
    ]

    predictions = pd.DataFrame(run_query("predict_next_day_fault", data_dir))
    joined = held_out.merge(predictions, on=["device_id", "load_day"], validate="1:1")
    assert (
        len(joined) == len(held_out) == len(predictions)
        and joined.risk.between(0, 1).all()
    )
    assert list(joined.faulted) == [
        (r.device_id, r.load_day + timedelta(1)) in fault_days
        for r in joined.itertuples()
    ]
    return joined


def test_predict_next_day_fault_scores_expected_days_on_dirty_data(
    result, unruly_fleet
):
    assert validate_predictions(result, unruly_fleet).faulted.nunique() == 2


def test_predict_next_day_fault_on_held_out_days(result, larger_fleet):
    predictions = validate_predictions(result, larger_fleet)
    assert (
        area_under_curve(predictions.risk, predictions.faulted)
        >= area_under_curve(predictions.faults_so_far, predictions.faulted) - 0.03
    )
