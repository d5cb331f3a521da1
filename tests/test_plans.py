"""Tests for the physical plan properties that determine query cost on large topics."""

import re

import pytest

from millrace import fleet
from millrace.plans import apply_steps, load_settings
from millrace.queries.configured import EXAMPLES
from millrace.reports import changes, devices, quality, topics
from millrace.sources import FileTopic, files
from tests.topics import at, append_to_topic, make_ordered_messages


@pytest.fixture
def scan(spark, small_fleet):
    return lambda name: FileTopic(f"{small_fleet}/{name}.parquet").scan(spark)


def plan_of(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def count_parsing_steps(rows) -> int:
    return sum("from_json" in step for step in re.split(r"\n *[+:]- ", plan_of(rows)))


@pytest.mark.parametrize(
    "reader",
    [fleet.status_reports, fleet.readings, fleet.device_images, fleet.device_events],
)
def test_filtered_load_parses_once_without_shuffle_or_python_udf(scan, reader):
    df = reader(scan("status_messages"))
    filtered_df = df.where(df[df.columns[-1]].isNotNull())
    assert count_parsing_steps(filtered_df) == 1
    assert not re.search("Exchange|Python", plan_of(filtered_df))


@pytest.mark.parametrize(
    "reader", [fleet.status_reports, fleet.readings, fleet.device_images]
)
def test_timestamp_filter_does_not_repeat_conversion(scan, reader):
    df = reader(scan("status_messages")).where("timestamp IS NOT NULL")
    assert plan_of(df).count("timestamp_seconds") == 1


@pytest.mark.parametrize("example", ["readings.yaml", "sensors.yaml", "devices.yaml"])
def test_configured_steps_parse_json_once(scan, example):
    assert (
        count_parsing_steps(
            apply_steps(scan("reading_batches"), load_settings(EXAMPLES / example))
        )
        == 1
    )


def test_prunes_unused_columns_and_json_fields(scan):
    plan = plan_of(
        devices.join_key_census(scan("device_lists"), scan("status_messages"))
    )
    assert set(re.findall(r"ReadSchema: (\S+)", plan)) == {"struct<msg_value:binary>"}
    assert "battery_voltage" not in plan
    assert "msg_value" not in plan_of(
        topics.hot_message_keys({"status": scan("status_messages")})
    )


def test_time_range_filter_is_pushed_down(spark, small_fleet):
    day_df = FileTopic(f"{small_fleet}/status_messages.parquet").read_between(
        spark, at(0), at(24)
    )
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(msg_ts",
        plan_of(fleet.status_reports(day_df)),
    )


def test_sampling_reads_subset_of_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "_LEAST_SAMPLED_FILES", 4)
    for file_index in range(20):
        topic = append_to_topic(
            tmp_path / "a topic",
            make_ordered_messages(*["text"] * 100, first=100 * file_index),
        )
    sample_df = topic.sample(spark, 0.1)
    assert len(sample_df.inputFiles()) == 4 and 150 < sample_df.count() < 250


def test_per_key_reports_partially_aggregate_before_single_shuffle(scan):
    reports = (
        changes.audit_replaced_rows(scan("device_changes")),
        quality.arrival_delay_percentiles(scan("status_messages")),
        quality.load_audit_daily({"reading_batches": scan("reading_batches")}),
    )
    for plan in map(plan_of, reports):
        [_, before_shuffle] = plan.split("Exchange")
        assert "partial_" in before_shuffle
