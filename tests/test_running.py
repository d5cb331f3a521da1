"""Tests for stream startup, follow mode and supervision."""

import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from millrace.jobs import joins, loads, relays
from millrace.session import scratch_folder
from millrace.sinks import BatchSink, ParquetSink, Table
from millrace.streaming import Run, StreamFailed
from tests.topics import (
    START_TIME,
    append_to_topic,
    make_ordered_messages,
    make_list_payload,
    collect_sorted_rows,
)


class UnreachableSink(BatchSink):
    def append(self, df, batch):
        if not df.isEmpty():
            raise ConnectionError("no broker answers")


def wait_until(condition, timeout_seconds=120):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


def test_first_failure_stops_other_streams(spark, tmp_path):
    lists_topic = append_to_topic(
        tmp_path / "lists", make_ordered_messages(make_list_payload({"id": "P1"}))
    )
    status_topic = append_to_topic(
        tmp_path / "status", make_ordered_messages({"device_id": "P1"})
    )
    with pytest.raises(
        StreamFailed, match="pairs-topic failed: ConnectionError: no broker answers"
    ) as exc_info:
        with Run(
            spark, tmp_path / "checkpoint", follow=True, interval="1 second"
        ) as run:
            joins.join_status_side_by_side(
                run,
                lists_topic,
                status_topic,
                ParquetSink(spark, tmp_path / "table"),
                UnreachableSink(),
            )

    outcomes = {report.stream: report.outcome for report in exc_info.value.reports}
    assert outcomes.pop("pairs-topic") == "failed" and set(outcomes.values()) == {
        "stopped"
    }
    assert {"pairs", "pairs-table", "pairs-console"} <= set(
        outcomes
    ) and not spark.streams.active


def test_follow_mode_processes_new_messages(spark, tmp_path):
    target = Table(spark, tmp_path / "copy")
    with Run(spark, tmp_path / "checkpoint", follow=True, interval="1 second") as run:
        relays.relay_topic(
            run,
            append_to_topic(tmp_path / "in", make_ordered_messages("first")),
            target,
        )
        wait_until(target.exists)
        append_to_topic(tmp_path / "in", make_ordered_messages("second", first=1))
        wait_until(lambda: target.read().count() == 2)
        run.stop()
    assert collect_sorted_rows(target.read(), "value") == [(b"first",), (b"second",)]
    assert [report.outcome for report in run.reports] == ["stopped"]


def test_follow_mode_applies_batch_limit_to_each_backlog(spark, tmp_path):
    def append_and_stop():
        try:
            wait_until(lambda: target.current().number == 1)
            append_to_topic(tmp_path / "in", make_ordered_messages("third", first=2))
            wait_until(lambda: target.current().number == 2)
        finally:
            run.stop()

    target = Table(spark, tmp_path / "copy")
    with ThreadPoolExecutor(1) as pool, Run(
        spark, tmp_path / "checkpoint", follow=True
    ) as run:
        relays.relay_topic(
            run,
            append_to_topic(
                tmp_path / "in", make_ordered_messages("first", "second")
            ).having(batch_limit=1),
            target,
        )
        producer_future = pool.submit(append_and_stop)
    producer_future.result()
    assert collect_sorted_rows(target.read(), "value") == [
        (b"first",),
        (b"second",),
        (b"third",),
    ]


def test_two_streams_cannot_share_a_checkpoint(spark, tmp_path):
    source = append_to_topic(tmp_path / "in", make_ordered_messages("first"))
    with pytest.raises(ValueError, match="share a checkpoint"), Run(
        spark, tmp_path / "checkpoint"
    ) as run:
        for name in ("one", "two"):
            relays.relay_topic(run, source, ParquetSink(spark, tmp_path / name))
    assert not spark.streams.active


def test_run_restores_session_config(spark, tmp_path):
    original_conf = spark.conf.getAll
    with Run(spark, tmp_path / "checkpoint") as run:
        relays.relay_topic(
            run,
            append_to_topic(tmp_path / "in", make_ordered_messages("first")),
            ParquetSink(spark, tmp_path / "copy"),
        )
    assert spark.conf.getAll == original_conf


def test_loaded_timestamps_have_parquet_statistics_for_pushdown(spark, tmp_path):
    with Run(spark, tmp_path / "checkpoint") as run:
        loads.load_status_reports(
            run,
            append_to_topic(tmp_path / "in", make_ordered_messages({})),
            ParquetSink(spark, tmp_path / "table"),
        )
    [output_file] = (tmp_path / "table").glob("*.parquet")
    footer = pq.read_metadata(output_file)
    assert (
        footer.row_group(0).column(footer.schema.names.index("msg_ts")).statistics.min
        == START_TIME
    )


def test_decide_once_persists_value_in_checkpoint(spark, tmp_path):
    assert [
        Run(spark, tmp_path).decide_once("lanes", lambda: value) for value in (4, 9)
    ] == [4, 4]


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = scratch_folder(spark)
    second = scratch_folder(spark)
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))
