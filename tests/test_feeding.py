"""Test that exported topics are streamed completely, in order and in bounded batches. All messages are synthetic."""

import json
import os
import time
from datetime import timedelta

import pytest
from pyspark.sql import DataFrame

from millrace.jobs import alerts, joins, loads, relays
from millrace.sinks import Batch, BatchSink, KeyedTable
from millrace.streaming import StreamFailed
from millrace.streaming.supervision import iter_recent_progress
from tests.topics import (
    at,
    append_to_topic,
    make_ordered_messages,
    make_list_payload,
    make_message,
    collect_sorted_rows,
)


class BatchRecorder(BatchSink):
    """A sink that records each batch's values and fails once on batch number `failing`."""

    def __init__(self, failing: int | None = None):
        self.batches: list[list[int]] = []
        self.failing = failing

    def append(self, df: DataFrame, batch: Batch) -> None:
        if batch.number == self.failing:
            self.failing = None
            raise OSError("the connection broke")
        self.batches.append(
            sorted(int(value) for (value,) in collect_sorted_rows(df, "value"))
        )


def create_file_per_batch_topic(topic_dir, offsets):
    for offset in offsets:
        source = append_to_topic(
            topic_dir, make_ordered_messages(str(offset), first=offset)
        )
    return source.having(
        batch_bytes=max(path.stat().st_size for path in topic_dir.iterdir())
    )


def test_large_file_backlog_is_split_into_batches(run_job, tmp_path):
    run_job(
        relays.relay_topic,
        create_file_per_batch_topic(tmp_path / "in", range(3)),
        target := BatchRecorder(),
    )
    assert sorted(target.batches) == [[0], [1], [2]]


def test_out_of_order_files_do_not_cause_false_offset_gaps(run_job, tmp_path, table):
    run = run_job(
        loads.load_despite_lost_offsets,
        create_file_per_batch_topic(tmp_path / "in", (5, 0, 1)),
        table(),
        table("losses"),
    )
    assert run.reports[-1].last_batch == 2
    assert collect_sorted_rows(table("losses").read(), "first_lost", "last_lost") == [
        (2, 4)
    ]


def test_order_dependent_jobs_reject_max_files(run_job, tmp_path, table):
    source = append_to_topic(tmp_path / "in", make_ordered_messages("0")).having(
        max_files=1
    )
    with pytest.raises(ValueError, match="max_files cannot bound a batch"):
        run_job(loads.load_despite_lost_offsets, source, table(), table("losses"))
    with pytest.raises(ValueError, match="max_files cannot bound a batch"):
        run_job(joins.join_status_within, source, source, table())


@pytest.mark.parametrize("offset_order", [False, True])
def test_loads_new_file_with_old_modification_time(run_job, tmp_path, offset_order):
    source = append_to_topic(tmp_path / "in", make_ordered_messages("0")).having(
        offset_order=offset_order
    )
    target = BatchRecorder()
    run_job(relays.relay_topic, source, target)
    append_to_topic(tmp_path / "in", make_ordered_messages("1", first=1))
    os.utime(
        tmp_path / "in/0001.parquet",
        (0, time.time() - timedelta(days=8).total_seconds()),
    )
    run_job(relays.relay_topic, source, target)
    assert target.batches == [[0], [1]]


def test_backlog_after_small_initial_run_is_batched_and_resumes_after_failure(
    run_job, tmp_path
):
    topic_dir = tmp_path / "a topic"
    target = BatchRecorder(failing=2)
    run_job(
        relays.relay_topic,
        create_file_per_batch_topic(topic_dir, [0]).having(log_order=True),
        target,
    )
    source = create_file_per_batch_topic(topic_dir, (4, 2, 1, 3)).having(log_order=True)
    with pytest.raises(StreamFailed):
        run_job(relays.relay_topic, source, target)
    assert len(list(tmp_path.glob("checkpoint/**/[!.]*.parquet"))) == 1
    run_job(relays.relay_topic, source, target)
    assert target.batches == [[0], [1], [2], [3], [4]]
    plan = json.loads(max(tmp_path.glob("checkpoint/*/plans/[0-9]*.json")).read_text())
    assert list(plan["files"][0].values()) == [[3, 3], [1, 1], [0, 0], [2, 2]]


def test_rejects_enabling_batch_limit_on_existing_checkpoint(run_job, tmp_path, sink):
    source = append_to_topic(tmp_path / "in", make_ordered_messages("text"))
    run_job(relays.relay_topic, source, sink)
    with pytest.raises(ValueError, match="cannot be switched on or off"):
        run_job(relays.relay_topic, source.having(batch_limit=5), sink)


def test_interval_join_advances_both_topics_together_and_evicts_state_in_one_run(
    run_job, tmp_path, sink
):
    for day in (30, 0, 20, 10):
        list_topic = append_to_topic(
            tmp_path / "lists",
            [make_message(make_list_payload({"id": "P1"}), day, at(24 * day))],
        )
        status_topic = append_to_topic(
            tmp_path / "status",
            [
                make_message({"device_id": "P1"}, day + n, at(24 * day))
                for n in range(5)
            ],
        )
    max_file_bytes = max(
        path.stat().st_size for path in (tmp_path / "status").iterdir()
    )
    run = run_job(
        joins.join_status_within,
        list_topic,
        status_topic.having(batch_bytes=max_file_bytes),
        sink,
    )
    batches = list(iter_recent_progress(run.streams["timely-pairs"]))
    assert sink.read().count() == 20 and run.reports[0].late_rows == 0
    assert max(batch["sources"][0]["numInputRows"] for batch in batches) == 1
    assert sum(batch["stateOperators"][0]["numRowsRemoved"] for batch in batches) > 0


def test_alert_jobs_skip_old_state_partitions(run_job, spark, tmp_path, keyed):
    def ingest_days(*days):
        list_topic = append_to_topic(
            tmp_path / "lists",
            [
                make_message(make_list_payload({"id": "P2"}), day, at(24 * day))
                for day in days
            ],
        )
        status_topic = append_to_topic(
            tmp_path / "status",
            [make_message({"device_id": "P1"}, day, at(24 * day)) for day in days],
        )
        run_job(alerts.silent_device_alerts, status_topic, keyed)
        run_job(
            alerts.announcements_without_status,
            list_topic,
            status_topic,
            unmatched_table,
        )

    unmatched_table = KeyedTable(spark, tmp_path / "unanswered")
    ingest_days(0, 10, 20)
    # Corrupt the oldest partition's files so that any attempt to read them fails.
    for name in ("silent-devices", "unanswered"):
        oldest_partition = min(
            tmp_path.glob(f"checkpoint/{name}.data/*/period=*"),
            key=lambda path: int(path.name[7:]),
        )
        for path in oldest_partition.glob("*.parquet"):
            path.write_bytes(b"no longer Parquet")
    ingest_days(30)
    assert (keyed.read().count(), unmatched_table.read().count()) == (3, 3)
