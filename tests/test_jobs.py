"""Job tests on small synthetic topics, covering edge cases and failure handling."""

import json
from collections import Counter

import pytest
from pyspark.sql import DataFrame

from millrace import fleet
from millrace.jobs import (
    alerts,
    fault_risk,
    history,
    joins,
    loads,
    maintenance,
    quarantine,
    relays,
    replication,
    upserts,
)
from millrace.operators.merging import MergeRule
from millrace.reports.topics import find_cross_partition_keys, verify_archive
from millrace.session import create_local_df
from millrace.sinks import Batch, KeyedTable, Table
from millrace.sources import FileTopic
from millrace.streaming import StreamFailed
from millrace.streaming.supervision import iter_recent_progress
from tests.expected import assert_matches_sql
from tests.plans import executed_plans
from tests.topics import (
    create_messages_df,
    at,
    change,
    append_to_topic,
    make_ordered_messages,
    make_list_payload,
    make_message,
    collect_sorted_rows,
)

PRESS_DEVICE = {
    "device_name": "Press 4",
    "manufacturer": "Aldrin",
    "model": "P-4",
    "description": "Old",
    "location": "Hall",
}


def report(device_id, status="running", timestamp=None):
    return {"device_id": device_id, "timestamp": timestamp, "status": status}


def count_lists_per_batch(run):
    [stream] = run.streams.values()
    return [
        count
        for progress in iter_recent_progress(stream)
        if (count := progress["sources"][0]["numInputRows"])
    ][::-1]


class FailOnceAfterWriteSink(Table):
    failed = False

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        super().append(df, batch)
        if not self.failed:
            self.failed = True
            raise OSError("the connection broke")


def test_load_readings_writes_typed_rows_and_prints_to_console(
    run_job, tmp_path, sink, capsys
):
    reading = {
        "device_id": "P1",
        **PRESS_DEVICE,
        "timestamp": "2025-03-08T10:00:00Z",
        "battery_voltage": "12.5",
    }
    run_job(
        loads.load_readings,
        append_to_topic(
            tmp_path / "in", make_ordered_messages(make_list_payload(reading, None))
        ),
        sink,
        console=True,
    )
    assert collect_sorted_rows(sink.read()) == [
        (None,) * 8,
        ("P1", "Press 4", at(10), "Aldrin", "P-4", "Old", "Hall", 12.5),
    ]
    assert "readings, batch 0: 2 rows" in capsys.readouterr().out


def test_restart_reads_only_new_messages(run_job, tmp_path, sink):
    for run_no, device_ids in enumerate((["a", "b"], ["c"], []), start=1):
        messages = make_ordered_messages(
            *(make_list_payload({"device_id": device_id}) for device_id in device_ids),
            first=10 * run_no,
        )
        run_job(
            loads.load_readings,
            append_to_topic(tmp_path / "in", messages),
            sink,
            run_no=run_no,
        )
    assert collect_sorted_rows(sink.read(), "id", "run_no") == [
        ("a", 1),
        ("b", 1),
        ("c", 2),
    ]


def test_relay_preserves_key_and_value_bytes(run_job, tmp_path, sink):
    records = [
        (None, None),
        (b"", b""),
        (b"\xff\x00", b"caf\xe9"),
        (b"\xff\x00", b"caf\xe9"),
    ]
    source = append_to_topic(
        tmp_path / "in",
        [make_message(value, n, key=key) for n, (key, value) in enumerate(records)],
    )
    run_job(relays.relay_topic, source, sink)
    assert collect_sorted_rows(sink.read()) == records


def test_join_publishes_matches_regardless_of_arrival_order(run_job, tmp_path, sink):
    def append_and_run(device, status_report, offset):
        lists = append_to_topic(
            tmp_path / "lists",
            make_ordered_messages(make_list_payload(device), first=offset),
        )
        run_job(
            joins.join_status_to_topic,
            lists,
            append_to_topic(
                tmp_path / "status", make_ordered_messages(status_report, first=offset)
            ),
            sink,
        )

    append_and_run(
        {"id": "P1", **PRESS_DEVICE, "battery_voltage": "12"},
        report("7", 'say "é"\n'),
        0,
    )
    append_and_run(
        {"id": 7, "battery_voltage": "NaN"},
        report("P1", timestamp="2025-03-08T10:05:00.123999Z"),
        1,
    )
    device_fields = json.dumps(PRESS_DEVICE, separators=(",", ":"))[1:-1]
    remaining_fields = '"battery_voltage":12.0,"timestamp":"2025-03-08T10:05:00.123Z","status":"running"'
    assert collect_sorted_rows(sink.read()) == [
        ("7", r'{"id":"7","battery_voltage":"NaN","status":"say \"é\"\n"}'),
        ("P1", f'{{"id":"P1",{device_fields},{remaining_fields}}}'),
    ]


def test_join_defaults_to_1000_lists_per_batch(run_job, tmp_path, sink):
    lists = append_to_topic(
        tmp_path / "lists",
        make_ordered_messages(
            *(make_list_payload({"id": n % 500}) for n in range(1200))
        ),
    )
    status = append_to_topic(
        tmp_path / "status", make_ordered_messages(report("7"), report("499"))
    )
    run = run_job(joins.join_status_to_table, lists, status, sink)
    assert count_lists_per_batch(run) == [1000, 200]
    assert Counter(collect_sorted_rows(sink.read(), "id")) == {("7",): 3, ("499",): 2}


@pytest.mark.parametrize(
    "job", [joins.join_status_to_table, joins.join_status_to_topic]
)
def test_join_respects_source_batch_limit(run_job, tmp_path, sink, job):
    lists = append_to_topic(
        tmp_path / "lists",
        make_ordered_messages(*[make_list_payload({"id": "P1"})] * 14),
    ).having(batch_limit=10)
    run = run_job(
        job,
        lists,
        append_to_topic(tmp_path / "status", make_ordered_messages(report("P1"))),
        sink,
    )
    assert count_lists_per_batch(run) == [10, 4] and sink.read().count() == 14


def test_join_console_output_adds_no_stream_or_state_store(
    run_job, tmp_path, sink, capsys
):
    lists = append_to_topic(
        tmp_path / "lists", make_ordered_messages(make_list_payload({"id": "P1"}))
    )
    status = append_to_topic(
        tmp_path / "status", make_ordered_messages(report("P1"), report("P2"))
    )
    run = run_job(joins.join_status_to_table, lists, status, sink, console=True)
    assert (
        list(run.streams) == ["pairs-table"]
        and len(list(tmp_path.glob("checkpoint/*/state"))) == 1
    )
    output = capsys.readouterr().out
    assert 'pairs-table, batch 0: 1 rows\n  {"id":"P1","status":"running"}' in output
    assert "status-reports, batch 0: 2 rows" in output


def test_join_started_on_empty_topics_salts_new_hot_key(run_job, spark, tmp_path, sink):
    for device_lists, status_reports in (
        ([], []),
        ([make_list_payload({"id": "P1"})], [report("P1")] * 400),
    ):
        topics = append_to_topic(
            tmp_path / "lists", make_ordered_messages(*device_lists)
        ), append_to_topic(tmp_path / "status", make_ordered_messages(*status_reports))
        run_job(joins.join_status_to_table, *topics, sink, list_limit=None)
    state_df = (
        spark.read.format("statestore")
        .option("joinSide", "right")
        .load(str(tmp_path / "checkpoint/pairs-table"))
    )
    assert (
        sink.read().count() == 400
        and state_df.select("partition_id").distinct().count() > 1
    )


def test_interval_join_has_inclusive_bounds_and_evicts_state(
    run_job, spark, tmp_path, sink
):
    def append_and_run(hour, *report_times):
        lists = append_to_topic(
            tmp_path / "lists",
            [make_message(make_list_payload({"id": "P1"}), hour, at(hour))],
        )
        status = append_to_topic(
            tmp_path / "status",
            [
                make_message(report("P1"), hour + n, t)
                for n, t in enumerate(report_times)
            ],
        )
        return run_job(joins.join_status_within, lists, status, sink).reports[0]

    # The session time zone has a DST transition within this 24-hour interval.
    append_and_run(10, at(10, microseconds=-1), at(10), at(34), at(34, microseconds=1))
    assert collect_sorted_rows(sink.read(), "reported_at") == [(at(10),), (at(34),)]
    append_and_run(500, at(500))
    append_and_run(900, at(900))
    state_df = (
        spark.read.format("statestore")
        .option("joinSide", "right")
        .load(str(tmp_path / "checkpoint/timely-pairs"))
    )
    assert collect_sorted_rows(state_df, "value.reported_at") == [
        (at(500),),
        (at(900),),
    ]
    assert append_and_run(901, at(11)).late_rows == 1


def test_fan_out_replay_is_idempotent_for_both_sinks(run_job, spark, tmp_path, table):
    lists = append_to_topic(
        tmp_path / "lists",
        make_ordered_messages(make_list_payload({"id": "P1"}, {"id": "P1"})),
    )
    status = append_to_topic(
        tmp_path / "status",
        make_ordered_messages(report("P1"), report("P1"), report("P1"), report("p1")),
    )
    table_sink = table()
    topic_sink = FailOnceAfterWriteSink(spark, tmp_path / "topic")
    with pytest.raises(StreamFailed, match="the connection broke"):
        run_job(
            joins.fan_out_joined_status,
            lists,
            status,
            table_sink,
            topic_sink,
            list_limit=None,
        )
    run_job(
        joins.fan_out_joined_status,
        lists,
        status,
        table_sink,
        topic_sink,
        list_limit=None,
    )
    assert (table_sink.read().count(), topic_sink.read().count()) == (6, 6)

    # Rows from the replayed batch remain in the join state and match later records.
    append_to_topic(tmp_path / "status", make_ordered_messages(report("P1"), first=4))
    run_job(
        joins.fan_out_joined_status,
        lists,
        status,
        table_sink,
        topic_sink,
        list_limit=None,
    )
    assert (table_sink.read().count(), topic_sink.read().count()) == (8, 8)


def test_batch_replay_does_not_double_count_registrations(
    run_job, tmp_path, keyed, monkeypatch
):
    def upsert_then_fail(df: DataFrame, rule: MergeRule, batch: Batch) -> None:
        KeyedTable.upsert(keyed, df, rule, batch)
        raise OSError("the connection broke")

    source = append_to_topic(
        tmp_path / "in",
        make_ordered_messages(
            {"device_id": "", "model": "old"}, {"device_id": ""}, "broken", {}
        ),
    )
    with monkeypatch.context() as patch, pytest.raises(StreamFailed):
        patch.setattr(keyed, "upsert", upsert_then_fail)
        run_job(upserts.upsert_registrations, source, keyed)
    run_job(upserts.upsert_registrations, source, keyed)
    assert collect_sorted_rows(
        keyed.read(), "device_id", "model", "msg_offset", "registrations"
    ) == [("", None, 1, 2)]


def test_batch_replay_does_not_duplicate_voltage_alerts(run_job, spark, tmp_path):
    def make_readings(*voltages, first):
        return make_ordered_messages(
            *(
                make_list_payload({"device_id": "P1", "battery_voltage": v})
                for v in voltages
            ),
            first=first,
        )

    target = FailOnceAfterWriteSink(spark, tmp_path / "alerts")
    with pytest.raises(StreamFailed):
        run_job(
            alerts.low_voltage_alerts,
            append_to_topic(tmp_path / "in", make_readings(11.5, 11.4, 11.9, first=0)),
            target,
        )
    run_job(
        alerts.low_voltage_alerts,
        append_to_topic(tmp_path / "in", make_readings(11.0, "NaN", 12.0, 0, first=3)),
        target,
    )
    assert [
        (key, json.loads(value)["msg_offset"])
        for key, value in collect_sorted_rows(target.read())
    ] == [("P1", 1), ("P1", 6)]


def test_snapshot_merge_applies_key_changes_deletes_and_reinserts(
    run_job, spark, tmp_path, keyed
):
    attribute_columns = (
        "device_name manufacturer model description device_location".split()
    )
    snapshot = create_local_df(
        spark, [("kept",), ("renamed",), ("deleted",), ("returns",)], "id string"
    ).selectExpr(
        "id",
        "timestamp(NULL) AS device_ts",
        "12.0D AS battery_voltage",
        *(f"'old' AS {name}" for name in attribute_columns),
    )
    changes = make_ordered_messages(
        change({"id": "renamed"}, {"id": "new", "model": "P-5"}),
        change({"id": "deleted"}, None),
        None,
        change({"id": "returns"}, None),
        change({"id": "unknown"}, None),
        change(None, {"id": "returns"}),
    )
    for batch in (changes[:4], changes[4:]):
        run_job(
            replication.merge_changes_into_snapshot,
            snapshot,
            append_to_topic(tmp_path / "in", batch),
            keyed,
        )
    assert collect_sorted_rows(keyed.read(), "id", "model") == [
        ("kept", "old"),
        ("new", "P-5"),
        ("returns", None),
    ]


def test_applying_net_changes_matches_full_changelog_replay(
    run_job, spark, small_fleet, tmp_path, table, keyed
):
    snapshot = spark.read.parquet(f"{small_fleet}/device_snapshot.parquet")
    history.publish_net_changes(
        spark, snapshot, FileTopic(f"{small_fleet}/device_changes.parquet"), table()
    )
    records = collect_sorted_rows(table().read())
    assert len(dict(records)) == len(records)

    source = append_to_topic(
        tmp_path / "in", make_ordered_messages(*dict(records).values())
    )
    run_job(replication.merge_changes_into_snapshot, snapshot, source, keyed)
    assert_matches_sql(keyed.read(), "merge_changes_into_snapshot", small_fleet)


def test_rollup_keeps_precision_after_extreme_voltage_is_replaced(
    run_job, spark, tmp_path, table
):
    empty_snapshot = fleet.device_images(create_messages_df(spark, []))
    for first_offset, voltages in (
        (0, {"P1": 1e300, "P2": 12.0, "P3": "NaN"}),
        (3, {"P1": 11.0}),
    ):
        changes = make_ordered_messages(
            *(
                change(None, {"id": i, "battery_voltage": v})
                for i, v in voltages.items()
            ),
            first=first_offset,
        )
        run_job(
            replication.fleet_rollup,
            empty_snapshot,
            append_to_topic(tmp_path / "in", changes),
            table(),
        )
    assert set(collect_sorted_rows(table().read(), "devices", "mean_voltage")) == {
        (3, 11.5)
    }


def test_dedup_drops_only_byte_identical_messages(run_job, tmp_path, table):
    records = [
        (None, "{}"),
        (b"", "{}"),
        (b"", "{ }"),
        (b" ", "{}"),
        (b"", " {}"),
        (None, "{}"),
        (b"", "{}"),
    ]
    source = append_to_topic(
        tmp_path / "in",
        [
            make_message(value, n, at(n), n % 2, key)
            for n, (key, value) in enumerate(records)
        ],
    )
    run_job(upserts.drop_resent_messages, source, table())
    assert collect_sorted_rows(table().read(), "msg_offset") == [
        (0,),
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_dedup_keeps_earliest_message_across_batches(run_job, tmp_path, table):
    def append_and_run(*events):
        source = append_to_topic(
            tmp_path / "in",
            [
                make_message(report(device_id), hour, at(hour))
                for device_id, hour in events
            ],
        )
        run_job(upserts.drop_resent_messages, source, table())
        return collect_sorted_rows(table().read(), "device_id", "msg_offset")

    append_and_run(("a", 30), ("b", 31), ("c", 50))
    original_partition = table().partitions()["2025-03-10"]
    assert append_and_run(("a", 1), ("b", 80), ("d", 81)) == [
        ("a", 1),
        ("b", 31),
        ("c", 50),
        ("d", 81),
    ]
    assert table().partitions()["2025-03-10"] == original_partition


def test_dedup_aggregates_once_and_prescans_batch_only_when_index_exists(
    run_job, spark, tmp_path, table
):
    index_path = str(tmp_path / "checkpoint/first-copies.data")
    for first_offset, expected_prescans in [(0, 0), (2, 1)]:
        source = append_to_topic(
            tmp_path / "in",
            make_ordered_messages(report("a"), report("a"), first=first_offset),
        )
        with executed_plans(spark) as plans:
            run_job(upserts.drop_resent_messages, source, table())
        [index_write_plan] = [plan for plan in plans if plan.writes(index_path)]
        assert "Aggregate" not in index_write_plan.after_cache
        batch_plans = [
            plan
            for plan in plans
            if "ExistingRDD" in plan.text and not plan.scans(index_path)
        ]
        assert (
            sum(not plan.writes(str(tmp_path)) for plan in batch_plans)
            == expected_prescans
        )
    assert collect_sorted_rows(table().read(), "msg_offset") == [(0,)]


def test_dedup_shuffles_message_position_only_in_version_column(
    run_job, spark, tmp_path, table
):
    positions = [
        (0, at(1), 0),
        (2**40, at(microseconds=1), 1),
        (5, at(microseconds=1), 2),
    ]
    source = append_to_topic(
        tmp_path / "in",
        [make_message(report("a"), *position) for position in positions],
    )
    with executed_plans(spark) as plans:
        run_job(upserts.drop_resent_messages, source, table())
    [write_plan] = [plan for plan in plans if plan.writes(table().files.path)]
    [partial_aggregate, *_] = [
        line for line in write_plan.text.splitlines() if "partial_" in line
    ]
    assert (
        "msg_offset" not in partial_aggregate
        and partial_aggregate.count("_version#") == 1
    )
    assert collect_sorted_rows(table().read().drop("load_day")) == [
        (1, 2**40, at(microseconds=1), "a", None, "running")
    ]


def test_dedup_writes_one_row_and_index_entry_per_distinct_valid_message(
    run_job, spark, tmp_path, table
):
    # Synthetic bad input: null, empty and truncated values, and a message without a timestamp.
    messages = [
        *make_ordered_messages(None, "", '{"status', {}, {}, report(None, None)),
        make_message(report("a"), 6, None, partition=3),
    ]
    run_job(upserts.drop_resent_messages, append_to_topic(tmp_path / "in", []), table())
    run_job(
        upserts.drop_resent_messages,
        append_to_topic(tmp_path / "in", messages * 2),
        table(),
    )
    assert Table(spark, tmp_path / "checkpoint/first-copies.data").read().count() == 3

    run_job(
        upserts.drop_resent_messages,
        append_to_topic(tmp_path / "in", messages),
        table(),
    )
    assert collect_sorted_rows(table().read().drop("load_day")) == [
        (0, 3, at(seconds=3), None, None, None),
        (0, 5, at(seconds=5), None, None, None),
        (3, 6, None, "a", None, "running"),
    ]


def test_dedup_reads_fixed_fraction_of_index_per_batch(
    run_job, tmp_path, table, monkeypatch
):
    def spy_join(left_df, right_df, on, how=None):
        if how == "left_semi":
            rows_read.append(left_df.count())
        return original_join(left_df, right_df, on, how)

    payloads = [
        report(device_id, timestamp=at(12 * n).isoformat())
        for n in range(6)
        for device_id in "abc"
    ]
    source = append_to_topic(
        tmp_path / "in", make_ordered_messages(*payloads, *payloads[:3])
    ).having(batch_limit=3)
    df_class = type(source.scan(table().spark))
    rows_read, original_join = [], df_class.join
    monkeypatch.setattr(df_class, "join", spy_join)
    run_job(upserts.drop_resent_messages, source, table())
    assert rows_read == [0, 3, 0, 3, 0, 3, 6] and table().read().count() == 18
    assert (
        len(
            {
                path.name
                for path in tmp_path.glob("checkpoint/first-copies.data/*/bucket=*")
            }
        )
        == 3
    )


def test_catch_up_respects_source_batch_limit(run_job, tmp_path, table):
    source = append_to_topic(
        tmp_path / "in", make_ordered_messages(*["text"] * 30)
    ).having(batch_limit=10)
    run_job(loads.throttled_catch_up, source, table(), table("receipts"))
    assert list(
        Counter(collect_sorted_rows(table("receipts").read(), "batch_no")).values()
    ) == [10, 10, 10]


def test_catch_up_batch_size_never_exceeds_limit(run_job, tmp_path, table):
    def make_backlog(offsets):
        return [
            make_message(
                make_list_payload({"id": "P1"}, None), n, at(-n), partition=n % 3
            )
            for n in reversed(offsets)
        ]

    for offsets in (range(9), range(9, 14)):
        source = append_to_topic(tmp_path / "in", make_backlog(offsets))
        run_job(loads.throttled_catch_up, source, table(), table("receipts"), limit=4)
    receipts = collect_sorted_rows(
        table("receipts").read(), "partition_no", "msg_offset", "batch_no"
    )
    assert len(receipts) == 14 and table().read().count() == 28
    assert max(Counter(batch_no for *_, batch_no in receipts).values()) <= 4
    assert receipts == sorted(receipts, key=lambda row: (row[0], row[2]))


def test_progress_log_reports_backlog_after_restart(run_job, tmp_path, table):
    for first_offset, payloads in (
        (0, [report("P1"), "broken"]),
        (2, [report("P1")] * 3),
    ):
        source = append_to_topic(
            tmp_path / "in", make_ordered_messages(*payloads, first=first_offset)
        ).having(batch_limit=2)
        run_job(loads.load_with_progress_log, source, table(), table("log"))
    log_rows = collect_sorted_rows(
        table("log").read(),
        "batch_no",
        "last_offset",
        "rows_written",
        "newest_message",
        "backlog",
    )
    assert log_rows == [
        (0, 1, 1, at(seconds=1), 0),
        (1, 3, 2, at(seconds=3), 1),
        (2, 4, 1, at(seconds=4), 0),
    ]


def test_offset_gap_between_runs_fails_strict_load_and_is_logged_by_lenient_load(
    run_job, tmp_path, table
):
    insert_event = change(None, {"id": "P1"})
    targets = (table(), table("losses"))
    run_job(
        loads.load_despite_lost_offsets,
        append_to_topic(
            tmp_path / "in", make_ordered_messages(insert_event, None, first=5)
        ),
        *targets,
    )
    source = append_to_topic(
        tmp_path / "in", make_ordered_messages(insert_event, first=10)
    )
    with pytest.raises(StreamFailed, match="partition 0 lacks offsets 7 to 9"):
        run_job(loads.load_despite_lost_offsets, source, *targets, strict=True)
    assert table().read().count() == 1

    run_job(loads.load_despite_lost_offsets, source, *targets)
    assert table().read().count() == 2
    assert collect_sorted_rows(table("losses").read()) == [
        (0, 7, 9, 3, at(seconds=6), at(seconds=10))
    ]


def test_inactivity_alert_fires_when_any_message_advances_event_time_past_two_days(
    run_job, tmp_path, keyed
):
    def append_and_run(*events):
        source = append_to_topic(
            tmp_path / "in",
            [make_message(value, int(hour), at(hour)) for hour, value in events],
        )
        run_job(alerts.silent_device_alerts, source, keyed)
        return collect_sorted_rows(keyed.read())

    assert append_and_run((0, report("P1")), (48, report("P1")), (96, "broken")) == []
    assert append_and_run((97, None)) == [("P1", at(48), None)]
    assert append_and_run((99, report("P1"))) == [("P1", at(48), at(99))]


def test_dead_letter_recovery_moves_repairable_records_and_is_idempotent(
    run_job, tmp_path, table
):
    messages = make_ordered_messages(
        report("a"),
        json.dumps(json.dumps(report("b"))),
        [5, report("c"), json.dumps(report("d"))],
        '{"de',
    )
    run_job(
        quarantine.load_status_validated,
        append_to_topic(tmp_path / "in", messages),
        table(),
        table("quarantine"),
    )
    for _ in range(2):
        quarantine.recover_dead_letters(table("quarantine"), table())
    loaded = collect_sorted_rows(table().read(), "device_id", "item_index", "repair")
    assert loaded == [("a", 0, None), ("b", 0, "unquoted"), ("c", 1, "unwrapped")]
    assert collect_sorted_rows(table("quarantine").read(), "msg_value") == [(b'{"de',)]


def test_backfill_prefers_archive_fills_gaps_and_is_idempotent(
    run_job, tmp_path, table
):
    archived = [
        make_message(report("old"), 0),
        make_message(report("old"), 0),
        make_message("broken", 1),
        make_message(report("old"), 3),
    ]
    live = make_ordered_messages(*[report("new")] * 4, first=1)
    topics = append_to_topic(tmp_path / "archive", archived), append_to_topic(
        tmp_path / "live", live
    )
    for _ in range(2):
        run_job(maintenance.backfill_status_from_archive, *topics, table())
    assert collect_sorted_rows(table().read(), "msg_offset", "origin") == [
        (0, "archive"),
        (2, "live"),
        (3, "archive"),
        (4, "live"),
    ]


def test_archive_is_valid_only_up_to_first_gap_or_mismatch(spark):
    live = [make_message("sent", n, partition=p) for p in range(4) for n in range(2, 6)]
    contiguous = [make_message("sent", n) for n in (1, 2, 2, 3)]
    with_gap = [make_message("sent", n, partition=1) for n in (2, 4)]
    with_mismatch = [
        make_message(None, 2, partition=2, key="sent"),
        make_message("sent", 3, partition=2),
    ]
    assert collect_sorted_rows(
        verify_archive(
            create_messages_df(spark, contiguous + with_gap + with_mismatch),
            create_messages_df(spark, live),
        )
    ) == [
        (0, 3, 1, 2, 0, 0, 4),
        (1, 2, 0, 2, 0, 1, 3),
        (2, 2, 0, 1, 1, 0, 2),
        (3, 0, 0, 0, 0, 4, 2),
    ]


def test_cross_partition_keys_counts_messages_outside_most_frequent_partition(spark):
    key_partitions = [
        ("a", 0),
        ("a", 0),
        ("a", 1),
        ("a", 2),
        ("b", 1),
        ("b", 1),
        (None, 0),
        (None, 1),
    ]
    messages_df = create_messages_df(
        spark,
        [
            make_message("text", n, partition=p, key=key)
            for n, (key, p) in enumerate(key_partitions)
        ],
    )
    assert collect_sorted_rows(
        find_cross_partition_keys({"changes": messages_df}, "msg_key")
    ) == [("changes", b"a", 3, 4, 2)]


def test_reload_one_day_leaves_other_partitions_unchanged(
    run_job, spark, tmp_path, table
):
    messages = [
        make_message({"signal_dbm": -n}, n, at(hour))
        for n, hour in enumerate((23.9, 24, 47.9, 48))
    ]
    source = append_to_topic(tmp_path / "in", messages)
    run_job(maintenance.load_status_by_day, source, table())
    before = table().partitions()
    for _ in range(2):
        maintenance.reload_one_day(
            spark, source, table(), at(24).date(), 2, ["signal_dbm"]
        )
    after = table().partitions()
    assert [day for day in before if before[day] != after[day]] == ["2025-03-09"]
    loaded = collect_sorted_rows(table().read(), "msg_offset", "signal_dbm", "load_no")
    assert loaded == [(0, None, 1), (1, "-1", 2), (2, "-2", 2), (3, None, 1)]


def test_reload_one_day_preserves_rows_expired_from_topic(
    run_job, spark, tmp_path, table
):
    messages = [make_message({}, n, at(hour)) for n, hour in enumerate((1, 25, 26))]
    run_job(
        maintenance.load_status_by_day,
        append_to_topic(tmp_path / "in", messages),
        table(),
    )
    truncated_topic = append_to_topic(
        tmp_path / "remaining", [*messages[2:], make_message("unreadable", 3, at(27))]
    )
    maintenance.reload_one_day(spark, truncated_topic, table(), at(1).date(), 2)
    with pytest.raises(ValueError, match="no longer holds all messages of 2025-03-09"):
        maintenance.reload_one_day(spark, truncated_topic, table(), at(25).date(), 2)
    assert collect_sorted_rows(table().read(), "msg_offset", "load_no") == [
        (0, 1),
        (1, 1),
        (2, 1),
    ]


def test_daily_features_do_not_leak_future_data(spark):
    status = [
        make_message(report("P1", state), n, at(24 * n))
        for n, state in enumerate(("idle", " Fault", "fault"))
    ]
    readings = [
        make_message(
            make_list_payload({"device_id": "P1", "battery_voltage": 12 - n}),
            n,
            at(24 * n),
        )
        for n in range(3)
    ]

    def build_examples(days):
        return fault_risk.build_daily_examples(
            create_messages_df(spark, status[:days]),
            create_messages_df(spark, readings[:days]),
        )

    features = ("load_day", *fault_risk.FEATURES)
    assert collect_sorted_rows(build_examples(3), *features)[:2] == collect_sorted_rows(
        build_examples(2), *features
    )
    assert [
        faulted
        for _, faulted in collect_sorted_rows(build_examples(3), "load_day", "faulted")
    ] == [True, True, False]
