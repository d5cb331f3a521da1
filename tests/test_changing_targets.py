"""Test schema evolution, retention, archive repair and table creation across restarts, using synthetic messages."""

import pytest

from millrace.addresses import open_topic
from millrace.jobs import archive, evolving, relays, retention
from millrace.operators import sizing
from millrace.sinks import KeyedTable
from tests.plans import executed_plans
from tests.topics import (
    at,
    change,
    append_to_topic,
    make_ordered_messages,
    make_list_payload,
    make_message,
    collect_sorted_rows,
)


def test_schema_evolution_adds_columns_without_rewriting_files(
    run_job, tmp_path, table
):
    first_batch = make_ordered_messages({"device_id": "P1", "never": None}, "broken")
    run_job(
        evolving.evolve_target_schema,
        append_to_topic(tmp_path / "in", first_batch),
        table(),
    )
    [original_folder] = table().current().folders
    second_batch = make_ordered_messages(
        {"Device_ID": "", "msg_offset": [1, 2], "a.b": 1, "firmware": "2"},
        '{"":1,"":null}',
        first=2,
    )
    run_job(
        evolving.evolve_target_schema,
        append_to_topic(tmp_path / "in", second_batch),
        table(),
    )

    assert (
        original_folder in table().current().folders
        and len(table().read().columns) == 12
    )
    assert collect_sorted_rows(table().read(), "msg_offset", "firmware") == [
        (0, None),
        (2, "2"),
        (3, None),
    ]
    assert collect_sorted_rows(
        evolving.unpivot_members(table()), "member", "value", "added"
    ) == [
        ("Device_ID", "", True),
        ("a.b", "1", True),
        ("device_id", "P1", False),
        ("firmware", "2", True),
        ("msg_offset", "[1,2]", True),
    ]


@pytest.mark.parametrize("stored_before_failing", [False, True])
def test_interrupted_expiry_counts_each_reading_once(
    run_job, tmp_path, table, keyed, stored_before_failing
):
    class FailingKeyedTable(KeyedTable):
        def upsert(self, *args):
            if stored_before_failing:
                super().upsert(*args)
            raise OSError("the connection broke")

    def collect_tier_stats():
        return collect_sorted_rows(
            retention.readings_by_tier(raw_table, keyed),
            "tier",
            "readings",
            "mean_voltage",
        )

    messages = [
        make_message(
            make_list_payload({"battery_voltage": 10 + day}), day, at(24 * day)
        )
        for day in range(3)
    ]
    run_job(
        retention.load_readings_by_day,
        append_to_topic(tmp_path / "in", messages),
        raw_table := table(),
    )
    latest_folders = raw_table.partitions()["2025-03-10"]
    with pytest.raises(OSError):
        retention.expire_old_readings(
            raw_table,
            FailingKeyedTable(raw_table.spark, keyed.parts.files.path),
            keep_days=2,
        )
    assert (
        collect_tier_stats() == [("raw", 2, 11.5), ("summary", 1, 10.0)]
        and not raw_table.obsolete_folders()
    )

    for _ in range(2):
        retention.expire_old_readings(raw_table, keyed, keep_days=1)
    assert collect_tier_stats() == [("raw", 1, 12.0), ("summary", 2, 10.5)]
    assert list(tmp_path.glob("table/*/load_day=*")) == [
        tmp_path / "table" / folder for folder in latest_folders
    ]


def test_erase_preserves_files_from_other_runs(spark, table):
    table().append(spark.range(1))
    reopened_table = table()
    reopened_table.drop(folders := reopened_table.current().folders)
    reopened_table.erase(folders)
    assert (
        reopened_table.read().count() == 0 and reopened_table.read(folders).count() == 1
    )


def test_archive_is_repaired_by_partition_and_can_be_replayed(
    run_job, tmp_path, table, sink
):
    exported = [
        make_message("gone", 0),
        make_message("gone", 0),
        make_message("a", 1, at(24)),
        make_message("b", 2, at(25), key=b""),
    ]
    backup = append_to_topic(
        tmp_path / "backup", [*exported, make_message("c", 3, at(26))]
    )
    run_job(
        archive.maintain_raw_archive,
        backup,
        append_to_topic(tmp_path / "live", []),
        table(),
    )
    original_folders = table().partitions()["2025-03-08"]
    live = [
        make_message("a", 1, at(24)),
        make_message("b", 2, at(25)),
        make_message("c", 3, at(48)),
        make_message(None, 4, at(49)),
    ]
    for _ in range(2):
        run_job(
            archive.maintain_raw_archive,
            backup,
            append_to_topic(tmp_path / "live", [*live, *live]),
            table(),
        )
        actual = collect_sorted_rows(
            table().read().selectExpr("msg_offset", "day(archive_day)", "action")
        )
        assert actual == [
            (0, 8, "kept"),
            (1, 9, "kept"),
            (2, 9, "replaced"),
            (3, 10, "replaced"),
            (4, 10, "added"),
        ]
    assert table().partitions()["2025-03-08"] == original_folders

    run_job(relays.relay_topic, open_topic(f"{table().files.path}?archive=true"), sink)
    assert collect_sorted_rows(sink.read(), "value") == [
        (None,),
        (b"a",),
        (b"b",),
        (b"c",),
        (b"gone",),
    ]


@pytest.fixture
def without_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    ("exported", "live"),
    [
        (range(400), []),
        ([], range(400)),
        (range(400), [7]),
        (range(400), range(200, 600)),
    ],
    ids=["backup", "backlog", "one repair", "many repairs"],
)
def test_archive_limits_bytes_per_task(
    run_job, tmp_path, table, monkeypatch, exported, live
):
    task_bytes = 64_000
    old_value = b"o" * 2000
    new_value = b"n" * 2000
    monkeypatch.setattr(sizing, "_TASK_BYTES", task_bytes)
    backup = append_to_topic(
        tmp_path / "backup", [make_message(old_value, offset) for offset in exported]
    )
    source = append_to_topic(
        tmp_path / "live", [make_message(new_value, offset) for offset in live]
    )
    run_job(archive.maintain_raw_archive, backup, source, table())

    expected = {offset: (offset, old_value, "kept") for offset in exported}
    expected |= {
        offset: (offset, new_value, "replaced" if offset in exported else "added")
        for offset in live
    }
    assert collect_sorted_rows(
        table().read(), "msg_offset", "msg_value", "action"
    ) == sorted(expected.values())
    # All messages fall in the same daily partition, so each task writes one file.
    rows_per_file_df = (
        table().read().selectExpr("input_file_name() AS file").groupBy("file").count()
    )
    assert (
        max(count for _, count in collect_sorted_rows(rows_per_file_df))
        * len(old_value)
        <= 2 * task_bytes
    )


def test_archive_is_scanned_once_to_compare_and_once_to_repair(
    run_job, spark, tmp_path, table
):
    backup = append_to_topic(tmp_path / "backup", make_ordered_messages("a", "b"))
    with executed_plans(spark) as plans:
        run_job(
            archive.maintain_raw_archive,
            backup,
            append_to_topic(tmp_path / "live", make_ordered_messages("a", "c", "d")),
            table(),
        )
    assert sum(plan.scans(table().files.path) for plan in plans) == 2
    assert collect_sorted_rows(table().read(), "msg_offset", "action") == [
        (0, "kept"),
        (1, "replaced"),
        (2, "added"),
    ]


@pytest.mark.usefixtures("without_broadcasts")
def test_repairing_partition_from_previous_run_limits_bytes_per_task(
    run_job, tmp_path, table, monkeypatch
):
    task_bytes, value = 64_000, b"o" * 2000
    monkeypatch.setattr(sizing, "_TASK_BYTES", task_bytes)
    backup = append_to_topic(
        tmp_path / "backup", [make_message(value, offset) for offset in range(400)]
    )
    for live in ([], [make_message("new", 7)]):
        run_job(
            archive.maintain_raw_archive,
            backup,
            append_to_topic(tmp_path / "live", live),
            table(),
        )
    rows_per_file_df = (
        table().read().selectExpr("input_file_name() AS file").groupBy("file").count()
    )
    row_counts = [count for _, count in collect_sorted_rows(rows_per_file_df)]
    assert sum(row_counts) == 400 and max(row_counts) * len(value) <= 2 * task_bytes


def test_archive_distinguishes_null_from_empty_and_deduplicates(
    run_job, tmp_path, table
):
    # Synthetic corrupt data, including messages with a null timestamp or offset.
    exported = [
        make_message(None, 0),
        make_message(None, 1),
        make_message(b"", 2),
        make_message("gone", 3),
        make_message("a", 4, None),
    ]
    live = [
        make_message(None, 0),
        make_message(b"", 1),
        make_message(None, 2),
        make_message("a", 4, None),
        make_message("b", None),
    ]
    backup = append_to_topic(tmp_path / "backup", exported * 2)
    source = append_to_topic(tmp_path / "live", live * 50)
    run_job(archive.maintain_raw_archive, backup, source, table())
    assert collect_sorted_rows(table().read(), "msg_offset", "msg_value", "action") == [
        (None, b"b", "added"),
        (0, None, "kept"),
        (1, b"", "replaced"),
        (2, None, "replaced"),
        (3, b"gone", "kept"),
        (4, b"a", "kept"),
    ]


def test_cdc_routes_by_source_table_and_quarantines_unroutable_events(
    run_job, spark, tmp_path, table
):
    def make_cdc_event(source, before, after):
        return {"payload": {**change(before, after)["payload"], "source": source}}

    plant_source = {"db": "plant", "table": "devices"}
    other_source = {"db": "../Plant", "table": ""}
    messages = make_ordered_messages(
        make_cdc_event(plant_source, None, {"id": "P1"}),
        make_cdc_event({"db": "plant"}, None, {"id": "P2"}),
        make_cdc_event("plant", None, {}),
        make_cdc_event(None, None, None),
        make_cdc_event(other_source, None, {"id": "P1"}),
        make_cdc_event(plant_source, {"id": "P1"}, {"id": "P3"}),
    )
    warehouse = str(tmp_path / "warehouse")
    for batch in (messages[:4], messages[4:]):
        run_job(
            evolving.sync_captured_tables,
            append_to_topic(tmp_path / "in", batch),
            warehouse,
            table(),
        )
    actual = collect_sorted_rows(
        evolving.read_captured_rows(spark, warehouse), "source_db", "source_table", "id"
    )
    assert actual == [("../Plant", "", "P1"), ("plant", "devices", "P3")]
    assert collect_sorted_rows(
        evolving.open_captured_table(spark, warehouse, "plant", "devices").read(), "id"
    ) == [("P3",)]
    assert collect_sorted_rows(table().read(), "msg_offset", "msg_value") == [
        (n, messages[n]["msg_value"]) for n in (1, 2)
    ]
