from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, when

from millrace.folders import Folder, safe_folder_name
from millrace.jobs.maintenance import compact_table
from millrace.operators.merging import DELETED, VERSION, MergeRule
from millrace.session import create_local_df
from millrace.sinks import Batch, KeyedTable, Table
from millrace.sinks.table import ConcurrentWriteError
from tests.topics import collect_sorted_rows


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, tmp_path / "table")


@pytest.fixture
def numbers(spark):
    return lambda *values: create_local_df(
        spark, [(value,) for value in values], "n int"
    )


def test_batch_append_is_idempotent_per_writer(table, numbers):
    table.append(numbers(1), Batch("stream", 0))
    table.append(numbers(2), Batch("stream", 1))
    reopened = Table(table.spark, table.files.path)
    reopened.append(numbers(2), Batch("stream", 1))
    reopened.append(numbers(3), Batch("fresh checkpoint", 0))
    assert collect_sorted_rows(table.read()) == [(1,), (2,), (3,)]


def test_failed_write_leaves_table_unchanged(table, numbers):
    table.append(numbers(1))
    failing_df = table.spark.range(4, numPartitions=4).selectExpr(
        "if(id = 3, raise_error('lost'), int(id)) AS n"
    )
    with pytest.raises(PySparkException):
        table.overwrite(failing_df)
    assert collect_sorted_rows(table.read()) == [(1,)]


def test_readers_have_snapshot_isolation(table, numbers):
    table.append(numbers(1))
    snapshot_df, [replaced_folder] = table.read(), table.current().folders
    table.overwrite(numbers(2))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [(1,)],
        [(2,)],
    )
    assert table.obsolete_folders() == [table.files.child(replaced_folder)]


def test_schema_evolution_merges_by_name_and_rejects_type_changes(table, numbers):
    table.append(numbers(1))
    table.append(numbers(2).selectExpr("'x' AS note", "n"))
    with pytest.raises(TypeError, match="column n is int"):
        table.append(numbers(3).selectExpr("string(n) AS n"))
    assert collect_sorted_rows(table.read()) == [(1, None), (2, "x")]


def test_concurrent_appends_all_commit(table, numbers):
    with ThreadPoolExecutor(4) as pool:
        list(
            pool.map(
                lambda n: Table(table.spark, table.files.path).append(numbers(n)),
                range(4),
            )
        )
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (2,), (3,)]


def test_conflicting_rewrite_raises_concurrent_write_error(table, numbers):
    table.append(numbers(1))
    folders = table.current().folders
    table.write(numbers(2), replacing=folders)
    with pytest.raises(ConcurrentWriteError):
        table.write(numbers(3), replacing=folders)
    assert collect_sorted_rows(table.read()) == [(2,)]


def test_commit_size_stays_constant_as_table_grows(table, numbers, monkeypatch):
    monkeypatch.setattr(
        Table,
        "_write_files",
        lambda self, *_: [f"folder-{self.current().number + 1:03d}"],
    )
    df = numbers(1)
    for batch_id in range(70):
        table.write(
            df, Batch("stream", batch_id), replacing=["folder-003"] * (batch_id == 66)
        )
    sizes = [
        path.stat().st_size
        for path in Path(table.files.path, "_commits").glob("[0-9]*[0-9].json")
    ]
    assert len(sizes) == 70 and max(sizes) < 1.1 * min(sizes)
    snapshot = Table(table.spark, table.files.path).current()
    assert snapshot == table.current() and snapshot.listed > 32
    assert snapshot.folders == [
        f"folder-{batch_id:03d}" for batch_id in range(70) if batch_id != 3
    ]


def test_compaction_drops_rows_with_zero_totals(spark, keyed):
    rule = MergeRule(["id"], totals={"n": "sum"}, spent="n = 0")
    for rows in ([("a", 1), ("b", 1)], [("a", -1)]):
        keyed.upsert(create_local_df(spark, rows, "id string, n long"), rule)
    keyed.compact()
    assert collect_sorted_rows(keyed.parts.read()) == [("b", 1)]


def test_reading_unwritten_table_raises_file_not_found(table):
    with pytest.raises(FileNotFoundError, match="nothing has been written"):
        table.read()


def test_compaction_preserves_rows_and_respects_target_file_size(spark, table):
    table = table.laid_out_by("day")
    day = when(col("id") < 30_000, "2025-03-08").otherwise("2025-03-09").cast("date")
    for batch_id in range(2):
        table.append(
            spark.range(30_010, numPartitions=4).withColumn("day", day),
            Batch("load", batch_id),
        )
    original_rows = collect_sorted_rows(table.read())
    large_partition_folders = table.partitions()["2025-03-08"]

    compact_table(
        table, file_bytes=sum(map(table.files.size, large_partition_folders)) // 3 + 1
    )
    file_counts = {
        day: table.file_count(folders) for day, folders in table.partitions().items()
    }
    assert file_counts == {"2025-03-08": 3, "2025-03-09": 1}
    assert collect_sorted_rows(table.read()) == original_rows

    compacted_snapshot = table.current()
    compact_table(table, file_bytes=10_000)
    table.append(spark.range(1).withColumn("day", day), Batch("load", 1))
    assert table.current() == compacted_snapshot


def test_compaction_skips_large_files(spark, table):
    for count in (20_000, 1, 1):
        table.append(spark.range(count, numPartitions=1))
    large_folder = table.current().folders[0]
    compact_table(table, file_bytes=table.files.size(large_folder))
    skipped_folder, compacted_folder = table.current().folders
    assert (
        skipped_folder,
        table.file_count([compacted_folder]),
        table.read().count(),
    ) == (large_folder, 1, 20_002)


def test_keyed_table_compacts_parts_and_retains_tombstones(spark, tmp_path):
    def create_versioned_df(*rows):
        return create_local_df(
            spark, rows, f"id string, value int, {DELETED} boolean, {VERSION} int"
        )

    table = KeyedTable(spark, tmp_path, max_parts=2)
    rule = MergeRule.replacing(create_versioned_df(), ["id"])
    table.upsert(create_versioned_df(("a", 1, False, 1), ("b", 1, False, 1)), rule)
    table.upsert(create_versioned_df(("a", None, True, 5), ("b", None, False, 3)), rule)
    table.upsert(create_versioned_df(("c", 1, False, 1)), rule)
    assert len(table.parts.current().folders) <= 2
    table.upsert(create_versioned_df(("a", 4, False, 4), ("b", 2, False, 2)), rule)
    assert collect_sorted_rows(table.read()) == [("b", None), ("c", 1)]

    table.compact()
    assert len(table.parts.current().folders) == 1
    assert collect_sorted_rows(KeyedTable(spark, tmp_path).read()) == [
        ("b", None),
        ("c", 1),
    ]
    with pytest.raises(ValueError, match="another merge rule"):
        table.upsert(
            create_versioned_df(), MergeRule.replacing(create_versioned_df(), ["value"])
        )


def test_compacting_a_keyed_table_leaves_one_row_per_key(spark, table):
    keyed_table = KeyedTable(spark, table.files.path)
    for count in (1, 2):
        keyed_table.upsert(
            create_local_df(spark, [("a", count)], "id string, n long"),
            MergeRule(["id"], totals={"n": "sum"}),
        )
    compact_table(table)
    assert (len(table.current().folders), collect_sorted_rows(keyed_table.read())) == (
        1,
        [("a", 3)],
    )


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    assert [folder.publish_text("name", text) for text in ("first", "second")] == [
        True,
        False,
    ]
    assert (folder.names(), folder.read_text("name")) == (["name"], "first")


def test_safe_folder_name_prevents_collisions_hidden_names_and_path_traversal():
    raw_names = [
        "plant.assets",
        "..",
        "../up",
        "/root",
        "_hidden",
        "+5Fhidden",
        "a b",
        "a*",
        "",
    ]
    safe_names = [safe_folder_name(raw_name) for raw_name in raw_names]
    assert len(set(safe_names)) == len(raw_names) and safe_names[0] == "plant.assets"
    assert all(
        Path("parent", name).parent == Path("parent") and name[0] not in "._"
        for name in safe_names
    )
