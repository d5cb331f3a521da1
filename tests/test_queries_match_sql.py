"""Compare each query with its reference SQL on sample data, on dirty data, across restarts and on empty input."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from millrace.catalog import QUERIES
from millrace.folders import Folder
from millrace.operators import timeline
from millrace.queries import sql, workspace
from millrace.sources import topic
from tests.expected import assert_matches_sql, assert_same_rows, run_sql
from tests.topics import at, append_to_topic

# Jobs that keep state across micro-batches, plus one of each simpler job type.
RESTART_QUERIES = [
    "announcements_without_status",
    "dead_letter_messages",
    "device_current_state",
    "drop_resent_messages",
    "evolve_target_schema",
    "expire_old_readings",
    "fan_out_joined_status",
    "fleet_rollup",
    "join_status_to_table",
    "join_status_within_day",
    "late_status_reports",
    "load_despite_lost_offsets",
    "load_readings_from_settings",
    "load_registrations_validated",
    "low_voltage_alerts",
    "merge_changes_into_snapshot",
    "recover_dead_letters",
    "replicate_changes_soft_delete",
    "silent_device_alerts",
    "status_counts_by_location",
    "sync_captured_tables",
    "topic_throughput_hourly",
    "voltage_sliding_windows",
]
# Jobs that produce the same result when messages arrive out of order.
ORDER_INDEPENDENT_QUERIES = [
    "announcements_without_status",
    "drop_resent_messages",
    "merge_changes_into_snapshot",
    "replicate_changes_from_settings",
    "silent_device_alerts",
    "upsert_latest_readings",
]
# Queries that window over the ordered rows of each key.
SLICED_QUERIES = [
    "battery_drain_rates",
    "broken_change_chains",
    "device_version_history",
    "enrich_status_as_of_change",
    "late_status_reports",
    "low_voltage_alerts",
    "status_episodes",
]
# Queries whose later steps depend on a value computed from the data.
DATA_DEPENDENT_QUERIES = [
    "announcements_without_status",
    "backfill_status_from_archive",
    "daily_device_snapshots",
    "evolve_target_schema",
    "expire_old_readings",
    "fleet_rollup",
    "join_status_to_table",
    "late_status_reports",
    "maintain_raw_archive",
    "reload_one_day",
    "resolve_renamed_devices",
    "silent_device_alerts",
    "sync_captured_tables",
]


class ArrivalSimulator:
    """Simulate message arrival by incrementally copying messages from a source folder."""

    def __init__(self, source_dir: str, folder: Path):
        self.folder = folder
        self.topics: dict[str, pa.Table] = {}
        folder.mkdir()
        shutil.copy(f"{source_dir}/device_snapshot.parquet", folder)
        for path in Path(source_dir).glob("*.parquet"):
            if "msg_offset" in pq.read_schema(path).names:
                self.topics[path.name] = pq.read_table(path)

    def between(self, start_hour: float, end_hour: float) -> str:
        msg_ts = pc.field("msg_ts")
        for name, messages in self.topics.items():
            append_to_topic(
                self.folder / name,
                messages.filter((msg_ts >= at(start_hour)) & (msg_ts < at(end_hour))),
            )
        return str(self.folder)


@pytest.fixture
def arrivals(small_fleet, tmp_path, monkeypatch):
    """Share one workspace across the test's queries, so that rerunning a query restarts its job."""
    monkeypatch.setattr(
        workspace, "scratch_folder", lambda _: str(tmp_path / "workspace")
    )
    return ArrivalSimulator(small_fleet, tmp_path / "topics")


@pytest.fixture(scope="module", params=["small_fleet", "unruly_fleet"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def single_runs(request, spark, data_dir):
    """Return a future per selected `test_in_one_run` query. Small jobs mostly wait, so they run concurrently."""

    def run_query(name: str) -> pa.Table:
        return QUERIES[name](spark.newSession(), data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_in_one_run"
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_query, name)
            for name in sorted({case["name"] for case in cases})
        }


@pytest.mark.parametrize("name", sql.names())
def test_in_one_run(single_runs, data_dir, name):
    assert_same_rows(
        single_runs[name].result(), run_sql(sql.load_statement(name), data_dir)
    )


@pytest.mark.parametrize("name", ORDER_INDEPENDENT_QUERIES)
def test_with_out_of_order_arrival(spark, small_fleet, arrivals, name):
    arrivals.between(-1000, -30.4)
    QUERIES[name](spark, arrivals.between(85.3, 1000))
    assert_matches_sql(
        QUERIES[name](spark, arrivals.between(-30.4, 85.3)), name, small_fleet
    )


@pytest.mark.parametrize(
    "name", ["join_status_within_day", "late_status_reports", "low_voltage_alerts"]
)
def test_with_unordered_backlog_split_into_batches(
    spark, unruly_fleet, monkeypatch, name
):
    monkeypatch.setattr(
        topic.Topic,
        "bytes_per_batch",
        lambda source, _: Folder(spark, source.path).size() // 3 + 1,
    )
    assert_matches_sql(QUERIES[name](spark, unruly_fleet), name, unruly_fleet)


@pytest.mark.parametrize("name", SLICED_QUERIES)
def test_with_keys_split_into_slices(spark, small_fleet, monkeypatch, name):
    monkeypatch.setattr(timeline, "MIN_SLICE_ROWS", 3)
    monkeypatch.setattr(timeline, "task_count", lambda _: 50)
    assert_matches_sql(QUERIES[name](spark, small_fleet), name, small_fleet)


@pytest.mark.parametrize("name", DATA_DEPENDENT_QUERIES)
def test_with_empty_topics(spark, arrivals, name):
    empty_topics_dir = arrivals.between(0, 0)
    assert_matches_sql(QUERIES[name](spark, empty_topics_dir), name, empty_topics_dir)
