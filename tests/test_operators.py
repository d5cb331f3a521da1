"""Compare the skew-handling operators with their plain Spark equivalents."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, last, lead

from millrace.operators import bundles, timeline
from millrace.operators.bundles import BUNDLE, bundle_rows, explode_bundles
from millrace.operators.components import connected_components
from millrace.operators.lanes import SALT_COLUMN, SaltPlan, join_lookup_table
from millrace.operators.merging import DELETED, VERSION, MergeRule
from millrace.operators.timeline import (
    Timeline,
    count_before,
    max_before,
    next_value,
    last_before,
)
from millrace.session import create_local_df, materialize, session_settings
from tests.topics import collect_sorted_rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with half its rows on one hot key and many null values, including long runs of nulls."""
    return materialize(
        spark.range(6000, numPartitions=3).selectExpr(
            "if(id % 2 = 0, 'hot', concat('key', id % 101)) AS key",
            "pmod(hash(id), 500) AS step",
            "id",
            "if(id % 5 = 0 AND step NOT BETWEEN 100 AND 300, pmod(hash(id, 1), 1000), NULL) AS value",
        )
    )


def test_timeline_matches_window_functions_and_splits_hot_key(skewed, monkeypatch):
    monkeypatch.setattr(timeline, "MIN_SLICE_ROWS", 100)
    value = col("value")
    key_window = Window.partitionBy("key").orderBy("step", "id")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)

    sliced = Timeline.of(skewed, "key", ["step", "id"])
    actual = (
        sliced.look(last=last_before(value), greatest=max_before(value))
        .where(col("step") % 3 > 0)
        .look(following=next_value(col("id")), filled=count_before(value.isNotNull()))
    )
    expected = (
        skewed.withColumns(
            {
                "last": last(value, True).over(preceding_window),
                "greatest": F.max(value).over(preceding_window),
            }
        )
        .where(col("step") % 3 > 0)
        .withColumns(
            {
                "following": lead("id").over(key_window),
                "filled": count(value).over(preceding_window),
            }
        )
    )
    columns = ("id", "last", "greatest", "following", "filled")
    assert collect_sorted_rows(actual.select(*columns)) == collect_sorted_rows(
        expected, *columns
    )
    assert (
        max(Counter(collect_sorted_rows(sliced.select("key", "_slice"))).values()) < 700
    )


def test_timeline_handles_empty_input(skewed):
    empty = Timeline.of(skewed.limit(0), "key", ["id"]).look(
        last=last_before(col("value"))
    )
    assert collect_sorted_rows(empty.select("last")) == []


def test_only_hot_keys_are_salted(skewed):
    salt_plan = SaltPlan.from_samples(skewed.limit(0), skewed, "key")
    assert dict(salt_plan.hot) == {"hot": (1, 8)}
    assert SaltPlan.from_samples(skewed.limit(0), skewed.limit(0), "key") == SaltPlan()


@pytest.mark.parametrize(
    "lanes",
    [SaltPlan(), SaltPlan({"hot": (3, 4)}), SaltPlan({"key7": (2, 5)}, least=2)],
)
def test_salted_join_emits_each_match_exactly_once(skewed, lanes):
    left_df = skewed.where("id < 30").select("key", col("id").alias("left_id"))
    right_df = skewed.where("id < 900").selectExpr("nullif(key, 'key3') AS key", "id")
    joined_df = lanes.left(left_df, "key", ["left_id"]).join(
        lanes.right(right_df, "key", ["id"]), ["key", SALT_COLUMN]
    )
    assert collect_sorted_rows(joined_df, "left_id", "id") == collect_sorted_rows(
        left_df.join(right_df, "key"), "left_id", "id"
    )


def test_salting_supports_special_characters_in_hot_keys(spark):
    keys = ["it's", "back\\slash", "${spark.app.name}", "line\nbreak", ""]
    df = create_local_df(spark, [(key,) for key in keys], "key string")
    salted_df = SaltPlan(dict.fromkeys(keys, (1, 3))).left(df, "key", ["key"])
    assert collect_sorted_rows(salted_df) == [
        (key, salt) for key in sorted(keys) for salt in range(3)
    ]


@pytest.mark.parametrize(
    ("limit", "strategy"), [("10MB", "BroadcastHashJoin"), ("1", "SortMergeJoin")]
)
def test_lookup_join_broadcasts_only_below_threshold(spark, skewed, limit, strategy):
    lookup_df = materialize(skewed.where("key != 'key3'").groupBy("key").count())
    facts_df = skewed.selectExpr("nullif(key, 'key5') AS key", "id")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        joined_df = join_lookup_table(
            facts_df, lookup_df, "key", identity=["id"], sample=facts_df
        )
        assert strategy in joined_df._jdf.queryExecution().executedPlan().toString()
        assert collect_sorted_rows(joined_df, "id", "count") == collect_sorted_rows(
            facts_df.join(lookup_df, "key", "left"), "id", "count"
        )


@pytest.mark.parametrize("chunk_bytes", [1, 64 << 20])
def test_bundles_round_trip_with_bounded_size_and_count(
    spark, skewed, monkeypatch, chunk_bytes
):
    monkeypatch.setattr(bundles, "_CHUNK_BYTES", chunk_bytes)
    df = skewed.selectExpr(
        "nullif(key, 'key3') AS key",
        "id % 2 AS side",
        "value",
        "timestamp_micros(id) AS at",
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1500"}
    ):
        bundled_df = materialize(bundle_rows(df, ["key", "side"], max_rows=50))
    assert collect_sorted_rows(explode_bundles(bundled_df)) == collect_sorted_rows(df)
    sizes = [size for (size,) in collect_sorted_rows(bundled_df.select(F.size(BUNDLE)))]
    assert max(sizes) == 50 and len(sizes) < 1000


@pytest.mark.parametrize("keys", [1, 5000])
def test_bundling_large_partition_uses_bounded_memory(spark, monkeypatch, keys):
    df = spark.range(0).selectExpr("id AS key", "id AS value")
    monkeypatch.setattr(type(df), "mapInArrow", lambda self, function, schema: function)
    bundle_partition = bundle_rows(df, ["key"])
    batch = pa.record_batch(
        {"key": np.arange(10_000) % keys, "value": np.arange(10_000)}
    )

    baseline_bytes = pa.total_allocated_bytes()
    peak_bytes = 0
    row_count = 0
    for bundled_batch in bundle_partition(
        pa.concat_batches([batch]) for _ in range(600)
    ):
        peak_bytes = max(peak_bytes, pa.total_allocated_bytes() - baseline_bytes)
        row_count += len(bundled_batch[BUNDLE].flatten())
    assert row_count == 600 * len(batch) and peak_bytes < 24 << 20


def test_empty_partitions_produce_no_bundles(skewed):
    assert bundle_rows(skewed.where("hash(id) = 0"), ["key"]).count() == 0


def test_connected_components_of_chains_cycles_and_stars(spark):
    chain = [(f"c{n}", f"c{n + 1}") for n in range(300)]
    cycle = [(f"r{n}", f"r{(n + 1) % 40}") for n in range(40)]
    star = [("s", f"s{n}") for n in range(200)]
    edges = [*chain, *cycle, *star, ("p0", "p1"), ("p1", "p0"), ("p0", "p1")]
    random.Random(1).shuffle(edges)

    nodes_by_component = {}
    for node, component in collect_sorted_rows(
        connected_components(create_local_df(spark, edges, "a string, b string"))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    nodes = sorted({node for edge in edges for node in edge})
    assert sorted(nodes_by_component.values()) == [
        [node for node in nodes if node[0] == prefix] for prefix in "cprs"
    ]


def test_incremental_merge_matches_single_pass_merge(skewed):
    df = skewed.selectExpr(
        "key",
        "value",
        "1L AS seen",
        f"id % 7 = 0 AS {DELETED}",
        f"(step, id) AS {VERSION}",
    )
    rule = MergeRule(
        ["key"], latest={VERSION: ["value", DELETED]}, totals={"seen": "sum"}
    )
    incremental_df = rule.merge(
        rule.merge(df.where(f"{VERSION}.id % 3 = 0")).union(
            df.where(f"{VERSION}.id % 3 > 0")
        )
    )

    source_rows = collect_sorted_rows(skewed, "key", "step", "id", "value")
    count_by_key = Counter(row[0] for row in source_rows)
    latest_by_key = {key: (row_id, value) for key, _, row_id, value in source_rows}
    expected = [
        (key, value, count_by_key[key])
        for key, (row_id, value) in latest_by_key.items()
        if row_id % 7
    ]
    assert (
        collect_sorted_rows(rule.present(incremental_df))
        == collect_sorted_rows(rule.present(rule.merge(df)))
        == expected
    )
