"""Tests for inferring fields and drafting settings from messages. All messages built here are synthetic."""

from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import yaml

from millrace.catalog import QUERIES
from millrace.plans import draft_fields, drafts, infer_fields
from tests.test_json_reading import parse_document
from tests.topics import (
    create_messages_df,
    at,
    make_ordered_messages,
    collect_sorted_rows,
)


def test_infers_all_topic_fields_with_non_null_counts(spark, small_fleet):
    non_null_counts = Counter()

    def count_fields(record: dict, parent_path: tuple[str, ...]) -> None:
        for name, value in record.items():
            non_null_counts[".".join((*parent_path, name))] += value is not None
            for element in value if isinstance(value, list) else [value]:
                if isinstance(element, dict):
                    count_fields(element, (*parent_path, name))

    for raw_value in pq.read_table(f"{small_fleet}/reading_batches.parquet")[
        "msg_value"
    ].to_pylist():
        count_fields(parse_document(raw_value) or {}, ())

    inferred_fields = collect_sorted_rows(
        QUERIES["infer_topic_fields"](spark, small_fleet),
        "path",
        "filled",
        "from_type",
        "to_type",
    )
    assert [row[:2] for row in inferred_fields] == sorted(non_null_counts.items())
    assert {
        (path, from_type, to_type) for path, _, from_type, to_type in inferred_fields
    } >= {
        ("gateway.installed", "date", None),
        ("gateway.site.indoor", "boolean", None),
        ("payload", "array", None),
        ("payload.battery_voltage", "string", "double"),
        ("payload.device_id", "string", None),
        ("payload.timestamp", "timestamp", None),
        ("uptime_ms", "long", None),
    }


def test_widens_type_only_when_mismatches_are_frequent(spark):
    payloads = [
        {"few": n if n else "n/a", "many": n if n % 2 else "n/a", "mixed": n / 2 or 7}
        for n in range(10)
    ]
    edge_cases = [
        '{"twice":"text","twice":true,"never":null,"quoted":"{\\"a\\":1}"}',
        '{"cut":1',
        '[{"wrapped":1}]',
        None,
    ]
    assert collect_sorted_rows(
        infer_fields(
            create_messages_df(spark, make_ordered_messages(*payloads, *edge_cases))
        )
    ) == [
        (["few"], 10, "long", None, 1),
        (["many"], 10, "string", None, 0),
        (["mixed"], 10, "double", None, 0),
        (["never"], 0, "string", None, 0),
        (["quoted"], 1, "string", None, 0),
        (["twice"], 1, "boolean", None, 0),
    ]


def test_draft_reports_count_of_omitted_sparse_fields(spark):
    messages_df = create_messages_df(
        spark, make_ordered_messages({"id": 1, "rare": 1}, {"id": 2}, {"id": 3})
    )
    header, *draft_lines = draft_fields(messages_df, least_share=0.5).splitlines()
    assert (
        header
        == "# Members left out, as they are filled less than 0.5 times per message: 1"
    )
    assert "rare" not in "".join(draft_lines)


def test_field_inference_materializes_only_objects_at_next_nesting_level(
    spark, monkeypatch
):
    materialized_counts = []
    monkeypatch.setattr(
        drafts, "materialize", lambda df: materialized_counts.append(df.count()) or df
    )
    infer_fields(
        create_messages_df(
            spark,
            make_ordered_messages(
                {"id": 1, "tags": [1, 2], "payload": [{"a": 1, "b": 2}, {"a": 3}]}
            ),
        )
    )
    assert materialized_counts == [2, 0]
