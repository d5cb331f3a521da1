"""Infer a schema from a topic's messages and draft the `fields` section of a settings file."""

from __future__ import annotations

from collections import Counter
from functools import reduce

import yaml
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct, when

from millrace.functions.conversions import as_date, as_number, as_time, matches
from millrace.functions.json_text import (
    distinct_entries,
    is_json,
    json_kind,
    mark_strings,
    unmark_string,
)
from millrace.operators.envelopes import VALUE_TEXT
from millrace.session import materialize

# Candidate (from_type, to_type) declarations, narrowest first, mapped to the value formats they accept.
_TYPE_DECLARATIONS = {
    ("object", None): ["object"],
    ("array", None): ["array"],
    ("boolean", None): ["boolean"],
    ("date", None): ["date"],
    ("timestamp", None): ["date", "time"],
    ("long", None): ["integer"],
    ("double", None): ["integer", "number"],
    ("string", "double"): ["integer", "number", "quoted number"],
}


def infer_fields(messages: DataFrame, min_match_ratio: float = 0.9) -> DataFrame:
    """Return one row per field of the parseable messages, at any depth, with its inferred type.

    `path` holds the components of the field's path and `filled` counts its non-null values.
    `from_type` and `to_type` are the narrowest declaration that matches at least `min_match_ratio`
    of those values, so a few bad producers do not widen every column to string. `misfits`
    counts the values that do not match.
    """

    def count_values(condition: Column) -> Column:
        return F.sum(when(condition, col("values")).otherwise(0))

    non_null_count = count_values(col("form") != "null")

    def build_candidate(
        from_type: str, to_type: str | None, formats: list[str] | None
    ) -> Column:
        match_count = (
            count_values(col("form").isin(formats)) if formats else non_null_count
        )
        types = lit(from_type).alias("from_type"), lit(to_type).cast("string").alias(
            "to_type"
        )
        candidate = struct(*types, (non_null_count - match_count).alias("misfits"))
        return (
            when(
                (match_count > 0) & (match_count >= min_match_ratio * non_null_count),
                candidate,
            )
            if formats
            else candidate
        )

    candidates = (
        build_candidate(*types, formats)
        for types, formats in _TYPE_DECLARATIONS.items()
    )
    best_type = coalesce(*candidates, build_candidate("string", None, None))
    types_df = (
        _count_field_formats(messages)
        .groupBy("path")
        .agg(non_null_count.alias("filled"), best_type.alias("best"))
    )
    return types_df.select("path", "filled", "best.*")


def draft_fields(messages: DataFrame, least_share: float = 0.01) -> str:
    """Generate a YAML `fields` section for fields averaging at least `least_share` non-null values per message.

    The threshold also bounds the draft's size when producers use data values as field names. A header
    comment reports how many fields were omitted.
    """
    inferred_df = materialize(infer_fields(messages))
    frequent_df = inferred_df.where(col("filled") >= least_share * messages.count())
    fields = {tuple(row.path): row for row in frequent_df.orderBy("path").collect()}
    fields = {
        path: row
        for path, row in fields.items()
        if all(path[:n] in fields for n in range(1, len(path)))
    }
    omitted_count = inferred_df.count() - len(fields)
    name_counts = Counter(path[-1].lower() for path in fields)

    def build_child_fields(parent: tuple[str, ...]) -> list[dict]:
        return [build_field(path) for path in fields if path[:-1] == parent]

    def build_field(path: tuple[str, ...]) -> dict:
        field = {"name": path[-1], "from_type": fields[path].from_type}
        if children_key := {"object": "fields", "array": "items"}.get(
            field["from_type"]
        ):
            if children := build_child_fields(path):
                return {**field, children_key: children}
            field["from_type"] = "string"
        if fields[path].to_type:
            field["to_type"] = fields[path].to_type
        if len(path) > 1 and name_counts[path[-1].lower()] > 1:
            field["alias"] = "_".join(path)
        return field

    header = f"# Members left out, as they are filled less than {least_share:g} times per message: {omitted_count}\n"
    draft = yaml.safe_dump(
        {"fields": build_child_fields(())},
        sort_keys=False,
        default_flow_style=None,
        allow_unicode=True,
    )
    return header + draft if omitted_count else draft


def _count_field_formats(messages: DataFrame) -> DataFrame:
    """Count `values` by `path` and `form`. Only the objects needed for the next nesting level are materialized."""
    valid_df = messages.where(
        f"{json_kind(VALUE_TEXT)} = 'object' AND {is_json(VALUE_TEXT)}"
    )
    objects_df = valid_df.selectExpr(
        "CAST(array() AS array<string>) AS path", f"{mark_strings(VALUE_TEXT)} AS text"
    )
    counts_by_level = []
    while not counts_by_level or not objects_df.isEmpty():
        fields_df = _explode_fields(objects_df)
        counts_by_level.append(
            fields_df.groupBy("path", "form").agg(count("*").alias("values"))
        )
        explode_expr = f"explode(if({json_kind('text')} = 'array', from_json(text, 'array<string>'), array(text))) AS text"
        nested_df = fields_df.where("text IS NOT NULL").selectExpr("path", explode_expr)
        objects_df = materialize(nested_df.where(f"{json_kind('text')} = 'object'"))
    return reduce(DataFrame.union, counts_by_level)


def _explode_fields(objects_df: DataFrame) -> DataFrame:
    """Explode JSON objects with marked strings into one row per field. Only objects and arrays keep their `text`."""
    # Require 13 digits (epoch millis): shorter numbers are as likely to be counters as epoch seconds.
    is_timestamp = f"({matches('content', '[0-9]{13}')} OR contains(content, '-')) AND {as_time('content')} IS NOT NULL"
    format_expr = f"""CASE
        WHEN kind NOT IN ('string', 'number') THEN kind
        WHEN {as_date("content")} IS NOT NULL THEN 'date'
        WHEN {is_timestamp} THEN 'time'
        WHEN kind = 'number' THEN if({matches("content", "-?[0-9]{1,18}")}, 'integer', 'number')
        WHEN {as_number("content")} IS NOT NULL THEN 'quoted number'
        ELSE 'text'
    END"""
    return (
        objects_df.selectExpr(
            "path", "from_json(text, 'map<string, string>') AS members"
        )
        .selectExpr("path", f"inline({distinct_entries('members')})")
        .withColumn("kind", expr(json_kind("value")))
        .withColumn(
            "content", expr(f"if(kind = 'string', {unmark_string('value')}, value)")
        )
        .selectExpr(
            f"array_append(path, {unmark_string('key')}) AS path",
            f"{format_expr} AS form",
            "if(kind IN ('object', 'array'), value, NULL) AS text",
        )
    )
