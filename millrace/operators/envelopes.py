"""Parse raw messages into typed records for three envelope formats: flat objects, lists and CDC events.

Each operator supports both streaming and batch input, parses each message once and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import MapType, StructType

from millrace.functions.json_text import parse_object
from millrace.functions.literals import sql_name
from millrace.schema import Array, Leaf, Object, leaf_column_exprs, build_raw_schema

VALUE_TEXT = "CAST(msg_value AS STRING)"
# True for messages with a null or empty value, such as tombstones.
IS_BLANK = "(msg_value IS NULL OR length(msg_value) = 0)"


def evaluate_once(expr: str) -> str:
    """Wrap `expr` in a single-row generator so that it is evaluated only once.

    Catalyst inlines a plain expression into every filter that it pushes down, which would reparse a
    message for each predicate. It does not push filters through a generator.
    """
    return f"explode(array({expr}))"


def with_parsed_json(
    df: DataFrame,
    schema: StructType | MapType,
    json_expr: str = VALUE_TEXT,
    output_col: str = "document",
) -> DataFrame:
    """Parse `json_expr` with `schema` into `output_col`, which is null unless the input is a single JSON object."""
    parsed_expr = evaluate_once(parse_object("_text", schema))
    return (
        df.selectExpr("*", f"{json_expr} AS _text")
        .selectExpr("*", f"{parsed_expr} AS {output_col}")
        .drop("_text")
    )


def parse_flat_records(
    messages: DataFrame, leaves: Sequence[Leaf], keep_unreadable: bool = False
) -> DataFrame:
    """Return one row per parseable message, with its original columns and the declared fields.

    With `keep_unreadable`, all messages are kept and the `readable` column flags those that parsed.
    """
    parsed_df = with_parsed_json(messages, build_raw_schema(leaves)).selectExpr(
        *map(sql_name, messages.columns),
        "document IS NOT NULL AS readable",
        *_member_columns("document", leaves),
    )
    return (
        parsed_df if keep_unreadable else parsed_df.where("readable").drop("readable")
    )


def parse_list_records(
    messages: DataFrame, leaves: Sequence[Leaf], keep_empty: bool = False
) -> DataFrame:
    """Return one row per element of `{"payload": [...]}`, with `item_index`, `list_size` and the declared fields.

    With `keep_empty`, a message with no elements produces one row with a null `item_index`.
    """
    metadata_cols = _metadata_columns(messages)
    explode_fn = "posexplode_outer" if keep_empty else "posexplode"
    return (
        with_parsed_json(messages, build_raw_schema([Array("payload", leaves)]))
        # Compute the size before exploding, so the array is not copied into every output row.
        .selectExpr(
            *metadata_cols,
            "array_size(document.payload) AS list_size",
            "document.payload",
        )
        .selectExpr(
            *metadata_cols, "list_size", f"{explode_fn}(payload) AS (item_index, item)"
        )
        .selectExpr(
            *metadata_cols, "item_index", "list_size", *_member_columns("item", leaves)
        )
    )


def parse_change_images(
    messages: DataFrame, leaves: Sequence[Leaf], source_leaves: Sequence[Leaf] = ()
) -> DataFrame:
    """Parse each `{"payload": {"before": ..., "after": ...}}` message into one row with a struct per image.

    An image that is not an object is null, so tombstones and heartbeats have neither image.
    `source_leaves` lists the fields of `payload.source` to extract as additional columns.
    """

    def image_expr(name: str) -> str:
        path = f"document.payload.{name}"
        return f"if({path} IS NULL, NULL, struct({', '.join(leaf_column_exprs(path, leaves))})) AS {name}"

    fields = [
        Object("before", leaves),
        Object("after", leaves),
        *([Object("source", source_leaves)] if source_leaves else []),
    ]
    schema = build_raw_schema([Object("payload", fields)])
    source_cols = leaf_column_exprs("document.payload.source", source_leaves)
    images = _evaluate_columns_once(
        [image_expr("before"), image_expr("after"), *source_cols]
    )
    return with_parsed_json(messages, schema).selectExpr(
        *_metadata_columns(messages), images
    )


def parse_after_images(
    messages: DataFrame, leaves: Sequence[Leaf], keep_all: bool = False
) -> DataFrame:
    """Return one row per message that has an after-image, with the image's fields as columns.

    With `keep_all`, all messages are kept and the `has_image` column flags those with an after-image.
    """
    after_path = "document.payload.after"
    parsed_df = with_parsed_json(
        messages, build_raw_schema([Object("payload", [Object("after", leaves)])])
    ).selectExpr(
        *_metadata_columns(messages),
        f"{after_path} IS NOT NULL AS has_image",
        *_member_columns(after_path, leaves),
    )
    return parsed_df if keep_all else parsed_df.where("has_image").drop("has_image")


def to_key_events(changes: DataFrame, key: str) -> DataFrame:
    """Expand each change into one row per key that it upserts or deletes.

    A change upserts the key of its after-image. It deletes the key of its before-image if the two
    differ, as in a delete or a key update. `after` is null if and only if the row is a delete;
    `before` is kept on the row for the key that it describes.
    """
    key = sql_name(key)
    same_key = f"before.{key} <=> after.{key}"
    upsert_expr = f"struct(after.{key} AS {key}, if({same_key}, before, NULL) AS before, after AS after)"
    delete_expr = f"struct(if({same_key}, NULL, before.{key}) AS {key}, before AS before, NULL AS after)"
    metadata_cols = [
        sql_name(name) for name in changes.columns if name not in ("before", "after")
    ]
    return changes.selectExpr(
        *metadata_cols, f"inline(array({upsert_expr}, {delete_expr}))"
    ).where(f"{key} IS NOT NULL")


def _member_columns(path: str, leaves: Sequence[Leaf]) -> list[str]:
    """Return column expressions for a parsed object, preventing filters from repeating expensive type conversions."""
    columns = leaf_column_exprs(path, leaves)
    return (
        columns
        if all(leaf.is_text for leaf in leaves)
        else [_evaluate_columns_once(columns)]
    )


def _evaluate_columns_once(columns: Sequence[str]) -> str:
    return f"inline(array(struct({', '.join(columns)})))"


def _metadata_columns(messages: DataFrame) -> list[str]:
    return [
        sql_name(name)
        for name in messages.columns
        if name not in ("msg_key", "msg_value")
    ]
