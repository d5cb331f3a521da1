"""Convert between table rows and a topic's key/value records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, isnull, struct, to_json, when

from millrace.schema import Leaf, leaf_column_exprs, build_raw_schema


def to_json_records(df: DataFrame, key: str, fraction_digits: int = 3) -> DataFrame:
    """Serialise each row to a compact JSON `value`, omitting null fields and using the given column as `key`.

    Timestamps are written in UTC and truncated to `fraction_digits` fractional-second digits.
    """
    return df.select(
        col(key).cast("string").alias("key"),
        _to_json(struct("*"), fraction_digits).alias("value"),
    )


def to_change_records(changes: DataFrame, key: str) -> DataFrame:
    """Serialise rows with `before` and `after` structs to CDC records whose `op` is 'c', 'u' or 'd'."""
    op = when(isnull("before"), "c").when(isnull("after"), "d").otherwise("u")
    envelope = struct(struct("before", "after", op.alias("op")).alias("payload"))
    return changes.select(
        to_json(struct(key)).alias("key"),
        _to_json(envelope, fraction_digits=6).alias("value"),
    )


def from_json_records(records: DataFrame, leaves: Sequence[Leaf]) -> DataFrame:
    """Parse the declared fields of records written by `to_json_records`, which need no strict load-time validation."""
    parsed_df = records.select(
        from_json("value", build_raw_schema(leaves)).alias("record")
    )
    return parsed_df.selectExpr(*leaf_column_exprs("record", leaves))


def _to_json(value: Column, fraction_digits: int) -> Column:
    timestamp_options = {
        "timeZone": "UTC",
        "timestampFormat": f"yyyy-MM-dd'T'HH:mm:ss.{'S' * fraction_digits}XXX",
    }
    return to_json(value, {**timestamp_options, "ignoreNullFields": "true"})
