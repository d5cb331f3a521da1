"""Data quality reports on the records and fields that loads drop, set to null or ignore."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_estimate,
    inline,
    lit,
    octet_length,
    percentile_approx,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from millrace import fleet
from millrace.functions.conversions import as_number, as_time, detect_time_format
from millrace.functions.instants import micros_between, utc_day
from millrace.functions.json_text import (
    STRING_MARKER,
    distinct_entries,
    has_only_plain_members,
    json_kind,
    mark_strings,
    unmark_string,
)
from millrace.functions.literals import exact_column, sql_name, sql_string
from millrace.functions.measures import distinct_sketch
from millrace.messages import ITEM_POSITION, POSITION, union_with_source
from millrace.operators.envelopes import (
    IS_BLANK,
    VALUE_TEXT,
    parse_flat_records,
    parse_list_records,
    with_parsed_json,
)
from millrace.schema import Leaf, build_raw_schema

# The relative rank error of the approximate percentiles is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 5_000


def explode_readings_keep_empty(messages_df: DataFrame) -> DataFrame:
    """Return one row per reading, plus a row with a null `item_index` for each message without readings."""
    return fleet.readings(messages_df, keep_empty=True).select(
        *ITEM_POSITION, "list_size", *fleet.READING.columns
    )


def normalize_event_times(messages_df: DataFrame) -> DataFrame:
    """Return each status report's raw timestamp string, detected format and parsed event time.

    Strings and integers are preserved as sent. The parser reformats other numbers, e.g. as 1.7410647675E9.
    """
    raw_df = parse_flat_records(messages_df, [Leaf("timestamp", alias="raw_time")])
    parsed_df = raw_df.selectExpr(
        *POSITION, "raw_time", f"{as_time('raw_time')} AS event_time"
    )
    return parsed_df.selectExpr(
        *POSITION,
        "raw_time",
        f"{detect_time_format('raw_time', 'event_time')} AS form",
        "event_time",
    )


def failed_conversions(messages_df: DataFrame) -> DataFrame:
    """Find non-null timestamps and voltages that the readings load converts to null."""
    converters = {"timestamp": as_time, "battery_voltage": as_number}
    raw_df = parse_list_records(
        messages_df, [*fleet.READING.only(["id"]), *map(Leaf, converters)]
    )
    failure_exprs = (
        f"if({convert(name)} IS NULL, {name}, NULL) AS {name}"
        for name, convert in converters.items()
    )
    failures_df = raw_df.selectExpr(*ITEM_POSITION, "id", *failure_exprs)
    unpivoted_df = failures_df.unpivot(
        [*ITEM_POSITION, "id"], list(converters), "member", "raw_text"
    )
    return unpivoted_df.dropna(subset="raw_text").select(
        *ITEM_POSITION, "member", "id", "raw_text"
    )


def schema_drift_report(dfs_by_topic: Mapping[str, DataFrame]) -> DataFrame:
    """Report fields missing from the declared schemas, by JSON type, and when they were first and last seen."""
    drift_by_topic = {
        name: _find_undeclared_fields(df, fleet.TOPIC_SCHEMAS[name])
        for name, df in dfs_by_topic.items()
    }
    return (
        union_with_source(drift_by_topic)
        .groupBy("source", "member", "json_type")
        .agg(
            count("*").alias("records"),
            F.min("msg_ts").alias("first_seen"),
            F.max("msg_ts").alias("last_seen"),
        )
    )


def load_audit_daily(dfs_by_topic: Mapping[str, DataFrame]) -> DataFrame:
    """Count messages per topic and day, split into those that produced records and, by reason, those that did not."""
    parse_stats = {
        name: _get_message_parse_stats(df, fleet.TOPIC_SCHEMAS[name])
        for name, df in dfs_by_topic.items()
    }
    is_blank = col("blank")
    is_parseable = col("readable")
    n_records = col("records")
    return (
        union_with_source(parse_stats)
        .groupBy("source", "load_day")
        .agg(
            count("*").alias("messages"),
            count_if(is_blank).alias("blank"),
            count_if(~is_blank & ~is_parseable).alias("unreadable"),
            count_if(is_parseable & (n_records == 0)).alias("without_records"),
            count_if(n_records > 0).alias("with_records"),
            F.sum(n_records).alias("records"),
            F.sum(n_records - col("with_id")).alias("records_without_id"),
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile all columns in one pass: row count, null count, maximum string bytes and approximate distinct count."""

    def build_profile(field: StructField) -> Column:
        column = exact_column(field.name)
        max_bytes = (
            F.max(octet_length(column))
            if field.dataType == StringType()
            else lit(None).cast("int")
        )
        return struct(
            lit(field.name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(column.isNull()).alias("nulls"),
            max_bytes.alias("max_bytes"),
            hll_sketch_estimate(distinct_sketch(column)).alias("distinct_values"),
        )

    return df.agg(array(*map(build_profile, df.schema)).alias("profiles")).select(
        inline("profiles")
    )


def arrival_delay_percentiles(messages_df: DataFrame) -> DataFrame:
    """Compute daily arrival delay percentiles for status reports, to help choose a watermark delay."""
    delay_seconds = micros_between("timestamp", "msg_ts") / 1e6
    reports_df = fleet.status_reports(messages_df, "timestamp")
    delays_df = reports_df.select(
        utc_day("msg_ts").alias("load_day"), delay_seconds.alias("delay")
    )
    percentiles = (50, 95, 99)
    daily_df = delays_df.groupBy("load_day").agg(
        count("delay").alias("reports"),
        percentile_approx(
            "delay", [p / 100 for p in percentiles], _PERCENTILE_ACCURACY
        ).alias("found"),
        F.max("delay").alias("max_seconds"),
    )
    percentile_cols = (
        col("found")[index].alias(f"p{p}_seconds")
        for index, p in enumerate(percentiles)
    )
    return daily_df.where("reports > 0").select(
        "load_day", "reports", *percentile_cols, "max_seconds"
    )


def _get_message_parse_stats(
    messages_df: DataFrame, topic_schema: fleet.TopicSchema
) -> DataFrame:
    id_field = topic_schema.leaves[0]
    schema, records_expr = _get_schema_and_records_expr(
        topic_schema, build_raw_schema([id_field])
    )
    return (
        with_parsed_json(messages_df, schema)
        .withColumn("load_day", utc_day("msg_ts"))
        .selectExpr(
            "load_day",
            f"{IS_BLANK} AS blank",
            "document IS NOT NULL AS readable",
            f"coalesce(array_size({records_expr}), 0) AS records",
            f"coalesce(array_size(array_compact({records_expr}.{id_field.name})), 0) AS with_id",
        )
    )


def _find_undeclared_fields(
    messages_df: DataFrame, topic_schema: fleet.TopicSchema
) -> DataFrame:
    """Return one row per record and undeclared field.

    Most messages have none, so filtering on field names first skips the more expensive type detection for them.
    """
    record_type = MapType(StringType(), StringType())
    declared_fields = [field.name for field in topic_schema.leaves]
    if topic_schema.envelope == "flat":
        messages_df = messages_df.where(
            f"NOT {has_only_plain_members(VALUE_TEXT, declared_fields)}"
        )
    schema, records_expr = _get_schema_and_records_expr(topic_schema, record_type)
    undeclared_expr = f"array_except(map_keys(record), array({', '.join(map(sql_string, declared_fields))}))"
    drifted_df = with_parsed_json(messages_df, schema).where(
        f"exists({records_expr}, record -> array_size({undeclared_expr}) > 0)"
    )

    schema, records_expr = _get_schema_and_records_expr(
        topic_schema, record_type, STRING_MARKER
    )
    return (
        with_parsed_json(drifted_df.drop("document"), schema, mark_strings(VALUE_TEXT))
        .selectExpr("msg_ts", f"explode({records_expr}) AS record")
        .selectExpr("msg_ts", f"inline({distinct_entries('record')})")
        .selectExpr(
            "msg_ts",
            f"{unmark_string('key')} AS member",
            f"{json_kind('value')} AS json_type",
        )
        .where(~col("member").isin(declared_fields))
    )


def _get_schema_and_records_expr(
    topic_schema: fleet.TopicSchema, record_type: DataType, key_prefix: str = ""
) -> tuple[DataType, str]:
    """Return the message schema wrapping `record_type`, and a SQL expression for the records array in `document`."""
    payload_key = key_prefix + "payload"
    after_key = key_prefix + "after"
    if topic_schema.envelope == "list":
        return (
            StructType().add(payload_key, ArrayType(record_type)),
            f"document.{sql_name(payload_key)}",
        )
    if topic_schema.envelope == "change":
        schema = StructType().add(payload_key, StructType().add(after_key, record_type))
        return (
            schema,
            f"array_compact(array(document.{sql_name(payload_key)}.{sql_name(after_key)}))",
        )
    return record_type, "array_compact(array(document))"
