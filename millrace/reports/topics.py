"""Topic-level reports that do not parse message payloads."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    is_valid_utf8,
    isnull,
    length,
    lit,
    try_validate_utf8,
    when,
    xxhash64,
)

from millrace.messages import POSITION, union_with_source


def decode_records(messages: DataFrame) -> DataFrame:
    """Decode keys and values as text for inspection. Invalid UTF-8 becomes null and is flagged."""
    key = col("msg_key").cast("string")
    value = col("msg_value").cast("string")
    return messages.select(
        *POSITION,
        try_validate_utf8(key).alias("key_text"),
        try_validate_utf8(value).alias("value_text"),
        is_valid_utf8(key).alias("key_valid"),
        is_valid_utf8(value).alias("value_valid"),
        length("msg_value").alias("value_bytes"),
    ).withColumn("value_chars", length("value_text"))


def partition_summary(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Summarise each partition's offset range, offset gaps, volume and share of the topic's messages."""
    first_offset = F.min("msg_offset")
    last_offset = F.max("msg_offset")
    message_count = count("*")
    summary_df = (
        union_with_source(topics)
        .groupBy("source", "partition_no")
        .agg(
            first_offset.alias("first_offset"),
            last_offset.alias("last_offset"),
            message_count.alias("messages"),
            (last_offset - first_offset - message_count + 1).alias("missing_offsets"),
            count_if(col("msg_value").isNull()).alias("null_values"),
            coalesce(F.sum(length("msg_value")), lit(0)).alias("value_bytes"),
            F.max("msg_ts").alias("newest"),
        )
    )
    return summary_df.withColumn(
        "share", col("messages") / F.sum("messages").over(Window.partitionBy("source"))
    )


def hot_message_keys(
    topics: Mapping[str, DataFrame], min_percent: float = 1
) -> DataFrame:
    """Return the keys that account for at least `min_percent` of their topic's keyed messages. Counts are exact."""
    keyed_df = union_with_source(topics).dropna(subset="msg_key")
    key_counts_df = keyed_df.groupBy("source", "msg_key").agg(
        count("*").alias("estimated_messages")
    )
    topic_totals_df = keyed_df.groupBy("source").agg(count("*").alias("keyed_messages"))
    return key_counts_df.join(broadcast(topic_totals_df), "source").where(
        col("estimated_messages") * 100 >= col("keyed_messages") * min_percent
    )


def find_cross_partition_keys(
    topics: Mapping[str, DataFrame], key_col: str
) -> DataFrame:
    """Return the values of `key_col` that occur in more than one partition of a topic.

    `strays` counts a key's rows outside the partition where it occurs most often.

    A broker only guarantees ordering within a partition. For these keys, a sink that upserts in
    arrival order can end up with a stale row, and a tombstone does not delete all earlier messages.
    """
    keys_df = union_with_source(
        {name: df.select(key_col, "partition_no") for name, df in topics.items()}
    )
    partition_counts_df = (
        keys_df.dropna(subset=key_col)
        .groupBy("source", key_col, "partition_no")
        .count()
    )
    total = F.sum("count")
    return (
        partition_counts_df.groupBy("source", key_col)
        .agg(
            count("*").alias("partitions"),
            total.alias("records"),
            (total - F.max("count")).alias("strays"),
        )
        .where("partitions > 1")
    )


def verify_archive(archive_df: DataFrame, live_df: DataFrame) -> DataFrame:
    """Reconcile an archive with its live topic, per partition, before the broker is allowed to delete messages.

    `archived` counts the archive's distinct offsets and `repeats` its duplicates. Each live message up
    to the archive's last offset is `confirmed`, `altered` or `missing`. All live messages below the
    offset `keep_from` are confirmed. If a partition is absent from the archive, all of its live messages
    are missing. Only positions and checksums are shuffled, never message values.
    """
    # xxhash64 skips nulls, so include a flag to distinguish a null key from a null value.
    checksum = xxhash64("msg_ts", "msg_key", isnull("msg_key"), "msg_value")
    last_offsets_df = archive_df.groupBy("partition_no").agg(
        F.max("msg_offset").alias("last_offset")
    )
    overlap_df = live_df.join(broadcast(last_offsets_df), "partition_no", "left")
    overlap_df = overlap_df.where("last_offset IS NULL OR msg_offset <= last_offset")
    checksums_df = (
        archive_df.select(*POSITION, checksum.alias("exported"))
        .unionByName(
            overlap_df.select(*POSITION, checksum.alias("sent")),
            allowMissingColumns=True,
        )
        .groupBy(*POSITION)
        .agg(
            count("exported").alias("copies"),
            F.max("exported").alias("exported"),
            F.max("sent").alias("sent"),
        )
    )
    archive_hash = col("exported")
    live_hash = col("sent")
    first_unconfirmed = F.min(
        when(
            live_hash.isNotNull() & ~live_hash.eqNullSafe(archive_hash),
            col("msg_offset"),
        )
    )
    return checksums_df.groupBy("partition_no").agg(
        count(archive_hash).alias("archived"),
        (F.sum("copies") - count(archive_hash)).alias("repeats"),
        count_if(live_hash == archive_hash).alias("confirmed"),
        count_if(live_hash != archive_hash).alias("altered"),
        count_if(archive_hash.isNull()).alias("missing"),
        coalesce(first_unconfirmed, F.max("msg_offset") + 1).alias("keep_from"),
    )
