"""Helpers for computing narrow lookup tables by id and joining them back to wide rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, max_by, struct

from millrace.functions.literals import exact_column
from millrace.llm.bloom_cascade import BloomFilter
from millrace.session import materialize

# About 16 MB as a hash table, for rows with a few numeric columns.
BROADCAST_ROWS = 250_000
# A 4 MB Bloom filter. The false positive rate is 1 in 250 at four ids per word, and 1 in 4 at sixteen.
SIEVE_WORDS = 1 << 19


def prepare_lookup(lookup: DataFrame) -> DataFrame:
    """Prepare a table with a few numeric columns as the right side of a join.

    The table is materialized and counted, and broadcast if it has at most `BROADCAST_ROWS` rows. Otherwise the
    join shuffles two plain scans, the plan shape that lets adaptive query execution split skewed partitions.
    """
    materialized = materialize(lookup)
    return (
        broadcast(materialized)
        if materialized.count() <= BROADCAST_ROWS
        else materialized
    )


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Keep the row with the greatest `order_by` value for each `key`, dropping rows with a null key.

    If there are no duplicates, only the keys are shuffled.
    """
    df = df.where(col(key).isNotNull())
    duplicate_keys = materialize(
        df.groupBy(key).agg(F.count("*").alias("rows")).where("rows > 1").select(key)
    )
    if not duplicate_keys.count():
        return df
    same_key = df[key] == duplicate_keys[key]
    row_struct = struct(*map(exact_column, df.columns))
    deduped = (
        df.join(duplicate_keys, same_key, "left_semi")
        .groupBy(key)
        .agg(max_by(row_struct, struct(order_by)))
    )
    return df.join(duplicate_keys, same_key, "left_anti").union(
        deduped.toDF("key", "row").select("row.*")
    )


def join_on_doc_id(docs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Inner join `docs` on `doc_id` to a lookup table with a few numeric columns.

    If the lookup is too large to broadcast, a Bloom filter drops most unmatched documents before the shuffle.
    """
    lookup, may_match = _prepare_lookup_and_filter(lookup)
    return docs.where(may_match).join(lookup, "doc_id")


def anti_join_on_doc_id(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `excluded`, with their columns unchanged.

    If there are too many ids to broadcast, documents that a Bloom filter rules out as matches bypass the shuffle.
    """
    ids, may_match = _prepare_lookup_and_filter(excluded.select("doc_id"))
    return (
        docs.where(may_match)
        .join(ids, docs["doc_id"] == ids["doc_id"], "left_anti")
        .union(docs.where(~may_match))
    )


def _prepare_lookup_and_filter(lookup: DataFrame) -> tuple[DataFrame, Column]:
    """Like `prepare_lookup`, but also return a Bloom filter predicate on `doc_id`, or true if it would not help."""
    materialized = materialize(lookup)
    count = materialized.count()
    if count <= BROADCAST_ROWS:
        return broadcast(materialized), lit(True)
    if count > 16 * SIEVE_WORDS:
        return materialized, lit(True)
    key = col("doc_id").cast("long")
    return materialized, BloomFilter.of(
        materialized.select(key.alias("key")), 0, min(count // 4 + 1, SIEVE_WORDS)
    ).passes(key)
