"""The message schema shared by all sources, and the sort orders defined on it."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MESSAGE_SCHEMA = StructType(
    [
        StructField("msg_offset", LongType()),
        StructField("partition_no", IntegerType()),
        StructField("topic", StringType()),
        StructField("msg_key", BinaryType()),
        StructField("msg_value", BinaryType()),
        StructField("msg_ts", TimestampType()),
        StructField("ts_type", IntegerType()),
    ]
)

# Identifies a message within its topic.
POSITION = ("partition_no", "msg_offset")
# Identifies one element of a list message.
ITEM_POSITION = (*POSITION, "item_index")

# "Log order": the total order used to determine the first or last message across partitions.
LOG_ORDER = ("msg_ts", *POSITION)
ITEM_ORDER = (*LOG_ORDER, "item_index")


def union_with_source(dfs_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames of several topics, adding each topic's name as the `source` column."""
    tagged_dfs = (
        df.select(lit(name).alias("source"), "*") for name, df in dfs_by_source.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)
