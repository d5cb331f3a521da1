"""Choose the number of shuffle partitions from the size of the data.

The session's task count is fixed, so the amount each task sorts or aggregates grows with the input.
File sizes are a poor estimate, since messages compress tenfold or more, so row sizes are measured instead.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, octet_length

from millrace.functions.literals import exact_column
from millrace.session import task_count

# Target input size per task. Each sort or aggregation in the task holds its own copy of the rows.
_TASK_BYTES = 64 << 20


def estimate_total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of flat rows.

    Each row counts as a header, one word per column, and the length of its string and binary values.
    """
    variable_length_cols = [
        exact_column(name) for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    lengths = (
        coalesce(F.sum(octet_length(column)), lit(0)) for column in variable_length_cols
    )
    return sum(lengths, count("*") * 8 * (2 + len(df.columns)))


def get_task_count(spark: SparkSession, size: int) -> int:
    """Return a task count that bounds the input per task, given a `size` from `estimate_total_bytes`."""
    return max(task_count(spark), math.ceil(size / _TASK_BYTES))
