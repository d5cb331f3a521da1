"""Helpers for aggregate metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import hll_sketch_agg, when, xxhash64

# 2^14 registers give a standard error of 0.8%.
_SKETCH_PRECISION = 14


def is_finite(number: Column) -> Column:
    """Check that `number` is neither infinite nor NaN, which Spark sorts above infinity. Nulls stay null."""
    return F.abs(number) < float("inf")


def distinct_sketch(value: Column) -> Column:
    """Build a mergeable HyperLogLog sketch of the non-null values.

    Values are hashed first because the sketch supports only a few types and skips empty strings.
    """
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _SKETCH_PRECISION)
