"""Skew-tolerant window functions over each key's ordered rows.

A window partitioned by key puts all of that key's rows into one task. A `Timeline` splits skewed
keys into consecutive slices, runs the window within each slice, and propagates one summary row per
slice across the boundaries. Boundaries are sampled, which affects load balance but never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    expr,
    greatest,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    try_element_at,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import TimestampType

from millrace.session import task_count

MIN_SLICE_ROWS = 20_000
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 50
_SLICE = "_slice"


@dataclass(frozen=True)
class WindowFeature:
    """A value computed for each row from other rows with the same key."""

    value: Column
    # The window function, applied both to rows within a slice and to summaries across slices.
    over: Callable[[Column, WindowSpec], Column]
    # The aggregate that summarizes a slice, given the value and the ordering column.
    summary: Callable[[Column, Column], Column]
    # Combines the result within the row's slice with the result from the other slices.
    combine: Callable[[Column, Column], Column]


def last_before(value: Column) -> WindowFeature:
    """Build a feature for the last non-null `value` in the preceding rows."""
    return WindowFeature(
        value,
        lambda col, window: last(col, ignorenulls=True).over(
            _preceding_rows_window(window)
        ),
        lambda col, order: max_by(col, when(col.isNotNull(), order)),
        coalesce,
    )


def next_value(value: Column) -> WindowFeature:
    """Build a feature for the next row's `value`, or null in a key's last row. `value` must never be null."""
    return WindowFeature(
        value, lambda col, window: lead(col).over(window), min_by, coalesce
    )


def max_before(value: Column) -> WindowFeature:
    """Build a feature for the maximum `value` in the preceding rows."""
    return WindowFeature(
        value,
        lambda col, window: F.max(col).over(_preceding_rows_window(window)),
        lambda col, _: F.max(col),
        greatest,
    )


def count_before(condition: Column) -> WindowFeature:
    """Build a feature that counts the preceding rows matching `condition`."""
    return WindowFeature(
        condition.cast("long"),
        lambda col, window: coalesce(
            F.sum(col).over(_preceding_rows_window(window)), lit(0)
        ),
        lambda col, _: F.sum(col),
        lambda in_slice, cross_slice: in_slice + coalesce(cross_slice, lit(0)),
    )


@dataclass(frozen=True)
class Timeline:
    """Rows that are totally ordered within each key. Create instances with `Timeline.of`."""

    rows: DataFrame
    key: str
    order: Sequence[str]
    # Hashes of the skewed keys that were split; bounded by the number of slices.
    long_keys: Sequence[int]

    @classmethod
    def of(cls, df: DataFrame, key: str, order_cols: Sequence[str]) -> Timeline:
        """Assign the rows of `df` to slices. `df` is scanned several times, so materialize or cache it.

        The key and order columns must be non-null, and the order columns must be integers or timestamps.
        """
        key_hash = xxhash64(key)
        sort_key = array(key_hash, *(_as_long(df, name) for name in order_cols))
        boundaries = _compute_slice_boundaries(df, sort_key)
        skewed_keys = sorted({boundary[0] for boundary in boundaries})
        slice_index = (
            when(
                key_hash.isin(skewed_keys), _get_slice_index(sort_key, boundaries)
            ).otherwise(0)
            if boundaries
            else lit(0)
        )
        return cls(df.withColumn(_SLICE, slice_index), key, order_cols, skewed_keys)

    def look(self, **features: WindowFeature) -> Timeline:
        """Add one column per window feature. Subsequent calls reuse the same shuffle."""
        slice_window = Window.partitionBy(self.key, _SLICE).orderBy(*self.order)
        df = self.rows.withColumns(
            {
                name: feature.over(feature.value, slice_window)
                for name, feature in features.items()
            }
        )
        if self.long_keys:
            combined = {
                name: feature.combine(F.col(name), F.col("_carried")[name])
                for name, feature in features.items()
            }
            # Safe to broadcast: one row per slice, so the size depends on task count, not data volume.
            cross_slice_df = broadcast(self._carried(features))
            df = (
                df.join(cross_slice_df, [self.key, _SLICE], "left")
                .withColumns(combined)
                .drop("_carried")
            )
        return self._with(df)

    def where(self, condition: Column) -> Timeline:
        return self._with(self.rows.where(condition))

    def select(self, *columns: Column | str) -> DataFrame:
        return self.rows.select(*columns)

    def _carried(self, features: dict[str, WindowFeature]) -> DataFrame:
        order = struct(*self.order)
        summaries_df = (
            self.rows.where(xxhash64(self.key).isin(self.long_keys))
            .groupBy(self.key, _SLICE)
            .agg(
                *(
                    feature.summary(feature.value, order).alias(name)
                    for name, feature in features.items()
                )
            )
        )
        key_window = Window.partitionBy(self.key).orderBy(_SLICE)
        cross_slice = struct(
            *(
                feature.over(F.col(name), key_window).alias(name)
                for name, feature in features.items()
            )
        )
        return summaries_df.select(self.key, _SLICE, cross_slice.alias("_carried"))

    def _with(self, df: DataFrame) -> Timeline:
        return Timeline(df, self.key, self.order, self.long_keys)


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _as_long(df: DataFrame, name: str) -> Column:
    is_timestamp = isinstance(df.schema[name].dataType, TimestampType)
    return unix_micros(name) if is_timestamp else F.col(name).cast("long")


def _compute_slice_boundaries(df: DataFrame, sort_key: Column) -> list[list[int]]:
    """Return the sort keys at which new slices begin, in order. Keys smaller than a slice are not split."""
    row_count = df.count()
    rows_per_slice = max(
        MIN_SLICE_ROWS, row_count // (_SLICES_PER_TASK * task_count(df.sparkSession))
    )
    if row_count <= 2 * rows_per_slice:
        return []
    samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
    sample_df = df.sample(samples_per_slice / rows_per_slice, seed=0).select(
        sort_key.alias("place")
    )
    rank = row_number().over(Window.partitionBy(F.col("place")[0]).orderBy("place"))
    boundaries_df = sample_df.withColumn("rank", rank).where(
        F.col("rank") % samples_per_slice == 0
    )
    return sorted(row.place for row in boundaries_df.collect())


def _get_slice_index(sort_key: Column, boundaries: list[list[int]]) -> Column:
    """Count the boundaries at or before `sort_key` using binary search."""
    boundaries_sql = ", ".join(
        f"array({', '.join(f'{number}L' for number in boundary)})"
        for boundary in boundaries
    )
    sorted_boundaries = expr(f"array({boundaries_sql})")
    strides = lit([2**power for power in reversed(range(len(boundaries).bit_length()))])

    def advance(index: Column, stride: Column) -> Column:
        return when(
            try_element_at(sorted_boundaries, index + stride) <= sort_key,
            index + stride,
        ).otherwise(index)

    return aggregate(strides, lit(0), advance)
