"""Salted joins that spread hot keys across several tasks.

Adaptive query execution cannot split a skewed key in a stateful stream join. Instead, each hot key
gets a grid of salt buckets: a left record is hashed to one grid row and replicated across it, and a
right record is hashed to one grid column and replicated down it, so every pair matches in exactly
one bucket. By default, other keys have a single bucket and are never replicated.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, broadcast, desc, lit

from millrace.functions.literals import sql_string
from millrace.session import can_broadcast, task_count

SALT_COLUMN = "_lane"
SAMPLE_FRACTION = 0.02
_SALT_BUCKETS_PER_TASK = 4
_MIN_SAMPLES_PER_SALT_BUCKET = 100


@dataclass(frozen=True)
class SaltPlan:
    """The number of splits per key on each side of a salted join.

    Attributes:
        hot: The number of left and right splits for each hot key.
        least: Minimum number of right splits for every key, to guard against keys that become hot later.
    """

    hot: Mapping[str, Sequence[int]] = field(default_factory=dict)
    least: int = 1

    @classmethod
    def from_samples(
        cls,
        left: DataFrame,
        right: DataFrame,
        key: str,
        min_buckets: int = 1,
        fallback_buckets: int = 1,
    ) -> SaltPlan:
        """Allocate salt buckets in proportion to each key's frequency in two samples taken at the same rate.

        If the samples are too small to detect hot keys, every key gets at least `fallback_buckets` buckets.
        """
        n_tasks = task_count(left.sparkSession)
        n_buckets = _SALT_BUCKETS_PER_TASK * n_tasks
        tagged_keys = left.select(key, lit(1).alias("is_left")).union(
            right.select(key, lit(0))
        )
        counts = (
            tagged_keys.dropna()
            .rollup(key)
            .agg(F.sum("is_left").alias("left"), F.count("*").alias("rows"))
        )
        # At most `n_buckets` keys can each fill a bucket. The rollup's grand total sorts ahead of them.
        top_counts = counts.orderBy(desc("rows"), asc_nulls_first(key)).take(
            n_buckets + 1
        )
        sample_size = top_counts[0].rows if top_counts else 0
        if sample_size < _MIN_SAMPLES_PER_SALT_BUCKET * n_tasks:
            min_buckets = max(min_buckets, fallback_buckets)
        rows_per_bucket = max(_MIN_SAMPLES_PER_SALT_BUCKET, sample_size // n_buckets)
        splits_by_key = {
            row[key]: (
                max(1, row.left // rows_per_bucket),
                max(min_buckets, (row.rows - row.left) // rows_per_bucket),
            )
            for row in top_counts[1:]
        }
        return cls(
            {
                value: splits
                for value, splits in splits_by_key.items()
                if splits != (1, min_buckets)
            },
            min_buckets,
        )

    def left(self, df: DataFrame, key: str, identity: Sequence[str]) -> DataFrame:
        """Add `SALT_COLUMN` to the left side; `identity` lists the columns that identify a row.

        Salts are derived from the row's own values, so they are deterministic across task retries.
        """
        grid_rows, grid_cols = self._grid(key)
        first_salt = f"pmod(hash({', '.join(identity)}), {grid_rows}) * {grid_cols}"
        return df.selectExpr(
            "*",
            f"explode(sequence({first_salt}, {first_salt} + {grid_cols} - 1)) AS {SALT_COLUMN}",
        )

    def right(self, df: DataFrame, key: str, identity: Sequence[str]) -> DataFrame:
        """Add `SALT_COLUMN` to the right side. Rows with a null join key never match, so they can take any salt."""
        grid_rows, grid_cols = self._grid(key)
        row_hash = f"hash({', '.join(identity)})"
        first_salt = f"if({key} IS NULL, {row_hash}, pmod({row_hash}, {grid_cols}))"
        last_salt = f"{first_salt} + ({grid_rows} - 1) * {grid_cols}"
        return df.selectExpr(
            "*",
            f"explode(sequence({first_salt}, {last_salt}, {grid_cols})) AS {SALT_COLUMN}",
        )

    def _grid(self, key: str) -> tuple[str, str]:
        """Return SQL expressions for the number of rows and columns in a key's salt grid."""

        def split_count_expr(side: int, default: int) -> str:
            overrides = {
                sql_string(value): splits[side]
                for value, splits in self.hot.items()
                if splits[side] != default
            }
            if not overrides:
                return str(default)
            map_entries = ", ".join(
                f"{literal}, {count}" for literal, count in overrides.items()
            )
            return f"if({key} IN ({', '.join(overrides)}), map({map_entries})[{key}], {default})"

        return split_count_expr(0, 1), split_count_expr(1, self.least)


def join_lookup_table(
    facts: DataFrame,
    lookup_df: DataFrame,
    key: str,
    *,
    identity: Sequence[str],
    sample: DataFrame,
    how: str = "left",
) -> DataFrame:
    """Join streaming or batch facts to a stored lookup table that has one row per key.

    The table is broadcast if its files fit within the session's broadcast threshold. Otherwise both
    sides are shuffled, and the keys that are hot in `sample`, a sample of the facts, are salted.
    """
    if can_broadcast(lookup_df):
        return facts.join(broadcast(lookup_df), key, how)
    plan = SaltPlan.from_samples(lookup_df.limit(0), sample, key)
    return (
        plan.right(facts, key, identity)
        .join(plan.left(lookup_df, key, [key]), [key, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )
