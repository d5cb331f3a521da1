"""Merge rows into one per key using commutative and associative rules.

Every rule supports map-side partial aggregation, so even a hot key with a third of all rows sends
only one row per task into the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from millrace.functions.literals import exact_column, sql_name

VERSION = "_version"
DELETED = "_deleted"


def select_with_version(
    df: DataFrame, columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Select `columns` and a `VERSION` struct that orders rows by the SQL expressions in `order_by`, nulls first."""
    return df.selectExpr(
        *map(sql_name, columns), f"struct({', '.join(order_by)}) AS {VERSION}"
    )


def get_latest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each key with `columns` from its latest row according to `order_by`."""
    latest = expr(f"max_by({_struct_expr(columns)}, {_struct_expr(order_by)}) AS last")
    return df.groupBy(*keys).agg(latest).selectExpr(*keys, "last.*")


@dataclass(frozen=True)
class MergeRule:
    """Defines how rows with the same key are merged into one row.

    Attributes:
        keys: The columns that identify a row; null is treated as a regular key value.
        latest: Maps each version column to the columns taken together from the row with the
            highest version. A row with a null version does not update these columns.
        totals: Maps each accumulated column to its aggregate function, such as `sum`.
        view: SQL expressions exposed to readers; defaults to all but the internal metadata columns.
        spent: A SQL predicate for dropping merged rows that no longer have any effect, such as zero sums.

    Rows whose `DELETED` column is true are hidden from readers but retained as tombstones, so that
    an older version cannot restore them.
    """

    keys: Sequence[str]
    latest: Mapping[str, Sequence[str]] = field(default_factory=dict)
    totals: Mapping[str, str] = field(default_factory=dict)
    view: Sequence[str] = ()
    spent: str = ""

    @classmethod
    def replacing(cls, df: DataFrame, keys: Sequence[str]) -> MergeRule:
        """Create a rule that keeps the entire row with the highest `VERSION`."""
        return cls(
            keys,
            latest={
                VERSION: [name for name in df.columns if name not in (*keys, VERSION)]
            },
        )

    def merge(self, df: DataFrame) -> DataFrame:
        """Return one row per key, with the same columns as `df`. The result can be merged again."""
        aggregates = [
            f"{agg_fn}({sql_name(name)}) AS {sql_name(name)}"
            for name, agg_fn in self.totals.items()
        ]
        output_exprs = {name: sql_name(name) for name in (*self.keys, *self.totals)}
        for version, columns in self.latest.items():
            version_col = sql_name(version)
            aggregates.append(
                f"max_by({_struct_expr([version, *columns])}, {version_col}) AS {version_col}"
            )
            output_exprs.update(
                {
                    name: f"{version_col}.{sql_name(name)}"
                    for name in (version, *columns)
                }
            )
        merged_df = df.groupBy(*map(exact_column, self.keys)).agg(
            *map(expr, aggregates)
        )
        merged_df = merged_df.selectExpr(*(output_exprs[name] for name in df.columns))
        return merged_df.where(f"NOT ({self.spent})") if self.spent else merged_df

    def present(self, merged_df: DataFrame) -> DataFrame:
        """Return the reader-facing view of merged rows, excluding tombstones."""
        if DELETED in merged_df.columns:
            merged_df = merged_df.where(f"NOT {DELETED}")
        return (
            merged_df.selectExpr(*self.view)
            if self.view
            else merged_df.drop(DELETED, *self.latest)
        )


def _struct_expr(columns: Sequence[str]) -> str:
    return f"struct({', '.join(map(sql_name, columns))})"
