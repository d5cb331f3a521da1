"""Helpers for using Python names and values as Spark SQL identifiers and literals."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, create_map, lit, try_element_at


def sql_name(name: str) -> str:
    """Quote any column or field name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """Quote `text` as a SQL string literal. Also escape `${name}`, which Spark substitutes even inside literals."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def sql_struct(fields: Mapping[str, str]) -> str:
    """Build a `named_struct` from a mapping of field names to SQL expressions."""
    return f"named_struct({', '.join(f'{sql_string(name)}, {value}' for name, value in fields.items())})"


def exact_column(name: str) -> Column:
    """Return the column with exactly this name, even if the name contains dots."""
    return col(sql_name(name))


def map_lookup(mapping: Mapping, key: Column, map_type: str) -> Column:
    """Look up `key` in `mapping`, returning null if absent. The search is linear, so put common keys first."""
    map_col = create_map(*(lit(part) for entry in mapping.items() for part in entry))
    return try_element_at(map_col.cast(map_type), key)
