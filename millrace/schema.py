"""Declarative message schemas: the JSON fields to read, their types and their output column names.

The conversion methods take and return SQL expression strings, like `functions.conversions`.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from millrace.functions.conversions import as_date, as_number, as_time
from millrace.functions.literals import sql_name, sql_struct

SIMPLE_TYPES = ("string", "double", "timestamp", "long", "int", "boolean", "date")

# Leaf types that require unquoted JSON values, mapped to a regex of the variant types they accept.
_UNQUOTED_TYPES = {
    "double": "^(BIGINT|DECIMAL|DOUBLE)",
    "decimal": "^(BIGINT|DECIMAL|DOUBLE)",
    "long": "^BIGINT",
    "int": "^BIGINT",
    "boolean": "^BOOLEAN",
}


def is_leaf_type(type_name: str) -> bool:
    """Return whether `type_name` is one of `SIMPLE_TYPES` or a `decimal(p,s)` that Spark supports."""
    decimal_match = re.fullmatch(r"decimal\( *([0-9]+) *, *([0-9]+) *\)", type_name)
    if not decimal_match:
        return type_name in SIMPLE_TYPES
    precision, scale = map(int, decimal_match.groups())
    return 1 <= precision <= 38 and scale <= precision


@dataclass(frozen=True)
class Leaf:
    """A JSON field that maps to a column. It is read as `from_type`, then converted to `to_type`.

    A `string` leaf accepts any JSON value as text. If either type is `timestamp`, the column is a
    timestamp, parsed from any format that `as_time` supports. Values that cannot be converted become null.
    """

    name: str
    from_type: str = "string"
    to_type: str | None = None
    alias: str | None = None

    @property
    def column_name(self) -> str:
        return self.alias or self.name

    @property
    def is_text(self) -> bool:
        """Whether the column holds the field's text without conversion."""
        return self.from_type == "string" and self.to_type in (None, "string")

    @property
    def raw_type(self) -> DataType:
        """The type given to the JSON parser: variant or string, as neither can fail and null out sibling fields."""
        is_unquoted = (
            not self._is_time and _get_base_type(self.from_type) in _UNQUOTED_TYPES
        )
        return VariantType() if is_unquoted else StringType()

    def typed(self, raw_expr: str, depth: int = 0) -> str:
        """Return a SQL expression that reads the parsed field as `from_type`."""
        if self._is_time:
            return as_time(raw_expr)
        if self.from_type == "string":
            return raw_expr
        if self.from_type == "date":
            return as_date(raw_expr)
        type_check = f"schema_of_variant({raw_expr}) RLIKE '{_UNQUOTED_TYPES[_get_base_type(self.from_type)]}'"
        return f"if({type_check}, try_variant_get({raw_expr}, '$', '{self.from_type}'), NULL)"

    def converted(self, typed_expr: str) -> str:
        """Return a SQL expression that converts a `from_type` value to `to_type`."""
        if self._is_time or self.to_type in (None, self.from_type):
            return typed_expr
        if self.to_type == "date":
            return as_date(f"CAST({typed_expr} AS STRING)")
        if self.from_type == "string" and _get_base_type(self.to_type) in (
            "double",
            "decimal",
        ):
            return as_number(typed_expr, self.to_type)
        return f"try_cast({typed_expr} AS {self.to_type})"

    @property
    def _is_time(self) -> bool:
        return "timestamp" in (self.from_type, self.to_type)


@dataclass(frozen=True)
class Object:
    """A field that holds a nested JSON object."""

    name: str
    fields: Sequence[Field]

    @property
    def raw_type(self) -> DataType:
        return build_raw_schema(self.fields)

    def typed(self, raw_expr: str, depth: int = 0) -> str:
        return typed_struct_expr(raw_expr, self.fields, depth)


@dataclass(frozen=True)
class Array:
    """A field that holds an array of nullable objects. Any other content makes the whole field null."""

    name: str
    fields: Sequence[Field]

    @property
    def raw_type(self) -> DataType:
        return ArrayType(build_raw_schema(self.fields))

    def typed(self, raw_expr: str, depth: int = 0) -> str:
        element = f"_element{depth}"
        return f"transform({raw_expr}, {element} -> {typed_struct_expr(element, self.fields, depth + 1)})"


Field = Leaf | Object | Array


def build_raw_schema(fields: Sequence[Field]) -> StructType:
    return StructType([StructField(field.name, field.raw_type) for field in fields])


def typed_struct_expr(raw_expr: str, fields: Sequence[Field], depth: int = 0) -> str:
    """Build a struct expression that reads every leaf as its `from_type`. `depth` is the array nesting level."""
    field_exprs = {
        field.name: field.typed(f"{raw_expr}.{sql_name(field.name)}", depth)
        for field in fields
    }
    return f"if({raw_expr} IS NULL, NULL, {sql_struct(field_exprs)})"


def leaf_column_exprs(raw_expr: str, leaves: Sequence[Leaf]) -> list[str]:
    """Build converted, aliased column expressions for the top-level fields of a parsed object."""
    return [
        f"{leaf.converted(leaf.typed(f'{raw_expr}.{sql_name(leaf.name)}'))} AS {sql_name(leaf.column_name)}"
        for leaf in leaves
    ]


def column_names(leaves: Sequence[Leaf]) -> tuple[str, ...]:
    return tuple(leaf.column_name for leaf in leaves)


def walk_fields(
    fields: Sequence[Field], parent_path: tuple[str, ...] = ()
) -> Iterator[tuple[tuple[str, ...], Field]]:
    """Yield `(path, field)` for every field, depth first in declaration order."""
    for field in fields:
        path = (*parent_path, field.name)
        yield path, field
        if not isinstance(field, Leaf):
            yield from walk_fields(field.fields, path)


def _get_base_type(type_name: str) -> str:
    return type_name.partition("(")[0]
