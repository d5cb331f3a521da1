"""Strict JSON parsing on top of `from_json`.

`from_json` alone is too permissive for ingestion: it ignores input after the first value, returns
a struct of nulls for malformed JSON, and keeps an earlier value when a duplicate key has the
wrong type. These expressions handle those cases while still parsing a valid message only once.
They reference `text` several times, so it should be a column rather than an expensive expression.
It may contain invalid UTF-8 bytes, which are decoded as U+FFFD.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Sequence

from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from millrace.functions.conversions import matches
from millrace.functions.literals import sql_name, sql_string, sql_struct

# Prefix that `mark_strings` adds to every key and string value.
STRING_MARKER = '"'

_CORRUPT_RECORD_COLUMN = "_millrace_fault"
# Random field name that producers cannot predict.
_SENTINEL = f"_{secrets.token_hex(8)}"
_STRICT = f"""map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', '{_CORRUPT_RECORD_COLUMN}'
)"""
_CONTAINER_KINDS = {StructType: "object", MapType: "object", ArrayType: "array"}
_KINDS_BY_FIRST_CHARACTER = """map(
    '{', 'object', '[', 'array', '"', 'string', 't', 'boolean', 'f', 'boolean', 'n', 'null'
)"""
_STRING_CONTENT = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
# Printable ASCII that needs no JSON escaping. Java matches listed characters by table lookup, far faster than ranges.
_PLAIN_CHARACTERS = "".join(
    character for character in map(chr, range(32, 127)) if character not in '"\\'
)
_PLAIN_STRING = f'"[{re.escape(_PLAIN_CHARACTERS)}]*"'
_PLAIN_LITERAL = r"(?:-?(?:0|[1-9]\d*)(?:\.\d+)?|true|false|null)"


def parse_object(text: str, schema: StructType | MapType) -> str:
    """Parse `text` with `schema`, returning null unless it is exactly one JSON object.

    Leaf fields are strings or variants, which accept any JSON value. A struct or map field is null
    unless its value is an object. An array is null unless it contains only objects and nulls.
    """
    if isinstance(schema, MapType):
        return _parse_with_sentinel(text, schema)
    if any(field.dataType != StringType() for field in schema):
        # Spark reports type mismatches and syntax errors the same way, so revalidate before falling back.
        is_object = f"{json_kind(text)} = 'object' AND {is_json(text)}"
        return _parse_with_sentinel(
            text,
            schema,
            otherwise=f"if({is_object}, {_parse_by_level(text, schema)}, NULL)",
        )
    if not all(re.fullmatch(r"\w+", name, re.ASCII) for name in schema.names):
        return _parse_with_sentinel(text, schema)
    return _parse_plain_object(
        text, schema.names, otherwise=_parse_with_sentinel(text, schema)
    )


def has_only_plain_members(text: str, names: Sequence[str]) -> str:
    """Cheaply check that `text` is an object with no keys outside `names`. False negatives are possible."""
    return _is_plain_object(
        text,
        f'"(?:{"|".join(map(re.escape, names))})":(?:{_PLAIN_STRING}|{_PLAIN_LITERAL})',
    )


def is_json(text: str) -> str:
    """Check whether `text` is exactly one JSON value of any type."""
    return _parse_with_sentinel(text, StringType(), intact="true", otherwise="false")


def unquote(text: str) -> str:
    """Decode `text` if it is exactly one JSON string, otherwise return null."""
    return f"if({json_kind(text)} = 'string', {_parse_with_sentinel(text, StringType())}, NULL)"


def array_objects(text: str) -> str:
    """Return a JSON array's elements as strings, with non-objects as null. Return null if it is not an array."""
    objects = f"""zip_with(
        from_json({text}, 'array<string>'),
        from_json({mark_strings(text)}, 'array<string>'),
        (_element, _marked) -> if({json_kind("_marked")} = 'object', _element, NULL)
    )"""
    return f"if({json_kind(text)} = 'array' AND {is_json(text)}, {objects}, NULL)"


def distinct_entries(map_expr: str) -> str:
    """Return the deduplicated (`key`, `value`) entries of an object that was parsed as a map.

    The parser keeps every occurrence of a duplicate key; only the last one is returned.
    """
    keys = f"map_keys({map_expr})"
    entries = f"map_entries({map_expr})"
    is_last = f"array_position(reverse({keys}), _entry.key) = size({map_expr}) - _index"
    has_unique_keys = f"size(array_distinct({keys})) = size({map_expr})"
    return f"if({has_unique_keys}, {entries}, filter({entries}, (_entry, _index) -> {is_last}))"


def json_kind(text: str) -> str:
    """Classify valid JSON as 'object', 'array', 'string', 'boolean', 'null' or 'number'. SQL null is 'null'."""
    first_char = (
        rf"substring(trim(LEADING ' \t\r\n' FROM coalesce({text}, 'null')), 1, 1)"
    )
    return (
        f"coalesce(try_element_at({_KINDS_BY_FIRST_CHARACTER}, {first_char}), 'number')"
    )


def mark_strings(text: str) -> str:
    """Prefix the content of every JSON string with `STRING_MARKER`.

    When parsed as strings, the string "[1]" and the array [1] are identical. After marking, `json_kind`
    can distinguish them. Valid JSON stays valid and malformed JSON stays malformed.
    """
    replacement = r'"\\"$1'
    return f"regexp_replace({text}, {sql_string(_STRING_CONTENT)}, {sql_string(replacement)})"


def unmark_string(content: str) -> str:
    """Strip the `STRING_MARKER` prefix from a marked key or string value."""
    return f"substring({content}, {1 + len(STRING_MARKER)})"


def get_marked_member(marked_object: str, name: str) -> str:
    """Extract one field's marked text from a valid, marked JSON object."""
    field = STRING_MARKER + name
    return f"{_from_json(marked_object, StructType().add(field, 'string'))}.{sql_name(field)}"


def _parse_plain_object(text: str, names: Sequence[str], otherwise: str) -> str:
    """Extract plain ASCII string fields from a compact, flat object using substring operations.

    This fast path covers most short messages, where parser initialization costs more than the parsing.
    Without escapes, `"name":"` can only be the start of that field.
    """
    other_field_pattern = f'(?!"(?:{"|".join(names)})"){_PLAIN_STRING}:{_PLAIN_LITERAL}'

    def extract_value(name: str) -> str:
        prefix = sql_string(f'"{name}":"')
        remainder = f"substring_index({text}, {prefix}, -1)"
        return f"""if(contains({text}, {prefix}), substring_index({remainder}, '"', 1), NULL)"""

    is_plain = _is_plain_object(
        text, f"{_PLAIN_STRING}:{_PLAIN_STRING}|{other_field_pattern}"
    )
    return f"if({is_plain}, {sql_struct({name: extract_value(name) for name in names})}, {otherwise})"


def _is_plain_object(text: str, field_pattern: str) -> str:
    """Check whether `text` is a compact object whose fields all match `field_pattern`."""
    return matches(text, rf'\{{(?:(?:{field_pattern})(?:,(?=")|(?=\}})))*+\}}')


def _parse_with_sentinel(
    text: str, item_type: DataType, intact: str | None = None, otherwise: str = "NULL"
) -> str:
    """Parse `text` wrapped in an array with a sentinel as the second element, so trailing input is rejected.

    The input could close the array early, but cannot forge the sentinel or reopen the array without the random token.
    """
    item, sentinel = f"_frame.{_SENTINEL}[0]", f"get(_frame.{_SENTINEL}, 1)"
    sentinel_json = f'{{"{_SENTINEL}":0}}'
    if isinstance(item_type, StructType):
        fields = sql_struct(
            {name: f"{item}.{sql_name(name)}" for name in item_type.names}
        )
        item, has_sentinel = (
            f"if({item} IS NULL, NULL, {fields})",
            f"{sentinel}.{_SENTINEL} IS NOT NULL",
        )
        item_type = StructType([*item_type, StructField(_SENTINEL, StringType())])
    elif isinstance(item_type, MapType):
        has_sentinel = f"map_contains_key({sentinel}, '{_SENTINEL}')"
    else:
        has_sentinel = f"{sentinel} = '{sentinel_json}'"
    schema = (
        StructType()
        .add(_SENTINEL, ArrayType(item_type))
        .add(_CORRUPT_RECORD_COLUMN, "string")
    )
    parsed = _from_json(
        f"""concat('{{"{_SENTINEL}":[', {text}, ',{sentinel_json}]}}')""",
        schema,
        _STRICT,
    )
    is_valid = f"_frame.{_CORRUPT_RECORD_COLUMN} IS NULL AND size(_frame.{_SENTINEL}) = 2 AND {has_sentinel}"
    return _let("_frame", parsed, f"if({is_valid}, {intact or item}, {otherwise})")


def _parse_by_level(text: str, schema: DataType, depth: int = 0) -> str:
    """Parse valid JSON one level at a time, so a container type mismatch does not affect sibling fields."""
    if isinstance(schema, MapType):
        return _from_json(text, schema)
    level_var = f"_level{depth}"
    if isinstance(schema, ArrayType):
        element = f"if({level_var} IS NULL, NULL, {_parse_by_level(level_var, schema.elementType, depth + 1)})"
        elements = (
            f"transform(from_json({text}, 'array<string>'), {level_var} -> {element})"
        )
        only_objects_and_nulls = (
            f"{_from_json(text, ArrayType(StructType()))} IS NOT NULL"
        )
        return f"if({only_objects_and_nulls}, {elements}, NULL)"

    kinds = {field.name: _CONTAINER_KINDS.get(type(field.dataType)) for field in schema}
    if not any(kinds.values()):
        return _from_json(text, schema)

    def parse_field(field: StructField) -> str:
        value = f"{level_var}.{sql_name(field.name)}"
        if not kinds[field.name]:
            return value
        kind_matches = f"{json_kind(get_marked_member(mark_strings(text), field.name))} = '{kinds[field.name]}'"
        return f"if({kind_matches}, {_parse_by_level(value, field.dataType, depth + 1)}, NULL)"

    flat_schema = StructType(
        [StructField(f.name, StringType()) if kinds[f.name] else f for f in schema]
    )
    return _let(
        level_var,
        _from_json(text, flat_schema),
        sql_struct({f.name: parse_field(f) for f in schema}),
    )


def _from_json(text: str, schema: DataType, *options: str) -> str:
    return f"from_json({', '.join((text, sql_string(schema.json()), *options))})"


def _let(name: str, value: str, body: str) -> str:
    """Bind `value` to `name` within `body`, so it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"
