"""Reference implementations of the queries in DuckDB SQL, independent of the library's code.

The statements assume one view per input table. They rely on DuckDB's JSON parser, which differs
from the library's on duplicate keys, unquoted NaN, trailing commas and invalid UTF-8.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_CTE_FILE_NAME = "message_records"

# Macros available to the statements. `@` is the placeholder for the argument, a column or table name.
_SQL_MACROS = {
    "PARSED": """(
        SELECT *, if(json_type(value) = 'OBJECT', value, NULL) AS doc, (msg_ts, partition_no, msg_offset) AS log_order
        FROM (SELECT * REPLACE (make_timestamp(epoch_us(msg_ts)) AS msg_ts), '@' AS source,
                     try_cast(decode(msg_value, 'replace') AS JSON) AS value FROM @))""",
    "AS_TIME": r"""make_timestamp(list_filter([CASE
        WHEN regexp_full_match(@, '\d{1,10}') THEN @::BIGINT * 1000000
        WHEN regexp_full_match(@, '0*\d{11,15}') THEN @::BIGINT * 1000
        WHEN regexp_full_match(@, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?)?')
            THEN epoch_us(try_cast(@ AS TIMESTAMP))
        WHEN regexp_full_match(@, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)')
            THEN epoch_us(try_cast(@ AS TIMESTAMPTZ))
        END], lambda us: us BETWEEN -62135596800000000 AND 253402300799999999)[1])""",
    "AS_NUMBER": r"""CASE WHEN regexp_full_match(@, ' *([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN) *')
        THEN try_cast(trim(@) AS DOUBLE) END""",
}


def names() -> list[str]:
    """List the queries that have a deterministic result and a reference SQL statement."""
    return sorted(
        path.stem for path in _SQL_DIR.glob("*.sql") if path.stem != _CTE_FILE_NAME
    )


def load_statement(name: str) -> str:
    return with_ctes(_read(name))


def with_ctes(select_sql: str) -> str:
    """Build a complete statement from a SELECT by prepending the CTEs in `message_records.sql` and expanding macros."""
    sql = f"WITH {_read(_CTE_FILE_NAME)} SELECT * FROM (\n{select_sql}\n)"
    return re.sub(
        rf"({'|'.join(_SQL_MACROS)})\((\w+)\)",
        lambda m: _SQL_MACROS[m[1]].replace("@", m[2]),
        sql,
    )


def _read(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
