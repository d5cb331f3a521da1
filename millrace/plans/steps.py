"""DataFrame transformations that implement the steps of a settings file."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from millrace.functions.literals import exact_column, sql_name
from millrace.messages import LOG_ORDER, MESSAGE_SCHEMA
from millrace.operators.envelopes import evaluate_once, with_parsed_json
from millrace.operators.merging import VERSION
from millrace.plans.settings import JobSettings, SettingsError, Step
from millrace.schema import (
    Field,
    Leaf,
    build_raw_schema,
    typed_struct_expr,
    walk_fields,
)
from millrace.session import session_settings

_RAW = "_millrace_raw"
_LIST = "_millrace_list"
_INDEX = "_millrace_index"
_ELEMENT = "_millrace_element"


def apply_steps(messages: DataFrame, settings: JobSettings) -> DataFrame:
    """Apply the configured steps to a stream or batch of messages.

    If the sink has a key, rows with a null key are dropped and the rest store their log order in `VERSION`.
    """
    df = to_step_input(messages)
    _require_columns(df, settings.keep, "process.keep")
    if settings.sink.key:
        df = df.withColumn(VERSION, struct(*LOG_ORDER))
    for index in range(len(settings.steps)):
        df = apply_step(
            df, settings, index, passing=[VERSION] if settings.sink.key else []
        )

    names = [name.lower() for name in df.columns]
    if len(set(names)) < len(names):
        raise SettingsError(
            f"the table would have two columns named '{max(names, key=names.count)}'"
        )
    _require_columns(df, settings.sink.key, "sink.key")
    for name in settings.sink.key:
        df = df.where(f"{sql_name(name)} IS NOT NULL")
    return df


def to_step_input(messages: DataFrame) -> DataFrame:
    return messages.withColumnsRenamed({"msg_key": "key", "msg_value": "value"})


def apply_step(
    df: DataFrame, settings: JobSettings, index: int, passing: Sequence[str] = ()
) -> DataFrame:
    """Apply the step at `index`. Columns in `passing` are passed through like those in `process.keep`."""
    step = settings.steps[index]
    operations = _Operations(settings.fields, (*settings.keep, *passing))
    with session_settings(df.sparkSession, get_sql_settings(settings.fields)):
        try:
            return getattr(operations, step.operation)(df, step)
        except (SettingsError, AnalysisException) as error:
            reason = str(error).strip().splitlines()[0]
            raise SettingsError(
                f"process.steps[{index}] ({step.operation}): {reason}"
            ) from None


def check_steps(spark: SparkSession, settings: JobSettings) -> StructType:
    """Return the output schema, or raise `SettingsError` if a step is invalid for its input. No data is read."""
    null_exprs = (
        f"CAST(NULL AS {column.dataType.simpleString()}) AS {column.name}"
        for column in MESSAGE_SCHEMA
    )
    return (
        apply_steps(spark.range(0).selectExpr(*null_exprs), settings)
        .drop(VERSION)
        .schema
    )


@dataclass(frozen=True)
class _Operations:
    """Step implementations, with one method per entry of `settings.OPERATIONS`."""

    fields: Sequence[Field]
    kept: Sequence[str]

    def select_expr(self, df: DataFrame, step: Step) -> DataFrame:
        return self._select(df, *step.values)

    def from_json(self, df: DataFrame, step: Step) -> DataFrame:
        json_expr, data_type = _resolve_column(df, step.from_value.split("."))
        if not isinstance(data_type, (StringType, BinaryType)):
            raise SettingsError(f"'{step.from_value}' holds neither text nor bytes")
        parsed_df = with_parsed_json(
            df, build_raw_schema(self.fields), f"CAST({json_expr} AS STRING)", _RAW
        )
        return self._select(
            parsed_df,
            f"{evaluate_once(typed_struct_expr(_RAW, self.fields))} AS {sql_name(step.to_value)}",
        )

    def select_column(self, df: DataFrame, step: Step) -> DataFrame:
        path = step.values[0].split(".")
        return self._select(
            df, f"{_resolve_column(df, path)[0]} AS {sql_name(path[-1])}"
        )

    def explode_column(self, df: DataFrame, step: Step) -> DataFrame:
        root, *subpath = path = step.values[0].split(".")
        array_expr, data_type = _resolve_column(df, path)
        if not isinstance(data_type, ArrayType):
            raise SettingsError(f"'{step.values[0]}' is not a list")

        def replace_array(value: Column) -> Column:
            return (
                exact_column(root).withField(".".join(map(sql_name, subpath)), value)
                if subpath
                else value
            )

        # Null out the array in its parent first, so it is not copied into every exploded row.
        df = df.withColumn(_LIST, expr(array_expr)).withColumn(
            root, replace_array(lit(None))
        )
        df = df.selectExpr("*", f"posexplode({_LIST}) AS ({_INDEX}, {_ELEMENT})")
        df = df.withColumn(root, replace_array(col(_ELEMENT)))
        if VERSION in self.kept:
            df = df.withColumn(
                VERSION, expr(f"struct({VERSION} AS parent, {_INDEX} AS item_index)")
            )
        return df.drop(_LIST, _INDEX, _ELEMENT)

    def select_columns(self, df: DataFrame, step: Step) -> DataFrame:
        prefix = step.values[0].split(".") if step.values else []
        columns = [
            f"{field.converted(_resolve_column(df, [*prefix, *path])[0])} AS {sql_name(field.column_name)}"
            for path, field in walk_fields(self.fields)
            if isinstance(field, Leaf)
        ]
        return self._select(df, *columns)

    def _select(self, df: DataFrame, *columns: str) -> DataFrame:
        selected_df = df.selectExpr(*columns)
        missing_columns = [
            sql_name(name) for name in self.kept if name not in selected_df.columns
        ]
        return (
            df.selectExpr(*missing_columns, *columns)
            if missing_columns
            else selected_df
        )


def _resolve_column(df: DataFrame, path: Sequence[str]) -> tuple[str, DataType]:
    """Return the SQL expression and type of the column at `path`. Unlike in SQL, it cannot traverse an array."""
    data_type: DataType = df.schema
    for depth, name in enumerate(path):
        if isinstance(data_type, ArrayType):
            raise SettingsError(
                f"'{'.'.join(path)}' lies inside the list '{'.'.join(path[:depth])}'; explode it first"
            )
        if not isinstance(data_type, StructType) or name not in data_type.names:
            raise SettingsError(f"there is no column '{'.'.join(path)}' at this step")
        data_type = data_type[name].dataType
    return ".".join(map(sql_name, path)), data_type


def _require_columns(df: DataFrame, names: Sequence[str], location: str) -> None:
    for name in names:
        if name not in df.columns:
            raise SettingsError(f"{location}: there is no column '{name}'")


def get_sql_settings(fields: Sequence[Field]) -> dict[str, str]:
    """Return the Spark SQL config for steps: UTC, and case-sensitive only if two field paths differ just by case.

    ANSI mode is disabled, so invalid casts, division by zero and missing elements return null.
    """
    paths = [".".join(path) for path, _ in walk_fields(fields)]
    has_case_collision = len({path.lower() for path in paths}) < len(paths)
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.caseSensitive": str(has_case_collision).lower(),
        "spark.sql.ansi.enabled": "false",
    }
