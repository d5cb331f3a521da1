"""Preview how a settings change would affect the output table before updating the job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from millrace.functions.literals import exact_column, sql_name
from millrace.plans.settings import JobSettings
from millrace.plans.steps import (
    get_sql_settings,
    apply_step,
    to_step_input,
    check_steps,
)
from millrace.session import session_settings

# Struct columns holding each side's intermediate row, or null if that side has no row.
_OLD, _NEW = "_millrace_old", "_millrace_new"
_PRESENT = "_millrace_present"


def compare_settings(
    messages: DataFrame, current: JobSettings, proposed: JobSettings
) -> DataFrame:
    """Count, per column, the values that the `proposed` settings keep, change, set to null and newly populate.

    Both settings are applied to each message in the same row, and array elements are matched by
    position. Values are compared as strings because their type may change. A row or column missing
    from one side is treated as null. The topic is scanned once and only the counts are shuffled.
    """
    spark = messages.sparkSession
    settings_by_side = {_OLD: current, _NEW: proposed}
    columns_by_side = {
        side: check_steps(spark, settings).names
        for side, settings in settings_by_side.items()
    }
    strictest_conf = max(
        (get_sql_settings(settings.fields) for settings in settings_by_side.values()),
        key=_is_case_sensitive,
    )
    with session_settings(spark, strictest_conf):
        paired_df = _apply_steps_side_by_side(messages, settings_by_side)

    def count_changes(name: str) -> Column:
        old, new = (
            (
                col(side)[name].cast("string")
                if name in columns_by_side[side]
                else lit(None)
            )
            for side in columns_by_side
        )
        return struct(
            lit(name).alias("column_name"),
            count_if(old == new).alias("kept"),
            count_if(old != new).alias("changed"),
            count_if(old.isNotNull() & new.isNull()).alias("emptied"),
            count_if(old.isNull() & new.isNotNull()).alias("filled"),
        )

    columns = dict.fromkeys(columns_by_side[_OLD] + columns_by_side[_NEW])
    return paired_df.agg(F.array(*map(count_changes, columns)).alias("effects")).select(
        inline("effects")
    )


def _is_case_sensitive(sql_settings: dict[str, str]) -> bool:
    return sql_settings["spark.sql.caseSensitive"] == "true"


def _apply_steps_side_by_side(
    messages: DataFrame, settings_by_side: dict[str, JobSettings]
) -> DataFrame:
    """Apply each side's steps up to its next explode, explode both arrays together, and repeat until done."""
    df = to_step_input(messages).select(
        *(struct("*").alias(side) for side in settings_by_side)
    )
    remaining_steps = {
        side: enumerate(settings.steps) for side, settings in settings_by_side.items()
    }
    while True:
        array_paths = {}
        for side, steps in remaining_steps.items():
            for index, step in steps:
                if step.operation == "explode_column":
                    array_paths[side] = ".".join(
                        map(sql_name, step.values[0].split("."))
                    )
                    break
                df = _apply_step_to_side(df, side, settings_by_side[side], index)
        if not array_paths:
            break
        df = _zip_and_explode(df, array_paths)
    for side, settings in settings_by_side.items():
        for name in settings.sink.key:
            df = df.withColumn(side, when(col(side)[name].isNotNull(), col(side)))
    return df


def _apply_step_to_side(
    df: DataFrame, side: str, settings: JobSettings, index: int
) -> DataFrame:
    other_side = _NEW if side == _OLD else _OLD
    flattened_df = df.select(
        f"{side}.*", other_side, col(side).isNotNull().alias(_PRESENT)
    )
    result_df = apply_step(
        flattened_df, settings, index, passing=(other_side, _PRESENT)
    )
    side_struct = struct(
        *(
            exact_column(name)
            for name in result_df.columns
            if name not in (other_side, _PRESENT)
        )
    )
    return result_df.select(other_side, when(col(_PRESENT), side_struct).alias(side))


def _zip_and_explode(df: DataFrame, array_paths: dict[str, str]) -> DataFrame:
    """Return one row per position in the longer array. A side with no array is paired with the first element."""
    arrays = {
        side: (
            col(f"{side}.{array_paths[side]}")
            if side in array_paths
            else F.array(lit(0))
        )
        for side in df.columns
    }

    def replace_array(side: str, value: Column) -> Column:
        return (
            col(side).withField(array_paths[side], value)
            if side in array_paths
            else col(side)
        )

    # Null out the arrays in their parent structs first, so they are not copied into every exploded row.
    zipped_df = df.select(
        *(replace_array(side, lit(None)).alias(side) for side in arrays),
        struct(
            *(array_size(array).alias(side) for side, array in arrays.items())
        ).alias("sizes"),
        arrays_zip(
            *(coalesce(array, F.array()).alias(side) for side, array in arrays.items())
        ).alias("pairs"),
    )
    exploded_df = zipped_df.select(
        *arrays, "sizes", posexplode("pairs").alias("place", "pair")
    )
    in_bounds = {side: col("place") < col("sizes")[side] for side in arrays}
    return exploded_df.select(
        *(when(in_bounds[s], replace_array(s, col("pair")[s])).alias(s) for s in arrays)
    )
