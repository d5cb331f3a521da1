"""Predict next-day device faults from status and voltage history.

There is one example per device and day with a status report. To avoid data leakage, features are
point-in-time correct: they use only messages that had arrived by the end of that day.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    greatest,
    last,
    lead,
    lit,
    log1p,
    tanh,
    when,
)

from millrace import fleet
from millrace.functions.instants import utc_day
from millrace.session import cached, materialize
from millrace.sinks import Table
from millrace.sources import Topic

FEATURES = (
    "faults_so_far",
    "fault_share",
    "fault_day_share",
    "fault_today",
    "reports_per_day",
    "voltage_shortfall",
)
_NOMINAL_VOLTAGE = 12.0


def predict_next_day_fault(
    spark: SparkSession,
    status: Topic,
    readings: Topic,
    model_path: str,
    target: Table,
    first_scored_day: date,
) -> None:
    """Train and save a model on the days before `first_scored_day`, then score the remaining days.

    The last day is excluded because its label is not yet known. `model_path` must not already exist.
    """
    daily_df = materialize(
        build_daily_examples(status.read(spark), readings.read(spark))
    )
    last_day = lit(daily_df.agg(F.max("load_day")).first()[0]).cast("date")
    examples = daily_df.dropna(subset="device_id")
    train(examples.where(col("load_day") < first_scored_day), model_path)
    holdout_df = examples.where(
        (col("load_day") >= first_scored_day) & (col("load_day") < last_day)
    )
    target.overwrite(
        score(holdout_df, model_path).select("device_id", "load_day", "faulted", "risk")
    )


def build_daily_examples(
    status_messages: DataFrame, reading_messages: DataFrame
) -> DataFrame:
    """Build the `FEATURES` and the next-day `faulted` label for each device and day with a report.

    Reports without a device ID are grouped under a null `device_id`.
    """
    day = utc_day("msg_ts").alias("load_day")
    reports = fleet.status_reports(status_messages, "device_id", "status").select(
        "device_id",
        day,
        fleet.normalize_status("status").eqNullSafe("fault").alias("is_fault"),
    )
    voltages = (
        fleet.readings(reading_messages, "id", "battery_voltage")
        .where("battery_voltage > 0 AND battery_voltage < 100")
        .select(col("id").alias("device_id"), day, "battery_voltage")
    )
    daily_stats = (
        reports.unionByName(voltages, allowMissingColumns=True)
        .groupBy("device_id", "load_day")
        .agg(
            count("is_fault").alias("reports"),
            count_if("is_fault").alias("faults"),
            F.min("battery_voltage").alias("voltage"),
        )
    )

    # Rows are already aggregated per device and day, so a hot device cannot skew this window.
    device_window = Window.partitionBy("device_id").orderBy("load_day")

    def cumulative_sum(column: Column) -> Column:
        return F.sum(column.cast("long")).over(device_window)

    has_report = col("reports") > 0
    has_fault = col("faults") > 0
    cumulative_faults = cumulative_sum(col("faults"))
    active_days = cumulative_sum(has_report)
    voltage = coalesce(
        last("voltage", ignorenulls=True).over(device_window), lit(_NOMINAL_VOLTAGE)
    )
    next_fault_day = lead(when(has_fault, col("load_day"))).over(device_window)
    examples = daily_stats.withColumns(
        {
            "faulted": next_fault_day.eqNullSafe(date_add("load_day", 1)),
            "faults_so_far": log1p(cumulative_faults),
            "fault_share": cumulative_faults / (cumulative_sum(col("reports")) + 1),
            "fault_day_share": cumulative_sum(has_fault) / (active_days + 1),
            "fault_today": has_fault.cast("double"),
            "reports_per_day": log1p(
                cumulative_sum(col("reports")) / (active_days + 1)
            ),
            "voltage_shortfall": tanh(greatest(_NOMINAL_VOLTAGE - voltage, lit(0.0))),
        }
    )
    return examples.where(has_report).select(
        "device_id", "load_day", "faulted", *FEATURES
    )


def train(examples: DataFrame, model_path: str) -> None:
    """Fit and save a logistic regression model. Iteratively reweighted least squares needs only a few passes."""
    # One all-zero example per class acts as a prior, so training succeeds even if the history has no faults.
    prior_df = examples.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("double").alias("label")
    )
    labelled_df = examples.select(
        col("faulted").cast("double").alias("label"), *FEATURES
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            GeneralizedLinearRegression(
                family="binomial", predictionCol="risk", regParam=1e-3, tol=1e-3
            ),
        ]
    )
    with cached(
        labelled_df.unionByName(prior_df, allowMissingColumns=True).fillna(0.0)
    ) as training_df:
        pipeline.fit(training_df).save(model_path)


def score(examples: DataFrame, model_path: str) -> DataFrame:
    """Add a `risk` column with the saved model's predicted probability of a next-day fault."""
    return PipelineModel.load(model_path).transform(examples).drop("features")
