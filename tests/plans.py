"""Capture the physical plans Spark executes for a job, including those of streaming micro-batches."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from millrace.session import session_defaults


@dataclass(frozen=True)
class QueryPlan:
    text: str

    def scans(self, path: str) -> bool:
        return bool(re.search(rf"Location: .*{re.escape(path)}/", self.text))

    def writes(self, path: str) -> bool:
        return bool(re.search(rf"Arguments: file:{re.escape(path)}/", self.text))

    @property
    def after_cache(self) -> str:
        """The operators downstream of the cache scan, excluding those that populated the cache."""
        return self.text.partition("InMemoryTableScan")[0]


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[QueryPlan]]:
    """Yield a list that is populated on exit with the physical plan of each action run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def iter_newest_first() -> Iterator:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return map(executions.apply, reversed(range(executions.size())))

    plans = []
    baseline_id = next(
        (execution.executionId() for execution in iter_newest_first()), -1
    )
    # Spark truncates long paths in plans by default.
    with session_defaults(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield plans
    for execution in iter_newest_first():
        if execution.executionId() <= baseline_id:
            break
        plans.insert(0, QueryPlan(execution.physicalPlanDescription()))
