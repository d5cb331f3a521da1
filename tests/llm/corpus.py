"""Helpers for building small test corpora. All texts in these tests are synthetic."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from millrace.session import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    bag block bucket centre count digest edits end first host item_id key kind path score section set size spans
    start tail toxic value vector_id verdict ids kept n_words rank
""".split()


def create_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that every operator must tolerate."""
    df = create_local_df(spark, rows, schema).repartition(3)
    return df.withColumns(
        {
            name: lit("extra")
            for name in (*CONFLICTING_COLUMNS, "a.b")
            if name not in df.columns
        }
    )


def create_documents_df(
    spark: SparkSession, texts: Mapping[int, str | None] | Sequence[str | None]
) -> DataFrame:
    rows = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return create_df(spark, list(rows), "doc_id long, text string")


def load_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def load_sample_texts(data_dir: str) -> dict[int, str | None]:
    return {
        row["doc_id"]: row["text"] for row in load_sample_rows(data_dir, "documents")
    }


def random_words(seed: int, count: int, vocabulary: int = 10**6) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
