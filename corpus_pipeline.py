"""Turn raw documents into token ids: filter toxicity, deduplicate, decontaminate, redact PII and tokenise.

Each stage reads the previous stage's output. Results are materialized as Parquet under
`spark.checkpoint.dir`, so losing an executor never causes an earlier stage to be recomputed.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from millrace.llm.decontamination import drop_contaminated
from millrace.llm.near_duplicates import drop_near_duplicates
from millrace.llm.personal_data import redact_personal_data
from millrace.llm.queries import table, tokenise_documents, train_toxicity_with_holdout
from millrace.llm.toxicity import drop_toxic
from millrace.session import materialize, session_builder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the `labels` table."""
    return drop_toxic(
        docs, train_toxicity_with_holdout(docs, table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as `<EMAIL>` and recompute `n_chars`."""
    return redact_personal_data(docs).withColumn("n_chars", length("text").cast("long"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids, with a digest of the decoded text."""
    return tokenise_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", redact),
    ("sentence_pieces", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the token ids")
    options = parser.parse_args()
    run(session_builder("corpus pipeline").getOrCreate(), options.tables).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
