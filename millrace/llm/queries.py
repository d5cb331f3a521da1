"""Queries that run each corpus operator with its production settings on a directory of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from millrace.llm.decontamination import flag_contaminated
from millrace.llm.language import identify_languages, train_languages
from millrace.llm.near_duplicates import group_near_duplicates
from millrace.llm.personal_data import DISCOVERED, SEED_KINDS, spans_by_document
from millrace.llm.repeated_passages import remove_repeated_passages
from millrace.llm.sentence_pieces import PieceModel, encode_documents
from millrace.llm.top_k import quantise, top_k
from millrace.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from millrace.llm.url_filter import ALLOW, BLOCK, classify_urls
from millrace.session import create_local_df

# URL filter rules as (host, path, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document. A quarter are `held_out` from training to measure accuracy."""
    docs = table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(docs, train_languages(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "entropy"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a near-duplicate group, using a Jaccard threshold of 0.75 on five-word shingles."""
    return group_near_duplicates(table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains at least half of a benchmark item, in any order."""
    return flag_contaminated(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents, returning word counts and a digest of the remaining text."""
    deduped = remove_repeated_passages(table(spark, data_dir, "documents"))
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's PII: counts by kind, a digest of the seed spans, and all spans as `kind:start:end`."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return spans_by_document(table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in SEED_KINDS
        ),
        sha2(format_spans(filter_spans(*SEED_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        size(filter_spans(DISCOVERED)).cast("long").alias("n_discovered"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by `URL_RULES`. Pages that match no rule are allowed."""
    rules = create_local_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return classify_urls(table(spark, data_dir, "pages"), rules)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity of every document. A third are `held_out` from training to measure accuracy."""
    docs = table(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, train_toxicity_with_holdout(docs, table(spark, data_dir, "labels"))
    )
    return scored.select(
        "doc_id", _in_fold(1, of=3).alias("held_out"), "score", "predicted"
    )


def train_toxicity_with_holdout(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model, excluding the labels that `toxicity_scores` holds out."""
    return train_toxicity(docs, labels.where(~_in_fold(1, of=3)))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth `vec_id`, find the top five other vectors by inner product, with 1/256 quantisation."""
    vectors = table(spark, data_dir, "embeddings").select(
        "vec_id", quantise("embedding").alias("vector")
    )
    return top_k(vectors.where(col("vec_id") % 50 == 0), vectors, k=5)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return tokenise_documents(table(spark, data_dir, "documents")).drop("ids")


def tokenise_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `ids_sha256`, `decoded_sha256` and EOS-terminated token `ids` for each document.

    Loads `PIECE_MODEL_FILE` from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
    """
    model = PieceModel.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )
    return encode_documents(docs, model, round_trip=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % of == fold
