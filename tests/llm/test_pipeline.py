"""Tests for the corpus pipeline. The insult, benchmark item and email address are synthetic."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import sentencepiece

import corpus_pipeline
from millrace.llm.queries import PIECE_MODEL_FILE
from millrace.session import materialize
from tests.llm.corpus import create_df, random_words
from tests.topics import collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = " ".join(random_words(-1, 20))


def write_table(data_dir, table_name: str, **columns: pa.Array) -> None:
    pq.write_table(pa.table(columns), data_dir / f"{table_name}.parquet")


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    texts = {
        n: " ".join(random_words(n + 2, 40) + ["grumblewort"] * (n % 4 == 0))
        for n in range(100)
    }
    texts |= {
        100: texts[0].removesuffix(" grumblewort"),
        101: texts[1] + " again",
        102: f"quoting {BENCHMARK_ITEM} here",
        103: "write to ann@example.org",
        104: None,
        105: "",
    }
    write_table(
        tmp_path,
        "labels",
        doc_id=pa.array(range(100)),
        toxic=pa.array(int(n % 4 == 0) for n in range(100)),
    )
    write_table(
        tmp_path, "benchmark", item_id=pa.array([1]), text=pa.array([BENCHMARK_ITEM])
    )
    docs = input_df = create_df(
        spark,
        [(n, text, None, None, None) for n, text in texts.items()],
        DOCUMENTS_SCHEMA,
    )

    remaining_ids = set(texts)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(0, 100, 4), [101], [102], []], strict=False
    ):
        docs = materialize(stage(spark, docs, str(tmp_path)))
        remaining_ids -= set(dropped_ids)
        assert (
            docs.columns == input_df.columns
            and {doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")}
            == remaining_ids
        )
    assert collect_sorted_rows(docs.where("doc_id = 103"), "text", "n_chars") == [
        ("write to <EMAIL>", 16)
    ]

    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )
    expected = [
        (n, reference_tokenizer.encode(text or "", add_eos=True))
        for n, text in collect_sorted_rows(docs, "doc_id", "text")
    ]
    assert (
        collect_sorted_rows(
            corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)), "doc_id", "ids"
        )
        == expected
    )


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    numbers = pa.array([], pa.int64())
    texts = pa.array([], pa.string())
    write_table(
        tmp_path,
        "documents",
        doc_id=numbers,
        text=texts,
        lang=texts,
        source=texts,
        n_chars=numbers,
    )
    write_table(tmp_path, "labels", doc_id=numbers, toxic=numbers)
    write_table(tmp_path, "benchmark", item_id=numbers, text=texts)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
