import os
import random

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import sentence_pieces
from millrace.llm.queries import PIECE_MODEL_FILE, piece_round_trip
from millrace.llm.sentence_pieces import (
    PieceModel,
    PrefixEncoder,
    decoded,
    encode_documents,
)
from tests.llm import plain
from tests.llm.corpus import create_documents_df, get_executed_plan, load_sample_texts
from tests.topics import collect_sorted_rows


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def model(model_path):
    return PieceModel.load(model_path)


@pytest.fixture(scope="module")
def encoder(model):
    return PrefixEncoder(model)


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(st.text() | st.text("ae=- ▁\n\0é日😀<s>"), min_size=1, max_size=5))
def test_encode_matches_sentencepiece(library, encoder, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_encode_matches_sentencepiece_on_concatenated_pieces_with_cache_overflow(
    library, model, monkeypatch
):
    monkeypatch.setattr(sentence_pieces, "_MEMO_LIMIT", 20_000)
    rng, pieces = random.Random(0), list(model.ids)
    texts = ["".join(rng.choices(pieces, k=4)) for _ in range(5_000)]
    texts += [f"{char * count}x" for char in " -=*.a" for count in range(70)]
    assert PrefixEncoder(model).encode(pa.array(texts)).to_pylist() == library.encode(
        texts
    )


def test_decode_matches_sentencepiece(library, model):
    rng = random.Random(0)
    space_ids = [model.ids[" "], model.ids["  "], model.ids[" the"], model.byte_ids[32]]
    id_pools = [range(3), space_ids, model.byte_ids, range(32_000)]
    id_lists = [
        [rng.choice(rng.choice(id_pools)) for _ in range(n % 7)] for n in range(5_000)
    ]
    assert model.decode(pa.array(id_lists)).to_pylist() == [
        library.decode(ids) for ids in id_lists
    ]
    assert model.decode(pa.array([None, [None, model.ids[" the"]]])).to_pylist() == [
        "",
        "the",
    ]


def test_sample_corpus_round_trips_without_shuffle(spark, library, sample_corpus):
    ids_by_doc = {
        doc_id: library.encode(text, add_eos=True)
        for doc_id, text in load_sample_texts(sample_corpus).items()
    }
    result_df = piece_round_trip(spark, sample_corpus)
    assert "Exchange" not in get_executed_plan(result_df)
    assert collect_sorted_rows(result_df) == [
        (
            doc_id,
            len(token_ids),
            plain.sha256(" ".join(map(str, token_ids))),
            plain.sha256(library.decode(token_ids)),
        )
        for doc_id, token_ids in sorted(ids_by_doc.items())
    ]


def test_handles_edge_case_rows(spark, library, model):
    texts = [None, "", " ", "same", "same", "ha" * 300_000]
    result_df = encode_documents(
        create_documents_df(spark, texts), model, add_start=True
    ).withColumn("text", decoded("ids", model))
    expected = [
        (n, library.encode(text or "", add_bos=True, add_eos=True), text or "")
        for n, text in enumerate(texts)
    ]
    assert collect_sorted_rows(result_df) == expected
    assert encode_documents(create_documents_df(spark, []), model).count() == 0
