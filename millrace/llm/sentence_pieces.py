"""Encode and decode text with a SentencePiece BPE model, using dynamic programming over prefixes.

A sequence of pieces is a valid BPE encoding if and only if every adjacent pair is compatible, meaning
that encoding their concatenation returns the same pair (Berglund and van der Merwe, 2023).
Of the pieces that an Aho-Corasick automaton matches at the end of a prefix, exactly one is therefore
compatible with the last piece of the preceding text. A table stores that piece for each prefix, and
the ids are recovered by backtracking. Encoding runs in linear time and needs no shuffle.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from millrace.llm.batches import (
    SLICE_BYTES,
    to_list_array,
    sizes_to_offsets,
    list_offsets,
    concat_ranges,
    slices,
    sanitize_text,
    text_bytes,
    slice_text_batches,
)

_SPACE_MARK = "▁"
_NO_MERGE = float("-inf")
# Maximum entries per cache. A cache is cleared when it is full.
_MEMO_LIMIT = 300_000
_MAX_CACHED_LENGTH = 64
# Unigram models and models that normalise characters or trim whitespace encode this text differently.
_VALIDATION_TEXT = "  Unmistakably   re-encoded:\tﬁne ＡÅ 12345 \U0001f9ff\n antidisestablishmentarianism "


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, with the whitespace marker replaced by a literal space.

    Attributes:
        ids: Token id of each regular text piece.
        scores: Merge priority of each piece. Higher scores merge first, with ties resolved left to right.
        byte_ids: Byte fallback ids for out-of-vocabulary characters, indexed by byte value.
        surfaces: Decoded bytes for each token id.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: pa.Array
    start_id: int
    end_id: int

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a model file. Only BPE models with byte fallback and no text normalisation are supported."""
        processor = sentencepiece.SentencePieceProcessor(model_file=str(path))
        ids, scores, byte_ids, surfaces = {}, {}, [], []
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            if processor.is_byte(piece_id):
                byte_ids.append(piece_id)
                surfaces.append(bytes([int(piece[1:-1], 16)]))
            elif (
                processor.is_control(piece_id)
                or processor.is_unknown(piece_id)
                or processor.is_unused(piece_id)
            ):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                ids[piece], scores[piece] = piece_id, processor.get_score(piece_id)
                surfaces.append(piece.encode())
        model = cls(
            ids,
            scores,
            byte_ids,
            pa.array(surfaces),
            processor.bos_id(),
            processor.eos_id(),
        )
        # User-defined pieces have no score and are never merged.
        validation_text = _VALIDATION_TEXT + " ".join(
            piece for piece, score in scores.items() if score == 0
        )
        if len(byte_ids) != 256 or PrefixEncoder(model).encode(
            pa.array([validation_text])
        )[0].as_py() != processor.encode(validation_text):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback that leaves text unnormalised"
            )
        return model

    def framed(self, id_lists: pa.Array, add_start: bool, add_end: bool) -> pa.Array:
        ids = id_lists.flatten().to_numpy()
        offsets = list_offsets(id_lists)
        if add_start:
            ids = np.insert(ids, offsets[:-1], self.start_id)
            offsets = offsets + np.arange(len(offsets))
        if add_end:
            ids = np.insert(ids, offsets[1:], self.end_id)
            offsets = offsets + np.arange(len(offsets))
        return to_list_array(ids, offsets)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(self.end_id).to_numpy()
        offsets = list_offsets(id_lists)
        surfaces = self.surfaces.take(ids)
        is_empty = pc.binary_length(surfaces).to_numpy() == 0
        # Bytes separated by a control token must not be decoded as one character.
        split_offsets = np.union1d(offsets, np.flatnonzero(is_empty))
        segments = pa.array(
            map(
                _decode_utf8,
                pc.binary_join(to_list_array(surfaces, split_offsets), b"").to_pylist(),
            ),
            pa.string(),
        )
        texts = pc.binary_join(
            to_list_array(segments, np.searchsorted(split_offsets, offsets)), ""
        )
        # Strip the leading space added by encoding. Only a regular piece can contain it, not a byte or unknown token.
        non_empty_indices = np.flatnonzero(~is_empty)
        first_ids = np.append(ids[non_empty_indices], self.end_id)[
            np.searchsorted(non_empty_indices, offsets[:-1])
        ]
        has_dummy_prefix = pc.and_(
            np.isin(first_ids, np.fromiter(self.ids.values(), np.int32)),
            pc.starts_with(texts, " "),
        )
        return pc.if_else(has_dummy_prefix, pc.utf8_slice_codeunits(texts, 1), texts)


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", raw.decode(errors="surrogateescape"))


class PrefixEncoder:
    """Encodes text in independent units, splitting between characters that are never adjacent in any piece."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._automaton = ahocorasick.Automaton()
        for piece in model.ids:
            # Each piece caches the results of compatibility checks against preceding pieces.
            self._automaton.add_word(piece, (piece, len(piece), {}))
        self._automaton.make_automaton()
        self._joinable = np.zeros((256, 256), bool)
        data, offsets = text_bytes(pa.array(list(model.ids)))
        inner_positions = concat_ranges(offsets[:-1] + 1, np.diff(offsets) - 1)
        self._joinable[data[inner_positions - 1], data[inner_positions]] = True
        # A UTF-8 continuation byte never starts a unit.
        self._joinable[:, 0x80:0xC0] = True
        self._units: dict[str, bytes] = {}
        self._verdicts = 0

    def encode(self, texts: pa.Array) -> pa.ListArray:
        texts = pc.replace_substring(texts.cast(pa.string()), _SPACE_MARK, " ")
        data, offsets = text_bytes(
            pc.if_else(
                pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, "")
            )
        )
        starts_unit = np.ones(len(data) + 1, bool)
        starts_unit[1:-1] = ~self._joinable.take(
            (data[:-1].astype(np.uint16) << 8) | data[1:]
        )
        starts_unit[offsets] = True
        unit_offsets = np.flatnonzero(starts_unit)
        units = pa.LargeStringArray.from_buffers(
            len(unit_offsets) - 1, pa.py_buffer(unit_offsets), pa.py_buffer(data)
        )
        units = units.dictionary_encode()

        if len(self._units) > _MEMO_LIMIT:
            self._units.clear()
        get_cached = self._units.get
        encoded = [
            get_cached(unit) or self._encode_unit(unit)
            for unit in units.dictionary.to_numpy(zero_copy_only=False)
        ]
        ids = np.frombuffer(b"".join(encoded), np.intc)
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // ids.itemsize
        unit_indices = units.indices.to_numpy()
        ids = ids[
            concat_ranges(sizes_to_offsets(sizes)[unit_indices], sizes[unit_indices])
        ]
        return to_list_array(
            ids,
            sizes_to_offsets(sizes[unit_indices])[
                np.searchsorted(unit_offsets, offsets)
            ],
        )

    def last_pieces(self, unit: str) -> list[str]:
        """Return the last piece of each prefix's encoding. Out-of-vocabulary characters are returned as is."""
        # The trailing empty string is a sentinel: the first piece reads it as its predecessor at index -1.
        table, last_resolved = [*unit, ""], -1
        for end_index, match in self._automaton.iter(unit):
            if end_index > last_resolved:
                piece, length, compatibility_cache = match
                prev_piece = table[end_index - length]
                if prev_piece not in compatibility_cache:
                    self._make_room()
                    compatibility_cache[prev_piece] = self._compatible(
                        prev_piece, piece
                    )
                if compatibility_cache[prev_piece]:
                    table[end_index], last_resolved = piece, end_index
        return table[:-1]

    def _encode_unit(self, unit: str) -> bytes:
        table = self.last_pieces(unit)
        piece_ids = self._model.ids
        ids, end_index = array("i"), len(unit) - 1
        while end_index >= 0:
            piece = table[end_index]
            end_index -= len(piece)
            if piece in piece_ids:
                ids.append(piece_ids[piece])
            else:
                ids.extend(
                    self._model.byte_ids[byte] for byte in reversed(piece.encode())
                )
        encoded = ids[::-1].tobytes()
        if len(unit) <= _MAX_CACHED_LENGTH:
            self._units[unit] = encoded
        return encoded

    def _compatible(self, first: str, second: str) -> bool:
        """Check whether BPE encodes `first + second` as exactly these pieces. `first` may be empty."""
        get_score = self._model.scores.get
        parts = list(first + second)
        merge_scores = [
            get_score(left + right, _NO_MERGE) for left, right in pairwise(parts)
        ]
        while merge_scores and (best_score := max(merge_scores)) > _NO_MERGE:
            index = merge_scores.index(best_score)
            parts[index] += parts.pop(index + 1)
            del merge_scores[index]
            if index:
                merge_scores[index - 1] = get_score(
                    parts[index - 1] + parts[index], _NO_MERGE
                )
            if index < len(merge_scores):
                merge_scores[index] = get_score(
                    parts[index] + parts[index + 1], _NO_MERGE
                )
        return parts == ([first, second] if first else [second])

    def _make_room(self) -> None:
        self._verdicts += 1
        if self._verdicts % _MEMO_LIMIT == 0:
            for *_, compatibility_cache in self._automaton.values():
                compatibility_cache.clear()


def encode_documents(
    docs: DataFrame,
    model: PieceModel,
    add_start: bool = False,
    add_end: bool = True,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenise each document's full text, returning `doc_id` and `ids` that match the SentencePiece library.

    Null or empty text yields only the requested BOS and EOS ids. With `round_trip`, a `decoded` column holds
    the decoded text, which avoids the second Python worker per task that the `decoded` UDF would need.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PrefixEncoder(model)
        for batch in slice_text_batches(batches):
            ids = model.framed(encoder.encode(batch["text"]), add_start, add_end)
            columns = {"doc_id": batch["doc_id"], "ids": ids}
            yield pa.record_batch(
                columns | {"decoded": model.decode(ids)} if round_trip else columns
            )

    texts = docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))
    return texts.mapInArrow(
        encode_batches,
        "doc_id long, ids array<int>" + (", decoded string" if round_trip else ""),
    )


def decoded(ids: Column | str, model: PieceModel) -> Column:
    """Decode a column of token id arrays to text.

    Control ids, null ids and null arrays decode to an empty string. Each invalid UTF-8 byte becomes U+FFFD.
    """

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        row_slices = slices(np.diff(list_offsets(id_lists)), SLICE_BYTES)
        return pa.concat_arrays(
            [model.decode(id_lists[row_slice]) for row_slice in row_slices]
        )

    return decode(ids)
