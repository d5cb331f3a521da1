"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that occur in a language's reference text, which is
sampled from labelled data. Encoding a phrase costs the logarithm of the reference length, so the total
cost per symbol estimates the cross-entropy, and the language with the lowest is predicted. A suffix
automaton per language finds the phrases in one step per symbol. Inference is one scan with no shuffle.
"""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from millrace.llm.batches import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    text_bytes,
    make_text_udf,
)

UNDETERMINED = "und"
# Texts are split into chunks of this many symbols for vectorised parsing. Phrases can span chunk boundaries.
CHUNK_LENGTH = 256

# Two parses of a text almost always converge within this many symbols, regardless of where they start.
_CHUNK_OVERLAP = 64
# Reference excerpts must span at least a few words, or excerpt boundaries would cut phrases short.
_MIN_EXCERPT_LENGTH = 64
_LETTER = r"\p{L}"
_SPACE = ord(" ")
_STUCK, _ROOT = 0, 1


def encode_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lower-case UTF-8 bytes and per-text offsets, collapsing each run of ASCII non-letters to one space."""
    data, offsets = text_bytes(
        pc.utf8_lower(pc.binary_join_element_wise("", texts.cast(pa.string()), "", " "))
    )
    is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    sizes = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    return np.where(is_letter, data, np.uint8(_SPACE))[keep_mask], sizes_to_offsets(
        sizes
    )


class SuffixAutomaton:
    """Automaton that accepts the substrings of a reference text, with at most two states per symbol of that text."""

    def __init__(self, specimen: bytes):
        alphabet = sorted(set(specimen))
        # Symbols that do not occur in the reference text map to column 0.
        self._columns = np.zeros(256, np.intp)
        self._columns[alphabet] = np.arange(1, len(alphabet) + 1)
        transitions = _build_suffix_transitions(specimen)
        self._table = np.zeros(
            (len(transitions), len(alphabet) + 1), np.min_scalar_type(len(transitions))
        )
        edges = np.array(
            [
                (state, *edge)
                for state, row in enumerate(transitions)
                for edge in row.items()
            ]
        )
        self._table[edges[:, 0], self._columns[edges[:, 1]]] = edges[:, 2]
        # A phrase is encoded as either a position in the reference text or a literal byte.
        self.phrase_bits = math.log2(len(specimen) + 256)

    def count_phrases(
        self, chunks: np.ndarray, is_continuation: np.ndarray
    ) -> np.ndarray:
        """Count the longest matches that start in each column of `chunks`. An unknown symbol counts as one.

        A chunk flagged in `is_continuation` must start in the previous chunk's end state. That state is
        predicted from the previous chunk's last symbols, and the few mispredicted chunks are parsed again.
        """
        _, predicted_states = self._parse_all(
            chunks[-_CHUNK_OVERLAP:], np.full(len(is_continuation), _STUCK, np.intp)
        )
        start_states = np.where(is_continuation, np.roll(predicted_states, 1), _STUCK)
        phrase_counts, end_states = self._parse_all(chunks, start_states)
        for i in np.flatnonzero(
            is_continuation & (start_states != np.roll(end_states, 1))
        ).tolist():
            while (
                i < len(start_states)
                and is_continuation[i]
                and start_states[i] != end_states[i - 1]
            ):
                start_states[i] = end_states[i - 1]
                phrase_counts[i], end_states[i] = self._parse_one(
                    chunks[:, i], int(start_states[i])
                )
                i += 1
        return phrase_counts

    def _parse_all(
        self, chunks: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of phrases started and the end state for each column of `chunks`."""
        width = self._table.shape[1]
        flat_table = self._table.ravel()
        root_transitions = self._table[_ROOT]
        phrase_counts = np.zeros(chunks.shape[1], np.int32)
        for symbols in chunks:
            columns = self._columns.take(symbols)
            next_states = flat_table.take(states * width + columns)
            phrase_ended = next_states == _STUCK
            phrase_counts += phrase_ended
            states = (
                next_states + phrase_ended * root_transitions.take(columns)
            ).astype(np.intp)
        return phrase_counts, states

    def _parse_one(self, symbols: np.ndarray, state: int) -> tuple[int, int]:
        transitions = memoryview(self._table)
        phrase_count = 0
        for column in self._columns.take(symbols).tolist():
            state = transitions[state, column]
            if state == _STUCK:
                phrase_count = phrase_count + 1
                state = transitions[_ROOT, column]
        return phrase_count, state


def _build_suffix_transitions(specimen: bytes) -> list[dict[int, int]]:
    """Build the suffix automaton's transitions one symbol at a time (Blumer et al., 1985)."""
    transitions: list[dict[int, int]] = [{}, {}]
    suffix_links = [_STUCK, _STUCK]
    depths = [-1, 0]
    last = _ROOT

    def add_state(row: dict[int, int], suffix_link: int, depth: int) -> int:
        transitions.append(row)
        suffix_links.append(suffix_link)
        depths.append(depth)
        return len(transitions) - 1

    for symbol in specimen:
        state = last
        last = add_state({}, _ROOT, depths[last] + 1)
        while state != _STUCK and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state == _STUCK:
            continue
        target = suffix_links[last] = transitions[state][symbol]
        if depths[target] > depths[state] + 1:
            clone = add_state(
                dict(transitions[target]), suffix_links[target], depths[state] + 1
            )
            suffix_links[target] = suffix_links[last] = clone
            while transitions[state].get(symbol) == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions


@dataclass(frozen=True)
class LanguageModel:
    """One suffix automaton per language, sorted by language name."""

    automata: dict[str, SuffixAutomaton]

    def cross_parse(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase counts by language and text, and the number of symbols in each text."""
        symbols, offsets = encode_symbols(texts)
        sizes = np.diff(offsets)
        chunk_offsets = sizes_to_offsets(-(-sizes // CHUNK_LENGTH))
        padded = np.zeros(chunk_offsets[-1] * CHUNK_LENGTH, np.uint8)
        padded[concat_ranges(chunk_offsets[:-1] * CHUNK_LENGTH, sizes)] = symbols
        chunks = np.ascontiguousarray(padded.reshape(-1, CHUNK_LENGTH).T)
        text_ids = parent_indices(chunk_offsets)
        is_continuation = np.diff(text_ids, prepend=-1) == 0
        counts = [
            np.bincount(text_ids, dfa.count_phrases(chunks, is_continuation))
            for dfa in self.automata.values()
        ]
        # Subtract the padding: it occurs in no reference text, so each padding symbol was counted as a phrase.
        return np.array(counts) - (np.diff(chunk_offsets) * CHUNK_LENGTH - sizes), sizes

    def judge(self, texts: pa.Array) -> pa.StructArray:
        phrase_counts, sizes = self.cross_parse(texts)
        phrase_bits = np.array(
            [[automaton.phrase_bits] for automaton in self.automata.values()]
        )
        bits = phrase_counts * phrase_bits
        min_bits = bits.min(axis=0)
        scores = 1 / np.exp((min_bits - bits) / phrase_bits.mean()).sum(axis=0)
        languages = pa.array(list(self.automata)).take(bits.argmin(axis=0))
        return pa.StructArray.from_arrays(
            [languages, scores, min_bits / sizes], ["lang", "score", "entropy"]
        )


def train_languages(
    labelled: DataFrame,
    reference_bytes: int = 32_000,
    sample_rows: int = 400,
    max_languages: int = 64,
) -> LanguageModel:
    """Train a model on the `text` and `lang` columns. Rows with no language or no letters are ignored.

    Args:
        reference_bytes: Maximum size of each language's reference text. Its automaton is about 120 times
            as large, and twice that above the default, where state ids no longer fit in two bytes.
        sample_rows: Number of texts per language, sampled by hash and interleaved into the reference text.
            Each contributes excerpts sampled by hash from its full length.
        max_languages: Limits the size of the model sent to every task. Exceeding it raises `ValueError`.
    """
    labelled = labelled.where(col("lang").isNotNull() & col("text").rlike(_LETTER))
    counts = (
        labelled.groupBy("lang")
        .agg(approx_count_distinct("text"))
        .limit(max_languages + 1)
        .collect()
    )
    if len(counts) > max_languages:
        raise ValueError(
            f"the labels name more than max_languages={max_languages} languages"
        )
    if not counts:
        return LanguageModel({})
    # Downsample each language to about twice the sample size first, to avoid large groups in the shuffle.
    strides = create_map(
        *(
            lit(x)
            for lang, count in counts
            for x in (lang, max(1, count // (2 * sample_rows)))
        )
    )
    excerpt_length = min(
        CHUNK_LENGTH, max(_MIN_EXCERPT_LENGTH, reference_bytes // sample_rows)
    )
    excerpt_udf = make_text_udf(
        lambda texts: _sample_excerpts(texts, excerpt_length, reference_bytes),
        "array<binary>",
    )
    sample = (
        labelled.where(pmod(xxhash64("text"), strides[col("lang")]) == 0)
        .select(
            "lang",
            xxhash64("text").alias("hash"),
            excerpt_udf("text").alias("excerpts"),
        )
        .distinct()
        .withColumn(
            "place", row_number().over(Window.partitionBy("lang").orderBy("hash"))
        )
        .where(col("place") <= sample_rows)
    )

    def build_reference_row(group: pa.Table) -> pa.Table:
        reference = _build_reference_text(
            group.sort_by("place")["excerpts"].to_pylist(), reference_bytes
        )
        return pa.table({"lang": group["lang"][:1], "specimen": [reference]})

    references = sample.groupBy("lang").applyInArrow(
        build_reference_row, "lang string, specimen binary"
    )
    return LanguageModel(
        {
            lang: SuffixAutomaton(bytes(reference))
            for lang, reference in sorted(references.collect())
        }
    )


def _sample_excerpts(texts: pa.Array, length: int, target_bytes: int) -> pa.Array:
    """Return enough distinct `length`-symbol excerpts from each text to fill `target_bytes`, in hash order."""
    symbols, offsets = encode_symbols(texts)
    per_text = (
        dict.fromkeys(
            text[start : start + length].tobytes()
            for start in range(0, len(text), length)
        )
        for text in np.split(symbols, offsets[1:-1])
    )
    # Take one extra because the last excerpt of a text may be short.
    max_excerpts = math.ceil(target_bytes / length) + 1
    return pa.array(
        [sorted(excerpts, key=zlib.crc32)[:max_excerpts] for excerpts in per_text],
        pa.list_(pa.binary()),
    )


def _build_reference_text(excerpts: list[list[bytes]], max_bytes: int) -> bytes:
    """Concatenate distinct excerpts round-robin across texts so that no long text dominates."""
    interleaved = (
        excerpt for group in zip_longest(*excerpts, fillvalue=b"") for excerpt in group
    )
    return b"".join(dict.fromkeys(interleaved))[:max_bytes]


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language from its full text, returning `doc_id`, `lang_pred`, `score` and `entropy`.

    `score` ranges from 0 to 1 and grows with the margin, in phrases, over the other languages. `entropy` is the
    predicted language's cost in bits per symbol. Ties are broken by language name. If the text is null or
    has no letters, or the model has no languages, the result is `und` with score 0 and null entropy.
    """
    prediction_type = "struct<lang: string, score: double, entropy: double>"
    prediction = struct(lit(UNDETERMINED), lit(0.0), lit(None)).cast(prediction_type)
    if model.automata:
        model_prediction = make_text_udf(model.judge, prediction_type)("text")
        prediction = when(col("text").rlike(_LETTER), model_prediction).otherwise(
            prediction
        )
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id",
        col("verdict.lang").alias("lang_pred"),
        "verdict.score",
        "verdict.entropy",
    )
