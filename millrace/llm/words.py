"""Vectorised word tokenisation and 64-bit fingerprints of word sequences."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from millrace.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    byte_lengths,
    list_offsets,
    concat_ranges,
)

# The constants of the SplitMix64 generator: its odd increment and the two multipliers of its finaliser.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


@dataclass(frozen=True)
class TokenisedTexts:
    """Texts encoded as sequences of word ids: text i is `vocabulary[ids[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenisedTexts:
        """Split on ASCII whitespace (space and U+0009 to U+000D) and assign each distinct word a unique id."""
        tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
        encoded = tokens.flatten().dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), list_offsets(tokens)
        )._without_empty()

    def folded(self) -> TokenisedTexts:
        """Lower-case the words, keep only letters, combining marks and digits, and drop words left empty."""
        normalised = pc.replace_substring_regex(
            pc.utf8_lower(self.vocabulary), r"[^\pL\pM\pN]+", ""
        ).dictionary_encode()
        return TokenisedTexts(
            normalised.dictionary, normalised.indices.to_numpy()[self.ids], self.bounds
        )._without_empty()

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a hash of each word. Unlike ids, hashes are stable across batches."""
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.ids]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start position of every window of `width` consecutive words within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def spell(self, positions: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Join the words at `positions` with single spaces, returning one string per segment defined by `offsets`."""
        return pc.binary_join(
            to_list_array(self.vocabulary.take(self.ids[positions]), offsets), " "
        )

    def _without_empty(self) -> TokenisedTexts:
        is_non_empty = byte_lengths(self.vocabulary) > 0
        if is_non_empty.all():
            return self
        keep_mask = is_non_empty[self.ids]
        return TokenisedTexts(
            self.vocabulary,
            self.ids[keep_mask],
            sizes_to_offsets(keep_mask)[self.bounds],
        )


class KarpRabin:
    """Polynomial rolling hash, modulo 2**64, that fingerprints any slice of a sequence in constant time."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(GOLDEN_GAMMA, len(values)), out=self._sums[1:])
        self._inverses = _powers(pow(GOLDEN_GAMMA, -1, 1 << 64), len(values))

    def at(self, starts: np.ndarray, widths: np.ndarray | int) -> np.ndarray:
        return (self._sums[starts + widths] - self._sums[starts]) * self._inverses[
            starts
        ]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers whose output bits appear independent."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(_MIX_MULTIPLIERS[0])
    values = (values ^ (values >> np.uint64(27))) * np.uint64(_MIX_MULTIPLIERS[1])
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
