"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), on two sequences of word hashes.

Repeatedly marks the longest non-overlapping common substrings, regardless of their position.
"""

from __future__ import annotations

from collections import defaultdict, deque

import numpy as np

from millrace.llm.words import KarpRabin


def greedy_tiles(
    item: np.ndarray, text: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    """Return tiles as (item start, text start, length), ordered by descending length, then by start positions."""
    states = _TilingState(item), _TilingState(text)
    tiles, max_length = [], min(len(item), len(text))
    while length := _longest_match(*states, min_match, max_length):
        (item_starts, item_fingerprints), (text_starts, text_fingerprints) = (
            state.windows(length) for state in states
        )
        starts_by_fingerprint = defaultdict(deque)
        is_shared = np.isin(text_fingerprints, item_fingerprints)
        for start, fingerprint in zip(
            text_starts[is_shared].tolist(),
            text_fingerprints[is_shared].tolist(),
            strict=True,
        ):
            starts_by_fingerprint[fingerprint].append(start)
        for start, fingerprint in zip(
            item_starts.tolist(), item_fingerprints.tolist(), strict=True
        ):
            while starts_by_fingerprint[fingerprint] and states[0].is_free(
                start, length
            ):
                text_start = starts_by_fingerprint[fingerprint].popleft()
                if (
                    states[1].is_free(text_start, length)
                    and (
                        item[start : start + length]
                        == text[text_start : text_start + length]
                    ).all()
                ):
                    states[0].mark(start, length)
                    states[1].mark(text_start, length)
                    tiles.append((start, text_start, length))
        max_length = length - 1
    return tiles


class _TilingState:
    """Tracks which words in a sequence are marked as part of a tile."""

    def __init__(self, words: np.ndarray):
        self._prints = KarpRabin(words)
        self._free_ahead = np.arange(len(words), 0, -1)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and Karp-Rabin fingerprints of all unmarked windows of the given length."""
        starts = np.flatnonzero(self._free_ahead >= length)
        return starts, self._prints.at(starts, length)

    def is_free(self, start: int, length: int) -> bool:
        return self._free_ahead[start] >= length

    def mark(self, start: int, length: int) -> None:
        self._free_ahead[start : start + length] = 0
        np.minimum(
            self._free_ahead[:start],
            np.arange(start, 0, -1),
            out=self._free_ahead[:start],
        )


def _longest_match(
    item: _TilingState, text: _TilingState, min_length: int, max_length: int
) -> int:
    """Binary search for the greatest length at which unmarked windows share a fingerprint. Return 0 if none do."""
    best_length, length = 0, min_length
    while min_length <= max_length:
        if np.isin(text.windows(length)[1], item.windows(length)[1]).any():
            best_length, min_length = length, length + 1
        else:
            max_length = length - 1
        length = (min_length + max_length + 1) // 2
    return best_length
