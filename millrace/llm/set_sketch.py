"""SetSketch (Ertl, 2021): a compact sketch that is mergeable like HyperLogLog and locality-sensitive like MinHash.

Each element generates exponentially spaced points and assigns them to random registers. A register stores
the truncated logarithm of its minimum point. The sketch of a union is therefore the element-wise maximum of
the sketches, and two sets match in a register with a probability slightly above their Jaccard similarity.
"""

from __future__ import annotations

import math

import numpy as np

from millrace.llm.batches import parent_indices
from millrace.llm.words import GOLDEN_GAMMA, mix64

# With this base and rate, two-byte registers support cardinalities from 1 to 10**18.
BASE = 1.001
RATE = 20.0
REGISTER = np.dtype("<u2")

_GRID = np.linspace(0, 1, 65)
_POINTS_PER_BATCH = 1 << 18


def compute_sketches(
    elements: np.ndarray, offsets: np.ndarray, num_registers: int
) -> np.ndarray:
    """Return one row of registers per set of 64-bit elements delimited by `offsets`. Empty sets get all zeros."""
    min_points = np.full((len(offsets) - 1, num_registers), np.inf)
    set_ids = parent_indices(offsets)
    seeds = mix64(elements)
    last_points = np.zeros(len(elements))
    num_drawn = 0
    while len(seeds):
        count = max(1, min(num_drawn, _POINTS_PER_BATCH // len(seeds)))
        random_u64 = mix64(
            seeds
            + np.arange(num_drawn, num_drawn + count, dtype=np.uint64)[:, None]
            * np.uint64(GOLDEN_GAMMA)
        )
        random_u32 = random_u64.view(np.uint32)
        points = last_points - np.cumsum(
            np.log((random_u32[:, 0::2] + 0.5) / 2**32), axis=0
        )
        register_indices = set_ids * num_registers + random_u32[:, 1::2] % np.uint32(
            num_registers
        )
        np.minimum.at(min_points.ravel(), register_indices.ravel(), points.ravel())
        # Points only increase, so drop an element once it can no longer update any register of its set.
        active = np.flatnonzero(points[-1] < min_points.max(axis=1)[set_ids])
        set_ids = set_ids[active]
        seeds = seeds[active]
        last_points = points[-1][active]
        num_drawn = num_drawn + count
    levels = np.floor(1 - np.log(min_points / (RATE * num_registers)) / math.log(BASE))
    return np.clip(levels, 0, np.iinfo(REGISTER).max).astype(REGISTER)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Return the maximum likelihood estimate of Jaccard similarity for pairs of non-empty sets.

    Unlike the fraction of equal registers, this also uses which register is greater and the set cardinalities.
    """
    num_greater, num_less = (
        (a > b).sum(axis=1, keepdims=True) for a, b in ((left, right), (right, left))
    )
    left_fraction = (left_sizes / (left_sizes + right_sizes))[:, None]
    jaccard_grid = _GRID * np.minimum(
        left_fraction / (1 - left_fraction), (1 - left_fraction) / left_fraction
    )
    p_greater = _greater_register_probability(
        left_fraction - (1 - left_fraction) * jaccard_grid
    )
    p_less = _greater_register_probability(
        1 - left_fraction - left_fraction * jaccard_grid
    )
    outcomes = (
        (num_greater, p_greater),
        (num_less, p_less),
        (left.shape[1] - num_greater - num_less, 1 - p_greater - p_less),
    )
    log_likelihood = sum(
        count * np.log(np.maximum(probability, 1e-300))
        for count, probability in outcomes
    )
    return jaccard_grid[np.arange(len(jaccard_grid)), log_likelihood.argmax(axis=1)]


def _greater_register_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return the probability that a set's register is greater, given the fraction of the union exclusive to it."""
    return -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / math.log(BASE)
