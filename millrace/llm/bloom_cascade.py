"""Exact set membership over a known universe, using a Bloom filter cascade (Larisch et al., 2017).

The first level stores the member keys. The second stores the first level's false positives within the
universe, the third stores the members that match the second, and so on until no false positives
remain. A key is a member if it matches an odd number of consecutive levels from the first, so a lookup
is a column expression rather than a join.

Filters are added to a level until it has no more false positives than stored keys. Size therefore grows
linearly with the member count and only logarithmically with the universe: about five bytes per member,
regardless of key length, plus four more for every 3,000-fold increase in the universe.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    from_json,
    get,
    lit,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)

from millrace.session import materialize

# All of a key's bits fall within one 64-bit word, so a lookup reads a single word.
_BITS_SET_PER_KEY = 6
# The false positive rate per filter is about 1 in 3,000 at the first level and 1 in 250 at later levels.
_FIRST_BITS_PER_KEY, _LATER_BITS_PER_KEY = 32, 16


def array_literal(values: list, data_type: str) -> Column:
    """Build a large array literal that the optimiser constant-folds, avoiding one expression per element."""
    return from_json(lit(json.dumps(values)), data_type)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter, with no false negatives and a low false positive rate."""

    seed: int
    words: list[int]

    @classmethod
    def of(cls, keys_df: DataFrame, seed: int, size: int) -> BloomFilter:
        """Build a filter of `size` 64-bit words from the `key` column."""
        word_index, mask = _probe(col("key"), seed, size)
        words_by_index = dict(
            keys_df.groupBy(word_index.alias("word")).agg(bit_or(mask)).collect()
        )
        return cls(
            seed, [words_by_index.get(word_index, 0) for word_index in range(size)]
        )

    def passes(self, key: Column) -> Column:
        word_index, mask = _probe(key, self.seed, len(self.words))
        return (
            get(array_literal(self.words, "array<long>"), word_index).bitwiseAND(mask)
            == mask
        )


def _probe(key: Column, seed: int, size: int) -> tuple[Column, Column]:
    """Return the word index and bit mask for a key."""
    word_hash, bit_hash = (xxhash64(lit(2 * seed + salt), key) for salt in (0, 1))
    bit_positions = (
        shiftrightunsigned(bit_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_SET_PER_KEY)
    )
    masks = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    return pmod(word_hash, lit(size)).cast("int"), reduce(
        lambda acc, mask: acc.bitwiseOR(mask), masks
    )


@dataclass(frozen=True)
class BloomCascade:
    """A multi-level Bloom filter cascade. A key matches a level if it matches every filter in that level."""

    levels: tuple[tuple[BloomFilter, ...], ...]

    @classmethod
    def build(
        cls, members_df: DataFrame, universe_df: DataFrame, max_bytes: int = 32 << 20
    ) -> BloomCascade:
        """Build a cascade from two DataFrames with a `key` column, allowing duplicates. Scans the universe once.

        The cascade is embedded in the query plan, so this raises `ValueError` if it would exceed `max_bytes`.
        """
        included = materialize(members_df.select("key").dropna().distinct())
        excluded = universe_df.select("key").dropna()
        levels = []
        seeds = count()
        remaining_words = max_bytes // 8
        n_included = included.count()
        while n_included:
            size = math.ceil(
                n_included
                * (_LATER_BITS_PER_KEY if levels else _FIRST_BITS_PER_KEY)
                / 64
            )
            level, n_false_positives = [], math.inf
            while n_false_positives > n_included:
                remaining_words -= size
                if remaining_words < 0:
                    raise ValueError(
                        f"the cascade needs more than max_bytes={max_bytes}"
                    )
                bloom_filter = BloomFilter.of(included, next(seeds), size)
                excluded = excluded.where(bloom_filter.passes(col("key")))
                if not levels and not level:
                    excluded = excluded.distinct().join(included, "key", "left_anti")
                level.append(bloom_filter)
                excluded = materialize(excluded)
                n_false_positives = excluded.count()
            levels.append(tuple(level))
            included, excluded, n_included = excluded, included, n_false_positives
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Test membership: exact for members and the universe, false for null. Other keys may be false positives."""
        is_member = when(key.isNull(), False)
        for depth, level in enumerate(self.levels):
            for bloom_filter in level:
                is_member = is_member.when(~bloom_filter.passes(key), depth % 2 == 1)
        return is_member.otherwise(len(self.levels) % 2 == 1)
