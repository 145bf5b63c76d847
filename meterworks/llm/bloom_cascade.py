"""Exact set membership as a column expression, using a Bloom filter cascade (Larisch et al., "CRLite", 2017).

The first filter holds the member keys. The second holds the first filter's false positives from the key
universe, the third holds the member keys that are false positives of the second, and so on until none remain.
A key in the universe is a member if and only if it passes an odd number of consecutive filters.

The first filter is sized to produce fewer false positives than there are members, so the cascade grows
with the number of members and only logarithmically with the size of the universe.
"""

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.errors import MeterworksError
from meterworks.llm.frames import materialize_and_release_shuffles
from meterworks.scratch import SizedFrame

# Filters are embedded in the query plan. This limit allows about ten million member keys.
MAX_FILTER_BYTES = 32 << 20

_LATER_LEVEL_FPP = 1 / 16


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter whose ``size`` bits are stored in the constant array column ``words``."""

    level: int
    size: int
    probes: int
    words: Column

    @classmethod
    def of(cls, keys: SizedFrame, level: int, fpp: float) -> "BloomFilter":
        num_hashes = math.ceil(-math.log2(fpp))
        word_count = math.ceil(keys.rows * num_hashes / math.log(2) / 64)
        if 8 * word_count > MAX_FILTER_BYTES:
            raise MeterworksError(
                f"{keys.rows} keys need a filter of over {MAX_FILTER_BYTES} bytes; split the list"
            )
        bits = keys.frame.select(
            F.explode(
                F.array(
                    *_bit_positions(F.col("key"), level, 64 * word_count, num_hashes)
                )
            ).alias("bit")
        )
        nonzero_words = (
            bits.groupBy(F.shiftright("bit", 6))
            .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))"))
            .toArrow()
        )
        words = [0] * word_count
        for index, word in zip(
            *(column.to_pylist() for column in nonzero_words.columns)
        ):
            words[index] = word
        return cls(
            level,
            64 * word_count,
            num_hashes,
            F.from_json(F.lit(json.dumps(words)), "array<bigint>"),
        )

    def passes(self, key: Column) -> Column:
        all_bits_set = F.lit(True)
        for bit in _bit_positions(key, self.level, self.size, self.probes):
            all_bits_set &= (
                F.bit_get(F.get(self.words, F.shiftright(bit, 6)), bit % 64) == 1
            )
        return all_bits_set


def _bit_positions(key: Column, level: int, size: int, num_hashes: int) -> list[Column]:
    return [
        F.pmod(F.xxhash64(F.lit(level), F.lit(seed), key), F.lit(size)).cast("int")
        for seed in range(num_hashes)
    ]


@dataclass(frozen=True)
class BloomCascade:
    filters: tuple[BloomFilter, ...]

    @classmethod
    def build(cls, members: DataFrame, universe: DataFrame) -> "BloomCascade":
        """Build a cascade from two DataFrames with a string ``key`` column.

        Only keys that pass the first filter are shuffled.
        """
        level_keys = materialize_and_release_shuffles(members.select("key").distinct())
        if not level_keys.rows:
            return cls(())
        universe_size = universe.agg(F.approx_count_distinct("key")).first()[0]
        filters = [
            BloomFilter.of(
                level_keys,
                0,
                min(_LATER_LEVEL_FPP, level_keys.rows / (2 * universe_size + 1)),
            )
        ]

        candidates = universe.where(filters[0].passes(F.col("key"))).select(
            "key", F.lit(False).alias("listed")
        )
        labeled = candidates.union(level_keys.frame.withColumn("listed", F.lit(True)))
        false_positives = materialize_and_release_shuffles(
            labeled.groupBy("key")
            .agg(F.max("listed").alias("listed"))
            .where("NOT listed")
            .select("key")
        )
        while false_positives.rows:
            filters.append(
                BloomFilter.of(false_positives, len(filters), _LATER_LEVEL_FPP)
            )
            level_keys, false_positives = (
                false_positives,
                materialize_and_release_shuffles(
                    level_keys.frame.where(filters[-1].passes(F.col("key")))
                ),
            )
        return cls(tuple(filters))

    def contains(self, key: Column) -> Column:
        """Test whether ``key`` is a member. The result is exact for member keys and keys in the universe."""
        is_member = F.lit(False)
        for bloom_filter in reversed(self.filters):
            is_member = bloom_filter.passes(key) & ~is_member
        return is_member
