"""Shingle sets, MinHash LSH bands and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

An odd sketch flips one bit for each MinHash sample. Samples shared by two documents cancel in the XOR of
their sketches, so its population count measures only their difference. The estimate is more precise the more
similar they are: 128 bytes carry nearly as much information as the full MinHash signature.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from meterworks.llm.arrays import (
    sizes_to_offsets,
    mix64,
    parent_indices,
    concat_ranges,
    row_sums,
    run_start_mask,
    unpack,
)
from meterworks.llm.words import Words, ngram_hashes

SKETCH_BITS = 1_024

# Number of standard deviations an estimate may fall below the threshold before the pair is rejected.
_TOLERANCE = 6
_MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class Similarity:
    """Documents are similar if their sets of word shingles have a Jaccard index of at least ``percent``.

    The number of bands is chosen so that a pair exactly at the threshold is missed with probability at most
    ``miss_rate``. The false negative rate drops sharply for more similar pairs.
    """

    percent: int = 80
    shingle_words: int = 5
    band_samples: int = 6
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or self.samples * (100 - self.percent) > 25 * SKETCH_BITS
        ):
            raise ValueError(
                "the similarity is out of range, or too low for bands of so many samples"
            )

    @property
    def bands(self) -> int:
        band_miss_rate = 1 - (self.percent / 100) ** self.band_samples
        return (
            math.ceil(math.log(self.miss_rate, band_miss_rate)) if band_miss_rate else 1
        )

    @property
    def samples(self) -> int:
        return self.bands * self.band_samples

    def shingle_sets(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as 64-bit hashes, with A-Z lowercased. A short text is one shingle."""
        words = Words([text.lower() for text in texts])
        # Zero-pad each text so that a short one still forms a full shingle.
        starts = sizes_to_offsets(words.counts + self.shingle_words)
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], words.counts)] = words.hashes()
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        shingles = ngram_hashes(padded, self.shingle_words)[
            concat_ranges(starts[:-1], counts)
        ]

        bounds = sizes_to_offsets(counts)
        for start, end in pairwise(bounds):
            shingles[start:end].sort()
        is_first = run_start_mask(shingles, parent_indices(counts))
        return shingles[is_first], sizes_to_offsets(row_sums(is_first, bounds))

    def sketch(
        self, shingles: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return band hashes and odd-sketch bytes, one row per set. The values for empty sets are not meaningful."""
        seeds = mix64(np.arange(1, self.samples + 1, dtype=np.uint64))
        non_empty = np.flatnonzero(np.diff(bounds))
        values = shingles.astype(np.uint32)
        starts = bounds[non_empty]
        signatures = np.zeros((len(bounds) - 1, self.samples), np.uint64)
        for sample, (factor, shift) in enumerate(
            seeds.view(np.uint32).reshape(-1, 2) | 1
        ):
            permuted = values * factor
            permuted += shift
            signatures[non_empty, sample] = np.minimum.reduceat(permuted, starts)

        samples = mix64(signatures + seeds)
        bands = (
            samples.reshape(-1, self.bands, self.band_samples)
            .sum(axis=2)
            .view(np.int64)
        )
        bits = (samples % SKETCH_BITS).view(np.int64) + SKETCH_BITS * np.arange(
            len(samples)
        )[:, None]
        flips = np.zeros(len(samples) * SKETCH_BITS, np.uint8)
        np.add.at(flips, bits.ravel(), np.uint8(1))
        return bands, np.packbits(flips & 1).reshape(len(samples), -1)

    def estimate(self, differing_bits: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard index from the Hamming distance between two sketches."""
        parity_bias = np.maximum(1 - 2 * differing_bits / SKETCH_BITS, 1 / SKETCH_BITS)
        return np.maximum(1 + SKETCH_BITS / (4 * self.samples) * np.log(parity_bias), 0)

    def by_sketch(
        self, sketches: pa.Array, bounds: np.ndarray
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a predicate accepting row pairs whose estimated similarity meets the threshold within tolerance."""
        threshold = self.percent / 100
        load_factor = 2 * self.samples * (1 - threshold) / SKETCH_BITS
        sampling_variance = threshold * (1 - threshold) / self.samples
        sketch_variance = (
            SKETCH_BITS
            * (math.expm1(4 * load_factor) - 4 * load_factor)
            / (4 * self.samples) ** 2
        )
        min_estimate = threshold - _TOLERANCE * math.sqrt(
            sampling_variance + sketch_variance
        )
        is_candidate = self.estimate(np.arange(SKETCH_BITS + 1)) >= min_estimate
        bitsets = unpack(sketches, np.uint64)[0].reshape(bounds[-1], -1)
        return lambda left, right: is_candidate[
            np.bitwise_count(bitsets[left] ^ bitsets[right]).sum(axis=1)
        ]

    def by_set(
        self, sets: pa.Array, bounds: np.ndarray
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return an exact Jaccard predicate on full shingle sets, for row pairs in the same ``bounds`` interval."""
        shingles, set_bounds = unpack(sets, np.uint64)
        tile_masks = []
        for start, end in pairwise(bounds):
            sizes = np.diff(set_bounds[start : end + 1])
            intersections = _count_intersections(
                shingles[set_bounds[start] : set_bounds[end]], sizes
            )
            tile_masks.append(
                (
                    100 * intersections
                    >= self.percent * (sizes[:, None] + sizes - intersections)
                ).ravel()
            )
        tile_sizes = np.diff(bounds)
        row_starts = sizes_to_offsets(np.repeat(tile_sizes, tile_sizes))[
            :-1
        ] - np.repeat(bounds[:-1], tile_sizes)
        is_similar = np.concatenate(tile_masks)
        return lambda left, right: is_similar[row_starts[left] + right]


def _count_intersections(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of different sets, using blockwise incidence matrix multiplication."""
    codes = pd.factorize(shingles)[0]
    is_shared = np.bincount(codes) > 1
    shared_mask = is_shared[codes]
    rows = parent_indices(sizes)[shared_mask]
    columns = sizes_to_offsets(is_shared)[codes[shared_mask]]
    column_count = int(is_shared.sum())
    block_width = _MAX_MATRIX_CELLS // len(sizes)

    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    for start in range(0, column_count, block_width):
        in_block = (columns >= start) & (columns < start + block_width)
        block = np.zeros(
            (len(sizes), min(block_width, column_count - start)), np.float32
        )
        block[rows[in_block], columns[in_block] - start] = 1
        intersections += (block @ block.T).astype(np.int64)
    return intersections
