"""Minimizer-based text segmentation that gives identical byte windows the same anchor regardless of position.

A window's anchor is its minimizer: the minimum hash of the n-grams it contains. It depends only on the
window's bytes, and adjacent windows usually share it. A stretch is a run of consecutive windows with the same
anchor, so one key and one copy of the bytes cover about 14 windows of 50 bytes.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from meterworks.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_int_view,
    mix64,
    concat_ranges,
    run_offsets,
)

# Windows are hashed in slices that fit in the CPU cache.
_SLICE_SIZE = 1 << 15


class Stretches(NamedTuple):
    """Parallel arrays holding each stretch's start offset, window count and anchor hash."""

    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "Stretches":
        return Stretches(*(column[indexer] for column in self))

    def split(self, max_windows: int) -> "Stretches":
        """Split the stretches so that each contains at most ``max_windows`` windows."""
        num_splits = -(-self.counts // max_windows)
        repeated = self.take(np.repeat(np.arange(len(num_splits)), num_splits))
        split_offsets = max_windows * concat_ranges(0, num_splits)
        return Stretches(
            repeated.starts + split_offsets,
            np.minimum(repeated.counts - split_offsets, max_windows),
            repeated.anchors,
        )


@dataclass(frozen=True)
class ByteWindows:
    """Sliding windows of ``size`` bytes that do not cross document boundaries."""

    size: int

    def __post_init__(self) -> None:
        if self.size < 8:
            raise ValueError("a window has at least 8 bytes")

    @property
    def _gram(self) -> int:
        return 8 * max(self.size // 16, 1)

    @property
    def _longest_stretch(self) -> int:
        return min(self.size - self._gram + 1, 255)

    @property
    def row_bytes(self) -> int:
        return -(-(self.size + self._longest_stretch) // 8) * 8

    def stretches(self, data: np.ndarray, offsets: np.ndarray) -> Stretches:
        """Compute the stretches of concatenated documents. Each window belongs to exactly one stretch."""
        lengths = np.diff(offsets)
        window_counts = np.maximum(lengths - self.size + 1, 0)
        is_valid_start = np.repeat(
            np.tile([True, False], len(lengths)),
            np.column_stack([window_counts, lengths - window_counts]).ravel(),
        )

        results = [
            Stretches(
                np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
            )
        ]
        for start in range(0, len(data) - self.size + 1, _SLICE_SIZE):
            minimizers = self._minimizers(
                data[start : start + _SLICE_SIZE + self.size - 1]
            )
            valid_mask = is_valid_start[start : start + len(minimizers)]
            runs = run_offsets(minimizers, valid_mask)
            results.append(
                Stretches(
                    start + runs[:-1], np.diff(runs), mix64(minimizers[runs[:-1]])
                ).take(valid_mask[runs[:-1]])
            )
        return Stretches(*map(np.concatenate, zip(*results))).split(
            self._longest_stretch
        )

    def rows(self, data: np.ndarray, stretches: Stretches) -> np.ndarray:
        """Encode each stretch as a zero-padded row of ``row_bytes`` bytes, with its window count in the last byte."""
        padded = np.append(data, np.zeros(self.row_bytes, np.uint8))
        rows = sliding_window_view(padded, self.row_bytes)[stretches.starts]
        payload_masks = (
            np.arange(self.row_bytes)
            < np.arange(self._longest_stretch + 1)[:, None] + self.size - 1
        )
        rows *= payload_masks.view(np.uint8)[stretches.counts]
        rows[:, -1] = stretches.counts
        return rows

    def singly(self, data: np.ndarray, stretches: Stretches) -> Stretches:
        """Split into single-window stretches, each anchored by a hash of the entire window."""
        windows = stretches.split(1)
        uint64_view = sliding_int_view(data, "<u8")
        hashes = np.zeros(len(windows.starts), np.uint64)
        for offset in (*range(0, self.size - 8, 8), self.size - 8):
            hashes = mix64(
                hashes + uint64_view[windows.starts + offset] + GOLDEN_RATIO_64
            )
        return windows._replace(anchors=hashes)

    def _minimizers(self, data: np.ndarray) -> np.ndarray:
        block_hashes = mix64(sliding_int_view(data, "<u8") + GOLDEN_RATIO_64)
        hashes = block_hashes[: len(data) - self._gram + 1]
        for offset in range(8, self._gram, 8):
            hashes = hashes * GOLDEN_RATIO_64
            hashes += block_hashes[offset : offset + len(hashes)]
        span = 1
        ngrams_per_window = self.size - self._gram + 1
        while span < ngrams_per_window:
            step = min(span, ngrams_per_window - span)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            span = span + step
        return hashes
