"""Vectorized word splitting and hashing for batches of texts, without allocating an object per word."""

import string
from functools import cache

import numpy as np
import pyarrow as pa

from meterworks.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_int_view,
    sizes_to_offsets,
    mix64,
    pack,
    concat_ranges,
    row_sums,
)

WHITESPACE = string.whitespace.encode()
PUNCTUATION = string.punctuation.encode()

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@cache
def _build_byte_mask_excluding(excluded: bytes) -> bytes:
    return bytes(byte not in excluded for byte in range(256))


class Words:
    """The flattened words of a batch of UTF-8 texts, with per-text word ``counts`` and offsets (``bounds``).

    A word is a run of bytes not in ``separators``, which must include the line feed. Each byte
    in ``alone`` is treated as a standalone word.
    """

    def __init__(
        self, texts: list[bytes], separators: bytes = WHITESPACE, alone: bytes = b""
    ):
        self._joined = b"\n".join([b"", *texts, b"\n" * 8])
        self._separators = separators
        is_word_byte = np.frombuffer(
            self._joined.translate(_build_byte_mask_excluding(separators)), bool
        )
        if alone:
            is_joinable = np.frombuffer(
                self._joined.translate(_build_byte_mask_excluding(separators + alone)),
                bool,
            )
            is_boundary = ~(is_joinable[1:] & is_joinable[:-1])
            starts = np.flatnonzero(is_boundary & is_word_byte[1:])
            ends = np.flatnonzero(is_boundary & is_word_byte[:-1])
        else:
            boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
            starts, ends = boundaries[::2], boundaries[1::2]
        self._starts = starts + 1
        self._lengths = ends - starts
        self.bounds = np.searchsorted(
            self._starts, sizes_to_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        u64_view = sliding_int_view(self._joined, "<u8")
        heads = u64_view[self._starts] & _LOW_BYTE_MASKS[np.minimum(self._lengths, 8)]
        hashes = mix64(heads + self._lengths.view(np.uint64) * GOLDEN_RATIO_64)

        long_word_idx = np.flatnonzero(self._lengths > 8)
        tail_counts = (self._lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, tail_counts)
        offsets = 8 * concat_ranges(1, tail_counts)
        tails = (
            u64_view[self._starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(self._lengths[word_idx] - offsets, 8)]
        )
        hashes[long_word_idx] += row_sums(
            mix64(tails - offsets.view(np.uint64) * GOLDEN_RATIO_64),
            sizes_to_offsets(tail_counts),
        )
        return hashes

    def spellings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return pack(
            np.frombuffer(self._joined.translate(None, self._separators), np.uint8),
            sizes_to_offsets(self._lengths),
        )

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct values and each word's index into them."""
        encoded = self.spellings().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def ngram_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the hash of every complete n-gram of ``ngram_size`` consecutive words."""
    ngram_count = max(len(word_hashes) - ngram_size + 1, 0)
    hashes = word_hashes[:ngram_count].copy()
    for offset in range(1, ngram_size):
        hashes *= GOLDEN_RATIO_64
        hashes += word_hashes[offset : offset + ngram_count]
    return mix64(hashes)
