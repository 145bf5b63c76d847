"""Length-limited canonical Huffman codes with vectorized encoding and decoding."""

from functools import cached_property

import numpy as np

from meterworks.llm.arrays import sliding_int_view, sizes_to_offsets, run_start_mask

# A code and its offset within a byte must fit into the 32 bits that the decoder loads at a time.
MAX_CODE_LENGTH = 25


def compute_code_lengths(counts: np.ndarray, max_length: int) -> np.ndarray:
    """Return each symbol's optimal code length, limited to ``max_length`` bits, or 0 for unused symbols.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990). Among equally frequent symbols, a smaller
    symbol never gets a shorter code.
    """
    used_symbols = np.flatnonzero(counts)
    if not 0 < max_length <= MAX_CODE_LENGTH or len(used_symbols) > 1 << max_length:
        raise ValueError(
            f"cannot give {len(used_symbols)} symbols codes of at most {max_length} bits"
        )
    used_symbols = used_symbols[np.argsort(counts[used_symbols], kind="stable")]
    leaves = counts[used_symbols]

    levels = []
    packages = leaves[:0]
    for _ in range(max_length):
        items = np.concatenate([leaves, packages])
        order = np.argsort(items, kind="stable")
        levels.append(order < len(leaves))
        packages = items[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(used_symbols) - 2, len(used_symbols))
    for is_leaf in reversed(levels):
        num_leaves = int(is_leaf[:num_selected].sum())
        lengths[used_symbols[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class CanonicalCode:
    """A prefix code defined by its code lengths alone. Codes are assigned in order of length, then symbol."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self._width = int(lengths.max(initial=1))
        symbols_by_length = np.argsort(lengths, kind="stable")
        self._symbols = symbols_by_length[lengths[symbols_by_length] > 0]
        self._table_rows = 1 << (self._width - lengths[self._symbols].astype(np.int64))

    @cached_property
    def _left_aligned(self) -> np.ndarray:
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._symbols] = sizes_to_offsets(self._table_rows)[:-1].view(
            np.uint64
        ) << (64 - self._width)
        return codes

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table indexed by the next bits. Entries hold the symbol, with its length in the low five bits."""
        return np.repeat(
            self._symbols << 5 | self.lengths[self._symbols], self._table_rows
        ).astype(np.int32)

    def encode(
        self, symbols: np.ndarray, row_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode symbols as byte-aligned rows. Return the bytes, row byte offsets and each symbol's bit offset."""
        symbols = symbols.astype(np.intp)
        unpadded_offsets = sizes_to_offsets(self.lengths[symbols])
        byte_offsets = sizes_to_offsets(
            (np.diff(unpadded_offsets[row_offsets]) + 7) // 8
        )
        bit_offsets = unpadded_offsets[:-1] + np.repeat(
            (8 * byte_offsets - unpadded_offsets[row_offsets])[:-1],
            np.diff(row_offsets),
        )

        # A code starts in one 32-bit word and may extend into the next.
        word_idx = bit_offsets >> 5
        word_starts = np.flatnonzero(run_start_mask(word_idx))
        word_pairs = np.add.reduceat(
            self._left_aligned[symbols] >> (bit_offsets & 31).view(np.uint64),
            word_starts,
        )
        words = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        words[word_idx[word_starts]] = word_pairs >> 32
        words[word_idx[word_starts] + 1] |= word_pairs.astype(np.uint32)
        return (
            words.astype(">u4").view(np.uint8)[: byte_offsets[-1]],
            byte_offsets,
            bit_offsets,
        )

    def decode(
        self, data: bytes, checkpoints: np.ndarray, block_sizes: np.ndarray
    ) -> np.ndarray:
        """Decode the blocks starting at the bit offsets in ``checkpoints``. All blocks are decoded in lockstep."""
        num_steps = int(block_sizes.max(initial=0))
        # Shorter blocks read past their end; the extra symbols are masked out of the result.
        lookahead = sliding_int_view(data + bytes(4 * num_steps + 4), ">u4").astype(
            np.int64
        )
        bit_offsets = checkpoints.astype(np.int64)
        entries = np.empty((num_steps, len(bit_offsets)), np.int32)
        for entry in entries:
            bits = lookahead[bit_offsets >> 3] >> (32 - self._width - (bit_offsets & 7))
            np.take(
                self._table, bits & ((1 << self._width) - 1), out=entry, mode="clip"
            )
            bit_offsets += entry & 31
        return entries.T[np.arange(num_steps) < block_sizes[:, None]] >> 5
