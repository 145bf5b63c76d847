"""NumPy helpers for ragged arrays, stored as flat values with ``offsets`` marking the start of each row."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(np.asarray(sizes, np.int64), out=offsets[1:])
    return offsets


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each row."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row. Unsigned sums wrap around on overflow."""
    return np.diff(np.cumulative_sum(values, include_initial=True)[offsets])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any column differs from its previous value."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which all columns are constant."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def iter_chunk_ranges(
    offsets: np.ndarray, max_elements: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` row ranges of at most ``max_elements`` elements. An oversized row gets its own chunk."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_elements, "right")) - 1,
        )
        yield start, end
        start = end


def sliding_int_view(data: np.ndarray | bytes, dtype: str) -> np.ndarray:
    """Return a strided view of the ``dtype`` integers starting at each byte offset."""
    return np.ndarray(
        (len(data) - np.dtype(dtype).itemsize + 1,), dtype, data, strides=(1,)
    )


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row into one Arrow binary value, which Spark treats as opaque bytes."""
    values = np.ascontiguousarray(values)
    byte_offsets = (
        offsets.astype(np.int64) * values.itemsize * int(np.prod(values.shape[1:]))
    )
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(values.reshape(-1).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack(
    packed: pa.Array, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack an Arrow binary array into a zero-copy view of its values and their row offsets."""
    offset_type = np.int64 if pa.types.is_large_binary(packed.type) else np.int32
    byte_offsets = np.frombuffer(
        packed.buffers()[1], offset_type, packed.offset + len(packed) + 1
    )[packed.offset :]
    values = np.frombuffer(packed.buffers()[2] or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets.astype(np.int64) - byte_offsets[0]) // values.itemsize
