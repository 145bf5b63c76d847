"""Rechunk a partition's Arrow batches to bound per-task memory usage."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterworks.executors import Batches, Columns
from meterworks.llm.arrays import sizes_to_offsets, iter_chunk_ranges, run_offsets

# Estimated per-row overhead, which keeps chunks bounded even when all values are empty.
_ROW_OVERHEAD_BYTES = 64
_PIECES_PER_CHUNK = 32


def chunks(batches: Batches, column: str = "text", limit: int = 1 << 19) -> Batches:
    """Yield slices holding about ``limit`` bytes of a binary column. An oversized value gets its own slice."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        for start, end in iter_chunk_ranges(
            sizes_to_offsets(sizes + _ROW_OVERHEAD_BYTES), limit
        ):
            yield batch.slice(start, end - start)


def rechunk_batches(batches: Batches, limit: int, column: str = "text") -> Batches:
    """Like :func:`chunks`, but combine rows across batches so chunk size is independent of Spark's batch size."""
    buffer, buffered_bytes = [], 0
    for piece in chunks(batches, column, limit // _PIECES_PER_CHUNK + 1):
        piece_bytes = piece[column].nbytes + _ROW_OVERHEAD_BYTES * len(piece)
        if buffer and buffered_bytes + piece_bytes > limit:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
        buffer.append(piece)
        buffered_bytes += piece_bytes
    if buffer:
        yield pa.concat_batches(buffer)


def batch_to_columns(batch: pa.RecordBatch) -> Columns:
    return dict(zip(batch.schema.names, batch.columns))


def iter_group_aligned_batches(
    batches: Batches, *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of complete groups with their group offsets. Input must be sorted by the integer ``keys``."""

    def group_offsets(batch: pa.RecordBatch) -> np.ndarray:
        return run_offsets(*(batch[key].to_numpy() for key in keys))

    def flush() -> tuple[pa.RecordBatch, np.ndarray]:
        combined = pa.concat_batches(buffer)
        buffer.clear()
        return combined, group_offsets(combined)

    buffer = []
    for batch in filter(len, batches):
        last_group_start = group_offsets(batch)[-2]
        if last_group_start or (
            buffer and any(buffer[0][key][0] != batch[key][0] for key in keys)
        ):
            buffer.append(batch.slice(0, last_group_start))
            yield flush()
        buffer.append(batch.slice(last_group_start))
    if buffer:
        yield flush()
