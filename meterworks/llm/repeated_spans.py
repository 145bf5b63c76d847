"""Exact substring deduplication across documents, using a partitioned suffix array.

A single suffix array would be many times the size of the corpus. Two suffixes can match only if they start
with the same window, in which case they have the same anchor (see :mod:`anchors`). Suffixes are therefore
partitioned by anchor, and each partition is sorted independently by :mod:`suffix_sort`:

1. Pack the documents into compressed blocks.
2. Shuffle each block's anchor counts to buckets to find the anchors that occur more than once. A suffix
   with a unique anchor is the only one in its partition and needs no sorting.
3. Shuffle the remaining suffixes to their buckets as segments (``Stretches``). Segments are deduplicated
   within each block, and those with a very frequent anchor are split into single windows to limit skew.
   A string thus adds about one entry per block to its bucket, however often it occurs.
4. Sort each bucket's suffixes. In a run of equal suffixes, all but those of the earliest document are repeats.
5. Join the matches back to their blocks and remove the spans.

Hashes are used only for partitioning. Repeats are confirmed by comparing bytes, so the result is exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.executors import Batches, Columns, map_batches
from meterworks.llm.anchors import Stretches, ByteWindows
from meterworks.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    pack,
    iter_chunk_ranges,
    concat_ranges,
    row_sums,
    run_offsets,
    run_start_mask,
    unpack,
)
from meterworks.llm.batches import rechunk_batches, iter_group_aligned_batches
from meterworks.llm.frames import doc_id, materialize_and_release_shuffles, text_bytes
from meterworks.llm.suffix_sort import sort_suffixes
from meterworks.operators.lookup import get_shuffle_partitions
from meterworks.sources.tables import read_table

_UNIQUE, _SHARED, _FREQUENT = range(3)

# A segment's origin: the low 32 bits of its anchor, its document id and its start offset in the block.
_ORIGIN_DTYPE = np.dtype([("tag", "<u4"), ("rank", "<i8"), ("start", "<i4")])
# A match covers ``count`` windows from ``start``. They are repeats if ``like`` is ``_REPEATED``;
# otherwise they inherit the status of the identical windows at offset ``like``.
_MATCH_DTYPE = np.dtype([("start", "<i4"), ("count", "<i4"), ("like", "<i4")])
_REPEATED = -1

_SUFFIXES_PER_SORT = 1 << 17
_CODEC = pa.Codec("zstd")
# Blocks are few, large and already compressed, so Parquet must not buffer many of them in memory.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(8 << 20),
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}


@dataclass(frozen=True)
class Partitioning:
    """Text bytes per block and per bucket, and the segment count that makes an anchor frequent. None affects results."""

    block_bytes: int = 4 << 20
    bucket_bytes: int = 8 << 20
    frequent: int = 4_096


class _Block(NamedTuple):
    number: int
    doc_ids: pa.Array
    bounds: np.ndarray
    data: np.ndarray
    news: bytes

    def documents_at(self, starts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, starts, "right") - 1

    def ranks_at(self, starts: np.ndarray) -> np.ndarray:
        return self.doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()[
            self.documents_at(starts)
        ]


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = 50, partitioning: Partitioning = Partitioning()
) -> DataFrame:
    """Return ``(doc_id, n_bytes, spans, kept)`` for each row, with the removed byte ranges and the remaining bytes.

    A byte is removed if it lies in a substring of ``min_bytes`` that also occurs in an input document with a
    smaller id. Spans are maximal and may split a multi-byte character. Null text is treated as empty, and a very
    long text gets its own block. Repeats within a document or between rows with the same id are kept; null ids
    sort last. Extra columns are ignored, and empty input returns no rows.
    """
    windows = ByteWindows(min_bytes)
    packed = map_batches(
        docs.select(doc_id(), text_bytes()),
        partial(_pack_blocks, block_bytes=partitioning.block_bytes),
        "doc_ids array<bigint>, bounds array<bigint>, n_bytes bigint, data binary",
    )
    blocks = materialize_and_release_shuffles(
        packed.withColumn("block", F.monotonically_increasing_id()),
        **_LARGE_ROW_WRITE_OPTIONS,
    ).frame
    total_bytes = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    num_buckets = num_partitions * (
        total_bytes // (num_partitions * partitioning.bucket_bytes) + 1
    )

    def repartition_by_bucket(df: DataFrame) -> DataFrame:
        return df.repartitionById(
            num_partitions, (F.col("bucket") % num_partitions).cast("int")
        ).sortWithinPartitions("bucket")

    anchor_counts = map_batches(
        blocks,
        partial(_emit_anchor_counts, windows=windows, buckets=num_buckets),
        "bucket bigint, block bigint, tags binary, counts binary",
    )
    anchor_kinds = map_batches(
        repartition_by_bucket(anchor_counts),
        partial(_classify_anchors, frequent=partitioning.frequent),
        "block bigint, bucket bigint, kinds binary",
    )
    # The lists collected per block, here and below, are bounded by the block's size.
    ordered_kinds = F.sort_array(F.collect_list(F.struct("bucket", "kinds")))["kinds"]
    kinds_by_block = materialize_and_release_shuffles(
        anchor_kinds.groupBy("block").agg(ordered_kinds.alias("news"))
    ).frame

    segments = map_batches(
        blocks.join(kinds_by_block, "block", "left"),
        partial(_emit_segments, windows=windows, buckets=num_buckets),
        "bucket bigint, block bigint, origins binary, rows binary, findings binary",
    )
    matches = map_batches(
        repartition_by_bucket(segments),
        partial(_sort_buckets, windows=windows),
        "block bigint, findings binary",
    )
    matches_by_block = materialize_and_release_shuffles(
        matches.groupBy("block").agg(F.collect_list("findings").alias("news"))
    ).frame
    return map_batches(
        blocks.join(matches_by_block, "block", "left"),
        partial(_remove_spans_from_blocks, min_bytes=min_bytes),
        "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary",
    )


def _pack_blocks(batches: Batches, block_bytes: int) -> Iterator[Columns]:
    for chunk in rechunk_batches(batches, block_bytes):
        data, offsets = unpack(chunk["text"], np.uint8)
        yield {
            "doc_ids": pa.ListArray.from_arrays([0, len(chunk)], chunk["doc_id"]),
            "bounds": [offsets],
            "n_bytes": [len(data)],
            "data": [_CODEC.compress(data, asbytes=True)],
        }


def _iter_blocks(batches: Batches) -> Iterator[_Block]:
    for batch in batches:
        for row in range(len(batch)):
            data = _CODEC.decompress(
                batch["data"][row].as_buffer(), batch["n_bytes"][row].as_py()
            )
            bucket_results = (
                batch["news"][row].as_py() if "news" in batch.schema.names else None
            )
            doc_ids = batch["doc_ids"][row].values
            offsets = batch["bounds"][row].values.to_numpy()
            block_id = batch["block"][row].as_py()
            yield _Block(
                block_id,
                doc_ids,
                offsets,
                np.frombuffer(data, np.uint8),
                b"".join(bucket_results or []),
            )


def _group_by_bucket(
    block: _Block, sorted_anchors: np.ndarray, buckets: int, **values: np.ndarray
) -> Columns:
    """Return one row per non-empty bucket, with the packed values of its anchors."""
    bucket_ids = ((sorted_anchors >> 32) * buckets >> 32).view(np.int64)
    offsets = run_offsets(bucket_ids)
    packed_columns = {name: pack(column, offsets) for name, column in values.items()}
    return {
        "bucket": bucket_ids[offsets[:-1]],
        "block": np.full(len(offsets) - 1, block.number),
        **packed_columns,
    }


def _emit_anchor_counts(
    batches: Batches, windows: ByteWindows, buckets: int
) -> Iterator[Columns]:
    for block in _iter_blocks(batches):
        anchors = np.sort(windows.stretches(block.data, block.bounds).anchors)
        runs = run_offsets(anchors)
        distinct_anchors = anchors[runs[:-1]]
        counts = np.diff(runs).astype(np.uint32)
        yield _group_by_bucket(
            block,
            distinct_anchors,
            buckets,
            tags=distinct_anchors.astype(np.uint32),
            counts=counts,
        )


def _iter_buckets(batches: Batches) -> Batches:
    for batch, offsets in iter_group_aligned_batches(batches, "bucket"):
        for start, end in pairwise(offsets):
            yield batch.slice(start, end - start)


def _classify_anchors(batches: Batches, frequent: int) -> Iterator[Columns]:
    for anchor_counts in _iter_buckets(batches):
        tags, offsets = unpack(anchor_counts["tags"], np.uint32)
        codes = pd.factorize(tags)[0]
        totals = np.bincount(codes, unpack(anchor_counts["counts"], np.uint32)[0])
        kinds = np.select(
            [totals == 1, totals < frequent], [_UNIQUE, _SHARED], _FREQUENT
        ).astype(np.uint8)
        yield {
            "block": anchor_counts["block"],
            "bucket": anchor_counts["bucket"],
            "kinds": pack(kinds[codes], offsets),
        }


def _find_earliest_equal_suffix(
    rows: np.ndarray, starts: np.ndarray, depth: int, ranks: np.ndarray
) -> np.ndarray:
    """For each suffix, return the index of the lowest-ranked suffix with the same first ``depth`` bytes."""
    order, runs = sort_suffixes(rows.ravel(), starts, depth)
    run_ids = parent_indices(np.diff(runs))
    ordered_ranks = ranks[order]
    min_rank_indices = np.flatnonzero(
        ordered_ranks == np.minimum.reduceat(ordered_ranks, runs[:-1])[run_ids]
    )
    earliest = np.empty_like(order)
    earliest[order] = order[
        min_rank_indices[run_start_mask(run_ids[min_rank_indices])]
    ][run_ids]
    return earliest


def _find_earliest_equal_row(rows: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """For each segment row, return the index of the lowest-ranked equal row. Equal rows match in every window."""
    return _find_earliest_equal_suffix(
        rows, np.arange(len(rows)) * rows.shape[1], rows.shape[1], ranks
    )


def _build_structured_array(dtype: np.dtype, *columns: np.ndarray | int) -> np.ndarray:
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns):
        records[name] = column
    return records


def _deduplicate_segments(
    block: _Block, segments: Stretches, windows: ByteWindows
) -> tuple[Stretches, np.ndarray]:
    """Return the distinct segments sorted by anchor, and match records for the dropped duplicates."""
    segments = segments.take(np.argsort(segments.anchors))
    anchor_counts = np.diff(run_offsets(segments.anchors))
    keep_mask = np.repeat(anchor_counts == 1, anchor_counts)
    candidates = segments.take(~keep_mask)
    ranks = block.ranks_at(candidates.starts)
    earliest = _find_earliest_equal_row(windows.rows(block.data, candidates), ranks)
    is_duplicate = earliest != np.arange(len(earliest))
    keep_mask[~keep_mask] = ~is_duplicate
    references = np.where(
        ranks > ranks[earliest], _REPEATED, candidates.starts[earliest]
    )
    return (
        segments.take(keep_mask),
        _build_structured_array(
            _MATCH_DTYPE, candidates.starts, candidates.counts, references
        )[is_duplicate],
    )


def _emit_segments(
    batches: Batches, windows: ByteWindows, buckets: int
) -> Iterator[Columns]:
    def emit_shuffle_rows(
        block: _Block, distinct_segments: Stretches, matches: np.ndarray
    ) -> Iterator[Columns]:
        origins = _build_structured_array(
            _ORIGIN_DTYPE,
            distinct_segments.anchors,
            block.ranks_at(distinct_segments.starts),
            distinct_segments.starts,
        )
        columns = _group_by_bucket(
            block,
            distinct_segments.anchors,
            buckets,
            origins=origins,
            rows=windows.rows(block.data, distinct_segments),
        )
        compressed = [
            _CODEC.compress(payload, asbytes=True)
            for payload in columns["rows"].to_pylist()
        ]
        yield columns | {"rows": compressed, "findings": [b""] * len(compressed)}
        # Matches found within the block pass through an arbitrary bucket unchanged.
        passthrough_keys = {
            "bucket": [hash((block.number,)) % buckets],
            "block": [block.number],
        }
        yield passthrough_keys | {
            "origins": [b""],
            "rows": [b""],
            "findings": [matches.tobytes()],
        }

    for block in _iter_blocks(batches):
        segments = windows.stretches(block.data, block.bounds)
        segments = segments.take(np.argsort(segments.anchors))
        kinds = np.repeat(
            np.frombuffer(block.news, np.uint8), np.diff(run_offsets(segments.anchors))
        )
        shared, shared_matches = _deduplicate_segments(
            block, segments.take(kinds == _SHARED), windows
        )
        frequent, frequent_matches = _deduplicate_segments(
            block, segments.take(kinds == _FREQUENT), windows
        )
        yield from emit_shuffle_rows(
            block, shared, np.concatenate([shared_matches, frequent_matches])
        )
        for start, end in iter_chunk_ranges(
            sizes_to_offsets(frequent.counts), _SUFFIXES_PER_SORT
        ):
            single_windows = windows.singly(
                block.data, frequent.take(slice(start, end))
            )
            yield from emit_shuffle_rows(
                block, *_deduplicate_segments(block, single_windows, windows)
            )


def _sort_buckets(batches: Batches, windows: ByteWindows) -> Iterator[Columns]:
    for bucket in _iter_buckets(batches):
        passthrough_indices = np.flatnonzero(
            np.diff(unpack(bucket["findings"], np.uint8)[1])
        )
        yield {
            name: bucket[name].take(passthrough_indices)
            for name in ("block", "findings")
        }

        origins, offsets = unpack(bucket["origins"], _ORIGIN_DTYPE)
        payloads = zip(bucket["rows"].to_pylist(), np.diff(offsets) * windows.row_bytes)
        decompressed = b"".join(
            _CODEC.decompress(payload, size) for payload, size in payloads if size
        )
        rows = np.frombuffer(decompressed, np.uint8).reshape(-1, windows.row_bytes)
        row_indices, window_offsets, counts = map(
            np.concatenate, zip(*_find_repeats(origins, rows, windows))
        )
        matches = _build_structured_array(
            _MATCH_DTYPE,
            origins["start"][row_indices] + window_offsets,
            counts,
            _REPEATED,
        )
        order = np.argsort(row_indices, kind="stable")
        source_indices = parent_indices(np.diff(offsets))[row_indices[order]]
        source_offsets = run_offsets(source_indices)
        yield {
            "block": bucket["block"].take(source_indices[source_offsets[:-1]]),
            "findings": pack(matches[order], source_offsets),
        }


def _find_repeats(
    origins: np.ndarray, rows: np.ndarray, windows: ByteWindows
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield runs of repeated windows as arrays of row indices, window offsets within the row, and run lengths."""
    ranks = origins["rank"].copy()
    counts = rows[:, -1].astype(np.int64)
    is_duplicate = ranks > ranks[_find_earliest_equal_row(rows, ranks)]
    yield np.flatnonzero(is_duplicate), np.zeros(is_duplicate.sum(), np.int64), counts[
        is_duplicate
    ]

    # Segments that differ may still have windows in common if they share an anchor.
    remaining = np.flatnonzero(~is_duplicate)
    remaining = remaining[np.argsort(origins["tag"][remaining])]
    anchor_counts = np.diff(run_offsets(origins["tag"][remaining]))
    candidates = remaining[np.repeat(anchor_counts > 1, anchor_counts)]
    anchor_offsets = sizes_to_offsets(anchor_counts[anchor_counts > 1])
    for start, end in iter_chunk_ranges(
        sizes_to_offsets(counts[candidates])[anchor_offsets], _SUFFIXES_PER_SORT
    ):
        chunk = candidates[anchor_offsets[start] : anchor_offsets[end]]
        starts = concat_ranges(chunk * windows.row_bytes, counts[chunk])
        window_ranks = np.repeat(ranks[chunk], counts[chunk])
        local_starts = concat_ranges(
            np.arange(len(chunk)) * windows.row_bytes, counts[chunk]
        )
        repeated_starts = starts[
            window_ranks
            > window_ranks[
                _find_earliest_equal_suffix(
                    rows[chunk], local_starts, windows.size, window_ranks
                )
            ]
        ]
        runs = run_offsets(repeated_starts - np.arange(len(repeated_starts)))
        yield *np.divmod(repeated_starts[runs[:-1]], windows.row_bytes), np.diff(runs)


def _compute_removed_spans(
    block: _Block, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    matches = np.frombuffer(block.news, _MATCH_DTYPE)
    confirmed = matches[matches["like"] == _REPEATED]
    unresolved = matches[matches["like"] != _REPEATED]
    is_repeat = np.zeros(len(block.data) + 1, bool)
    is_repeat[concat_ranges(confirmed["start"], confirmed["count"])] = True
    duplicates = concat_ranges(unresolved["start"], unresolved["count"])
    references = concat_ranges(unresolved["like"], unresolved["count"])
    # Two passes are needed: a segment may reference another whose windows each reference a third.
    for _ in range(2):
        is_repeat[duplicates] |= is_repeat[references]

    transitions = np.flatnonzero(np.diff(is_repeat, prepend=False))
    starts = transitions[::2]
    ends = transitions[1::2] + min_bytes - 1
    is_span_start = run_start_mask(block.documents_at(starts))
    is_span_start[1:] |= starts[1:] > ends[:-1]
    return starts[is_span_start], ends[np.roll(is_span_start, -1)]


def _remove_spans_from_blocks(batches: Batches, min_bytes: int) -> Iterator[Columns]:
    for block in _iter_blocks(batches):
        starts, ends = _compute_removed_spans(block, min_bytes)
        span_offsets = np.searchsorted(starts, block.bounds)
        doc_starts = block.bounds[block.documents_at(starts)]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        run_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(block.data)
        )
        remaining_bytes = block.data[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        yield {
            "doc_id": block.doc_ids,
            "n_bytes": np.diff(block.bounds),
            "spans": pa.ListArray.from_arrays(span_offsets, spans),
            "kept": pack(
                remaining_bytes,
                block.bounds - sizes_to_offsets(row_sums(ends - starts, span_offsets)),
            ),
        }


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is removed by dropping 50-byte substrings found in an earlier document."""
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeated_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
