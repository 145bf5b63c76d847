"""Compact binary shards of token ids with random access by token position.

Texts are tokenized once. Corpus-wide token frequencies determine a single length-limited canonical Huffman
code. The ids are encoded map-side, so only the compressed bits are shuffled for the global sort.

Shards are self-describing. All numbers are little-endian:

==============  ===========================================================================
header          ``MWTOKEN1``, then four 64-bit counts: ids, documents, blocks, ids per block
code lengths    one byte per vocabulary id
documents       per document: ``doc_id``, non-null flag, token count, CRC-32 of its bits
checkpoints     per block: the 64-bit offset of its first bit
bits            per document: its codes, most significant bit first, byte-aligned
==============  ===========================================================================

Each document is split into independently decodable blocks. The directory's manifest lists each shard
with its global token offset.
"""

import struct
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks import folders
from meterworks.errors import UnreadableInputError
from meterworks.executors import Batches, Columns, map_batches
from meterworks.llm import files
from meterworks.llm.arrays import (
    sizes_to_offsets,
    pack,
    iter_chunk_ranges,
    concat_ranges,
    run_offsets,
    unpack,
)
from meterworks.llm.batches import chunks, batch_to_columns
from meterworks.llm.frames import (
    doc_id,
    materialize_and_release_shuffles,
    limit_arrow_batch_size,
    text_bytes,
    text_key,
)
from meterworks.llm.huffman import CanonicalCode, compute_code_lengths
from meterworks.llm.tokenizing import Tokenization, tokenize, resolve_vocabulary_path
from meterworks.operators.running import with_window_columns, running_sum, with_range_id
from meterworks.scratch import new_scratch_path, scratch_scope
from meterworks.sources.tables import read_table

_MAGIC = b"MWTOKEN1"
_HEADER = struct.Struct("<8s4q")
_DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8"), ("checksum", "<u4")]
)
_DECODE_BATCH_BLOCKS = 2_048


@dataclass(frozen=True)
class ShardFormat:
    """Shard settings: maximum code length, token ids per block, and the size at which to roll over to a new shard."""

    max_code_bits: int = 18
    block_ids: int = 256
    shard_bytes: int = 32 << 20


def write_token_files(
    docs_df: DataFrame,
    path: str,
    tokenization: Tokenization,
    order_by: Sequence[Column] = (),
    layout: ShardFormat = ShardFormat(),
) -> int:
    """Write token shards to a new directory, sorted by ``order_by`` then ``doc_id``, and return the shard count.

    Every document ends with the end id, so a null or empty text produces only that id. Nulls sort first, ties
    are broken by a hash of the text, and duplicate rows are preserved. Empty input produces an empty manifest.
    """
    folder = files.prepare_output_dir(docs_df.sparkSession, path)
    order_cols = (key.alias(f"order_{i}") for i, key in enumerate(order_by))
    # The serial number only breaks ties between identical rows, so that any number of them can be range-partitioned.
    df = docs_df.select(
        *order_cols,
        doc_id(),
        text_key(),
        F.monotonically_increasing_id().alias("serial"),
        text_bytes(),
    )
    sort_keys = df.columns[:-1]
    with scratch_scope(docs_df.sparkSession):
        tokens = materialize_and_release_shuffles(
            tokenize(df, tokenization), compression="zstd"
        )
        code = CanonicalCode(
            compute_code_lengths(
                _count_ids(tokens.frame, tokenization), layout.max_code_bits
            )
        )

        ranged_df = with_range_id(tokens, sort_keys, "part")
        encoded_df = map_batches(
            ranged_df,
            partial(
                _encode_batches,
                code=code,
                id_type=tokenization.id_type,
                block_ids=layout.block_ids,
            ),
            f"{ranged_df.drop('ids').schema.toNullable().toDDL()}, n_tokens bigint, checkpoints binary, bits binary",
        )
        shards_df = map_batches(
            encoded_df.repartition("part").sortWithinPartitions("part", *sort_keys),
            partial(_write_shards, folder=folder, code=code, layout=layout),
            "part int, file string, n_documents bigint, n_tokens bigint",
        )
        offsets_df = with_window_columns(
            materialize_and_release_shuffles(shards_df),
            [],
            ["part", "file"],
            {"end": running_sum(F.col("n_tokens"))},
        )
        start = (F.col("end") - F.col("n_tokens")).alias("start")
        return files.write_manifest(
            offsets_df.select("file", start, "n_tokens", "n_documents"), path
        )


def read_token_files(
    spark: SparkSession,
    path: str,
    start: int = 0,
    end: int = 1 << 62,
    packed: bool = False,
) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids)`` for documents that overlap the token range ``[start, end)``.

    Only shards containing those documents are opened, and only those documents' blocks are decoded. ``ids`` is
    an array or, if ``packed``, a binary value of little-endian 32-bit integers.
    """
    folder = folders.get_qualified_uri(spark, path)
    overlaps = (F.col("start") < end) & (F.col("start") + F.col("n_tokens") > start)

    def read_partition(batches: Batches) -> Iterator[Columns]:
        for shard in (shard for batch in batches for shard in batch.to_pylist()):
            with files.open_file(folder, shard["file"]) as file:
                for documents, starts, ids in _read_shard(
                    file, start - shard["start"], end - shard["start"]
                ):
                    offsets = sizes_to_offsets(documents["n_tokens"])
                    yield {
                        "doc_id": pa.array(
                            documents["doc_id"].copy(), mask=~documents["has_id"]
                        ),
                        "start": shard["start"] + starts,
                        "n_tokens": np.diff(offsets),
                        "ids": (
                            pack(ids.astype("<u4"), offsets)
                            if packed
                            else pa.ListArray.from_arrays(offsets, ids)
                        ),
                    }

    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    return map_batches(
        files.spread(files.read_manifest(spark, path).where(overlaps)),
        read_partition,
        schema,
    )


def _count_ids(tokens_df: DataFrame, tokenization: Tokenization) -> np.ndarray:
    """Count occurrences of each token id in the corpus, collecting at most one row per vocabulary id."""
    id_count = tokenization.id_count
    id_type = tokenization.id_type

    def count_partition(batches: Batches) -> Iterator[Columns]:
        partial_counts = np.zeros(id_count, np.int64)
        for chunk in chunks(batches, "ids"):
            partial_counts += np.bincount(
                unpack(chunk["ids"], id_type)[0], minlength=id_count
            )
        yield {
            "id": np.flatnonzero(partial_counts),
            "n": partial_counts[partial_counts > 0],
        }

    with limit_arrow_batch_size(tokens_df.sparkSession):
        totals = (
            map_batches(tokens_df.select("ids"), count_partition, "id bigint, n bigint")
            .groupBy("id")
            .sum("n")
            .toArrow()
        )
    counts = np.zeros(id_count, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _compute_block_layout(
    n_tokens: np.ndarray, block_ids: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of blocks in each document and the number of ids in each block."""
    counts = -(-n_tokens // block_ids)
    return counts, np.minimum(
        np.repeat(n_tokens, counts) - block_ids * concat_ranges(0, counts), block_ids
    )


def _encode_batches(
    batches: Batches, code: CanonicalCode, id_type: str, block_ids: int
) -> Iterator[Columns]:
    for chunk in chunks(batches, "ids", 1 << 17):
        ids, token_offsets = unpack(chunk["ids"], id_type)
        bits, byte_offsets, bit_offsets = code.encode(ids, token_offsets)
        block_counts, block_sizes = _compute_block_layout(
            np.diff(token_offsets), block_ids
        )
        offsets_in_doc = bit_offsets[
            sizes_to_offsets(block_sizes)[:-1]
        ] - 8 * np.repeat(byte_offsets[:-1], block_counts)
        yield batch_to_columns(chunk) | {
            "n_tokens": np.diff(token_offsets),
            "checkpoints": pack(offsets_in_doc, sizes_to_offsets(block_counts)),
            "bits": pack(bits, byte_offsets),
        }


def _write_shards(
    batches: Batches, folder: str, code: CanonicalCode, layout: ShardFormat
) -> Iterator[Columns]:
    def key_by_shard() -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
        part, bytes_written = None, 0
        for chunk in chunks(batches, "bits", min(layout.shard_bytes, 1 << 20)):
            parts = chunk["part"].to_numpy()
            for start, end in pairwise(run_offsets(parts)):
                if parts[start] != part:
                    part, bytes_written = int(parts[start]), 0
                batch = chunk.slice(start, end - start)
                yield (part, bytes_written // layout.shard_bytes), batch
                bytes_written += batch.nbytes

    for name, ((part, _), group) in zip(
        files.generate_unique_file_names(".tokens"),
        groupby(key_by_shard(), lambda item: item[0]),
    ):
        rows = pa.concat_batches([batch for _, batch in group])
        with files.create(folder, name) as file:
            _write_shard(file, rows, code, layout.block_ids)
        yield {
            "part": [part],
            "file": [name],
            "n_documents": [len(rows)],
            "n_tokens": [rows["n_tokens"].sum().as_py()],
        }


def _write_shard(
    file: pa.NativeFile, batch: pa.RecordBatch, code: CanonicalCode, block_ids: int
) -> None:
    documents = np.empty(len(batch), _DOCUMENT_DTYPE)
    documents["doc_id"] = batch["doc_id"].fill_null(0)
    documents["has_id"] = batch["doc_id"].is_valid()
    documents["n_tokens"] = batch["n_tokens"]
    bits, byte_offsets = unpack(batch["bits"], np.uint8)
    documents["checksum"] = _compute_checksums(bits, byte_offsets)
    offsets_in_doc, block_offsets = unpack(batch["checkpoints"], np.int64)
    checkpoints = offsets_in_doc + 8 * np.repeat(
        byte_offsets[:-1], np.diff(block_offsets)
    )

    file.write(
        _HEADER.pack(
            _MAGIC, len(code.lengths), len(documents), len(checkpoints), block_ids
        )
    )
    for section in (code.lengths, documents.tobytes(), checkpoints.astype("<i8"), bits):
        file.write(section)


def _compute_checksums(bits: np.ndarray | bytes, byte_offsets: np.ndarray) -> list[int]:
    return [zlib.crc32(bits[start:end]) for start, end in pairwise(byte_offsets)]


def _read_shard(
    file: pa.NativeFile, start: int, end: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of metadata, start offsets and ids for documents that overlap a shard-relative token range."""

    def read_exact(size: int) -> bytes:
        if len(content := file.read(size)) < size:
            raise UnreadableInputError("a token file is cut short")
        return content

    magic, id_count, document_count, block_count, block_ids = _HEADER.unpack(
        read_exact(_HEADER.size)
    )
    if magic != _MAGIC:
        raise UnreadableInputError("not a token file")
    code = CanonicalCode(np.frombuffer(read_exact(id_count), np.uint8))
    documents = np.frombuffer(
        read_exact(document_count * _DOCUMENT_DTYPE.itemsize), _DOCUMENT_DTYPE
    )
    checkpoints = np.frombuffer(read_exact(8 * block_count), "<i8")
    data_offset = file.tell()
    checkpoints = np.append(checkpoints, 8 * (file.size() - data_offset))

    starts = sizes_to_offsets(documents["n_tokens"])
    block_counts, block_sizes = _compute_block_layout(documents["n_tokens"], block_ids)
    block_offsets = sizes_to_offsets(block_counts)
    start_doc = np.searchsorted(starts[1:], start, "right")
    end_doc = np.searchsorted(starts[:-1], end)
    for chunk_start, chunk_end in iter_chunk_ranges(
        block_offsets[start_doc : end_doc + 1], _DECODE_BATCH_BLOCKS
    ):
        doc_slice = slice(start_doc + chunk_start, start_doc + chunk_end)
        blocks = slice(block_offsets[doc_slice.start], block_offsets[doc_slice.stop])
        start_bit = checkpoints[blocks.start]
        end_bit = checkpoints[blocks.stop]
        file.seek(data_offset + start_bit // 8)
        bits = read_exact((end_bit - start_bit) // 8)
        byte_offsets = (
            checkpoints[block_offsets[doc_slice.start : doc_slice.stop + 1]] - start_bit
        ) // 8
        if (
            _compute_checksums(bits, byte_offsets)
            != documents["checksum"][doc_slice].tolist()
        ):
            raise UnreadableInputError("a token file is damaged")
        yield documents[doc_slice], starts[doc_slice], code.decode(
            bits, checkpoints[blocks] - start_bit, block_sizes[blocks]
        )


def export_tokens(
    docs_df: DataFrame, path: str, order_by: Sequence[Column] = ()
) -> DataFrame:
    """Write shards using the word-end BPE vocabulary and end id 2, then read back document offsets and checksums."""
    tokenization = Tokenization.from_file(
        resolve_vocabulary_path("word_bpe_49k.json"), end_id=2, by_word=True
    )
    write_token_files(docs_df, path, tokenization, order_by)
    stored_df = read_token_files(docs_df.sparkSession, path, packed=True)
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def write_token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards sorted by ``doc_id``, and read back each document's token offset."""
    return export_tokens(
        read_table(spark, data_dir, "documents"), new_scratch_path(spark, "tokens")
    )
