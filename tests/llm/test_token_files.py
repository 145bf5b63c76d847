import heapq
import itertools
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterworks.errors import MissingInputError, OutputConflictError
from meterworks.llm.arrays import sizes_to_offsets
from meterworks.llm.huffman import CanonicalCode, compute_code_lengths
from meterworks.llm.token_files import (
    ShardFormat,
    read_token_files,
    write_token_files,
    write_token_shards,
)
from meterworks.llm.tokenizing import Tokenization, resolve_vocabulary_path
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    in_order,
    edge_case_documents,
    prose,
    read_stored_documents,
)

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"


def expected_token_ids(rows, vocab_name=WORD_BPE, end_id=2):
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(vocab_name)))
    return [
        (
            row[0],
            tokenizer.encode(row[1] or "", add_special_tokens=False).ids + [end_id],
        )
        for row in rows
    ]


def by_word():
    return Tokenization.from_file(
        resolve_vocabulary_path(WORD_BPE), end_id=2, by_word=True
    )


@given(st.lists(st.integers(1, 1_000), min_size=2, max_size=6), st.integers(3, 4))
@settings(deadline=None, database=None, max_examples=40)
def test_length_limited_code_is_optimal(counts, max_bits):
    candidates = (
        candidate
        for candidate in itertools.product(range(1, max_bits + 1), repeat=len(counts))
        if sum(0.5**n for n in candidate) <= 1
    )
    lengths = compute_code_lengths(np.array(counts), max_bits)
    assert lengths.max() <= max_bits and sum(0.5 ** int(n) for n in lengths) == 1
    assert np.dot(counts, lengths) == min(
        np.dot(counts, candidate) for candidate in candidates
    )


def test_large_length_limit_matches_standard_huffman_cost():
    counts = np.random.default_rng(0).integers(1, 500, 300)
    heap, cost = sorted(counts), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        cost += merged
        heapq.heappush(heap, merged)
    assert counts @ compute_code_lengths(counts, 25) == cost


@given(
    st.lists(
        st.lists(st.integers(0, 39), min_size=1, max_size=40), min_size=1, max_size=5
    ),
    st.integers(6, 25),
)
@settings(deadline=None, database=None)
def test_checkpoints_decode_independently(rows, max_bits):
    symbols = np.concatenate(rows)
    row_offsets = sizes_to_offsets([len(row) for row in rows])
    code = CanonicalCode(
        compute_code_lengths(
            2 ** np.arange(40) * np.isin(np.arange(40), symbols), max_bits
        )
    )
    data, _, bit_offsets = code.encode(symbols, row_offsets)
    assert list(
        code.decode(data.tobytes(), bit_offsets[row_offsets[:-1]], np.diff(row_offsets))
    ) == list(symbols)
    assert list(
        code.decode(data.tobytes(), bit_offsets[::-1], np.ones(len(symbols), int))
    ) == list(symbols[::-1])


def test_shards_of_stored_documents_match_tokenizer_output(spark, medium_data):
    expected = expected_token_ids(sorted(read_stored_documents(spark, medium_data)))
    starts = sizes_to_offsets([len(ids) for _, ids in expected])
    assert collect_sorted_rows(write_token_shards(spark, medium_data)) == [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, ids), start in zip(expected, starts)
    ]


@pytest.mark.parametrize(
    ("name", "end_id", "words_apart"), [(WORD_BPE, 2, True), (BYTE_BPE, 70_000, False)]
)
def test_edge_case_rows_round_trip(spark, tmp_path, name, end_id, words_apart):
    tokenization = Tokenization.from_file(
        resolve_vocabulary_path(name), end_id, words_apart
    )
    write_token_files(
        documents(spark, edge_case_documents()),
        str(tmp_path / "odd name"),
        tokenization,
    )
    stored_rows = collect_sorted_rows(
        read_token_files(spark, str(tmp_path / "odd name")), "start", "doc_id", "ids"
    )
    assert in_order(row[1:] for row in stored_rows) == in_order(
        expected_token_ids(edge_case_documents(), name, end_id)
    )
    assert [row[1:2] for row in stored_rows] == in_order(
        row[:1] for row in edge_case_documents()
    )
    assert [row[0] for row in stored_rows] == list(
        sizes_to_offsets([len(row[2]) for row in stored_rows])[:-1]
    )


def test_shards_preserve_sort_order_and_support_range_reads(spark, tmp_path):
    rows = [(doc_id, prose(doc_id, 60)) for doc_id in range(400)]
    shard_format = ShardFormat(max_code_bits=11, block_ids=16, shard_bytes=2_000)
    num_shards = write_token_files(
        documents(spark, rows),
        str(tmp_path),
        by_word(),
        [-F.col("doc_id")],
        shard_format,
    )
    assert num_shards == len(list(tmp_path.glob("*.tokens"))) > 20
    # Simulate an orphaned file left by a failed task attempt.
    (tmp_path / "0000000-00000-lost.tokens").write_bytes(b"MWTOK")

    stored_rows = collect_sorted_rows(
        read_token_files(spark, str(tmp_path)), "start", "doc_id", "ids"
    )
    assert [row[1:] for row in stored_rows] == expected_token_ids(rows[::-1])
    range_df = read_token_files(
        spark, str(tmp_path), stored_rows[101][0] - 1, stored_rows[130][0]
    )
    assert (
        collect_sorted_rows(range_df, "start", "doc_id", "ids") == stored_rows[100:130]
    )

    # Flip one bit to simulate corruption.
    shard = max(tmp_path.glob("*.tokens"))
    shard.write_bytes(shard.read_bytes()[:-1] + bytes([shard.read_bytes()[-1] ^ 0x80]))
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(tmp_path)).collect()


def test_handles_empty_table_missing_input_and_output_conflict(spark, tmp_path):
    with pytest.raises(MissingInputError):
        read_token_files(spark, str(tmp_path))
    assert write_token_files(documents(spark, []), str(tmp_path), by_word()) == 0
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(OutputConflictError):
        write_token_files(documents(spark, []), str(tmp_path), by_word())


def test_corpus_with_only_eos_tokens_round_trips(spark, tmp_path):
    write_token_files(documents(spark, [(1, None), (2, " ")]), str(tmp_path), by_word())
    assert collect_sorted_rows(read_token_files(spark, str(tmp_path))) == [
        (1, 0, 1, [2]),
        (2, 1, 1, [2]),
    ]
