import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterworks.llm.anchors import ByteWindows
from meterworks.llm.arrays import sizes_to_offsets
from meterworks.llm.repeated_spans import (
    Partitioning,
    cut_repeated_passages,
    remove_repeated_spans,
)
from meterworks.llm.suffix_sort import sort_suffixes
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    replace_words,
    in_order,
    edge_case_documents,
    prose,
    read_stored_documents,
)

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"a", b"b", b"\x00", b"\xff", b"ab" * 9, b"a" * 30]), max_size=25
).map(b"".join)


def brute_force_repeated_spans(rows, window_size):
    texts = [
        (row[0], (row[1] or "").encode(), float("inf") if row[0] is None else row[0])
        for row in rows
    ]
    min_rank_by_window = {}
    for _, text, rank in sorted(texts, key=lambda entry: entry[2]):
        for start in range(len(text) - window_size + 1):
            min_rank_by_window.setdefault(text[start : start + window_size], rank)
    for doc_id, text, rank in texts:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - window_size + 1):
            if min_rank_by_window[text[start : start + window_size]] < rank:
                removal_mask[start : start + window_size] = b"x" * window_size
        deduped_text = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield doc_id, len(text), [
            match.span() for match in re.finditer(b"x+", removal_mask)
        ], deduped_text


@given(REPETITIVE_BYTES, st.integers(8, 60))
@settings(deadline=None, database=None)
def test_suffix_sort_orders_suffixes_and_groups_ties(text, depth):
    suffixes = [text[start : start + depth] for start in range(len(text) - depth + 1)]
    order, run_offsets = sort_suffixes(
        np.frombuffer(text, np.uint8), np.arange(len(suffixes)), depth
    )
    expected = sorted(suffixes)
    assert (
        sorted(order) == list(range(len(suffixes)))
        and [suffixes[start] for start in order] == expected
    )
    assert list(run_offsets) == [
        *sorted(map(expected.index, set(expected))),
        len(expected),
    ]


@given(st.lists(REPETITIVE_BYTES, min_size=1, max_size=4), st.integers(8, 60))
@settings(deadline=None, database=None)
def test_each_window_has_one_anchor_shared_by_identical_windows(texts, window_size):
    data = b"".join(texts)
    offsets = sizes_to_offsets(list(map(len, texts)))
    anchored_windows = (
        ByteWindows(window_size)
        .stretches(np.frombuffer(data, np.uint8), offsets)
        .split(1)
    )
    assert list(anchored_windows.starts) == [
        start
        for text_start, text_end in zip(offsets, offsets[1:])
        for start in range(text_start, text_end - window_size + 1)
    ]
    windows = [data[start : start + window_size] for start in anchored_windows.starts]
    assert len(set(zip(windows, anchored_windows.anchors))) == len(set(windows))


def test_stored_documents_match_brute_force(spark, small_data):
    assert collect_sorted_rows(cut_repeated_passages(spark, small_data)) == sorted(
        (
            doc_id,
            size,
            size - len(deduped_text),
            len(spans),
            hashlib.sha256(deduped_text).hexdigest(),
        )
        for doc_id, size, spans, deduped_text in brute_force_repeated_spans(
            read_stored_documents(spark, small_data), 50
        )
    )


def test_handles_edge_case_rows_and_spans_at_minimum_length(spark):
    ascii_span = "".join(f"{i:02}" for i in range(25))
    multibyte_span = "é" * 25
    rows = edge_case_documents() + [
        (20, f"<{ascii_span}> {multibyte_span}"),
        (21, f"[{ascii_span[:49]}]"),
        (22, f"({ascii_span}{multibyte_span})"),
        (23, ascii_span[:30]),
        (24, ascii_span[30:]),
        (25, ascii_span),
        (26, ascii_span),
    ]
    actual = collect_sorted_rows(remove_repeated_spans(documents(spark, rows, parts=1)))
    assert actual == in_order(brute_force_repeated_spans(rows, 50))
    assert [row[2] for row in actual if row[0] in range(20, 27)] == [
        [],
        [],
        [(1, 101)],
        [],
        [],
        [(0, 50)],
        [(0, 50)],
    ]


@pytest.mark.parametrize(("size", "frequent"), [(50, 4_096), (50, 3), (13, 8)])
def test_result_is_independent_of_partitioning_and_frequent_anchors(
    spark, size, frequent
):
    rng = random.Random(size)
    passages = [prose(seed, 40) for seed in range(6)] + ["ab" * 90, "-" * 200]

    def make_text(seed):
        fragments = [
            rng.choice(passages)[rng.randrange(60) : rng.randrange(90, 250)]
            for _ in range(rng.randint(0, 4))
        ]
        return prose(seed, rng.randint(0, 9)).join(
            replace_words(fragment, [rng.randrange(90)]) for fragment in fragments * 2
        )

    rows = [(rng.randrange(400), make_text(100 + i)) for i in range(200)]
    result_df = remove_repeated_spans(
        documents(spark, rows), size, Partitioning(6_000, 20_000, frequent)
    )
    assert collect_sorted_rows(result_df) == in_order(
        brute_force_repeated_spans(rows, size)
    )


def test_handles_empty_input_and_null_text(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []
    assert collect_sorted_rows(
        remove_repeated_spans(documents(spark, [(1, None)]))
    ) == [(1, 0, [], b"")]
