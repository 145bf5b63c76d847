import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from meterworks.llm.batches import chunks, rechunk_batches, iter_group_aligned_batches
from meterworks.llm.words import Words

TEXTS = st.lists(st.text("ab \n\t.é\x00", max_size=60).map(str.encode), max_size=6)


@given(TEXTS, st.booleans())
@settings(deadline=None, database=None)
def test_words_are_split_per_text_and_hashed_by_content(texts, isolate_dots):
    expected = [
        re.findall(rb"\.|[^\s.]+" if isolate_dots else rb"\S+", text) for text in texts
    ]
    all_words = [word for text_words in expected for word in text_words]
    words = Words(texts, alone=b"." if isolate_dots else b"")
    distinct_words, inverse_indices = words.distinct()
    assert list(words.counts) == [len(text_words) for text_words in expected]
    assert distinct_words.take(inverse_indices).to_pylist() == all_words
    assert (
        len(set(zip(all_words, words.hashes())))
        == len(set(all_words))
        == len(set(words.hashes()))
    )


@given(st.lists(st.integers(0, 4), max_size=30).map(sorted), st.integers(1, 7))
@settings(deadline=None, database=None)
def test_no_group_is_split_between_batches(keys, batch_size):
    batch = pa.record_batch({"key": pa.array(keys, pa.int64())})
    aligned_batches = iter_group_aligned_batches(
        (batch.slice(start, batch_size) for start in range(0, len(keys), batch_size)),
        "key",
    )
    groups = [
        list(group)
        for aligned_batch, offsets in aligned_batches
        for group in np.split(aligned_batch["key"].to_numpy(), offsets[1:-1])
    ]
    assert groups == [[key] * keys.count(key) for key in sorted(set(keys))]


def test_oversized_text_gets_its_own_chunk():
    batch = pa.record_batch({"text": [b"a", b"b" * 1_000, b"", b"c"]})
    assert [len(chunk) for chunk in chunks([batch], limit=500)] == [1, 1, 2]


def test_rechunking_merges_batches_without_splitting_oversized_text():
    texts = [b"%04d" % i * 250 for i in range(500)] + [b"x" * 300_000, b"", b"end"]
    batches = pa.table({"text": texts}).to_batches(max_chunksize=7)
    rechunked = [
        chunk["text"].to_pylist() for chunk in rechunk_batches(iter(batches), 100_000)
    ]
    assert [text for chunk in rechunked for text in chunk] == texts
    assert all(85 <= len(chunk) <= 100 for chunk in rechunked[:5])
    assert rechunked[-2:] == [[b"x" * 300_000], [b"", b"end"]]
    assert list(rechunk_batches(iter([]), 100_000)) == []
