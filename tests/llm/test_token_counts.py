import re
import string

import numpy as np
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from meterworks.llm.arrays import sizes_to_offsets
from meterworks.llm.token_counts import (
    PieceAutomaton,
    count_document_tokens,
    count_tokens,
)
from meterworks.llm.tokenizing import resolve_vocabulary_path
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    in_order,
    edge_case_documents,
    get_executed_plan,
    read_stored_documents,
)

PUNCTUATION = re.escape(string.punctuation)
WORD_OR_PUNCTUATION_PATTERN = re.compile(
    rf"[{PUNCTUATION}]|[^{PUNCTUATION}\x20\x09-\x0D]+"
)
SUBWORD_VOCABS = st.sets(st.text("abé", min_size=1, max_size=4), max_size=20)


def count_greedy_subwords(word, initial_pieces, continuation_pieces):
    """Count subwords using greedy longest-match-first tokenization; return 0 if matching fails."""
    pos = num_pieces = 0
    while pos < len(word):
        match_sizes = (
            size
            for size in range(16, 0, -1)
            if word[pos : pos + size]
            in (continuation_pieces if pos else initial_pieces)
        )
        if not (size := next(match_sizes, 0)):
            return 0
        pos, num_pieces = pos + size, num_pieces + 1
    return num_pieces


def expected_counts(rows):
    model = sentencepiece.SentencePieceProcessor(
        model_file=str(resolve_vocabulary_path("piece_bpe_32k.model"))
    )
    pieces = [
        model.id_to_piece(piece_id)
        for piece_id in range(3, len(model))
        if not model.is_byte(piece_id)
    ]
    initial_pieces = {p[1:] for p in pieces if p[0] == "▁"}
    continuation_pieces = {p for p in pieces if p[0] != "▁"}
    for doc_id, text, *_ in rows:
        counts = [
            count_greedy_subwords(word, initial_pieces, continuation_pieces)
            for word in WORD_OR_PUNCTUATION_PATTERN.findall(text or "")
        ]
        yield doc_id, len(counts), sum(counts) + counts.count(0), counts.count(0)


def count(automaton, words):
    encoded = [word.encode() for word in words]
    return list(
        automaton.count(
            np.frombuffer(b"".join(encoded), np.uint8),
            sizes_to_offsets(list(map(len, encoded))),
        )
    )


@given(
    SUBWORD_VOCABS,
    SUBWORD_VOCABS,
    st.lists(st.text("abé", min_size=1, max_size=12), max_size=20),
    st.sampled_from([1, 30]),
)
@settings(deadline=None, database=None, max_examples=200)
def test_automaton_matches_greedy_tokenization(
    initial_pieces, continuation_pieces, words, repetitions
):
    expected = [
        count_greedy_subwords(word, initial_pieces, continuation_pieces)
        for word in words
    ]
    assert (
        count(PieceAutomaton(initial_pieces, continuation_pieces), words * repetitions)
        == expected * repetitions
    )


def test_failed_long_match_emits_multiple_subwords():
    automaton = PieceAutomaton.from_word_pieces(
        ["a", "abcdx", "##b", "##c", "##cdy", "##dz"]
    )
    assert count(automaton, ["abcdz", "abcdx", "abcd", "abc", "b"]) == [4, 1, 0, 3, 0]


def test_counts_tokens_in_stored_documents_without_shuffle(spark, small_data):
    counts_df = count_document_tokens(spark, small_data)
    assert collect_sorted_rows(counts_df) == in_order(
        expected_counts(read_stored_documents(spark, small_data))
    )
    assert "Exchange" not in get_executed_plan(counts_df)


def test_handles_edge_case_rows_and_empty_input(spark):
    automaton = PieceAutomaton.from_sentencepiece(
        resolve_vocabulary_path("piece_bpe_32k.model")
    )
    counts_df = count_tokens(documents(spark, edge_case_documents()), automaton)
    assert collect_sorted_rows(counts_df) == in_order(
        expected_counts(edge_case_documents())
    )
    assert collect_sorted_rows(
        count_tokens(documents(spark, [(1, None)]), automaton)
    ) == [(1, 0, 0, 0)]
    assert count_tokens(documents(spark, []), automaton).count() == 0
