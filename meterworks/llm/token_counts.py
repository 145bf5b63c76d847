"""Linear-time WordPiece token counting, without materializing the tokens.

Greedy longest-match tokenization needs no backtracking if each node of the vocabulary trie stores a failure
link to follow on a mismatch, and the number of tokens emitted by following it (Song, Salcianu, Song, Dopson
and Zhou, "Fast WordPiece Tokenization", 2021). This module stores only the counts, never the tokens.
"""

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from meterworks.executors import Batches, Columns, map_batches
from meterworks.llm.arrays import sizes_to_offsets, row_sums, unpack
from meterworks.llm.batches import chunks
from meterworks.llm.frames import doc_id, text_bytes
from meterworks.llm.tokenizing import resolve_vocabulary_path
from meterworks.llm.words import PUNCTUATION, Words
from meterworks.sources.tables import read_table

# Reserved states: the dead state (no piece matches), the word-initial root and the continuation root.
_STUCK, _WORD_START, _PIECE_START = range(3)

# Vectorized steps are no longer worth their overhead once this few words remain.
_MIN_LANES = 24


class PieceAutomaton:
    """A trie of a WordPiece vocabulary over UTF-8 bytes, with failure links and failure pop counts.

    States are numbered breadth first, so a state's children are consecutive. Its edges are stored as a
    256-bit bitmap, and a child is located by a popcount of the bits up to its own.
    """

    def __init__(
        self, initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
    ):
        edges, is_piece = _build_breadth_first_trie(
            [(), initial_pieces, continuation_pieces]
        )
        failure_links = [_STUCK] * len(edges)
        pop_counts = [0] * len(edges)
        final_pops = [-1] * len(edges)
        final_pops[_PIECE_START] = 0
        edge_bits = [0] * (4 * len(edges))
        for state, children in enumerate(edges):
            for byte, child in children.items():
                edge_bits[4 * state + byte // 64] |= 1 << byte % 64
                fallback = failure_links[state]
                n_pieces = pop_counts[state]
                while fallback != _STUCK and byte not in edges[fallback]:
                    fallback, n_pieces = (
                        failure_links[fallback],
                        n_pieces + pop_counts[fallback],
                    )
                link = (
                    (_PIECE_START, 1)
                    if is_piece[child]
                    else (edges[fallback].get(byte, _STUCK), n_pieces)
                )
                failure_links[child], pop_counts[child] = link
                if final_pops[failure_links[child]] >= 0:
                    final_pops[child] = (
                        pop_counts[child] + final_pops[failure_links[child]]
                    )

        self._edge_bits = np.array(edge_bits, np.uint64)
        self._child_base = _PIECE_START + sizes_to_offsets(
            np.bitwise_count(self._edge_bits)
        )
        self._failure, self._popped, self._at_end = map(
            np.array, (failure_links, pop_counts, final_pops)
        )

    @classmethod
    def from_word_pieces(
        cls, pieces: Iterable[str], prefix: str = "##"
    ) -> "PieceAutomaton":
        """Build from a vocabulary that marks continuation pieces with ``prefix``, such as the lines of a ``vocab.txt``."""
        pieces = list(pieces)
        continuation_pieces = [
            piece.removeprefix(prefix) for piece in pieces if piece.startswith(prefix)
        ]
        return cls(
            [piece for piece in pieces if not piece.startswith(prefix)],
            continuation_pieces,
        )

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> "PieceAutomaton":
        """Build from the non-special pieces of a SentencePiece model, which marks word-initial pieces."""
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        special_checks = (model.is_control, model.is_unknown, model.is_byte)
        pieces = [
            model.id_to_piece(piece_id)
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        return cls(
            [piece[1:] for piece in pieces if piece[0] == "▁"],
            [piece for piece in pieces if piece[0] != "▁"],
        )

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the number of pieces in each non-empty word, or 0 where greedy matching fails."""
        last_states, totals = np.zeros((2, len(offsets) - 1), np.int64)
        word_indices, positions, ends = (
            np.arange(len(totals)),
            offsets[:-1],
            offsets[1:],
        )
        states, piece_counts = np.full(len(word_indices), _WORD_START), totals.copy()
        while len(word_indices) > _MIN_LANES:
            byte = data[positions]
            bitmap_indices = 4 * states + (byte >> 6)
            shifted_bits = self._edge_bits[bitmap_indices] << (63 - (byte & 63))
            has_edge = shifted_bits.view(np.int64) < 0
            piece_counts = piece_counts + self._popped[states] * ~has_edge
            states = np.where(
                has_edge,
                self._child_base[bitmap_indices] + np.bitwise_count(shifted_bits),
                self._failure[states],
            )
            positions = positions + has_edge
            last_states[word_indices], totals[word_indices] = states, piece_counts
            active = np.flatnonzero((positions < ends) & (states != _STUCK))
            word_indices, positions, ends, states, piece_counts = (
                array[active]
                for array in (word_indices, positions, ends, states, piece_counts)
            )
        for word_index, start, end, state in zip(word_indices, positions, ends, states):
            last_states[word_index], tail_count = self._walk(
                data[start:end].tobytes(), int(state)
            )
            totals[word_index] += tail_count
        final_pops = self._at_end[last_states]
        return np.where(final_pops < 0, 0, totals + final_pops)

    def _walk(self, remaining_bytes: bytes, state: int) -> tuple[int, int]:
        """Finish one long word with a scalar version of :meth:`count`. Return its last state and popped piece count."""
        tables = (self._edge_bits, self._child_base, self._failure, self._popped)
        get_edge_bits, get_child_base, get_failure_link, get_pop_count = (
            table.item for table in tables
        )
        n_pieces = 0
        for byte in remaining_bytes:
            bitmap_offset = byte >> 6
            bit_mask = 1 << (byte & 63)
            while not (bits := get_edge_bits(4 * state + bitmap_offset)) & bit_mask:
                if state == _STUCK:
                    return _STUCK, 0
                state, n_pieces = get_failure_link(state), n_pieces + get_pop_count(
                    state
                )
            state = (
                get_child_base(4 * state + bitmap_offset)
                + (bits & (2 * bit_mask - 1)).bit_count()
            )
        return state, n_pieces


def _build_breadth_first_trie(
    vocabularies: list[Iterable[str]],
) -> tuple[list[dict[int, int]], list[bool]]:
    """Build one trie per vocabulary, roots first. Return each state's children by byte and whether it ends a piece."""
    pieces = {
        (root, piece.encode())
        for root, vocabulary in enumerate(vocabularies)
        for piece in vocabulary
    }
    prefixes = {
        (size, root, piece[:size])
        for root, piece in pieces
        for size in range(1, len(piece) + 1)
    }
    states = {(root, b""): root for root in range(len(vocabularies))}
    edges = [{} for _ in range(len(states) + len(prefixes))]
    for _, root, prefix in sorted(prefixes):
        edges[states[root, prefix[:-1]]][prefix[-1]] = states[root, prefix] = len(
            states
        )
    return edges, [state_key in pieces for state_key in states]


def count_tokens(docs: DataFrame, automaton: PieceAutomaton) -> DataFrame:
    """Return ``(doc_id, n_words, n_tokens, n_unknown)`` for each row, in one pass and without a shuffle.

    Words are split on whitespace, and each ASCII punctuation mark is a word. A word that cannot be tokenized
    counts as one unknown token; words and texts have no length limit. Null or empty text has no tokens, and a null
    id stays null. Duplicate rows are each counted, extra columns are ignored, and empty input returns no rows.
    """
    broadcast_automaton = docs.sparkSession.sparkContext.broadcast(automaton)

    def count_partition_tokens(batches: Batches) -> Iterator[Columns]:
        for chunk in chunks(batches, limit=1 << 21):
            words = Words(chunk["text"].to_pylist(), alone=PUNCTUATION)
            distinct_words, inverse_indices = words.distinct()
            piece_counts = broadcast_automaton.value.count(
                *unpack(distinct_words, np.uint8)
            )[inverse_indices]
            unknown_counts = row_sums(piece_counts == 0, words.bounds)
            yield {
                "doc_id": chunk["doc_id"],
                "n_words": words.counts,
                "n_tokens": row_sums(piece_counts, words.bounds) + unknown_counts,
                "n_unknown": unknown_counts,
            }

    schema = "doc_id bigint, n_words bigint, n_tokens bigint, n_unknown bigint"
    return map_batches(
        docs.select(doc_id(), text_bytes()), count_partition_tokens, schema
    )


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens with a 32,000-piece vocabulary, to budget a training run."""
    automaton = PieceAutomaton.from_sentencepiece(
        resolve_vocabulary_path("piece_bpe_32k.model")
    )
    return count_tokens(read_table(spark, data_dir, "documents"), automaton)
