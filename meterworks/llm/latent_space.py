"""Represent passages as TF-IDF vectors and fit a latent space with a distributed randomized SVD.

A passage is a sliding window of 32 words with a stride of 16. Words are hashed to a fixed number of terms, so
the size of the term weights and the basis is independent of the corpus.

The SVD follows Halko, Martinsson and Tropp (2011). The passage matrix ``A`` is never materialized: each task
multiplies its own passages by a thin matrix ``M``, and Spark sums the partial results into ``A'A M``. That
product stays in the shared scratch directory, and only small square matrices are collected to the driver.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow.parquet as pq
from numpy.lib.stride_tricks import sliding_window_view
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks import folders
from meterworks.executors import Batches, Columns, map_batches
from meterworks.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    unpack,
)
from meterworks.llm.batches import chunks
from meterworks.llm.frames import (
    materialize_and_release_shuffles,
    limit_arrow_batch_size,
)
from meterworks.llm.words import PUNCTUATION, WHITESPACE, Words
from meterworks.scratch import new_scratch_path
from meterworks.sinks.files import store

PASSAGE_WORDS = 32
STRIDE = PASSAGE_WORDS // 2
NUM_TERMS = 1 << 15

# Word hash and term ID used to pad short passages.
PADDING_ID = 0

_OVERSAMPLING = 8
_NUM_ROW_BLOCKS = 64
_PASSAGES_PER_TASK = 40_000
_PASSAGES_IN_CACHE = 512


class Passages:
    """Sliding-window passages for a batch of texts, ignoring case and ASCII punctuation.

    ``text`` and ``first_word`` hold each passage's text index and word offset. The last passage of a text ends
    at its last word.
    """

    def __init__(self, texts: list[bytes]):
        lowercased = [
            (
                text.lower()
                if text.isascii()
                else text.decode(errors="replace").lower().encode()
            )
            for text in texts
        ]
        words = Words(lowercased, WHITESPACE + PUNCTUATION)
        self.word_counts = words.counts
        self._text_starts = STRIDE + sizes_to_offsets(words.counts + 2 * PASSAGE_WORDS)
        self._hashes = np.full(
            self._text_starts[-1] + 2 * PASSAGE_WORDS, PADDING_ID, np.uint64
        )
        self._hashes[concat_ranges(self._text_starts[:-1], words.counts)] = (
            words.hashes()
        )

        last_starts = np.maximum(words.counts - PASSAGE_WORDS, 0)
        passage_counts = -(-last_starts // STRIDE) + (words.counts > 0)
        self.text = parent_indices(passage_counts)
        self.first_word = np.minimum(
            STRIDE * concat_ranges(0, passage_counts), last_starts[self.text]
        )

    def __len__(self) -> int:
        return len(self.text)

    def words_of_text(self, text_idx: int) -> np.ndarray:
        return self._hashes[self._text_starts[text_idx] :][: self.word_counts[text_idx]]

    def words(
        self, selection: np.ndarray | slice = slice(None), margin: int = 0
    ) -> np.ndarray:
        """Return one row of word hashes per passage, plus ``margin`` (at most ``STRIDE``) words on each side."""
        starts = (
            self._text_starts[self.text[selection]]
            + self.first_word[selection]
            - margin
        )
        return sliding_window_view(self._hashes, PASSAGE_WORDS + 2 * margin)[starts]

    def terms(self) -> np.ndarray:
        """Return each passage's distinct term IDs, with duplicates replaced by padding."""
        terms = np.sort(hashes_to_term_ids(self.words()), axis=1)
        terms[:, 1:] *= terms[:, 1:] != terms[:, :-1]
        return terms


def hashes_to_term_ids(word_hashes: np.ndarray) -> np.ndarray:
    return np.maximum(
        word_hashes.astype(np.int32) & (NUM_TERMS - 1), word_hashes != PADDING_ID
    )


class TermWeights(NamedTuple):
    """Per-term IDF weights and the number of passages they were computed from."""

    idf: np.ndarray
    passages: int

    def lengths(self, terms: np.ndarray) -> np.ndarray:
        return np.sqrt(np.square(self.idf)[terms].sum(axis=1, keepdims=True))


class TextCorpus(NamedTuple):
    """A DataFrame with a binary ``text`` column, and its approximate passage count."""

    frame: DataFrame
    passages: float


class Projection(NamedTuple):
    """A thin projection matrix with one row per term, pre-scaled by the term's IDF weight."""

    weights: TermWeights
    term_vectors: np.ndarray

    def embed(self, terms: np.ndarray) -> np.ndarray:
        """Project the passages' L2-normalized TF-IDF vectors into the latent space."""
        vectors = np.zeros((len(terms), self.term_vectors.shape[1]), np.float32)
        for start in range(0, len(terms), _PASSAGES_IN_CACHE):
            batch_slice = slice(start, start + _PASSAGES_IN_CACHE)
            for column in terms[batch_slice].T:
                vectors[batch_slice] += self.term_vectors.take(column, axis=0)
        return vectors / self.weights.lengths(terms)


class LatentSpace(NamedTuple):
    """A basis factored into a tall matrix, stored as row blocks at ``slabs``, and a small ``rotation`` matrix."""

    weights: TermWeights
    slabs: str
    rotation: np.ndarray

    def load(self) -> Projection:
        fs, path = FileSystem.from_uri(self.slabs)
        vectors = np.zeros(
            (_NUM_ROW_BLOCKS, NUM_TERMS // _NUM_ROW_BLOCKS, self.rotation.shape[1]),
            np.float32,
        )
        for block_id, rows in _iter_row_blocks(
            pq.read_table(path, filesystem=fs, use_threads=False).to_batches()
        ):
            vectors[block_id] = rows @ self.rotation
        vectors = vectors.reshape(NUM_TERMS, -1)
        vectors *= self.weights.idf[:, None]
        return Projection(self.weights, vectors)


def compute_term_weights(texts: DataFrame) -> TermWeights:
    """Compute IDF weights from the number of passages containing each term across all texts."""

    def count_terms(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros(NUM_TERMS, np.int64)
        num_passages = 0
        for chunk in chunks(batches):
            terms = Passages(chunk["text"].to_pylist()).terms()
            counts += np.bincount(terms.ravel(), minlength=NUM_TERMS)
            num_passages += len(terms)
        counts[PADDING_ID] = num_passages
        yield {"term": np.flatnonzero(counts), "n": counts[counts > 0]}

    with limit_arrow_batch_size(texts.sparkSession):
        term_counts = (
            map_batches(texts.select("text"), count_terms, "term bigint, n bigint")
            .groupBy("term")
            .sum("n")
            .toArrow()
        )
    passage_freq = np.zeros(NUM_TERMS)
    passage_freq[term_counts[0].to_numpy()] = term_counts[1].to_numpy()
    idf = np.log(1 + (passage_freq[PADDING_ID] + 1) / (passage_freq + 1)).astype(
        np.float32
    )
    idf[PADDING_ID] = 0
    return TermWeights(idf, int(passage_freq[PADDING_ID]))


def sample_texts(
    texts: DataFrame, weights: TermWeights, target_passages: int
) -> TextCorpus:
    """Sample whole texts by hash to get about ``target_passages`` passages in total."""
    fraction = min(1.0, target_passages / max(weights.passages, 1))
    sampled = texts.where(
        F.pmod(F.xxhash64(*texts.columns), F.lit(1 << 53)) < fraction * (1 << 53)
    )
    return TextCorpus(
        materialize_and_release_shuffles(sampled.select("text")).frame,
        fraction * weights.passages,
    )


def fit_latent_space(
    corpora: Sequence[TextCorpus], weights: TermWeights, rank: int
) -> LatentSpace:
    """Compute the leading right singular vectors of the passage matrix. At least one corpus must be non-empty.

    Each corpus gets the same total weight. Otherwise the decomposition would drop a small corpus's rare words
    first, even though they are what distinguishes its passages from all others.
    """
    texts = reduce(DataFrame.union, map(_with_passage_weight, corpora))
    spark = texts.sparkSession
    path = new_scratch_path(texts.sparkSession, "latent-space")
    with limit_arrow_batch_size(spark):
        sketch = store(
            _compute_range_sketch(texts, weights, rank + _OVERSAMPLING), path
        )

    # Orthonormalize the sketch's columns, dropping directions that are only rounding error.
    eigenvalues, eigenvectors = np.linalg.eigh(
        _gram(sketch, lambda batches: (rows for _, rows in _iter_row_blocks(batches)))
    )
    is_significant = eigenvalues > eigenvalues[-1] * 1e-9
    basis = LatentSpace(
        weights,
        folders.get_qualified_uri(spark, path),
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant]),
    )

    def project_passages(batches: Batches) -> Iterator[np.ndarray]:
        projection = basis.load()
        return (
            projection.embed(terms) * np.sqrt(passage_weights)
            for terms, passage_weights in _iter_weighted_passages(batches)
        )

    _, eigenvectors = np.linalg.eigh(_gram(texts, project_passages))
    return basis._replace(rotation=basis.rotation @ eigenvectors[:, -rank:])


def _with_passage_weight(texts: TextCorpus) -> DataFrame:
    num_passages = max(texts.passages, 1)
    repartitioned = texts.frame.select("text").repartition(
        math.ceil(num_passages / _PASSAGES_PER_TASK)
    )
    return repartitioned.withColumn("mass", F.lit(1 / num_passages))


def _iter_weighted_passages(
    batches: Batches,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for chunk in chunks(batches):
        passages = Passages(chunk["text"].to_pylist())
        yield passages.terms(), chunk["mass"].to_numpy()[passages.text, None]


def _iter_row_blocks(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
    for batch in filter(len, batches):
        values = unpack(batch["values"], np.float32)[0]
        yield from zip(
            batch["slab"].to_pylist(),
            values.reshape(len(batch), NUM_TERMS // _NUM_ROW_BLOCKS, -1),
        )


def _compute_range_sketch(
    texts: DataFrame, weights: TermWeights, width: int
) -> DataFrame:
    """Compute ``A'A M`` for a random matrix ``M``.

    Partial products are summed by row block, so no single task receives all of them in full.
    """

    def compute_partial_product(batches: Batches) -> Iterator[Columns]:
        random_matrix = np.random.default_rng(0).standard_normal(
            (NUM_TERMS, width), np.float32
        )
        random_matrix *= weights.idf[:, None]
        partial_product = np.zeros((width, NUM_TERMS), np.float32)
        for terms, passage_weights in _iter_weighted_passages(batches):
            term_ids = terms.ravel().astype(np.intp)
            scaled = (
                Projection(weights, random_matrix).embed(terms)
                * passage_weights
                / weights.lengths(terms)
            )
            for column, values in zip(partial_product, scaled.T):
                column += weights.idf * np.bincount(
                    term_ids, np.repeat(values, PASSAGE_WORDS), NUM_TERMS
                )
        for block_id, rows in enumerate(np.split(partial_product.T, _NUM_ROW_BLOCKS)):
            yield {"slab": [block_id], "values": [rows.tobytes()]}

    def sum_row_blocks(batches: Batches) -> Iterator[Columns]:
        totals = {}
        for block_id, rows in _iter_row_blocks(batches):
            totals[block_id] = totals.get(block_id, 0) + rows
        yield {
            "slab": list(totals),
            "values": [rows.tobytes() for rows in totals.values()],
        }

    schema = "slab bigint, values binary"
    return map_batches(
        map_batches(texts, compute_partial_product, schema).repartition("slab"),
        sum_row_blocks,
        schema,
    )


def _gram(
    df: DataFrame, iter_rows: Callable[[Batches], Iterator[np.ndarray]]
) -> np.ndarray:
    """Compute the Gram matrix ``X'X`` of the tall matrix whose rows ``iter_rows`` yields in each task.

    One partial result is collected per task. The row block count and the sample size bound the number of tasks.
    """

    def compute_partial_gram(batches: Batches) -> Iterator[Columns]:
        total = sum(rows.T @ rows.astype(np.float64) for rows in iter_rows(batches))
        yield {"values": [np.asarray(total, np.float64).tobytes()]}

    flat_gram = sum(
        np.frombuffer(values)
        for values, in map_batches(df, compute_partial_gram, "values binary").collect()
    )
    return flat_gram.reshape(math.isqrt(len(flat_gram)), -1)
