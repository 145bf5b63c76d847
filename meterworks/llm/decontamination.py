"""Detect verbatim or paraphrased benchmark items in a corpus using latent semantic retrieval.

Every document passage is projected into a latent space (see :mod:`latent_space`) and compared with the
benchmark passages by cosine similarity. Candidates are then verified at the word level. A candidate matches if
it contains the benchmark passage's distinctive words and either most of its words in order, or a smaller share
of them when the document also contains the item's answer. A long verbatim excerpt also counts as a match.

Documents are never shuffled. The benchmark is broadcast in blocks of bounded size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.executors import Batches, Columns, map_batches
from meterworks.llm import latent_space
from meterworks.llm.batches import chunks
from meterworks.llm.frames import (
    doc_id,
    filter_by_keys,
    materialize_and_release_shuffles,
    text_bytes,
    text_key,
)
from meterworks.llm.latent_space import (
    PADDING_ID,
    PASSAGE_WORDS,
    STRIDE,
    LatentSpace,
    Passages,
    Projection,
    TextCorpus,
)
from meterworks.operators.lookup import join_lookup
from meterworks.sources.tables import read_table

_DOCUMENT_KEYS = ["doc_id", "text_key"]
_LEAK_SCHEMA = (
    "doc_id bigint, text_key bigint, item_id bigint, "
    "in_order double, first_word bigint, cosine double, has_answer boolean"
)

_TRAILING_WORDS = 4
_COSINE_BATCH_SIZE = 1 << 19
_CANDIDATE_BATCH_SIZE = 2_048


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for matching a document passage to a benchmark passage.

    ``min_weight`` is the fraction of the benchmark passage's TF-IDF weight that must be present. ``copied`` and
    ``reworded`` are the fractions of its words that must appear in order, without and with the answer respectively.
    ``min_words`` is the minimum number of in-order words for a match; shorter items are skipped.
    A run of ``excerpt_words`` consecutive matching words is sufficient on its own.
    """

    min_cosine: float = 0.3
    min_weight: float = 0.5
    copied: float = 0.7
    reworded: float = 0.4
    min_words: int = 7
    excerpt_words: int = 13


@dataclass(frozen=True)
class IndexSize:
    """Index sizing: latent dimensions, passages sampled for fitting, and bytes of benchmark text per block.

    Only fitting uses a sample. Term frequencies and the search cover every passage of every document.
    """

    rank: int = 128
    fit_passages: int = 150_000
    block_bytes: int = 512 << 10


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    index_size: IndexSize = IndexSize(),
) -> DataFrame:
    """Return the best match for each pair of document and leaked benchmark item.

    The output columns are ``doc_id``, ``text_key``, ``item_id``, ``in_order`` (fraction of words matched in order),
    ``first_word`` (word offset of the document passage), ``cosine`` and ``has_answer``. If an item has no
    ``answer``, its last four words are used instead. Null or empty texts and empty tables on either side produce
    no matches, and long texts are searched in full. Null IDs are passed through. Duplicate rows produce a single
    match, ties go to the earliest passage, and other input columns are ignored.
    """
    texts = docs.select(doc_id(), text_key(), text_bytes())
    weights = latent_space.compute_term_weights(texts)
    sample = latent_space.sample_texts(texts, weights, index_size.fit_passages)

    block_matches = [docs.sparkSession.createDataFrame([], _LEAK_SCHEMA).limit(0)]
    for block in _iter_benchmark_blocks(benchmark, index_size.block_bytes):
        items = _BenchmarkBlock(block.toArrow().sort_by("text"), rules)
        if len(items.terms):
            space = latent_space.fit_latent_space(
                [sample, TextCorpus(block, len(items.terms))], weights, index_size.rank
            )
            block_matches.append(_search_benchmark_block(texts, items, space))

    match = F.struct("in_order", "first_word", "cosine", "has_answer")
    best_match = F.max_by(
        match, F.struct("in_order", -F.col("first_word"), "cosine")
    ).alias("best")
    group_keys = [*_DOCUMENT_KEYS, "item_id"]
    return (
        reduce(DataFrame.union, block_matches)
        .groupBy(group_keys)
        .agg(best_match)
        .select(*group_keys, "best.*")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return each row's ``contaminated`` flag, leaked item count, smallest leaked item ID and best match score."""
    summary_aggs = [
        F.count("*").alias("n_items"),
        F.min("item_id").alias("first_item"),
        F.max("in_order").alias("in_order"),
    ]
    leak_summary = materialize_and_release_shuffles(
        find_leaks(docs, benchmark, rules).groupBy(_DOCUMENT_KEYS).agg(*summary_aggs)
    )
    doc_keys = docs.select(doc_id(), text_key())
    flagged = join_lookup(
        doc_keys, leak_summary, _DOCUMENT_KEYS, "left", spread_by=F.spark_partition_id()
    )
    return flagged.fillna(0, ["n_items", "in_order"]).select(
        "doc_id",
        (F.col("n_items") > 0).alias("contaminated"),
        "n_items",
        "first_item",
        "in_order",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop rows that leak a benchmark item, preserving all columns."""
    contaminated_keys = materialize_and_release_shuffles(
        find_leaks(docs, benchmark, rules).select(_DOCUMENT_KEYS).distinct()
    )
    return filter_by_keys(
        docs,
        {"doc_id": doc_id(), "text_key": text_key()},
        contaminated_keys,
        "left_anti",
    )


def compare_words(
    query_words: np.ndarray, doc_words: np.ndarray, run_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare two arrays of word sequences row by row.

    Return the length of the longest common subsequence (LCS), a mask of the query words that occur anywhere in
    the document row, and whether ``run_length`` consecutive words match.

    ``query_words`` has 32 columns so that a full row of the dynamic programming table fits in one machine word
    (Hyyrö, 2004).
    """
    is_match = (doc_words[:, :, None] == query_words[:, None, :]) & (
        query_words != PADDING_ID
    )[:, None, :]
    match_masks = np.packbits(
        is_match.reshape(len(doc_words), -1), axis=1, bitorder="little"
    ).view("<u4")
    unmatched = np.full(len(doc_words), 0xFFFFFFFF, np.uint32)
    for mask in match_masks.T:
        unmatched = (unmatched + (unmatched & mask)) | (unmatched & ~mask)
    present_bits = np.bitwise_or.reduce(match_masks, axis=1, keepdims=True).view(
        np.uint8
    )
    for _ in range(run_length - 1):
        match_masks = match_masks[:, :-1] & (match_masks[:, 1:] >> 1)
    return (
        np.bitwise_count(~unmatched),
        np.unpackbits(present_bits, axis=1, bitorder="little"),
        match_masks.any(axis=1),
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[DataFrame]:
    has_answers = "answer" in map(str.lower, benchmark.columns)
    answer = text_bytes("answer") if has_answers else F.lit(b"").alias("answer")
    items = materialize_and_release_shuffles(
        benchmark.select(
            F.col("item_id").cast("bigint"), text_bytes(), answer
        ).distinct()
    ).frame
    num_blocks = math.ceil(
        (items.agg(F.sum(F.length("text") + F.length("answer"))).first()[0] or 0)
        / block_bytes
    )
    for block_id in range(num_blocks):
        yield items.where(
            F.pmod(F.xxhash64(*items.columns), F.lit(num_blocks)) == block_id
        )


class _BenchmarkBlock:
    """A block of benchmark items, split into passages."""

    def __init__(self, block: pa.Table, rules: LeakRules):
        passages, answers = (
            Passages(block[name].to_pylist()) for name in ("text", "answer")
        )
        has_min_words = passages.word_counts[passages.text] >= rules.min_words
        self.rules = rules
        self.words = passages.words(has_min_words)
        self.terms = passages.terms()[has_min_words]
        self.sizes = np.count_nonzero(self.words != PADDING_ID, axis=1)
        self.ids = block["item_id"].take(passages.text[has_min_words]).combine_chunks()
        self.answers = [
            answers.words_of_text(item).tobytes()
            or passages.words_of_text(item)[-_TRAILING_WORDS:].tobytes()
            for item in passages.text[has_min_words]
        ]


class _Matcher:
    """Matches one task's documents against a block of benchmark items."""

    def __init__(self, items: _BenchmarkBlock, projection: Projection):
        self._items, self._space = items, projection
        self._vectors = projection.embed(items.terms)
        self._lengths = np.linalg.norm(self._vectors, axis=1)
        # Lower the threshold for short items, since the other words in a document passage dilute the cosine.
        self._min_cosines = (
            items.rules.min_cosine * np.sqrt(items.sizes / PASSAGE_WORDS)
        ).astype(np.float32)
        weights = projection.weights.idf[latent_space.hashes_to_term_ids(items.words)]
        self._word_shares = weights / weights.sum(axis=1, keepdims=True)

    def leaks(self, chunk: pa.RecordBatch) -> Iterator[Columns]:
        passages = Passages(chunk["text"].to_pylist())
        for passage_idx, benchmark_idx, cosines in self._candidates(
            self._space.embed(passages.terms())
        ):
            confirmed, lcs_ratio, has_answer = self._check(
                passages, passage_idx, benchmark_idx
            )
            row_idx = passages.text[passage_idx[confirmed]]
            yield {
                **{name: chunk[name].take(row_idx) for name in _DOCUMENT_KEYS},
                "item_id": self._items.ids.take(benchmark_idx[confirmed]),
                "in_order": lcs_ratio[confirmed],
                "first_word": passages.first_word[passage_idx[confirmed]],
                "cosine": cosines[confirmed].astype(np.float64),
                "has_answer": has_answer[confirmed],
            }

    def _candidates(self, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the indices of similar document and benchmark passages, with their cosine similarity.

        The direction of a passage with a small latent norm can be dominated by a single word, so its norm is
        clamped to at least that of the benchmark passage.
        """
        batch_size = max(_COSINE_BATCH_SIZE // len(self._vectors), 1)
        for batch_start in range(0, len(vectors), batch_size):
            batch = vectors[batch_start : batch_start + batch_size]
            dot_products = batch @ self._vectors.T
            passes_prefilter = dot_products >= self._min_cosines * self._lengths**2
            passage_idx, benchmark_idx = np.divmod(
                np.flatnonzero(passes_prefilter), dot_products.shape[1]
            )
            norms = self._lengths[benchmark_idx]
            cosines = dot_products[passage_idx, benchmark_idx] / (
                norms * np.maximum(np.linalg.norm(batch, axis=1)[passage_idx], norms)
            )
            candidates = np.flatnonzero(cosines >= self._min_cosines[benchmark_idx])
            for start in range(0, len(candidates), _CANDIDATE_BATCH_SIZE):
                pairs = candidates[start : start + _CANDIDATE_BATCH_SIZE]
                yield batch_start + passage_idx[pairs], benchmark_idx[pairs], cosines[
                    pairs
                ]

    def _check(
        self, passages: Passages, passage_idx: np.ndarray, benchmark_idx: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        items, rules = self._items, self._items.rules
        context_words = passages.words(passage_idx, margin=STRIDE)
        lcs_length, is_present, is_excerpt = compare_words(
            items.words[benchmark_idx], context_words, rules.excerpt_words
        )
        lcs_ratio = lcs_length / items.sizes[benchmark_idx]
        has_min_weight = (is_present * self._word_shares[benchmark_idx]).sum(
            axis=1
        ) >= rules.min_weight
        is_plausible = (
            has_min_weight
            & (lcs_length >= rules.min_words)
            & (lcs_ratio >= rules.reworded)
        )

        has_answer = np.zeros(len(passage_idx), bool)
        answer_cache = {}
        for pair in np.flatnonzero(is_plausible | is_excerpt):
            text_idx = passages.text[passage_idx[pair]]
            answer = items.answers[benchmark_idx[pair]]
            if (text_idx, answer) not in answer_cache:
                answer_cache[text_idx, answer] = (
                    answer in passages.words_of_text(text_idx).tobytes()
                )
            has_answer[pair] = answer_cache[text_idx, answer]
        return (
            is_excerpt | (is_plausible & (has_answer | (lcs_ratio >= rules.copied))),
            lcs_ratio,
            has_answer,
        )


def _search_benchmark_block(
    texts: DataFrame, items: _BenchmarkBlock, space: LatentSpace
) -> DataFrame:
    broadcast_items = texts.sparkSession.sparkContext.broadcast(items)

    def search_partition(batches: Batches) -> Iterator[Columns]:
        matcher = _Matcher(broadcast_items.value, space.load())
        for chunk in chunks(batches):
            yield from matcher.leaks(chunk)

    matches = materialize_and_release_shuffles(
        map_batches(texts, search_partition, _LEAK_SCHEMA)
    ).frame
    broadcast_items.destroy()
    return matches


def flag_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that quote or paraphrase a benchmark item, so models are not evaluated on training data."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
