"""License text detection by diagonal voting, using only native Spark expressions.

1. Hash every word n-gram of size ``k`` and join it to an index of the templates' n-grams.
2. Each hit votes for a diagonal: its position in the text minus its offset in the template. An exact copy
   puts all its votes on one diagonal, and each inserted or deleted word shifts later votes by one.
3. Merge nearby diagonals into bands. A band with enough votes yields a candidate span.
4. Verify each candidate span against its template by edit distance.

Only votes and spans are shuffled. They are grouped by document, so a notice that appears in every document
does not cause skew.
"""

import math
import re
from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterworks.llm.frames import (
    doc_id,
    lower_ascii,
    materialize_and_release_shuffles,
    text_key,
    text_or_empty,
)
from meterworks.llm.license_templates import BASE_PHRASES, TEMPLATES, Template
from meterworks.operators.lookup import is_small, join_lookup
from meterworks.scratch import SizedFrame
from meterworks.sources.tables import read_table

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_DOCUMENT_KEYS = ["doc_id", "text_key"]

BASE_PHRASES_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split
), found AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER text AS two, two || ' ' || lead(word, 2) OVER text AS three,
           CASE WHEN two = 'cc by' THEN 'cc-by' WHEN three = 'general public license' THEN 'gpl'
                WHEN three = 'all rights reserved' THEN 'reserved' END AS label
    FROM placed WINDOW text AS (PARTITION BY row_no ORDER BY place) QUALIFY label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN found USING (row_no) GROUP BY row_no, doc_id, n_words
"""


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, k: int = 3
) -> DataFrame:
    """Return ``(doc_id, n_words, matches)`` for each row, with matches sorted by zero-based start word.

    A match is ``(first_word, template, label, n_words, score)``, where ``template`` is an index into ``templates``.
    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Matches may overlap.
    Null or empty texts have no words or matches, and long texts are not truncated. Duplicate rows each
    get a result, as do rows with a null or duplicate id. Other columns are ignored, and empty input
    returns no rows.
    """
    template_stats, template_ngrams, ngram_sizes = _build_template_index(
        docs.sparkSession, templates, k
    )
    votes = materialize_and_release_shuffles(
        _match_ngrams(docs, template_ngrams, ngram_sizes)
    ).frame
    spans = materialize_and_release_shuffles(
        _find_candidate_spans(votes.where("template IS NOT NULL"), template_stats)
    )

    span = F.struct(*spans.frame.drop(*_DOCUMENT_KEYS).columns)
    spans_by_doc = SizedFrame(
        spans.frame.groupBy(_DOCUMENT_KEYS).agg(F.collect_list(span).alias("spans")),
        spans.rows,
    )
    texts = docs.select(doc_id(), text_key(), text_or_empty().alias("text"))
    candidates = join_lookup(
        texts, spans_by_doc, _DOCUMENT_KEYS, "inner", F.spark_partition_id()
    ).withColumn("words", _extract_words())
    matches = _verify_spans(F.col("spans"), F.col("words"), templates).alias("matches")
    verified = candidates.select(
        "doc_id", F.size("words").cast("bigint").alias("n_words"), matches
    )

    unmatched = join_lookup(
        votes.where("template IS NULL"),
        spans_by_doc,
        _DOCUMENT_KEYS,
        "left_anti",
        F.spark_partition_id(),
    )
    return verified.union(unmatched.select("doc_id", "n_words", F.array()))


def _extract_words() -> Column:
    return F.regexp_extract_all(lower_ascii(text_or_empty()), F.lit(_WORD_PATTERN), 0)


def _extract_template_words(template: Template) -> list[str]:
    return re.findall(_WORD_PATTERN, template.text.encode().lower().decode())


def _build_template_index(
    spark: SparkSession, templates: Sequence[Template], k: int
) -> tuple[SizedFrame, SizedFrame, list[int]]:
    """Return per-template lengths and thresholds, the template n-grams, and the n-gram sizes in use."""
    template_stats, template_ngrams, ngram_sizes = [], [], set()
    for template_id, template in enumerate(templates):
        words = _extract_template_words(template)
        size = min(k, len(words))
        ngrams = [
            " ".join(words[offset : offset + size])
            for offset in range(len(words) - size + 1)
        ]
        max_edits = math.floor((1 - template.min_score) * len(words))
        # When diagonals are merged, an n-gram repeated in a template would shift the span towards its other offset.
        ngram_counts = Counter(ngrams)
        anchors = [
            (offset, ngram)
            for offset, ngram in enumerate(ngrams)
            if not max_edits or ngram_counts[ngram] == 1
        ]
        if not words or not anchors:
            raise ValueError(
                f"the template for {template.label} has no words that mark a place in it"
            )
        # Each edited word removes at most ``size`` votes.
        min_votes = max(len(anchors) - size * max_edits, math.ceil(len(anchors) / 8))
        template_stats.append(
            {
                "template": template_id,
                "length": len(words),
                "edits": max_edits,
                "least_votes": min_votes,
            }
        )
        template_ngrams += [
            {"template": template_id, "offset": offset, "run": ngram}
            for offset, ngram in anchors
        ]
        ngram_sizes.add(size)
    if not template_stats:
        raise ValueError("there is no template to look for")
    tables = (
        SizedFrame(spark.createDataFrame(pa.Table.from_pylist(rows)), len(rows))
        for rows in (template_stats, template_ngrams)
    )
    return *tables, sorted(ngram_sizes)


def _match_ngrams(
    docs: DataFrame, template_ngrams: SizedFrame, ngram_sizes: list[int]
) -> DataFrame:
    """Return ``(doc_id, text_key, n_words, template, diagonal, place)`` for each n-gram that matches a template.

    Each text also gets a sentinel row with a null template, so texts without a span need not be tokenized again.
    """
    shifted_words = [
        F.slice("words", shift + 1, F.size("words")).alias(f"word_{shift}")
        for shift in range(ngram_sizes[-1])
    ]
    hashes = [
        F.xxhash64(F.concat_ws(" ", *(f"ahead.word_{shift}" for shift in range(size))))
        for size in ngram_sizes
    ]
    hashes_with_sentinel = F.when(F.col("place") > 0, F.array(*hashes)).otherwise(
        F.array(*hashes, F.lit(None))
    )
    doc_columns = [*_DOCUMENT_KEYS, "n_words"]
    doc_ngrams = (
        docs.select(doc_id(), text_key(), _extract_words().alias("words"))
        .withColumn("n_words", F.size("words"))
        .select(
            *doc_columns,
            F.posexplode_outer(F.arrays_zip(*shifted_words)).alias("place", "ahead"),
        )
        .select(*doc_columns, "place", F.explode(hashes_with_sentinel).alias("gram"))
    )
    ngram_index = template_ngrams.frame.select(
        F.xxhash64("run").alias("gram"), "template", "offset"
    )
    hits = doc_ngrams.join(
        F.broadcast(ngram_index) if is_small(template_ngrams) else ngram_index,
        "gram",
        "left",
    )
    diagonal = (F.col("place") - F.col("offset")).alias("diagonal")
    return hits.where("template IS NOT NULL OR gram IS NULL").select(
        *doc_columns, "template", diagonal, "place"
    )


def _find_candidate_spans(votes: DataFrame, template_stats: SizedFrame) -> DataFrame:
    """Return ``(doc_id, text_key, first_word, template, n_words)`` for each band of diagonals with enough votes."""
    group_keys = [*_DOCUMENT_KEYS, "template"]
    # The set is bounded: a diagonal has at most one position per template word, even with duplicate rows.
    diagonals = votes.groupBy(*group_keys, "diagonal").agg(
        F.collect_set("place").alias("places")
    )
    diagonal_window = Window.partitionBy(group_keys).orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(diagonal_window)
    bands = (
        join_lookup(diagonals, template_stats, ["template"], spread_by="doc_id")
        .withColumn("opens_band", gap > F.col("edits"))
        .withColumn("band", F.count_if("opens_band").over(diagonal_window))
        .groupBy(*group_keys, "band", "length", "least_votes")
        .agg(
            F.sum(F.size("places")).alias("votes"),
            F.greatest(F.min_by("diagonal", F.array_min("places")), F.lit(0)).alias(
                "first_word"
            ),
            F.max_by("diagonal", F.array_max("places")).alias("last_diagonal"),
        )
    )
    n_words = F.col("last_diagonal") + F.col("length") - F.col("first_word")
    return bands.where("votes >= least_votes").select(
        *_DOCUMENT_KEYS, "first_word", "template", n_words.alias("n_words")
    )


def _verify_spans(
    spans: Column, words: Column, templates: Sequence[Template]
) -> Column:
    def get_template_value(values: list, item: Column) -> Column:
        return F.get(F.lit(values), item["template"].cast("int"))

    def score_span(span: Column) -> Column:
        span_words = F.slice(
            words, (span["first_word"] + 1).cast("int"), span["n_words"].cast("int")
        )
        span_text = F.array_join(span_words, " ")
        template_text = get_template_value(
            [" ".join(_extract_template_words(template)) for template in templates],
            span,
        )
        return F.struct(
            span["first_word"].alias("first_word"),
            span["template"].alias("template"),
            get_template_value([template.label for template in templates], span).alias(
                "label"
            ),
            F.size(span_words).cast("bigint").alias("n_words"),
            (
                1
                - F.levenshtein(span_text, template_text)
                / F.greatest(F.length(span_text), F.length(template_text))
            ).alias("score"),
        )

    min_scores = [float(template.min_score) for template in templates]
    return F.sort_array(
        F.filter(
            F.transform(spans, score_span),
            lambda match: match["score"] >= get_template_value(min_scores, match),
        )
    )


def label_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it names or quotes, and report the positions of base phrase matches."""

    def format_labels(matches_col: str) -> Column:
        return F.array_join(
            F.sort_array(F.array_distinct(F.col(f"{matches_col}.label"))), ","
        )

    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match["template"] < len(BASE_PHRASES))
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )
