"""Document quality filtering with adaptive thresholds per language and source.

1. Count words, symbols and repetition in a single pass over the texts.
2. Build quantile sketches of four ratios of those counts, per language and source.
3. Derive each group's outlier bounds from its interquartile range (IQR). A source with too few documents
   falls back to the bounds for its language, computed by merging the sketches of all its sources.
4. Join the bounds back to the counts.

Only outliers within a group are rejected, so a clean source loses no documents, and a source of
program code can have a symbol ratio that would indicate junk in prose.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.executors import Batches, Columns, map_batches
from meterworks.llm import quantile_sketch
from meterworks.llm.arrays import parent_indices, concat_ranges, row_sums
from meterworks.llm.batches import chunks, batch_to_columns
from meterworks.llm.frames import (
    doc_id,
    filter_by_keys,
    materialize_and_release_shuffles,
    text_bytes,
    text_key,
)
from meterworks.llm.words import WHITESPACE, Words, ngram_hashes
from meterworks.operators.lookup import join_lookup
from meterworks.sources.tables import read_table

_SYMBOLS = b"#*$%&|<>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_REPEAT_NGRAM_SIZE = 3
_GROUP_KEYS = ["lang", "source"]
_COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

BASE_COUNTS_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS three
    FROM placed WINDOW text AS (PARTITION BY row_no ORDER BY place)
), repeated AS (
    FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_no, three) > 1
), covered AS (
    SELECT row_no, count(DISTINCT place + step) AS n FROM repeated, range(3) steps(step) GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (row_no)
"""


@dataclass(frozen=True)
class QualityMetric:
    """A ratio of two counts. ``least_spread`` is the minimum IQR, so bounds don't collapse when most values are equal.

    ``benefit`` is a smoothing term added to the denominator, so one duplicate line does not fail a short document.
    """

    name: str
    count: str
    per: str
    least_spread: float
    benefit: int = 0
    low_is_bad: bool = False

    def value(self) -> Column:
        return F.coalesce(
            F.try_divide(self.count, F.col(self.per) + self.benefit), F.lit(0.0)
        )


QUALITY_METRICS = (
    QualityMetric(
        "word_length", "word_chars", "n_words", least_spread=0.5, low_is_bad=True
    ),
    QualityMetric("symbols", "n_symbols", "n_words", least_spread=0.03),
    QualityMetric(
        "duplicate_lines", "n_dup_lines", "n_lines", least_spread=0.1, benefit=2
    ),
    QualityMetric(
        "repeated_words", "n_repeat_words", "n_words", least_spread=0.1, benefit=25
    ),
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the two base rules, the IQR multiplier, and the minimum group size for per-source bounds."""

    min_words: int = 50
    max_repeat_percent: int = 50
    fence_spreads: float = 4.0
    min_group_documents: int = 100
    measures: tuple[QualityMetric, ...] = QUALITY_METRICS

    def base_failed(self) -> Column:
        is_repetitive = 100 * F.col("n_repeat_words") > self.max_repeat_percent * F.col(
            "n_words"
        )
        return (F.col("n_words") < self.min_words) | is_repetitive


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each input row's keys, counts, ``base_failed``, ``kept`` and ``outliers`` (its out-of-bounds metrics).

    Null text is treated as empty and fails the base rules. A null language or source forms its own group.
    Text is never truncated. Duplicate rows are each counted and evaluated, bounds are inclusive, extra
    columns are ignored regardless of name, and empty input returns no rows.
    """
    counts = materialize_and_release_shuffles(
        count_text_features(docs)
    ).frame.withColumn("base_failed", rules.base_failed())
    sketches = materialize_and_release_shuffles(
        build_metric_sketches(counts.where(~F.col("base_failed")), rules)
    ).frame
    bounds = materialize_and_release_shuffles(compute_outlier_bounds(sketches, rules))

    def flag_outlier(metric: QualityMetric) -> Column:
        in_bounds = metric.value().between(
            F.col(f"{metric.name}_low"), F.col(f"{metric.name}_high")
        )
        return F.when(~in_bounds, metric.name)

    return (
        join_lookup(counts, bounds, _GROUP_KEYS, "left", spread_by="doc_id")
        .select(
            *counts.columns,
            F.concat_ws(",", *map(flag_outlier, rules.measures)).alias("outliers"),
        )
        .withColumn("kept", ~F.col("base_failed") & (F.col("outliers") == ""))
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_documents`, with all their original columns."""
    rejected_keys = (
        evaluate_documents(docs, rules)
        .where(~F.col("kept"))
        .select(*_keys())
        .distinct()
    )
    return filter_by_keys(
        docs, _keys(), materialize_and_release_shuffles(rejected_keys), "left_anti"
    )


def count_text_features(docs: DataFrame) -> DataFrame:
    """Count each text's words, word characters, symbols, lines, duplicate lines and words in repeated n-grams."""
    keyed_docs = docs.select(
        *(key.alias(name) for name, key in _keys().items()), text_bytes()
    )
    count_fields = ", ".join(f"{name} bigint" for name in [*_COUNT_COLUMNS, "n_lines"])
    return map_batches(
        keyed_docs,
        _count_features,
        f"doc_id bigint, text_key bigint, lang string, source string, {count_fields}",
    )


def build_metric_sketches(
    counts: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build a sketch per language, source and metric. Sketches from separate loads can be stored and merged."""
    metric_structs = (
        F.struct(F.lit(metric.name).alias("measure"), metric.value().alias("value"))
        for metric in rules.measures
    )
    metric_values = counts.select(*_GROUP_KEYS, F.inline(F.array(*metric_structs)))
    return quantile_sketch.sketch(
        metric_values, [*_GROUP_KEYS, "measure"], F.col("value")
    )


def compute_outlier_bounds(
    sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return one row per language and source, with ``<metric>_low`` and ``<metric>_high`` columns."""

    def estimate_quartiles(keys: list[str], output_col: str) -> DataFrame:
        quartiles = quantile_sketch.estimate_quantiles(
            quantile_sketch.merge(sketches, keys), keys, {"lower": 0.25, "upper": 0.75}
        )
        return quartiles.select(
            *keys, F.struct("n", "lower", "upper").alias(output_col)
        )

    def build_bound_columns(metric: QualityMetric) -> Iterator[Column]:
        has_enough_docs = F.col("own.n") >= rules.min_group_documents
        quartiles = F.when(has_enough_docs, F.col("own")).otherwise(F.col("language"))
        q1, q3 = (
            F.max(F.when(F.col("measure") == metric.name, quartiles[field]))
            for field in ("lower", "upper")
        )
        margin = rules.fence_spreads * F.greatest(q3 - q1, F.lit(metric.least_spread))
        yield (q1 - margin if metric.low_is_bad else F.lit(0.0)).alias(
            f"{metric.name}_low"
        )
        yield (q3 + margin).alias(f"{metric.name}_high")

    language_quartiles = materialize_and_release_shuffles(
        estimate_quartiles(["lang", "measure"], "language")
    )
    joined = join_lookup(
        estimate_quartiles([*_GROUP_KEYS, "measure"], "own"),
        language_quartiles,
        ["lang", "measure"],
        spread_by="source",
    )
    return joined.groupBy(_GROUP_KEYS).agg(
        *(bound for metric in rules.measures for bound in build_bound_columns(metric))
    )


def _keys() -> dict[str, Column]:
    return {
        "doc_id": doc_id(),
        "text_key": text_key(),
        **{name: F.col(name).cast("string") for name in _GROUP_KEYS},
    }


def _count_features(batches: Batches) -> Iterator[Columns]:
    for chunk in chunks(batches):
        texts = chunk["text"].to_pylist()
        words = Words(texts)
        lines_by_doc = [list(filter(bytes.strip, text.split(b"\n"))) for text in texts]
        yield batch_to_columns(chunk) | {
            "n_words": words.counts,
            "word_chars": [
                len(text.translate(None, WHITESPACE + _CONTINUATION_BYTES))
                for text in texts
            ],
            "n_symbols": [
                len(text) - len(text.translate(None, _SYMBOLS)) for text in texts
            ],
            "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_by_doc],
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": [len(lines) for lines in lines_by_doc],
        }


def _count_repeated_words(words: Words) -> np.ndarray:
    ngram_counts = np.maximum(words.counts - _REPEAT_NGRAM_SIZE + 1, 0)
    starts = concat_ranges(words.bounds[:-1], ngram_counts)
    doc_ngram_keys = ngram_hashes(words.hashes(), _REPEAT_NGRAM_SIZE)[
        starts
    ] + parent_indices(ngram_counts).view(np.uint64)
    repeated_starts = starts[
        pd.Series(doc_ngram_keys).duplicated(keep=False).to_numpy()
    ]
    is_repeated = np.zeros(words.bounds[-1], bool)
    is_repeated[repeated_starts[:, None] + np.arange(_REPEAT_NGRAM_SIZE)] = True
    return row_sums(is_repeated, words.bounds)


def judge_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents suitable for training, relative to others with the same language and source."""
    evaluated = evaluate_documents(read_table(spark, data_dir, "documents"))
    return evaluated.select(
        "doc_id", *_COUNT_COLUMNS, "base_failed", "kept", "outliers"
    )
