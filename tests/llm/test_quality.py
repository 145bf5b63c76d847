import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterworks.llm import quantile_sketch
from meterworks.llm.quality import (
    BASE_COUNTS_SQL,
    drop_low_quality,
    judge_document_quality,
    evaluate_documents,
)
from tests.builders import collect_sorted_rows, table
from tests.comparison import assert_same_rows, run_sql, run_sql_on
from tests.llm.corpora import documents, edge_case_documents, prose

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_counts_match_reference_sql(spark, small_data):
    evaluated_df = judge_document_quality(spark, small_data)
    assert_same_rows(
        evaluated_df.select("doc_id", *COUNT_COLUMNS).toArrow(),
        run_sql(small_data, BASE_COUNTS_SQL),
    )


def test_edge_case_rows_are_counted_and_filtered_with_columns_preserved(spark):
    docs_df = documents(spark, edge_case_documents())
    evaluated_df = evaluate_documents(docs_df)
    assert_same_rows(
        evaluated_df.select("doc_id", *COUNT_COLUMNS).toArrow(),
        run_sql_on(BASE_COUNTS_SQL, documents=docs_df),
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == collect_sorted_rows(
        evaluated_df.where("kept"), "doc_id"
    )
    assert {None, 6, 7, 8} <= {
        doc_id for doc_id, in collect_sorted_rows(filtered_df, "doc_id")
    }


def test_base_rules_at_threshold_boundaries(spark):
    def numbered_words(count):
        return " ".join(f"w{i}" for i in range(count))

    def text_with_repeats(num_repeated, num_unique):
        return f"{numbered_words(num_repeated)} {' '.join(f'u{i}' for i in range(num_unique))} {numbered_words(num_repeated)}"

    texts = [
        numbered_words(49),
        numbered_words(50),
        text_with_repeats(15, 30),
        text_with_repeats(15, 29),
        "é# <b>\n \né# <b>\n \né# <b>\r",
    ]
    assert collect_sorted_rows(
        evaluate_documents(documents(spark, list(enumerate(texts)))),
        "doc_id",
        *COUNT_COLUMNS,
    ) == [
        (0, 49, 137, 0, 0, 0, True),
        (1, 50, 140, 0, 0, 0, False),
        (2, 60, 150, 0, 0, 30, False),
        (3, 59, 147, 0, 0, 30, True),
        (4, 6, 15, 9, 1, 6, True),
    ]


def test_thresholds_are_per_source_with_language_fallback(spark):
    def text_with_symbols(seed):
        return prose(seed, 100).replace(" ", "* ", 60)

    rows = [(doc_id, prose(doc_id, 100), "en", "prose") for doc_id in range(500)]
    rows += [
        (doc_id, text_with_symbols(doc_id), "en", "code") for doc_id in range(500, 620)
    ]
    rows += [
        (900, text_with_symbols(1), "en", "prose"),
        (901, text_with_symbols(2), "en", "rare"),
        (902, prose(3, 99), "en", "rare"),
    ]
    rows += [
        (
            903,
            prose(4, 400)
            .replace("a ", "a")
            .replace("e ", "e")
            .replace("i ", "i")
            .replace("o ", "o"),
            "en",
            "prose",
        )
    ]
    rows += [
        (904, "\n".join([prose(5, 13), prose(6, 30), prose(5, 13)]), "en", "prose")
    ]
    rows += [
        (905, " ".join([prose(7, 240), prose(8, 520), prose(7, 240)]), "en", "prose")
    ]
    rejected_df = evaluate_documents(documents(spark, rows)).where("NOT kept")
    assert collect_sorted_rows(rejected_df, "doc_id", "outliers") == [
        (900, "symbols"),
        (901, "symbols"),
        (903, "word_length"),
        (905, "repeated_words"),
    ]


def test_verdicts_agree_with_held_out_labels(spark, medium_data):
    labelled_df = judge_document_quality(spark, medium_data).join(
        spark.read.parquet(f"{medium_data}/labels.parquet"), "doc_id"
    )
    verdicts = collect_sorted_rows(
        labelled_df.where("NOT base_failed"), "kept", "quality"
    )
    assert np.mean([kept == bool(quality) for kept, quality in verdicts]) >= 0.99


def test_merged_sketch_quantiles_are_within_error_bound(spark):
    rng = random.Random(0)
    values = [0.0] * 200 + [rng.lognormvariate(0, 2) for _ in range(1_800)]
    sketches_df = quantile_sketch.sketch(
        table(spark, key=[1] * 2_000, part=[0, 1] * 1_000, x=values),
        ["key", "part"],
        F.col("x"),
    )
    ranks = {"low": 0.05, "middle": 0.5, "high": 0.99}
    estimates = quantile_sketch.estimate_quantiles(
        quantile_sketch.merge(sketches_df, ["key"]), ["key"], ranks
    ).first()
    assert estimates.n == 2_000
    for name, rank in ranks.items():
        assert estimates[name] == pytest.approx(
            np.quantile(values, rank, method="inverted_cdf"), rel=0.0101
        )


def test_handles_empty_input(spark):
    assert drop_low_quality(documents(spark, [])).count() == 0
