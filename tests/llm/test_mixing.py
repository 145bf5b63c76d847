from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterworks.errors import MeterworksError
from meterworks.llm.mixing import (
    SCHEDULE_COLUMNS,
    MixtureConfig,
    allocate_sources,
    mix_sources,
    schedule_pfair_period,
    schedule_source_mix,
)
from tests.builders import collect_sorted_rows
from tests.llm.corpora import documents, edge_case_documents

WEIGHTS = {"web": 5, "books": 3, None: 2}


def make_skewed_documents(spark, num_partitions=3):
    sources = ["web"] * 3_000 + ["books"] * 400 + [None] * 100 + ["unwanted"] * 10
    return documents(
        spark,
        [(doc_id, "t", "en", source) for doc_id, source in enumerate(sources)],
        num_partitions,
    )


@given(st.lists(st.integers(1, 40), min_size=1, max_size=12))
@settings(deadline=None, database=None)
def test_pfair_lag_stays_below_one_block(shares):
    block_counts = Counter()
    for elapsed, (source, block) in enumerate(schedule_pfair_period(shares), start=1):
        assert block == block_counts[source]
        block_counts[source] += 1
        assert all(
            abs(block_counts[i] - Fraction(share * elapsed, sum(shares))) < 1
            for i, share in enumerate(shares)
        )


def test_mix_matches_earliest_deadline_first_reference(spark):
    mixed_rows = (
        mix_sources(
            make_skewed_documents(spark),
            MixtureConfig(WEIGHTS | {"absent": 9}, block_size=4),
        )
        .orderBy("position")
        .collect()
    )
    block_counts, expected = Counter(), []
    for slot in range(1_500):
        eligible_sources = [
            name
            for name in (None, "books", "web")
            if block_counts[name] * 10 // WEIGHTS[name] <= slot
        ]
        next_source = min(
            eligible_sources,
            key=lambda name: -(-(block_counts[name] + 1) * 10 // WEIGHTS[name]),
        )
        expected += [(slot, next_source, block_counts[next_source])] * 4
        block_counts[next_source] += 1
    assert [(row.slot, row.source, row.block) for row in mixed_rows] == expected
    assert [row.position for row in mixed_rows] == list(range(6_000))
    assert all(row.release <= row.slot < row.deadline for row in mixed_rows)
    assert sorted(row.doc_id for row in mixed_rows if row.epoch == 0) == list(
        range(3_500)
    )
    assert len({(row.doc_id, row.epoch) for row in mixed_rows}) == len(mixed_rows)


def test_lag_bound_holds_beyond_first_period(spark):
    mixture = MixtureConfig({"web": 1_501, "books": 8_499}, block_size=1)
    mixed_rows = collect_sorted_rows(
        mix_sources(make_skewed_documents(spark), mixture), "slot", "source", "block"
    )
    assert len(mixed_rows) > 19_000 and [row[0] for row in mixed_rows[:-2]] == list(
        range(len(mixed_rows) - 2)
    )
    assert all(
        abs(block + 1 - (slot + 1) * mixture.weights[source] / 10_000) < 1
        for slot, source, block in mixed_rows
    )


def test_mix_without_repeats_stops_at_first_exhausted_source_for_any_partitioning(
    spark,
):
    mixture = MixtureConfig(WEIGHTS, block_size=4, repeat=False)
    single_partition_rows, multi_partition_rows = (
        collect_sorted_rows(
            mix_sources(make_skewed_documents(spark, num_partitions), mixture),
            "position",
            "doc_id",
            "source",
        )
        for num_partitions in (1, 7)
    )
    assert single_partition_rows == multi_partition_rows and len(
        {row[1] for row in single_partition_rows}
    ) == len(single_partition_rows)
    assert Counter(row[2] for row in single_partition_rows) == {
        "web": 250,
        "books": 150,
        None: 100,
    }


def test_stored_sources_match_target_weights_within_one_document(spark, medium_data):
    mixed_pdf = schedule_source_mix(spark, medium_data).toPandas()
    assert (
        mixed_pdf.doc_id.nunique()
        == spark.read.parquet(f"{medium_data}/documents.parquet").count()
    )
    assert mixed_pdf.position.is_unique
    for _, source_pdf in mixed_pdf.groupby("source"):
        assert (
            abs(
                source_pdf["size"].sum()
                - source_pdf.weight.iloc[0] * mixed_pdf["size"].sum()
            )
            < mixed_pdf["size"].max()
        )


def test_small_integer_ratios_are_allocated_exactly():
    allocations = allocate_sources(
        {"a": 10, "b": 10, "c": 10}, MixtureConfig({"a": 0.1, "b": 0.2, "c": 0.4})
    )
    assert [(alloc.share, alloc.slack, alloc.quota) for alloc in allocations] == [
        (1, 0, 10),
        (2, 0, 20),
        (4, 0, 40),
    ]


def test_tiny_source_does_not_exceed_target_under_extreme_skew():
    large_alloc, small_alloc = allocate_sources(
        {"web": 10**14, "stray": 1}, MixtureConfig()
    )
    assert large_alloc.quota == 10**14 and small_alloc.quota == 15_849


def test_targets_with_fractional_shares_do_not_drift(spark):
    weights = {"web": 1, "books": 0.000_123_4}
    docs_df = spark.range(60_001).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") > 0, "web").otherwise("books").alias("source"),
    )
    size_col = F.when(F.col("source") == "web", 100).otherwise(1)
    mixed_pdf = (
        mix_sources(docs_df, MixtureConfig(weights, block_size=100), size_col)
        .toPandas()
        .sort_values("position")
    )
    is_books = mixed_pdf.source == "books"
    cumulative_size = (100 - 99 * is_books).cumsum()
    assert mixed_pdf.position.is_unique and is_books.sum() == 741
    assert (
        is_books.cumsum() - cumulative_size * weights["books"] / sum(weights.values())
    ).abs().max() < 100


def test_upsampling_one_document_is_distributed_across_tasks(spark):
    docs_df = documents(
        spark, [(1, "t", "en", "rare"), (2, "t" * 2_000_000, "en", "web")]
    )
    mixed_df = mix_sources(docs_df, MixtureConfig({"rare": 1, "web": 1})).withColumn(
        "task", F.spark_partition_id()
    )
    upsampled_pdf = (
        mixed_df.where("source = 'rare'").select("task", "epoch", "position").toPandas()
    )
    assert (
        upsampled_pdf.epoch.sort_values().tolist() == list(range(2_000_000))
        and upsampled_pdf.position.is_unique
    )
    assert upsampled_pdf.task.value_counts().max() < 1_000_000


def test_assigns_unique_positions_to_edge_cases_and_handles_empty_input(spark):
    docs_df = documents(spark, edge_case_documents())
    mixed_df = mix_sources(docs_df)
    assert mixed_df.columns == [
        name for name in docs_df.columns if name not in SCHEDULE_COLUMNS
    ] + list(SCHEDULE_COLUMNS)
    assert collect_sorted_rows(
        mixed_df.where("epoch = 0"), "doc_id", "text"
    ) == collect_sorted_rows(docs_df, "doc_id", "text")
    assert mixed_df.groupBy("position").count().where("count > 1").isEmpty()
    assert mix_sources(documents(spark, [])).count() == 0


def test_rejects_invalid_weights():
    with pytest.raises(ValueError):
        MixtureConfig({"web": -1})
    with pytest.raises(MeterworksError):
        allocate_sources(
            {"web": 10, "books": 10}, MixtureConfig({"web": 1, "books": 1e-30})
        )
