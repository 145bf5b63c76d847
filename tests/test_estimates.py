"""Tests comparing sketch-based estimates and stratified samples with exact results."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from meterworks.reports.estimates import (
    PERCENTILES,
    approx_distinct_routes,
    approx_measure_quantiles,
    sample_trips_stratified,
    stratified_sample,
)
from meterworks.schema import MEASURES
from meterworks.session import using_settings
from tests.builders import collect_sorted_rows
from tests.comparison import run_sql


@pytest.fixture(params=["medium_data", "awkward_data", "no_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_quantiles_are_observed_values_within_rank_error_bound(spark, data_dir):
    trips = run_sql(data_dir, "FROM {{valid_trips trips_raw}}")
    estimates = approx_measure_quantiles(spark, data_dir).collect()
    assert len(estimates) == (len(MEASURES) * len(PERCENTILES) if trips.num_rows else 0)
    for measure, percentile, count, estimate in estimates:
        values = trips[measure].to_numpy()
        assert count == len(values) and estimate in values
        assert (values < estimate).sum() <= (percentile / 100 + 0.001) * count + 1
        assert (values <= estimate).sum() >= (percentile / 100 - 0.001) * count - 1


def test_distinct_route_estimates_are_within_tolerance_for_each_period(spark, data_dir):
    exact_counts = run_sql(
        data_dir,
        """
        SELECT period, count(*) AS trips, count(DISTINCT (pulocationid, dolocationid)) AS routes
        FROM (
            SELECT *, unnest([strftime(pickup, '%Y-%m-%d'), strftime(pickup, '%Y-%m'), 'all']) AS period
            FROM {{valid_trips trips_raw}}
        )
        GROUP BY period ORDER BY period
        """,
    )
    assert collect_sorted_rows(approx_distinct_routes(spark, data_dir)) == [
        (row["period"], row["trips"], pytest.approx(row["routes"], rel=0.05, abs=2))
        for row in exact_counts.to_pylist()
    ]


def test_samples_one_percent_of_each_stratum(spark, data_dir):
    trips = run_sql(
        data_dir,
        "SELECT row_id, payment_type, is_weekend, fare_amount FROM {{valid_trips trips_raw}}",
    )
    population = {tuple(row.values()) for row in trips.to_pylist()}
    stratum_sizes = Counter(trip[1:3] for trip in population)
    sampled_rows = collect_sorted_rows(sample_trips_stratified(spark, data_dir))
    sample_sizes = Counter(row[1:3] for row in sampled_rows)
    assert len({row[:4] for row in sampled_rows} & population) == len(sampled_rows)
    assert sample_sizes == {
        stratum: -(-size // 100) for stratum, size in stratum_sizes.items()
    }
    assert all(
        row[4:]
        == (stratum_sizes[row[1:3]], stratum_sizes[row[1:3]] / sample_sizes[row[1:3]])
        for row in sampled_rows
    )


def test_sample_is_uniform_and_depends_on_seed_but_not_partitioning(spark):
    population_df = spark.range(10_000).select(
        F.col("id").alias("row_id"), F.lit("all").alias("stratum")
    )

    def sample_row_ids(df, seed):
        return {
            row.row_id
            for row in stratified_sample(
                df, ["stratum"], rate=0.07, seed=seed
            ).collect()
        }

    sampled_ids = sample_row_ids(population_df, 1)
    assert len(sampled_ids) == 700
    assert 300 < sum(row_id < 5_000 for row_id in sampled_ids) < 400
    with using_settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        assert sample_row_ids(population_df.repartition(5), 1) == sampled_ids
    assert len(sample_row_ids(population_df, 2) & sampled_ids) < 100


@pytest.mark.parametrize(("rate", "drawn"), [(1 / 3, 1_000), (1.0, 3_000), (1e-7, 1)])
def test_sample_size_is_exact_for_any_rate(spark, rate, drawn):
    assert (
        stratified_sample(spark.range(3_000).toDF("row_id"), [], rate).count() == drawn
    )
