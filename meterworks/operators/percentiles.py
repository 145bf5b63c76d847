"""Exact and approximate percentiles per group, without collecting a group's values into one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.functions.numbers import ceil_fraction
from meterworks.operators.running import group_sum, with_window_columns, running_sum
from meterworks.scratch import stash

_PARTIAL_SKETCHES = 512


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    count_col: str = "trips",
) -> DataFrame:
    """Return each group's row count and the named percentiles of ``value_col``, which must be non-null.

    Uses the nearest-rank method: the p-th percentile of n values is at ascending position ``ceil(p * n / 100)``,
    with no interpolation. Equal values are counted before the shuffle, so only distinct values are sorted.
    """
    histogram = stash(df.groupBy(*keys, value_col).agg(F.count("*").alias("_times")))
    frequency = F.col("_times")
    cumulative = with_window_columns(
        histogram,
        keys,
        [value_col],
        {"_reached": running_sum(frequency), "_size": group_sum(frequency)},
    )
    percentile_exprs = [
        F.min(
            F.when(
                F.col("_reached") >= ceil_fraction(F.col("_size"), percent / 100),
                F.col(value_col),
            )
        ).alias(name)
        for name, percent in percentiles.items()
    ]
    return cumulative.groupBy(*keys).agg(
        F.sum(frequency).alias(count_col), *percentile_exprs
    )


def approx_quantiles_by_group(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    probabilities: list[float],
    size: int = 1_024,
) -> DataFrame:
    """Return each group's row count as ``trips`` and an array of quantiles per value column, in a single pass.

    Uses a KLL sketch: the quantiles are observed values, with a rank error below about ``3 / size``. Nulls are
    ignored. Sketches are merged in two stages, because one task could not merge those of a million others.
    """
    partial_sketches = (
        df.withColumn("_part", F.spark_partition_id() % _PARTIAL_SKETCHES)
        .groupBy(*keys, "_part")
        .agg(
            F.count("*").alias("trips"),
            *(F.kll_sketch_agg_double(name, size).alias(name) for name in value_cols),
        )
    )
    merged = partial_sketches.groupBy(*keys).agg(
        F.sum("trips").alias("trips"),
        *(F.kll_merge_agg_double(name, size).alias(name) for name in value_cols),
    )
    return merged.withColumns(
        {
            name: F.when(
                F.kll_sketch_get_n_double(name) > 0,
                F.kll_sketch_get_quantile_double(name, F.lit(probabilities)),
            )
            for name in value_cols
        }
    )
