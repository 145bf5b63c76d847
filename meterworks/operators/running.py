"""Skew-resistant ordered window functions.

A Spark window sends each group to one task, which fails when one zone, file or stuck terminal holds a
third of the rows. :func:`with_window_columns` gives the same results with balanced tasks:

1. Sample the data to find skewed groups and the boundaries that split them into similarly sized slices.
2. Evaluate the window function within each slice.
3. Aggregate each slice to one row to propagate sums, min/max and lag/lead values across slice boundaries.

The boundaries are literals in the query plan, so a retried task sees the same slices. They affect only
load balancing, never the result.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType

from meterworks.operators.lookup import (
    repartition_by_size,
    is_small,
    get_shuffle_partitions,
    estimate_num_partitions,
)
from meterworks.scratch import SizedFrame, stash
from meterworks.session import using_settings

_MAX_SLICES = 32_768
_SMALL_TABLE_SLICES = 64
_MIN_ROWS_PER_SLICE = 2_000
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 32
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed so that it can be evaluated per slice.

    ``within`` and ``summary`` take the name of the value column, and ``across`` takes the name of the
    per-slice aggregate column. ``merge`` combines a slice's local result with the value from other slices.
    """

    value: Column
    within: Callable[[str, WindowSpec], Column]
    summary: Callable[[str], Column]
    across: Callable[[str, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def _cumulative(
    value: Column, agg_func: Callable[[str], Column], merge: Callable[..., Column]
) -> SlicedWindowFunction:
    def agg_up_to(frame_end: int) -> Callable[[str, WindowSpec], Column]:
        return lambda name, window: agg_func(name).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    return SlicedWindowFunction(value, agg_up_to(0), agg_func, agg_up_to(-1), merge)


def running_sum(value: Column) -> SlicedWindowFunction:
    """Return the cumulative sum up to and including the current row. ``value`` must not be null."""
    return _cumulative(
        value, F.sum, lambda local_sum, offset: local_sum + F.coalesce(offset, F.lit(0))
    )


def running_min(value: Column) -> SlicedWindowFunction:
    return _cumulative(value, F.min, F.least)


def running_max(value: Column) -> SlicedWindowFunction:
    return _cumulative(value, F.max, F.greatest)


def position() -> SlicedWindowFunction:
    """Return the 1-based row number within the group as a 64-bit integer."""
    return running_sum(F.lit(1))


def group_sum(value: Column) -> SlicedWindowFunction:
    """Return the sum over the current row's entire group."""

    def unbounded_sum(name: str, window: WindowSpec) -> Column:
        return F.sum(name).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )

    return SlicedWindowFunction(
        value,
        unbounded_sum,
        F.sum,
        unbounded_sum,
        lambda local_sum, total: F.coalesce(total, local_sum),
    )


def _nearest_non_null(
    value: Column, offset_func: str, agg_func: Callable[[str], Column]
) -> SlicedWindowFunction:
    def find_nearest(name: str, window: WindowSpec) -> Column:
        return F.expr(f"{offset_func}({name}) IGNORE NULLS").over(window)

    return SlicedWindowFunction(value, find_nearest, agg_func, find_nearest, F.coalesce)


def _agg_by_position(
    agg_func: Callable[[str, Column], Column],
) -> Callable[[str], Column]:
    return lambda name: agg_func(name, F.when(F.col(name).isNotNull(), F.col("_place")))


def previous_non_null(value: Column, rising: bool = False) -> SlicedWindowFunction:
    """Return the previous non-null value. Set ``rising`` for a cheaper plan if values increase in sort order."""
    return _nearest_non_null(
        value, "lag", F.max if rising else _agg_by_position(F.max_by)
    )


def next_non_null(value: Column, rising: bool = False) -> SlicedWindowFunction:
    """Return the next non-null value. Set ``rising`` for a cheaper plan if values increase in sort order."""
    return _nearest_non_null(
        value, "lead", F.min if rising else _agg_by_position(F.min_by)
    )


def with_window_columns(
    table: SizedFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *steps: Mapping[str, SlicedWindowFunction],
) -> DataFrame:
    """Add window columns, partitioned by ``keys`` and sorted by ``order`` ascending with nulls first.

    ``order`` must be unique within a group; without ``keys`` the whole table is one group. Later steps
    can reference columns from earlier ones without an extra shuffle. The table is scanned three times,
    so materialize it with ``stash`` first if it is expensive to compute.
    """
    group_hash = F.xxhash64(*keys) if keys else F.lit(0).cast("bigint")
    keyed_df = table.frame.withColumns(
        {"_group": group_hash, "_place": F.struct(group_hash.alias("_group"), *order)}
    )
    skewed_groups, boundaries = _sample_boundaries(keyed_df, table.rows)
    sliced_df = _with_slice_id(keyed_df, boundaries)
    # A window normalizes floating-point keys and ignores constant ones, so partitioning by either adds a shuffle.
    partition_cols = [*keys]
    if any(
        isinstance(field.dataType, (DoubleType, FloatType))
        for field in keyed_df.select(*keys).schema
    ):
        keys, partition_cols = [*keys, "_group"], ["_group"]
    if boundaries:
        partition_cols.append("_slice")
    partitioned_df = (
        repartition_by_size(SizedFrame(sliced_df, table.rows), partition_cols)
        if partition_cols
        else sliced_df
    )
    for step in steps:
        # Recomputing the hash from the keys lets Spark push the skewed-group filter below an earlier step's shuffle.
        sliced_df = partitioned_df = _apply_window_step(
            partitioned_df,
            sliced_df.withColumn("_group", group_hash),
            keys,
            order,
            step,
            skewed_groups,
        )
    return sliced_df.drop("_group", "_place", "_slice")


def with_row_number(
    table: SizedFrame, order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number, computed in one task for small tables and per slice otherwise."""
    if is_small(table):
        row_number = F.row_number().over(Window.orderBy(*order)).cast("bigint")
        return table.frame.withColumn(output_col, row_number)
    return with_window_columns(table, [], order, {output_col: position()})


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], n: int
) -> SizedFrame:
    """Materialize the top ``n`` rows per group, ranked from 1 in ``place``. Tasks prune rows before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    with using_settings(
        df.sparkSession, {"spark.sql.optimizer.windowGroupLimitThreshold": str(n)}
    ):
        return stash(df.withColumn("place", row_number).where(F.col("place") <= n))


def with_range_id(
    table: SizedFrame, order: Sequence[str], output_col: str
) -> DataFrame:
    """Split a table into similarly sized ranges and add a range ID that increases with ``order``.

    Unlike ``repartitionByRange``, this samples only the ``order`` columns and does not shuffle the table,
    so expensive transformations can go between it and the shuffle without being evaluated twice.
    """
    keyed_df = table.frame.withColumns({"_group": F.lit(0), "_place": F.struct(*order)})
    _, boundaries = _sample_boundaries(keyed_df, table.rows)
    return (
        _with_slice_id(keyed_df, boundaries)
        .drop("_group", "_place")
        .withColumnRenamed("_slice", output_col)
    )


def _sample_boundaries(
    keyed_df: DataFrame, row_count: int
) -> tuple[list[int], list[str]]:
    """Return the sorted hashes of the skewed groups and the sorted slice boundaries as JSON strings."""
    max_useful_slices = max(row_count // _MIN_ROWS_PER_SLICE, _SMALL_TABLE_SLICES)
    num_tasks = max(
        get_shuffle_partitions(keyed_df.sparkSession),
        estimate_num_partitions(SizedFrame(keyed_df, row_count)),
    )
    num_slices = min(_SLICES_PER_TASK * num_tasks, max_useful_slices, _MAX_SLICES)
    fraction = min(1.0, num_slices * _SAMPLES_PER_SLICE / max(row_count, 1))
    group_window = Window.partitionBy("_group")
    ranked_df = (
        keyed_df.select("_group", "_place")
        .sample(fraction, seed=0)
        .withColumns(
            {
                "rank": F.row_number().over(group_window.orderBy("_place")),
                "size": F.count("*").over(group_window),
            }
        )
    )
    # Groups smaller than two slices fit in one task and are not split.
    is_boundary = (F.col("size") >= 2 * _SAMPLES_PER_SLICE) & (
        F.col("rank") % _SAMPLES_PER_SLICE == 0
    )
    boundaries_df = ranked_df.where(is_boundary).orderBy("_place").limit(_MAX_SLICES)
    boundary_rows = boundaries_df.select(
        "_group", F.to_json("_place", _JSON_OPTIONS)
    ).collect()
    return sorted({group_hash for group_hash, _ in boundary_rows}), [
        boundary for _, boundary in boundary_rows
    ]


def _with_slice_id(keyed_df: DataFrame, boundaries: Sequence[str]) -> DataFrame:
    """Add ``_slice``, the number of boundaries before each row, using a binary search with one step per projection."""
    # Parsed boundaries have nullable fields. Casting the sort key once avoids a cast in every comparison.
    sort_key_type = keyed_df.schema["_place"].dataType.toNullable()
    sliced_df = keyed_df.withColumns(
        {"_slice": F.lit(0), "_place": F.col("_place").cast(sort_key_type)}
    )
    for level in reversed(range(len(boundaries).bit_length())):
        stride = 2**level
        pivots_json = F.lit(f"[{','.join(boundaries[stride - 1 :: 2 * stride])}]")
        pivot = F.get(
            F.from_json(pivots_json, ArrayType(sort_key_type), _JSON_OPTIONS),
            F.col("_slice"),
        )
        sliced_df = sliced_df.withColumn(
            "_slice",
            F.col("_slice") * 2 + F.when(F.col("_place") > pivot, 1).otherwise(0),
        )
    return sliced_df


def _apply_window_step(
    partitioned_df: DataFrame,
    sliced_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    step: Mapping[str, SlicedWindowFunction],
    skewed_groups: Sequence[int],
) -> DataFrame:
    """Apply one step to ``partitioned_df``. Slice aggregates use ``sliced_df``, the same rows in any partitioning."""
    slice_keys = [*keys, "_slice"]
    value_cols = {f"_value_{name}": function.value for name, function in step.items()}
    values_df = sliced_df.withColumns(value_cols)
    slice_window = Window.partitionBy(slice_keys).orderBy(*order)
    partial_df = (
        partitioned_df.withColumns(value_cols)
        .withColumns(
            {
                name: function.within(f"_value_{name}", slice_window)
                for name, function in step.items()
            }
        )
        .drop(*value_cols)
    )
    if not skewed_groups:
        return partial_df

    slice_aggs_df = (
        values_df.where(
            f"_group IN ({', '.join(f'{group_hash}L' for group_hash in skewed_groups)})"
        )
        .groupBy(slice_keys)
        .agg(
            *(
                function.summary(f"_value_{name}").alias(name)
                for name, function in step.items()
            )
        )
    )
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    carryover_df = slice_aggs_df.select(
        *(F.col(key).alias(f"_carried_{key}") for key in slice_keys),
        *(
            function.across(name, group_window).alias(f"_carried_{name}")
            for name, function in step.items()
        ),
    )
    # Safe to broadcast: only slices of skewed groups have a row, so there are at most 2 * _MAX_SLICES rows.
    join_condition = [
        F.col(key).eqNullSafe(F.col(f"_carried_{key}")) for key in slice_keys
    ]
    return (
        partial_df.join(F.broadcast(carryover_df), join_condition, "left")
        .withColumns(
            {
                name: function.merge(F.col(name), F.col(f"_carried_{name}"))
                for name, function in step.items()
            }
        )
        .drop(*carryover_df.columns)
    )
