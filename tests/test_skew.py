"""Tests for the operators that mitigate data skew."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from meterworks.operators import running
from meterworks.operators.lookup import SMALL_TABLE_CONF_KEY, join_lookup
from meterworks.operators.percentiles import exact_percentiles
from meterworks.scratch import SizedFrame
from tests.builders import collect_sorted_rows, table


@pytest.fixture
def large(spark):
    """Return a session with broadcast joins and AQE partition coalescing disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set(SMALL_TABLE_CONF_KEY, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def get_max_partition_share(df, count_col):
    partition_sizes = [
        row[1]
        for row in df.groupBy(F.spark_partition_id()).agg(F.count(count_col)).collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def create_skewed_df(session, num_rows=40_000):
    session.conf.set("spark.sql.shuffle.partitions", "16")
    key = F.when(F.col("id") % 5 == 0, F.col("id") % 1_000).alias("key")
    return session.range(num_rows).select(key, F.col("id").alias("row_id"))


@pytest.mark.parametrize("keys", [["key"], []])
def test_window_columns_match_native_window_functions(spark, keys):
    rng, num_rows = random.Random(0), 3_000
    timestamps = [
        None,
        *(
            datetime(2018, 3, 11, 2) + timedelta(microseconds=offset)
            for offset in range(5)
        ),
    ]
    df = table(
        spark,
        key=rng.choices(
            [None, math.nan, 0.0, -0.0, *map(float, range(1, 9))],
            [30, 20, 9, 9, *[1] * 8],
            k=num_rows,
        ),
        time=[ts and str(ts) for ts in rng.choices(timestamps, k=num_rows)],
        row_id=rng.sample(range(2**60, 2**60 + num_rows), num_rows),
        amount=rng.choices(range(-9, 10), k=num_rows),
        rare=rng.choices([None, 1, 2, 3], [300, 1, 1, 1], k=num_rows),
    ).withColumn("time", F.col("time").cast("timestamp_ntz"))
    amount_col = F.col("amount")
    sparse_col = F.col("rare")
    first_pass = {
        "place": running.position(),
        "balance": running.running_sum(amount_col),
        "total": running.group_sum(amount_col),
        "highest": running.running_max(sparse_col),
        "before": running.previous_non_null(sparse_col),
        "after": running.next_non_null(sparse_col),
    }
    actual_df = running.with_window_columns(
        SizedFrame(df, num_rows),
        keys,
        ["time", "row_id"],
        first_pass,
        {"low": running.running_min(F.col("balance"))},
    )

    window = Window.partitionBy(*keys).orderBy("time", "row_id")
    expected_df = df.withColumns(
        {
            "place": F.row_number().over(window),
            "balance": F.sum(amount_col).over(window),
            "total": F.sum(amount_col).over(Window.partitionBy(*keys)),
            "highest": F.max(sparse_col).over(window),
            "before": F.last(sparse_col, True).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "after": F.first(sparse_col, True).over(
                window.rowsBetween(1, Window.unboundedFollowing)
            ),
        }
    ).withColumn("low", F.min("balance").over(window))
    assert actual_df.columns == expected_df.columns
    assert collect_sorted_rows(actual_df.drop("key")) == collect_sorted_rows(
        expected_df.drop("key")
    )


def test_skewed_window_group_is_spread_across_partitions(large):
    skewed_df = create_skewed_df(large).withColumn(
        "time", F.expr("TIMESTAMP_NTZ '2018-01-05 08:00:00.123456'")
    )
    ranked_df = running.with_window_columns(
        SizedFrame(skewed_df, 40_000),
        ["key"],
        ["time", "row_id"],
        {"at": running.position()},
    )
    assert get_max_partition_share(ranked_df, "at") < 0.2


def test_skewed_join_key_is_spread_across_partitions(large):
    skewed_df = create_skewed_df(large)
    joined_df = join_lookup(
        skewed_df, SizedFrame(skewed_df.groupBy("key").count(), 201), ["key"]
    )
    assert get_max_partition_share(joined_df, "count") < 0.3


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("inner", [(1, None, "none"), (2, 7, "seven"), (3, 7, "seven")]),
        ("left", [(1, None, "none"), (2, 7, "seven"), (3, 7, "seven"), (4, 8, None)]),
        ("left_semi", [(1, None), (2, 7), (3, 7)]),
        ("left_anti", [(4, 8)]),
    ],
)
def test_broadcast_and_salted_joins_return_same_rows(spark, large, how, expected):
    for session in (spark, large):
        df = table(session, row_id=[1, 2, 3, 4], key=[None, 7, 7, 8])
        lookup_df = table(session, key=[None, 7, 9], name=["none", "seven", "nine"])
        int_key_lookup_df = lookup_df.withColumn("key", F.col("key").cast("int"))
        assert (
            collect_sorted_rows(
                join_lookup(df, SizedFrame(int_key_lookup_df, 3), ["key"], how)
            )
            == expected
        )


def test_exact_percentiles_use_nearest_rank(spark):
    rng = random.Random(0)
    keys = rng.choices([None, 1, 2, 3], [500, 100, 10, 1], k=4_000)
    values = [rng.choice([5.0, rng.random() * 10]) for _ in keys]
    groups = defaultdict(list)
    for key, value in zip(keys, values):
        groups[key].append(value)

    actual_df = exact_percentiles(
        table(spark, key=keys, value=values),
        ["key"],
        "value",
        {"a": 1, "b": 30, "c": 100},
    )
    assert {key: stats for key, *stats in actual_df.collect()} == {
        key: [
            len(group),
            *(
                sorted(group)[-(-percentile * len(group) // 100) - 1]
                for percentile in (1, 30, 100)
            ),
        ]
        for key, group in groups.items()
    }
