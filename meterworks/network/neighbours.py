"""Matching trips that are close in time. Both jobs use a sweep line over events to avoid a self-join."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.functions.times import microseconds, seconds_between
from meterworks.operators.running import (
    next_non_null,
    with_window_columns,
    previous_non_null,
    running_sum,
)
from meterworks.operators.trips import explode_trip_endpoints
from meterworks.schema import DESTINATION, PICKUP, ROUTE, ROW_ID, TIMES
from meterworks.scratch import SizedFrame, stash
from meterworks.sources.tables import read_valid_trips


def find_next_pickups(trips: DataFrame) -> DataFrame:
    """For each trip, return the first pickup in its dropoff zone at or after its dropoff, and the wait time."""
    materialized = stash(trips.select(ROW_ID, *ROUTE, *TIMES))
    events = SizedFrame(
        explode_trip_endpoints(materialized.frame).drop(*ROUTE, *TIMES),
        2 * materialized.rows,
    )
    next_pickup = next_non_null(
        F.when(F.col("is_pickup"), F.struct("time", ROW_ID)), rising=True
    )
    # Dropoffs sort before pickups with the same timestamp, so the wait can be zero.
    windowed = with_window_columns(
        events, ["location_id"], ["time", "is_pickup", ROW_ID], {"next": next_pickup}
    )
    return windowed.where(~F.col("is_pickup")).select(
        ROW_ID,
        F.col("location_id").alias(DESTINATION),
        F.col(f"next.{ROW_ID}").alias("next_row_id"),
        seconds_between(F.col("time"), F.col("next.time")).alias("wait_seconds"),
    )


def find_pooling_candidates(trips: DataFrame, within_seconds: int = 300) -> DataFrame:
    """For each trip, count the others on its route starting within ``within_seconds``, with the gap to the nearest.

    Each trip emits three events on its route: window start, pickup and window end. Matching is symmetric,
    so a trip's matches are the other windows open at its pickup. Trips without a match are omitted.
    """
    side, time = F.col("side"), F.col("time")
    materialized = stash(
        trips.select(ROW_ID, *ROUTE, microseconds(F.col(PICKUP)).alias("time"))
    )
    events = materialized.frame.withColumn("side", F.explode(F.lit([-1, 0, 1])))
    events = events.withColumn(
        "time", time + side.cast("bigint") * within_seconds * 1_000_000
    )
    pickup_time = F.when(side == 0, time)
    window_cols = {
        "open_windows": running_sum(-side),
        "before": previous_non_null(pickup_time, rising=True),
        "after": next_non_null(pickup_time, rising=True),
    }
    windowed = with_window_columns(
        SizedFrame(events, 3 * materialized.rows),
        ROUTE,
        ["time", "side", ROW_ID],
        window_cols,
    )
    nearest_seconds = F.least(time - F.col("before"), F.col("after") - time) / 1e6
    return windowed.where((side == 0) & (F.col("open_windows") > 1)).select(
        ROW_ID,
        *ROUTE,
        (F.col("open_windows") - 1).alias("partners"),
        nearest_seconds.alias("nearest_seconds"),
    )


def wait_for_next_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long a cab would wait for the next pickup if it stayed in its dropoff zone."""
    return find_next_pickups(read_valid_trips(spark, data_dir))


def count_shareable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each trip's pooling candidates: other trips on the same route that started within five minutes."""
    return find_pooling_candidates(read_valid_trips(spark, data_dir))
