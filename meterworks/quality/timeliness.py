"""Timeliness checks: feed gaps and late-arriving records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterworks.functions.times import seconds_between, time_bucket_start
from meterworks.operators.running import with_window_columns, running_max
from meterworks.operators.trips import with_parsed_pickup
from meterworks.rules import FEED_YEAR
from meterworks.schema import PICKUP, ROW_ID
from meterworks.scratch import stash
from meterworks.sources.tables import read_table, read_valid_trips

# Inclusive upper bound of each lateness band, in seconds.
LATENESS_BANDS = {"in_order": 0, "hour": 3_600, "day": 86_400, "week": 604_800}


def find_pickup_gaps(
    records: DataFrame, later_records: DataFrame, year: int = FEED_YEAR
) -> DataFrame:
    """Find gaps of over an hour between pickups, and count the later records that fall inside each.

    Such a gap cannot fit within one clock hour, so only each hour's first and last pickup are needed. A year
    has at most 8,784 hours, which bounds the size of both the unpartitioned window and the broadcast below.
    """

    def select_pickups(df: DataFrame) -> DataFrame:
        in_year = with_parsed_pickup(df).where(F.year(PICKUP) == year)
        return in_year.select(PICKUP, time_bucket_start(F.col(PICKUP)).alias("hour"))

    hourly = (
        select_pickups(records)
        .groupBy("hour")
        .agg(F.min(PICKUP).alias("gap_end"), F.max(PICKUP).alias("last"))
    )
    start, end = F.col("gap_start"), F.col("gap_end")
    intervals = hourly.select(
        F.lag("last").over(Window.orderBy("hour")).alias("gap_start"), end
    )
    gaps = stash(intervals.where(seconds_between(start, end) > 3_600)).frame

    hours_spanned = (
        seconds_between(time_bucket_start(start), time_bucket_start(end)) / 3_600
    ).cast("int")
    gap_hours = gaps.select(
        "*", F.explode(F.sequence(F.lit(0), hours_spanned)).alias("offset")
    ).select(
        start,
        end,
        (time_bucket_start(start) + F.make_dt_interval(hours=F.col("offset"))).alias(
            "hour"
        ),
    )
    late_counts = (
        select_pickups(later_records)
        .join(F.broadcast(gap_hours), "hour")
        .where((F.col(PICKUP) > start) & (F.col(PICKUP) < end))
        .groupBy(start)
        .count()
    )
    return gaps.join(late_counts, "gap_start", "left").select(
        start,
        end,
        (seconds_between(start, end) / 60.0).alias("gap_minutes"),
        F.coalesce("count", F.lit(0)).alias("late_records"),
    )


def count_by_lateness_band(trips: DataFrame, year: int = FEED_YEAR) -> DataFrame:
    """Count trips per lateness band, measuring lateness against the running maximum pickup time in source order."""
    arrivals = stash(trips.where(F.year(PICKUP) == year).select(ROW_ID, PICKUP))
    with_latest = with_window_columns(
        arrivals, [], [ROW_ID], {"latest": running_max(F.col(PICKUP))}
    )
    lateness = F.col("late_seconds")
    band = F.coalesce(
        *(F.when(lateness <= limit, name) for name, limit in LATENESS_BANDS.items()),
        F.lit("more"),
    )
    return (
        with_latest.select(
            seconds_between(F.col(PICKUP), F.col("latest")).alias("late_seconds")
        )
        .groupBy(band.alias("band"))
        .agg(
            F.count("*").alias("trips"),
            F.try_divide(F.count("*"), F.lit(arrivals.rows)).alias("share"),
            F.max(lateness).alias("max_late_seconds"),
        )
    )


def find_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List gaps of over an hour in the delivery, each with its count of late-arriving records."""
    return find_pickup_gaps(
        read_table(spark, data_dir, "trips_raw"),
        read_table(spark, data_dir, "trips_next"),
    )


def measure_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per lateness band, to help decide when daily metrics can be treated as final."""
    return count_by_lateness_band(read_valid_trips(spark, data_dir))
