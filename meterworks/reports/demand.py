"""Reports on taxi demand by time and zone."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterworks.functions.times import start_of_day, time_bucket_start
from meterworks.operators.running import next_non_null, with_window_columns, running_sum
from meterworks.operators.trips import explode_trip_endpoints
from meterworks.rules import FEED_YEAR
from meterworks.schema import FARE, ORIGIN, PICKUP
from meterworks.scratch import stash
from meterworks.sources.tables import read_valid_trips


def weekly_demand_grid(trips: DataFrame) -> DataFrame:
    """Return all 168 hours of the week with trip count, trips per date, mean fare and rank within the weekday."""
    grid_keys = ["pickup_day_of_week", "pickup_hour"]
    date = F.col(PICKUP).cast("date").alias("date")
    hourly_totals = trips.groupBy(date, *grid_keys).agg(
        F.count("*").alias("trips"), F.sum(FARE).alias("fares")
    )
    is_first_hour = F.col("pickup_hour") == F.min("pickup_hour").over(
        Window.partitionBy("date")
    )
    empty_grid = trips.sparkSession.range(0, 7 * 24, numPartitions=1).select(
        (F.col("id") / 24).cast("int").alias(grid_keys[0]),
        (F.col("id") % 24).cast("int").alias(grid_keys[1]),
        F.lit(0).alias("trips"),
    )
    grid = (
        hourly_totals.withColumn("opens_date", is_first_hour)
        .unionByName(empty_grid, allowMissingColumns=True)
        .groupBy(grid_keys)
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("fares").alias("fares"),
            F.count_if("opens_date").alias("opened"),
        )
    )
    weekday_window = Window.partitionBy("pickup_day_of_week")
    date_count = F.sum("opened").over(weekday_window)
    return grid.select(
        *grid_keys,
        "trips",
        date_count.alias("dates"),
        F.try_divide("trips", date_count).alias("trips_per_date"),
        F.try_divide("fares", "trips").alias("mean_fare"),
        F.rank().over(weekday_window.orderBy(F.desc("trips"))).alias("hour_rank"),
    )


def hourly_balance(trips: DataFrame) -> DataFrame:
    """Compute pickups, dropoffs, net cab inflow and its daily running total per zone and hour."""
    hourly_counts = (
        explode_trip_endpoints(trips)
        .groupBy("location_id", time_bucket_start(F.col("time")).alias("hour_start"))
        .agg(
            F.count_if("is_pickup").alias("pickups"),
            F.count_if(~F.col("is_pickup")).alias("dropoffs"),
        )
    )
    net_cabs = F.col("dropoffs") - F.col("pickups")
    day_window = Window.partitionBy(
        "location_id", F.col("hour_start").cast("date")
    ).orderBy("hour_start")
    return hourly_counts.withColumns(
        {"net_cabs": net_cabs, "day_net_cabs": F.sum(net_cabs).over(day_window)}
    )


def find_demand_spikes(
    trips: DataFrame,
    weeks: int = 4,
    factor: int = 3,
    min_trips: int = 5,
    year: int = FEED_YEAR,
) -> DataFrame:
    """Return zone hours with over ``factor`` times the mean pickups for that weekday and hour in the prior weeks."""
    hourly_counts = stash(
        trips.where(F.year(PICKUP) == year)
        .groupBy(ORIGIN, time_bucket_start(F.col(PICKUP)).alias("hour_start"))
        .agg(F.count("*").alias("trips"))
    ).frame
    day = F.unix_date(F.col("hour_start").cast("date"))
    first_day = hourly_counts.agg(F.min(day)).scalar()
    same_hour_window = Window.partitionBy(
        ORIGIN, F.weekday("hour_start"), F.hour("hour_start")
    ).orderBy(day)
    lookback_count = F.coalesce(
        F.sum("trips").over(same_hour_window.rangeBetween(-7 * weeks, -7)), F.lit(0)
    )
    trip_count = F.col("trips")
    return (
        hourly_counts.withColumn("baseline", lookback_count / weeks)
        .where(
            (day >= first_day + 7 * weeks)
            & (trip_count >= min_trips)
            & (trip_count > factor * F.col("baseline"))
        )
        .withColumn("ratio", F.try_divide(trip_count, "baseline"))
    )


def daily_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Compute each date's active trip count, its peak concurrency, and the time the peak is first reached.

    A running sum over starts and ends gives the concurrency between consecutive events. Only those
    intervals are split at midnight, so a trip that lasts for years costs no more than any other.
    """
    time = F.col("time")
    event_counts = stash(
        explode_trip_endpoints(trips)
        .groupBy(time)
        .agg(
            F.count_if("is_pickup").alias("starts"),
            F.count_if(~F.col("is_pickup")).alias("ends"),
        )
    )
    window_cols = {
        "level": running_sum(F.col("starts") - F.col("ends")),
        "until": next_non_null(time, rising=True),
    }
    intervals = with_window_columns(event_counts, [], ["time"], window_cols).where(
        F.col("level") > 0
    )

    first_date = time.cast("date")
    last_date = (F.col("until") - F.expr("INTERVAL '0.000001' SECOND")).cast("date")
    daily_intervals = (
        intervals.withColumn(
            "days_after",
            F.explode(F.sequence(F.lit(0), F.datediff(last_date, first_date))),
        )
        .withColumn("service_date", F.date_add(first_date, "days_after"))
        .withColumn("since", F.greatest(time, start_of_day(F.col("service_date"))))
    )
    # A date's active trips are those in progress at midnight plus those that start later that day.
    new_trips = F.when(
        F.col("since") == start_of_day(F.col("service_date")), F.col("level")
    ).otherwise(F.col("starts"))
    return daily_intervals.groupBy("service_date").agg(
        F.sum(new_trips).alias("active_trips"),
        F.max("level").alias("peak_trips"),
        F.min_by("since", F.struct(-F.col("level"), "since")).alias("peak_at"),
    )


def demand_by_hour_and_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly demand for a typical week, ranking each day's busiest hours, for shift planning."""
    return weekly_demand_grid(read_valid_trips(spark, data_dir))


def zone_hourly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each zone's net cab inflow per hour and over the day, to show where to send empty cabs."""
    return hourly_balance(read_valid_trips(spark, data_dir))


def zone_demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hours in which a zone's pickups exceeded three times its trailing four-week baseline."""
    return find_demand_spikes(read_valid_trips(spark, data_dir))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's peak number of concurrent trips, a lower bound on the fleet size."""
    return daily_peak_concurrency(read_valid_trips(spark, data_dir))
