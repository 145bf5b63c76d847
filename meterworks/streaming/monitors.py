"""Streaming demand and speed aggregates that are updated as late trips arrive.

The state has one row per zone or district and time window, so it grows with the time range rather than
the number of trips. Trips from a busy zone are partially aggregated before the shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from meterworks.functions.times import seconds_between, time_bucket_start
from meterworks.operators.lookup import join_lookup, get_shuffle_partitions
from meterworks.operators.trips import valid_trips
from meterworks.operators.zones import with_district
from meterworks.rules import DEFAULT_RULES, TripRules
from meterworks.schema import (
    CORE,
    DROPOFF,
    FARE,
    ORIGIN,
    PASSENGERS,
    PICKUP,
    ROW_ID,
    SPEED,
)
from meterworks.scratch import SizedFrame, new_scratch_path, stash
from meterworks.session import using_settings
from meterworks.sinks.batches import KeyedTable
from meterworks.sources.tables import read_table
from meterworks.streaming.runner import (
    Job,
    for_each_batch,
    replay_records,
    store_updates,
)

DEMAND_KEYS = (ORIGIN, "window_start")
SPEED_KEYS = ("district", "window_start")
PERIOD_KEYS = (ORIGIN, "first_pickup")


def track_hourly_demand(
    records: DataFrame, folder: str, rules: TripRules = DEFAULT_RULES
) -> DataStreamWriter:
    """Maintain hourly trip, fare and passenger totals per pickup zone in the :class:`KeyedTable` in ``folder``."""
    hourly_demand = (
        valid_trips(records, rules)
        .groupBy(ORIGIN, time_bucket_start(F.col(PICKUP)).alias("window_start"))
        .agg(
            F.count("*").alias("trips"),
            F.sum(FARE).alias("fare_total"),
            F.sum(F.coalesce(PASSENGERS, F.lit(0))).alias("passengers"),
        )
    )
    return store_updates(
        hourly_demand, folder, KeyedTable(records.sparkSession, folder, DEMAND_KEYS)
    )


def track_district_speed(
    records: DataFrame,
    zones: DataFrame,
    folder: str,
    slow_mph: float = 6.0,
    rules: TripRules = DEFAULT_RULES,
) -> DataStreamWriter:
    """Maintain the mean speed per pickup district over one-hour dropoff windows that slide every 15 minutes."""
    district_speeds = (
        with_district(valid_trips(records, rules), zones, ORIGIN, "district", rules)
        .groupBy("district", F.window(DROPOFF, "60 minutes", "15 minutes"))
        .agg(
            F.count("*").alias("trips"),
            F.avg(SPEED).alias("mean_speed_mph"),
            F.count_if(F.col(SPEED) < slow_mph).alias("slow_trips"),
        )
        .withColumn("window", F.col("window.start"))
        .withColumnRenamed("window", "window_start")
    )
    return store_updates(
        district_speeds, folder, KeyedTable(records.sparkSession, folder, SPEED_KEYS)
    )


def track_busy_periods(
    records: DataFrame,
    folder: str,
    gap_minutes: int = 15,
    rules: TripRules = DEFAULT_RULES,
) -> DataStreamWriter:
    """Sessionize each zone's pickups into the :class:`KeyedTable` in ``folder``, allowing gaps up to ``gap_minutes``.

    Time buckets are as long as the gap, so all pickups in a bucket belong to one session and a batch only
    needs to be aggregated by bucket. The buckets are then merged with adjacent stored sessions. Only those
    sessions are rewritten, and any superseded when a late trip bridges a gap are deleted in the same version.
    """
    period_table = KeyedTable(records.sparkSession, folder, PERIOD_KEYS)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if period_table.has(batch_id):
            return
        buckets = valid_trips(batch_df, rules).groupBy(
            ORIGIN, time_bucket_start(F.col(PICKUP), gap_minutes).alias("slot")
        )
        aggs = _session_aggregates(F.col(PICKUP), F.col(PICKUP), F.lit(1), F.col(FARE))
        sessions = stash(
            buckets.agg(*aggs, F.lit(True).alias("is_new")).drop("slot")
        ).frame
        if period_table.version():
            sessions = sessions.unionByName(
                _find_adjacent_sessions(
                    period_table.read(), sessions, gap_minutes, rules
                )
            )
        affected = stash(_with_period_start(sessions, gap_minutes)).frame

        aggs = _session_aggregates(
            *map(F.col, ("first_pickup", "last_pickup", "trips", "fare_total"))
        )
        superseded = affected.where(
            ~F.col("is_new") & (F.col("first_pickup") != F.col("period"))
        )
        period_table.add(
            batch_id,
            affected.groupBy(ORIGIN, "period").agg(*aggs).drop("period"),
            removed=superseded,
        )

    return for_each_batch(records, folder, merge_batch)


def _session_aggregates(
    first_pickup: Column, last_pickup: Column, trips: Column, fares: Column
) -> list[Column]:
    return [
        F.min(first_pickup).alias("first_pickup"),
        F.max(last_pickup).alias("last_pickup"),
        F.sum(trips).alias("trips"),
        F.sum(fares).alias("fare_total"),
    ]


def _find_adjacent_sessions(
    stored_df: DataFrame, buckets: DataFrame, gap_minutes: int, rules: TripRules
) -> DataFrame:
    """Return the stored sessions within ``gap_minutes`` of the time range covered by their zone's new buckets."""
    time_ranges = buckets.groupBy(ORIGIN).agg(
        F.min("first_pickup").alias("since"), F.max("last_pickup").alias("until")
    )
    gap_seconds = F.greatest(
        seconds_between(F.col("last_pickup"), F.col("since")),
        seconds_between(F.col("until"), F.col("first_pickup")),
    )
    joined_df = join_lookup(
        stored_df,
        SizedFrame(time_ranges, rules.zone_count),
        [ORIGIN],
        spread_by="first_pickup",
    )
    return joined_df.where(gap_seconds <= gap_minutes * 60).select(
        *stored_df.columns, F.lit(False).alias("is_new")
    )


def _with_period_start(sessions: DataFrame, gap_minutes: int) -> DataFrame:
    """Return the sessions that merge with a new bucket, with the merged session's start time as ``period``.

    Each zone has at most two rows per time bucket here, regardless of its trip count.
    """
    zone_window = Window.partitionBy(ORIGIN).orderBy("first_pickup", "is_new")
    previous_end = F.max("last_pickup").over(
        zone_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = (
        seconds_between(previous_end, F.col("first_pickup")) <= gap_minutes * 60
    )
    return (
        sessions.withColumn(
            "opening", F.when(is_within_gap, None).otherwise(F.col("first_pickup"))
        )
        .withColumn("period", F.max("opening").over(zone_window))
        .withColumn(
            "is_touched", F.bool_or("is_new").over(Window.partitionBy(ORIGIN, "period"))
        )
        .where("is_touched")
    )


def _replay_delivery(spark: SparkSession, data_dir: str, job: Job) -> None:
    # Every state partition is checkpointed on every batch, and state this small needs at most one partition per core.
    num_partitions = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    with using_settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
        replay_records(
            read_table(spark, data_dir, "trips_raw").select(ROW_ID, *CORE), ROW_ID, job
        )


def stream_zone_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each zone's hourly trips and fares on every batch, including late data, and return the final state."""
    folder = new_scratch_path(spark, "demand-stream")
    _replay_delivery(
        spark, data_dir, lambda records: track_hourly_demand(records, folder)
    )
    return KeyedTable(spark, folder, DEMAND_KEYS).read()


def stream_sliding_district_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each district's mean speed over one-hour windows sliding every 15 minutes, and return the final state."""
    folder = new_scratch_path(spark, "speed-stream")
    zones = read_table(spark, data_dir, "zones")
    _replay_delivery(
        spark, data_dir, lambda records: track_district_speed(records, zones, folder)
    )
    return KeyedTable(spark, folder, SPEED_KEYS).read()


def stream_zone_busy_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each zone's pickups with a maximum gap of 15 minutes, and return the sessions."""
    folder = new_scratch_path(spark, "busy-stream")
    _replay_delivery(
        spark, data_dir, lambda records: track_busy_periods(records, folder)
    )
    return KeyedTable(spark, folder, PERIOD_KEYS).read()
