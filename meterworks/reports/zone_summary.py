"""A materialized summary of trips and fares per day and zone, refreshed incrementally from corrections.

A maximum fare or distinct destination count cannot be adjusted when a trip is removed. Each group affected by a
correction is therefore recomputed from its stored trips, and no other group is computed or written.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.operators.lookup import join_lookup
from meterworks.operators.trips import valid_trips
from meterworks.plans.corrections import TripStore
from meterworks.rules import DEFAULT_RULES, FEED_YEAR, TripRules
from meterworks.schema import CORE, DESTINATION, FARE, ORIGIN, PICKUP, ROW_ID
from meterworks.scratch import new_scratch_path, stash
from meterworks.sinks.batches import KeyedTable
from meterworks.sources.tables import read_table

_GROUP_KEYS = ["pickup_date", ORIGIN]


class DailyZoneSummary:
    """Trip and summary tables stored under ``path``. Each refresh creates a new version of both."""

    def __init__(
        self, spark: SparkSession, path: str, rules: TripRules = DEFAULT_RULES
    ):
        self._rules = rules
        self._trips = TripStore(spark, f"{path}/trips")
        self._summary = KeyedTable(spark, f"{path}/summary", _GROUP_KEYS)

    def create(self, records: DataFrame) -> None:
        self._trips.create(records)
        self._summary.create(_summarise(self._dated(self._trips.trips())))

    def refresh(self, corrections: DataFrame) -> int:
        """Apply corrections and return the number of recomputed groups. An interrupted refresh must be rerun."""
        version = self._summary.version() + 1
        self._trips.merge(corrections, version)
        affected = stash(
            self._dated(self._trips.before_and_after(version))
            .select(_GROUP_KEYS)
            .distinct()
        )
        # The rules bound the number of zones collected. Filtering on them avoids parsing other trips' timestamps.
        zones = [zone for zone, in affected.frame.select(ORIGIN).distinct().collect()]
        candidate_trips = self._dated(
            self._trips.trips().where(F.col(ORIGIN).isin(zones))
        )
        recomputed = stash(
            _summarise(join_lookup(candidate_trips, affected, _GROUP_KEYS, "left_semi"))
        ).frame
        return self._summary.add(
            version,
            recomputed,
            removed=affected.frame.join(recomputed, _GROUP_KEYS, "left_anti"),
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest summary, or the summary as of ``version``. Version 0 precedes the first refresh."""
        return self._summary.read(version)

    def _dated(self, records: DataFrame) -> DataFrame:
        return valid_trips(records, self._rules).withColumn(
            "pickup_date", F.col(PICKUP).cast("date")
        )


def _summarise(trips: DataFrame) -> DataFrame:
    return trips.groupBy(_GROUP_KEYS).agg(
        F.count("*").alias("trips"),
        F.sum(FARE).alias("fare_total"),
        F.max(FARE).alias("max_fare"),
        F.count_distinct(DESTINATION).alias("destinations"),
    )


def refresh_daily_zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the daily zone summary with two batches of corrections and return all three versions."""
    summary = DailyZoneSummary(spark, new_scratch_path(spark, "zone-summary"))
    summary.create(read_table(spark, data_dir, "trips_raw").select(ROW_ID, *CORE))
    corrections = read_table(spark, data_dir, "trip_corrections")
    is_before_cutoff = (
        F.col("changed_at").cast("date") < date(FEED_YEAR, 3, 1)
    ).eqNullSafe(True)
    summary.refresh(corrections.where(is_before_cutoff))
    summary.refresh(corrections.where(~is_before_cutoff))
    snapshots = (
        summary.read(version).select(F.lit(version).alias("refresh_no"), "*")
        for version in range(3)
    )
    return reduce(DataFrame.unionByName, snapshots)
