"""Incremental loads whose cost scales with the size of the delivery, not the data already stored."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.operators.star import (
    ATTRIBUTES,
    DIMENSIONS,
    FACT_COLUMNS,
    FACT_TABLE,
    Dimension,
    StarSchema,
    get_first_occurrences,
    assign_surrogate_keys,
    with_dimension_keys,
)
from meterworks.operators.trips import clean, transform
from meterworks.schema import FARE, PICKUP, ROW_ID
from meterworks.scratch import SizedFrame, new_scratch_path
from meterworks.sinks.batches import BatchTable
from meterworks.sinks.files import write_table
from meterworks.sources.tables import read_table, read_valid_trips

log = logging.getLogger(__name__)

_RUN_BITS = 16
_SALTS_PER_DATE = 16


@dataclass(frozen=True)
class IncrementalStar:
    """A persisted star schema loaded one numbered delivery at a time. Surrogate keys never change once assigned.

    ``order`` lists the columns that order trips within a delivery. They are retained in the fact table.
    """

    spark: SparkSession
    path: str
    order: Sequence[str] = (ROW_ID,)

    def has(self, delivery: int) -> bool:
        return self._table(FACT_TABLE).has(delivery)

    def add(self, delivery: int, trips: DataFrame) -> bool:
        """Append a delivery's new dimension members, then its facts. Return False if it was already loaded."""
        if self.has(delivery):
            log.info("delivery %d is already loaded", delivery)
            return False
        occurrences = get_first_occurrences(trips, order=self.order)
        members = {
            dimension: self._extend(dimension, delivery, occurrences)
            for dimension in DIMENSIONS
        }
        facts = with_dimension_keys(trips, members, self.order[-1]).select(
            *self.order, *FACT_COLUMNS
        )
        rows_added = self._table(FACT_TABLE).add(delivery, facts)
        log.info("delivery %d added %d facts", delivery, rows_added)
        return True

    def read(self) -> StarSchema:
        """Read the current star schema. Facts include a ``delivery`` column."""
        facts = self._table(FACT_TABLE).read()
        return StarSchema(*map(self._members, DIMENSIONS), facts)

    def _extend(
        self, dimension: Dimension, delivery: int, occurrences: SizedFrame
    ) -> SizedFrame:
        """Insert new members and return the full dimension."""
        existing = self._members(dimension)
        existing = SizedFrame(existing, existing.count())
        new_members = assign_surrogate_keys(
            occurrences, dimension, existing
        ).frame.drop("trips")
        if new_members.isEmpty():
            return existing
        rows_added = self._table(dimension.table).add(delivery, new_members)
        return SizedFrame(self._members(dimension), existing.rows + rows_added)

    def _members(self, dimension: Dimension) -> DataFrame:
        table = self._table(dimension.table)
        deliveries = table.batches()
        empty = dimension.empty(self.spark)
        return (
            table.read(deliveries, empty.schema).drop("delivery")
            if deliveries
            else empty
        )

    def _table(self, name: str) -> BatchTable:
        return BatchTable(self.spark, f"{self.path}/{name}", "delivery")


def append_to_date_partitions(trips: DataFrame, path: str, delivery: int) -> DataFrame:
    """Write a delivery's trips partitioned by pickup date and return the full table.

    Each date is subpartitioned by delivery, so late-arriving trips are appended without rewriting
    existing data, and reloading a delivery overwrites only its own files.
    """
    dated = trips.withColumns(
        {"pickup_date": F.col(PICKUP).cast("date"), "delivery": F.lit(delivery)}
    )
    # Source order is chronological, so salting by large row ID ranges keeps a small date in one file
    # and spreads a large one across tasks. Rebalancing splits any partition that is still too large.
    salted = dated.withColumn(
        "salt", F.pmod(F.hash(F.shiftright(ROW_ID, _RUN_BITS)), F.lit(_SALTS_PER_DATE))
    )
    rows_added = write_table(
        salted.hint("rebalance", "pickup_date", "salt").drop("salt"),
        path,
        mode="overwrite",
        partition_by=["pickup_date", "delivery"],
        partitionOverwriteMode="dynamic",
    )
    log.info("delivery %d filed %d trips", delivery, rows_added)
    return trips.sparkSession.read.schema(dated.schema).parquet(path)


def summarize_date_partitions(trips: DataFrame, delivery: int) -> DataFrame:
    """Summarize each pickup date partition and the given delivery's contribution to it."""
    added = F.col("added_trips")
    state = (
        F.when(added == 0, "untouched")
        .when(added == F.col("trips"), "new")
        .otherwise("extended")
    )
    return (
        trips.groupBy("pickup_date")
        .agg(
            F.count("*").alias("trips"),
            F.count_if(F.col("delivery") == delivery).alias("added_trips"),
            F.sum(FARE).alias("fare_total"),
        )
        .withColumn("date_state", state)
    )


def append_delivery_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Idempotently append the next delivery to the star schema, preserving existing surrogate keys."""
    star = IncrementalStar(spark, new_scratch_path(spark, "growing-star"))
    star.add(1, read_valid_trips(spark, data_dir))
    next_trips = read_valid_trips(spark, data_dir, "trips_next")
    star.add(2, next_trips)
    star.add(2, next_trips)
    return (
        star.read()
        .resolve()
        .select("delivery", ROW_ID, "time_id", "payment_id", *ATTRIBUTES, FARE)
    )


def backfill_late_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the next delivery by pickup date, including late-arriving trips, and report which partitions changed."""
    path = new_scratch_path(spark, "trips-by-date")
    for delivery, table in ((1, "trips_raw"), (2, "trips_next"), (2, "trips_next")):
        trips = append_to_date_partitions(
            transform(clean(read_table(spark, data_dir, table))), path, delivery
        )
    return summarize_date_partitions(trips, delivery=2)
