"""Merge back-office corrections into the stored trips and track their version history.

Corrections can be duplicated or arrive out of order. For each trip, the one with the latest
``changed_at`` takes precedence (nulls sort first), with ties broken by the highest ``change_id``.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.operators.running import next_non_null, with_window_columns, position
from meterworks.operators.trips import valid_trips
from meterworks.schema import CORE, DISTANCE, FARE, PAYMENT, ROW_ID, column
from meterworks.scratch import SizedFrame, new_scratch_path, stash
from meterworks.sinks.batches import KeyedTable
from meterworks.sinks.files import store
from meterworks.sources.tables import read_table

log = logging.getLogger(__name__)

_CORRECTION_ORDER = ("changed_at", "change_id")


@dataclass(frozen=True)
class MergeCounts:
    inserted: int
    updated: int
    deleted: int


def _is_void() -> Column:
    return (F.col("change_kind") == "void").alias("is_void")


def get_latest_corrections(corrections_df: DataFrame) -> DataFrame:
    """Return the latest correction per ``row_id`` as the struct ``new``, using map-side partial aggregation."""
    latest = F.max_by(
        F.struct(*CORE, *_CORRECTION_ORDER, _is_void()), F.struct(*_CORRECTION_ORDER)
    )
    return corrections_df.groupBy(ROW_ID).agg(latest.alias("new"))


class TripStore:
    """Raw trip records keyed by ``row_id``, each with its latest correction applied.

    Voided trips are kept as tombstones so that an older, late-arriving correction cannot restore them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, [ROW_ID])

    def create(self, records_df: DataFrame) -> None:
        initial_metadata = {
            "changed_at": F.lit(None).cast("timestamp_ntz"),
            "change_id": F.lit(None).cast("bigint"),
            "is_void": F.lit(False),
            "was_delivered": F.lit(True),
            "was_present": F.lit(False),
        }
        self._table.create(records_df.withColumns(initial_metadata))

    def merge(
        self, corrections_df: DataFrame, version: int | None = None
    ) -> MergeCounts:
        """Merge corrections newer than the stored ones, committing them as ``version`` (default: the next one)."""
        version = self._table.version() + 1 if version is None else version
        latest = stash(get_latest_corrections(corrections_df))
        existing_df = self._table.read(
            of_keys=SizedFrame(latest.frame.select(ROW_ID), latest.rows)
        )

        # Struct comparison sorts nulls first, so any correction is newer than an uncorrected trip.
        is_newer = F.struct(*(f"new.{name}" for name in _CORRECTION_ORDER)) > F.struct(
            *_CORRECTION_ORDER
        )
        replacements = {
            "was_delivered": F.coalesce("was_delivered", F.lit(False)),
            "was_present": F.coalesce(~F.col("is_void"), F.lit(False)),
            **{
                name: F.col(f"new.{name}")
                for name in (*CORE, *_CORRECTION_ORDER, "is_void")
            },
        }
        changes_df = (
            latest.frame.join(existing_df, ROW_ID, "left")
            .where(is_newer)
            .withColumns(replacements)
        )
        self._table.add(
            version, changes_df.select([column(name) for name in existing_df.columns])
        )

        was_present = F.col("was_present")
        is_present = ~F.col("is_void")
        change_conditions = (
            ~was_present & is_present,
            was_present & is_present,
            was_present & ~is_present,
        )
        counts = MergeCounts(
            *self._table.changes(version)
            .agg(*map(F.count_if, change_conditions))
            .first()
        )
        log.info("version %d: %s", version, counts)
        return counts

    def before_and_after(self, version: int) -> DataFrame:
        """Return the before and after images of the records changed by a merge, excluding tombstones."""
        after_df = self._table.changes(version)
        before_df = self._table.read(
            version - 1, of_keys=SizedFrame(after_df.select(ROW_ID), after_df.count())
        )
        return before_df.unionByName(after_df).where(~F.col("is_void"))

    def trips(self) -> DataFrame:
        """Return the current, non-voided trips with ``change_id`` and ``origin`` (original, updated or inserted)."""
        origin = (
            F.when(F.col("change_id").isNull(), "original")
            .when(F.col("was_delivered"), "updated")
            .otherwise("inserted")
        )
        active_df = self._table.read().where(~F.col("is_void"))
        return active_df.withColumn("origin", origin).drop(
            "is_void", "was_delivered", "was_present"
        )


def build_version_history(
    records_df: DataFrame, corrections_df: DataFrame
) -> DataFrame:
    """Build an SCD Type 2 history of corrected trips: the original record, then one row per distinct correction."""
    tracked_cols = (FARE, DISTANCE, PAYMENT)
    changes_df = corrections_df.select(
        ROW_ID, *_CORRECTION_ORDER, _is_void(), *tracked_cols
    ).distinct()
    originals_df = records_df.join(
        corrections_df.select(ROW_ID).distinct(), ROW_ID, "left_semi"
    )
    originals_df = originals_df.select(
        ROW_ID, F.lit(False).alias("is_void"), *tracked_cols
    )
    # Original records have a null changed_at and change_id, so they sort before every correction.
    versions = stash(changes_df.unionByName(originals_df, allowMissingColumns=True))
    history_df = with_window_columns(
        versions,
        [ROW_ID],
        _CORRECTION_ORDER,
        {"version_no": position(), "successor": next_non_null(F.struct("changed_at"))},
    )
    return history_df.select(
        ROW_ID,
        "version_no",
        "change_id",
        F.col("changed_at").alias("valid_from"),
        F.col("successor.changed_at").alias("valid_to"),
        F.col("successor").isNull().alias("is_current"),
        "is_void",
        *(F.when(~F.col("is_void"), F.col(name)).alias(name) for name in tracked_cols),
    )


def merge_trip_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge back-office corrections into the raw trips and return the resulting valid trips."""
    trip_store = TripStore(spark, new_scratch_path(spark, "trip-store"))
    trip_store.create(read_table(spark, data_dir, "trips_raw"))
    trip_store.merge(read_table(spark, data_dir, "trip_corrections"))
    return valid_trips(trip_store.trips()).select(ROW_ID, *CORE, "change_id", "origin")


def trip_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the version history of each corrected trip to support point-in-time audits."""
    records_df, corrections_df = (
        read_table(spark, data_dir, name) for name in ("trips_raw", "trip_corrections")
    )
    return store(
        build_version_history(records_df, corrections_df),
        new_scratch_path(spark, "trip-history"),
    )
