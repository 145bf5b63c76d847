"""Streaming load jobs. Writes are keyed by batch ID, so replaying a micro-batch is idempotent."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from meterworks.operators.trips import valid_trips, with_rejection_reasons
from meterworks.plans.corrections import TripStore
from meterworks.plans.increments import IncrementalStar
from meterworks.rules import (
    DEFAULT_ROW_BOUNDS,
    DEFAULT_RULES,
    RowCountBounds,
    TripRules,
)
from meterworks.schema import CORE, FARE, FEATURES, ROW_ID
from meterworks.scratch import new_scratch_path
from meterworks.session import ROCKSDB_STATE_SETTINGS, using_settings
from meterworks.sinks.batches import BatchTable
from meterworks.sources.exports import ExportFolder, rejection_reason
from meterworks.sources.tables import read_table
from meterworks.streaming.runner import (
    for_each_batch,
    replay_exports,
    replay_records,
    store_updates,
)

log = logging.getLogger(__name__)


def load_exports(
    lines: DataFrame,
    folder: str,
    rules: TripRules = DEFAULT_RULES,
    row_bounds: RowCountBounds = DEFAULT_ROW_BOUNDS,
) -> DataStreamWriter:
    """Append valid trips from accepted exports to ``<folder>/trips``, and log each file in ``load_log``.

    Files without an ID are numbered per batch, so the join key between the two tables is ``(batch, file_id)``.
    """

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        trips, load_log = (
            BatchTable(batch_df.sparkSession, f"{folder}/{name}")
            for name in ("trips", "load_log")
        )
        exports = ExportFolder(batch_df)
        reason = rejection_reason(row_bounds)
        trips.add(
            batch_id, valid_trips(exports.records(of_files=reason.isNull()), rules)
        )
        load_stats = (
            trips.read([batch_id])
            .groupBy("file_id")
            .agg(F.count("*").alias("loaded_trips"), F.sum(FARE).alias("fare_total"))
        )
        status = F.coalesce(reason, F.lit("loaded")).alias("status")
        files = exports.files.select("file_id", "path", status, "data_rows")
        load_log.add(batch_id, files.join(load_stats, "file_id", "left").fillna(0))

    return for_each_batch(lines, folder, load_batch)


def clean_records(
    records: DataFrame, folder: str, rules: TripRules = DEFAULT_RULES
) -> DataStreamWriter:
    """Append valid trips with their features to ``<folder>/trips``, and all other records to ``quarantine``."""

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        trips, quarantine = (
            BatchTable(batch_df.sparkSession, f"{folder}/{name}")
            for name in ("trips", "quarantine")
        )
        valid_df = valid_trips(batch_df, rules).select(ROW_ID, *CORE, *FEATURES)
        rejected_df = with_rejection_reasons(batch_df, rules).where(
            F.col("reasons") != ""
        )
        # A replayed batch writes nothing, so report the row counts from its original write.
        valid_count = trips.add(batch_id, valid_df) or trips.read([batch_id]).count()
        rejected_count = (
            quarantine.add(batch_id, rejected_df) or quarantine.read([batch_id]).count()
        )
        log.info(
            "batch %d: read %d rows and removed %d",
            batch_id,
            valid_count + rejected_count,
            rejected_count,
        )

    return for_each_batch(records, folder, load_batch)


def grow_star(
    records: DataFrame, folder: str, rules: TripRules = DEFAULT_RULES
) -> DataStreamWriter:
    """Load each batch as a delivery into the :class:`IncrementalStar` in ``folder``."""
    star = IncrementalStar(records.sparkSession, folder)
    return for_each_batch(
        records,
        folder,
        lambda batch_df, batch_id: star.add(batch_id, valid_trips(batch_df, rules)),
    )


def apply_corrections(corrections: DataFrame, folder: str) -> DataStreamWriter:
    """Merge each batch into the :class:`TripStore` in ``folder``. No other writer may merge into that store."""
    return for_each_batch(
        corrections, folder, TripStore(corrections.sparkSession, folder).merge
    )


def pass_on_once(
    records: DataFrame, folder: str, rules: TripRules = DEFAULT_RULES
) -> DataStreamWriter:
    """Deduplicate valid trips, appending each to ``<folder>/trips`` in the batch where it first appears.

    Uses an aggregation to avoid skew: ``dropDuplicates`` would send all duplicates from a stuck terminal
    to one task. The state has one row per trip, so start the stream with ``ROCKSDB_STATE_SETTINGS``.
    """
    # In a stream, current_timestamp() is the batch time, which is checkpointed with the offsets and stable on replay.
    timestamped_df = valid_trips(records, rules).withColumn(
        "seen", F.current_timestamp()
    )
    trips = timestamped_df.groupBy(*CORE).agg(
        (F.min("seen") == F.max("seen")).alias("is_new")
    )
    new_trips = trips.where("is_new").drop("is_new")
    return store_updates(
        new_trips, folder, BatchTable(records.sparkSession, f"{folder}/trips")
    )


def stream_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each export exactly once as it arrives in a landing folder, and return the load log."""
    folder = new_scratch_path(spark, "export-stream")
    replay_exports(
        read_table(spark, data_dir, "feed_lines"),
        lambda lines: load_exports(lines, folder),
    )
    return BatchTable(spark, f"{folder}/load_log").read().drop("batch", "path")


def stream_clean_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split a stream into valid trips and quarantined records across restarts, and return the valid trips."""
    folder = new_scratch_path(spark, "clean-stream")
    replay_records(
        read_table(spark, data_dir, "trips_raw"),
        ROW_ID,
        lambda records: clean_records(records, folder),
    )
    return BatchTable(spark, f"{folder}/trips").read().drop("batch")


def stream_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema incrementally with stable keys, and return the fact rows."""
    folder = new_scratch_path(spark, "star-stream")
    records = read_table(spark, data_dir, "trips_raw").select(ROW_ID, *CORE)
    replay_records(records, ROW_ID, lambda stream: grow_star(stream, folder))
    return IncrementalStar(spark, folder).read().resolve().drop("delivery")


def stream_apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a stream of possibly out-of-order corrections into the stored trips, and return the trips."""
    folder = new_scratch_path(spark, "correction-stream")
    store = TripStore(spark, folder)
    store.create(read_table(spark, data_dir, "trips_raw"))
    corrections = read_table(spark, data_dir, "trip_corrections")
    replay_records(
        corrections, "change_id", lambda stream: apply_corrections(stream, folder)
    )
    return store.trips().select(ROW_ID, *CORE, "change_id")


def stream_dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of both deliveries, keeping the first occurrence of each trip."""
    folder = new_scratch_path(spark, "dedupe-stream")
    raw_df, next_df = (
        read_table(spark, data_dir, name).select(ROW_ID, *CORE)
        for name in ("trips_raw", "trips_next")
    )
    with using_settings(spark, ROCKSDB_STATE_SETTINGS):
        replay_records(
            raw_df.union(next_df), ROW_ID, lambda stream: pass_on_once(stream, folder)
        )
    return BatchTable(spark, f"{folder}/trips").read().drop("batch")
