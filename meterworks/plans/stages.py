"""The clean and transform stages, which write their output as CSV for the next stage."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks import folders
from meterworks.counting import RowCounter
from meterworks.operators.trips import clean, transform, with_features
from meterworks.rules import DEFAULT_RULES, TripRules
from meterworks.schema import DROPOFF, FEATURES, KNOWN_TYPES, PICKUP, ROW_ID
from meterworks.scratch import new_scratch_path
from meterworks.sinks.files import replace_csv
from meterworks.sources.stage_csv import read_stage_csv
from meterworks.sources.tables import read_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StageCounts:
    rows_removed: int
    rows_left: int


def run_clean_stage(
    records: DataFrame, output_path: str, rules: TripRules = DEFAULT_RULES
) -> StageCounts:
    """Overwrite the CSV files in ``output_path`` with the cleaned records."""
    counts = _run_stage(records, lambda df: clean(df, rules), output_path)
    log.info(
        "cleaning removed %d rows and left %d", counts.rows_removed, counts.rows_left
    )
    return counts


def run_transform_stage(
    cleaned: DataFrame, output_path: str, rules: TripRules = DEFAULT_RULES
) -> StageCounts:
    """Derive trip features, filter out anomalies and overwrite the CSV files in ``output_path``."""
    counts = _run_stage(cleaned, lambda df: transform(df, rules), output_path)
    log.info(
        "the anomaly filter removed %d rows and left %d",
        counts.rows_removed,
        counts.rows_left,
    )
    return counts


def _run_stage(
    df: DataFrame, stage_fn: Callable[[DataFrame], DataFrame], output_path: str
) -> StageCounts:
    """Apply ``stage_fn`` and write the result, counting input and output rows.

    Counting input rows during the write blocks predicate pushdown. That costs nothing for text, but Parquet
    benefits from pushdown and can be counted from metadata, so it is counted separately. A join of Parquet
    tables would be recomputed by a separate count, so it is counted during the write, like text.
    """
    if folders.is_read_from_parquet(df):
        rows_left = replace_csv(stage_fn(df), output_path)
        return StageCounts(df.count() - rows_left, rows_left)
    counter = RowCounter(df)
    rows_left = replace_csv(stage_fn(counter.frame), output_path)
    return StageCounts(counter.result(recount=df.count) - rows_left, rows_left)


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write records with a valid pickup time, fare, distance and zones to CSV, and read them back."""
    cleaned_path = new_scratch_path(spark, "clean")
    run_clean_stage(read_table(spark, data_dir, "trips_raw"), cleaned_path)
    return read_stage_csv(spark, cleaned_path, {**KNOWN_TYPES, DROPOFF: "string"})


def transform_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the clean and transform stages via CSV, and return valid trips with their features, ready to load."""
    cleaned_path = new_scratch_path(spark, "clean")
    transformed_path = new_scratch_path(spark, "transformed")
    run_clean_stage(read_table(spark, data_dir, "trips_raw"), cleaned_path)
    run_transform_stage(read_stage_csv(spark, cleaned_path), transformed_path)
    return read_stage_csv(spark, transformed_path)


def derive_features_unfiltered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for all records, valid or not, to inspect the durations the anomaly filter would drop."""
    enriched = with_features(read_table(spark, data_dir, "trips_raw"))
    return enriched.select(
        ROW_ID, *FEATURES, F.dayofmonth(PICKUP).alias("pickup_day_of_month")
    )
