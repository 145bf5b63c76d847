"""Publisher yield metrics: the share of each fleet's published rows that is usable."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.operators.trips import with_validity_flag
from meterworks.rules import (
    DEFAULT_ROW_BOUNDS,
    DEFAULT_RULES,
    RowCountBounds,
    TripRules,
)
from meterworks.schema import CORE
from meterworks.sources.exports import ExportLines, rejection_reason, typed_field
from meterworks.sources.tables import read_table


def compute_publisher_yields(
    files: DataFrame,
    lines: DataFrame,
    rules: TripRules = DEFAULT_RULES,
    bounds: RowCountBounds = DEFAULT_ROW_BOUNDS,
) -> DataFrame:
    """Count each publisher's files, rows, rejected files, loaded trips, and valid trips lost in rejected files."""
    exports = ExportLines(lines)
    records = exports.data_rows(CORE).select(
        "file_id", *(typed_field(name).alias(name) for name in CORE)
    )
    valid_counts = (
        with_validity_flag(records, rules)
        .groupBy("file_id")
        .agg(F.count_if("is_valid").alias("valid_trips"))
    )
    file_status = exports.files.select(
        "file_id", "data_rows", rejection_reason(bounds).isNull().alias("is_accepted")
    )
    is_accepted = F.col("is_accepted")
    trip_count = F.col("valid_trips")
    return (
        files.join(file_status.join(valid_counts, "file_id", "left"), "file_id", "full")
        .fillna({"data_rows": 0, "valid_trips": 0, "is_accepted": False})
        .groupBy("publisher")
        .agg(
            F.count("*").alias("files"),
            F.count_if(~is_accepted).alias("refused_files"),
            F.sum("data_rows").alias("data_rows"),
            F.sum(F.when(is_accepted, trip_count).otherwise(0)).alias("loaded_trips"),
            F.sum(F.when(~is_accepted, trip_count).otherwise(0)).alias("lost_trips"),
        )
        .withColumn("yield_share", F.try_divide("loaded_trips", "data_rows"))
    )


def score_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each fleet's exported rows loaded into the star schema, to prioritise follow-up."""
    return compute_publisher_yields(
        read_table(spark, data_dir, "feed_files"),
        read_table(spark, data_dir, "feed_lines"),
    )
