"""Read Parquet tables from a data directory, each stored as ``<folder>/<name>.parquet``.

=================  ======================================================================
trips_raw          The main delivery of meter records; ``row_id`` is their source order.
trips_next         The next delivery, with the same columns.
trip_corrections   Back-office upserts and voids for ``trips_raw``.
feed_files         The CSV exports published by fleets: ID, URL, publisher and time.
feed_lines         An archive of those exports as ``(file_id, line_no, line_text)``.
zones              Name, district and service area of each zone.
=================  ======================================================================
"""

from pyspark.sql import DataFrame, SparkSession

from meterworks import folders
from meterworks.operators.trips import valid_trips


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    folders.require_exists(spark, path)
    return spark.read.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, f"{data_dir}/{name}.parquet")


def read_valid_trips(
    spark: SparkSession, data_dir: str, table_name: str = "trips_raw"
) -> DataFrame:
    """Read the trips that pass the default validation rules, with their derived features."""
    return valid_trips(read_table(spark, data_dir, table_name))
