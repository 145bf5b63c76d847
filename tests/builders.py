"""Builders for small test inputs."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from meterworks.operators.trips import valid_trips
from meterworks.schema import (
    CORE,
    DESTINATION,
    DISTANCE,
    DROPOFF,
    FARE,
    ORIGIN,
    PASSENGERS,
    PAYMENT,
    PICKUP,
)
from tests.awkward_data import RECORD_TYPES

HEADER = ",".join(CORE)


def record(
    pickup: str | datetime = "2018-01-05 08:00:00",
    seconds: float = 900,
    **changes: object
) -> dict:
    """Build a meter record with realistic defaults, overriding the fields given in ``changes``."""
    start = datetime.fromisoformat(str(pickup))
    times = {PICKUP: str(start), DROPOFF: str(start + timedelta(seconds=seconds))}
    return {
        **times,
        PASSENGERS: 1,
        DISTANCE: 1.0,
        ORIGIN: 10,
        DESTINATION: 20,
        PAYMENT: 1,
        FARE: 12.0,
        **changes,
    }


def records(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a DataFrame of raw records, with ``row_id`` starting at 1."""
    rows_with_ids = [
        {"row_id": row_id, **row} for row_id, row in enumerate(rows, start=1)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows_with_ids, pa.schema(RECORD_TYPES))
    )


def trips(spark: SparkSession, *rows: dict) -> DataFrame:
    return valid_trips(records(spark, *rows))


def table(spark: SparkSession, **columns: list) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))


def export_text(*rows: dict) -> str:
    lines = (
        ",".join("" if row[name] is None else str(row[name]) for name in CORE)
        for row in rows
    )
    return "\n".join([HEADER, *lines]) + "\n"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted in ascending order with nulls first."""
    rows = [tuple(row) for row in df.select(*columns or "*").collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of each data file under a folder, for detecting rewrites."""
    return {
        file: file.stat().st_mtime_ns
        for pattern in ("part-*", "file_id=*")
        for file in folder.rglob(pattern)
    }
