"""Names and types of the trip columns."""

from collections.abc import Iterable, Mapping
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.errors import MissingInputError

ROW_ID = "row_id"
PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
PASSENGERS = "passenger_count"
DISTANCE = "trip_distance"
ORIGIN = "pulocationid"
DESTINATION = "dolocationid"
PAYMENT = "payment_type"
FARE = "fare_amount"

MINUTES = "trip_duration_minutes"
SPEED = "speed_mph"
FARE_PER_MILE = "fare_per_mile"

TIMES = (PICKUP, DROPOFF)
ROUTE = (ORIGIN, DESTINATION)
MEASURES = (FARE, DISTANCE, MINUTES, SPEED, FARE_PER_MILE)

# The core columns identify a trip and are required in every export.
CORE_TYPES = {
    PICKUP: "timestamp_ntz",
    DROPOFF: "timestamp_ntz",
    PASSENGERS: "bigint",
    DISTANCE: "double",
    ORIGIN: "bigint",
    DESTINATION: "bigint",
    PAYMENT: "bigint",
    FARE: "double",
}
CORE = tuple(CORE_TYPES)

FEATURE_TYPES = {
    MINUTES: "double",
    SPEED: "double",
    FARE_PER_MILE: "double",
    "pickup_hour": "int",
    "pickup_day_of_week": "int",
    "is_weekend": "boolean",
}
FEATURES = tuple(FEATURE_TYPES)

# All columns with a declared type. Other columns pass through the stages as strings.
KNOWN_TYPES = {
    ROW_ID: "bigint",
    **CORE_TYPES,
    "vendorid": "bigint",
    "ratecodeid": "bigint",
    "extra": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "total_amount": "double",
    **FEATURE_TYPES,
}

# Sort key for records across exports: the source file, then the data row number within that file.
EXPORT_ORDER = ("file_id", "row_no")

# Payment codes.
CARD = 1
CASH = 2


@lru_cache(maxsize=1024)
def column(name: str) -> Column:
    """Return a quoted column reference, so the name may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def column_types(df: DataFrame) -> dict[str, str]:
    """Map column names to data types. Names are lowercased because casing varies between feeds."""
    return {name.lower(): dtype for name, dtype in df.dtypes}


def empty_table(spark: SparkSession, dtypes: Mapping[str, str]) -> DataFrame:
    return spark.range(0).select(
        [F.lit(None).cast(dtype).alias(name) for name, dtype in dtypes.items()]
    )


def require_columns(df: DataFrame, required_cols: Iterable[str]) -> None:
    """Fail fast if required columns are missing, listing all of them in one error."""
    dtypes = column_types(df)
    missing_cols = [name for name in required_cols if name.lower() not in dtypes]
    if missing_cols:
        raise MissingInputError(
            f"the input lacks the columns {', '.join(missing_cols)}"
        )
