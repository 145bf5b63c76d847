"""Convert raw meter records to valid trips: timestamp parsing, cleaning, features and anomaly filtering.

All steps are narrow, row-level transformations, so they run in the scan stage and support batch and streaming.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.functions.csv_text import unless_missing
from meterworks.functions.features import duration_minutes, fare_per_mile, speed_mph
from meterworks.functions.numbers import finite_or_null
from meterworks.functions.times import is_weekend, parse_time
from meterworks.rules import DEFAULT_RULES, TripRules
from meterworks.schema import (
    DISTANCE,
    DROPOFF,
    FARE,
    FARE_PER_MILE,
    MINUTES,
    PICKUP,
    ROUTE,
    SPEED,
    TIMES,
    column,
    column_types,
    require_columns,
)


def prevent_filter_pushdown(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Make downstream filters reuse the given columns instead of recomputing them.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which would
    parse each timestamp three times. It does not push down filters on a generator's output.
    """
    other_cols = [column(name) for name in df.columns if name not in col_names]
    barrier_df = df.select(*other_cols, F.inline(F.array(F.struct(*col_names))))
    return barrier_df.select([column(name) for name in df.columns])


@cache
def _parse_time_column(name: str) -> Column:
    return parse_time(F.col(name))


def with_parsed_timestamps(
    records_df: DataFrame, col_names: Sequence[str] = TIMES
) -> DataFrame:
    """Parse any time columns that are still strings into timestamps. Unparseable values become null."""
    require_columns(records_df, col_names)
    dtypes = column_types(records_df)
    return records_df.withColumns(
        {
            name: _parse_time_column(name) if dtypes[name] == "string" else F.col(name)
            for name in col_names
        }
    )


def with_parsed_pickup(records_df: DataFrame) -> DataFrame:
    """Parse only the pickup timestamp, preventing downstream filters from parsing it again."""
    return prevent_filter_pushdown(
        with_parsed_timestamps(records_df, [PICKUP]), [PICKUP]
    )


def with_features(records_df: DataFrame) -> DataFrame:
    """Parse both timestamps and add the six trip features, without dropping rows or failing on bad values."""
    require_columns(records_df, [*TIMES, DISTANCE, FARE])
    pickup = F.col(PICKUP)
    parsed_df = with_parsed_timestamps(records_df).withColumn(
        MINUTES, duration_minutes(pickup, F.col(DROPOFF))
    )
    return prevent_filter_pushdown(parsed_df, [*TIMES, MINUTES]).withColumns(
        {
            SPEED: speed_mph(F.col(DISTANCE), F.col(MINUTES)),
            FARE_PER_MILE: fare_per_mile(F.col(FARE), F.col(DISTANCE)),
            "pickup_hour": F.hour(pickup),
            "pickup_day_of_week": F.weekday(pickup),
            "is_weekend": is_weekend(pickup),
        }
    )


def nullify_missing(df: DataFrame) -> DataFrame:
    """Normalize NaN, empty strings and missing-value tokens to null."""
    replacements = {}
    for name, dtype in df.dtypes:
        if dtype == "string":
            replacements[name] = unless_missing(column(name))
        elif dtype in ("double", "float"):
            replacements[name] = F.when(~F.isnan(column(name)), column(name))
    return df.withColumns(replacements)


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    return df.withColumns(
        {
            name: finite_or_null(column(name))
            for name, dtype in df.dtypes
            if dtype in ("double", "float")
        }
    )


def clean(records_df: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Keep records with a parseable pickup timestamp and with fare, distance and zones in range."""
    require_columns(records_df, [PICKUP, FARE, DISTANCE, *ROUTE])
    in_range_df = with_parsed_pickup(records_df.where(rules.ranges_ok()))
    return nullify_missing(in_range_df.where(F.col(PICKUP).isNotNull()))


def transform(cleaned_df: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Replace non-finite values with null, add features, and drop trips that are too short or too fast."""
    return with_features(nullify_non_finite(cleaned_df)).where(rules.plausible())


def valid_trips(records_df: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Return the records that pass every rule, with features added. Unvalidated columns are unchanged."""
    require_columns(records_df, [FARE, DISTANCE, *ROUTE])
    return with_features(records_df.where(rules.ranges_ok())).where(rules.plausible())


def with_validity_flag(
    records_df: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Add features and an ``is_valid`` flag indicating whether each record passes every rule."""
    is_valid = F.coalesce(rules.ranges_ok() & rules.plausible(), F.lit(False))
    return with_features(records_df).withColumn("is_valid", is_valid)


def with_rejection_reasons(
    records_df: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``reasons``, a comma-separated list of failed checks (empty if none). Input values are unchanged."""

    def fails(check: Column) -> Column:
        return ~F.coalesce(check, F.lit(False))

    violations = {
        "pickup": F.col(PICKUP).isNull(),
        "fare": fails(rules.fare_ok()),
        "distance": fails(rules.distance_ok()),
        "zones": fails(rules.zones_ok()),
        "dropoff": F.col(DROPOFF).isNull(),
        "duration": ~rules.duration_ok(),
        "speed": rules.duration_ok() & rules.distance_ok() & fails(rules.speed_ok()),
    }
    reasons = F.concat_ws(
        ",", *(F.when(condition, reason) for reason, condition in violations.items())
    )
    features_df = with_features(
        records_df.withColumns({f"_given_{name}": F.col(name) for name in TIMES})
    )
    original_cols = [
        (
            F.col(f"_given_{name.lower()}").alias(name)
            if name.lower() in TIMES
            else column(name)
        )
        for name in records_df.columns
    ]
    return features_df.select(*original_cols, reasons.alias("reasons"))


def explode_trip_endpoints(trips_df: DataFrame) -> DataFrame:
    """Explode each trip into a pickup row and a dropoff row, adding ``location_id``, ``time`` and ``is_pickup``."""

    def build_endpoint(zone_col: str, time_col: str) -> Column:
        is_pickup = F.lit(time_col == PICKUP).alias("is_pickup")
        return F.struct(
            F.col(zone_col).alias("location_id"),
            F.col(time_col).alias("time"),
            is_pickup,
        )

    return trips_df.select("*", F.inline(F.array(*map(build_endpoint, ROUTE, TIMES))))
