"""Fare quality checks: total mismatches, fare reversals, and per-route fare outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.functions.numbers import finite_or_null
from meterworks.operators.lookup import join_lookup
from meterworks.operators.percentiles import exact_percentiles
from meterworks.operators.running import with_window_columns, position
from meterworks.operators.trips import prevent_filter_pushdown, with_parsed_timestamps
from meterworks.rules import DEFAULT_RULES, TripRules
from meterworks.schema import (
    DISTANCE,
    FARE,
    FARE_PER_MILE,
    PAYMENT,
    ROUTE,
    ROW_ID,
    TIMES,
)
from meterworks.scratch import SizedFrame, stash
from meterworks.sources.tables import read_table, read_valid_trips


def find_total_mismatches(trips: DataFrame, tolerance: float = 0.015) -> DataFrame:
    """Return trips whose total is missing or differs from fare + extra + tip + tolls by more than ``tolerance``."""
    extra_amounts = [
        finite_or_null(F.col(name)) for name in ("extra", "tip_amount", "tolls_amount")
    ]
    expected = sum(
        (F.coalesce(amount, F.lit(0.0)) for amount in extra_amounts), start=F.col(FARE)
    )
    total = finite_or_null(F.col("total_amount"))
    finding = (
        F.when(total.isNull(), "no_total")
        .when(total - expected > tolerance, "overcharged")
        .when(expected - total > tolerance, "undercharged")
    )
    return trips.select(
        ROW_ID,
        finding.alias("finding"),
        total.alias("total_amount"),
        expected.alias("expected_total"),
        sum(amount.isNull().cast("int") for amount in extra_amounts).alias(
            "missing_amounts"
        ),
    ).where(F.col("finding").isNotNull())


def find_reversal_pairs(records: DataFrame) -> DataFrame:
    """Match each negative fare to the charge it reverses, if an unmatched charge remains.

    Records match on timestamps, zones, distance and absolute amount. Within each group, the k-th reversal
    is paired with the k-th charge, so duplicates from a stuck terminal join one-to-one, not many-to-many.
    """
    match_keys = [*TIMES, *ROUTE, DISTANCE, "amount"]

    def parse_transactions(df: DataFrame) -> DataFrame:
        parsed = prevent_filter_pushdown(with_parsed_timestamps(df), TIMES).dropna(
            subset=list(TIMES)
        )
        return parsed.select(
            ROW_ID, *match_keys, PAYMENT, (F.col(FARE) < 0).alias("is_reversal")
        )

    # Reversals are rare, so a semi join on the numeric keys drops nearly all charges before timestamp parsing.
    nonzero_fares = records.withColumn(
        "amount", F.abs(finite_or_null(F.col(FARE)))
    ).where(F.col("amount") > 0)
    numeric_keys = [*ROUTE, DISTANCE, "amount"]
    reversal_lookup = stash(
        nonzero_fares.where(F.col(FARE) < 0).select(numeric_keys).distinct()
    )
    candidates = stash(
        parse_transactions(
            join_lookup(nonzero_fares, reversal_lookup, numeric_keys, "left_semi")
        )
    )
    ranked = with_window_columns(
        candidates, [*match_keys, "is_reversal"], [ROW_ID], {"turn": position()}
    )

    join_key = F.struct(*match_keys, "turn").alias("pairing")
    reversals = ranked.where("is_reversal").select(
        join_key, F.col(ROW_ID).alias("reversal_row_id"), "amount"
    )
    charges = ranked.where(~F.col("is_reversal")).select(
        join_key,
        F.col(ROW_ID).alias("charge_row_id"),
        F.col(PAYMENT).alias("charge_payment_type"),
    )
    return reversals.join(charges, "pairing", "left").drop("pairing")


def find_fare_outliers(
    trips: DataFrame,
    factor: int = 3,
    min_trips: int = 5,
    rules: TripRules = DEFAULT_RULES,
) -> DataFrame:
    """Return trips whose fare per mile is above ``factor`` times the route median or below ``1 / factor`` of it."""
    trip_fares = stash(trips.select(ROW_ID, *ROUTE, FARE_PER_MILE)).frame
    route_medians = exact_percentiles(
        trip_fares, ROUTE, FARE_PER_MILE, {"route_median": 50}, "route_trips"
    )
    eligible_routes = SizedFrame(
        route_medians.where(F.col("route_trips") >= min_trips), rules.route_count
    )
    fare_per_mile = F.col(FARE_PER_MILE)
    median = F.col("route_median")
    direction = F.when(fare_per_mile > factor * median, "high").when(
        factor * fare_per_mile < median, "low"
    )
    return (
        join_lookup(trip_fares, eligible_routes, ROUTE)
        .select(
            ROW_ID,
            *ROUTE,
            fare_per_mile,
            median,
            "route_trips",
            direction.alias("direction")
        )
        .where(F.col("direction").isNotNull())
    )


def check_fare_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List valid trips whose total is missing or does not match the sum of its components."""
    return find_total_mismatches(read_valid_trips(spark, data_dir))


def match_fare_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the charge that each negative fare reverses. The star schema still counts those charges as revenue."""
    return find_reversal_pairs(read_table(spark, data_dir, "trips_raw"))


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List trips whose fare per mile is above three times the route median or below a third of it."""
    return find_fare_outliers(read_valid_trips(spark, data_dir))
