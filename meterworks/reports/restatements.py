"""Reports that reconcile revenue in the star schema with the revenue actually earned."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.operators.lookup import join_lookup
from meterworks.operators.trips import valid_trips
from meterworks.plans.corrections import get_latest_corrections
from meterworks.rules import DEFAULT_RULES, TripRules
from meterworks.schema import CORE, FARE, PASSENGERS, PAYMENT, PICKUP, ROW_ID
from meterworks.scratch import SizedFrame, stash
from meterworks.sources.tables import read_table


def revenue_bridge(records: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Return loaded, duplicate, reversed and net trip counts and fares per pickup date.

    A reversal cancels one distinct trip with the same times, zones, distance and amount, if any remains.
    Reversals are deduplicated like any other record.
    """
    is_charge, fare = F.col("is_charge"), F.col(FARE)
    transactions = valid_trips(
        records.withColumns({"is_charge": fare > 0, FARE: F.abs(fare)}), rules
    )
    counts_by_amount = (
        transactions.groupBy(*CORE)
        .agg(
            F.count_if(is_charge).alias("charges"),
            F.count_if(~is_charge).alias("reversals"),
        )
        .groupBy([name for name in CORE if name not in (PASSENGERS, PAYMENT)])
        .agg(
            F.sum("charges").alias("charges"),
            F.count_if(F.col("charges") > 0).alias("trips"),
            F.count_if(F.col("reversals") > 0).alias("reversals"),
        )
    )
    reversed_trips = F.least("trips", "reversals")
    counts = {
        "loaded": F.col("charges"),
        "repeated": F.col("charges") - F.col("trips"),
        "reversed": reversed_trips,
        "net": F.col("trips") - reversed_trips,
    }
    return (
        counts_by_amount.where(F.col("charges") > 0)
        .groupBy(F.col(PICKUP).cast("date").alias("pickup_date"))
        .agg(
            *(F.sum(count).alias(f"{name}_trips") for name, count in counts.items()),
            *(
                F.sum(count * fare).alias(f"{name}_fare")
                for name, count in counts.items()
            ),
        )
    )


def correction_impact(
    records: DataFrame, corrections: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Return the counts and fares of valid trips that corrections remove and add, per affected pickup date.

    Only corrected records are parsed, so this previews a merge for a fraction of its cost.
    """
    latest = stash(get_latest_corrections(corrections))
    old_records = join_lookup(
        records,
        SizedFrame(latest.frame.select(ROW_ID), latest.rows),
        [ROW_ID],
        "left_semi",
    )
    new_records = latest.frame.select("new.*").where(~F.col("is_void"))
    versions = old_records.select(*CORE, F.lit(False).alias("is_new")).union(
        new_records.select(*CORE, F.lit(True))
    )
    is_new = F.col("is_new")

    def sum_fares_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(FARE)).otherwise(0.0))

    return (
        valid_trips(versions, rules)
        .groupBy(F.col(PICKUP).cast("date").alias("pickup_date"))
        .agg(
            F.count_if(~is_new).alias("trips_out"),
            F.count_if(is_new).alias("trips_in"),
            sum_fares_if(~is_new).alias("fare_out"),
            sum_fares_if(is_new).alias("fare_in"),
        )
    )


def bridge_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily loaded revenue to net revenue by subtracting duplicates and reversals."""
    return revenue_bridge(read_table(spark, data_dir, "trips_raw"))


def measure_correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which past days the corrections would restate, and by how much, before they are merged."""
    return correction_impact(
        read_table(spark, data_dir, "trips_raw"),
        read_table(spark, data_dir, "trip_corrections"),
    )
