"""Rejected records: counts per rule, quarantine with reasons, vendor reject rates, and threshold sweeps."""

import logging
from collections.abc import Mapping, Sequence
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterworks.functions.times import seconds_between
from meterworks.operators.star import DIM_TIME, with_time_attributes
from meterworks.operators.trips import (
    with_features,
    with_rejection_reasons,
    with_validity_flag,
)
from meterworks.rules import DEFAULT_RULES, TripRules
from meterworks.schema import (
    CORE,
    DISTANCE,
    DROPOFF,
    FARE,
    PAYMENT,
    PICKUP,
    ROW_ID,
    SPEED,
)
from meterworks.scratch import new_scratch_path
from meterworks.sinks.files import replace_table
from meterworks.sources.tables import read_table

log = logging.getLogger(__name__)

CANDIDATE_LIMITS = {
    "max_fare": (100, 250, 500, 1000),
    "max_distance": (25, 50, 100, 200),
    "max_speed": (60, 80, 100),
    "min_seconds": (30, 60, 120),
}


def compute_run_counts(
    records: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Compute row counts for each of the six rules, applied in order, and the three star tables, in one scan."""
    has_required = (
        ~F.isnan(FARE)
        & ~F.isnan(DISTANCE)
        & F.col(FARE).isNotNull()
        & F.col(DISTANCE).isNotNull()
    )
    enriched = with_features(
        records.withColumn("is_complete", has_required & (F.col(PICKUP) != ""))
    )
    checks = {
        "required": F.col("is_complete"),
        "pickup": F.col(PICKUP).isNotNull(),
        "fare": rules.fare_ok(),
        "distance": rules.distance_ok(),
        "zones": rules.zones_ok(),
        "anomalies": rules.plausible(),
    }
    cumulative_pass_flags = [
        F.when(passed, 1).otherwise(0) for passed in accumulate(checks.values(), and_)
    ]
    group_counts = (
        with_time_attributes(enriched)
        .groupBy(
            sum(cumulative_pass_flags).alias("passed"), *DIM_TIME.attributes, PAYMENT
        )
        .count()
    )

    def count_after(num_steps: int) -> Column:
        return F.coalesce(
            F.sum(F.when(F.col("passed") >= num_steps, F.col("count"))), F.lit(0)
        )

    def count_members(*attributes: str) -> Column:
        return F.count_distinct(
            F.when(F.col("passed") == len(checks), F.struct(*attributes))
        )

    valid_count = count_after(len(checks))
    null_bigint = F.lit(None).cast("bigint")
    steps = [
        (name, count_after(i), count_after(i) - count_after(i + 1), count_after(i + 1))
        for i, name in enumerate(checks)
    ]
    steps += [
        ("dim_time", valid_count, null_bigint, count_members(*DIM_TIME.attributes)),
        ("dim_payment", valid_count, null_bigint, count_members(PAYMENT)),
        ("fact_trips", valid_count, null_bigint, valid_count),
    ]
    step_structs = (
        F.struct(
            F.lit(step_no).alias("step_no"),
            F.lit(name).alias("step_name"),
            rows_in.alias("rows_in"),
            rows_removed.alias("rows_removed"),
            rows_out.alias("rows_out"),
        )
        for step_no, (name, rows_in, rows_removed, rows_out) in enumerate(
            steps, start=1
        )
    )
    return group_counts.agg(F.array(*step_structs).alias("steps")).select(
        F.inline("steps")
    )


def split_by_validity(
    records: DataFrame, path: str, rules: TripRules = DEFAULT_RULES
) -> tuple[DataFrame, DataFrame]:
    """Write each record unchanged to exactly one of two partitions, and return ``(accepted, quarantined)``.

    The partitions, ``verdict=accepted`` and ``verdict=quarantined``, are written in one pass
    and committed together.
    """
    reasons = F.col("reasons")
    classified = with_rejection_reasons(records, rules).withColumns(
        {
            "first_reason": F.substring_index(reasons, ",", 1),
            "verdict": F.when(reasons == "", "accepted").otherwise("quarantined"),
        }
    )
    log.info(
        "sorted %d records into %s",
        replace_table(classified, path, partition_by=["verdict"]),
        path,
    )
    stored = records.sparkSession.read.schema(classified.schema).parquet(path)
    accepted = stored.where(F.col("verdict") == "accepted").drop(
        "verdict", "reasons", "first_reason"
    )
    return accepted, stored.where(F.col("verdict") == "quarantined").drop("verdict")


def sweep_thresholds(
    records: DataFrame,
    limits: Mapping[str, Sequence[int]] = CANDIDATE_LIMITS,
    rules: TripRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute kept and removed trip counts and the kept fare total for every combination of the four limits.

    Records are first bucketed by the strictest value of each limit that they meet. Only those few
    hundred buckets are then evaluated against the combinations.
    """
    seconds = seconds_between(F.col(PICKUP), F.col(DROPOFF))
    measures = {
        "max_fare": F.when(rules.zones_ok() & (F.col(FARE) > 0), F.col(FARE)),
        "max_distance": F.when(F.col(DISTANCE) > 0, F.col(DISTANCE)),
        "max_speed": F.col(SPEED),
        "min_seconds": F.col("seconds"),
    }

    def meets_limit(name: str, value: Column, limit: Column | int) -> Column:
        return value >= limit if name.startswith("min") else value <= limit

    def find_strictest_limit(name: str) -> Column:
        strictest_first = sorted(limits[name], reverse=name.startswith("min"))
        limits_met = (
            F.when(meets_limit(name, measures[name], limit), limit)
            for limit in strictest_first
        )
        return F.coalesce(*limits_met).alias(f"own_{name}")

    buckets = (
        with_features(records)
        .withColumn("seconds", seconds)
        .groupBy(*map(find_strictest_limit, measures))
        .agg(F.count("*").alias("trips"), F.sum(FARE).alias("fares"))
    )
    # An empty bucket keeps every combination in the result even when the input is empty.
    empty_bucket = records.sparkSession.range(1).toDF("trips")
    combined = buckets.unionByName(empty_bucket, allowMissingColumns=True)
    is_kept = F.lit(True)
    for name in measures:
        combined = combined.withColumn(name, F.explode(F.lit(list(limits[name]))))
        is_kept &= meets_limit(name, F.col(f"own_{name}"), F.col(name))
    kept_count = F.sum(F.when(is_kept, F.col("trips")).otherwise(0))
    return combined.groupBy(*measures).agg(
        kept_count.alias("kept_trips"),
        (F.sum("trips") - kept_count).alias("removed_trips"),
        F.sum(F.when(is_kept, F.col("fares")).otherwise(0.0)).alias("fare_total"),
    )


def vendor_reject_rates(
    records: DataFrame,
    rules: TripRules = DEFAULT_RULES,
    min_records: int = 10,
    alert_factor: int = 2,
) -> DataFrame:
    """Compute reject rates per vendor and pickup date, flagging those over ``alert_factor`` times the vendor rate."""
    daily_counts = (
        with_validity_flag(records, rules)
        .groupBy("vendorid", F.col(PICKUP).cast("date").alias("pickup_date"))
        .agg(
            F.count("*").alias("records"),
            F.count_if(~F.col("is_valid")).alias("rejected"),
        )
    )
    # Each window partition has one row per date, regardless of how many records the vendor sent.
    vendor_window = Window.partitionBy("vendorid")
    record_count = F.col("records")
    rejected = F.col("rejected")
    total_records = F.sum(record_count).over(vendor_window)
    total_rejected = F.sum(rejected).over(vendor_window)
    # Compare the rates by cross-multiplying as decimals, since the products can overflow 64 bits.
    dtype = "decimal(19,0)"
    is_elevated = (
        rejected.cast(dtype) * total_records
        > (total_rejected * alert_factor).cast(dtype) * record_count
    )
    return daily_counts.withColumns(
        {
            "reject_rate": rejected / record_count,
            "vendor_rate": total_rejected / total_records,
            "alert": F.col("pickup_date").isNotNull()
            & (record_count >= min_records)
            & is_elevated,
        }
    )


def audit_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track row counts from the raw delivery through each validation rule to the three star tables."""
    return compute_run_counts(read_table(spark, data_dir, "trips_raw"))


def quarantine_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rejected records unchanged, along with all their rejection reasons."""
    _, quarantined = split_by_validity(
        read_table(spark, data_dir, "trips_raw"), new_scratch_path(spark, "verdicts")
    )
    return quarantined.select(ROW_ID, "first_reason", "reasons", *CORE)


def sweep_rule_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate 144 combinations of limits at once, to show how stricter or looser rules affect trips and fares."""
    return sweep_thresholds(read_table(spark, data_dir, "trips_raw"))


def vendor_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily reject rates per vendor, flagging days above twice the vendor's overall rate."""
    return vendor_reject_rates(read_table(spark, data_dir, "trips_raw"))
