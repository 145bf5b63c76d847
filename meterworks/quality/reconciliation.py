"""Integrity checks for a published star schema, and reconciliation against the valid source records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.errors import IntegrityError
from meterworks.operators.star import (
    DIM_PAYMENT,
    DIM_TIME,
    Dimension,
    StarSchema,
    build_star,
)
from meterworks.operators.trips import valid_trips, with_validity_flag
from meterworks.plans.load import publish_star, read_star
from meterworks.rules import DEFAULT_RULES, TripRules
from meterworks.schema import FARE, PAYMENT
from meterworks.scratch import new_scratch_path, stash
from meterworks.sinks.files import TableFolder
from meterworks.sources.tables import read_table

# Floating-point sums of the same fares vary slightly with the order of addition.
_RELATIVE_TOLERANCE = 1e-9


def _find_dimension_violations(
    star: StarSchema, dimension: Dimension, fact_totals: DataFrame
) -> DataFrame:
    """Return one ``fault`` row per integrity check that the dimension fails, or no rows if all pass."""
    key = F.col(dimension.key)
    members = star.members(dimension).select(
        key, F.struct(*dimension.attributes).alias("member")
    )
    combined = members.unionByName(fact_totals.select(key), allowMissingColumns=True)
    is_member = F.col("member").isNotNull()
    key_stats = combined.groupBy(key).agg(
        F.count("member").alias("members"),
        F.count_if(~is_member).alias("uses"),
        F.max("member").alias("member"),
    )
    member_count = F.sum("members")
    checks = {
        "has a member twice": F.count_distinct("member") < F.count("member"),
        "is not numbered 1..n": (F.count(F.when(is_member, key)) != member_count)
        | (F.min(F.when(is_member, key)) != 1)
        | (F.max(F.when(is_member, key)) != member_count),
        "lacks a member that facts refer to": F.count_if(~is_member) > 0,
        "has a member that no fact uses": F.count_if(F.col("uses") == 0) > 0,
    }
    violations = F.array(
        *(
            F.when(failed, f"{dimension.table} {message}")
            for message, failed in checks.items()
        )
    )
    return key_stats.agg(violations.alias("faults")).select(
        F.explode(F.array_compact("faults")).alias("fault")
    )


def reconcile(
    records: DataFrame, star: StarSchema, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Return source and star schema control totals per payment code; raise ``IntegrityError`` if a check fails."""
    fact_totals = stash(
        star.fact_trips.groupBy(DIM_TIME.key, DIM_PAYMENT.key).agg(
            F.count("*").alias("loaded_rows"), F.sum(FARE).alias("loaded_fare")
        )
    ).frame
    is_valid = F.col("is_valid")
    source = with_validity_flag(records, rules).select(
        PAYMENT,
        F.lit(1).alias("source_rows"),
        (~is_valid).cast("int").alias("dropped_rows"),
        F.when(is_valid, F.col(FARE)).alias("valid_fare"),
    )
    metric_cols = [
        "source_rows",
        "dropped_rows",
        "valid_fare",
        "loaded_rows",
        "loaded_fare",
    ]
    totals = stash(
        source.unionByName(
            star.resolve(fact_totals).select(PAYMENT, *metric_cols[3:]),
            allowMissingColumns=True,
        )
        .unionByName(star.dim_payment, allowMissingColumns=True)
        .groupBy(PAYMENT)
        .agg(
            *(F.sum(name).alias(name) for name in metric_cols),
            (F.count(DIM_PAYMENT.key) > 0).alias("in_dimension"),
        )
        .fillna(0, metric_cols)
    ).frame

    rows_differ = F.col("source_rows") != F.col("dropped_rows") + F.col("loaded_rows")
    fares_differ = F.abs(
        F.col("loaded_fare") - F.col("valid_fare")
    ) > _RELATIVE_TOLERANCE * F.col("valid_fare")
    mismatch = totals.where(rows_differ | fares_differ).limit(1)
    violations = (
        _find_dimension_violations(star, DIM_TIME, fact_totals)
        .union(_find_dimension_violations(star, DIM_PAYMENT, fact_totals))
        .union(
            mismatch.select(
                F.concat(F.lit("control totals differ: "), F.to_json(F.struct("*")))
            )
        )
    )
    if violation_rows := violations.collect():
        raise IntegrityError("; ".join(row.fault for row in violation_rows))
    return totals


def reconcile_star_with_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema and reconcile it with the source, failing on missing, duplicated or orphaned trips."""
    records = read_table(spark, data_dir, "trips_raw")
    target = TableFolder(spark, new_scratch_path(spark, "star"))
    publish_star(build_star(valid_trips(records)), target)
    return reconcile(records, read_star(target))
