"""Settlement: build a star schema that counts each completed, paid trip exactly once.

A trip, its duplicates and its reversals share a *booking key*: timestamps, zones, distance and absolute fare. One
shuffle on that key groups them, and only bookings with a reversal need a second window pass. Skewed keys, such as
duplicates from a stuck terminal, are split into slices like any other large group.
"""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.errors import IntegrityError
from meterworks.operators.lookup import repartition_by_size, join_unique
from meterworks.operators.running import (
    with_window_columns,
    running_max,
    running_min,
    running_sum,
)
from meterworks.operators.star import ATTRIBUTES, FACT_TABLE, build_star
from meterworks.operators.trips import with_features, with_validity_flag
from meterworks.plans.corrections import get_latest_corrections
from meterworks.plans.load import Target, publish_star, read_star
from meterworks.rules import DEFAULT_RULES, TripRules
from meterworks.schema import (
    CORE,
    DISTANCE,
    FARE,
    PASSENGERS,
    PAYMENT,
    ROUTE,
    ROW_ID,
    TIMES,
)
from meterworks.scratch import SizedFrame, new_scratch_path, stash
from meterworks.sinks.files import TableFolder
from meterworks.sources.tables import read_table

log = logging.getLogger(__name__)

EXCLUDED_TABLE = "left_out"

_ORDER = ["delivery", ROW_ID]
_BOOKING_KEYS = [*TIMES, *ROUTE, DISTANCE, "amount"]
# Columns that can differ between records with the same booking key. Sorting by them puts reversals first.
_VARIANT_COLUMNS = [FARE, PASSENGERS, PAYMENT]


def with_corrections(records: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply the latest corrections to a delivery. Voided records keep their original values, with ``is_void`` set."""
    latest = stash(get_latest_corrections(corrections))
    void_flags = latest.frame.select(
        ROW_ID, F.coalesce("new.is_void", F.lit(False)).alias("voids")
    )
    joined = join_unique(
        records.select(ROW_ID, *CORE),
        SizedFrame(void_flags, latest.rows),
        [ROW_ID],
        "left",
    )
    not_replaced = joined.where("voids IS NULL OR voids").withColumn(
        "is_void", F.col("voids").isNotNull()
    )
    replacements = latest.frame.select(ROW_ID, "new.*").where("NOT is_void")
    return not_replaced.drop("voids").unionByName(
        replacements.select(ROW_ID, *CORE, "is_void")
    )


def settle_records(records: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Return each record with parsed timestamps and an exclusion ``reason``, null if it belongs in the fact table.

    The reason is the first match among ``voided``, ``invalid``, ``repeated``, ``reversal`` and ``booked_back``.
    The result reads only materialized data, so it is cheap to reuse.
    """
    unsigned = records.withColumns({"signed_fare": F.col(FARE), FARE: F.abs(FARE)})
    reason = F.when(F.col("is_void"), "voided").when(~F.col("is_valid"), "invalid")
    signed = with_validity_flag(unsigned, rules).withColumn(FARE, F.col("signed_fare"))
    validated, row_count = stash(signed.select(*_ORDER, *CORE, reason.alias("reason")))

    flagged = stash(
        _mark_duplicates(
            SizedFrame(validated.where("reason IS NULL").drop("reason"), row_count)
        )
    ).frame
    reversal_candidates = stash(flagged.where("is_contested").drop("is_contested"))
    return (
        validated.where("reason IS NOT NULL")
        .unionByName(flagged.where("NOT is_contested").drop("is_contested"))
        .unionByName(stash(_apply_reversals(reversal_candidates)).frame)
    )


def _with_amount(records: SizedFrame) -> SizedFrame:
    return SizedFrame(records.frame.withColumn("amount", F.abs(FARE)), records.rows)


def _mark_duplicates(records: SizedFrame) -> DataFrame:
    """Set ``reason`` on later duplicates, and ``is_contested`` on other records whose booking has a reversal."""
    # Precedence increases across variants and decreases within each, so the first occurrence holds the running max.
    precedence = F.struct(
        *_VARIANT_COLUMNS,
        (-F.col("delivery")).alias("delivery"),
        F.col(ROW_ID).isNull().alias("lacks_id"),
        F.bitwise_not(ROW_ID).alias(ROW_ID),
    )
    window_aggs = {
        "first": running_max(precedence),
        "lowest_fare": running_min(F.col(FARE)),
    }
    windowed = with_window_columns(
        _with_amount(records), _BOOKING_KEYS, [*_VARIANT_COLUMNS, *_ORDER], window_aggs
    )
    is_duplicate = precedence < F.col("first")
    is_contested = (~is_duplicate & (F.col("lowest_fare") < 0)).alias("is_contested")
    return windowed.select(
        *_ORDER, *CORE, F.when(is_duplicate, "repeated").alias("reason"), is_contested
    )


def _apply_reversals(candidates: SizedFrame) -> DataFrame:
    """Offset each reversal against the earliest uncancelled trip with the same booking key."""
    is_reversal = F.col(FARE) < 0
    window_aggs = {"trips_left": running_sum(F.when(is_reversal, -1).otherwise(1))}
    windowed = with_window_columns(
        _with_amount(candidates), _BOOKING_KEYS, [FARE, *_ORDER], window_aggs
    )
    reason = F.when(is_reversal, "reversal").when(
        F.col("trips_left") <= 0, "booked_back"
    )
    return windowed.select(*_ORDER, *CORE, reason.alias("reason"))


def publish_settled(
    deliveries: Sequence[DataFrame], target: Target, rules: TripRules = DEFAULT_RULES
) -> dict[str, int]:
    """Overwrite the star schema and excluded records table, and return row counts per table and exclusion reason.

    Deliveries are numbered from 1 and may come from :func:`with_corrections`.
    """
    numbered = (
        records.select(
            F.lit(number).alias("delivery"),
            ROW_ID,
            *CORE,
            *{"is_void"}.intersection(records.columns),
        )
        for number, records in enumerate(deliveries, start=1)
    )
    empty = deliveries[0].sparkSession.range(0).select(F.lit(False).alias("is_void"))
    records = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), numbered, empty
    )
    settled = settle_records(records, rules)

    counts = publish_star(
        build_star(with_features(settled.where("reason IS NULL")), _ORDER, traced=True),
        target,
    )
    target.replace(EXCLUDED_TABLE, settled.where("reason IS NOT NULL"))
    check_settlement(records, target)
    reason_counts = dict(
        target.read(EXCLUDED_TABLE).groupBy("reason").count().collect()
    )
    log.info("left out: %s", reason_counts)
    return counts | reason_counts


def check_settlement(records: DataFrame, target: Target) -> None:
    """Raise unless the fact and excluded tables together hold each input record exactly once and no other rows."""
    stored = (
        target.read(FACT_TABLE)
        .select(_ORDER)
        .union(target.read(EXCLUDED_TABLE).select(_ORDER))
    )
    deltas = stored.withColumn("times", F.lit(1)).union(
        records.select(*_ORDER, F.lit(-1))
    )
    repartitioned = repartition_by_size(SizedFrame(deltas, 2 * stored.count()), _ORDER)
    if (
        mismatch := repartitioned.groupBy(_ORDER)
        .agg(F.sum("times").alias("surplus"))
        .where("surplus != 0")
        .first()
    ):
        problem = "missing" if mismatch.surplus < 0 else "stored too often"
        raise IntegrityError(
            f"record {mismatch.row_id} of delivery {mismatch.delivery} is {problem}"
        )


def publish_settled_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one star schema from both deliveries, applying corrections and excluding duplicate or reversed trips."""
    tables = ("trips_raw", "trips_next", "trip_corrections")
    first, second, corrections = (read_table(spark, data_dir, name) for name in tables)
    target = TableFolder(spark, new_scratch_path(spark, "settled-star"))
    publish_settled([with_corrections(first, corrections), second], target)
    return (
        read_star(target)
        .resolve()
        .select(
            *_ORDER, "time_id", "payment_id", *ATTRIBUTES, FARE, DISTANCE, PASSENGERS
        )
    )
