"""Linking each day's trips into chains that one cab could have served without deadheading.

Every zone has a FIFO queue: a dropoff enqueues a cab, and a pickup dequeues one or, if the queue is
empty, starts a new cab. No sequential simulation is needed: each queue's state is computed from running
sums over its own events, and the links are resolved into chains by pointer doubling. No day or zone has
to fit into one task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.operators.lookup import repartition_by_size, is_small
from meterworks.operators.running import with_window_columns, running_min, running_sum
from meterworks.operators.trips import explode_trip_endpoints
from meterworks.schema import PICKUP, ROUTE, ROW_ID, TIMES
from meterworks.scratch import SizedFrame, stash
from meterworks.sources.tables import read_valid_trips


def link_trips(trips: DataFrame) -> DataFrame:
    """Return each trip's ``service_date`` and ``previous_row_id``, the same cab's preceding trip, if any."""
    queue_keys = ["service_date", "location_id"]
    is_pickup = F.col("is_pickup")
    materialized = stash(trips.select(ROW_ID, *ROUTE, *TIMES))
    events = explode_trip_endpoints(materialized.frame).select(
        F.col(PICKUP).cast("date").alias("service_date"),
        "location_id",
        "time",
        is_pickup,
        ROW_ID,
    )
    delta = F.when(is_pickup, -1).otherwise(1)
    windowed = with_window_columns(
        SizedFrame(events, 2 * materialized.rows),
        queue_keys,
        ["time", "is_pickup", ROW_ID],
        {"balance": running_sum(delta), "pickups": running_sum(is_pickup.cast("int"))},
        {"low_before": running_min(F.col("balance") - delta)},
    )

    # The queue is empty exactly when a pickup takes the balance (dropoffs minus pickups) to a new minimum, so the
    # running minimum counts the cabs started. The k-th pickup that finds a cab is matched to the k-th dropoff.
    starts_cab = F.col("balance") < F.col("low_before")
    position = (
        F.when(~is_pickup, F.col("pickups") + F.col("balance"))
        .when(~starts_cab, F.col("pickups") + F.col("low_before"))
        .otherwise(-F.col("pickups"))
    )
    ranked = windowed.select(*queue_keys, position.alias("turn"), is_pickup, ROW_ID)
    match_keys = [*queue_keys, "turn"]
    matches = (
        repartition_by_size(SizedFrame(ranked, 2 * materialized.rows), match_keys)
        .groupBy(match_keys)
        .agg(
            F.max(F.when(is_pickup, F.col(ROW_ID))).alias(ROW_ID),
            F.max(F.when(~is_pickup, F.col(ROW_ID))).alias("previous_row_id"),
        )
    )
    return matches.select(ROW_ID, "service_date", "previous_row_id").dropna(
        subset=ROW_ID
    )


def resolve_trip_chains(links: DataFrame) -> DataFrame:
    """Add ``cab_id``, the first trip of each trip's chain, and ``leg_no``, its 1-based position in the chain.

    Each iteration doubles the pointer distance, and trips already resolved to their chain's root are not
    rewritten. Valid trips last at least a minute, so a day's chain needs at most eleven iterations.
    """
    has_previous = F.col("previous_row_id").isNotNull()
    initial_pointers = {
        "cab_id": F.coalesce("previous_row_id", ROW_ID),
        "hops": has_previous.cast("bigint"),
    }
    current, num_trips = stash(links.withColumns(initial_pointers))
    resolved, max_hops = current.limit(0), 1
    while num_pending := current.where(F.col("hops") == max_hops).count():
        pending = current.where(F.col("hops") == max_hops)
        ancestors = resolved.union(current).select(
            F.col(ROW_ID).alias("cab_id"),
            F.col("cab_id").alias("earlier"),
            F.col("hops").alias("more_hops"),
        )
        if is_small(SizedFrame(pending, num_pending)):
            pending = F.broadcast(pending)
        else:
            pending, ancestors = (
                repartition_by_size(SizedFrame(df, num_trips), ["cab_id"])
                for df in (pending, ancestors)
            )
        resolved = resolved.union(current.where(F.col("hops") < max_hops))
        # Pending trips all point the same number of hops back, so their join keys are unique and there is no skew.
        next_pointers = {
            "cab_id": F.col("earlier"),
            "hops": F.col("hops") + F.col("more_hops"),
        }
        current = stash(
            pending.join(ancestors, "cab_id")
            .withColumns(next_pointers)
            .select(current.columns)
        ).frame
        max_hops *= 2
    return resolved.union(current).withColumn("leg_no", F.col("hops") + 1).drop("hops")


def chain_trips_into_cab_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each day's trips to the fewest cabs possible without deadheading, and number each cab's legs."""
    return resolve_trip_chains(link_trips(read_valid_trips(spark, data_dir)))
