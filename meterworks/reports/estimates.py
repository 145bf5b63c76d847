"""Fast delivery summaries: approximate quantiles and distinct routes, frequent routes, and stratified sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterworks.functions.numbers import ceil_fraction
from meterworks.operators.lookup import join_lookup
from meterworks.operators.percentiles import approx_quantiles_by_group
from meterworks.schema import FARE, MEASURES, PAYMENT, PICKUP, ROUTE, ROW_ID
from meterworks.scratch import new_scratch_path, stash
from meterworks.sinks.files import store
from meterworks.sources.tables import read_valid_trips

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# A sketch of 2**14 registers takes 16 KiB at most and has a standard error of 0.8%.
_SKETCH_BITS = 14


def measure_quantiles(
    trips: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of every fact measure in one pass, with a rank error well under 0.1%."""
    quantiles = approx_quantiles_by_group(
        trips, [], MEASURES, [percent / 100 for percent in percentiles], size=8_192
    )
    return (
        quantiles.unpivot("trips", list(MEASURES), "measure", "estimates")
        .select("*", F.posexplode("estimates").alias("place", "estimate"))
        .select(
            "measure",
            F.get(F.lit(list(percentiles)), F.col("place")).alias("percentile"),
            "trips",
            "estimate",
        )
    )


def daily_route_sketches(trips: DataFrame) -> DataFrame:
    """Compute the trip count and a mergeable HyperLogLog sketch of the routes per pickup date."""
    return trips.groupBy(F.col(PICKUP).cast("date").alias("pickup_date")).agg(
        F.count("*").alias("trips"),
        F.hll_sketch_agg(F.xxhash64(*ROUTE), _SKETCH_BITS).alias("sketch"),
    )


def estimate_routes_per_period(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into trip counts and estimated distinct routes per date, per month and for ``all``."""
    date = F.col("pickup_date").cast("string")
    periods = F.explode(F.array(date, F.substring(date, 1, 7), F.lit("all")))
    return (
        sketches.withColumn("period", periods)
        .groupBy("period")
        .agg(
            F.sum("trips").alias("trips"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("routes"),
        )
    )


def find_frequent_routes(trips: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of all trips.

    The counts are exact: one counter per route is already a fixed-size summary, and is smaller than
    a sketch of useful accuracy.
    """
    route_counts = stash(
        trips.groupBy(*ROUTE).agg(F.count("*").alias("estimated_trips"))
    ).frame
    min_trips = ceil_fraction(F.col("total_trips"), min_share)
    total = route_counts.agg(F.sum("estimated_trips")).scalar()
    return route_counts.withColumn("total_trips", total).where(
        F.col("estimated_trips") >= min_trips
    )


def stratified_sample(
    df: DataFrame, strata: Sequence[str], rate: float = 0.01, seed: int = 0
) -> DataFrame:
    """Sample exactly ``ceil(rate * n)`` of each stratum's n rows, adding ``stratum_trips`` and ``weight``.

    The rows with the lowest seeded hash of ``row_id`` are selected, regardless of input partitioning.
    To avoid sorting whole strata, hashes are counted in buckets that narrow towards the expected cutoff;
    only the small bucket containing the actual cutoff has to be ranked.
    """
    if not 0 < rate <= 1:
        raise ValueError(f"the rate must be above 0 and at most 1, not {rate}")
    row_hash = F.xxhash64(F.lit(seed), ROW_ID)
    cutoff_offset = row_hash - (rate - 0.5) * 2.0**64
    bucket_id = F.signum(cutoff_offset).cast("int") * F.floor(
        F.log2(F.abs(cutoff_offset) + 1)
    )
    bucketed = df.withColumns({"ticket": row_hash, "lot": bucket_id})

    bucket_keys = [*strata, "lot"]
    stratum_window = Window.partitionBy(*strata)
    bucket_size = F.col("count")
    quota = F.col("quota")
    stratum_size = F.sum(bucket_size).over(stratum_window)
    sample_size = ceil_fraction(stratum_size, rate)
    prior_count = F.sum(bucket_size).over(stratum_window.orderBy("lot")) - bucket_size
    quota_cols = {
        "quota": sample_size - prior_count,
        "stratum_trips": stratum_size,
        "weight": stratum_size / sample_size,
    }
    quotas = stash(
        bucketed.groupBy(bucket_keys).count().withColumns(quota_cols).where(quota > 0)
    )

    # Fully sampled buckets need no ranking, so partition them by row hash too, which spreads them across tasks.
    window = Window.partitionBy(
        *bucket_keys, F.when(quota >= bucket_size, F.col("ticket"))
    ).orderBy("ticket", ROW_ID)
    return (
        join_lookup(bucketed, quotas, bucket_keys)
        .withColumn("turn", F.row_number().over(window))
        .where(F.col("turn") <= quota)
        .select(*df.columns, "stratum_trips", "weight")
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seven percentiles of each measure in one pass, for comparison with the validation limits."""
    return measure_quantiles(read_valid_trips(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily route sketches and merge them into distinct route estimates per day, per month and overall."""
    sketches = daily_route_sketches(read_valid_trips(spark, data_dir))
    return estimate_routes_per_period(
        store(sketches, new_scratch_path(spark, "route-sketches"))
    )


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the routes that each account for at least 0.2% of all trips."""
    return find_frequent_routes(read_valid_trips(spark, data_dir))


def sample_trips_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 1% of trips, stratified by payment type and weekend flag, with sampling weights."""
    strata = [PAYMENT, "is_weekend"]
    return stratified_sample(
        read_valid_trips(spark, data_dir).select(ROW_ID, *strata, FARE), strata
    )
