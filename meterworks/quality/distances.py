"""Distance imputation for otherwise valid trips with no recorded distance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.functions.features import speed_mph
from meterworks.operators.lookup import join_lookup
from meterworks.operators.percentiles import exact_percentiles
from meterworks.operators.trips import valid_trips, with_features
from meterworks.rules import DEFAULT_RULES, TripRules
from meterworks.schema import DISTANCE, MINUTES, ROUTE, ROW_ID, SPEED
from meterworks.scratch import SizedFrame
from meterworks.sources.tables import read_table


def impute_distances(records: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Impute null, NaN or zero distances with the median of valid trips on the same route, then revalidate speed."""
    distance = F.col(DISTANCE)
    is_missing = distance.isNull() | F.isnan(distance) | (distance == 0)
    candidates = with_features(
        records.where(is_missing & rules.fare_ok() & rules.zones_ok())
    )
    medians = exact_percentiles(
        valid_trips(records, rules), ROUTE, DISTANCE, {"filled_distance": 50}, "donors"
    )
    return (
        join_lookup(
            candidates.where(rules.duration_ok()),
            SizedFrame(medians, rules.route_count),
            ROUTE,
            "left",
        )
        .withColumn(SPEED, speed_mph(F.col("filled_distance"), F.col(MINUTES)))
        .select(
            ROW_ID,
            F.coalesce("donors", F.lit(0)).alias("donors"),
            "filled_distance",
            SPEED,
            F.coalesce(rules.speed_ok(), F.lit(False)).alias("rescued"),
        )
    )


def rescue_missing_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing distances with the route median and report which records would become valid."""
    return impute_distances(read_table(spark, data_dir, "trips_raw"))
