"""Reports on routes, speeds and congestion."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterworks.operators.percentiles import exact_percentiles
from meterworks.operators.zones import with_district, with_zone_details
from meterworks.schema import DESTINATION, FARE, MINUTES, ORIGIN, ROUTE, SPEED
from meterworks.sources.tables import read_table, read_valid_trips


def route_totals(trips: DataFrame) -> DataFrame:
    """Aggregate trips, fares and minutes per route. The output size is bounded by zone count, not trip count."""
    return trips.groupBy(*ROUTE).agg(
        F.count("*").alias("trips"),
        F.sum(FARE).alias("fare_total"),
        F.sum(MINUTES).alias("minutes"),
    )


def hourly_speed_percentiles(trips: DataFrame) -> DataFrame:
    """Return exact speed and duration percentiles per hour and weekend flag."""
    group_keys = ["hour", "is_weekend"]
    unpivoted = trips.select(
        F.col("pickup_hour").alias("hour"),
        "is_weekend",
        F.posexplode(F.array(SPEED, MINUTES)).alias("place", "value"),
    )
    percentiles = exact_percentiles(
        unpivoted, [*group_keys, "place"], "value", {"p10": 10, "p50": 50, "p90": 90}
    )
    percentiles_by_measure = {"speed": ("p10", "p50", "p90"), "minutes": ("p50", "p90")}
    return percentiles.groupBy(group_keys).agg(
        F.max("trips").alias("trips"),
        *(
            F.max(F.when(F.col("place") == position, F.col(name))).alias(
                f"{measure}_{name}"
            )
            for position, (measure, names) in enumerate(percentiles_by_measure.items())
            for name in names
        ),
    )


def top_routes(trips: DataFrame, zones: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` most frequent destinations per pickup zone, breaking ties by lowest zone ID."""
    origin_window = Window.partitionBy(ORIGIN)
    ranked = route_totals(trips).withColumns(
        {
            "route_rank": F.row_number().over(
                origin_window.orderBy(F.desc("trips"), DESTINATION)
            ),
            "share": F.col("trips") / F.sum("trips").over(origin_window),
        }
    )
    top_ranked = ranked.where(F.col("route_rank") <= top_n)
    name_cols = {ORIGIN: "pickup_zone", DESTINATION: "dropoff_zone"}
    for zone_col, name_col in name_cols.items():
        top_ranked = with_zone_details(
            top_ranked, zones, zone_col, {name_col: "zone_name"}
        )
    return top_ranked.select(
        ORIGIN,
        "route_rank",
        DESTINATION,
        *name_cols.values(),
        "trips",
        "share",
        "fare_total",
    )


def district_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute trip count, fares, mean duration, origin share and return trips per ordered district pair."""
    keys = ["from_district", "to_district"]
    routes = route_totals(trips)
    for zone_col, district_col in zip(ROUTE, keys):
        routes = with_district(routes, zones, zone_col, district_col)
    flows = routes.groupBy(keys).agg(
        F.sum("trips").alias("trips"),
        F.sum("fare_total").alias("fare_total"),
        (F.sum("minutes") / F.sum("trips")).alias("mean_minutes"),
    )
    count = F.col("trips")
    pair_total = F.sum(count).over(
        Window.partitionBy(F.least(*keys), F.greatest(*keys))
    )
    return flows.withColumns(
        {
            "origin_share": count
            / F.sum(count).over(Window.partitionBy("from_district")),
            "return_trips": F.when(
                F.col("from_district") == F.col("to_district"), count
            ).otherwise(pair_total - count),
        }
    )


def congestion_index(
    trips: DataFrame, period_hours: int = 4, min_trips: int = 5
) -> DataFrame:
    """Return median duration divided by the route's free-flow time (10th percentile), per route and time of day."""
    hour = F.col("pickup_hour")
    period = F.col("period_start")
    # Emit each trip twice: once for its own period and once for a null period that represents the whole day.
    periods = F.explode(F.array(hour - hour % period_hours, F.lit(None))).alias(
        "period_start"
    )
    percentiles = exact_percentiles(
        trips.select(*ROUTE, periods, MINUTES),
        [*ROUTE, "period_start"],
        MINUTES,
        {"p10_minutes": 10, "median_minutes": 50, "p90_minutes": 90},
    )
    is_valid_baseline = period.isNull() & (F.col("trips") >= min_trips)
    free_flow_minutes = F.max(F.when(is_valid_baseline, F.col("p10_minutes"))).over(
        Window.partitionBy(*ROUTE)
    )
    return (
        percentiles.withColumn("free_minutes", free_flow_minutes)
        .dropna(subset=["period_start", "free_minutes"])
        .withColumn("congestion_index", F.col("median_minutes") / F.col("free_minutes"))
        .drop("p10_minutes")
    )


def speed_percentiles_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact hourly speed and duration percentiles to highlight rush hours."""
    return hourly_speed_percentiles(read_valid_trips(spark, data_dir))


def top_routes_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top three destinations for each pickup zone and the revenue from those routes."""
    return top_routes(
        read_valid_trips(spark, data_dir), read_table(spark, data_dir, "zones")
    )


def district_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the district origin-destination matrix, with trip counts in both directions."""
    return district_flows(
        read_valid_trips(spark, data_dir), read_table(spark, data_dir, "zones")
    )


def route_congestion_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ratio of median to free-flow duration per four-hour period for routes with enough trips."""
    return congestion_index(read_valid_trips(spark, data_dir))
