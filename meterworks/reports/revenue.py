"""Reports on revenue, payment types and tips."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterworks.functions.numbers import finite_or_null
from meterworks.operators.star import (
    DIM_PAYMENT,
    DIM_TIME,
    FACT_MEASURES,
    StarSchema,
    build_star,
)
from meterworks.operators.zones import with_zone_details
from meterworks.rules import FEED_YEAR
from meterworks.schema import (
    CARD,
    CASH,
    DISTANCE,
    FARE,
    FARE_PER_MILE,
    ORIGIN,
    PASSENGERS,
    PAYMENT,
    PICKUP,
    ROW_ID,
    SPEED,
)
from meterworks.scratch import stash
from meterworks.sources.tables import read_table, read_valid_trips

# Lower bounds of the distance bands, in miles.
DISTANCE_BANDS = (0, 1, 2, 5, 10, 20, 50)


def revenue_cube(star: StarSchema) -> DataFrame:
    """Aggregate trips by hour, weekend flag and payment type, including all subtotals.

    ``grouping_level`` is a bitmask of the rolled-up attributes (4, 2 and 1 respectively). Facts are pre-aggregated
    by time and payment key, so neither the joins nor the cube's eight grouping sets process individual trips.
    """
    pre_aggregated = star.fact_trips.groupBy(DIM_TIME.key, DIM_PAYMENT.key).agg(
        F.count("*").alias("trips"),
        *(F.sum(name).alias(name) for name in (FARE, DISTANCE, SPEED, PASSENGERS)),
    )
    attributes = ["hour", "is_weekend", PAYMENT]
    metrics = {
        "trips": F.sum("trips"),
        "fare_total": F.sum(FARE),
        "distance_total": F.sum(DISTANCE),
        "mean_speed_mph": F.sum(SPEED) / F.sum("trips"),
        "passengers": F.sum(PASSENGERS),
    }
    return (
        star.resolve(pre_aggregated)
        .cube(attributes)
        .agg(
            F.grouping_id().cast("int").alias("grouping_level"),
            *(v.alias(k) for k, v in metrics.items()),
        )
        .select("grouping_level", *attributes, *metrics)
    )


def payment_mix(trips: DataFrame) -> DataFrame:
    """Return the shares of card, cash, missing and other payments per hour and weekend flag."""
    payment = F.col(PAYMENT)
    conditions = {
        "card": payment == CARD,
        "cash": payment == CASH,
        "missing": payment.isNull(),
        "other": ~payment.isin(CARD, CASH),
    }
    return trips.groupBy(F.col("pickup_hour").alias("hour"), "is_weekend").agg(
        F.count("*").alias("trips"),
        *(
            (F.count_if(condition) / F.count("*")).alias(f"{name}_share")
            for name, condition in conditions.items()
        ),
        (
            F.sum(F.when(conditions["card"], F.col(FARE)).otherwise(0.0)) / F.sum(FARE)
        ).alias("card_fare_share"),
    )


def distance_band_fares(trips: DataFrame) -> DataFrame:
    """Return the mean fare, fare per mile and share of total revenue per distance band and party size."""
    band = F.greatest(
        *(
            F.when(F.col(DISTANCE) >= lower_bound, lower_bound)
            for lower_bound in DISTANCE_BANDS
        )
    )
    party_size = (
        F.when(F.col(PASSENGERS) == 1, "solo")
        .when(F.col(PASSENGERS) > 1, "group")
        .otherwise("unknown")
    )
    groups = trips.groupBy(band.alias("band_from"), party_size.alias("riders")).agg(
        F.count("*").alias("trips"),
        F.avg(FARE).alias("mean_fare"),
        F.avg(FARE_PER_MILE).alias("mean_fare_per_mile"),
        (F.sum(FARE) / F.sum(DISTANCE)).alias("pooled_fare_per_mile"),
        F.sum(FARE).alias("fares"),
    )
    # The unpartitioned window is safe because it covers at most 21 groups.
    return groups.withColumn(
        "revenue_share", F.col("fares") / F.sum("fares").over(Window.partitionBy())
    ).drop("fares")


def daily_revenue(trips: DataFrame, year: int = FEED_YEAR) -> DataFrame:
    """Return trip counts, fares and three trend metrics for every date from the year's first trip to its last."""
    date = F.col("pickup_date")
    fare_total = F.col("fare_total")
    daily_totals = (
        trips.where(F.year(PICKUP) == year)
        .groupBy(F.col(PICKUP).cast("date").alias("pickup_date"))
        .agg(F.count("*").alias("trips"), F.sum(FARE).alias("fare_total"))
    )
    # These windows cover at most one year (366 rows). Each date is exploded to fill the gap before the next one.
    date_window = Window.orderBy(date)
    fill_end_date = F.coalesce(F.date_sub(F.lead(date).over(date_window), 1), date)

    def zero_fill(metric: str) -> Column:
        return (
            F.when(F.col("days_after") == 0, F.col(metric)).otherwise(0).alias(metric)
        )

    gap_filled = (
        daily_totals.withColumn(
            "covered", F.sequence(F.lit(0), F.datediff(fill_end_date, date))
        )
        .withColumn("days_after", F.explode("covered"))
        .select(
            F.date_add(date, "days_after").alias("pickup_date"),
            zero_fill("trips"),
            zero_fill("fare_total"),
        )
    )
    return gap_filled.withColumns(
        {
            "mean_7_days": F.avg(fare_total).over(date_window.rowsBetween(-6, 0)),
            "week_ratio": F.try_divide(
                fare_total, F.lag(fare_total, 7).over(date_window)
            ),
            "month_to_date": F.sum(fare_total).over(
                Window.partitionBy(F.month(date)).orderBy(date)
            ),
        }
    )


def tip_rates(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return tip metrics per pickup service area and payment type, using only finite, non-negative tips."""
    tip = F.when(F.col("tip_amount") >= 0, finite_or_null(F.col("tip_amount")))
    return (
        with_zone_details(trips, zones, ORIGIN, {"service_area": "service_area"})
        .groupBy("service_area", PAYMENT)
        .agg(
            F.count("*").alias("trips"),
            F.count(tip).alias("usable_trips"),
            F.count_if(tip > 0).alias("tipped_trips"),
            F.sum(tip).alias("tip_total"),
            (F.sum(tip) / F.sum(F.when(tip.isNotNull(), F.col(FARE)))).alias(
                "tip_rate"
            ),
        )
    )


def star_revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dashboard cube from the star schema by hour, weekend flag and payment type."""
    trips = read_valid_trips(spark, data_dir).select(
        ROW_ID, PICKUP, PAYMENT, *FACT_MEASURES
    )
    return revenue_cube(build_star(stash(trips).frame))


def payment_mix_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly shares of card, cash and other payments, split by weekday and weekend."""
    return payment_mix(read_valid_trips(spark, data_dir))


def fares_by_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue and fare per mile by distance band and party size."""
    return distance_band_fares(read_valid_trips(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gap-filled daily revenue with a 7-day moving average, week-over-week ratio and month-to-date total."""
    return daily_revenue(read_valid_trips(spark, data_dir))


def tip_rates_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tip frequency and amounts by payment type and pickup service area."""
    return tip_rates(
        read_valid_trips(spark, data_dir), read_table(spark, data_dir, "zones")
    )
