"""Week-ahead forecasting of hourly pickups per zone.

A zone's mean for one hour of the week is based on only a few weeks and is noisy, especially in
low-volume zones. The forecast blends it with the citywide seasonality scaled to the zone's volume, and
weights the zone in proportion to its expected pickups (a gamma-Poisson posterior mean). That gives the
zone's weekly profile, which is then scaled to sum to the zone's own weekly mean.
"""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterworks.functions.times import start_of_day
from meterworks.rules import FEED_YEAR
from meterworks.schema import ORIGIN, PICKUP
from meterworks.scratch import stash
from meterworks.sources.tables import read_valid_trips

log = logging.getLogger(__name__)

_HOURS_PER_WEEK = 168

# The number of expected training pickups at which a zone's history and the citywide prior have equal weight.
_PRIOR_PICKUPS = 20


def forecast_week(
    trips: DataFrame, start_date: date = date(FEED_YEAR, 1, 1), training_weeks: int = 11
) -> DataFrame:
    """Train on ``training_weeks`` weeks from ``start_date``, and return the next week's forecast and actuals."""
    day_offset = F.datediff(F.col(PICKUP).cast("date"), F.lit(start_date))
    is_training = day_offset < 7 * training_weeks
    counts = (
        trips.where(day_offset.between(0, 7 * training_weeks + 6))
        .groupBy(ORIGIN, (day_offset % 7 * 24 + F.col("pickup_hour")).alias("slot"))
        .agg(
            F.struct(
                F.count_if(is_training).alias("seen"),
                F.count_if(~is_training).alias("actual_trips"),
            ).alias("counts")
        )
    )
    # From here on there are at most 168 values per zone, which bounds the size of the map and of every window.
    grid = (
        counts.groupBy(ORIGIN)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("slot", "counts"))).alias(
                "slots"
            ),
            F.sum("counts.seen").alias("size"),
        )
        .where(F.col("size") > 0)
        .withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(_HOURS_PER_WEEK - 1))))
        .withColumn("counts", F.try_element_at("slots", F.col("slot")))
        .select(ORIGIN, "size", "slot", "counts.*")
        .fillna(0)
    )
    observed = F.col("seen")
    slot_window = Window.partitionBy("slot")
    expected = F.col("size") * (
        F.sum(observed).over(slot_window) / F.sum("size").over(slot_window)
    )
    blended = grid.withColumn(
        "weight", expected * (observed + _PRIOR_PICKUPS) / (expected + _PRIOR_PICKUPS)
    )
    share_of_week = F.col("weight") / F.sum("weight").over(Window.partitionBy(ORIGIN))
    forecast_start = start_of_day(F.lit(start_date + timedelta(weeks=training_weeks)))
    forecast = stash(
        blended.select(
            ORIGIN,
            (forecast_start + F.make_dt_interval(hours=F.col("slot"))).alias(
                "hour_start"
            ),
            "actual_trips",
            (F.col("size") / training_weeks * share_of_week).alias("forecast_trips"),
            (observed / training_weeks).alias("baseline"),
        )
    ).frame

    errors = (
        F.sqrt(F.avg((F.col(name) - F.col("actual_trips")) ** 2))
        for name in ("forecast_trips", "baseline")
    )
    log.info(
        "root mean squared error: %s for the forecast, %s for the zone's own mean",
        *forecast.agg(*errors).first()
    )
    return forecast.drop("baseline")


def forecast_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly pickups per zone for week 12 of the year, training on weeks 1 to 11."""
    return forecast_week(read_valid_trips(spark, data_dir))
