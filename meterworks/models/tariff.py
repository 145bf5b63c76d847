"""Estimation of each tariff's base fare and its per-mile and per-minute rates from trip data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.operators.lookup import join_lookup
from meterworks.rules import RUNNING_METER_MINUTES
from meterworks.schema import DISTANCE, FARE, MINUTES, ROW_ID
from meterworks.scratch import SizedFrame, new_scratch_path
from meterworks.sinks.files import store
from meterworks.sources.tables import read_valid_trips

TARIFF = "ratecodeid"

# Relative tolerance: a feature's independent variation below this fraction of its magnitude is rounding noise.
_EPSILON = 1e-12


def fit_tariffs(trips: DataFrame, min_trips: int = 30) -> DataFrame:
    """Return each tariff's trip count and least-squares ``base``, ``per_mile`` and ``per_minute`` coefficients.

    One aggregation computes the covariances for all tariffs, and the regression is solved in closed form.
    A constant or collinear feature gets coefficient 0. Tariffs with fewer than ``min_trips`` trips get nulls.
    """
    moments = trips.groupBy(TARIFF).agg(
        F.count("*").alias("trips"),
        *(F.avg(name).alias(name) for name in (FARE, DISTANCE, MINUTES)),
        F.var_pop(DISTANCE).alias("miles_miles"),
        F.var_pop(MINUTES).alias("minutes_minutes"),
        F.covar_pop(DISTANCE, MINUTES).alias("miles_minutes"),
        F.covar_pop(DISTANCE, FARE).alias("miles_fare"),
        F.covar_pop(MINUTES, FARE).alias("minutes_fare"),
    )
    # Regress fare and duration on distance, then regress the fare residuals on the duration residuals.
    miles_vary = moments.miles_miles > (_EPSILON * F.col(DISTANCE)) ** 2
    minutes_per_mile = F.when(
        miles_vary, moments.miles_minutes / moments.miles_miles
    ).otherwise(0.0)
    fare_per_mile = F.when(
        miles_vary, moments.miles_fare / moments.miles_miles
    ).otherwise(0.0)
    residual_variance = (
        moments.minutes_minutes - minutes_per_mile * moments.miles_minutes
    )
    residual_covariance = moments.minutes_fare - minutes_per_mile * moments.miles_fare
    minutes_vary = residual_variance > F.greatest(
        _EPSILON * moments.minutes_minutes, (_EPSILON * F.col(MINUTES)) ** 2
    )

    per_minute = F.when(
        minutes_vary, residual_covariance / residual_variance
    ).otherwise(0.0)
    per_mile = fare_per_mile - per_minute * minutes_per_mile
    coefficients = {
        "base": F.col(FARE) - per_mile * F.col(DISTANCE) - per_minute * F.col(MINUTES),
        "per_mile": per_mile,
        "per_minute": per_minute,
    }
    is_fitted = F.col("trips") >= min_trips
    return moments.select(
        TARIFF,
        "trips",
        *(F.when(is_fitted, coef).alias(name) for name, coef in coefficients.items()),
    )


def predict_fares(trips: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Return each trip's actual fare and the fare predicted from its tariff's coefficients."""
    fitted_fare = (
        F.col("base")
        + F.col("per_mile") * F.col(DISTANCE)
        + F.col("per_minute") * F.col(MINUTES)
    )
    joined = join_lookup(trips, SizedFrame(tariffs, tariffs.count()), [TARIFF], "left")
    return joined.select(ROW_ID, TARIFF, FARE, fitted_fare.alias("fitted_fare"))


def fit_fare_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save each tariff's coefficients, and predict the fare of every trip of up to three hours."""
    trips = read_valid_trips(spark, data_dir).where(
        F.col(MINUTES) <= RUNNING_METER_MINUTES
    )
    return predict_fares(
        trips, store(fit_tariffs(trips), new_scratch_path(spark, "tariffs"))
    )
