"""Trip duration prediction from features known at pickup.

The model regresses log pace, in minutes per mile, on trip distance, time of week and both zones.
Predictions are therefore always positive, and each feature has a multiplicative effect.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.models.additive import AdditiveModel, Factor, bucketize, crossed
from meterworks.operators.percentiles import approx_quantiles_by_group
from meterworks.rules import DEFAULT_RULES, HOLDOUT_FROM, RUNNING_METER_MINUTES
from meterworks.schema import (
    DESTINATION,
    DISTANCE,
    MINUTES,
    ORIGIN,
    PICKUP,
    ROUTE,
    ROW_ID,
)
from meterworks.scratch import new_scratch_path, stash
from meterworks.sources.tables import read_valid_trips

log = logging.getLogger(__name__)


def log_pace() -> Column:
    return F.log(MINUTES) - F.log(DISTANCE)


def build_pace_factors() -> dict[str, Factor]:
    zone_range = (DEFAULT_RULES.first_zone, DEFAULT_RULES.last_zone)
    return {
        "length": bucketize(F.log(DISTANCE) * 4, -16, 19),
        "time_of_week": crossed(
            Factor(F.col("is_weekend").cast("int"), 2), Factor(F.col("pickup_hour"), 24)
        ),
        "origin": bucketize(F.col(ORIGIN), *zone_range),
        "destination": bucketize(F.col(DESTINATION), *zone_range),
    }


def fit_pace(trips: DataFrame) -> AdditiveModel:
    """Fit the pace model on all given trips, capping durations at three hours in case a meter was left running."""
    capped_minutes = F.least(MINUTES, F.lit(float(RUNNING_METER_MINUTES)))
    return AdditiveModel.fit(
        trips.withColumn(MINUTES, capped_minutes), log_pace(), build_pace_factors()
    )


def predicted_minutes(model: AdditiveModel) -> Column:
    return F.exp(F.log(DISTANCE) + model.predict(build_pace_factors()))


def score_durations(
    trips: DataFrame, model_path: str, holdout_from: date = HOLDOUT_FROM
) -> DataFrame:
    """Train on trips before ``holdout_from``, save the model, and score the holdout set with the saved model.

    Logs the median absolute error of the model and of a baseline that always predicts the median pace.
    """
    spark = trips.sparkSession
    is_held_out = F.col("is_held_out")
    inputs = trips.select(
        ROW_ID, *ROUTE, DISTANCE, MINUTES, "pickup_hour", "is_weekend", PICKUP
    )
    inputs = stash(
        inputs.withColumn(
            "is_held_out", F.col(PICKUP).cast("date") >= holdout_from
        ).drop(PICKUP)
    ).frame
    training = inputs.where(~is_held_out)
    fit_pace(training).save(spark, model_path)
    predicted = predicted_minutes(AdditiveModel.load(spark, model_path))

    scored = inputs.where(is_held_out).withColumn("predicted_minutes", predicted)
    _log_errors(training, scored)
    return scored.select(
        ROW_ID, F.col(MINUTES).alias("actual_minutes"), "predicted_minutes"
    )


def _log_errors(training: DataFrame, scored: DataFrame) -> None:
    def approx_medians(df: DataFrame) -> DataFrame:
        return approx_quantiles_by_group(df, [], df.columns, [0.5]).select(
            [F.col(name)[0] for name in df.columns]
        )

    minutes, miles = F.col(MINUTES), F.col(DISTANCE)
    median_pace = approx_medians(
        training.select((minutes / miles).alias("pace"))
    ).scalar()
    predictions = {"model": F.col("predicted_minutes"), "baseline": miles * median_pace}
    errors = approx_medians(
        scored.select(
            [F.abs(pred - minutes).alias(name) for name, pred in predictions.items()]
        )
    ).first()
    log.info(
        "median absolute error on held-out trips: %s minutes, against %s for the baseline",
        *errors,
    )


def predict_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a duration model on trips before March, and return its predictions for later trips."""
    return score_durations(
        read_valid_trips(spark, data_dir),
        f"{new_scratch_path(spark, 'duration-model')}/pace.json",
    )
