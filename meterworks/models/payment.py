"""Card versus cash classification, used to impute missing payment types.

Tips are recorded for card payments only, and a missing tip can still be inferred from the total.
The model is the card payment rate per tip state (recorded and implied tip) and pickup zone. Zones with
few trips are smoothed towards the tip state's rate, which is in turn smoothed towards the global rate.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterworks.functions.numbers import finite_or_null
from meterworks.operators.lookup import join_lookup
from meterworks.rules import DEFAULT_RULES, HOLDOUT_FROM, TripRules
from meterworks.schema import CARD, CASH, FARE, ORIGIN, PAYMENT, PICKUP, ROW_ID
from meterworks.scratch import SizedFrame, new_scratch_path, stash
from meterworks.sinks.files import store
from meterworks.sources.tables import read_valid_trips

log = logging.getLogger(__name__)

_GROUP_KEYS = ("signs", ORIGIN)
_NUM_TIP_STATES = 3 * 3
_PRIOR_TRIPS_PER_TIP_STATE = 2
_PRIOR_TRIPS_PER_ZONE = 50


def encode_tip_state() -> Column:
    """Encode the recorded tip and the tip implied by the total (each unknown, zero or positive) as one of nine states."""

    def encode_amount(amount: Column, threshold: float) -> Column:
        return F.when(amount > threshold, 2).when(amount.isNotNull(), 1).otherwise(0)

    implied_tip = finite_or_null(
        F.col("total_amount") - F.col(FARE) - F.col("extra") - F.col("tolls_amount")
    )
    return encode_amount(finite_or_null(F.col("tip_amount")), 0.0) * 3 + encode_amount(
        implied_tip, 0.015
    )


def fit_card_probabilities(
    training: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate ``card_probability`` for every tip state (``signs``) and zone, including unseen combinations."""
    all_combinations = training.sparkSession.range(
        rules.first_zone, rules.last_zone + 1, numPartitions=1
    ).select(
        F.explode(F.lit(list(range(_NUM_TIP_STATES)))).alias("signs"),
        F.col("id").alias(ORIGIN),
    )
    counts = (
        training.select(*_GROUP_KEYS, PAYMENT)
        .unionByName(all_combinations, allowMissingColumns=True)
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.count(PAYMENT).alias("trips"),
            F.count_if(F.col(PAYMENT) == CARD).alias("cards"),
        )
    )

    def smooth_rate(
        card_count: Column, trip_count: Column, prior: Column, prior_weight: int
    ) -> Column:
        return (card_count + prior_weight * prior) / (trip_count + prior_weight)

    # There are only nine rows per zone, so even the unpartitioned window is small.
    global_window = Window.partitionBy()
    tip_state_window = Window.partitionBy("signs")
    rate = F.lit(0.5)
    for window in (global_window, tip_state_window):
        rate = smooth_rate(
            F.sum("cards").over(window),
            F.sum("trips").over(window),
            rate,
            _PRIOR_TRIPS_PER_TIP_STATE,
        )
    rate = smooth_rate(F.col("cards"), F.col("trips"), rate, _PRIOR_TRIPS_PER_ZONE)
    return counts.select(*_GROUP_KEYS, rate.alias("card_probability"))


def classify_payments(
    trips: DataFrame,
    model_path: str,
    holdout_from: date = HOLDOUT_FROM,
    rules: TripRules = DEFAULT_RULES,
) -> DataFrame:
    """Train on card and cash trips before ``holdout_from``; classify later ones and those with a null payment type."""
    payment = F.col(PAYMENT)
    is_training = (
        payment.isNotNull() & (F.col(PICKUP).cast("date") < holdout_from)
    ).alias("trains")
    eligible_trips = trips.where(payment.isNull() | payment.isin(CARD, CASH))
    inputs = stash(
        eligible_trips.select(
            ROW_ID, PAYMENT, ORIGIN, encode_tip_state().alias("signs"), is_training
        )
    ).frame
    model = SizedFrame(
        store(fit_card_probabilities(inputs.where("trains"), rules), model_path),
        _NUM_TIP_STATES * rules.zone_count,
    )

    predicted = (
        F.when(F.col("card_probability") >= 0.5, CARD).otherwise(CASH).cast("bigint")
    )
    scored = join_lookup(inputs.where(~F.col("trains")), model, _GROUP_KEYS, "left")
    log.info(
        "accuracy on held-out trips: %s",
        scored.agg(F.avg((predicted == payment).cast("int"))).first()[0],
    )
    return scored.select(
        ROW_ID, PAYMENT, "card_probability", predicted.alias("predicted_type")
    )


def impute_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict card or cash for trips with a missing payment type, and for held-out trips for evaluation."""
    return classify_payments(
        read_valid_trips(spark, data_dir), new_scratch_path(spark, "payment-model")
    )
