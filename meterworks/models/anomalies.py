"""Anomaly scoring for trips that pass the fixed validation thresholds.

Each trip has three residuals: its distance given the other trips on its route, its duration given its
distance, zones and hour, and its fare given its tariff, distance and duration. Each residual is a log ratio
scaled by a robust standard deviation, so the output also shows which value is anomalous and in which direction.

The fewer other trips a route has, the more its expected distance shrinks towards a prior based on its zones,
and the larger a residual must be for the same score. Every trip is scored, even the only one on its route.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.models.additive import AdditiveModel, Factor, bucketize, crossed
from meterworks.models.duration import fit_pace, log_pace, build_pace_factors
from meterworks.models.tariff import TARIFF
from meterworks.operators.lookup import join_lookup
from meterworks.rules import DEFAULT_RULES, TripRules
from meterworks.schema import (
    DESTINATION,
    DISTANCE,
    FARE,
    MINUTES,
    ORIGIN,
    ROUTE,
    ROW_ID,
)
from meterworks.scratch import SizedFrame, stash
from meterworks.sources.tables import read_valid_trips

_NUM_HUB_ZONES = 16

# Meter readings are quantized, so a residual of a few percent is never anomalous, however low the variance.
_MIN_DEVIATION = 0.05


def _robust_deviation(residual_col: str) -> Column:
    """Estimate the standard deviation from the mean absolute residual, clipping each residual at 1."""
    clipped = F.when(F.abs(residual_col) > 1, 1.0).otherwise(F.abs(residual_col))
    return F.greatest(F.avg(clipped) * math.sqrt(math.pi / 2), F.lit(_MIN_DEVIATION))


def _build_fare_factors() -> dict[str, Factor]:
    tariff = bucketize(F.coalesce(TARIFF, F.lit(0)), 0, 6)
    return {
        "tariff": tariff,
        "length": crossed(tariff, bucketize(F.log(DISTANCE) * 5, -10, 23)),
        "duration": crossed(tariff, bucketize(F.log(MINUTES) * 4, 0, 21)),
    }


def _with_distance_bounds(routes: SizedFrame, rules: TripRules) -> DataFrame:
    """Add route distance bounds ``at_least`` and ``at_most``, using the triangle inequality via the busiest zones."""
    edges = routes.frame.select(ORIGIN, DESTINATION, "log_sum", "route_trips").toDF(
        "zone", "hub", "log_sum", "trips"
    )
    edges = edges.union(edges.select("hub", "zone", "log_sum", "trips")).where(
        "zone != hub"
    )
    hubs = [
        hub
        for hub, _ in edges.groupBy("hub")
        .sum("trips")
        .orderBy(F.desc("sum(trips)"), "hub")
        .take(_NUM_HUB_ZONES)
    ]
    distances = edges.groupBy("zone", "hub").agg(
        F.exp(F.sum("log_sum") / F.sum("trips")).alias("miles")
    )
    hub_distances = F.array(
        *(F.max(F.when(F.col("hub") == hub, F.col("miles"))) for hub in hubs)
    ).cast("array<double>")
    zones = stash(distances.groupBy("zone").agg(hub_distances.alias("to_hubs"))).frame

    joined = routes.frame
    for key, name in zip(ROUTE, ("from_start", "from_end")):
        joined = join_lookup(
            joined,
            SizedFrame(zones.toDF(key, name), rules.zone_count),
            [key],
            "left",
            "log_sum",
        )
    return joined.withColumns(
        {
            "at_least": F.array_max(
                F.zip_with("from_start", "from_end", lambda x, y: F.abs(x - y))
            ),
            "at_most": F.array_min(
                F.zip_with("from_start", "from_end", lambda x, y: x + y)
            ),
        }
    ).drop("from_start", "from_end")


def _estimate_route_distances(
    trips: DataFrame, rules: TripRules
) -> tuple[SizedFrame, float]:
    """Return per-route log-distance statistics with a zone-based prior (``guess``), and the prior's weight in trips."""
    log_distance = F.log(DISTANCE)
    count = F.col("route_trips")
    aggregates = {
        "log_sum": F.sum(log_distance),
        "scatter": F.var_pop(log_distance),
        "route_trips": F.count("*"),
    }
    routes = stash(
        trips.groupBy(*ROUTE).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    bounded = stash(_with_distance_bounds(routes, rules)).frame

    factors = {
        name: bucketize(F.col(name), rules.first_zone, rules.last_zone)
        for name in ROUTE
    }
    factors |= {
        name: bucketize(F.log(name) * 4, -8, 19) for name in ("at_least", "at_most")
    }
    factors["within_zone"] = Factor(
        (F.col(ORIGIN) == F.col(DESTINATION)).cast("int"), 2
    )
    model = AdditiveModel.fit(bounded, F.col("log_sum") / count, factors)
    routes = stash(
        bounded.select(*ROUTE, *aggregates, model.predict(factors).alias("guess"))
    )

    within_var = F.try_divide(F.sum(F.col("scatter") * count), F.sum(count - 1))
    between_var = F.avg(
        (F.col("log_sum") / count - F.col("guess")) ** 2
    ) - within_var * F.avg(1 / count)
    within_var, between_var = (
        max(var or 0, _MIN_DEVIATION**2)
        for var in routes.frame.agg(within_var, between_var).first()
    )
    return routes, within_var / between_var


def score_anomalies(
    trips: DataFrame, threshold: float = 6.0, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Return each trip's three z-scores, their combined ``score``, the largest as ``main_cause``, and ``is_anomaly``."""
    inputs = stash(
        trips.select(
            ROW_ID, *ROUTE, TARIFF, FARE, DISTANCE, MINUTES, "pickup_hour", "is_weekend"
        )
    ).frame
    routes, prior_weight = _estimate_route_distances(inputs, rules)
    effective_count = F.col("route_trips") - 1 + prior_weight
    expected = (
        F.col("log_sum") - F.log(DISTANCE) + prior_weight * F.col("guess")
    ) / effective_count
    residuals = {
        "distance": (F.log(DISTANCE) - expected) / F.sqrt(1 + 1 / effective_count),
        "duration": log_pace() - fit_pace(inputs).predict(build_pace_factors()),
        "fare": F.log(FARE)
        - AdditiveModel.fit(inputs, F.log(FARE), _build_fare_factors()).predict(
            _build_fare_factors()
        ),
    }
    joined = join_lookup(inputs, routes, ROUTE)
    tariff = _build_fare_factors()["tariff"]
    trip_residuals = stash(
        joined.select(
            ROW_ID,
            tariff.level.alias("tariff"),
            *(expr.alias(name) for name, expr in residuals.items()),
        )
    ).frame

    # Negotiated fares vary far more than metered ones, so residuals are standardized per tariff.
    stddevs = trip_residuals.groupBy("tariff").agg(
        *(_robust_deviation(name).alias(f"usual_{name}") for name in residuals)
    )
    z_scores = {name: F.col(name) / F.col(f"usual_{name}") for name in residuals}
    # One bad value, such as a distance, affects several residuals at once, so the score combines them.
    score = F.sqrt(sum(z * z for z in z_scores.values()))
    max_abs_z = F.greatest(*map(F.abs, z_scores.values()))
    return join_lookup(
        trip_residuals, SizedFrame(stddevs, tariff.levels), ["tariff"]
    ).select(
        ROW_ID,
        *(z.alias(f"{name}_miss") for name, z in z_scores.items()),
        score.alias("score"),
        F.coalesce(
            *(F.when(F.abs(z) == max_abs_z, name) for name, z in z_scores.items())
        ).alias("main_cause"),
        (score > threshold).alias("is_anomaly"),
    )


def score_trip_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid trip for anomalous distance, duration and fare, to flag trips for review."""
    return score_anomalies(read_valid_trips(spark, data_dir))
