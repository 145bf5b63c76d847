"""Trip clustering by distance, duration and fare.

Spark aggregates the trips into a fine grid of weighted cell means, whose size has a fixed bound. K-means
then iterates over that grid instead of the trips, so the trips are scanned three times in total.
"""

from dataclasses import asdict, dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks import folders
from meterworks.models.additive import bucketize, crossed
from meterworks.schema import DISTANCE, FARE, MINUTES, ROW_ID
from meterworks.scratch import new_scratch_path, stash
from meterworks.sources.tables import read_valid_trips

_FEATURE_COLUMNS = (DISTANCE, MINUTES, FARE)

# Cells are a tenth of a standard deviation wide near the mean and widen outwards. With 81 along each
# axis there are at most 531,441, of which a few thousand are populated.
_CELLS_PER_DEVIATION = 10
_MAX_CELL_INDEX = 40

_NUM_RESTARTS = 8


@dataclass(frozen=True)
class TripProfiles:
    """Standardization parameters for the log features, and the cluster centroids in ascending trip distance."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls, trips: DataFrame, num_clusters: int = 6, seed: int = 0
    ) -> "TripProfiles":
        log_features = [F.log(name) for name in _FEATURE_COLUMNS]
        moments = [
            value or 0.0
            for value in trips.agg(
                *map(F.avg, log_features), *map(F.stddev_pop, log_features)
            ).first()
        ]
        scaler = cls(
            moments[: len(log_features)],
            moments[len(log_features) :],
            [[0.0] * len(log_features)],
        )

        scaled = trips.select(
            [value.alias(name) for value, name in zip(scaler.point(), _FEATURE_COLUMNS)]
        )
        axes = [
            bucketize(
                F.asinh(name) * _CELLS_PER_DEVIATION, -_MAX_CELL_INDEX, _MAX_CELL_INDEX
            )
            for name in _FEATURE_COLUMNS
        ]
        cells = (
            scaled.groupBy(reduce(crossed, axes).level.alias("cell"))
            .agg(
                *(F.avg(name).alias(name) for name in _FEATURE_COLUMNS),
                F.count("*").alias("trips"),
            )
            .toArrow()
            .sort_by("cell")
        )
        if not cells.num_rows:
            return scaler
        points = np.column_stack([cells[name] for name in _FEATURE_COLUMNS])
        weights = cells["trips"].to_numpy()
        rng = np.random.default_rng(seed)
        _, centroids = min(
            _weighted_k_means(points, weights, num_clusters, rng)
            for _ in range(_NUM_RESTARTS)
        )
        return cls(scaler.means, scaler.deviations, centroids)

    def point(self) -> list[Column]:
        return [
            (F.log(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, mean, stddev in zip(_FEATURE_COLUMNS, self.means, self.deviations)
        ]

    def assign(self, trips: DataFrame) -> DataFrame:
        """Add ``cluster_id``, the index of the nearest centroid."""
        scaled_cols = [f"_scaled_{name}" for name in _FEATURE_COLUMNS]
        distances = F.array(
            *(
                sum(
                    (F.col(name) - coord) ** 2
                    for name, coord in zip(scaled_cols, centroid)
                )
                for centroid in self.centres
            )
        )
        nearest = (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
        return (
            trips.withColumns(dict(zip(scaled_cols, self.point())))
            .withColumn("cluster_id", nearest)
            .drop(*scaled_cols)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        folders.write_json_atomic(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TripProfiles":
        return cls(**folders.read_json(spark, path))


def _weighted_k_means(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[float, list[list[float]]]:
    """Run Lloyd's algorithm with k-means++ initialization, and return the cost and the sorted centroids.

    Spark's built-in KMeans ignores the weights during initialization, so it places most initial centroids
    in the many cells that contain a single outlier.
    """

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    centroids, sampling_weights = points[:0], weights
    while len(centroids) < num_clusters and sampling_weights.any():
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=1)

    # The loop terminates: the cost falls until the assignments converge, and there are finitely many assignments.
    cost = np.inf
    while (
        new_cost := weights @ (distances := squared_distances(centroids)).min(axis=1)
    ) < cost:
        cost, labels = new_cost, distances.argmin(axis=1)
        member_weights = (labels == np.unique(labels)[:, None]) * weights
        centroids = member_weights @ points / member_weights.sum(axis=1, keepdims=True)
    return new_cost, sorted(centroids.tolist())


def cluster_trip_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid trip to one of six clusters, and save the model for use on new trips."""
    trips = stash(
        read_valid_trips(spark, data_dir).select(ROW_ID, *_FEATURE_COLUMNS)
    ).frame
    path = f"{new_scratch_path(spark, 'trip-profiles')}/profiles.json"
    TripProfiles.fit(trips).save(spark, path)
    return TripProfiles.load(spark, path).assign(trips).select(ROW_ID, "cluster_id")
