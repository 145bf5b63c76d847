"""Graph algorithms with zones as nodes and trip routes as edges.

Spark aggregates the trips to one value per route, which is the only step that grows with the data. The
result is an adjacency matrix, half a megabyte for 265 zones regardless of trip count. It is processed on
the driver, because iterative joins would need hundreds of stages for a few milliseconds of arithmetic.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.operators.percentiles import exact_percentiles
from meterworks.operators.zones import with_zone_details
from meterworks.schema import DESTINATION, MINUTES, ORIGIN, ROUTE
from meterworks.sources.tables import read_table, read_valid_trips

MAX_ZONES = 2_000


def build_route_matrix(
    routes: DataFrame, value_col: str, absent: float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Collect a table with one row per route into sorted zone IDs and an origin-destination matrix."""
    edges = routes.select(*ROUTE, value_col).limit(MAX_ZONES**2 + 1).toArrow()
    origins, destinations, values = (
        edges[name].to_numpy() for name in edges.column_names
    )
    zones = np.union1d(origins, destinations)
    if len(zones) > MAX_ZONES:
        raise ValueError(
            f"the trips have more than {MAX_ZONES} zones; were they cleaned?"
        )
    matrix = np.full((len(zones), len(zones)), absent)
    matrix[np.searchsorted(zones, origins), np.searchsorted(zones, destinations)] = (
        values
    )
    return zones, matrix


def compute_pagerank(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """Return each zone's weighted PageRank, with its pickup and dropoff counts.

    A cab follows a random trip out of its zone with probability ``damping``; otherwise, or if the zone
    has no pickups, it teleports to a random zone. The scores are that walk's exact stationary distribution.
    """
    zones, flows = build_route_matrix(trips.groupBy(*ROUTE).count(), "count")
    pickups = flows.sum(axis=1)
    dropoffs = flows.sum(axis=0)
    transitions = damping * flows / np.maximum(pickups, 1)[:, None]
    # Teleportation is uniform, so it only affects the scale of the solution.
    raw_scores = np.linalg.solve(
        np.eye(len(zones)) - transitions.T, np.ones(len(zones))
    )
    ranks = {
        "location_id": zones,
        "score": raw_scores / raw_scores.sum(),
        "pickups": pickups.astype(np.int64),
        "dropoffs": dropoffs.astype(np.int64),
    }
    return trips.sparkSession.createDataFrame(pa.table(ranks))


def compute_fastest_paths(trips: DataFrame, min_trips: int = 2) -> DataFrame:
    """Compute shortest travel times between all connected zones (Floyd-Warshall) from median route durations."""
    interzone_trips = trips.where(F.col(ORIGIN) != F.col(DESTINATION))
    edges = exact_percentiles(interzone_trips, ROUTE, MINUTES, {"minutes": 50}).where(
        F.col("trips") >= min_trips
    )
    zones, direct = build_route_matrix(edges, "minutes", absent=np.inf)

    shortest = direct.copy()
    for via in range(len(zones)):
        np.minimum(shortest, shortest[:, via, None] + shortest[via], out=shortest)

    pairs = np.nonzero(np.isfinite(shortest) & ~np.eye(len(zones), dtype=bool))
    paths = {
        "from_zone": zones[pairs[0]],
        "to_zone": zones[pairs[1]],
        "best_minutes": shortest[pairs],
        "direct_minutes": pa.array(direct[pairs], mask=np.isinf(direct[pairs])),
    }
    return trips.sparkSession.createDataFrame(pa.table(paths))


def detect_communities(trips: DataFrame) -> DataFrame:
    """Group the zones into densely connected communities, each identified by its lowest zone ID."""
    zones, flows = build_route_matrix(
        trips.where(F.col(ORIGIN) != F.col(DESTINATION)).groupBy(*ROUTE).count(),
        "count",
    )
    weights = flows + flows.T
    _, lowest_member, labels = np.unique(
        _maximise_modularity(weights), return_index=True, return_inverse=True
    )
    members = {
        "location_id": zones,
        "community_id": zones[lowest_member[labels]],
        "trips": weights.sum(axis=1).astype(np.int64),
    }
    return trips.sparkSession.createDataFrame(pa.table(members))


def _maximise_modularity(weights: np.ndarray, num_restarts: int = 8) -> np.ndarray:
    """Return community labels from the best of several seeded runs of the Louvain method (Blondel et al., 2008)."""
    degrees = weights.sum(axis=1)
    modularity_matrix = weights - np.outer(degrees, degrees) / max(degrees.sum(), 1)

    def score_modularity(labels: np.ndarray) -> float:
        return modularity_matrix[labels[:, None] == labels].sum()

    def run_louvain(rng: np.random.Generator) -> np.ndarray:
        labels = np.arange(len(weights))
        best_score = -np.inf
        while (score := score_modularity(labels)) > best_score:
            best_score = score
            # Move individual zones first, then aggregate each community into one node and move those.
            communities, labels = np.unique(
                _move_nodes(modularity_matrix, labels, rng), return_inverse=True
            )
            membership = np.eye(len(communities))[labels]
            labels = _move_nodes(
                membership.T @ modularity_matrix @ membership,
                np.arange(len(communities)),
                rng,
            )[labels]
        return labels

    return max(
        (run_louvain(np.random.default_rng(seed)) for seed in range(num_restarts)),
        key=score_modularity,
    )


def _move_nodes(
    modularity_matrix: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move each node to the community with the highest modularity gain, until no move improves modularity."""
    labels, moved = labels.copy(), True
    min_gain = 1e-9 * np.abs(modularity_matrix).max(initial=1)
    while moved:
        moved = False
        for node in rng.permutation(len(labels)):
            gains = np.bincount(labels, modularity_matrix[node], minlength=len(labels))
            gains[labels[node]] -= modularity_matrix[node, node]
            if gains.max() > gains[labels[node]] + min_gain:
                labels[node], moved = gains.argmax(), True
    return labels


def rank_zones_by_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each zone by PageRank, its long-run share of visits from a cab that keeps taking fares."""
    return compute_pagerank(read_valid_trips(spark, data_dir))


def zone_fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the shortest travel time between zones, including pairs connected only through other zones."""
    return compute_fastest_paths(read_valid_trips(spark, data_dir))


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect zone communities from trip flows, and add each zone's official district for comparison."""
    communities = detect_communities(read_valid_trips(spark, data_dir))
    return with_zone_details(
        communities,
        read_table(spark, data_dir, "zones"),
        "location_id",
        {"district": "district"},
    )
