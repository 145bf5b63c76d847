"""Test zone graph algorithms and trip chaining against brute-force references."""

import itertools
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from meterworks.network.cab_days import (
    chain_trips_into_cab_days,
    resolve_trip_chains,
    link_trips,
)
from meterworks.network.neighbours import count_shareable_trips
from meterworks.network.zone_graph import (
    detect_communities,
    rank_zones_by_flow,
    zone_communities,
    zone_fastest_paths,
)
from tests.builders import record, collect_sorted_rows, trips
from tests.comparison import run_sql
from tests.work_done import stages_run


def load_valid_trip_rows(data_dir):
    columns = "row_id, pickup, dropoff, pulocationid AS origin, dolocationid AS destination, seconds / 60 AS minutes"
    return list(
        run_sql(data_dir, f"SELECT {columns} FROM {{{{valid_trips trips_raw}}}}")
        .to_pandas()
        .itertuples()
    )


@pytest.fixture(params=["small_data", "awkward_data", "no_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_cab_days_match_fifo_queue_simulation(spark, data_dir):
    queues, expected = defaultdict(list), []
    for trip in sorted(
        load_valid_trip_rows(data_dir), key=lambda trip: (trip.pickup, trip.row_id)
    ):
        day = trip.pickup.date()
        queue = queues[day, trip.origin]
        previous_id, cab_id, leg = None, trip.row_id, 0
        if queue and min(queue)[0] <= trip.pickup:
            _, previous_id, cab_id, leg = queue.pop(queue.index(min(queue)))
        queues[day, trip.destination].append(
            (trip.dropoff, trip.row_id, cab_id, leg + 1)
        )
        expected.append((trip.row_id, day, previous_id, cab_id, leg + 1))
    assert collect_sorted_rows(chain_trips_into_cab_days(spark, data_dir)) == sorted(
        expected
    )


def test_full_day_of_consecutive_trips_resolves_to_one_chain(spark):
    pickup_times = (
        datetime(2018, 1, 5) + timedelta(minutes=minute) for minute in range(1_441)
    )
    chained_df = resolve_trip_chains(
        link_trips(
            trips(
                spark, *(record(pickup, 60, dolocationid=10) for pickup in pickup_times)
            )
        )
    )
    assert collect_sorted_rows(chained_df, "cab_id", "leg_no") == [
        *((1, leg) for leg in range(1, 1_441)),
        (1_441, 1),
    ]


def test_shareable_trip_counts_match_pairwise_comparison(spark, awkward_data):
    gaps_by_trip = defaultdict(list)
    for trip, candidate in itertools.permutations(
        load_valid_trip_rows(awkward_data), 2
    ):
        if (trip.origin, trip.destination) == (candidate.origin, candidate.destination):
            if (gap := abs(trip.pickup - candidate.pickup).total_seconds()) <= 300:
                gaps_by_trip[trip.row_id].append(gap)
    actual = collect_sorted_rows(
        count_shareable_trips(spark, awkward_data),
        "row_id",
        "partners",
        "nearest_seconds",
    )
    assert actual == sorted(
        (row_id, len(gaps), pytest.approx(min(gaps)))
        for row_id, gaps in gaps_by_trip.items()
    )


def test_zone_ranks_match_pagerank_power_iteration(spark, data_dir):
    routes = Counter(
        (trip.origin, trip.destination) for trip in load_valid_trip_rows(data_dir)
    )
    pickups, dropoffs = (
        Counter(route[endpoint] for route in routes.elements()) for endpoint in (0, 1)
    )
    scores = {zone: 1 / len(pickups | dropoffs) for zone in pickups | dropoffs}
    for _ in range(200):
        contributions = Counter()
        for (origin, destination), count in routes.items():
            contributions[destination] += (
                0.85 * scores[origin] * count / pickups[origin]
            )
        teleport_mass = 1 - contributions.total()
        scores = {
            zone: contributions[zone] + teleport_mass / len(scores) for zone in scores
        }
    assert collect_sorted_rows(rank_zones_by_flow(spark, data_dir)) == [
        (zone, pytest.approx(score, rel=1e-9), pickups[zone], dropoffs[zone])
        for zone, score in sorted(scores.items())
    ]


def test_fastest_paths_match_dijkstra_from_every_zone(spark, data_dir):
    durations = defaultdict(list)
    adjacency = defaultdict(dict)
    for trip in load_valid_trip_rows(data_dir):
        durations[trip.origin, trip.destination].append(trip.minutes)
    for (origin, destination), minutes in durations.items():
        if origin != destination and len(minutes) >= 2:
            adjacency[origin][destination] = sorted(minutes)[(len(minutes) - 1) // 2]

    expected = []
    for start in sorted(adjacency):
        shortest, frontier = {}, {start: 0.0}
        while frontier:
            zone = min(frontier, key=frontier.get)
            shortest[zone] = frontier.pop(zone)
            for neighbour, minutes in adjacency.get(zone, {}).items():
                if neighbour not in shortest:
                    frontier[neighbour] = min(
                        frontier.get(neighbour, float("inf")), shortest[zone] + minutes
                    )
        del shortest[start]
        expected += [
            (start, end, pytest.approx(shortest[end]), adjacency[start].get(end))
            for end in sorted(shortest)
        ]
    assert collect_sorted_rows(zone_fastest_paths(spark, data_dir)) == expected


def test_community_modularity_is_at_least_district_modularity(spark, data_dir):
    edges = [
        (trip.origin, trip.destination)
        for trip in load_valid_trip_rows(data_dir)
        if trip.origin != trip.destination
    ]
    degrees = Counter(itertools.chain(*edges))

    def compute_modularity(labels):
        community_degrees = Counter(labels[zone] for zone in degrees.elements())
        internal_edge_fraction = sum(
            1 / len(edges) for src, dst in edges if labels[src] == labels[dst]
        )
        return internal_edge_fraction - sum(
            (degree / degrees.total()) ** 2 for degree in community_degrees.values()
        )

    rows = zone_communities(spark, data_dir).collect()
    community_by_zone = {row.location_id: row.community_id for row in rows}
    assert {row.location_id: row.trips for row in rows} == degrees
    assert all(
        community_by_zone[community_id] == community_id <= zone
        for zone, community_id in community_by_zone.items()
    )
    assert (
        compute_modularity(community_by_zone)
        >= max(0, compute_modularity({row.location_id: row.district for row in rows}))
        - 1e-9
    )


def test_two_cliques_joined_by_one_edge_form_two_communities(spark):
    routes = [
        *itertools.permutations([1, 3, 5], 2),
        *itertools.permutations([2, 4, 6], 2),
        (5, 6),
        (9, 9),
    ]
    communities_df = detect_communities(
        trips(
            spark,
            *(record(pulocationid=start, dolocationid=end) for start, end in routes),
        )
    )
    assert collect_sorted_rows(communities_df, "location_id", "community_id") == [
        (1, 1),
        (2, 2),
        (3, 1),
        (4, 2),
        (5, 1),
        (6, 2),
    ]


def test_trip_chaining_keeps_shuffle_records_per_task_bounded(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.meterworks.smallTableBytes", "0")
    session.conf.set("spark.meterworks.rowsPerTask", "2000")
    legs = itertools.product(range(1, 21), range(1, 101), range(3))
    trip_records = [
        record(datetime(2018, 1, day, leg), pulocationid=zone, dolocationid=zone)
        for day, zone, leg in legs
    ]
    with stages_run(session) as stages:
        actual = collect_sorted_rows(
            resolve_trip_chains(link_trips(trips(session, *trip_records))),
            "row_id",
            "cab_id",
            "leg_no",
        )
    assert actual == [
        (index + 1, index - index % 3 + 1, index % 3 + 1) for index in range(6_000)
    ]
    assert (
        0
        < max(stage.shuffleReadRecords() / stage.numTasks() for stage in stages)
        <= 2_000
    )
