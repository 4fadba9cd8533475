"""Tests for the graph algorithms, using dense matrix references and known topologies."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from flightlake.network.communities import detect_communities
from flightlake.network.components import find_daily_components
from flightlake.network.fewest_legs import compute_fewest_legs
from flightlake.network.hub_rank import compute_hub_rank
from flightlake.network.journeys import compute_earliest_arrivals
from flightlake.operators.components import connected_components
from flightlake.sources.parquet import read_flights
from tests.support import make_flight, table, values


def network(spark, routes):
    return table(spark, [make_flight(route) for route in routes])


def chain(length):
    return [f"{node:03}-{node + 1:03}" for node in range(length)]


def build_adjacency_matrix(flights):
    """Return the sorted airport codes and the origin-by-destination matrix of flight counts."""
    rows = values(
        flights, "origin_airport", "destination_airport", "cancelled", "diverted"
    )
    route_counts = Counter(
        (src, dst)
        for src, dst, *flags in rows
        if 1 not in flags and None not in (src, dst)
    )
    edges = {
        route: count for route, count in route_counts.items() if route[0] != route[1]
    }
    codes = sorted({code for route in edges for code in route})
    return codes, np.array(
        [[edges.get((src, dst), 0) for dst in codes] for src in codes]
    )


def assert_page_rank(flights):
    codes, adjacency = build_adjacency_matrix(flights)
    departures = adjacency.sum(axis=1)
    transitions = np.where(departures[:, None] > 0, adjacency, 1)
    transitions = transitions / transitions.sum(axis=1, keepdims=True)
    num_nodes = len(codes)
    scores = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transitions.T, np.full(num_nodes, 0.15 / num_nodes)
    )
    ranked = values(compute_hub_rank(flights))
    assert [row[:2] for row in ranked] == list(zip(codes, departures))
    assert np.abs([row[2] for row in ranked] - scores).sum() < 1e-8


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_hub_rank_matches_exact_page_rank(spark, request, folder):
    assert_page_rank(read_flights(spark, request.getfixturevalue(folder)))


@pytest.mark.parametrize(
    "routes",
    [["A-B"], ["A-B", "B-A"], [*chain(20), "H-X", "X-H", "H-Y", "Y-H"]],
    ids=["dead end", "settled from the start", "long chain and island"],
)
def test_hub_rank_handles_edge_case_graphs(spark, routes):
    assert_page_rank(network(spark, routes))


def test_fewest_legs_has_no_hop_limit(spark):
    shortest_paths = values(compute_fewest_legs(network(spark, chain(30))))
    assert shortest_paths == [
        ("AA", f"{a:03}", f"{b:03}", b - a) for a, b in combinations(range(31), 2)
    ]


def test_cancellation_splits_chain_into_two_components(spark):
    rows = [
        make_flight(route, cancelled=int(route == "039-040")) for route in chain(99)
    ]
    components = find_daily_components(table(spark, [*rows, make_flight("X-X")]))
    assert Counter(values(components, "component", "component_size")) == {
        ("000", 40): 40,
        ("040", 60): 60,
        ("X", 1): 1,
    }


def test_each_long_chain_forms_one_component(spark):
    edges = spark.range(299).filter("id <> 199").selectExpr("id AS a", "id + 1 AS b")
    component_ids = [
        component_id for _, component_id in values(connected_components(edges))
    ]
    assert component_ids == [component_ids[0]] * 200 + [component_ids[-1]] * 100
    assert component_ids[0] < 200 <= component_ids[-1]


def test_connection_can_beat_direct_flight_and_enable_onward_legs(spark):
    rows = [
        make_flight("S-A", scheduled_departure=600),
        make_flight("A-B", scheduled_departure=730),
        make_flight("S-B", scheduled_departure=1200),
        make_flight(
            "B-C", scheduled_departure=850, departure_delay=10, arrival_delay=5
        ),
        make_flight("B-D", scheduled_departure=859),
        make_flight("C-S", scheduled_departure=1500),
        make_flight("C-E", scheduled_departure=1500, day=3),
    ]
    arrivals = compute_earliest_arrivals(table(spark, rows), start="S")
    assert values(arrivals.drop("flight_date")) == [("A", 420), ("B", 510), ("C", 595)]


def test_detects_planted_communities(spark):
    regions = [[f"{region}{number}" for number in range(6)] for region in "ABC"]
    internal_routes = [
        f"{a}-{b}" for region in regions for a, b in combinations(region, 2)
    ]
    communities = detect_communities(
        network(spark, [*internal_routes * 3, "A0-B0", "B0-C0", "X-Y"])
    )
    members = defaultdict(list)
    for code, community in values(communities, "airport_code", "community"):
        members[community].append(code)
    assert members == {
        "A0": regions[0],
        "B0": regions[1],
        "C0": regions[2],
        "X": ["X", "Y"],
    }


def test_communities_meet_modularity_threshold_with_correct_metrics(spark, sample_dir):
    flights = read_flights(spark, sample_dir)
    codes, adjacency = build_adjacency_matrix(flights)
    traffic = adjacency + adjacency.T
    actual = detect_communities(flights).toArrow().sort_by("airport_code").to_pydict()
    assert actual["airport_code"] == codes

    same_community = np.equal.outer(actual["community"], actual["community"])
    totals = traffic.sum(axis=1)
    internal = (traffic * same_community).sum(axis=1)
    assert actual["traffic"] == totals.tolist()
    assert actual["community_size"] == same_community.sum(axis=1).tolist()
    assert actual["internal_share"] == pytest.approx(internal / totals)
    assert actual["community_share"] == pytest.approx(
        same_community @ internal / (same_community @ totals)
    )
    assert min(actual["community_share"]) > 0.5
    null_model_internal = totals @ same_community @ totals / totals.sum()
    assert (internal.sum() - null_model_internal) / totals.sum() > 0.28
