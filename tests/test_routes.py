"""Test approximate aggregates and graph algorithms against exact reference values."""

import math
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from cabtally.operators.joins import Lookup
from cabtally.plans.routes import service_areas, zone_rank
from cabtally.plans.routes.estimates import (
    approx_distinct_routes,
    approx_duration_quantiles,
    build_daily_route_sketches,
    estimate_distinct_routes,
)
from cabtally.sources.tables import read_table
from cabtally.sql_statements import load_sql
from tests.builders import make_df, collect_sorted_rows, trip
from tests.comparison import connect


def route(origin, destination, **fields):
    return trip(pickup_location_id=origin, dropoff_location_id=destination, **fields)


def solve_pagerank(routes, damping):
    """Return the inbound trip count and exact PageRank per (vendor, zone), solving the linear system directly."""
    edges_by_vendor, ranks = defaultdict(list), {}
    for vendor, *endpoints in routes:
        edges_by_vendor[vendor].append(endpoints)
    for vendor, edges in edges_by_vendor.items():
        zones = sorted({zone for edge in edges for zone in edge})
        transitions = np.zeros((len(zones), len(zones)))
        for origin, destination in edges:
            transitions[zones.index(origin), zones.index(destination)] += 1
        inbound_counts = transitions.sum(axis=0)
        transitions[transitions.sum(axis=1) == 0] = 1
        transitions /= transitions.sum(axis=1, keepdims=True)
        teleport = np.full(len(zones), (1 - damping) / len(zones))
        scores = np.linalg.solve(np.eye(len(zones)) - damping * transitions.T, teleport)
        ranks.update(
            {
                (vendor, zone): metrics
                for zone, *metrics in zip(zones, inbound_counts, scores)
            }
        )
    return ranks


def assert_ranks(trips_df, damping, tolerance):
    routes = collect_sorted_rows(
        trips_df.select(
            "vendor_id", "pickup_location_id", "dropoff_location_id"
        ).dropna()
    )
    expected = sorted(
        (*key, *metrics) for key, metrics in solve_pagerank(routes, damping).items()
    )
    actual = collect_sorted_rows(
        zone_rank.compute_zone_pagerank(trips_df, damping, tolerance)
    )
    np.testing.assert_allclose(actual, expected, rtol=0, atol=20 * tolerance)


def test_pagerank_matches_exact_solution(spark, awkward_dir):
    assert_ranks(read_table(spark, awkward_dir, "trips"), damping=0.85, tolerance=1e-12)


def test_pagerank_handles_vendor_too_large_for_one_task(spark, monkeypatch):
    monkeypatch.setattr(zone_rank, "ROUTES_PER_TASK", 2)
    trips = [
        route(1, 2),
        route(1, 2),
        route(1, 3),
        route(2, 1),
        route(2, 2),
        route(4, 1),
        route(5, 6, vendor_id=2),
    ]
    assert_ranks(make_df(spark, trips), damping=0.3, tolerance=1e-6)


def compute_modularity(adjacency, areas):
    degree_share = adjacency.sum(axis=1) / adjacency.sum()
    return (adjacency / adjacency.sum() - np.outer(degree_share, degree_share))[
        areas[:, None] == areas
    ].sum()


def test_service_area_modularity_is_locally_optimal_and_at_least_district_baseline(
    spark, small_dir
):
    zones, trip_counts, areas = map(
        np.array,
        zip(*collect_sorted_rows(service_areas.zone_service_areas(spark, small_dir))),
    )
    conn = connect(small_dir)
    district_by_zone = dict(
        conn.execute("SELECT location_id, district FROM city_zones").fetchall()
    )
    adjacency = np.zeros((len(zones), len(zones)))
    for edge in conn.execute(
        "SELECT pickup_location_id, dropoff_location_id FROM trips"
    ).fetchall():
        if edge[0] != edge[1] and set(edge) <= district_by_zone.keys():
            adjacency[tuple(np.searchsorted(zones, edge))] += 1
    adjacency += adjacency.T

    modularity = compute_modularity(adjacency, areas)
    assert list(trip_counts) == list(adjacency.sum(axis=1))
    assert all(area == zones[areas == area].min() for area in areas)
    assert modularity >= compute_modularity(
        adjacency, np.array([str(district_by_zone[zone]) for zone in zones])
    )
    moves = [
        np.where(zones == zone, area, areas) for zone in zones for area in {*areas, -1}
    ]
    merges = [
        np.where(areas == source, target, areas)
        for source, target in combinations(set(areas), 2)
    ]
    assert (
        max(compute_modularity(adjacency, candidate) for candidate in moves + merges)
        <= modularity + 1e-9
    )


def test_zones_without_trips_do_not_affect_service_areas(spark, data_root):
    trips_df, zones_df = (
        read_table(spark, f"{data_root}/sf0.001", name)
        for name in ("trips", "city_zones")
    )
    unused_df = make_df(
        spark,
        [{"location_id": 10_000 + n, "district": "Heath"} for n in range(2000)],
        "city_zones",
    )
    baseline_df, padded_df = (
        service_areas.detect_service_areas(trips_df, Lookup.of(df), 0.02)
        for df in (zones_df, zones_df.union(unused_df))
    )
    assert collect_sorted_rows(baseline_df) == collect_sorted_rows(padded_df)


@pytest.mark.parametrize(
    "districts",
    [[None] * 7, ["Hill", "Quay", "Hill", None, "Quay", "Park", None]],
    ids=str,
)
def test_two_loosely_connected_cliques_form_two_service_areas(spark, districts):
    zone_lookup = Lookup.of(
        make_df(spark, [{"district": district} for district in districts], "city_zones")
    )
    clique_trips = [
        route(*edge)
        for clique in ((1, 3, 5), (2, 4, 6))
        for edge in combinations(clique, 2)
    ]
    trips_df = make_df(
        spark,
        [*clique_trips * 3, route(5, 6), route(7, 7), route(1, 99), route(None, 2)],
    )
    expected = [(zone, 6 + (zone >= 5), 2 - zone % 2) for zone in range(1, 7)]
    assert (
        collect_sorted_rows(service_areas.detect_service_areas(trips_df, zone_lookup))
        == expected
    )


def test_merges_areas_when_no_single_zone_move_improves_modularity(spark):
    zone_lookup = Lookup.of(
        make_df(spark, [{"district": district} for district in "aabbcc"], "city_zones")
    )
    edge_weights = {(1, 2): 3, (3, 4): 3, (1, 3): 2, (2, 4): 2, (5, 6): 30}
    trips_df = make_df(
        spark,
        [route(*edge) for edge, count in edge_weights.items() for _ in range(count)],
    )
    assert (
        collect_sorted_rows(
            service_areas.detect_service_areas(trips_df, zone_lookup), "area_id"
        )
        == [(1,)] * 4 + [(5,)] * 2
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "large_dir"])
def test_duration_quantile_rank_error_is_within_half_a_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    query = f"""
        SELECT vendor_id, pickup_ts::DATE AS day, list_sort(list(micros // 1000000))
        FROM ({load_sql("timed_trips")}) GROUP BY vendor_id, ROLLUP (day)"""
    durations = {
        (vendor, day): values
        for vendor, day, values in connect(data_dir).execute(query).fetchall()
    }
    for vendor, day, count, *estimates in collect_sorted_rows(
        approx_duration_quantiles(spark, data_dir)
    ):
        values = durations.pop((vendor, day))
        assert count == len(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count) + 1
            assert (
                values[max(min_rank, 1) - 1]
                <= estimate
                <= values[min(max_rank, count) - 1]
            )
    assert not durations


@pytest.mark.parametrize("tables", ["awkward_dir", "large_dir"])
def test_route_estimates_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    query = f"""
        SELECT vendor_id, kind, date_trunc(kind, pickup_ts)::DATE, count(*),
               count(DISTINCT (pickup_location_id, dropoff_location_id))
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS kind FROM ({load_sql("utc_trips")}))
        WHERE COLUMNS('vendor_id|pickup_ts|location_id') IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    exact_counts = connect(data_dir).execute(query).fetchall()
    for actual, expected in zip(
        collect_sorted_rows(approx_distinct_routes(spark, data_dir)),
        exact_counts,
        strict=True,
    ):
        assert actual[:4] == expected[:4]
        assert actual[4] == pytest.approx(expected[4], rel=0.05)


def test_route_estimates_ignore_duplicates_and_row_order(spark):
    trips_df = spark.range(30_000).selectExpr(
        "1 AS vendor_id",
        "timestamp_seconds(0) AS pickup_ts",
        "int(id div 200) AS pickup_location_id",
        "int(id % 200 - 100) AS dropoff_location_id",
    )
    duplicated_df = trips_df.union(trips_df).repartition(5)
    baseline, with_duplicates = (
        collect_sorted_rows(
            estimate_distinct_routes(build_daily_route_sketches(df)), "route_estimate"
        )
        for df in (trips_df, duplicated_df)
    )
    assert baseline == with_duplicates
    assert baseline[0][0] == pytest.approx(30_000, rel=0.05)
