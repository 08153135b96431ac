"""Test connected components, clustering and nearest-neighbour search against brute force."""

import math
import random
from collections import defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from hazardlake.operators import grid
from hazardlake.operators.clusters import LinkCriteria, with_clusters
from hazardlake.operators.components import connected_components
from hazardlake.operators.nearest import find_nearest_within_radius
from hazardlake.session import session_setting
from tests.support import at, rows

KM_PER_DEGREE = 6371 * math.pi / 180
POINT_SCHEMA = "id bigint, lat double, lon double"


def haversine_km(a, b) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, point[1:3]) for point in (a, b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(math.sqrt(min(1, math.sin((lat_b - lat_a) / 2) ** 2 + lon_term)))
    )


def collect_clusters(assignments) -> set[frozenset]:
    members = defaultdict(set)
    for node, label in assignments:
        members[label].add(node)
    return set(map(frozenset, members.values()))


def brute_force_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, component_by_node.values()))


def generate_random_points(rng, count, lat, lon, spread_km) -> list[tuple]:
    lat_spread = spread_km / KM_PER_DEGREE
    lon_spread = lat_spread / max(math.cos(math.radians(lat)), 0.003)
    return [
        (
            min(90.0, lat + rng.uniform(-lat_spread, lat_spread)),
            (lon + rng.uniform(-lon_spread, lon_spread) + 180) % 360 - 180,
        )
        for _ in range(count)
    ]


def with_ids(points) -> list[tuple]:
    return [(n, *point) for n, point in enumerate(points)]


def cluster_points(spark, points, schema, criteria) -> set[frozenset]:
    clustered_df = with_clusters(spark.createDataFrame(points, schema), criteria)
    assignments = clustered_df.select("id", "cluster").collect()
    assert len(assignments) == len(points)
    return collect_clusters(assignments)


@pytest.fixture(
    params=[(grid.SAMPLE_SIZE, grid.LAST_LEVEL), (3, grid.LAST_LEVEL), (3, 1)],
    ids=["usual samples", "tiny samples", "crowded last level"],
)
def any_sample_size(request, monkeypatch):
    """Vary the grid's sample size and depth. Tiny samples force nearly every cell to subdivide."""
    monkeypatch.setattr(grid, "SAMPLE_SIZE", request.param[0])
    monkeypatch.setattr(grid, "LAST_LEVEL", request.param[1])


def test_connected_components_of_chain_star_and_random_graphs_across_partitions(spark):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(600)] + [(-1, -n) for n in range(1, 300)]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(250)
    ]
    edges_df = spark.createDataFrame(edges, "source bigint, target bigint").repartition(
        8
    )
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        actual = connected_components(edges_df).collect()
    assert collect_clusters(actual) == brute_force_components(
        {node for edge in edges for node in edge}, edges
    )


def test_clusters_match_brute_force_including_pole_and_antimeridian(
    spark, any_sample_size
):
    rng = random.Random(2)
    coords = generate_random_points(rng, 250, 36, 127, 130) + generate_random_points(
        rng, 120, 36, 127, 3
    )
    coords += generate_random_points(rng, 60, 0, 180, 60) + generate_random_points(
        rng, 60, 89.8, 0, 50
    )
    coords += [(10.0, 10.0)] * 70
    points = [(*point, point[0] % 2) for point in with_ids(coords)]
    edges = [
        (a[0], b[0])
        for a, b in combinations(points, 2)
        if a[3] == b[3] and haversine_km(a, b) <= 15
    ]
    actual = cluster_points(
        spark, points, f"{POINT_SCHEMA}, day int", LinkCriteria(15, same=["day"])
    )
    assert actual == brute_force_components(range(len(points)), edges)


@pytest.mark.parametrize(("bridge_km", "count"), [(14.99, 1), (15.01, 2)])
def test_dense_clusters_merge_only_when_closest_pair_is_within_radius(
    spark, bridge_km, count
):
    rng = random.Random(3)
    south = generate_random_points(rng, 300, 36 - 0.4 / KM_PER_DEGREE, 127, 0.3)
    north = generate_random_points(rng, 300, 36 + 15.4 / KM_PER_DEGREE, 127, 0.3)
    bridge = [(36.0, 127.0), (36 + bridge_km / KM_PER_DEGREE, 127.0)]
    assert (
        len(
            cluster_points(
                spark, with_ids(south + north + bridge), POINT_SCHEMA, LinkCriteria(15)
            )
        )
        == count
    )


def test_spatiotemporal_clusters_match_brute_force(spark, any_sample_size):
    rng, week = random.Random(4), timedelta(hours=168)
    coords = generate_random_points(rng, 250, 36, 127, 60) + generate_random_points(
        rng, 150, 36, 127, 2
    )
    events = [
        (*coord, at("1969-06-01") + rng.randrange(200) * week / 2) for coord in coords
    ]
    start = at("2024-01-01")
    boundary_times = (start, start + week, start + 2 * week + timedelta(seconds=1))
    events += [(0.0, 0.0, time) for time in boundary_times]
    points = with_ids(events)
    edges = [
        (a[0], b[0])
        for a, b in combinations(points, 2)
        if abs(a[3] - b[3]) <= week and haversine_km(a, b) <= 20
    ]
    criteria = LinkCriteria(20, time="time", max_gap=week)
    actual = cluster_points(
        spark, points, f"{POINT_SCHEMA}, time timestamp_ntz", criteria
    )
    assert actual == brute_force_components(range(len(points)), edges)


def test_nearest_sites_match_brute_force(spark, any_sample_size):
    rng = random.Random(5)
    coords = generate_random_points(rng, 80, 36, 127, 150) + generate_random_points(
        rng, 200, 36, 127, 1
    )
    coords += (
        generate_random_points(rng, 100, 36.5, 127.5, 0.001)
        + [(0.0, 179.99)] * 60
        + [(90.0, 5.0)]
    )
    rng.shuffle(coords)
    sites = with_ids(coords)
    query_points = with_ids(
        generate_random_points(rng, 120, 36, 127, 200)
        + generate_random_points(rng, 30, 36, 127, 2)
        + generate_random_points(rng, 10, 36.5, 127.5, 3)
        + [(0.0, -179.99), (89.9, -100.0), (-36.0, -53.0)]
    )
    actual_df = find_nearest_within_radius(
        spark.createDataFrame(query_points, POINT_SCHEMA),
        spark.createDataFrame(sites, POINT_SCHEMA),
        "id",
        30,
    )
    nearest = {
        point[0]: min((round(haversine_km(point, s), 3), s[0]) for s in sites)
        for point in query_points
    }
    expected = [
        (n, site, distance) for n, (distance, site) in nearest.items() if distance <= 30
    ]
    assert rows(actual_df) == expected
