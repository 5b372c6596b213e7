"""Test the generic operators against brute force, using low thresholds to force work to split."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from sectorcast.operators.components import with_connected_component
from sectorcast.operators.hourly import latest_hourly
from sectorcast.operators.keys import with_surrogate_key
from sectorcast.operators.moments import Moments, moment_sums
from sectorcast.operators.skew import has_skewed_key, salted_join
from sectorcast.operators.spatial import (
    find_nearest,
    build_proximity_graph,
    join_within_distance,
)
from sectorcast.operators.timeline import get_max_as_of, with_history
from tests.brute_force import find_connected_components, haversine_km
from tests.builders import make_hourly_df
from tests.support import assert_same_rows, collect_rows

POINT_SCHEMA = "id long, point struct<lon: double, lat: double>"


def generate_scattered_points(seed):
    """Return points near a pole, across the antimeridian, in a sparse area and in a dense cluster."""
    uniform = random.Random(seed).uniform
    return [
        *[(uniform(-180, 180), uniform(89.7, 90)) for _ in range(40)],
        *[
            ((uniform(179.6, 180.4) + 180) % 360 - 180, uniform(-0.3, 0.3))
            for _ in range(60)
        ],
        *[(uniform(-33, -31), uniform(47, 48)) for _ in range(200)],
        *[(uniform(-32, -31.999), uniform(47.5, 47.501)) for _ in range(100)],
        *[(-32.5, 47.2)] * 5,
    ]


def group_by_component(components_df, id_col):
    groups = defaultdict(set)
    for member, component in collect_rows(components_df.select(id_col, "component")):
        groups[component].add(member)
    return set(map(frozenset, groups.values()))


@pytest.mark.parametrize("kind", ["decimal(6,2)", "decimal(12,4)"])
def test_latest_hourly_keeps_latest_issue_across_boundary_values(spark, kind):
    rng = random.Random(9)
    epoch = datetime(1970, 1, 1)
    microsecond = timedelta(microseconds=1)
    era = 2**42 * microsecond
    base_times = [epoch, epoch - era, epoch + 389 * era, datetime(2024, 3, 31, 1)]
    offsets = [
        0 * microsecond,
        microsecond,
        -microsecond,
        timedelta(hours=1),
        timedelta(hours=22),
        timedelta(hours=23),
    ]
    times = [
        None,
        datetime.min,
        datetime.max,
        *[base + offset for base in base_times for offset in offsets],
    ]
    temperatures = [None, *map(Decimal, ["-9999.99", "-0.01", "0", "0.29", "9999.99"])]
    sectors = [None, *map(str, range(40))]
    rows = [
        tuple(map(rng.choice, (sectors, times, times, temperatures)))
        for _ in range(4000)
    ]

    def sort_key(row):
        return [(value is not None, value) for value in row[2:]]

    expected = {row[:2]: row for row in sorted(rows, key=sort_key)}
    hourly_df = make_hourly_df(spark, *rows)
    hourly_df = hourly_df.withColumn(
        "screen_temperature", col("screen_temperature").cast(kind)
    )
    assert_same_rows(latest_hourly(hourly_df), list(expected.values()))


def test_surrogate_keys_are_unique_and_independent_of_partitioning(spark):
    members_df = spark.range(20_000).selectExpr("nullif(string(id), '7') AS name")
    single_partition_df, multi_partition_df = (
        with_surrogate_key(members_df.repartition(n), "key", above=50) for n in (1, 9)
    )
    keys = {key for key, _ in collect_rows(single_partition_df)}
    assert len(keys) == 20_000 and min(keys) > 50
    assert_same_rows(single_partition_df, multi_partition_df)


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    left_df = spark.range(40).selectExpr("nullif(id % 4, 3) AS key", "id AS a")
    right_df = spark.range(1200).selectExpr(
        "nullif(greatest(id - 1196, 0), 2) AS key", "id AS b"
    )
    joined_df = salted_join(left_df, right_df, ["key"], max_partners=20)
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    partition_sizes = [
        n for _, n in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


@pytest.fixture(scope="module")
def events():
    rng = random.Random(1)
    midnight = datetime(2024, 3, 31)
    return [
        (key, midnight + timedelta(minutes=minute), rng.choice([None, *range(minute)]))
        for key, size in [("hot", 200), ("cold", 3), ("single", 1)]
        for minute in rng.sample(range(600), size)
    ]


@pytest.mark.parametrize("by_hour", [False, True])
def test_with_history_adds_prior_count_prior_max_and_next_time(spark, events, by_hour):
    expected = []
    for key, time, value in events:
        prior_values = [v for k, t, v in events if k == key and t < time]
        prior_max = max((v for v in prior_values if v is not None), default=None)
        next_time = min(
            (t for k, t, _ in events if k == key and t > time), default=None
        )
        expected.append((key, time, value, len(prior_values), prior_max, next_time))
    events_df = spark.createDataFrame(
        events, "key string, time timestamp_ntz, value long"
    )
    assert_same_rows(
        with_history(events_df, ["key"], "time", "value", by_hour=by_hour), expected
    )


def test_skewed_as_of_lookup_includes_events_at_or_before_lookup_time(spark, events):
    times = [
        datetime(2024, 3, 30, 23) + timedelta(minutes=7 * step) for step in range(100)
    ]
    lookups = [(key, time) for key in ("hot", "cold", "unknown") for time in times]
    non_null_events = [event for event in events if event[2] is not None]
    expected = [
        (
            key,
            time,
            max(
                (v for k, t, v in non_null_events if k == key and t <= time),
                default=None,
            ),
        )
        for key, time in lookups
    ]
    events_df = spark.createDataFrame(
        events, "key string, time timestamp_ntz, value long"
    )
    lookups_df = spark.createDataFrame(lookups * 2, "key string, time timestamp_ntz")
    assert has_skewed_key(events_df, ["key"], 199) and not has_skewed_key(
        events_df, ["key"], 200
    )
    assert_same_rows(
        get_max_as_of(lookups_df, events_df, ["key"], "time", "value", 199), expected
    )


@pytest.mark.parametrize("max_cell_rows", [10, 10_000])
def test_distance_join_returns_each_pair_within_radius_once(spark, max_cell_rows):
    left = list(enumerate(generate_scattered_points(1)))
    right = list(enumerate(generate_scattered_points(2)))
    right_df = spark.createDataFrame(right, POINT_SCHEMA).toDF(
        "other_id", "other_point"
    )
    joined_df = join_within_distance(
        spark.createDataFrame(left, POINT_SCHEMA), right_df, 10, (), max_cell_rows
    )
    expected = [
        (i, j, km)
        for i, a in left
        for j, b in right
        if (km := haversine_km(a, b)) <= 10
    ]
    assert_same_rows(joined_df.select("id", "other_id", "distance_km"), expected)


def test_find_nearest_matches_brute_force_across_point_densities(spark):
    query_points = [*generate_scattered_points(3), (0.0, 0.0)]
    candidates = generate_scattered_points(4)[::2]
    nearest = {
        p: min((haversine_km(p, c), i) for i, c in enumerate(candidates))
        for p in query_points
    }
    expected = [(*point, i, km) for point, (km, i) in nearest.items() if km <= 25]
    dfs = [
        spark.createDataFrame(list(enumerate(points)), POINT_SCHEMA)
        for points in (query_points, candidates)
    ]
    assert_same_rows(
        find_nearest(*dfs, "id", 25).select("point.*", "id", "distance_km"), expected
    )


@pytest.mark.parametrize("radius_km", [0.03, 6, 10])
def test_proximity_graph_components_match_brute_force(spark, radius_km):
    points = list(enumerate(generate_scattered_points(5)))
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(points, 2)
        if haversine_km(a, b) <= radius_km
    ]
    points_df = spark.createDataFrame(points, POINT_SCHEMA)
    components_df = with_connected_component(
        *build_proximity_graph(points_df, radius_km, on=[])
    )
    assert group_by_component(components_df, "id") == find_connected_components(
        range(len(points)), edges
    )


def generate_dense_cluster(seed, lat, size=700):
    """Return random points within 200 metres of longitude 0 at the given latitude."""
    uniform = random.Random(seed).uniform
    candidates = (
        (uniform(-0.003, 0.003), lat + uniform(-0.002, 0.002)) for _ in range(9 * size)
    )
    return [point for point in candidates if haversine_km(point, (0, lat)) <= 0.2][
        :size
    ]


def test_find_nearest_matches_brute_force_for_distant_dense_cluster(spark):
    query_points = generate_dense_cluster(1, 50)
    candidates = generate_dense_cluster(2, 50.1)
    nearest = {
        p: min((haversine_km(p, c), i) for i, c in enumerate(candidates))
        for p in query_points
    }
    dfs = [
        spark.createDataFrame(list(enumerate(points)), POINT_SCHEMA)
        for points in (query_points, candidates)
    ]
    nearest_df = find_nearest(*dfs, "id", 25).select("point.*", "distance_km", "id")
    assert_same_rows(
        nearest_df, [(*point, *neighbour) for point, neighbour in nearest.items()]
    )


@pytest.mark.parametrize("margin_km, groups", [(-1e-4, 2), (1e-4, 1)])
def test_dense_clusters_connect_only_when_closest_pair_is_within_radius(
    spark, margin_km, groups
):
    south = generate_dense_cluster(1, 50)
    north = generate_dense_cluster(2, 50.09)
    radius_km = min(haversine_km(a, b) for a in south for b in north) + margin_km
    points_df = spark.createDataFrame(list(enumerate(south + north)), POINT_SCHEMA)
    components_df = with_connected_component(
        *build_proximity_graph(points_df, radius_km, on=[], max_cell_rows=20)
    )
    assert len(group_by_component(components_df, "id")) == groups


def test_connected_components_merge_across_chunks(spark):
    nodes = random.Random(6).sample(range(-(10**15), 10**15), 900)
    chain = pairwise(nodes[:500])
    star = [(nodes[500], leaf) for leaf in nodes[500:800]]
    edges = [*chain, *star, *zip(nodes[800:840], nodes[840:880])]
    components_df = with_connected_component(
        spark.createDataFrame([(node,) for node in nodes], "node long"),
        spark.createDataFrame(edges, "src long, dst long"),
        edges_per_chunk=64,
    )
    assert group_by_component(components_df, "node") == find_connected_components(
        nodes, edges
    )


@pytest.fixture(scope="module")
def ring_road():
    """Return weighted edges for a low-cost cycle, high-cost hub spokes and a disconnected pair."""
    rng = random.Random(8)
    ring = [(f"S{i:02}", f"S{(i + 1) % 24:02}", rng.randint(0, 9)) for i in range(24)]
    spokes = [("HUB", f"S{i:02}", rng.randint(15, 40)) for i in range(0, 24, 5)]
    return [*ring, *spokes, ("S03", "S02", 50), ("S04", "S04", 0), ("X1", "X2", 1)]


def test_residuals_match_least_squares_and_stop_at_collinear_column(spark):
    df = spark.range(50).selectExpr(
        "id AS a", "a * a % 17 AS b", "a % 5 AS y", "a - 2 * b AS d"
    )
    data = np.array(df.collect(), dtype=float)
    design_matrix = np.column_stack([np.ones(50), data[:, :2]])
    expected_coefs, (expected_rss,), *_ = np.linalg.lstsq(design_matrix, data[:, 2])

    y_residual = Moments.of(df.select(moment_sums("aby")).first()[0]).residuals()[-1]
    assert [
        -float(w) for w in (y_residual.constant, *y_residual.weights[:2])
    ] == pytest.approx(expected_coefs)
    assert float(y_residual.sum_of_squares) == pytest.approx(expected_rss)
    collinear_residuals = Moments.of(
        df.select(moment_sums("abdy")).first()[0]
    ).residuals()
    assert [bool(residual.sum_of_squares) for residual in collinear_residuals] == [
        True,
        True,
        False,
    ]
