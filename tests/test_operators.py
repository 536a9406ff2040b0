"""Tests that compare the generic operators with window functions and brute-force implementations."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from skyledger.functions.geo import Point
from skyledger.operators.asof import join_next_event
from skyledger.operators.frequent import merge_frequent_items
from skyledger.operators.graphs import (
    symmetrize_edges,
    connected_components,
    pagerank,
    shortest_paths,
)
from skyledger.operators.local_copies import drop_duplicates_within_batch
from skyledger.operators.nearest import join_nearest
from skyledger.operators.proximity import Band, join_within_radius
from skyledger.operators.quantiles import cumulative_counts, quantile
from skyledger.operators.sequences import Sequences
from skyledger.operators.simplify import simplify
from skyledger.plans.tracks.manoeuvres import find_encounters
from skyledger.plans.tracks.playback import simplify_tracks
from skyledger.sqlfiles import load_sql
from skyledger.storage.workspace import materialize
from tests.compare import assert_same_rows, great_circle_km, to_tuples, run_sql
from tests.tables import create_df_from_tuples, values

BOUNDARY_POSITIONS = [
    (90.0, 0.0),
    (-90.0, 77.0),
    (0.0, 180.0),
    (0.0, -180.0),
    (89.9, 179.9),
    (45.0, 0.0),
]


@pytest.fixture
def rng():
    return random.Random(1)


@pytest.fixture
def skewed(spark, rng):
    """Build a DataFrame with a hot key on half the rows, null keys, and a sort column with gaps and an outlier."""
    ticks = [*rng.sample(range(-5000, 5000), 2000), 2**62]
    rows = [
        (
            rng.choice(["hot", "hot", None, f"k{t % 50}"]),
            t,
            rng.choice([None, *range(9)]),
        )
        for t in ticks
    ]
    return create_df_from_tuples(spark, "key tick value", rows)


def scattered(rng, count, stddev):
    """Generate random points near the poles, the antimeridian and grid cell boundaries."""
    jittered = (
        (lat + rng.gauss(0, stddev), lon + rng.gauss(0, stddev))
        for lat, lon in BOUNDARY_POSITIONS * count
    )
    return [(lat, (lon + 180) % 360 - 180) for lat, lon in jittered if abs(lat) <= 90]


@pytest.mark.parametrize("width", [1, 37, 10**6, None])
def test_sequences_match_window_functions(skewed, width):
    sequence_args = (skewed, ["key"], ["tick"])
    sequences = (
        Sequences.by_width(*sequence_args, width)
        if width
        else Sequences.by_quantile(*sequence_args)
    )
    chunked = (
        sequences.with_neighbours(previous=["tick", "value"], following=["value"])
        .materialized()
        .with_totals(
            running={"so_far": (F.sum, "value")}, overall={"total": (F.sum, "value")}
        )
        .with_totals(running={"least_ahead": (F.min, "value")}, backwards=True)
    )
    ascending_window = Window.partitionBy("key").orderBy("tick")
    expected = skewed.select(
        "*",
        F.lag(F.struct("tick", "value")).over(ascending_window),
        F.lead(F.struct("value")).over(ascending_window),
        F.sum("value").over(ascending_window),
        F.sum("value").over(Window.partitionBy("key")),
        F.min("value").over(Window.partitionBy("key").orderBy(F.desc("tick"))),
    )
    assert_same_rows(chunked.rows.collect(), expected.collect())


def test_hot_key_is_split_across_chunks(skewed):
    chunk_sizes = (
        Sequences.by_quantile(skewed, ["key"], ["tick"])
        .chunked.groupBy("key", "_chunk")
        .count()
    )
    assert chunk_sizes.agg(F.max("count")).first()[0] < skewed.count() / 20


@pytest.mark.parametrize("kind", ["long", "double"])
def test_quantiles_are_exact(skewed, kind):
    df = skewed.filter("tick < 5000").select(
        "key", (F.floor(F.col("tick") / 7) * 99).cast(kind).alias("x")
    )
    percentiles = (5, 50, 95, 100)
    actual = (
        cumulative_counts(df, ["key"], "x")
        .groupBy("key")
        .agg(*(quantile("x", p) for p in percentiles))
    )
    groups = df.groupBy("key").agg(F.sort_array(F.collect_list("x"))).collect()
    expected = [
        (key, *(xs[math.ceil(p * len(xs) / 100) - 1] for p in percentiles))
        for key, xs in groups
    ]
    assert_same_rows(actual.collect(), expected)


def test_asof_join_matches_strictly_later_event_within_tolerance(spark, rng):
    rows = [(rng.choice("ab"), rng.randrange(300), n) for n in range(300)]
    events = [(rng.choice("abc"), rng.randrange(300), n) for n in range(90)]
    joined = join_next_event(
        create_df_from_tuples(spark, "key t row", rows),
        create_df_from_tuples(spark, "key t id", events),
        ["key"],
        "t",
        10,
        4,
    )

    def find_next_event(key, t):
        candidates = [
            (event_time, n)
            for event_key, event_time, n in events
            if event_key == key and t < event_time <= t + 10
        ]
        return min(candidates, default=None)

    assert values(joined, "row", "event") == [
        (row_id, find_next_event(key, t)) for key, t, row_id in rows
    ]


def test_join_nearest_matches_brute_force(spark, rng):
    positions = [
        *scattered(rng, 40, 0.2),
        *scattered(rng, 10, 15),
        (10.0, 10.0),
        *[(10.0, 12.0)] * 300,
    ]
    sites = [(f"S{n:03d}", *position) for n, position in enumerate(positions)]
    random_points = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(500)]
    points = [
        *random_points,
        *scattered(rng, 100, 0.3),
        (0.0, 180.0),
        (0.0, -180.0),
        (90.0, 5.0),
        (10.0, 11.0),
    ]
    points_df = create_df_from_tuples(spark, "y x", points)
    joined = join_nearest(
        points_df, Point("y", "x"), create_df_from_tuples(spark, "id lat lon", sites)
    )
    expected = [
        (
            *point,
            *min(
                (great_circle_km(point, position), site_id)
                for site_id, *position in sites
            ),
        )
        for point in points
    ]
    assert_same_rows(joined.select("y", "x", "nearest.*").collect(), expected)


def test_join_nearest_matches_single_site_from_its_antipode(spark):
    site = create_df_from_tuples(spark, "id lat lon", [("only", 30.0, 40.0)])
    joined = join_nearest(
        create_df_from_tuples(spark, "y x", [(-30.0, -140.0)]), Point("y", "x"), site
    )
    assert joined.first().nearest.km == pytest.approx(math.pi * 6371)


@pytest.mark.parametrize("cell_reaches", [2, 6])
def test_proximity_join_returns_each_pair_once(spark, rng, cell_reaches):
    points = [
        (n, *position, rng.randrange(20))
        for n, position in enumerate(scattered(rng, 30, 0.3) + BOUNDARY_POSITIONS)
    ]
    left = create_df_from_tuples(spark, "a ay ax at", points)
    right = create_df_from_tuples(spark, "b by bx bt", points)
    bands = [Band("at", "bt", 5)]
    pairs = join_within_radius(
        left, Point("ay", "ax"), right, Point("by", "bx"), 40, bands, cell_reaches
    )
    assert values(pairs, "a", "b") == [
        (a[0], b[0])
        for a, b in itertools.product(points, repeat=2)
        if abs(a[3] - b[3]) <= 5 and great_circle_km(a[1:3], b[1:3]) <= 40
    ]


def test_find_encounters_does_not_self_join_hot_registrations(spark):
    reports = spark.range(300_001).selectExpr(
        "if(id = 0, 'N1', concat('ZZ-', id % 3)) AS reg_number",
        "1L AS updated",
        "id / 1e7 AS lat",
        "id % 3 * 10D AS lng",
        "9000D AS alt",
    )
    assert values(find_encounters(reports), "reg_a", "reg_b", "report_pairs") == [
        ("N1", "ZZ-0", 100_000)
    ]


def test_batch_deduplication_reduces_duplicates_and_preserves_all_keys(spark):
    df = spark.range(100_000, numPartitions=2).selectExpr(
        "id", "if(id % 100 = 0, id, NULL) AS key"
    )
    deduplicated = drop_duplicates_within_batch(df, ["key"])
    assert deduplicated.select("key").distinct().count() == 1001
    assert deduplicated.count() <= 1010


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = [(n, n + 1) for n in range(1500)]
    star = [(5000, n) for n in range(2000, 4000)]
    edges = materialize(
        symmetrize_edges(
            create_df_from_tuples(spark, "source target", [*chain, *star, (9000, 9000)])
        )
    )
    components = (
        connected_components(edges)
        .groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
    )
    component_stats = sorted(row[1:] for row in components.collect())
    assert component_stats == [(0, 1500, 1501), (2000, 5000, 2001), (9000, 9000, 1)]


def test_shortest_paths_minimize_length_and_hops_independently(spark):
    edges = [
        *((n, n + 1, 1.0) for n in range(12)),
        (0, 12, 50.0),
        (12, 13, 0.0),
        (14, 0, 1.0),
    ]
    paths = shortest_paths(
        create_df_from_tuples(spark, "source target length", edges),
        create_df_from_tuples(spark, "origin", [(0,)]),
    )
    chain_paths = [(n, n, n) for n in range(12)]
    assert values(paths, "node", "length", "hops") == [
        *chain_paths,
        (12, 12, 1),
        (13, 12, 2),
    ]


def test_pagerank_matches_stationary_distribution_with_dangling_nodes_and_cycles(
    spark, rng
):
    weights = {(n, (n + 1) % 12): 5 for n in range(12)} | {
        (12, 0): 1,
        (13, 14): 2,
        (13, 12): 1,
        (3, 15): 1,
    }
    adjacency = np.zeros((16, 16))
    for edge, weight in weights.items():
        adjacency[edge] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition_matrix = (
        0.85 * adjacency / adjacency.sum(axis=1, keepdims=True) + 0.15 / 16
    )
    scores = pagerank(
        create_df_from_tuples(
            spark, "source target weight", [(*edge, w) for edge, w in weights.items()]
        )
    )
    expected = np.linalg.matrix_power(transition_matrix, 1000)[0]
    assert [score for _, score in values(scores, "node", "score")] == pytest.approx(
        expected, abs=1e-9
    )


def test_frequent_item_counts_stay_within_error_bound_across_merges(spark, rng):
    keys = sorted(int(rng.paretovariate(0.5)) for _ in range(3000))
    summary = []
    for start in range(0, len(keys), 750):
        counts = create_df_from_tuples(
            spark,
            "key count",
            [*summary, *((key, 1) for key in keys[start : start + 750])],
        )
        summary = merge_frequent_items(counts, ["key"], capacity=19).collect()
    assert len(summary) <= 19
    assert all(
        0 <= exact_count - dict(summary).get(key, 0) <= len(keys) / 20
        for key, exact_count in Counter(keys).items()
    )


def reference_douglas_peucker(track, tolerance_km):
    """Return the IDs of the (time, lat, lon, id) points retained by recursive Douglas-Peucker."""
    (t0, lat0, lon0, _), (t1, lat1, lon1, _) = track[0], track[-1]
    delta_lon = min((lon1 - lon0 + offset for offset in (360, 0, -360)), key=abs)

    def error_km(point):
        fraction = (point[0] - t0) / (t1 - t0)
        return great_circle_km(
            point[1:3], (lat0 + (lat1 - lat0) * fraction, lon0 + delta_lon * fraction)
        )

    farthest = max(track[1:-1], key=error_km, default=None)
    if farthest is None or error_km(farthest) <= tolerance_km:
        return {track[0][3], track[-1][3]}
    split_index = track.index(farthest)
    return reference_douglas_peucker(
        track[: split_index + 1], tolerance_km
    ) | reference_douglas_peucker(track[split_index:], tolerance_km)


@pytest.mark.parametrize("points_per_task", [30, 1000])
def test_simplify_matches_reference_regardless_of_points_per_task(
    spark, rng, points_per_task
):
    def wrap_longitude(lon):
        return (lon + 180) % 360 - 180

    tracks = {
        "wavy": [
            (
                60 * n,
                math.sin(n / 9) + rng.gauss(0, 0.01),
                wrap_longitude(175 + n / 9),
                n,
            )
            for n in range(120)
        ],
        "straight": [(n, n / 100, 0.0, 200 + n) for n in range(80)],
        "tied": [(n, 0.06 if n in (20, 21) else 0.0, 0.0, 300 + n) for n in range(42)],
        "single": [(0, 1.0, 1.0, 400)],
    }
    points = create_df_from_tuples(
        spark,
        "track t y x id",
        [(name, *p) for name, track in tracks.items() for p in track],
    )
    simplified = simplify(points, ["track"], "t", Point("y", "x"), 5, points_per_task)
    expected = set().union(
        *(reference_douglas_peucker(track, 5) for track in tracks.values())
    )
    assert [n for (n,) in values(simplified, "id")] == sorted(expected)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_simplify_tracks_matches_reference_douglas_peucker(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = set()
    columns = "reg_number, flight_icao, updated, lat, lng, seq"
    points = to_tuples(
        run_sql(
            f"SELECT {columns} FROM ({load_sql('track_steps')}) ORDER BY ALL", data_dir
        )
    )
    for _, track in itertools.groupby(points, key=lambda point: point[:2]):
        expected |= reference_douglas_peucker([point[2:] for point in track], 5)
    assert [
        seq for (seq,) in values(simplify_tracks(spark, data_dir), "seq")
    ] == sorted(expected)
