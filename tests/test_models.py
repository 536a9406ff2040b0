"""Tests for the ML models: accuracy on held-out data and pattern detection in synthetic flights."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skyledger.operators.broadcast import DEFAULT_MAX_BYTES, MAX_BYTES_SETTING
from skyledger.plans.models import destination, phases
from skyledger.plans.models.aircraft_type import predict_aircraft_type
from skyledger.plans.models.corridors import assign_corridors, learn_route_corridors
from skyledger.plans.models.destination import predict_destination
from skyledger.plans.models.forecast import forecast_airport_traffic
from skyledger.plans.models.paths import LEG
from skyledger.plans.models.time_to_landing import predict_time_to_landing
from skyledger.plans.models.unusual_tracks import score_unusual_tracks
from skyledger.schemas import ROUTE_KEY
from skyledger.sqlfiles import load_sql
from skyledger.storage.workspace import materialize
from tests.compare import assert_same_rows, most_rows_in_a_step, to_tuples, run_sql
from tests.tables import create_df, make_report, values, write_dataset


def run_reference_query(name, data_dir):
    return to_tuples(run_sql(load_sql(name), data_dir))


def test_time_to_landing_model_outperforms_median_baseline(spark, sample_dir):
    reference = run_reference_query("landing_times", sample_dir)
    predictions = predict_time_to_landing(spark, sample_dir).collect()
    assert_same_rows([row[:2] for row in predictions], [row[:2] for row in reference])
    assert all(0 <= row.predicted_s < math.inf for row in predictions)
    mae = np.mean(
        [abs(row.predicted_s - row.actual_s) for row in predictions if row.actual_s]
    )
    assert mae < 0.2 * np.mean(
        [abs(median - actual) for _, actual, median in reference if actual]
    )


def test_aircraft_type_model_outperforms_majority_class_baseline(spark, training_dir):
    reference = run_reference_query("aircraft_labels", training_dir)
    predictions = predict_aircraft_type(spark, training_dir).collect()
    assert_same_rows([row[:2] for row in predictions], [row[:2] for row in reference])
    assert all(row.predicted for row in predictions)
    accuracy = np.mean([row.predicted == row.label for row in predictions if row.label])
    assert accuracy > 0.5 + np.mean(
        [baseline == label for _, label, baseline in reference if label]
    )


def test_destination_model_outperforms_per_origin_majority_class_baseline(
    spark, training_dir
):
    reference = run_reference_query("filed_destinations", training_dir)
    predictions = predict_destination(spark, training_dir).collect()
    assert_same_rows([row[:2] for row in predictions], [row[:2] for row in reference])
    assert all(row.predicted_iata is not None for row in predictions)
    accuracy = np.mean(
        [row.predicted_iata == row.arr_iata for row in predictions if row.arr_iata]
    )
    assert accuracy > 0.25 + np.mean(
        [baseline == label for _, label, baseline in reference if label]
    )


@pytest.mark.parametrize("broadcast_bytes", [DEFAULT_MAX_BYTES, -1])
def test_all_hub_destinations_are_ranked_without_row_explosion(
    spark, settings, monkeypatch, tmp_path, broadcast_bytes
):
    settings(MAX_BYTES_SETTING, str(broadcast_bytes))
    settings("spark.sql.autoBroadcastJoinThreshold", str(broadcast_bytes))
    settings("spark.sql.adaptive.enabled", "false")
    materialized_dfs = []
    monkeypatch.setattr(
        destination,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )

    # Each airline serves two airports with otherwise identical features, so ties resolve to the lowest IATA code.
    train_rows = [
        make_report(n, arr_iata=f"A{n:03}", airline_iata=f"L{n // 2}")
        for n in range(200)
    ]
    expected = {f"L{n}": f"A{2 * n:03}" for n in range(100)} | {
        "NEW": "A000",
        None: "A000",
    }
    test_rows = [
        make_report(seq, 86400, airline_iata=airline)
        for seq, airline in enumerate(expected, len(train_rows))
    ]
    predictions = predict_destination(
        spark, write_dataset(tmp_path, flight_reports=train_rows + test_rows)
    )

    assert values(predictions, "seq", "predicted_iata") == list(
        enumerate(expected.values(), len(train_rows))
    )
    assert max(map(most_rows_in_a_step, materialized_dfs)) <= len(
        train_rows + test_rows
    )


def test_forecast_outperforms_previous_day_baseline(spark, training_dir):
    reference = run_reference_query("last_day_departures", training_dir)
    forecast = forecast_airport_traffic(spark, training_dir).collect()
    assert_same_rows([row[:3] for row in forecast], [row[:3] for row in reference])
    assert all(0 <= row.forecast < math.inf for row in forecast)
    squared_error = sum((row.forecast - row.actual) ** 2 for row in forecast)
    assert squared_error < 0.6 * sum(
        (baseline - actual) ** 2 for *_, actual, baseline in reference
    )


@pytest.mark.parametrize(
    ("query", "falsified", "columns"),
    [
        (
            forecast_airport_traffic,
            {"scheduled": {"flight_icao": "SAME"}},
            ("dep_iata", "hour_of_day", "forecast"),
        ),
        (
            predict_destination,
            {"en-route": {"arr_iata": "NEW"}},
            ("seq", "predicted_iata"),
        ),
        (predict_time_to_landing, {"landed": {"updated": 0}}, ("seq", "predicted_s")),
    ],
)
def test_last_day_labels_do_not_leak_into_predictions(
    spark, sample_dir, tmp_path, query, falsified, columns
):
    reports = pq.read_table(f"{sample_dir}/flight_reports.parquet").to_pylist()
    last_day = max(row["received_at"] for row in reports).date()
    for row in reports:
        if row["received_at"].date() == last_day:
            row |= falsified.get(row["status"], {})
    airports = pq.read_table(f"{sample_dir}/airports.parquet").to_pylist()
    modified_dir = write_dataset(tmp_path, flight_reports=reports, airports=airports)
    assert_same_rows(
        values(query(spark, modified_dir), *columns),
        values(query(spark, sample_dir), *columns),
    )


def test_unseen_aircraft_with_null_features_gets_predictions(spark, tmp_path):
    null_fields = dict.fromkeys(
        ["alt", "dir", "speed", "v_speed", "airline_iata", "arr_iata"]
    )
    reports = [
        make_report(1, aircraft_icao="T10"),
        make_report(2, 86400, reg_number="N2", dep_iata="NEW", **null_fields),
    ]
    data_dir = write_dataset(tmp_path, flight_reports=reports)
    assert predict_aircraft_type(spark, data_dir).collect() == [("N2", None, "T10")]
    assert predict_destination(spark, data_dir).collect() == [(2, None, "BBB")]


def test_phase_clusters_are_compact_and_converged(spark, sample_dir):
    reports = spark.read.parquet(f"{sample_dir}/flight_reports.parquet")
    labelled = (
        phases.cluster_flight_phases(spark, sample_dir).join(reports, "seq").toPandas()
    )
    range_filter = (
        "alt BETWEEN 0 AND 20000 AND speed BETWEEN 0 AND 1500 AND abs(v_speed) <= 100"
    )
    assert len(labelled) == reports.where(range_filter).count()

    points = labelled[phases.READINGS].to_numpy(float)
    centroids = np.array(
        [points[labelled.phase == phase].mean(axis=0) for phase in range(5)]
    )
    assert np.allclose(
        labelled[[f"phase_{name}" for name in phases.READINGS]],
        centroids[labelled.phase],
    )
    squared_distances = (((points[:, None] - centroids) / points.std(axis=0)) ** 2).sum(
        axis=2
    )
    assert np.mean(squared_distances.argmin(axis=1) == labelled.phase) > 0.99
    assert (
        squared_distances[np.arange(len(points)), labelled.phase].sum()
        < 0.2 * points.size
    )


@pytest.mark.parametrize("kinds", [1, 5, 6])
def test_phase_clusters_do_not_collapse_on_skewed_readings(spark, tmp_path, kinds):
    rows = [
        make_report(seq, alt=float(seq if seq < kinds else 0)) for seq in range(2000)
    ]
    readings = phases.phase_readings(create_df(spark, "flight_reports", rows))
    phases.train(readings, str(tmp_path))
    assert phases.label(readings, str(tmp_path)).select(
        "phase"
    ).distinct().count() == min(kinds, 5)


def test_phase_clustering_ignores_zero_variance_feature(spark, tmp_path):
    readings = spark.range(9973, numPartitions=7).selectExpr(
        "id AS seq",
        "11887.2D AS alt",
        "100 * (id % 5) + id % 3 AS speed",
        "0 AS v_speed",
    )
    phases.train(readings, str(tmp_path))
    labelled = phases.label(readings.withColumn("alt", readings.alt + 1), str(tmp_path))
    assert labelled.where("phase <> seq % 5").isEmpty()


@pytest.fixture(scope="module")
def two_corridors_dir(tmp_path_factory):
    """Write eastbound flights across the antimeridian: 30 curve north, 20 curve south and three are anomalous."""
    rng = random.Random(3)
    flights = {f"N{n}": {"north": 0.8} for n in range(30)} | {
        f"S{n}": {"north": -0.8} for n in range(20)
    }
    flights["DETOUR"] = {"north": 4}
    flights["LOW"] = {"north": 0.8, "alt": 3000}
    flights["SLOW"] = {"north": 0.8, "speed": 400}
    reports = []
    for reg_number, profile in flights.items():
        peak_lat = profile["north"] + rng.gauss(0, 0.04)
        for step in range(1, 30):
            is_position_outlier = reg_number == "N0" and step == 15
            fields = {
                "reg_number": reg_number,
                "lat": (
                    60.0
                    if is_position_outlier
                    else peak_lat * math.sin(math.pi * step / 30)
                ),
                "lng": (355 + step / 3) % 360 - 180,
                "alt": profile.get("alt", 11000) + rng.gauss(0, 100),
                "speed": profile.get("speed", 800) + rng.randrange(20),
            }
            reports.append(make_report(len(reports), 200 * step, **fields))
    airports = [
        {"line_no": 1, "iata": "AAA", "lat": "0", "lon": "175"},
        {"line_no": 2, "iata": "BBB", "lat": "0", "lon": "-175"},
    ]
    return write_dataset(
        tmp_path_factory.mktemp("corridors"), flight_reports=reports, airports=airports
    )


def test_corridors_are_separated_with_expected_geometry(spark, two_corridors_dir):
    detour, north, south = (
        learn_route_corridors(spark, two_corridors_dir).orderBy("corridor").collect()
    )
    assert (north.legs, south.legs, detour.legs, detour.corridor, detour.line) == (
        32,
        20,
        1,
        None,
        None,
    )
    assert (north.offset_km, south.offset_km) == pytest.approx((-89, 89), abs=4)

    wkt_points = north.line.removeprefix("LINESTRING (").removesuffix(")").split(",")
    coordinates = [tuple(map(float, point.split())) for point in wkt_points]
    assert (coordinates[0], coordinates[-1]) == ((175, 0), (-175, 0))
    for lon, lat in coordinates:
        assert lat == pytest.approx(
            0.8 * math.sin(math.pi * (lon % 360 - 175) / 10), abs=0.05
        )


def test_anomalous_flights_rank_highest_despite_position_outlier(
    spark, two_corridors_dir
):
    ranked = score_unusual_tracks(spark, two_corridors_dir).orderBy("place").collect()
    assert len(ranked) == 53
    assert all(
        row.place == 1 + sum(other.score > row.score for other in ranked)
        for row in ranked
    )
    top_anomalies = {row.reg_number: row.reason for row in ranked[:3]}
    assert top_anomalies == {"DETOUR": "path", "LOW": "altitude", "SLOW": "speed"}
    assert ranked[2].score > 5 > 2 > ranked[3].score


def make_leg_reports(reg_number, lat_fn, steps=range(1, 30), **fields):
    """Build reports for a ten-degree leg along the equator. ``lat_fn`` maps progress (0 to 1) to latitude."""
    positions = ({"lat": lat_fn(step / 30), "lng": step / 3} for step in steps)
    return [
        make_report(0, 200 * step, reg_number=reg_number, **position, **fields)
        for step, position in zip(steps, positions)
    ]


EQUATOR_AIRPORTS = [
    {"line_no": 10**6 + lon, "iata": iata, "lat": "0", "lon": str(lon)}
    for iata, lon in (("AAA", 0), ("BBB", 10))
]


def test_corridors_of_different_shapes_are_separated_and_all_legs_counted(
    spark, tmp_path
):
    rng = random.Random(5)
    shapes = {
        14: lambda progress: 0,
        12: lambda progress: 0.7 * math.sin(2 * math.pi * progress),
        10: lambda progress: -0.7 * math.sin(2 * math.pi * progress),
        8: lambda progress: 0 if 0.2 <= progress < 0.8 else 0.8,
    }
    reports = make_leg_reports(
        "GLIMPSE", shapes[8], steps=[2, 3, 4]
    ) + make_leg_reports("LOST", lambda _: -3.0, steps=[1])
    for leg_count, shape in shapes.items():
        for n in range(leg_count):
            sampled_steps = sorted(rng.sample(range(1, 30), 18))
            reports += make_leg_reports(
                f"{leg_count}-{n}",
                lambda progress: shape(progress) + rng.gauss(0, 0.03),
                sampled_steps,
            )
    data_dir = write_dataset(
        tmp_path, flight_reports=reports, airports=EQUATOR_AIRPORTS
    )
    actual = values(learn_route_corridors(spark, data_dir), "corridor", "legs")
    assert actual == [(None, 1), (1, 14), (2, 12), (3, 10), (4, 9)]


@pytest.mark.parametrize("detours", [0, 340])
def test_rare_corridor_is_detected_among_many_higher_weight_shapes(spark, detours):
    gaps = list(itertools.combinations(range(10), 3))
    legs = {
        f"MAIN{n}": {section: 0.0 for section in range(10) if section not in missing}
        for n, missing in enumerate(gaps * 2)
    }
    # Any two zigzags differ in at least two sections, so they do not cluster together.
    zigzags = [
        pattern
        for pattern in itertools.product((-0.5, 0.5), repeat=10)
        if pattern.count(0.5) % 2
    ]
    legs |= {f"DETOUR{n}": dict(enumerate(zigzags[n])) for n in range(detours)}
    legs |= {f"RARE{n}": dict.fromkeys(range(3, 7), 0.1) for n in range(2)}
    offsets = [
        (name, *section_offset)
        for name, leg in legs.items()
        for section_offset in leg.items()
    ]
    sections = spark.createDataFrame(offsets, "name string, section int, offset double")
    key_columns = dict.fromkeys(LEG, F.col("name")) | dict.fromkeys(
        ROUTE_KEY, F.lit("AAA")
    )
    sections = sections.withColumns(
        key_columns | {"direct_km": F.lit(1000.0), "progress": F.col("section") / 10}
    )

    assignments = values(assign_corridors(sections), "reg_number", "track")
    leg_counts = Counter(
        (name.rstrip("0123456789"), track) for name, track in assignments
    )
    assert leg_counts == Counter(
        {("MAIN", 0): 240, ("RARE", 1): 2, ("DETOUR", None): detours}
    )


def test_no_feature_dominates_anomaly_ranking_and_single_report_scores_zero(
    spark, sample_dir, tmp_path
):
    injected = [
        row for n in range(30) for row in make_leg_reports(f"USUAL{n}", lambda _: 0.0)
    ]
    injected += make_leg_reports("LOW", lambda _: 0.0, alt=2500.0) + make_leg_reports(
        "SLOW", lambda _: 0.0, speed=250
    )
    injected += make_leg_reports("ONE", lambda _: 6.0, steps=[15], alt=100.0, speed=50)
    reports, airports = (
        pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        for name in ("flight_reports", "airports")
    )
    data_dir = write_dataset(
        tmp_path,
        flight_reports=reports + injected,
        airports=airports + EQUATOR_AIRPORTS,
    )
    ranked = score_unusual_tracks(spark, data_dir).orderBy("place").collect()
    assert {("LOW", "altitude"), ("SLOW", "speed")} <= {
        (row.reg_number, row.reason) for row in ranked[:5]
    }
    assert [row.score for row in ranked if row.reg_number == "ONE"] == [0]
    assert len({row.reason for row in ranked[:40]}) == 4
