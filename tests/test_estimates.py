"""Tests that compare sketch and sampling results with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skyledger.plans.traffic.estimates import (
    approx_distinct_aircraft,
    approx_feed_delay_quantiles,
    build_daily_sketches,
    estimate_distinct_aircraft,
)
from skyledger.plans.traffic.maps import sample_map_points, stratified_sample
from skyledger.sqlfiles import load_sql
from skyledger.streaming.heavy_routes import approx_heavy_routes
from tests.compare import to_tuples, run_sql
from tests.tables import values

CELLS_SQL = f"""
    SELECT floor(lat / 5) * 5, floor(lng / 5) * 5, list(seq ORDER BY seq)
    FROM ({load_sql("positioned_reports")}) GROUP BY ALL"""


@pytest.fixture(params=["training_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_key_pair(rows):
    return {tuple(row[:2]): tuple(row[2:]) for row in rows}


def query_exact_results(sql, data_dir):
    return index_by_key_pair(to_tuples(run_sql(sql, data_dir)))


def test_approx_distinct_aircraft_is_within_five_percent(spark, data_dir):
    exact = query_exact_results(
        """SELECT dep_iata, CAST(received_at AS DATE) AS day, count(*), count(DISTINCT reg_number)
        FROM flight_reports WHERE dep_iata IS NOT NULL AND reg_number IS NOT NULL
        GROUP BY GROUPING SETS ((dep_iata, day), dep_iata, day)""",
        data_dir,
    )
    estimates = index_by_key_pair(approx_distinct_aircraft(spark, data_dir).collect())
    assert estimates.keys() == exact.keys()
    for key, (report_count, aircraft_count) in exact.items():
        assert estimates[key] == (report_count, pytest.approx(aircraft_count, rel=0.05))


def test_merging_large_sketches_does_not_double_count_aircraft(spark):
    reports = spark.range(600_000).select(
        F.lit("AAA").alias("dep_iata"),
        (F.col("id") % 200_000).cast("string").alias("reg_number"),
        F.timestamp_seconds("id").alias("received_at"),
    )
    overall = (
        estimate_distinct_aircraft(build_daily_sketches(reports))
        .filter("report_day IS NULL")
        .first()
    )
    assert overall.aircraft == pytest.approx(200_000, rel=0.02)


def test_delay_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact = query_exact_results(
        """SELECT airline_icao, CAST(received_at AS DATE),
          list_sort(list(floor(epoch(received_at)) - updated))
        FROM flight_reports WHERE updated > 0 GROUP BY ALL""",
        data_dir,
    )
    estimates = index_by_key_pair(
        approx_feed_delay_quantiles(spark, data_dir).collect()
    )
    assert estimates.keys() == exact.keys()
    for key, (delays,) in exact.items():
        report_count, *quantiles = estimates[key]
        assert report_count == len(delays) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert bisect_left(delays, value) / report_count <= probability + 0.005
            assert bisect_right(delays, value) / report_count >= probability - 0.005


def test_heavy_routes_include_all_frequent_routes_and_exclude_rare_ones(
    spark, data_dir
):
    exact = query_exact_results(
        """SELECT dep_iata, arr_iata, count(*) FROM flight_reports
        WHERE dep_iata IS NOT NULL AND arr_iata IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    total = sum(count for (count,) in exact.values())
    estimates = index_by_key_pair(approx_heavy_routes(spark, data_dir).collect())
    assert {
        route for route, (count,) in exact.items() if count >= 0.0015 * total
    } <= estimates.keys()
    for route, estimate in estimates.items():
        (count,) = exact[route]
        assert count >= 0.001 * total
        assert estimate == (pytest.approx(count, abs=0.0005 * total), total)


def test_sample_takes_up_to_twenty_per_cell_and_weights_sum_to_row_count(
    spark, data_dir
):
    cells = query_exact_results(CELLS_SQL, data_dir)
    sample = sample_map_points(spark, data_dir).collect()
    assert len({row.seq for row in sample}) == len(sample)
    sample_sizes = Counter((row.cell_lat, row.cell_lon) for row in sample)
    assert sample_sizes == {cell: min(len(seqs), 20) for cell, (seqs,) in cells.items()}
    assert sum(row.weight for row in sample) == pytest.approx(
        sum(len(seqs) for (seqs,) in cells.values())
    )


def test_sample_is_not_biased_towards_early_or_late_reports(spark, training_dir):
    cells = query_exact_results(CELLS_SQL, training_dir)
    in_first_half = []
    for row in sample_map_points(spark, training_dir).collect():
        (seqs,) = cells[row.cell_lat, row.cell_lon]
        if len(seqs) >= 40:
            in_first_half.append(row.seq < seqs[len(seqs) // 2])
    assert sum(in_first_half) / len(in_first_half) == pytest.approx(0.5, abs=0.03)


def test_sample_is_independent_of_row_order(spark, sample_dir):
    reports = spark.read.parquet(f"{sample_dir}/flight_reports.parquet")
    shuffled = reports.repartition(5).sortWithinPartitions("hex")
    assert values(stratified_sample(reports), "seq") == values(
        stratified_sample(shuffled), "seq"
    )
