"""Test that a persisted site index can be reused by later jobs."""

import pytest

from skyledger.functions.geo import Point
from skyledger.operators.nearest import index_sites, join_nearest_indexed

KM_PER_DEGREE = 111.2


def test_persisted_index_finds_nearest_site(spark, tmp_path):
    sites_df = spark.sql(
        "VALUES ('B', 0D, 0D), ('A', 0D, 0D), ('C', 0D, -179D), ('D', 89D, 40D) AS t(code, lat, lon)"
    )
    positions_df = spark.sql(
        "VALUES (1, 1D, 0D), (2, 0D, 179D), (3, 90D, -100D) AS t(id, lat, lng)"
    )
    path = str(tmp_path / "index")
    index_sites(sites_df).write.parquet(path)

    joined_df = join_nearest_indexed(
        positions_df, Point("lat", "lng"), spark.read.parquet(path)
    )
    nearest_sites = [row.nearest for row in sorted(joined_df.collect())]
    assert [site.code for site in nearest_sites] == ["A", "C", "D"]
    assert [site.km / KM_PER_DEGREE for site in nearest_sites] == pytest.approx(
        [1, 2, 1], rel=1e-3
    )
