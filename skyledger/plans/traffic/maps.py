"""Position summaries for map rendering: tiles, a stratified sample and low-altitude hotspots."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.broadcast import broadcast_if_small
from skyledger.operators.graphs import connected_components
from skyledger.operators.latest import top_n_per_key
from skyledger.plans.positions import positioned
from skyledger.sources.dataset import Dataset
from skyledger.storage.workspace import materialize, new_run_path, write_and_read

ZOOMS = (2, 5, 8, 11)
MAX_MAP_LATITUDE = 85
LOW_ALTITUDE_M = 3000
HOTSPOT_CELLS_PER_DEGREE = 4


def map_tiles(reports: DataFrame, zooms: Sequence[int] = ZOOMS) -> DataFrame:
    """Compute report count, aircraft count and centroid per non-empty Web Mercator tile at each zoom.

    Reports are pre-aggregated per aircraft and tile at the highest zoom; only those sums are rolled up.
    """
    tiles_per_axis = 2 ** max(zooms)

    def to_tile_index(normalized_coord: Column) -> Column:
        return F.least(
            F.floor(tiles_per_axis * normalized_coord), F.lit(tiles_per_axis - 1)
        ).cast("int")

    tile_x = to_tile_index((F.col("lng") + 180) / 360)
    tile_y = to_tile_index((1 - F.asinh(F.tan(F.radians("lat"))) / math.pi) / 2)
    indices_at_zoom = (
        F.expr(f"shiftright({axis}, {max(zooms)} - zoom) AS {axis}")
        for axis in ("tile_x", "tile_y")
    )
    return (
        positioned(reports)
        .filter(F.col("lat").between(-MAX_MAP_LATITUDE, MAX_MAP_LATITUDE))
        .groupBy(tile_x.alias("tile_x"), tile_y.alias("tile_y"), "reg_number")
        .agg(
            F.count("*").alias("reports"),
            F.sum("lat").alias("lat"),
            F.sum("lng").alias("lng"),
        )
        .withColumn("zoom", F.explode(F.lit(list(zooms))))
        .groupBy("zoom", *indices_at_zoom)
        .agg(
            F.sum("reports").alias("reports"),
            F.count_distinct("reg_number").alias("aircraft"),
            (F.sum("lat") / F.sum("reports")).alias("centre_lat"),
            (F.sum("lng") / F.sum("reports")).alias("centre_lon"),
        )
    )


def stratified_sample(
    reports: DataFrame, max_per_cell: int = 20, cell_degrees: int = 5, seed: int = 0
) -> DataFrame:
    """Sample up to ``max_per_cell`` reports per grid cell, with weights that sum to the cell's row count.

    Selects the reports with the lowest hashes of ``seq`` in each cell. The sample is uniform and
    independent of row order and partitioning, so it is deterministic across task retries.
    """
    cell_corners = {
        name: (F.floor(F.col(axis) / cell_degrees) * cell_degrees).cast("int")
        for name, axis in (("cell_lat", "lat"), ("cell_lon", "lng"))
    }
    points = positioned(reports).withColumns(cell_corners)
    cell_keys = list(cell_corners)
    cell_counts = broadcast_if_small(materialize(points.groupBy(cell_keys).count()))
    sampled = top_n_per_key(
        points, cell_keys, [F.xxhash64("seq", F.lit(seed)), "seq"], max_per_cell
    )
    weight = F.col("count") / F.least("count", F.lit(max_per_cell))
    return sampled.join(cell_counts, cell_keys).select(
        "seq", *cell_keys, "lat", "lng", weight.alias("weight")
    )


def find_hotspots(reports: DataFrame) -> DataFrame:
    """Find grid cells with above-average low-altitude report counts, grouped into connected components."""
    cell_keys = ["cell_y", "cell_x"]
    low_altitude_reports = positioned(reports).filter(
        (F.col("alt") < LOW_ALTITUDE_M) & (F.col("lng") < 180)
    )
    cell_indices = (
        F.floor(F.col(axis) * HOTSPOT_CELLS_PER_DEGREE).cast("int")
        for axis in ("lat", "lng")
    )
    cell_counts = materialize(
        low_altitude_reports.groupBy(*cell_indices).count().toDF(*cell_keys, "reports")
    )
    num_cells, total_reports = cell_counts.agg(F.count("*"), F.sum("reports")).first()
    dense_cells = cell_counts.filter(
        F.col("reports") * num_cells > total_reports
    ).withColumn("node", _cell_id(0, 0))

    neighbour_ids = F.array(
        *(_cell_id(dy, dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1))
    )
    candidate_edges = dense_cells.select(
        F.col("node").alias("source"), F.explode(neighbour_ids).alias("target")
    )
    edges = candidate_edges.join(
        dense_cells.select(F.col("node").alias("target")), "target", "left_semi"
    )
    labelled_cells = dense_cells.join(connected_components(materialize(edges)), "node")

    peak_cell = F.min(F.struct(-F.col("reports"), *cell_keys))
    hotspots = labelled_cells.groupBy("component").agg(
        peak_cell["cell_y"].alias("peak_y"),
        peak_cell["cell_x"].alias("peak_x"),
        F.count("*").alias("hotspot_cells"),
        F.sum("reports").alias("hotspot_reports"),
    )
    return labelled_cells.join(hotspots, "component").drop("component", "node")


def traffic_map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the traffic heat map tiles, partitioned by zoom level."""
    tiles = map_tiles(Dataset(spark, data_dir).reports())
    return write_and_read(tiles, new_run_path(spark, "map-tiles"), "zoom")


def sample_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted sample of positions that is small enough to plot and still covers sparse areas."""
    return stratified_sample(Dataset(spark, data_dir).reports())


def traffic_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connected areas of dense low-altitude traffic, detected without the airport file."""
    return find_hotspots(Dataset(spark, data_dir).reports())


def _cell_id(dy: int, dx: int) -> Column:
    """Return the ID of the cell ``dy`` north and ``dx`` east of the row's cell, wrapping in longitude."""
    grid_width = 360 * HOTSPOT_CELLS_PER_DEGREE
    return (F.col("cell_y") + dy) * grid_width + F.pmod(
        F.col("cell_x") + dx, F.lit(grid_width)
    )
