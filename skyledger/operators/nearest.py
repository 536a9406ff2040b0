"""Exact nearest-neighbour join of positions to sites, with no distance limit.

The globe is divided into an adaptive grid, with large cells where sites are sparse and small cells
where they are dense. A spatial index lists each cell's candidates: the sites that may be nearest to
some point in it. Each position is joined to its cell and compared with those candidates only. The
index depends only on the sites, so it can usually be broadcast to avoid shuffling the positions.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.columns import evaluate_once
from skyledger.functions.geo import Point, distance_km, unit_vector
from skyledger.operators.broadcast import broadcast_if_small
from skyledger.operators.latest import top_n_per_key
from skyledger.storage.workspace import materialize

# Cell sizes in degrees; each evenly divides the previous one. A cell is split while it has more
# than MAX_LEAF_SITES candidates. Cells of the smallest size have no candidate limit.
CELL_DEGREES = tuple(45 / 4**level for level in range(5))
MAX_LEAF_SITES = 8

_CELL = ["_size", "_south", "_west"]
_ROUNDING_MARGIN = 1e-12


def join_nearest(df: DataFrame, point: Point, sites: DataFrame) -> DataFrame:
    """Add a ``nearest`` struct with ``km`` and the nearest site's columns except ``lat`` and ``lon``.

    Ties are broken by those columns, in order. All positions must have valid coordinates. The
    result is empty if ``sites`` is empty.
    """
    return join_nearest_indexed(df, point, materialize(index_sites(sites)))


def index_sites(sites: DataFrame) -> DataFrame:
    """Build the spatial index as a plain table. Persist it once per version of ``sites`` to reuse across jobs."""
    # Sites with identical coordinates cannot prune each other, so deduplicate them in tie-break order.
    return _build_candidate_index(
        top_n_per_key(sites, ["lat", "lon"], _attribute_columns(sites.columns), 1).drop(
            "place"
        )
    )


def join_nearest_indexed(df: DataFrame, point: Point, index: DataFrame) -> DataFrame:
    """Run ``join_nearest`` against a precomputed index from ``index_sites``."""
    attribute_columns = _attribute_columns(
        index.schema["_sites"].dataType.elementType.names
    )
    lat, lon = point.columns()

    def with_distance(site: Column) -> Column:
        km = distance_km(point, Point.inside(site))
        return F.struct(
            km.alias("km"), *(site[name].alias(name) for name in attribute_columns)
        )

    # Exactly one of the nested cells containing a position is in the index.
    cell_ids = F.array(*(_cell_id(F.lit(size), lat, lon) for size in CELL_DEGREES))
    nearest = evaluate_once(F.array_min(F.transform("_sites", with_distance)))
    return (
        df.withColumn("_cell", F.explode(cell_ids))
        .join(broadcast_if_small(index), "_cell")
        .select(*df.columns, nearest.alias("nearest"))
    )


def _attribute_columns(columns: list[str]) -> list[str]:
    return [name for name in columns if name not in ("lat", "lon")]


def _cell_id(size: Column, lat: Column, lon: Column) -> Column:
    """Return the ID of the cell of this size that contains a position. IDs are unique across sizes."""
    num_rows = (180 / size).cast("long")
    row = F.least(F.floor((lat + 90) / size), num_rows - 1)
    column = F.least(F.floor((lon + 180) / size), 2 * num_rows - 1)
    return 2 * num_rows * (num_rows + row) + column


def _build_candidate_index(sites: DataFrame) -> DataFrame:
    """Subdivide the two hemispheres level by level; each cell considers only its parent's candidates."""
    vector = (
        axis.alias(name) for axis, name in zip(unit_vector(Point("lat", "lon")), "xyz")
    )
    candidates = sites.select(F.struct("*").alias("site"), *vector).selectExpr(
        "*",
        "180D AS _size",
        "-90D AS _south",
        "explode(array(-180D, 0D)) AS _west",
        "true AS crowded",
    )
    for size in CELL_DEGREES:
        subdivisions = (
            F.when(F.col("crowded"), F.col("_size") / size).otherwise(1).cast("int")
        )
        for edge in ("_south", "_west"):
            candidates = candidates.withColumn(
                "part", F.explode(F.sequence(F.lit(0), subdivisions - 1))
            )
            candidates = candidates.withColumn(edge, F.col(edge) + F.col("part") * size)
        candidates = candidates.withColumn(
            "_size", F.when(F.col("crowded"), size).otherwise(F.col("_size"))
        )
        candidates = _prune_dominated_sites(candidates)
    cell_id = _cell_id(*map(F.col, _CELL)).alias("_cell")
    return (
        candidates.groupBy(_CELL)
        .agg(cell_id, F.collect_list("site").alias("_sites"))
        .drop(*_CELL)
    )


def _prune_dominated_sites(candidates: DataFrame) -> DataFrame:
    """Drop sites that are farther from every point in a cell than the site nearest its centre.

    The points equidistant from two sites form a great circle. A site is dominated if the cell's
    centre is farther from that circle than from any point in the cell.
    """
    size = F.col("_size")
    cell_window = Window.partitionBy(_CELL)
    centre = unit_vector(Point(F.col("_south") + size / 2, F.col("_west") + size / 2))
    dot_product = sum(F.col(axis) * component for axis, component in zip("xyz", centre))
    chord = F.expr("sqrt(pow(best.x - x, 2) + pow(best.y - y, 2) + pow(best.z - z, 2))")
    cell_radius = F.radians(size) / math.sqrt(2)
    return (
        candidates.withColumn("closeness", dot_product)
        .withColumn(
            "best", F.max(F.struct("closeness", "x", "y", "z")).over(cell_window)
        )
        .filter(
            F.expr("best.closeness - closeness")
            <= chord * F.sin(cell_radius) + _ROUNDING_MARGIN
        )
        .withColumn("crowded", F.count("*").over(cell_window) > MAX_LEAF_SITES)
    )
