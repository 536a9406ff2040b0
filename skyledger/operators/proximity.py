"""Spatial proximity joins, implemented as equi-joins on grid cells."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName, as_column
from skyledger.functions.geo import EARTH_RADIUS_KM, Point, distance_km, unit_vector
from skyledger.operators.broadcast import broadcast_if_small
from skyledger.storage.workspace import materialize


class Band(NamedTuple):
    """A band join condition: the numeric ``left`` and ``right`` may differ by at most ``reach``."""

    left: ColumnOrName
    right: ColumnOrName
    reach: float


def join_within_radius(
    left: DataFrame,
    left_point: Point,
    right: DataFrame,
    right_point: Point,
    radius_km: float,
    bands: Sequence[Band] = (),
    cell_reaches: int = 2,
    ascending: tuple[str, str] | None = None,
) -> DataFrame:
    """Join rows at most ``radius_km`` apart that satisfy all ``bands``, adding the distance as ``km``.

    The grid has three Cartesian axes, so the poles and the antimeridian need no special handling,
    plus one axis per band. Each left row is assigned to one cell and each right row is replicated
    to every cell within range, so each pair matches exactly once. Cell width is ``cell_reaches``
    times the axis's ``reach``: wider cells mean less replication, but more candidates to filter out.

    ``ascending`` names one column per side and keeps only pairs whose left value is smaller. The
    distinct values in each cell are then paired first, and rows are joined on those pairs. This
    avoids self-joining large groups with the same value, and filters out rows without a neighbour
    early. Both sides are read twice.
    """
    angular_radius = radius_km / EARTH_RADIUS_KM
    spatial_bands = [
        Band(*axis, angular_radius)
        for axis in zip(unit_vector(left_point), unit_vector(right_point))
    ]
    left_cells, right_cell_ranges = {}, {}
    for i, axis in enumerate([*spatial_bands, *bands]):
        width = axis.reach * cell_reaches
        centre = as_column(axis.right).cast("double")
        left_cells[f"_cell{i}"] = F.floor(as_column(axis.left) / width)
        right_cell_ranges[f"_cell{i}"] = F.sequence(
            F.floor((centre - axis.reach) / width),
            F.floor((centre + axis.reach) / width),
        )
    right_binned = right
    for name, cell_range in right_cell_ranges.items():
        right_binned = right_binned.withColumn(name, F.explode(cell_range))

    left_binned = left.withColumns(left_cells)
    join_keys = list(left_cells)
    if ascending:
        lower, higher = ascending
        value_pairs = (
            left_binned.select(*join_keys, lower)
            .distinct()
            .join(right_binned.select(*join_keys, higher).distinct(), join_keys)
        )
        value_pairs = broadcast_if_small(
            materialize(value_pairs.filter(F.col(lower) < F.col(higher)))
        )
        left_binned = left_binned.join(value_pairs, [*join_keys, lower])
        join_keys = [*join_keys, higher]
        right_binned = right_binned.join(value_pairs, join_keys, "semi")
    pairs = left_binned.join(right_binned, join_keys).drop(*left_cells)
    for band in bands:
        pairs = pairs.filter(
            F.abs(as_column(band.left) - as_column(band.right)) <= band.reach
        )
    return pairs.withColumn("km", distance_km(left_point, right_point)).filter(
        F.col("km") <= radius_km
    )
