"""Douglas-Peucker track simplification, using distance from the time-interpolated position as the error.

A segment is a part of a track whose two endpoints are retained. Segments are independent, so those
too large for one task are split with distributed joins until they all fit, and are then simplified
in batches with NumPy. Both implementations select the same points.
"""

import sys
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import EARTH_RADIUS_KM, Point, distance_km, interpolate
from skyledger.operators.broadcast import broadcast_if_small
from skyledger.storage.workspace import materialize

MAX_POINTS_PER_TASK = 250_000

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def simplify(
    points: DataFrame,
    keys: Sequence[str],
    time_col: str,
    point: Point,
    tolerance_km: float,
    max_points_per_task: int = MAX_POINTS_PER_TASK,
) -> DataFrame:
    """Return the points needed to reconstruct each track within ``tolerance_km``, including both endpoints.

    ``time_col`` is an integer column that is unique per track, and ``point`` names two columns. Ties
    between points with equal errors go to the earliest.
    """
    if max_points_per_task < 2:
        raise ValueError("a task must be able to hold the two ends of a stretch")
    segment_keys = [*keys, "_stretch"]
    pending = materialize(points.withColumn("_stretch", F.lit("")))
    small_segment_dfs = []
    while True:
        oversized = materialize(
            _find_oversized_segments(
                pending, segment_keys, time_col, point, max_points_per_task
            )
        )
        if oversized.isEmpty():
            break
        oversized = broadcast_if_small(oversized)
        small_segment_dfs.append(pending.join(oversized, segment_keys, "left_anti"))
        pending = materialize(
            _split_segments(
                pending.join(oversized, segment_keys),
                segment_keys,
                time_col,
                point,
                tolerance_km,
            )
        )

    other_columns = [
        name for name in points.columns if name not in (*keys, time_col, *point)
    ]
    segments = (
        reduce(DataFrame.unionByName, small_segment_dfs, pending)
        .groupBy(*segment_keys)
        .agg(
            F.sort_array(
                F.collect_list(F.struct(time_col, *point, *other_columns))
            ).alias("trail")
        )
    )

    @F.arrow_udf(segments.schema["trail"].dataType.simpleString())
    def simplify_batch(batch: pa.Array) -> pa.Array:
        return _simplify_tracks(batch, tolerance_km)

    simplified = segments.select(*keys, F.inline(simplify_batch("trail"))).select(
        *points.columns
    )
    # Deduplicate split points, which appear in both adjacent segments.
    return simplified.distinct() if small_segment_dfs else simplified


def _find_oversized_segments(
    points: DataFrame,
    segment_keys: Sequence[str],
    time_col: str,
    point: Point,
    max_points: int,
) -> DataFrame:
    endpoint_aggs = [F.min(time_col).alias("_time0"), F.max(time_col).alias("_time1")]
    for axis, name in point._asdict().items():
        endpoint_aggs += [
            F.min_by(name, time_col).alias(f"_{axis}0"),
            F.max_by(name, time_col).alias(f"_{axis}1"),
        ]
    segment_stats = points.groupBy(*segment_keys).agg(
        F.count("*").alias("_points"), *endpoint_aggs
    )
    return segment_stats.filter(F.col("_points") > max_points).drop("_points")


def _split_segments(
    points: DataFrame,
    segment_keys: Sequence[str],
    time_col: str,
    point: Point,
    tolerance_km: float,
) -> DataFrame:
    """Split each segment at its maximum-error point, or keep only its endpoints if it is within tolerance."""
    time, start, end = (F.col(name) for name in (time_col, "_time0", "_time1"))
    fraction = (time.cast("double") - start) / (end.cast("double") - start)
    interpolated = interpolate(
        Point("_lat0", "_lon0"), Point("_lat1", "_lon1"), fraction
    )
    is_interior = (time > start) & (time < end)
    split_points = (
        points.withColumn("_error", distance_km(point, interpolated))
        .filter(is_interior & (F.col("_error") > tolerance_km))
        .groupBy(*segment_keys)
        .agg(F.min(F.struct(-F.col("_error"), time_col))[time_col].alias("_cut"))
    )
    split_time = F.col("_cut")
    in_first_half = F.when(split_time.isNull(), ~is_interior).otherwise(
        time <= split_time
    )
    segment_ids = F.array(
        F.when(in_first_half, F.col("_stretch")),
        F.when(time >= split_time, split_time.cast("string")),
    )
    return (
        points.join(broadcast_if_small(materialize(split_points)), segment_keys, "left")
        .withColumn("_stretch", F.explode(F.array_compact(segment_ids)))
        .drop("_cut", "_time0", "_time1", "_lat0", "_lat1", "_lon0", "_lon1")
    )


def _simplify_tracks(tracks: pa.Array, tolerance_km: float) -> pa.Array:
    """Simplify a batch of tracks, each a list of structs starting with time, latitude and longitude.

    The lists are flattened into one array, and each segment is a pair of indices into it.
    """
    points = tracks.flatten()
    offsets = tracks.offsets.to_numpy() - tracks.offsets[0].as_py()
    coords = np.array([points.field(i).to_numpy() for i in range(3)], dtype=float)
    starts, ends = offsets[:-1], offsets[1:] - 1
    keep_mask = np.zeros(len(points), dtype=bool)
    keep_mask[starts] = keep_mask[ends] = True

    while (has_interior := ends - starts > 1).any():
        starts, ends = starts[has_interior], ends[has_interior]
        max_error_indices, error_km = _find_max_error_points(coords, starts, ends)
        starts, splits, ends = (
            indices[error_km > tolerance_km]
            for indices in (starts, max_error_indices, ends)
        )
        keep_mask[splits] = True
        starts, ends = np.concatenate([starts, splits]), np.concatenate([splits, ends])

    prefix_counts = np.concatenate([[0], np.cumsum(keep_mask)])
    return pa.ListArray.from_arrays(
        pa.array(prefix_counts[offsets], pa.int32()), points.filter(keep_mask)
    )


def _find_max_error_points(
    coords: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and error of each segment's maximum-error interior point; ties go to the earliest."""
    time, lat, lon = coords
    # Flatten the interior points of all segments; a and b index each point's segment endpoints.
    sizes = ends - starts - 1
    offsets = np.cumsum(sizes) - sizes
    a = np.repeat(starts, sizes)
    b = np.repeat(ends, sizes)
    interior = a + 1 + np.arange(sizes.sum()) - np.repeat(offsets, sizes)

    fraction = (time[interior] - time[a]) / np.maximum(time[b] - time[a], 1)
    dlon = lon[b] - lon[a]
    dlon = np.where(dlon > 180, dlon - 360, np.where(dlon <= -180, dlon + 360, dlon))
    error = _distance_km(
        lat[interior],
        lon[interior],
        lat[a] + (lat[b] - lat[a]) * fraction,
        lon[a] + dlon * fraction,
    )

    max_error = np.maximum.reduceat(error, offsets)
    return (
        np.minimum.reduceat(
            np.where(error == np.repeat(max_error, sizes), interior, b), offsets
        ),
        max_error,
    )


def _distance_km(
    lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray
) -> np.ndarray:
    lat_term = np.sin(np.radians(lat2 - lat1) / 2) ** 2
    lon_term = np.sin(np.radians(lon2 - lon1) / 2) ** 2
    haversine = (
        lat_term + np.cos(np.radians(lat1)) * np.cos(np.radians(lat2)) * lon_term
    )
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(haversine, 1)))
