"""Cluster each route's legs into corridors, each with a centre line for plotting.

A leg is represented by its cross-track offsets from the direct line along the whole route, so no shape
is assumed. A route's most common quantised shapes are the corridor candidates. Each leg counts as support
for the candidates it matches, and the best-supported candidates that are far enough apart become the
corridors, so their number is learned rather than configured. Unmatched legs then supply the next batch
of shapes, until all of their shapes have been evaluated. This finds rare corridors without comparing most
of a busy route's legs with every shape. Each corridor is then re-centred on the median of its legs.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.columns import evaluate_once
from skyledger.functions.geo import Point, point_from_track_offsets
from skyledger.ingest.airports import build_airport_lookup
from skyledger.ingest.enrich import join_endpoints
from skyledger.operators.broadcast import broadcast_if_small
from skyledger.operators.latest import top_n_per_key
from skyledger.plans.models.paths import (
    LEG,
    direct_line_deviation,
    path_points,
    path_sections,
    build_profiles,
    section_medians,
    profile_distance,
)
from skyledger.schemas import ROUTE_KEY
from skyledger.sources.dataset import Dataset
from skyledger.storage.workspace import materialize

# Corridor half-width: a base fraction of route length, plus a fraction of its deviation from the direct line.
HALF_WIDTH, WIDENING = 0.012, 0.15
# Minimum distance between two corridors, in half-widths.
SPACING = 1.25

# Shape quantisation step as a fraction of route length, and the minimum observed sections per candidate.
SHAPE_STEP, MIN_SECTIONS = 0.03, 4
# Initial batch size in shapes per route, and its growth factor. Growing batches keep the number of passes low.
FIRST_BLOCK, BLOCK_GROWTH = 64, 4

_CORRIDOR = [*ROUTE_KEY, "track"]


def assign_corridors(sections: DataFrame) -> DataFrame:
    """Return each leg in the materialized ``path_sections`` output with its ``profile`` and assigned ``track``.

    ``track`` is the corridor ID within the route, or null if the leg matches none. ``apart`` is the distance
    to the nearest corridor. A path flown only once becomes a corridor only if its route has no other.
    """
    legs = materialize(build_profiles(sections, LEG))
    assignments = (
        _assign_nearest_centre(legs, _seed_profiles(legs))
        .dropna(subset="track")
        .select(*LEG, "track")
    )
    centres = build_profiles(
        section_medians(sections.join(assignments, LEG), _CORRIDOR), _CORRIDOR
    )
    return _assign_nearest_centre(legs, centres)


def route_corridors(reports: DataFrame, airports: DataFrame) -> DataFrame:
    """Return one row per corridor between geolocated airports, numbered per route by descending leg count.

    ``offset_km`` is the largest offset from the direct line (positive right, negative left), ``width_km``
    is the mean distance of the legs from the centre line, and ``line`` is the centre line as WKT. Each
    route's unmatched legs are counted in an extra row where these columns and ``corridor`` are null.
    """
    sections = materialize(path_sections(path_points(reports, airports)))
    legs = materialize(assign_corridors(sections))
    width_km = F.when(F.col("track").isNotNull(), F.avg("apart") * F.col("direct_km"))
    sizes = legs.groupBy(*_CORRIDOR, "direct_km").agg(
        F.count("*").alias("legs"), width_km.alias("width_km")
    )
    medians = section_medians(sections.join(legs.select(*LEG, "track"), LEG), _CORRIDOR)
    paths = medians.groupBy(_CORRIDOR).agg(
        F.max_by("offset", F.struct(F.abs("offset"), "section")).alias("offset"),
        F.sort_array(F.collect_list(F.struct("section", "progress", "offset"))).alias(
            "waypoints"
        ),
    )
    route_window = Window.partitionBy(ROUTE_KEY)
    corridor_number = F.row_number().over(
        route_window.orderBy(F.isnull("track"), F.desc("legs"), "track")
    )
    return join_endpoints(sizes.join(paths, _CORRIDOR, "left"), airports).select(
        *ROUTE_KEY,
        F.when(F.col("track").isNotNull(), corridor_number).alias("corridor"),
        "legs",
        (F.col("legs") / F.sum("legs").over(route_window)).alias("share"),
        "direct_km",
        (F.col("offset") * F.col("direct_km")).alias("offset_km"),
        "width_km",
        F.when(F.col("track").isNotNull(), _line_string()).alias("line"),
    )


def learn_route_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corridors flown between each pair of airports, with centre lines for the map."""
    dataset = Dataset(spark, data_dir)
    return route_corridors(dataset.reports(), build_airport_lookup(dataset.airports()))


def _half_width(centre: Column) -> Column:
    return HALF_WIDTH + WIDENING * direct_line_deviation(centre)


def _seed_profiles(legs: DataFrame) -> DataFrame:
    """Return an initial ``profile`` for each ``track``, taken from a leg that many others match."""
    unmatched = legs
    pending_shapes = _group_by_shape(legs)
    batch_size = FIRST_BLOCK
    evaluated = accepted = None
    while True:
        candidates = materialize(_select_candidates(pending_shapes, batch_size))
        accepted = materialize(
            _accept_candidates(_rank_candidates(unmatched, candidates), accepted)
        )
        seeds = accepted.select(
            *ROUTE_KEY, F.posexplode("chosen.centre").alias("track", "profile")
        )
        evaluated = candidates if evaluated is None else evaluated.union(candidates)

        # A route that did not fill its batch has no shapes left to evaluate.
        pending_routes = candidates.filter(
            F.col("candidate.place") == batch_size
        ).select(*ROUTE_KEY)
        if pending_routes.isEmpty():
            return seeds
        unmatched = _assign_nearest_centre(
            unmatched.join(broadcast_if_small(pending_routes), ROUTE_KEY, "semi"), seeds
        )
        unmatched = materialize(
            unmatched.filter(F.isnull("track")).select(*legs.columns)
        )
        pending_shapes = _group_by_shape(unmatched).join(
            evaluated, [*ROUTE_KEY, "shape"], "anti"
        )
        batch_size = batch_size * BLOCK_GROWTH


def _group_by_shape(legs: DataFrame) -> DataFrame:
    """Group legs by route and quantised ``shape``, with a ``weight`` and one leg's profile as ``centre``."""
    section_count = F.size(F.array_compact("profile"))
    shape = F.transform("profile", lambda offset: F.round(offset / SHAPE_STEP)).alias(
        "shape"
    )
    return (
        legs.filter(section_count >= MIN_SECTIONS)
        .groupBy(*ROUTE_KEY, shape)
        .agg(
            F.sum(section_count).alias("weight"),
            F.min_by("profile", F.xxhash64(*LEG)).alias("centre"),
        )
    )


def _select_candidates(shapes: DataFrame, batch_size: int) -> DataFrame:
    """Build a ``candidate`` for each of a route's top ``batch_size`` shapes by weight."""
    top_shapes = top_n_per_key(
        shapes, ROUTE_KEY, [F.desc("weight"), F.xxhash64("shape"), "shape"], batch_size
    )
    candidate = F.struct(
        "place", "centre", _half_width(F.col("centre")).alias("half_width")
    )
    return top_shapes.select(*ROUTE_KEY, "shape", candidate.alias("candidate"))


def _rank_candidates(legs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Collect each route's candidates into a ``ranked`` array, by descending support among ``legs``."""
    # Count support in sections; otherwise a leg observed only near the airports would fully support every candidate.
    shared_sections = F.size(
        F.array_compact(F.zip_with("profile", "candidate.centre", lambda a, b: a - b))
    )
    candidate_support = (
        legs.join(broadcast_if_small(candidates.drop("shape")), ROUTE_KEY)
        .filter(
            profile_distance(F.col("profile"), F.col("candidate.centre"))
            <= F.col("candidate.half_width")
        )
        .groupBy(*ROUTE_KEY, "candidate")
        .agg(F.count("*").alias("legs"), (-F.sum(shared_sections)).alias("rank"))
        .select(*ROUTE_KEY, F.struct("rank", "candidate.*", "legs").alias("candidate"))
    )
    return candidate_support.groupBy(ROUTE_KEY).agg(
        F.sort_array(F.collect_list("candidate")).alias("ranked")
    )


def _accept_candidates(ranked: DataFrame, previous: DataFrame | None) -> DataFrame:
    """Greedily extend each route's ``chosen`` array in ``previous`` with candidates that form a new corridor."""

    def try_accept(accepted: Column, candidate: Column) -> Column:
        def is_too_close(other: Column) -> Column:
            return (
                F.zeroifnull(profile_distance(other["centre"], candidate["centre"]))
                <= SPACING * other["half_width"]
            )

        is_rejected = (F.size(accepted) > 0) & (
            (candidate["legs"] < 2) | F.exists(accepted, is_too_close)
        )
        return F.when(is_rejected, accepted).otherwise(
            F.concat(accepted, F.array(candidate))
        )

    if previous is None:
        return ranked.select(
            *ROUTE_KEY,
            F.aggregate("ranked", F.slice("ranked", 1, 0), try_accept).alias("chosen"),
        )
    extended = F.coalesce(F.aggregate("ranked", "chosen", try_accept), "chosen")
    return previous.join(ranked, ROUTE_KEY, "left").select(
        *ROUTE_KEY, extended.alias("chosen")
    )


def _assign_nearest_centre(legs: DataFrame, centres: DataFrame) -> DataFrame:
    centre = F.struct(
        "track", "profile", _half_width(F.col("profile")).alias("half_width")
    )
    centres_by_route = materialize(
        centres.groupBy(ROUTE_KEY).agg(F.collect_list(centre).alias("centres"))
    )

    def measure_distance(centre: Column) -> Column:
        distance = profile_distance(F.col("profile"), centre["profile"]).alias("apart")
        return F.struct(
            distance,
            centre["track"].alias("track"),
            centre["half_width"].alias("half_width"),
        )

    nearest = F.array_min(
        F.filter(
            F.transform("centres", measure_distance), lambda x: x["apart"].isNotNull()
        )
    )
    return (
        legs.join(broadcast_if_small(centres_by_route), ROUTE_KEY, "left")
        .select(*legs.columns, evaluate_once(nearest).alias("nearest"))
        .selectExpr(
            *legs.columns,
            "if(nearest.apart <= nearest.half_width, nearest.track, NULL) AS track",
            "nearest.apart",
        )
    )


def _line_string() -> Column:
    origin = Point.inside("dep_airport")
    destination = Point.inside("arr_airport")
    direct_km = F.col("direct_km")

    def format_point(point: Point) -> Column:
        return F.format_string("%.4f %.4f", point.lon, point.lat)

    def format_waypoint(waypoint: Column) -> Column:
        return format_point(
            point_from_track_offsets(
                origin,
                destination,
                waypoint["progress"] * direct_km,
                waypoint["offset"] * direct_km,
            )
        )

    points = F.concat_ws(
        ", ",
        format_point(origin),
        F.transform("waypoints", format_waypoint),
        format_point(destination),
    )
    return F.format_string("LINESTRING (%s)", points)
