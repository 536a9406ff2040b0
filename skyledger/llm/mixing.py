"""Mix sources to target weights using entropy balancing (Hainmueller, 2012).

Among all sampling rates that give each source its target word count, the chosen rates minimise the
relative entropy to uniform sampling. Each is the uniform rate, exponentially tilted by document size
and capped, with one multiplier per source. The multipliers minimise the convex dual, whose gradient
is a source's expected word count minus its target. Each document has one source, so the Hessian is
diagonal, and a Newton step for all sources is a join and an aggregation over the size histogram.
Systematic sampling then rounds the rates to integer copy counts.

Only built-in expressions are used. Texts are read once, and only scalars are collected to the driver.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.rows import replicate_rows, doc_key, with_row_ids, uniform
from skyledger.llm.texts import word_count
from skyledger.operators.broadcast import broadcast_if_small
from skyledger.operators.sequences import Sequences
from skyledger.storage.workspace import materialize

TOLERANCE = 1e-4
MAX_NEWTON_STEPS = 200
# Rates use fixed-point units so that their running sums do not depend on summation order.
UNITS_PER_COPY = 1 << 20
ROUNDING_OFFSETS = 64


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = with_row_ids(
        docs.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    )
    ranked = Sequences.by_width(sources, [], ["row_no"], 1 << 20).with_totals(
        {"rank": (F.sum, F.lit(1))}
    )
    weight = F.lit([float(weight) for weight in cycle])[
        (F.col("rank") - 1) % len(cycle)
    ]
    return ranked.rows.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, scale: float, max_copies: int, seed: int = 0
) -> DataFrame:
    """Compute the ``copies`` of each document needed for a mix of ``scale`` times the corpus word count.

    The word budget is split by ``weights`` (``source``, ``weight``). Each source's ``target`` is capped
    at ``max_copies`` times its ``source_size``, and the excess is redistributed by weight. The result
    has one row per document with ``doc_key``, ``doc_id``, ``source``, ``size`` in words,
    ``source_size``, ``target``, ``rate`` and ``copies``, which is the rate rounded up or down. A source
    deviates from its target by less than its longest document plus a relative error of ``TOLERANCE``.
    The result is deterministic.

    A null source is treated like any other, and a source without a weight gets no copies. A null or
    empty text has size 0 and no copies. Duplicate rows count separately, and documents of equal
    size are ordered by a hash seeded with ``seed``. Other columns are ignored.
    """
    source_key = F.struct("source").alias("origin")
    doc_sizes = materialize(
        docs.select(doc_key("source"), source_key, word_count().alias("size"))
    )
    histogram = materialize(
        doc_sizes.groupBy("origin", "size").agg(F.count("*").alias("docs"))
    )
    weights = weights.groupBy(source_key).agg(
        F.sum("weight").cast("double").alias("weight")
    )

    rate = _tilted_rate(scale, max_copies)
    tilts = _solve_tilts(
        histogram,
        _allocate_word_targets(histogram, weights, scale, max_copies),
        rate,
        max_copies,
    )
    rates = histogram.join(broadcast_if_small(tilts), "origin").select(
        *histogram.columns, "source_size", "target", rate.alias("rate")
    )
    strata = materialize(_assign_sampling_offsets(rates))

    # Number the n documents of each (source, size) stratum in about sqrt(n) chunks of sqrt(n) rows.
    doc_rates = doc_sizes.join(broadcast_if_small(strata), ["origin", "size"])
    doc_rates = doc_rates.withColumn(
        "position", uniform("doc_key", F.lit(seed)) * F.sqrt("docs")
    )
    sequences = Sequences.by_width(
        doc_rates, ["origin", "size"], ["position", "doc_key"], 1
    )
    ranked = sequences.with_totals({"place": (F.sum, F.lit(1))}).rows
    start = F.col("start") + (F.col("place") - 1) * F.col("units")
    return ranked.select(
        "doc_key",
        "doc_key.doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        "rate",
        _copies_in_interval(start, F.col("units")).alias("copies"),
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, scale: float, max_copies: int, seed: int = 0
) -> DataFrame:
    """Replicate each row of ``docs``, unchanged, by its copy count from ``plan_mix``."""
    return replicate_rows(
        docs,
        plan_mix(docs, weights, scale, max_copies, seed),
        "copies",
        doc_key("source"),
    )


def _allocate_word_targets(
    histogram: DataFrame, weights: DataFrame, scale: float, max_copies: int
) -> DataFrame:
    """Allocate targets by water-filling: raise the words per unit weight until no more sources hit their cap."""
    sizes = histogram.groupBy("origin").agg(
        F.sum(F.col("docs") * F.col("size")).alias("source_size")
    )
    sources = materialize(sizes.join(weights, "origin", "left").fillna(0.0, ["weight"]))
    weight = F.greatest("weight", F.lit(0.0))
    limit = F.col("source_size") * float(max_copies)
    level = 0.0
    while True:
        capped = weight * level > limit
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(capped, limit).otherwise(0)),
            _exact_sum(F.when(~capped, weight), 18),
        ).first()
        if (
            not uncapped_weight
            or (next_level := (scale * total_words - capped_words) / uncapped_weight)
            <= level
        ):
            return sources.select(
                "origin", "source_size", F.least(weight * level, limit).alias("target")
            )
        level = next_level


def _tilted_rate(scale: float, max_copies: int) -> Column:
    """Return a document's sampling rate. Targets at either feasible bound correspond to infinite tilts."""
    tilted = min(scale, max_copies) * F.exp(F.col("tilt") * F.col("size"))
    return (
        F.when((F.col("size") == 0) | (F.col("target") == 0), 0.0)
        .when(F.col("target") >= F.col("source_size") * max_copies, max_copies)
        .otherwise(F.least(tilted, F.lit(max_copies)))
    )


def _solve_tilts(
    histogram: DataFrame, targets: DataFrame, rate: Column, max_copies: int
) -> DataFrame:
    """Solve the dual with Newton's method, falling back to bisection when a step leaves the bracket."""
    words = F.col("docs") * F.col("size") * rate
    gradient = _exact_sum(words) - F.col("target")
    curvature = _exact_sum(
        F.when((rate < max_copies) | (F.col("tilt") <= 0), words * F.col("size"))
    )

    converged = F.abs("gradient") <= F.greatest(
        F.col("target") * TOLERANCE, F.lit(0.01)
    )
    low = F.when(F.col("gradient") < 0, F.col("tilt")).otherwise(F.col("low"))
    high = F.when(F.col("gradient") > 0, F.col("tilt")).otherwise(F.col("high"))
    newton_tilt = F.col("tilt") - F.try_divide("gradient", "curvature")
    next_tilt = F.when(converged, F.col("tilt")).when(
        (low < newton_tilt) & (newton_tilt < high), newton_tilt
    )
    updates = {
        "tilt": next_tilt.otherwise((low + high) / 2),
        "low": low,
        "high": high,
        "settled": converged,
    }

    state = targets.withColumns(
        {"tilt": F.lit(0.0), "low": F.lit(-64.0), "high": F.lit(64.0)}
    )
    state_columns = state.columns
    for _ in range(MAX_NEWTON_STEPS):
        derivatives = histogram.join(state, "origin").groupBy(*state_columns)
        derivatives = derivatives.agg(
            gradient.alias("gradient"), curvature.alias("curvature")
        )
        state = materialize(derivatives.withColumns(updates))
        if state.filter("NOT settled").isEmpty():
            return state.select(*targets.columns, "tilt")
    raise ArithmeticError("the sources' rates did not converge")


def _assign_sampling_offsets(strata: DataFrame) -> DataFrame:
    """Compute each stratum's ``start`` from the running sum of its source's rates, ordered by size.

    A document gets one copy for every integer in its interval of the running sum. The intervals are
    shifted by whichever of ``ROUNDING_OFFSETS`` fractions brings the source's word count closest to
    its target.
    """
    length = F.col("docs") * F.col("units")
    running_total = F.sum(length).over(Window.partitionBy("origin").orderBy("size"))
    quantized = strata.withColumn(
        "units", F.round(F.col("rate") * UNITS_PER_COPY).cast("long")
    )
    intervals = materialize(quantized.withColumn("start", running_total - length))

    offsets = F.lit(list(range(0, UNITS_PER_COPY, UNITS_PER_COPY // ROUNDING_OFFSETS)))
    shifted_start = F.col("start") + F.col("offset")
    abs_error = F.abs(
        F.sum(F.col("size") * _copies_in_interval(shifted_start, length))
        - F.col("target")
    )
    candidates = intervals.withColumn("offset", F.explode(offsets)).groupBy(
        "origin", "target", "offset"
    )
    errors = candidates.agg(abs_error.alias("miss"))
    best_offsets = errors.groupBy("origin").agg(
        F.min_by("offset", F.struct("miss", "offset")).alias("offset")
    )
    return (
        intervals.join(best_offsets, "origin")
        .withColumn("start", shifted_start)
        .drop("offset")
    )


def _copies_in_interval(start: Column, length: Column) -> Column:
    bits = UNITS_PER_COPY.bit_length() - 1
    return F.shiftright(start + length, bits) - F.shiftright(start, bits)


def _exact_sum(values: Column, decimals: int = 9) -> Column:
    """Sum as decimals so that, unlike with doubles, the result does not depend on summation order."""
    return F.sum(values.cast(f"decimal(38, {decimals})")).cast("double")
