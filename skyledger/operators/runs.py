"""Gap-based sessionization of points into runs."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.columns import MergeableAggregate, as_column
from skyledger.functions.times import HOUR_S

CHUNK_S = 4 * HOUR_S


def summarize_runs(
    points: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_gap_s: int,
    carry: Sequence[str],
    measures: Mapping[str, MergeableAggregate],
    step_sums: Mapping[str, Callable[[Column, Column], Column]],
) -> DataFrame:
    """Return one row per run of each key's points; a gap longer than ``max_gap_s`` starts a new run.

    ``time_col`` is in seconds and unique per key. The result has the structs ``first`` and ``last``,
    holding ``time_col`` and the ``carry`` columns of the run's endpoints, then the ``measures``
    aggregated over its points, then the ``step_sums``: functions of two consecutive point structs,
    summed over the run.

    Points are first merged into partial runs within time chunks, so a task sorts at most ``CHUNK_S``
    points per key. Only the partial runs, at most one per gap or chunk, enter the per-key window.
    """
    merge_aggs = {name: aggregate for name, (aggregate, _) in measures.items()}
    merge_aggs |= {"first": F.min, "last": F.max} | dict.fromkeys(step_sums, F.sum)
    prev_last = F.col("_before")
    first = F.col("first")
    continues_run = F.coalesce(
        F.try_subtract(first[time_col], prev_last[time_col]) <= max_gap_s, F.lit(False)
    )
    updated_step_sums = {
        name: F.col(name)
        + F.when(continues_run, step_fn(prev_last, first)).otherwise(0)
        for name, step_fn in step_sums.items()
    }

    def merge_partial_runs(
        partial_runs: DataFrame, group_keys: Sequence[str]
    ) -> DataFrame:
        ordered_window = Window.partitionBy(*group_keys).orderBy("_start")
        running_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            partial_runs.withColumn("_start", first[time_col])
            .withColumn("_before", F.lag("last").over(ordered_window))
            .withColumns(
                updated_step_sums
                | {"_run": F.count_if(~continues_run).over(running_window)}
            )
            .groupBy(*group_keys, "_run")
            .agg(
                *(aggregate(name).alias(name) for name, aggregate in merge_aggs.items())
            )
        )

    endpoint = F.struct(time_col, *carry)
    single_point_runs = points.select(
        *keys,
        F.floor(F.col(time_col) / CHUNK_S).alias("_chunk"),
        endpoint.alias("first"),
        endpoint.alias("last"),
        *(as_column(value).alias(name) for name, (_, value) in measures.items()),
        *(F.lit(0).alias(name) for name in step_sums),
    )
    runs = merge_partial_runs(
        merge_partial_runs(single_point_runs, [*keys, "_chunk"]), keys
    )
    return runs.select(*keys, "first", "last", *measures, *step_sums)
