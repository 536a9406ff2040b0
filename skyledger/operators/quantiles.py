"""Exact quantiles per key, without collecting all of a key's values in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from skyledger.operators.sequences import Sequences
from skyledger.storage.workspace import materialize

INTEGERS_PER_CHUNK = 4096


def cumulative_counts(
    df: DataFrame, keys: Sequence[str], value: str, *extra_aggs: Column
) -> DataFrame:
    """Build a cumulative histogram of the non-null numeric column ``value`` for each key.

    ``rows_at`` is the row count for a value, ``rows_up_to`` the inclusive cumulative count and
    ``rows_in_all`` the total for the key. ``extra_aggs`` are additional aggregates per value. Group
    the result by ``keys`` and apply ``quantile``.
    """
    histogram = df.groupBy(*keys, value).agg(F.count("*").alias("rows_at"), *extra_aggs)
    if isinstance(df.schema[value].dataType, IntegralType):
        sequences = Sequences.by_width(histogram, keys, [value], INTEGERS_PER_CHUNK)
    else:
        sequences = Sequences.by_quantile(materialize(histogram), keys, [value])
    count_agg = (F.sum, "rows_at")
    return sequences.with_totals(
        running={"rows_up_to": count_agg}, overall={"rows_in_all": count_agg}
    ).rows


def quantile(value: str, percent: int) -> Column:
    """Return the smallest value whose cumulative count covers at least ``percent`` of the rows."""
    meets_threshold = F.col("rows_up_to") * 100 >= F.col("rows_in_all") * percent
    return F.min(F.when(meets_threshold, F.col(value)))


def mean(value: str) -> Column:
    """Return the mean of the histogram's values, weighted by their counts."""
    return F.sum(F.col(value).cast("double") * F.col("rows_at")) / F.sum("rows_at")
