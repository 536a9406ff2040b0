"""A fixed-size sketch of the most frequent keys in an unbounded input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_frequent_items(
    counts: DataFrame, keys: Sequence[str], capacity: int
) -> DataFrame:
    """Merge exact counts or earlier sketches (``keys`` and ``count``) into at most ``capacity`` rows.

    Implements the mergeable Misra-Gries summary (Agarwal et al., 2012). Regardless of partitioning,
    counts are never overestimated, and are underestimated by at most the total count divided by
    ``capacity + 1``.
    """
    top_counts = (
        counts.groupBy(*keys)
        .agg(F.sum("count").alias("count"))
        .orderBy(F.desc("count"))
        .limit(capacity + 1)
    )
    decrement = top_counts.agg(
        F.when(F.count("*") > capacity, F.min("count")).otherwise(0)
    ).scalar()
    return top_counts.withColumn("count", F.col("count") - decrement).filter(
        F.col("count") > 0
    )
