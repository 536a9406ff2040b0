"""Skew-resistant window calculations that spread each key across tasks.

``Window.partitionBy(key).orderBy(order)`` sorts all rows of a key in a single task, which stalls
on skewed keys. This module splits the sort order into consecutive chunks. The window runs per key
and chunk, and only one or two rows per chunk pass through a window over the whole key, to propagate
values across chunk boundaries. The results match those of a plain window.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.columns import MergeableAggregate, as_column
from skyledger.storage.workspace import materialize

MIN_CHUNKS, MAX_CHUNKS = 32, 8192
ROWS_PER_SORTED_CHUNK = 1 << 20
_CHUNK = "_chunk"


@dataclass(frozen=True)
class Sequences:
    """Rows partitioned by ``keys`` and sorted by ``order``, whose first column is numeric and non-null."""

    chunked: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def by_width(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str], width: int
    ) -> Self:
        """Split into fixed-width chunks, each with at most ``width`` rows if the sort key is a unique integer."""
        return cls(df.withColumn(_CHUNK, F.floor(F.col(order[0]) / width)), keys, order)

    @classmethod
    def by_quantile(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Self:
        """Split into chunks of roughly equal row count, for a sort key with no natural bucket width.

        Computing the boundaries takes one extra pass over the first ``order`` column.
        """
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_chunks = min(max(2 * num_partitions, MIN_CHUNKS), MAX_CHUNKS)
        boundaries = df.approxQuantile(
            order[0], [i / num_chunks for i in range(1, num_chunks)], 0.2 / num_chunks
        )
        splits = [-math.inf, *sorted(set(boundaries or [0.0])), math.inf]
        bucketizer = Bucketizer(splits=splits, inputCol=order[0], outputCol=_CHUNK)
        return cls(bucketizer.transform(df), keys, order)

    @property
    def rows(self) -> DataFrame:
        """The rows with all added columns, excluding the internal chunk column."""
        return self.chunked.drop(_CHUNK)

    def materialized(self) -> Self:
        """Return a materialized copy. Call this between calculations, as each reads its input twice."""
        return replace(self, chunked=materialize(self.chunked))

    def with_neighbours(
        self, previous: Sequence[str] = (), following: Sequence[str] = ()
    ) -> Self:
        """Add ``previous`` (lag) and ``following`` (lead) structs with the named columns of adjacent rows.

        A struct is null where there is no adjacent row, and is omitted if its column list is empty.
        """
        chunk_window = Window.partitionBy(*self.keys, _CHUNK).orderBy(*self.order)
        key_window = Window.partitionBy(*self.keys).orderBy(*self.order)
        neighbour_exprs = [
            (name, offset_fn(F.struct(*columns)))
            for name, offset_fn, columns in (
                ("previous", F.lag, previous),
                ("following", F.lead, following),
            )
            if columns
        ]
        is_boundary = (
            F.lag(_CHUNK).over(chunk_window).isNull()
            | F.lead(_CHUNK).over(chunk_window).isNull()
        )
        windowed_df = self.chunked.withColumns(
            {"_at_cut": is_boundary}
            | {name: expr.over(chunk_window) for name, expr in neighbour_exprs}
        )
        boundary_df = windowed_df.filter("_at_cut").withColumns(
            {
                name: F.coalesce(name, expr.over(key_window))
                for name, expr in neighbour_exprs
            }
        )
        return replace(
            self,
            chunked=windowed_df.filter("NOT _at_cut")
            .union(boundary_df)
            .drop("_at_cut"),
        )

    def with_totals(
        self,
        running: Mapping[str, MergeableAggregate],
        overall: Mapping[str, MergeableAggregate] | None = None,
        backwards: bool = False,
    ) -> Self:
        """Add ``running`` aggregates, which include the current row, and ``overall`` aggregates per key.

        With ``backwards``, running aggregates cover the current and following rows. Each chunk gets
        a seed row that sorts first and carries in the aggregates from the other chunks.
        """
        overall = overall or {}
        totals = {**running, **overall}
        direction = F.desc if backwards else F.asc
        df = self.chunked.withColumns(
            {name: as_column(value) for name, (_, value) in totals.items()}
        )

        key_window = Window.partitionBy(*self.keys).orderBy(direction(_CHUNK))
        preceding_chunks = key_window.rowsBetween(Window.unboundedPreceding, -1)
        all_chunks = key_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        seed_rows = (
            df.groupBy(*self.keys, _CHUNK)
            .agg(
                *(
                    aggregate(name).alias(name)
                    for name, (aggregate, _) in totals.items()
                )
            )
            .withColumns(
                {
                    name: aggregate(name).over(
                        all_chunks if name in overall else preceding_chunks
                    )
                    for name, (aggregate, _) in totals.items()
                }
            )
            .withColumn("_seed", F.lit(True))
        )

        running_window = (
            Window.partitionBy(*self.keys, _CHUNK)
            .orderBy(F.asc_nulls_last("_seed"), *map(direction, self.order))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        seeded_df = df.unionByName(seed_rows, allowMissingColumns=True).withColumns(
            {
                name: (F.first if name in overall else aggregate)(name).over(
                    running_window
                )
                for name, (aggregate, _) in totals.items()
            }
        )
        return replace(self, chunked=seeded_df.filter("_seed IS NULL").drop("_seed"))


def running_sum(
    df: DataFrame, order: Sequence[Column], value: str, name: str, count: int
) -> DataFrame:
    """Add the running sum of ``value`` as column ``name``, over a total ``order`` of any type.

    ``count`` is the row count of ``df``. Inputs larger than one chunk are first sorted and
    materialized to give them a numeric sort key.
    """
    if count <= ROWS_PER_SORTED_CHUNK:
        running_window = Window.orderBy(*order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return df.withColumn(name, F.sum(value).over(running_window))
    sorted_df = materialize(
        df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id())
    )
    sequences = Sequences.by_width(sorted_df, [], ["_place"], ROWS_PER_SORTED_CHUNK)
    return sequences.with_totals({name: (F.sum, value)}).rows.drop("_place")
