"""Map-side deduplication to reduce shuffle volume in streaming queries."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def drop_duplicates_within_batch(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key within each Arrow batch. Duplicates across batches remain.

    On a stream, ``dropDuplicates`` shuffles every row, so all rows for a hot key go to a single
    task. Apply this first: it is stateless and reduces a hot key to one row per batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].to_numpy())

    return df.mapInArrow(deduplicate_batches, df.schema)
