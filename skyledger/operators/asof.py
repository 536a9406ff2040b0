"""A forward as-of join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.sequences import Sequences


def join_next_event(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: int,
    chunk_width: int,
) -> DataFrame:
    """Add an ``event`` struct to each row with the earliest strictly later event for its key.

    The struct holds ``time_col`` followed by the other event columns, which break ties. It is null
    if no event follows within ``tolerance``. ``time_col`` is an integer column in the same unit as
    ``tolerance`` and ``chunk_width``. To avoid pairing rows with every event for their key, the next
    event is backfilled over the key's distinct timestamps and then equi-joined on key and timestamp.
    """
    payload_cols = [name for name in events.columns if name not in (*keys, time_col)]
    # Shift events back one time unit to exclude exact timestamp matches.
    shifted_events = events.select(
        *keys,
        F.try_subtract(time_col, F.lit(1)).alias(time_col),
        F.struct(time_col, *payload_cols).alias("event")
    )
    timeline = (
        df.select(*keys, time_col)
        .unionByName(shifted_events.dropna(subset=time_col), allowMissingColumns=True)
        .groupBy(*keys, time_col)
        .agg(F.min("event").alias("event"))
    )
    next_events = (
        Sequences.by_width(timeline, keys, [time_col], chunk_width)
        .with_totals(running={"event": (F.min, "event")}, backwards=True)
        .rows.filter(F.try_subtract(F.col("event")[time_col], time_col) <= tolerance)
    )
    return df.join(next_events, [*keys, time_col], "left")
