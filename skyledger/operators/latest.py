"""Top-N selection and deduplication by key.

These are ``row_number`` filters, which Spark also applies before the shuffle, by default for up
to 1000 rows per key. Each task shuffles only its local top rows, so a heavily skewed key costs
no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName
from skyledger.functions.times import utc_day


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows for each key, numbered from 1 in ``rank_col``."""
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank_col) <= n)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    keep_null_keys: bool = False,
) -> DataFrame:
    """Return the full row with the greatest ``order_by`` values for each key, including its null fields."""
    filtered_df = (
        df
        if keep_null_keys
        else df.filter(" AND ".join(f"`{k}` IS NOT NULL" for k in keys))
    )
    return top_n_per_key(
        filtered_df, keys, [F.desc(name) for name in order_by], 1, "_place"
    ).drop("_place")


def deduplicate(df: DataFrame, id_col: str) -> DataFrame:
    """Keep one arbitrary row for each value of ``id_col``."""
    return latest_per_key(df, [id_col], [id_col], keep_null_keys=True)


def last_day(df: DataFrame, timestamp_col: str) -> Column:
    """Return the latest UTC date in ``df`` as a literal. Triggers one scan of the data."""
    return F.lit(df.agg(utc_day(F.max(timestamp_col))).first()[0]).cast("date")


def on_last_day(df: DataFrame, timestamp_col: str) -> Column:
    """Return a predicate matching rows that fall on the ``last_day`` of ``df``."""
    return utc_day(timestamp_col) == last_day(df, timestamp_col)
