"""Helpers for applying results computed on narrow tables to the full documents.

Operators work on a few bytes per document. They identify each row by its ``doc_key``, which also
handles null or duplicate ids, and ``replicate_rows`` then filters or replicates the full rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName
from skyledger.operators.broadcast import broadcast_if_small
from skyledger.operators.sequences import ROWS_PER_SORTED_CHUNK, Sequences
from skyledger.storage.workspace import materialize


def doc_key(*extra_cols: str) -> Column:
    """Build a non-null join key from ``doc_id`` and hashes of the text and ``extra_cols``."""
    hashes = (F.xxhash64(name).alias(f"{name}_hash") for name in ("text", *extra_cols))
    return F.struct("doc_id", *hashes).alias("doc_key")


def uniform(*cols: ColumnOrName) -> Column:
    """Hash ``cols`` to a deterministic pseudo-random number strictly between 0 and 1."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 12) + 0.5) / 2.0**52


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_row_ids(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with a unique ``row_no`` that distinguishes duplicate rows."""
    return materialize(df.withColumn("row_no", F.monotonically_increasing_id()))


def replicate_rows(
    docs: DataFrame, copy_counts: DataFrame, copies: str, key: Column
) -> DataFrame:
    """Repeat each row of ``docs`` the number of times given in ``copy_counts``, keeping all columns.

    ``copy_counts`` has one row per document: its ``doc_key`` as computed by ``key``, and a count or
    a boolean in the ``copies`` column. Only keys whose row count changes are joined, so texts are
    shuffled only if those keys are too many to broadcast. Copies are distributed as evenly as
    possible across rows with the same key.
    """
    key_counts = copy_counts.groupBy("doc_key").agg(
        F.count("*").alias("rows"), F.sum(F.col(copies).cast("long")).alias("copies")
    )
    changed_keys = materialize(key_counts.filter("copies != rows"))
    keyed_docs = docs.select(key, F.struct("*").alias("doc"))

    doc_counts = (
        keyed_docs.join(broadcast_if_small(changed_keys), "doc_key", "left")
        .filter("copies IS NULL OR copies % rows = 0")
        .selectExpr("doc", "coalesce(copies DIV rows, 1) AS copies")
    )
    uneven_keys = changed_keys.filter("copies % rows != 0")
    if not uneven_keys.isEmpty():
        duplicates = keyed_docs.join(broadcast_if_small(uneven_keys), "doc_key")
        doc_counts = doc_counts.union(_distribute_copies(duplicates))
    return doc_counts.select(
        "doc", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).select("doc.*")


def _distribute_copies(duplicates: DataFrame) -> DataFrame:
    """Assign each key's copies to its rows round-robin, numbering rows in chunks to handle skewed keys."""
    row_hash = F.xxhash64(F.col("doc").cast("string"))
    sorted_df = with_row_ids(
        with_row_ids(duplicates).orderBy("doc_key", row_hash, "row_no")
    )
    chunks = Sequences.by_width(
        sorted_df, ["doc_key"], ["row_no"], ROWS_PER_SORTED_CHUNK
    )
    ranked_df = chunks.with_totals({"place": (F.sum, F.lit(1))}).rows
    return ranked_df.selectExpr("doc", "(copies + rows - place) DIV rows AS copies")
