"""Readers for feed inputs stored as raw files or as equivalent Parquet tables.

A path that ends in ``.parquet`` is read as a table. Any other path is a raw file, a directory of raw
files or a glob, in which case each file is identified by its path.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.ingest.airports import parse_airport_lines
from skyledger.operators.broadcast import broadcast_if_small
from skyledger.schemas import CSV_RECORD_SCHEMA
from skyledger.sources.quoted_lines import join_quoted_lines
from skyledger.storage.workspace import materialize


def read_api_snapshots(
    spark: SparkSession, path: str, stream: bool = False
) -> DataFrame:
    """Read one row per API poll (``snapshot_id``, ``http_status``, ``body``) in batch or streaming mode.

    Each raw file is treated as the response body of one poll with HTTP status 200.
    """
    reader = spark.readStream if stream else spark.read
    if _is_parquet_path(path):
        return reader.schema(
            "snapshot_id bigint, http_status int, body string"
        ).parquet(path)
    return reader.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("snapshot_id"),
        F.lit(200).alias("http_status"),
        F.col("value").alias("body"),
    )


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 CSV text as one row per record, with ``file_id``, ``line_no`` and ``line``.

    Records are terminated by LF or CRLF, except inside quotes; see ``join_quoted_lines``.

    Large files are read as parallel splits. Line numbers are derived from each line's position in its
    split and the line counts of the preceding splits, so no file has to go through a single task.
    """
    if _is_parquet_path(path):
        return spark.read.parquet(path)
    lines = materialize(
        spark.read.text(path, lineSep="\n").select(
            F.col("_metadata.file_path").alias("file_id"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("counter"),
            F.col("value").alias("line"),
        )
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("split")
    )
    offsets = (
        lines.groupBy("file_id", "split")
        .agg(F.count("*").alias("lines"), F.max("counter").alias("last_counter"))
        .select(
            "file_id",
            "split",
            (cumulative_lines - F.col("last_counter")).alias("offset"),
        )
    )
    numbered_lines = lines.join(
        broadcast_if_small(materialize(offsets)), ["file_id", "split"]
    ).select("file_id", (F.col("counter") + F.col("offset")).alias("line_no"), "line")
    line_without_cr = F.expr(
        "if(endswith(line, '\\r'), left(line, length(line) - 1), line)"
    )
    return join_quoted_lines(numbered_lines).withColumn("line", line_without_cr)


def write_flight_csv(reports: DataFrame, path: str) -> None:
    """Write the CSV columns of ``reports`` to a new directory, with a header per file and text kept verbatim."""
    no_trim_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    reports.select(*CSV_RECORD_SCHEMA.names).write.csv(
        path, header=True, escape='"', lineSep="\n", **no_trim_options
    )


def read_airports(spark: SparkSession, path: str) -> DataFrame:
    """Read the data rows of one airport file as ``line_no`` and five string columns."""
    df = read_csv_lines(spark, path)
    return parse_airport_lines(df) if "line" in df.columns else df


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")
