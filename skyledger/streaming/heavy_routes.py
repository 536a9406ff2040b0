"""Find the most frequent routes (heavy hitters) in the report stream using bounded state."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators.frequent import merge_frequent_items
from skyledger.schemas import ROUTE_KEY
from skyledger.sources.dataset import Dataset
from skyledger.sources.replay import table_as_topic
from skyledger.storage.table import VersionedTable
from skyledger.storage.workspace import new_run_path
from skyledger.streaming.runner import await_queries, once_per_batch

HEAVY_HITTER_DIVISOR = 1000
MAX_COUNTERS = 2 * HEAVY_HITTER_DIVISOR


def start_heavy_routes(
    reports: DataFrame,
    summary: VersionedTable,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Merge each batch into a summary of at most ``MAX_COUNTERS`` routes and the exact report total."""
    route_reports = reports.dropna(subset=ROUTE_KEY).selectExpr(
        *ROUTE_KEY, "1L AS count"
    )
    summary.create_if_missing(route_reports.schema)

    def merge_batch(batch_df: DataFrame, batch_metadata: dict[str, Any]) -> None:
        total = summary.properties().get("total", 0) + batch_df.count()
        summary.replace(
            merge_frequent_items(
                batch_df.union(summary.read()), ROUTE_KEY, MAX_COUNTERS
            ),
            total=total,
            **batch_metadata,
        )

    return once_per_batch(route_reports, summary, merge_batch, checkpoint_dir, every)


def heavy_routes(summary: VersionedTable) -> DataFrame:
    """Return the routes whose estimated count is at least 0.1% of all reports.

    Estimates never overcount, and undercount by at most 0.05% of the total. Routes with a true share
    of at least 0.15% are therefore always included, and those below 0.1% never are.
    """
    total = F.lit(summary.properties().get("total", 0)).cast("long")
    heavy_hitters = summary.read().filter(
        F.col("count") * HEAVY_HITTER_DIVISOR >= total
    )
    return heavy_hitters.select(
        *ROUTE_KEY, F.col("count").alias("reports"), total.alias("total")
    )


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent routes in the report stream with their estimated report counts."""
    run_path = new_run_path(spark, "heavy-routes")
    topic = table_as_topic(
        spark, Dataset(spark, data_dir).path("flight_reports"), ROUTE_KEY
    )
    summary = VersionedTable(spark, f"{run_path}/summary")
    await_queries(
        start_heavy_routes(topic.read_stream(spark), summary, f"{run_path}/progress")
    )
    return heavy_routes(summary)
