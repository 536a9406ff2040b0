"""The main streaming job: maintain the current aircraft state table from the message topic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from skyledger.functions.columns import nulls_for_missing_fields
from skyledger.ingest.airports import build_static_airport_lookup
from skyledger.ingest.enrich import enrich_flights, flatten_points, to_serving_schema
from skyledger.ingest.messages import decode_messages
from skyledger.operators.latest import on_last_day
from skyledger.plans.serving.dashboard import aggregate_panels
from skyledger.plans.serving.refresh import overwrite_table, build_served_rows
from skyledger.schemas import SERVED_SCHEMA
from skyledger.sources.dataset import Dataset
from skyledger.sources.files import read_airports
from skyledger.sources.replay import Replay, table_as_topic
from skyledger.sources.topic import Topic
from skyledger.storage.search_index import SearchIndex
from skyledger.storage.table import VersionedTable
from skyledger.storage.workspace import new_run_path
from skyledger.streaming.runner import await_queries, for_each_batch

_BEFORE_LAST_DAY, _LAST_DAY = 1, 2


def start_current_state(
    messages: DataFrame,
    airports: DataFrame,
    table: VersionedTable,
    checkpoint_dir: str,
    order_cols: Sequence[str] = ("seq",),
    labels: Sequence[str] = (),
    every: str | None = None,
) -> StreamingQuery:
    """Decode, validate and enrich each message, and upsert it into ``table`` by registration.

    The latest message by ``order_cols`` supplies an aircraft's whole row, so the result is unaffected
    by batch size, batch order or replays. Aircraft are never deleted: rows from the archive or
    another topic type remain until a message replaces them. ``labels`` lists additional
    columns of ``messages`` to store.
    """
    serving_df = to_serving_schema(
        enrich_flights(decode_messages(messages), airports), keep=[*order_cols, *labels]
    )
    _prepare_table_for_stream(table, serving_df.schema, list(order_cols))

    def upsert_batch(batch_df: DataFrame) -> None:
        table.upsert(batch_df, ["reg_number"], order_cols, ordered_by=list(order_cols))

    return for_each_batch(serving_df, upsert_batch, checkpoint_dir, every)


def start_indexing(
    messages: DataFrame,
    airports: DataFrame,
    index: SearchIndex,
    checkpoint_dir: str,
    order_cols: Sequence[str] = ("seq",),
    every: str | None = None,
) -> StreamingQuery:
    """Start the main job with a search index as the sink, writing one document per registration."""
    serving_df = to_serving_schema(
        enrich_flights(decode_messages(messages), airports), keep=order_cols
    )
    return for_each_batch(
        serving_df,
        lambda df: index.upsert(df, "reg_number", order_cols),
        checkpoint_dir,
        every,
    )


def run_current_state(
    spark: SparkSession,
    topic: Topic,
    airport_file: str,
    table_path: str,
    checkpoint_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Run the main job from ``topic`` to ``table_path`` until it terminates, and return the table."""
    airports = build_static_airport_lookup(read_airports(spark, airport_file))
    table = VersionedTable(spark, table_path)
    messages = topic.read_stream(spark)
    await_queries(
        start_current_state(
            messages, airports, table, checkpoint_dir, topic.order, topic.labels, every
        )
    )
    return table.read()


def stream_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's position, its departure and arrival airports, and whether the flight is domestic."""
    data = Dataset(spark, data_dir)
    run_dir = new_run_path(spark, "current-state")
    topic = table_as_topic(spark, data.path("flight_messages"))
    state_df = run_current_state(
        spark, topic, data.path("airports"), f"{run_dir}/table", f"{run_dir}/progress"
    )
    return flatten_points(state_df)


def resume_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table after stopping the main job before the last day and resuming from its checkpoint."""
    data = Dataset(spark, data_dir)
    run_dir = new_run_path(spark, "resume")
    airports = build_static_airport_lookup(data.airports())
    replay = _split_last_day(data.messages())
    table = VersionedTable(spark, f"{run_dir}/table")
    for run in replay.deliveries():
        messages = replay.topic.read_stream(spark).withColumn(
            "written_in_run", F.lit(run)
        )
        await_queries(
            start_current_state(
                messages,
                airports,
                table,
                f"{run_dir}/progress",
                labels=["written_in_run"],
            )
        )
    return flatten_points(table.read())


def restart_after_wipe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table after truncating it before the last day and resuming from the existing checkpoint.

    Truncating does not reset the stream's offsets, so aircraft seen only on earlier days remain missing.
    """
    data = Dataset(spark, data_dir)
    run_dir = new_run_path(spark, "wipe")
    airports = build_static_airport_lookup(data.airports())
    replay = _split_last_day(data.messages())
    table = VersionedTable(spark, f"{run_dir}/table")
    for run in replay.deliveries():
        if run == _LAST_DAY:
            overwrite_table(table)
        await_queries(
            start_current_state(
                replay.topic.read_stream(spark), airports, table, f"{run_dir}/progress"
            )
        )
    return flatten_points(table.read())


def backfill_then_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table after backfilling from the archive and streaming from the topic, which takes precedence."""
    data = Dataset(spark, data_dir)
    run_dir = new_run_path(spark, "backfill")
    airports = build_static_airport_lookup(data.airports())
    table = VersionedTable(spark, f"{run_dir}/table")

    def add_source(df: DataFrame, origin: str) -> DataFrame:
        return df.withColumn("source", F.struct(F.lit(origin).alias("origin"), "seq"))

    table.replace(add_source(build_served_rows(data.reports(), airports), "archive"))
    messages = add_source(
        table_as_topic(spark, data.path("flight_messages")).read_stream(spark), "topic"
    )
    await_queries(
        start_current_state(
            messages, airports, table, f"{run_dir}/progress", labels=["source"]
        )
    )
    return flatten_points(table.read().select("source.*", *SERVED_SCHEMA.names))


def saved_dashboard_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the data for every dashboard panel from the current state table."""
    return aggregate_panels(stream_current_state(spark, data_dir))


def _prepare_table_for_stream(
    table: VersionedTable, schema: StructType, order_cols: list[str]
) -> None:
    """Create or migrate the table to match the stream's schema and ordering columns.

    Sequence numbers are not comparable across sources. Rows from a different source therefore get
    nulls in ``order_cols``, which ranks them below every incoming message.
    """
    if not table.exists():
        table.reset(schema, ordered_by=order_cols)
    elif (
        table.properties().get("ordered_by") != order_cols
        or table.read().columns != schema.names
    ):
        existing_df = table.read().drop(*order_cols)
        migrated_df = existing_df.withColumns(
            nulls_for_missing_fields(schema, existing_df.columns)
        )
        table.replace(migrated_df.select(*schema.names), ordered_by=order_cols)


def _split_last_day(messages: DataFrame) -> Replay:
    is_last_day = on_last_day(messages, "sent_at")
    return Replay(messages, F.when(is_last_day, _LAST_DAY).otherwise(_BEFORE_LAST_DAY))
