"""Command-line interface. The master and all other Spark settings come from ``spark-submit``."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger.catalog import all_queries
from skyledger.ingest.airports import build_static_airport_lookup
from skyledger.ingest.enrich import flatten_points
from skyledger.plans.feeds.producers import (
    publish_csv_files,
    publish_snapshots,
    record_csv_files,
)
from skyledger.plans.serving.dashboard import aggregate_panels
from skyledger.plans.serving.export import export_documents
from skyledger.plans.serving.refresh import reenrich, overwrite_table, build_served_rows
from skyledger.sources.files import read_airports
from skyledger.sources.topic import open_topic
from skyledger.storage.search_index import SearchIndex, index_mapping
from skyledger.storage.table import VersionedTable
from skyledger.streaming.current_state import run_current_state, start_indexing
from skyledger.streaming.end_to_end import csv_files_to_table, snapshots_to_table
from skyledger.streaming.message_sinks import (
    open_archive_log,
    open_quarantine_logs,
    start_archive,
    start_enriched_output,
    start_quarantine,
)
from skyledger.streaming.producer import follow_snapshots
from skyledger.streaming.runner import await_queries

OPTIONS = {
    "snapshots": "JSON snapshot files, or a .parquet table of polls",
    "files": "flight CSV files, or a .parquet table of their lines",
    "airport_file": "the airport CSV file, or a .parquet table of its lines or cells",
    "topic": "a folder of messages, or kafka://servers/name",
    "faults": "folder for the report of refused and stopped files",
    "table": "folder of the table of current aircraft",
    "nodes": "host:port of the search index's nodes",
    "index": "name of the search index",
    "progress": "folder in which the stream saves its progress",
    "every": "keep running, with a batch at this interval, such as '10 seconds'",
    "archive": "Parquet table of archived reports",
    "name": "the query; see the command 'list'",
    "data_dir": "folder that holds the six input tables",
    "out": "folder for the output",
}


def stream(
    spark: SparkSession,
    topic: str,
    airport_file: str,
    table: str,
    progress: str,
    every: str | None = None,
) -> None:
    """Stream updates from a topic into the current aircraft table."""
    run_current_state(
        spark, open_topic(spark, topic), airport_file, table, progress, every
    )


def stream_to_index(
    spark: SparkSession,
    topic: str,
    airport_file: str,
    nodes: str,
    index: str,
    progress: str,
    every: str | None = None,
) -> None:
    """Stream a topic into the search index, upserting one document per aircraft."""
    source = open_topic(spark, topic)
    airports = _load_airport_lookup(spark, airport_file)
    messages = source.read_stream(spark)
    target = SearchIndex(nodes, index)
    await_queries(
        start_indexing(messages, airports, target, progress, source.order, every=every)
    )


def enrich(
    spark: SparkSession,
    topic: str,
    airport_file: str,
    out: str,
    progress: str,
    every: str | None = None,
) -> None:
    """Enrich a topic's valid messages and append them to an output directory."""
    messages = open_topic(spark, topic).read_stream(spark)
    await_queries(
        start_enriched_output(
            messages, _load_airport_lookup(spark, airport_file), out, progress, every
        )
    )


def archive_topic(
    spark: SparkSession, topic: str, out: str, progress: str, every: str | None = None
) -> None:
    """Archive each message in a topic once, partitioned by day."""
    messages = open_topic(spark, topic).read_stream(spark)
    await_queries(
        start_archive(messages, open_archive_log(spark, out), progress, every)
    )


def quarantine(
    spark: SparkSession,
    topic: str,
    airport_file: str,
    out: str,
    progress: str,
    every: str | None = None,
) -> None:
    """Split a topic's messages into accepted and rejected outputs using the main job's validation rules."""
    messages = open_topic(spark, topic).read_stream(spark)
    airports = _load_airport_lookup(spark, airport_file)
    await_queries(
        start_quarantine(
            messages, airports, *open_quarantine_logs(spark, out), progress, every
        )
    )


def wipe(spark: SparkSession, table: str) -> None:
    """Truncate the current aircraft table. Streams that write to it keep their checkpoints."""
    overwrite_table(VersionedTable(spark, table))


def rebuild(spark: SparkSession, archive: str, airport_file: str, table: str) -> None:
    """Overwrite the current aircraft table with the latest reports from the archive."""
    airports = _load_airport_lookup(spark, airport_file)
    overwrite_table(
        VersionedTable(spark, table),
        build_served_rows(spark.read.parquet(archive), airports),
    )


def update_airports(spark: SparkSession, airport_file: str, table: str) -> None:
    """Re-enrich the current aircraft table from an updated airport file."""
    changed = reenrich(
        VersionedTable(spark, table), _load_airport_lookup(spark, airport_file)
    )
    print(f"{changed.count()} aircraft changed")


def export(spark: SparkSession, table: str, out: str) -> None:
    """Export the current aircraft table as search index documents."""
    export_documents(VersionedTable(spark, table).read(), out)


def dashboard(spark: SparkSession, table: str, out: str) -> None:
    """Write the dashboard panel aggregates to Parquet."""
    aggregate_panels(flatten_points(VersionedTable(spark, table).read())).write.parquet(
        out
    )


def query(
    spark: SparkSession, name: str, data_dir: str, out: str | None = None
) -> None:
    """Run a query on a data directory, and write its result or show the first rows."""
    result = all_queries()[name](spark, data_dir)
    if out:
        result.write.parquet(out)
    else:
        result.show()


# Each command's options are derived from its function's parameters, excluding the SparkSession.
COMMANDS: dict[str, Callable] = {
    "publish-snapshots": publish_snapshots,
    "follow-snapshots": follow_snapshots,
    "publish-csv": publish_csv_files,
    "record-csv": record_csv_files,
    "stream": stream,
    "stream-to-index": stream_to_index,
    "snapshots-to-table": snapshots_to_table,
    "csv-to-table": csv_files_to_table,
    "enrich": enrich,
    "archive": archive_topic,
    "quarantine": quarantine,
    "wipe": wipe,
    "rebuild": rebuild,
    "update-airports": update_airports,
    "export": export,
    "dashboard": dashboard,
    "query": query,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given by ``argv``, which defaults to the command-line arguments."""
    arguments = vars(_build_parser().parse_args(argv))
    command = arguments.pop("command")
    if command == "list":
        for name, function in all_queries().items():
            print(f"{name}: {_docstring_summary(function)}")
    elif command == "index-mapping":
        print(json.dumps(index_mapping(), indent=2))
    else:
        COMMANDS[command](
            SparkSession.builder.appName(f"skyledger {command}").getOrCreate(),
            **arguments,
        )


def _load_airport_lookup(spark: SparkSession, airport_file: str) -> DataFrame:
    return build_static_airport_lookup(read_airports(spark, airport_file))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skyledger", description="Flight data jobs for Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the queries and what they return.")
    subparsers.add_parser(
        "index-mapping", help="Print the mapping with which to create a search index."
    )
    for command, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            command,
            help=_docstring_summary(function),
            description=_docstring_summary(function),
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                required=parameter.default is parameter.empty,
                choices=all_queries() if parameter.name == "name" else None,
                metavar=parameter.name.upper(),
                help=OPTIONS[parameter.name],
            )
    return parser


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "'")
