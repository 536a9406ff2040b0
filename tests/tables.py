"""Helpers for building small input tables. All aircraft, airports and messages are synthetic test data."""

import datetime
import json
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.schemas import CSV_RECORD_SCHEMA, RECORD_SCHEMA, REPORT_SCHEMA

UTC_TIMESTAMP = pa.timestamp("us", "UTC")
SCHEMAS = {
    "flight_reports": to_arrow_schema(REPORT_SCHEMA),
    "flight_messages": pa.schema(
        {"seq": pa.int64(), "sent_at": UTC_TIMESTAMP, "value": pa.binary()}
    ),
    "api_snapshots": pa.schema(
        {
            "snapshot_id": pa.int64(),
            "poller_id": pa.int64(),
            "polled_at": UTC_TIMESTAMP,
            "http_status": pa.int32(),
            "body": pa.string(),
        }
    ),
    "flight_csv_lines": pa.schema(
        {"file_id": pa.int64(), "line_no": pa.int64(), "line": pa.string()}
    ),
    "airports": pa.schema(
        {"line_no": pa.int64()}
        | dict.fromkeys(["iata", "name", "country_code", "lat", "lon"], pa.string())
    ),
    "airport_csv_lines": pa.schema({"line_no": pa.int64(), "line": pa.string()}),
}

# 2024-03-04 00:00:00 UTC in epoch seconds. Test timestamps are offsets from this time.
START_S = 1709510400

AIRPORT_FILE = """\
iata,Name,country_code,lat,lon
AAA,Alpha Old,DE,1.0,2.0
BBB,Bravo,FR,43.5,7.25
CCC,"Charlie, Intl",US,40.5,-73.75
DDD,Delta,,10.0,20.0
EEE,,NA,-22.5,17.5
AAA,Alpha,FR,49.0,2.5
,Strip,US,5.0,6.0
FFF,Foxtrot,US,,30.0
"""


def at(seconds: float) -> datetime.datetime:
    """Return the UTC timestamp the given number of seconds after ``START_S``."""
    return datetime.datetime.fromtimestamp(START_S, datetime.UTC) + datetime.timedelta(
        seconds=seconds
    )


def record(**overrides) -> dict:
    """Build a valid flat record with the given field overrides."""
    defaults = {
        "hex": "4CA123",
        "reg_number": "N1",
        "lat": 48.0,
        "lng": 3.0,
        "alt": 10000.0,
        "dir": 90.0,
        "speed": 800,
        "v_speed": 0,
        "flight_icao": "XXA1",
        "dep_iata": "AAA",
        "arr_iata": "BBB",
        "airline_iata": "XA",
        "updated": START_S,
        "status": "en-route",
    }
    return dict.fromkeys(RECORD_SCHEMA.names) | defaults | overrides


def make_report(seq: int, second: float = 0, **overrides) -> dict:
    """Build an archived report with event and receipt times ``second`` seconds after ``START_S``."""
    return {"seq": seq, "received_at": at(second)} | record(
        **{"updated": START_S + int(second)} | overrides
    )


def make_message_json(**overrides) -> str:
    """Build a valid JSON message payload with the given field overrides or extra keys."""
    flat_record = record(**overrides)
    return json.dumps(
        {"position": {"lat": flat_record.pop("lat"), "lon": flat_record.pop("lng")}}
        | flat_record
    )


def make_message(seq: int, second: float = 0, **overrides) -> dict:
    """Build a ``flight_messages`` row with a payload from ``make_message_json``."""
    return {
        "seq": seq,
        "sent_at": at(second),
        "value": make_message_json(**overrides).encode(),
    }


def make_csv_line(**overrides) -> str:
    """Build a valid CSV line in schema column order with the given field overrides."""
    row = record(**overrides)
    return ",".join(
        "" if row[name] is None else str(row[name]) for name in CSV_RECORD_SCHEMA.names
    )


def lines(text: str, file_id: int = 1) -> list[dict]:
    """Split a file's text into one row per line, numbered from 1."""
    return [
        {"file_id": file_id, "line_no": n, "line": line}
        for n, line in enumerate(text.splitlines(), 1)
    ]


def create_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from the rows using the named table's schema."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), SCHEMAS[table_name]))


def create_df_from_tuples(
    spark: SparkSession, column_names: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from tuples and space-separated column names."""
    return spark.createDataFrame(
        pa.table(dict(zip(column_names.split(), map(list, zip(*rows)))))
    )


def write_dataset(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write each input table as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(list(tables.get(name, ())), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted by those columns."""
    return [tuple(row) for row in df.orderBy(*columns).select(*columns).collect()]
