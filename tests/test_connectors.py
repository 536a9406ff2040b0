"""Tests for the options and rows sent to the Kafka and search index connectors, using a fake data source."""

import json
import uuid
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from skyledger.schemas import SERVED_SCHEMA
from skyledger.sources.topic import open_topic
from skyledger.storage.search_index import SearchIndex, index_mapping
from skyledger.streaming.current_state import start_indexing
from skyledger.streaming.runner import await_queries
from tests.tables import at, create_df, make_message, make_message_json


@pytest.fixture
def written(spark, tmp_path):
    """Register the fake "stand_in" data source and return a function that lists its captured writes."""
    output_dir = str(tmp_path)
    kafka_records = [
        (at(2), 0, 5, make_message_json(alt=2).encode()),
        (at(1), 1, 9, make_message_json(alt=1).encode()),
    ]

    class FakeStreamReader(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"read": 0}

        def read(self, start):
            return iter(kafka_records[start["read"] :]), {"read": len(kafka_records)}

    class FakeWriter(DataSourceWriter):
        def __init__(self, options):
            self.options = dict(options)

        def write(self, rows):
            for row in rows:
                payload = json.dumps(
                    [self.options, row.asDict(True)],
                    default=lambda raw: bytes(raw).decode(),
                )
                Path(output_dir, f"{uuid.uuid4()}.json").write_text(payload)
            return WriterCommitMessage()

    class FakeDataSource(DataSource):
        @classmethod
        def name(cls):
            return "stand_in"

        def schema(self):
            return "timestamp timestamp, partition int, offset long, value binary"

        def simpleStreamReader(self, schema):
            assert self.options["subscribe"] == "flights"
            return FakeStreamReader()

        def writer(self, schema, overwrite):
            return FakeWriter(self.options)

    spark.dataSource.register(FakeDataSource)
    return lambda: [json.loads(path.read_text()) for path in tmp_path.glob("*.json")]


@pytest.fixture
def topic(spark):
    # All host names in this file are fake.
    return replace(
        open_topic(spark, "kafka://a:1,b:2/flights?kafka.acks=all"),
        connector="stand_in",
    )


def test_writes_messages_to_kafka_without_key(spark, topic, written):
    topic.write(create_df(spark, "flight_messages", [make_message(1)]))
    options = {
        "kafka.bootstrap.servers": "a:1,b:2",
        "topic": "flights",
        "kafka.acks": "all",
    }
    assert written() == [[options, {"value": make_message_json()}]]


def test_indexes_latest_message_across_partitions(
    spark, topic, airports, written, tmp_path
):
    index = SearchIndex("c:3", "aircraft", connector="stand_in")
    messages_df = topic.read_stream(spark)
    await_queries(
        start_indexing(
            messages_df, airports, index, f"{tmp_path}/progress", topic.order
        )
    )
    ((options, document),) = written()
    assert options == {
        "es.nodes": "c:3",
        "es.resource": "aircraft",
        "es.mapping.id": "reg_number",
    }
    assert list(document) == SERVED_SCHEMA.names
    assert (document["alt"], document["arr_pos"]) == (2, {"lat": 43.5, "lon": 7.25})


def test_index_mapping_defines_type_for_every_served_field():
    types = {
        name: field["type"]
        for name, field in index_mapping()["mappings"]["properties"].items()
    }
    assert list(types) == SERVED_SCHEMA.names
    assert [name for name in types if types[name] == "geo_point"] == [
        "position",
        "dep_pos",
        "arr_pos",
    ]
    assert (types["alt"], types["speed"], types["Departure"]) == (
        "float",
        "integer",
        "keyword",
    )
