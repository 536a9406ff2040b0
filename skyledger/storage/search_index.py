"""A search index sink for the main job, as an alternative to a stored table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import FloatType, IntegerType, StringType

from skyledger.operators.latest import latest_per_key
from skyledger.schemas import POINT_SCHEMA, SERVED_SCHEMA

_INDEX_TYPES = {
    POINT_SCHEMA: "geo_point",
    StringType(): "keyword",
    FloatType(): "float",
    IntegerType(): "integer",
}


def index_mapping() -> dict[str, Any]:
    """Return the create-index request body for the serving schema."""
    return {
        "mappings": {
            "properties": {
                col.name: {"type": _INDEX_TYPES[col.dataType]} for col in SERVED_SCHEMA
            }
        }
    }


@dataclass(frozen=True)
class SearchIndex:
    """An Elasticsearch index created with ``index_mapping``. The connector must be on the classpath."""

    nodes: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "es"

    def upsert(self, df: DataFrame, key: str, order_cols: Sequence[str]) -> None:
        """Index the serving columns of the latest row per key, using the key as the document id.

        Unlike a stored table, the index cannot detect stale rows: across calls, the last write wins.
        """
        settings = {
            "es.nodes": self.nodes,
            "es.resource": self.name,
            "es.mapping.id": key,
        }
        documents = latest_per_key(df, [key], order_cols).select(*SERVED_SCHEMA.names)
        documents.write.format(self.connector).options(
            **settings | dict(self.options)
        ).mode("append").save()
