"""Message topics backed by Kafka or by a directory of Parquet files."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from skyledger.schemas import ENVELOPE_SCHEMA, with_types
from skyledger.storage.filesystem import Folder

BATCH_BYTES_SETTING = "spark.skyledger.batch.maxBytes"
DEFAULT_BATCH_BYTES = 32 * 2**30

# The schema this package's producers write to a folder topic, and the subdirectory of their publication log.
PUBLISHED_SCHEMA = with_types(
    ENVELOPE_SCHEMA, source_id=StringType(), item_no=LongType(), publication=LongType()
)
PUBLICATIONS_DIR = "_publications"

_KAFKA_PREFIX = "kafka://"
_MAX_KAFKA_PARTITIONS = 100_000


def max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input bytes per micro-batch, which also bounds reprocessing after a failure."""
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)))


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files appended to a directory. Later messages have a higher ``seq``.

    A backlog is processed in micro-batches of whole files, so progress is checkpointed incrementally.
    Each batch holds one file or at most ``batch_bytes``, which defaults to the session's ``max_batch_bytes``.
    ``labels`` lists the columns that record a message's provenance.
    """

    path: str
    schema: StructType
    labels: tuple[str, ...] = ()
    batch_bytes: int | None = None
    order: ClassVar[tuple[str, ...]] = ("seq",)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream, starting with the existing files."""
        # By default, Spark ignores files that are a week older than the newest it has seen.
        reader = spark.readStream.schema(self.schema).option("maxFileAge", "36500d")
        return reader.option(
            "maxBytesPerTrigger", self.batch_bytes or max_batch_bytes(spark)
        ).parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        return spark.read.schema(self.schema).parquet(self.path)

    def write(self, messages: DataFrame) -> None:
        """Append messages that already have a ``seq`` assigned."""
        messages.select(*self.schema.names).write.mode("append").parquet(self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic of keyless messages. Spark's Kafka connector must be on the classpath.

    ``seq`` combines offset and partition: it is unique per message, but ordered only within a partition.
    ``options`` are passed to the connector, for example ``startingOffsets`` or ``maxOffsetsPerTrigger``.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kafka"
    order: ClassVar[tuple[str, ...]] = ("sent_at", "seq")
    labels: ClassVar[tuple[str, ...]] = ()

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream. By default, a job without a checkpoint starts at the latest offsets."""
        records = (
            spark.readStream.format(self.connector)
            .options(**self._settings("subscribe"))
            .load()
        )
        seq = F.col("offset") * _MAX_KAFKA_PARTITIONS + F.col("partition")
        return records.select(
            seq.alias("seq"), F.col("timestamp").alias("sent_at"), "value"
        )

    def write(self, messages: DataFrame) -> None:
        """Publish one message per row. Tasks write in parallel, so row order is not preserved."""
        writer = messages.select("value").write.format(self.connector).mode("append")
        writer.options(**self._settings("topic")).save()

    def _settings(self, topic_option: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            topic_option: self.name,
            **self.options,
        }


Topic = FolderTopic | KafkaTopic


def is_folder(location: str) -> bool:
    """Return whether ``location`` is a directory path rather than a Kafka URL."""
    return not location.startswith(_KAFKA_PREFIX)


def open_topic(spark: SparkSession, location: str) -> Topic:
    """Open the topic at ``location``, either ``kafka://servers/name?option=value`` or a directory path.

    A directory not created by this package's producers must already contain files with ``seq`` and ``value``.
    """
    if not is_folder(location):
        url = urlsplit(location)
        return KafkaTopic(url.netloc, url.path.lstrip("/"), dict(parse_qsl(url.query)))
    if Folder(spark, location).has(PUBLICATIONS_DIR):
        return FolderTopic(
            location, PUBLISHED_SCHEMA, labels=("publication", "source_id", "item_no")
        )
    return FolderTopic(location, spark.read.parquet(location).schema)
