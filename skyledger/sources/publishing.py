"""Publish messages so that later publications always take precedence over earlier ones.

Each call is one publication. For a folder topic, it reserves the next free ``seq`` range in a small
log, assigns that range by source and item, and writes to its own partition directory. Different
producers can therefore write to one topic in turn, and a file that is republished under the same name
is treated as new. The original source ids are kept as label columns.
"""

import json
import time
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from skyledger.operators.broadcast import broadcast_if_small
from skyledger.operators.sequences import running_sum
from skyledger.sources.topic import PUBLICATIONS_DIR, Topic, is_folder, open_topic
from skyledger.storage.filesystem import Folder

_NUMBER_WIDTH = 20


@dataclass(frozen=True)
class _Publication:
    number: int
    first_seq: int
    end_seq: int
    sent_us: int


def publish(
    messages: DataFrame,
    ranges: DataFrame,
    order_cols: tuple[str, str],
    location: str,
    retry_key: str | None = None,
) -> Topic:
    """Publish the ``value`` of each message. ``order_cols`` names the source and item number columns.

    ``ranges`` has one row per source, with ``first`` and ``last`` bounds on its item numbers.
    Only ``ranges`` is sorted, not the messages. File path sources use natural sort order, so
    ``poll-10`` follows ``poll-9``. Reusing the ``retry_key`` of an earlier call publishes exact
    duplicates, with the same ``seq`` and ``sent_at``.
    """
    spark, (source_col, item_col) = messages.sparkSession, order_cols
    if not is_folder(location):
        topic = open_topic(spark, location)
        topic.write(messages)
        return topic

    ranges = ranges.withColumn("size", F.col("last") - F.col("first") + 1)
    source_count, seq_count = ranges.agg(F.count("*"), F.sum("size")).first()
    publication = _reserve_publication(
        Folder(spark, f"{location}/{PUBLICATIONS_DIR}"), seq_count or 0, retry_key
    )

    sort_keys = (
        [_zero_pad_numbers(source_col)]
        if isinstance(ranges.schema[source_col].dataType, StringType)
        else []
    )
    ends = running_sum(
        ranges, [*sort_keys, F.col(source_col)], "size", "end", source_count
    )
    starts = ends.select(
        source_col,
        "first",
        (publication.first_seq + F.col("end") - F.col("size")).alias("start"),
    )
    messages.join(broadcast_if_small(starts), source_col).select(
        (F.col(item_col) - F.col("first") + F.col("start")).alias("seq"),
        F.timestamp_micros(F.lit(publication.sent_us)).alias("sent_at"),
        "value",
        F.col(source_col).cast("string").alias("source_id"),
        F.col(item_col).cast("long").alias("item_no"),
    ).write.mode("append").parquet(f"{location}/publication={publication.number}")
    return open_topic(spark, location)


def _reserve_publication(
    log: Folder, seq_count: int, retry_key: str | None
) -> _Publication:
    """Reserve the next publication, or reuse the one logged for ``retry_key``. Raise on a write conflict."""

    def read_publication(filename: str) -> _Publication:
        return _Publication(**json.loads(log.read_text(filename)))

    retry_filename = f"retries/{retry_key}.json"
    if retry_key and log.has(retry_filename):
        return read_publication(retry_filename)
    latest = next(
        map(read_publication, log.glob_backwards("*.json")), _Publication(0, 0, 0, 0)
    )
    publication = _Publication(
        latest.number + 1,
        latest.end_seq,
        latest.end_seq + seq_count,
        time.time_ns() // 1000,
    )
    filename = f"{publication.number:010d}.json"
    if not log.has(filename):
        log.write_text(filename, json.dumps(asdict(publication)))
    if read_publication(filename) != publication:
        raise RuntimeError(
            f"another producer began a publication at the same moment, in {log.path}"
        )
    if retry_key:
        log.write_text(retry_filename, log.read_text(filename))
    return publication


def _zero_pad_numbers(col_name: str) -> Column:
    padded = F.regexp_replace(col_name, r"\d+", "0" * _NUMBER_WIDTH + "$0")
    return F.regexp_replace(padded, rf"0*(\d{{{_NUMBER_WIDTH},}})", "$1")
