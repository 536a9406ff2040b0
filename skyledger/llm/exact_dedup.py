"""Incremental exact deduplication of a corpus ingested in batches.

Each finalized batch is indexed as an immutable snapshot: its SHA-256 digests in hash buckets,
plus one binary fuse filter per bucket. Later batches probe the filters with their digests, and
only the positives are joined against the stored entries. Duplicates within a new batch are found
by grouping on digest. Rows with equal digests become duplicate candidates and are compared byte
by byte; only the candidates' text is shuffled.

Texts are equal if they are identical after ASCII lowercasing. Null text is treated as empty.
"""

import hashlib
import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.fuse_filter import BinaryFuseFilter
from skyledger.llm.rows import replicate_rows, doc_key, with_row_ids, shuffle_partitions
from skyledger.llm.texts import map_text_bytes
from skyledger.operators.broadcast import broadcast_if_small
from skyledger.storage.filesystem import Folder
from skyledger.storage.workspace import (
    materialize,
    create_scratch_folder,
    write_and_read,
)

DIGESTS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Snapshot:
    """Index over immutable ``docs``: digest ``entries``, per-bucket ``filters`` and the number of ``buckets``."""

    docs: DataFrame
    entries: DataFrame
    filters: DataFrame
    buckets: int

    @classmethod
    def seal(cls, docs: DataFrame, path: str) -> Self:
        """Write an index of ``docs`` to a new ``path``. The text itself is not copied."""
        folder = Folder(docs.sparkSession, path)
        num_buckets = max(
            math.ceil(docs.count() / DIGESTS_PER_TASK), shuffle_partitions(docs)
        )
        bucketed = _digest_entries(docs).withColumn("bucket", _bucket(num_buckets))
        clustered = bucketed.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", "digest"
        )
        entries = write_and_read(clustered, folder / "entries")
        keys = entries.select("bucket", _membership_key()).distinct()
        filters = keys.groupBy("bucket").applyInArrow(
            _build_filter, "bucket long, filter binary"
        )
        filters = write_and_read(filters, folder / "filters")
        folder.write_text("buckets", str(num_buckets))
        return cls(docs, entries, filters, num_buckets)

    @classmethod
    def open(cls, docs: DataFrame, path: str) -> Self:
        """Load the snapshot that ``seal`` wrote for the same ``docs``."""
        folder = Folder(docs.sparkSession, path)
        reader = docs.sparkSession.read
        num_buckets = int(folder.read_text("buckets"))
        return cls(
            docs,
            reader.parquet(folder / "entries"),
            reader.parquet(folder / "filters"),
            num_buckets,
        )

    def screen(self, digests: DataFrame) -> DataFrame:
        """Probe the filters and return the ``digest`` and ``bucket`` of each possible match.

        ``digests`` must be distinct and materialized. If it is much larger than the snapshot,
        each filter is replicated across several tasks.
        """
        num_salts = max(
            math.ceil(digests.count() / (self.buckets * DIGESTS_PER_TASK)), 1
        )
        salt = F.pmod(F.hash("digest"), F.lit(num_salts)).alias("part")
        incoming = digests.select(
            _bucket(self.buckets).alias("bucket"), salt, "digest", _membership_key()
        )
        filters = self.filters.select(
            "*", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1))).alias("part")
        )
        cogrouped = incoming.groupBy("bucket", "part").cogroup(
            filters.groupBy("bucket", "part")
        )
        return cogrouped.applyInArrow(_probe_filter, "bucket long, digest binary")

    def matches(self, digests: DataFrame) -> DataFrame:
        """Return the ``doc_key`` and ``digest`` of entries matching the distinct, materialized ``digests``."""
        positives = broadcast_if_small(materialize(self.screen(digests)))
        return materialize(
            self.entries.join(positives, ["bucket", "digest"], "semi").select(
                "doc_key", "digest"
            )
        )


def group_exact_duplicates(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Return ``doc_key``, ``doc_id``, ``digest``, ``keep_id``, ``group_size`` and ``kept`` for each document.

    The corpus is split into ``batches`` ascending ID ranges, each checked against the snapshots of
    earlier batches. Each duplicate group keeps the row with the largest ID, regardless of the batch
    count. Null IDs sort first, and exactly one of any identical rows is kept. Columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    docs = docs.select("doc_id", "text")
    *prior_batches, last_batch = _split_by_id(docs, batches)
    snapshots = [
        Snapshot.seal(batch, create_scratch_folder(docs.sparkSession) / "index")
        for batch in prior_batches
    ]
    entries = [snapshot.entries.drop("bucket") for snapshot in snapshots] + [
        materialize(_digest_entries(last_batch))
    ]
    candidates = _union_all(
        [
            _find_duplicate_candidates(batch, snapshots[:i])
            for i, batch in enumerate(entries)
        ]
    )
    return _verify_duplicates(_union_all(entries), docs, candidates, known=[])


def drop_exact_duplicates(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Deduplicate ``docs``, returning the rows kept by ``group_exact_duplicates`` unchanged."""
    return replicate_rows(
        docs, group_exact_duplicates(docs, batches), "kept", doc_key()
    )


def drop_known_duplicates(batch: DataFrame, snapshots: Sequence[Snapshot]) -> DataFrame:
    """Deduplicate ``batch`` as in ``group_exact_duplicates`` and drop texts already in any snapshot."""
    entries = materialize(_digest_entries(batch))
    verified = _verify_duplicates(
        entries,
        batch,
        _find_duplicate_candidates(entries, snapshots),
        [snapshot.docs for snapshot in snapshots],
    )
    return replicate_rows(batch, verified, "kept", doc_key())


def digest_of(text: bytes) -> bytes:
    """Return the SHA-256 digest of ``text`` after ASCII lowercasing."""
    return hashlib.sha256(text.lower()).digest()


def _split_by_id(docs: DataFrame, batches: int) -> list[DataFrame]:
    """Split ``docs`` into ID ranges, so a table stored in ingestion order is scanned only once overall."""
    bounds = docs.approxQuantile(
        "doc_id", [i / batches for i in range(1, batches)], 0.01
    )
    if not bounds:
        return [docs]
    doc_id, bounds = F.col("doc_id"), [min(int(bound), 2**63 - 1) for bound in bounds]
    middle_batches = [
        docs.filter((doc_id > low) & (doc_id <= high))
        for low, high in itertools.pairwise(bounds)
    ]
    return [
        docs.filter(doc_id.isNull() | (doc_id <= bounds[0])),
        *middle_batches,
        docs.filter(doc_id > bounds[-1]),
    ]


def _find_duplicate_candidates(
    entries: DataFrame, snapshots: Sequence[Snapshot]
) -> DataFrame:
    """Return the keys of batch and snapshot rows that share a digest with another row in the batch."""
    digest_counts = materialize(entries.groupBy("digest").count())
    matches = [snapshot.matches(digest_counts) for snapshot in snapshots]
    shared_digests = _union_all(
        [df.select("digest") for df in (digest_counts.filter("count > 1"), *matches)]
    ).distinct()
    batch_candidates = entries.join(
        broadcast_if_small(materialize(shared_digests)), "digest", "semi"
    )
    return _union_all([df.select("doc_key") for df in (batch_candidates, *matches)])


def _verify_duplicates(
    entries: DataFrame,
    docs: DataFrame,
    candidates: DataFrame,
    known: Sequence[DataFrame],
) -> DataFrame:
    """Verify candidates by grouping on their text bytes. Texts found in a ``known`` table are never kept."""
    candidates = broadcast_if_small(materialize(candidates.distinct()))

    def fetch_content(df: DataFrame) -> DataFrame:
        candidate_docs = df.select(doc_key(), "text").join(
            candidates, "doc_key", "semi"
        )
        content = map_text_bytes(
            lambda text: (digest_of(text), text.lower()),
            "struct<digest: binary, bytes: binary>",
        )
        return candidate_docs.select("doc_key", content.alias("content")).select(
            "doc_key", "content.*"
        )

    dedup_keys = ["digest", "bytes"]
    texts = with_row_ids(fetch_content(docs))
    groups = texts.groupBy(*dedup_keys).agg(
        F.max(F.struct("doc_key", "row_no")).alias("keeper"),
        F.count("*").alias("group_size"),
    )
    for table in known:
        groups = groups.join(
            fetch_content(table).select(*dedup_keys).distinct(), dedup_keys, "anti"
        )
    verified = texts.join(materialize(groups), dedup_keys, "left").selectExpr(
        "doc_key",
        "digest",
        "keeper.doc_key.doc_id AS keep_id",
        "group_size",
        "row_no <=> keeper.row_no AS kept",
    )
    unique = entries.join(candidates, "doc_key", "anti").selectExpr(
        "doc_key", "digest", "doc_key.doc_id", "1L", "true"
    )
    return verified.union(unique).select(
        "doc_key", "doc_key.doc_id", "digest", "keep_id", "group_size", "kept"
    )


def _digest_entries(docs: DataFrame) -> DataFrame:
    return docs.select(doc_key(), map_text_bytes(digest_of, "binary").alias("digest"))


def _bucket(num_buckets: int) -> Column:
    return F.pmod(F.crc32("digest"), F.lit(num_buckets))


def _membership_key() -> Column:
    return F.xxhash64("digest").alias("key")


def _union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _build_filter(keys: pa.Table) -> pa.Table:
    fuse_filter = BinaryFuseFilter.build(keys["key"].to_numpy())
    return pa.table({"bucket": keys["bucket"][:1], "filter": [fuse_filter.to_bytes()]})


def _probe_filter(incoming: pa.Table, filters: pa.Table) -> pa.Table:
    candidates = incoming.select(["bucket", "digest"])
    if not filters.num_rows or not incoming.num_rows:
        return candidates[:0]
    fuse_filter = BinaryFuseFilter.from_bytes(filters["filter"][0].as_py())
    return candidates.filter(fuse_filter.contains(incoming["key"].to_numpy()))
