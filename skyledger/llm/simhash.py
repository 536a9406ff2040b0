"""Near-duplicate detection with 64-bit SimHash fingerprints (Charikar, 2002).

Documents are grouped by fingerprint first, so a large set of duplicates becomes a single point.
Vantage-point trees then find edges between distinct fingerprints, and each connected component
is one group of near-duplicates.
"""

from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.rows import replicate_rows, doc_key, with_row_ids
from skyledger.llm.texts import map_text_bytes, word_windows
from skyledger.llm.vantage import find_spanning_edges
from skyledger.operators.broadcast import broadcast_if_small
from skyledger.operators.graphs import symmetrize_edges, connected_components
from skyledger.storage.workspace import materialize

HASH_SEED = 42


def compute_simhash(text: bytes, shingle_size: int) -> int:
    """Compute the bitwise majority of the XXH64 hashes of the text's shingles, as a signed integer.

    A shingle is ``shingle_size`` consecutive words, ASCII-lowercased and joined by single spaces.
    Duplicate shingles are counted. A shorter text is one shingle, and a text with no words has
    fingerprint 0.
    """
    bit_counts, num_shingles, words = np.zeros(64, np.int64), 0, []
    for words in word_windows(text.lower(), overlap=shingle_size - 1):
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_size)))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    if words and not num_shingles:
        return int.from_bytes(
            xxhash.xxh64_digest(b" ".join(words), HASH_SEED), signed=True
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def group_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each document's ``doc_key``, ``doc_id``, ``fingerprint``, ``component_id`` and ``kept`` flag.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. ``component_id`` is
    the smallest id in the connected component, and that row is kept. Null, empty and blank texts
    have fingerprint 0 and are matched like any other. Null ids sort last, and ties between duplicate
    rows are broken so that exactly one is kept. Other columns are ignored.
    """
    fingerprint = map_text_bytes(
        lambda text: compute_simhash(text, shingle_size), "long"
    ).alias("fingerprint")
    return group_fingerprints(docs.select(doc_key(), fingerprint), max_distance)


def group_fingerprints(
    df: DataFrame, max_distance: int, shard_size: int | None = None
) -> DataFrame:
    """Group rows like ``group_near_duplicates``, using existing ``doc_key`` and ``fingerprint`` columns."""
    df = with_row_ids(df.select("doc_key", "fingerprint"))
    sort_key = F.struct(
        F.isnull("doc_key.doc_id").alias("nameless"), "doc_key", "row_no"
    )
    fingerprints = materialize(
        df.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("docs")
        )
    )
    edges = materialize(
        symmetrize_edges(find_spanning_edges(fingerprints, max_distance, shard_size))
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")

    # Documents without duplicates need no entry in the lookup table.
    grouped_df = fingerprints.join(
        broadcast_if_small(components), "fingerprint", "left"
    )
    grouped_df = grouped_df.filter("docs > 1 OR component IS NOT NULL")
    grouped_df = grouped_df.withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    canonical_docs = materialize(
        grouped_df.groupBy("component").agg(F.min("first").alias("eldest"))
    )
    canonical_lookup = grouped_df.join(
        broadcast_if_small(canonical_docs), "component"
    ).selectExpr(
        "fingerprint",
        "eldest.doc_key.doc_id AS keeper_id",
        "eldest.row_no AS keeper_no",
    )
    return df.join(
        broadcast_if_small(materialize(canonical_lookup)), "fingerprint", "left"
    ).selectExpr(
        "doc_key",
        "doc_key.doc_id",
        "fingerprint",
        "coalesce(keeper_id, doc_key.doc_id) AS component_id",
        "coalesce(keeper_no = row_no, true) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return the rows of ``docs`` that ``group_near_duplicates`` marks as kept, unchanged."""
    return replicate_rows(
        docs, group_near_duplicates(docs, shingle_size, max_distance), "kept", doc_key()
    )
