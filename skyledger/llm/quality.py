"""Select documents by importance resampling (Xie, Santurkar, Ma and Liang, 2023).

Two bag-of-n-grams models are fitted on hashed unigrams and bigrams: one on known high-quality target
text, and one on the whole raw corpus. A document's importance weight is the ratio of its
probabilities under the two. Adding Gumbel noise to the log weights and keeping the top k samples
k documents without replacement, in proportion to their weights.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.rows import replicate_rows, doc_key, uniform
from skyledger.llm.texts import map_text_bytes, text_bytes, word_windows
from skyledger.operators.broadcast import broadcast_if_small
from skyledger.operators.sequences import Sequences
from skyledger.storage.workspace import materialize

BUCKET_BITS = 16
# Weights are normalised to a passage of this many n-grams to avoid length bias.
PASSAGE_NGRAMS = 256
# The target model is smoothed towards the raw model with this many pseudo-counts per bucket.
PRIOR_COUNT = 20.0
# Lower than the log weight of any text with at least one word.
EMPTY_TEXT_LOG_WEIGHT = -50.0 * PASSAGE_NGRAMS

_BUCKETS = 1 << BUCKET_BITS
_MULTIPLIER = 0x9E3779B97F4A7C15


def fit_log_ratios(
    docs: DataFrame, target_ids: DataFrame, max_target_docs: int = 200_000
) -> np.ndarray:
    """Compute each n-gram bucket's log probability ratio between the target and all of ``docs``.

    The target is the documents whose ``doc_id`` is in ``target_ids``, hash-sampled down to at most
    ``max_target_docs`` ids. The raw model counts every text. If the target is empty, all ratios are 1.
    """
    sample = (
        target_ids.select("doc_id")
        .distinct()
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_target_docs)
    )
    target_flags = broadcast_if_small(
        materialize(sample.withColumn("in_target", F.lit(True)))
    )
    flagged = (
        docs.select("doc_id", "text")
        .join(target_flags, "doc_id", "left")
        .select(text_bytes(), "in_target")
    )
    partial = flagged.mapInArrow(_count_buckets, "bucket long, raw long, target long")
    counts = (
        partial.groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()
    )

    raw = np.zeros(_BUCKETS)
    target = np.zeros(_BUCKETS)
    raw[counts["bucket"].to_numpy()] = counts["raw"].to_numpy()
    target[counts["bucket"].to_numpy()] = counts["target"].to_numpy()
    if not target.any():
        return np.zeros(_BUCKETS)
    expected = raw * target.sum() / raw.sum()
    return np.log((target + PRIOR_COUNT) / (expected + PRIOR_COUNT))


def compute_importance_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Return each document's ``doc_key`` and ``log_weight``, computed over its full text."""

    def compute_log_weight(text: bytes) -> float:
        total, num_ngrams = 0.0, 0
        for buckets in _ngram_buckets(text):
            total += log_ratios[buckets].sum()
            num_ngrams += len(buckets)
        return (
            PASSAGE_NGRAMS * total / num_ngrams if num_ngrams else EMPTY_TEXT_LOG_WEIGHT
        )

    return docs.select(
        doc_key(), map_text_bytes(compute_log_weight, "double").alias("log_weight")
    )


def gumbel_top_k(weights: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Add each row's ``rank`` in a weighted random ordering, and a ``kept`` flag for the top k.

    Ranks are exact and are computed in chunks of the sort order, so k can be arbitrarily large.
    """
    noise = -F.log(-F.log(uniform("doc_key", F.lit(seed))))
    perturbed = weights.withColumn("turn", -(F.col("log_weight") + noise))
    ranked = Sequences.by_quantile(perturbed, [], ["turn", "doc_key"]).with_totals(
        {"rank": (F.sum, F.lit(1))}
    )
    return ranked.rows.drop("turn").withColumn("kept", F.col("rank") <= k)


def resample_by_quality(
    docs: DataFrame, labels: DataFrame, k: int | None = None, seed: int = 0
) -> DataFrame:
    """Return one row per document with ``doc_key``, ``doc_id``, ``log_weight``, ``rank`` and a ``kept`` flag.

    ``labels`` maps a subset of ``doc_id`` values to a ``quality`` of 1 (the target) or 0. ``k`` defaults
    to the number of documents above the weight threshold that best separates the two classes, or to
    the number of non-blank documents if either class has no examples.

    Null labels and ids are ignored, and conflicting labels for an id resolve to the lower one. Null,
    empty and blank texts rank last. Duplicate rows get consecutive ranks, and identical texts with
    different ids are ordered by their noise. Other columns are ignored.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    doc_labels = materialize(
        valid_labels.groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    )
    log_ratios = fit_log_ratios(docs, doc_labels.filter("good"))
    weights = materialize(compute_importance_weights(docs, log_ratios)).select(
        "doc_key", "doc_key.doc_id", "log_weight"
    )
    return gumbel_top_k(
        weights,
        _count_above_best_threshold(weights, doc_labels) if k is None else k,
        seed,
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, k: int | None = None, seed: int = 0
) -> DataFrame:
    """Return the rows of ``docs`` selected by ``resample_by_quality``, unchanged."""
    return replicate_rows(
        docs, resample_by_quality(docs, labels, k, seed), "kept", doc_key()
    )


def _count_above_best_threshold(weights: DataFrame, doc_labels: DataFrame) -> int:
    """Count documents above the median of the thresholds that misclassify the fewest labelled documents.

    Log weights are grouped into integer bins. They lie between ``EMPTY_TEXT_LOG_WEIGHT`` and its
    negation, which bounds the histogram size.
    """
    non_blank = weights.filter(F.col("log_weight") > EMPTY_TEXT_LOG_WEIGHT).join(
        doc_labels, "doc_id", "left"
    )
    histogram = non_blank.groupBy(F.floor("log_weight")).agg(
        F.count("*"), F.count_if("good"), F.count_if(~F.col("good"))
    )
    bins, doc_counts, positives, negatives = (
        np.array(sorted(histogram.collect()), np.int64).reshape(-1, 4).T
    )
    if not (positives.any() and negatives.any()):
        return int(doc_counts.sum())
    # Error count for a threshold just below each integer, relative to keeping every document.
    errors = np.cumsum(np.bincount(bins - bins[0] + 1, positives - negatives))
    best_offsets = np.flatnonzero(errors == errors.min())
    return int(
        doc_counts[bins >= bins[0] + best_offsets[(len(best_offsets) - 1) // 2]].sum()
    )


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    non_target = np.zeros(_BUCKETS, np.int64)
    target = np.zeros(_BUCKETS, np.int64)
    for batch in batches:
        for text, in_target in zip(*batch.columns):
            for buckets in _ngram_buckets(text.as_py()):
                np.add.at(target if in_target.is_valid else non_target, buckets, 1)
    seen = np.flatnonzero(non_target + target)
    yield pa.record_batch(
        {"bucket": seen, "raw": (non_target + target)[seen], "target": target[seen]}
    )


def _ngram_buckets(text: bytes) -> Iterator[np.ndarray]:
    """Yield the hash buckets of each word and its bigram with the previous word, in bounded-size arrays.

    All bigrams of a word with itself share one bucket, so repetition is detected regardless of the word.
    """
    last_hash = 0
    for words in word_windows(text, overlap=0):
        hashes = np.array([last_hash, *map(zlib.crc32, words)], np.uint64)
        previous = hashes[:-1]
        current = hashes[1:]
        last_hash = hashes[-1]
        bigrams = np.where(previous == current, 0, previous << 32 | current)
        yield (
            np.concatenate([current, bigrams]) * _MULTIPLIER >> 64 - BUCKET_BITS
        ).view(np.int64)
