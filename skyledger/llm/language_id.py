"""Language identification with bit-sliced Bloom filters of n-grams.

Each language has a Bloom filter of its distinctive n-grams. The filters share the same size and hash
functions and are stored bit-sliced: each slot is a bitmask of languages, and the AND of an n-gram's
slots identifies all languages that contain it. Counting the set bits per language gives the fraction
of a text's n-grams that match each language, which is then corrected for false positives.

N-grams are extracted from the UTF-8 bytes of the lowercased text, after collapsing each run of
non-letter ASCII characters to a single space. This works for any script, with or without spaces.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.rows import uniform
from skyledger.llm.texts import WINDOW_BYTES, map_text_bytes, text_bytes, text_or_empty
from skyledger.operators.broadcast import broadcast_if_small
from skyledger.storage.workspace import materialize

UNDETERMINED = "und"
NGRAM_BYTES = (3, 5)
MAX_LANGUAGES = 4096

# Odd multipliers for the filters' three multiply-shift hash functions.
_MULTIPLIERS = np.array(
    [[0x9E3779B97F4A7C15], [0xBF58476D1CE4E5B9], [0x94D049BB133111EB]], np.uint64
)
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_NGRAMS_PER_FLUSH = 1 << 22


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters for ``languages``: bit ``i`` of ``planes[p, slot]`` is language ``8 * p + i``."""

    languages: list[str]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    def shares(self, text: bytes) -> np.ndarray:
        """Estimate the fraction of the text's n-grams that match each language, corrected for false positives."""
        hits, total = np.zeros((len(self.planes), 8)), 0
        for ngrams in _extract_ngrams(text):
            slots = _hash_to_slots(ngrams, self.planes.shape[1])
            for plane, counts in zip(self.planes, hits):
                masks = np.bitwise_and.reduce(plane.take(slots))
                counts += np.bincount(masks, minlength=256) @ _BITS_OF_BYTE
            total += len(ngrams)
        hit_rates = hits.ravel()[: len(self.languages)] / max(total, 1)
        return np.clip(
            (hit_rates - self.false_positive_rates) / (1 - self.false_positive_rates),
            0,
            1,
        )

    def best(self, text: bytes) -> tuple[str, float]:
        """Return the highest-scoring language and its score. Ties go to the first in ``languages``."""
        if not self.languages:
            return UNDETERMINED, 0.0
        scores = self.shares(text)
        return self.languages[scores.argmax()], scores.max()


def fit_language_filters(
    labelled_docs: DataFrame,
    docs_per_language: int = 20_000,
    min_frequency: float = 2e-6,
    max_frequency_ratio: float = 4.0,
    slots_per_gram: float = 8.0,
    max_filter_bytes: int = 64 * 2**20,
) -> LanguageFilters:
    """Fit filters on the ``text`` and non-null ``lang`` of ``labelled_docs``, most common language first.

    Languages with more than ``docs_per_language`` documents are hash-sampled down to that expected
    size. A language keeps each n-gram whose relative frequency is at least ``min_frequency``, unless
    it is more than ``max_frequency_ratio`` times as frequent in another language. Each language thus
    has at most ``1 / min_frequency`` n-grams. Filters are sized at ``slots_per_gram`` slots per n-gram
    of the language with the most n-grams, or fewer if they would exceed ``max_filter_bytes``.

    Texts with no letters are ignored. Empty input produces filters with no languages.
    """
    labelled_docs = labelled_docs.select("doc_id", "text", "lang").filter(
        "lang IS NOT NULL"
    )
    doc_counts = materialize(
        labelled_docs.groupBy("lang").agg(F.count("*").alias("docs"))
    )
    ranked_languages = [
        row.lang
        for row in doc_counts.orderBy(F.desc("docs"), "lang").take(MAX_LANGUAGES + 1)
    ]
    if len(ranked_languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    sample = labelled_docs.join(broadcast_if_small(doc_counts), "lang").filter(
        (uniform("doc_id", "text") * F.col("docs") < docs_per_language) & _has_letter()
    )
    distinctive_ngrams = materialize(
        _select_distinctive_ngrams(sample, min_frequency, max_frequency_ratio)
    )
    ngram_counts = dict(distinctive_ngrams.groupBy("lang").count().collect())
    languages = [lang for lang in ranked_languages if lang in ngram_counts]

    plane_count = max(math.ceil(len(languages) / 8), 1)
    target_hash_bits = math.ceil(
        math.log2(slots_per_gram * max(ngram_counts.values(), default=1))
    )
    slot_count = 1 << max(
        min(target_hash_bits, int(math.log2(max_filter_bytes / plane_count))), 3
    )

    def build_filter(ngrams: pa.Table) -> pa.Table:
        bits = np.zeros(slot_count, bool)
        bits[_hash_to_slots(ngrams["gram"].to_numpy(), slot_count)] = True
        return pa.table(
            {"lang": ngrams["lang"][:1], "bits": [np.packbits(bits).tobytes()]}
        )

    filters = dict(
        distinctive_ngrams.groupBy("lang")
        .applyInArrow(build_filter, "lang string, bits binary")
        .collect()
    )
    planes = np.zeros((plane_count, slot_count), np.uint8)
    fill_ratios = np.zeros(len(languages))
    for lang_index, lang in enumerate(languages):
        bits = np.unpackbits(np.frombuffer(filters[lang], np.uint8))
        planes[lang_index // 8] |= bits << lang_index % 8
        fill_ratios[lang_index] = min(bits.sum(), slot_count - 1) / slot_count
    return LanguageFilters(languages, planes, fill_ratios ** len(_MULTIPLIERS))


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1), predicted solely from each document's full text.

    Text that is null or has no letters is labelled ``und`` with score 0, as is all text if the filters
    contain no languages. Ties go to the language with more training documents. Preserves all rows,
    overwrites any existing ``lang_pred`` and ``score`` columns, and does not shuffle.
    """
    prediction = map_text_bytes(filters.best, "struct<lang: string, score: double>")
    undetermined = F.struct(
        F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")
    )
    scored_docs = docs.withColumn(
        "lang_pred", F.when(_has_letter(), prediction).otherwise(undetermined)
    )
    return scored_docs.withColumns(
        {"lang_pred": F.col("lang_pred.lang"), "score": F.col("lang_pred.score")}
    )


def _has_letter():
    return text_or_empty().rlike(r"\p{L}")


def _select_distinctive_ngrams(
    sample: DataFrame, min_frequency: float, max_frequency_ratio: float
) -> DataFrame:
    partial_counts = sample.select("lang", text_bytes()).mapInArrow(
        _count_ngrams, "lang string, gram long, uses long"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
    )
    totals = counts.groupBy("lang").agg(F.sum("uses").alias("total"))
    frequencies = counts.join(broadcast_if_small(totals), "lang").selectExpr(
        "lang", "gram", "uses / total AS share"
    )
    frequent_ngrams = frequencies.filter(F.col("share") >= min_frequency)
    with_max_frequency = frequent_ngrams.withColumn(
        "highest", F.max("share").over(Window.partitionBy("gram"))
    )
    return with_max_frequency.filter(
        F.col("share") * max_frequency_ratio >= F.col("highest")
    ).select("lang", "gram")


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffers, num_buffered = defaultdict(list), 0

    def flush_counts() -> Iterator[pa.RecordBatch]:
        while buffers:
            lang, chunks = buffers.popitem()
            ngrams, counts = np.unique(np.concatenate(chunks), return_counts=True)
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "uses": counts}
            )

    for batch in batches:
        for lang, text in zip(*batch.columns):
            for ngrams in _extract_ngrams(text.as_py()):
                buffers[lang.as_py()].append(ngrams)
                num_buffered += len(ngrams)
                if num_buffered >= _NGRAMS_PER_FLUSH:
                    yield from flush_counts()
                    num_buffered = 0
    yield from flush_counts()


def _extract_ngrams(text: bytes) -> Iterator[np.ndarray]:
    """Yield all byte n-grams of ``text``, each packed into an integer, in arrays of bounded size."""
    lowercased = text.decode(errors="replace").lower().encode()
    normalized = b" " + lowercased.translate(_LETTERS_ONLY) + b" "
    while b"  " in normalized:
        normalized = normalized.replace(b"  ", b" ")
    int64_windows = np.ndarray(
        len(normalized), "<i8", normalized + bytes(7), strides=(1,)
    )
    for start in range(0, len(normalized), WINDOW_BYTES):
        yield np.concatenate(
            [
                int64_windows[: max(len(normalized) - n + 1, 0)][
                    start : start + WINDOW_BYTES
                ]
                & (256**n - 1)
                for n in NGRAM_BYTES
            ]
        )


def _hash_to_slots(ngrams: np.ndarray, slot_count: int) -> np.ndarray:
    return (ngrams.view(np.uint64) * _MULTIPLIERS >> 65 - slot_count.bit_length()).view(
        np.int64
    )
