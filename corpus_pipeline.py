"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and consumes the full
output of the previous stage. All but the last return unmodified rows of ``documents``, so each stage's
operator determines how null, empty and duplicate rows and extra columns are handled. Empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import queries
from skyledger.llm.byte_bpe import encode_and_decode, load_ranks
from skyledger.llm.exact_dedup import drop_exact_duplicates
from skyledger.llm.mixing import cyclic_weights, mix_sources
from skyledger.llm.quality import drop_low_quality
from skyledger.llm.simhash import drop_near_duplicates
from skyledger.llm.texts import text_bytes
from skyledger.storage.workspace import IterationStore


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as high quality based on the labels. Texts with no words are dropped."""
    return drop_low_quality(docs, queries.read_table(spark, sf_dir, "labels"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on ASCII-lowercased text, keeping one row with the largest id per group."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping one row with the smallest id per SimHash cluster."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target share of words."""
    weights = cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return mix_sources(docs, weights, queries.MIX_SCALE, queries.MAX_COPIES)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with ``token_ids``, a token count and a round-trip decoding check."""
    tokenized = encode_and_decode(docs, load_ranks())
    stats = {
        "n_tokens": F.size("token_ids").cast("long"),
        "round_trip": F.col("decoded") == text_bytes(),
    }
    return tokenized.withColumns(stats).drop("text", "decoded")


STAGES = [
    ("quality_classifier", select_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mix_sources", mix),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage for the next stage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    store = IterationStore()
    for _, stage in STAGES:
        docs = store.materialize(stage(spark, docs, sf_dir))
    return docs
