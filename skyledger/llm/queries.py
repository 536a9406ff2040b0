"""Queries that run each operator on a full table in a data directory, with production settings.

The directory holds ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels`` (``doc_id``,
``quality``) and ``embeddings`` (``vec_id``, ``embedding``) as ``<name>.parquet``. Large outputs such as
token ids are reported as digests, which makes runs easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.byte_bpe import encode_and_decode, load_ranks
from skyledger.llm.exact_dedup import group_exact_duplicates
from skyledger.llm.language_id import identify_languages, fit_language_filters
from skyledger.llm.line_templates import drop_template_lines
from skyledger.llm.mixing import cyclic_weights, plan_mix
from skyledger.llm.neighbours import nearest_neighbours
from skyledger.llm.quality import resample_by_quality
from skyledger.llm.secret_scan import RULES, scan_secrets
from skyledger.llm.sharding import ShardTree, assign_shards
from skyledger.llm.simhash import group_near_duplicates
from skyledger.llm.texts import text_bytes
from skyledger.sources.dataset import Dataset
from skyledger.storage.workspace import materialize

LANGUAGE_FOLDS = 5
QUERY_EVERY, NEIGHBOURS = 20, 20
SHARDS, ROW_OVERHEAD_BYTES = 40, 16
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SCALE = 1.5
MAX_COPIES = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(Dataset(spark, data_dir).path(name))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the documents that are not ``held_out``.

    Rows with a null id belong to no fold: they are neither held out nor used for training.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % LANGUAGE_FOLDS == 0
    predictions = identify_languages(
        docs.select("doc_id", "text"), fit_language_filters(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "lang_pred",
        "score",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 40 shards by key, and report its shard if one more is added."""
    doc_sizes = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_bytes()).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    tree = ShardTree.even(SHARDS)
    return assign_shards(materialize(doc_sizes), tree).withColumn(
        "grown_shard", tree.grown().shard_of(F.col("doc_id"))
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the lines whose template recurs across documents."""
    return drop_template_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_and_decode(docs, load_ranks()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate component."""
    groups = group_near_duplicates(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    groups = group_exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a mix of 150% of the corpus, with source weights cycling 5, 2, 1."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS), MIX_SCALE, MAX_COPIES)
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log importance weight, its sampling rank, and whether it is kept."""
    resampled = resample_by_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return resampled.select("doc_id", "kept", "log_weight", "rank")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's strong findings, along with a list of all findings."""
    strong = F.filter("spans", lambda span: ~span["weak"])
    counts = (
        _count_spans(rule.kind).alias(f"n_{rule.kind}")
        for rule in RULES
        if not rule.weak
    )
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *counts,
        F.sha2(_format_spans(strong), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def _count_spans(kind: str) -> Column:
    return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")


def _format_spans(spans: Column) -> Column:
    return F.concat_ws(
        ",",
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        ),
    )
