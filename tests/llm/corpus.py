"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": pa.int64()} | dict.fromkeys(["text", "lang", "source"], pa.string())
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = """
    doc doc_key row_no copies rows size digest bytes fingerprint kept rank count position draw place
    lines dropped text_key tokens parts spans origin weight col pos _chunk _seed a.b
""".split()


def generate_text(seed: object, num_words: int = 60, letters: str = "etaoinshr") -> str:
    """Generate text from a small vocabulary with Zipf-like word frequencies."""
    vocab_rng = random.Random(letters)
    vocabulary = [
        "".join(vocab_rng.choices(letters, k=vocab_rng.randint(2, 7)))
        for _ in range(300)
    ]
    return " ".join(
        random.Random(str(seed)).choices(
            vocabulary, [1 / n for n in range(3, 303)], k=num_words
        )
    )


LONG_TEXT = generate_text("long", 150_000)

# Covers nulls in every column, empty and very long texts, duplicate rows and duplicate IDs.
EDGE_CASE_ROWS = [
    (1001, None, None, None),
    (1002, "", "en", "a"),
    (1003, " \t\r\n", "en", None),
    (1004, LONG_TEXT, "en", "a"),
    (1005, generate_text("twice"), "en", "b"),
    (1005, generate_text("twice"), "en", "b"),
    (1006, generate_text("first"), None, "b"),
    (1006, generate_text("second"), "en", "b"),
    (None, generate_text("nameless"), "en", "a"),
    (None, None, None, None),
    (-(2**63), "Ünï 😀\x00 42", "en", ""),
]


def table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the named schema, padding short rows with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row)) for row in rows], SCHEMAS[name]
    )


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], name: str = "documents"
) -> DataFrame:
    """Create a DataFrame from ``rows`` and append ``CONFLICTING_COLUMNS``, each set to its own name."""
    return spark.createDataFrame(table(name, rows)).select(
        "*", *(F.lit(c).alias(c) for c in CONFLICTING_COLUMNS)
    )


def collect_documents(df: DataFrame) -> list[tuple]:
    """Collect the document columns as sorted tuples, asserting that ``CONFLICTING_COLUMNS`` are unchanged."""
    rows = df.collect()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return in_order(row[:4] for row in rows)


def in_order(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe sort order."""
    return sorted(map(tuple, rows), key=repr)


def read_rows(data_dir: str, name: str) -> list[dict]:
    """Read the named Parquet table from ``data_dir`` as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def write_corpus(output_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the corpus tables to Parquet with ``CONFLICTING_COLUMNS`` appended. Omitted tables are written empty."""
    for name in SCHEMAS:
        arrow_table = table(name, tables.get(name, ()))
        for column in CONFLICTING_COLUMNS:
            arrow_table = arrow_table.append_column(
                column, pa.repeat(column, len(arrow_table))
            )
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)
