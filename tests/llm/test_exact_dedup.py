"""Tests for binary fuse filters, snapshots and exact deduplication."""

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import exact_dedup
from skyledger.llm.exact_dedup import (
    Snapshot,
    drop_exact_duplicates,
    drop_known_duplicates,
    group_exact_duplicates,
)
from skyledger.llm.fuse_filter import BinaryFuseFilter
from skyledger.llm.queries import exact_copy_groups
from skyledger.sqlfiles import load_sql
from tests.compare import to_tuples
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_documents,
    create_df,
    in_order,
    read_rows,
    write_corpus,
)


@pytest.mark.parametrize("count", [0, 1, 2, 3, 10, 100, 12_000, 300_000])
def test_filter_has_no_false_negatives_and_few_false_positives(count):
    keys = np.arange(count) * 2**40 - 7
    absent_keys = np.random.default_rng(count).integers(2**62, size=100_000)
    serialized = BinaryFuseFilter.build(np.tile(keys, 2)).to_bytes()
    restored = BinaryFuseFilter.from_bytes(serialized)
    assert restored.contains(keys).all()
    assert restored.contains(absent_keys).mean() < 1.3 / 256
    assert len(serialized) < 1.3 * count + 200


def test_duplicate_groups_match_reference_sql(spark, sample_dir, tmp_path):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    case_variants = [
        (2001, "Éa"),
        (2002, "ÉA"),
        (2003, "éa"),
        (2004, "éa "),
        (2**63 - 1, LONG_TEXT.upper()),
    ]
    data_dir = write_corpus(tmp_path, documents=rows + case_variants + EDGE_CASE_ROWS)
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = pa.table(connection.sql(load_sql("exact_copy_groups")))
    actual = exact_copy_groups(spark, data_dir).toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert in_order(to_tuples(actual)) == in_order(to_tuples(expected))


def test_hash_collisions_are_resolved_by_byte_comparison(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(exact_dedup, "digest_of", lambda text: text[:1].lower())
    rows = [(n, ["ab", "ac", "AB", "b"][n % 4]) for n in range(12)] + [
        (12, "ad"),
        (13, "z"),
    ]
    groups_df = group_exact_duplicates(create_df(spark, rows), batches=3).select(
        "doc_id", "keep_id", "group_size", "kept"
    )
    expected = [(10, 6), (9, 3), (10, 6), (11, 3)] * 3 + [(12, 1), (13, 1)]
    assert sorted(groups_df.collect()) == [
        (n, keep_id, size, n == keep_id) for n, (keep_id, size) in enumerate(expected)
    ]


def test_deduplication_keeps_one_row_per_text(spark):
    _, empty, blank, long, duplicate, _, first, second, null_id, _, unicode = (
        EDGE_CASE_ROWS
    )
    expected = [empty, blank, long, duplicate, first, second, null_id, unicode]
    assert collect_documents(
        drop_exact_duplicates(create_df(spark, EDGE_CASE_ROWS))
    ) == in_order(expected)


def test_new_batch_is_deduplicated_against_reopened_snapshot(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "DIGESTS_PER_TASK", 200)
    existing_df = create_df(spark, [(n, f"old {n}") for n in range(100)])
    Snapshot.seal(existing_df, str(tmp_path))
    snapshot = Snapshot.open(existing_df, str(tmp_path))

    unseen_df = spark.range(5000).selectExpr("unhex(sha2(string(id), 256)) AS digest")
    assert 0 < snapshot.screen(unseen_df).count() < 50
    batch = [
        (200, "OLD 7"),
        (201, "old 7"),
        (8, "old 8"),
        (202, "new"),
        (203, "New"),
        (9, "changed"),
    ]
    deduplicated_df = drop_known_duplicates(create_df(spark, batch), [snapshot])
    assert collect_documents(deduplicated_df) == [
        (203, "New", None, None),
        (9, "changed", None, None),
    ]
