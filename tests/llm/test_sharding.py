"""Tests for sharding with a weighted hash tree."""

import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm.queries import document_shards
from skyledger.llm.sharding import ShardTree, assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_documents,
    create_df,
    in_order,
    write_corpus,
)

NUM_KEYS = 40_000


def collect_shard_assignments(spark, *trees):
    shards_df = spark.range(NUM_KEYS).select(
        *(tree.shard_of(F.col("id")).alias(str(n)) for n, tree in enumerate(trees))
    )
    return [column.to_numpy() for column in shards_df.toArrow().columns]


def assert_shares(shards, weights):
    expected = NUM_KEYS * np.array(weights) / sum(weights)
    assert (
        np.abs(np.bincount(shards, minlength=len(weights)) - expected)
        <= 4.5 * np.sqrt(expected)
    ).all()


@pytest.mark.parametrize("count", [1, 6, 16, 31, 40])
def test_adding_shard_rebalances_rows_only_to_new_shard(spark, count):
    before, after = collect_shard_assignments(
        spark, ShardTree.even(count), ShardTree.even(count + 1)
    )
    assert set(after[before != after]) == {count}
    assert_shares(before, [1] * count)
    assert_shares(after, [1] * (count + 1))


def test_increasing_shard_weight_moves_rows_only_into_its_subtrees(spark):
    weights = [1.0 + shard % 3 for shard in range(48)]
    updated_weights = [
        9.0 if shard == 21 else weight for shard, weight in enumerate(weights)
    ]
    before, after = collect_shard_assignments(
        spark, ShardTree(weights), ShardTree(updated_weights)
    )
    assert_shares(before, weights)
    assert_shares(after, updated_weights)
    for parent_size, child_size in ((48, 16), (16, 4), (4, 1)):
        moved_mask = (before // parent_size == after // parent_size) & (
            before // child_size != after // child_size
        )
        assert set(after[moved_mask] // child_size) == {21 // child_size}


def test_retiring_shards_moves_only_their_rows(spark):
    tree = ShardTree.even(20)
    retired = frozenset({2, 8, 9, 10, 11})
    before, after = collect_shard_assignments(
        spark, tree, replace(tree, retired=retired)
    )
    assert set(before[before != after]) == retired
    assert_shares(after, [shard not in retired for shard in range(20)])


@pytest.mark.parametrize(
    "tree",
    [{"weights": []}, {"weights": [1, 0]}, {"weights": [1], "retired": frozenset({0})}],
)
def test_rejects_invalid_shard_tree(tree):
    with pytest.raises(ValueError):
        ShardTree(**tree)


def test_slots_are_contiguous_and_sizes_are_in_bytes(spark, tmp_path):
    rows = [(n, "é" * n) for n in range(500)] + [row[:2] for row in EDGE_CASE_ROWS]
    assignments = document_shards(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "key") for doc_id, text in encoded
    ]
    assert in_order(row[:4] for row in assignments) == in_order(expected)
    assert all(row.grown_shard in (row.shard, 40) for row in assignments)
    assert len({(row.doc_id, row.shard) for row in assignments}) == len(
        {row.doc_id for row in assignments}
    )
    for shard, count in Counter(row.shard for row in assignments).items():
        assert sorted(row.slot for row in assignments if row.shard == shard) == list(
            range(count)
        )


def test_written_shards_are_complete_and_independent_of_partitioning(
    spark, settings, tmp_path
):
    docs_df = create_df(spark, EDGE_CASE_ROWS).selectExpr(
        "*", "'old' AS shard", "'old' AS slot"
    )
    tree = ShardTree.even(3)
    write_shards(docs_df, tree, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_documents(written_df) == in_order(EDGE_CASE_ROWS)
    settings("spark.sql.shuffle.partitions", "3")
    assignment_dfs = [
        df.select("doc_id", "shard", "slot")
        for df in (written_df, assign_shards(docs_df.repartition(5), tree))
    ]
    assert in_order(assignment_dfs[0].collect()) == in_order(
        assignment_dfs[1].collect()
    )
