"""Tests for quality filtering by importance resampling."""

import math

import numpy as np
import pytest

from skyledger.llm.quality import drop_low_quality, gumbel_top_k, resample_by_quality
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_documents,
    create_df,
    in_order,
    generate_text,
    read_rows,
)


def test_classifies_held_out_documents_correctly(spark, training_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_rows(training_dir, "labels")
    }
    train_labels_df = create_df(
        spark, [label for label in labels.items() if label[0] % 2], "labels"
    )
    ranked_rows = resample_by_quality(
        spark.read.parquet(f"{training_dir}/documents.parquet"), train_labels_df
    ).collect()
    assert sorted(row.rank for row in ranked_rows) == list(
        range(1, len(ranked_rows) + 1)
    )
    for quality in (0, 1):
        held_out_rows = [
            row
            for row in ranked_rows
            if row.doc_id % 2 == 0 and labels.get(row.doc_id) == quality
        ]
        assert np.mean([row.kept == quality for row in held_out_rows]) > 0.97


def test_gumbel_top_k_samples_in_proportion_to_weights(spark):
    weighted_df = spark.range(100_000).selectExpr(
        "struct(id) AS doc_key", f"id % 2 * {math.log(4)}D AS log_weight"
    )
    sampled_rows = gumbel_top_k(weighted_df, 2000).filter("kept").collect()
    assert len(sampled_rows) == 2000
    assert np.mean([row.log_weight > 0 for row in sampled_rows]) == pytest.approx(
        0.8, abs=0.03
    )


def test_drops_low_quality_and_blank_rows_but_keeps_other_edge_cases(
    spark, no_broadcasts
):
    clean_rows = [(n, generate_text(n, 200), None, None) for n in range(200)]
    # Synthetic low-quality documents: uppercase text with exclamation marks, and a single repeated word.
    low_quality_rows = [
        (n, generate_text(n, 200).upper().replace(" ", "!! ")) for n in range(200, 260)
    ]
    low_quality_rows += [(n, f"word{n} " * 200) for n in range(260, 280)]
    labels = [(n, int(n < 200)) for n in range(0, 280, 2)] + [
        (1004, 1),
        (None, 1),
        (1, None),
        (200, 1),
        (0, 1),
    ]
    filtered_df = drop_low_quality(
        create_df(spark, clean_rows + low_quality_rows + EDGE_CASE_ROWS),
        create_df(spark, labels, "labels"),
    )
    assert collect_documents(filtered_df) == in_order(
        clean_rows + [row for row in EDGE_CASE_ROWS if (row[1] or "").strip()]
    )


def test_keeps_all_non_blank_documents_without_labels(spark):
    filtered_df = drop_low_quality(
        create_df(spark, EDGE_CASE_ROWS), create_df(spark, [], "labels")
    )
    assert collect_documents(filtered_df) == in_order(
        row for row in EDGE_CASE_ROWS if (row[1] or "").strip()
    )


def test_keeps_exactly_k_rows_when_all_tie(spark):
    row = (1, "the same", None, None)
    assert (
        collect_documents(
            drop_low_quality(
                create_df(spark, [row] * 7), create_df(spark, [(1, 1)], "labels"), k=3
            )
        )
        == [row] * 3
    )
