"""Tests comparing SimHash fingerprints, vantage-point search and connected components with brute force."""

import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from skyledger.llm import texts, vantage
from skyledger.llm.queries import near_copy_groups
from skyledger.llm.simhash import (
    drop_near_duplicates,
    compute_simhash,
    group_fingerprints,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_documents,
    create_df,
    in_order,
    generate_text,
    read_rows,
    write_corpus,
)

TREES = 2


def reference_fingerprint(text):
    words = re.findall(
        r"\S+", re.sub("[A-Z]", lambda match: match[0].lower(), text or ""), re.ASCII
    )
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, 1)) if words
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def all_close_pairs(fingerprints, radius):
    bits = fingerprints.view(np.uint64)
    return np.argwhere(np.triu(np.bitwise_count(bits[:, None] ^ bits) <= radius, 1))


def reference_component_labels(ids, fingerprints, radius=3):
    labels = np.array(ids)
    pairs = all_close_pairs(fingerprints, radius)
    while (labels[pairs[:, 0]] != labels[pairs[:, 1]]).any():
        np.minimum.at(labels, pairs.ravel(), labels[pairs[:, ::-1]].ravel())
    return labels.tolist()


@pytest.fixture(scope="module")
def fingerprints():
    """Return a mix of random fingerprints, chains with up to five bit flips per step, and a dense cluster."""
    rng = np.random.default_rng(5)

    def generate_flip_masks(count, max_bits):
        bit_sets = (
            set(rng.integers(64, size=rng.integers(1, max_bits + 1)))
            for _ in range(count)
        )
        return np.array(
            [sum(1 << int(bit) for bit in bits) for bits in bit_sets], np.uint64
        )

    random_points = rng.integers(2**64, size=1500, dtype=np.uint64)
    chains = [
        start ^ np.bitwise_xor.accumulate(generate_flip_masks(30, 5))
        for start in random_points[:40]
    ]
    return rng.permutation(
        np.unique(
            np.concatenate(
                [
                    random_points,
                    *chains,
                    random_points[50] ^ generate_flip_masks(400, 4),
                ]
            )
        )
    ).view(np.int64)


@pytest.mark.parametrize("radius", [0, 3, 7, 30])
def test_vp_tree_finds_each_close_pair_once(fingerprints, radius, monkeypatch):
    monkeypatch.setattr(vantage, "PAIRS_PER_LEAF", 200)
    points = fingerprints[: 300 if radius > 7 else None]
    actual_pairs = [
        sorted(pair)
        for left, right in vantage.find_close_pairs(points, radius)
        for pair in zip(left, right)
    ]
    assert sorted(actual_pairs) == sorted(
        np.sort(points[all_close_pairs(points, radius)]).tolist()
    )


def test_overlapping_shards_preserve_connected_components(
    spark, fingerprints, no_broadcasts
):
    ids = list(range(len(fingerprints)))
    fingerprints_df = spark.createDataFrame(
        pa.table({"doc_id": ids, "fingerprint": fingerprints})
    )
    groups_df = group_fingerprints(
        fingerprints_df.selectExpr("struct(doc_id) AS doc_key", "fingerprint"),
        3,
        shard_size=700,
    )
    actual = groups_df.select("doc_id", "component_id", "kept").collect()
    assert sorted(actual) == [
        (n, min_id, n == min_id)
        for n, min_id in zip(ids, reference_component_labels(ids, fingerprints))
    ]


def test_shards_respect_size_limit(spark, fingerprints):
    points_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    sizes = [
        row[1]
        for row in vantage.assign_overlapping_shards(points_df, 3, 1500)
        .groupBy("shard")
        .count()
        .collect()
    ]
    assert max(sizes) <= 1500 and len(fingerprints) < sum(sizes) / TREES < 1.5 * len(
        fingerprints
    )


def test_fingerprints_with_identical_half_are_sharded_on_all_bits(spark):
    points = np.unique(np.random.default_rng(6).integers(2**32, size=1000))
    points = np.union1d(points, points[:200] ^ 0b10101)
    shards_df = vantage.assign_overlapping_shards(
        spark.createDataFrame(pa.table({"fingerprint": points})), 3, 1000
    )
    actual_pairs = set()
    for _, mask, members in (
        shards_df.groupBy("shard", "mask").agg(F.collect_list("fingerprint")).collect()
    ):
        assert len(members) <= 1000
        for left, right in vantage.find_close_pairs(np.array(members), 3, mask):
            actual_pairs.update(map(frozenset, zip(left, right)))
    assert actual_pairs == set(map(frozenset, points[all_close_pairs(points, 3)]))


def test_comparison_count_grows_subquadratically(monkeypatch):
    def count_comparisons(num_points):
        leaves = []
        monkeypatch.setattr(
            vantage, "_compare_all", lambda *leaf: leaves.append(leaf[:2]) or ()
        )
        list(
            vantage.find_close_pairs(
                np.random.default_rng(7).integers(-(2**63), 2**63, size=num_points), 3
            )
        )
        return sum(vantage._pair_count(*leaf) for leaf in leaves)

    assert count_comparisons(100_000) < 10**1.35 * count_comparisons(10_000)


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "one\x0bTWO" + " " * 40,
        "É\xa0b c d",
        "a a a a b",
        generate_text(1),
    ],
)
def test_fingerprint_is_independent_of_text_window_size(text, monkeypatch):
    monkeypatch.setattr(texts, "WINDOW_BYTES", 3)
    assert compute_simhash(text.encode(), 3) % 2**64 == reference_fingerprint(text)


def test_sample_document_components_match_reference(spark, sample_dir, tmp_path):
    rows = [
        (row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")
    ] + [(-1, None), (-2, "\n")]
    ids = [row[0] for row in rows]
    simhashes = [reference_fingerprint(text) for _, text in rows]
    expected = zip(
        ids,
        (f"{simhash:016x}" for simhash in simhashes),
        reference_component_labels(ids, np.array(simhashes, np.uint64)),
    )
    assert sorted(
        near_copy_groups(spark, write_corpus(tmp_path, documents=rows)).collect()
    ) == sorted(expected)


def test_keeps_one_row_per_near_duplicate_group(spark):
    near_duplicates = [
        (2000, LONG_TEXT.upper() + " and more", None, None),
        (None, LONG_TEXT[20:], None, None),
    ]
    (
        _,
        _,
        _,
        long_row,
        duplicate_row,
        _,
        first_row,
        second_row,
        null_id_row,
        _,
        unicode_row,
    ) = EDGE_CASE_ROWS
    expected = [
        EDGE_CASE_ROWS[0],
        long_row,
        duplicate_row,
        first_row,
        second_row,
        null_id_row,
        unicode_row,
    ]
    assert collect_documents(
        drop_near_duplicates(create_df(spark, near_duplicates + EDGE_CASE_ROWS))
    ) == in_order(expected)
