"""Tests for source mixing: target sizes, exponentially tilted sampling rates and rounding."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from skyledger.llm.mixing import mix_sources, plan_mix
from skyledger.llm.queries import source_mix
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_documents,
    create_df,
    in_order,
    read_rows,
    write_corpus,
)


def reference_targets(sizes):
    """Compute target sizes by iteratively capping sources and redistributing the remaining budget."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)}
    budget, targets = 1.5 * sum(sizes.values()), {}
    while True:
        allocations = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in allocations if allocations[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]


def group_by_source(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row.source].append(row)
    return groups


def create_weights_df(spark, **weights):
    return spark.sql(
        "SELECT explode(from_json(:json, 'map<string, double>')) AS (source, weight)",
        {"json": str(weights)},
    )


def test_mix_approximates_source_targets_and_is_deterministic(
    spark, sample_dir, tmp_path, settings
):
    rows = [
        (row["doc_id"], row["text"], None, row["source"])
        for row in read_rows(sample_dir, "documents")
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (2001, "a b", None, "～"),
        (2002, "c d e", None, "😀"),
        (2003, "f", None, "Z"),
    ]
    data_dir = write_corpus(tmp_path, documents=rows)
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len((text or "").encode().split())

    mixed = source_mix(spark, data_dir).collect()
    assert in_order(row[:2] for row in mixed) == in_order(
        (n, len((t or "").encode().split())) for n, t, *_ in rows
    )
    for source, target in reference_targets(sizes).items():
        docs = group_by_source(mixed)[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in docs
        )
        assert all(
            row.taken == row.copies * row.size and abs(row.copies - row.rate) < 1
            for row in docs
        )
        assert all(row.copies <= 2 for row in docs)
        assert (
            abs(sum(row.taken for row in docs) - target)
            <= max(row.size for row in docs) / 2 + target / 1000
        )

    settings("spark.sql.shuffle.partitions", "3")
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert in_order(source_mix(spark, data_dir).collect()) == in_order(mixed)


def test_sampling_rates_are_exponential_in_size_and_meet_skewed_targets(
    spark, no_broadcasts
):
    rng = random.Random(4)
    sources = ["down", "up", "unlisted", "copies"]
    rows = [
        (n, "w " * (30 if n % 4 == 3 else rng.randrange(1, 200)), None, sources[n % 4])
        for n in range(4000)
    ]
    plan = group_by_source(
        plan_mix(
            create_df(spark, rows),
            create_weights_df(spark, down=1, up=90, copies=9),
            1.0,
            4,
        ).collect()
    )

    assert {(row.target, row.copies) for row in plan["unlisted"]} == {(0, 0)}
    for source in ("down", "up", "copies"):
        target = plan[source][0].target
        assert sum(row.rate * row.size for row in plan[source]) == pytest.approx(
            target, rel=1e-4
        )
        assert sum(row.copies * row.size for row in plan[source]) == pytest.approx(
            target, abs=30
        )
    for source, expected_sign in (("down", -1), ("up", 1)):
        tilts = np.array(
            [np.log(row.rate) / row.size for row in plan[source] if row.rate < 4]
        )
        assert np.allclose(tilts, tilts[0]) and np.sign(tilts[0]) == expected_sign


def test_upsampling_replicates_rows_and_distributes_copies_across_duplicates(spark):
    duplicate_row = (1, "a b", "en", "x")
    unique_row = (None, "c d e f g h i j k l", None, "y")
    docs_df = create_df(
        spark,
        [duplicate_row] * 10 + [unique_row, (2, None, None, "x"), (3, "m", None, None)],
    )
    mixed_df = mix_sources(
        docs_df, create_weights_df(spark, x=26, y=20), scale=46 / 31, max_copies=2
    )
    assert collect_documents(mixed_df) == in_order(
        [duplicate_row] * 13 + [unique_row] * 2
    )
