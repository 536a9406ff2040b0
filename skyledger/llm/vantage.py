"""Vantage-point tree search for all pairs of 64-bit fingerprints within a Hamming distance.

Each node splits its fingerprints at their median distance from a vantage point. By the triangle
inequality, two close fingerprints lie at nearly the same distance from it, so only those near the
split threshold need to be compared across branches.

Distances over all 64 bits concentrate around 32, which puts 29% of a node within three bits of its
threshold. However, a close pair differs by at most half the radius in one of its 32-bit halves, so
one tree is built per half. Only 14% then lie near a threshold, and the cost for n fingerprints grows
as n^1.23 instead of n^1.58. A node that cannot be split on its half falls back to all 64 bits.

The top of each tree is built level by level with DataFrames, producing shards that overlap at their
boundaries so that every close pair shares a shard. The rest is built within each shard's task.
"""

import itertools
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.rows import shuffle_partitions
from skyledger.operators.broadcast import broadcast_if_small
from skyledger.storage.workspace import IterationStore, materialize

# Bit masks for distance computations, as signed 64-bit integers.
LOW_HALF = 0xFFFFFFFF
HIGH_HALF = ~0xFFFFFFFF
ALL_BITS = -1
MAX_DISTANCE = 64

MIN_SHARD_SIZE, MAX_SHARD_SIZE = 1 << 17, 1 << 22
PAIRS_PER_LEAF = 1 << 16
# A split is rejected if a branch would retain more than this fraction of the work.
MAX_BRANCH_SHARE = 0.95


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, shard_size: int | None = None
) -> DataFrame:
    """Return edges (``source``, ``target``) with the same connectivity as all pairs within ``radius``.

    ``fingerprints`` must be distinct and materialized. Each shard reduces its pairs to one edge from
    each connected fingerprint to its component's minimum, so a dense cluster costs one edge per member.
    ``shard_size`` defaults to the largest size that keeps all tasks busy, up to ``MAX_SHARD_SIZE``.
    """
    if shard_size is None:
        target_size = 4 * fingerprints.count() // shuffle_partitions(fingerprints)
        shard_size = min(max(target_size, MIN_SHARD_SIZE), MAX_SHARD_SIZE)

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        members = np.sort(shard["fingerprint"].to_numpy())
        parents = np.arange(len(members))
        for left, right in find_close_pairs(members, radius, shard["mask"][0].as_py()):
            _union_sets(
                parents, np.searchsorted(members, left), np.searchsorted(members, right)
            )
        non_roots = np.flatnonzero(parents != np.arange(len(members)))
        return pa.table(
            {
                "source": members[non_roots],
                "target": members[_find_roots(parents, non_roots)],
            }
        )

    shards = assign_overlapping_shards(fingerprints, radius, shard_size)
    return shards.groupBy("shard", "mask").applyInArrow(
        find_shard_edges, "source long, target long"
    )


def assign_overlapping_shards(
    fingerprints: DataFrame, radius: int, shard_size: int
) -> DataFrame:
    """Return one row per ``fingerprint`` and assigned ``shard``, with that shard's distance ``mask``.

    A shard's id is a hash of its path and serves as its vantage point. Shards larger than
    ``shard_size`` are split, unless the radius is so wide that one branch would be nearly as large.
    """
    distance = _vantage_distance()
    threshold = F.col("cut")
    inner = F.when(
        distance <= threshold + _search_radius(radius),
        F.xxhash64("shard", F.lit("inner")),
    )
    outer = F.when(distance > threshold, F.xxhash64("shard", F.lit("outer")))
    branches = F.explode(F.array_compact(F.array(inner, outer))).alias("shard")
    next_mask = (
        F.when(threshold == MAX_DISTANCE, ALL_BITS)
        .otherwise(F.col("mask"))
        .alias("mask")
    )

    store, leaf_dfs = IterationStore(), []
    roots = fingerprints.select(
        "fingerprint", F.explode(F.lit([LOW_HALF, HIGH_HALF])).alias("mask")
    )
    level_df = roots.withColumn("shard", F.xxhash64("mask"))
    while True:
        nodes = materialize(_split_thresholds(level_df, radius, shard_size))
        num_nodes, num_splits = nodes.agg(F.count("*"), F.count("cut")).first()
        if not num_splits:
            return reduce(DataFrame.unionByName, leaf_dfs, level_df)
        joined_df = level_df.join(broadcast_if_small(nodes), ["shard", "mask"])
        if num_splits < num_nodes:
            leaf_dfs.append(
                materialize(joined_df.filter(threshold.isNull()).drop("cut"))
            )
        level_df = store.materialize(
            joined_df.select("fingerprint", next_mask, branches)
        )


def find_close_pairs(
    fingerprints: np.ndarray, radius: int, mask: int = ALL_BITS
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each pair of distinct int64 ``fingerprints`` within ``radius`` once, in bounded-size batches.

    A pair is assigned to the low half if it differs there by at most half the radius, and otherwise
    to the high half. Only pairs assigned to the halves in ``mask`` are returned.
    """
    for half_mask in (LOW_HALF, HIGH_HALF):
        if half_mask & mask:
            for left, right in _search_vp_tree(
                fingerprints.view(np.uint64), radius, half_mask
            ):
                in_half = (
                    _hamming_distances(left, right, LOW_HALF) <= radius // 2
                ) == (half_mask == LOW_HALF)
                yield left[in_half].view(np.int64), right[in_half].view(np.int64)


def _vantage_distance() -> Column:
    return F.bit_count(
        F.col("fingerprint").bitwiseXOR(F.col("shard")).bitwiseAND(F.col("mask"))
    )


def _search_radius(radius: int) -> Column:
    return F.when(F.col("mask") == ALL_BITS, radius).otherwise(radius // 2)


def _split_thresholds(level_df: DataFrame, radius: int, shard_size: int) -> DataFrame:
    """Compute each shard's ``cut`` threshold: null for a leaf, or ``MAX_DISTANCE`` to retry with all bits."""
    quantiles = F.percentile(
        _vantage_distance(), [1 - MAX_BRANCH_SHARE, 0.5, MAX_BRANCH_SHARE]
    )
    nodes = level_df.groupBy("shard", "mask").agg(
        F.count("*").alias("size"), quantiles.alias("spread")
    )
    low, median, high = (F.col("spread")[i] for i in range(3))
    median_threshold = F.floor(median - (_search_radius(radius) + 1) / 2)
    can_split = (low <= median_threshold) & (
        high > median_threshold + _search_radius(radius)
    )
    threshold = F.when(can_split, median_threshold).when(
        F.col("mask") != ALL_BITS, MAX_DISTANCE
    )
    return nodes.select(
        "shard", "mask", F.when(F.col("size") > shard_size, threshold).alias("cut")
    )


def _search_vp_tree(
    fingerprints: np.ndarray, radius: int, half_mask: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs within ``radius``, including all those within ``radius // 2`` on the ``half_mask`` bits."""
    rng = np.random.default_rng(0)
    # Each entry covers the pairs within one set (``others`` is None) or between two sets.
    stack = [(fingerprints, None)]
    while stack:
        points, others = stack.pop()
        num_pairs = _pair_count(points, others)
        split_options = (
            [(half_mask, radius // 2), (ALL_BITS, radius)]
            if num_pairs > PAIRS_PER_LEAF
            else []
        )
        for mask, reach in split_options:
            branches = _split_by_vantage(
                points, others, rng.integers(2**64, dtype=np.uint64), mask, reach
            )
            if (
                sum(itertools.starmap(_pair_count, branches))
                <= MAX_BRANCH_SHARE * num_pairs
            ):
                stack += branches
                break
        else:
            if num_pairs:
                yield from _compare_all(points, others, radius)


def _hamming_distances(
    points: np.ndarray, others: np.ndarray | np.uint64, mask: int
) -> np.ndarray:
    return np.bitwise_count((points ^ others) & np.uint64(mask % 2**64))


def _pair_count(points: np.ndarray, others: np.ndarray | None) -> int:
    return (
        len(points) * (len(points) - 1) // 2
        if others is None
        else len(points) * len(others)
    )


def _split_by_vantage(
    points: np.ndarray,
    others: np.ndarray | None,
    vantage: np.uint64,
    mask: int,
    reach: int,
) -> list:
    if others is not None and len(others) > len(points):
        points, others = others, points
    distances = _hamming_distances(points, vantage, mask)
    threshold = int(np.abs(np.bincount(distances).cumsum() - len(points) / 2).argmin())
    inside = distances <= threshold
    if others is None:
        near_threshold = (distances > threshold - reach) & (
            distances <= threshold + reach
        )
        boundary_sets = (
            points[inside & near_threshold],
            points[~inside & near_threshold],
        )
        return [(points[inside], None), (points[~inside], None), boundary_sets]
    other_distances = _hamming_distances(others, vantage, mask)
    return [
        (points[inside], others[other_distances <= threshold + reach]),
        (points[~inside], others[other_distances > threshold - reach]),
    ]


def _compare_all(
    points: np.ndarray, others: np.ndarray | None, radius: int
) -> Iterator[tuple]:
    block_size = max(PAIRS_PER_LEAF // len(points if others is None else others), 1)
    for start in range(0, len(points), block_size):
        block = points[start : start + block_size]
        candidates = points[start:] if others is None else others
        match_indices = np.flatnonzero(
            np.bitwise_count(block[:, None] ^ candidates) <= radius
        )
        left, right = np.divmod(match_indices, len(candidates))
        if others is None:
            left, right = left[left < right], right[left < right]
        if len(left):
            yield block[left], candidates[right]


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the union-find root of each node, applying path halving to ``parents`` in place."""
    while (parents[nodes] != nodes).any():
        parents[nodes] = parents[parents[nodes]]
        nodes = parents[nodes]
    return nodes


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        left, right = left[left != right], right[left != right]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
