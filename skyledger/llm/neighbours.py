"""Approximate nearest neighbours by inner product, through a forest of random-projection trees.

The trees are fitted on a bounded sample, and every row is then placed in a leaf of each. A query
takes its most promising leaves from a priority queue shared by all trees. Rows and queries meet in
cells, which are subtrees of neighbouring leaves, and there the candidates of the chosen leaves are
ranked exactly. A crowded cell is cut into blocks on both sides, so no task grows with the data.

How many leaves a query needs depends on the data. It is measured: a bounded sample of the queries
is answered by brute force, and the number is the least that reaches the target recall for those.
"""

import itertools
import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.forest import RandomProjectionForest
from skyledger.operators.broadcast import broadcast_if_small
from skyledger.operators.latest import latest_per_key
from skyledger.storage.workspace import materialize

CELL_LEVELS = 6
BLOCK_ROWS = 16_384
TILE_ROWS = 512
MAX_PENDING_SCORES = 1 << 20


@dataclass(frozen=True)
class VectorIndex:
    """``rows`` (``vec_id``, ``embedding``, ``leaves``) in a ``forest``, for searches of ``k`` neighbours.

    Rows whose id or vector is null, or whose vector is zero or holds a null or non-finite
    component, take no part, as rows or as queries. Shorter vectors are padded with zeros. Repeated
    rows count once.
    """

    rows: DataFrame
    forest: RandomProjectionForest
    k: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        k: int,
        trees: int = 4,
        leaf_size: int = 128,
        sample_size: int = 16_384,
        seed: int = 0,
    ) -> Self:
        """Index ``vec_id`` and ``embedding``, in trees fitted on at most ``sample_size`` of the vectors."""
        rows = materialize(_cap_duplicate_vectors(_filter_valid_vectors(vectors), k))
        count, width, max_norm = rows.agg(
            F.count("*"), F.max(F.size("embedding")), F.max(_norm())
        ).first()
        sample = (
            rows.orderBy(F.xxhash64("vec_id", F.lit(seed)), "embedding")
            .limit(sample_size)
            .toArrow()
        )
        points = _to_matrix(sample["embedding"], width) if count else np.ones((1, 1))
        depth = math.ceil(math.log2(max(count / leaf_size, 1)))
        forest = RandomProjectionForest.fit(points, max_norm or 1.0, trees, depth, seed)
        leaves = _map_embedding_tiles(
            lambda tile: forest.leaves_of(tile).tolist(), forest.width
        )
        return cls(materialize(rows.withColumn("leaves", leaves)), forest, k)

    def search(self, queries: DataFrame, probes: int) -> DataFrame:
        """The nearest rows in each query's first ``probes`` leaves: ``query_id``, ``rank``, ``vec_id``, ``score``.

        A query does not find its own id, and ties go to the smaller id. One whose leaves hold fewer
        than ``k`` rows is repeated with more. Of queries that share an id, the greatest vector counts.
        """
        pending = materialize(_distinct_queries(queries))
        answers = []
        while True:
            found = materialize(
                _merged(self._rank_in_cells(pending, probes), self.k, self.forest.trees)
            )
            if probes >= self.forest.trees << self.forest.depth:
                return _explode_ranked_neighbours(
                    reduce(DataFrame.unionByName, answers, found)
                )
            answers.append(found.filter(F.size("nearest") == self.k))
            pending = pending.join(
                answers[-1].selectExpr("query_id AS vec_id"), "vec_id", "anti"
            )
            if pending.isEmpty():
                return _explode_ranked_neighbours(
                    reduce(DataFrame.unionByName, answers)
                )
            probes *= 8

    def brute_force(self, queries: DataFrame, max_queries: int) -> DataFrame:
        """The exact answers to a hash sample of at most ``max_queries`` queries, from one scan of all rows."""
        sample = _sample_queries(queries, max_queries)
        k = self.k
        width = self.forest.width

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = _TopKAccumulator(sample, k, width)
            for batch in batches:
                best.offer(
                    np.arange(len(sample)),
                    batch["vec_id"].to_numpy(),
                    _to_matrix(batch["embedding"], width),
                )
            yield from best.table().to_batches()

        return _explode_ranked_neighbours(
            _merged(
                self.rows.drop("leaves").mapInArrow(scan, _TopKAccumulator.SCHEMA), k
            )
        )

    def probes_for(
        self, queries: DataFrame, recall: float, max_queries: int = 256
    ) -> int:
        """The fewest leaves per query that find this share of what ``brute_force`` finds."""
        truth = materialize(
            self.brute_force(queries, max_queries).select("query_id", "vec_id")
        )
        placed = self.rows.join(broadcast_if_small(truth), "vec_id").groupBy(
            "query_id", "vec_id"
        )
        wanted = placed.agg(F.min("leaves")).collect()
        waiting = defaultdict(list)
        for query_id, vec_id, leaves in wanted:
            for leaf in leaves:
                waiting[query_id, leaf].append((query_id, vec_id))

        sample = _sample_queries(queries, max_queries)
        query_ids = sample["vec_id"].to_pylist()
        searches = map(
            self.forest.search_order, _to_matrix(sample["embedding"], self.forest.width)
        )
        found = set()
        for probes, leaves in enumerate(zip(*searches), start=1):
            for visit in zip(query_ids, leaves):
                found.update(waiting.get(visit, ()))
            if len(found) >= recall * len(wanted):
                return probes
        return 1

    def _rank_in_cells(self, queries: DataFrame, probes: int) -> DataFrame:
        forest, k = self.forest, self.k

        def choose_leaves(tile: np.ndarray) -> list[np.ndarray]:
            return [
                np.fromiter(
                    itertools.islice(forest.search_order(query), probes), np.int64
                )
                for query in tile
            ]

        def rank(rows: pa.Table, visitors: pa.Table) -> pa.Table:
            best = _TopKAccumulator(visitors, k, forest.width)
            ids = rows["vec_id"].to_numpy()
            vectors = _to_matrix(rows["embedding"], forest.width)
            members = _group_indices_by_value(rows["leaf"].to_numpy())
            asking = pc.list_parent_indices(
                visitors["leaves"].combine_chunks()
            ).to_numpy()
            for leaf, visits in _group_indices_by_value(
                pc.list_flatten(visitors["leaves"]).to_numpy()
            ).items():
                if leaf in members:
                    best.offer(
                        asking[visits], ids[members[leaf]], vectors[members[leaf]]
                    )
            return best.table()

        def cell_of(leaf: Column) -> Column:
            return F.shiftright(leaf, min(CELL_LEVELS, forest.depth))

        routed = materialize(
            queries.withColumn(
                "leaves", _map_embedding_tiles(choose_leaves, forest.width)
            )
        )
        visits = routed.withColumn(
            "cell", F.explode(F.array_distinct(F.transform("leaves", cell_of)))
        )
        visits = visits.withColumn(
            "leaves", F.filter("leaves", lambda leaf: cell_of(leaf) == F.col("cell"))
        )
        residents = self.rows.select(
            "vec_id", "embedding", F.explode("leaves").alias("leaf")
        )
        residents, visits = _group_into_blocks(
            residents.withColumn("cell", cell_of(F.col("leaf"))), visits
        )
        return residents.cogroup(visits).applyInArrow(rank, _TopKAccumulator.SCHEMA)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, recall: float = 0.96
) -> DataFrame:
    """Index ``vectors`` and search them for all ``queries``, as widely as ``recall`` requires.

    ``VectorIndex`` says what happens to unusable and repeated rows. Other columns are ignored, and
    either table being empty gives an empty result.
    """
    index = VectorIndex.build(vectors, k)
    queries = materialize(queries.select("vec_id", "embedding"))
    return index.search(queries, index.probes_for(queries, recall))


class _TopKAccumulator:
    """The ``k`` best rows offered so far to each of some queries."""

    SCHEMA = "query_id long, nearest array<struct<distance: double, vec_id: long>>"

    def __init__(self, queries: pa.Table, k: int, width: int):
        self._ids = queries["vec_id"].to_numpy()
        self._vectors = _to_matrix(queries["embedding"], width)
        self._k = k
        self._top_estimates = np.full((len(self._ids), k), -np.inf)
        self._scored = [(np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))]
        self._pending = 0

    def offer(self, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare the queries at these positions with these rows, tile by tile."""
        for first_query in range(0, len(queries), TILE_ROWS):
            for first in range(0, len(ids), TILE_ROWS):
                rows = slice(first, first + TILE_ROWS)
                self._offer_tile(
                    queries[first_query : first_query + TILE_ROWS],
                    ids[rows],
                    vectors[rows],
                )

    def table(self) -> pa.Table:
        """Each query's best rows, with the negated score as their distance."""
        queries, distances, ids = self._cut()
        offsets = np.searchsorted(queries, np.arange(len(self._ids) + 1))
        nearest = pa.StructArray.from_arrays([distances, ids], ["distance", "vec_id"])
        return pa.table(
            {
                "query_id": self._ids,
                "nearest": pa.ListArray.from_arrays(offsets, nearest),
            }
        )

    def _offer_tile(
        self, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        """A matrix product rounds by position, so it only shortlists; scores are then summed in order."""
        asking = self._vectors[queries]
        own = self._ids[queries, None] == ids
        estimates = np.where(own, -np.inf, asking @ vectors.T)
        top = np.partition(
            np.hstack([self._top_estimates[queries], estimates]), -self._k
        )[:, -self._k :]
        self._top_estimates[queries] = top
        slack = 1e-10 * (
            np.abs(top[:, 0]) + np.abs(asking).sum(axis=1) * np.abs(vectors).max()
        )
        query, row = np.nonzero(~own & (estimates >= (top[:, 0] - slack)[:, None]))
        for first in range(0, len(query), 8 * TILE_ROWS):
            pairs = slice(first, first + 8 * TILE_ROWS)
            scores = (asking[query[pairs]] * vectors[row[pairs]]).cumsum(axis=1)[:, -1]
            self._scored.append((queries[query[pairs]], 0.0 - scores, ids[row[pairs]]))
        self._pending += len(query)
        if self._pending > MAX_PENDING_SCORES:
            self._scored, self._pending = [self._cut()], 0

    def _cut(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        queries, distances, ids = map(np.concatenate, zip(*self._scored))
        order = np.lexsort((ids, distances, queries))
        places = np.arange(len(order)) - np.searchsorted(queries[order], queries[order])
        kept = order[places < self._k]
        return queries[kept], distances[kept], ids[kept]


def _norm() -> Column:
    return F.aggregate("embedding", F.lit(0.0), F.hypot)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """A null component makes the norm null, and NaN ranks above infinity."""
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding").filter(
        "vec_id IS NOT NULL"
    )
    return rows.filter(F.log(_norm()) < math.inf)


def _cap_duplicate_vectors(rows: DataFrame, k: int) -> DataFrame:
    """Ties go to the smaller id, so only the first ``k + 1`` copies of a vector can be anyone's neighbour."""
    copies = Window.partitionBy(F.xxhash64("embedding"), "embedding").orderBy("vec_id")
    first = rows.withColumn("place", F.dense_rank().over(copies)).filter(
        F.col("place") <= k + 1
    )
    fresh = first.withColumn(
        "is_repeat", F.lag("vec_id").over(copies).eqNullSafe(F.col("vec_id"))
    )
    return fresh.filter("NOT is_repeat").select(*rows.columns)


def _distinct_queries(queries: DataFrame) -> DataFrame:
    return latest_per_key(_filter_valid_vectors(queries), ["vec_id"], ["embedding"])


def _sample_queries(queries: DataFrame, size: int) -> pa.Table:
    return (
        _distinct_queries(queries).orderBy(F.xxhash64("vec_id")).limit(size).toArrow()
    )


def _group_into_blocks(residents: DataFrame, visits: DataFrame) -> list:
    """Both sides grouped so that every block of a cell's residents meets every block of its visits."""
    sides = {"row_block": residents, "query_block": visits}
    marked = (
        rows.select("cell", F.lit(name).alias("side")) for name, rows in sides.items()
    )
    arrivals = reduce(DataFrame.unionByName, marked)
    counts = (
        F.ceil(F.count_if(F.col("side") == name) / BLOCK_ROWS).alias(name)
        for name in sides
    )
    blocks = (
        arrivals.groupBy("cell")
        .agg(*counts)
        .filter("row_block > 0 AND query_block > 0")
    )
    blocks = broadcast_if_small(materialize(blocks))
    return [
        sides[own]
        .join(blocks, "cell")
        .withColumn(own, F.pmod(F.xxhash64("vec_id"), own))
        .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
        .groupBy("cell", *sides)
        for own, other in itertools.permutations(sides)
    ]


def _merged(partial: DataFrame, k: int, repeats: int = 1) -> DataFrame:
    """A list per query, from ``k`` rows per block visited. No row is in more than ``repeats`` of those."""
    found = F.slice(F.sort_array(F.flatten(F.collect_list("nearest"))), 1, k * repeats)
    return partial.groupBy("query_id").agg(
        F.slice(F.array_distinct(found), 1, k).alias("nearest")
    )


def _explode_ranked_neighbours(lists: DataFrame) -> DataFrame:
    places = lists.select("query_id", F.posexplode("nearest"))
    return places.selectExpr(
        "query_id", "pos + 1 AS rank", "col.vec_id", "0D - col.distance AS score"
    )


def _map_embedding_tiles(function: Callable[[np.ndarray], list], width: int) -> Column:
    """A list of leaves for each ``embedding``, from a function of a matrix of them."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            for first in range(0, len(vectors), TILE_ROWS):
                yield pa.array(
                    function(_to_matrix(vectors[first : first + TILE_ROWS], width)),
                    pa.list_(pa.int64()),
                )

    return F.arrow_udf(apply, "array<long>")("embedding")


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows of doubles. Components beyond ``width`` would only meet zeros."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]


def _group_indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    order = values.argsort()
    distinct, starts = np.unique(values[order], return_index=True)
    return dict(zip(distinct.tolist(), np.split(order, starts[1:])))
