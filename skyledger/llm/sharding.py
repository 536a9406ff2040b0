"""Sharding by weighted rendezvous hashing over a hierarchy of regions, racks and shards.

At each level, every child gets an exponentially distributed score, hashed from the row's id and the
child and divided by the child's weight. The row goes to the child with the lowest score. Children
are thus selected in proportion to their weights, and each score is independent of other nodes. When
a weight changes, rows move only into, out of or within the subtrees whose weight changed (the straw
buckets of CRUSH: Weil, Brandt, Miller and Maltzahn, 2006).

Leaves without an active shard keep their weight. A subtree containing such leaves is penalized by
the difference between its best active shard's score and its best leaf's score. Because the
exponential distribution is memoryless, shard proportions stay exact, and activating or retiring a
leaf moves rows only into or out of that shard.

Only built-in expressions are used, and each row needs one hash per child along its path, not per shard.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.rows import shuffle_partitions, uniform
from skyledger.operators.sequences import Sequences

LEVELS = ("region", "rack", "shard")
CHUNKS_PER_TASK = 16


@dataclass(frozen=True)
class ShardTree:
    """A hierarchy of weighted shards, numbered from 0 and assigned to racks and regions in order.

    ``retired`` shards receive no rows. Unused leaves in the last region have weight 1.
    """

    weights: Sequence[float]
    retired: frozenset[int] = frozenset()
    shards_per_rack: int = 4
    racks_per_region: int = 4

    def __post_init__(self):
        if not all(0 < weight < math.inf for weight in self.weights):
            raise ValueError("weights must be positive; retire a shard to empty it")
        if self.retired.issuperset(range(len(self.weights))):
            raise ValueError("at least one shard must take rows")

    @classmethod
    def even(cls, num_shards: int) -> Self:
        """Create a tree with ``num_shards`` shards of weight 1."""
        return cls((1.0,) * num_shards)

    def grown(self) -> Self:
        """Return a copy with one more shard of weight 1. Rows move only to the new shard."""
        return replace(self, weights=(*self.weights, 1.0))

    def shard_of(self, key: Column) -> Column:
        """Return the shard id for ``key``."""
        schema = "array<int>"
        for _ in LEVELS:
            schema = f"array<struct<id: int, weight: double, full: boolean, children: {schema}>>"
        nodes = F.from_json(F.lit(json.dumps(self._regions())), schema)
        for level in range(len(LEVELS)):
            selected_node = _select_node(key, nodes, level)
            nodes = selected_node["children"]
        return selected_node["id"]

    def _regions(self) -> list[dict]:
        shards_per_region = self.shards_per_rack * self.racks_per_region
        weights = [*self.weights, *[1.0] * (-len(self.weights) % shards_per_region)]
        active_shards = set(range(len(self.weights))) - self.retired
        nodes = [
            {"id": shard_id, "weight": weight, "full": shard_id in active_shards}
            for shard_id, weight in enumerate(weights)
        ]
        for fan_out in (self.shards_per_rack, self.racks_per_region):
            child_groups = [
                nodes[start : start + fan_out]
                for start in range(0, len(nodes), fan_out)
            ]
            nodes = [
                {
                    "id": node_id,
                    "weight": sum(child["weight"] for child in children),
                    "full": all(child["full"] for child in children),
                    "children": children,
                }
                for node_id, children in enumerate(child_groups)
            ]
        return nodes


def assign_shards(docs: DataFrame, tree: ShardTree) -> DataFrame:
    """Add a ``shard``, determined only by ``doc_id``, and a ``slot`` within that shard to each document.

    Slots are contiguous from 0 and ordered by a hash of the whole row. They are numbered in chunks,
    so no task holds a whole shard. Rows with equal ids, including null, share a shard, and duplicate
    rows get consecutive slots. Existing ``shard`` and ``slot`` columns are replaced.
    """
    df = docs.drop("shard", "slot").select(
        F.struct("*").alias("doc"), tree.shard_of(F.col("doc_id")).alias("shard")
    )
    chunks_per_shard = math.ceil(
        CHUNKS_PER_TASK * shuffle_partitions(docs) / len(tree.weights)
    )
    df = df.withColumn("draw", uniform(F.col("doc").cast("string")))
    df = df.withColumns(
        {"position": F.col("draw") * chunks_per_shard, "doc_id": F.col("doc.doc_id")}
    )
    sequences = Sequences.by_width(df, ["shard"], ["position", "draw", "doc_id"], 1)
    ranked_df = sequences.with_totals({"count": (F.sum, F.lit(1))}).rows
    return ranked_df.select("doc.*", "shard", (F.col("count") - 1).alias("slot"))


def write_shards(docs: DataFrame, tree: ShardTree, path: str) -> None:
    """Write ``docs`` and their slots as Parquet to a new ``path``, partitioned by shard."""
    assign_shards(docs, tree).write.partitionBy("shard").parquet(path)


def _select_node(key: Column, nodes: Column, level: int) -> Column:
    scored_nodes = F.transform(
        nodes,
        lambda node: F.struct(_min_shard_score(key, node, level), node.alias("node")),
    )
    return F.array_min(scored_nodes)["node"]


def _rendezvous_score(key: Column, node: Column, level: int) -> Column:
    return -F.log(uniform(key, F.lit(LEVELS[level]), node["id"])) / node["weight"]


def _min_shard_score(key: Column, node: Column, level: int) -> Column:
    """Return the lowest score of any active shard under ``node``."""
    penalty = F.lit(math.inf)
    if level + 1 < len(LEVELS):
        min_active_score = F.array_min(
            F.transform(
                node["children"], lambda child: _min_shard_score(key, child, level + 1)
            )
        )
        min_child_score = F.array_min(
            F.transform(
                node["children"], lambda child: _rendezvous_score(key, child, level + 1)
            )
        )
        penalty = min_active_score - min_child_score
    return _rendezvous_score(key, node, level) + F.when(node["full"], 0.0).otherwise(
        penalty
    )
