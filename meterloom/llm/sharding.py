"""Assign documents to shards using hierarchical weighted rendezvous hashing.

At each level of the tree, every child is scored by a hash of the document id scaled by the child's
weight, and the best score wins; see Weil et al., "CRUSH" (SC 2006). Scores are independent of
siblings, so when weights change, rows move only into or out of the subtrees that changed.

In a plain tree, adding a shard to a region would also move rows into its existing shards. To avoid
this, weight added later belongs to a new *generation*. Each generation is scored separately, and
rows assigned to it are routed using only that generation's weights.
"""

import json
import math
from collections import defaultdict
from dataclasses import dataclass, replace
from itertools import product
from typing import NamedTuple

import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bit_xor,
    broadcast,
    col,
    count,
    expr,
    from_json,
    get,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from meterloom.llm.batches import clean_text
from meterloom.llm.shuffles import scratch_tables, stored
from meterloom.sources.results import publish

LEVELS = ("region", "rack", "shard")

_CHILDREN_TYPE = "array<array<struct<node:int,seed:bigint,weight:double>>>"
_LEAVES_TYPE = "array<struct<region:string,rack:string,shard:int>>"
_RANDOM_BITS = 53


class ShardLeaf(NamedTuple):
    """A shard's location in the tree and its weight relative to the other shards."""

    region: str
    rack: str
    shard: int
    weight: float = 1.0
    generation: int = 0

    @property
    def path(self) -> tuple:
        return (self.generation, self.region), self.rack, self.shard


@dataclass(frozen=True)
class ShardTree:
    """A region/rack/shard hierarchy. A row's shard depends only on its ``doc_id`` and the tree."""

    leaves: tuple[ShardLeaf, ...]
    seed: int = 0

    def __post_init__(self):
        weights = [leaf.weight for leaf in self.leaves]
        if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
            raise ValueError(
                "Weights must be finite and not negative, and one must be positive"
            )
        if len({leaf.shard for leaf in self.leaves}) < len(self.leaves):
            raise ValueError("A shard number may occur only once")

    @classmethod
    def regular(
        cls, n_regions: int, racks_per_region: int, shards_per_rack: int
    ) -> "ShardTree":
        """Build a tree of equally weighted shards, numbered from 0."""
        indices = product(
            range(n_regions), range(racks_per_region), range(shards_per_rack)
        )
        locations = [
            (f"region-{region}", f"rack-{rack}") for region, rack, _ in indices
        ]
        return cls(
            tuple(
                ShardLeaf(*location, shard) for shard, location in enumerate(locations)
            )
        )

    def grown(self, *new_leaves: ShardLeaf) -> "ShardTree":
        """Return a copy with shards added to old or new racks. No rows move between old shards."""
        generation = max(leaf.generation for leaf in self.leaves) + 1
        added = (leaf._replace(generation=generation) for leaf in new_leaves)
        return replace(self, leaves=(*self.leaves, *added))

    def reweighted(self, weights: dict[int, float]) -> "ShardTree":
        """Return a copy with the given shard weights updated. A weight of 0 drains a shard."""
        if unknown_shards := weights.keys() - {leaf.shard for leaf in self.leaves}:
            raise ValueError(f"The tree has no shard {min(unknown_shards)}")
        leaves = (
            leaf._replace(weight=weights.get(leaf.shard, leaf.weight))
            for leaf in self.leaves
        )
        return replace(self, leaves=tuple(leaves))

    def leaf_of(self, id_col: str = "doc_id") -> Column:
        """Return an id's placement as a ``LEVELS`` struct, scoring only children along its path."""
        key, node, parents = col(id_col).cast("bigint"), lit(0), [()]
        for depth in range(1, len(LEVELS) + 1):
            weights = self._subtree_weights(depth)
            children = {parent: [] for parent in parents}
            for node_index, (path, weight) in enumerate(weights.items()):
                seed = xxhash.xxh64_intdigest(json.dumps(path).encode(), self.seed) >> 1
                children[path[:-1]].append(
                    {"node": node_index, "seed": seed, "weight": weight}
                )
            node = _select_weighted_child(
                get(_nested_literal(list(children.values()), _CHILDREN_TYPE), node), key
            )
            parents = list(weights)
        leaves = [
            dict(zip(LEVELS, (region, rack, shard)))
            for (_, region), rack, shard in parents
        ]
        return get(_nested_literal(leaves, _LEAVES_TYPE), node)

    def place(self, documents: DataFrame) -> DataFrame:
        """Add ``region``, ``rack`` and ``shard`` to every row, without a shuffle.

        Placement ignores the text, so null, empty, long and duplicate texts are distributed like
        any other. Rows with the same id share a shard, as do all rows with a null id. Score ties
        go to the child that sorts first. Existing output columns are overwritten.
        """
        level_cols = {level: col("region")[level] for level in LEVELS}
        return documents.withColumn("region", self.leaf_of()).withColumns(level_cols)

    def moves(self, documents: DataFrame, new_tree: "ShardTree") -> DataFrame:
        """Return ``doc_id``, ``source`` and ``target`` for the rows that ``new_tree`` reassigns.

        ``crosses`` is the highest level at which the placements differ, indicating the move's cost.
        """
        placements = documents.select(
            "doc_id", self.leaf_of().alias("source"), new_tree.leaf_of().alias("target")
        )
        cases = " ".join(
            f"WHEN source.{name} != target.{name} THEN '{name}'" for name in LEVELS
        )
        return placements.withColumn("crosses", expr(f"CASE {cases} END")).filter(
            "source != target"
        )

    def _subtree_weights(self, depth: int) -> dict[tuple, float]:
        """Return the nonzero total weights of the subtrees at ``depth``, sorted by path."""
        leaf_weights = defaultdict(list)
        for leaf in self.leaves:
            if leaf.weight:
                leaf_weights[leaf.path[:depth]].append(leaf.weight)
        return {path: math.fsum(leaf_weights[path]) for path in sorted(leaf_weights)}


def with_slots(sharded_df: DataFrame) -> DataFrame:
    """Add ``slot``, a contiguous zero-based row index within each shard, ordered by id hash.

    Ties are broken by a hash of the other atomic columns, and duplicate rows get adjacent slots,
    so the result is independent of input order and partitioning. A shard need not fit in one
    partition: tasks number equally sized ranges, which may even split duplicates of one row, and
    each range is offset by the sizes of the preceding ranges. An existing ``slot`` is overwritten.
    """
    sharded_df, spark = sharded_df.drop("slot"), sharded_df.sparkSession
    atomic_cols = [
        field.name
        for field in sharded_df.schema
        if isinstance(field.dataType, AtomicType)
    ]
    sort_keys = {
        "shard": col("row.shard"),
        "draw": xxhash64(col("row.doc_id").cast("bigint")),
        "content": xxhash64(*(col("row")[name] for name in atomic_cols)),
        "copy": monotonically_increasing_id(),
    }
    index_cols = {"run": spark_partition_id(), "number": monotonically_increasing_id()}
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with scratch_tables(spark) as materialize:
        # Materialize both sets of generated ids immediately so that task retries cannot change them.
        df = materialize(
            sharded_df.select(struct("*").alias("row")).withColumns(sort_keys)
        )
        df = df.repartitionByRange(n_partitions, *sort_keys).sortWithinPartitions(
            *sort_keys
        )
        df = stored(df.select("shard", "row").withColumns(index_cols))
    run_stats = df.groupBy("shard", "run").agg(
        expr("count(*) AS n"), expr("max(number) AS last")
    )
    running_count = F.sum("n").over(Window.partitionBy("shard").orderBy("run"))
    # Safe to broadcast: there are fewer runs than partitions and shards combined.
    offsets = broadcast(
        run_stats.select(
            "shard", "run", (running_count - 1 - col("last")).alias("shift")
        )
    )
    return df.join(offsets, ["shard", "run"]).selectExpr(
        "row.*", "number + shift AS slot"
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> DataFrame:
    """Publish sharded documents as ``shards/region=…/rack=…/shard=…``, with a ``manifest``.

    Large shards are written by multiple tasks. The returned manifest is computed from the written
    files and has ``n_rows``, ``n_bytes`` of text and an id ``checksum`` for each non-empty shard.
    """
    with publish(sharded_df.sparkSession, output_dir) as results:
        results.write_table("shards", sharded_df, divide_by=LEVELS)
        manifest = (
            results.read_table("shards", sharded_df.schema)
            .groupBy(*LEVELS)
            .agg(
                count("*").alias("n_rows"),
                F.sum(octet_length(clean_text())).alias("n_bytes"),
                bit_xor(xxhash64("doc_id")).alias("checksum"),
            )
        )
        results.write_table("manifest", manifest)
    return results.read_table("manifest", manifest.schema)


def _select_weighted_child(children: Column, key: Column) -> Column:
    """Select a child with probability proportional to its weight, by lowest exponential score."""

    def score_child(child: Column) -> Column:
        bits = shiftrightunsigned(xxhash64(child["seed"], key), 64 - _RANDOM_BITS)
        score = -log((bits + 1) / 2.0**_RANDOM_BITS) / child["weight"]
        return struct(score.alias("time"), child["node"].alias("node"))

    return array_min(transform(children, score_child))["node"]


def _nested_literal(value: list, data_type: str) -> Column:
    """Build a nested literal from JSON, which Spark parses once during query planning."""
    return from_json(lit(json.dumps(value)), data_type)
