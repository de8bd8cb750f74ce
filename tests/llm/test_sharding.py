import json
import math
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import col, xxhash64

from meterloom.llm.sharding import (
    LEVELS,
    ShardLeaf,
    ShardTree,
    with_slots,
    write_shards,
)
from tests.builders import make_df, collect_tuples
from tests.compare import physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df

BALANCED_TREE = ShardTree.regular(2, 4, 5)
UNBALANCED_TREE = ShardTree(
    (
        ShardLeaf("north", "a", 0, 1),
        ShardLeaf("north", "a", 1, 3),
        ShardLeaf("north", "b", 2, 2),
        ShardLeaf("north", "b", 3, 0),
        ShardLeaf("south", "a", 4, 0.5),
        ShardLeaf("west", "a", 5, 0),
    )
).grown(ShardLeaf("south", "a", 6, 1.5), ShardLeaf("east", "a", 7, 2))


def ids(spark, n_rows):
    return spark.range(n_rows).toDF("doc_id")


def reference_route(tree, doc_id):
    """Route one id from root to leaf with weighted rendezvous hashing, in plain Python."""

    def compute_score(path):
        hash_value = 42
        for key in (xxhash.xxh64_intdigest(json.dumps(path).encode()) >> 1, doc_id):
            hash_value = xxhash.xxh64_intdigest(
                key.to_bytes(8, "little", signed=True), hash_value
            )
        weight = sum(leaf.weight for leaf in leaves if leaf.path[: len(path)] == path)
        return -math.log(((hash_value >> 11) + 1) / 2**53) / weight

    leaves = [leaf for leaf in tree.leaves if leaf.weight]
    for depth in (1, 2, 3):
        selected_path = min(
            sorted({leaf.path[:depth] for leaf in leaves}), key=compute_score
        )
        leaves = [leaf for leaf in leaves if leaf.path[:depth] == selected_path]
    return leaves[0][:3]


@pytest.mark.parametrize("tree", [BALANCED_TREE, UNBALANCED_TREE])
def test_shard_assignment_matches_reference_without_shuffle(spark, tree):
    doc_ids = [*range(-200, 200), 2**63 - 1]
    sharded_df = tree.place(make_df(spark, "doc_id bigint", zip(doc_ids)))
    assert collect_tuples(sharded_df) == [
        (doc_id, *reference_route(tree, doc_id)) for doc_id in doc_ids
    ]
    assert "Exchange" not in physical_plan(tree.place(ids(spark, 5)))


@pytest.mark.parametrize("tree", [BALANCED_TREE, UNBALANCED_TREE])
def test_shard_sizes_are_proportional_to_weights(spark, tree):
    counts = dict(
        collect_tuples(tree.place(ids(spark, 60_000)).groupBy("shard").count())
    )
    for leaf in tree.leaves:
        expected = 60_000 * leaf.weight / sum(other.weight for other in tree.leaves)
        assert abs(counts.get(leaf.shard, 0) - expected) <= 4 * math.sqrt(expected)


@pytest.mark.parametrize(
    "place", [("region-0", "rack-1"), ("region-1", "new"), ("new", "new")]
)
def test_adding_shard_moves_proportional_share_only_to_new_shard(spark, place):
    tree = BALANCED_TREE
    for shard in (40, 41):
        expanded_tree = tree.grown(ShardLeaf(*place, shard))
        [(target, n_moved)] = collect_tuples(
            tree.moves(ids(spark, 20_000), expanded_tree)
            .groupBy("target.shard")
            .count()
        )
        assert target == shard and n_moved == pytest.approx(
            20_000 / (shard + 1), rel=0.2
        )
        tree = expanded_tree


@pytest.mark.parametrize(
    "weight, side", [(0, "source"), (0.5, "source"), (4, "target")]
)
def test_reweighting_moves_rows_only_into_or_out_of_affected_subtrees(
    spark, weight, side
):
    tree = ShardTree.regular(3, 3, 3)
    moves = tree.moves(ids(spark, 9000), tree.reweighted({13: weight})).collect()
    assert {move.crosses for move in moves} == set(LEVELS)
    for move in moves:
        depth = LEVELS.index(move.crosses) + 1
        assert move[side][:depth] == tree.leaves[13][:depth]


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    sharded_df = UNBALANCED_TREE.place(ids(spark, 3000))
    sorted_rows = collect_tuples(
        sharded_df.select("shard", xxhash64("doc_id"), "doc_id")
    )
    next_slot, expected = Counter(), []
    for shard, _, doc_id in sorted_rows:
        expected.append((shard, next_slot[shard], doc_id))
        next_slot[shard] += 1
    for n_partitions in (1, 7):
        slots_df = with_slots(sharded_df.repartition(n_partitions))
        assert collect_tuples(slots_df, "shard", "slot", "doc_id") == expected


def test_duplicate_rows_are_numbered_across_multiple_tasks(spark):
    slots_df = with_slots(
        BALANCED_TREE.place(spark.range(4000).selectExpr("7 AS doc_id", "'a' AS text"))
    )
    assert collect_tuples(slots_df, "slot") == list(zip(range(4000)))
    written_df = spark.read.parquet(*slots_df.inputFiles())
    assert (
        max(n_rows for _, n_rows in collect_tuples(written_df.groupBy("run").count()))
        < 3000
    )


def test_handles_edge_case_texts_null_and_duplicate_ids_and_conflicting_columns(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "long " * 200_000]),
        (None, "a"),
        (None, None),
        (1, "again"),
    ]
    conflicting_columns = (
        "'x' AS shard",
        "0 AS slot",
        "1 AS row",
        "map(1, 2) AS run",
        "2 AS `a.b`",
    )
    docs_df = make_df(spark, "doc_id bigint, text string", rows).selectExpr(
        "*", *conflicting_columns
    )
    slots_df = with_slots(BALANCED_TREE.place(docs_df))
    preserved_columns = ("doc_id", "text", "row", "`a.b`")
    assert collect_tuples(slots_df, *preserved_columns) == collect_tuples(
        docs_df, *preserved_columns
    )
    assert slots_df.select("doc_id", "shard").distinct().count() == len(rows) - 2
    shard_sizes = Counter(shard for (shard,) in collect_tuples(slots_df, "shard"))
    assert collect_tuples(slots_df, "shard", "slot") == [
        (s, n) for s in shard_sizes for n in range(shard_sizes[s])
    ]


def test_written_shards_contain_all_texts_and_match_manifest(spark, tmp_path):
    slots_df = with_slots(
        UNBALANCED_TREE.place(make_documents_df(spark, EDGE_CASE_TEXTS * 5))
    )
    manifest_df = write_shards(slots_df, str(tmp_path))
    assert manifest_df.groupBy().sum("n_rows").first()[0] == 5 * len(EDGE_CASE_TEXTS)
    for entry in manifest_df.collect():
        partition_path = "/".join(f"{level}={entry[level]}" for level in LEVELS)
        written_rows = collect_tuples(
            spark.read.parquet(f"{tmp_path}/current/shards/{partition_path}"),
            "slot",
            "text",
        )
        assert written_rows == collect_tuples(
            slots_df.filter(col("shard") == entry.shard), "slot", "text"
        )
        assert entry.n_bytes == sum(
            len((text or "").encode()) for _, text in written_rows
        )


def test_empty_input_produces_no_slots_or_shards(spark, tmp_path):
    slots_df = with_slots(BALANCED_TREE.place(make_documents_df(spark, [])))
    assert slots_df.collect() == write_shards(slots_df, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "build",
    [
        lambda: ShardTree(()),
        lambda: BALANCED_TREE.reweighted({0: -1}),
        lambda: BALANCED_TREE.reweighted({0: math.nan}),
        lambda: BALANCED_TREE.reweighted({40: 1}),
        lambda: BALANCED_TREE.grown(ShardLeaf("a", "b", 39)),
    ],
)
def test_rejects_invalid_shard_tree(build):
    with pytest.raises(ValueError):
        build()
