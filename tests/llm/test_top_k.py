from math import inf, nan

import numpy as np
import pytest

from meterloom.llm import top_k
from meterloom.llm.top_k import ImpactIndex, Shard, quantize_vector
from tests.builders import make_df, collect_tuples
from tests.compare import physical_plan
from tests.llm import brute_force

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def possible_members(shard, query, k, to_beat=-inf):
    eligible_mask = np.ones((1, len(shard.ids)), bool)
    return np.flatnonzero(
        shard.possible_members(query[None], eligible_mask, k, to_beat)
    )


@pytest.mark.parametrize("spread", [2, 1000, 10**8])
def test_pruning_keeps_all_true_top_k_vectors(spread):
    rng = np.random.default_rng(spread)
    vectors = rng.integers(-spread, spread, (800, 12)) * (rng.random((800, 12)) < 0.7)
    shard = Shard.build(np.arange(800), vectors)
    eligible_mask = np.ones((100, 800), bool)
    for query, candidate_mask in zip(
        vectors, shard.possible_members(vectors[:100], eligible_mask, 5)
    ):
        scores = vectors @ query
        assert candidate_mask[scores >= np.sort(scores)[-5]].all()


def test_large_score_gap_terminates_search_before_low_impact_segments():
    vectors = np.random.default_rng(1).integers(1, 4, (640, 4))
    vectors[:5] = 63
    shard = Shard.build(np.arange(640), vectors)
    # Corrupt the lowest-impact postings so that reading one raises an error.
    shard.postings[np.repeat(shard.impacts, np.diff(shard.bounds)) == 1] = 10**6
    assert possible_members(shard, np.full(4, 9), 5).tolist() == [0, 1, 2, 3, 4]


def test_query_terminates_early_while_rest_of_batch_continues(monkeypatch):
    vectors = np.random.default_rng(4).integers(-3, 4, (640, 8))
    vectors[:5, 0] = 63
    shard = Shard.build(np.arange(640), vectors)
    original_bound = Shard._most_to_gain
    active_query_counts = {}
    assert (np.diff(np.abs(shard.impacts)) <= 0).all()

    def record_active_queries(shard, queries, n_read):
        active_query_counts[n_read] = len(queries)
        return original_bound(shard, queries, n_read)

    monkeypatch.setattr(Shard, "_most_to_gain", record_active_queries)
    queries = np.array([[9] + [0] * 7, [0] + [9] * 7])
    first_query_mask, _ = shard.possible_members(queries, np.ones((2, 640), bool), 5)
    assert np.flatnonzero(first_query_mask).tolist() == [0, 1, 2, 3, 4]
    assert list(active_query_counts.values()) == [2, 1, 1, 1, 1]


@pytest.mark.parametrize("size", [1e150, 1e306])
def test_top_k_is_exact_when_scores_exceed_float64_limits(size):
    vectors = np.random.default_rng(5).integers(-99, 100, (400, 6)) * size
    ids = np.arange(400)
    top_results = [[] for _ in range(8)]
    for shard_ids in np.split(ids, 2):
        top_results = Shard.build(shard_ids, vectors[shard_ids]).improve(
            top_results, ids[:8], vectors[:8], 3
        )
    int_vectors = [list(map(int, vector)) for vector in vectors]
    for query_id, actual in enumerate(top_results):
        scores = [
            sum(a * b for a, b in zip(int_vectors[query_id], vector))
            for vector in int_vectors
        ]
        assert (
            actual
            == sorted((-score, n) for n, score in enumerate(scores) if n != query_id)[
                :3
            ]
        )


def test_search_across_shards_and_blocks_with_ties_matches_brute_force(
    spark, monkeypatch
):
    rng = np.random.default_rng(2)
    vectors = {n: rng.integers(-300, 300, 8).tolist() for n in range(-100, 500)}
    vectors |= dict.fromkeys(range(0, 500, 3), [200] * 8)
    vectors |= {20: [0] * 8, 40: [], 80: [5, -7], 100: [9] * 11}
    vectors_df = make_df(spark, VECTOR_SCHEMA, vectors.items())
    index = ImpactIndex.build(vectors_df, 1500)
    plans = []
    original_stored = top_k.stored
    monkeypatch.setattr(
        top_k,
        "stored",
        lambda df: plans.append(physical_plan(df)) or original_stored(df),
    )
    result_df = index.search(vectors_df.filter("vec_id % 20 = 0"), 10, 100)
    assert collect_tuples(result_df) == brute_force.nearest_neighbors(
        vectors, list(range(-100, 500, 20)), 10
    )
    assert len(plans) == 4
    for plan in plans:
        assert "Join" not in plan and "Exchange" not in plan.partition("MapInArrow")[2]


def test_threshold_from_earlier_shard_prunes_low_scoring_shard():
    vectors = np.random.default_rng(3).integers(1, 60, (640, 4))
    shard = Shard.build(np.arange(640), vectors)
    query = np.full(4, 9)
    assert len(possible_members(shard, query, 5, to_beat=9 * 4 * 130)) == 0
    best_id = (vectors @ query).argmax()
    assert best_id in possible_members(shard, query, 5, vectors[best_id] @ query)


def test_large_finite_vectors_are_scored_exactly(spark):
    embeddings = [
        [1.0, 0.0, 1.0],
        [3e6, 0.0],
        [1e30, 5.0, -1e30],
        [0.5, 1e300],
        [-1e30, 1.0],
    ]
    embeddings_df = make_df(
        spark, "vec_id bigint, vector array<double>", enumerate(embeddings)
    )
    vectors_df = embeddings_df.withColumn("vector", quantize_vector("vector", 1024))
    index = ImpactIndex.build(vectors_df)
    query_df = vectors_df.filter("vec_id = 0")
    expected = [(0, 1, 1, 3_145_728_000_000), (0, 2, 3, 1024 * 512), (0, 3, 2, 0)]
    assert collect_tuples(index.search(query_df, 3)) == expected
    with pytest.raises(Exception, match="does not fit in 64 bits"):
        index.search(query_df, 4)


def test_handles_invalid_rows_duplicates_and_fewer_than_k_candidates(spark):
    rows = [
        (0, [1.0, -0.0001]),
        (1, [0.5, 0.5]),
        (1, [0.5, 0.5]),
        (2, [-1.0, 0.0]),
        (None, [1.0]),
    ]
    rows += list(
        enumerate([None, [None, 1.0], [nan, 1.0], [-inf, 1.0], [inf, 1.0]], start=3)
    )
    embeddings_df = make_df(
        spark, "vec_id bigint, vector array<double>", rows
    ).selectExpr("*", "0 AS part")
    vectors_df = embeddings_df.withColumn("vector", quantize_vector("vector", 1024))
    result_df = ImpactIndex.build(vectors_df).search(
        vectors_df.filter("vec_id NOT IN (1, 2)"), 10
    )
    assert collect_tuples(result_df) == [
        (0, 1, 1, 1024 * 512 - 512),
        (0, 2, 2, -1024 * 1024),
    ]


@pytest.mark.parametrize("indexed", [[], [(0, [1])]])
def test_query_without_candidates_returns_no_rows(spark, indexed):
    index = ImpactIndex.build(make_df(spark, VECTOR_SCHEMA, indexed))
    assert index.search(make_df(spark, VECTOR_SCHEMA, [(0, [1])]), 3).collect() == []
