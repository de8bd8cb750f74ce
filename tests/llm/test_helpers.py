import random
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count, desc, expr

from meterloom.llm.batches import (
    count_buckets,
    group_offsets,
    map_whole_groups,
    with_text_columns,
)
from meterloom.llm.components import connected_components
from meterloom.llm.shuffles import (
    top_n_rows,
    salted_join,
    sample_labels,
    scratch_tables,
)
from meterloom.llm.tokens import TokenCache, SpanHasher, split_fragments, split_words
from tests.builders import make_df, collect_tuples
from tests.compare import assert_same_rows, physical_plan
from tests.llm import brute_force
from tests.llm.corpus import make_documents_df


def unflatten_tokens(tokens):
    flat_tokens = [
        token.decode() for token in tokens.vocabulary.take(tokens.codes).to_pylist()
    ]
    return [
        flat_tokens[start:end] for start, end in zip(tokens.bounds, tokens.bounds[1:])
    ]


@settings(deadline=None)
@given(st.lists(st.text(" \t\n\x0b\x0c\r\x1c\xa0aé😀", max_size=12), max_size=5))
def test_splits_sliced_array_into_words_and_fragments(texts):
    array = pa.array(["before", *texts], pa.string())[1:]
    assert unflatten_tokens(split_words(array)) == list(
        map(brute_force.words_of, texts)
    )
    assert (
        list(map("".join, unflatten_tokens(split_fragments(array, finely=True))))
        == texts
    )


def test_span_hash_depends_on_content_and_order_but_not_position():
    hashes = SpanHasher(split_words(pa.array(["a b x a b a"])).hashes())(
        np.arange(5), 2
    )
    assert hashes[0] == hashes[3] and len(set(hashes)) == 4


def test_token_cache_reuses_results_and_keeps_oldest_entries():
    cache_misses = []
    cache = TokenCache(
        lambda tokens: cache_misses.extend(tokens) or map(len, tokens), capacity=2
    )
    for tokens in ([b"a", b"bb"], [b"bb", b"ccc"], [b"a", b"ccc"]):
        assert cache.look_up(pa.array(tokens)) == list(map(len, tokens))
    assert cache_misses == ["a", "bb", "ccc", "ccc"]


def test_token_cache_does_not_store_long_tokens():
    cache_misses = []
    cache = TokenCache(lambda tokens: cache_misses.extend(tokens) or map(len, tokens))
    for _ in range(2):
        assert cache.look_up(pa.array([b"a" * 500])) == [500]
    assert len(cache_misses) == 2


def test_text_udf_runs_once_and_receives_valid_utf8(spark):
    # The 0xFF byte is deliberately invalid UTF-8.
    df = spark.sql("SELECT string(X'61FF') AS text, map(1, 2) AS `odd.name`, 0 AS SEEN")
    result_df = with_text_columns(
        df, lambda texts: {"seen": texts}, "seen string"
    ).filter("seen != ''")
    assert tuple(result_df.drop("text").first()) == ({1: 2}, "a�")
    assert physical_plan(result_df).count("ArrowEvalPython") == 1


def test_groups_are_not_split_across_chunks(spark, tiny_chunks):
    def count_group_rows(chunk):
        offsets = group_offsets(chunk, ["key"])
        return {"key": chunk["key"].take(offsets[:-1]), "count": np.diff(offsets)}

    df = spark.range(900).selectExpr(
        "bigint(sqrt(id)) AS key", "repeat('x', 100) AS text"
    )
    counts_df = map_whole_groups(
        df, ["key"], count_group_rows, "key bigint, count bigint"
    )
    assert_same_rows(counts_df, df.groupBy("key").count())


def test_bucket_counts_are_summed_across_tasks(spark):
    df = spark.range(0, 70_000, numPartitions=5).selectExpr(
        "least(id, 39999) AS id", "'' AS text"
    )
    counts = count_buckets(df, lambda chunk: chunk["id"].to_numpy(), 40_000)
    assert counts.tolist() == [1] * 39_999 + [30_001]


def test_salted_join_on_skewed_key_matches_plain_join(spark, everything_is_hot):
    df = spark.range(300).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    summary_df = df.filter("key < 200").groupBy("key").agg(count("*").alias("n_rows"))
    joined_df = salted_join(df, summary_df, "key", "id")
    assert "salt" in physical_plan(joined_df)
    assert_same_rows(joined_df, df.join(summary_df, "key"))


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as materialize:
        file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert file.exists()
    assert not file.parents[1].exists() and file.parents[2].exists()


def test_top_n_rows_matches_global_sort(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 16)
    try:
        top_rows = top_n_rows(
            spark.range(500), 3, expr("id % 100"), desc("id")
        ).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    assert top_rows == [(400,), (300,), (200,)]


def test_label_sample_respects_limit_and_excludes_unknown_documents(spark):
    labels_df = make_df(
        spark, "doc_id bigint, grade int", [(0, 0), (0, 2), (1, None), (2, 1), (9, 1)]
    )
    docs_df = make_documents_df(spark, "abc")
    assert collect_tuples(sample_labels(docs_df, labels_df, "grade", 9)) == [
        (0, 2),
        (2, 1),
    ]
    assert sample_labels(docs_df, labels_df, "grade", 1).count() == 1


def test_connected_components_of_shuffled_chain_and_star_graphs(
    spark, everything_is_hot
):
    chain = random.Random(1).sample(range(-5, 20), 25)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    edges += [(130, leaf) for leaf in range(100, 130)]
    with scratch_tables(spark) as materialize:
        components = collect_tuples(
            connected_components(
                make_df(spark, "node bigint, other bigint", edges), materialize
            )
        )
    assert components == [(n, -5) for n in range(-4, 20)] + [
        (n, 100) for n in range(101, 131)
    ]
