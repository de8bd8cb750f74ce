import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterloom.llm import substrings
from meterloom.llm.substrings import SubstringDedup
from meterloom.llm.suffix_tree import Subtree, TokenWindows, min_doc_id_per_window
from tests.builders import make_df, collect_tuples
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORDS,
    make_documents_df,
    mutate_text,
    generate_text,
)


def collect_deduplicated_words(dedup, spark, texts):
    rows = dedup.remove_repeats(make_documents_df(spark, texts)).collect()
    for row in rows:
        assert row.n_removed == sum(end - start for start, end in row.repeats)
        assert row.n_words - row.n_removed == len(brute_force.words_of(row.kept_text))
    return {row.doc_id: brute_force.words_of(row.kept_text) for row in rows}


def test_subtree_builds_expected_internal_nodes():
    tree = Subtree.build(np.array(list(b"banana"), np.int32), np.arange(6), max_depth=6)
    assert sorted(tree.branch_depths) == [0, 0, 0, 1, 2, 3]
    banana, anana, nana, ana, na, a = tree.nodes(np.arange(6), depth=2)
    assert (anana, nana) == (ana, na) and len({banana, anana, nana, a}) == 4


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text("ab", max_size=30), min_size=1, max_size=6), st.integers(1, 9))
def test_min_doc_id_per_window_matches_brute_force(texts, window_size):
    windows = TokenWindows(pa.array(map(" ".join, texts)), window_size)
    first_doc_ids = {}
    assert min_doc_id_per_window(windows, np.arange(len(texts))).tolist() == [
        first_doc_ids.setdefault(window, doc_id)
        for doc_id, text in enumerate(texts)
        for window in brute_force.sliding_windows(list(text), window_size)
    ]


def make_mixed_texts():
    passage = generate_text(1, 70)
    base = generate_text(2, 300)
    return [
        *(
            f"{generate_text(seed, seed % 60)}\n{passage} {generate_text(-seed, 9)}"
            for seed in range(100, 140)
        ),
        *(mutate_text(base, seed, seed % 4) for seed in range(20)),
        *(
            f"{generate_text(seed, 40)} {generate_text(3, 40)} {generate_text(seed + 50, 40)}"
            for seed in range(200, 220)
        ),
        *("la " * n for n in (49, 50, 900, 51, 900)),
        *(
            "tick tock " * 200,
            "tock tick " * 30,
            f"{generate_text(4, 60)} {generate_text(4, 60)}",
        ),
        *(generate_text(5, 30_000), generate_text(5, 30_000)[-900:]),
        *EDGE_CASE_TEXTS,
    ]


@pytest.mark.parametrize("window_words", [50, 4, 1])
def test_deduplication_matches_brute_force(spark, window_words):
    texts = dict(enumerate(make_mixed_texts(), start=-5))
    actual = collect_deduplicated_words(SubstringDedup(window_words), spark, texts)
    assert actual == brute_force.remove_duplicate_windows(texts, window_words)


def test_longer_prefixes_limit_group_size_without_changing_results(
    spark, everything_is_hot, tiny_chunks, monkeypatch
):
    original_map_groups = substrings.map_whole_groups
    max_group_sizes = []

    def record_max_group_size(df, *args):
        sizes_df = (
            df.selectExpr("prefix", "end - start AS n").groupBy("prefix").sum("n")
        )
        max_group_sizes.append(max(n for _, n in sizes_df.collect()))
        return original_map_groups(df, *args)

    monkeypatch.setattr(substrings, "map_whole_groups", record_max_group_size)
    texts = dict(enumerate(reversed(make_mixed_texts())))
    actual = collect_deduplicated_words(SubstringDedup(group_words=300), spark, texts)
    assert actual == brute_force.remove_duplicate_windows(texts, 50)
    # Only the first text of 900 identical words cannot be split into smaller groups.
    assert max_group_sizes[0] < 1300


def test_removes_50_word_duplicate_and_keeps_49_word_duplicate(spark):
    at_threshold = " ".join(WORDS[:50])
    below_threshold = " ".join(WORDS[100:149])
    texts = [
        f"{at_threshold} x {below_threshold}",
        f" keep\tthis\n{at_threshold}\n\nand {below_threshold}\n",
    ]
    deduped_df = SubstringDedup().remove_repeats(make_documents_df(spark, texts))
    assert collect_tuples(deduped_df, "doc_id", "repeats", "kept_text") == [
        (0, [], texts[0]),
        (1, [(2, 52)], f" keep\tthis\nand {below_threshold}\n"),
    ]


def test_handles_null_ids_duplicate_ids_and_column_collisions(spark):
    rows = [
        (None, "a b c"),
        (1, "a b c"),
        (1, "a b c"),
        (2, "a b d"),
        (2, "e f a b"),
        (3, None),
    ]
    docs_df = make_df(spark, "doc_id bigint, text string", rows)
    docs_df = docs_df.selectExpr(
        "*", "'x' AS repeats", "7 AS version", "8 AS spans", "9 AS row"
    )
    deduped_df = SubstringDedup(window_words=2).remove_repeats(docs_df)
    assert set(collect_tuples(deduped_df, "version", "spans", "row")) == {(7, 8, 9)}
    assert collect_tuples(deduped_df, "doc_id", "kept_text") == [
        *rows[:3],
        (2, "d"),
        (2, "e f "),
        (3, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert SubstringDedup().remove_repeats(make_documents_df(spark, [])).count() == 0
