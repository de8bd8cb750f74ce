"""Tests for spelling variant grouping. All words and misspellings are synthetic."""

import random
import re
from collections import Counter
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from meterloom.llm.edit_filters import EditFilters, FilterLayout, FlattenedWords
from meterloom.llm.spelling import SpellingGrouper, extract_words
from tests.builders import make_df, collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df


def is_one_edit_apart(word, other):
    shorter, longer = sorted([word, other], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(word, other)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def brute_force_groups(counts):
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    parents = {}
    for word, candidates in neighbors.items():
        best = min(candidates, key=lambda other: (-counts[other], other), default=None)
        parents[word] = best if best and counts[best] >= 10 * counts[word] else None

    def find_root(word):
        return find_root(parents[word]) if parents[word] else word

    return [
        (
            word,
            parents[word],
            find_root(word),
            counts[word],
            len(neighbors[word]),
            counts.get(parents[word]),
        )
        for word in sorted(counts)
    ]


def make_occurrences_df(spark, counts):
    counts_df = make_df(spark, "word string, n int", counts.items()).repartition(3)
    return counts_df.selectExpr("explode(array_repeat(word, n)) AS word")


def filters_of(words, bits_per_letter=3):
    flattened = FlattenedWords(pa.array(words))
    layout = FilterLayout.for_words(Counter(map(len, words)), bits_per_letter)
    blocks = np.zeros(layout.bounds[-1], np.uint64)
    filter_ids, _ = layout.filters_of(flattened.lengths)
    np.bitwise_or.at(blocks, *layout.locate(flattened.hashes, filter_ids))
    alphabet = [ord(letter) for letter, _ in Counter("".join(words)).most_common()]
    return flattened, EditFilters(layout, 0, blocks, np.array(alphabet))


@pytest.fixture(scope="module")
def crowded_counts():
    """Return counts of short words over a small alphabet, giving many neighbors and chains."""
    rng = random.Random(3)
    words = {
        "".join(rng.choices("aabé😀\uffee", k=rng.randint(3, 6))) for _ in range(500)
    }
    return {
        word: rng.choice([2, 2, 2, 3, 19, 20, 30, 200, 2000]) for word in sorted(words)
    }


@pytest.mark.parametrize(
    "settings",
    [{}, {"bits_per_letter": 0.01}, {"filter_bytes": 200}],
    ids=["usual", "nearly every edit passes", "several passes"],
)
def test_groups_match_brute_force(spark, crowded_counts, settings):
    grouper = SpellingGrouper(min_letters=3, **settings)
    expected = brute_force_groups(crowded_counts)
    assert (
        collect_tuples(grouper.group(make_occurrences_df(spark, crowded_counts)))
        == expected
    )
    assert any(parent not in (None, root) for _, parent, root, *_ in expected)


def test_handles_ties_thresholds_and_chains(spark, everything_is_hot):
    counts = {"katomirens": 200, "katomiren": 20, "katomirez": 20, "katomirx": 3}
    counts |= dict.fromkeys(["atomiren", "katomire", "katomirn", "ktomiren"], 2)
    rare_or_short = {"katomiran": 1, "katomi": 5000}
    assert collect_tuples(
        SpellingGrouper().group(make_occurrences_df(spark, counts | rare_or_short))
    ) == [
        ("atomiren", "katomiren", "katomirens", 2, 2, 20),
        ("katomire", "katomiren", "katomirens", 2, 4, 20),
        ("katomiren", "katomirens", "katomirens", 20, 6, 200),
        ("katomirens", None, "katomirens", 200, 1, None),
        ("katomirez", None, "katomirez", 20, 2, None),
        ("katomirn", "katomiren", "katomirens", 2, 3, 20),
        ("katomirx", None, "katomirx", 3, 2, None),
        ("ktomiren", "katomiren", "katomirens", 2, 2, 20),
    ]


def test_edit_filters_have_low_false_positive_rate():
    rng = random.Random(1)
    words = ["".join(rng.choices(ascii_lowercase, k=9 + n % 3)) for n in range(20_000)]
    flattened, filters = filters_of(words)
    n_passed = sum(len(letters) for letters, _ in filters.passing_edits(flattened))
    n_candidates = 13 * len(flattened.letters)
    assert n_passed < n_candidates / 500


def test_long_word_materializes_edits_only_for_true_neighbors(spark):
    long_word = "".join(random.Random(2).choices("abcdefgh", k=100_000)) + "z" * 50_000
    words = [long_word, long_word[:-1], f"q{long_word[1:]}"]
    flattened, filters = filters_of(words)
    assert sum(len(letters) for letters, _ in filters.passing_edits(flattened)) == 2
    grouped_df = SpellingGrouper().group(
        extract_words(make_documents_df(spark, words * 2), 7)
    )
    assert dict(collect_tuples(grouped_df, "word", "n_near")) == dict(
        zip(words, (2, 1, 1))
    )


def test_handles_edge_case_texts_nulls_duplicates_and_column_collisions(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "ÉCOLE×ÿZ āb SHOUT"), (4, "one")]
    docs_df = make_df(spark, "doc_id bigint, text string", rows).selectExpr(
        "*", "1 AS word", "2 AS run"
    )
    words = (
        word
        for _, text in rows
        for word in re.findall("[A-Za-z\xc0-\xff]{3,}", text or "")
    )
    expected = Counter(word.encode().lower().decode() for word in words)
    words_df = extract_words(docs_df, 3)
    assert (
        dict(collect_tuples(words_df.groupBy("word").count())) == expected
        and "École×ÿz" in expected
    )
    words_df = words_df.union(
        make_df(spark, "doc_id bigint, word string", [(1, None)] * 2)
    )
    grouped_df = SpellingGrouper(min_letters=3).group(
        words_df.selectExpr("*", "9 AS n", "0 AS length")
    )
    assert collect_tuples(grouped_df) == brute_force_groups(
        {w: n for w, n in expected.items() if n > 1}
    )


@pytest.mark.parametrize("texts", [[], [None, "", "short words, singular"]])
def test_returns_no_groups_without_eligible_words(spark, texts):
    assert (
        SpellingGrouper()
        .group(extract_words(make_documents_df(spark, texts), 7))
        .collect()
        == []
    )


def test_rejects_min_ratio_that_allows_cycles():
    with pytest.raises(ValueError):
        SpellingGrouper(min_ratio=1)
