import math
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterloom.llm.quality import QualityModel, measure
from tests.builders import collect_column, make_df, collect_tuples
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, WORDS, make_documents_df, generate_text

BASE_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def fit_and_score(spark, texts, n_trusted, **options):
    docs_df = make_documents_df(spark, texts)
    return QualityModel.fit(
        docs_df, docs_df.filter(f"doc_id < {n_trusted}"), **options
    ).judge(docs_df)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from([*"\n\r \xa0é#", "a ", "a a a "])).map("".join),
        min_size=1,
    )
)
def test_quality_metrics_match_brute_force(texts):
    metrics = measure(pa.array(texts))
    assert list(zip(*(metrics[name] for name in BASE_COLUMNS))) == list(
        map(brute_force.base_measures, texts)
    )


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    texts = ["a b a", "c c a", "b"]
    n_buckets = 1 << 16
    ngrams_by_doc = [
        [*text.split(), *brute_force.sliding_windows(text.split(), 2)] for text in texts
    ]
    raw_counts = Counter(sum(ngrams_by_doc, []))
    target_counts = Counter(ngrams_by_doc[0])

    def compute_log_ratio(ngram):
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + n_buckets)
        target_prob = (target_counts[ngram] + n_buckets * raw_prob) / (
            target_counts.total() + n_buckets
        )
        return math.log(target_prob / raw_prob)

    scores = collect_column(
        fit_and_score(spark, texts, 1, n_buckets=n_buckets), "log_ratio", ["doc_id"]
    )
    assert scores == pytest.approx(
        [sum(map(compute_log_ratio, ngrams)) / len(ngrams) for ngrams in ngrams_by_doc]
    )


def test_keeps_held_out_prose_of_any_length_and_rejects_low_quality_text(spark):
    clean_texts = [generate_text(n, 300) for n in range(300)] + [
        generate_text(300, 40),
        generate_text(301, 30_000),
    ]
    # Synthetic low-quality text: navigation menus and all-caps exclamations.
    low_quality_texts = [
        generate_text(n, 200).replace(" ", " | ") for n in range(400, 420)
    ]
    low_quality_texts += [
        generate_text(n, 200).upper().replace(" ", "!! ") for n in range(420, 440)
    ]
    kept_flags = collect_column(
        fit_and_score(spark, clean_texts + low_quality_texts, 200), "kept", ["doc_id"]
    )
    assert kept_flags == [True] * len(clean_texts) + [False] * len(low_quality_texts)


def test_base_rules_at_boundary_values(spark):
    repeated_ngram = "a b c d e a b c d e "
    texts = [" ".join(WORDS[:9]), " ".join(WORDS[:10])]
    texts += [
        repeated_ngram + " ".join(WORDS[:39]),
        repeated_ngram + " ".join(WORDS[:40]),
    ]
    assert collect_column(fit_and_score(spark, texts, 0), "kept", ["doc_id"]) == [
        False,
        True,
        False,
        True,
    ]


def test_score_threshold_is_inclusive(spark):
    docs_df = make_documents_df(spark, [generate_text(1, 20)])
    neutral_model = QualityModel.fit(docs_df, make_documents_df(spark, []))
    assert collect_tuples(
        neutral_model.judge(docs_df, threshold=0), "log_ratio", "kept"
    ) == [(0, True)]


def test_handles_edge_cases_duplicate_rows_and_conflicting_columns(spark, tiny_chunks):
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, "one"), (None, "no id")]
    docs_df = make_df(spark, "doc_id bigint, text string", rows).selectExpr(
        "*", "1 AS kept", "2 AS label"
    )
    scored_rows = QualityModel.fit(docs_df, docs_df).judge(docs_df).collect()
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        assert tuple(row[name] for name in BASE_COLUMNS) == brute_force.base_measures(
            row.text
        )
        assert row.kept == (row.n_words >= 10)


def test_empty_input_returns_no_rows(spark):
    assert fit_and_score(spark, [], 0).collect() == []
