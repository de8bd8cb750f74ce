from math import inf, nan

import numpy as np
import pytest

from meterloom.llm import jobs
from meterloom.llm.model_files import load_model, save_model
from meterloom.llm.shuffles import stored
from meterloom.llm.whitening import (
    VectorGroups,
    Whitening,
    max_covariance_error,
    whiten,
)
from tests.builders import make_df, collect_tuples
from tests.llm.corpus import write_corpus

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def make_embeddings_df(spark, vectors):
    return make_df(
        spark, EMBEDDING_SCHEMA, enumerate(np.asarray(vectors).tolist())
    ).repartition(3)


def make_correlated_vectors(n_rows, seed=0):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(n_rows, 6)) @ rng.normal(size=(6, 6))


def reference_whitening(vectors, fit_vectors):
    """Whiten vectors using an SVD of all training rows, without forming a covariance matrix."""
    mean = fit_vectors.mean(axis=0)
    _, singular_values, components = np.linalg.svd(
        fit_vectors - mean, full_matrices=False
    )
    components *= np.sign([[max(component, key=abs)] for component in components])
    variances = singular_values**2 / len(fit_vectors)
    return (vectors - mean) @ components.T / np.sqrt(
        variances
    ), variances / variances.sum()


def collect_whitened_vectors(df):
    return np.array(
        [whitened for _, whitened in collect_tuples(df, "vec_id", "whitened")]
    )


@pytest.mark.parametrize("count_copies", [True, False])
def test_count_copies_controls_duplicate_weighting(
    spark, everything_is_hot, count_copies
):
    distinct = make_correlated_vectors(60)
    vectors = np.repeat(distinct, [100, 7, *[1] * 58], axis=0)
    whitened_df, model = whiten(
        make_embeddings_df(spark, vectors), n_components=4, count_copies=count_copies
    )
    expected, explained = reference_whitening(
        vectors, vectors if count_copies else distinct
    )
    np.testing.assert_allclose(
        collect_whitened_vectors(whitened_df), expected[:, :4], atol=1e-9
    )
    np.testing.assert_allclose(model.explained, explained[:4])
    assert model.weight == (165 if count_copies else 60)


def test_whitens_each_distinct_vector_once_and_measures_covariance_error(spark):
    vectors = np.repeat(make_correlated_vectors(20), [30, *[1] * 19], axis=0)
    groups = VectorGroups.of(make_embeddings_df(spark, vectors), "embedding")
    whitened_df = Whitening.fit(groups).transform(groups)
    assert whitened_df.count() == 20
    assert (
        max_covariance_error(whitened_df, 6)
        < 1e-9
        < 0.5
        < max_covariance_error(whitened_df, 6, False)
    )


def test_large_mean_offset_preserves_precision(spark):
    vectors = np.round(100 * make_correlated_vectors(64))
    whitened_df, _ = whiten(make_embeddings_df(spark, vectors + 2.0**36))
    np.testing.assert_allclose(
        collect_whitened_vectors(whitened_df),
        reference_whitening(vectors, vectors)[0],
        atol=1e-8,
    )


def test_whitens_equal_variance_components_and_drops_zero_variance_components(spark):
    square = [[1, 1, 5, 2], [1, -1, 5, 2], [-1, 1, 5, 2], [-1, -1, 5, 2]]
    whitened = collect_whitened_vectors(
        whiten(make_embeddings_df(spark, np.array(square, float)))[0]
    )
    np.testing.assert_allclose(whitened.T @ whitened / 4, np.eye(2), atol=1e-12)


def test_handles_invalid_short_and_duplicate_vectors_and_column_collisions(spark):
    valid_rows = [
        (0, [2.0, 0.0]),
        (0, [2.0, 0.0]),
        (None, [2.0]),
        (1, [-0.0, 0.0]),
        (2, []),
    ]
    invalid_rows = enumerate([None, [None, 1.0], [nan, 1.0], [1.0, -inf, 1.0]], start=3)
    colliding_columns = (
        "'a' AS whitened",
        "1 AS vector",
        "2 AS n_rows",
        "3 AS row",
        "4 AS fingerprint",
    )
    embeddings_df = make_df(
        spark, EMBEDDING_SCHEMA, [*valid_rows, *invalid_rows]
    ).selectExpr("*", *colliding_columns)
    whitened_df, model = whiten(embeddings_df, count_copies=False)
    assert model.weight == 2
    expected = [(None, [1]), (0, [1]), (0, [1]), (1, [-1]), (2, [-1])]
    assert collect_tuples(whitened_df, "vec_id", "whitened") == expected
    assert set(
        collect_tuples(whitened_df, "vector", "n_rows", "row", "fingerprint")
    ) == {(1, 2, 3, 4)}


@pytest.mark.parametrize("vectors", [[], [[]], [[0.1, 0.7]] * 3])
def test_zero_variance_input_returns_empty_vectors(spark, vectors):
    whitened_df, _ = whiten(make_embeddings_df(spark, vectors))
    assert collect_tuples(whitened_df, "whitened") == [([],)] * len(vectors)


def test_saved_model_whitens_new_vectors(spark, tmp_path):
    fit_vectors = make_correlated_vectors(40)
    new_vectors = make_correlated_vectors(5, seed=1)
    save_model(
        spark, whiten(make_embeddings_df(spark, fit_vectors))[1], f"{tmp_path}/model"
    )
    model = load_model(spark, Whitening, f"{tmp_path}/model")
    actual = collect_whitened_vectors(
        model.apply(make_embeddings_df(spark, new_vectors))
    )
    np.testing.assert_allclose(
        actual, reference_whitening(new_vectors, fit_vectors)[0], atol=1e-8
    )
    with pytest.raises(ValueError, match="too many"):
        model.apply(make_embeddings_df(spark, [[0.0] * 7]))


def test_job_fits_on_distinct_quantized_vectors_and_returns_exact_deviations(
    spark, tmp_path
):
    vectors = np.random.default_rng(4).normal(0, np.linspace(0.1, 0.6, 20), (90, 20))
    vectors = np.vstack([vectors, vectors[:30] + 1e-12])
    invalid_vectors = [None, [nan] * 20, [inf] * 20, [None] * 20]
    records = [
        {"vec_id": n, "embedding": v}
        for n, v in enumerate(vectors.tolist() + invalid_vectors)
    ]
    rows = collect_tuples(
        jobs.whitened_embeddings(spark, write_corpus(tmp_path, embeddings=records))
    )

    quantized = np.floor(64 * vectors).astype(int) + 1_000_000
    fit_vectors = np.unique(quantized, axis=0)
    deviations = np.square(90 * quantized - fit_vectors.sum(axis=0)).sum(axis=1)
    expected_rows = [
        (n, k + 1, 90, deviations[n]) for n in range(120) for k in range(16)
    ]
    assert [row[:4] for row in rows] == expected_rows
    whitened, explained, error = np.array([row[4:] for row in rows]).T.reshape(
        3, 120, 16
    )
    expected, variance_ratios = reference_whitening(quantized, fit_vectors)
    np.testing.assert_allclose(whitened, expected[:, :16], atol=1e-8)
    np.testing.assert_allclose(explained, np.tile(variance_ratios[:16], (120, 1)))
    assert len(np.unique(error)) == 1 and error.max() < 1e-9


def test_job_handles_empty_table(spark, tmp_path):
    assert jobs.whitened_embeddings(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("mode", ["CODEGEN_ONLY", "NO_CODEGEN"])
def test_groups_signed_zeros_and_drops_invalid_vectors_with_and_without_codegen(
    spark, mode
):
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.factoryMode", mode)
    session.conf.set("spark.sql.codegen.wholeStage", mode == "CODEGEN_ONLY")
    vectors = [[1.0, 0.0], [1.0, -0.0], [1.0], [], [-0.0]]
    vectors += [None, *([1.0, invalid] for invalid in (None, nan, -nan, inf, -inf))]
    embeddings_df = make_df(
        session, "vec_id bigint, embedding array<double>", enumerate(vectors)
    )
    groups = VectorGroups.of(stored(embeddings_df), "embedding")
    counts_df = groups.distinct.selectExpr("*", "n_rows AS n_copies")
    assert collect_tuples(groups.join_back(counts_df, "vec_id")) == [
        (0, 3),
        (1, 3),
        (2, 3),
        (3, 2),
        (4, 2),
    ]
