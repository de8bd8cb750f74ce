"""Document toxicity scoring with an ordinal regression on word and word-stem features."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, ln, try_divide, xxhash64

from meterloom.llm.arrays import parent_indices, concat_ranges
from meterloom.llm.batches import Columns, clean_text, map_chunks, with_text_columns
from meterloom.llm.ordinal import OrdinalModel, SparseMatrix
from meterloom.llm.shuffles import sample_labels, scratch_tables
from meterloom.llm.tokens import hash_strings, split_terms

# Word prefixes of these lengths are also features, so that inflected forms share a stem.
STEM_LENGTHS = (4, 5, 6)

# Critical value of the G statistic at p = 0.001.
_MIN_CHI_SQUARED = 10.83

# Minimum factor by which a feature must raise the odds of toxicity. In a large sample, common words
# pass the G-test with a negligible effect size and would make the matrix dense.
_MIN_ODDS_RATIO = 3


@dataclass(frozen=True)
class ToxicityModel:
    """An ordinal model and its feature hashes. Grades above 0 are toxic."""

    features: np.ndarray
    regression: OrdinalModel

    def score(self, documents: DataFrame, cutoff: float = 0.5) -> DataFrame:
        """Add ``severity``, ``grade_probabilities``, ``toxic_probability`` and ``is_toxic``.

        ``severity`` is the expected grade. A text is toxic if ``toxic_probability`` is strictly
        above ``cutoff``. Texts without words get the lowest grade with probability 1. Rows are
        scored independently, so ids may be null or duplicated. Existing columns with these names
        are overwritten.
        """
        grades = self.regression.grades

        def score_batch(texts: pa.Array) -> Columns:
            matrix, _, n_words = _vectorise(texts, self.features)
            probabilities = self.regression.probabilities(matrix)
            probabilities[n_words == 0] = grades == grades[0]
            toxic_probability = probabilities[:, grades > 0].sum(axis=1)
            return {
                "severity": (probabilities * grades).sum(axis=1),
                "grade_probabilities": probabilities.tolist(),
                "toxic_probability": toxic_probability,
                "is_toxic": toxic_probability > cutoff,
            }

        schema = "grade_probabilities array<double>, toxic_probability double, is_toxic boolean"
        return with_text_columns(documents, score_batch, f"severity double, {schema}")


@dataclass(frozen=True)
class ToxicityTrainer:
    """Fits a ``ToxicityModel`` on the full text of at most ``max_examples`` labelled documents.

    Feature selection runs in Spark over all words and stems in the sample, and only the counts of
    features predictive of toxicity are collected. ``l1`` and ``l2`` are regularization strengths.
    """

    max_examples: int = 40_000
    l1: float = 0.5
    l2: float = 0.02

    def fit(
        self,
        documents: DataFrame,
        labels: DataFrame,
        column: str,
        n_toxic_grades: int = 1,
    ) -> ToxicityModel:
        """Fit a model to the grades in ``labels[column]``, where 0 is non-toxic and higher is worse.

        Binary labels do not order the toxic texts. With ``n_toxic_grades`` above 1, an initial fit
        ranks those texts by linear score and bins them into that many equal-sized grades. Null
        labels are ignored, and duplicate texts count once with their highest grade. Without any
        labelled text, the model classifies nothing as toxic.
        """
        sample = sample_labels(documents, labels, column, self.max_examples)
        labelled = documents.select("doc_id", clean_text()).join(sample, "doc_id")
        with scratch_tables(documents.sparkSession) as materialize:
            examples = materialize(
                labelled.groupBy("text").agg(F.max("label").alias("label"))
            )
            features = self._select_features(examples)
            matrix, grades = self._collect(examples, features)
        if not len(grades):
            return ToxicityModel(
                features, OrdinalModel(np.array([0]), np.empty(0), np.empty(0))
            )
        regression = OrdinalModel.fit(matrix, grades, self.l1, self.l2)
        if n_toxic_grades > 1 and (is_toxic := grades > 0).any():
            scores = matrix.times(regression.weights)
            bin_edges = np.quantile(
                scores[is_toxic], np.arange(1, n_toxic_grades) / n_toxic_grades
            )
            grades = is_toxic * (1 + np.searchsorted(bin_edges, scores))
            regression = OrdinalModel.fit(matrix, grades, self.l1, self.l2)
        return ToxicityModel(features, regression)

    def _select_features(self, examples: DataFrame) -> np.ndarray:
        """Select the features that are overrepresented in toxic texts, using a G-test."""

        def count_document_frequencies(chunk: pa.RecordBatch) -> Columns:
            matrix, features, _ = _vectorise(chunk["text"])
            is_toxic = (chunk["label"].to_numpy() > 0)[matrix.rows]
            return {
                "feature": features,
                "n_toxic": np.bincount(
                    matrix.columns[is_toxic], minlength=len(features)
                ),
                "n_other": np.bincount(
                    matrix.columns[~is_toxic], minlength=len(features)
                ),
            }

        def g_test_term(name: str, prior: float) -> Column:
            expected = (col("n_toxic") + col("n_other")) * prior
            return coalesce(2 * col(name) * ln(try_divide(name, expected)), lit(0))

        prior = examples.selectExpr("ifnull(avg(int(label > 0)), 0)").first()[0]
        counts = map_chunks(
            examples,
            count_document_frequencies,
            "feature long, n_toxic long, n_other long",
        )
        totals = (
            counts.groupBy("feature").sum("n_toxic", "n_other").toDF(*counts.columns)
        )
        g_statistic = g_test_term("n_toxic", prior) + g_test_term("n_other", 1 - prior)
        raises_odds = (
            col("n_toxic") * (1 - prior) >= col("n_other") * prior * _MIN_ODDS_RATIO
        )
        selected = totals.filter(raises_odds & (g_statistic >= _MIN_CHI_SQUARED))
        return np.sort(selected.select("feature").toArrow()["feature"].to_numpy())

    def _collect(
        self, examples: DataFrame, features: np.ndarray
    ) -> tuple[SparseMatrix, np.ndarray]:
        def vectorise_batch(texts: pa.Array) -> Columns:
            matrix, _, _ = _vectorise(texts, features)
            offsets = np.searchsorted(matrix.rows, np.arange(1, len(texts)))
            indices = np.split(matrix.columns, offsets)
            values = np.split(matrix.values, offsets)
            return {"places": indices, "values": values}

        df = with_text_columns(
            examples, vectorise_batch, "places array<int>, values array<float>"
        )
        df = df.select(xxhash64("text").alias("order"), "label", "places", "values")
        table = df.orderBy("order").limit(self.max_examples).toArrow()
        indices = table["places"].combine_chunks()
        values = table["values"].combine_chunks()
        entries = (indices.value_parent_indices(), indices.flatten(), values.flatten())
        matrix = SparseMatrix(
            *(arr.to_numpy() for arr in entries), (len(table), len(features))
        )
        return matrix, table["label"].to_numpy()


def _vectorise(
    texts: pa.Array, features: np.ndarray | None = None
) -> tuple[SparseMatrix, np.ndarray, np.ndarray]:
    """Return the document-term matrix, its feature hashes and the word count of each text.

    Uses ``features`` if given, otherwise all features in the texts. Each value is the square root
    of the feature's count per 100 words, which normalizes for text length.
    """
    terms = split_terms(texts)
    words = pc.utf8_lower(terms.vocabulary.cast(pa.large_string()))
    is_non_alnum = pc.invert(pc.utf8_is_alnum(words))
    stripped = pc.replace_substring_regex(
        words.filter(is_non_alnum), r"[^\pL\pM\pN]", ""
    )
    words = pc.replace_with_mask(words, is_non_alnum, stripped)
    word_lengths = pc.utf8_length(words).to_numpy()

    variants = [hash_strings(words)]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(words, 0, length).dictionary_encode()
        variants.append((hash_strings(stems.dictionary) + 1)[stems.indices.to_numpy()])
    word_idx, variant_idx = np.nonzero(
        word_lengths[:, None] >= np.array([1, *STEM_LENGTHS])
    )
    hashes = pa.array(np.stack(variants)[variant_idx, word_idx].view(np.int64))
    if features is None:
        features = hashes.unique().to_numpy()
    columns = pc.index_in(hashes, pa.array(features)).fill_null(-1).to_numpy()
    word_idx = word_idx[columns >= 0]
    columns = columns[columns >= 0]

    text_idx = parent_indices(terms.bounds)
    bounds = np.searchsorted(word_idx, np.arange(len(words) + 1))
    n_hits = np.diff(bounds)[terms.codes]
    hits = (
        np.repeat(text_idx, n_hits) << 32
        | columns[concat_ranges(bounds[terms.codes], n_hits)]
    )
    entries, counts = np.unique(hits, return_counts=True)
    rows, columns = np.divmod(entries, 1 << 32)
    n_words = np.bincount(text_idx[word_lengths[terms.codes] > 0], minlength=len(texts))
    values = np.sqrt(100 * counts / n_words[rows])
    return (
        SparseMatrix(rows, columns, values, (len(texts), len(features))),
        features,
        n_words,
    )
