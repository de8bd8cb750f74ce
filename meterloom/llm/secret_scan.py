"""Detect and mask credentials by pattern matching, with a random forest to drop false positives."""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    translate,
)

from meterloom.llm.batches import Columns, clean_text, with_text_columns
from meterloom.llm.secret_candidates import (
    FEATURE_NAMES,
    MAX_WORD_LETTERS,
    MIN_WORD_LETTERS,
    Candidate,
    extract_features,
    find_candidates,
)
from meterloom.llm.secret_examples import generate_synthetic_findings
from meterloom.llm.shuffles import top_n_rows, scratch_tables
from meterloom.sources.filesystem import Folder
from meterloom.workspace import checkpoint, get_shared_folder

MASK = "[SECRET]"

# A word is common if it occurs at least twice per million words in the corpus.
MIN_WORD_FREQUENCY = 2e-6

_RESULT_SCHEMA = (
    "n_candidates bigint, n_secrets bigint, "
    "secrets array<struct<start:bigint,end:bigint,kind:string,probability:double>>, "
    "masked_text string"
)

# Bootstrap samples are drawn per partition, so a fixed partition count keeps training reproducible.
_TRAINING_PARTITIONS = 4

_CANDIDATES_PER_BATCH = 4096


def find_common_words(
    documents: DataFrame, min_frequency: float = MIN_WORD_FREQUENCY
) -> frozenset[str]:
    """Return the lowercased words with a relative corpus frequency of at least ``min_frequency``.

    A word is a run of 4 to 12 ASCII letters. The result has at most ``1 / min_frequency`` words.
    """
    matches = regexp_extract_all(
        clean_text(), lit(f"[A-Za-z]{{{MIN_WORD_LETTERS},}}"), 0
    )
    words = documents.select(explode(matches).alias("run"))
    lowercased = translate("run", ascii_uppercase, ascii_lowercase).alias("word")
    counts = (
        words.filter(octet_length("run") <= MAX_WORD_LETTERS)
        .groupBy(lowercased)
        .count()
    )
    with scratch_tables(documents.sparkSession) as materialize:
        counts = materialize(counts)
        n_words = counts.selectExpr("ifnull(sum(count), 0)").first()[0]
        common_words = counts.filter(col("count") >= min_frequency * n_words).select(
            "word"
        )
        return frozenset(common_words.toArrow()["word"].to_pylist())


@dataclass(frozen=True)
class Forest:
    """An MLlib random forest flattened to node arrays, for inference inside the scanning task."""

    roots: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    secret_shares: np.ndarray

    @classmethod
    def from_model(
        cls, spark: SparkSession, model: RandomForestClassificationModel
    ) -> "Forest":
        with Folder(spark, get_shared_folder(spark)).scratch("forest") as temp_dir:
            model.save(f"{temp_dir}/model")
            model_df = spark.read.parquet(f"{temp_dir}/model/data").select(
                "treeID", "nodeData.*"
            )
            nodes = model_df.selectExpr(
                "treeID",
                "id",
                "greatest(split.featureIndex, 0)",
                "ifnull(get(split.leftCategoriesOrThreshold, 0), 0)",
                "if(leftChild < 0, id, leftChild)",
                "if(leftChild < 0, id, rightChild)",
                "impurityStats[1] / (impurityStats[0] + impurityStats[1])",
            ).toArrow()
        nodes = nodes.sort_by([("treeID", "ascending"), ("id", "ascending")])
        tree_ids, node_ids, features, thresholds, left, right, probs = map(
            np.array, nodes.columns
        )
        roots = np.flatnonzero(node_ids == 0)
        return cls(
            roots,
            features,
            thresholds,
            np.stack([left, right]) + roots[tree_ids],
            probs,
        )

    def probabilities(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return each row's secret probability, averaged over the leaves it reaches."""
        results = []
        for batch in np.array_split(
            feature_matrix, len(feature_matrix) // _CANDIDATES_PER_BATCH + 1
        ):
            nodes = None
            next_nodes = np.tile(self.roots, (len(batch), 1))
            while not np.array_equal(nodes, next_nodes):
                nodes = next_nodes
                values = np.take_along_axis(batch, self.features[nodes], axis=1)
                next_nodes = self.children[
                    (values > self.thresholds[nodes]).astype(int), nodes
                ]
            results.append(self.secret_shares[nodes].mean(axis=1))
        return np.concatenate(results)


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets with a common-word list and a forest on ``secret_candidates`` features."""

    dictionary: frozenset[str]
    forest: Forest

    @classmethod
    def for_corpus(
        cls, documents: DataFrame, min_frequency: float = MIN_WORD_FREQUENCY
    ) -> "SecretScanner":
        """Build a dictionary from the corpus and train a scanner on synthetic findings."""
        dictionary = find_common_words(documents, min_frequency)
        return cls.fit(
            generate_synthetic_findings(documents.sparkSession, dictionary), dictionary
        )

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        dictionary: frozenset[str],
        max_findings: int = 100_000,
        n_trees: int = 40,
    ) -> "SecretScanner":
        """Train on at most ``max_findings`` labelled findings, sampled by hash.

        Each finding has ``path``, ``text``, character offsets ``start`` and ``end``, and the label
        ``is_secret``. Findings without a label or valid span are ignored. Both classes must occur.
        """
        training_df = _build_training_set(findings, dictionary, max_findings)
        if training_df.select("label").distinct().count() < 2:
            raise ValueError("The findings must include both secrets and false alarms")
        classifier = RandomForestClassifier(
            numTrees=n_trees,
            maxDepth=10,
            featureSubsetStrategy="0.4",
            maxMemoryInMB=32,
            seed=42,
        )
        return cls(
            dictionary,
            Forest.from_model(findings.sparkSession, classifier.fit(training_df)),
        )

    def scan(
        self, documents: DataFrame, path: str | None = None, threshold: float = 0.5
    ) -> DataFrame:
        """Add ``n_candidates``, ``n_secrets``, ``secrets`` and ``masked_text`` to every row.

        ``path`` names the column holding each text's file path or source (null if unknown).
        Candidates with a probability of at least ``threshold`` are reported as secrets, and
        overlapping secrets are merged. Spans are character offsets; secret values are not copied
        into the added columns. Null and empty texts have no secrets. Rows are processed
        independently, so ids may be null or duplicated. Existing output columns are overwritten.
        """

        def scan_batch(texts: pa.Array, paths: pa.Array) -> Columns:
            texts = texts.to_pylist()
            candidates = [find_candidates(text) for text in texts]
            feature_rows = (
                extract_features(text, candidate, source_path, self.dictionary)
                for text, source_path, row_candidates in zip(
                    texts, paths.to_pylist(), candidates
                )
                for candidate in row_candidates
            )
            features = np.fromiter(feature_rows, np.dtype((float, len(FEATURE_NAMES))))
            probs = iter(self.forest.probabilities(features).tolist())
            secrets = [
                _confirm_secrets(list(zip(row_candidates, probs)), threshold)
                for row_candidates in candidates
            ]
            return {
                "n_candidates": list(map(len, candidates)),
                "n_secrets": list(map(len, secrets)),
                "secrets": secrets,
                "masked_text": list(map(_mask_secrets, texts, secrets)),
            }

        path_col = clean_text(path) if path else lit("")
        return with_text_columns(
            documents, scan_batch, _RESULT_SCHEMA, path_col.alias("path")
        )


def _build_training_set(
    findings: DataFrame, dictionary: frozenset[str], limit: int
) -> DataFrame:
    def extract_batch_features(*columns: pa.Array) -> Columns:
        feature_rows = []
        for text, path, start, end in zip(*(column.to_pylist() for column in columns)):
            kind_by_span = {match[:2]: match.kind for match in find_candidates(text)}
            candidate = Candidate(
                start, end, kind_by_span.get((start, end), "long_string")
            )
            feature_rows.append(
                np.array(extract_features(text, candidate, path, dictionary), float)
            )
        return {"features": feature_rows}

    valid_df = findings.filter("is_secret IS NOT NULL AND 0 <= start AND start < end")
    valid_df = valid_df.filter(col("end") <= length(clean_text()))
    extra_cols = (clean_text("path"), col("start"), col("end"))
    training_df = with_text_columns(
        valid_df, extract_batch_features, "features array<double>", *extra_cols
    ).selectExpr(
        "xxhash64(text, start) AS draw", "features", "double(is_secret) AS label"
    )
    training_df = top_n_rows(training_df, limit, "draw").repartition(
        _TRAINING_PARTITIONS
    )
    training_df = training_df.sortWithinPartitions("draw")
    return checkpoint(
        training_df.select(array_to_vector("features").alias("features"), "label")
    )


def _confirm_secrets(
    scored_candidates: list[tuple[Candidate, float]], threshold: float
) -> list[dict]:
    secrets = []
    for candidate, probability in scored_candidates:
        if probability < threshold:
            continue
        if secrets and candidate.start < secrets[-1]["end"]:
            secrets[-1]["end"] = max(secrets[-1]["end"], candidate.end)
        else:
            secrets.append(candidate._asdict() | {"probability": probability})
    return secrets


def _mask_secrets(text: str, secrets: list[dict]) -> str:
    starts = [0, *(secret["end"] for secret in secrets)]
    ends = [*(secret["start"] for secret in secrets), len(text)]
    return MASK.join(text[start:end] for start, end in zip(starts, ends))
