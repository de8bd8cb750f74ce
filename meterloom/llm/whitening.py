"""PCA whitening: centre embeddings, project them onto principal axes and scale to unit variance.

Vectors are deduplicated first. The covariance is computed over the distinct vectors, optionally
weighted by duplicate count. Each distinct vector is whitened once and joined back to its rows.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, count, expr, lit, struct, xxhash64

from meterloom.llm.arrays import to_list_array
from meterloom.llm.shuffles import salted_join, stored

# Each task and the driver hold the full covariance matrix, which takes 512 MiB at this dimension.
MAX_DIMENSIONS = 8192

# Null if an entry is null. Unlike a higher-order function, this expression supports codegen.
_IS_FINITE_VECTOR = (
    "NOT arrays_overlap(vector, array(double('NaN'), double('Inf'), double('-Inf')))"
)


@dataclass(frozen=True)
class VectorGroups:
    """A table's vectors, deduplicated in ``distinct`` with their ``fingerprint`` and ``n_rows``.

    Rows are dropped if the vector is null or has a null or non-finite entry. Shorter vectors,
    including empty ones, are zero-padded, and 0.0 and -0.0 compare equal.
    """

    members: DataFrame
    distinct: DataFrame
    n_dimensions: int

    @classmethod
    def of(
        cls, df: DataFrame, column: str, n_dimensions: int | None = None
    ) -> "VectorGroups":
        """Group by the vectors in ``column``, with partial aggregation before the shuffle.

        ``n_dimensions`` defaults to the length of the longest vector. Raises ``ValueError`` if a
        vector is longer than ``n_dimensions`` or ``MAX_DIMENSIONS``.
        """
        vector = col(column).cast("array<double>").alias("vector")
        members = df.select(struct("*").alias("row"), vector).filter(_IS_FINITE_VECTOR)
        max_len = members.selectExpr("ifnull(max(size(vector)), 0)").first()[0]
        width = max_len if n_dimensions is None else n_dimensions
        if max_len > min(width, MAX_DIMENSIONS):
            raise ValueError(f"A vector has {max_len} entries, which is too many")
        padded = f"vector || array_repeat(0D, {width} - size(vector))"
        members = members.withColumn("vector", expr(padded))
        distinct = members.groupBy("vector").agg(count("*").alias("n_rows"))
        members = members.select("row", _vector_fingerprint())
        return cls(members, stored(distinct.select(_vector_fingerprint(), "*")), width)

    def join_back(self, results: DataFrame, *cols: str) -> DataFrame:
        """Join per-vector results back to the source rows, keeping ``cols`` (default: all columns).

        ``results`` is a materialized table derived from ``distinct``. Its added columns overwrite
        source columns with the same names. Rows with null or duplicate ids are preserved, and the
        join is salted to handle skew from heavily duplicated vectors.
        """
        added = [name for name in results.columns if name not in self.distinct.columns]
        names = [
            name
            for name in cols or self.members.select("row.*").columns
            if name not in added
        ]
        fields = [col("row")[name].alias(name) for name in names]
        members = self.members.select(
            "fingerprint", "row.vec_id", struct(fields).alias("row")
        )
        results = results.select("fingerprint", "n_rows", struct(added).alias("result"))
        joined = salted_join(members, results.hint("merge"), "fingerprint", "vec_id")
        return joined.select("row.*", "result.*")


class Moments(NamedTuple):
    """The total weight, weighted sums and covariance of a set of vectors."""

    weight: float
    sums: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str, width: int, weight: Column) -> "Moments":
        """Compute weighted moments, normalizing the covariance by the total weight.

        Vectors are centred before multiplication, so a large mean causes no loss of precision.
        """
        weighted = df.select(column, weight.cast("double"))

        def compute_sums(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
            return np.append(weights.sum(), weights @ vectors)

        total, *sums = _add_up(weighted, compute_sums, (1, width + 1))[0]
        mean = np.array(sums) / (total or 1)

        def compute_scatter(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
            scaled = (vectors - mean) * np.sqrt(weights)[:, None]
            return scaled.T @ scaled

        return cls(
            total,
            np.array(sums),
            _add_up(weighted, compute_scatter, (width, width)) / (total or 1),
        )


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening transform.

    The columns of ``axes`` are unit eigenvectors, sorted by descending ``variances`` and signed so
    that the largest-magnitude entry is positive. Axes of equal variance may be any orthonormal
    basis of their span. Zero-variance directions are dropped, so there are no axes if all vectors
    are equal or the table is empty.
    """

    weight: float
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(
        cls,
        groups: VectorGroups,
        n_components: int | None = None,
        count_copies: bool = True,
    ) -> "Whitening":
        """Fit at most ``n_components`` principal axes on all vectors.

        If ``count_copies`` is false, each distinct vector counts once, so that a heavily duplicated
        embedding, such as that of boilerplate text, cannot dominate an axis.
        """
        width = groups.n_dimensions
        weight, sums, covariance = Moments.of(
            groups.distinct, "vector", width, _vector_weight(count_copies)
        )
        if not np.isfinite(covariance).all():
            raise ValueError("The squares of these vectors do not fit in a double")
        variances, axes = (arr[..., ::-1] for arr in np.linalg.eigh(covariance))
        tolerance = width * np.finfo(float).eps
        max_abs_mean = np.abs(sums).max(initial=0) / (weight or 1)
        noise_floor = (
            tolerance * variances.max(initial=0) + (tolerance * max_abs_mean) ** 2
        )
        indices = np.flatnonzero(variances > noise_floor)[:n_components]
        signs = [np.sign(max(axis, key=abs)) for axis in axes.T[indices]]
        return cls(
            weight,
            sums,
            axes[:, indices] * signs,
            variances[indices],
            np.trace(covariance),
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each axis."""
        return self.variances / self.total_variance

    def transform(self, groups: VectorGroups) -> DataFrame:
        """Return the distinct vectors with their scaled projections in a ``whitened`` column."""
        if groups.n_dimensions != len(self.sums):
            raise ValueError(f"The model takes vectors of {len(self.sums)} entries")
        mean = self.sums / (self.weight or 1)
        projection = self.axes / np.sqrt(self.variances)

        def project(vectors: pa.Array) -> pa.Array:
            return _matrix_to_list_array((_to_matrix(vectors) - mean) @ projection)

        whitened = arrow_udf(project, "array<double>")("vector")
        return groups.distinct.withColumn("whitened", whitened)

    def apply(self, embeddings: DataFrame, column: str = "embedding") -> DataFrame:
        """Add ``whitened`` to the valid rows of any table with ``vec_id``, including new data."""
        groups = VectorGroups.of(embeddings, column, len(self.sums))
        return groups.join_back(stored(self.transform(groups).drop("vector")))


def whiten(
    embeddings: DataFrame,
    column: str = "embedding",
    n_components: int | None = None,
    count_copies: bool = True,
) -> tuple[DataFrame, Whitening]:
    """Fit on a table with ``vec_id``; return its valid rows with ``whitened``, and the model."""
    groups = VectorGroups.of(embeddings, column)
    model = Whitening.fit(groups, n_components, count_copies)
    return groups.join_back(stored(model.transform(groups).drop("vector"))), model


def max_covariance_error(
    whitened: DataFrame, n_components: int, count_copies: bool = True
) -> float:
    """Return the maximum absolute deviation of the whitened covariance from the identity.

    ``whitened`` is the output of ``Whitening.transform``.
    """
    covariance = Moments.of(
        whitened, "whitened", n_components, _vector_weight(count_copies)
    ).covariance
    return float(np.abs(covariance - np.eye(n_components)).max(initial=0))


def _vector_weight(count_copies: bool) -> Column:
    """Return the weight of a distinct vector: its row count if ``count_copies``, otherwise 1."""
    return col("n_rows") if count_copies else lit(1)


def _vector_fingerprint() -> Column:
    """Hash the vector into a 128-bit join key, so that the vector itself is shuffled only once."""
    halves = (xxhash64(lit(half), "vector").alias(half) for half in ("high", "low"))
    return struct(*halves).alias("fingerprint")


def _add_up(
    weighted: DataFrame,
    batch_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum ``batch_fn(vectors, weights)`` over all batches.

    Each task accumulates one partial matrix, and Spark merges the partials by row index, so the
    driver receives a single matrix regardless of the number of tasks.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for vectors, weights in (batch.columns for batch in batches):
            total += batch_fn(_to_matrix(vectors), weights.to_numpy())
        yield pa.record_batch(
            {"line": np.arange(len(total)), "values": _matrix_to_list_array(total)}
        )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for row_indices, values in (batch.columns for batch in batches):
            for row_idx, partial_sum in zip(
                row_indices.to_pylist(), _to_matrix(values)
            ):
                totals[row_idx] = totals.get(row_idx, 0) + partial_sum
        if totals:
            summed = _matrix_to_list_array(np.stack(list(totals.values())))
            yield pa.record_batch({"line": list(totals), "values": summed})

    schema = "line bigint, values array<double>"
    partial_sums = weighted.mapInArrow(sum_partition, schema).repartition("line")
    matrix = np.zeros(shape)
    for merged_batch in (
        partial_sums.mapInArrow(merge_partial_sums, schema).toArrow().to_batches()
    ):
        matrix[merged_batch["line"].to_numpy()] = _to_matrix(merged_batch["values"])
    return matrix


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    entries = vectors.flatten().to_numpy()
    return entries.reshape(len(vectors), len(entries) // max(len(vectors), 1))


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
