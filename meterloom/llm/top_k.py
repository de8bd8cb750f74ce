"""Exact top-k inner product search, using score-at-a-time evaluation of an impact-ordered index.

See Anh and Moffat, "Pruned Query Evaluation Using Pre-Computed Impacts" (SIGIR 2006). The index is
sharded and is not shuffled during a search. Queries are broadcast in blocks of bounded size, and
Spark merges the per-task top-k results. All queries scan a shard's segments in the same order, so
each posting is read once per query batch.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    lit,
    pmod,
    row_number,
    transform,
    when,
    xxhash64,
)

from meterloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from meterloom.llm.shuffles import scratch_tables, stored
from meterloom.operators.per_series import repartition_by_series

# Maximum absolute value of a quantized impact.
_TOP_IMPACT = 63

# Fractions of a shard's postings after which each query checks for early termination.
_CHECKPOINTS = (0.25, 0.5, 0.75, 0.9)

# Approximate number of accumulators per query batch, one per (query, shard vector) pair.
_BATCH_ACCUMULATORS = 1 << 19

# A query terminates early once at most 1 in this many vectors, besides the top k, needs rescoring.
_RESCORED_ONE_IN = 16

# Tolerance added to score bounds, relative to the query's magnitude, for rounding in large sums.
_ROUNDING = 1e-6

_SHARD_ARRAYS = {
    "ids": "bigint",
    "components": "double",
    "postings": "int",
    "bounds": "int",
    "dimensions": "int",
    "impacts": "tinyint",
}

# ``excess`` is the sign of a score that overflows 64 bits, and 0 otherwise.
_FOUND = "query_id bigint, vec_id bigint, score bigint, excess bigint"

# A query's current top-k results as (negated score, vector id) pairs, best first.
TopKHeap = list[tuple[int, int]]


def quantize_vector(vector: Column | str, scale: float) -> Column:
    """Return ``floor(scale * x)`` for each component as a double, exact at any magnitude."""
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    return transform(scaled, lambda x: when(F.abs(x) < 2.0**53, floor(x)).otherwise(x))


@dataclass(frozen=True)
class ImpactIndex:
    """A materialized index of integer vectors, with one row per shard.

    Input tables have ``vec_id`` and ``vector`` columns. Components must be integers exactly
    representable as doubles, as returned by ``quantize_vector``. Rows are dropped if either column
    is null or any component is null or non-finite. Other columns are ignored, and duplicate ids
    keep the greatest vector. Shorter vectors are zero-padded.
    """

    shards: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, shard_components: int = 1 << 18
    ) -> "ImpactIndex":
        """Index all vectors in shards of about ``shard_components`` components each."""
        schema = ", ".join(
            f"{name} array<{dtype}>" for name, dtype in _SHARD_ARRAYS.items()
        )
        with scratch_tables(vectors.sparkSession) as materialize:
            df, _ = _partition_vectors(
                materialize(_deduplicate_vectors(vectors)), shard_components
            )
            shards = (
                repartition_by_series(df, ["part"], 0)
                .groupBy("part")
                .applyInArrow(_index_shard, schema)
            )
            return cls(stored(shards))

    def search(
        self, queries: DataFrame, k: int, block_components: int = 1 << 21
    ) -> DataFrame:
        """Find up to ``k`` top-scoring vectors per query, excluding the vector with the query's id.

        Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Ties are broken by
        ascending id. Scores are exact at any vector magnitude, and the search fails only if a
        returned score overflows 64 bits. Each broadcast block holds about ``block_components``
        8-byte values.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        with scratch_tables(queries.sparkSession) as materialize:
            df, n_blocks = _partition_vectors(
                materialize(_deduplicate_vectors(queries)), block_components
            )
            df = materialize(df.repartition("part").sortWithinPartitions("part"))
            blocks = (
                df.filter(col("part") == part).toArrow() for part in range(n_blocks)
            )
            return reduce(
                DataFrame.union, [self._search_block(block, k) for block in blocks]
            )

    def _search_block(self, queries: pa.Table, k: int) -> DataFrame:
        query_data = queries["vec_id"].to_numpy(), _to_matrix(
            queries["vector"].combine_chunks()
        )
        block = self.shards.sparkSession.sparkContext.broadcast(query_data)
        candidates = self.shards.mapInArrow(partial(_search_shards, block, k), _FOUND)
        window = Window.partitionBy("query_id").orderBy(
            desc("excess"), desc("score"), "vec_id"
        )
        top_k = candidates.withColumn("rank", row_number().over(window)).filter(
            col("rank") <= k
        )
        error_expr = (
            "raise_error('A score of query ' || query_id || ' does not fit in 64 bits')"
        )
        score_expr = f"IF(excess = 0, score, {error_expr}) AS score"
        try:
            return stored(top_k.selectExpr("query_id", "rank", "vec_id", score_expr))
        finally:
            block.destroy()


@dataclass(frozen=True)
class Shard:
    """One partition of the index: its vectors and their postings.

    Segment ``i`` is ``postings[bounds[i]:bounds[i + 1]]``: the vectors whose component
    ``dimensions[i]`` quantizes to ``impacts[i]``. Segments are sorted by descending absolute
    impact, and components that quantize to zero have no posting.
    """

    ids: np.ndarray
    components: np.ndarray
    postings: np.ndarray
    bounds: np.ndarray
    dimensions: np.ndarray
    impacts: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> "Shard":
        quantized = np.rint(vectors / _quantization_step(vectors)).astype(np.int8)
        rows, dimensions = np.nonzero(quantized)
        impacts = quantized[rows, dimensions]
        order = np.lexsort((dimensions, impacts, -np.abs(impacts)))
        bounds = run_offsets(dimensions[order], impacts[order])
        starts = order[bounds[:-1]]
        index_arrays = (
            arr.astype(np.int32) for arr in (rows[order], bounds, dimensions[starts])
        )
        return cls(ids, vectors.ravel().astype(float), *index_arrays, impacts[starts])

    @cached_property
    def step(self) -> float:
        return _quantization_step(self.components)

    @property
    def vectors(self) -> np.ndarray:
        return self.components.reshape(len(self.ids), -1)

    def improve(
        self, heaps: list[TopKHeap], query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> list[TopKHeap]:
        """Merge this shard's vectors into the top ``k`` results of each query in a batch."""
        width = self.vectors.shape[1]
        queries = np.pad(queries, [(0, 0), (0, width)])[:, :width]
        thresholds = np.array([_pruning_threshold(heap, k) for heap in heaps])
        candidates = self.possible_members(
            queries, self.ids != query_ids[:, None], k, thresholds
        )
        merged = []
        for heap, query, indices in zip(
            heaps, queries, map(np.flatnonzero, candidates)
        ):
            scores = _exact_dot_products(self.vectors[indices], query)
            new_entries = zip((-scores).tolist(), self.ids[indices].tolist())
            merged.append(sorted([*heap, *new_entries])[:k])
        return merged

    def possible_members(
        self,
        queries: np.ndarray,
        candidates: np.ndarray,
        k: int,
        to_beat: np.ndarray | float = -math.inf,
    ) -> np.ndarray:
        """Prune candidates by accumulating segments, highest impact first, until few remain.

        ``candidates`` and the result are boolean masks over the vectors, with one row per query.
        A vector is pruned once its upper bound, allowing for unread segments and quantization
        error, falls below the lower bound of the k-th accumulator or the threshold ``to_beat`` from
        earlier shards. Each query terminates early once it has few enough candidates.
        """
        # Scale each query to a maximum absolute component of 1 so that sums cannot overflow.
        scales = np.abs(queries).max(axis=1).clip(min=1)
        queries = queries / scales[:, None]
        to_beat = to_beat / scales / self.step
        candidates, accumulators = candidates.copy(), np.where(
            candidates, 0.0, -math.inf
        )
        stops = np.searchsorted(self.bounds, np.multiply(_CHECKPOINTS, self.bounds[-1]))
        for start, stop in pairwise([0, *stops, len(self.impacts)]):
            is_active = candidates.sum(axis=1) > k + len(self.ids) // _RESCORED_ONE_IN
            if not is_active.any():
                break
            active = queries[is_active]
            scores = accumulators[is_active] + active @ self._read(start, stop)
            accumulators[is_active] = scores
            lower_bound = np.partition(scores, -k)[:, -k] - self._most_to_gain(
                -active, stop
            )
            cutoff = np.maximum(lower_bound, to_beat[is_active]) - self._most_to_gain(
                active, stop
            )
            candidates[is_active] &= scores >= cutoff[:, None]
        return candidates

    def _read(self, start: int, stop: int) -> np.ndarray:
        """Decode a range of segments into a dense impact matrix of shape (dimensions, vectors)."""
        bounds = self.bounds[start : stop + 1]
        segments = start + parent_indices(bounds)
        postings = self.postings[bounds[0] : bounds[-1]]
        impact_matrix = np.zeros(self.vectors.shape[::-1])
        impact_matrix[self.dimensions[segments], postings] = self.impacts[segments]
        return impact_matrix

    def _most_to_gain(self, queries: np.ndarray, n_read: int) -> np.ndarray:
        """Return each query's maximum score gain from unread segments and quantization error."""
        max_impact, min_impact = np.zeros((2, queries.shape[1]), np.int8)
        np.maximum.at(max_impact, self.dimensions[n_read:], self.impacts[n_read:])
        np.minimum.at(min_impact, self.dimensions[n_read:], self.impacts[n_read:])
        error_bound = (0.5 + _ROUNDING) * np.abs(queries)
        return (
            np.maximum(queries * max_impact, queries * min_impact) + error_bound
        ).sum(axis=1)


def _search_shards(
    block: Broadcast, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` vectors across a partition's shards for each query in the block."""
    query_ids, queries = block.value
    heaps = [[] for _ in query_ids]
    for batch in batches:
        for row in batch.to_struct_array():
            shard = Shard(*(row[name].values.to_numpy() for name in _SHARD_ARRAYS))
            chunk_size = max(_BATCH_ACCUMULATORS // max(shard.vectors.shape), 1)
            for start in range(0, len(query_ids), chunk_size):
                chunk = slice(start, start + chunk_size)
                heaps[chunk] = shard.improve(
                    heaps[chunk], query_ids[chunk], queries[chunk], k
                )
    rows = [
        (query_id, vec_id, *_to_int64_with_overflow(-negated_score))
        for query_id, heap in zip(query_ids, heaps)
        for negated_score, vec_id in heap
    ]
    columns = np.array(rows, np.int64).reshape(-1, 4).T
    yield pa.record_batch(list(columns), ["query_id", "vec_id", "score", "excess"])


def _pruning_threshold(heap: TopKHeap, k: int) -> float:
    """Return the minimum score needed to enter the top ``k``, clamped to the range of a double."""
    score = -heap[-1][0] if len(heap) == k else -math.inf
    return float(min(score, 1e300)) if score > -1e300 else -math.inf


def _quantization_step(components: np.ndarray) -> float:
    return max(np.ceil(np.abs(components).max() / _TOP_IMPACT), 1.0)


def _exact_dot_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute dot products in doubles if that is exact, else in arbitrary-precision integers."""
    if (
        int(np.abs(vectors).max(initial=0)) * int(np.abs(query).max()) * len(query)
        < 2**52
    ):
        return (vectors @ query).astype(np.int64)
    to_python_int = np.frompyfunc(int, 1, 1)
    return to_python_int(vectors) @ to_python_int(query)


def _to_int64_with_overflow(score: int) -> tuple[int, int]:
    return (score, 0) if -(1 << 63) <= score < 1 << 63 else (0, 1 if score > 0 else -1)


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    valid_df = vectors.selectExpr(
        "bigint(vec_id)", "CAST(vector AS array<double>)"
    ).filter("vec_id IS NOT NULL AND forall(vector, x -> abs(x) < double('Infinity'))")
    return valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _partition_vectors(vectors: DataFrame, n_components: int) -> tuple[DataFrame, int]:
    """Assign vectors by id hash to partitions of about ``n_components`` components each.

    Returns the vectors with a ``part`` column, and the number of partitions.
    """
    n_vectors, max_len = vectors.selectExpr(
        "count(*)", "greatest(max(size(vector)), 1)"
    ).first()
    n_parts = max(min(math.ceil(n_vectors * max_len / n_components), n_vectors), 1)
    return vectors.withColumn("part", pmod(xxhash64("vec_id"), lit(n_parts))), n_parts


def _index_shard(table: pa.Table) -> pa.Table:
    shard = Shard.build(
        table["vec_id"].to_numpy(), _to_matrix(table["vector"].combine_chunks())
    )
    arrays = {name: getattr(shard, name) for name in _SHARD_ARRAYS}
    return pa.table(
        {name: to_list_array(arr, [0, len(arr)]) for name, arr in arrays.items()}
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)))
    columns = concat_ranges(np.zeros_like(lengths), lengths)
    matrix[parent_indices(lengths_to_offsets(lengths)), columns] = (
        vectors.flatten().to_numpy()
    )
    return matrix
