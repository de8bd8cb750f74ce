"""Convert texts to sets of word shingles, ordered from rare to common."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from meterloom.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from meterloom.llm.batches import count_buckets
from meterloom.llm.tokens import SpanHasher, split_words

_LEVEL_SHIFT = 56
_MAX_LEVEL = 255


@dataclass(frozen=True)
class Shingler:
    """Converts texts to sorted sets of 64-bit tokens whose top byte encodes shingle frequency.

    Token order does not affect which pairs match. A shingle's frequency is estimated from its
    words, or from its own bucket count if that is unusually high, so boilerplate sorts last.
    """

    n_words: int
    levels: Broadcast

    @classmethod
    def fit(cls, documents: DataFrame, n_words: int, n_buckets: int) -> "Shingler":
        n_word_buckets = n_buckets // 8

        def compute_buckets(batch: pa.RecordBatch) -> np.ndarray:
            word_hashes, _, _, shingle_hashes, _ = _compute_shingles(
                batch["text"], n_words
            )
            bucket_ids = [
                word_hashes % n_word_buckets,
                n_word_buckets + shingle_hashes % (n_buckets - n_word_buckets),
            ]
            return np.concatenate(bucket_ids).view(np.int64)

        counts = count_buckets(
            documents.select("text"), compute_buckets, n_buckets
        ).astype(np.float32)
        total_words = counts[:n_word_buckets].sum() + 1
        median_count = np.median(counts[n_word_buckets:])
        counts[n_word_buckets:] -= median_count + 4 * np.sqrt(median_count) + 2
        bits = np.where(
            counts >= 1, np.log2(total_words / np.maximum(counts, 1)), _MAX_LEVEL
        )
        levels = np.split(bits.astype(np.uint8), [n_word_buckets])
        return cls(n_words, documents.sparkSession.sparkContext.broadcast(levels))

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_bits, shingle_bits = self.levels.value
        word_hashes, starts, lengths, shingle_hashes, offsets = _compute_shingles(
            texts, self.n_words
        )
        prefix_sums = lengths_to_offsets(
            word_bits[(word_hashes % len(word_bits)).view(np.int64)]
        )
        observed_bits = shingle_bits[
            (shingle_hashes % len(shingle_bits)).view(np.int64)
        ]
        rarity = np.minimum(
            prefix_sums[starts + lengths] - prefix_sums[starts], observed_bits
        ).view(np.uint64)
        tokens = (_MAX_LEVEL - rarity) << _LEVEL_SHIFT | shingle_hashes >> (
            64 - _LEVEL_SHIFT
        )
        for start, end in pairwise(offsets.tolist()):
            tokens[start:end].sort()
        unique_indices = run_offsets(tokens, parent_indices(offsets))[:-1]
        return tokens[unique_indices], np.searchsorted(unique_indices, offsets)


def _compute_shingles(texts: pa.Array, n_words: int) -> tuple[np.ndarray, ...]:
    """Return word hashes; each shingle's start, length and hash; and per-text shingle offsets."""
    words = split_words(pc.ascii_lower(texts))
    shingle_size = np.minimum(words.counts, n_words)
    n_shingles = np.where(shingle_size > 0, words.counts - shingle_size + 1, 0)
    starts = concat_ranges(words.bounds[:-1], n_shingles)
    lengths = np.repeat(shingle_size, n_shingles)
    hashes = words.hashes()
    return (
        hashes,
        starts,
        lengths,
        SpanHasher(hashes)(starts, lengths),
        lengths_to_offsets(n_shingles),
    )
