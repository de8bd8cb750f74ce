"""Score document quality using heuristic rules and a trusted-to-raw likelihood ratio.

The score follows Xie et al., "Data Selection for Language Models via Importance Resampling"
(NeurIPS 2023), but is length-normalised and thresholded, so selection is deterministic.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from meterloom.llm.arrays import (
    lengths_to_offsets,
    to_byte_buffers,
    count_true_per_list,
    span_coverage_mask,
    parent_indices,
)
from meterloom.llm.batches import Columns, clean_text, count_buckets, with_text_columns
from meterloom.llm.shuffles import sample_labels
from meterloom.llm.tokens import (
    WHITE_SPACE,
    SpanHasher,
    TokenBatch,
    split_terms,
    split_words,
)

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 10
REPEAT_WINDOW_WORDS = 5
MAX_REPEATED_PERCENT = 20

_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, log_ratio double"
)


@dataclass(frozen=True)
class QualityModel:
    """Stores ``log(p_trusted / p_raw)`` for each hash bucket of unigrams and bigrams."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        trusted: DataFrame,
        n_buckets: int = 1 << 14,
        max_trusted: int = 200_000,
    ) -> "QualityModel":
        """Fit n-gram distributions on all documents and on up to ``max_trusted`` listed in ``trusted``.

        Both multinomials are estimated in one pass. The trusted distribution is smoothed towards
        the raw one, so all log ratios are 0 when there is no trusted text.
        """
        trusted_sample = sample_labels(
            documents, trusted.withColumn("is", lit(1)), "is", max_trusted
        )
        labelled_docs = documents.select("doc_id", clean_text()).join(
            trusted_sample, "doc_id", "left"
        )

        def assign_buckets(chunk: pa.RecordBatch) -> np.ndarray:
            row_indices, buckets = _ngram_buckets(chunk["text"], n_buckets)
            return (
                buckets
                + n_buckets * chunk["label"].fill_null(0).to_numpy()[row_indices]
            )

        other_counts, trusted_counts = np.split(
            count_buckets(labelled_docs, assign_buckets, 2 * n_buckets), 2
        )
        raw_probs = (other_counts + trusted_counts + 1) / (
            other_counts.sum() + trusted_counts.sum() + n_buckets
        )
        trusted_probs = (trusted_counts + n_buckets * raw_probs) / (
            trusted_counts.sum() + n_buckets
        )
        return cls(np.log(trusted_probs / raw_probs))

    def judge(self, documents: DataFrame, threshold: float = -0.2) -> DataFrame:
        """Add the ``measure`` metrics, ``log_ratio``, ``base_failed`` and ``kept`` to each row.

        ``log_ratio`` is the mean over a document's n-grams, or 0 if it has none. A document fails
        the base rules if it has under 10 words (including null or empty text) or over 20% repeated
        words. It is kept if it passes them and ``log_ratio`` is at least ``threshold``. The default
        is negative because good documents score about 0 in a mostly good corpus. Rows are scored
        independently, so ids may be null or duplicated. Existing output columns are replaced.
        """

        def score_batch(texts: pa.Array) -> Columns:
            row_indices, buckets = _ngram_buckets(texts, len(self.log_ratios))
            log_ratio_sums = np.bincount(
                row_indices, self.log_ratios[buckets], len(texts)
            )
            ngram_counts = np.bincount(row_indices, minlength=len(texts))
            return measure(texts) | {
                "log_ratio": log_ratio_sums / np.maximum(ngram_counts, 1)
            }

        n_words = col("n_words")
        is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
        return (
            with_text_columns(documents, score_batch, _METRICS_SCHEMA)
            .withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)
            .withColumn("kept", ~col("base_failed") & (col("log_ratio") >= threshold))
        )


def measure(texts: pa.Array) -> Columns:
    """Compute word, word-character, symbol and repetition counts for each text.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    words covered by a 5-gram that occurs more than once in the text.
    """
    words = split_words(texts)
    vocab_bytes, offsets = to_byte_buffers(words.vocabulary)

    def count_per_text(byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(
            lengths_to_offsets(count_true_per_list(byte_mask, offsets)[words.codes])[
                words.bounds
            ]
        )

    return {
        "n_words": words.counts,
        "word_chars": count_per_text(vocab_bytes >> 6 != 0b10),
        "n_symbols": count_per_text(np.isin(vocab_bytes, list(SYMBOLS))),
        "n_dup_lines": list(
            map(_count_repeated_lines, texts.cast(pa.large_binary()).to_pylist())
        ),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: TokenBatch) -> np.ndarray:
    starts, offsets = words.windows(REPEAT_WINDOW_WORDS)
    keys = SpanHasher(words.hashes())(starts, REPEAT_WINDOW_WORDS) + parent_indices(
        offsets
    ).view(np.uint64)
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    starts = starts[order[np.append(duplicate_indices, duplicate_indices + 1)]]
    is_repeated = span_coverage_mask(
        starts, starts + REPEAT_WINDOW_WORDS, len(words.codes)
    )
    return count_true_per_list(is_repeated, words.bounds)


def _ngram_buckets(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every unigram and bigram."""
    terms = split_terms(texts)
    unigram_hashes = terms.hashes()
    starts, bigram_offsets = terms.windows(2)
    hashes = np.append(unigram_hashes, SpanHasher(unigram_hashes)(starts, 2))
    return np.append(parent_indices(terms.bounds), parent_indices(bigram_offsets)), (
        hashes % n_buckets
    ).view(np.int64)
