"""Brute-force reference implementations that compute exact expected results."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def sliding_windows(words: list[str], window_size: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + window_size])
        for start in range(len(words) - window_size + 1)
    ]


def remove_duplicate_windows(
    texts: dict[int, str | None], window_size: int
) -> dict[int, list[str]]:
    """Return each document's words after removing windows found in a document with a lower id."""
    seen, remaining_words = set(), {}
    for doc_id in sorted(texts):
        words = words_of(texts[doc_id])
        windows = sliding_windows(words, window_size)
        duplicate_starts = [
            start for start, window in enumerate(windows) if window in seen
        ]
        duplicate_positions = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_size)
        }
        remaining_words[doc_id] = [
            word for i, word in enumerate(words) if i not in duplicate_positions
        ]
        seen.update(windows)
    return remaining_words


def similarity_groups(
    texts: dict[int, str | None], shingle_size: int, threshold: str
) -> list[tuple]:
    """Cluster documents by all-pairs Jaccard similarity.

    Return (doc id, shingle count, minimum id in the connected component, edge count) tuples.
    """
    shingles, min_jaccard = {}, Fraction(threshold)
    for doc_id, text in texts.items():
        words = words_of((text or "").encode().lower().decode())
        shingles[doc_id] = (
            set(sliding_windows(words, min(shingle_size, len(words))))
            if words
            else set()
        )
    components, degrees = {doc_id: doc_id for doc_id in texts}, Counter()
    for left_id, right_id in combinations(texts, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if overlap and overlap >= min_jaccard * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            degrees.update([left_id, right_id])
            low, high = sorted([components[left_id], components[right_id]])
            if low != high:
                components = {
                    doc_id: low if root == high else root
                    for doc_id, root in components.items()
                }
    return sorted(
        (doc_id, len(shingles[doc_id]), components[doc_id], degrees[doc_id])
        for doc_id in texts
    )


def base_measures(text: str | None) -> tuple[int, ...]:
    """Count words, word characters, symbols, duplicate lines and words in repeated 5-grams."""
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    windows = sliding_windows(words, 5)
    counts = Counter(windows)
    duplicate_starts = [
        start for start, window in enumerate(windows) if counts[window] > 1
    ]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len({start + offset for start in duplicate_starts for offset in range(5)}),
    )


def nearest_neighbors(
    vectors: dict[int, list[int]], query_ids: list[int], k: int
) -> list[tuple]:
    """Return (query id, rank, neighbor id, score) for each query's top k by inner product."""
    rows = []
    for query_id in query_ids:
        scores = {
            vector_id: sum(x * y for x, y in zip(vectors[query_id], vector))
            for vector_id, vector in vectors.items()
            if vector_id != query_id
        }
        top_k = sorted(scores, key=lambda vector_id: (-scores[vector_id], vector_id))[
            :k
        ]
        rows += [
            (query_id, rank, vector_id, scores[vector_id])
            for rank, vector_id in enumerate(top_k, start=1)
        ]
    return sorted(rows)


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[int]:
    """Pack pieces one at a time with best-fit decreasing and return the sorted sequence lengths."""
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidate_loads = [load for load in bin_loads if load + length <= capacity]
        if candidate_loads:
            bin_loads[bin_loads.index(max(candidate_loads))] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)
