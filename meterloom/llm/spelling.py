"""Group rare spelling variants under frequent words at edit distance 1.

Candidate edits of each word are probed against broadcast Bloom filters of the vocabulary. Only the
few that pass are materialized and shuffled, then joined to the vocabulary to drop false positives.
"""

from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    length,
    lit,
    overlay,
    regexp_extract_all,
    translate,
    when,
)

from meterloom.llm.batches import Columns, clean_text, count_buckets, map_chunks
from meterloom.llm.edit_filters import (
    BLOCK_BYTES,
    N_CODE_POINTS,
    EditFilters,
    FilterLayout,
    FlattenedWords,
    to_code_points,
)
from meterloom.llm.shuffles import CheckpointFn, salted_join, scratch_tables, stored
from meterloom.operators.per_series import repartition_by_series
from meterloom.sources.tables import create_small_dataframe

# ASCII letters plus U+00C0 to U+00FF, the range containing the accented Latin-1 letters.
LATIN_LETTERS = r"A-Za-zÀ-ÿ"

_PAIR_SCHEMA = "word string, n bigint, other string, other_n bigint"
_BLOCKS_PER_SLICE = 1 << 10


def extract_words(
    documents: DataFrame, min_letters: int, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_letters`` letters.

    ``letters`` is the body of a regex character class. Only A-Z are lowercased. Null and empty
    texts produce no rows, duplicate rows are not deduplicated, ids may be null, and other columns
    are ignored.
    """
    matches = regexp_extract_all(clean_text(), lit(f"[{letters}]{{{min_letters},}}"), 0)
    lowercased = translate("run", ascii_uppercase, ascii_lowercase)
    exploded = documents.select("doc_id", explode(matches).alias("run"))
    return exploded.select("doc_id", lowercased.alias("word"))


@dataclass(frozen=True)
class SpellingGrouper:
    """Maps spelling variants to their canonical forms.

    The vocabulary contains words with at least ``min_letters`` code points and ``min_count``
    occurrences. Two words are *neighbours* if they differ by the insertion, deletion or
    substitution of one code point.

    The Bloom filters use ``bits_per_letter`` bits per letter of the vocabulary, and at most
    ``filter_bytes`` are broadcast at a time; a larger vocabulary takes several passes over ranges
    of word lengths. Neither setting affects the result.
    """

    min_letters: int = 7
    min_count: int = 2
    min_ratio: int = 10
    bits_per_letter: float = 3
    filter_bytes: int = 32 << 20

    def __post_init__(self):
        if self.min_ratio <= 1 or self.min_letters < 1:
            raise ValueError(
                "A word needs a letter, and a form must be commoner than its variant"
            )

    def group(self, occurrences: DataFrame) -> DataFrame:
        """Return one row per vocabulary word, given one ``word`` row per occurrence.

        ``n`` is the word's frequency and ``n_near`` its number of neighbours. ``form`` is its most
        frequent neighbour (ties broken by code point order) if that is at least ``min_ratio`` times
        as frequent; otherwise ``form`` and its frequency ``form_n`` are null. ``root`` is the last
        word in the chain of forms, or the word itself if it has no form. Null words and other
        columns are ignored.
        """
        with scratch_tables(occurrences.sparkSession) as checkpoint:
            words = checkpoint(self._vocabulary(occurrences))
            neighbours = _most_frequent_neighbours(self._near_pairs(words, checkpoint))
            is_variant = col("other_n") >= self.min_ratio * col("n")
            words = checkpoint(
                words.join(neighbours.hint("merge"), "word", "left").select(
                    "word",
                    when(is_variant, col("other")).alias("form"),
                    "n",
                    expr("ifnull(n_near, 0) AS n_near"),
                    when(is_variant, col("other_n")).alias("form_n"),
                )
            )
            with_roots = _resolve_roots(words, checkpoint)
            return stored(
                with_roots.select("word", "form", "root", "n", "n_near", "form_n")
            )

    def _vocabulary(self, occurrences: DataFrame) -> DataFrame:
        """Count and filter words. Map-side aggregation prevents skew from frequent words."""
        words = occurrences.select(clean_text("word"))
        counts = words.groupBy("word").agg(count("*").alias("n"))
        # Combine both conditions in one predicate so Spark does not compute each occurrence twice.
        meets_thresholds = (
            when(col("n") >= self.min_count, length("word")) >= self.min_letters
        )
        return counts.filter(meets_thresholds).withColumn("length", length("word"))

    def _near_pairs(self, words: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
        """Return each pair of words at edit distance 1 exactly once."""
        spark = words.sparkSession
        length_counts = dict(words.groupBy("length").count().collect())
        layout = FilterLayout.for_words(length_counts, self.bits_per_letter)
        alphabet = _build_alphabet(words)
        n_blocks = int(layout.bounds[-1])
        blocks_per_pass = max(self.filter_bytes // BLOCK_BYTES, 1)
        pair_dfs = [create_small_dataframe(spark, [], _PAIR_SCHEMA)]
        for start in range(0, n_blocks, blocks_per_pass):
            end = min(start + blocks_per_pass, n_blocks)
            min_length, max_length = layout.lengths_in(start, end)
            indexed_words = words.filter(col("length").between(min_length, max_length))
            blocks = _build_filter_blocks(indexed_words, layout, start, end)
            filters = spark.sparkContext.broadcast(
                EditFilters(layout, start, blocks, alphabet)
            )
            probe_words = words.filter(
                col("length").between(min_length, max_length + 1)
            )
            targets = indexed_words.selectExpr("word AS other", "n AS other_n").hint(
                "merge"
            )
            pair_dfs.append(
                checkpoint(probe_edits(probe_words, filters).join(targets, "other"))
            )
            filters.destroy()
        return reduce(DataFrame.unionByName, pair_dfs)


def probe_edits(words: DataFrame, filters: Broadcast) -> DataFrame:
    """Return ``word``, ``n`` and ``other`` for each edit passing the broadcast ``EditFilters``."""

    def probe_batch(batch: pa.RecordBatch) -> Columns:
        flat_words = FlattenedWords(batch["text"])
        hits_by_edit, replacements = zip(*filters.value.passing_edits(flat_words))
        letter_indices = np.concatenate(hits_by_edit)
        edit_indices = np.repeat(
            np.arange(len(hits_by_edit)), [len(hits) for hits in hits_by_edit]
        )
        return {
            "word": batch["text"].take(flat_words.word[letter_indices]),
            "n": batch["n"].take(flat_words.word[letter_indices]),
            "place": flat_words.place[letter_indices] + 1,
            "letter": pa.array(replacements).take(edit_indices),
        }

    schema = "word string, n bigint, place int, letter string"
    edits = map_chunks(words.selectExpr("word AS text", "n"), probe_batch, schema)
    return edits.select(
        "word", "n", overlay("word", "letter", "place", 1).alias("other")
    )


def _build_alphabet(words: DataFrame) -> np.ndarray:
    """Return the vocabulary's code points in descending order of frequency."""
    texts = words.selectExpr("word AS text")
    counts = count_buckets(
        texts, lambda batch: to_code_points(batch["text"]), N_CODE_POINTS
    )
    return np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]


def _build_filter_blocks(
    words: DataFrame, layout: FilterLayout, start: int, end: int
) -> np.ndarray:
    """Build Bloom filter blocks ``start:end`` from ``words``, distributing the work by slice."""

    def locate_bits(batch: pa.RecordBatch) -> Columns:
        flat_words = FlattenedWords(batch["text"])
        blocks, bits = layout.locate(
            flat_words.hashes, layout.filters_of(flat_words.lengths)[0]
        )
        in_range = (start <= blocks) & (blocks < end)
        slice_ids, block_offsets = np.divmod(
            blocks[in_range] - start, _BLOCKS_PER_SLICE
        )
        return {
            "slice": slice_ids,
            "block": block_offsets,
            "bits": bits[in_range].view(np.int64),
        }

    def build_slice(masks: pa.Table) -> pa.Table:
        blocks = np.zeros(_BLOCKS_PER_SLICE, np.int64)
        np.bitwise_or.at(blocks, masks["block"].to_numpy(), masks["bits"].to_numpy())
        return pa.table({"slice": masks["slice"][:1], "blocks": [blocks.tobytes()]})

    masks = map_chunks(
        words.selectExpr("word AS text"), locate_bits, "slice int, block int, bits long"
    )
    slices = repartition_by_series(masks, ["slice"], 0).groupBy("slice")
    blocks = np.zeros(
        (-(-(end - start) // _BLOCKS_PER_SLICE), _BLOCKS_PER_SLICE), np.uint64
    )
    for slice_id, buffer in slices.applyInArrow(
        build_slice, "slice int, blocks binary"
    ).collect():
        blocks[slice_id] = np.frombuffer(buffer, np.uint64)
    return blocks.ravel()[: end - start]


def _most_frequent_neighbours(pairs: DataFrame) -> DataFrame:
    """Return ``n_near`` and the most frequent neighbour (``other``, ``other_n``) per paired word."""
    symmetric_pairs = pairs.select("word", "other", "other_n").union(
        pairs.select("other", "word", "n")
    )
    most_frequent = expr("min(struct(-other_n AS rarity, other)) AS best")
    neighbours = symmetric_pairs.groupBy("word").agg(
        count("*").alias("n_near"), most_frequent
    )
    return neighbours.selectExpr(
        "word", "n_near", "best.other", "-best.rarity AS other_n"
    )


def _resolve_roots(words: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    """Add ``root`` by following each word's ``form`` links to the end of the chain.

    Frequencies grow geometrically along a chain, so few iterations are needed.
    """
    edges = (
        words.filter("form IS NOT NULL")
        .selectExpr("word AS root", "form AS next")
        .hint("merge")
    )
    resolved_dfs = [words.filter("form IS NULL").withColumn("root", col("word"))]
    pending = words.filter("form IS NOT NULL").withColumn("root", col("form"))
    while not pending.isEmpty():
        root_counts = pending.groupBy("root").agg(count("*").alias("n_rows"))
        root_counts = checkpoint(root_counts.join(edges, "root", "left")).hint("merge")
        joined = checkpoint(
            salted_join(pending, root_counts, "root", "word").drop("n_rows")
        )
        resolved_dfs.append(joined.filter("next IS NULL").drop("next"))
        pending = (
            joined.filter("next IS NOT NULL")
            .drop("root")
            .withColumnRenamed("next", "root")
        )
    return reduce(DataFrame.unionByName, resolved_dfs)
