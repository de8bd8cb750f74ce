"""Exact Jaccard self-join on word shingles, for grouping near-duplicate documents.

1. Prefix filtering: shingles are sorted from rare to common, so two similar sets must share a
   prefix token, plus one more for each token the prefix is extended by. Sets that share fewer
   tokens with all other sets are pruned.
2. Identical sets are deduplicated, so exact duplicates add no further cost.
3. Sets that share a prefix token are bucketed into a *cell*, keyed by their smallest id.
   Near-duplicates share many tokens but few cells, so each text is shuffled to few cells, and most
   texts to none.
4. ``CellJoin`` runs the skip join in each cell, and returns spanning forests and counts of *links*
   (similar pairs).
5. Connected components merges the forests into groups.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from meterloom.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from meterloom.llm.batches import (
    TEXT_KEY,
    Columns,
    clean_text,
    map_chunks,
    text_key_columns,
)
from meterloom.llm.cell_join import CellJoin
from meterloom.llm.components import connected_components
from meterloom.llm.shingles import Shingler
from meterloom.llm.shuffles import CheckpointFn, salted_join, scratch_tables, stored
from meterloom.llm.skip_join import prefix_lengths
from meterloom.operators.joins import bloom_prefilter, bloom_rejected_rows

# Extend each prefix by its length divided by this value, to prune sets that overlap by chance.
_PREFIX_EXTENSION_DIVISOR = 4


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words is a single shingle,
    and a text with no words is never linked. Shingles are compared by hash.

    The other settings only affect performance. Each task holds two tiles of about ``tile_shingles``
    shingles, and ``n_counters`` counters are used to estimate word and shingle frequencies.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tile_shingles: int = 400_000
    n_counters: int = 1 << 22

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self._ratio <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must lie in (0, 1]"
            )

    def groups(self, documents: DataFrame, count_links: bool = True) -> DataFrame:
        """Return one row per ``doc_id``: ``n_shingles``, ``component_id`` and optionally ``n_links``.

        ``component_id`` is the smallest id in the connected component, and ``n_links`` counts the
        directly linked documents, including exact duplicates. Counting requires comparing all pairs
        in a cluster of texts near the threshold; grouping alone is still exact and compares far
        fewer. Rows with a null id are dropped and other columns are ignored. Rows that share an id
        are treated as one document, using the text with the highest hash.
        """
        groups = self._groups(documents, count_links).drop("version", "is_repeated")
        return groups if count_links else groups.drop("n_links")

    def keep_one_per_group(self, documents: DataFrame) -> DataFrame:
        """Deduplicate to one row per group, with the smallest id. Rows with a null id are all kept.

        A Bloom filter limits the shuffle mostly to texts that are dropped or have a duplicate id.
        """
        groups = self._groups(documents, counts_links=False)
        duplicates = groups.filter("doc_id != component_id OR is_repeated")
        rows = documents.select(*text_key_columns(), struct("*").alias("row")).filter(
            "doc_id IS NOT NULL"
        )
        canonical_keys = groups.filter("doc_id = component_id").select(TEXT_KEY)
        deduped = bloom_prefilter(rows, duplicates, ["doc_id"]).join(
            canonical_keys, TEXT_KEY
        )
        deduped = deduped.dropDuplicates(TEXT_KEY).unionByName(
            bloom_rejected_rows(rows, duplicates, ["doc_id"])
        )
        return deduped.select("row.*").union(documents.filter("doc_id IS NULL"))

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _groups(self, documents: DataFrame, counts_links: bool) -> DataFrame:
        texts = documents.select(*text_key_columns(), clean_text()).filter(
            "doc_id IS NOT NULL"
        )
        shingler = Shingler.fit(texts, self.shingle_words, self.n_counters)
        with scratch_tables(documents.sparkSession) as checkpoint:
            profiles = checkpoint(self._profiles(texts, shingler))
            max_version = F.max(struct("version", "digest", "n_shingles")).alias("text")
            unique_docs = profiles.groupBy("doc_id").agg(
                max_version, expr("count(*) > 1 AS is_repeated")
            )
            unique_docs = checkpoint(
                unique_docs.select("doc_id", "text.*", "is_repeated")
            )
            sets = checkpoint(_deduplicate_sets(unique_docs))
            candidates = checkpoint(_assign_cells(profiles, sets, checkpoint))
            cell_join = CellJoin(
                texts,
                shingler,
                self._ratio,
                self.tile_shingles,
                checkpoint,
                counts_links,
            )
            links = checkpoint(cell_join.links(candidates))

            edges = links.filter("root < doc_id").selectExpr(
                "doc_id AS node", "root AS other"
            )
            roots = connected_components(edges, checkpoint).toDF("doc_id", "root")
            self_links = sets.selectExpr("*", "doc_id AS root", "n_rows - 1 AS n_links")
            links_by_set = (
                self_links.unionByName(links, True)
                .unionByName(roots, True)
                .groupBy("doc_id")
            )
            set_stats = links_by_set.agg(
                F.max("digest").alias("digest"),
                F.max("n_rows").alias("n_rows"),
                F.min("root").alias("component_id"),
                F.sum("n_links").alias("n_links"),
            )
            grouped_docs = salted_join(
                unique_docs.filter("n_shingles > 0"),
                checkpoint(set_stats.drop("doc_id")),
                "digest",
                "doc_id",
            ).select(*TEXT_KEY, "n_shingles", "component_id", "n_links", "is_repeated")
            empty_docs = unique_docs.filter("n_shingles = 0")
            singletons = empty_docs.selectExpr(
                *TEXT_KEY, "0L", "doc_id", "0L", "is_repeated"
            )
            return stored(grouped_docs.union(singletons))

    def _profiles(self, texts: DataFrame, shingler: Shingler) -> DataFrame:
        """Compute the digest, size and extended ``prefix`` of each text's shingle set.

        A similar set must share at least one of the first ``n_core`` prefix tokens, and at least
        ``n_needed`` prefix tokens in total.
        """

        def profile_batch(batch: pa.RecordBatch) -> Columns:
            tokens, offsets = shingler.sets(batch["text"])
            sizes = np.diff(offsets)
            n_core = prefix_lengths(sizes, self._ratio)
            lengths = np.minimum(n_core + n_core // _PREFIX_EXTENSION_DIVISOR, sizes)
            min_match_size = sizes - n_core + 1
            min_extension = (
                prefix_lengths(min_match_size, self._ratio) // _PREFIX_EXTENSION_DIVISOR
            )
            prefixes = tokens[concat_ranges(offsets[:-1], lengths)].view(np.int64)
            return {
                "doc_id": batch["doc_id"],
                "version": batch["version"],
                "digest": [
                    xxhash.xxh3_128_digest(tokens[a:b]) for a, b in pairwise(offsets)
                ],
                "n_shingles": sizes,
                "n_core": n_core,
                "n_needed": np.minimum(1 + min_extension, min_match_size),
                "prefix": to_list_array(prefixes, lengths_to_offsets(lengths)),
            }

        columns = "digest binary, n_shingles bigint, n_core int, n_needed int, prefix array<bigint>"
        return map_chunks(
            texts, profile_batch, f"doc_id bigint, version bigint, {columns}"
        )


def _deduplicate_sets(documents: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty set, with its smallest id and its document count."""
    first_doc = F.min(struct(*TEXT_KEY, "n_shingles")).alias("first")
    by_digest = documents.filter("n_shingles > 0").groupBy("digest")
    return by_digest.agg(first_doc, expr("count(*) AS n_rows")).select(
        "digest", "first.*", "n_rows"
    )


def _assign_cells(
    profiles: DataFrame, sets: DataFrame, checkpoint: CheckpointFn
) -> DataFrame:
    """Return the sets that pass the prefix filter, with their ``cells`` and ``centrality``.

    ``centrality`` is the summed frequency of the prefix tokens that a set shares with other sets.
    """
    set_profiles = profiles.join(sets, TEXT_KEY, "left_semi").dropDuplicates(TEXT_KEY)
    postings = set_profiles.selectExpr(
        "*", "posexplode(prefix) AS (place, token)"
    ).selectExpr("doc_id", "token", "n_needed", "place < n_core AS is_core")
    token_stats = postings.groupBy("token").agg(
        expr("count(*) AS n_rows"),
        expr("if(count_if(is_core) > 1, min(doc_id), NULL) AS cell"),
    )
    shared_postings = salted_join(
        postings, checkpoint(token_stats.filter("n_rows > 1")), "token", "doc_id"
    )
    candidates = shared_postings.groupBy("doc_id").agg(
        expr("collect_set(if(is_core, cell, NULL)) AS cells"),
        expr("sum(n_rows) AS centrality"),
        expr("count(*) >= max(n_needed) AS may_link"),
    )
    return candidates.filter("may_link").join(
        sets.withColumnRenamed("n_rows", "n_copies"), "doc_id"
    )
