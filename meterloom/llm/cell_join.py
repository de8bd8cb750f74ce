"""Tiled similarity join of the shingle sets within each cell, for cells of any size.

Each task compares two tiles of a cell and returns a spanning forest and link counts instead of
materializing the pairs. Large clusters of near-duplicates are first resolved in linear time:
Jaccard distance is a metric, so all sets within half the maximum distance of a pivot are linked to
each other. They form a *clique*, whose tiles only need comparing with the cell's other tiles.

When link counts are not needed, the full maximum distance can be used, since those sets are all
connected through the pivot. Any sets known to be connected can then be treated as a clique, and
comparing adjacent tiles first connects most of a looser cluster.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_min, ceil, col, explode, expr, least, lit

from meterloom.llm.arrays import lengths_to_offsets, concat_ranges
from meterloom.llm.batches import (
    TEXT_KEY,
    Columns,
    group_offsets,
    map_chunks,
    map_whole_groups,
)
from meterloom.llm.components import connected_components
from meterloom.llm.shingles import Shingler
from meterloom.llm.shuffles import CheckpointFn, salted_join
from meterloom.llm.skip_join import SkipJoin
from meterloom.operators.joins import bloom_prefilter
from meterloom.sources.tables import create_small_dataframe

_LINKS_SCHEMA = "doc_id bigint, root bigint, n_links bigint"
_TILE_PAIR_KEYS = ["cell", "low_tile", "high_tile"]

# Fixed overhead added to each set's shingle count. It bounds the number of sets per tile.
_SET_WEIGHT = 250

# Comparing adjacent tiles first shuffles each text twice, so it only pays off above this many tiles.
_SMALL_CELL_TILES = 4


@dataclass(frozen=True)
class CellJoin:
    """Finds similar shingle sets within each cell, recomputing the sets from ``texts``.

    If ``counts_links`` is false, the roots are still exact but ``n_links`` may be overcounted.
    """

    texts: DataFrame
    shingler: Shingler
    threshold: Fraction
    tile_shingles: int
    store: CheckpointFn
    counts_links: bool

    def links(self, candidates: DataFrame) -> DataFrame:
        """Return rows of ``doc_id``, a ``root`` id connected to it, and a partial ``n_links`` count.

        ``candidates`` has one row per set, with its key, ``n_shingles``, ``n_copies``, ``cells``
        and ``centrality``.
        """
        entries = self._entries(candidates)
        cliques = self._cliques(
            entries.filter(col("cell_weight") > 2 * self.tile_shingles)
        )
        tiled = self._tiled(entries, cliques)
        large_cell_entries = tiled.filter(col("n_outer") > _SMALL_CELL_TILES)
        if not (self.counts_links or large_cell_entries.isEmpty()):
            cliques = self._connect_neighbours(large_cell_entries, cliques)
            tiled = self._tiled(entries, cliques)
        rows = self._with_texts(tiled).selectExpr(
            "* EXCEPT (n_partners)", "explode(sequence(0, n_partners - 1)) AS turn"
        )
        return self._meet(rows, "if(turn < tile OR n_tiles = 1, turn, turn + 1)").union(
            cliques
        )

    def _meet(self, df: DataFrame, other_tile: str) -> DataFrame:
        keys = (
            f"least(tile, {other_tile}) AS low_tile",
            f"greatest(tile, {other_tile}) AS high_tile",
        )
        join_fn = partial(_join_tiles, self.shingler, self.threshold)
        return map_whole_groups(
            df.selectExpr("*", *keys), _TILE_PAIR_KEYS, join_fn, _LINKS_SCHEMA
        )

    def _connect_neighbours(self, tiled: DataFrame, cliques: DataFrame) -> DataFrame:
        """Compare adjacent tiles and expand the cliques into connected components."""
        rows = self._with_texts(tiled).selectExpr(
            "*", "0 AS turn", "explode(array(-1, 1)) AS side"
        )
        links = self._meet(rows, "pmod(tile + side, n_tiles)").union(cliques)
        edges = links.filter("root < doc_id").selectExpr(
            "doc_id AS node", "root AS other"
        )
        components = connected_components(edges, self.store)
        members = components.union(
            components.selectExpr("other AS node", "other").distinct()
        )
        return self.store(
            members.selectExpr("node AS doc_id", "other AS root", "1L AS n_links")
        )

    def _entries(self, candidates: DataFrame) -> DataFrame:
        """Explode to one row per set and cell, with the set's earlier cells and the cell's pivot."""
        entries = candidates.withColumn("cell", explode("cells")).withColumns(
            {
                "earlier": expr("filter(cells, other -> other < cell)"),
                "home": array_min("cells"),
                "weight": least(
                    col("n_shingles") + _SET_WEIGHT, lit(self.tile_shingles)
                ),
            }
        )
        cell_stats = entries.groupBy("cell").agg(
            expr("count(*) AS n_rows"),
            expr("sum(weight) AS cell_weight"),
            expr("min(struct(-centrality, -n_copies, doc_id, version)) AS pivot"),
            # Skip a cell if all its members share an earlier first cell, which covers their pairs.
            expr("min(home) < max(home) OR min(home) = cell AS is_needed"),
        )
        cell_stats = cell_stats.filter("is_needed AND n_rows > 1").selectExpr(
            "cell",
            "n_rows",
            "cell_weight",
            "struct(pivot.doc_id, pivot.version) AS pivot",
        )
        entries = entries.select(*TEXT_KEY, "n_copies", "weight", "cell", "earlier")
        return self.store(
            salted_join(entries, self.store(cell_stats), "cell", "doc_id")
        )

    def _cliques(self, large_cell_entries: DataFrame) -> DataFrame:
        """Return the links among sets that are close to the pivot of their largest cell."""
        if large_cell_entries.isEmpty():
            return create_small_dataframe(
                large_cell_entries.sparkSession, [], _LINKS_SCHEMA
            )
        pivot = expr("max(struct(cell_weight, pivot)).pivot AS pivot")
        sets = self.store(large_cell_entries.groupBy(*TEXT_KEY, "n_copies").agg(pivot))
        pivots = (
            sets.groupBy("pivot").agg(expr("count(*) AS n_rows")).select("*", "pivot.*")
        )
        pivots = self._with_texts(pivots).selectExpr(
            "pivot", "n_rows", "text AS pivot_text"
        )
        paired = salted_join(
            self._with_texts(sets), self.store(pivots), "pivot", "doc_id"
        )
        radius = (1 - self.threshold) / (2 if self.counts_links else 1)
        find_close = partial(_find_sets_near_pivot, self.shingler, radius)
        close = self.store(
            map_chunks(paired, find_close, "doc_id long, n_copies long, pivot long")
        )
        clique_stats = close.groupBy("pivot").agg(
            *map(
                expr,
                ("count(*) AS n_rows", "min(doc_id) AS root", "sum(n_copies) AS n_all"),
            )
        )
        members = salted_join(close, self.store(clique_stats), "pivot", "doc_id")
        return self.store(
            members.selectExpr("doc_id", "root", "n_all - n_copies AS n_links")
        )

    def _tiled(self, entries: DataFrame, cliques: DataFrame) -> DataFrame:
        """Assign each entry a ``tile`` and the number of leading tiles to compare it with.

        The cell's largest clique by weight fills the last tiles, which need not be compared with
        each other.
        """

        def count_tiles(weight_expr: str) -> Column:
            return ceil(expr(weight_expr) / self.tile_shingles)

        entries = entries.join(
            cliques.selectExpr("doc_id", "root AS clique"), "doc_id", "left"
        )
        largest_clique = "max(if(clique IS NULL, NULL, struct(weight, clique)))"
        clique_stats = entries.groupBy("cell", "clique").agg(
            expr("count(*) AS n_rows"), expr("sum(weight) AS weight")
        )
        cell_stats = clique_stats.groupBy("cell").agg(
            expr("sum(n_rows) AS n_rows"),
            expr(f"{largest_clique}.clique AS inner_clique"),
            count_tiles(f"ifnull({largest_clique}.weight, 0)").alias("n_inner"),
            count_tiles(f"sum(weight) - ifnull({largest_clique}.weight, 0)").alias(
                "n_outer"
            ),
        )
        entry_columns = [*TEXT_KEY, "n_copies", "cell", "earlier", "clique"]
        cell_stats = self.store(cell_stats.filter("n_outer > 0"))
        return salted_join(
            entries.select(entry_columns), cell_stats, "cell", "doc_id"
        ).selectExpr(
            *(*entry_columns, "n_outer"),
            "n_outer + n_inner AS n_tiles",
            """if(clique = inner_clique, n_outer + pmod(xxhash64(doc_id), n_inner),
                  pmod(xxhash64(doc_id), n_outer)) AS tile""",
            "if(clique = inner_clique, n_outer, greatest(n_outer + n_inner - 1, 1)) AS n_partners",
        )

    def _with_texts(self, df: DataFrame) -> DataFrame:
        filtered_texts = bloom_prefilter(self.texts, df, ["doc_id"]).dropDuplicates(
            TEXT_KEY
        )
        return df.join(filtered_texts, TEXT_KEY)


def _find_sets_near_pivot(
    shingler: Shingler, radius: Fraction, batch: pa.RecordBatch
) -> Columns:
    def to_shingle_sets(texts: pa.Array) -> list[np.ndarray]:
        tokens, offsets = shingler.sets(texts)
        return np.split(tokens, offsets[1:-1])

    def is_close(left: np.ndarray, right: np.ndarray) -> bool:
        n_shared = len(np.intersect1d(left, right, assume_unique=True))
        return n_shared >= (1 - radius) * (len(left) + len(right) - n_shared)

    pivots = batch["pivot_text"].dictionary_encode()
    pivot_sets = to_shingle_sets(pivots.dictionary)
    row_pivot_sets = (pivot_sets[i] for i in pivots.indices.to_pylist())
    close = batch.filter(
        list(map(is_close, to_shingle_sets(batch["text"]), row_pivot_sets))
    )
    pivot_ids = close["pivot"].field("doc_id")
    return {
        "doc_id": close["doc_id"],
        "n_copies": close["n_copies"],
        "pivot": pivot_ids,
    }


def _join_tiles(
    shingler: Shingler, threshold: Fraction, batch: pa.RecordBatch
) -> Columns:
    tokens, offsets = shingler.sets(batch["text"])
    sizes = np.diff(offsets)
    ids = batch["doc_id"].to_numpy()
    metadata = batch.drop_columns("text")
    roots = ids.copy()
    n_links = np.zeros(len(ids), np.int64)
    for start, end in pairwise(group_offsets(batch, _TILE_PAIR_KEYS)):
        order = start + np.argsort(sizes[start:end], kind="stable")
        ordered_tokens = tokens[concat_ranges(offsets[order], sizes[order])]
        index = SkipJoin(ordered_tokens, lengths_to_offsets(sizes[order]), threshold)
        roots[order], n_links[order] = _aggregate_links(index, metadata.take(order))
    has_links = n_links > 0
    return {
        "doc_id": ids[has_links],
        "root": roots[has_links],
        "n_links": n_links[has_links],
    }


def _aggregate_links(
    index: SkipJoin, sets: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the matches in a tile pair to each set's root and number of linked documents."""
    pair_mask = _uncounted_pair_mask(sets)
    n_copies = sets["n_copies"].to_numpy()
    roots = sets["doc_id"].to_numpy().copy()
    n_links = np.zeros(len(sets), np.int64)
    for probe, matches in index.answers(pair_mask.any(axis=1)):
        linked = matches[pair_mask[probe, matches]]
        n_links[probe] += n_copies[linked].sum()
        n_links[linked] += n_copies[probe]
        other_roots = roots[linked][roots[linked] != roots[probe]]
        if len(other_roots):
            roots_to_merge = np.append(other_roots, roots[probe])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return roots, n_links


def _uncounted_pair_mask(sets: pa.RecordBatch) -> np.ndarray:
    """Return a mask of the pairs not already counted by a clique, earlier cell or earlier turn."""
    counted_groups: dict[tuple[str, int], list[int]] = {}
    for i, row in enumerate(
        sets.select(["earlier", "tile", "turn", "clique"]).to_pylist()
    ):
        for cell in row["earlier"]:
            counted_groups.setdefault(("cell", cell), []).append(i)
        if row["clique"] is not None:
            counted_groups.setdefault(("clique", row["clique"]), []).append(i)
        if row["turn"]:
            counted_groups.setdefault(("tile", row["tile"]), []).append(i)
    pair_mask = ~np.tri(len(sets), dtype=bool)
    for indices in counted_groups.values():
        if len(indices) > 1:
            outside_group = np.ones(len(sets), bool)
            outside_group[indices] = False
            pair_mask[indices] &= outside_group
    return pair_mask
