"""Deduplicate substrings across documents using prefix-partitioned suffix trees.

The partitioning follows Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree
Construction for Very Long Strings" (VLDB 2011), applied to the sparse tree in ``suffix_tree``:

1. Count the suffixes' shortest prefixes. A prefix found in only one document cannot produce a
   cross-document duplicate, so its text is never shuffled.
2. Shuffle the remaining suffixes as *segments* (also called stretches): the words of consecutive
   windows that share a prefix.
3. Extend the prefix of any group that does not fit in memory until it does. No prefix can split
   identical segments, so these are deduplicated first, keeping the smallest id.
4. Build each group's subtree in a task. Its deep internal nodes identify the duplicate windows,
   which are merged into maximal duplicate spans per document.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    lit,
    sha2,
    struct,
    unhex,
)

from meterloom.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    to_byte_buffers,
    count_true_per_list,
    span_coverage_mask,
    parent_indices,
    run_offsets,
)
from meterloom.llm.batches import (
    TEXT_KEY,
    Columns,
    clean_text,
    map_chunks,
    map_whole_groups,
    text_key_columns,
    with_text_columns,
)
from meterloom.llm.shuffles import CheckpointFn, salted_join, scratch_tables, stored
from meterloom.llm.suffix_tree import (
    TokenWindows,
    min_doc_id_per_window,
    prefix_lengths,
)
from meterloom.llm.tokens import split_words
from meterloom.operators.joins import join_summary, bloom_prefilter, bloom_rejected_rows

_SPAN_NAMES = [*TEXT_KEY, "start", "end"]
_SPAN = "doc_id bigint, version bigint, start bigint, end bigint"
_STRETCH = f"{_SPAN}, prefix bigint, text string"
_RESULT = (
    "n_words bigint, n_removed bigint, repeats array<struct<start:bigint,end:bigint>>, "
    "kept_text string"
)

_MAX_WINDOWS_PER_STRETCH = 256


@dataclass(frozen=True)
class SubstringDedup:
    """Removes every run of ``window_words`` words that also occurs under a smaller ``doc_id``.

    Matching uses the original input, not the deduplicated text, and duplicates within a single
    document are kept. ``group_words`` limits the words per subtree and does not affect the result.
    """

    window_words: int = 50
    group_words: int = 250_000

    def __post_init__(self):
        if self.window_words < 1:
            raise ValueError("A window needs at least one word")

    def remove_repeats(self, documents: DataFrame) -> DataFrame:
        """Add ``n_words``, ``n_removed``, ``repeats`` and ``kept_text`` to every row.

        ``repeats`` lists the maximal removed spans as half-open word index ranges. ``kept_text`` is
        the original text without those words and their trailing whitespace. Existing columns with
        these names are replaced. Rows that share an id are not deduplicated against each other,
        and rows with a null id are excluded from matching.
        """
        rows = documents.select(*text_key_columns(), struct("*").alias("row"))
        texts = documents.select(*text_key_columns(), clean_text())
        with scratch_tables(documents.sparkSession) as checkpoint:
            spans = self._repeated_spans(texts.filter("doc_id IS NOT NULL"), checkpoint)
            span_set = collect_set(struct("start", "end")).alias("spans")
            text_spans = stored(spans.groupBy(*TEXT_KEY).agg(span_set))
        annotated = bloom_prefilter(rows, text_spans, ["doc_id"]).join(
            text_spans, TEXT_KEY, "left"
        )
        annotated = annotated.unionByName(
            bloom_rejected_rows(rows, text_spans, ["doc_id"]), True
        )
        annotated = annotated.select(
            col("row").withField("repeats", col("spans")).alias("row")
        )
        return with_text_columns(
            annotated.select("row.*"), _remove_spans, _RESULT, col("repeats")
        )

    def _repeated_spans(self, texts: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
        segments = checkpoint(self._shared_stretches(texts, checkpoint))
        segment_dfs, span_dfs = [], []
        for next_prefix_words in [*prefix_lengths(self.window_words)[1:], None]:
            group_sizes = segments.groupBy("prefix").agg(
                expr("sum(end - start) AS n_words")
            )
            oversized_groups = checkpoint(
                group_sizes.filter(col("n_words") > self.group_words)
            )
            if oversized_groups.isEmpty():
                break
            with_sizes = join_summary(segments, oversized_groups, ["prefix"], "left")
            segment_dfs.append(with_sizes.filter("n_words IS NULL").drop("n_words"))
            skewed_segments = _with_min_doc_id(
                with_sizes.filter("n_words IS NOT NULL"), checkpoint
            )
            span_dfs.append(
                skewed_segments.filter("doc_id > holder").select(_SPAN_NAMES)
            )
            segments = (
                skewed_segments.filter("doc_id = holder")
                .select(segments.columns)
                .distinct()
            )
            if next_prefix_words:
                segments = checkpoint(self._lengthen(segments, next_prefix_words))
        all_segments = reduce(DataFrame.unionByName, segment_dfs, segments)
        subtree_spans = map_whole_groups(
            all_segments, ["prefix"], self._search_subtrees, _SPAN
        )
        return reduce(DataFrame.union, span_dfs, subtree_spans)

    def _shared_stretches(
        self, texts: DataFrame, checkpoint: CheckpointFn
    ) -> DataFrame:
        """Return the segments whose shortest prefix occurs in more than one document."""
        min_prefix_words = prefix_lengths(self.window_words)[0]

        def extract_prefixes(batch: pa.RecordBatch) -> Columns:
            windows = TokenWindows(batch["text"], self.window_words)
            prefixes = windows.prefixes(min_prefix_words)
            run_starts = run_offsets(windows.texts, prefixes)[:-1]
            doc_ids = batch["doc_id"].take(windows.texts[run_starts])
            return {"doc_id": doc_ids, "prefix": prefixes[run_starts]}

        def extract_segments(batch: pa.RecordBatch) -> Columns:
            return self._stretches(batch, min_prefix_words, batch["prefixes"].flatten())

        doc_prefixes = checkpoint(
            map_chunks(
                texts.drop("version"), extract_prefixes, "doc_id long, prefix long"
            )
        )
        prefix_stats = doc_prefixes.groupBy("prefix").agg(
            count("*").alias("n_rows"),
            (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
        )
        shared = salted_join(
            doc_prefixes,
            checkpoint(prefix_stats.filter("is_shared")),
            "prefix",
            "doc_id",
        )
        shared_by_doc = checkpoint(
            shared.groupBy("doc_id").agg(collect_set("prefix").alias("prefixes"))
        )
        candidates = bloom_prefilter(texts, shared_by_doc, ["doc_id"]).join(
            shared_by_doc, "doc_id"
        )
        return map_chunks(
            candidates.withColumn("start", lit(0)), extract_segments, _STRETCH
        )

    def _lengthen(self, segments: DataFrame, prefix_words: int) -> DataFrame:
        return map_chunks(
            segments, lambda batch: self._stretches(batch, prefix_words), _STRETCH
        )

    def _stretches(
        self,
        batch: pa.RecordBatch,
        prefix_words: int,
        allowed_prefixes: pa.Array | None = None,
    ) -> Columns:
        """Split texts into segments. ``start`` is each text's word offset within its document."""
        windows = TokenWindows(batch["text"], self.window_words)
        prefixes = windows.prefixes(prefix_words)
        runs = run_offsets(windows.texts, prefixes)
        run_ids = parent_indices(runs)
        split_ids = (
            np.arange(len(prefixes)) - runs[run_ids]
        ) // _MAX_WINDOWS_PER_STRETCH
        offsets = run_offsets(run_ids, split_ids)
        first_windows = offsets[:-1]
        last_windows = offsets[1:] - 1
        if allowed_prefixes is not None:
            is_allowed = pc.is_in(prefixes[first_windows], allowed_prefixes).to_numpy(
                zero_copy_only=False
            )
            first_windows = first_windows[is_allowed]
            last_windows = last_windows[is_allowed]

        words = windows.words
        last_words = windows.starts[last_windows] + self.window_words - 1
        word_sizes = pc.binary_length(words.vocabulary).to_numpy()
        starts = words.starts[windows.starts[first_windows]].tolist()
        ends = (words.starts[last_words] + word_sizes[words.codes[last_words]]).tolist()
        data = to_byte_buffers(batch["text"])[0].tobytes()
        return _spans(batch, windows, first_windows, last_windows) | {
            "prefix": prefixes[first_windows],
            "text": [data[start:end] for start, end in zip(starts, ends)],
        }

    def _search_subtrees(self, batch: pa.RecordBatch) -> Columns:
        windows = TokenWindows(batch["text"], self.window_words)
        doc_ids = batch["doc_id"].to_numpy()
        is_duplicate = min_doc_id_per_window(windows, doc_ids) < doc_ids[windows.texts]
        offsets = run_offsets(windows.texts, is_duplicate)
        run_mask = is_duplicate[offsets[:-1]]
        return _spans(batch, windows, offsets[:-1][run_mask], offsets[1:][run_mask] - 1)


def _with_min_doc_id(segments: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    """Add ``holder``, the minimum ``doc_id`` among segments with identical text."""
    hashed = segments.withColumn("digest", unhex(sha2("text", 256)))
    digest_stats = hashed.groupBy("digest").agg(
        expr("count(*) AS n_rows"), expr("min(doc_id) AS holder")
    )
    return checkpoint(salted_join(hashed, checkpoint(digest_stats), "digest", "doc_id"))


def _spans(
    batch: pa.RecordBatch,
    windows: TokenWindows,
    first_windows: np.ndarray,
    last_windows: np.ndarray,
) -> Columns:
    """Convert runs of windows to half-open word spans within their documents."""
    rows = windows.texts[first_windows]
    shift = batch["start"].to_numpy()[rows] - windows.words.bounds[rows]
    return {
        "doc_id": batch["doc_id"].take(rows),
        "version": batch["version"].take(rows),
        "start": windows.starts[first_windows] + shift,
        "end": windows.starts[last_windows] + windows.length + shift,
    }


def _remove_spans(texts: pa.Array, spans: pa.Array) -> Columns:
    words = split_words(texts)
    n_spans = pc.list_value_length(spans).fill_null(0).to_numpy()
    shift = np.repeat(words.bounds[:-1], n_spans)
    starts, ends = (field.to_numpy() + shift for field in spans.flatten().flatten())
    is_removed = span_coverage_mask(starts, ends, len(words.codes))

    text_indices = parent_indices(words.bounds)
    runs = run_offsets(text_indices, is_removed)
    starts = runs[:-1][is_removed[runs[:-1]]]
    ends = runs[1:][is_removed[runs[:-1]]]
    rows = text_indices[starts]
    merged_spans = pa.StructArray.from_arrays(
        [starts - words.bounds[rows], ends - words.bounds[rows]], ["start", "end"]
    )
    span_offsets = np.searchsorted(starts, words.bounds)

    data, text_offsets = to_byte_buffers(texts)
    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(data))[ends], text_offsets[rows + 1]
    )
    kept_ranges = zip([0, *byte_ends], [*byte_starts, len(data)])
    kept_offsets = (
        text_offsets - lengths_to_offsets(byte_ends - byte_starts)[span_offsets]
    )
    return {
        "n_words": words.counts,
        "n_removed": count_true_per_list(is_removed, words.bounds),
        "repeats": to_list_array(merged_spans, span_offsets),
        "kept_text": to_binary_array(
            np.concatenate([data[a:b] for a, b in kept_ranges]), kept_offsets
        ),
    }
