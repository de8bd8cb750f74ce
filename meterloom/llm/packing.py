"""Pack tokenised documents into as few training sequences as possible."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from meterloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from meterloom.llm.batches import Columns, clean_text, map_chunks, broadcast_per_worker
from meterloom.llm.packing_plan import PackingPattern, plan_sequences
from meterloom.llm.shuffles import stored
from meterloom.llm.tokens import TokenCache, expand_fragment_ids, split_fragments
from meterloom.sources.tables import create_small_dataframe

SEQUENCE_TOKENS = 4096

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_SLOTS_SCHEMA = (
    "length long, first long, n_slots long, each long, sequence_id long, offset long"
)

_FRAGMENTS_PER_CALL = 256
_SENTINEL = "!"

# Sample text covering every type of boundary that ``split_fragments`` splits on.
_PROBE_TEXT = "Of it's, a 1 b.c:d;e! f?) g\nh.\nI  j \n"


def tokenize_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian 32-bit
    integers). Null or empty text yields one piece containing only ``end_id``. Each row is a separate
    document, even if its id is null or duplicated, and other columns are ignored. The tokenizer must
    split on spaces before merging, as byte-level and word-level tokenizers do.
    """
    get_encoder = broadcast_per_worker(documents, _CachingEncoder(tokenizer_file))

    def tokenize_chunk(chunk: pa.RecordBatch) -> Columns:
        ids, offsets = get_encoder().encode(chunk["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
        n_ids = np.diff(offsets) + 1
        n_pieces = -(-n_ids // capacity)
        row_indices = parent_indices(lengths_to_offsets(n_pieces))
        piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        lengths = np.minimum(n_ids[row_indices] - piece_indices * capacity, capacity)
        return {
            "doc_id": chunk["doc_id"].take(row_indices),
            "piece": piece_indices,
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": to_binary_array(ids, lengths_to_offsets(lengths) * ids.itemsize),
        }

    return map_chunks(
        documents.select("doc_id", clean_text()), tokenize_chunk, _PIECE_SCHEMA
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, replacing any columns with those names.

    The driver collects only the piece count per length and plans a numbered slot for each piece.
    Pieces are numbered per length and input partition to avoid skew on common lengths. Pieces of
    equal length are interchangeable in the plan, and those from earlier partitions are assigned
    first. Raises ``ValueError`` if a length is null or outside the range 1 to ``capacity``.
    """
    row_struct = struct("*").alias("row")
    rows = pieces.drop("sequence_id", "offset").select("length", row_struct)
    rows = stored(rows.withColumn("block", spark_partition_id()))
    block_counts = stored(rows.groupBy("length", "block").agg(count("*").alias("n")))
    length_counts = dict(
        block_counts.groupBy("length").agg(F.sum("n")).take(capacity + 1)
    )
    if not all(
        length is not None and 0 < length <= capacity for length in length_counts
    ):
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")

    block_offset = F.sum("n").over(Window.partitionBy("length").orderBy("block")) - col(
        "n"
    )
    block_window = Window.partitionBy("length", "block").orderBy(xxhash64("row"))
    numbered = (
        rows.withColumn("place", row_number().over(block_window) - 1)
        .join(block_counts.withColumn("earlier", block_offset), ["length", "block"])
        .join(
            broadcast(
                _slots(pieces.sparkSession, plan_sequences(length_counts, capacity))
            ),
            "length",
        )
        .withColumn("slot", expr("earlier + place - first"))
    )
    return numbered.filter("slot >= 0 AND slot < n_slots").selectExpr(
        "row.*",
        "sequence_id + slot DIV each AS sequence_id",
        "offset + slot % each * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with concatenated ``ids`` and per-piece ``doc_ids`` and ``offsets``."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts
    )
    return sequences.selectExpr(
        "sequence_id",
        "n_tokens",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
        "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
    )


class _CachingEncoder:
    """Produces the same ids as ``tokenizers``, caching the result for each distinct fragment."""

    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        if not self._splits_at_cuts(finely=False):
            raise ValueError("The tokenizer must split at spaces before it merges")
        self._finely = self._splits_at_cuts(finely=True)
        self._mark, self._ends_word = self._word_ends()
        self._memo = TokenCache(self._encode_each)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        fragments = split_fragments(texts, self._finely)
        return expand_fragment_ids(fragments, self._memo.look_up(fragments.vocabulary))

    def _encode_each(self, fragments: list[str]) -> Iterator[bytes]:
        for batch in batched(fragments, _FRAGMENTS_PER_CALL):
            words = [
                part
                for part in batch
                if self._finely and part.removeprefix(" ").isalpha()
            ]
            encoded = dict(zip(words, self._encode_as_one_text(words)))
            remaining = [part for part in batch if part not in encoded]
            encoded.update(zip(remaining, self._encode_separately(remaining)))
            yield from map(encoded.get, batch)

    def _encode_as_one_text(self, words: list[str]) -> list[bytes]:
        """Encode words as one delimited string (fast path). Return [] if word boundaries are lost."""
        text = self._mark.join([*words, ""])
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        ids = np.array(encoding.ids, np.int32)
        ends = np.flatnonzero(self._ends_word[ids])
        if len(ends) != len(words):
            return []
        return _slice_token_ids(
            ids, np.append(0, ends + 1), ends if self._mark == _SENTINEL else ends + 1
        )

    def _encode_separately(self, parts: list[str]) -> list[bytes]:
        encoding = self._tokenizer.encode(
            parts, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(parts) + 1))
        return _slice_token_ids(np.array(encoding.ids, np.int32), offsets, offsets[1:])

    def _word_ends(self) -> tuple[str, np.ndarray]:
        """Return the word delimiter and a boolean mask of the token ids that mark a word's end.

        If the vocabulary has an end-of-word suffix, a space is sufficient and adds no token.
        """
        vocabulary = self._tokenizer.get_vocab()
        is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        if suffix and not self._tokenizer.encode(" ", add_special_tokens=False).ids:
            is_word_end[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
            return " ", is_word_end
        is_word_end[self._tokenizer.encode(_SENTINEL, add_special_tokens=False).ids] = (
            True
        )
        return _SENTINEL, is_word_end

    def _splits_at_cuts(self, finely: bool) -> bool:
        """Check that no fragment boundary falls inside a pre-tokenised word or an added token."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        text = _PROBE_TEXT + " ".join(token.content for token in added_tokens.values())
        fragments = split_fragments(pa.array([text]), finely)
        parts = fragments.vocabulary.take(fragments.codes).cast(pa.string()).to_pylist()
        text_ids, *fragment_ids = self._encode_separately([text, *parts])
        if pre_tokenizer is None or text_ids != b"".join(fragment_ids):
            return False
        word_spans = [span for _, span in pre_tokenizer.pre_tokenize_str(_PROBE_TEXT)]
        return not any(
            start < boundary < end
            for start, end in word_spans
            for boundary in fragments.starts
        )


def _slice_token_ids(
    ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[bytes]:
    buffer, item_size = ids.tobytes(), ids.itemsize
    return [
        buffer[item_size * start : item_size * end]
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def _slots(spark: SparkSession, patterns: list[PackingPattern]) -> DataFrame:
    """Build one row per pattern and length, mapping a range of pieces to sequences and offsets."""
    records, n_assigned, sequence_id = [], {}, 0
    for pattern in patterns:
        offset = 0
        for length, n_per_sequence in sorted(pattern.pieces.items(), reverse=True):
            first_slot = n_assigned.get(length, 0)
            n_slots = n_per_sequence * pattern.n_sequences
            slot_range = {
                "length": length,
                "first": first_slot,
                "n_slots": n_slots,
                "each": n_per_sequence,
            }
            records.append(slot_range | {"sequence_id": sequence_id, "offset": offset})
            n_assigned[length] = first_slot + n_slots
            offset += n_per_sequence * length
        sequence_id += pattern.n_sequences
    return create_small_dataframe(spark, records, _SLOTS_SCHEMA)
