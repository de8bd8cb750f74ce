"""Count byte-level BPE tokens by applying merge rules, without looking up token ids."""

import heapq
import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from meterloom.llm.arrays import lengths_to_offsets
from meterloom.llm.batches import Columns, broadcast_per_worker, with_text_columns
from meterloom.llm.tokens import TokenCache, may_split_any, split_fragments

MergeRanks = dict[tuple[str, str], int]


def count_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` to every row, replacing existing columns with these names.

    ``tokenizer_file`` defines a byte-level BPE tokenizer in the ``tokenizers`` format. Counts match
    its output with no special tokens added. A special token appearing in a text counts as one
    token. Null and empty texts have zero tokens. Rows are processed independently, so ids may be
    null or duplicated.
    """
    counter = TokenCounter(json.loads(Path(tokenizer_file).read_text("utf-8")))
    get_cache = broadcast_per_worker(documents, TokenCache(counter.count_each))

    def count_batch(texts: pa.Array) -> Columns:
        fragments = split_fragments(texts, finely=True)
        counts = np.array(get_cache().look_up(fragments.vocabulary), np.int64)[
            fragments.codes
        ]
        n_tokens = np.diff(lengths_to_offsets(counts)[fragments.bounds])
        return {"n_bytes": pc.binary_length(texts), "n_tokens": n_tokens}

    return with_text_columns(documents, count_batch, "n_bytes bigint, n_tokens bigint")


class TokenCounter:
    """Counts tokens using a tokenizer's merge ranks and special tokens."""

    def __init__(self, config: dict):
        _validate_byte_level_bpe(config)
        merges = config["model"]["merges"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._special = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )

    def count_each(self, texts: list[str]) -> Iterator[int]:
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for text in texts:
            plain_parts = self._special.split(text)
            n_tokens = len(plain_parts) - 1
            for part in plain_parts:
                for symbols, _ in pre_tokenize(part):
                    n_tokens += len(symbols) - count_bpe_tokens(symbols, self._ranks)
            yield n_tokens


def count_bpe_tokens(word: str, ranks: MergeRanks) -> int:
    """Return the number of BPE merges for ``word``; each reduces its token count by one.

    Adjacent pairs are merged by lowest rank, leftmost first, until no ranked pair remains. Symbols
    are stored in a linked list and candidate pairs in a heap, so a word of ``n`` symbols takes
    ``O(n log n)`` time. Heap entries invalidated by an earlier merge are skipped when popped.
    """
    # The trailing empty string is a sentinel for both ends of the list and never merges.
    symbols = [*word, ""]
    next_index = list(range(1, len(symbols) + 1))
    prev_index = list(range(-1, len(symbols)))
    get_rank = ranks.get
    pair_ranks = enumerate(map(get_rank, zip(word, word[1:])))
    heap = [(rank, position) for position, rank in pair_ranks if rank is not None]
    heapq.heapify(heap)
    n_merges = 0
    while heap:
        rank, left = heapq.heappop(heap)
        right = next_index[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        predecessor = prev_index[left]
        successor = next_index[right]
        next_index[left], prev_index[successor] = successor, left
        n_merges += 1
        if (rank := get_rank((symbols[predecessor], merged))) is not None:
            heapq.heappush(heap, (rank, predecessor))
        if (rank := get_rank((merged, symbols[successor]))) is not None:
            heapq.heappush(heap, (rank, left))
    return n_merges


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    added_tokens = config["added_tokens"]
    unsupported_features = [
        model["type"] != "BPE" or any(map(model.get, model_options)),
        config["normalizer"],
        pre_tokenizer.get("type") != "ByteLevel",
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        ),
        may_split_any((token["content"] for token in added_tokens), finely=True),
    ]
    if any(unsupported_features):
        raise ValueError("Only a plain byte-level BPE tokenizer can be counted")
