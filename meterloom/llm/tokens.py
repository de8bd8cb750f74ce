"""Vectorized batch tokenization, dictionary-encoded so Python only processes distinct tokens."""

import string
import unicodedata
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from meterloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_byte_buffers,
    parent_indices,
    concat_ranges,
)

WHITE_SPACE = b" \t\n\v\f\r"

# Byte-to-class lookup tables. A token is a run of bytes of one class; class 0 marks delimiters.
_WORD_BYTE_CLASSES = bytes(byte not in WHITE_SPACE for byte in range(256))
_TERM_BYTE_CLASSES = bytes(
    byte_class + (chr(byte) in string.punctuation)
    for byte, byte_class in enumerate(_WORD_BYTE_CLASSES)
)


def _build_byte_pair_table(
    characters: Iterable[str], at_start: bool = False
) -> np.ndarray:
    """Build a lookup table of byte pairs that end (start, if ``at_start``) with any given character."""
    table = np.zeros((256, 256), bool)
    for encoded in map(str.encode, characters):
        pair_index = (
            (*encoded, slice(None))[:2] if at_start else (slice(None), *encoded)[-2:]
        )
        table[pair_index] = True
    return table.T.ravel()


def _lowercases_to_letters(character: str) -> bool:
    """Return whether a character is alphabetic after normalization and lowercasing.

    False for "İ", for example: its lowercase form ends in a combining dot that merges with
    punctuation.
    """
    forms = (unicodedata.normalize(form, character) for form in ("NFC", "NFKC", "NFKD"))
    return all((form + form.lower()).isalpha() for form in forms)


# U+3000 is the highest whitespace code point. Below U+0800, two UTF-8 bytes identify a character.
_MAY_END_WHITE_SPACE = _build_byte_pair_table(
    filter(str.isspace, map(chr, range(0x3001)))
)
_ENDS_LETTER = _build_byte_pair_table(
    filter(_lowercases_to_letters, map(chr, range(0x800)))
)
_STARTS_LETTER = _build_byte_pair_table(
    filter(_lowercases_to_letters, map(chr, range(0x800))), at_start=True
)
_ENDS_CLAUSE = np.isin(np.arange(256), list(b"!,.:;?"))

# Longer tokens, such as whole sentences in scripts without spaces, rarely produce cache hits.
_MAX_CACHED_TOKEN_LENGTH = 64

# The 64-bit golden ratio constant and the two multipliers of the SplitMix64 finalizer.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


@dataclass(frozen=True)
class TokenBatch:
    """Dictionary-encoded tokens for a batch of texts.

    The tokens of text ``i`` are ``codes[bounds[i]:bounds[i + 1]]``. Each code is an index into
    ``vocabulary``. ``starts`` holds byte offsets into the concatenated texts.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each token."""
        return hash_strings(self.vocabulary)[self.codes]

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts of each text's ``length``-token windows, and their offsets by text."""
        n_windows = np.maximum(self.counts - length + 1, 0)
        return concat_ranges(self.bounds[:-1], n_windows), lengths_to_offsets(n_windows)


class SpanHasher:
    """Computes a position-independent rolling hash of any token span in constant time."""

    def __init__(self, hashes: np.ndarray):
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.full(len(hashes), _HASH_BASE, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._unshift = np.full(
            len(hashes), pow(_HASH_BASE, -1, 1 << 64), np.uint64
        ).cumprod()

    def __call__(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        hashes = (self._sums[starts + lengths] - self._sums[starts]) * self._unshift[
            starts
        ]
        for multiplier in _MIX_MULTIPLIERS:
            hashes ^= hashes >> 30
            hashes *= np.uint64(multiplier)
        return hashes ^ (hashes >> 31)


class TokenCache:
    """Caches the results of ``compute`` for up to ``capacity`` distinct tokens.

    Once over capacity, it evicts the newest entries until three-quarters full, since the most
    frequent tokens tend to be seen first.
    """

    def __init__(
        self, compute: Callable[[list[str]], Iterable], capacity: int = 500_000
    ):
        self._compute = compute
        self._capacity = capacity
        self._known: dict[bytes, object] = {}

    def look_up(self, vocabulary: pa.Array) -> list:
        if len(self._known) > self._capacity:
            for _ in range(len(self._known) - 3 * self._capacity // 4):
                self._known.popitem()
        tokens = vocabulary.to_numpy(zero_copy_only=False).tolist()
        results = list(map(self._known.get, tokens))
        misses = [i for i, result in enumerate(results) if result is None]
        for i, result in zip(
            misses, self._compute([tokens[i].decode() for i in misses])
        ):
            results[i] = result
            if len(tokens[i]) <= _MAX_CACHED_TOKEN_LENGTH:
                self._known[tokens[i]] = result
        return results


def split_words(texts: pa.Array) -> TokenBatch:
    """Split texts on ASCII whitespace."""
    return _split_by_byte_class(texts, _WORD_BYTE_CLASSES)


def split_terms(texts: pa.Array) -> TokenBatch:
    """Split like ``split_words``, but treat each run of ASCII punctuation as a separate token."""
    return _split_by_byte_class(texts, _TERM_BYTE_CLASSES)


def split_fragments(texts: pa.Array, finely: bool = False) -> TokenBatch:
    """Split texts losslessly before each space that does not follow whitespace.

    Subword tokenizers do not merge across these boundaries, so fragments can be tokenized
    independently. Most also support ``finely``, which halves the number of distinct fragments by
    also splitting between a letter and clause-ending punctuation, and around a single newline that
    precedes a letter.
    """
    data, offsets = to_byte_buffers(texts)
    positions = np.flatnonzero(data[1:] <= ord("?")) + 1
    # View the two bytes before each position as a little-endian uint16.
    byte_pairs = np.ndarray(len(data) + 3, "<u2", np.pad(data, 2), strides=1)
    prev_pairs = byte_pairs[positions]
    current_bytes = data[positions]
    follows_text = ~_MAY_END_WHITE_SPACE[prev_pairs]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = follows_text & (current_bytes == ord(" "))
    if finely:
        is_boundary[
            positions[_ENDS_CLAUSE[current_bytes] & _ENDS_LETTER[prev_pairs]]
        ] = True
        newlines = positions[follows_text & (current_bytes == ord("\n"))]
        newlines = newlines[_STARTS_LETTER[byte_pairs[newlines + 3]]]
        is_boundary[newlines] = is_boundary[newlines + 1] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return _dictionary_encode(
        to_binary_array(data, boundaries), boundaries[:-1], offsets
    )


def may_split_any(strings: Iterable[str], finely: bool) -> bool:
    """Return whether ``split_fragments`` could split inside any of ``strings`` in any context."""
    padded = pa.array([f"a{text}a" for text in strings], pa.string())
    fragments = split_fragments(padded, finely)
    offsets = to_byte_buffers(padded)[1]
    rows = parent_indices(fragments.bounds)
    return any(
        (fragments.starts > offsets[rows] + 1)
        & (fragments.starts < offsets[rows + 1] - 1)
    )


def expand_fragment_ids(
    fragments: TokenBatch, packed_ids: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return flat token ids and per-text offsets, given packed int32 ids per vocabulary entry."""
    ids = np.frombuffer(b"".join(packed_ids), np.int32)
    sizes = np.fromiter(map(len, packed_ids), np.int64, len(packed_ids)) // ids.itemsize
    lengths = sizes[fragments.codes]
    indices = concat_ranges(lengths_to_offsets(sizes)[fragments.codes], lengths)
    return ids[indices], lengths_to_offsets(lengths)[fragments.bounds]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash for each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def _split_by_byte_class(texts: pa.Array, class_table: bytes) -> TokenBatch:
    data, offsets = to_byte_buffers(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(class_table), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_indices = np.flatnonzero(byte_classes[boundaries[:-1]] > 0)
    return _dictionary_encode(
        to_binary_array(data, boundaries).take(token_indices),
        boundaries[token_indices],
        offsets,
    )


def _dictionary_encode(
    tokens: pa.Array, starts: np.ndarray, text_offsets: np.ndarray
) -> TokenBatch:
    encoded = tokens.dictionary_encode()
    token_offsets = np.searchsorted(starts, text_offsets)
    return TokenBatch(
        encoded.dictionary, encoded.indices.to_numpy(), token_offsets, starts
    )
