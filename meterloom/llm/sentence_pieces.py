"""SentencePiece encoding and decoding for DataFrames of text."""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from meterloom.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    to_byte_buffers,
    count_true_per_list,
)
from meterloom.llm.batches import Columns, broadcast_per_worker, with_text_columns
from meterloom.llm.piece_search import ViterbiSegmenter
from meterloom.llm.tokens import (
    TokenCache,
    may_split_any,
    expand_fragment_ids,
    split_fragments,
)

SPACE_MARK = "▁"

# Protobuf field numbers and enum values in the SentencePiece model file.
_PIECES = 1
_TRAINER_SPEC = 2
_PIECE_TYPE = 3
_MODEL_TYPE = 3
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6

_ENCODED_SCHEMA = "ids array<int>, n_tokens long, best_ids array<int>, best_score double, round_trips boolean"
_ESCAPED_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def encode(documents: DataFrame, model_file: str) -> DataFrame:
    """Add ``ids``, ``n_tokens``, ``best_ids``, ``best_score`` and ``round_trips`` to every row.

    ``best_ids`` is the Viterbi path and ``best_score`` is the sum of its piece scores. Ties are
    broken by the longest piece, comparing from last to first. ``ids`` matches the ``sentencepiece``
    library's output without BOS or EOS tokens. The two differ only for BPE models.
    ``round_trips`` is true if both decode to the exact input, which normalisation or a literal "▁"
    can prevent. Null and empty texts have no ids and a score of 0. Rows are independent, so
    ``doc_id`` may be null or duplicated. Existing output columns are overwritten.
    """
    get_codec = broadcast_per_worker(documents, SentencePieceCodec(model_file))

    def encode_batch(texts: pa.Array) -> Columns:
        ids, best_ids = get_codec().both_paths(texts)
        matches_input = (
            pc.equal(get_codec().decode(path), texts) for path in (ids, best_ids)
        )
        return {
            "ids": ids,
            "n_tokens": pc.list_value_length(ids),
            "best_ids": best_ids,
            "best_score": get_codec().score(best_ids),
            "round_trips": pc.and_(*matches_input),
        }

    return with_text_columns(documents, encode_batch, _ENCODED_SCHEMA)


def decode(df: DataFrame, model_file: str) -> DataFrame:
    """Add or replace ``text``, decoded from ``ids``.

    A null list decodes to an empty string. Null and out-of-vocabulary ids decode as the unknown
    piece, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    get_codec = broadcast_per_worker(df, SentencePieceCodec(model_file))

    def decode_batch(ids: pa.Array) -> pa.Array:
        return get_codec().decode(ids)

    return df.withColumn("text", arrow_udf(decode_batch, "string")("ids"))


class SentencePieceCodec:
    """Unigram or BPE codec with custom segmentation. The library loads pieces and normalises."""

    def __init__(self, model_file: str):
        model_proto = Path(model_file).read_bytes()
        processor = self._library = SentencePieceProcessor(model_proto=model_proto)
        piece_types, model_type = _read_types(model_proto)
        pieces = [
            processor.id_to_piece(i).replace(SPACE_MARK, " ")
            for i in range(len(piece_types))
        ]
        normal_pieces = {
            piece: i for i, piece in enumerate(pieces) if piece_types[i] == _NORMAL
        }
        if model_type not in (_UNIGRAM, _BPE) or set(piece_types) - {
            _NORMAL,
            _UNKNOWN,
            _CONTROL,
            _BYTE,
        }:
            raise ValueError(
                "Only unigram and BPE models without user-defined pieces are supported"
            )
        if may_split_any(normal_pieces, finely=False):
            raise ValueError("Pieces that span words are not supported")

        byte_ids = {
            int(piece[1:-1], 16): i
            for i, piece in enumerate(pieces)
            if piece_types[i] == _BYTE
        }
        scores = [processor.get_score(i) for i in range(len(piece_types))]
        segmenter = ViterbiSegmenter(
            normal_pieces, scores, byte_ids, processor.unk_id(), model_type == _BPE
        )
        self._memo = TokenCache(segmenter.encode_each)
        # A character encoded with byte fallback is scored once, on its leading byte.
        leading_byte_ids = [i for byte, i in byte_ids.items() if byte >> 6 != 0b10]
        self._scores = np.array(scores)
        self._scores[[processor.unk_id(), *leading_byte_ids]] = segmenter.unknown_score
        # Without byte fallback, adjacent unknown characters form one token and must not be split.
        self._finely = bool(byte_ids) and not may_split_any(normal_pieces, finely=True)

        surfaces = {i: piece.encode() for piece, i in normal_pieces.items()}
        surfaces |= {i: bytes([byte]) for byte, i in byte_ids.items()}
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        inner_forms = [surfaces.get(i, b"") for i in range(len(piece_types))]
        dummy_prefix = b" " if processor.normalize("a").startswith(SPACE_MARK) else b""
        leading_forms = [
            s.removeprefix(dummy_prefix) if t == _NORMAL else s
            for s, t in zip(inner_forms, piece_types)
        ]
        # The second half holds each piece's surface form at the start of a text.
        self._surfaces = pa.array(inner_forms + leading_forms, pa.large_binary())
        self._is_visible = np.array(piece_types) != _CONTROL

    def both_paths(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return the token ids of the model's standard encoding and of the Viterbi path."""
        normalised = map(self._library.normalize, texts.to_pylist())
        unescaped = pa.array(
            [text.replace(SPACE_MARK, " ") for text in normalised], pa.large_string()
        )
        fragments = split_fragments(unescaped, self._finely)
        ids, offsets = expand_fragment_ids(
            fragments, self._memo.look_up(fragments.vocabulary)
        )
        is_best = ids < 0
        best_offsets = lengths_to_offsets(count_true_per_list(is_best, offsets))
        return to_list_array(ids[~is_best], offsets - best_offsets), to_list_array(
            ~ids[is_best], best_offsets
        )

    def score(self, id_lists: pa.Array) -> np.ndarray:
        """Return the sum of piece scores for each list of ids."""
        scores = self._scores[id_lists.flatten().to_numpy()]
        return np.bincount(
            id_lists.value_parent_indices().to_numpy(), scores, len(id_lists)
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        vocab_size = len(self._is_visible)
        ids = id_lists.flatten().fill_null(-1).to_numpy().astype(np.int64)
        ids[(ids < 0) | (ids >= vocab_size)] = self._library.unk_id()
        is_visible = self._is_visible[ids]
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        lengths = count_true_per_list(is_visible, lengths_to_offsets(lengths))
        ids = ids[is_visible]
        offsets = lengths_to_offsets(lengths)
        ids[offsets[:-1][lengths > 0]] += vocab_size
        data, piece_offsets = to_byte_buffers(self._surfaces.take(ids))
        # A character cannot span a control piece, so invalidate a continuation byte after one.
        starts = piece_offsets[:-1][
            np.roll(~is_visible, 1)[is_visible] & (np.diff(piece_offsets) > 0)
        ]
        if len(invalid_offsets := starts[data[starts] >> 6 == 0b10]):
            data = data.copy()
            data[invalid_offsets] = 0xFF
        encoded = to_binary_array(data, piece_offsets[offsets])
        try:
            return encoded.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in encoded.to_pylist()
            )
            return pa.array(
                [text.translate(_ESCAPED_BYTES) for text in escaped], pa.string()
            )


def _read_types(model_proto: bytes) -> tuple[list[int], int]:
    """Parse the piece types and model type, which the library does not expose."""
    piece_types, model_type = [], _UNIGRAM
    for field_number, value in _fields(model_proto):
        if field_number == _PIECES:
            piece_types.append(dict(_fields(value)).get(_PIECE_TYPE, _NORMAL))
        elif field_number == _TRAINER_SPEC:
            model_type = dict(_fields(value)).get(_MODEL_TYPE, model_type)
    return piece_types, model_type


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each field in a Protocol Buffers message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size = {1: 8, 5: 4}.get(wire_type)
            if size is None:
                size, offset = _read_varint(message, offset)
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value |= (message[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
    return value | message[offset] << shift, offset + 1
