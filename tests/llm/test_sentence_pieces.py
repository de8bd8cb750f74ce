import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from meterloom.llm.inputs import tokenizer_path
from meterloom.llm.jobs import SENTENCEPIECE_MODEL
from meterloom.llm.piece_search import AhoCorasickAutomaton, ViterbiSegmenter
from meterloom.llm.sentence_pieces import SentencePieceCodec, decode, encode
from tests.builders import make_df, collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text

TOKENIZER_PATH = tokenizer_path(SENTENCEPIECE_MODEL)
TEXT_FRAGMENTS = [
    *" \n\t\r\xa0▁aé9.=-*梦",
    "   ",
    " " * 17,
    "the",
    "ing",
    "tion",
    "<s>",
    "😀",
    "====",
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=TOKENIZER_PATH)


@pytest.fixture(scope="module")
def codec():
    return SentencePieceCodec(TOKENIZER_PATH)


@pytest.fixture(scope="module")
def unigram(tmp_path_factory):
    """Return a codec and a reference processor for a synthetic unigram model.

    The model has no byte fallback, and its protobuf is serialised by hand.
    """

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type=1):
        score_and_type = b"\x15" + struct.pack("<f", score) + bytes([0x18, piece_type])
        return encode_field(1, encode_field(1, text.encode()) + score_and_type)

    scores = {
        "▁": -2,
        "a": -3,
        "b": -3.5,
        "▁a": -4,
        "ab": -4.25,
        "bab": -5,
        "▁ab": -8,
        "cb": -6,
    }
    model_bytes = encode_piece("<unk>", 0, 2) + b"".join(
        encode_piece(*entry) for entry in scores.items()
    )
    model_path = tmp_path_factory.mktemp("model") / "unigram.model"
    model_path.write_bytes(
        model_bytes
        + encode_field(2, b"\x18\x01")
        + encode_field(3, encode_field(1, b"identity"))
    )
    return SentencePieceCodec(str(model_path)), SentencePieceProcessor(
        model_file=str(model_path)
    )


def test_output_links_find_all_pieces_ending_at_position():
    automaton = AhoCorasickAutomaton(["he", "she", "e", "hers"])
    state = 0
    matches = []
    for character in "ushe":
        state = automaton.step(state, character)
    while state:
        matches.append(automaton.pieces[state])
        state = automaton.outputs[state]
    assert matches == ["she", "he", "e"]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4), max_size=12).map(
        "".join
    )
)
def test_token_ids_match_sentencepiece(codec, library, text):
    ids, best_ids = codec.both_paths(pa.array([text]))
    assert ids.to_pylist() == [library.encode(text)]
    assert codec.decode(best_ids) == codec.decode(ids) and codec.score(
        best_ids
    ) >= codec.score(ids)
    assert codec.decode(ids).to_pylist() == [text.replace("▁", " ")]


@settings(deadline=None, max_examples=200)
@given(st.text("aeinrstgé", min_size=1, max_size=9))
def test_viterbi_path_is_highest_scoring_segmentation(codec, library, word):
    def iter_segmentations(suffix):
        for end in range(1, len(suffix) + 1):
            if (piece_id := library.piece_to_id(suffix[:end])) != library.unk_id():
                yield from (
                    [piece_id, *tail_ids]
                    for tail_ids in iter_segmentations(suffix[end:])
                )
        if not suffix:
            yield []

    scored_paths = [
        (sum(map(library.get_score, ids)), ids)
        for ids in iter_segmentations(f"▁{word}")
    ]
    _, best_ids = codec.both_paths(pa.array([word]))
    assert (max(scored_paths)[0], best_ids[0].as_py()) in scored_paths
    assert codec.score(best_ids) == max(scored_paths)[0]


def test_viterbi_breaks_ties_by_longer_last_piece():
    ids = {piece: n for n, piece in enumerate(["a", "b", "c", "ab", "bc"])}
    segmenter = ViterbiSegmenter(ids, [-2, -9, -2, -3, -3], {}, 5, follows_merges=False)
    assert segmenter.divide("abc") == (["a", "bc"], ["a", "bc"])


def test_encoding_matches_sentencepiece_for_entire_vocabulary(codec, library):
    texts = [
        f"\n{library.id_to_piece(piece_id)}" for piece_id in range(library.vocab_size())
    ]
    assert codec.both_paths(pa.array(texts))[0].to_pylist() == library.encode(
        texts, num_threads=1
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 300) | st.integers(0, 31_999) | st.just(28_705), max_size=8)
)
def test_decoding_matches_sentencepiece_for_arbitrary_ids(codec, library, ids):
    assert codec.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
        library.decode(ids)
    ]


@settings(deadline=None, max_examples=300)
@given(st.text("aabbc é", max_size=20))
def test_unigram_model_uses_highest_scoring_path(unigram, text):
    unigram_codec, reference = unigram
    ids, best_ids = unigram_codec.both_paths(pa.array([text]))
    assert ids.to_pylist() == best_ids.to_pylist() == [reference.encode(text)]
    assert unigram_codec.decode(ids).to_pylist() == [
        reference.decode(reference.encode(text))
    ]


def test_round_trip_with_edge_case_long_and_duplicate_rows(spark, library, tiny_chunks):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 30_000), "ab" * 20_000]),
        (4, "one"),
        (None, "a▁b"),
    ]
    docs_df = make_df(spark, "doc_id bigint, text string", rows).selectExpr(
        "*", "text AS was", "1 AS ids"
    )
    decoded_rows = decode(encode(docs_df, TOKENIZER_PATH), TOKENIZER_PATH).collect()
    assert len(decoded_rows) == len(rows)
    for row in decoded_rows:
        assert row.ids == library.encode(row.was or "") and row.n_tokens == len(row.ids)
        assert (
            row.round_trips == (row.text == (row.was or "")) == (row.doc_id is not None)
        )


def test_decode_handles_null_empty_and_out_of_range_ids(spark):
    df = make_df(spark, "ids array<int>", [(None,), ([],), ([None, 32_000, -1],)])
    assert collect_tuples(decode(df, TOKENIZER_PATH), "text") == [
        ("",),
        ("",),
        (" ⁇ " * 3,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        decode(
            encode(make_documents_df(spark, []), TOKENIZER_PATH), TOKENIZER_PATH
        ).collect()
        == []
    )


def test_control_token_terminates_multibyte_sequence(codec, library):
    id_lists = [
        [197, 1, 131],
        [197, 131],
        [],
        [1, 197, 131, 2],
        [229, 133, 2, 1, 175],
        [1, 28_705],
    ]
    decoded = codec.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) for ids in id_lists]
