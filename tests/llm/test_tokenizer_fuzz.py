"""Fuzz tests comparing all three tokenization operators with their reference libraries."""

import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from meterloom.llm import sentence_pieces
from meterloom.llm.inputs import tokenizer_path
from meterloom.llm.jobs import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    SENTENCEPIECE_MODEL,
)
from meterloom.llm.packing import tokenize_pieces
from meterloom.llm.token_counts import count_tokens
from tests.builders import collect_column
from tests.llm.corpus import make_documents_df

CASED_CHARS = "aZİıIßẞΣςǅŉΐÅÅﬁ\u037a"
COMBINING_CHARS = "\u0301\u0307\u0338\u0345\u200d"
WHITESPACE_CHARS = " \n\t\r\x0b\x1c\x85\xa0\u2028\u3000"
OTHER_FRAGMENTS = [*"!,.:;?'<=1", "'s", "  ", "the", "한", "😀"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    fragments = [*CASED_CHARS, *COMBINING_CHARS, *WHITESPACE_CHARS, *OTHER_FRAGMENTS]
    fuzzed = [
        "".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(10_000)
    ]
    split_boundary_texts = [f"a{c}, {c}. {c}\n{c}b {c}" for c in map(chr, range(0x900))]
    return ["YENİ, haber", *fuzzed, *split_boundary_texts]


def test_packed_ids_match_reference(spark, texts):
    path = tokenizer_path(PACKING_TOKENIZER)
    packed = collect_column(
        tokenize_pieces(make_documents_df(spark, texts), path, end_id=1),
        "ids",
        ["doc_id"],
    )
    ids = [np.frombuffer(buffer, "<u4").tolist() for buffer in packed]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [
        text
        for text, actual, encoding in zip(texts, ids, expected)
        if actual != [*encoding.ids, 1]
    ] == []
    assert len(ids[0]) == 8


def test_token_counts_match_reference(spark, texts):
    path = tokenizer_path(COUNTING_TOKENIZER)
    counts = collect_column(
        count_tokens(make_documents_df(spark, texts), path), "n_tokens", ["doc_id"]
    )
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [
        text for text, n, encoding in zip(texts, counts, expected) if n != len(encoding)
    ] == []


def test_sentencepiece_ids_match_reference(spark, texts):
    path = tokenizer_path(SENTENCEPIECE_MODEL)
    ids = collect_column(
        sentence_pieces.encode(make_documents_df(spark, texts), path), "ids", ["doc_id"]
    )
    expected = SentencePieceProcessor(model_file=path).encode(texts, num_threads=1)
    assert [
        text
        for text, actual, reference in zip(texts, ids, expected)
        if actual != reference
    ] == []
