from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterloom.llm.inputs import tokenizer_path
from meterloom.llm.jobs import COUNTING_TOKENIZER, PACKING_TOKENIZER
from meterloom.llm.packing import assemble_sequences, pack_pieces, tokenize_pieces
from meterloom.llm.packing_plan import SumIndex, best_fit_decreasing, plan_sequences
from tests.builders import make_df, collect_tuples
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text

TOKENIZER_PATH = tokenizer_path(PACKING_TOKENIZER)
LENGTHS_STRATEGY = st.lists(st.integers(1, 30), max_size=40)


def expand_patterns(patterns):
    return sorted(
        sorted(p.pieces.elements()) for p in patterns for _ in range(p.n_sequences)
    )


@settings(deadline=None)
@given(LENGTHS_STRATEGY)
def test_plan_assigns_each_piece_once_within_capacity(lengths):
    sequences = expand_patterns(plan_sequences(Counter(lengths), 30))
    assert sorted(sum(sequences, [])) == sorted(lengths)
    assert all(sum(sequence) <= 30 for sequence in sequences)


@settings(deadline=None)
@given(LENGTHS_STRATEGY)
def test_histogram_best_fit_matches_brute_force(lengths):
    sequence_lengths = sorted(
        map(sum, expand_patterns(best_fit_decreasing(Counter(lengths), 30)))
    )
    assert sequence_lengths == brute_force.best_fit_decreasing(lengths, 30)


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 15), max_size=8),
    st.lists(st.integers(1, 15)),
    st.integers(0, 29),
)
def test_sum_index_finds_smallest_available_complement(available, consumed, gap):
    index = SumIndex(Counter([1, *available, *consumed]), 30)
    index.consume(Counter(consumed), 1)
    actual = index.complement(gap, taken=Counter([1]))
    candidates = [
        Counter(subset)
        for n in range(4)
        for subset in combinations(available, n)
        if sum(subset) == gap
    ]
    assert (
        (actual in candidates and actual.total() == candidates[0].total())
        if candidates
        else actual is None
    )


def test_exact_fit_uses_fewer_sequences_than_best_fit():
    lengths = [5, 4, 3, 3, 3, 2]
    assert expand_patterns(plan_sequences(Counter(lengths), 10)) == [
        [2, 3, 5],
        [3, 3, 4],
    ]
    assert len(brute_force.best_fit_decreasing(lengths, 10)) == 3


@pytest.mark.parametrize("shortest, longest", [(1, 4096), (900, 2300), (1, 900)])
def test_plan_uses_no_more_sequences_than_best_fit(shortest, longest):
    lengths = np.random.default_rng(0).integers(shortest, longest, 1000).tolist()
    plan = plan_sequences(Counter(lengths), 4096)
    assert len(expand_patterns(plan)) <= len(
        brute_force.best_fit_decreasing(lengths, 4096)
    )


def test_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    lengths = np.arange(1, 4097)
    counts = (1e10 * np.exp(-np.square(np.log(lengths / 600)) / 2) / lengths).astype(
        int
    ) + 1
    plan = plan_sequences(dict(zip(lengths.tolist(), counts.tolist())), 4096)
    assert len(plan) < 3 * 4096
    assert (
        sum(pattern.n_sequences for pattern in plan)
        < 1.0001 * (lengths @ counts) / 4096
    )


@pytest.mark.parametrize("file", [TOKENIZER_PATH, tokenizer_path(COUNTING_TOKENIZER)])
def test_piece_token_ids_match_reference_tokenizer(spark, file, tiny_chunks):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 5000),
        *("the " * n for n in (62, 63, 64, 127)),
    ]
    tokenizer = Tokenizer.from_file(file)
    expected = []
    for doc_id, text in enumerate(texts):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, piece_ids in enumerate(np.split(ids, range(64, len(ids), 64))):
            expected.append(
                (
                    doc_id,
                    piece_index,
                    64 * piece_index,
                    len(piece_ids),
                    piece_ids.tobytes(),
                )
            )
    assert (
        collect_tuples(tokenize_pieces(make_documents_df(spark, texts), file, 1, 64))
        == expected
    )


def test_sequences_are_contiguous_with_duplicate_rows_and_conflicting_columns(spark):
    rows = (
        [(n, generate_text(n, n % 45)) for n in range(200)]
        + [(7, "same")] * 100
        + [(None, None)]
    )
    docs_df = make_df(spark, "doc_id bigint, text string", rows).repartition(5)
    pieces_df = tokenize_pieces(
        docs_df.selectExpr("*", "0 AS length"), TOKENIZER_PATH, 1, 64
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "'x' AS offset", "5 AS block", "6 AS row"), 64
    )
    assert collect_tuples(packed_df, *pieces_df.columns) == collect_tuples(pieces_df)
    assert set(collect_tuples(packed_df, "block", "row")) == {(5, 6)}

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        assert (
            sequences[piece.sequence_id].ids[4 * piece.offset :].startswith(piece.ids)
        )
    sequence_lengths = [row.n_tokens for row in sequences.values()]
    assert all(len(set(row.offsets)) == len(row.doc_ids) for row in sequences.values())
    assert (
        max(sequence_lengths) == 64
        and len(sequence_lengths) <= -(-sum(sequence_lengths) // 64) + 1
    )


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_pieces(
            tokenize_pieces(make_documents_df(spark, []), TOKENIZER_PATH, 1)
        ).collect()
        == []
    )


@pytest.mark.parametrize("length", [None, 0, 65])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 to 64"):
        pack_pieces(make_df(spark, "length bigint", [(3,), (length,)]), 64)
