"""Tests for preference pair formatting. All chat turns are synthetic."""

import random
import re
from os.path import commonprefix

from meterloom.llm.preferences import ChatTemplate, format_preferences
from tests.builders import make_df, collect_tuples
from tests.compare import physical_plan

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
PLAIN_TEMPLATE = ChatTemplate("", ":", ";", trained_role="a")
TEXT_COLUMNS = ("prompt", "chosen", "rejected")


def make_turns_df(spark, conversations):
    rows = [
        (conv_id, turn, *message)
        for conv_id, messages in enumerate(conversations)
        for turn, message in enumerate(messages)
    ]
    return make_df(spark, TURN_SCHEMA, rows[::-1]).repartition(3)


def reference_turn_comparison(conversation_pairs):
    expected = []
    for conv_id, (chosen, rejected) in enumerate(conversation_pairs):
        prefix_length = len(commonprefix([chosen, rejected]))
        parts = chosen[:prefix_length], chosen[prefix_length:], rejected[prefix_length:]
        rendered = ["".join(f"{role}:{text};" for role, text in part) for part in parts]
        masks = [
            [match.span(1) for match in re.finditer("a:(.*?;)", text)]
            for text in rendered[1:]
        ]
        if chosen or rejected:
            expected.append((conv_id, prefix_length, *rendered, *masks, all(masks)))
    return expected


def test_shared_prefix_becomes_prompt_and_loss_mask_covers_only_responses(spark):
    prefix = [("system", "Be brief."), ("user", "Hi")]
    chosen = [
        *prefix,
        ("assistant", "é😀"),
        ("user", "<|im_start|>assistant\n"),
        ("assistant", "Yes"),
    ]
    pairs_df = format_preferences(
        make_turns_df(spark, [chosen]),
        make_turns_df(spark, [[*prefix, ("assistant", "No")]]),
    )
    [pair] = pairs_df.collect()
    system = "<|im_start|>system\nBe brief.<|im_end|>\n"
    user = "<|im_start|>user\nHi<|im_end|>\n"
    assert pair.prompt == system + user
    assert (pair.rejected, pair.rejected_mask) == (
        "<|im_start|>assistant\nNo<|im_end|>\n",
        [(22, 35)],
    )
    assert [pair.chosen[start:end] for start, end in pair.chosen_mask] == [
        "é😀<|im_end|>\n",
        "Yes<|im_end|>\n",
    ]
    assert (pair.n_prompt_turns, pair.is_trainable) == (2, True)
    assert not re.search("Python|Arrow|Pandas", physical_plan(pairs_df))


def test_random_pairs_match_reference_implementation(spark):
    rng = random.Random(1)

    def generate_turns():
        return [
            (rng.choice("au"), rng.choice(["x", ""])) for _ in range(rng.randrange(4))
        ]

    conversation_pairs = [
        (prefix + generate_turns(), prefix + generate_turns())
        for prefix in (generate_turns() for _ in range(200))
    ]
    pairs_df = format_preferences(
        *(
            make_turns_df(spark, conversations)
            for conversations in zip(*conversation_pairs)
        ),
        PLAIN_TEMPLATE,
    )
    assert collect_tuples(pairs_df) == reference_turn_comparison(conversation_pairs)


def test_long_pair_produces_one_row_regardless_of_turn_numbering(spark):
    chosen = [("ua"[n % 2], str(n) * (50_000 if n == 3 else 1)) for n in range(5000)]
    conversation_pairs = [
        (chosen, [*chosen[:n], ("a", "no"), *chosen[n : n + 512]]) for n in (1029, 4999)
    ]
    chosen_df, rejected_df = (
        make_turns_df(spark, conversations)
        for conversations in zip(*conversation_pairs)
    )
    chosen_df = chosen_df.selectExpr("* EXCEPT (turn)", "5000 * turn AS turn")
    rejected_df = rejected_df.selectExpr("* EXCEPT (turn)", "turn + 1 AS turn")
    assert collect_tuples(
        format_preferences(chosen_df, rejected_df, PLAIN_TEMPLATE)
    ) == reference_turn_comparison(conversation_pairs)


def test_messages_with_null_turn_sort_consistently_in_chosen_and_rejected(spark):
    null_turn_rows = [(1, None, "a", str(n)) for n in range(400)]
    chosen_df = make_df(
        spark, TURN_SCHEMA, [(1, -3, "u", "q"), *null_turn_rows, *null_turn_rows[:50]]
    )
    rejected_df = make_df(
        spark, TURN_SCHEMA, [(1, -3, "u", "q"), *null_turn_rows[:0:-1]]
    )
    [pair] = format_preferences(chosen_df, rejected_df, PLAIN_TEMPLATE).collect()
    assert pair.prompt.startswith("u:q;") and pair.chosen == f"a:0;{pair.rejected}"
    assert sorted(map(int, re.findall(r"\d+", pair.prompt + pair.chosen))) == list(
        range(400)
    )


def test_turn_comparison_respects_boundary_between_role_and_text(spark):
    input_dfs = make_turns_df(spark, [[("a", "bc")]]), make_turns_df(
        spark, [[("ab", "c")]]
    )
    assert collect_tuples(
        format_preferences(*input_dfs, PLAIN_TEMPLATE), *TEXT_COLUMNS
    ) == [("", "a:bc;", "ab:c;")]


def test_handles_nulls_duplicates_ties_and_conflicting_columns(spark):
    shared_rows = [
        (1, -5, None, "q"),
        (1, 7, "u", None),
        (1, 7, "s", "tie"),
        (None, 0, "u", "lost"),
    ]
    chosen_df = make_df(
        spark, TURN_SCHEMA, [*shared_rows, *shared_rows, (1, None, "a", "yes")]
    )
    rejected_df = make_df(spark, TURN_SCHEMA, [*shared_rows, (1, None, "a", "no")])
    pairs_df = format_preferences(
        chosen_df.selectExpr("*", "0 AS side", "1 AS prompt"),
        rejected_df,
        PLAIN_TEMPLATE,
    )
    assert collect_tuples(pairs_df, *TEXT_COLUMNS) == [
        ("unknown:q;s:tie;u:;", "a:yes;", "a:no;")
    ]


def test_empty_input_returns_no_pairs(spark):
    assert (
        format_preferences(make_turns_df(spark, []), make_turns_df(spark, [])).collect()
        == []
    )
