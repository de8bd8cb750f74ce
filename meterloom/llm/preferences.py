"""Formatting pairs of conversations for preference training, with built-in functions only."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from meterloom.llm.batches import clean_text
from meterloom.llm.shuffles import stored
from meterloom.operators.joins import bloom_prefilter

_SIDES = ("chosen", "rejected")
_TURN_KEYS = ["conv_id", "turn"]
_SPANS_TYPE = "array<struct<start:int,end:int>>"
_MAX_TURN = (1 << 63) - 1

# Appending copies an array, so a long mask is built in parts of so many turns and then shifted.
_TURNS_PER_PART = 256


@dataclass(frozen=True)
class ChatTemplate:
    """A turn reads ``before_role + role + after_role + text + after_text``; ChatML by default."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        """An array of (``role``, ``text``) as one string."""
        rendered = transform(
            turns, lambda turn: concat(self._head(turn), self._body(turn))
        )
        return array_join(rendered, "")

    def loss_mask(self, turns: Column) -> Column:
        """The half-open character spans of ``render`` that the trained role writes.

        They come from lengths, so a text that imitates the template cannot shift them.
        """

        def part(number: Column) -> Column:
            return self._spans(
                F.slice(turns, number * _TURNS_PER_PART + 1, _TURNS_PER_PART)
            )

        def add(so_far: Column, own: Column) -> Column:
            shift = so_far["length"]
            moved = transform(
                own["spans"],
                lambda s: _span_struct(shift + s["start"], shift + s["end"]),
            )
            return _length_and_spans_struct(
                shift + own["length"], array_append(so_far["spans"], moved)
            )

        last_part = (size(turns) / _TURNS_PER_PART).cast("int")
        parts = transform(sequence(lit(0), last_part), part)
        nothing = _length_and_spans_struct(
            lit(0), array().cast(f"array<{_SPANS_TYPE}>")
        )
        return flatten(aggregate(parts, nothing, add)["spans"])

    def _spans(self, turns: Column) -> Column:
        """The rendered ``length`` of a few turns, and the trained ``spans`` from their start."""

        def add(so_far: Column, turn: Column) -> Column:
            start = so_far["length"] + F.length(self._head(turn))
            end = start + F.length(self._body(turn))
            longer = array_append(so_far["spans"], _span_struct(start, end))
            is_trained = turn["role"] == self.trained_role
            return _length_and_spans_struct(
                end, when(is_trained, longer).otherwise(so_far["spans"])
            )

        return aggregate(
            turns, _length_and_spans_struct(lit(0), array().cast(_SPANS_TYPE)), add
        )

    def _head(self, turn: Column) -> Column:
        return concat(lit(self.before_role), turn["role"], lit(self.after_role))

    def _body(self, turn: Column) -> Column:
        return concat(turn["text"], lit(self.after_text))


def format_preferences(
    chosen: DataFrame, rejected: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render the turns with which two conversations both begin once, and the rest of each apart.

    Both tables have ``conv_id``, ``turn``, ``role`` and ``text``, and a pair shares its id. Turn
    numbers only order a side. The prompt ends before the first position at which the sides differ
    in role or text. A pair of any length gives one row: ``conv_id``, ``n_prompt_turns``,
    ``prompt``, the completions ``chosen`` and ``rejected``, their ``chosen_mask`` and
    ``rejected_mask``, and ``is_trainable``: both completions have a turn of the trained role. That
    is false for equal sides, and for a missing side, which is empty.

    Rows without ``conv_id`` are left out, repeated rows count once and other columns are ignored.
    A null text is empty, a null role is "unknown", and a null turn comes last. Different messages
    with one number are ordered by role and then by a hash of the text.

    The sides are compared by digests. Texts are then shuffled once, after each task has dropped
    its repeats, and most of the rejected side's copies of the prompt not at all. So no task
    gathers more of a conversation than the row that it has to write.
    """
    chosen = _normalize_messages(chosen, "chosen")
    rejected = _normalize_messages(rejected, "rejected")
    forks = stored(_find_common_prefixes(chosen.union(rejected)))
    forked = forks.select("conv_id", explode("rejected_turns").alias("turn"))
    sizes = forks.selectExpr(
        "conv_id", "n_shared", "size(rejected_turns) AS n_rejected"
    )
    # A pair's sizes are simply one more row of its group, which spares a join.
    rows = chosen.union(bloom_prefilter(rejected, forked, _TURN_KEYS)).unionByName(
        sizes, True
    )
    pairs = rows.groupBy("conv_id").agg(
        *_collect_ordered_messages("text"),
        *(F.max(name).alias(name) for name in ("n_shared", "n_rejected")),
    )
    divided = pairs.selectExpr(
        *(
            "conv_id",
            "bigint(n_shared) AS n_prompt_turns",
            "slice(chosen, 1, n_shared) AS prompt",
        ),
        "slice(chosen, n_shared + 1, size(chosen)) AS chosen",
        "slice(rejected, size(rejected) - n_rejected + 1, n_rejected) AS rejected",
    )
    masks = {f"{side}_mask": template.loss_mask(col(side)) for side in _SIDES}
    return divided.withColumns(masks).select(
        *("conv_id", "n_prompt_turns"),
        *(template.render(col(name)).alias(name) for name in ("prompt", *_SIDES)),
        *masks,
        expr("size(chosen_mask) > 0 AND size(rejected_mask) > 0 AS is_trainable"),
    )


def _normalize_messages(turns: DataFrame, side: str) -> DataFrame:
    return turns.filter("conv_id IS NOT NULL").select(
        "conv_id",
        coalesce(col("turn").cast("bigint"), lit(_MAX_TURN)).alias("turn"),
        coalesce(col("role").cast("string"), lit("unknown")).alias("role"),
        clean_text(),
        lit(side).alias("side"),
    )


def _collect_ordered_messages(content: Column | str) -> list[Column]:
    """Aggregates for each side's distinct messages, in order, with this as their content."""
    message = struct("turn", "role", xxhash64("text").alias("draw"), content)
    return [
        sort_array(collect_set(when(col("side") == side, message))).alias(side)
        for side in _SIDES
    ]


def _find_common_prefixes(messages: DataFrame) -> DataFrame:
    """Per pair: ``n_shared``, the length of the common prefix, and the later ``rejected_turns``."""
    sides = messages.groupBy("conv_id").agg(
        *_collect_ordered_messages(expr("unhex(sha2(text, 256)) AS digest"))
    )
    agree = "zip_with(chosen, rejected, (a, b) -> a.role <=> b.role AND a.digest <=> b.digest)"
    n_shared = expr(f"int(array_position({agree} || array(false), false)) - 1")
    return sides.withColumn("n_shared", n_shared).selectExpr(
        *("conv_id", "n_shared"),
        "slice(rejected.turn, n_shared + 1, size(rejected)) AS rejected_turns",
    )


def _span_struct(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _length_and_spans_struct(length: Column, spans: Column) -> Column:
    return struct(length.alias("length"), spans.alias("spans"))
