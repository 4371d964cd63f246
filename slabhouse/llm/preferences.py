"""Formatting of preference pairs for training, as a shared prompt and two completions with loss masks."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    greatest,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from slabhouse.llm.rows import broadcast_if_small
from slabhouse.operators.joins import skew_join
from slabhouse.scratch import materialize

_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as `opening`, role, `after_role`, text, `closing` and `gap`.

    Defaults to ChatML. The loss mask covers the text and `closing` of turns whose role is in `trained_roles`.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    gap: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def render(self, turns: Column) -> Column:
        def render_turn(turn: Column) -> Column:
            suffix = lit(self.closing + self.gap)
            return concat(
                lit(self.opening),
                turn["role"],
                lit(self.after_role),
                turn["text"],
                suffix,
            )

        return array_join(transform(turns, render_turn), "")

    def mask(self, turns: Column) -> Column:
        """Return the loss mask for `render(turns)` as zero-based, end-exclusive character spans."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = (
                acc["length"]
                + len(self.opening)
                + length(turn["role"])
                + len(self.after_role)
            )
            end = start + length(turn["text"]) + len(self.closing)
            updated_spans = array_append(
                acc["spans"], struct(start.alias("start"), end.alias("end"))
            )
            spans = when(
                turn["role"].isin(*self.trained_roles), updated_spans
            ).otherwise(acc["spans"])
            return struct((end + len(self.gap)).alias("length"), spans.alias("spans"))

        initial = struct(
            lit(0).alias("length"),
            array().cast("array<struct<start:int,end:int>>").alias("spans"),
        )
        return aggregate(turns, initial, accumulate_spans)["spans"]


def _prepare_messages(turns: DataFrame, side: str, part_turns: int) -> DataFrame:
    return turns.filter("conv_id IS NOT NULL").select(
        "conv_id",
        greatest(expr(f"turn div {part_turns}"), lit(0)).alias("part"),
        lit(side).alias("side"),
        "turn",
        coalesce("role", lit("unknown")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )


def _group_into_parts(messages: DataFrame) -> DataFrame:
    """Collect each side's ordered turns per conversation and `part`, with their common prefix length as `common`."""

    def collect_turns(side: str) -> Column:
        sorted_turns = sort_array(
            collect_set(when(col("side") == side, struct("turn", "role", "text")))
        )
        return transform(sorted_turns, lambda turn: turn.dropFields("turn")).alias(side)

    parts = messages.groupBy("conv_id", "part").agg(*map(collect_turns, _SIDES))
    turns_equal = zip_with(*_SIDES, lambda left, right: left.eqNullSafe(right))
    return parts.withColumn(
        "common",
        array_position(array_append(turns_equal, False), False).cast("int") - 1,
    )


def _find_divergent_parts(messages: DataFrame) -> DataFrame:
    """Find the first divergent part of the few pairs that extend past part 0. Shuffles digests instead of texts."""
    multipart_ids = messages.filter("part > 0").select("conv_id").distinct()
    digests = skew_join(
        messages.withColumn("text", sha2("text", 256)),
        broadcast_if_small(multipart_ids),
        ["conv_id"],
    )
    divergent_parts = _group_into_parts(digests).filter(
        col("common") < greatest(*map(size, _SIDES))
    )
    return materialize(
        divergent_parts.groupBy("conv_id").agg(F.min("part").alias("fork"))
    )


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 1024,
) -> DataFrame:
    """Split each conversation pair at the first divergent turn, and render the prompt and both completions.

    Both inputs have one row per turn, with `conv_id`, `turn`, `role` and `text`, and are paired on `conv_id`.
    The result has `conv_id`, `part`, the shared `prompt` and its `prompt_turns`, and for each side the completion
    (e.g. `chosen`), its turn count (`chosen_turns`) and its loss mask spans (`chosen_mask`). A row is `trainable`
    if both masks are non-empty.

    A pair produces a single row with `part` 0 unless its turn numbers reach `part_turns`. Longer pairs produce one
    row per range of `part_turns` turn numbers, so no task collects an unbounded conversation. Concatenate the prompts
    and each side's completions in `part` order to reconstruct the pair. Both sides of a multi-part pair must use
    the same turn numbering.

    Duplicate rows are dropped. Turns with the same number are ordered by role and text, and null numbers sort first.
    A null text defaults to an empty string and a null role to `unknown`. Rows with a null `conv_id` are dropped.
    Identical conversations have empty completions, and an unpaired conversation has an empty prompt.
    Other columns are ignored.
    """
    messages = _prepare_messages(chosen, "chosen", part_turns).union(
        _prepare_messages(rejected, "rejected", part_turns)
    )
    parts = skew_join(
        _group_into_parts(messages),
        broadcast_if_small(_find_divergent_parts(messages)),
        ["conv_id"],
        "left",
    )
    prefix_length = when(col("part") > col("fork"), 0).otherwise(col("common"))
    segments = parts.select(
        "conv_id",
        "part",
        F.slice("chosen", 1, prefix_length).alias("prompt"),
        *(F.slice(side, prefix_length + 1, size(side)).alias(side) for side in _SIDES),
    )
    columns = []
    for segment in ("prompt", *_SIDES):
        columns += [
            template.render(col(segment)).alias(segment),
            size(segment).alias(f"{segment}_turns"),
        ]
    masks = [template.mask(col(side)).alias(f"{side}_mask") for side in _SIDES]
    rendered = segments.select("conv_id", "part", *columns, *masks)
    return rendered.withColumn(
        "trainable", (size("chosen_mask") > 0) & (size("rejected_mask") > 0)
    )
