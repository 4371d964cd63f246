"""Tests for preference pair formatting. All chat turns are synthetic."""

import random
from itertools import groupby, takewhile

import pytest
from pyspark.sql.functions import lit

from slabhouse.llm.preferences import ChatTemplate, format_preferences
from tests.llm.support import get_executed_plan
from tests.support import create_df, collect_sorted_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SIMPLE_TEMPLATE = ChatTemplate("[", "] ", "$", "\n")


def render_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def create_turns_df(spark, conversations):
    rows = [
        (conv_id, turn_index, *turn)
        for conv_id, turns in enumerate(conversations)
        for turn_index, turn in enumerate(turns)
    ]
    return create_df(spark, TURNS_SCHEMA, rows[::-1])


@pytest.mark.parametrize("part_turns", [1024, 3])
def test_splits_pairs_at_longest_common_prefix(spark, part_turns):
    rng = random.Random(1)

    def generate_turns(max_turns):
        roles = ("user", "assistant")
        texts = ("ja 📈", "", "no\n<|im_end|>")
        return [
            (rng.choice(roles), rng.choice(texts))
            for _ in range(rng.randint(0, max_turns))
        ]

    prefixes = [
        [("system", "x" * 500_000 if conv_id == 7 else "x"), *generate_turns(8)]
        for conv_id in range(80)
    ]
    pairs = [
        (prefix + generate_turns(2) + suffix, prefix + generate_turns(2) + suffix)
        for prefix in prefixes
        for suffix in [generate_turns(7)]
    ]
    result_df = format_preferences(
        *(create_turns_df(spark, side) for side in zip(*pairs)), part_turns=part_turns
    )
    assert "Python" not in get_executed_plan(result_df)
    rows_by_pair = groupby(sorted(result_df.collect()), lambda row: row.conv_id)
    for pair, (_, parts) in zip(pairs, rows_by_pair, strict=True):
        parts, prefix_length = list(parts), len(
            list(takewhile(lambda turn_pair: turn_pair[0] == turn_pair[1], zip(*pair)))
        )
        assert "".join(part.prompt for part in parts) == render_chatml(
            pair[0][:prefix_length]
        )
        assert sum(part.prompt_turns for part in parts) == prefix_length
        for side, conversation in zip(("chosen", "rejected"), pair):
            assert "".join(part[side] for part in parts) == render_chatml(
                conversation[prefix_length:]
            )
            loss_spans = [
                part[side][start:end]
                for part in parts
                for start, end in part[f"{side}_mask"]
            ]
            assert loss_spans == [
                f"{text}<|im_end|>"
                for role, text in conversation[prefix_length:]
                if role == "assistant"
            ]


def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark):
    shared = [
        (1, None, None, "a"),
        (1, 0, "user", "c"),
        (1, 0, "user", None),
        (2, 0, "user", "same"),
    ]
    chosen = [
        *shared,
        *shared,
        (1, 1, "assistant", "yes"),
        (3, 0, "assistant", "alone"),
        (None, 0, "user", "lost"),
    ]
    rejected = [*shared, (1, 5, "assistant", "no")]
    colliding_cols = dict.fromkeys(["part", "side", "chosen"], lit("x"))
    pairs = format_preferences(
        *(
            create_df(spark, TURNS_SCHEMA, rows).withColumns(colliding_cols)
            for rows in (chosen, rejected)
        ),
        SIMPLE_TEMPLATE,
    )
    assert collect_sorted_rows(
        pairs, "conv_id", "prompt", "chosen", "rejected", "chosen_mask", "trainable"
    ) == [
        (
            1,
            "[unknown] a$\n[user] $\n[user] c$\n",
            "[assistant] yes$\n",
            "[assistant] no$\n",
            [(12, 16)],
            True,
        ),
        (2, "[user] same$\n", "", "", [], False),
        (3, "", "[assistant] alone$\n", "", [(12, 18)], False),
    ]


def test_handles_empty_input(spark):
    assert (
        collect_sorted_rows(
            format_preferences(
                create_df(spark, TURNS_SCHEMA, []), create_df(spark, TURNS_SCHEMA, [])
            )
        )
        == []
    )
