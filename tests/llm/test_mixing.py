from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle
from math import comb

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from slabhouse.llm import queries
from slabhouse.llm.mixing import plan_mix, allocate_budget
from slabhouse.llm.shard_tree import ShardTree, sample_without_replacement
from tests.llm.support import generate_text, read_table_rows
from tests.support import create_df, collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, source string, text string"


def allocate_capped_budget(budget, weights, limits):
    """Allocate the budget by weight, capping shares and redistributing the excess until all are within their limits."""
    capped = set()
    while True:
        remaining = budget - sum(limits[i] for i in capped)
        total_weight = (
            sum(weight for i, weight in enumerate(weights) if i not in capped) or 1
        )
        shares = [
            limits[i] if i in capped else Fraction(remaining * weights[i], total_weight)
            for i in range(len(weights))
        ]
        if not (
            over_limit := {i for i, share in enumerate(shares) if share > limits[i]}
        ):
            return shares
        capped |= over_limit


@given(
    st.integers(0, 300),
    st.lists(st.tuples(st.integers(0, 5), st.integers(0, 90)), max_size=7),
)
def test_budget_allocation_matches_iterative_redistribution(budget, sources):
    weights = [weight for weight, _ in sources]
    limits = [limit for _, limit in sources]
    fraction_args = [[*map(Fraction, values)] for values in (weights, limits)]
    assert allocate_budget(Fraction(budget), *fraction_args) == allocate_capped_budget(
        budget, weights, limits
    )


def test_sampling_is_hypergeometric_for_small_and_large_populations():
    rng = np.random.default_rng(0)
    sample_counts = Counter(
        tuple(sample_without_replacement(np.array([4, 2, 3]), 4, rng))
        for _ in range(6000)
    )
    for (a, b, c), count in sample_counts.items():
        assert count / 6000 == pytest.approx(
            comb(4, a) * comb(2, b) * comb(3, c) / comb(9, 4), abs=0.02
        )
    large_sample = sample_without_replacement(
        np.array([3 * 10**12, 0, 10**12]), 2 * 10**12, rng
    )
    assert (large_sample.sum(), large_sample[2]) == (
        2 * 10**12,
        pytest.approx(5e11, rel=1e-4),
    )


def test_shards_are_balanced_proportional_and_disjoint():
    tree = ShardTree((2000, 0, 1000, 1), shards=7)
    shards = [tree.blocks_of(shard).to_pydict() for shard in range(7)]
    assigned_blocks = [
        block for shard in shards for block in zip(shard["source_no"], shard["block"])
    ]
    assert sorted(assigned_blocks) == [
        (source, block)
        for source, quota in enumerate(tree.quotas)
        for block in range(quota)
    ]
    for shard in shards:
        assert sorted(shard["slot"]) == list(range(len(shard["slot"]))) != shard["slot"]
        assert len(shard["slot"]) in (428, 429)
        assert shard["source_no"].count(0) == pytest.approx(2000 / 7, rel=0.12)
        assert max(shard["block"]) > 1900


def test_query_meets_target_word_count_per_source(spark, corpus_dir):
    docs = read_table_rows(corpus_dir, "documents")
    totals = Counter()
    sampled_words = Counter()
    sizes = {doc["doc_id"]: len(doc["text"].encode().split()) for doc in docs}
    for doc in docs:
        totals[doc["source"]] += sizes[doc["doc_id"]]
    weights = dict(zip(sorted(totals), cycle((5, 2, 1))))
    targets = dict(
        zip(
            weights,
            allocate_capped_budget(
                totals.total(),
                [*weights.values()],
                [3 * totals[name] for name in weights],
            ),
        )
    )
    for row in queries.source_mix(spark, corpus_dir).collect():
        assert (row.size, row.source_size) == (
            sizes.pop(row.doc_id),
            totals[row.source],
        )
        assert row.target == float(targets[row.source])
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert not sizes
    assert sampled_words == {name: round(target) for name, target in targets.items()}


def test_shards_match_planned_word_counts_regardless_of_partitioning(spark):
    sources = {"big": 60, "small": 2, None: 10, "unwanted": 8}
    rows = [
        (name, generate_text(25, f"{name}{n}"))
        for name, count in sources.items()
        for n in range(count)
    ]
    docs = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (doc_id, *row)
            for doc_id, row in enumerate([*rows, ("big", generate_text(6000, 1))])
        ],
    )
    baseline_df, repartitioned_df = (
        plan_mix(
            df, {"big": 9, "small": 9, None: 1}, block_words=50, shard_blocks=40
        ).shards()
        for df in (docs, docs.repartition(5))
    )
    assert collect_sorted_rows(baseline_df) == collect_sorted_rows(repartitioned_df)
    word_counts = Counter()
    positions_by_shard = defaultdict(list)
    for row in baseline_df.collect():
        word_counts[row.source] += len(row.text.split())
        positions_by_shard[row.shard].append((row.slot, row.offset))
        assert row.words == len(row.text.split())
    assert word_counts == {"small": 150, None: 750, "big": 7100}
    assert sorted(positions_by_shard) == list(range(4))
    assert all(
        positions == sorted(set(positions)) for positions in positions_by_shard.values()
    )


def test_handles_nulls_blanks_duplicates_and_column_name_collisions(spark):
    rows = [
        (1, "é", "a b"),
        (1, "é", "a b"),
        (2, "z", "a\tb\nc d"),
        (3, None, "a\u00a0b c"),
        (4, "z", None),
    ]
    rows += [(5, "z", " "), (None, "z", "lost")]
    docs = create_df(
        spark,
        f"{DOCUMENTS_SCHEMA}, size string, shard string, doc int",
        [(*row, "x", "y", 1) for row in rows],
    )
    mix = plan_mix(docs, queries.alternating_weights)
    expected_usage = [
        (1, 2, 2, 2.0, 2, "é"),
        (2, 4, 4, 5.0, 5, "z"),
        (3, 2, 2, 1.0, 1, None),
    ]
    assert collect_sorted_rows(mix.usage()) == [
        *expected_usage,
        (4, 0, 4, 5.0, 0, "z"),
        (5, 0, 4, 5.0, 0, "z"),
    ]
    expected_texts = ["a", "a\tb\nc d", "a b", "a\u00a0b"]
    assert collect_sorted_rows(mix.shards(), "text", "size", "shard") == [
        (text, "x", 0) for text in expected_texts
    ]


def test_handles_empty_input(spark):
    mix = plan_mix(create_df(spark, DOCUMENTS_SCHEMA, []), {})
    assert collect_sorted_rows(mix.usage()) == collect_sorted_rows(mix.shards()) == []
