"""Test each operator against a reference result computed directly in Python."""

import random
from itertools import accumulate, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor, lit

from slabhouse.operators import keyed, ordered, quantiles, segments
from slabhouse.operators.joins import as_of_join, skew_join
from tests import support
from tests.support import day, create_df, collect_sorted_rows

few_examples = settings(max_examples=8, deadline=None, database=None)


@pytest.fixture
def many_partitions(spark):
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def generate_skewed_rows():
    """Return (key, unique position, amount) rows in random order, skewed toward one key."""
    rng = random.Random(3)
    return [
        (rng.choice((1, 1, 1, 2, 3)), position, rng.randint(-5, 5))
        for position in rng.sample(range(-300, 300), 250)
    ]


def group_by_key(rows):
    return [list(group) for _, group in groupby(sorted(rows), key=lambda row: row[0])]


def test_keep_first_and_keep_last_preserve_nulls(spark):
    df = create_df(
        spark,
        "k int, n int, a string, b int",
        [(1, 2, "x", 2), (1, 1, None, 1), (1, 3, "z", None)],
    )
    assert collect_sorted_rows(keyed.keep_first(df, ["k"], ["n"])) == [(1, 1, None, 1)]
    assert collect_sorted_rows(keyed.keep_last(df, ["k"], ["n"])) == [(1, 3, "z", None)]
    assert collect_sorted_rows(
        keyed.keep_last(df, ["k"], ["n"], from_first=["a"], count_as="c")
    ) == [(1, 3, None, None, 3)]


@pytest.mark.parametrize("how", ["inner", "left", "full", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, how):
    left_df = create_df(spark, "k bigint, a int", [(1, 1), (1, 2), (2, 3), (None, 4)])
    right_df = create_df(spark, "k int, b int", [(1, 5), (1, 6), (3, 7), (None, 8)])
    assert collect_sorted_rows(
        skew_join(left_df, right_df, ["k"], how)
    ) == collect_sorted_rows(left_df.join(right_df, "k", how))


def test_as_of_join_uses_latest_value_on_or_before_date(spark):
    values_df = create_df(
        spark,
        "k int, d date, v int",
        [(1, "2025-01-02", 7), (1, "2025-01-05", None), (2, "2024-01-01", 9)],
    )
    dates_df = create_df(
        spark,
        "k int, d date",
        [(1, f"2025-01-0{n}") for n in (1, 2, 4, 4, 6)] + [(2, "2025-01-01")],
    )
    assert collect_sorted_rows(as_of_join(dates_df, values_df, ["k"], "d")) == [
        (1, day("2025-01-01"), None),
        (1, day("2025-01-02"), 7),
        (1, day("2025-01-04"), 7),
        (1, day("2025-01-06"), None),
        (2, day("2025-01-01"), 9),
    ]


def test_row_numbers_are_consecutive_across_range_partitions(spark, many_partitions):
    rows = [(key, amount, position) for key, position, amount in generate_skewed_rows()]
    numbered_df = ordered.number_rows(
        create_df(spark, "k int, tied int, n int", rows), ["k"], ["tied", "n"], "no"
    )
    assert collect_sorted_rows(numbered_df, "k", "tied", "n", "no", "total") == [
        (*row, row_number, len(group))
        for group in group_by_key(rows)
        for row_number, row in enumerate(group)
    ]


def test_file_rows_are_numbered_across_files_and_splits(spark, tmp_path):
    lines = [f"line {number}" for number in range(1, 1001)]
    for file_name, file_lines in {
        "b.txt": lines[30:900],
        "a.txt": lines[:30],
        "c.txt": lines[900:],
    }.items():
        (tmp_path / file_name).write_text("\n".join(file_lines))
    with support.settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        text_df = spark.read.text(str(tmp_path)).withColumn("k", lit(1))
        assert collect_sorted_rows(
            ordered.number_file_rows(text_df, ["k"], "no"), "no", "value"
        ) == list(enumerate(lines, start=1))


def test_running_totals_carry_across_block_boundaries(spark):
    df = create_df(spark, "k int, n int, amount int", generate_skewed_rows())
    totals_df = ordered.with_running_total(
        df, ["k"], "n", floor(col("n") / 16), col("amount"), "so_far"
    )
    assert collect_sorted_rows(totals_df, "k", "n", "so_far", "total") == [
        (key, position, running_total, sum(row[2] for row in group))
        for group in group_by_key(generate_skewed_rows())
        for (key, position, _), running_total in zip(
            group, accumulate(row[2] for row in group)
        )
    ]


def test_lag_finds_previous_value_across_empty_blocks(spark):
    df = create_df(spark, "k int, n int, amount int", generate_skewed_rows())
    lagged_df = ordered.with_lag(
        df, ["k"], "n", floor(col("n") / 8), col("amount"), "before"
    )
    assert collect_sorted_rows(lagged_df, "k", "n", "before") == [
        (key, position, previous_amount)
        for group in group_by_key(generate_skewed_rows())
        for (key, position, _), previous_amount in zip(
            group, [None, *(row[2] for row in group)]
        )
    ]


@few_examples
@given(cents=st.lists(st.integers(-300, 300) | st.just(50), min_size=1, max_size=60))
def test_quantiles_match_numpy(spark, cents):
    prices = np.array(cents) / 100
    probabilities = {"a": 0.0, "b": 0.25, "c": 0.5, "d": 0.95, "e": 1.0}
    histogram_df = quantiles.compute_histogram(
        create_df(spark, "k int, v double", [(1, price) for price in prices]),
        ["k"],
        "v",
    )
    (summary,) = collect_sorted_rows(
        quantiles.summarize_histogram(histogram_df, ["k"], probabilities),
        "points",
        "mean",
        *probabilities,
    )
    assert summary == pytest.approx(
        (len(prices), prices.mean(), *np.quantile(prices, list(probabilities.values())))
    )


def test_quantiles_handle_values_exceeding_decimal_range(spark):
    histogram_df = quantiles.compute_histogram(
        create_df(spark, "k int, v double", [(1, -1e300), (1, 2e300), (1, 3e300)]),
        ["k"],
        "v",
    )
    assert collect_sorted_rows(
        quantiles.summarize_histogram(histogram_df, ["k"], {"q": 0.75}), "q"
    ) == [(pytest.approx(2.5e300),)]


@pytest.mark.parametrize(
    "first, count, width",
    [(0, 50, 4), (0, 20, 1), (21, 30, 6), (30, 45, 25), (0, 3, 4)],
)
def test_segments_contain_each_window_exactly_once(spark, first, count, width):
    values = list(range(first, first + count))
    series_df = create_df(
        spark, "k int, n bigint, v double", [(1, n, n) for n in reversed(values)]
    )
    segments_df = segments.split_into_segments(
        series_df, ["k"], "n", ["v"], overlap=width - 1, length=10
    )

    def compute_window_sums(first_no, segment):
        starts = np.arange(len(segment) - width + 1)
        return [
            first_no + starts,
            np.array([segment[start : start + width].sum() for start in starts]),
        ]

    sums_df = segments.map_segments(
        segments_df,
        ["k"],
        ["first_no", "v"],
        compute_window_sums,
        "n bigint, total double",
    )
    assert collect_sorted_rows(sums_df) == [
        (1, first + i, sum(values[i : i + width])) for i in range(count - width + 1)
    ]
    assert all(
        len(segment) < 10 + width
        for (segment,) in collect_sorted_rows(segments_df, "v")
    )


def test_sum_segments_aggregates_across_partitions(spark):
    segments_df = create_df(
        spark, "v array<double>", [([n, 1.0],) for n in range(20)]
    ).repartition(5)
    total = segments.sum_segments(
        segments_df, ["v"], lambda segment: np.outer(segment, segment), (2, 2)
    )
    np.testing.assert_array_equal(total, [[2470, 190], [190, 20]])
