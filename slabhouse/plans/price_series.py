"""Per-market price series and sliding windows (frames) for the forecast model.

A series is a market's points ordered by time, then line number. Duplicate timestamps are kept and gaps aren't filled.
Frame i uses the 336 points starting at point i as inputs and the next 24 as targets.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    desc,
    element_at,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from slabhouse.functions import clock
from slabhouse.functions.numbers import zero_if_null
from slabhouse.operators.gaps import find_hourly_gaps
from slabhouse.operators.joins import skew_join
from slabhouse.operators.ordered import number_rows
from slabhouse.operators.segments import split_into_segments

MARKET_KEY = ["market_id"]
SERIES_ORDER = ["price_time", "line_no"]

# The model uses a 14-day lookback of hourly prices and a one-day forecast horizon.
INPUT_POINTS = 336
TARGET_POINTS = 24
FRAME_POINTS = INPUT_POINTS + TARGET_POINTS

SPLITS = ("train", "validation", "test")


def with_point_numbers(points: DataFrame) -> DataFrame:
    """Add each point's zero-based index in its series (`point_no`) and the series length (`points`)."""
    return number_rows(points, MARKET_KEY, SERIES_ORDER, "point_no").withColumnRenamed(
        "total", "points"
    )


def _take_per_market(
    points: DataFrame, limit: int, order_by: Sequence[Column | str]
) -> DataFrame:
    # Spark applies the rank limit within each task first, so at most `limit` rows per task and market are shuffled.
    ranked = points.withColumn(
        "rank_no", row_number().over(Window.partitionBy(*MARKET_KEY).orderBy(*order_by))
    )
    return ranked.filter(col("rank_no") <= limit)


def get_first_points(points: DataFrame, limit: int = INPUT_POINTS) -> DataFrame:
    """Return the first `limit` points of each series, with `rank_no` 1 for the earliest."""
    return _take_per_market(points, limit, SERIES_ORDER)


def get_last_points(points: DataFrame, limit: int = INPUT_POINTS) -> DataFrame:
    """Return the last `limit` points of each series, with `rank_no` 1 for the latest."""
    return _take_per_market(points, limit, [desc(name) for name in SERIES_ORDER])


def preview(points: DataFrame, limit: int) -> DataFrame:
    """Return the head and tail of each series. On each `side`, `rank_no` starts at 1 for the outermost point."""
    sides = points.withColumn("side", explode(lit(["head", "tail"])))
    head_order = [when(col("side") == "head", col(name)) for name in SERIES_ORDER]
    side_window = Window.partitionBy(*MARKET_KEY, "side").orderBy(
        *head_order, *map(desc, SERIES_ORDER)
    )
    head_and_tail = sides.withColumn("rank_no", row_number().over(side_window)).filter(
        col("rank_no") <= limit
    )
    return head_and_tail.select(
        *MARKET_KEY, "side", "rank_no", "line_no", "price_time", "price"
    )


def get_latest_window(points: DataFrame) -> DataFrame:
    """Return the `times` and `prices` of each market's last 336 points, along with the forecast day."""
    sorted_points = sort_array(collect_list(struct(*SERIES_ORDER, "price")))
    windows = (
        get_last_points(points).groupBy(*MARKET_KEY).agg(sorted_points.alias("run"))
    )
    times = col("run.price_time")
    return windows.select(
        *MARKET_KEY,
        element_at(times, 1).alias("first_time"),
        element_at(times, -1).alias("last_time"),
        clock.next_day(element_at(times, -1)).alias("forecast_day"),
        (size("run") == INPUT_POINTS).alias("complete"),
        col("run.price").alias("prices"),
        times.alias("times"),
    )


def filter_before_day(points: DataFrame, day: date) -> DataFrame:
    return points.filter(col("price_time").cast("date") < day)


def on_day(points: DataFrame, day: date) -> DataFrame:
    return points.filter(col("price_time").cast("date") == day)


def get_backtest_slice(points: DataFrame, day: date) -> DataFrame:
    """Return the points on `day`, indexed from 0, and the preceding 336 points, indexed backwards from -1."""

    def label_segment(df: DataFrame, name: str, relative_index: Column) -> DataFrame:
        labels = (
            lit(name).alias("segment"),
            relative_index.cast("int").alias("relative_no"),
        )
        return df.select("line_no", *MARKET_KEY, *labels, "price_time", "price")

    inputs = label_segment(
        get_last_points(filter_before_day(points, day)), "input", -col("rank_no")
    )
    return inputs.unionByName(
        label_segment(with_point_numbers(on_day(points, day)), "day", col("point_no"))
    )


def gaps(points: DataFrame) -> DataFrame:
    """Find ranges of missing hours between each market's first and last point."""
    return find_hourly_gaps(points, MARKET_KEY, "price_time")


def compute_price_ranges(points: DataFrame) -> DataFrame:
    """Compute `min_price` and `max_price` per market."""
    return points.groupBy(*MARKET_KEY).agg(
        F.min("price").alias("min_price"), F.max("price").alias("max_price")
    )


def with_price_range(df: DataFrame, points: DataFrame) -> DataFrame:
    """Add the `min_price` and `max_price` of each row's market."""
    return skew_join(df, compute_price_ranges(points), MARKET_KEY)


def scale(price: Column) -> Column:
    """Min-max scale a price so that `min_price` maps to 0 and `max_price` to 1. Return 0 if the two are equal."""
    return zero_if_null(
        try_divide(price - col("min_price"), col("max_price") - col("min_price"))
    )


def unscale(scaled: Column) -> Column:
    """Invert the min-max scaling applied by `scale`."""
    return col("min_price") + scaled * (col("max_price") - col("min_price"))


def get_split_bounds(series_length: Column) -> dict[str, tuple[Column, Column]]:
    """Return each split's frame index range, [start, end), for a series of the given length.

    The splits are chronological, 80/10/10, and the remainder goes to 'test'.
    The last possible frame is excluded, so the final point of a series is never used.
    """
    frame_count = greatest(series_length - FRAME_POINTS, lit(0))
    train_end = call_function("div", frame_count * 8, lit(10))
    validation_end = train_end + call_function("div", frame_count, lit(10))
    boundaries = [lit(0), train_end, validation_end, frame_count]
    return dict(zip(SPLITS, zip(boundaries, boundaries[1:])))


def assign_frame_splits(series: DataFrame) -> DataFrame:
    """Return each frame's training and evaluation split. For evaluation, all frames outside 'train' are 'test'."""
    frame_no = col("point_no") - INPUT_POINTS
    split_bounds = get_split_bounds(col("points"))
    split = coalesce(
        *(when(frame_no < end, name) for name, (_, end) in split_bounds.items())
    )
    return series.filter((frame_no >= 0) & split.isNotNull()).select(
        *MARKET_KEY,
        frame_no.alias("frame_no"),
        col("price_time").alias("target_start"),
        split.alias("training_split"),
        when(split == "train", "train").otherwise("test").alias("evaluation_split"),
    )


def build_frame_segments(series: DataFrame) -> DataFrame:
    """Pack consecutive frames of the same market and `split` into segments.

    A segment's `times` and `prices` store each point once. `first_no` is the index of its first frame,
    and each sliding window of 360 points is one frame. Every frame belongs to exactly one segment.
    """
    overlap = FRAME_POINTS - 1
    segments = split_into_segments(
        series, [*MARKET_KEY, "points"], "point_no", ["price_time", "price"], overlap
    )
    segment_start = col("first_no")
    segment_end = col("first_no") + size("price") - overlap
    split_ranges = (
        struct(
            lit(name).alias("split"),
            greatest(first, segment_start).alias("first"),
            least(end, segment_end).alias("end"),
        )
        for name, (first, end) in get_split_bounds(col("points")).items()
    )
    first, end = col("first"), col("end")
    slice_start = (first - segment_start + 1).cast("int")
    slice_length = (end - first + overlap).cast("int")
    split_segments = (
        segments.select("*", inline(array(*split_ranges)))
        .filter(first < end)
        .select(
            *MARKET_KEY,
            "points",
            "split",
            first.alias("first_no"),
            F.slice("price_time", slice_start, slice_length).alias("times"),
            F.slice("price", slice_start, slice_length).alias("prices"),
        )
    )
    return with_price_range(split_segments, series)


def frames(segments: DataFrame) -> DataFrame:
    """Explode segments into one row per frame, with scaled `inputs` and `targets`."""
    offset = col("offset")
    scaled = segments.withColumn("scaled", transform("prices", scale))
    return scaled.withColumn(
        "offset", explode(sequence(lit(0), size("scaled") - FRAME_POINTS))
    ).select(
        *MARKET_KEY,
        (col("first_no") + offset).alias("frame_no"),
        get("times", offset).alias("input_start"),
        get("times", offset + INPUT_POINTS).alias("target_start"),
        F.slice("scaled", offset + 1, INPUT_POINTS).alias("inputs"),
        F.slice("scaled", offset + INPUT_POINTS + 1, TARGET_POINTS).alias("targets"),
    )
