"""Build production facts and derived metrics from machine reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from slabhouse.functions import clock
from slabhouse.functions.numbers import zero_if_null, round_half_away
from slabhouse.operators.gaps import find_hourly_gaps
from slabhouse.operators.joins import skew_join
from slabhouse.operators.keyed import keep_last
from slabhouse.operators.ordered import with_running_total
from slabhouse.scratch import materialize

FACT_KEY = ("product_id", "machine_id", "start_time")
MEASURE_COLUMNS = ("output_qty", "scrap_qty", "energy_kwh")

# The plant's operating plan. All ranges are inclusive.
SHIFT_HOURS = 8
DAYTIME_HOURS = (10, 15)
PLANNED_LOAD_BY_DAY = (85, 100)
PLANNED_LOAD_BY_NIGHT = (70, 85)
MAINTENANCE_OPERATING_HOURS = (2000, 4000)


def facts(reports: DataFrame, count_as: str | None = None) -> DataFrame:
    """Return the latest report per product, machine and start minute, excluding reports without a product.

    If given, `count_as` names a column with the number of reports per fact before deduplication.
    """
    by_minute = reports.withColumn("start_time", clock.floor_minute(col("start_time")))
    return keep_last(
        by_minute.filter(col("product_id").isNotNull()),
        FACT_KEY,
        ["production_id"],
        count_as=count_as,
    )


def apply_report_corrections(reports: DataFrame) -> DataFrame:
    """Deduplicate by machine and exact start time, keeping the latest measures and the original product."""
    return keep_last(
        reports,
        ["machine_id", "start_time"],
        ["production_id"],
        from_first=["product_id"],
    )


def find_report_gaps(reports: DataFrame) -> DataFrame:
    """Find ranges of missing hours between each machine's first and last report."""
    return find_hourly_gaps(reports, ["machine_id"], "start_time")


def operating_hours(
    reports: DataFrame, maintenance: tuple[int, int] = MAINTENANCE_OPERATING_HOURS
) -> DataFrame:
    """Compute a running count of reported hours per machine, and zero the measures within the maintenance interval."""
    hour_start = col("hour_start")
    measures = ("load_pct", *MEASURE_COLUMNS)
    hourly = reports.withColumn("hour_start", clock.floor_hour(col("start_time")))
    hourly = keep_last(hourly, ["machine_id", "hour_start"], ["production_id"])
    # The running total reads its input twice, and materializing is cheaper than repeating the deduplication.
    hourly = materialize(hourly.select("machine_id", hour_start, *measures))
    cumulative_hours = with_running_total(
        hourly,
        ["machine_id"],
        "hour_start",
        clock.month_start(hour_start),
        lit(1),
        "operating_hours",
    )
    in_maintenance = col("operating_hours").between(*maintenance)
    return cumulative_hours.select(
        "machine_id",
        hour_start,
        "operating_hours",
        in_maintenance.alias("in_maintenance"),
        *(
            when(in_maintenance, 0).otherwise(col(name)).alias(name)
            for name in measures
        ),
    )


def summarize_shifts(facts: DataFrame) -> DataFrame:
    """Aggregate production facts per machine and shift."""
    hour = F.hour("start_time")
    shift_start = clock.at_hour(
        col("start_time").cast("date"), hour - hour % SHIFT_HOURS
    )
    totals = facts.groupBy("machine_id", shift_start.alias("shift_start")).agg(
        count("*").alias("facts"),
        count_distinct("product_id").alias("product_count"),
        *(F.sum(name).alias(name) for name in MEASURE_COLUMNS),
        avg("load_pct").alias("mean_load"),
    )
    return totals.withColumn("scrap_share", try_divide("scrap_qty", "output_qty"))


def compute_daily_totals(facts: DataFrame) -> DataFrame:
    """Compute totals per machine and day, rounded so they don't depend on floating-point summation order."""
    return facts.groupBy(
        "machine_id", col("start_time").cast("date").alias("production_date")
    ).agg(
        count("*").alias("reports"),
        *(
            round_half_away(zero_if_null(F.sum(name)), 3).alias(name)
            for name in MEASURE_COLUMNS
        ),
    )


def summarize_load_bands(facts: DataFrame) -> DataFrame:
    """Compute the mean load and the counts below and above the planned range per machine and day/night band."""
    load = col("load_pct")
    is_daytime = F.hour("start_time").between(*DAYTIME_HOURS)
    min_planned_load, max_planned_load = (
        when(is_daytime, day).otherwise(night)
        for day, night in zip(PLANNED_LOAD_BY_DAY, PLANNED_LOAD_BY_NIGHT)
    )
    return (
        facts.filter(load.isNotNull())
        .groupBy("machine_id", when(is_daytime, "day").otherwise("night").alias("band"))
        .agg(
            count("*").alias("facts"),
            avg(load).alias("mean_load"),
            count_if(load < min_planned_load).alias("below_plan"),
            count_if(load > max_planned_load).alias("above_plan"),
        )
    )


def compare_to_machine_ratings(reports: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compare each report's output and energy with the values expected from its load and the machine's rating."""
    expected_output = round_half_away(col("capacity") * col("load_pct") / 100, 3)
    expected_energy = round_half_away(
        try_divide(expected_output, "capacity") * col("energy_rate"), 2
    )
    return skew_join(reports, ratings, ["machine_id"], "left").select(
        "production_id",
        "machine_id",
        expected_output.alias("expected_output"),
        expected_energy.alias("expected_energy"),
        try_divide("output_qty", expected_output).alias("output_ratio"),
        try_divide("energy_kwh", expected_energy).alias("energy_ratio"),
        try_divide("scrap_qty", "output_qty").alias("scrap_share"),
    )


def estimate_scrap_share_quantiles(
    facts: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the median and 95th percentile of the scrap-to-output ratio per product using mergeable sketches."""
    valid_facts = facts.filter((col("output_qty") > 0) & col("scrap_qty").isNotNull())
    scrap_share = col("scrap_qty") / col("output_qty")
    estimates = percentile_approx(scrap_share, [0.5, 0.95], round(1 / rank_error))
    return valid_facts.groupBy("product_id").agg(
        count("*").alias("facts"), estimates[0].alias("p50"), estimates[1].alias("p95")
    )


def _month_of(time_column: str) -> Column:
    return clock.month_start(col(time_column)).alias("month_start")


def compare_to_deliveries(facts: DataFrame, sales: DataFrame) -> DataFrame:
    """Sum output, scrap and quantity due per product and month. `coverage` is (output - scrap) / quantity due."""
    production = facts.select(
        "product_id", _month_of("start_time"), "output_qty", "scrap_qty"
    )
    deliveries = sales.select(
        "product_id", _month_of("delivery_date"), col("quantity").alias("delivered_qty")
    )
    totals = (
        production.unionByName(deliveries, allowMissingColumns=True)
        .groupBy("product_id", "month_start")
        .agg(
            *(
                zero_if_null(F.sum(name)).alias(name)
                for name in ("output_qty", "scrap_qty", "delivered_qty")
            )
        )
    )
    net_output = col("output_qty") - col("scrap_qty")
    delivered_qty = col("delivered_qty")
    return totals.withColumn(
        "coverage", when(delivered_qty > 0, net_output / delivered_qty)
    )


def compute_energy_cost(facts: DataFrame, points: DataFrame) -> DataFrame:
    """Compute energy consumption and cost per machine and month, using hourly mean prices across all markets."""
    spot_prices = points.groupBy(clock.floor_hour(col("price_time")).alias("hour")).agg(
        avg("price").alias("price")
    )
    energy = col("energy_kwh")
    price = col("price")
    consumption = facts.filter(energy.isNotNull()).withColumn(
        "hour", clock.floor_hour(col("start_time"))
    )
    # The prices have only one row per hour. Materializing gives Spark the size statistics to choose a broadcast join.
    priced_consumption = skew_join(
        consumption, materialize(spot_prices), ["hour"], "left"
    )
    return priced_consumption.groupBy("machine_id", _month_of("start_time")).agg(
        F.sum(energy).alias("energy_kwh"),
        zero_if_null(F.sum(when(price.isNull(), energy))).alias("unpriced_kwh"),
        zero_if_null(F.sum(energy * price / 100)).alias("cost_eur"),
    )
