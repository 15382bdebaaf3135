"""Network-wide statistics from mergeable sketches and histograms, using one scan and no shuffle of raw rows."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.numbers import percentage
from gaugelake.functions.readings import MISSING_VALUE, is_positive_amount
from gaugelake.functions.times import utc_day, utc_month
from gaugelake.operators.relational import filter_not_null
from gaugelake.operators.sequences import compute_exact_quantiles
from gaugelake.schemas import READING_KEY
from gaugelake.sources.scratch import materialize

# HyperLogLog precision (log2 of the bucket count). With standard errors of 0.8% and 0.14%, the
# documented error bounds of 5% and 1% are at least six standard deviations wide.
_STATION_SKETCH_BITS = 14
_READING_SKETCH_BITS = 19


def estimate_active_stations(raw: DataFrame) -> DataFrame:
    """Estimate the daily and trailing 7-day counts of stations with a non-missing reading, to within 5%."""
    day = F.col("day")
    daily_sketches = (
        filter_not_null(raw, "station_id", "event_time_ms")
        .filter(F.col("value") != MISSING_VALUE)
        .groupBy(utc_day("event_time_ms").alias("day"))
        # Hash the IDs first because the sketch ignores empty strings.
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(F.xxhash64("station_id"), _STATION_SKETCH_BITS).alias(
                "seen"
            ),
        )
    )
    is_same_day = day == F.col("event_day")
    return (
        daily_sketches.withColumn(
            "event_day",
            F.explode(F.array(*(F.date_add(day, offset) for offset in range(7)))),
        )
        .groupBy("event_day")
        .agg(
            F.max(F.when(is_same_day, F.col("rows"))).alias("row_count"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("seen"))).alias(
                "day_stations"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("seen")).alias("week_stations"),
        )
        .filter(F.isnotnull("row_count"))
    )


def estimate_duplicate_readings(raw: DataFrame) -> DataFrame:
    """Return each month's row count, approximate distinct reading count (within 1%) and duplicate percentage."""
    row_count = F.col("row_count")
    distinct_count = F.col("distinct_readings")
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("reading", _READING_SKETCH_BITS))
    return (
        filter_not_null(raw, *READING_KEY)
        .select(
            utc_month("event_time_ms").alias("event_month"),
            F.xxhash64(*READING_KEY).alias("reading"),
        )
        .groupBy("event_month")
        .agg(F.count("*").alias("row_count"), estimate.alias("distinct_readings"))
        .withColumn("distinct_readings", F.least(distinct_count, row_count))
        .withColumn(
            "repeated_percentage", percentage(row_count - distinct_count, row_count)
        )
    )


def amount_quantiles(raw: DataFrame) -> DataFrame:
    """Compute the median, 90th and 99th percentiles of positive amounts per datatype and month.

    Amounts are low-cardinality integers, so their histogram is as compact as a sketch. It is
    also exact, whereas ``percentile_approx`` would round very large values to doubles.
    """
    keys = ["datatype", "event_month"]
    amounts = filter_not_null(raw, "datatype", "event_time_ms").filter(
        is_positive_amount()
    )
    by_amount = amounts.groupBy(
        "datatype", utc_month("event_time_ms").alias("event_month"), "value"
    )
    histogram = materialize(by_amount.count(), "amounts")
    quantiles = compute_exact_quantiles(
        histogram,
        keys,
        value="value",
        weight="count",
        slice_width=2**20,
        p50=Fraction(1, 2),
        p90=Fraction(9, 10),
        p99=Fraction(99, 100),
    )
    return (
        histogram.groupBy(*keys)
        .agg(F.sum("count").alias("value_count"))
        .join(quantiles, keys)
    )
