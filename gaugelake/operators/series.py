"""Per-gauge time series operators: outages, storms, peaks and gap interpolation.

No window partition holds all of a gauge's readings. Readings are sorted within time slices, and only one
summary row per slice is sorted across the gauge, so a high-volume gauge is distributed across tasks.
A smaller ``slice_ms`` splits it more finely without affecting results.
All operators expect current readings, as returned by ``readings.get_current_readings``.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.functions.numbers import floor_div, or_zero
from gaugelake.functions.readings import count_missing, is_measured, is_missing, is_wet
from gaugelake.functions.times import DAY_MS, HOUR_MS
from gaugelake.operators.sequences import (
    SLICE_COLUMN,
    add_nearest_values,
    slice_by_width,
)
from gaugelake.schemas import GAUGE_KEY, READING_KEY

TIME = "event_time_ms"
READINGS_PER_TASK = 400_000


def outages(readings: DataFrame, slice_ms: int = DAY_MS) -> DataFrame:
    """Find runs of consecutive missing readings by grouping them on the time of the next non-missing reading."""
    recovery_columns = {"recovered_ms": F.when(~is_missing(), F.col(TIME))}
    return (
        add_nearest_values(
            slice_by_width(readings, TIME, slice_ms),
            GAUGE_KEY,
            TIME,
            after=recovery_columns,
        )
        .filter(is_missing())
        .groupBy(*GAUGE_KEY, "recovered_ms")
        .agg(
            F.min(TIME).alias("start_ms"),
            F.max(TIME).alias("end_ms"),
            F.count("*").alias("readings"),
        )
        .select(*GAUGE_KEY, "start_ms", "end_ms", "readings", "recovered_ms")
    )


def interpolate_missing(
    readings: DataFrame, max_gap_ms: int = 2 * HOUR_MS, slice_ms: int = DAY_MS
) -> DataFrame:
    """Linearly interpolate each missing reading between its nearest measured neighbours.

    The estimate is null unless both neighbours exist and are at most ``max_gap_ms`` apart.
    """
    measured_time = F.when(is_measured(), F.col(TIME))
    measured_value = F.when(is_measured(), F.col("value"))
    neighbours_df = add_nearest_values(
        slice_by_width(readings, TIME, slice_ms),
        GAUGE_KEY,
        TIME,
        before={"before_ms": measured_time, "before_value": measured_value},
        after={"after_ms": measured_time, "after_value": measured_value},
    )
    gap_ms = F.col("after_ms") - F.col("before_ms")
    value_delta = F.col("after_value") - F.col("before_value")
    estimate = F.when(
        gap_ms <= max_gap_ms,
        F.col("before_value")
        + value_delta * (F.col(TIME) - F.col("before_ms")) / gap_ms,
    )
    return neighbours_df.filter(is_missing()).select(
        *READING_KEY, "before_ms", "after_ms", estimate.alias("estimate")
    )


def storms(
    readings: DataFrame, dry_spell_ms: int = 6 * HOUR_MS, slice_ms: int = DAY_MS
) -> DataFrame:
    """Sessionize wet readings at most ``dry_spell_ms`` apart into storms, counting the missing readings in each.

    A slice no longer than the dry spell cannot contain two storms, so storms are built by merging whole slices.
    """
    event_time = F.col(TIME)
    wet_amount = F.when(is_wet(), F.col("value"))
    wet_time = F.when(is_wet(), event_time)
    slice_window = Window.partitionBy(SLICE_COLUMN, *GAUGE_KEY)
    slice_stats_df = (
        slice_by_width(
            readings.filter(is_wet() | is_missing()), TIME, min(dry_spell_ms, slice_ms)
        )
        .withColumns(
            {
                "first_wet": F.min(wet_time).over(slice_window),
                "last_wet": F.max(wet_time).over(slice_window),
            }
        )
        .groupBy(SLICE_COLUMN, *GAUGE_KEY, "first_wet", "last_wet")
        .agg(
            F.count(wet_amount).alias("wet"),
            F.sum(wet_amount).alias("amount"),
            F.max(wet_amount).alias("peak"),
            count_missing().alias("missing"),
            F.count_if(event_time < F.col("first_wet")).alias("missing_until_first"),
            F.count_if(is_missing() & (event_time < F.col("last_wet"))).alias(
                "missing_until_last"
            ),
        )
    )
    gauge_window = Window.partitionBy(*GAUGE_KEY).orderBy(SLICE_COLUMN)
    preceding_window = gauge_window.rowsBetween(Window.unboundedPreceding, -1)
    starts_storm = (
        F.col("first_wet") - F.max("last_wet").over(preceding_window) > dry_spell_ms
    )
    missing_at_start = F.min(F.col("missing_earlier") + F.col("missing_until_first"))
    missing_at_end = F.max(F.col("missing_earlier") + F.col("missing_until_last"))
    return (
        slice_stats_df.withColumns(
            {
                "starts_storm": starts_storm,
                "missing_earlier": or_zero(F.sum("missing").over(preceding_window)),
            }
        )
        .filter(F.col("wet") > 0)
        .withColumn("storm_no", F.count_if("starts_storm").over(gauge_window))
        .groupBy(*GAUGE_KEY, "storm_no")
        .agg(
            F.min("first_wet").alias("start_ms"),
            F.max("last_wet").alias("end_ms"),
            F.sum("wet").alias("wet_readings"),
            F.sum("amount").alias("total_amount"),
            F.max("peak").alias("peak_amount"),
            (missing_at_end - missing_at_start).alias("missing_readings"),
        )
        .drop("storm_no")
    )


def find_peak_windows(
    readings: DataFrame,
    window_hours: Sequence[int] = (1, 6, 24),
    expected_readings: int | None = None,
) -> DataFrame:
    """Find the rolling window with the highest measured sum per gauge and window length, taking the earliest on ties.

    Each reading is replicated into the next slice, so that every window fits within one slice. A window's
    sum is the difference of two running totals, because a sliding frame would be re-aggregated for every row.
    If the estimate ``expected_readings`` is given, slices are repartitioned to target ``READINGS_PER_TASK``.
    Otherwise Spark sizes tasks by compressed bytes, and they need several times as much memory.
    """
    source_slice = floor_div(TIME, max(window_hours) * HOUR_MS)
    sliced_df = readings.filter(is_measured()).withColumn(
        SLICE_COLUMN, F.explode(F.array(source_slice, source_slice + 1))
    )
    if expected_readings is not None:
        parallelism = readings.sparkSession.sparkContext.defaultParallelism
        sliced_df = sliced_df.repartition(
            max(math.ceil(expected_readings / READINGS_PER_TASK), parallelism),
            *GAUGE_KEY,
            SLICE_COLUMN,
        )
    # Put the gauge key first so that the windows and the per-gauge max aggregation share one sort.
    slice_window = Window.partitionBy(*GAUGE_KEY, SLICE_COLUMN).orderBy(TIME)

    def compute_rolling_total(aggregate, hours: int):
        running_total = aggregate.over(
            slice_window.rangeBetween(Window.unboundedPreceding, 0)
        )
        return running_total - or_zero(
            aggregate.over(
                slice_window.rangeBetween(Window.unboundedPreceding, -hours * HOUR_MS)
            )
        )

    rolling_stats = {
        f"last_{hours}_hours": F.struct(
            compute_rolling_total(F.sum("value"), hours).alias("peak_amount"),
            (-F.col(TIME)).alias("earliness"),
            compute_rolling_total(F.count("*"), hours).alias("readings"),
            F.lit(hours).alias("window_hours"),
        )
        for hours in window_hours
    }
    return (
        sliced_df.withColumns(rolling_stats)
        .filter(F.col(SLICE_COLUMN) == source_slice)
        .groupBy(*GAUGE_KEY)
        .agg(F.array(*(F.max(name) for name in rolling_stats)).alias("peaks"))
        .select(*GAUGE_KEY, F.inline("peaks"))
        .select(
            *GAUGE_KEY,
            "window_hours",
            "peak_amount",
            (-F.col("earliness")).alias("window_end_ms"),
            "readings",
        )
    )
