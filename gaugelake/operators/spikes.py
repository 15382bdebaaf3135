"""Remove outliers from each gauge's amounts by iterative sigma clipping.

The raw table is scanned once to build a histogram of each gauge's values. Each iteration then aggregates the
remaining values of gauges that have not converged. With count n, sum S and sum of squares Q, a value v is kept if
(n*v - S)^2 <= num_stddevs^2 * (n*Q - S^2). This is evaluated exactly, using 38-digit decimals where they suffice
and otherwise Python integers, in a UDF that receives one row of sums per affected gauge.
"""

import math
from contextlib import ExitStack
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.readings import is_positive_amount
from gaugelake.operators.relational import filter_not_null
from gaugelake.schemas import GAUGE_KEY
from gaugelake.sources.scratch import ScratchTable, materialize

# Values are split into high and low 32-bit halves before squaring, so that no sum overflows.
_SPLIT_BASE = 1 << 32
_SUM_COLUMNS = ["size", "total", "high_high", "high_low", "low_low"]


def clip_spikes(raw_df: DataFrame, num_stddevs: int = 4) -> DataFrame:
    """Sigma-clip each gauge's amounts at ``num_stddevs``, returning the outlier count and the max and mean of the rest."""
    amounts_df = filter_not_null(raw_df, *GAUGE_KEY).filter(is_positive_amount())
    with ExitStack() as exit_stack:
        histogram_df = exit_stack.enter_context(
            ScratchTable(amounts_df.groupBy(*GAUGE_KEY, "value").count(), "histogram")
        ).rows
        remaining_df, iteration_dfs = histogram_df, []
        while True:
            stats_table = _compute_clipping_stats(remaining_df, num_stddevs, exit_stack)
            iteration_dfs.append(stats_table.rows)
            if not stats_table.measures["unsettled"]:
                break
            inliers_df = histogram_df.join(
                stats_table.rows.filter(~F.col("settled")), GAUGE_KEY
            ).filter(_is_within_limits("value", num_stddevs))
            # Without a rebalance, the aggregation would reuse the join's partitioning, with each gauge in one task.
            remaining_df = inliers_df.select(*histogram_df.columns).hint("rebalance")

        final_stats = F.min_by(F.struct("size", "total", "greatest"), "size")
        stats_by_gauge = reduce(DataFrame.union, iteration_dfs).groupBy(*GAUGE_KEY)
        summary_df = stats_by_gauge.agg(
            F.max("size").alias("value_count"),
            (F.max("size") - final_stats["size"]).alias("dropped_count"),
            (F.count("*") - 1).cast("int").alias("rounds"),
            final_stats["greatest"].alias("kept_max"),
            (final_stats["total"].cast("double") / final_stats["size"]).alias(
                "kept_mean"
            ),
        )
        return materialize(summary_df, "trimmed")


def _compute_clipping_stats(
    histogram_df: DataFrame, num_stddevs: int, exit_stack: ExitStack
) -> ScratchTable:
    """Compute each gauge's sums, its convergence flag ``settled``, and its ``limits`` if decimals could overflow."""
    value = F.col("value")
    count = _as_decimal("count")
    high = F.shiftright(value, 32)
    low = value % _SPLIT_BASE
    stats_df = histogram_df.groupBy(*GAUGE_KEY).agg(
        F.min(value).alias("least"),
        F.max(value).alias("greatest"),
        F.sum("count").alias("size"),
        F.sum(count * value).alias("total"),
        F.sum(count * high * high).alias("high_high"),
        F.sum(count * high * low).alias("high_low"),
        F.sum(count * low * low).alias("low_low"),
        F.lit(None).cast("array<long>").alias("limits"),
    )

    def materialize_stats(df: DataFrame) -> ScratchTable:
        flagged_df = df.withColumn(
            "settled",
            _is_within_limits("least", num_stddevs)
            & _is_within_limits("greatest", num_stddevs),
        )
        metrics = {
            "unsettled": F.count_if(~F.col("settled")),
            "undecided": F.count_if(F.isnull("settled")),
        }
        return exit_stack.enter_context(ScratchTable(flagged_df, "sums", **metrics))

    stats_table = materialize_stats(stats_df)
    if not stats_table.measures["undecided"]:
        return stats_table
    overflow_df = stats_table.rows.filter(F.isnull("settled")).withColumn(
        "limits", _compute_clipping_limits(num_stddevs)
    )
    return materialize_stats(
        stats_table.rows.filter(F.isnotnull("settled")).union(overflow_df)
    )


def _as_decimal(name: str) -> Column:
    return F.col(name).cast("decimal(38, 0)")


def _is_within_limits(value_col: str, num_stddevs: int) -> Column:
    """Return whether a value was included in this iteration's sums and is within its clipping limits.

    The result is null for an included value if decimals could overflow and the gauge has no ``limits`` yet.
    """
    count, total = _as_decimal("size"), F.col("total")
    sum_squares = (
        F.col("high_high") * _SPLIT_BASE + 2 * F.col("high_low")
    ) * _SPLIT_BASE + F.col("low_low")
    scaled_deviation = count * F.col(value_col) - total
    fits_decimals = (
        F.col("size").cast("double") * F.col("greatest") * max(num_stddevs, 1) < 9e18
    )
    is_inlier = F.when(
        fits_decimals,
        scaled_deviation * scaled_deviation
        <= num_stddevs**2 * (count * sum_squares - total * total),
    )
    within_limits = F.col(value_col).between(F.col("limits")[0], F.col("limits")[1])
    in_current_range = F.col(value_col).between(F.col("least"), F.col("greatest"))
    return F.when(in_current_range, is_inlier.otherwise(within_limits)).otherwise(False)


def _compute_clipping_limits(num_stddevs: int) -> Column:
    """Compute the inclusive lower and upper clipping limits for one iteration."""

    @F.arrow_udf("array<long>")
    def compute_limits(sums: pa.Array) -> pa.Array:
        bounds = []
        for gauge_sums in sums.to_pylist():
            count, total, high_high, high_low, low_low = map(int, gauge_sums.values())
            sum_squares = (
                high_high * _SPLIT_BASE + 2 * high_low
            ) * _SPLIT_BASE + low_low
            scaled_margin = math.isqrt(
                num_stddevs**2 * (count * sum_squares - total**2)
            )
            bounds.append(
                [
                    max(-((scaled_margin - total) // count), 0),
                    min((total + scaled_margin) // count, 2**63 - 1),
                ]
            )
        return pa.array(bounds, pa.list_(pa.int64()))

    return compute_limits(F.struct(*_SUM_COLUMNS))
