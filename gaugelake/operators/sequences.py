"""Ordered computations within groups too large for one task.

A window partitioned only by key sends all rows of a hot key to one task. These operators split each
group into *slices*, which are contiguous ranges in the group's sort order. One window runs within each
slice, and a second one over a single summary row per slice propagates results across slice boundaries.
Keys must not be null.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.functions.numbers import ceil_div, floor_div, as_non_nullable, or_zero
from gaugelake.sources.scratch import materialize

SLICE_COLUMN = "_slice"


def slice_by_width(rows: DataFrame, order_col: str, width: int) -> DataFrame:
    """Slice by a non-null integer column. A slice holds at most ``width`` distinct values of it per group."""
    return rows.withColumn(SLICE_COLUMN, as_non_nullable(floor_div(order_col, width)))


def slice_by_range(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition into slices of roughly equal size, for sort keys that are not bounded integers.

    Range boundaries are sampled, so the result is materialized to give every consumer the same slices.
    """
    return materialize(
        rows.repartitionByRange(*order_by).withColumn(
            SLICE_COLUMN, F.spark_partition_id()
        ),
        "slices",
    )


def add_running_totals(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **amounts: Column | str,
) -> DataFrame:
    """Add a per-group running total of each named amount, including the current row and its ties in ``order_by``."""
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order_by)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        sliced_df.groupBy(*keys, SLICE_COLUMN)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            *keys,
            SLICE_COLUMN,
            *(
                F.sum(name).over(preceding_window).alias(f"_carried_{name}")
                for name in amounts
            ),
        )
    )
    return (
        sliced_df.withColumns(
            {name: F.sum(amount).over(slice_window) for name, amount in amounts.items()}
        )
        .join(offsets_df, [*keys, SLICE_COLUMN])
        .withColumns(
            {name: or_zero(name) + or_zero(f"_carried_{name}") for name in amounts}
        )
        .drop(SLICE_COLUMN, *(f"_carried_{name}" for name in amounts))
    )


def add_nearest_values(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    before: Mapping[str, Column] | None = None,
    after: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the nearest non-null value of each expression strictly ``before`` or ``after`` each row.

    ``order_col`` defines the sort order and must be unique within each group.
    """
    before, after = before or {}, after or {}
    names = [*before, *after]

    def build_lag_lead_columns(window) -> dict[str, Column]:
        offset_funcs = {name: "lag" if name in before else "lead" for name in names}
        return {
            name: F.expr(f"{func}({name}) IGNORE NULLS").over(window)
            for name, func in offset_funcs.items()
        }

    def get_boundary_value(name: str) -> Column:
        agg_func = F.max_by if name in before else F.min_by
        return agg_func(name, F.when(F.isnotnull(name), F.col(order_col))).alias(name)

    # Repartition by slice so that the window and the summary share one shuffle.
    values_df = sliced_df.repartition(SLICE_COLUMN, *keys).withColumns(
        {**before, **after}
    )
    cross_slice_columns = build_lag_lead_columns(
        Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    )
    carryover_df = (
        values_df.groupBy(*keys, SLICE_COLUMN)
        .agg(*map(get_boundary_value, names))
        .select(
            *keys,
            SLICE_COLUMN,
            *(cross_slice_columns[name].alias(f"_carried_{name}") for name in names),
        )
    )
    return (
        values_df.withColumns(
            build_lag_lead_columns(
                Window.partitionBy(SLICE_COLUMN, *keys).orderBy(order_col)
            )
        )
        .join(carryover_df, [SLICE_COLUMN, *keys])
        .withColumns({name: F.coalesce(name, f"_carried_{name}") for name in names})
        .drop(SLICE_COLUMN, *(f"_carried_{name}" for name in names))
    )


def compute_exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str,
    slice_width: int,
    **quantiles: Fraction,
) -> DataFrame:
    """Compute each named quantile q per group, as the value at ascending rank ``ceil(q * n)`` of its n values.

    A row represents ``weight`` occurrences of its non-null integer ``value``. Slice totals identify the
    slices containing the target ranks, and only the distinct values of those slices are sorted.
    """
    sliced_df = slice_by_width(rows, value, slice_width)
    target_ranks = {
        name: ceil_div(F.col("_all") * q.numerator, q.denominator)
        for name, q in quantiles.items()
    }
    group_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    contains_target_rank = F.lit(False)
    for rank in target_ranks.values():
        contains_target_rank |= (rank - F.col("_below")).between(1, F.col("_size"))
    target_slices_df = (
        sliced_df.groupBy(*keys, SLICE_COLUMN)
        .agg(F.sum(weight).alias("_size"))
        .withColumns(
            {
                "_below": F.sum("_size").over(group_window) - F.col("_size"),
                "_all": F.sum("_size").over(
                    group_window.rowsBetween(
                        Window.unboundedPreceding, Window.unboundedFollowing
                    )
                ),
            }
        )
        .filter(contains_target_rank)
    )
    cumulative_weight = F.col("_below") + F.sum(weight).over(
        Window.partitionBy(*keys, SLICE_COLUMN).orderBy(value)
    )
    return (
        sliced_df.groupBy(*keys, SLICE_COLUMN, value)
        .agg(F.sum(weight).alias(weight))
        .join(target_slices_df, [*keys, SLICE_COLUMN])
        .withColumn("_reached", cumulative_weight)
        .groupBy(*keys)
        .agg(
            *(
                F.min(F.when(F.col("_reached") >= rank, F.col(value))).alias(name)
                for name, rank in target_ranks.items()
            )
        )
    )
