"""Integer and percentage arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    """Return a Column given either a Column or a column name, as Spark's built-in functions allow."""
    return F.col(column) if isinstance(column, str) else column


def floor_to(number: Column | str, step: Column | int) -> Column:
    """Round ``number`` down to a multiple of ``step``, toward negative infinity."""
    return as_column(number) - F.pmod(number, F.lit(step))


def floor_div(number: Column | str, divisor: Column | int) -> Column:
    """Divide using exact integer arithmetic, rounding down."""
    return F.call_function("div", floor_to(number, divisor), F.lit(divisor))


def ceil_div(number: Column | str, divisor: Column | int) -> Column:
    """Divide using exact integer arithmetic, rounding up."""
    return -floor_div(-as_column(number), divisor)


def or_zero(number: Column | str) -> Column:
    """Replace nulls in ``number`` with 0."""
    return F.coalesce(number, F.lit(0))


def as_non_nullable(key: Column | str) -> Column:
    """Tell the optimizer that an integer join key has no nulls.

    When an aggregate is used twice, joining on a nullable key adds a not-null filter to one branch. The two
    plans then differ, and Spark computes the aggregate twice instead of reusing its shuffle exchange.
    """
    return or_zero(key)


def percentage(part: Column | str, total: Column | str) -> Column:
    """Return ``100 * part / total`` as an unrounded double, 0 if ``total`` is 0, or null if ``total`` is null."""
    total = as_column(total)
    return F.when(total == 0, 0.0).otherwise(
        as_column(part).cast("double") * 100 / total
    )
