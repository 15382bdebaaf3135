"""Conversions between epoch milliseconds, UTC calendar units and ISO 8601 strings."""

import datetime
import operator
import time
from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugelake.functions.numbers import as_column, floor_div, or_zero

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
EPOCH = datetime.date(1970, 1, 1)

_MAX_PUSHDOWN_RANGES = 16
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d"
    rf"(?:[T ]{_HOUR_MINUTE_PATTERN}(?::[0-5]\d(?:\.\d+)?)?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?)?\z"
)


def now_ms() -> int:
    """Return the current epoch milliseconds. Call once per run so that retried tasks write the same timestamp."""
    return time.time_ns() // 1_000_000


def epoch_day(epoch_ms: Column | str) -> Column:
    """Convert epoch milliseconds to UTC days since 1970-01-01."""
    return floor_div(epoch_ms, DAY_MS).cast("int")


def utc_day(epoch_ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(epoch_day(epoch_ms))


def utc_month(epoch_ms: Column | str) -> Column:
    """Return the first day of the UTC month containing ``epoch_ms``."""
    return F.trunc(utc_day(epoch_ms), "month")


def within_days(
    epoch_ms: Column | str, start_date: datetime.date, end_date: datetime.date
) -> Column:
    """Check whether ``epoch_ms`` is in an inclusive UTC date range, using bounds that allow predicate pushdown."""
    start_ms = (start_date - EPOCH).days * DAY_MS
    end_ms = ((end_date - EPOCH).days + 1) * DAY_MS
    return (as_column(epoch_ms) >= start_ms) & (as_column(epoch_ms) < end_ms)


def on_days(epoch_ms: str, days: Collection[int]) -> Column:
    """Check whether ``epoch_ms`` falls on one of the given UTC epoch days.

    The filter also includes a few range predicates, split at the largest gaps between days. These are pushed
    down to the scan, so one outlier day doesn't cause everything in between to be read.
    """
    if not (days := sorted(days)):
        return F.lit(False)
    gap_indices = sorted(range(1, len(days)), key=lambda i: days[i - 1] - days[i])
    splits = [0, *sorted(gap_indices[: _MAX_PUSHDOWN_RANGES - 1]), len(days)]
    ts_col = F.col(epoch_ms)
    ranges = (
        ts_col.between(days[a] * DAY_MS, (days[b - 1] + 1) * DAY_MS - 1)
        for a, b in zip(splits, splits[1:])
    )
    return reduce(operator.or_, ranges) & epoch_day(epoch_ms).isin(days)


def epoch_ms_to_utc(epoch_ms: Column | str) -> Column:
    """Convert epoch milliseconds to a ``TIMESTAMP_NTZ`` in UTC."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01'") + as_column(epoch_ms) * F.expr(
        "INTERVAL '0.001' SECOND"
    )


def epoch_ms_to_timestamp(epoch_ms: Column | str) -> Column:
    """Convert epoch milliseconds to a ``TIMESTAMP_NTZ`` in UTC, truncated toward zero to whole seconds."""
    return epoch_ms_to_utc(as_column(epoch_ms) - as_column(epoch_ms) % SECOND_MS)


def iso_to_epoch_ms(text: Column | str) -> Column:
    """Parse ``YYYY-MM-DD[(T| )hh:mm[:ss[.fraction]][Z|(+|-)hh:mm]]`` to epoch milliseconds, or null if invalid.

    Times without an offset are treated as UTC, and fractions are floored to milliseconds. Spark's timestamp cast
    is avoided because it accepts looser formats, rejects offsets beyond 18 hours and depends on the session time zone.
    """
    text = as_column(text)

    def parse_two_digits(position: int) -> Column:
        return F.substring(text, position, 2).try_cast("long")

    def has_char_at(character: str, position: int) -> Column:
        return F.substring(text, position, 1) == character

    day = F.unix_date(F.substring(text, 1, 10).try_cast("date")).cast("long")
    seconds = F.when(has_char_at(":", 17), parse_two_digits(18))
    millis = F.when(
        has_char_at(".", 20),
        F.rpad(F.regexp_extract(text, r"\.(\d+)", 1), 3, "0").try_cast("long"),
    )
    offset_ms = parse_two_digits(-5) * HOUR_MS + parse_two_digits(-2) * MINUTE_MS
    time_of_day = (
        parse_two_digits(12) * HOUR_MS
        + parse_two_digits(15) * MINUTE_MS
        + or_zero(seconds) * SECOND_MS
        + or_zero(millis)
        - F.when(has_char_at("+", -6), offset_ms)
        .when(has_char_at("-", -6), -offset_ms)
        .otherwise(0)
    )
    has_time = F.octet_length(text) > len("YYYY-MM-DD")
    return F.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN),
        day * DAY_MS + F.when(has_time, time_of_day).otherwise(0),
    )
