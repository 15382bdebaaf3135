"""Column expressions for classifying reading values and parsing their flags."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugelake.functions.numbers import as_column

# Sentinel value that the feed sends when no reading was taken.
MISSING_VALUE = 99999

# Unicode whitespace and the four ASCII separators U+001C to U+001F.
_WHITESPACE_CHARS = r"\p{IsWhite_Space}\x1c-\x1f"
_FLAG_PATTERN = rf"[^,{_WHITESPACE_CHARS}](?:[^,]*[^,{_WHITESPACE_CHARS}])?"


def is_missing(value: Column | str = "value", sentinel: int = MISSING_VALUE) -> Column:
    """Check whether a value is the missing-value sentinel. Nulls yield false."""
    return as_column(value).eqNullSafe(sentinel)


def count_missing(
    value: Column | str = "value", sentinel: int = MISSING_VALUE
) -> Column:
    """Return an aggregate expression that counts missing-value sentinels."""
    return F.count_if(is_missing(value, sentinel))


def is_measured(value: Column | str = "value") -> Column:
    """Check whether a value is within the valid measurement range, including zero."""
    return as_column(value).between(0, MISSING_VALUE - 1)


def is_wet(value: Column | str = "value") -> Column:
    """Check whether a value is a valid measurement greater than zero."""
    return as_column(value).between(1, MISSING_VALUE - 1)


def is_positive_amount(value: Column | str = "value") -> Column:
    """Check whether a value is positive and not the missing-value sentinel. No upper bound is applied."""
    return (as_column(value) > 0) & (as_column(value) != MISSING_VALUE)


def split_flags(text: Column | str) -> Column:
    """Split comma-separated text into an array of trimmed, non-empty flags, preserving order and duplicates."""
    return F.regexp_extract_all(text, F.lit(_FLAG_PATTERN), 0)


def flag_count(flags: Column | str = "attributes") -> Column:
    """Return the size of a flag array, or null for a null array."""
    return F.array_size(flags).cast("long")
