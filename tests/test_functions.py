import datetime

from gaugelake.functions.numbers import ceil_div, floor_div, percentage
from gaugelake.functions.readings import is_missing, split_flags
from gaugelake.functions.times import (
    epoch_ms_to_timestamp,
    iso_to_epoch_ms,
    utc_day,
    utc_month,
    within_days,
)
from gaugelake.schemas import LONG, STRING, build_schema
from tests.building import make_df


def assert_function_outputs(spark, function, input_type, cases):
    input_df = make_df(
        spark, [(value,) for value in cases], build_schema(given=input_type)
    )
    assert dict(input_df.select("given", function("given")).collect()) == cases


def test_flags_are_split_and_stripped(spark):
    cases = {
        "A,B,C": ["A", "B", "C"],
        "": [],
        ",,,": [],
        " a , ,b,": ["a", "b"],
        "\ta\n,b": ["a", "b"],
        "a,a": ["a", "a"],
        "hand read, two\nlines ": ["hand read", "two\nlines"],
        "\xa0x\u2003,\x1cy\x1f,\x85,\u3000": ["x", "y"],
        "\u200bx": ["\u200bx"],
    }
    assert_function_outputs(spark, split_flags, STRING, cases)


def test_iso_to_epoch_ms_parses_valid_strings(spark):
    cases = {
        "2010-01-01": 1262304000000,
        "2010-01-01T00:15": 1262304900000,
        "2010-01-01 00:15Z": 1262304900000,
        "2010-01-01T00:15-01:30": 1262310300000,
        "2010-01-01T00:15:00.123Z": 1262304900123,
        "2010-01-01T00:15:00.5": 1262304900500,
        "2010-01-01T00:15:00.9999999999+02:00": 1262297700999,
        "2010-01-01T23:00:00+23:00": 1262304000000,
        "1969-12-31T23:59:59.9995": -1,
        "0001-01-01": -62135596800000,
        "9999-12-31T23:59:59": 253402300799000,
        "2012-02-29": 1330473600000,
    }
    assert_function_outputs(spark, iso_to_epoch_ms, STRING, cases)


def test_iso_to_epoch_ms_returns_null_for_invalid_strings(spark):
    invalid_dates = [
        "",
        "junk",
        "2010",
        "2010-1-1",
        "20100101",
        "2010-02-30",
        "2010-13-01",
        "0000-01-01",
        "٢٠١٠-01-01",
    ]
    invalid_suffixes = [
        "T",
        "Z",
        " ",
        "\n",
        "T10",
        "T24:00",
        "T10:60",
        "T10:00:60",
        "T10:00:00.",
    ]
    invalid_suffixes += ["T10:00+02", "t10:00", "T10:00.5"]
    invalid_inputs = [
        None,
        "T10:00:00",
        *invalid_dates,
        *(f"2010-01-01{suffix}" for suffix in invalid_suffixes),
    ]
    assert_function_outputs(
        spark, iso_to_epoch_ms, STRING, dict.fromkeys(invalid_inputs)
    )


def test_epoch_ms_to_timestamp_truncates_toward_zero(spark):
    cases = {
        -1500: datetime.datetime(1969, 12, 31, 23, 59, 59),
        -1: datetime.datetime(1970, 1, 1),
        1262304900999: datetime.datetime(2010, 1, 1, 0, 15),
        None: None,
    }
    assert_function_outputs(spark, epoch_ms_to_timestamp, LONG, cases)


def test_days_and_months_are_floored(spark):
    assert_function_outputs(
        spark,
        utc_day,
        LONG,
        {-1: datetime.date(1969, 12, 31), 86399999: datetime.date(1970, 1, 1)},
    )
    assert_function_outputs(
        spark,
        utc_month,
        LONG,
        {-1: datetime.date(1969, 12, 1), 0: datetime.date(1970, 1, 1)},
    )


def test_within_days_includes_full_start_and_end_dates(spark):
    start_date = datetime.date(1970, 1, 1)
    end_date = datetime.date(1970, 1, 2)
    cases = {-1: False, 0: True, 172799999: True, 172800000: False}
    assert_function_outputs(
        spark, lambda epoch_ms: within_days(epoch_ms, start_date, end_date), LONG, cases
    )


def test_integer_division_is_exact(spark):
    assert_function_outputs(
        spark,
        lambda n: floor_div(n, 4),
        LONG,
        {-5: -2, -4: -1, 7: 1, 2**62 + 5: 2**60 + 1},
    )
    assert_function_outputs(
        spark,
        lambda n: ceil_div(n, 4),
        LONG,
        {-5: -1, 0: 0, 8: 2, 2**62 + 1: 2**60 + 1},
    )


def test_percentage_is_unrounded_and_handles_zero_denominator(spark):
    input_df = make_df(
        spark,
        [(0, 0), (5, 0), (1, 4), (1, 3), (1, None)],
        build_schema(part=LONG, whole=LONG),
    )
    assert [
        row[0] for row in input_df.select(percentage("part", "whole")).collect()
    ] == [0, 0, 25, 100 / 3, None]


def test_is_missing_matches_only_sentinel(spark):
    assert_function_outputs(
        spark, is_missing, LONG, {99999: True, 99998: False, 100000: False, None: False}
    )
    assert_function_outputs(
        spark,
        lambda value: is_missing(value, sentinel=-1),
        LONG,
        {99999: False, -1: True},
    )
