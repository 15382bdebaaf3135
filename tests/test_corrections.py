"""Tests for table contents after loads that overlap existing readings."""

import datetime

import pytest

from gaugelake import schemas
from gaugelake.functions.times import DAY_MS
from gaugelake.operators import relational
from gaugelake.operators.readings import daily_totals
from gaugelake.plans import corrections
from gaugelake.plans.daily_totals import DAILY_TOTALS, update_daily_totals
from tests.building import MISSING, landed, make_raw_df, record, stopped_at
from tests.comparing import assert_rows_equal

UNAFFECTED_ROWS = [
    ("B", 1, 100, 0),
    ("B", 1, 100, 0),
    ("A", 1, 100, None),
    (None, 1, 100, 0),
    ("A", 1, 100, DAY_MS),
]
FIRST_READING = [("A", 1, 100, 0), ("A", 2, 90, 0)]
FIRST_DAY = datetime.date(1970, 1, 1)


@pytest.fixture
def raw(spark, lake):
    lake.raw.append(make_raw_df(spark, *UNAFFECTED_ROWS, *FIRST_READING))
    return lake.raw


@pytest.fixture(
    params=[relational.MAX_BROADCAST_KEYS, 0],
    ids=["few keys", "too many keys to broadcast"],
)
def either_join(request, monkeypatch):
    monkeypatch.setattr(relational, "MAX_BROADCAST_KEYS", request.param)


def read_readings(table):
    return table.read().select("station_id", "value", "ingestion_ts", "event_time_ms")


def test_appends_only_new_readings(spark, raw, either_join):
    tz_offset_duplicate = record(station="C", value=8, date="1970-01-01T02:00+02:00")
    records_df = landed(
        spark,
        (200, record(value=9)),
        (300, tz_offset_duplicate),
        (200, record(station="C")),
        (200, "junk"),
    )
    report = corrections.append_new_readings(records_df, raw)
    assert (report.rejected, report.repeated, report.appended) == (1, 2, 1)
    assert corrections.append_new_readings(records_df, raw).appended == 0
    assert_rows_equal(
        read_readings(raw), [*UNAFFECTED_ROWS, *FIRST_READING, ("C", 1, 200, 0)]
    )


def test_merge_is_atomic_and_idempotent(spark, raw, either_join):
    records_df = landed(
        spark,
        (200, record(value=9)),
        (50, record(station="B", value=9)),
        (200, record(station="C")),
    )
    with stopped_at(raw, "commit"):
        corrections.merge_records(records_df, raw)
    assert_rows_equal(read_readings(raw), UNAFFECTED_ROWS + FIRST_READING)

    changes_df = corrections.merge_records(records_df, raw).drop(
        "datatype", "event_time_ms"
    )
    assert_rows_equal(
        changes_df, [("A", "update", 1, 9, 2, 200), ("C", "insert", None, 1, 0, 200)]
    )
    assert_rows_equal(
        read_readings(raw), [*UNAFFECTED_ROWS, ("A", 9, 200, 0), ("C", 1, 200, 0)]
    )
    merged_version = raw.current()
    assert (
        corrections.merge_records(records_df, raw).isEmpty()
        and raw.current() == merged_version
    )


def test_reload_overwrites_date_range_idempotently(spark, raw):
    records_df = landed(
        spark,
        *[(200, record(value=MISSING, datatype="SNOW15"))] * 2,
        (200, record(date="1970-01-02"))
    )
    for _ in range(2):
        stats_df = corrections.reload_days(
            records_df, raw, "PRECIP_15", FIRST_DAY, FIRST_DAY
        )
        assert_rows_equal(stats_df, [("A", 2, 2, 4, 2, 50.0)])
        assert_rows_equal(
            read_readings(raw), UNAFFECTED_ROWS + [("A", MISSING, 200, 0)] * 2
        )


def test_deduplication_accounts_for_every_row(raw, new_table):
    distinct_table = new_table(corrections.DISTINCT_READINGS)
    null_key_table = new_table(schemas.RAW)
    corrections.deduplicate(raw.read(), distinct_table, null_key_table)
    assert_rows_equal(
        distinct_table.read().select("station_id", "value", "copies"),
        [("A", 1, 2), ("A", 1, 1), ("B", 1, 2)],
    )
    assert_rows_equal(
        read_readings(null_key_table), [("A", 1, 100, None), (None, 1, 100, 0)]
    )


def test_daily_totals_include_late_corrections_after_interrupted_run(spark, lake, raw):
    daily_table = lake.table("daily", DAILY_TOTALS)
    update_daily_totals(lake, daily_table, run_ms=1)
    raw.append(make_raw_df(spark, ("A", MISSING, 200, 0), ("A", 4, 200, 5)))
    with stopped_at(lake.bookmarks, "commit"):
        update_daily_totals(lake, daily_table, run_ms=2)
    assert update_daily_totals(lake, daily_table, run_ms=2) == 100
    raw.append(make_raw_df(spark, (None, 1, 300, 0)))
    assert update_daily_totals(lake, daily_table, run_ms=3) == 200
    assert_rows_equal(daily_table.read(), daily_totals(raw.read()))
    assert ("A", "RAIN15", FIRST_DAY, 2, 1, 4, 4, 200) in daily_table.read().collect()
