"""Tests for request resumption, quarantine replay and row imports, including interruptions and reruns."""

import datetime
import math
from functools import partial

import pytest
from pyspark.sql import functions as F

from gaugelake import schemas
from gaugelake.operators.records import normalize_and_validate, normalize_leniently
from gaugelake.plans.fetch import fetch_requests, land_from_log
from gaugelake.plans.ingest import import_rows, store_records
from gaugelake.plans.recovery import (
    FAILED_REQUESTS,
    ReplayReport,
    replay_quarantine,
    resume_requests,
)
from gaugelake.queries.common import ScratchLake
from gaugelake.sources.service import FetchPolicy
from tests.building import make_df, landed, page_body, make_raw_df, record, stopped_at
from tests.comparing import assert_rows_equal

DAY = datetime.date(2010, 1, 1)


def make_pages_df(spark, *pages):
    rows = [
        (*page, 1, 200, 0, 0, page_body([record(value=n) for n in values]))
        for *page, values in pages
    ]
    return make_df(spark, rows, schemas.FEED_PAGES)


@pytest.fixture
def requests(spark):
    return make_df(
        spark,
        [(n, "net", "PRECIP_15", DAY, DAY, 2, 1) for n in (1, 2, 3)],
        schemas.FEED_REQUESTS,
    )


@pytest.fixture
def tables(spark):
    """Return tables where request 1 is complete, request 2 is missing its second page, and request 3 has no pages."""
    lake = ScratchLake(spark, now_ms=500)
    landing = lake.table("pages", schemas.FEED_PAGES)
    backlog = lake.table("backlog", FAILED_REQUESTS)
    landing.append(make_pages_df(spark, (1, 1, [10]), (2, 1, [20, "junk"])))
    return {
        "landing": landing,
        "backlog": backlog,
        "raw": lake.raw,
        "quarantine": lake.quarantine,
    }


@pytest.mark.parametrize(
    "table, after_calls", [("backlog", 1), ("raw", 0), ("backlog", 2)]
)
def test_interrupted_resume_loads_each_completed_request_exactly_once(
    spark, requests, tables, table, after_calls
):
    later_calls_df = make_pages_df(
        spark, (1, 1, [-1]), (2, 1, [-1]), (2, 3, [21]), (2, 5, [-1]), (3, 1, [30, 31])
    )
    fetch = partial(
        land_from_log, later_calls=later_calls_df, landing=tables["landing"]
    )
    with stopped_at(tables[table], "commit", after_calls):
        resume_requests(requests, fetch, **tables)
    report = resume_requests(requests, fetch, **tables)
    assert report.fetched_pages.isEmpty()
    assert_rows_equal(report.still_failing, [(3, 3)])
    assert_rows_equal(
        tables["raw"].read().select("value", "ingestion_ts"), [(20, 500), (21, 500)]
    )
    assert_rows_equal(
        tables["landing"].read().select("request_id", "page_offset"),
        [(1, 1), (2, 1), (2, 3), (3, 1)],
    )
    assert tables["quarantine"].read().count() == 1


def test_resume_fetches_missing_pages_from_service(requests, tables):
    body = page_body([record(value=7)])
    policy = FetchPolicy(calls_per_second=math.inf)
    fetch = partial(
        fetch_requests,
        transport=lambda call: (200, body),
        landing=tables["landing"],
        policy=policy,
    )
    report = resume_requests(requests, fetch, **tables)
    assert_rows_equal(report.fetched_pages, [(2, 3), (3, 1)])
    assert (report.load.stored, report.load.rejected, report.still_failing.count()) == (
        3,
        1,
        0,
    )


@pytest.mark.parametrize(
    "table, after_calls", [("quarantine", 0), ("raw", 0), ("quarantine", 1)]
)
def test_interrupted_replay_moves_each_record_exactly_once(spark, table, after_calls):
    lake = ScratchLake(spark, now_ms=5)
    payloads = [
        record(),
        record(value="trace", attributes=["a, b", ""]),
        record(value="trace", attributes=["a", None]),
    ]
    store_records(
        normalize_and_validate(landed(spark, *[(9, payload) for payload in payloads])),
        lake.raw,
        lake.quarantine,
    )
    replay = partial(replay_quarantine, lake.raw, lake.quarantine, normalize_leniently)
    with stopped_at(getattr(lake, table), "commit", after_calls):
        replay()
    replay()
    assert replay() == ReplayReport(moved=0, remaining=1)
    assert_rows_equal(
        lake.raw.read().select("value", "attributes", "ingestion_ts"),
        [(1, [], 9), (0, ["a", "b"], 10)],
    )
    assert_rows_equal(
        lake.quarantine.read().select("record_id", "errors", "ingestion_ts"),
        [(2, ["attributes"], 9)],
    )


def test_import_with_unknown_column_fails_without_writing(spark, lake):
    raw_df = make_raw_df(spark, ("A",))
    rejected_table = lake.table("rejected", schemas.REJECTED_ROWS)
    with pytest.raises(ValueError, match="no field elevation"):
        import_rows(raw_df.withColumn("elevation", F.lit(3)), lake.raw, rejected_table)
    assert lake.raw.current().version_no == rejected_table.current().version_no == 0
