import datetime
import json
import os
from pathlib import Path
from unittest import mock

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from gaugelake import schemas
from gaugelake.functions.times import DAY_MS
from gaugelake.operators.records import normalize_and_validate, normalize
from gaugelake.plans.end_to_end import run_pipeline
from gaugelake.plans.ingest import (
    LOAD_LEDGER,
    RejectedRecordsError,
    ingest_loads,
    ingest_pages,
    store_records,
)
from gaugelake.plans.run_log import run_log
from gaugelake.queries.common import ScratchLake
from tests.building import (
    MISSING,
    make_df,
    landed,
    page_body,
    make_raw_df,
    record,
    stopped_at,
)
from tests.comparing import assert_rows_equal

GOOD = record(value=MISSING)
BAD = record(value="trace")


@pytest.fixture
def feed(spark):
    """Build a complete request (two valid records, one invalid) and a request missing its second page."""
    day = datetime.date(2010, 1, 1)
    requests_df = make_df(
        spark,
        [(n, "net", "PRECIP_15", day, day, 2, 100 * n) for n in (1, 2)],
        schemas.FEED_REQUESTS,
    )
    responses = [(1, 1, [GOOD, BAD]), (1, 3, [GOOD]), (2, 1, [GOOD, GOOD])]
    calls = [
        (request_id, offset, 1, 200, 0, 0, page_body(results))
        for request_id, offset, results in responses
    ]
    return requests_df, make_df(spark, calls, schemas.FEED_PAGES)


def test_ingest_pages_stores_quarantines_and_reports(lake, feed):
    report = ingest_pages(*feed, lake.raw, lake.quarantine)
    assert (report.load.records, report.load.stored, report.load.rejected) == (3, 2, 1)
    assert_rows_equal(report.failed_requests, [(2, 3)])
    assert_rows_equal(
        lake.raw.read().drop("source_record"),
        [("A", "RAIN15", MISSING, 0, [], 100)] * 2,
    )
    (rejected,) = lake.quarantine.read().collect()
    assert (
        rejected.request_id,
        rejected.page_offset,
        rejected.record_no,
        rejected.errors,
    ) == (1, 1, 2, ["value"])
    assert json.loads(rejected.payload) == BAD
    stored_df = lake.spark.read.parquet(
        f"{lake.raw.folder.path}/data", recursiveFileLookup=True
    )
    assert (stored_df.columns, stored_df.count()) == (schemas.RAW.names, 2)


def test_strict_schema_is_enforced_on_custom_normalizer(lake, feed):
    def with_column(name, value):
        return lambda records_df: normalize(records_df).withColumn(name, F.lit(value))

    with pytest.raises(ValueError, match="no field elevation"):
        ingest_pages(*feed, lake.raw, lake.quarantine, with_column("elevation", 1))
    with pytest.raises(ValueError, match="another type.*value"):
        ingest_pages(*feed, lake.raw, lake.quarantine, with_column("value", 1.5))
    assert (
        ingest_pages(
            *feed, lake.raw, lake.quarantine, with_column("ingestion_ts", None)
        ).load.stored
        == 0
    )
    assert_rows_equal(
        lake.quarantine.read().select("errors"),
        [(["ingestion_ts"],), (["ingestion_ts"],), (["value"],)],
    )


def test_rejects_record_without_ingestion_timestamp(spark):
    assert normalize_and_validate(landed(spark, (None, GOOD))).first().errors == [
        "ingestion_ts"
    ]


def test_skips_append_when_all_records_are_invalid(spark, lake):
    report = store_records(
        normalize_and_validate(landed(spark, (1, BAD))), lake.raw, lake.quarantine
    )
    assert (report.stored, report.rejected, lake.raw.current().version_no) == (0, 1, 0)


def test_task_retries_do_not_duplicate_rows_or_inflate_counts(spark, lake):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    records_df = landed(spark, *[(1, GOOD), (1, GOOD), (1, BAD)] * 10).repartition(2)
    flaky_df = records_df.mapInArrow(fail_on_first_attempt, records_df.schema)
    report = store_records(normalize_and_validate(flaky_df), lake.raw, lake.quarantine)
    assert (
        (report.stored, report.rejected)
        == (lake.raw.read().count(), lake.quarantine.read().count())
        == (20, 10)
    )


def test_fail_fast_aborts_entire_load(spark, lake):
    validated_df = normalize_and_validate(landed(spark, (1, GOOD), (1, BAD)))
    with pytest.raises(RejectedRecordsError):
        store_records(validated_df, lake.raw, lake.quarantine, fail_fast=True)
    assert (lake.raw.read().count(), lake.quarantine.read().count()) == (0, 1)


@pytest.mark.parametrize(
    "table, after_calls", [("ledger", 0), ("quarantine", 0), ("raw", 0), ("ledger", 1)]
)
def test_interrupted_load_resumes_after_new_load_arrives(
    spark, lake, table, after_calls
):
    tables = {
        "raw": lake.raw,
        "quarantine": lake.quarantine,
        "ledger": lake.table("ledger", LOAD_LEDGER),
    }
    initial_records = [(10, GOOD), (10, GOOD), (10, BAD), (30, GOOD)]
    with stopped_at(tables[table], "commit", after_calls):
        ingest_loads(landed(spark, *initial_records), **tables)

    all_records_df = landed(spark, *initial_records, (20, GOOD), (20, BAD))
    ingest_loads(all_records_df, **tables)
    assert_rows_equal(
        lake.raw.read().select("ingestion_ts"), [(10,), (10,), (20,), (30,)]
    )
    assert_rows_equal(lake.quarantine.read().select("record_id"), [(2,), (5,)])

    versions = [target.current() for target in tables.values()]
    assert ingest_loads(all_records_df, **tables).records == 0
    assert [target.current() for target in tables.values()] == versions


def test_pipeline_populates_empty_lake(spark, feed):
    (requests_df, calls_df), lake = feed, ScratchLake(spark, now_ms=500)
    report = run_pipeline(lake, requests_df, lambda _: calls_df)
    assert report.update and not report.maintenance.failures
    expected_entries = [
        (1, "init", None, None),
        (2, "ingest", 3, 2),
        (3, "transform", 2, 1),
        (4, "maintain", 2, 2),
    ]
    assert_rows_equal(
        run_log(lake)
        .read()
        .filter("succeeded")
        .select("entry_no", "stage", "rows_in", "rows_out"),
        expected_entries,
    )
    assert_rows_equal(
        spark.table(lake.catalog_name("station_missing_metrics")),
        [("A", 2, 2, 100.0, 500)],
    )
    assert_rows_equal(
        spark.table(lake.catalog_name("job_watermarks")),
        [("station_missing_metrics", 100, 500)],
    )


def test_pipeline_expires_versions_removes_orphan_files_and_compacts(
    spark, feed, tmp_path
):
    (requests_df, calls_df), lake = feed, ScratchLake(spark, now_ms=DAY_MS)
    make_raw_df(spark, *[(f"given {n}", n) for n in range(5000)]).coalesce(
        1
    ).write.parquet(str(tmp_path / "given"))
    external_paths = set(tmp_path.rglob("*"))
    lake.raw.replace(make_raw_df(spark, ("replaced",)))
    table_root = Path(lake.raw.folder.path.removeprefix("file:"))
    replaced_files = list(table_root.rglob("part-*"))
    lake.raw.replace(make_raw_df(spark))
    lake.raw.adopt(str(tmp_path / "given"))
    orphan_files = {
        "plain": ("x", 1),
        "empty": ("", 1),
        "_hidden": ("x", 1),
        "fresh": ("x", 5),
    }
    for name, (content, modified_day) in orphan_files.items():
        (table_root / "data" / name).write_text(content)
        os.utime(table_root / "data" / name, (modified_day * DAY_MS / 1000,) * 2)

    lake.now_ms = 5 * DAY_MS
    report = run_pipeline(
        lake, requests_df, lambda _: calls_df, dispose=lake.home.discard_files
    ).maintenance
    assert report.expired_versions == 3 and not any(
        path.exists() for path in replaced_files
    )
    assert [name for name in orphan_files if (table_root / "data" / name).exists()] == [
        "fresh"
    ]
    assert len(lake.raw.read().inputFiles()) == 1 and lake.raw.read().count() == 5002
    assert set(tmp_path.rglob("*")) == external_paths


def test_stage_failure_aborts_pipeline(lake, feed):
    requests_df, calls_df = feed
    with stopped_at(lake.raw, "commit"):
        run_pipeline(lake, requests_df, lambda _: calls_df)
    assert lake.metrics.current().version_no == lake.bookmarks.current().version_no == 0
    run_pipeline(lake, requests_df, lambda _: calls_df)
    assert_rows_equal(
        run_log(lake).read().filter("NOT succeeded").select("stage", "error"),
        [("ingest", "Stopped: ")],
    )
    assert run_log(lake).read().count() == 6


def test_maintenance_failure_is_reported_without_raising(lake, feed):
    requests_df, calls_df = feed
    with mock.patch("gaugelake.plans.maintenance.compact", side_effect=OSError):
        report = run_pipeline(lake, requests_df, lambda _: calls_df)
    assert report.update and list(report.maintenance.failures) == ["compact"]
