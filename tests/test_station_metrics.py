import itertools
import random
from pathlib import Path

import pytest

from gaugelake import schemas
from gaugelake.operators.audits import reconcile
from gaugelake.operators.bookmarks import (
    METRICS_JOB,
    get_current_bookmarks,
    next_ingestion_ts,
)
from gaugelake.operators.metrics import ingested_between
from gaugelake.plans.bookmarks import Bookmark
from gaugelake.plans.compaction import compact
from gaugelake.plans.station_metrics import StationMetricsJob
from gaugelake.queries.common import raw_rows
from gaugelake.sources.files import plain_path
from tests.building import MISSING, make_df, make_raw_df, stopped_at
from tests.comparing import assert_rows_equal
from tests.sample_tables import INGESTION_TIMESTAMPS

FIRST_LOAD = [("A", 5, 100), ("A", MISSING, 100), ("B", 0, 100)]
SECOND_LOAD = [
    ("A", 7, 200),
    ("A", None, 200),
    ("C", MISSING, 200),
    (None, 1, 200),
    ("D", 1, None),
]
EXPECTED_AFTER_FIRST_LOAD = [("A", 2, 1, 50.0, 1), ("B", 1, 0, 0.0, 1)]
EXPECTED_AFTER_SECOND_LOAD = [
    ("A", 4, 1, 25.0, 2),
    ("B", 1, 0, 0.0, 1),
    ("C", 1, 1, 100.0, 2),
]


@pytest.fixture
def behind(spark, lake):
    """Return a lake with the first load aggregated into metrics and the second load still unprocessed."""
    lake.raw.append(make_raw_df(spark, *FIRST_LOAD))
    StationMetricsJob(lake, run_ms=1).update()
    lake.raw.append(make_raw_df(spark, *SECOND_LOAD))
    return lake


def read_bookmark(lake):
    return Bookmark(lake.bookmarks, METRICS_JOB).stamp


def test_update_is_incremental_and_rerun_is_noop(spark, behind):
    assert_rows_equal(behind.metrics.read(), EXPECTED_AFTER_FIRST_LOAD)
    assert StationMetricsJob(behind, run_ms=2).update()
    assert_rows_equal(behind.metrics.read(), EXPECTED_AFTER_SECOND_LOAD)

    behind.raw.append(make_raw_df(spark, ("B", MISSING, 200)))
    versions = behind.metrics.current(), behind.bookmarks.current()
    assert not StationMetricsJob(behind, run_ms=3).update()
    assert (behind.metrics.current(), behind.bookmarks.current()) == versions
    assert_rows_equal(
        reconcile(behind.raw.read(), behind.metrics.read(), "B"), [("B", 2, 1, 1, 0)]
    )
    assert_rows_equal(
        reconcile(behind.raw.read(), behind.metrics.read(), "B", through_ts=100),
        [("B", 1, 0, 1, 0)],
    )


@pytest.mark.parametrize(
    "table, seen_meanwhile",
    [("metrics", EXPECTED_AFTER_FIRST_LOAD), ("bookmarks", EXPECTED_AFTER_SECOND_LOAD)],
)
def test_retry_after_interrupted_update_counts_each_row_once(
    behind, table, seen_meanwhile
):
    with stopped_at(getattr(behind, table), "commit"):
        StationMetricsJob(behind, run_ms=2).update()
    assert_rows_equal(behind.metrics.read(), seen_meanwhile)
    assert read_bookmark(behind) == 100

    StationMetricsJob(behind, run_ms=2).update()
    assert_rows_equal(behind.metrics.read(), EXPECTED_AFTER_SECOND_LOAD)
    assert read_bookmark(behind) == 200


def test_update_skips_already_processed_files(behind):
    # Corrupt the first load's files so that any attempt to read them fails.
    for uri in behind.raw.read(behind.raw.version(1)).inputFiles():
        Path(plain_path(uri).removeprefix("file:")).write_text("not parquet")
    StationMetricsJob(behind, run_ms=2).update()
    assert_rows_equal(behind.metrics.read(), EXPECTED_AFTER_SECOND_LOAD)


@pytest.mark.parametrize("oldest_retained", [1, 3])
def test_compaction_and_version_expiry_between_runs_preserve_counts(
    behind, oldest_retained
):
    compact(behind.raw)
    behind.raw.expire_before(oldest_retained)
    StationMetricsJob(behind, run_ms=2).update()
    assert_rows_equal(behind.metrics.read(), EXPECTED_AFTER_SECOND_LOAD)


def test_incremental_updates_match_full_rebuild(spark, lake, awkward_dir):
    raw_df = raw_rows(spark, awkward_dir)
    boundaries = [
        -10,
        *sorted(random.Random(6).sample(INGESTION_TIMESTAMPS, 4)),
        max(INGESTION_TIMESTAMPS),
    ]
    for after_ts, through_ts in itertools.pairwise(boundaries):
        lake.raw.append(raw_df.filter(ingested_between(after_ts, through_ts)))
        StationMetricsJob(lake, run_ms=1).update()
    incremental_df = lake.metrics.read()
    StationMetricsJob(lake, run_ms=1).rebuild()
    assert_rows_equal(incremental_df, lake.metrics.read())


def test_stage_overwrites_previously_staged_rows(behind):
    staging = behind.table("staging", schemas.INCREMENT)
    job = StationMetricsJob(behind, run_ms=2)
    job.stage(staging)
    assert_rows_equal(staging.read(), [("A", 2, 0), ("C", 1, 1)])
    job.update()
    job.stage(staging)
    assert staging.read().isEmpty()


def test_rebuild_overwrites_all_metrics_and_leaves_no_backlog(behind):
    StationMetricsJob(behind, run_ms=2).rebuild()
    assert_rows_equal(
        behind.metrics.read(), [(*row[:-1], 2) for row in EXPECTED_AFTER_SECOND_LOAD]
    )
    assert not StationMetricsJob(behind, run_ms=3).update()


def test_repair_modifies_only_stations_with_count_drift(spark, behind):
    StationMetricsJob(behind, run_ms=2).update()
    drifted_rows = [("A", 8, 2, 25.0, 1), ("B", 1, 0, 77.0, 1), ("Z", 1, 1, 100.0, 1)]
    behind.metrics.replace(make_df(spark, drifted_rows, schemas.METRICS))
    job = StationMetricsJob(behind, run_ms=3)
    assert_rows_equal(
        job.repair().select("station_id", "repair"),
        [("A", "update"), ("C", "insert"), ("Z", "delete")],
    )
    assert_rows_equal(
        behind.metrics.read(),
        [("A", 4, 1, 25.0, 3), ("B", 1, 0, 77.0, 1), ("C", 1, 1, 100.0, 3)],
    )
    assert job.repair().isEmpty() and read_bookmark(behind) == 200


def test_rollback_is_idempotent(behind):
    for _ in range(2):
        StationMetricsJob(behind, run_ms=2).roll_back(50, 100)
        assert_rows_equal(
            behind.metrics.read(), [("A", 0, 0, 0.0, 2), ("B", 0, 0, 0.0, 2)]
        )
        assert behind.raw.read().count() == len(SECOND_LOAD)
    assert read_bookmark(behind) == 100


def test_resumed_rollback_also_reverts_intervening_update(behind):
    with stopped_at(behind.raw, "commit"):
        StationMetricsJob(behind, run_ms=2).roll_back(0, 200)
    job = StationMetricsJob(behind, run_ms=2)
    for blocked_operation in (job.repair, lambda: job.roll_back(0, 100)):
        with pytest.raises(RuntimeError, match="Finish the rollback"):
            blocked_operation()
    job.update()
    job.roll_back(0, 200)
    assert_rows_equal(
        behind.metrics.read(), [(station, 0, 0, 0.0, 2) for station in "ABC"]
    )
    assert_rows_equal(behind.raw.read().select("station_id"), [("D",)])


@pytest.mark.parametrize("table", ["metrics", "bookmarks"])
def test_interrupted_catch_up_resumes_with_same_row_budget(spark, lake, table):
    row_counts = {10: 1, 20: 2, 30: 6, 40: 1, 50: 1, 60: 1}
    lake.raw.append(
        make_raw_df(
            spark,
            *[
                (f"S{n}", MISSING, ts)
                for ts in row_counts
                for n in range(row_counts[ts])
            ],
        )
    )
    with stopped_at(getattr(lake, table), "commit", after_calls=1):
        StationMetricsJob(lake, run_ms=1).catch_up()
    runs_df = StationMetricsJob(lake, run_ms=1).catch_up()
    assert_rows_equal(
        runs_df,
        [(1, 0, 20, 3, 3, 2, 3), (2, 20, 30, 6, 6, 6, 9), (3, 30, 60, 3, 3, 1, 12)],
    )
    assert read_bookmark(lake) == 60
    assert StationMetricsJob(lake, run_ms=1).catch_up().isEmpty()


def test_bookmark_advances_monotonically_without_affecting_other_jobs(spark, lake):
    lake.bookmarks.append(
        make_df(spark, [("it's", 50, 1), ("other", 5, 1)], schemas.BOOKMARKS)
    )
    for ts, run_ms in [(70, 2), (70, 3), (60, 4)]:
        Bookmark(lake.bookmarks, "it's").advance(ts, run_ms)
    assert_rows_equal(
        get_current_bookmarks(lake.bookmarks.read()), [("it's", 70, 2), ("other", 5, 1)]
    )


def test_ingestion_ts_increases_even_if_clock_does_not(spark):
    raw_df = make_raw_df(spark, *SECOND_LOAD)
    assert [next_ingestion_ts(raw_df, now).first()[0] for now in (150, 200, 300)] == [
        201,
        201,
        300,
    ]


def test_rebuild_rewinds_bookmark_that_is_ahead_of_data(spark, lake):
    other_bookmarks = [("other", 1000, 1), (None, 5, 5)]
    lake.bookmarks.append(
        make_df(spark, [(METRICS_JOB, 1000, 1), *other_bookmarks], schemas.BOOKMARKS)
    )
    lake.raw.append(make_raw_df(spark, *[("A", 1, 10)] * 3))
    StationMetricsJob(lake, run_ms=2).rebuild()
    assert_rows_equal(lake.bookmarks.read(), [(METRICS_JOB, 10, 2), *other_bookmarks])
    lake.raw.append(make_raw_df(spark, *[("A", MISSING, 20)] * 4))
    StationMetricsJob(lake, run_ms=3).update()
    assert_rows_equal(lake.metrics.read(), [("A", 7, 4, 400 / 7, 3)])
