"""Tests for version expiration, orphan file cleanup, compaction and partition layout on real files."""

import datetime
import itertools
import os
import shutil
from pathlib import Path
from unittest import mock

import pytest

from gaugelake import schemas
from gaugelake.functions.times import DAY_MS, HOUR_MS, now_ms
from gaugelake.operators.records import normalize_and_validate
from gaugelake.plans import compaction, layout, maintenance
from gaugelake.plans.corrections import merge_records
from gaugelake.plans.ingest import store_records
from gaugelake.plans.station_metrics import StationMetricsJob
from gaugelake.queries.common import ScratchLake
from gaugelake.sources import listing
from gaugelake.sources.files import plain_path
from gaugelake.sources.table import Table
from tests.building import landed, make_raw_df, make_raw_row, record, stopped_at
from tests.comparing import assert_rows_equal


def on_disk(path):
    return Path(path.removeprefix("file:"))


def get_input_files(df):
    return {on_disk(plain_path(uri)) for uri in df.inputFiles()}


def test_expires_only_versions_older_than_retention(spark, lake):
    for hours in (72, 24, 1):
        lake.raw.clock = lambda: 100 * HOUR_MS - hours * HOUR_MS
        lake.raw.append(make_raw_df(spark, ("A",)))
    assert maintenance.expire(lake.raw, cutoff_ms=76 * HOUR_MS) == 1
    assert lake.raw.read(lake.raw.version(2)).count() == 2
    with pytest.raises(LookupError):
        lake.raw.version(1)

    assert maintenance.expire(lake.raw, cutoff_ms=1000 * HOUR_MS) == 1
    assert lake.raw.read(lake.raw.version(3)).count() == 3


def test_orphans_are_old_unreferenced_files_under_table_root(spark, lake, tmp_path):
    make_raw_df(spark, ("adopted",)).write.parquet(str(tmp_path / "elsewhere"))
    lake.raw.adopt(str(tmp_path / "elsewhere"))
    lake.raw.replace(make_raw_df(spark, ("replaced",)))
    replaced_files = get_input_files(lake.raw.read())
    lake.raw.replace(make_raw_df(spark, ("current",)).coalesce(1))

    root = on_disk(lake.raw.folder.path)
    future_ms = now_ms() + 2 * DAY_MS
    untracked_files = [
        root / "stray",
        root / "data/stray",
        root / "data/rows-0/_temporary/0/_temporary/attempt_1/part-0",
    ]
    for path in [
        *untracked_files,
        root / "data/fresh",
        root.with_name(root.name + "_v2") / "data/other",
    ]:
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("left over")
    os.utime(root / "data/fresh", (future_ms / 1000, future_ms / 1000))

    paths_before = set(tmp_path.rglob("*"))
    dispose = mock.Mock()
    lake.raw.clock = lambda: future_ms
    with mock.patch.object(listing, "FILES_PER_PAGE", 4):
        report = maintenance.maintain(lake.raw, dispose=dispose)
    assert (report.expired_versions, report.failures) == (2, {})
    expired_version_files = sorted((root / "versions").glob("*.json"))[:2]
    assert {on_disk(row.path) for row in dispose.call_args.args[0].collect()} == {
        *replaced_files,
        *untracked_files,
        *expired_version_files,
    }
    assert paths_before <= set(tmp_path.rglob("*"))


def test_finds_no_orphans_in_copied_or_unversioned_tables(spark, lake, tmp_path):
    lake.raw.append(make_raw_df(spark, ("A",)))
    shutil.copytree(on_disk(lake.raw.folder.path), tmp_path / "copy")
    make_raw_df(spark, ("B",)).write.parquet(str(tmp_path / "plain"))
    copied_table, unversioned_table = (
        Table(spark, str(tmp_path / name), schemas.RAW) for name in ("copy", "plain")
    )
    assert all(
        path.is_relative_to(tmp_path / "copy")
        for path in get_input_files(copied_table.read())
    )
    for table in (copied_table, unversioned_table):
        assert maintenance.find_orphans(table, now_ms() + 2 * DAY_MS).isEmpty()


def test_maintenance_continues_after_failed_step(spark, lake):
    lake.raw.append(
        make_raw_df(spark, ("A",), ("B",), ("C",)).repartitionByRange(3, "station_id")
    )
    with mock.patch.object(maintenance, "expire", side_effect=OSError):
        report = maintenance.maintain(lake.raw)
    assert list(report.failures) == ["expire"]
    assert report.orphans.files == 0 and report.compaction.files_after == 1


def test_lake_cleanup_isolates_table_failures_and_preserves_external_files(
    spark, tmp_path
):
    lake = ScratchLake(spark, now_ms=0)
    tables = {
        name: lake.table(name, schemas.RAW) for name in ("broken", "first", "second")
    }
    for table, station in itertools.product(tables.values(), "AB"):
        table.replace(make_raw_df(spark, (station,)).coalesce(1))
    # Write a deliberately corrupt version file.
    tables["broken"].folder.create_text("versions/000000000003.json", "{")

    lake.now_ms = DAY_MS
    assert (
        maintenance.clean_lake(lake, dispose=lake.home.discard_files)[
            "first"
        ].orphans.files
        == 0
    )
    lake.now_ms += 1
    reports = maintenance.clean_lake(lake, dispose=lake.home.discard_files)
    assert reports.pop("broken").failures
    for name, report in reports.items():
        assert (report.expired_versions, report.orphans.files, report.failures) == (
            1,
            2,
            {},
        )
        assert set(
            on_disk(tables[name].folder.path).rglob("part-*")
        ) == get_input_files(tables[name].read())
    assert (
        maintenance.clean_lake(lake, dispose=lake.home.discard_files)[
            "first"
        ].orphans.files
        == 0
    )

    (tmp_path / "foreign").write_text("not the lake's")
    lake.home.discard_files(listing.list_files(spark, [str(tmp_path)]))
    assert (tmp_path / "foreign").exists()


def test_file_statistics_include_empty_files(spark, lake, tmp_path):
    for rows in ([("A", 1, 5)], []):
        make_raw_df(spark, *rows).coalesce(1).write.parquet(
            str(tmp_path / "given 1%"), "append"
        )
    file_stats_df = compaction.get_file_statistics(
        lake.raw.adopt(str(tmp_path / "given 1%"))
    )
    assert_rows_equal(
        file_stats_df.select("record_count", "max_ingestion_ts"), [(1, 5), (0, None)]
    )


@pytest.fixture
def fragmented(spark, lake):
    """Return a table of 40 small files in which half of the rows are duplicates of a single row."""
    rows = [
        (f"S{n}", n, n % 50 or None, n, "RAIN15", [None, "a"]) for n in range(1000)
    ] + [("hot", 1, 25)] * 1000
    lake.raw.append(make_raw_df(spark, *rows).repartition(40))
    return lake.raw


def test_compaction_preserves_rows_and_range_partitions_by_ingestion_ts(fragmented):
    original_df = fragmented.read()
    total_bytes = sum(path.stat().st_size for path in get_input_files(original_df))
    report = compaction.compact(fragmented, target_bytes=total_bytes // 6 + 1)
    assert (report.files_before, report.bytes_before, report.files_after) == (
        40,
        total_bytes,
        6,
    )
    assert_rows_equal(fragmented.read(), original_df)

    files = (
        compaction.get_file_statistics(fragmented)
        .orderBy("min_ingestion_ts", "max_ingestion_ts")
        .collect()
    )
    assert all(
        file.max_ingestion_ts <= next_file.min_ingestion_ts
        for file, next_file in itertools.pairwise(files)
    )
    assert max(file.record_count for file in files) < 600
    assert sum(file.file_bytes for file in files) == report.bytes_after


def test_compaction_skips_large_files(spark, fragmented):
    compaction.compact(fragmented)
    (large_file,) = get_input_files(fragmented.read())
    assert compaction.compact(fragmented).files_before == 0
    fragmented.append(make_raw_df(spark, ("A",), ("B",)))
    assert (
        compaction.compact(
            fragmented, target_bytes=2 * large_file.stat().st_size
        ).files_after
        == 1
    )
    assert (
        large_file in get_input_files(fragmented.read())
        and fragmented.read().count() == 2002
    )


def test_compacts_unevenly_sized_files_into_one_sorted_file(spark, lake):
    for row_count in (1, 30, 300, 3000, 30_000):
        lake.raw.append(
            make_raw_df(
                spark, *[(f"S{n}", n, -n % 97, n) for n in range(row_count)]
            ).coalesce(1)
        )
    report = maintenance.maintain(lake.raw).compaction
    assert (report.files_before, report.files_after) == (5, 1)
    timestamps = [row.ingestion_ts for row in lake.raw.read().collect()]
    assert len(timestamps) == 33_331 and timestamps == sorted(timestamps)


def test_compaction_commits_in_batches_and_resumes_after_interruption(fragmented):
    original_df = fragmented.read()
    with mock.patch.object(compaction, "FILES_PER_COMMIT", 16):
        with stopped_at(fragmented, "commit", after_calls=1):
            compaction.compact(fragmented)
        assert len(get_input_files(fragmented.read())) < 40
        compaction.compact(fragmented)
    assert not get_input_files(original_df) & get_input_files(fragmented.read())
    assert_rows_equal(fragmented.read(), original_df)


def test_failed_compaction_leaves_current_version_unchanged(fragmented):
    original_version = fragmented.current()
    with stopped_at(fragmented, "commit"):
        compaction.compact(fragmented)
    with mock.patch.object(compaction, "same_rows", return_value=False), pytest.raises(
        compaction.CompactionError
    ):
        compaction.compact(fragmented)
    assert (
        fragmented.current() == original_version and fragmented.read().count() == 2000
    )


def test_same_rows_detects_missing_rows_and_changed_or_shifted_values(spark):
    rows = [("A", 1, None), ("B", 2, 5), ("B", 2, 5)]
    assert compaction.same_rows(
        make_raw_df(spark, *rows), make_raw_df(spark, *reversed(rows))
    )
    for changed_rows in (
        rows[:1],
        [rows[0], ("B", 3, 5), ("B", 3, 5)],
        [("A", None, 0, 1), *rows[1:]],
    ):
        assert not compaction.same_rows(
            make_raw_df(spark, *rows), make_raw_df(spark, *changed_rows)
        )


def corrupt_other_partitions(table, partition_dir):
    """Overwrite data files outside `partition_dir` with invalid Parquet so that reading any of them fails."""
    for path in get_input_files(table.read()):
        if path.parent.name != partition_dir:
            path.write_text("not parquet")


def test_read_days_prunes_month_partitions(spark, new_table):
    table = new_table(schemas.RAW)
    rows = [("A", 1, 1, time_ms) for time_ms in (-1, 0, 0, None, 40 * DAY_MS)]
    for _ in range(2):
        layout.rewrite_with_layout(
            make_raw_df(spark, *rows), table, layout.MONTH_LAYOUT
        )
    assert_rows_equal(table.read(), [make_raw_row(*row) for row in rows])
    corrupt_other_partitions(table, "event_month=12")
    december_df = layout.read_days(
        table, datetime.date(1969, 12, 1), datetime.date(1969, 12, 31)
    )
    assert_rows_equal(december_df.select("event_time_ms"), [(-1,)])


def test_loads_merges_and_compaction_preserve_month_partitioning(spark, lake):
    lake.initialize()
    layout.rewrite_with_layout(
        make_raw_df(spark, ("A", 1, 1, -1), ("A", 1, 1, 0), ("A", 1, 1, None)),
        lake.raw,
        layout.MONTH_LAYOUT,
    )
    original_files = get_input_files(lake.raw.read())
    batch_df = landed(
        spark,
        (2, record(station="B")),
        (2, record(date="1970-03-01")),
        (2, record(value="junk")),
    )
    store_records(normalize_and_validate(batch_df), lake.raw, lake.quarantine)
    assert (
        original_files < get_input_files(lake.raw.read())
        and lake.quarantine.read().count() == 1
    )
    assert compaction.compact(lake.raw).files_before == 2
    assert len(original_files & get_input_files(lake.raw.read())) == 2
    assert StationMetricsJob(lake, run_ms=1).update().rows == 5

    merge_records(landed(spark, (3, record(value=7))), lake.raw)
    assert spark.table(lake.raw.catalog_name).count() == 5
    corrupt_other_partitions(lake.raw, "event_month=1")
    january_df = layout.read_days(
        lake.raw, datetime.date(1970, 1, 1), datetime.date(1970, 2, 28)
    )
    assert_rows_equal(january_df.select("station_id", "value"), [("A", 7), ("B", 1)])


def test_read_station_prunes_bucket_partitions(spark, new_table):
    table, ids = new_table(schemas.RAW), [
        None,
        "",
        " ",
        "a",
        "A",
        "x" * 600,
        "O'Hare/b=2 %",
    ]
    ids += [f"S{n}" for n in range(60)]
    layout.rewrite_with_layout(
        make_raw_df(spark, *[(station,) for station in ids * 2]),
        table,
        layout.by_station(),
    )
    station_counts = (
        layout.read_with_partition_columns(table)
        .groupBy("station_id", "station_bucket")
        .count()
        .collect()
    )
    assert_rows_equal(
        [(row.station_id, row["count"]) for row in station_counts],
        [(station, 2) for station in ids],
    )
    buckets = {row.station_id: row.station_bucket for row in station_counts}
    assert len(set(buckets.values())) >= 16

    corrupt_other_partitions(table, f"station_bucket={buckets[ids[6]]}")
    assert_rows_equal(
        layout.read_station(table, ids[6]).select("station_id"), [(ids[6],)] * 2
    )
