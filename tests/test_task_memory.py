"""Tests that the amount of data sorted per task stays bounded regardless of table and file size."""

import re
from contextlib import contextmanager
from itertools import pairwise
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gaugelake import schemas
from gaugelake.functions.times import DAY_MS, HOUR_MS
from gaugelake.operators import series
from gaugelake.plans import compaction, end_to_end, maintenance
from gaugelake.plans.layout import MONTH_LAYOUT, by_station, rewrite_with_layout
from gaugelake.queries.common import ScratchLake
from gaugelake.queries.series import peak_intensity
from gaugelake.session import session_settings
from gaugelake.sources.table import Layout
from tests.building import make_df, make_raw_df, stopped_at
from tests.comparing import assert_rows_equal, get_executed_plan, watched_writes
from tests.test_maintenance import get_input_files, on_disk


def rows_in(file):
    return pq.read_metadata(file).num_rows


@contextmanager
def sorting_runs_of(run_bytes, size_fn=rows_in):
    """Patch the compaction sorted-run size to ``run_bytes`` and record the output size of each sort task."""
    sizes, original_write = [], Layout.write

    def write_spy(layout, df, path, *args, **kwargs):
        write_metrics = original_write(layout, df, path, *args, **kwargs)
        if kwargs.get("sort_by"):
            sizes.extend(map(size_fn, on_disk(path).rglob("part-*")))
        return write_metrics

    with mock.patch.object(compaction, "RUN_BYTES", run_bytes), mock.patch.object(
        Layout, "write", write_spy
    ):
        yield sizes


@contextmanager
def reading_splits_of(run_bytes, table, size_expr="count(*)"):
    """Patch the compaction sorted-run size to ``run_bytes`` and record the input size of each scan task."""
    sizes, original_write = [], Layout.write

    def write_spy(*args, **kwargs):
        sizes.extend(
            size
            for _, size in table.read()
            .groupBy(F.spark_partition_id())
            .agg(F.expr(size_expr))
            .collect()
        )
        return original_write(*args, **kwargs)

    with mock.patch.object(compaction, "RUN_BYTES", run_bytes), mock.patch.object(
        Layout, "write", write_spy
    ):
        yield sizes


def read_parquet_column(file, column):
    return pq.ParquetFile(file).read([column])[column].to_pylist()


def record_bytes_in(file):
    return sum(map(len, read_parquet_column(file, "source_record")))


def make_skewed_df(spark, long_rows, stamp=250):
    """Build rows across 500 loads, adding one synthetic 5,000-byte record to load ``stamp`` per 50 two-byte records."""
    small_rows = [(f"S{n}", n, n % 500, n) for n in range(50 * long_rows)]
    return make_raw_df(
        spark, *small_rows, *[("A", 1, stamp, 0, "RAIN15", [], "x" * 5000)] * long_rows
    ).repartition(4)


@pytest.fixture
def scattered(spark, lake):
    """Return a table of 3,000 rows in 12 small files, where a third of the rows are duplicates of one row."""
    rows = [(f"S{n}", n, n % 500 or None, n) for n in range(2000)] + [
        ("hot", 1, 250)
    ] * 1000
    lake.raw.append(make_raw_df(spark, *rows).repartition(12))
    return lake.raw


@pytest.mark.parametrize("outputs", [1, 3])
def test_compaction_produces_sorted_files_from_bounded_runs(scattered, outputs):
    original_df = scattered.read()
    total_bytes = sum(file.stat().st_size for file in get_input_files(original_df))
    with sorting_runs_of(25_000) as sizes:
        assert (
            compaction.compact(
                scattered, target_bytes=total_bytes // outputs + 1
            ).files_after
            == outputs
        )
    assert sum(sizes) == 3000 and max(sizes) < 400
    assert_rows_equal(scattered.read(), original_df)

    compacted_files = get_input_files(scattered.read())
    ts_by_file = sorted(
        [ts or 0 for ts in read_parquet_column(file, "ingestion_ts")]
        for file in compacted_files
    )
    assert all(
        prev_ts <= next_ts
        for prev_ts, next_ts in pairwise(ts for file_ts in ts_by_file for ts in file_ts)
    )
    assert (
        set(on_disk(scattered.folder.path).rglob("part-*"))
        == get_input_files(original_df) | compacted_files
    )


def test_large_records_reduce_rows_per_run(spark, lake):
    lake.raw.append(
        make_raw_df(
            spark, *[("A", n, n, n, "RAIN15", [], "x" * 5000) for n in range(100)]
        ).repartition(4)
    )
    with sorting_runs_of(50_000) as sizes:
        assert compaction.compact(lake.raw).files_after == 1
    assert sum(sizes) == 100 and max(sizes) <= 15


def test_failure_before_merging_runs_leaves_only_original_files(scattered):
    version = scattered.current()
    files = get_input_files(scattered.read())
    with sorting_runs_of(100_000), stopped_at(compaction, "_join_runs"):
        compaction.compact(scattered)
    assert (
        scattered.current() == version
        and set(on_disk(scattered.folder.path).rglob("part-*")) == files
    )


def test_pipeline_compacts_in_bounded_runs(spark, lake, scattered):
    requests_df, pages_df = (
        make_df(spark, [], schemas.BY_TABLE_NAME[name])
        for name in ("feed_requests", "feed_pages")
    )
    with sorting_runs_of(50_000) as sizes:
        report = end_to_end.run_pipeline(
            lake, requests_df, lambda _: pages_df
        ).maintenance
    assert (report.failures, report.compaction.files_after) == ({}, 1)
    assert sum(sizes) == 3000 and max(sizes) < 700


@pytest.mark.parametrize("long_rows", [40, 120])
def test_pipeline_distributes_skewed_load_across_tasks(spark, lake, long_rows):
    df = make_skewed_df(spark, long_rows)
    lake.raw.append(df)
    requests_df, pages_df = (
        make_df(spark, [], schemas.BY_TABLE_NAME[name])
        for name in ("feed_requests", "feed_pages")
    )
    with sorting_runs_of(50_000, record_bytes_in) as sizes:
        report = end_to_end.run_pipeline(
            lake, requests_df, lambda _: pages_df
        ).maintenance
    assert (report.failures, report.compaction.files_after) == ({}, 1)
    assert sum(sizes) == 5100 * long_rows and max(sizes) < 60_000
    assert_rows_equal(lake.raw.read(), df)


def test_month_partitions_are_written_without_sorting(spark, lake):
    df = make_raw_df(spark, *[("A", n, 1, n % 40 * 31 * DAY_MS) for n in range(200)])
    with watched_writes() as writes:
        rewrite_with_layout(df, lake.raw, MONTH_LAYOUT)
    ((plan,),) = writes.values()
    assert "Sort" not in plan
    assert len(get_input_files(lake.raw.read())) == 40
    assert_rows_equal(lake.raw.read(), df)


@pytest.mark.parametrize("layout", [MONTH_LAYOUT, by_station(3)])
@pytest.mark.parametrize("adopted", [False, True])
def test_merged_runs_preserve_partitioning_and_sort_order(
    spark, lake, tmp_path, layout, adopted
):
    df = make_raw_df(
        spark,
        *[
            (f"S{n % 30}", n, -n % 97, (None, 0, 40 * DAY_MS)[n % 3])
            for n in range(900)
        ],
    )
    rewrite_with_layout(make_raw_df(spark), lake.raw, layout)
    for load_no in range(2):
        if adopted:
            df.write.parquet(str(tmp_path / f"given-{load_no}"))
            lake.raw.adopt(str(tmp_path / f"given-{load_no}"))
        else:
            lake.raw.append(df)
    with sorting_runs_of(30_000) as sizes:
        assert compaction.compact(lake.raw).files_after == 3
    assert sum(sizes) == 1800 and max(sizes) < 350
    assert_rows_equal(lake.raw.read(), df.union(df))
    for file in get_input_files(lake.raw.read()):
        sort_keys = list(
            zip(
                *(
                    read_parquet_column(file, column)
                    for column in (*layout.sort_by, "ingestion_ts")
                )
            )
        )
        assert sort_keys == sorted(sort_keys)
        (partition,) = (
            lake.raw.read_paths([str(file)])
            .select(*layout.columns.values())
            .distinct()
            .collect()
        )
        assert file.parent.name.endswith(
            "=__HIVE_DEFAULT_PARTITION__"
            if partition[-1] is None
            else f"={partition[-1]}"
        )


def test_maintenance_compacts_in_bounded_runs_into_one_new_version(scattered):
    previous_version = scattered.current()
    with sorting_runs_of(50_000) as sizes:
        assert maintenance.maintain(scattered).failures == {}
    assert sum(sizes) == 3000 and max(sizes) < 700
    assert scattered.current().version_no == previous_version.version_no + 1
    assert_rows_equal(scattered.read(), scattered.read(previous_version))


def test_cleanup_after_multi_run_compaction_leaves_only_compacted_file(
    spark, scattered
):
    lake = ScratchLake(spark, now_ms=0)
    lake.raw.append(scattered.read().repartition(4))
    with sorting_runs_of(50_000) as sizes:
        compaction.compact(lake.raw)
    assert sum(sizes) == 3000 and max(sizes) < 700
    lake.now_ms = 2 * DAY_MS
    maintenance.clean_lake(lake, dispose=lake.home.discard_files)
    (compacted_file,) = on_disk(lake.raw.folder.path).rglob("part-*")
    assert get_input_files(lake.raw.read()) == {compacted_file}
    assert_rows_equal(lake.raw.read(), scattered.read())


def test_output_is_globally_sorted_when_runs_are_split_and_merged_by_multiple_jobs(
    spark, scattered
):
    total_bytes = sum(file.stat().st_size for file in get_input_files(scattered.read()))
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "2k",
        "parquet.block.size": "1024",
    }
    with session_settings(spark, small_split_conf), mock.patch.object(
        compaction, "RUNS_PER_JOB", 6
    ):
        with sorting_runs_of(50_000) as sizes:
            assert (
                compaction.compact(
                    scattered, target_bytes=total_bytes // 3 + 1
                ).files_after
                == 3
            )
    assert sum(sizes) == 3000 and max(sizes) < 700
    ts_by_file = sorted(
        [ts or 0 for ts in read_parquet_column(file, "ingestion_ts")]
        for file in get_input_files(scattered.read())
    )
    timestamps = [ts for file_ts in ts_by_file for ts in file_ts]
    assert len(timestamps) == 3000 and timestamps == sorted(timestamps)


@pytest.mark.parametrize("tasks_per_core", [2, 4])
def test_rolling_windows_sort_once_and_scale_task_count_with_table_size(
    spark, tmp_path, tasks_per_core
):
    num_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    hourly_df = make_raw_df(
        spark, *[("A", 2, 1, hour * HOUR_MS) for hour in range(50 * num_tasks)]
    )
    hourly_df.write.parquet(str(tmp_path / "precipitation_raw.parquet"))
    with mock.patch.object(series, "READINGS_PER_TASK", 50):
        peaks_df = peak_intensity(spark, str(tmp_path))
    post_shuffle_plan, num_partitions, _ = re.split(
        r"hashpartitioning\([^)]*_slice[^)]*, (\d+)\)", get_executed_plan(peaks_df)
    )
    assert int(num_partitions) == num_tasks
    assert (
        post_shuffle_plan[post_shuffle_plan.index("partial_max") :].count("Sort [") == 1
    )
    assert_rows_equal(
        peaks_df,
        [
            ("A", "RAIN15", hours, 2 * hours, (hours - 1) * HOUR_MS, hours)
            for hours in (1, 6, 24)
        ],
    )


def test_maintenance_distributes_large_flag_arrays_across_tasks(spark, lake):
    def count_flags(file):
        return sum(
            len(flags or ()) for flags in read_parquet_column(file, "attributes")
        )

    unflagged_rows = [(f"S{n}", n, n % 500, n, "RAIN15", None) for n in range(2000)]
    df = make_raw_df(
        spark, *unflagged_rows, *[("A", 1, 250, 0, "RAIN15", ["a"] * 250)] * 80
    ).repartition(4)
    lake.raw.append(df)
    with sorting_runs_of(50_000, count_flags) as sizes:
        assert maintenance.maintain(lake.raw).failures == {}
    # Even a single-character flag takes 16 bytes in memory.
    assert sum(sizes) == 20_000 and 16 * max(sizes) < 60_000
    assert lake.raw.current().version_no == 2
    assert_rows_equal(lake.raw.read(), df)


def test_large_records_with_null_ts_are_distributed_across_tasks_and_old_files_cleaned_up(
    spark,
):
    lake = ScratchLake(spark, now_ms=0)
    df = make_skewed_df(spark, 40, stamp=None)
    lake.raw.append(df)
    with sorting_runs_of(50_000, record_bytes_in) as sizes:
        compaction.compact(lake.raw)
    assert sum(sizes) == 5100 * 40 and max(sizes) < 60_000
    lake.now_ms = 2 * DAY_MS
    maintenance.clean_lake(lake, dispose=lake.home.discard_files)
    (compacted_file,) = on_disk(lake.raw.folder.path).rglob("part-*")
    assert read_parquet_column(compacted_file, "ingestion_ts") == [None] * 40 + sorted(
        n % 500 for n in range(2000)
    )
    assert_rows_equal(lake.raw.read(), df)


def test_output_is_globally_sorted_when_skewed_data_spans_multiple_files(spark, lake):
    df = make_skewed_df(spark, 60)
    lake.raw.append(df.repartition(12))
    total_bytes = sum(file.stat().st_size for file in get_input_files(lake.raw.read()))
    with sorting_runs_of(50_000, record_bytes_in) as sizes:
        assert (
            compaction.compact(lake.raw, target_bytes=total_bytes // 3 + 1).files_after
            == 3
        )
    assert sum(sizes) == 5100 * 60 and max(sizes) < 60_000
    ts_by_file = sorted(
        read_parquet_column(file, "ingestion_ts")
        for file in get_input_files(lake.raw.read())
    )
    assert all(
        prev_ts <= next_ts
        for prev_ts, next_ts in pairwise(ts for file_ts in ts_by_file for ts in file_ts)
    )
    assert_rows_equal(lake.raw.read(), df)


@pytest.mark.parametrize("stamp", [0, 50, 101])
def test_row_exceeding_run_size_is_sorted_correctly(spark, lake, stamp):
    # The synthetic record is deliberately larger than a sorted run.
    df = make_raw_df(
        spark,
        *[("A", n, n) for n in range(1, 101)],
        ("B", 1, stamp, 0, "RAIN15", [], "x" * 200_000),
    )
    lake.raw.append(df.repartition(4))
    with sorting_runs_of(50_000):
        compaction.compact(lake.raw)
    (compacted_file,) = get_input_files(lake.raw.read())
    assert read_parquet_column(compacted_file, "ingestion_ts") == sorted(
        [*range(1, 101), stamp]
    )
    assert_rows_equal(lake.raw.read(), df)


@pytest.mark.parametrize("files", [12, 48])
def test_maintenance_input_splits_stay_bounded_as_table_grows(spark, lake, files):
    df = make_raw_df(spark, *[(f"S{n}", n, n % 500, n) for n in range(100 * files)])
    lake.raw.append(df.repartition(files))
    with reading_splits_of(50_000, lake.raw) as sizes:
        assert maintenance.maintain(lake.raw).failures == {}
    assert sum(sizes) == 100 * files and max(sizes) < 450
    assert_rows_equal(lake.raw.read(), df)


def test_highly_compressed_files_are_read_by_separate_tasks_and_cleaned_up(spark):
    lake = ScratchLake(spark, now_ms=0)
    regular_df = make_raw_df(spark, *[(f"S{n}", n, n % 500, n) for n in range(6000)])
    # These synthetic records are designed to compress to almost nothing on disk.
    compressible_df = make_raw_df(
        spark, *[("A", 1, 250, 0, "RAIN15", [], "x" * 1000)] * 1200
    )
    lake.raw.append(regular_df.repartition(60))
    lake.raw.append(compressible_df.repartition(6))
    with reading_splits_of(250_000, lake.raw, "sum(length(source_record))") as sizes:
        compaction.compact(lake.raw)
    assert sum(sizes) == 1_212_000 and max(sizes) < 250_000
    lake.now_ms = 2 * DAY_MS
    maintenance.clean_lake(lake, dispose=lake.home.discard_files)
    assert set(on_disk(lake.raw.folder.path).rglob("part-*")) == get_input_files(
        lake.raw.read()
    )
    assert_rows_equal(lake.raw.read(), regular_df.union(compressible_df))


def test_input_splits_stay_bounded_with_one_run_per_output_file(scattered):
    original_df = scattered.read()
    total_bytes = sum(file.stat().st_size for file in get_input_files(original_df))
    with reading_splits_of(100_000, scattered) as sizes, mock.patch.object(
        compaction, "_join_runs"
    ) as mock_join_runs:
        assert (
            compaction.compact(scattered, target_bytes=total_bytes // 4 + 1).files_after
            == 4
        )
    assert not mock_join_runs.called and sum(sizes) == 3000 and max(sizes) < 800
    ts_by_file = sorted(
        [ts or 0 for ts in read_parquet_column(file, "ingestion_ts")]
        for file in get_input_files(scattered.read())
    )
    assert all(
        prev_ts <= next_ts
        for prev_ts, next_ts in pairwise(ts for file_ts in ts_by_file for ts in file_ts)
    )
    assert_rows_equal(scattered.read(), original_df)


def test_interrupted_compaction_restores_session_split_config(spark, scattered):
    with session_settings(spark, {"spark.sql.files.openCostInBytes": "1m"}):
        original_conf = spark.conf.getAll
        with mock.patch.object(compaction, "RUN_BYTES", 50_000), stopped_at(
            Layout, "write"
        ):
            compaction.compact(scattered)
        assert spark.conf.getAll == original_conf
