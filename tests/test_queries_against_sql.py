"""Tests that each query returns the same columns, types and rows as its reference SQL."""

import sys
import threading
from concurrent.futures import ThreadPoolExecutor

import pytest

from gaugelake.cli import get_named_queries
from gaugelake.queries import metrics, steps, upkeep
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    get_executed_plan,
    run_duckdb_query,
    watched_writes,
)


def get_reference_sql(query):
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)


ALL_QUERIES = list(get_named_queries().values())
WITH_SQL = [query for query in ALL_QUERIES if get_reference_sql(query)]
JOBS_AND_REPORTS = [query for query in WITH_SQL if query.__module__ != steps.__name__]
NON_EMPTY_QUERIES = [metrics.job_run_log, upkeep.inspect_table_files]
CASES = [(query, "awkward_dir") for query in WITH_SQL]
CASES += [
    (query, folder)
    for folder in ("small_dir", "odd_dir", "empty_dir")
    for query in JOBS_AND_REPORTS
]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected cases concurrently, since each is dominated by single-threaded query planning."""

    def compare(query, data_dir):
        result_df = query(spark, data_dir)
        plans = [
            *write_plans_by_thread.pop(threading.get_ident(), []),
            get_executed_plan(result_df),
        ]
        return assert_matches_sql(
            result_df, get_reference_sql(query), data_dir
        ), "".join(plans)

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with watched_writes() as write_plans_by_thread, ThreadPoolExecutor(4) as pool:
        cases = [(params["query"], params["folder"]) for params in selected_params]
        yield {
            (query, folder): pool.submit(
                compare, query, request.getfixturevalue(folder)
            )
            for query, folder in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query, folder", CASES)
def test_query_matches_reference_sql(comparisons, query, folder):
    row_count, plan = comparisons[query, folder].result()
    assert row_count > 0 or folder != "awkward_dir"
    assert not any(
        node in plan
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")
    )


@pytest.mark.parametrize(
    "query",
    [
        query
        for query in ALL_QUERIES
        if not get_reference_sql(query) and query not in NON_EMPTY_QUERIES
    ],
)
def test_queries_without_reference_sql_return_no_rows_for_empty_tables(
    spark, empty_dir, query
):
    assert query(spark, empty_dir).collect() == []


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_run_log_records_counts_for_each_stage(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    entries = sorted(metrics.job_run_log(spark, data_dir).collect())
    assert [entry[:2] for entry in entries] == list(
        enumerate(["init", "ingest", "transform", "maintain"], start=1)
    )
    assert all(entry.succeeded and entry.elapsed_ms >= 0 for entry in entries)
    expected = [
        ("init", None, None, None, None),
        *run_duckdb_query(metrics.STAGE_COUNTS_SQL, data_dir),
    ]
    assert_rows_equal([(entry.stage, *entry[3:7]) for entry in entries], expected)


@pytest.mark.parametrize("folder", ["odd_dir", "awkward_dir"])
def test_month_layout_preserves_rows_and_compacts_to_one_file_per_month(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    months_df = upkeep.operate_partitioned_raw(spark, data_dir)
    assert_matches_sql(
        months_df.select(months_df.columns[:7]), upkeep.MONTH_CONTENTS_SQL, data_dir
    )
    assert all(
        month.files_after == 1 <= month.small_files == month.files_before
        for month in months_df.collect()
    )


def test_inspect_table_files_lists_file_of_empty_table(spark, empty_dir):
    assert_rows_equal(
        upkeep.inspect_table_files(spark, empty_dir).select("record_count"), [(0,)]
    )
