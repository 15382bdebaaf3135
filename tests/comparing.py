"""Helpers for comparing Spark results against DuckDB results and expected rows."""

import json
import math
import threading
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from unittest import mock

import duckdb
from pyspark.sql import DataFrame, DataFrameWriter

from gaugelake import schemas

# JSON columns are compared by parsed content, ignoring formatting.
JSON_COLUMNS = {"source_record", "record_json"}
DUCKDB_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in schemas.BY_TABLE_NAME:
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return connection


def run_duckdb_query(sql: str, data_dir: str) -> list[tuple]:
    """Run ``sql`` in DuckDB and return all rows."""
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def get_executed_plan(rows: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def first_plan(rows: DataFrame) -> str:
    """Return the initial physical plan without executing the query."""
    return rows._jdf.queryExecution().executedPlan().toString()


def shuffled_rows(rows: DataFrame) -> int:
    """Execute the query and return the total number of shuffle records written."""

    def count_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_shuffle_records(node.plan())
        records_written = (
            node.longMetric("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return records_written + sum(
            count_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    rows.collect()
    return count_shuffle_records(rows._jdf.queryExecution().executedPlan())


@contextmanager
def watched_writes(
    describe: Callable[[DataFrame], object] = first_plan,
) -> Iterator[dict[int, list]]:
    """Capture ``describe(df)`` for every DataFrame written as Parquet, grouped by writer thread ID."""
    writes_by_thread = defaultdict(list)
    original_write = DataFrameWriter.parquet

    def capture_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        writes_by_thread[threading.get_ident()].append(describe(writer._df))
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", capture_write):
        yield writes_by_thread


def _sort_key(row: tuple) -> str:
    return repr(
        [f"{value + 0.0:.6g}" if isinstance(value, float) else value for value in row]
    )


def collect_sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    """Collect rows as tuples, sorted deterministically by content."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=_sort_key,
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _normalize_json(text: str | None) -> str | None:
    def parse_number(literal: str) -> int | float:
        return int(float(literal)) if float(literal).is_integer() else float(literal)

    try:
        return json.dumps(json.loads(text, parse_float=parse_number), sort_keys=True)
    except (TypeError, ValueError):
        return text


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that column names, types and rows match DuckDB's result for ``sql``, and return the row count."""
    with connect(data_dir) as connection:
        relation = connection.sql(sql)
        assert result_df.dtypes == [
            (name, DUCKDB_TYPES[str(dtype)])
            for name, dtype in zip(relation.columns, relation.types)
        ]
        expected = relation.fetchall()
    json_mask = [name in JSON_COLUMNS for name in result_df.columns]

    def normalize_rows(rows: list) -> list[tuple]:
        return [
            tuple(
                _normalize_json(value) if is_json else value
                for is_json, value in zip(json_mask, row)
            )
            for row in rows
        ]

    assert_rows_equal(normalize_rows(result_df.collect()), normalize_rows(expected))
    return len(expected)
