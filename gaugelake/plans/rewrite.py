"""Copy-on-write deletes and replacements that rewrite only the files containing affected rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.numbers import floor_div
from gaugelake.operators.relational import (
    hint_hash_join,
    filter_groups_by_keys,
    prefilter_by_keys,
)
from gaugelake.sources.files import plain_path
from gaugelake.sources.scratch import ScratchTable
from gaugelake.sources.table import CommitProperties, Table, Version

ROWS_PER_CHUNK = 65_536


def delete_rows(
    table: Table, where: Column, marks: CommitProperties | None = None
) -> None:
    """Delete the rows for which ``where`` is true, in a single commit."""
    base_version = table.current()
    affected_files = (
        _collect_file_paths(_with_row_location(table.read(base_version)).filter(where))
        if base_version.paths
        else []
    )
    _commit_rewrite(
        table,
        base_version,
        affected_files,
        table.read_paths(affected_files).filter(~where.eqNullSafe(True)),
        marks,
    )


def replace_rows(
    table: Table,
    new_rows: DataFrame,
    keys: DataFrame,
    where: Column | None = None,
    key_count: int | None = None,
    marks: CommitProperties | None = None,
) -> None:
    """Delete the rows that match ``keys`` and satisfy ``where``, and insert ``new_rows``, in a single commit.

    ``keys`` has a subset of the table's columns; null keys never match. If ``key_count`` is given, rows are
    prefiltered before any shuffle. Matches are found and deleted per file chunk, which salts both joins
    so that a skewed key is never processed by a single task.
    """
    base_version = table.current()
    in_scope = F.lit(True) if where is None else where
    if not base_version.paths:
        _commit_rewrite(table, base_version, [], new_rows, marks)
        return
    candidates = (
        _with_row_location(table.read(base_version))
        .filter(in_scope)
        .select(*keys.columns, "_file", "_stretch")
    )
    key_locations = (
        candidates
        if key_count is None
        else prefilter_by_keys(candidates, keys, key_count)
    ).distinct()
    with ScratchTable(
        filter_groups_by_keys(key_locations, keys), "matches", rows=F.count("*")
    ) as matches:
        affected_files, output_rows = _collect_file_paths(
            matches.rows
        ), new_rows.select(*table.schema.names)
        if affected_files:
            renamed_matches = matches.rows.toDF(
                *(f"_found_{name}" for name in key_locations.columns)
            )
            matched_keys = hint_hash_join(renamed_matches, matches.measures["rows"])
            join_conditions = [
                F.col(name) == F.col(f"_found_{name}")
                for name in ("_stretch", *keys.columns)
            ]
            retained_rows = _with_row_location(table.read_paths(affected_files)).join(
                matched_keys, [*join_conditions, in_scope], "left_anti"
            )
            output_rows = retained_rows.select(*table.schema.names).union(output_rows)
        _commit_rewrite(table, base_version, affected_files, output_rows, marks)


def _with_row_location(scan: DataFrame) -> DataFrame:
    chunk_id = F.xxhash64(
        "_metadata.file_name", floor_div("_metadata.row_index", ROWS_PER_CHUNK)
    )
    return scan.withColumns(
        {"_file": F.col("_metadata.file_path"), "_stretch": chunk_id}
    )


def _collect_file_paths(row_locations: DataFrame) -> list[str]:
    """Collect distinct file paths to the driver. The result is no larger than Spark's file listing for the table."""
    return [
        plain_path(row["_file"])
        for row in row_locations.select("_file").distinct().collect()
    ]


def _commit_rewrite(
    table: Table,
    base_version: Version,
    affected_files: list[str],
    rows: DataFrame,
    marks: CommitProperties | None = None,
) -> None:
    staged = table.stage(rows)
    if affected_files or staged.paths or marks:
        table.commit(
            base_version,
            "replace",
            table.paths_without(base_version, affected_files) + staged.paths,
            marks,
        )
