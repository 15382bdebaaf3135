"""Append-only streaming tables, where each micro-batch writes only its changes.

A *journal* is periodically compacted to drop obsolete rows. A *change log* is a journal of keyed rows in
which the latest row for each key supersedes earlier ones; read it with ``latest``.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from gaugelake.schemas import LONG, build_schema
from gaugelake.sources.table import BatchId, CommitProperties, Table

CompactFn = Callable[[DataFrame], DataFrame]

BATCHES_BETWEEN_CONDENSING = 32

_BOOKKEEPING = {"change_no": LONG, "is_removed": BooleanType()}
_CONDENSE = "condense"
_KEYS = "change_keys"
_ROWS = "rows_by_path"


def append_batch(
    journal: Table,
    rows: DataFrame,
    batch: BatchId,
    compact_fn: CompactFn,
    marks: CommitProperties | None = None,
    full_compact_fn: CompactFn | None = None,
) -> None:
    """Append a batch idempotently. ``compact_fn`` must be safe to apply to any consecutive subset of batches.

    The oldest segment, which holds most rows, is rewritten only once newer segments together reach its size.
    That full compaction uses ``full_compact_fn`` if given, which may also drop tombstones.
    """
    base = journal.current()
    if batch.is_in(base) or not (staged := journal.stage(rows)).paths:
        return
    paths, row_counts = base.paths + staged.paths, {
        **base.marks.get(_ROWS, {}),
        _basename(staged.paths[0]): staged.row_count,
    }
    if len(paths) > BATCHES_BETWEEN_CONDENSING:
        oldest_count, *newer_counts = (
            row_counts.get(_basename(path), 0) for path in paths
        )
        retained_paths = paths[:1] if oldest_count > sum(newer_counts) else []
        compact = compact_fn if retained_paths else full_compact_fn or compact_fn
        compacted = journal.stage(
            compact(journal.read_paths(paths[len(retained_paths) :]))
        )
        paths = retained_paths + compacted.paths
        row_counts = {
            _basename(path): (
                oldest_count if path in retained_paths else compacted.row_count
            )
            for path in paths
        }
    journal.commit(
        base, "append", paths, {**batch.marks, **(marks or {}), _ROWS: row_counts}
    )


def change_log_schema(schema: StructType) -> StructType:
    """Return ``schema`` extended with the change log metadata columns."""
    return build_schema(*schema, **_BOOKKEEPING)


def log_changes(
    table: Table, rows: DataFrame, keys: Sequence[str], batch: BatchId
) -> None:
    """Append one row per changed key. A row whose ``is_removed`` is true is a tombstone that deletes its key."""
    changes = (
        rows
        if "is_removed" in rows.columns
        else rows.withColumn("is_removed", F.lit(False))
    )
    versioned_df = changes.withColumn(
        "change_no", F.lit(table.current().version_no + 1)
    )
    compact_fn = partial(_get_latest_changes, keys=keys)
    full_compact_fn = partial(_get_current_rows, keys=keys)
    append_batch(
        table, versioned_df, batch, compact_fn, {_KEYS: list(keys)}, full_compact_fn
    )


def latest(table: Table) -> DataFrame:
    """Return the latest row for each key in a change log, excluding deleted keys."""
    version = table.current()
    current_df = (
        _get_current_rows(table.read(version), version.marks[_KEYS])
        if version.paths
        else table.read(version)
    )
    return current_df.drop(*_BOOKKEEPING)


def compact_change_log(table: Table) -> None:
    """Compact a change log to one row per non-deleted key. Run this only while its stream is stopped.

    Readers see the same rows before and after, and the stream can still detect replayed batches.
    """
    base = table.current()
    if not base.paths or base.operation == _CONDENSE:
        return
    staged = table.stage(_get_current_rows(table.read(base), base.marks[_KEYS]))
    table.commit(
        base,
        _CONDENSE,
        staged.paths,
        {_ROWS: {_basename(path): staged.row_count for path in staged.paths}},
    )


def _get_current_rows(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    return _get_latest_changes(changes, keys).filter(~F.col("is_removed"))


def _get_latest_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    value_struct = F.struct(*(name for name in changes.columns if name not in keys))
    latest_df = changes.groupBy(*keys).agg(
        F.max_by(value_struct, "change_no").alias("last")
    )
    return latest_df.select(*keys, "last.*").select(*changes.columns)


def _basename(path: str) -> str:
    return path.rpartition("/")[2]
