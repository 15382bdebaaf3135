"""Table maintenance: expire old versions, clean up orphan files and compact small files.

The job deletes nothing itself. It passes orphan files to a ``dispose`` callback so the storage owner can
delete or archive them. For a lake created by the current run, ``NewFolder.discard_files`` is one such callback.
Ages are measured with the table's clock, which also provides its commit timestamps.
"""

import logging
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.numbers import or_zero
from gaugelake.functions.times import epoch_ms_to_utc
from gaugelake.operators.retention import RETENTION_MS, TARGET_FILE_BYTES
from gaugelake.plans.compaction import CompactionReport, compact
from gaugelake.sources.lake import Lake
from gaugelake.sources.listing import list_files
from gaugelake.sources.scratch import ScratchTable
from gaugelake.sources.table import Table

log = logging.getLogger(__name__)

OrphanHandler = Callable[[DataFrame], None]


@dataclass(frozen=True)
class OrphanFiles:
    """Listing, count and total size of a table's orphan files."""

    listing: DataFrame
    files: int
    size_bytes: int


@dataclass
class MaintenanceReport:
    """The result of each maintenance step (None if it failed or was not run), plus errors keyed by step."""

    expired_versions: int | None = None
    orphans: OrphanFiles | None = None
    compaction: CompactionReport | None = None
    failures: dict[str, Exception] = field(default_factory=dict)

    def attempt(self, step: str, action: Callable, table: Table, *args):
        """Run a step and return its result. On failure, log and record the error so the other steps can still run."""
        try:
            return action(table, *args)
        except Exception as error:
            log.exception("Maintenance of %s failed to %s", table.folder.path, step)
            self.failures[step] = error
            return None


def maintain(
    table: Table,
    retention_ms: int = RETENTION_MS,
    target_bytes: int = TARGET_FILE_BYTES,
    order_by: str = "ingestion_ts",
    dispose: OrphanHandler | None = None,
) -> MaintenanceReport:
    """Clean up expired versions and orphan files, then compact the table."""
    report = clean(table, retention_ms, dispose)
    report.compaction = report.attempt(
        "compact", compact, table, target_bytes, order_by
    )
    return report


def clean(
    table: Table, retention_ms: int = RETENTION_MS, dispose: OrphanHandler | None = None
) -> MaintenanceReport:
    """Expire versions older than the retention period and pass any orphan files to ``dispose``."""
    report = MaintenanceReport()
    cutoff_ms = table.clock() - retention_ms
    report.expired_versions = report.attempt("expire", expire, table, cutoff_ms)
    report.orphans = report.attempt(
        "clean", _process_orphans, table, cutoff_ms, dispose
    )
    return report


def clean_lake(
    lake: Lake, retention_ms: int = RETENTION_MS, dispose: OrphanHandler | None = None
) -> dict[str, MaintenanceReport]:
    """Clean up every table stored in the lake. A failure in one table is reported and does not stop the others."""
    return {
        name: clean(table, retention_ms, dispose)
        for name, table in lake.stored_tables().items()
    }


def expire(table: Table, cutoff_ms: int) -> int:
    """Expire versions committed before the cutoff, except the current version, and return the number expired.

    Commit timestamps are non-decreasing, so a binary search needs to read only a few version files.
    """
    candidates = range(max(table.oldest_retained(), 1), table.current().version_no)
    expired_count = bisect_left(
        candidates,
        cutoff_ms,
        key=lambda version_no: table.version(version_no).committed_ms,
    )
    if expired_count:
        table.expire_before(candidates.start + expired_count)
    log.info("Expired %d versions of %s", expired_count, table.folder.path)
    return expired_count


def find_orphans(
    table: Table, cutoff_ms: int, listing: DataFrame | None = None
) -> DataFrame:
    """Return files under the table root that are older than the cutoff and not referenced by any retained version.

    A file is at least as old as any version that references it. Pass a storage inventory as ``listing`` to
    avoid listing directories. A directory with no versions may hold unrelated data, so it yields no orphans.
    """
    if table.current().version_no == 0:
        return list_files(table.spark, [])
    root = table.folder.path
    path = F.col("path")
    oldest_version = table.oldest_retained()
    listing = list_files(table.spark, [root]) if listing is None else listing
    files_df = listing.filter(
        path.startswith(f"{root}/") & ~path.startswith(f"{root}/retained_from/")
    )
    refs_df = (
        table.history()
        .withColumn("named", F.explode(F.array_append("paths", path)))
        .groupBy("named")
        .agg(
            F.max("version_no").alias("last_version"),
            F.min("committed_ms").alias("first_ms"),
        )
    )
    # A version references a file either directly or through an ancestor directory.
    prefixes = F.expr(
        "transform(sequence(1, size(split(path, '/'))), depth -> substring_index(path, '/', depth))"
    )
    prefixes_df = files_df.withColumn("named", F.explode(prefixes))
    is_retained = F.coalesce(F.max("last_version") >= oldest_version, F.lit(False))
    is_old = (F.col("modified_at") < epoch_ms_to_utc(F.lit(cutoff_ms))) | (
        F.min("first_ms") < cutoff_ms
    )
    flagged_df = (
        prefixes_df.join(refs_df, "named", "left")
        .groupBy(*files_df.columns)
        .agg((is_old & ~is_retained).alias("is_orphan"))
    )
    return flagged_df.filter("is_orphan").drop("is_orphan")


def _process_orphans(
    table: Table, cutoff_ms: int, dispose: OrphanHandler | None
) -> OrphanFiles:
    metrics = {"files": F.count("*"), "size_bytes": or_zero(F.sum("size_bytes"))}
    orphan_table = ScratchTable(find_orphans(table, cutoff_ms), "orphans", **metrics)
    orphans = OrphanFiles(orphan_table.rows, **orphan_table.measures)
    if dispose and orphans.files:
        dispose(orphans.listing)
    outcome = "disposed of" if dispose else "found"
    log.info(
        "%d orphan files of %d bytes were %s in %s",
        orphans.files,
        orphans.size_bytes,
        outcome,
        table.folder.path,
    )
    return orphans
