"""The four pipeline stages. They share only persisted state, so a scheduler can run each independently.

Every stage writes an entry to the lake's run log and uses the lake's clock for timestamps.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gaugelake.operators.retention import RETENTION_MS
from gaugelake.plans.ingest import FeedReport, ingest_pages
from gaugelake.plans.maintenance import OrphanHandler, MaintenanceReport, maintain
from gaugelake.plans.run_log import logged_stage
from gaugelake.plans.station_metrics import StationMetricsJob, UpdateReport
from gaugelake.sources.lake import Lake

# Returns the call log for the given requests, from either the live service or landed pages.
FetchFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class RunReport:
    """Per-stage results of a pipeline run."""

    ingestion: FeedReport
    update: UpdateReport
    maintenance: MaintenanceReport


def run_pipeline(
    lake: Lake,
    requests: DataFrame,
    fetch: FetchFn,
    retention_ms: int = RETENTION_MS,
    dispose: OrphanHandler | None = None,
) -> RunReport:
    """Run the stages in order. A stage failure aborts the run; failed maintenance steps are only reported."""
    run_init_stage(lake)
    ingestion_report = run_ingest_stage(lake, requests, fetch)
    update_report = run_transform_stage(lake)
    return RunReport(
        ingestion_report,
        update_report,
        run_maintenance_stage(lake, retention_ms, dispose),
    )


def run_init_stage(lake: Lake) -> None:
    """Create the namespace and tables if they do not exist."""
    with logged_stage(lake, "init"):
        lake.initialize()


def run_ingest_stage(lake: Lake, requests: DataFrame, fetch: FetchFn) -> FeedReport:
    """Fetch and load the requests. Failed requests and rejected records are counted but do not fail the stage."""
    with logged_stage(lake, "ingest") as log_entry:
        report = ingest_pages(requests, fetch(requests), lake.raw, lake.quarantine)
        log_entry.update(rows_in=report.load.records, rows_out=report.load.stored)
        log_entry.update(
            pages_read=report.walk.pages, failed_requests=report.walk.failed
        )
    return report


def run_transform_stage(lake: Lake) -> UpdateReport:
    """Update the station metrics with newly ingested rows."""
    with logged_stage(lake, "transform") as log_entry:
        report = StationMetricsJob(lake, lake.clock()).update()
        log_entry.update(rows_in=report.rows, rows_out=report.stations)
    return report


def run_maintenance_stage(
    lake: Lake, retention_ms: int = RETENTION_MS, dispose: OrphanHandler | None = None
) -> MaintenanceReport:
    """Run maintenance on the raw table, logging its row count before and after."""
    with logged_stage(lake, "maintain") as log_entry:
        log_entry.update(rows_in=lake.raw.read().count())
        report = maintain(lake.raw, retention_ms, dispose=dispose)
        log_entry.update(rows_out=lake.raw.read().count())
        if report.failures:
            log_entry.update(succeeded=False, error=repr(report.failures))
    return report
