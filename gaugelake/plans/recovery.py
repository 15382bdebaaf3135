"""Recovery jobs that resume failed requests and revalidate quarantined records.

Both jobs write to two tables. Each first records the pending batch in its own table, and the raw table commits
the batch ID with the rows, so a job that is interrupted at any point loads the batch exactly once.
"""

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from gaugelake import schemas
from gaugelake.operators import pages
from gaugelake.operators.bookmarks import next_ingestion_ts
from gaugelake.operators.records import (
    RULES,
    Normalizer,
    Rules,
    normalize_and_validate,
    normalize,
)
from gaugelake.plans.fetch import read_landed_calls
from gaugelake.plans.ingest import LoadReport, ingest_pages, store_records
from gaugelake.plans.rewrite import delete_rows
from gaugelake.sources.scratch import ScratchTable
from gaugelake.sources.table import BatchId, CommitProperties, Table

log = logging.getLogger(__name__)

# Failed requests that have not yet been loaded into the raw table.
FAILED_REQUESTS = schemas.build_schema(
    *schemas.FEED_REQUESTS, resume_offset=schemas.LONG
)

_OPEN_BATCH_KEY = "open_batch"
_BATCH_WRITER_KEY = "batch_writer"


@dataclass(frozen=True)
class ResumeReport:
    """The load report, the readable pages fetched by this run, and the requests that still fail."""

    load: LoadReport
    fetched_pages: DataFrame
    still_failing: DataFrame


@dataclass(frozen=True)
class ReplayReport:
    """Counts of records moved to the raw table and records remaining in quarantine."""

    moved: int
    remaining: int


def resume_requests(
    requests: DataFrame,
    fetch: Callable[[DataFrame], object],
    landing: Table,
    backlog: Table,
    raw: Table,
    quarantine: Table,
) -> ResumeReport:
    """Resume ``requests`` with missing pages, and load each once, in full, with a new ingestion timestamp.

    Requests stay in ``backlog``, a ``FAILED_REQUESTS`` table, until they are loaded. ``fetch`` must land the
    missing pages of the requests passed to it, as ``fetch_requests`` and ``land_from_log`` do.
    """

    def finish_open_batch() -> LoadReport:
        version = backlog.current()
        if not (open_batch := version.marks.get(_OPEN_BATCH_KEY)):
            return LoadReport()
        pending_requests = backlog.read(version).drop("resume_offset")
        batch_requests = pending_requests.withColumn(
            "run_ts", F.lit(open_batch["stamp"])
        )
        batch_id = BatchId(version.marks[_BATCH_WRITER_KEY], open_batch["number"])
        report = ingest_pages(
            batch_requests,
            read_landed_calls(landing, pending_requests),
            raw,
            quarantine,
            batch=batch_id,
        )
        backlog.replace(
            pending_requests.join(report.failed_requests, "request_id"),
            {_OPEN_BATCH_KEY: None},
            version,
        )
        return report.load

    recovered_load = finish_open_batch()
    new_requests = requests.join(backlog.read(), "request_id", "left_anti")
    landed_calls = read_landed_calls(
        landing,
        requests.select("request_id").union(backlog.read().select("request_id")),
    )
    with ScratchTable(pages.call_headers(landed_calls), "headers") as existing_headers:
        backlog.append(
            new_requests.join(
                pages.failed_requests(
                    pages.walk_pages(new_requests, existing_headers.rows)
                ),
                "request_id",
            )
        )
        backlog_version = backlog.current()
        landing_version = landing.current()
        fetch(backlog.read(backlog_version))
        added_headers = pages.call_headers(
            landing.read_added(landing.current(), landing_version.identity)
        )
        new_pages = added_headers.join(
            backlog.read(backlog_version), "request_id", "left_semi"
        ).join(existing_headers.rows, pages.PAGE_KEY, "left_anti")
        fetched_pages = ScratchTable(
            new_pages.select(*pages.PAGE_KEY).distinct(),
            "fetched-pages",
            pages=F.count("*"),
        )
    if backlog_version.paths:
        backlog.commit(
            backlog_version,
            "open",
            backlog_version.paths,
            _build_open_batch_properties(backlog, raw),
        )
    load = recovered_load + finish_open_batch()
    still_failing = backlog.read().select("request_id", "resume_offset")
    log.info(
        "Fetched %d pages; %d requests still fail",
        fetched_pages.measures["pages"],
        still_failing.count(),
    )
    return ResumeReport(load, fetched_pages.rows, still_failing)


def replay_quarantine(
    raw: Table,
    quarantine: Table,
    normalizer: Normalizer = normalize,
    rules: Rules = RULES,
) -> ReplayReport:
    """Revalidate quarantined payloads with an updated normalizer or rules, and move valid records to ``raw``.

    Moved records get an ingestion timestamp later than any stored one, so incremental jobs pick them up. The rest
    stay quarantined with updated errors. During a replay, an empty error list marks a record as pending a move.
    """
    is_valid = F.size("errors") == 0

    def revalidate(records: DataFrame, ingestion_ts: int) -> DataFrame:
        batch_records = records.drop("errors").withColumn(
            "ingestion_ts", F.lit(ingestion_ts).cast("long")
        )
        return normalize_and_validate(batch_records, normalizer, rules)

    def finish_open_batch() -> int:
        version = quarantine.current()
        if not (open_batch := version.marks.get(_OPEN_BATCH_KEY)):
            return 0
        valid_records = revalidate(
            quarantine.read(version).filter(is_valid), open_batch["stamp"]
        )
        report = store_records(
            valid_records,
            raw,
            quarantine,
            BatchId(version.marks[_BATCH_WRITER_KEY], open_batch["number"]),
        )
        delete_rows(quarantine, is_valid, {_OPEN_BATCH_KEY: None})
        return report.stored

    recovered_count = finish_open_batch()
    base_version = quarantine.current()
    properties = _build_open_batch_properties(quarantine, raw)
    observation = Observation()
    records = quarantine.read(base_version).withColumn(
        "rejected_ts", F.col("ingestion_ts")
    )
    revalidated = revalidate(records, properties[_OPEN_BATCH_KEY]["stamp"]).withColumn(
        "ingestion_ts", F.col("rejected_ts")
    )
    quarantine.replace(
        revalidated.observe(observation, F.count_if(~is_valid).alias("remaining")),
        properties,
        base_version,
    )
    report = ReplayReport(
        recovered_count + finish_open_batch(), observation.get["remaining"]
    )
    log.info(
        "Moved %d records out of the quarantine; %d remain",
        report.moved,
        report.remaining,
    )
    return report


def _build_open_batch_properties(job_table: Table, raw: Table) -> CommitProperties:
    """Build the properties that a job commits to ``job_table`` to open a batch for ``raw``."""
    version = job_table.current()
    ingestion_ts = next_ingestion_ts(raw.read(), raw.clock()).first()[0]
    writer_id = version.marks.get(_BATCH_WRITER_KEY) or f"recovery:{uuid.uuid4()}"
    return {
        _BATCH_WRITER_KEY: writer_id,
        _OPEN_BATCH_KEY: {"number": version.version_no + 1, "stamp": ingestion_ts},
    }
