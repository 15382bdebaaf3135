"""Ingestion jobs that validate records, append valid ones to the raw table and quarantine the rest."""

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from gaugelake import schemas
from gaugelake.operators import pages
from gaugelake.operators.records import (
    RULES,
    Normalizer,
    Rules,
    normalize_and_validate,
    normalize,
    validate_rows,
)
from gaugelake.sources.files import Folder
from gaugelake.sources.table import BatchId, Layout, Table

log = logging.getLogger(__name__)

LOAD_LEDGER = schemas.build_schema(ingestion_ts=schemas.LONG, batch_no=schemas.LONG)


class RejectedRecordsError(ValueError):
    """Raised when records fail validation in a ``fail_fast`` load."""


@dataclass(frozen=True)
class LoadReport:
    """Counts of records written to the raw and quarantine tables, plus the paths added to the raw table."""

    stored: int = 0
    rejected: int = 0
    stored_paths: tuple[str, ...] = ()

    @property
    def records(self) -> int:
        """Total number of records processed."""
        return self.stored + self.rejected

    def __add__(self, other: "LoadReport") -> "LoadReport":
        return LoadReport(
            self.stored + other.stored,
            self.rejected + other.rejected,
            self.stored_paths + other.stored_paths,
        )


@dataclass(frozen=True)
class FeedReport:
    """Load and pagination results of a feed run."""

    load: LoadReport
    walk: pages.Walk

    @property
    def failed_requests(self) -> DataFrame:
        """Failed requests and their resume offsets."""
        return pages.failed_requests(self.walk.steps)


def store_records(
    validated_df: DataFrame,
    raw: Table,
    quarantine: Table,
    batch: BatchId | None = None,
    fail_fast: bool = False,
) -> LoadReport:
    """Append valid records to ``raw`` and invalid records, with their rule violations, to ``quarantine``.

    A table that has already committed ``batch`` is skipped. With ``fail_fast``, any rejected records are
    quarantined, then ``RejectedRecordsError`` is raised and nothing is committed to the raw table.
    """
    base = raw.current()
    if batch and batch.is_in(base):
        return LoadReport()
    staging_dir = raw.new_folder()
    n_valid, n_rejected = _write_valid_and_rejected(
        validated_df, raw, quarantine, staging_dir.path, base.layout
    )
    if n_rejected:
        rejected_df = raw.read_paths(
            base.layout.leaves(Folder(raw.spark, f"{staging_dir.path}/is_valid=false"))
        )
        quarantine.append(
            rejected_df.select(
                F.inline(F.array(F.from_json("source_record", quarantine.schema)))
            ),
            batch,
        )
        staging_dir.discard_partition("is_valid", "false")
    log.info(
        "Of %d records, %d are valid and %d were rejected",
        n_valid + n_rejected,
        n_valid,
        n_rejected,
    )
    if n_rejected and fail_fast:
        staging_dir.discard()
        raise RejectedRecordsError(
            f"{n_rejected} records failed validation; see {quarantine.folder.path}"
        )
    if not n_valid:
        staging_dir.discard()
        return LoadReport(0, n_rejected)
    paths = base.layout.leaves(Folder(raw.spark, f"{staging_dir.path}/is_valid=true"))
    raw.commit(base, "append", base.paths + paths, batch.marks if batch else None)
    return LoadReport(n_valid, n_rejected, tuple(paths))


def _write_valid_and_rejected(
    df: DataFrame, raw: Table, quarantine: Table, path: str, layout: Layout
) -> tuple[int, int]:
    """Write valid and rejected records to separate subdirectories in a single pass, without caching.

    Both use the raw table's schema. Rejected records are serialized as JSON in ``source_record``.
    """
    is_valid = F.col("is_valid")
    input_cols = set(df.columns)
    rejected_json = F.to_json(
        F.struct(*(name for name in quarantine.schema.names if name in input_cols))
    )
    serialized_df = df.withColumn(
        "source_record",
        F.when(is_valid, F.col("source_record")).otherwise(rejected_json),
    )
    output_df = serialized_df.select(
        *(F.col(field.name).cast(field.dataType) for field in raw.schema), is_valid
    )
    count_exprs = F.count_if(is_valid).alias("valid"), F.count_if(~is_valid).alias(
        "rejected"
    )
    counts = layout.write(output_df, path, count_exprs, split_by=["is_valid"])
    return counts["valid"], counts["rejected"]


def import_rows(df: DataFrame, raw: Table, quarantine: Table) -> LoadReport:
    """Validate and load already normalized rows. ``quarantine`` must use the ``schemas.REJECTED_ROWS`` schema.

    Raises ``ValueError`` without writing any rows if the input has a column that is not in the raw schema.
    """
    return store_records(validate_rows(df), raw, quarantine)


def ingest_pages(
    requests: DataFrame,
    calls: DataFrame,
    raw: Table,
    quarantine: Table,
    normalizer: Normalizer = normalize,
    rules: Rules = RULES,
    max_attempts: int = pages.MAX_ATTEMPTS,
    fail_fast: bool = False,
    batch: BatchId | None = None,
) -> FeedReport:
    """Load the records of each request whose pages are all in ``calls``, using its ``run_ts`` as ``ingestion_ts``.

    A request with an unreadable page is skipped and reported. Reloading a request appends duplicate
    records; use ``corrections.append_new_readings`` for an idempotent load.
    """
    fetched_df, pagination = pages.fetched_records(requests, calls, max_attempts)
    records = fetched_df.select(
        *pages.PAGE_KEY, "record_no", "payload", F.col("run_ts").alias("ingestion_ts")
    )
    validated_df = normalize_and_validate(records, normalizer, rules)
    return FeedReport(
        store_records(validated_df, raw, quarantine, batch, fail_fast), pagination
    )


def ingest_loads(
    records: DataFrame,
    raw: Table,
    quarantine: Table,
    ledger: Table,
    normalizer: Normalizer = normalize,
    rules: Rules = RULES,
) -> LoadReport:
    """Ingest each load of landed records exactly once, regardless of where earlier runs were interrupted.

    New loads are first registered in ``ledger`` as a numbered batch. Each table commits the batch number
    atomically with its rows, and the ledger then marks the batch as finished. A restart replays an
    unfinished batch with the same loads and writes only to tables that have not committed it.
    """

    def process_pending_batch() -> LoadReport:
        ledger_version = ledger.current()
        batch_no = ledger_version.marks.get("entered", 0)
        if batch_no == ledger_version.marks.get("finished", 0):
            return LoadReport()
        loads_df = ledger.read(ledger_version).filter(F.col("batch_no") == batch_no)
        in_range = F.col("ingestion_ts").between(*ledger_version.marks["span"])
        batch_df = records.filter(in_range).join(loads_df, "ingestion_ts", "left_semi")
        validated_df = normalize_and_validate(batch_df, normalizer, rules)
        report = store_records(
            validated_df,
            raw,
            quarantine,
            BatchId(ledger_version.marks["writer"], batch_no),
        )
        ledger.commit(
            ledger_version, "finish", ledger_version.paths, {"finished": batch_no}
        )
        return report

    recovery_report = process_pending_batch()
    _register_new_loads(records, ledger)
    return recovery_report + process_pending_batch()


def _register_new_loads(records: DataFrame, ledger: Table) -> None:
    ledger_version = ledger.current()
    ts_range = Observation()
    batch_no = ledger_version.marks.get("entered", 0) + 1
    new_loads_df = (
        records.select("ingestion_ts")
        .distinct()
        .join(ledger.read(ledger_version), "ingestion_ts", "left_anti")
        .withColumn("batch_no", F.lit(batch_no))
        .observe(
            ts_range,
            F.min("ingestion_ts").alias("first"),
            F.max("ingestion_ts").alias("last"),
        )
    )
    staged = ledger.stage(new_loads_df)
    if staged.paths:
        # Use a random writer ID so that batches from a recreated ledger are not mistaken for replays.
        writer_id = ledger_version.marks.get("writer") or f"loads:{uuid.uuid4()}"
        metadata = {
            "writer": writer_id,
            "entered": batch_no,
            "span": [ts_range.get["first"], ts_range.get["last"]],
        }
        ledger.commit(
            ledger_version, "append", ledger_version.paths + staged.paths, metadata
        )
