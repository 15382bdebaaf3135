"""Streaming ingestion jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.operators.metrics import add_increment, missing_counts
from gaugelake.operators.records import normalize_and_validate
from gaugelake.operators.relational import prefilter_by_keys
from gaugelake.plans.ingest import store_records
from gaugelake.plans.rewrite import replace_rows
from gaugelake.sources.lake import Lake
from gaugelake.sources.scratch import ScratchTable
from gaugelake.sources.table import BatchId, Table
from gaugelake.streaming.runner import StreamJob


def ingest_records(
    records_df: DataFrame, raw_table: Table, quarantine_table: Table
) -> StreamJob:
    """Write each incoming record exactly once to ``raw_table`` or ``quarantine_table``.

    Use the ``schemas.RAW_WITH_RECORD_ID`` schema for ``raw_table`` to preserve record IDs.
    """

    def process_batch(validated_df: DataFrame, batch: BatchId) -> None:
        store_records(validated_df, raw_table, quarantine_table, batch)

    return StreamJob.for_each_batch(normalize_and_validate(records_df), process_batch)


def ingest_and_count(
    records_df: DataFrame, lake: Lake, run_ms: int | None = None
) -> StreamJob:
    """Ingest incoming records and add each valid one exactly once to the stored station totals.

    Affected stations are timestamped with ``run_ms``, which defaults to the batch's processing time, and
    only the files that contain them are rewritten. This stream replaces the batch metrics job; running both
    on the same lake would double-count rows.
    """

    def process_batch(validated_df: DataFrame, batch: BatchId) -> None:
        report = store_records(validated_df, lake.raw, lake.quarantine, batch)
        base = lake.metrics.current()
        if batch.is_in(base):
            return
        # Reading back two columns is cheaper than re-parsing, which is only needed for a replayed batch.
        valid_df = (
            lake.raw.read_paths(report.stored_paths)
            if report.records
            else validated_df.filter("is_valid")
        )
        updated_ms = lake.metrics.clock() if run_ms is None else run_ms
        with ScratchTable(
            missing_counts(valid_df), "increment", stations=F.count("*")
        ) as increment:
            stations_df = increment.rows.select("station_id")
            station_count = increment.measures["stations"]
            existing_df = prefilter_by_keys(
                lake.metrics.read(base), stations_df, station_count
            )
            totals_df = add_increment(
                existing_df, increment.rows, updated_ms, stations="touched"
            )
            replace_rows(
                lake.metrics,
                totals_df,
                stations_df,
                key_count=station_count,
                marks=batch.marks,
            )

    return StreamJob.for_each_batch(normalize_and_validate(records_df), process_batch)
