"""Load records that may overlap existing readings in the raw table. Each load is a single commit."""

import datetime
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake import schemas
from gaugelake.functions.numbers import or_zero
from gaugelake.functions.times import epoch_day, on_days, within_days
from gaugelake.operators import readings
from gaugelake.operators.metrics import observation_counts
from gaugelake.operators.records import (
    normalize_and_validate,
    select_date_range,
    get_valid_records,
)
from gaugelake.operators.relational import prefilter_by_keys
from gaugelake.plans.layout import read_epoch_days
from gaugelake.plans.rewrite import replace_rows
from gaugelake.schemas import READING_KEY
from gaugelake.sources.scratch import ScratchTable, materialize
from gaugelake.sources.table import Table

log = logging.getLogger(__name__)

DISTINCT_READINGS = schemas.build_schema(
    *(
        schemas.RAW[name]
        for name in [
            *READING_KEY,
            "value",
            "attributes",
            "source_record",
            "ingestion_ts",
        ]
    ),
    copies=schemas.LONG,
)


@dataclass(frozen=True)
class AppendReport:
    """Counts of a batch's rejected, duplicate and appended records, plus the appended rows."""

    rejected: int
    repeated: int
    appended: int
    appended_rows: DataFrame


def _materialize_validated(records: DataFrame) -> ScratchTable:
    """Materialize validated records so they are parsed once, collecting counts and the valid records' event days."""
    return ScratchTable(
        normalize_and_validate(records).select(
            "record_id", *schemas.RAW.names, "is_valid"
        ),
        "validated",
        valid=F.count_if("is_valid"),
        rejected=F.count_if(~F.col("is_valid")),
        days=F.collect_set(F.when(F.col("is_valid"), epoch_day("event_time_ms"))),
    )


def _read_candidate_rows(raw: Table, batch: ScratchTable) -> DataFrame:
    """Read raw rows that may match the batch, pruning files by date and filtering by key before any shuffle."""
    same_days_df = read_epoch_days(raw, batch.measures["days"])
    return prefilter_by_keys(
        same_days_df,
        batch.rows.filter("is_valid").select(*READING_KEY),
        batch.measures["valid"],
    )


def append_new_readings(records: DataFrame, raw: Table) -> AppendReport:
    """Append the first valid record for each reading key not already in ``raw``. The load is idempotent."""
    # The new files also store record IDs for the report. The raw table's schema hides them from readers.
    base = raw.current()
    raw_with_ids = Table(raw.spark, raw.folder.path, schemas.RAW_WITH_RECORD_ID)
    with _materialize_validated(records) as batch:
        paths, appended = raw_with_ids.stage(
            readings.find_new_readings(
                batch.rows.filter("is_valid"), _read_candidate_rows(raw, batch)
            )
        )
    if appended:
        raw.commit(base, "append", base.paths + paths)
    rejected = batch.measures["rejected"]
    duplicates = batch.measures["valid"] - appended
    log.info(
        "Appended %d records; %d were repeated and %d rejected",
        appended,
        duplicates,
        rejected,
    )
    return AppendReport(rejected, duplicates, appended, raw_with_ids.read_paths(paths))


def merge_records(records: DataFrame, raw: Table) -> DataFrame:
    """Upsert readings and return the changes. An existing reading is updated only by a newer, different value."""
    is_update = F.col("change_type") == "update"
    with _materialize_validated(records) as batch:
        upserts_df = readings.find_upserts(
            batch.rows.filter("is_valid"), _read_candidate_rows(raw, batch)
        )
        updated_days = F.collect_set(F.when(is_update, epoch_day("event_time_ms")))
        staged = ScratchTable(
            upserts_df, "changes", updates=F.count_if(is_update), days=updated_days
        )
    changes_df = staged.rows
    in_scope = on_days("event_time_ms", staged.measures["days"])
    replace_rows(
        raw,
        changes_df,
        changes_df.filter(is_update).select(*READING_KEY),
        in_scope,
        staged.measures["updates"],
    )
    new_value = F.col("value").alias("new_value")
    return changes_df.select(
        *READING_KEY,
        "change_type",
        "old_value",
        new_value,
        "rows_replaced",
        "ingestion_ts",
    )


def reload_days(
    records: DataFrame,
    raw: Table,
    dataset_id: str,
    start_date: datetime.date,
    end_date: datetime.date,
) -> DataFrame:
    """Overwrite all rows from ``start_date`` through ``end_date`` for the stations in the incoming batch.

    Returns the removed and added row counts and the post-reload metrics for each of those stations.
    """
    before_df = raw.read()
    in_range = within_days("event_time_ms", start_date, end_date)
    incoming_df = select_date_range(
        get_valid_records(records), dataset_id, start_date, end_date
    ).select(*schemas.RAW.names)
    with ScratchTable(incoming_df, "delivery") as batch:
        added_df = materialize(
            batch.rows.groupBy("station_id").agg(F.count("*").alias("rows_added")),
            "stations",
        )
        replace_rows(
            raw, batch.rows, where=in_range, keys=added_df.select("station_id")
        )
    removed_df = (
        before_df.filter(in_range)
        .groupBy("station_id")
        .agg(F.count("*").alias("rows_removed"))
    )
    metrics_df = raw.read().groupBy("station_id").agg(*observation_counts())
    return (
        added_df.join(removed_df, "station_id", "left")
        .select(
            "station_id", or_zero("rows_removed").alias("rows_removed"), "rows_added"
        )
        .join(metrics_df, "station_id")
    )


def deduplicate(
    raw: DataFrame, deduplicated_table: Table, incomplete_key_table: Table
) -> None:
    """Write the latest row per reading to ``deduplicated_table``.

    Rows with an incomplete key are written to ``incomplete_key_table``.
    """
    incomplete_key_count = incomplete_key_table.replace(readings.keyless_rows(raw))
    reading_count = deduplicated_table.replace(readings.get_latest_rows(raw))
    log.info(
        "Kept %d readings and set %d rows aside", reading_count, incomplete_key_count
    )
