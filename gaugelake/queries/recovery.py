"""Alternative ingestion paths: resumed requests, quarantine replay and imports of pre-normalized rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake import schemas
from gaugelake.operators.pages import PAGE_KEY
from gaugelake.operators.records import normalize_and_validate, normalize_leniently
from gaugelake.plans import recovery
from gaugelake.plans.fetch import land_from_log
from gaugelake.plans.ingest import import_rows, store_records
from gaugelake.queries.common import (
    AS_OF_MS,
    ScratchLake,
    read_feed_calls,
    read_landed_records,
    raw_rows,
)
from gaugelake.queries.common_sql import (
    RAW_COLUMNS,
    VALIDATED_RECORDS_CTE,
    PAGINATION_STEPS_CTE,
    explode_results_sql,
    readable_calls_sql,
    validated_sql,
)
from gaugelake.session import prepare
from gaugelake.sources.parquet import read_table, ensure_parallelism, table_path

_NORMALIZED_COLUMNS = ["station_id", "datatype", "value", "event_time_ms", "attributes"]


def resume_failed_requests(
    spark: SparkSession, data_dir: str, run_ms: int = AS_OF_MS
) -> DataFrame:
    """Resume failed requests from the refetch log and return the newly loaded rows."""
    lake = ScratchLake(spark, run_ms)
    record_key = [*PAGE_KEY, "record_no"]
    raw = lake.table(
        "resumed",
        schemas.build_schema(
            *(schemas.QUARANTINE[name] for name in record_key), *schemas.RAW
        ),
    )
    landing = lake.table("feed_pages", schemas.FEED_PAGES).adopt(
        table_path(data_dir, "feed_pages")
    )
    backlog = lake.table("failed_requests", recovery.FAILED_REQUESTS)
    fetch = partial(
        land_from_log,
        later_calls=read_feed_calls(spark, data_dir, "feed_refetch"),
        landing=landing,
    )
    requests = read_table(spark, data_dir, "feed_requests")
    report = recovery.resume_requests(
        requests, fetch, landing, backlog, raw, lake.quarantine
    )
    rows = raw.read().join(
        report.fetched_pages.withColumn("refetched", F.lit(True)), PAGE_KEY, "left"
    )
    return rows.fillna(False, ["refetched"]).select(
        *record_key, "refetched", *_NORMALIZED_COLUMNS, "ingestion_ts"
    )


_BOTH_FETCHES = "(SELECT *, false AS refetched FROM feed_pages UNION ALL SELECT *, true FROM feed_refetch)"
_RESUMED_PAGES = "(SELECT * FROM walked WHERE completed QUALIFY bool_or(refetched) OVER (PARTITION BY request_id))"
RESUME_FAILED_REQUESTS_SQL = f"""
    WITH RECURSIVE {readable_calls_sql(_BOTH_FETCHES)},
    chosen AS (
        SELECT * FROM readable WHERE attempt BETWEEN 1 AND 5
        QUALIFY row_number() OVER (PARTITION BY request_id, page_offset ORDER BY refetched, attempt) = 1
    ),
    {PAGINATION_STEPS_CTE}, {explode_results_sql(_RESUMED_PAGES)},
    fetched AS (
        SELECT request_id, page_offset, record_no, refetched, record_json AS payload
        FROM elements JOIN chosen USING (request_id, page_offset)
    ),
    {validated_sql("fetched")}
    SELECT request_id, page_offset, record_no, refetched, {", ".join(_NORMALIZED_COLUMNS)}, {AS_OF_MS} AS ingestion_ts FROM valid
"""


def replay_quarantine(
    spark: SparkSession, data_dir: str, run_ms: int = AS_OF_MS
) -> DataFrame:
    """Load landed records, replay the quarantine twice with lenient rules, and return each reject's result."""
    lake = ScratchLake(spark, run_ms)
    raw = lake.table("traced", schemas.RAW_WITH_RECORD_ID)
    store_records(
        normalize_and_validate(read_landed_records(spark, data_dir)),
        raw,
        lake.quarantine,
    )
    pre_replay_snapshot = raw.current()
    for _ in range(2):
        recovery.replay_quarantine(raw, lake.quarantine, normalize_leniently)

    recovered = raw.read_added(raw.current(), pre_replay_snapshot.identity).withColumn(
        "errors", F.array().cast(schemas.STRING_ARRAY)
    )
    results = recovered.unionByName(lake.quarantine.read(), allowMissingColumns=True)
    tables_to_count = {"raw_rows": raw, "quarantine_rows": lake.quarantine}
    count_columns = (
        F.lit(table.read().count()).cast("long").alias(name)
        for name, table in tables_to_count.items()
    )
    is_recovered = (F.size("errors") == 0).alias("moved")
    return results.select(
        "record_id",
        is_recovered,
        "errors",
        *_NORMALIZED_COLUMNS,
        "ingestion_ts",
        *count_columns,
    )


REPLAY_QUARANTINE_SQL = f"""
    WITH strict AS (WITH {VALIDATED_RECORDS_CTE} SELECT record_id, ingestion_ts FROM valid),
    lenient AS (WITH {validated_sql("source_records", lenient=True)} SELECT *, len(errors) = 0 AS moved FROM validated)
    SELECT record_id, moved, errors, {", ".join(f"if(moved, {name}, NULL) AS {name}" for name in _NORMALIZED_COLUMNS)},
        if(moved, (SELECT greatest({AS_OF_MS}, max(s.ingestion_ts) + 1) FROM strict s), ingestion_ts) AS ingestion_ts,
        (SELECT count(*) FROM lenient WHERE moved) AS raw_rows,
        (SELECT count(*) FROM lenient WHERE NOT moved) AS quarantine_rows
    FROM lenient ANTI JOIN strict USING (record_id)
"""


def import_normalized_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import raw rows from data_dir with strict schema validation and return the stored and quarantined rows."""
    lake = ScratchLake(prepare(spark))
    rejected_table = lake.table("rejected_rows", schemas.REJECTED_ROWS)
    import_rows(ensure_parallelism(raw_rows(spark, data_dir)), lake.raw, rejected_table)
    stored_rows = lake.raw.read().withColumns(
        {"errors": F.array().cast(schemas.STRING_ARRAY), "stored": F.lit(True)}
    )
    return stored_rows.union(rejected_table.read().withColumn("stored", F.lit(False)))


IMPORT_NORMALIZED_ROWS_SQL = f"""
    SELECT {RAW_COLUMNS}, list_filter([
        if(station_id <> '', NULL, 'station_id'),
        if(datatype <> '', NULL, 'datatype'),
        if(value IS NOT NULL, NULL, 'value'),
        if(event_time_ms IS NOT NULL, NULL, 'event_time_ms'),
        if(list_count(attributes) = len(attributes), NULL, 'attributes'),
        if(if(json_valid(source_record), json_type(source_record) = 'OBJECT', false), NULL, 'source_record'),
        if(ingestion_ts IS NOT NULL, NULL, 'ingestion_ts')
    ], lambda rule: rule IS NOT NULL) AS errors, len(errors) = 0 AS stored
    FROM precipitation_raw
"""
