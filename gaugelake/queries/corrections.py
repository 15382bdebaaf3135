"""Loads that handle duplicate and corrected readings, and reports on their impact."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake import schemas
from gaugelake.operators import readings
from gaugelake.plans import corrections
from gaugelake.plans.daily_totals import DAILY_TOTALS, update_daily_totals
from gaugelake.queries.common import (
    AS_OF_MS,
    DATASET,
    FIRST_DAY,
    LAST_DAY,
    clone_lake,
    read_landed_records,
    raw_rows,
    create_scratch_table,
)
from gaugelake.queries.common_sql import (
    METRIC_AGGREGATES,
    CURRENT_READINGS_CTE,
    EVENT_DAY,
    VALIDATED_RECORDS_CTE,
    KEYED_ROWS_CTE,
    MISSING_COUNT_EXPR,
    bookmark_sql,
)


def dedupe_before_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append only the landed readings that are not already in the raw table, and return them."""
    report = corrections.append_new_readings(
        read_landed_records(spark, data_dir), clone_lake(spark, data_dir, "raw").raw
    )
    return report.appended_rows.select(
        "record_id", *schemas.READING_KEY, "value", "attributes", "ingestion_ts"
    )


DEDUPE_BEFORE_APPEND_SQL = f"""
    WITH {VALIDATED_RECORDS_CTE}
    SELECT record_id, station_id, datatype, event_time_ms, value, attributes, ingestion_ts
    FROM valid ANTI JOIN precipitation_raw USING (station_id, datatype, event_time_ms)
    QUALIFY row_number() OVER (PARTITION BY station_id, datatype, event_time_ms ORDER BY ingestion_ts, record_id) = 1
"""


def merge_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed readings into the raw table, and return each change."""
    return corrections.merge_records(
        read_landed_records(spark, data_dir), clone_lake(spark, data_dir, "raw").raw
    )


MERGE_CORRECTIONS_SQL = f"""
    WITH {VALIDATED_RECORDS_CTE}, {CURRENT_READINGS_CTE},
    incoming AS (
        SELECT * FROM valid QUALIFY row_number() OVER (
            PARTITION BY station_id, datatype, event_time_ms ORDER BY ingestion_ts DESC, record_id DESC
        ) = 1
    )
    SELECT station_id, datatype, event_time_ms, if(copies IS NULL, 'insert', 'update') AS change_type,
        r.value AS old_value, i.value AS new_value, coalesce(copies, 0) AS rows_replaced, i.ingestion_ts
    FROM incoming i LEFT JOIN readings r USING (station_id, datatype, event_time_ms)
    WHERE (i.ingestion_ts > r.ingestion_ts) IS NOT FALSE AND i.value IS DISTINCT FROM r.value
"""


def reload_date_range(
    spark: SparkSession,
    data_dir: str,
    dataset_id: str = DATASET,
    start_date: datetime.date = FIRST_DAY,
    end_date: datetime.date = LAST_DAY,
) -> DataFrame:
    """Overwrite a date range with landed records for the stations they cover, and return per-station metrics."""
    raw = clone_lake(spark, data_dir, "raw").raw
    return corrections.reload_days(
        read_landed_records(spark, data_dir), raw, dataset_id, start_date, end_date
    )


_IN_RANGE = f"coalesce({EVENT_DAY} BETWEEN '{FIRST_DAY}' AND '{LAST_DAY}', false)"
RELOAD_DATE_RANGE_SQL = f"""
    WITH {VALIDATED_RECORDS_CTE},
    delivery AS (SELECT station_id, value FROM valid WHERE dataset_id = '{DATASET}' AND {_IN_RANGE}),
    afterwards AS (FROM delivery UNION ALL SELECT station_id, value FROM precipitation_raw WHERE NOT {_IN_RANGE})
    SELECT station_id, coalesce(removed, 0) AS rows_removed, rows_added, figures.* EXCLUDE station_id
    FROM (SELECT station_id, count(*) AS rows_added FROM delivery GROUP BY 1)
    JOIN (SELECT station_id, {METRIC_AGGREGATES} FROM afterwards GROUP BY 1) figures USING (station_id)
    LEFT JOIN (
        SELECT station_id, count(*) AS removed FROM precipitation_raw WHERE {_IN_RANGE} GROUP BY 1
    ) USING (station_id)
"""


def dedupe_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw table to the latest row per reading; rows with an incomplete key go to a separate table."""
    deduplicated_table = create_scratch_table(
        spark, "distinct-readings", corrections.DISTINCT_READINGS
    )
    corrections.deduplicate(
        raw_rows(spark, data_dir),
        deduplicated_table,
        create_scratch_table(spark, "keyless-rows", schemas.RAW),
    )
    return deduplicated_table.read()


DEDUPE_RAW_TABLE_SQL = f"""
    WITH {CURRENT_READINGS_CTE}
    SELECT station_id, datatype, event_time_ms, value, attributes, source_record, ingestion_ts, copies FROM readings
"""


def reading_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each time a later load changed a reading's value."""
    return readings.find_revisions(raw_rows(spark, data_dir))


READING_REVISIONS_SQL = f"""
    WITH {KEYED_ROWS_CTE}
    SELECT station_id, datatype, event_time_ms, ingestion_ts,
        lag(ingestion_ts) OVER loads AS previous_ingestion_ts, lag(max(value)) OVER loads AS old_value,
        max(value) AS new_value,
        CASE WHEN old_value = 99999 THEN 'filled' WHEN new_value = 99999 THEN 'withdrawn' ELSE 'changed' END AS revision
    FROM keyed WHERE value IS NOT NULL AND ingestion_ts IS NOT NULL GROUP BY 1, 2, 3, 4
    WINDOW loads AS (PARTITION BY station_id, datatype, event_time_ms ORDER BY ingestion_ts)
    QUALIFY old_value <> new_value
"""


def deduplicated_station_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's missing percentage before and after deduplication to show the impact of reloads."""
    return readings.compare_raw_and_deduplicated(raw_rows(spark, data_dir))


DEDUPLICATED_STATION_METRICS_SQL = f"""
    WITH {CURRENT_READINGS_CTE},
    by_row (station_id, total_rows, missing_rows, row_percentage) AS (
        SELECT station_id, {METRIC_AGGREGATES} FROM keyed GROUP BY 1
    ),
    by_reading (station_id, total_readings, missing_readings, reading_percentage) AS (
        SELECT station_id, {METRIC_AGGREGATES} FROM readings GROUP BY 1
    )
    SELECT * FROM by_row JOIN by_reading USING (station_id)
"""


def incremental_daily_totals(
    spark: SparkSession, data_dir: str, run_ms: int = AS_OF_MS
) -> DataFrame:
    """Build daily totals as of their bookmark, then update them incrementally; ``refreshed`` flags affected days."""
    lake = clone_lake(spark, data_dir, "raw", "bookmarks")
    daily_totals = lake.table("daily_totals", DAILY_TOTALS)
    bookmark_ts = update_daily_totals(lake, daily_totals, run_ms)
    is_refreshed = F.coalesce(F.col("last_ingestion_ts") > bookmark_ts, F.lit(False))
    return (
        daily_totals.read()
        .withColumn("refreshed", is_refreshed)
        .drop("last_ingestion_ts")
    )


INCREMENTAL_DAILY_TOTALS_SQL = f"""
    WITH {CURRENT_READINGS_CTE}
    SELECT station_id, datatype, {EVENT_DAY} AS event_day, count(*) AS readings, {MISSING_COUNT_EXPR} AS missing_readings,
        (sum(value) FILTER (value BETWEEN 0 AND 99998))::BIGINT AS total_amount,
        max(value) FILTER (value BETWEEN 0 AND 99998) AS max_amount,
        coalesce(max(ingestion_ts) > {bookmark_sql("daily_totals")}, false) AS refreshed
    FROM readings GROUP BY 1, 2, 3
"""
