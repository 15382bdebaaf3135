"""Normalization, validation and profiling of landed source records."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake import schemas
from gaugelake.operators import records
from gaugelake.operators.audits import top_stations_by_missing_rate
from gaugelake.operators.metrics import observation_counts
from gaugelake.plans.ingest import store_records
from gaugelake.queries.common import (
    DATASET,
    FIRST_DAY,
    LAST_DAY,
    ScratchLake,
    read_landed_records,
)
from gaugelake.queries.common_sql import (
    METRIC_AGGREGATES,
    VALIDATED_RECORDS_CTE,
    RAW_COLUMNS,
)


def normalize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize every source record to the raw table schema, setting absent or invalid fields to null."""
    return records.normalize(read_landed_records(spark, data_dir)).select(
        *schemas.RAW_WITH_RECORD_ID.names
    )


NORMALIZE_RECORDS_SQL = (
    f"WITH {VALIDATED_RECORDS_CTE} SELECT record_id, {RAW_COLUMNS} FROM validated"
)


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and rejected records to separate tables, then read back each record's validation result."""
    lake = ScratchLake(spark)
    valid_table = lake.table("valid_records", schemas.RAW_WITH_RECORD_ID)
    store_records(
        records.normalize_and_validate(read_landed_records(spark, data_dir)),
        valid_table,
        lake.quarantine,
    )
    valid_records = valid_table.read().select(
        "record_id", F.array().cast(schemas.STRING_ARRAY).alias("errors")
    )
    results = valid_records.union(lake.quarantine.read().select("record_id", "errors"))
    return results.select(
        "record_id", (F.size("errors") == 0).alias("is_valid"), "errors"
    )


VALIDATE_RECORDS_SQL = f"WITH {VALIDATED_RECORDS_CTE} SELECT record_id, len(errors) = 0 AS is_valid, errors FROM validated"


def date_range_select(
    spark: SparkSession,
    data_dir: str,
    dataset_id: str = DATASET,
    start_date: datetime.date = FIRST_DAY,
    end_date: datetime.date = LAST_DAY,
) -> DataFrame:
    """Return a dataset's landed records within an inclusive UTC date range."""
    normalized = records.normalize(read_landed_records(spark, data_dir))
    selected = records.select_date_range(normalized, dataset_id, start_date, end_date)
    return selected.select("record_id", "event_time_ms", "payload")


DATE_RANGE_SELECT_SQL = f"""
    WITH {VALIDATED_RECORDS_CTE}
    SELECT record_id, event_time_ms, payload FROM validated
    WHERE dataset_id = '{DATASET}' AND epoch_ms(event_time_ms)::DATE BETWEEN '{FIRST_DAY}' AND '{LAST_DAY}'
"""


def load_quality_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load's record counts, validation failure rate and failure counts by rule."""
    return records.summarize_load_quality(
        records.normalize_and_validate(read_landed_records(spark, data_dir))
    )


LOAD_QUALITY_STATS_SQL = f"""
    WITH {VALIDATED_RECORDS_CTE}
    SELECT ingestion_ts, count(*) AS record_count, count(*) FILTER (len(errors) = 0) AS valid_count,
        record_count - valid_count AS rejected_count, 100 * rejected_count / record_count AS failure_pct,
        count(*) FILTER ('record' IN errors) AS bad_record,
        count(*) FILTER ('station' IN errors) AS bad_station,
        count(*) FILTER ('datatype' IN errors) AS bad_datatype,
        count(*) FILTER ('value' IN errors) AS bad_value,
        count(*) FILTER ('date' IN errors) AS bad_date,
        count(*) FILTER ('attributes' IN errors) AS bad_attributes
    FROM validated GROUP BY 1
"""


def source_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys and JSON types observed in the source, and when each was first and last seen."""
    return records.profile_schema_drift(read_landed_records(spark, data_dir))


SOURCE_SCHEMA_DRIFT_SQL = """
    WITH members AS (
        SELECT ingestion_ts, m.key AS field_name, arg_max(m.type, m.id) AS kind
        FROM (SELECT *, if(json_valid(payload), payload, NULL) AS document FROM source_records), json_each(document) m
        WHERE json_type(document) = 'OBJECT'
        GROUP BY record_id, ingestion_ts, m.key
    )
    SELECT field_name,
        CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
        count(*) AS record_count, min(ingestion_ts) AS first_ingestion_ts, max(ingestion_ts) AS last_ingestion_ts,
        field_name IN ('station', 'datatype', 'value', 'date', 'attributes') AS is_known
    FROM members GROUP BY 1, 2
"""


def worst_stations_from_source(
    spark: SparkSession, data_dir: str, limit: int = 50
) -> DataFrame:
    """Return the stations with the highest missing rates, computed directly from landed JSON."""
    valid_records = records.get_valid_records(read_landed_records(spark, data_dir))
    return top_stations_by_missing_rate(
        valid_records.groupBy("station_id").agg(*observation_counts()), limit
    )


WORST_STATIONS_FROM_SOURCE_SQL = f"""
    WITH {VALIDATED_RECORDS_CTE}
    SELECT (row_number() OVER (ORDER BY missing_percentage DESC, station_id))::INTEGER AS rank_no,
        station_id, missing_percentage, total_observations, missing_observations
    FROM (SELECT station_id, {METRIC_AGGREGATES} FROM valid GROUP BY 1)
    QUALIFY rank_no <= 50
"""
