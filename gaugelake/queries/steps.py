"""Individual job steps and data quality checks, exposed as queries for inspecting intermediate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake import schemas
from gaugelake.functions import times
from gaugelake.functions.numbers import or_zero, percentage
from gaugelake.functions.readings import flag_count, is_missing
from gaugelake.operators import audits, bookmarks, metrics, records, relational
from gaugelake.plans.ingest import store_records
from gaugelake.queries.audits import AUDIT_INGESTION_SQL, AUDIT_METRICS_SQL
from gaugelake.queries.common import (
    AS_OF_MS,
    clone_lake,
    read_landed_records,
    raw_rows,
    create_scratch_table,
    read_stored_metrics,
)
from gaugelake.queries.common_sql import (
    VALIDATED_RECORDS_CTE,
    MISSING_COUNT_EXPR,
    bookmark_sql,
)
from gaugelake.queries.metrics import (
    INCREMENTAL_STATION_METRICS_SQL,
    STAGE_INCREMENT_SQL,
)
from gaugelake.sources.parquet import read_table


def _select_normalized_column(
    spark: SparkSession, data_dir: str, column: str
) -> DataFrame:
    return records.normalize(read_landed_records(spark, data_dir)).select(
        "record_id", column
    )


def _read_bookmark(spark: SparkSession, data_dir: str) -> int:
    return bookmarks.get_job_bookmark(
        read_table(spark, data_dir, "job_watermarks"), bookmarks.METRICS_JOB
    ).first()[0]


def split_to_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each source record's comma-separated flags into an array."""
    return _select_normalized_column(spark, data_dir, "attributes")


def iso_to_epoch_ms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each source record's date to epoch milliseconds."""
    return _select_normalized_column(spark, data_dir, "event_time_ms")


def coerce_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce each source record's value to a 64-bit integer."""
    return _select_normalized_column(spark, data_dir, "value")


def preserve_source_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source record's JSON as it would be stored in the raw table."""
    return _select_normalized_column(spark, data_dir, "source_record")


SPLIT_TO_ARRAY_SQL = (
    f"WITH {VALIDATED_RECORDS_CTE} SELECT record_id, attributes FROM validated"
)
ISO_TO_EPOCH_MS_SQL = (
    f"WITH {VALIDATED_RECORDS_CTE} SELECT record_id, event_time_ms FROM validated"
)
COERCE_INTEGER_SQL = (
    f"WITH {VALIDATED_RECORDS_CTE} SELECT record_id, value FROM validated"
)
PRESERVE_SOURCE_JSON_SQL = (
    f"WITH {VALIDATED_RECORDS_CTE} SELECT record_id, source_record FROM validated"
)


def stamp_processing_time(
    spark: SparkSession, data_dir: str, now_ms: int = AS_OF_MS
) -> DataFrame:
    """Return the ingestion timestamp each landed record would get if all were loaded at ``now_ms``."""
    ingestion_ts = bookmarks.next_ingestion_ts(
        raw_rows(spark, data_dir), now_ms
    ).scalar()
    return read_table(spark, data_dir, "source_records").select(
        "record_id", ingestion_ts.alias("ingestion_ts")
    )


STAMP_PROCESSING_TIME_SQL = f"""
    SELECT record_id, (SELECT greatest({AS_OF_MS}, max(ingestion_ts) + 1) FROM precipitation_raw) AS ingestion_ts
    FROM source_records
"""


def split_valid_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid and invalid landed records in each dataset."""
    by_dataset = records.normalize_and_validate(
        read_landed_records(spark, data_dir)
    ).groupBy("dataset_id")
    return by_dataset.agg(
        F.count_if("is_valid").alias("kept"),
        F.count_if(~F.col("is_valid")).alias("rejected"),
    )


SPLIT_VALID_INVALID_SQL = f"""
    WITH {VALIDATED_RECORDS_CTE}
    SELECT dataset_id, count(*) FILTER (len(errors) = 0) AS kept, count(*) FILTER (len(errors) > 0) AS rejected
    FROM validated GROUP BY 1
"""


def append_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the valid landed records to a clone of the raw table and return the row count per load."""
    lake = clone_lake(spark, data_dir, "raw")
    store_records(
        records.normalize_and_validate(read_landed_records(spark, data_dir)),
        lake.raw,
        lake.quarantine,
    )
    return lake.raw.read().groupBy("ingestion_ts").agg(F.count("*").alias("row_count"))


APPEND_SINK_SQL = f"""
    WITH {VALIDATED_RECORDS_CTE}
    SELECT ingestion_ts, count(*) AS row_count FROM (FROM precipitation_raw UNION ALL BY NAME FROM valid) GROUP BY 1
"""


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum ingestion timestamp in the raw table, or 0 if there is none."""
    return bookmarks.get_high_water_mark(raw_rows(spark, data_dir))


def no_new_data_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the raw table has rows newer than the metrics job's bookmark."""
    bookmark = F.lit(_read_bookmark(spark, data_dir)).cast("long")
    guard_columns = {
        "bookmark": bookmark,
        "should_run": F.col("high_water_mark") > bookmark,
    }
    return high_water_mark(spark, data_dir).withColumns(guard_columns)


HIGH_WATER_MARK_SQL = (
    "SELECT coalesce(max(ingestion_ts), 0) AS high_water_mark FROM precipitation_raw"
)
NO_NEW_DATA_GUARD_SQL = f"""
    SELECT *, high_water_mark > bookmark AS should_run
    FROM (SELECT *, {bookmark_sql()} AS bookmark FROM ({HIGH_WATER_MARK_SQL}))
"""


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the three raw table columns used by the metrics job."""
    return raw_rows(spark, data_dir).select("station_id", "value", "ingestion_ts")


def increment_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows ingested after the metrics job's bookmark."""
    return table_scan(spark, data_dir).filter(
        metrics.ingested_between(after=_read_bookmark(spark, data_dir))
    )


def sentinel_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each raw row with 1 if it holds the missing-value sentinel, otherwise 0."""
    return table_scan(spark, data_dir).withColumn(
        "is_missing", is_missing().cast("int")
    )


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and missing readings per station over the full raw table."""
    return metrics.missing_counts(raw_rows(spark, data_dir))


TABLE_SCAN_SQL = "SELECT station_id, value, ingestion_ts FROM precipitation_raw"
INCREMENT_FILTER_SQL = f"{TABLE_SCAN_SQL} WHERE ingestion_ts > {bookmark_sql()}"
SENTINEL_FLAG_SQL = (
    f"SELECT *, if(value = 99999, 1, 0) AS is_missing FROM ({TABLE_SCAN_SQL})"
)
MISSING_COUNTS_SQL = f"""
    SELECT station_id, count(*) AS total_new, {MISSING_COUNT_EXPR} AS missing_new
    FROM precipitation_raw WHERE station_id IS NOT NULL GROUP BY 1
"""


def additive_merge(
    spark: SparkSession, data_dir: str, run_ms: int = AS_OF_MS
) -> DataFrame:
    """Add the increment to the stored metrics and return only the affected stations' rows."""
    increment_df = metrics.missing_counts(increment_filter(spark, data_dir))
    return metrics.add_increment(
        read_stored_metrics(spark, data_dir), increment_df, run_ms, stations="touched"
    )


def delete_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored metrics, excluding stations present in the increment."""
    increment_df = metrics.missing_counts(increment_filter(spark, data_dir))
    return relational.delete_by_keys(
        read_stored_metrics(spark, data_dir), increment_df, ["station_id"]
    )


def upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored metrics with the affected stations' updated rows upserted."""
    return relational.upsert_by_key(
        read_stored_metrics(spark, data_dir),
        additive_merge(spark, data_dir),
        ["station_id"],
    )


def materialize_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the affected stations' updated rows to a scratch table and read them back."""
    table = create_scratch_table(spark, "updated-metrics", schemas.METRICS)
    table.replace(additive_merge(spark, data_dir))
    return table.read()


ADDITIVE_MERGE_SQL = f"FROM ({INCREMENTAL_STATION_METRICS_SQL}) SEMI JOIN ({STAGE_INCREMENT_SQL}) USING (station_id)"
DELETE_BY_KEYS_SQL = (
    f"FROM station_missing_metrics ANTI JOIN ({STAGE_INCREMENT_SQL}) USING (station_id)"
)
UPSERT_BY_KEY_SQL = f"({DELETE_BY_KEYS_SQL}) UNION ALL ({ADDITIVE_MERGE_SQL})"
MATERIALIZE_QUERY_SQL = ADDITIVE_MERGE_SQL


def null_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored counters with nulls defaulted to 0, as they are before an update."""
    counters = [
        or_zero(name).alias(name)
        for name in ("total_observations", "missing_observations")
    ]
    return read_stored_metrics(spark, data_dir).select("station_id", *counters)


def safe_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored percentage alongside the value recomputed from the stored counters."""
    recomputed = percentage("missing_observations", "total_observations").alias(
        "recomputed_percentage"
    )
    return read_stored_metrics(spark, data_dir).select(
        "station_id", "missing_percentage", recomputed
    )


NULL_DEFAULT_SQL = "SELECT station_id, coalesce(COLUMNS('_observations'), 0) FROM station_missing_metrics"
SAFE_PERCENTAGE_SQL = """
    SELECT station_id, missing_percentage,
        if(total_observations = 0, 0, 100 * missing_observations / total_observations) AS recomputed_percentage
    FROM station_missing_metrics
"""


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the raw table."""
    return raw_rows(spark, data_dir).agg(F.count("*").alias("row_count"))


def required_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows missing each required field."""
    return raw_rows(spark, data_dir).agg(*audits.required_field_checks())


def event_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum event time."""
    return raw_rows(spark, data_dir).agg(*audits.time_range_checks())


def sentinel_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of missing readings in the full raw table."""
    missing_count, missing_pct = audits.missing_rate_checks()
    return raw_rows(spark, data_dir).agg(
        missing_count, F.count("*").alias("total_count"), missing_pct
    )


def percentage_bounds_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored percentages outside the range 0 to 100."""
    return read_stored_metrics(spark, data_dir).agg(audits.bounds_check())


def counter_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stations whose missing observations exceed their total observations."""
    return read_stored_metrics(spark, data_dir).agg(audits.counter_check())


ROW_COUNT_SQL = f"SELECT row_count FROM ({AUDIT_INGESTION_SQL})"
REQUIRED_FIELD_PROFILE_SQL = f"""
    SELECT missing_station, missing_datatype, missing_event_time, missing_ingestion_ts FROM ({AUDIT_INGESTION_SQL})
"""
EVENT_TIME_RANGE_SQL = (
    f"SELECT min_event_time, max_event_time FROM ({AUDIT_INGESTION_SQL})"
)
SENTINEL_DISTRIBUTION_SQL = f"SELECT missing_count, row_count AS total_count, missing_pct FROM ({AUDIT_INGESTION_SQL})"
PERCENTAGE_BOUNDS_CHECK_SQL = f"SELECT out_of_bounds FROM ({AUDIT_METRICS_SQL})"
COUNTER_CONSISTENCY_CHECK_SQL = f"SELECT invalid_rows FROM ({AUDIT_METRICS_SQL})"


def epoch_ms_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each raw row's event time to a UTC timestamp truncated to seconds."""
    event_time = times.epoch_ms_to_timestamp("event_time_ms").alias("event_time")
    return raw_rows(spark, data_dir).select(*schemas.READING_KEY, event_time)


def array_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows by number of flags."""
    return (
        raw_rows(spark, data_dir)
        .groupBy(flag_count().alias("attr_len"))
        .agg(F.count("*").alias("row_count"))
    )


EPOCH_MS_TO_TIMESTAMP_SQL = """
    SELECT station_id, datatype, event_time_ms, epoch_ms(event_time_ms - event_time_ms % 1000) AS event_time
    FROM precipitation_raw
"""
ARRAY_LENGTH_SQL = "SELECT len(attributes) AS attr_len, count(*) AS row_count FROM precipitation_raw GROUP BY 1"
