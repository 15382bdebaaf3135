"""Sanity checks and spot checks on the raw and metrics tables."""

from pyspark.sql import DataFrame, SparkSession

from gaugelake.operators import audits
from gaugelake.queries.common import raw_rows, read_stored_metrics
from gaugelake.queries.common_sql import MISSING_COUNT_EXPR, validated_sql
from gaugelake.session import prepare
from gaugelake.sources.parquet import ensure_parallelism


def audit_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the raw table in one row: row count, missing required fields, event time range and missing rate."""
    return audits.ingestion_audit(raw_rows(spark, data_dir))


AUDIT_INGESTION_SQL = """
    SELECT count(*) AS row_count,
        sum((coalesce(station_id, '') = '')::INTEGER)::BIGINT AS missing_station,
        sum((coalesce(datatype, '') = '')::INTEGER)::BIGINT AS missing_datatype,
        sum((event_time_ms IS NULL)::INTEGER)::BIGINT AS missing_event_time,
        sum((ingestion_ts IS NULL)::INTEGER)::BIGINT AS missing_ingestion_ts,
        epoch_ms(min(event_time_ms) - min(event_time_ms) % 1000) AS min_event_time,
        epoch_ms(max(event_time_ms) - max(event_time_ms) % 1000) AS max_event_time,
        sum((value IS NOT DISTINCT FROM 99999)::INTEGER)::BIGINT AS missing_count,
        100 * missing_count / count(*) AS missing_pct
    FROM precipitation_raw
"""


def audit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row on the metrics: their number, percentages out of bounds, and more missing than total rows."""
    return audits.metrics_audit(read_stored_metrics(spark, data_dir))


AUDIT_METRICS_SQL = """
    SELECT count(*) AS row_count,
        count(*) FILTER (missing_percentage NOT BETWEEN 0 AND 100 AND NOT isnan(missing_percentage)) AS out_of_bounds,
        count(*) FILTER (missing_observations > total_observations) AS invalid_rows
    FROM station_missing_metrics
"""


def top_missing_stations(
    spark: SparkSession, data_dir: str, count: int = 50
) -> DataFrame:
    """Return the stations with the highest stored percentage of missing readings."""
    return audits.top_stations_by_missing_rate(
        read_stored_metrics(spark, data_dir), count
    )


TOP_MISSING_STATIONS_SQL = """
    SELECT (row_number() OVER (ORDER BY share DESC, station_id))::INTEGER AS rank_no,
        station_id, missing_percentage, total_observations, missing_observations
    FROM (SELECT *, if(isnan(missing_percentage), NULL, missing_percentage) AS share FROM station_missing_metrics)
    QUALIFY rank_no <= 50
"""


def reconcile_metrics(
    spark: SparkSession,
    data_dir: str,
    station_id: str | None = None,
    through_ts: int | None = None,
) -> DataFrame:
    """Recompute each station's counts from the raw table and return them alongside its stored counters."""
    return audits.reconcile(
        raw_rows(spark, data_dir),
        read_stored_metrics(spark, data_dir),
        station_id,
        through_ts,
    )


RECONCILE_METRICS_SQL = f"""
    SELECT station_id, count(*) AS total_raw, {MISSING_COUNT_EXPR} AS missing_raw,
        any_value(total_observations) AS total_observations, any_value(missing_observations) AS missing_observations
    FROM precipitation_raw LEFT JOIN station_missing_metrics USING (station_id)
    WHERE station_id IS NOT NULL GROUP BY 1
"""


def attribute_sample(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return up to ``count`` flagged rows with their number of flags. The scan stops at the limit."""
    return audits.flagged_rows(raw_rows(spark, data_dir)).limit(count)


def table_preview(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return up to ``count`` raw rows with all columns. The scan stops at the limit."""
    return raw_rows(spark, data_dir).limit(count)


def station_lookup(
    spark: SparkSession, data_dir: str, station_id: str = "RGN:0000001"
) -> DataFrame:
    """Return all raw rows for one station."""
    return audits.filter_by_station(raw_rows(spark, data_dir), station_id)


STATION_LOOKUP_SQL = "SELECT * FROM precipitation_raw WHERE station_id = 'RGN:0000001'"


def audit_source_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows whose column values do not match their source record."""
    return audits.find_source_mismatches(
        ensure_parallelism(raw_rows(prepare(spark), data_dir), "source_record")
    )


AUDIT_SOURCE_RECORDS_SQL = f"""
    WITH stored AS (SELECT r AS kept, source_record AS payload FROM precipitation_raw r), {validated_sql("stored")}
    SELECT kept.station_id, kept.datatype, kept.value, kept.event_time_ms, kept.ingestion_ts,
        CASE WHEN j.source_record IS NULL THEN ['source_record'] ELSE list_filter([
            CASE WHEN kept.station_id IS DISTINCT FROM j.station_id THEN 'station_id' END,
            CASE WHEN kept.datatype IS DISTINCT FROM j.datatype THEN 'datatype' END,
            CASE WHEN kept.value IS DISTINCT FROM j.value THEN 'value' END,
            CASE WHEN kept.event_time_ms IS DISTINCT FROM j.event_time_ms THEN 'event_time_ms' END,
            CASE WHEN kept.attributes IS DISTINCT FROM j.attributes THEN 'attributes' END
        ], lambda name: name IS NOT NULL) END AS differing,
        j.event_time_ms AS source_event_time_ms
    FROM validated j WHERE len(differing) > 0
"""


def station_audit_sample(
    spark: SparkSession, data_dir: str, size: int = 5, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of raw rows from each station for manual review."""
    return audits.sample_per_station(raw_rows(spark, data_dir), size, seed)
