"""Data quality reports on patterns in missing readings."""

from pyspark.sql import DataFrame, SparkSession

from gaugelake.functions.times import DAY_MS
from gaugelake.operators import estimates, quality
from gaugelake.queries.common import AS_OF_MS, raw_rows
from gaugelake.queries.common_sql import (
    METRIC_AGGREGATES,
    EVENT_DAY,
    EVENT_MONTH,
    KEYED_ROWS_CTE,
    MISSING_COUNT_EXPR,
)


def missing_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the missing rate by station, datatype and month, with all subtotals."""
    return quality.missing_cube(raw_rows(spark, data_dir))


MISSING_ROLLUP_SQL = f"""
    WITH {KEYED_ROWS_CTE}
    SELECT station_id, datatype, {EVENT_MONTH} AS event_month, {METRIC_AGGREGATES}
    FROM keyed GROUP BY CUBE (station_id, datatype, event_month) HAVING count(*) > 0
"""


def rolling_missing_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's rolling 7-day missing rate alongside the rate for the preceding 7 days."""
    return quality.weekly_missing_rate(raw_rows(spark, data_dir))


ROLLING_MISSING_RATE_SQL = f"""
    SELECT station_id, {EVENT_DAY} AS event_day, count(*) AS day_total, {MISSING_COUNT_EXPR} AS day_missing,
        (sum(day_total) OVER week)::BIGINT AS week_total, (sum(day_missing) OVER week)::BIGINT AS week_missing,
        100 * week_missing / week_total AS week_percentage,
        100 * sum(day_missing) OVER earlier / sum(day_total) OVER earlier AS previous_week_percentage
    FROM precipitation_raw WHERE station_id IS NOT NULL AND event_time_ms IS NOT NULL GROUP BY 1, 2
    WINDOW week AS (PARTITION BY station_id ORDER BY event_day RANGE INTERVAL 6 DAY PRECEDING),
        earlier AS (
            PARTITION BY station_id ORDER BY event_day
            RANGE BETWEEN INTERVAL 13 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING
        )
"""


def station_coverage(
    spark: SparkSession, data_dir: str, now_ms: int = AS_OF_MS, silent_days: int = 14
) -> DataFrame:
    """Return each station's days reported, its longest gap, and whether it has stopped reporting."""
    return quality.coverage(raw_rows(spark, data_dir), now_ms - silent_days * DAY_MS)


STATION_COVERAGE_SQL = f"""
    WITH times AS (
        SELECT station_id, event_time_ms, max(ingestion_ts) AS stamp,
            lag(event_time_ms) OVER (PARTITION BY station_id ORDER BY event_time_ms) AS previous
        FROM precipitation_raw WHERE station_id IS NOT NULL AND event_time_ms IS NOT NULL GROUP BY 1, 2
    )
    SELECT station_id, min(event_time_ms) AS first_event_ms, max(event_time_ms) AS last_event_ms,
        count(DISTINCT {EVENT_DAY}) AS days_reported, max(event_time_ms - previous) AS longest_gap_ms,
        first(previous ORDER BY event_time_ms - previous DESC, previous) AS gap_start_ms,
        max(stamp) AS last_ingestion_ts, coalesce(max(stamp) < 1269216000000, true) AS is_silent
    FROM times GROUP BY 1
"""


def attribute_flag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occurrence count, station count and missing rate for each attribute flag."""
    return quality.flag_profile(raw_rows(spark, data_dir))


ATTRIBUTE_FLAG_PROFILE_SQL = f"""
    SELECT flag, sum(len(list_filter(attributes, lambda other: other = flag)))::BIGINT AS occurrences,
        count(*) AS row_count, count(DISTINCT station_id) AS stations, {MISSING_COUNT_EXPR} AS missing_count,
        100 * missing_count / count(*) AS missing_percentage
    FROM (SELECT *, unnest(list_distinct(attributes)) AS flag FROM precipitation_raw)
    WHERE flag IS NOT NULL GROUP BY 1
"""


def load_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each load with the previous 28 and flag anomalous row counts and missing rates."""
    return quality.detect_anomalous_loads(raw_rows(spark, data_dir))


LOAD_ANOMALIES_SQL = f"""
    WITH loads AS (
        SELECT ingestion_ts, count(*) AS n, {MISSING_COUNT_EXPR} AS k,
            count(*) OVER earlier AS loads, sum(n) OVER earlier AS base_n, sum(k) OVER earlier AS base_k
        FROM precipitation_raw WHERE ingestion_ts IS NOT NULL GROUP BY 1
        WINDOW earlier AS (ORDER BY ingestion_ts ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
    )
    SELECT ingestion_ts, n AS row_count, 100 * k / n AS missing_percentage, base_n / loads AS baseline_rows,
        100 * base_k / base_n AS baseline_percentage, coalesce(k * base_n > 2 * base_k * n, false) AS missing_alert,
        coalesce(n * loads > 2 * base_n OR 2 * n * loads < base_n, false) AS size_alert
    FROM loads
"""


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ingestion lag by event day."""
    return quality.arrival_lags(raw_rows(spark, data_dir))


LATE_ARRIVALS_SQL = f"""
    WITH {KEYED_ROWS_CTE},
    lags AS (
        SELECT station_id, {EVENT_DAY} AS event_day, min(ingestion_ts) - event_time_ms AS lag_ms
        FROM keyed WHERE ingestion_ts IS NOT NULL GROUP BY station_id, datatype, event_time_ms
    )
    SELECT event_day, count(*) AS readings, count(*) FILTER (lag_ms < 0) AS early_readings,
        count(*) FILTER (lag_ms > 86400000) AS late_readings,
        count(DISTINCT station_id) FILTER (lag_ms > 86400000) AS late_stations,
        list(lag_ms ORDER BY lag_ms)[(count(*) + 1) // 2] AS median_lag_ms,
        list(lag_ms ORDER BY lag_ms)[(95 * count(*) + 99) // 100] AS p95_lag_ms, max(lag_ms) AS max_lag_ms
    FROM lags GROUP BY 1
"""


def heavy_missing_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stations that account for at least 0.1% of all missing readings."""
    return quality.find_missing_heavy_hitters(raw_rows(spark, data_dir))


HEAVY_MISSING_STATIONS_SQL = """
    SELECT station_id, count(*) AS estimated_missing, (sum(count(*)) OVER ())::BIGINT AS all_missing
    FROM precipitation_raw WHERE station_id IS NOT NULL AND value = 99999 GROUP BY 1
    QUALIFY 1000 * estimated_missing >= all_missing
"""


def approx_active_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of stations with a non-missing reading per day and over the trailing week."""
    return estimates.estimate_active_stations(raw_rows(spark, data_dir))


def approx_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's duplicate rate to show where a deduplicating rewrite is worthwhile."""
    return estimates.estimate_duplicate_readings(raw_rows(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of positive precipitation amounts per datatype and month."""
    return estimates.amount_quantiles(raw_rows(spark, data_dir))


APPROX_VALUE_QUANTILES_SQL = f"""
    SELECT datatype, {EVENT_MONTH} AS event_month, count(*) AS value_count,
        list(value ORDER BY value)[(count(*) + 1) // 2] AS p50,
        list(value ORDER BY value)[(9 * count(*) + 9) // 10] AS p90,
        list(value ORDER BY value)[(99 * count(*) + 99) // 100] AS p99
    FROM precipitation_raw WHERE datatype IS NOT NULL AND event_time_ms IS NOT NULL AND value > 0 AND value <> 99999
    GROUP BY 1, 2
"""
