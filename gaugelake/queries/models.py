"""Reports that fit a model to the raw table."""

import logging

from pyspark.sql import DataFrame, SparkSession

from gaugelake.models.missingness import forecast_missing
from gaugelake.models.paired_gauges import impute_from_pair
from gaugelake.models.reliability import cluster_stations, compute_failure_rates
from gaugelake.models.shrinkage import shrink_rates
from gaugelake.operators.readings import get_current_readings
from gaugelake.queries.common import raw_rows
from gaugelake.queries.common_sql import CURRENT_READINGS_CTE

log = logging.getLogger(__name__)


def predict_missing_readings(
    spark: SparkSession, data_dir: str, cutoff_ms: int = 1267401600000
) -> DataFrame:
    """Train on readings before the cutoff (1 March 2010 by default) and predict missingness for later readings."""
    forecast = forecast_missing(
        get_current_readings(raw_rows(spark, data_dir)), cutoff_ms
    )
    log.info(
        "Mean squared error after the cut: %s; of the baseline: %s",
        forecast.error,
        forecast.baseline_error,
    )
    return forecast.scores


def cluster_station_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by their rates of missing, zero and late readings."""
    return cluster_stations(compute_failure_rates(raw_rows(spark, data_dir)))


def shrunk_missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink each station's missing rate toward the network rate, more strongly for smaller samples."""
    return shrink_rates(raw_rows(spark, data_dir))


def impute_from_paired_gauge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing rain gauge readings from the co-located weighing gauge."""
    return impute_from_pair(raw_rows(spark, data_dir))


IMPUTE_FROM_PAIRED_GAUGE_SQL = f"""
    WITH {CURRENT_READINGS_CTE},
    pairs AS (
        SELECT station_id, event_time_ms, w.value AS x, r.value AS y
        FROM readings w JOIN readings r USING (station_id, event_time_ms)
        WHERE w.datatype = 'WEIGH15' AND r.datatype = 'RAIN15' AND w.value BETWEEN 0 AND 99998
    ),
    lines AS (
        SELECT station_id, count(*) AS training_pairs, sum(x * y) / sum(x * x) AS slope
        FROM pairs WHERE y BETWEEN 0 AND 99998 GROUP BY 1 HAVING count(*) >= 10 AND max(x) > 0
    )
    SELECT station_id, event_time_ms, x AS paired_value, training_pairs, slope, slope * x AS estimate
    FROM pairs JOIN lines USING (station_id) WHERE y = 99999
"""
