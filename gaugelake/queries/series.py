"""Time series reports on each gauge's readings."""

from pyspark.sql import DataFrame, SparkSession

from gaugelake.operators import series
from gaugelake.operators.copies import copy_groups
from gaugelake.operators.readings import get_current_readings
from gaugelake.operators.spikes import clip_spikes
from gaugelake.queries.common import raw_rows
from gaugelake.queries.common_sql import CURRENT_READINGS_CTE, EVENT_DAY, KEYED_ROWS_CTE


def outage_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive missing readings, with their start, end and recovery times."""
    return series.outages(get_current_readings(raw_rows(spark, data_dir)))


OUTAGE_RUNS_SQL = f"""
    WITH {CURRENT_READINGS_CTE},
    numbered AS (
        SELECT *, count(*) FILTER (value IS DISTINCT FROM 99999) OVER gauge AS run,
            lead(event_time_ms) OVER gauge AS next_ms
        FROM readings WINDOW gauge AS (PARTITION BY station_id, datatype ORDER BY event_time_ms)
    )
    SELECT station_id, datatype, min(event_time_ms) AS start_ms, max(event_time_ms) AS end_ms, count(*) AS readings,
        arg_max_null(next_ms, event_time_ms) AS recovered_ms
    FROM numbered WHERE value = 99999 GROUP BY station_id, datatype, run
"""


def storm_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each gauge's positive readings into storms, splitting on gaps longer than six hours."""
    return series.storms(get_current_readings(raw_rows(spark, data_dir)))


STORM_EVENTS_SQL = f"""
    WITH {CURRENT_READINGS_CTE},
    wet AS (
        SELECT *, event_time_ms - lag(event_time_ms) OVER (PARTITION BY station_id, datatype ORDER BY event_time_ms)
            > 21600000 AS starts
        FROM readings WHERE value BETWEEN 1 AND 99998
    ),
    storms AS (
        SELECT station_id, datatype, min(event_time_ms) AS start_ms, max(event_time_ms) AS end_ms,
            count(*) AS wet_readings, sum(value)::BIGINT AS total_amount, max(value) AS peak_amount
        FROM (
            SELECT *, count(*) FILTER (starts) OVER (PARTITION BY station_id, datatype ORDER BY event_time_ms) AS storm
            FROM wet
        )
        GROUP BY station_id, datatype, storm
    )
    SELECT *, (
        SELECT count(*) FROM readings r
        WHERE r.station_id = s.station_id AND r.datatype = s.datatype AND value = 99999
            AND event_time_ms BETWEEN start_ms AND end_ms
    ) AS missing_readings
    FROM storms s
"""


def peak_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each gauge's peak precipitation over rolling 1-, 6- and 24-hour windows."""
    raw = raw_rows(spark, data_dir)
    return series.find_peak_windows(
        get_current_readings(raw), expected_readings=raw.count()
    )


PEAK_INTENSITY_SQL = f"WITH {CURRENT_READINGS_CTE} " + " UNION ALL ".join(f"""
    SELECT * FROM (
        SELECT station_id, datatype, {hours} AS window_hours, (sum(value) OVER moving)::BIGINT AS peak_amount,
            event_time_ms AS window_end_ms, count(*) OVER moving AS readings
        FROM readings WHERE value BETWEEN 0 AND 99998
        WINDOW moving AS (
            PARTITION BY station_id, datatype ORDER BY event_time_ms RANGE {hours * 3600000 - 1} PRECEDING
        )
    )
    QUALIFY row_number() OVER (PARTITION BY station_id, datatype ORDER BY peak_amount DESC, window_end_ms) = 1
    """ for hours in (1, 6, 24))


def fill_missing_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each missing reading, interpolated if the surrounding measurements are at most two hours apart."""
    return series.interpolate_missing(get_current_readings(raw_rows(spark, data_dir)))


FILL_MISSING_READINGS_SQL = f"""
    WITH {CURRENT_READINGS_CTE}, measured AS (SELECT * FROM readings WHERE value BETWEEN 0 AND 99998)
    SELECT m.station_id, m.datatype, m.event_time_ms, b.event_time_ms AS before_ms, a.event_time_ms AS after_ms,
        CASE WHEN after_ms - before_ms <= 7200000
            THEN b.value + (a.value - b.value) * (m.event_time_ms - before_ms) / (after_ms - before_ms) END AS estimate
    FROM (SELECT * FROM readings WHERE value = 99999) m
    ASOF LEFT JOIN measured b
        ON m.station_id = b.station_id AND m.datatype = b.datatype AND m.event_time_ms > b.event_time_ms
    ASOF LEFT JOIN measured a
        ON m.station_id = a.station_id AND m.datatype = a.datatype AND m.event_time_ms < a.event_time_ms
"""


def copied_station_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of stations that report duplicates of each other's data."""
    return copy_groups(raw_rows(spark, data_dir))


COPIED_STATION_GROUPS_SQL = f"""
    WITH RECURSIVE {KEYED_ROWS_CTE},
    traces AS (
        SELECT station_id, datatype, list_sort(list(DISTINCT [event_time_ms, value])) AS trace
        FROM keyed WHERE value BETWEEN 1 AND 99998 GROUP BY station_id, datatype, {EVENT_DAY} HAVING len(trace) >= 8
    ),
    links AS (
        SELECT DISTINCT a.station_id, b.station_id AS other FROM traces a JOIN traces b USING (datatype, trace)
        WHERE a.station_id <> b.station_id
    ),
    reach AS (FROM links UNION SELECT r.station_id, l.other FROM reach r JOIN links l ON r.other = l.station_id)
    SELECT station_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY 1
"""


def clip_value_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply iterative 4-sigma clipping per gauge and summarize the dropped and retained values."""
    return clip_spikes(raw_rows(spark, data_dir))
