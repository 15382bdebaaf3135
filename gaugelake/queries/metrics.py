"""Lake initialization and the jobs that maintain station metrics and bookmarks."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake import schemas
from gaugelake.operators.bookmarks import (
    METRICS_JOB,
    get_current_bookmarks,
    get_job_backlog,
)
from gaugelake.operators.metrics import history_by_load
from gaugelake.plans import end_to_end
from gaugelake.plans.bookmarks import Bookmark, get_high_water_mark
from gaugelake.plans.run_log import run_log
from gaugelake.plans.station_metrics import StationMetricsJob
from gaugelake.queries.common import (
    AS_OF_MS,
    ScratchLake,
    read_feed_calls,
    clone_lake,
    raw_rows,
)
from gaugelake.queries.common_sql import (
    METRIC_AGGREGATES,
    LOADED_FEED_CTE,
    MISSING_COUNT_EXPR,
    merged_metrics_sql,
    bookmark_sql,
)
from gaugelake.sources.lake import Lake
from gaugelake.sources.parquet import read_table

_BOOKMARK = bookmark_sql()
_NEW_ROWS = f"(SELECT * FROM precipitation_raw WHERE station_id IS NOT NULL AND ingestion_ts > {_BOOKMARK})"
_LAKE_TABLES = ("precipitation_raw", "station_missing_metrics", "job_watermarks")


def init_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a lake, load its three tables, reinitialize it, and return catalog metadata and counts per column."""
    lake = ScratchLake(spark)
    lake.initialize()
    for name, table in zip(_LAKE_TABLES, (lake.raw, lake.metrics, lake.bookmarks)):
        table.append(read_table(spark, data_dir, name))
    lake.initialize()
    return reduce(
        DataFrame.union,
        (
            _describe_columns(name, spark.table(lake.catalog_name(name)))
            for name in _LAKE_TABLES
        ),
    )


def _describe_columns(table_name: str, df: DataFrame) -> DataFrame:
    column_stats = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("column_no"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count(field.name).alias("filled_count"),
        )
        for position, field in enumerate(df.schema, start=1)
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(
        F.lit(table_name).alias("table_name"), F.inline("columns")
    )


INIT_TABLES_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, column_name, column_no::INTEGER AS column_no,
        replace(replace(lower(column_type), 'varchar[]', 'array<string>'), 'varchar', 'string') AS data_type,
        (SELECT count(*) FROM {name}) AS row_count, filled_count
    FROM (SELECT *, row_number() OVER () AS column_no FROM (DESCRIBE {name}))
    JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM {name}) ON COLUMNS(*) INTO NAME column_name VALUE filled_count)
        USING (column_name)
    """ for name in _LAKE_TABLES)


def run_end_to_end(
    spark: SparkSession, data_dir: str, run_ms: int = AS_OF_MS
) -> DataFrame:
    """Initialize, ingest the feed, update the metrics and maintain the raw table; return the metrics."""
    lake = clone_lake(spark, data_dir, "raw", "metrics", "bookmarks", now_ms=run_ms)
    requests = read_table(spark, data_dir, "feed_requests")
    end_to_end.run_pipeline(
        lake,
        requests,
        lambda _: read_feed_calls(spark, data_dir),
        dispose=lake.home.discard_files,
    )
    return lake.metrics.read()


RUN_END_TO_END_SQL = f"""
    WITH RECURSIVE {LOADED_FEED_CTE},
    new_rows AS (
        SELECT station_id, value FROM (FROM precipitation_raw UNION ALL BY NAME FROM valid)
        WHERE ingestion_ts > {_BOOKMARK}
    )
    {merged_metrics_sql("new_rows", AS_OF_MS)}
"""


def job_run_log(
    spark: SparkSession, data_dir: str, run_ms: int = AS_OF_MS
) -> DataFrame:
    """Run each pipeline stage separately, as a scheduler would, and return the run log."""
    lake = clone_lake(spark, data_dir, "raw", "metrics", "bookmarks", now_ms=run_ms)
    requests = read_table(spark, data_dir, "feed_requests")

    def reopen_lake() -> Lake:
        return Lake(spark, lake.settings, lake.clock)

    end_to_end.run_init_stage(reopen_lake())
    end_to_end.run_ingest_stage(
        reopen_lake(), requests, lambda _: read_feed_calls(spark, data_dir)
    )
    end_to_end.run_transform_stage(reopen_lake())
    end_to_end.run_maintenance_stage(reopen_lake(), dispose=lake.home.discard_files)
    entries = run_log(lake).read().withColumn("entry_no", F.col("entry_no").cast("int"))
    return entries.withColumnRenamed("entry_no", "stage_no").drop("started_ts", "error")


# Expected counts for the "ingest", "transform" and "maintain" stages. Durations are nondeterministic and omitted.
STAGE_COUNTS_SQL = f"""
    WITH RECURSIVE {LOADED_FEED_CTE},
    all_rows AS (SELECT station_id, ingestion_ts FROM (FROM precipitation_raw UNION ALL BY NAME FROM valid))
    SELECT 'ingest', (SELECT count(*) FROM fetched), (SELECT count(*) FROM valid),
        coalesce(sum(pages_read), 0), count(*) FILTER (NOT completed)
    FROM outcomes
    UNION ALL SELECT 'transform', count(station_id), count(DISTINCT station_id), NULL, NULL
    FROM all_rows WHERE ingestion_ts > {_BOOKMARK}
    UNION ALL SELECT 'maintain', count(*), count(*), NULL, NULL FROM all_rows
"""


def incremental_station_metrics(
    spark: SparkSession, data_dir: str, run_ms: int = AS_OF_MS
) -> DataFrame:
    """Merge rows ingested since the bookmark into the stored metrics and return the updated metrics."""
    lake = clone_lake(spark, data_dir, "raw", "metrics", "bookmarks")
    StationMetricsJob(lake, run_ms).update()
    return lake.metrics.read()


INCREMENTAL_STATION_METRICS_SQL = merged_metrics_sql(_NEW_ROWS, AS_OF_MS)


def stage_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and return per-station counts since the bookmark. Staging runs twice to simulate a retry."""
    lake = clone_lake(spark, data_dir, "raw", "bookmarks")
    job = StationMetricsJob(lake, AS_OF_MS)
    staging = lake.table("metrics_increment", schemas.INCREMENT)
    job.stage(staging)
    job.stage(staging)
    return staging.read()


STAGE_INCREMENT_SQL = f"SELECT station_id, count(*) AS total_new, {MISSING_COUNT_EXPR} AS missing_new FROM {_NEW_ROWS} GROUP BY 1"


def rebuild_station_metrics(
    spark: SparkSession, data_dir: str, run_ms: int = AS_OF_MS
) -> DataFrame:
    """Rebuild the metrics and their bookmark from the full raw table and return the metrics."""
    lake = clone_lake(spark, data_dir, "raw")
    StationMetricsJob(lake, run_ms).rebuild()
    return lake.metrics.read()


REBUILD_STATION_METRICS_SQL = f"""
    SELECT station_id, {METRIC_AGGREGATES}, {AS_OF_MS} AS last_updated_ts
    FROM precipitation_raw WHERE station_id IS NOT NULL AND ingestion_ts > 0 GROUP BY 1
"""


def repair_station_metrics(
    spark: SparkSession, data_dir: str, run_ms: int = AS_OF_MS
) -> DataFrame:
    """Reconcile stored station counters with the raw rows up to the bookmark and return the repairs applied."""
    return StationMetricsJob(
        clone_lake(spark, data_dir, "raw", "metrics", "bookmarks"), run_ms
    ).repair()


REPAIR_STATION_METRICS_SQL = f"""
    WITH recount AS (
        SELECT station_id, count(*) AS n, {MISSING_COUNT_EXPR} AS k FROM precipitation_raw
        WHERE station_id IS NOT NULL AND ingestion_ts > 0 AND ingestion_ts <= {_BOOKMARK} GROUP BY 1
    )
    SELECT station_id,
        CASE WHEN m.station_id IS NULL THEN 'insert' WHEN n IS NULL THEN 'delete' ELSE 'update' END AS repair,
        total_observations AS stored_total, missing_observations AS stored_missing,
        coalesce(n, 0) AS true_total, coalesce(k, 0) AS true_missing, coalesce(100 * k / n, 0) AS true_percentage
    FROM station_missing_metrics m FULL JOIN recount USING (station_id)
    WHERE (n = total_observations AND k = missing_observations) IS NOT TRUE
"""


def rollback_loads(
    spark: SparkSession,
    data_dir: str,
    after_ts: int = 1268611200000,
    through_ts: int = 1269475200000,
    run_ms: int = AS_OF_MS,
) -> DataFrame:
    """Roll back a range of loads (15 to 24 March 2010 by default) and return the corrected metrics."""
    lake = clone_lake(spark, data_dir, "raw", "metrics", "bookmarks")
    StationMetricsJob(lake, run_ms).roll_back(after_ts, through_ts)
    return lake.metrics.read()


ROLLBACK_LOADS_SQL = f"""
    WITH withdrawn AS (
        SELECT station_id, count(*) AS n, {MISSING_COUNT_EXPR} AS k FROM precipitation_raw
        WHERE ingestion_ts > 1268611200000 AND ingestion_ts <= least(1269475200000, {_BOOKMARK}) GROUP BY 1
    ),
    lowered AS (
        SELECT station_id, coalesce(total_observations, 0) - n AS n, coalesce(missing_observations, 0) - k AS k
        FROM station_missing_metrics JOIN withdrawn USING (station_id)
    )
    SELECT * FROM station_missing_metrics ANTI JOIN withdrawn USING (station_id)
    UNION ALL
    SELECT station_id, n, k, if(n = 0, 0, 100 * k / n), {AS_OF_MS} FROM lowered
"""


def catch_up_metrics(
    spark: SparkSession, data_dir: str, run_ms: int = AS_OF_MS
) -> DataFrame:
    """Process the backlog in batches of at most a quarter of its rows and return one row per batch."""
    return StationMetricsJob(
        clone_lake(spark, data_dir, "raw", "metrics", "bookmarks"), run_ms
    ).catch_up()


CATCH_UP_METRICS_SQL = f"""
    WITH RECURSIVE pending AS {_NEW_ROWS},
    loads AS (SELECT ingestion_ts, sum(count(*)) OVER (ORDER BY ingestion_ts) AS reached FROM pending GROUP BY 1),
    runs AS (
        SELECT 0 AS run_no, NULL::BIGINT AS from_ts, {_BOOKMARK} AS to_ts, 0::HUGEINT AS done
        UNION ALL
        SELECT run_no + 1, to_ts, ingestion_ts, reached FROM (
            SELECT *, reached - done <= (SELECT (count(*) + 3) // 4 FROM pending) AS fits
            FROM runs JOIN loads ON ingestion_ts > to_ts
        )
        QUALIFY row_number() OVER (ORDER BY fits DESC, if(fits, -reached, reached)) = 1
    )
    SELECT run_no, from_ts, to_ts, count(*) AS rows_added, {MISSING_COUNT_EXPR} AS missing_added,
        count(DISTINCT station_id) AS stations_touched,
        (done + (SELECT coalesce(sum(total_observations), 0) FROM station_missing_metrics))::BIGINT AS stored_total
    FROM runs JOIN pending ON ingestion_ts > from_ts AND ingestion_ts <= to_ts
    GROUP BY run_no, from_ts, to_ts, done
"""


def metrics_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each station's cumulative metrics as of every load that included it."""
    return history_by_load(raw_rows(spark, data_dir))


METRICS_HISTORY_SQL = f"""
    SELECT station_id, ingestion_ts, count(*) AS total_new, {MISSING_COUNT_EXPR} AS missing_new,
        (sum(total_new) OVER so_far)::BIGINT AS total_observations,
        (sum(missing_new) OVER so_far)::BIGINT AS missing_observations,
        100 * missing_observations / total_observations AS missing_percentage
    FROM precipitation_raw WHERE station_id IS NOT NULL AND ingestion_ts > 0 GROUP BY 1, 2
    WINDOW so_far AS (PARTITION BY station_id ORDER BY ingestion_ts)
"""


def bookmark_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's bookmark, its raw data backlog, and whether it needs to run."""
    return get_job_backlog(
        read_table(spark, data_dir, "job_watermarks"), raw_rows(spark, data_dir)
    )


BOOKMARK_STATUS_SQL = """
    WITH jobs AS (
        SELECT job_name, coalesce(max(last_processed_ingestion_ts), 0) AS bookmark
        FROM (FROM job_watermarks UNION ALL BY NAME SELECT 'station_missing_metrics' AS job_name)
        WHERE job_name IS NOT NULL GROUP BY 1
    )
    SELECT *, high_water_mark > bookmark AS should_run FROM (
        SELECT job_name, bookmark, (SELECT coalesce(max(ingestion_ts), 0) FROM precipitation_raw) AS high_water_mark,
            count(ingestion_ts) AS pending_rows, count(DISTINCT ingestion_ts) AS pending_loads
        FROM jobs LEFT JOIN precipitation_raw ON ingestion_ts > bookmark GROUP BY 1, 2
    )
"""


def advance_bookmark(
    spark: SparkSession,
    data_dir: str,
    job_name: str = METRICS_JOB,
    run_ms: int = AS_OF_MS,
) -> DataFrame:
    """Advance a job's bookmark to the raw table's high-water mark and return all current bookmarks."""
    lake = clone_lake(spark, data_dir, "bookmarks")
    bookmark = Bookmark(lake.bookmarks, job_name)
    bookmark.advance(
        get_high_water_mark(raw_rows(spark, data_dir), bookmark.stamp), run_ms
    )
    return get_current_bookmarks(lake.bookmarks.read())


ADVANCE_BOOKMARK_SQL = f"""
    WITH marks AS (
        FROM job_watermarks
        UNION ALL
        SELECT '{METRICS_JOB}', max(ingestion_ts), {AS_OF_MS} FROM precipitation_raw
        HAVING max(ingestion_ts) > {_BOOKMARK}
    )
    SELECT job_name, bookmark AS last_processed_ingestion_ts, max(updated_ts) FILTER (stamp = bookmark) AS updated_ts
    FROM (
        SELECT job_name, updated_ts, last_processed_ingestion_ts AS stamp,
            coalesce(max(stamp) OVER (PARTITION BY job_name), 0) AS bookmark
        FROM marks WHERE job_name IS NOT NULL
    )
    GROUP BY 1, 2
"""
