"""Job bookmarks for tracking incremental processing.

A bookmark is the highest ``ingestion_ts`` that a job has fully processed. It tracks processing time, not
event time, so late-arriving readings are treated as new data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake import schemas
from gaugelake.functions.numbers import or_zero
from gaugelake.functions.times import DAY_MS
from gaugelake.operators.relational import filter_not_null
from gaugelake.operators.sequences import add_running_totals, slice_by_width
from gaugelake.sources.literals import create_literal_df
from gaugelake.sources.scratch import ScratchTable

METRICS_JOB = "station_missing_metrics"
DAILY_TOTALS_JOB = "daily_totals"

_BOOKMARK_COLUMN = "last_processed_ingestion_ts"


def get_job_bookmark(bookmarks: DataFrame, job_name: str) -> DataFrame:
    """Return one row with the job's ``bookmark``, defaulting to 0. The table is tiny, so one task reads it."""
    return (
        bookmarks.filter(F.col("job_name") == job_name)
        .coalesce(1)
        .agg(or_zero(F.max(_BOOKMARK_COLUMN)).alias("bookmark"))
    )


def get_high_water_mark(raw: DataFrame) -> DataFrame:
    """Return one row with the maximum ``ingestion_ts`` as ``high_water_mark``, defaulting to 0."""
    return raw.agg(or_zero(F.max("ingestion_ts")).alias("high_water_mark"))


def next_ingestion_ts(raw: DataFrame, now_ms: int) -> DataFrame:
    """Return one row with the next load's ``ingestion_ts``, strictly increasing even if the clock moves backward."""
    next_ts = F.max("ingestion_ts") + 1
    return raw.filter(F.col("ingestion_ts") >= now_ms).agg(
        F.coalesce(next_ts, F.lit(now_ms)).alias("ingestion_ts")
    )


def get_current_bookmarks(bookmarks: DataFrame) -> DataFrame:
    """Return each job's current bookmark and the latest ``updated_ts`` recorded for that bookmark."""
    latest = F.max(
        F.when(F.isnotnull(_BOOKMARK_COLUMN), F.struct(_BOOKMARK_COLUMN, "updated_ts"))
    )
    return (
        filter_not_null(bookmarks, "job_name")
        .groupBy("job_name")
        .agg(
            or_zero(latest[_BOOKMARK_COLUMN]).alias(_BOOKMARK_COLUMN),
            latest["updated_ts"].alias("updated_ts"),
        )
    )


def get_job_backlog(
    bookmarks: DataFrame, raw: DataFrame, expected_job: str = METRICS_JOB
) -> DataFrame:
    """Return each job's bookmark and pending row and load counts. ``expected_job`` is always included.

    Uses running totals over a combined timeline of bookmarks and loads to avoid a cross join.
    """
    loads = ScratchTable(
        filter_not_null(raw, "ingestion_ts")
        .groupBy("ingestion_ts")
        .agg(F.count("*").alias("rows")),
        "loads",
        rows=or_zero(F.sum("rows")),
        loads=F.count("*"),
        greatest=or_zero(F.max("ingestion_ts")),
    )
    load_stats = {
        name: F.lit(value).cast("long") for name, value in loads.measures.items()
    }
    default_bookmark = create_literal_df(
        raw.sparkSession, [(expected_job, None, None)], schemas.BOOKMARKS
    )
    jobs = get_current_bookmarks(bookmarks.unionByName(default_bookmark))
    timeline = jobs.select(
        "job_name", F.col(_BOOKMARK_COLUMN).alias("ingestion_ts")
    ).unionByName(loads.rows.withColumn("loads", F.lit(1)), allowMissingColumns=True)
    running_totals = add_running_totals(
        slice_by_width(timeline, "ingestion_ts", DAY_MS),
        [],
        ["ingestion_ts"],
        rows_done="rows",
        loads_done="loads",
    )
    return filter_not_null(running_totals, "job_name").select(
        "job_name",
        F.col("ingestion_ts").alias("bookmark"),
        load_stats["greatest"].alias("high_water_mark"),
        (load_stats["rows"] - F.col("rows_done")).alias("pending_rows"),
        (load_stats["loads"] - F.col("loads_done")).alias("pending_loads"),
        (load_stats["greatest"] > F.col("ingestion_ts")).alias("should_run"),
    )
