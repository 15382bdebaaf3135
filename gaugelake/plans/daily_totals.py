"""Incrementally update daily precipitation totals per gauge, using a dedicated bookmark."""

from pyspark.sql import functions as F

from gaugelake import schemas
from gaugelake.functions.times import utc_day
from gaugelake.operators.bookmarks import DAILY_TOTALS_JOB
from gaugelake.operators.metrics import ingested_between
from gaugelake.operators.readings import daily_totals
from gaugelake.operators.relational import prefilter_by_keys, filter_not_null
from gaugelake.plans.bookmarks import Bookmark, get_high_water_mark
from gaugelake.plans.layout import read_epoch_days
from gaugelake.plans.rewrite import replace_rows
from gaugelake.schemas import DATE, GAUGE_KEY, LONG, READING_KEY, STRING
from gaugelake.sources.lake import Lake
from gaugelake.sources.scratch import ScratchTable
from gaugelake.sources.table import Table

DAILY_TOTALS = schemas.build_schema(
    station_id=STRING,
    datatype=STRING,
    event_day=DATE,
    readings=LONG,
    missing_readings=LONG,
    total_amount=LONG,
    max_amount=LONG,
    last_ingestion_ts=LONG,
)


def update_daily_totals(
    lake: Lake, daily: Table, run_ms: int, job_name: str = DAILY_TOTALS_JOB
) -> int:
    """Recompute the days affected by new rows, advance the bookmark and return its previous value.

    If the daily table does not exist, it is first backfilled up to the bookmark. A correction can lower a total,
    so affected days are fully recomputed rather than incremented. The recomputation is idempotent.
    """
    raw_df = lake.raw.read()
    bookmark = Bookmark(lake.bookmarks, job_name)
    start_ts = bookmark.stamp
    if daily.current().version_no == 0:
        daily.replace(
            daily_totals(
                raw_df.filter(F.isnull("ingestion_ts") | ~ingested_between(start_ts))
            )
        )
    end_ts = get_high_water_mark(raw_df, start_ts)
    if end_ts == start_ts:
        return start_ts

    new_df = filter_not_null(
        raw_df.filter(ingested_between(start_ts, end_ts)), *READING_KEY
    )
    keys_df = new_df.select(
        *GAUGE_KEY, utc_day("event_time_ms").alias("event_day")
    ).distinct()
    with ScratchTable(
        keys_df,
        "touched-days",
        keys=F.count("*"),
        days=F.collect_set(F.unix_date("event_day")),
    ) as affected:
        readings_df = read_epoch_days(lake.raw, affected.measures["days"]).withColumn(
            "event_day", utc_day("event_time_ms")
        )
        totals_df = daily_totals(
            prefilter_by_keys(readings_df, affected.rows, affected.measures["keys"]),
            affected.rows,
        )
        replace_rows(
            daily, totals_df, affected.rows, key_count=affected.measures["keys"]
        )
    bookmark.advance(end_ts, run_ms)
    return start_ts
