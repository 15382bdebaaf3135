"""Partition the raw table by month or by station so that readers can prune partitions.

The layout is committed with the table, so subsequent loads, merges and compactions preserve it.
"""

import datetime
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.times import DAY_MS, EPOCH, on_days, within_days
from gaugelake.operators.audits import filter_by_station
from gaugelake.sources.table import Layout, Table

_EVENT_DAY = f"date_from_unix_date(int((event_time_ms - pmod(event_time_ms, {DAY_MS})) div {DAY_MS}))"
MONTH_LAYOUT = Layout(
    {"event_year": f"year({_EVENT_DAY})", "event_month": f"month({_EVENT_DAY})"}
)


def by_station(num_buckets: int = 32) -> Layout:
    """Return a layout that is hash-partitioned by station ID and sorted by it within each partition.

    Station IDs are not used as directory names: they can be too long, empty or differ only in case, and
    one directory per station would create millions of small files.
    """
    return Layout(
        {"station_bucket": f"int(pmod(xxhash64(station_id), {num_buckets}))"},
        sort_by=["station_id"],
    )


def rewrite_with_layout(df: DataFrame, table: Table, layout: Layout) -> None:
    """Overwrite ``table`` with ``df`` using a new layout. ``df`` may be read from the same table."""
    base = table.current()
    table.commit(base, "replace", table.stage(df, layout).paths, layout.marks)


def read_with_partition_columns(table: Table) -> DataFrame:
    """Read the table and add its layout's partition columns."""
    version = table.current()
    return table.read(version).withColumns(version.layout.columns)


def read_days(
    table: Table, start_date: datetime.date, end_date: datetime.date
) -> DataFrame:
    """Read rows in an inclusive UTC date range. With the month layout, other months are pruned before file listing."""
    days = (
        start_date + datetime.timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    )
    return _read_months(table, set(days)).filter(
        within_days("event_time_ms", start_date, end_date)
    )


def read_epoch_days(table: Table, days: Collection[int]) -> DataFrame:
    """Read rows for the given epoch days, with the same partition pruning as ``read_days``."""
    return _read_months(
        table, {EPOCH + datetime.timedelta(day) for day in days}
    ).filter(on_days("event_time_ms", days))


def read_station(table: Table, station_id: str) -> DataFrame:
    """Read one station's rows, scanning only its partition. Requires the station layout."""
    station_df = table.spark.range(1).withColumn("station_id", F.lit(station_id))
    bucket = station_df.select(
        table.current().layout.columns["station_bucket"]
    ).first()[0]
    return filter_by_station(
        table.read_partitions(["station_bucket"], {(bucket,)}), station_id
    )


def _read_months(table: Table, days: set[datetime.date]) -> DataFrame:
    return table.read_partitions(
        list(MONTH_LAYOUT.partitions), {(day.year, day.month) for day in days}
    )
