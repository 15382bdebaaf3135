"""Running counts of missing readings.

Spark keeps the counts in its state store and emits only those updated by each micro-batch. These are written
to a change log that ``journal.latest`` reads. There is no watermark, so late rows are always counted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.numbers import floor_to
from gaugelake.functions.times import HOUR_MS
from gaugelake.operators.metrics import observation_counts
from gaugelake.operators.relational import filter_not_null
from gaugelake.schemas import DOUBLE, LONG, STRING, build_schema
from gaugelake.sources.table import BatchId, Table
from gaugelake.streaming.journal import change_log_schema, log_changes
from gaugelake.streaming.runner import StreamJob

_COUNT_FIELDS = {
    "total_observations": LONG,
    "missing_observations": LONG,
    "missing_percentage": DOUBLE,
}
STATION_COUNTS = change_log_schema(
    build_schema(station_id=STRING, **_COUNT_FIELDS, last_ingestion_ts=LONG)
)
HOURLY_COUNTS = change_log_schema(
    build_schema(hour_ms=LONG, datatype=STRING, **_COUNT_FIELDS)
)


def count_by_station(readings_df: DataFrame, table: Table) -> StreamJob:
    """Maintain the percentage of missing readings per station in a ``STATION_COUNTS`` table."""
    last_ingestion_ts = F.max("ingestion_ts").alias("last_ingestion_ts")
    counts_df = (
        filter_not_null(readings_df, "station_id")
        .groupBy("station_id")
        .agg(*observation_counts(), last_ingestion_ts)
    )
    return _upsert_changes(counts_df, table, ["station_id"])


def count_by_hour(readings_df: DataFrame, table: Table) -> StreamJob:
    """Maintain the network-wide missing percentage per event hour and datatype in an ``HOURLY_COUNTS`` table."""
    event_hour = floor_to("event_time_ms", HOUR_MS).alias("hour_ms")
    counts_df = (
        filter_not_null(readings_df, "datatype", "event_time_ms")
        .groupBy(event_hour, "datatype")
        .agg(*observation_counts())
    )
    return _upsert_changes(counts_df, table, ["hour_ms", "datatype"])


def _upsert_changes(
    counts_df: DataFrame, table: Table, keys: Sequence[str]
) -> StreamJob:
    def process_batch(updates_df: DataFrame, batch: BatchId) -> None:
        if batch.is_in(table.current()):
            # Spark commits its state only when the rows are consumed, so a replayed batch must still be evaluated.
            updates_df.write.format("noop").mode("append").save()
        else:
            log_changes(table, updates_df, keys, batch)

    return StreamJob.for_each_batch(counts_df, process_batch, output_mode="update")
