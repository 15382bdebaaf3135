"""Streaming detection of gauge outages and completed requests. Late data can revise the results.

State per gauge or request is unbounded, so it is stored as rows in a journal table rather than as a single
value in Spark's state store. Each micro-batch appends its rows, recomputes only the affected keys, and
writes the results to a change log that ``journal.latest`` reads.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.readings import is_missing
from gaugelake.operators import pages
from gaugelake.operators.relational import (
    join_aggregate,
    prefilter_by_keys,
    filter_not_null,
)
from gaugelake.schemas import GAUGE_KEY, INT, LONG, READING_KEY, STRING, build_schema
from gaugelake.sources.scratch import ScratchTable
from gaugelake.sources.table import BatchId, Table
from gaugelake.streaming.journal import (
    CompactFn,
    append_batch,
    change_log_schema,
    log_changes,
)
from gaugelake.streaming.runner import StreamJob

# Event times of each gauge's latest good readings and of any subsequent missing readings.
OUTAGE_STATE = build_schema(
    station_id=STRING, datatype=STRING, good_ms=LONG, missing_ms=LONG
)
OUTAGE_ALERTS = change_log_schema(
    build_schema(
        station_id=STRING,
        datatype=STRING,
        last_good_ms=LONG,
        down_since_ms=LONG,
        last_missing_ms=LONG,
        missing_readings=LONG,
    )
)
PAGE_STATE = build_schema(
    request_id=LONG,
    page_offset=LONG,
    attempt=INT,
    sent_ms=LONG,
    record_count=LONG,
    declared_count=LONG,
)
COMPLETE_REQUESTS = change_log_schema(
    build_schema(
        request_id=LONG,
        feed_name=STRING,
        page_count=LONG,
        record_count=LONG,
        last_sent_ms=LONG,
    )
)


@contextmanager
def _merge_batch_state(
    state_table: Table,
    batch_df: DataFrame,
    batch: BatchId,
    keys: list[str],
    compact_fn: CompactFn,
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Append a batch to ``state_table``, then yield the affected keys and all their state rows."""
    with ScratchTable(
        batch_df, "arrived", first=F.min(keys[0]), last=F.max(keys[0])
    ) as incoming:
        append_batch(state_table, compact_fn(incoming.rows), batch, compact_fn)
        affected_keys = ScratchTable(
            incoming.rows.select(*keys).distinct(), "touched", keys=F.count("*")
        )
    with affected_keys:
        in_range_df = state_table.read().filter(
            F.col(keys[0]).between(
                incoming.measures["first"], incoming.measures["last"]
            )
        )
        state_df = prefilter_by_keys(
            in_range_df, affected_keys.rows, affected_keys.measures["keys"]
        ).join(affected_keys.rows, keys, "left_semi")
        # Without the rebalance, downstream operators would reuse the join's partitioning, with each key in one task.
        yield affected_keys.rows, state_df.hint("rebalance")


def detect_outages(
    readings_df: DataFrame,
    state_table: Table,
    alerts_table: Table,
    min_readings: int = 4,
) -> StreamJob:
    """Alert on gauges with missing readings at ``min_readings`` or more distinct times since their last good one."""

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        with _merge_batch_state(
            state_table, batch_df, batch, GAUGE_KEY, _prune_outage_state
        ) as (_, state_df):
            by_gauge = _prune_outage_state(state_df).groupBy(*GAUGE_KEY)
            outages_df = by_gauge.agg(
                F.max("good_ms").alias("last_good_ms"),
                F.min("missing_ms").alias("down_since_ms"),
                F.max("missing_ms").alias("last_missing_ms"),
                F.count("missing_ms").alias("missing_readings"),
                (F.count("missing_ms") < min_readings).alias("is_removed"),
            )
            log_changes(alerts_table, outages_df, GAUGE_KEY, batch)

    event_time = F.col("event_time_ms")
    events_df = filter_not_null(readings_df, *READING_KEY, "value").select(
        *GAUGE_KEY,
        F.when(~is_missing(), event_time).alias("good_ms"),
        F.when(is_missing(), event_time).alias("missing_ms")
    )
    return StreamJob.for_each_batch(events_df, process_batch)


def _prune_outage_state(state_df: DataFrame) -> DataFrame:
    """Deduplicate the state and drop missing readings up to each gauge's last good time, which never decreases."""
    last_good_df = (
        filter_not_null(state_df, "good_ms")
        .groupBy(*GAUGE_KEY)
        .agg(F.max("good_ms").alias("last_good_ms"))
    )
    deduplicated_df = state_df.groupBy(*GAUGE_KEY, "missing_ms").agg(
        F.max("good_ms").alias("good_ms")
    )
    should_retain = F.coalesce(F.col("missing_ms") > F.col("last_good_ms"), F.lit(True))
    return join_aggregate(deduplicated_df, last_good_df, GAUGE_KEY, "left").filter(
        should_retain
    )


def track_completed_requests(
    calls_df: DataFrame,
    requests_df: DataFrame,
    state_table: Table,
    completed_table: Table,
) -> StreamJob:
    """Record requests in ``completed_table`` once all their pages have arrived.

    Only the requests affected by a batch are recomputed. A late-arriving attempt with a lower number can
    change a page, so a completed request may later be updated or removed.
    """

    def process_batch(headers_df: DataFrame, batch: BatchId) -> None:
        with _merge_batch_state(
            state_table, headers_df, batch, ["request_id"], pages.first_attempts
        ) as (affected_ids_df, state_df):
            affected_requests_df = requests_df.join(
                affected_ids_df, "request_id", "left_semi"
            ).hint("rebalance")
            with ScratchTable(
                pages.walk_pages(affected_requests_df, state_df), "walk"
            ) as request_pages:
                summary_df = request_pages.rows.groupBy(
                    "request_id", (~F.col("completed")).alias("is_removed")
                ).agg(
                    F.count("*").alias("page_count"),
                    F.sum("record_count").alias("record_count"),
                    F.max("sent_ms").alias("last_sent_ms"),
                )
                changes_df = summary_df.join(
                    requests_df.select("request_id", "feed_name"), "request_id"
                )
                log_changes(completed_table, changes_df, ["request_id"], batch)

    return StreamJob.for_each_batch(pages.call_headers(calls_df), process_batch)
