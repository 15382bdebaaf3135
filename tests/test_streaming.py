"""Tests for the streaming jobs, covering restarts, out-of-order input and replay of the last micro-batch."""

import datetime
import json
from unittest import mock

import pyarrow.parquet as pq
from pyspark.errors import StreamingQueryException

from gaugelake import schemas
from gaugelake.functions.times import HOUR_MS
from gaugelake.sources.table import BatchId
from gaugelake.streaming import alerts, dedupe, ingest, journal, metrics
from gaugelake.streaming.journal import latest
from gaugelake.streaming.runner import read_landing
from tests.building import (
    MISSING,
    make_arrow_table,
    make_df,
    page_body,
    make_raw_row,
    record,
    stopped_at,
)
from tests.comparing import assert_rows_equal

FAR_FUTURE = 500_000 * HOUR_MS


class StreamHarness:
    """Runs a streaming job on a landing directory, restarting it from its checkpoint for each delivery."""

    def __init__(self, spark, base_dir, schema, job_factory):
        self.spark = spark
        self.schema = schema
        self.job_for = job_factory
        self.files = base_dir / "landing"
        self.checkpoint = base_dir / "checkpoint"
        self.files.mkdir()

    def land(self, *rows):
        pq.write_table(
            make_arrow_table(rows, self.schema),
            self.files / f"{len(list(self.files.iterdir()))}.parquet",
        )

    def run(self):
        return self.job_for(
            read_landing(self.spark, str(self.files), self.schema)
        ).drain(str(self.checkpoint))

    def deliver(self, *rows):
        self.land(*rows)
        return self.run()

    def replay_last_batch(self):
        """Restart as if the job had crashed after writing the last batch but before Spark committed it."""
        last_batch_id = max(
            int(path.name) for path in self.checkpoint.glob("commits/[0-9]*")
        )
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (self.checkpoint / "commits" / name).unlink(missing_ok=True)
        assert self.run().recentProgress[0].batchId == last_batch_id


def make_source_row(record_id, **fields):
    return record_id, "PRECIP_15", 100, json.dumps(record(**fields))


def test_each_record_is_ingested_or_quarantined_exactly_once(spark, tmp_path, lake):
    raw_table = lake.table("traced", schemas.RAW_WITH_RECORD_ID)
    harness = StreamHarness(
        spark,
        tmp_path,
        schemas.SOURCE_RECORDS,
        lambda df: ingest.ingest_records(df, raw_table, lake.quarantine),
    )
    harness.land(make_source_row(1), make_source_row(2, date="junk"))
    with stopped_at(raw_table, "commit", raising=StreamingQueryException):
        harness.run()
    harness.deliver(make_source_row(3), make_source_row(4, station=""))
    harness.replay_last_batch()
    assert_rows_equal(raw_table.read().select("record_id"), [(1,), (3,)])
    assert_rows_equal(
        lake.quarantine.read().select("record_id", "errors"),
        [(2, ["date"]), (4, ["station"])],
    )

    harness.checkpoint = tmp_path / "another-checkpoint"
    harness.run()
    assert raw_table.read().count() == 4


def test_records_are_added_to_existing_metrics_exactly_once(spark, tmp_path, lake):
    lake.metrics.append(
        make_df(
            spark, [("A", None, 1, None, 1), ("idle", 3, 9, 300.0, 1)], schemas.METRICS
        )
    )
    harness = StreamHarness(
        spark,
        tmp_path,
        schemas.SOURCE_RECORDS,
        lambda df: ingest.ingest_and_count(df, lake, 7),
    )
    harness.land(
        make_source_row(1),
        make_source_row(2, value="99999"),
        make_source_row(3, value="x"),
    )
    with stopped_at(lake.metrics, "commit", raising=StreamingQueryException):
        harness.run()
    harness.deliver(make_source_row(4, value=None))
    files_before = set(lake.metrics.read().inputFiles())
    harness.deliver(make_source_row(5, station="B"))
    assert files_before < set(lake.metrics.read().inputFiles())
    harness.replay_last_batch()
    assert_rows_equal(
        lake.metrics.read(),
        [("A", 2, 2, 100.0, 7), ("B", 1, 0, 0.0, 7), ("idle", 3, 9, 300.0, 1)],
    )
    assert (lake.raw.read().count(), lake.quarantine.read().count()) == (3, 2)


def test_deduplication_drops_resent_readings_and_keeps_corrections(spark, tmp_path):
    output_path = str(tmp_path / "output")
    harness = StreamHarness(
        spark,
        tmp_path,
        schemas.RAW,
        lambda df: dedupe.deduplicate_readings(df, output_path),
    )
    harness.deliver(
        make_raw_row("A", 1, 100),
        make_raw_row("A", 1, 100),
        make_raw_row("A", 1, 100, FAR_FUTURE),
        make_raw_row("A", None),
    )
    harness.deliver(make_raw_row("A", 1, 200), make_raw_row("A", 2, 200))
    harness.replay_last_batch()
    deduplicated_df = spark.read.parquet(output_path).select(
        "event_time_ms", "value", "ingestion_ts"
    )
    assert_rows_equal(deduplicated_df, [(0, 1, 100), (FAR_FUTURE, 1, 100), (0, 2, 200)])


def test_station_counts_retain_idle_stations_without_reprocessing_input(
    spark, tmp_path, new_table
):
    table = new_table(metrics.STATION_COUNTS)
    harness = StreamHarness(
        spark, tmp_path, schemas.RAW, lambda df: metrics.count_by_station(df, table)
    )
    harness.deliver(
        make_raw_row("A", MISSING, 200),
        make_raw_row("idle", None, None),
        make_raw_row(None),
    )
    previous_version = table.current()
    restarted_query = harness.deliver(make_raw_row("A", 1, 100))
    assert table.read_added(table.current(), previous_version.identity).count() == 1
    assert (
        sum(progress.numInputRows for progress in restarted_query.recentProgress) == 1
    )
    harness.replay_last_batch()
    assert_rows_equal(
        latest(table), [("A", 2, 1, 50.0, 200), ("idle", 1, 0, 0.0, None)]
    )


def test_late_rows_update_earlier_hourly_windows(spark, tmp_path, new_table):
    table = new_table(metrics.HOURLY_COUNTS)
    harness = StreamHarness(
        spark, tmp_path, schemas.RAW, lambda df: metrics.count_by_hour(df, table)
    )
    harness.deliver(
        make_raw_row(time=-1), make_raw_row(time=FAR_FUTURE), make_raw_row(time=None)
    )
    harness.deliver(make_raw_row(None, MISSING, time=-HOUR_MS))
    assert_rows_equal(
        latest(table),
        [(-HOUR_MS, "RAIN15", 2, 1, 50.0), (FAR_FUTURE, "RAIN15", 1, 0, 0.0)],
    )


def test_late_valid_readings_shorten_and_clear_outage_alert(spark, tmp_path, new_table):
    state_table = new_table(alerts.OUTAGE_STATE)
    alerts_table = new_table(alerts.OUTAGE_ALERTS)
    harness = StreamHarness(
        spark,
        tmp_path,
        schemas.RAW,
        lambda df: alerts.detect_outages(df, state_table, alerts_table),
    )
    harness.deliver(
        *[make_raw_row("A", MISSING, time=time) for time in (1, 2, 3, 4, 5, 6, 6)]
    )
    assert_rows_equal(latest(alerts_table), [("A", "RAIN15", None, 1, 6, 6)])
    harness.deliver(make_raw_row("A", 0, time=2), make_raw_row("A", None, time=9))
    harness.replay_last_batch()
    assert_rows_equal(latest(alerts_table), [("A", "RAIN15", 2, 3, 6, 4)])
    harness.deliver(make_raw_row("A", 0, time=3), make_raw_row("A", MISSING, time=0))
    assert latest(alerts_table).isEmpty()
    harness.deliver(make_raw_row("A", MISSING, time=7))
    assert_rows_equal(latest(alerts_table), [("A", "RAIN15", 3, 4, 7, 4)])


def test_late_arriving_earlier_attempt_reopens_completed_request(
    spark, tmp_path, new_table
):
    def make_page_row(request_id, offset, attempt, num_records):
        return (
            request_id,
            offset,
            attempt,
            200,
            10 * offset + attempt,
            0,
            page_body([0] * num_records),
        )

    day = datetime.date(2010, 1, 1)
    requests_df = make_df(
        spark,
        [(n, "net", "PRECIP_15", day, day, 2, 0) for n in (1, 2)],
        schemas.FEED_REQUESTS,
    )
    state_table = new_table(alerts.PAGE_STATE)
    completed_table = new_table(alerts.COMPLETE_REQUESTS)
    harness = StreamHarness(
        spark,
        tmp_path,
        schemas.FEED_PAGES,
        lambda df: alerts.track_completed_requests(
            df, requests_df, state_table, completed_table
        ),
    )
    harness.deliver(
        make_page_row(1, 1, 3, num_records=1),
        make_page_row(2, 3, 1, num_records=0),
        make_page_row(9, 1, 1, num_records=0),
    )
    assert_rows_equal(latest(completed_table), [(1, "net", 1, 1, 13)])
    harness.deliver(
        make_page_row(1, 1, 1, num_records=2), make_page_row(2, 1, 1, num_records=2)
    )
    harness.replay_last_batch()
    assert_rows_equal(latest(completed_table), [(2, "net", 2, 2, 31)])
    previous_version = completed_table.current()
    harness.deliver(make_page_row(1, 3, 2, num_records=1))
    assert (
        completed_table.read_added(
            completed_table.current(), previous_version.identity
        ).count()
        == 1
    )
    assert_rows_equal(
        latest(completed_table), [(1, "net", 2, 3, 32), (2, "net", 2, 2, 31)]
    )


def test_change_log_compaction_preserves_rows_and_skips_large_segment(spark, new_table):
    schema = schemas.build_schema(key=schemas.LONG, amount=schemas.LONG)
    table = new_table(journal.change_log_schema(schema))
    journal.log_changes(
        table,
        make_df(spark, [(key, 0) for key in range(100)], schema),
        ["key"],
        BatchId("test", 0),
    )
    (large_segment_path,) = table.current().paths
    with mock.patch.object(journal, "BATCHES_BETWEEN_CONDENSING", 3):
        for batch_no in range(1, 7):
            changes_df = make_df(spark, [(batch_no % 3, batch_no)], schema).selectExpr(
                "*", "key = 2 AS is_removed"
            )
            journal.log_changes(table, changes_df, ["key"], BatchId("test", batch_no))
    assert (
        table.current().paths[0] == large_segment_path
        and len(table.current().paths) <= 3
    )
    assert_rows_equal(
        latest(table), [(0, 6), (1, 4), *((key, 0) for key in range(3, 100))]
    )


def log_batch(table, batch_no, *rows):
    changes_df = make_df(
        table.spark,
        [(key, value, None, value is None) for key, value in rows],
        table.schema,
    )
    journal.log_changes(table, changes_df, ["key"], BatchId("stream", batch_no))


def test_change_log_compaction_drops_deleted_keys_and_stream_continues(new_table):
    table = new_table(
        journal.change_log_schema(
            schemas.build_schema(key=schemas.LONG, value=schemas.LONG)
        )
    )
    journal.compact_change_log(table)
    log_batch(table, 0, (1, 10), (2, 20), (3, 30))
    log_batch(table, 1, (1, 11), (2, None))
    for _ in range(2):
        journal.compact_change_log(table)
    assert table.current().version_no == 3
    assert_rows_equal(table.read().select("key", "value"), [(1, 11), (3, 30)])

    log_batch(table, 0, (1, 10), (2, 20), (3, 30))
    log_batch(table, 2, (3, None), (4, 40))
    assert_rows_equal(latest(table), [(1, 11), (4, 40)])

    log_batch(table, 3, (1, None), (4, None))
    journal.compact_change_log(table)
    assert latest(table).collect() == table.current().paths == []
    log_batch(table, 4, (2, 22))
    assert_rows_equal(latest(table), [(2, 22)])


def test_tombstone_is_retained_until_deleted_row_is_compacted(new_table):
    table = new_table(
        journal.change_log_schema(
            schemas.build_schema(key=schemas.LONG, value=schemas.LONG)
        )
    )
    with mock.patch.object(journal, "BATCHES_BETWEEN_CONDENSING", 2):
        log_batch(table, 0, (1, 10), (2, 20), (3, 30))
        log_batch(table, 1, (1, None))
        log_batch(table, 2, (2, 21))
        assert table.read().filter("is_removed").count() == 1
        assert_rows_equal(latest(table), [(2, 21), (3, 30)])

        log_batch(table, 3, (3, None), (4, 40))
        assert_rows_equal(table.read().select("key", "value"), [(2, 21), (4, 40)])
