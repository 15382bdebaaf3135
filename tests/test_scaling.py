"""Tests that query plans have the properties needed to scale to large tables."""

import re
import threading
from functools import partial
from unittest import mock

import pytest
from pyspark.sql import functions as F

from gaugelake.functions.times import DAY_MS
from gaugelake.operators import relational
from gaugelake.operators.metrics import missing_counts, ingested_between
from gaugelake.operators.quality import coverage
from gaugelake.operators.readings import get_current_readings, daily_totals
from gaugelake.operators.relational import join_aggregate
from gaugelake.operators.series import interpolate_missing, outages, storms
from gaugelake.operators.spikes import clip_spikes
from gaugelake.plans.corrections import merge_records
from gaugelake.plans.daily_totals import DAILY_TOTALS, update_daily_totals
from gaugelake.queries import audits, records, series
from gaugelake.queries.common import raw_rows
from gaugelake.session import session_settings
from gaugelake.sources.parquet import read_table, ensure_parallelism
from gaugelake.sources.scratch import materialize
from tests.building import landed, make_raw_df, record
from tests.comparing import (
    assert_rows_equal,
    get_executed_plan,
    first_plan,
    shuffled_rows,
    watched_writes,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def capture_writes(job, describe=first_plan):
    with watched_writes(describe) as writes_by_thread:
        job()
    return writes_by_thread[threading.get_ident()]


def test_incremental_read_prunes_columns_and_pushes_down_filters(spark, small_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            missing_counts(
                raw_rows(spark, small_dir).filter(ingested_between(5, 2 * 10**12))
            )
        )
    assert (
        "GreaterThan(ingestion_ts,5), LessThanOrEqual(ingestion_ts,2000000000000)"
        in plan
    )
    assert (
        "ReadSchema: struct<station_id:string,value:bigint,ingestion_ts:bigint>" in plan
    )
    assert "partial_count" in plan


def test_json_is_parsed_once_despite_validation_filter(spark, small_dir):
    assert (
        get_executed_plan(records.worst_stations_from_source(spark, small_dir)).count(
            "parseJson"
        )
        == 1
    )


def test_scan_with_enough_partitions_is_not_repartitioned(spark):
    scan_df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert ensure_parallelism(scan_df, "id") is scan_df


def test_top_n_and_sample_apply_limit_before_shuffle(spark, small_dir):
    assert "TakeOrderedAndProject" in get_executed_plan(
        audits.top_missing_stations(spark, small_dir)
    )
    (sample_plan,) = capture_writes(
        lambda: audits.station_audit_sample(spark, small_dir)
    )
    assert re.search("WindowGroupLimit.*Partial", sample_plan) and not re.search(
        "(Exchange|Aggregate).*source_record", sample_plan
    )


def test_unaffected_days_are_not_shuffled_despite_outlier_date(spark, lake):
    history_df = spark.range(200_000).selectExpr(
        "string(id % 10) AS station_id",
        "'RAIN15' AS datatype",
        "xxhash64(id) AS value",
        f"id * {DAY_MS // 2000} AS event_time_ms",
        "array() AS attributes",
        "'{}' AS source_record",
        "1 AS ingestion_ts",
    )
    lake.raw.append(history_df)
    daily_table = lake.table("daily", DAILY_TOTALS)
    with session_settings(spark, NO_BROADCAST), mock.patch.object(
        relational, "MAX_BROADCAST_KEYS", 1
    ):
        update = partial(update_daily_totals, lake, daily_table, run_ms=1)
        assert sum(capture_writes(update, shuffled_rows)) > 200_000
        lake.raw.append(
            make_raw_df(spark, ("0", 5, 2, -200 * DAY_MS), ("0", 5, 2, 99 * DAY_MS))
        )
        assert sum(capture_writes(update, shuffled_rows)) < 200_000 / 20
        corrections_df = landed(
            spark,
            *[
                (3, record(station="0", date=day))
                for day in ("1969-01-01", "1970-04-09")
            ],
        )
        assert (
            sum(
                capture_writes(
                    partial(merge_records, corrections_df, lake.raw), shuffled_rows
                )
            )
            < 200_000 / 20
        )


def test_clip_spikes_avoids_python_udfs_for_typical_values(spark):
    raw_df = make_raw_df(spark, *[("A", value) for value in [*range(1, 100), 99_998]])
    assert not any(
        "Python" in plan for plan in capture_writes(lambda: clip_spikes(raw_df))
    )


@pytest.mark.parametrize(
    "operator",
    [outages, interpolate_missing, storms, partial(coverage, silent_before_ms=0)],
)
def test_results_are_independent_of_slice_width(spark, awkward_dir, operator):
    readings_df = get_current_readings(raw_rows(spark, awkward_dir))
    assert_rows_equal(
        operator(readings_df, slice_ms=DAY_MS // 17), operator(readings_df)
    )


@pytest.mark.parametrize(
    "query",
    [
        series.outage_runs,
        series.fill_missing_readings,
        series.storm_events,
        series.peak_intensity,
    ],
)
def test_series_queries_scan_once_and_use_sliced_windows(spark, small_dir, query):
    plan = get_executed_plan(query(spark, small_dir))
    assert plan.count("FileScan") == 1
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows and all("_slice" in window for window in windows)


@pytest.mark.parametrize(
    "settings, join_comes_first", [({}, True), (NO_BROADCAST, False)]
)
def test_semi_join_precedes_aggregation_only_when_keys_are_broadcast(
    spark, small_dir, settings, join_comes_first
):
    raw_df = raw_rows(spark, small_dir)
    keys_df = materialize(
        daily_totals(raw_df).select("station_id", "datatype", "event_day"), "keys"
    )
    with session_settings(spark, settings):
        plan = get_executed_plan(daily_totals(raw_df, keys_df))
    assert (plan.index("LeftSemi") > plan.rindex("partial_max")) == join_comes_first


def test_join_aggregate_uses_skew_join_when_broadcast_is_disabled(spark):
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "32",
    }
    skewed_df = spark.range(90_000, numPartitions=9).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    with session_settings(spark, {**NO_BROADCAST, **skew_settings}):
        assert "skew=true" in get_executed_plan(
            join_aggregate(
                skewed_df, skewed_df.groupBy("key").agg(F.max("value")), "key"
            )
        )
