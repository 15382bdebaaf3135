"""Deduplication and change detection for readings ingested more than once.

The raw table has no primary key. A *reading* is identified by station, datatype and event time. Its
*current* row has the highest ``ingestion_ts``, with ties broken by highest value and nulls ranked lowest.
All operators use partial aggregation, so a reading shuffles one row per task regardless of duplicate count.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from gaugelake import schemas
from gaugelake.functions.numbers import or_zero, percentage
from gaugelake.functions.readings import count_missing, is_measured, is_missing
from gaugelake.functions.times import DAY_MS, utc_day
from gaugelake.operators.relational import filter_groups_by_keys, filter_not_null
from gaugelake.operators.sequences import add_nearest_values, slice_by_width
from gaugelake.schemas import GAUGE_KEY, READING_KEY
from gaugelake.sources.scratch import materialize


def by_reading(df: DataFrame, *extra_keys: str) -> GroupedData:
    """Group rows with non-null keys by reading. Event time comes first because it sorts much faster than IDs."""
    return filter_not_null(df, *READING_KEY, *extra_keys).groupBy(
        "event_time_ms", *GAUGE_KEY, *extra_keys
    )


def _latest_delivery() -> Column:
    return F.max(F.struct("ingestion_ts", "value"))


def get_current_readings(raw: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per reading with its current ``ingestion_ts`` and ``value``, plus any ``aggregates``."""
    latest = by_reading(raw).agg(_latest_delivery().alias("_latest"), *aggregates)
    return latest.select("*", "_latest.*").drop("_latest")


def get_latest_rows(raw: DataFrame) -> DataFrame:
    """Return the full current row for each reading, with the reading's row count as ``copies``."""
    latest = F.max(F.struct("ingestion_ts", "value", "source_record", "attributes"))
    deduplicated = by_reading(raw).agg(
        latest.alias("_latest"), F.count("*").alias("copies")
    )
    return deduplicated.select("*", "_latest.*").select(*schemas.RAW.names, "copies")


def keyless_rows(raw: DataFrame) -> DataFrame:
    """Return rows with a null in any reading key column."""
    return raw.filter(" OR ".join(f"{name} IS NULL" for name in READING_KEY))


def deduplicate_records(records: DataFrame, keep_latest: bool) -> DataFrame:
    """Deduplicate landed records by reading key, keeping the earliest or latest ingested record."""
    agg_func = F.max if keep_latest else F.min
    record = agg_func(
        F.struct("ingestion_ts", "record_id", "value", "attributes", "source_record")
    )
    return (
        by_reading(records)
        .agg(record.alias("_record"))
        .select(*READING_KEY, "_record.*")
    )


def find_new_readings(records: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the earliest record for each reading not already in the raw table."""
    join_keys = ["event_time_ms", *GAUGE_KEY]
    return deduplicate_records(records, keep_latest=False).join(
        raw.select(*join_keys).distinct(), join_keys, "left_anti"
    )


def find_upserts(records: DataFrame, raw: DataFrame) -> DataFrame:
    """Return each reading's latest record if it is an insert (new key) or an update (newer, with a changed value)."""
    join_keys = ["event_time_ms", *GAUGE_KEY]
    existing = get_current_readings(
        raw, F.count("*").alias("rows_replaced")
    ).withColumnsRenamed({"ingestion_ts": "old_ingestion_ts", "value": "old_value"})
    is_newer = F.isnull("old_ingestion_ts") | (
        F.col("ingestion_ts") > F.col("old_ingestion_ts")
    )
    has_changed = ~F.col("value").eqNullSafe(F.col("old_value"))
    change_type = F.when(F.isnull("rows_replaced"), "insert").when(
        is_newer & has_changed, "update"
    )
    return (
        deduplicate_records(records, keep_latest=True)
        .join(existing, join_keys, "left")
        .withColumns(
            {"change_type": change_type, "rows_replaced": or_zero("rows_replaced")}
        )
        .filter(F.isnotnull("change_type"))
    )


def find_revisions(raw: DataFrame) -> DataFrame:
    """Return every change in a reading's value between consecutive loads of that reading.

    Revisions are rare, so readings with multiple values are identified first and only their loads are sorted.
    That step groups by a key hash to reduce shuffle size; a collision only adds an extra candidate.
    """
    hashed = filter_not_null(raw, *READING_KEY, "value", "ingestion_ts").withColumn(
        "_key", F.xxhash64(*READING_KEY)
    )
    changed_keys = (
        hashed.groupBy("_key")
        .agg((F.min("value") != F.max("value")).alias("differs"))
        .filter("differs")
    )
    load_values = by_reading(hashed, "ingestion_ts", "_key").agg(
        F.max("value").alias("new_value")
    )
    candidates = filter_groups_by_keys(
        load_values, materialize(changed_keys.select("_key"), "contested-readings")
    )
    with_previous = add_nearest_values(
        slice_by_width(candidates, "ingestion_ts", DAY_MS),
        READING_KEY,
        "ingestion_ts",
        before={
            "previous_ingestion_ts": F.col("ingestion_ts"),
            "old_value": F.col("new_value"),
        },
    )
    revision = (
        F.when(is_missing("old_value"), "filled")
        .when(is_missing("new_value"), "withdrawn")
        .otherwise("changed")
    )
    return with_previous.filter(F.col("old_value") != F.col("new_value")).select(
        *READING_KEY,
        "ingestion_ts",
        "previous_ingestion_ts",
        "old_value",
        "new_value",
        revision.alias("revision"),
    )


def compare_raw_and_deduplicated(raw: DataFrame) -> DataFrame:
    """Compare each station's missing rate before and after deduplication."""
    readings = get_current_readings(
        raw, F.count("*").alias("rows"), count_missing().alias("missing")
    )
    return readings.groupBy("station_id").agg(
        F.sum("rows").alias("total_rows"),
        F.sum("missing").alias("missing_rows"),
        percentage(F.sum("missing"), F.sum("rows")).alias("row_percentage"),
        F.count("*").alias("total_readings"),
        count_missing().alias("missing_readings"),
        percentage(count_missing(), F.count("*")).alias("reading_percentage"),
    )


def daily_totals(raw: DataFrame, gauge_days: DataFrame | None = None) -> DataFrame:
    """Aggregate current readings per gauge and UTC day into counts, amounts and the latest ingestion timestamp.

    If provided, ``gauge_days`` restricts the computation to those combinations of gauge and ``event_day``.
    """
    with_event_day = raw.withColumn("event_day", utc_day("event_time_ms"))
    readings = by_reading(with_event_day, "event_day").agg(
        _latest_delivery().alias("latest")
    )
    readings = (
        readings if gauge_days is None else filter_groups_by_keys(readings, gauge_days)
    )
    amount = F.when(is_measured("latest.value"), F.col("latest.value"))
    return readings.groupBy(*GAUGE_KEY, "event_day").agg(
        F.count("*").alias("readings"),
        count_missing("latest.value").alias("missing_readings"),
        F.sum(amount).alias("total_amount"),
        F.max(amount).alias("max_amount"),
        F.max("latest.ingestion_ts").alias("last_ingestion_ts"),
    )
