"""Table maintenance queries: version expiry, orphan files, compaction and partition layout."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake import schemas
from gaugelake.functions.readings import count_missing
from gaugelake.operators import retention
from gaugelake.operators.ancestry import trace_ancestors
from gaugelake.operators.retention import RETENTION_MS, TARGET_FILE_BYTES
from gaugelake.plans import layout
from gaugelake.plans.compaction import (
    compact,
    get_file_statistics,
    summarize_partition_files,
)
from gaugelake.plans.ingest import LOAD_LEDGER, ingest_loads
from gaugelake.queries.common import (
    AS_OF_MS,
    ScratchLake,
    clone_lake,
    read_landed_records,
    raw_rows,
    create_scratch_table,
)
from gaugelake.queries.common_sql import (
    EVENT_DAY,
    MISSING_COUNT_EXPR,
    VALIDATED_RECORDS_CTE,
)
from gaugelake.sources.parquet import read_table

_VERSIONS_CTE = """
    versions AS (
        SELECT *, version_no = max(version_no) OVER (PARTITION BY table_name) AS is_current,
            is_current OR committed_ms >= 1270339200000 AS is_retained
        FROM table_versions
    )
"""
_FILE_IN_VERSION = """
    f.table_name = v.table_name AND added_version <= version_no AND coalesce(removed_version > version_no, true)
"""


def _read_versions_and_files(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "table_versions"), read_table(
        spark, data_dir, "data_files"
    )


def expire_versions(
    spark: SparkSession,
    data_dir: str,
    now_ms: int = AS_OF_MS,
    retention_ms: int = RETENTION_MS,
) -> DataFrame:
    """Write the retained versions to a scratch table and return the expired ones."""
    versions_df = retention.mark_retained(
        read_table(spark, data_dir, "table_versions"), now_ms, retention_ms
    )
    create_scratch_table(spark, "retained-versions", schemas.TABLE_VERSIONS).replace(
        versions_df.filter("is_retained")
    )
    return versions_df.filter("NOT is_retained").select(
        "snapshot_id", "table_name", "version_no", "committed_ms", "path"
    )


EXPIRE_VERSIONS_SQL = f"""
    WITH {_VERSIONS_CTE} SELECT snapshot_id, table_name, version_no, committed_ms, path FROM versions WHERE NOT is_retained
"""


def find_orphan_files(
    spark: SparkSession,
    data_dir: str,
    now_ms: int = AS_OF_MS,
    retention_ms: int = RETENTION_MS,
) -> DataFrame:
    """Find old files in known table directories that no retained version references. Nothing is deleted."""
    listing_df = read_table(spark, data_dir, "storage_listing")
    return retention.select_orphan_files(
        listing_df, *_read_versions_and_files(spark, data_dir), now_ms, retention_ms
    )


FIND_ORPHAN_FILES_SQL = f"""
    WITH {_VERSIONS_CTE},
    needed AS (
        SELECT path FROM versions WHERE is_retained
        UNION SELECT f.path FROM data_files f JOIN versions v ON {_FILE_IN_VERSION} WHERE is_retained
    )
    SELECT path, split_part(path, '/', 2) AS table_name, modified_at, size_bytes
    FROM storage_listing ANTI JOIN needed USING (path)
    WHERE path LIKE 'lake/%/%' AND split_part(path, '/', 2) IN (SELECT table_name FROM table_versions)
        AND modified_at < TIMESTAMP '2010-04-04'
"""


def compaction_plan(
    spark: SparkSession, data_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Assign each table's small files to compaction groups."""
    return retention.plan_compaction_groups(
        read_table(spark, data_dir, "data_files"), target_bytes
    )


COMPACTION_PLAN_SQL = """
    SELECT path, table_name, file_bytes, greatest(
        1, (sum(file_bytes) OVER (PARTITION BY table_name ORDER BY min_ingestion_ts, path) + 134217727) // 134217728
    )::BIGINT AS group_no
    FROM data_files WHERE removed_version IS NULL AND file_bytes < 67108864
    QUALIFY count(*) OVER (PARTITION BY table_name) >= 2
"""


def inspect_table_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw table's physical files with their size, row count and ingestion timestamp range."""
    return get_file_statistics(clone_lake(spark, data_dir, "raw").raw)


def table_health_report(
    spark: SparkSession,
    data_dir: str,
    now_ms: int = AS_OF_MS,
    retention_ms: int = RETENTION_MS,
) -> DataFrame:
    """Report each table's version and file statistics, and whether it needs expiry or compaction."""
    return retention.summarize_table_health(
        *_read_versions_and_files(spark, data_dir), now_ms, retention_ms
    )


TABLE_HEALTH_REPORT_SQL = f"""
    WITH {_VERSIONS_CTE},
    histories AS (
        SELECT table_name, max(version_no) AS current_version, count(*) AS version_count,
            count(*) FILTER (NOT is_retained) AS expirable_versions
        FROM versions GROUP BY 1
    )
    SELECT h.*, count(*) FILTER (live) AS live_files,
        coalesce(sum(record_count) FILTER (live), 0)::BIGINT AS live_records,
        coalesce(sum(file_bytes) FILTER (live), 0)::BIGINT AS live_bytes,
        count(*) FILTER (live AND file_bytes < 67108864) AS small_files,
        coalesce(sum(file_bytes) FILTER (NOT live), 0)::BIGINT AS removed_bytes,
        expirable_versions >= 1 OR small_files >= 2 AS needs_maintenance
    FROM histories h LEFT JOIN (SELECT *, removed_version IS NULL AS live FROM data_files) USING (table_name)
    GROUP BY 1, 2, 3, 4
"""


def lost_data_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find live data files that are missing from storage or have a size mismatch."""
    listing_df = read_table(spark, data_dir, "storage_listing")
    return retention.find_lost_files(
        read_table(spark, data_dir, "data_files"), listing_df
    )


LOST_DATA_FILES_SQL = """
    SELECT path, table_name, if(size_bytes IS NULL, 'absent', 'size') AS problem, record_count, file_bytes, size_bytes
    FROM data_files LEFT JOIN storage_listing USING (path)
    WHERE removed_version IS NULL AND size_bytes IS DISTINCT FROM file_bytes
"""


def version_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file count, record count and total bytes of each table version."""
    return retention.compute_version_sizes(*_read_versions_and_files(spark, data_dir))


VERSION_SIZES_SQL = f"""
    SELECT snapshot_id, v.table_name, version_no, count(*) FILTER ({_FILE_IN_VERSION}) AS file_count,
        coalesce(sum(record_count) FILTER ({_FILE_IN_VERSION}), 0)::BIGINT AS record_count,
        coalesce(sum(file_bytes) FILTER ({_FILE_IN_VERSION}), 0)::BIGINT AS total_bytes,
        count(*) FILTER (added_version = version_no) AS files_added,
        count(*) FILTER (removed_version = version_no) AS files_removed
    FROM table_versions v LEFT JOIN data_files f ON f.table_name = v.table_name GROUP BY 1, 2, 3
"""


def version_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each version as an ancestor of its table's current version or as abandoned by a rollback."""
    return trace_ancestors(read_table(spark, data_dir, "table_versions"))


VERSION_ANCESTRY_SQL = f"""
    WITH RECURSIVE {_VERSIONS_CTE},
    walk AS (
        SELECT table_name, snapshot_id, parent_id, [snapshot_id] AS visited FROM versions WHERE is_current
        UNION ALL
        SELECT v.table_name, v.snapshot_id, v.parent_id, list_append(visited, v.snapshot_id)
        FROM walk w JOIN table_versions v ON v.table_name = w.table_name AND v.snapshot_id = w.parent_id
        WHERE NOT list_contains(visited, v.snapshot_id)
    )
    SELECT snapshot_id, table_name, version_no, count(visited) > 0 AS is_ancestor, min(len(visited)) - 1 AS steps_back
    FROM table_versions LEFT JOIN walk USING (table_name, snapshot_id) GROUP BY 1, 2, 3
"""


def _build_partition_aggregates(*extra_aggregates: Column) -> list[Column]:
    return [
        F.count("*").alias("row_count"),
        count_missing().alias("missing_count"),
        *extra_aggregates,
        F.min("event_time_ms").alias("min_event_time_ms"),
        F.max("event_time_ms").alias("max_event_time_ms"),
    ]


def layout_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition a copy of the raw table by event year and month, and summarize each partition."""
    table = create_scratch_table(spark, "by-month", schemas.RAW)
    layout.rewrite_with_layout(raw_rows(spark, data_dir), table, layout.MONTH_LAYOUT)
    station_count = F.count_distinct("station_id").alias("stations")
    return (
        layout.read_with_partition_columns(table)
        .groupBy("event_year", "event_month")
        .agg(*_build_partition_aggregates(station_count))
    )


LAYOUT_BY_MONTH_SQL = f"""
    SELECT year({EVENT_DAY})::INTEGER AS event_year, month({EVENT_DAY})::INTEGER AS event_month, count(*) AS row_count,
        {MISSING_COUNT_EXPR} AS missing_count, count(DISTINCT station_id) AS stations,
        min(event_time_ms) AS min_event_time_ms, max(event_time_ms) AS max_event_time_ms
    FROM precipitation_raw GROUP BY 1, 2
"""


def operate_partitioned_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed records into a month-partitioned raw table, compact it, and summarize each partition."""
    lake = ScratchLake(spark)
    partition_columns = list(layout.MONTH_LAYOUT.partitions)
    layout.rewrite_with_layout(raw_rows(spark, data_dir), lake.raw, layout.MONTH_LAYOUT)
    load_result = ingest_loads(
        read_landed_records(spark, data_dir),
        lake.raw,
        lake.quarantine,
        lake.table("loads", LOAD_LEDGER),
    )
    files_before_df = summarize_partition_files(lake.raw).withColumnRenamed(
        "files", "files_before"
    )
    compact(lake.raw)
    files_after_df = summarize_partition_files(lake.raw).select(
        *partition_columns, F.col("files").alias("files_after")
    )

    added_by_month = (
        lake.raw.read_paths(load_result.stored_paths)
        .withColumns(layout.MONTH_LAYOUT.columns)
        .groupBy(*partition_columns)
    )
    stored_by_month = layout.read_with_partition_columns(lake.raw).groupBy(
        *partition_columns
    )
    row_stats_df = stored_by_month.agg(
        F.count("*").alias("row_count"),
        count_missing().alias("missing_count"),
        F.count_distinct("station_id").alias("stations"),
        F.max("ingestion_ts").alias("max_ingestion_ts"),
    )
    # Rows without an event time have null partition keys, so combine the statistics by union and groupBy, not joins.
    stats_df = added_by_month.agg(F.count("*").alias("rows_added"))
    for other_df in (row_stats_df, files_before_df, files_after_df):
        stats_df = stats_df.unionByName(other_df, allowMissingColumns=True)
    summary_df = stats_df.groupBy(*partition_columns).agg(
        *(
            F.max(name).alias(name)
            for name in stats_df.columns[len(partition_columns) :]
        )
    )
    return summary_df.fillna(0, ["rows_added"])


# Covers monthly row statistics only; file counts cannot be derived in SQL.
MONTH_CONTENTS_SQL = f"""
    WITH {VALIDATED_RECORDS_CTE}
    SELECT year({EVENT_DAY})::INTEGER AS event_year, month({EVENT_DAY})::INTEGER AS event_month,
        count(record_id) AS rows_added, count(*) AS row_count, {MISSING_COUNT_EXPR} AS missing_count,
        count(DISTINCT station_id) AS stations, max(ingestion_ts) AS max_ingestion_ts
    FROM (FROM precipitation_raw UNION ALL BY NAME FROM valid) GROUP BY 1, 2
"""


def layout_by_station(
    spark: SparkSession, data_dir: str, num_buckets: int = 32
) -> DataFrame:
    """Bucket a copy of the raw table by station, and report each station's partition and row statistics."""
    table = create_scratch_table(spark, "by-station", schemas.RAW)
    layout.rewrite_with_layout(
        raw_rows(spark, data_dir), table, layout.by_station(num_buckets)
    )
    station_stats_df = (
        layout.read_with_partition_columns(table)
        .groupBy("station_id", "station_bucket")
        .agg(*_build_partition_aggregates())
    )
    formatted_df = station_stats_df.withColumn(
        "station_bucket", F.format_string("station_bucket=%d", "station_bucket")
    )
    return formatted_df.withColumnRenamed("station_bucket", "partition_name")
