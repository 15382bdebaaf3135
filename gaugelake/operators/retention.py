"""Plan lake-wide maintenance from metadata: versions, data files and a storage listing.

A data file belongs to the versions from its ``added_version`` (inclusive) to its ``removed_version``
(exclusive). No operator range-joins a table's files to its versions. Instead, both are unioned into one
timeline of version numbers, which is sliced so that a very long history is distributed across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.numbers import ceil_div, or_zero
from gaugelake.functions.times import DAY_MS, epoch_ms_to_utc
from gaugelake.operators.relational import join_aggregate
from gaugelake.operators.sequences import (
    add_nearest_values,
    add_running_totals,
    slice_by_width,
    slice_by_range,
)

RETENTION_MS = DAY_MS
TARGET_FILE_BYTES = 128 * 1024 * 1024
VERSIONS_PER_SLICE = 4096


def is_small_file(size_col: str, target_bytes: int = TARGET_FILE_BYTES) -> Column:
    """Return whether a file is under half the target size, making it a compaction candidate."""
    return F.col(size_col) < (target_bytes + 1) // 2


def mark_current(versions: DataFrame) -> DataFrame:
    """Add ``is_current``, true for each table's highest version number regardless of commit time."""
    max_versions_df = versions.groupBy("table_name").agg(
        F.max("version_no").alias("_greatest")
    )
    joined_df = join_aggregate(versions, max_versions_df, "table_name")
    return joined_df.select(
        *versions.columns,
        (F.col("version_no") == F.col("_greatest")).alias("is_current")
    )


def mark_retained(
    versions: DataFrame, now_ms: int, retention_ms: int = RETENTION_MS
) -> DataFrame:
    """Add ``is_retained``, true for versions that are current or within the retention period."""
    is_recent = F.col("committed_ms") >= now_ms - retention_ms
    return mark_current(versions).withColumn(
        "is_retained", F.col("is_current") | is_recent
    )


def filter_past_retention(
    listing: DataFrame, now_ms: int, retention_ms: int = RETENTION_MS
) -> DataFrame:
    """Keep listed files past the retention period, which are too old to belong to an in-progress write."""
    return listing.filter(
        F.col("modified_at") < epoch_ms_to_utc(F.lit(now_ms - retention_ms))
    )


def select_orphan_files(
    listing: DataFrame,
    versions: DataFrame,
    data_files: DataFrame,
    now_ms: int,
    retention_ms: int = RETENTION_MS,
) -> DataFrame:
    """Return files past retention under ``lake/<known table>/`` that no retained version of any table references."""
    retained_df = mark_retained(versions, now_ms, retention_ms).filter("is_retained")
    referenced_df = retained_df.select("path").union(
        _get_referenced_files(retained_df, data_files).select("path")
    )
    table_files_df = listing.withColumn(
        "table_name", F.get(F.regexp_extract_all("path", F.lit(r"\Alake/([^/]*)/")), 0)
    )
    candidates_df = filter_past_retention(table_files_df, now_ms, retention_ms).join(
        referenced_df, "path", "left_anti"
    )
    orphans_df = join_aggregate(
        candidates_df,
        versions.select("table_name").distinct(),
        "table_name",
        "left_semi",
    )
    return orphans_df.select("path", "table_name", "modified_at", "size_bytes")


def _get_referenced_files(versions: DataFrame, data_files: DataFrame) -> DataFrame:
    """Return the files still live in the first of ``versions`` at or after their ``added_version``."""
    keys = ["table_name", "version_no"]
    files_df = data_files.withColumnRenamed("added_version", "version_no")
    timeline_df = (
        versions.select(*keys, F.col("version_no").alias("held"))
        .unionByName(files_df.select(*keys), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(F.max("held").alias("held"))
    )
    sliced_df = slice_by_width(timeline_df, "version_no", VERSIONS_PER_SLICE)
    next_version_df = add_nearest_values(
        sliced_df, ["table_name"], "version_no", after={"next_held": F.col("held")}
    )
    first_version_df = next_version_df.select(
        *keys, F.coalesce("held", "next_held").alias("first_held")
    ).dropna()
    is_referenced = F.isnull("removed_version") | (
        F.col("removed_version") > F.col("first_held")
    )
    return files_df.join(first_version_df, keys).filter(is_referenced)


def plan_compaction_groups(
    data_files: DataFrame, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Assign live small files to compaction groups, for each table that has at least two.

    Files are sorted in load order and binned by cumulative size into intervals of ``target_bytes``.
    Each group, to be rewritten as one file, therefore stays below 1.5 times the target.
    """
    small_files_df = data_files.filter(
        F.isnull("removed_version") & is_small_file("file_bytes", target_bytes)
    )
    order_by = [F.col("min_ingestion_ts").asc_nulls_last(), "path"]
    sliced_df = slice_by_range(
        small_files_df.select("path", "table_name", "file_bytes", "min_ingestion_ts"),
        ["table_name", *order_by],
    )
    eligible_tables_df = (
        sliced_df.groupBy("table_name").count().filter(F.col("count") >= 2)
    )
    cumulative_df = add_running_totals(
        sliced_df, ["table_name"], order_by, end_byte="file_bytes"
    )
    group_no = F.greatest(ceil_div("end_byte", target_bytes), F.lit(1))
    plan_df = join_aggregate(
        cumulative_df, eligible_tables_df, "table_name", "left_semi"
    )
    return plan_df.select(
        "path", "table_name", "file_bytes", group_no.alias("group_no")
    )


def summarize_table_health(
    versions: DataFrame,
    data_files: DataFrame,
    now_ms: int,
    retention_ms: int = RETENTION_MS,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Return version and file metrics for each table, and whether it needs version expiry or compaction."""
    version_stats_df = (
        versions.groupBy("table_name", "version_no")
        .agg(
            F.count("*").alias("all"),
            F.count_if(F.col("committed_ms") < now_ms - retention_ms).alias("old"),
        )
        .groupBy("table_name")
        .agg(
            F.max("version_no").alias("current_version"),
            F.sum("all").alias("version_count"),
            (F.sum("old") - F.max_by("old", "version_no")).alias("expirable_versions"),
        )
    )
    is_live = F.isnull("removed_version")
    metrics = {
        "live_files": F.count_if(is_live),
        "live_records": F.sum(F.when(is_live, F.col("record_count"))),
        "live_bytes": F.sum(F.when(is_live, F.col("file_bytes"))),
        "small_files": F.count_if(is_live & is_small_file("file_bytes", target_bytes)),
        "removed_bytes": F.sum(F.when(~is_live, F.col("file_bytes"))),
    }
    file_stats_df = data_files.groupBy("table_name").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    return (
        version_stats_df.join(file_stats_df, "table_name", "left")
        .fillna(0, list(metrics))
        .withColumn(
            "needs_maintenance",
            (F.col("expirable_versions") >= 1) | (F.col("small_files") >= 2),
        )
    )


def find_lost_files(data_files: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the live data files that are missing from storage or have a size mismatch."""
    problem = F.when(F.isnull("size_bytes"), "absent").when(
        F.col("size_bytes") != F.col("file_bytes"), "size"
    )
    return (
        data_files.filter(F.isnull("removed_version"))
        .join(listing, "path", "left")
        .select(
            "path",
            "table_name",
            problem.alias("problem"),
            "record_count",
            "file_bytes",
            "size_bytes",
        )
        .filter(F.isnotnull("problem"))
    )


def compute_version_sizes(versions: DataFrame, data_files: DataFrame) -> DataFrame:
    """Compute each version's file, record and byte counts as running totals of additions and removals."""
    was_ever_live = F.coalesce(
        F.col("removed_version") > F.col("added_version"), F.lit(True)
    ).cast("long")

    def build_delta(version_col: str, sign: int) -> Column:
        return F.struct(
            F.col(version_col).alias("version_no"),
            (sign * was_ever_live).alias("file_count"),
            (sign * was_ever_live * F.col("record_count")).alias("record_count"),
            (sign * was_ever_live * F.col("file_bytes")).alias("total_bytes"),
            F.lit(int(sign > 0)).alias("files_added"),
            F.lit(int(sign < 0)).alias("files_removed"),
        )

    keys = ["table_name", "version_no"]
    size_columns = ["file_count", "record_count", "total_bytes"]
    metric_columns = [*size_columns, "files_added", "files_removed"]
    timeline_df = (
        data_files.select(
            "table_name",
            F.inline(
                F.array(
                    build_delta("added_version", 1), build_delta("removed_version", -1)
                )
            ),
        )
        .filter(F.isnotnull("version_no"))
        .unionByName(versions.select(*keys), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*(or_zero(F.sum(name)).alias(name) for name in metric_columns))
    )
    sliced_df = slice_by_width(timeline_df, "version_no", VERSIONS_PER_SLICE)
    totals_df = add_running_totals(
        sliced_df,
        ["table_name"],
        ["version_no"],
        **{name: name for name in size_columns}
    )
    return versions.join(totals_df, keys).select("snapshot_id", *keys, *metric_columns)
