"""Compact a table's small files into large, sorted files within each partition."""

import logging
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType, StructType

from gaugelake.functions.hashing import row_hash
from gaugelake.functions.numbers import ceil_div, floor_div, or_zero
from gaugelake.operators.retention import TARGET_FILE_BYTES, is_small_file
from gaugelake.session import session_settings
from gaugelake.sources.files import Folder, plain_path, source_file
from gaugelake.sources.listing import list_data_files, list_files
from gaugelake.sources.table import (
    WRITE_OPTIONS,
    Layout,
    Table,
    Version,
    extract_partition_path,
)

log = logging.getLogger(__name__)

# Per-commit limits, which bound the work lost on interruption and the number of paths held on the driver.
FILES_PER_COMMIT = 20_000
OUTPUTS_PER_COMMIT = 2_000
# Uncompressed bytes read or sorted per task. A file's rows take many times its on-disk size in memory.
RUN_BYTES = 128 * 1024 * 1024
# Sorted runs concatenated per job. Each run is a separate scan, so this keeps the query plan small.
RUNS_PER_JOB = 1_000
# Sample sizes for estimating range boundaries. They affect only the skew between runs, never which rows are kept.
KEYS_PER_RUN = 1_000
KEYS_PER_REWRITE = 1_000_000

_FIELD_BYTES = 16


class CompactionError(RuntimeError):
    """Raised when the compacted files do not contain the same rows as the input files."""


@dataclass(frozen=True)
class CompactionReport:
    """Counts and total sizes of a compaction's input and output files."""

    files_before: int = 0
    bytes_before: int = 0
    files_after: int = 0
    bytes_after: int = 0

    def __add__(self, other: "CompactionReport") -> "CompactionReport":
        return CompactionReport(*map(sum, zip(astuple(self), astuple(other))))


def compact(
    table: Table, target_bytes: int = TARGET_FILE_BYTES, order_by: str = "ingestion_ts"
) -> CompactionReport:
    """Compact small files into files of about ``target_bytes`` in each partition that has more than one.

    Files written together are range-partitioned and sorted by ``order_by``. Large files are left untouched.
    New files are committed only after they are verified to contain the same rows. A large backlog is split
    across several commits, so an interruption or failed verification loses only the batch in progress.
    """
    version = table.current()
    report = CompactionReport()
    for rewrites in _batch_rewrites(_plan_rewrites(table, version, target_bytes)):
        old_files, new_paths = [
            path for rewrite in rewrites for path in rewrite.paths
        ], []
        for rewrite in rewrites:
            new_paths += _stage_sorted(table, version.layout, rewrite, order_by)
        if not same_rows(table.read_paths(old_files), table.read_paths(new_paths)):
            raise CompactionError(
                f"Compacting {table.folder.path} changed its rows; the old files stay in use"
            )
        version = table.commit(
            version, "compact", table.paths_without(version, old_files) + new_paths
        )
        sizes = [
            file.size_bytes
            for path in new_paths
            for file in Folder(table.spark, path).walk()
        ]
        report += CompactionReport(
            len(old_files),
            sum(rewrite.size for rewrite in rewrites),
            len(sizes),
            sum(sizes),
        )
        log.info("Compacted %s: %s", table.folder.path, report)
    return report


def _plan_rewrites(table: Table, version: Version, target_bytes: int) -> DataFrame:
    """Group small files into bounded rewrites, each with its ``paths``, total ``size`` and number of ``outputs``.

    Within a partition, files are ordered by modification time and assigned to an output by dividing
    their cumulative size by ``target_bytes``, rounded up.
    """
    small_files_df = list_data_files(table.spark, version.paths).filter(
        is_small_file("size_bytes", target_bytes)
    )
    window = Window.partitionBy("partition").orderBy("modified_at", "path")
    return (
        small_files_df.withColumn("partition", extract_partition_path("path"))
        .withColumn("output", ceil_div(F.sum("size_bytes").over(window), target_bytes))
        .withColumn("number", F.row_number().over(window))
        .groupBy(
            "partition",
            floor_div("output", OUTPUTS_PER_COMMIT),
            floor_div("number", FILES_PER_COMMIT),
        )
        .agg(
            F.collect_list("path").alias("paths"),
            F.sum("size_bytes").alias("size"),
            (F.max("output") - F.min("output") + 1).alias("outputs"),
        )
        .filter(F.size("paths") > F.col("outputs"))
    )


def _batch_rewrites(plan_df: DataFrame) -> Iterator[list[Row]]:
    batch, n_files, n_outputs = [], 0, 0
    for rewrite in plan_df.toLocalIterator():
        fits = (
            n_files + len(rewrite.paths) <= FILES_PER_COMMIT
            and n_outputs + rewrite.outputs <= OUTPUTS_PER_COMMIT
        )
        if batch and not fits:
            yield batch
            batch, n_files, n_outputs = [], 0, 0
        batch.append(rewrite)
        n_files = n_files + len(rewrite.paths)
        n_outputs = n_outputs + rewrite.outputs
    if batch:
        yield batch


def _stage_sorted(
    table: Table, layout: Layout, rewrite: Row, order_by: str
) -> list[str]:
    """Stage the rows of a rewrite as sorted files and return the output directories.

    Each task sorts one *run*, a contiguous key range of about ``RUN_BYTES``. Larger files are built by
    concatenating runs, so task memory is independent of both file size and table size.
    """
    source_df = table.read_paths(rewrite.paths)
    files = _measure_file_sizes(source_df)
    size = sum(file.in_memory for file in files)
    split_settings = _build_split_settings(
        rewrite, files, size, table.spark.sparkContext.defaultParallelism
    )
    runs_per_file = max(math.ceil(size / (rewrite.outputs * RUN_BYTES)), 1)
    runs_df = _range_partition_by_size(
        source_df, [*layout.sort_by, order_by], rewrite.outputs * runs_per_file, size
    )
    if runs_per_file == 1:
        with session_settings(table.spark, split_settings):
            return table.stage(runs_df, layout, sort_by=[order_by]).paths
    runs_dir = table.new_folder()
    output_dir = table.new_folder()
    try:
        with session_settings(table.spark, split_settings):
            layout.write(
                runs_df.select(*table.schema.names),
                runs_dir.path,
                [F.count("*")],
                sort_by=[order_by],
            )
        for leaf in layout.leaves(runs_dir):
            run_paths = sorted(
                map(plain_path, table.read_paths([leaf]).inputFiles()),
                key=_parse_partition_id,
            )
            _join_runs(
                table,
                run_paths,
                runs_per_file,
                output_dir.path + leaf.removeprefix(runs_dir.path),
            )
    finally:
        runs_dir.discard()
    return layout.leaves(output_dir)


def _measure_file_sizes(df: DataFrame) -> list[Row]:
    """Return the ``on_disk`` and estimated ``in_memory`` size, in bytes, of each non-empty file."""
    sizes = F.max("_metadata.file_size").alias("on_disk"), F.sum(
        _estimate_row_bytes(df.schema)
    ).alias("in_memory")
    return (
        df.groupBy("_metadata.file_path")
        .agg(*sizes)
        .select("on_disk", "in_memory")
        .collect()
    )


def _build_split_settings(
    rewrite: Row, files: Sequence[Row], size: int, parallelism: int
) -> dict[str, str]:
    """Return Spark settings that limit each task to about ``RUN_BYTES`` of rows or to a single input file.

    Spark plans input splits by compressed size, and a task that feeds many runs buffers all of its input.
    """
    if size <= RUN_BYTES:
        return {}
    compression_ratio = rewrite.size / size
    split_bytes = math.ceil(RUN_BYTES * compression_ratio)
    # Spark underestimates highly compressed files. Pad each file by the largest underestimate to avoid overpacking.
    open_cost = min(
        max(
            math.ceil(file.in_memory * compression_ratio) - file.on_disk
            for file in files
        ),
        split_bytes,
    )
    num_tasks = max(
        math.ceil((rewrite.size + len(rewrite.paths) * open_cost) / split_bytes),
        parallelism,
    )
    return {
        "spark.sql.files.minPartitionNum": str(num_tasks),
        "spark.sql.files.openCostInBytes": str(open_cost),
    }


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's uncompressed size in bytes, counting each array element as a separate field."""
    size = F.lit(len(schema) * _FIELD_BYTES).cast("long")
    for field in schema:
        if not isinstance(field.dataType, NumericType):
            size += or_zero(F.octet_length(F.col(field.name).cast("string")))
        if isinstance(field.dataType, ArrayType):
            size += or_zero(F.array_size(field.name)).cast("long") * _FIELD_BYTES
    return size


def _parse_partition_id(file: str) -> int:
    """Parse the Spark partition ID from a file name like ``part-00012-...``."""
    return int(file.rpartition("/")[2].split("-")[1])


def _join_runs(
    table: Table, runs: Sequence[str], runs_per_file: int, output_path: str
) -> None:
    """Concatenate every ``runs_per_file`` consecutive runs into one file in a single task, with no shuffle or sort."""

    def concat_runs(paths: Iterable[str]) -> DataFrame:
        # Scan each file separately, because a multi-file scan would reorder them by size.
        return reduce(
            DataFrame.union, (table.read_paths([path]) for path in paths)
        ).coalesce(1)

    # By default, a union of single-partition inputs also has one partition, which would produce only one file.
    with session_settings(table.spark, {"spark.sql.unionOutputPartitioning": "false"}):
        for batch in batched(
            batched(runs, runs_per_file), max(RUNS_PER_JOB // runs_per_file, 1)
        ):
            reduce(DataFrame.union, map(concat_runs, batch)).write.options(
                **WRITE_OPTIONS
            ).parquet(output_path, "append")


def _range_partition_by_size(
    df: DataFrame, sort_cols: list[str], count: int, size: int
) -> DataFrame:
    """Split ``size`` bytes of rows evenly into ``count`` range partitions that overlap at most at a boundary value.

    ``repartitionByRange`` balances row counts instead, which would send all of a load's large rows to one task.
    """
    if count == 1:
        return df.repartition(1)
    # Break ties by file position so that one huge load, even of identical rows, can be split across files.
    tiebreaker = F.xxhash64("_metadata.file_name", "_metadata.row_index").alias(
        "_place"
    )
    keyed_df = df.withColumn("_key", F.struct(*sort_cols, tiebreaker))
    runs_df = keyed_df.crossJoin(
        F.broadcast(_borders(keyed_df, df.schema, count, size))
    ).withColumn("_run", F.lit(0))
    # A row's run index is the number of boundaries below its key, found by binary search.
    for bit in reversed(range((count - 1).bit_length())):
        candidate_run = F.col("_run") + 2**bit
        exceeds_boundary = F.col("_key") > F.get("_borders", candidate_run - 1)
        runs_df = runs_df.withColumn(
            "_run", F.when(exceeds_boundary, candidate_run).otherwise(F.col("_run"))
        )
    return runs_df.select(*df.columns, "_run").repartitionById(count, "_run")


def _borders(
    keyed_df: DataFrame, schema: StructType, count: int, size: int
) -> DataFrame:
    """Return one row whose ``_borders`` array holds the ascending upper ``_key`` bounds of all runs but the last.

    Sampling is weighted by row size, with about one key sampled per ``sample_step`` bytes.
    """
    sample_step = max(size // min(count * KEYS_PER_RUN, KEYS_PER_REWRITE), 1)
    sizes_df = keyed_df.select("_key", _estimate_row_bytes(schema).alias("bytes"))
    weight = F.sum(F.greatest("bytes", F.lit(sample_step)))
    cumulative_fraction = weight.over(Window.orderBy("_key")) / weight.over(
        Window.partitionBy()
    )
    return (
        sizes_df.filter(F.pmod("_key._place", F.lit(sample_step)) < F.col("bytes"))
        .withColumn("run", F.ceil(cumulative_fraction * count))
        .filter(F.col("run") < count)
        .groupBy("run")
        .agg(F.max("_key").alias("border"))
        .agg(F.sort_array(F.collect_list("border")).alias("_borders"))
    )


def same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Return whether two DataFrames match on row count and order-independent checksums, without shuffling rows."""

    def hash_with_sign(df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            F.lit(sign).alias("sign"), row_hash(left.columns).alias("hash")
        )

    # XOR covers all 64 bits, but duplicate pairs cancel out. The sum catches those, using 20 bits to avoid overflow.
    diff_exprs = "sum(sign)", "bit_xor(hash)", "sum(sign * shiftright(hash, 44))"
    return not any(
        hash_with_sign(left, 1)
        .union(hash_with_sign(right, -1))
        .selectExpr(*diff_exprs)
        .first()
    )


def get_file_statistics(
    table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Return the size, row count, ingestion time range and small-file flag of each current file in a raw table.

    Files with no rows are included.
    """
    version = table.current()
    files_df = list_files(table.spark, version.paths).filter(
        ~F.col("path").rlike("/[_.][^/]*$")
    )
    rows_by_file = table.read(version).groupBy(
        (source_file() if version.paths else F.lit("")).alias("path")
    )
    stats_df = rows_by_file.agg(
        F.count("*").alias("record_count"),
        F.min("ingestion_ts").alias("min_ingestion_ts"),
        F.max("ingestion_ts").alias("max_ingestion_ts"),
    )
    return (
        files_df.select("path", F.col("size_bytes").alias("file_bytes"))
        .join(stats_df, "path", "left")
        .fillna(0, ["record_count"])
        .withColumn("is_small", is_small_file("file_bytes", target_bytes))
    )


def summarize_partition_files(
    table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Return the ``files``, ``small_files`` and ``small_bytes`` totals for each partition of the current version."""
    version = table.current()
    is_small = is_small_file("size_bytes", target_bytes)
    partition_values = F.str_to_map(
        extract_partition_path("path"), F.lit("/"), F.lit("=")
    )
    partition_cols = (
        partition_values[name].try_cast("int").alias(name)
        for name in version.layout.partitions
    )
    return (
        list_data_files(table.spark, version.paths)
        .groupBy(*partition_cols)
        .agg(
            F.count("*").alias("files"),
            F.count_if(is_small).alias("small_files"),
            F.sum(F.when(is_small, F.col("size_bytes")).otherwise(0)).alias(
                "small_bytes"
            ),
        )
    )
