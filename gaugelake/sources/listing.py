"""File listings as DataFrames with columns ``path``, ``modified_at`` (UTC) and ``size_bytes``."""

from collections.abc import Sequence
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake import schemas
from gaugelake.functions.times import epoch_ms_to_utc
from gaugelake.sources.files import FILES_PER_PAGE, Folder, FileEntry
from gaugelake.sources.literals import create_literal_df
from gaugelake.sources.scratch import materialize


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """List all files at or under ``paths``, including hidden and empty ones, holding at most one batch in memory."""
    batch_dfs = []
    for batch in batched(
        (file for path in paths for file in Folder(spark, path).walk()), FILES_PER_PAGE
    ):
        batch_df = spark.createDataFrame(
            pa.table(list(map(list, zip(*batch))), names=FileEntry._fields)
        )
        batch_dfs.append(
            materialize(batch_df, "listing")
            if len(batch) == FILES_PER_PAGE
            else batch_df
        )
    if not batch_dfs:
        return create_literal_df(spark, [], schemas.STORAGE_LISTING)
    modified_at = epoch_ms_to_utc("modified_ms").alias("modified_at")
    return reduce(DataFrame.union, batch_dfs).select("path", modified_at, "size_bytes")


def list_data_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """List the files a scan of ``paths`` would read. Spark lists directories in parallel without opening files."""
    if not paths:
        return create_literal_df(spark, [], schemas.STORAGE_LISTING)
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    modified_at = epoch_ms_to_utc(F.unix_millis("modificationTime"))
    return files_df.select(
        "path", modified_at.alias("modified_at"), F.col("length").alias("size_bytes")
    )
