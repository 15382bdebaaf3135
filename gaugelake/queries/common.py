"""Shared query defaults and input readers. Queries that parse JSON call ``prepare`` on the given session."""

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gaugelake.operators.pages import CALL_KEY
from gaugelake.session import prepare
from gaugelake.sources.lake import Lake, LakeSettings
from gaugelake.sources.parquet import read_table, ensure_parallelism, table_path
from gaugelake.sources.scratch import create_scratch_folder
from gaugelake.sources.table import Table

log = logging.getLogger(__name__)

# Default current time (2010-04-05 UTC), fixed so that results are reproducible.
AS_OF_MS = 1270425600000
DATASET = "PRECIP_15"
FIRST_DAY = datetime.date(2010, 1, 1)
LAST_DAY = datetime.date(2010, 1, 31)


def raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw precipitation fact table."""
    return read_table(spark, data_dir, "precipitation_raw")


def read_stored_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the station metrics written by previous runs."""
    return read_table(spark, data_dir, "station_missing_metrics")


def read_landed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source records pending ingestion."""
    return ensure_parallelism(
        read_table(prepare(spark), data_dir, "source_records"), "record_id"
    )


def read_feed_calls(
    spark: SparkSession, data_dir: str, table: str = "feed_pages"
) -> DataFrame:
    """Read a log of calls to the feed service."""
    return ensure_parallelism(read_table(prepare(spark), data_dir, table), *CALL_KEY)


def create_scratch_table(spark: SparkSession, label: str, schema: StructType) -> Table:
    """Create an empty table in the shared scratch directory."""
    location = create_scratch_folder(spark, label).path
    log.info("Writing to %s", location)
    return Table(spark, location, schema)


class ScratchLake(Lake):
    """A new lake in the shared scratch directory, with its own namespace and a clock fixed at ``now_ms``.

    The ``home`` directory is created by this run, so orphan files in it can safely be deleted.
    """

    def __init__(self, spark: SparkSession, now_ms: int = AS_OF_MS):
        self.home = create_scratch_folder(spark, "lake")
        self.now_ms = now_ms
        log.info("Writing to %s", self.home.path)
        namespace = self.home.path.rpartition("/")[2].replace("-", "_")
        super().__init__(
            spark, LakeSettings(self.home.path, namespace), clock=lambda: self.now_ms
        )


def clone_lake(
    spark: SparkSession, data_dir: str, *tables: str, now_ms: int = AS_OF_MS
) -> ScratchLake:
    """Create a scratch lake with the given tables (``raw``, ``metrics``, ``bookmarks``) cloned from ``data_dir``.

    The clones are shallow: they reference the source files until a job changes them, so no data is copied.
    """
    lake = ScratchLake(spark)
    source_tables = {
        "raw": "precipitation_raw",
        "metrics": "station_missing_metrics",
        "bookmarks": "job_watermarks",
    }
    for table in tables:
        getattr(lake, table).adopt(table_path(data_dir, source_tables[table]))
    return lake
