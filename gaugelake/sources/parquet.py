"""Readers for a data directory containing one ``<name>.parquet`` file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

from gaugelake import schemas


def table_path(data_dir: str, name: str) -> str:
    """Return a table's Parquet path under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid opening files for schema inference."""
    return spark.read.schema(schemas.BY_TABLE_NAME[name]).parquet(
        table_path(data_dir, name)
    )


def ensure_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan with too few input splits so that expensive parsing can use all cores.

    Large inputs already have enough splits and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *keys)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )
