"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates lineage, and gives the planner accurate size statistics,
so Spark broadcasts it only if it is small.
"""

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from gaugelake.sources.files import UniqueFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, label: str) -> UniqueFolder:
    """A new folder under ``spark.checkpoint.dir``. Only a local session may do without, and uses its warehouse."""
    sc = spark.sparkContext
    scratch_root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not scratch_root:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        scratch_root = f"{spark.conf.get('spark.sql.warehouse.dir')}/_scratch"
    return UniqueFolder(spark, scratch_root, label)


class ScratchTable:
    """A temporary Parquet copy of ``rows``, with aggregate ``measures`` observed during the write."""

    def __init__(self, rows: DataFrame, label: str, /, **measures: Column):
        spark = rows.sparkSession
        observation = Observation()
        self._folder = create_scratch_folder(spark, label)
        if measures:
            rows = rows.observe(
                observation,
                *(measure.alias(name) for name, measure in measures.items()),
            )
        rows.write.parquet(self._folder.path)
        self.measures = observation.get if measures else {}
        self.rows = spark.read.schema(rows.schema).parquet(self._folder.path)

    def discard(self) -> None:
        """Delete the table. Call this only after all reads have finished."""
        self._folder.discard()

    def __enter__(self) -> "ScratchTable":
        return self

    def __exit__(self, *_) -> None:
        self.discard()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` in a scratch table for later reads. The table is not cleaned up."""
    return ScratchTable(rows, label).rows
