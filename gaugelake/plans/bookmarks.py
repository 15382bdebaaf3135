"""Read and update job bookmarks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.operators.bookmarks import get_job_bookmark
from gaugelake.operators.metrics import ingested_between
from gaugelake.sources.literals import create_literal_df
from gaugelake.sources.table import Table


class Bookmark:
    """Track one job's progress in the bookmark table.

    Advancing is append-only, so the job still has a bookmark if it is interrupted at any point, and
    other jobs' rows are never modified.
    """

    def __init__(self, table: Table, job_name: str):
        self._table = table
        self._job_name = job_name
        self.stamp: int = get_job_bookmark(table.read(), job_name).first()["bookmark"]

    def advance(self, ingestion_ts: int, run_ms: int) -> None:
        """Advance the bookmark to ``ingestion_ts``, unless it is already at or past that timestamp."""
        if ingestion_ts > self.stamp:
            self._table.append(self._row(ingestion_ts, run_ms))
            self.stamp = ingestion_ts

    def retreat(self, ingestion_ts: int, run_ms: int) -> None:
        """Rewind the bookmark to ``ingestion_ts`` if it is past that timestamp, replacing the job's rows in one commit."""
        if ingestion_ts < self.stamp:
            base_version = self._table.current()
            other_jobs_df = self._table.read(base_version).filter(
                ~F.col("job_name").eqNullSafe(self._job_name)
            )
            self._table.replace(
                other_jobs_df.union(self._row(ingestion_ts, run_ms)), base=base_version
            )
            self.stamp = ingestion_ts

    def _row(self, ingestion_ts: int, run_ms: int) -> DataFrame:
        return create_literal_df(
            self._table.spark,
            [(self._job_name, ingestion_ts, run_ms)],
            self._table.schema,
        )


def get_high_water_mark(raw_df: DataFrame, after_ts: int) -> int:
    """Return the maximum ``ingestion_ts``, or ``after_ts`` if none is later. Files from older loads are skipped."""
    return (
        raw_df.filter(ingested_between(after_ts))
        .agg(F.coalesce(F.max("ingestion_ts"), F.lit(after_ts)))
        .first()[0]
    )
