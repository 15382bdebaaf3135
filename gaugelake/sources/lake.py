"""Access to a lake's tables, which share a storage location and a catalog namespace."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from gaugelake import schemas
from gaugelake.functions.times import now_ms
from gaugelake.sources.files import Folder
from gaugelake.sources.table import Table


@dataclass(frozen=True)
class LakeSettings:
    """Storage location, catalog namespace and table names for a lake."""

    location: str
    namespace: str = "gauges"
    raw_table: str = "precipitation_raw"
    metrics_table: str = "station_missing_metrics"
    bookmark_table: str = "job_watermarks"
    quarantine_table: str = "quarantine"


class Lake:
    """Handles for the raw, metrics, bookmark and quarantine tables. Creating an instance writes nothing.

    ``clock`` supplies commit timestamps and the current time for maintenance age checks.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: LakeSettings,
        clock: Callable[[], int] = now_ms,
    ):
        self.spark = spark
        self.settings = settings
        self.clock = clock
        self.raw = self.table(settings.raw_table, schemas.RAW)
        self.metrics = self.table(settings.metrics_table, schemas.METRICS)
        self.bookmarks = self.table(settings.bookmark_table, schemas.BOOKMARKS)
        self.quarantine = self.table(settings.quarantine_table, schemas.QUARANTINE)

    def table(self, name: str, schema: StructType) -> Table:
        """Return a handle for the named table under the lake's location."""
        return Table(
            self.spark,
            f"{self.settings.location}/{name}",
            schema,
            self.clock,
            self.catalog_name(name),
        )

    def stored_tables(self) -> dict[str, Table]:
        """Return all stored tables by name, with empty schemas since file maintenance needs no columns."""
        names = [
            path.split("/")[-2]
            for path in Folder(self.spark, self.settings.location).find("*/versions")
        ]
        return {name: self.table(name, StructType()) for name in names}

    def catalog_name(self, *table_name: str) -> str:
        """Return the quoted SQL identifier of the namespace, or of a table in it."""
        return ".".join(
            "`" + part.replace("`", "``") + "`"
            for part in (self.settings.namespace, *table_name)
        )

    def initialize(self) -> None:
        """Create the namespace and the raw, metrics and bookmark tables if missing. Existing rows are preserved."""
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
            {"name": self.catalog_name(), "location": self.settings.location},
        )
        for table in (self.raw, self.metrics, self.bookmarks):
            table.register()
