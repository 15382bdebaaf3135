"""Versioned Parquet tables with atomic commits.

Plain Parquet directories have no atomic append, overwrite or delete. Each write therefore goes to a new
directory under ``data/``, after which a numbered manifest under ``versions/`` lists the table's data paths.
Readers use the highest version number. A job that fails before committing leaves only unreferenced files.

Each version also stores commit properties (``marks``): progress metadata committed atomically with the
data, which lets a restarted job skip completed work. A table supports one writer at a time.
"""

import json
import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugelake.functions.times import now_ms
from gaugelake.session import session_settings
from gaugelake.sources.files import Folder, UniqueFolder, plain_path, source_file
from gaugelake.sources.literals import create_literal_df

CommitProperties = Mapping[str, Any]

# The version manifest marks a write as complete, so Hadoop's _SUCCESS file is not needed.
WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
# Maximum concurrent file writers per task. Beyond this limit, Spark sorts the task's remaining rows.
OPEN_FILES_PER_TASK = 32
_LAYOUT_KEY = "layout"
_OWNER_PROPERTY = "gaugelake.folder"
_PARTITION_PATH_PATTERN = r"((?:/\w+=(?:-?\d+|__HIVE_DEFAULT_PARTITION__))*)"


@dataclass(frozen=True)
class Layout:
    """A table's partition spec (integer SQL expressions) and the sort columns within each partition.

    Partition values are stored only in directory names, so the layout does not affect the table schema.
    """

    partitions: dict[str, str] = field(default_factory=dict)
    sort_by: list[str] = field(default_factory=list)

    @property
    def columns(self) -> dict[str, Column]:
        """Partition column expressions, keyed by name."""
        return {
            name: F.expr(expression) for name, expression in self.partitions.items()
        }

    @property
    def marks(self) -> CommitProperties:
        """Commit properties that apply this layout to all subsequent writes."""
        return {_LAYOUT_KEY: asdict(self)}

    def write(
        self,
        rows: DataFrame,
        path: str,
        metrics: Sequence[Column],
        split_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        **options: Any,
    ) -> dict[str, Any]:
        """Write ``rows`` partitioned by ``split_by`` and then by this layout, and return the observed ``metrics``.

        A rebalance keeps the file count per partition low while splitting skewed partitions across tasks.
        Passing ``sort_by`` skips the rebalance. When no sort is required, rows are streamed to their
        output files, so a task never buffers all of them.
        """
        with_partitions_df = rows.withColumns(self.columns)
        observation = Observation()
        balanced_df = (
            with_partitions_df.hint("rebalance", *self.partitions)
            if self.partitions and not sort_by
            else with_partitions_df
        )
        output_df = balanced_df.observe(observation, *metrics)
        max_writers = OPEN_FILES_PER_TASK
        if sort_by or (self.partitions and self.sort_by):
            # Sorted rows arrive one partition at a time. With concurrent writers, Spark would sort them again.
            output_df = output_df.sortWithinPartitions(
                *split_by, *self.partitions, *self.sort_by, *sort_by
            )
            max_writers = 0
        settings = (
            {"spark.sql.maxConcurrentOutputFileWriters": str(max_writers)}
            if self.partitions
            else {}
        )
        with session_settings(rows.sparkSession, settings):
            output_df.write.options(**WRITE_OPTIONS, **options).partitionBy(
                *split_by, *self.partitions
            ).parquet(path)
        return observation.get

    def leaves(self, folder: Folder) -> list[str]:
        """Return the leaf directories that contain a write's data files."""
        return (
            folder.find("/".join(f"{name}=*" for name in self.partitions))
            if self.partitions
            else [folder.path]
        )


@dataclass(frozen=True)
class Version:
    """A table snapshot. Version 0 is the empty table before the first commit."""

    version_no: int = 0
    committed_ms: int = 0
    operation: str = "create"
    paths: list[str] = field(default_factory=list)
    marks: dict[str, Any] = field(default_factory=dict)

    @property
    def identity(self) -> list[int]:
        """The identifier that other tables store in their commit properties to reference this version."""
        return [self.version_no, self.committed_ms]

    @property
    def layout(self) -> Layout:
        """The layout used for writes from this version onward."""
        return Layout(**self.marks.get(_LAYOUT_KEY, {}))


class StagedWrite(NamedTuple):
    """Data that has been written but not yet committed. ``paths`` is empty if no rows were written."""

    paths: list[str]
    row_count: int


class BatchId(NamedTuple):
    """A writer name and a monotonically increasing batch number, used to detect replayed batches."""

    writer: str
    number: int

    @property
    def marks(self) -> CommitProperties:
        """Commit properties to store with the batch's data."""
        return {self.writer: self.number}

    def is_in(self, version: Version) -> bool:
        """Return whether this batch is already committed as of ``version``."""
        return version.marks.get(self.writer, -1) >= self.number


class Table:
    """A versioned Parquet table with a declared schema at an explicit location.

    Once the table is registered, every instance with the same ``catalog_name`` updates the catalog on commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        clock: Callable[[], int] = now_ms,
        catalog_name: str | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.schema = schema
        self.clock = clock
        self.catalog_name = catalog_name

    def current(self) -> Version:
        """Return the latest version. Version numbers are contiguous, so an exponential search avoids listing them."""

        def is_absent(version_no: int) -> bool:
            return not self.folder.exists(_version_file_path(version_no))

        latest_no, step = self.oldest_retained(), 1
        while not is_absent(latest_no + step):
            latest_no, step = latest_no + step, 2 * step
        latest_no += bisect_left(
            range(latest_no + 1, latest_no + step), True, key=is_absent
        )
        return self._load(_version_file_path(latest_no)) if latest_no else Version()

    def version(self, version_no: int) -> Version:
        """Load a version by number. Raises ``LookupError`` if it has expired or never existed."""
        if version_no < self.oldest_retained() or not self.folder.exists(
            _version_file_path(version_no)
        ):
            raise LookupError(f"{self.folder.path} has no version {version_no}")
        return self._load(_version_file_path(version_no))

    def history(self) -> DataFrame:
        """Return one row per stored version, even if expired, with its manifest ``path`` and data ``paths``."""
        self.folder.make("versions")
        manifest_schema = (
            "version_no long, committed_ms long, operation string, paths array<string>"
        )

        def resolve_path(path: Column) -> Column:
            return F.when(
                path.startswith("data/"), F.concat(F.lit(f"{self.folder.path}/"), path)
            ).otherwise(path)

        versions_df = self.spark.read.json(
            f"{self.folder.path}/versions", schema=manifest_schema, mode="FAILFAST"
        )
        return versions_df.withColumns(
            {"paths": F.transform("paths", resolve_path), "path": source_file()}
        )

    def oldest_retained(self) -> int:
        """Return the oldest retained version number. All earlier versions have expired."""
        return int(self.folder.last_name("retained_from/*") or 0)

    def expire_before(self, version_no: int) -> None:
        """Expire all versions before ``version_no`` without deleting their files."""
        if version_no > self.current().version_no:
            raise ValueError("The current version cannot expire")
        if version_no > self.oldest_retained():
            self.folder.create_text(f"retained_from/{version_no:012d}", "")

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version, by default the current one. Later commits don't affect the result."""
        return self.read_paths((version or self.current()).paths)

    def read_added(self, version: Version, since: Sequence[int] | None) -> DataFrame:
        """Read the paths in ``version`` that were added after the version identified by ``since``.

        Rewritten files count as added. If the earlier version is unknown or has expired, all paths are read.
        """
        previous_paths = set()
        with suppress(LookupError):
            if since and (previous_version := self.version(since[0])).identity == list(
                since
            ):
                previous_paths = set(previous_version.paths)
        return self.read_paths(
            [path for path in version.paths if path not in previous_paths]
        )

    def read_partitions(
        self, partition_cols: Sequence[str], values: Iterable[Sequence[int]]
    ) -> DataFrame:
        """Read the partitions matching ``values``, plus any paths that cannot be pruned by ``partition_cols``."""
        target_suffixes = {
            "".join(f"/{name}={value}" for name, value in zip(partition_cols, key))
            for key in values
        }
        suffix_by_path = {
            path: re.search(f"{_PARTITION_PATH_PATTERN}$", path)[1]
            for path in self.current().paths
        }
        paths = [
            path
            for path, suffix in suffix_by_path.items()
            if suffix in target_suffixes or f"/{partition_cols[0]}=" not in suffix
        ]
        return self.read_paths(paths)

    def read_paths(self, paths: Sequence[str]) -> DataFrame:
        """Read the given files or directories using the table schema."""
        if not paths:
            return create_literal_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def new_folder(self) -> UniqueFolder:
        """Return a unique staging directory that a later commit can add to the table."""
        return UniqueFolder(self.spark, f"{self.folder.path}/data", "rows")

    def stage(
        self, rows: DataFrame, layout: Layout | None = None, **options: Any
    ) -> StagedWrite:
        """Cast ``rows`` to the table schema and write them to a new, uncommitted directory; see ``Layout.write``."""
        folder = self.new_folder()
        layout = layout or self.current().layout
        conformed_df = rows.select(
            *(F.col(column.name).cast(column.dataType) for column in self.schema)
        )
        if not (
            row_count := layout.write(
                conformed_df, folder.path, [F.count("*").alias("rows")], **options
            )["rows"]
        ):
            folder.discard()
            return StagedWrite([], 0)
        return StagedWrite(layout.leaves(folder), row_count)

    def commit(
        self,
        base: Version,
        operation: str,
        paths: Iterable[str],
        properties: CommitProperties | None = None,
    ) -> Version:
        """Commit ``paths`` as the version after ``base``. Raises ``FileExistsError`` if ``base`` is stale."""
        committed_ms = max(self.clock(), base.committed_ms)
        version = Version(
            base.version_no + 1,
            committed_ms,
            operation,
            list(paths),
            {**base.marks, **(properties or {})},
        )
        self._save(version)
        if self._is_registered():
            self._point_catalog_at(version)
        return version

    def append(self, rows: DataFrame, batch: BatchId | None = None) -> int:
        """Append ``rows`` and return the number written. Empty input or an already committed ``batch`` is a no-op."""
        base = self.current()
        if batch and batch.is_in(base):
            return 0
        staged = self.stage(rows)
        if staged.paths:
            # Reload the base to preserve commits made during the write, so append-only jobs can share a table.
            base = self.current()
            self.commit(
                base,
                "append",
                base.paths + staged.paths,
                batch.marks if batch else None,
            )
        return staged.row_count

    def replace(
        self,
        rows: DataFrame,
        properties: CommitProperties | None = None,
        base: Version | None = None,
    ) -> int:
        """Overwrite the table with ``rows`` and return the row count. Pass the ``base`` they were computed from."""
        base = base or self.current()
        staged = self.stage(rows)
        self.commit(base, "replace", staged.paths, properties)
        return staged.row_count

    def adopt(self, path: str) -> "Table":
        """Add an existing Parquet file or unpartitioned directory. It is read in place and never modified."""
        base = self.current()
        path = Folder(self.spark, path).path
        if path not in base.paths:
            self.commit(base, "append", [*base.paths, path])
        return self

    def paths_without(self, version: Version, files: Iterable[str]) -> list[str]:
        """Return the paths of ``version`` excluding ``files``. Affected directories expand to their remaining files."""
        files = set(files)
        affected_dirs = {file.rpartition("/")[0] for file in files}.intersection(
            version.paths
        )
        paths = version.paths + sorted(
            plain_path(uri)
            for uri in self.read_paths(sorted(affected_dirs)).inputFiles()
        )
        if not files.issubset(paths):
            raise ValueError(
                f"{self.folder.path} has adopted nested folders, which can only be replaced as a whole"
            )
        return [
            path for path in paths if path not in affected_dirs and path not in files
        ]

    def register(self) -> None:
        """Create the catalog table if it does not exist, so the current version can be queried with SQL."""
        self.folder.make("empty")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({self.schema.toDDL()}) USING parquet LOCATION :location",
            {"name": self.catalog_name, "location": f"{self.folder.path}/empty"},
        )
        self._alter_catalog(
            f"TBLPROPERTIES ('{_OWNER_PROPERTY}' = :value)", self.folder.path
        )
        self._point_catalog_at(self.current())

    def _is_registered(self) -> bool:
        """Return whether the catalog entry belongs to this table rather than a same-named table in another lake."""
        was_registered = self.catalog_name and self.folder.exists("empty")
        if not (was_registered and self.spark.catalog.tableExists(self.catalog_name)):
            return False
        properties_df = self.spark.sql(
            "SHOW TBLPROPERTIES IDENTIFIER(:name)", {"name": self.catalog_name}
        )
        return dict(properties_df.collect()).get(_OWNER_PROPERTY) == self.folder.path

    def _save(self, version: Version) -> None:
        """Write the manifest. Table-owned paths are relative, so the table can be moved or accessed by another URI."""
        data_prefix = f"{self.folder.path}/data/"
        paths = [
            (
                f"data/{path.removeprefix(data_prefix)}"
                if path.startswith(data_prefix)
                else path
            )
            for path in version.paths
        ]
        self.folder.create_text(
            _version_file_path(version.version_no),
            json.dumps({**asdict(version), "paths": paths}),
        )

    def _load(self, manifest_path: str) -> Version:
        manifest = json.loads(self.folder.read_text(manifest_path))
        paths = [
            f"{self.folder.path}/{path}" if path.startswith("data/") else path
            for path in manifest.pop("paths")
        ]
        return Version(**manifest, paths=paths)

    def _point_catalog_at(self, version: Version) -> None:
        self._alter_catalog(
            "LOCATION :value",
            _build_glob_pattern(version.paths or [f"{self.folder.path}/empty"]),
        )

    def _alter_catalog(self, set_clause: str, value: str) -> None:
        self.spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) SET {set_clause}",
            {"name": self.catalog_name, "value": value},
        )


def extract_partition_path(path: str) -> Column:
    """Extract the ``/name=value`` directories directly above a file, or an empty string if it is unpartitioned."""
    return F.regexp_extract(path, f"{_PARTITION_PATH_PATTERN}/[^/]*$", 1)


def _version_file_path(version_no: int) -> str:
    return f"versions/{version_no:012d}.json"


def _build_glob_pattern(paths: Sequence[str]) -> str:
    """Build a glob pattern that matches exactly ``paths``, since a catalog table has a single location."""
    if len(paths) == 1:
        return paths[0]
    common_prefix = paths[0]
    while not all(path.startswith(f"{common_prefix}/") for path in paths):
        if "/" not in common_prefix:
            raise ValueError("A table in the catalog must lie on a single store")
        common_prefix = common_prefix.rpartition("/")[0]
    return (
        common_prefix
        + "/{"
        + ",".join(path[len(common_prefix) + 1 :] for path in paths)
        + "}"
    )
