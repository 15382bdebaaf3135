"""Transformation job that incrementally updates each station's percentage of missing readings.

The totals and the bookmark are in separate tables, and a run can fail between the two writes. Each version of
the totals therefore records its own ingestion high-water mark. A run starts from the later of that mark and
the bookmark, so every row is counted exactly once. The totals also record the raw table's version, which
lets the next run skip files that have already been processed.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from gaugelake.functions.times import DAY_MS
from gaugelake.operators import metrics
from gaugelake.operators.bookmarks import METRICS_JOB
from gaugelake.operators.metrics import ingested_between
from gaugelake.operators.sequences import add_running_totals, slice_by_width
from gaugelake.plans.bookmarks import Bookmark, get_high_water_mark
from gaugelake.plans.rewrite import delete_rows, replace_rows
from gaugelake.schemas import INT, LONG, build_schema
from gaugelake.sources.lake import Lake
from gaugelake.sources.literals import create_literal_df
from gaugelake.sources.scratch import ScratchTable, materialize
from gaugelake.sources.table import Table, Version

log = logging.getLogger(__name__)

_COUNTED_THROUGH_KEY = "counted_through"
_RAW_VERSION_KEY = "raw_version"
_BACKLOG_KEY = "backlog"
_ROLLBACK_KEY = "rollback"

BACKLOG_RUNS = build_schema(
    run_no=INT,
    from_ts=LONG,
    to_ts=LONG,
    rows_added=LONG,
    missing_added=LONG,
    stations_touched=LONG,
    stored_total=LONG,
)


@dataclass(frozen=True)
class UpdateReport:
    """Counts of rows processed and stations affected by an update. Truthy if there were new loads."""

    had_new_loads: bool = False
    rows: int = 0
    stations: int = 0

    def __bool__(self) -> bool:
        return self.had_new_loads


class StationMetricsJob:
    """Handles all writes to the metrics table. All job state is read from the lake."""

    def __init__(self, lake: Lake, run_ms: int, job_name: str = METRICS_JOB):
        self.raw = lake.raw
        self.metrics = lake.metrics
        self.bookmark = Bookmark(lake.bookmarks, job_name)
        self.run_ms = run_ms

    def counted_through(self) -> int:
        """Return the ingestion timestamp through which raw rows are included in the stored totals."""
        return max(
            self.bookmark.stamp,
            self.metrics.current().marks.get(_COUNTED_THROUGH_KEY, self.bookmark.stamp),
        )

    def _unseen_files(self, raw_version: Version | None = None) -> DataFrame:
        return self.raw.read_added(
            raw_version or self.raw.current(),
            self.metrics.current().marks.get(_RAW_VERSION_KEY),
        )

    def stage(self, staging: Table) -> None:
        """Overwrite ``staging`` with the counts that the next update would add."""
        staging.replace(
            metrics.missing_counts(
                self._unseen_files().filter(ingested_between(self.counted_through()))
            )
        )

    def update(self) -> UpdateReport:
        """Add the rows ingested since the last run to the totals, then advance the bookmark."""
        raw_version = self.raw.current()
        base_version = self.metrics.current()
        lower_ts = self.counted_through()
        rows = self._unseen_files(raw_version)
        upper_ts = get_high_water_mark(rows, lower_ts)
        if upper_ts > lower_ts:
            increment = metrics.missing_counts(
                rows.filter(ingested_between(lower_ts, upper_ts))
            )
            observation = Observation()
            totals = metrics.add_increment(
                self.metrics.read(base_version),
                increment,
                self.run_ms,
                keep_counts=True,
            )
            totals = totals.observe(
                observation,
                F.sum("total_new").alias("rows"),
                F.count("total_new").alias("stations"),
            )
            self.metrics.replace(
                totals,
                {
                    _COUNTED_THROUGH_KEY: upper_ts,
                    _RAW_VERSION_KEY: raw_version.identity,
                },
                base_version,
            )
            report = UpdateReport(
                True, observation.get["rows"] or 0, observation.get["stations"]
            )
            log.info(
                "Counted the loads after %d through %d: %s", lower_ts, upper_ts, report
            )
        else:
            report = UpdateReport()
            log.info("Nothing was ingested after %d", lower_ts)
        self.bookmark.advance(upper_ts, self.run_ms)
        return report

    def rebuild(self) -> None:
        """Recompute the totals from the full raw table. Readers see the old totals until the new ones are committed.

        No scratch table is needed, and no version references files left by an interrupted rebuild. The bookmark is set
        to the latest ingestion timestamp, even if it was ahead of all data, so that the next load is counted.
        """
        raw_version = self.raw.current()
        rows = self.raw.read(raw_version)
        upper_ts = get_high_water_mark(rows, 0)
        self.bookmark.retreat(upper_ts, self.run_ms)
        counts = metrics.missing_counts(rows.filter(ingested_between(0, upper_ts)))
        totals = metrics.add_increment(self.metrics.read_paths([]), counts, self.run_ms)
        self.metrics.replace(
            totals,
            {
                _COUNTED_THROUGH_KEY: upper_ts,
                _RAW_VERSION_KEY: raw_version.identity,
                _ROLLBACK_KEY: None,
            },
        )
        self.bookmark.advance(upper_ts, self.run_ms)

    def repair(self) -> DataFrame:
        """Correct station counters that differ from the raw rows processed so far, and return the repairs."""
        self._refuse_during_rollback()
        processed_rows = self.raw.read().filter(
            ingested_between(0, self.counted_through())
        )
        repairs = materialize(
            metrics.find_required_repairs(self.metrics.read(), processed_rows),
            "repairs",
        )
        replace_rows(
            self.metrics,
            metrics.build_repaired_rows(repairs, self.run_ms),
            keys=repairs.select("station_id"),
        )
        return repairs

    def roll_back(self, after_ts: int, through_ts: int) -> None:
        """Subtract the loads in an ingestion timestamp range from the totals, then delete their raw rows.

        Rollback progress is committed with the totals, so a restart never subtracts the same rows twice.
        """
        ts_range = [after_ts, through_ts]
        base_version = self.metrics.current()
        pending_rollback = self._unfinished_rollback()
        if pending_rollback and pending_rollback["span"] != ts_range:
            self._refuse_during_rollback()
        rollback = pending_rollback or {
            "id": base_version.version_no + 1,
            "span": ts_range,
            "taken_back_through": max(after_ts, 0),
        }
        lower_ts = rollback["taken_back_through"]
        upper_ts = min(through_ts, self.counted_through())
        if upper_ts > lower_ts:
            rollback_counts = metrics.missing_counts(
                self.raw.read().filter(ingested_between(lower_ts, upper_ts))
            )
            totals = metrics.subtract_increment(
                self.metrics.read(base_version), rollback_counts, self.run_ms
            )
            self.metrics.replace(
                totals,
                {_ROLLBACK_KEY: {**rollback, "taken_back_through": upper_ts}},
                base_version,
            )
        completion_properties = (
            {_ROLLBACK_KEY: rollback["id"]}
            if pending_rollback or upper_ts > lower_ts
            else None
        )
        delete_rows(
            self.raw, ingested_between(after_ts, through_ts), completion_properties
        )

    def _unfinished_rollback(self) -> dict | None:
        rollback = self.metrics.current().marks.get(_ROLLBACK_KEY)
        return (
            rollback
            if rollback
            and rollback["id"] != self.raw.current().marks.get(_ROLLBACK_KEY)
            else None
        )

    def _refuse_during_rollback(self) -> None:
        if rollback := self._unfinished_rollback():
            raise RuntimeError(
                f"Finish the rollback of the stamps {rollback['span']} first"
            )

    def catch_up(self, num_splits: int = 4) -> DataFrame:
        """Process the backlog in runs of whole loads, each with a row budget of ``1 / num_splits`` of the backlog.

        The raw table is scanned once. The budget and completed runs are committed with the totals, so an
        interrupted catch-up resumes at its next run. Returns one row per run (fewer than ``2 * num_splits``)
        with the counts it added and the sum of all stored totals afterwards.
        """
        lower_ts = self.counted_through()
        self.bookmark.advance(lower_ts, self.run_ms)
        counts = metrics.missing_counts(
            self._unseen_files().filter(ingested_between(lower_ts)),
            ["station_id", "ingestion_ts"],
        )
        with ScratchTable(
            counts, "backlog", rows=F.sum("total_new"), last=F.max("ingestion_ts")
        ) as pending_counts:
            if pending_counts.measures["rows"] is None:
                return create_literal_df(self.raw.spark, [], BACKLOG_RUNS)
            backlog = self.metrics.current().marks.get(_BACKLOG_KEY)
            if not backlog or backlog["last"] <= lower_ts:
                backlog = {
                    "budget": -(-pending_counts.measures["rows"] // num_splits),
                    "runs": [],
                }
            backlog["last"] = pending_counts.measures["last"]
            loads = pending_counts.rows.groupBy("ingestion_ts").agg(
                F.sum("total_new").alias("rows")
            )
            running_totals = add_running_totals(
                slice_by_width(loads, "ingestion_ts", DAY_MS),
                [],
                ["ingestion_ts"],
                reached="rows",
            )
            with ScratchTable(running_totals, "backlog-loads") as pending_loads:
                processed_count = 0
                while lower_ts < backlog["last"]:
                    upper_ts = _find_batch_end_ts(
                        pending_loads.rows,
                        lower_ts,
                        processed_count + backlog["budget"],
                    )
                    processed_count += self._add_backlog_run(
                        pending_counts.rows, lower_ts, upper_ts, backlog
                    )
                    self.bookmark.advance(upper_ts, self.run_ms)
                    lower_ts = upper_ts
        return create_literal_df(self.raw.spark, backlog["runs"], BACKLOG_RUNS)

    def _add_backlog_run(
        self, pending_counts: DataFrame, lower_ts: int, upper_ts: int, backlog: dict
    ) -> int:
        """Commit one run together with its entry in ``backlog``, and return the number of rows it added."""
        base_version = self.metrics.current()
        observation = Observation()
        sum_exprs = [F.sum(name).alias(name) for name in ("total_new", "missing_new")]
        increment = (
            pending_counts.filter(ingested_between(lower_ts, upper_ts))
            .groupBy("station_id")
            .agg(*sum_exprs)
        )
        totals = metrics.add_increment(
            self.metrics.read(base_version), increment, self.run_ms, keep_counts=True
        )
        metric_exprs = (
            *sum_exprs,
            F.count("total_new").alias("stations"),
            F.sum("total_observations").alias("stored"),
        )
        staged = self.metrics.stage(totals.observe(observation, *metric_exprs))
        row_count, missing_count, station_count, stored_total = map(
            observation.get.get, ("total_new", "missing_new", "stations", "stored")
        )
        backlog["runs"].append(
            [
                len(backlog["runs"]) + 1,
                lower_ts,
                upper_ts,
                row_count,
                missing_count,
                station_count,
                stored_total,
            ]
        )
        self.metrics.commit(
            base_version,
            "replace",
            staged.paths,
            {_COUNTED_THROUGH_KEY: upper_ts, _BACKLOG_KEY: backlog},
        )
        log.info(
            "Caught up through %d with %d rows of %d stations",
            upper_ts,
            row_count,
            station_count,
        )
        return row_count


def _find_batch_end_ts(loads: DataFrame, after_ts: int, row_limit: int) -> int:
    """Return the last ingestion timestamp with a running row count within ``row_limit``, or the next if none fits."""
    last_ts_within_limit = F.max(
        F.when(F.col("reached") <= row_limit, F.col("ingestion_ts"))
    )
    return (
        loads.filter(ingested_between(after_ts))
        .agg(F.coalesce(last_ts_within_limit, F.min("ingestion_ts")))
        .first()[0]
    )
