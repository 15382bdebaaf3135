"""Compute and incrementally update missing-reading metrics per station."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.numbers import or_zero, percentage
from gaugelake.functions.readings import MISSING_VALUE, count_missing
from gaugelake.functions.times import DAY_MS
from gaugelake.operators.relational import filter_not_null
from gaugelake.operators.sequences import add_running_totals, slice_by_width


def ingested_between(after: int, through: int | None = None) -> Column:
    """Build the filter ``after < ingestion_ts <= through``, with literal bounds for Parquet predicate pushdown."""
    ingestion_ts = F.col("ingestion_ts")
    return (
        ingestion_ts > after
        if through is None
        else (ingestion_ts > after) & (ingestion_ts <= through)
    )


def missing_counts(
    df: DataFrame,
    keys: Sequence[str] = ("station_id",),
    value_column: str = "value",
    sentinel: int = MISSING_VALUE,
) -> DataFrame:
    """Count all rows (``total_new``) and rows with the missing-value sentinel (``missing_new``) per non-null key."""
    counts = F.count("*").alias("total_new"), count_missing(
        value_column, sentinel
    ).alias("missing_new")
    return filter_not_null(df, *keys).groupBy(*keys).agg(*counts)


def observation_counts() -> list[Column]:
    """Return aggregates for the metrics table's total count, missing count and missing percentage."""
    total, missing = F.count("*"), count_missing()
    return [
        total.alias("total_observations"),
        missing.alias("missing_observations"),
        percentage(missing, total).alias("missing_percentage"),
    ]


def add_increment(
    metrics: DataFrame,
    increment: DataFrame,
    run_ms: int,
    stations: str = "all",
    keep_counts: bool = False,
) -> DataFrame:
    """Add incremental counts to the metrics. Stations absent from the increment are unchanged.

    ``stations`` selects the rows to return: ``all``, ``stored`` (in ``metrics``) or ``touched`` (in ``increment``).
    If ``keep_counts`` is true, the result also includes the increment's columns.
    """
    total = or_zero("total_observations") + F.col("total_new")
    missing = or_zero("missing_observations") + F.col("missing_new")
    updates = {
        "total_observations": total,
        "missing_observations": missing,
        "missing_percentage": percentage(missing, total),
        "last_updated_ts": F.lit(run_ms),
    }
    has_update = F.isnotnull("total_new")
    joined = metrics.join(
        increment,
        "station_id",
        {"all": "full", "stored": "left", "touched": "right"}[stations],
    )
    merged = joined.withColumns(
        {
            name: F.when(has_update, expr).otherwise(F.col(name))
            for name, expr in updates.items()
        }
    )
    return merged if keep_counts else merged.select(*metrics.columns)


def subtract_increment(
    metrics: DataFrame, increment: DataFrame, run_ms: int
) -> DataFrame:
    """Subtract incremental counts from the metrics without adding or removing stations."""
    negated = increment.withColumns(
        {name: -F.col(name) for name in ("total_new", "missing_new")}
    )
    return add_increment(metrics, negated, run_ms, stations="stored")


def find_required_repairs(metrics: DataFrame, processed_rows: DataFrame) -> DataFrame:
    """Return stations whose stored and recomputed counts differ, each with an insert, update or delete action."""
    stored_counts = metrics.select(
        "station_id",
        F.col("total_observations").alias("stored_total"),
        F.col("missing_observations").alias("stored_missing"),
        F.lit(True).alias("is_stored"),
    )
    total = or_zero("total_new")
    missing = or_zero("missing_new")
    is_match = total.eqNullSafe(F.col("stored_total")) & missing.eqNullSafe(
        F.col("stored_missing")
    )
    action = (
        F.when(F.isnull("is_stored"), "insert")
        .when(F.isnull("total_new"), "delete")
        .when(~is_match, "update")
    )
    return (
        stored_counts.join(missing_counts(processed_rows), "station_id", "full")
        .select(
            "station_id",
            action.alias("repair"),
            "stored_total",
            "stored_missing",
            total.alias("true_total"),
            missing.alias("true_missing"),
            percentage(missing, total).alias("true_percentage"),
        )
        .filter(F.isnotnull("repair"))
    )


def build_repaired_rows(repairs: DataFrame, run_ms: int) -> DataFrame:
    """Build the metrics rows to upsert for the stations in ``repairs``, excluding deletes."""
    return repairs.filter(F.col("repair") != "delete").select(
        "station_id",
        F.col("true_total").alias("total_observations"),
        F.col("true_missing").alias("missing_observations"),
        F.col("true_percentage").alias("missing_percentage"),
        F.lit(run_ms).alias("last_updated_ts"),
    )


def history_by_load(raw: DataFrame) -> DataFrame:
    """Return counts per station and load, with the station's cumulative metrics as of that load."""
    load_counts = missing_counts(
        raw.filter(ingested_between(after=0)), ["station_id", "ingestion_ts"]
    )
    return add_running_totals(
        slice_by_width(load_counts, "ingestion_ts", 7 * DAY_MS),
        ["station_id"],
        ["ingestion_ts"],
        total_observations="total_new",
        missing_observations="missing_new",
    ).withColumn(
        "missing_percentage", percentage("missing_observations", "total_observations")
    )
