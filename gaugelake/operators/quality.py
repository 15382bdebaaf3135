"""Data completeness metrics by station, period, flag and load."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.functions.numbers import floor_div, percentage
from gaugelake.functions.readings import count_missing, is_missing
from gaugelake.functions.times import DAY_MS, HOUR_MS, epoch_day, utc_day, utc_month
from gaugelake.operators.metrics import missing_counts
from gaugelake.operators.readings import by_reading
from gaugelake.operators.relational import filter_not_null
from gaugelake.operators.sequences import (
    compute_exact_quantiles,
    add_running_totals,
    slice_by_width,
)
from gaugelake.schemas import GAUGE_KEY
from gaugelake.sources.scratch import ScratchTable, materialize


def missing_cube(raw: DataFrame) -> DataFrame:
    """Build a missing-rate cube by station, datatype and month, pre-aggregating to avoid expanding raw rows."""
    dimensions = [*GAUGE_KEY, "event_month"]
    counts = missing_counts(
        raw.withColumn("event_month", utc_month("event_time_ms")), dimensions
    )
    total = F.sum("total_new")
    missing = F.sum("missing_new")
    return counts.cube(*dimensions).agg(
        total.alias("total_observations"),
        missing.alias("missing_observations"),
        percentage(missing, total).alias("missing_percentage"),
    )


def weekly_missing_rate(raw: DataFrame) -> DataFrame:
    """Compute the missing rate for the trailing 7 days and the 7 days before that, per station and day.

    The window runs over daily aggregates, so its partition size is bounded by the number of days.
    """
    daily_counts = missing_counts(
        raw.withColumn("day", epoch_day("event_time_ms")), ["station_id", "day"]
    )
    station_window = Window.partitionBy("station_id").orderBy("day")
    week_window = station_window.rangeBetween(-6, 0)
    previous_week_window = station_window.rangeBetween(-13, -7)
    total = F.sum("total_new")
    missing = F.sum("missing_new")
    rolling_counts = daily_counts.select(
        "station_id",
        F.date_from_unix_date("day").alias("event_day"),
        F.col("total_new").alias("day_total"),
        F.col("missing_new").alias("day_missing"),
        total.over(week_window).alias("week_total"),
        missing.over(week_window).alias("week_missing"),
        total.over(previous_week_window).alias("earlier_total"),
        missing.over(previous_week_window).alias("earlier_missing"),
    )
    percentages = {
        "week_percentage": percentage("week_missing", "week_total"),
        "previous_week_percentage": percentage("earlier_missing", "earlier_total"),
    }
    return rolling_counts.withColumns(percentages).drop(
        "earlier_total", "earlier_missing"
    )


def coverage(
    raw: DataFrame, silent_before_ms: int, slice_ms: int = DAY_MS
) -> DataFrame:
    """Return each station's event time range, days reported, longest gap, and whether it has stopped reporting.

    Gaps are computed within each time slice of a day, then across slices using one summary row per slice.
    """

    def build_gap(start: Column, end: Column) -> Column:
        return F.when(
            start.isNotNull(),
            F.struct((end - start).alias("length"), (-start).alias("earliness")),
        )

    event_time = F.col("event_time_ms")
    max_ingestion_ts = F.max("ingestion_ts").alias("ingestion_ts")
    slice_stats = (
        filter_not_null(raw, "station_id", "event_time_ms")
        .groupBy("event_time_ms", "station_id")
        .agg(max_ingestion_ts)
        .withColumns(
            {"day": epoch_day(event_time), "slice": floor_div(event_time, slice_ms)}
        )
        .withColumn(
            "previous",
            F.lag(event_time).over(
                Window.partitionBy("slice", "day", "station_id").orderBy(event_time)
            ),
        )
        .groupBy("slice", "day", "station_id")
        .agg(
            F.min(event_time).alias("first"),
            F.max(event_time).alias("last"),
            F.max(build_gap(F.col("previous"), event_time)).alias("inner_gap"),
            max_ingestion_ts,
        )
    )
    longest_gap = F.max(
        F.greatest("inner_gap", build_gap(F.col("previous"), F.col("first")))
    )
    return (
        slice_stats.withColumn(
            "previous",
            F.lag("last").over(Window.partitionBy("station_id").orderBy("first")),
        )
        .groupBy("station_id")
        .agg(
            F.min("first").alias("first_event_ms"),
            F.max("last").alias("last_event_ms"),
            F.count_if(~F.col("day").eqNullSafe(epoch_day("previous"))).alias(
                "days_reported"
            ),
            longest_gap["length"].alias("longest_gap_ms"),
            (-longest_gap["earliness"]).alias("gap_start_ms"),
            F.max("ingestion_ts").alias("last_ingestion_ts"),
        )
        .withColumn(
            "is_silent",
            F.coalesce(F.col("last_ingestion_ts") < silent_before_ms, F.lit(True)),
        )
    )


def flag_profile(raw: DataFrame) -> DataFrame:
    """Return each flag's occurrence, row and station counts, and the missing rate of rows with that flag."""
    counts = raw.groupBy("station_id", "attributes").agg(
        F.count("*").alias("rows"), count_missing().alias("missing")
    )
    is_first_occurrence = ~F.get("attributes", F.col("index") - 1).eqNullSafe(
        F.col("flag")
    )
    station_counts = (
        counts.withColumn("attributes", F.sort_array("attributes"))
        .select("*", F.posexplode("attributes").alias("index", "flag"))
        .filter(F.isnotnull("flag"))
        .groupBy("flag", "station_id")
        .agg(
            F.sum("rows").alias("occurrences"),
            F.sum(F.when(is_first_occurrence, F.col("rows"))).alias("rows"),
            F.sum(F.when(is_first_occurrence, F.col("missing"))).alias("missing"),
        )
    )
    return station_counts.groupBy("flag").agg(
        F.sum("occurrences").alias("occurrences"),
        F.sum("rows").alias("row_count"),
        F.count("station_id").alias("stations"),
        F.sum("missing").alias("missing_count"),
        percentage(F.sum("missing"), F.sum("rows")).alias("missing_percentage"),
    )


def detect_anomalous_loads(
    raw: DataFrame, baseline_loads: int = 28, loads_per_block: int = 10_000
) -> DataFrame:
    """Compare each load's row count and missing rate to a trailing baseline, with a 2x alert threshold.

    Loads are numbered and partitioned into blocks that overlap, so a block's first loads have a full baseline.
    """
    loads = materialize(missing_counts(raw, ["ingestion_ts"]), "loads")
    numbered = add_running_totals(
        slice_by_width(loads, "ingestion_ts", DAY_MS),
        [],
        ["ingestion_ts"],
        load_no=F.lit(1),
    )
    block_size = max(loads_per_block, baseline_loads)
    block_id = floor_div("load_no", block_size)
    last_block_id = floor_div(F.col("load_no") + baseline_loads, block_size)
    baseline_window = (
        Window.partitionBy("block").orderBy("load_no").rowsBetween(-baseline_loads, -1)
    )
    with_baseline = (
        numbered.withColumn("block", F.explode(F.sequence(block_id, last_block_id)))
        .withColumns(
            {
                "base_loads": F.count("*").over(baseline_window),
                "base_rows": F.sum("total_new").over(baseline_window),
                "base_missing": F.sum("missing_new").over(baseline_window),
            }
        )
        .filter(F.col("block") == block_id)
    )

    def multiply_decimal(left: str, right: str) -> Column:
        return F.col(left).cast("decimal(18, 0)") * F.col(right).cast("decimal(18, 0)")

    baseline_rows = F.col("base_rows")
    scaled_rows = multiply_decimal("total_new", "base_loads")
    missing_alert = multiply_decimal("missing_new", "base_rows") > 2 * multiply_decimal(
        "base_missing", "total_new"
    )
    size_alert = (scaled_rows > 2 * baseline_rows) | (2 * scaled_rows < baseline_rows)
    return with_baseline.select(
        "ingestion_ts",
        F.col("total_new").alias("row_count"),
        percentage("missing_new", "total_new").alias("missing_percentage"),
        F.try_divide("base_rows", "base_loads").alias("baseline_rows"),
        percentage("base_missing", "base_rows").alias("baseline_percentage"),
        F.coalesce(missing_alert, F.lit(False)).alias("missing_alert"),
        F.coalesce(size_alert, F.lit(False)).alias("size_alert"),
    )


def arrival_lags(raw: DataFrame, late_threshold_ms: int = DAY_MS) -> DataFrame:
    """Summarize the lag from event time to first ingestion per event day, with exact median and 95th percentile."""
    lag = F.col("lag_ms")
    first_arrivals = by_reading(filter_not_null(raw, "ingestion_ts")).agg(
        (F.min("ingestion_ts") - F.col("event_time_ms")).alias("lag_ms")
    )
    late_station = F.when(lag > late_threshold_ms, F.col("station_id")).alias(
        "late_station"
    )
    reading_lags = first_arrivals.select(
        utc_day("event_time_ms").alias("event_day"), lag, late_station
    )
    with ScratchTable(reading_lags, "lags") as lag_table:
        return materialize(_summarize_lags(lag_table.rows), "lags-by-day")


def _summarize_lags(lags: DataFrame) -> DataFrame:
    lag = F.col("lag_ms")
    counts = lags.groupBy("event_day").agg(
        F.count("*").alias("readings"),
        F.count_if(lag < 0).alias("early_readings"),
        F.count("late_station").alias("late_readings"),
        F.count_distinct("late_station").alias("late_stations"),
        F.max(lag).alias("max_lag_ms"),
    )
    quantiles = compute_exact_quantiles(
        lags.withColumn("readings", F.lit(1)),
        ["event_day"],
        value="lag_ms",
        weight="readings",
        slice_width=HOUR_MS,
        median_lag_ms=Fraction(1, 2),
        p95_lag_ms=Fraction(95, 100),
    )
    return counts.join(quantiles, "event_day").select(
        *counts.columns[:-1], "median_lag_ms", "p95_lag_ms", "max_lag_ms"
    )


def find_missing_heavy_hitters(
    raw: DataFrame, min_fraction: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Return stations that account for at least ``min_fraction`` of all missing readings.

    The counts are exact. Partial aggregation limits the shuffle to one count per station and task.
    """
    missing_rows = filter_not_null(raw, "station_id").filter(is_missing())
    counts = missing_rows.groupBy("station_id").agg(
        F.count("*").alias("estimated_missing")
    )
    with_total = counts.withColumn(
        "all_missing", counts.agg(F.sum("estimated_missing")).scalar()
    )
    return with_total.filter(
        F.col("estimated_missing") * min_fraction.denominator
        >= F.col("all_missing") * min_fraction.numerator
    )
