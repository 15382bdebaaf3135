"""Feed API health metrics and coverage gap detection."""

import datetime
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.functions.numbers import floor_to
from gaugelake.functions.times import HOUR_MS, SECOND_MS
from gaugelake.operators.pages import CALL_KEY, HTTP_OK, describe_calls
from gaugelake.operators.sequences import compute_exact_quantiles
from gaugelake.sources.scratch import materialize

HTTP_TOO_MANY_REQUESTS = 429
FEED_KEY = ["feed_name", "dataset_id"]


def hourly_call_metrics(calls: DataFrame) -> DataFrame:
    """Deduplicate calls, then compute call, retry and failure counts and exact latency quantiles per UTC hour."""
    status = F.col("status")
    conditions = {
        "calls": F.lit(True),
        "retries": F.col("attempt") > 1,
        "throttled": status == HTTP_TOO_MANY_REQUESTS,
        "timeouts": status.isNull(),
        "other_failures": ~status.isin(HTTP_OK, HTTP_TOO_MANY_REQUESTS),
        "bad_bodies": (status == HTTP_OK) & ~F.col("is_readable"),
    }
    distinct_calls = (
        describe_calls(calls)
        .select(*CALL_KEY, "status", "sent_ms", "elapsed_ms", "is_readable")
        .distinct()
    )
    by_latency = distinct_calls.groupBy(
        floor_to("sent_ms", HOUR_MS).alias("hour_ms"), "elapsed_ms"
    )
    histogram = materialize(
        by_latency.agg(
            *(F.count_if(cond).alias(name) for name, cond in conditions.items())
        ),
        "latency",
    )
    counts = histogram.groupBy("hour_ms").agg(
        *(F.sum(name).alias(name) for name in conditions),
        F.max("elapsed_ms").alias("max_ms"),
    )
    quantiles = compute_exact_quantiles(
        histogram.dropna(subset="elapsed_ms"),
        ["hour_ms"],
        value="elapsed_ms",
        weight="calls",
        slice_width=SECOND_MS,
        median_ms=Fraction(1, 2),
        p95_ms=Fraction(95, 100),
    )
    return counts.join(quantiles, "hour_ms", "left").select(
        "hour_ms", *conditions, "median_ms", "p95_ms", "max_ms"
    )


def find_coverage_gaps(
    requests: DataFrame,
    outcomes: DataFrame,
    from_date: datetime.date,
    to_date: datetime.date,
) -> DataFrame:
    """Find date ranges within ``[from_date, to_date]`` not covered by a completed request, per feed and dataset.

    Ranges are clipped to the period and merged by start date, so each feed has at most one row per day.
    """
    start = F.col("start_date")
    end = F.col("end_date")
    covered_ranges = (
        requests.join(outcomes.filter("completed"), "request_id", "left_semi")
        .withColumns(
            {
                "start_date": F.greatest(start, F.lit(from_date)),
                "end_date": F.least(end, F.lit(to_date)),
            }
        )
        .filter(start <= end)
    )
    # Add a sentinel range just after the period so that each feed's trailing gap is detected.
    sentinel_date = F.date_add(F.lit(to_date), 1)
    sentinel_ranges = requests.withColumns(
        {"start_date": sentinel_date, "end_date": sentinel_date}
    )
    preceding_window = (
        Window.partitionBy(*FEED_KEY)
        .orderBy(start)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        covered_ranges.unionByName(sentinel_ranges)
        .groupBy(*FEED_KEY, start)
        .agg(F.max(end).alias("end_date"))
        .select(
            *FEED_KEY,
            F.coalesce(
                F.date_add(F.max(end).over(preceding_window), 1), F.lit(from_date)
            ).alias("gap_start"),
            F.date_sub(start, 1).alias("gap_end"),
        )
        .withColumn("gap_days", F.datediff("gap_end", "gap_start") + 1)
        .filter(F.col("gap_days") > 0)
    )
