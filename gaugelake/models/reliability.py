"""Cluster stations by failure rates with k-means.

Centroids are initialized from equal-sized buckets of stations ranked by missing rate, which MLlib's k-means
does not support. The result is deterministic and, since no iteration increases the squared error, never worse
than that initial bucketing. Each iteration is one aggregation over the stations and collects one row per cluster.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.readings import is_missing
from gaugelake.functions.times import DAY_MS
from gaugelake.operators.relational import filter_not_null
from gaugelake.operators.sequences import add_running_totals, slice_by_range
from gaugelake.sources.scratch import ScratchTable

RATE_COLUMNS = ("missing_share", "zero_share", "late_share")
Point = tuple[float, ...]


def compute_failure_rates(
    raw: DataFrame, min_rows: int = 20, late_after_ms: int = DAY_MS
) -> DataFrame:
    """Compute the rates of missing, zero and late-arriving readings per station with at least ``min_rows`` rows."""
    is_late = F.col("ingestion_ts") - F.col("event_time_ms") > late_after_ms
    conditions = zip(RATE_COLUMNS, (is_missing(), F.col("value") == 0, is_late))
    return (
        filter_not_null(raw, "station_id")
        .groupBy("station_id")
        .agg(
            F.count("*").alias("rows"),
            *(
                (F.count_if(cond) / F.count("*")).alias(name)
                for name, cond in conditions
            ),
        )
        .filter(F.col("rows") >= min_rows)
        .drop("rows")
    )


def cluster_stations(
    rates: DataFrame, k: int = 4, tolerance: float = 0.004
) -> DataFrame:
    """Add ``cluster_no``, ordered by ascending mean missing rate, and the ``distance`` to the cluster's centroid.

    Iteration stops when no centroid moves by more than ``tolerance``. At that point, no other centroid is
    closer to a station than its assigned one by more than twice the tolerance.
    """
    scratch = ScratchTable(rates, "shares", stations=F.count("*"))
    points = scratch.rows
    if not scratch.measures["stations"]:
        return points.withColumns({"cluster_no": F.lit(1), "distance": F.lit(0.0)})

    centroids = _init_centroids(points, scratch.measures["stations"], k)
    while True:
        assigned = _assign_clusters(points, centroids)
        means = {
            row.cluster: row[1:]
            for row in sorted(assigned.groupBy("cluster").avg(*RATE_COLUMNS).collect())
        }
        if len(means) < k and (outlier := _farthest_point(assigned)):
            centroids = [*means.values(), outlier]
        elif (
            len(means) < len(centroids)
            or max(math.dist(centroids[i], mean) for i, mean in means.items())
            > tolerance
        ):
            centroids = list(means.values())
        else:
            break

    by_missing_rate = sorted(means, key=means.get)
    cluster_numbers = F.lit([by_missing_rate.index(cluster) + 1 for cluster in means])
    cluster = F.col("cluster")
    distance = F.sqrt(_squared_distances(list(means.values()))[cluster])
    return assigned.select(
        *points.columns,
        cluster_numbers[cluster].alias("cluster_no"),
        distance.alias("distance"),
    )


def _init_centroids(points: DataFrame, num_stations: int, k: int) -> list[Point]:
    order_by = ["missing_share", "station_id"]
    ranked = add_running_totals(
        slice_by_range(points, order_by), [], order_by, place=F.lit(1)
    )
    bucket_size, remainder = divmod(num_stations, k)
    upper_bounds = [i * bucket_size + min(i, remainder) for i in range(1, k + 1)]
    bucket = sum((F.col("place") > bound).cast("int") for bound in upper_bounds)
    return [
        tuple(row[1:])
        for row in sorted(ranked.groupBy(bucket).avg(*RATE_COLUMNS).collect())
    ]


def _squared_distances(centroids: list[Point]) -> Column:
    terms = (
        " + ".join(f"pow({name} - {x!r}D, 2)" for name, x in zip(RATE_COLUMNS, point))
        for point in centroids
    )
    return F.expr(f"array({', '.join(terms)})")


def _assign_clusters(points: DataFrame, centroids: list[Point]) -> DataFrame:
    return points.withColumn("squared", _squared_distances(centroids)).selectExpr(
        "*",
        "array_min(squared) AS nearest",
        "int(array_position(squared, array_min(squared))) - 1 AS cluster",
    )


def _farthest_point(assigned: DataFrame) -> Point | None:
    """Return the point farthest from its centroid, for reseeding an empty cluster.

    Only clusters with multiple distinct points are considered.
    """
    point = F.struct(*RATE_COLUMNS)
    splittable_clusters = (
        assigned.groupBy("cluster")
        .agg(
            F.max(F.struct("nearest", *RATE_COLUMNS)).alias("farthest"),
            (F.min(point) != F.max(point)).alias("varied"),
        )
        .filter("varied")
    )
    farthest = splittable_clusters.agg(F.max("farthest")).first()[0]
    return farthest[1:] if farthest else None
