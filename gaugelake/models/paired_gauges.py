"""Impute one gauge's missing readings from a second gauge at the same station."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.readings import is_measured, is_missing
from gaugelake.operators.relational import join_aggregate, filter_not_null


def impute_from_pair(
    raw: DataFrame, target: str = "RAIN15", paired: str = "WEIGH15", min_pairs: int = 10
) -> DataFrame:
    """Impute missing ``target`` readings from ``paired`` ones using a per-station regression through the origin.

    Both gauges' latest values come from one aggregation by station and event time, which avoids a self-join.
    """

    def latest_value(datatype: str) -> Column:
        return F.max(
            F.when(F.col("datatype") == datatype, F.struct("ingestion_ts", "value"))
        )["value"]

    x = F.col("paired_value")
    y = F.col("target_value")
    pairs = (
        filter_not_null(raw, "station_id", "event_time_ms")
        .filter(F.col("datatype").isin(target, paired))
        .groupBy("event_time_ms", "station_id")
        .agg(
            latest_value(paired).alias("paired_value"),
            latest_value(target).alias("target_value"),
        )
        .filter(is_measured(x))
    )
    slope = F.try_divide(F.sum((x * y).cast("double")), F.sum((x * x).cast("double")))
    coefficients = (
        pairs.filter(is_measured(y))
        .groupBy("station_id")
        .agg(F.count("*").alias("training_pairs"), slope.alias("slope"))
        .filter((F.col("training_pairs") >= min_pairs) & F.isnotnull("slope"))
    )
    return join_aggregate(
        pairs.filter(is_missing(y)), coefficients, "station_id"
    ).select(
        "station_id",
        "event_time_ms",
        x,
        "training_pairs",
        "slope",
        (F.col("slope") * x).alias("estimate"),
    )
