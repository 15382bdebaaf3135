"""Detect stations that report identical data under different IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.readings import is_wet
from gaugelake.functions.times import epoch_day
from gaugelake.operators.graphs import connected_components
from gaugelake.operators.relational import join_aggregate, filter_not_null
from gaugelake.schemas import GAUGE_KEY, READING_KEY
from gaugelake.sources.scratch import ScratchTable


def copy_groups(raw: DataFrame, min_pairs: int = 8) -> DataFrame:
    """Group stations that have identical wet readings on any day, including transitive matches.

    Stations with the same fingerprint are linked to their minimum station ID rather than pairwise.
    """
    with ScratchTable(_daily_fingerprints(raw, min_pairs), "traces") as fingerprints:
        groups = fingerprints.rows.groupBy("trace").agg(
            F.min("station_id").alias("low"), F.count("*").alias("stations")
        )
        matches = join_aggregate(
            fingerprints.rows, groups.filter(F.col("stations") > 1), "trace"
        )
        components = connected_components(
            matches.select(F.col("station_id").alias("high"), "low")
        )
    component_sizes = components.groupBy("component").agg(
        F.count("*").alias("group_size")
    )
    return join_aggregate(components, component_sizes, "component").select(
        F.col("node").alias("station_id"),
        F.col("component").alias("group_id"),
        "group_size",
    )


def _daily_fingerprints(raw: DataFrame, min_pairs: int) -> DataFrame:
    """Compute a fingerprint of each gauge's daily set of (time, amount) pairs.

    The fingerprint combines the set size with two independent, order-insensitive 64-bit hashes. This allows
    partial aggregation and avoids collecting each day into a list. The collision probability is about 2^-128.
    """
    pairs = (
        filter_not_null(raw, *READING_KEY)
        .filter(is_wet())
        .select(*READING_KEY, "value")
        .distinct()
    )
    hashes = [
        F.bit_xor(F.xxhash64(F.lit(seed), "event_time_ms", "value")).alias(
            f"hash_{seed}"
        )
        for seed in (1, 2)
    ]
    return (
        pairs.groupBy(*GAUGE_KEY, epoch_day("event_time_ms").alias("day"))
        .agg(F.count("*").alias("pairs"), *hashes)
        .filter(F.col("pairs") >= min_pairs)
        .select(
            "station_id",
            F.struct("hash_1", "hash_2", "pairs", "day", "datatype").alias("trace"),
        )
    )
