"""Data quality checks for the raw and metrics tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.functions.hashing import row_hash
from gaugelake.functions.readings import flag_count, is_missing
from gaugelake.functions.times import epoch_ms_to_timestamp
from gaugelake.operators.metrics import missing_counts
from gaugelake.operators.records import normalize, validate
from gaugelake.operators.relational import (
    prefilter_by_keys,
    rank_top_n,
    filter_not_null,
)
from gaugelake.sources.scratch import ScratchTable

_CONVERTED_COLUMNS = ("station_id", "datatype", "value", "event_time_ms", "attributes")


def _count_if_or_null(condition: Column) -> Column:
    """Count matching rows, returning null for an empty table so that it is not mistaken for a passing check."""
    return F.sum(F.when(condition, 1).otherwise(0))


def required_field_checks() -> list[Column]:
    """Return aggregates that count the raw rows missing each required field."""

    def is_blank(name: str) -> Column:
        return F.isnull(name) | (F.col(name) == "")

    return [
        _count_if_or_null(is_blank("station_id")).alias("missing_station"),
        _count_if_or_null(is_blank("datatype")).alias("missing_datatype"),
        _count_if_or_null(F.isnull("event_time_ms")).alias("missing_event_time"),
        _count_if_or_null(F.isnull("ingestion_ts")).alias("missing_ingestion_ts"),
    ]


def time_range_checks() -> list[Column]:
    """Return aggregates for the earliest and latest raw event times, in whole UTC seconds."""
    return [
        epoch_ms_to_timestamp(F.min("event_time_ms")).alias("min_event_time"),
        epoch_ms_to_timestamp(F.max("event_time_ms")).alias("max_event_time"),
    ]


def missing_rate_checks() -> list[Column]:
    """Return aggregates for the count and percentage of missing readings in the raw table."""
    missing_count = _count_if_or_null(is_missing())
    missing_pct = F.try_divide(missing_count.cast("double") * 100, F.count("*"))
    return [missing_count.alias("missing_count"), missing_pct.alias("missing_pct")]


def bounds_check() -> Column:
    """Return an aggregate that counts metrics rows with a percentage outside 0 to 100, ignoring null and NaN."""
    missing_pct = F.col("missing_percentage")
    return F.count_if(~missing_pct.between(0, 100) & ~F.isnan(missing_pct)).alias(
        "out_of_bounds"
    )


def counter_check() -> Column:
    """Return an aggregate that counts metrics rows with more missing than total observations."""
    return F.count_if(
        F.col("missing_observations") > F.col("total_observations")
    ).alias("invalid_rows")


def ingestion_audit(raw: DataFrame) -> DataFrame:
    """Compute all raw table checks in a single scan and return them as one row."""
    checks = [*required_field_checks(), *time_range_checks(), *missing_rate_checks()]
    return raw.agg(F.count("*").alias("row_count"), *checks)


def metrics_audit(metrics: DataFrame) -> DataFrame:
    """Compute all metrics table checks in a single scan and return them as one row."""
    return metrics.agg(F.count("*").alias("row_count"), bounds_check(), counter_check())


def top_stations_by_missing_rate(metrics: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` stations ranked by missing percentage. Null and NaN sort last."""
    missing_pct = F.nanvl("missing_percentage", F.lit(None))
    station_metrics = metrics.select(
        "station_id", "missing_percentage", "total_observations", "missing_observations"
    )
    return rank_top_n(station_metrics, [missing_pct.desc_nulls_last(), "station_id"], n)


def filter_by_station(df: DataFrame, station_id: str) -> DataFrame:
    """Filter to one station. The ID is passed as a literal, so it needs no escaping."""
    return df.filter(F.col("station_id") == station_id)


def reconcile(
    raw: DataFrame,
    metrics: DataFrame,
    station_id: str | None = None,
    through_ts: int | None = None,
) -> DataFrame:
    """Join recomputed raw counts to the stored counters, optionally for one station or up to an ingestion time."""
    if station_id is not None:
        raw = filter_by_station(raw, station_id)
        metrics = filter_by_station(metrics, station_id)
    if through_ts is not None:
        raw = raw.filter(F.col("ingestion_ts") <= through_ts)
    raw_counts = missing_counts(raw).withColumnsRenamed(
        {"total_new": "total_raw", "missing_new": "missing_raw"}
    )
    stored_counts = metrics.select(
        "station_id", "total_observations", "missing_observations"
    )
    return raw_counts.join(stored_counts, "station_id", "left")


def flagged_rows(raw: DataFrame) -> DataFrame:
    """Return the station ID and flag count for each row with at least one flag."""
    return raw.select("station_id", flag_count().alias("attr_len")).filter(
        F.col("attr_len") > 0
    )


def find_source_mismatches(raw: DataFrame) -> DataFrame:
    """Return raw rows whose stored columns do not match their re-parsed source record."""
    payload = F.col("source_record").alias("payload")
    stored = raw.select(
        F.struct(*_CONVERTED_COLUMNS).alias("stored"), "ingestion_ts", payload
    )
    is_unparsable = F.isnull("source_record")
    checks = {
        name: is_unparsable | F.col(name).eqNullSafe(F.col("stored")[name])
        for name in _CONVERTED_COLUMNS
    }
    return (
        validate(normalize(stored), {"source_record": ~is_unparsable, **checks})
        .filter(~F.col("is_valid"))
        .select(
            "stored.station_id",
            "stored.datatype",
            "stored.value",
            "stored.event_time_ms",
            "ingestion_ts",
            F.col("errors").alias("differing"),
            F.col("event_time_ms").alias("source_event_time_ms"),
        )
    )


def sample_per_station(raw: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Sample ``size`` rows per station uniformly without replacement, independent of input order or partitioning.

    Each row gets an exponentially distributed score from a content hash, and the lowest scores are selected.
    For ``n`` identical rows, only the lowest ``size`` scores matter. These are generated directly, since the
    gaps between consecutive order statistics are exponential with rates ``n``, ``n - 1`` and so on.
    Sampling shuffles only the station ID and 128 bits of hash. A second scan fetches the selected rows.
    """
    keys = ["station_id", "_hash", "_check"]
    # Hashing skips null array elements, so cast the array to a string to include them.
    checksum = F.xxhash64(F.col("attributes").cast("string"), *raw.columns)
    hashed = filter_not_null(raw, "station_id").withColumns(
        {"_hash": row_hash(raw.columns, seed), "_check": checksum}
    )
    hash_counts = hashed.groupBy(*keys).agg(F.count("*").alias("_copies"))
    score, scores = F.lit(0.0), []
    for i in range(size):
        uniform = (
            F.shiftrightunsigned(F.xxhash64("_hash", F.lit(i)), 12) + 0.5
        ) / 2.0**52
        score = score - F.try_divide(F.log(uniform), F.col("_copies") - i)
        scores.append(F.when(F.col("_copies") > i, score))
    lowest_scores = F.slice(
        F.array(*scores), 1, F.least("_copies", F.lit(size)).cast("int")
    )
    # Spark also applies the row_number filter before the shuffle, so a skewed station shuffles few rows.
    rank = F.row_number().over(
        Window.partitionBy("station_id").orderBy("_ticket", "_check")
    )
    ranked = hash_counts.withColumn("_ticket", F.explode(lowest_scores)).withColumn(
        "_place", rank
    )
    sampled_keys = (
        ranked.filter(F.col("_place") <= size)
        .groupBy(*keys)
        .agg(F.collect_list("_place").alias("_places"))
    )
    key_table = ScratchTable(sampled_keys, "winners", rows=F.count("*"))
    candidates = prefilter_by_keys(
        hashed, key_table.rows.select(*keys), key_table.measures["rows"]
    ).dropDuplicates(keys)
    return (
        candidates.join(key_table.rows, keys)
        .withColumn("_place", F.explode("_places"))
        .select(*raw.columns)
    )
