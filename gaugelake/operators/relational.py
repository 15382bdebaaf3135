"""Generic relational operators: skew-tolerant joins, upserts and top-N ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A broadcast table of this many 64-bit hashes takes roughly 60 MB.
MAX_BROADCAST_KEYS = 1_000_000


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return rows.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive ``columns``, blocking predicate pushdown so that later filters do not recompute them.

    The optimizer pushes a filter through a projection by inlining the projected expressions,
    but it does not push down a filter on a generator's output.
    """
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )


def join_aggregate(
    rows: DataFrame,
    aggregate_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows``, which may be heavily skewed, to an aggregate with one row per join key.

    Adaptive query execution broadcasts the aggregate if it is small at runtime, and otherwise splits
    the skewed partition across tasks. Splitting requires both sides to come directly from a shuffle,
    which an aggregate does not; hence the rebalance hint.
    """
    return rows.join(
        aggregate_df.hint("rebalance"),
        keys if isinstance(keys, str) else list(keys),
        how,
    )


def filter_groups_by_keys(aggregate_df: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep the groups of an aggregate that match a row of the materialized table ``keys``.

    Filter after aggregating, not before. If ``keys`` is small enough to broadcast, Spark pushes the join
    below the aggregate automatically; if not, a hot key's rows are aggregated before they reach the join.
    """
    return aggregate_df.join(keys, keys.columns, "left_semi")


def prefilter_by_keys(rows: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Drop nearly all ``rows`` that have no match in ``keys``, without a shuffle.

    Key hashes are broadcast only if ``key_count``, the row count of ``keys``, is within the broadcast
    limit; otherwise all rows are returned. Either way, an exact join must follow.
    """
    if key_count > MAX_BROADCAST_KEYS:
        return rows
    key_hash = F.xxhash64(*keys.columns)
    return rows.join(
        F.broadcast(keys.select(key_hash.alias("_wanted"))),
        key_hash == F.col("_wanted"),
        "left_semi",
    )


def hint_hash_join(build_df: DataFrame, row_count: int) -> DataFrame:
    """Hint a hash join with the narrow ``build_df`` as its build side, so that the wide side is never sorted.

    If ``row_count`` is within the broadcast limit, the wide side is not shuffled either.
    """
    return build_df.hint(
        "broadcast" if row_count <= MAX_BROADCAST_KEYS else "shuffle_hash"
    )


def delete_by_keys(
    stored: DataFrame, deletes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``stored`` rows whose key is not in ``deletes``. Rows with a null key never match and are kept."""
    return stored.join(deletes.select(*keys), list(keys), "left_anti").select(
        *stored.columns
    )


def upsert_by_key(
    stored: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` (one row per key) into ``stored``, reading each input once."""
    value_columns = [name for name in stored.columns if name not in keys]
    joined_df = stored.join(
        updates.select(*keys, F.struct(*value_columns).alias("_update")),
        list(keys),
        "full",
    )
    update = F.col("_update")
    merged_columns = {
        name: F.when(update.isNotNull(), update[name]).otherwise(F.col(name))
        for name in value_columns
    }
    return joined_df.withColumns(merged_columns).select(*stored.columns)


def rank_top_n(
    rows: DataFrame, order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top ``count`` rows by ``order_by``, with ``rank_no`` first. Only those rows are globally sorted."""
    return (
        rows.orderBy(*order_by)
        .limit(count)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias("rank_no"), "*")
    )
