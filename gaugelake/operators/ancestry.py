"""Resolve the ancestry of each table's current version."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.operators.retention import VERSIONS_PER_SLICE, mark_current
from gaugelake.operators.sequences import SLICE_COLUMN, slice_by_width
from gaugelake.sources.scratch import ScratchTable, materialize

_NODE_KEY = ["table_name", "snapshot_id"]


def trace_ancestors(
    versions: DataFrame, versions_per_slice: int = VERSIONS_PER_SLICE
) -> DataFrame:
    """Return each version with ``is_ancestor`` and ``steps_back``, its distance in parent links from the current one.

    Most versions have the preceding version as their parent. These linear *chains* are detected with a window
    function and traversed in one hop, so the graph search only needs to visit each chain's entry points.
    """
    chains = materialize(
        mark_current(_find_chains(versions, versions_per_slice)), "version-chains"
    )
    exit_ids = chains.filter(F.col("depth") == 0).select(
        "table_name", F.col("exit_id").alias("snapshot_id")
    )
    entry_ids = exit_ids.union(chains.filter("is_current").select(*_NODE_KEY))
    entry_points = chains.join(entry_ids, _NODE_KEY, "left_semi").select(
        *_NODE_KEY,
        F.col("exit_id").alias("target_id"),
        (F.col("depth") + 1).alias("distance"),
        F.when(F.col("is_current"), F.lit(0).cast("long")).alias("steps"),
    )
    chain_window = Window.partitionBy("chain_id").orderBy(F.desc("depth"))
    steps_back = F.min(F.col("steps") + F.col("depth")).over(chain_window) - F.col(
        "depth"
    )
    lineage = chains.join(
        _compute_hop_counts(entry_points), _NODE_KEY, "left"
    ).withColumn("steps_back", steps_back)
    is_ancestor = F.isnotnull("steps_back").alias("is_ancestor")
    return lineage.select(
        "snapshot_id", "table_name", "version_no", is_ancestor, "steps_back"
    )


def _find_chains(versions: DataFrame, versions_per_slice: int) -> DataFrame:
    """Return each version's chain ID, its ``depth`` from the chain's root (oldest version), and the root's parent."""
    version_window = Window.partitionBy("table_name", SLICE_COLUMN).orderBy(
        "version_no", "snapshot_id"
    )
    continues_chain = F.coalesce(
        F.col("parent_id") == F.lag("snapshot_id").over(version_window), F.lit(False)
    )
    chain_start = F.when(
        ~F.col("continues"), F.struct("place", "snapshot_id", "parent_id")
    )
    return (
        slice_by_width(versions, "version_no", versions_per_slice)
        .withColumns(
            {
                "place": F.row_number().over(version_window).cast("long"),
                "continues": continues_chain,
            }
        )
        .withColumn("start", F.last(chain_start, ignorenulls=True).over(version_window))
        .select(
            *_NODE_KEY,
            "version_no",
            F.col("start.snapshot_id").alias("chain_id"),
            F.col("start.parent_id").alias("exit_id"),
            (F.col("place") - F.col("start.place")).alias("depth"),
        )
    )


def _compute_hop_counts(links: DataFrame) -> DataFrame:
    """Compute the minimum ``steps`` to each reachable node using pointer jumping.

    Each iteration quadruples the span of every link, so a path of n links takes log4(n) iterations. The loop
    stops when no source node has an outgoing link or, for cycles, when an iteration reaches no new nodes.
    """

    def materialize_state(df: DataFrame) -> ScratchTable:
        active_path_count = F.count_if((F.col("steps") == 0) & F.isnotnull("target_id"))
        return ScratchTable(
            df, "version-links", visited=F.count("steps"), open_walks=active_path_count
        )

    state = materialize_state(links)
    previous_visited_count = 0
    while (
        state.measures["open_walks"]
        and state.measures["visited"] > previous_visited_count
    ):
        previous_visited_count = state.measures["visited"]
        with state as previous_state:
            state = materialize_state(_pointer_jump(previous_state.rows))
    return state.rows.filter(F.isnotnull("steps")).select(*_NODE_KEY, "steps")


def _pointer_jump(nodes: DataFrame) -> DataFrame:
    """Extend each link by three hops and propagate step counts from visited nodes to the intermediate nodes."""
    next_links = nodes.select(
        "table_name",
        F.col("snapshot_id").alias("target_id"),
        F.struct("target_id", "distance").alias("onward"),
    )
    hop_columns = [f"stop_{i}" for i in range(3)]
    for hop_column in hop_columns:
        nodes = nodes.join(next_links, ["table_name", "target_id"], "left").selectExpr(
            *_NODE_KEY,
            "onward.target_id",
            "try_add(distance, onward.distance) AS distance",
            "steps",
            *hop_columns[: hop_columns.index(hop_column)],
            f"""CASE WHEN onward IS NOT NULL AND steps IS NOT NULL
                THEN struct(target_id AS snapshot_id, NULL AS target_id, NULL AS distance, steps + distance AS steps)
            END AS {hop_column}""",
        )
    link_columns = ["target_id", "distance", "steps"]
    return (
        nodes.select(
            "table_name",
            F.inline(
                F.array_compact(
                    F.array(F.struct("snapshot_id", *link_columns), *hop_columns)
                )
            ),
        )
        .groupBy(*_NODE_KEY)
        .agg(*(F.min(name).alias(name) for name in link_columns))
    )
