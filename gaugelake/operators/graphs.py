"""Connected components of an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.operators.relational import join_aggregate
from gaugelake.sources.scratch import ScratchTable


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``, identified by its minimum node ID.

    Large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond")
    alternate until every component is a star. Long paths shrink geometrically, and the edge count never grows.
    """
    oriented_edges = edges.select(
        F.greatest(*edges.columns).alias("high"), F.least(*edges.columns).alias("low")
    )
    state = ScratchTable(
        oriented_edges.filter(F.col("high") != F.col("low")).distinct(), "edges"
    )
    while not _is_star_forest(state.rows):
        with state as previous_state, ScratchTable(
            _large_star(previous_state.rows), "edges"
        ) as large_star_state:
            state = ScratchTable(_small_star(large_star_state.rows), "edges")
    leaves = state.rows.select(
        F.col("high").alias("node"), F.col("low").alias("component")
    )
    return leaves.union(state.rows.select("low").distinct().select("low", "low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("edges"), F.min("low").alias("least")
    )
    return degrees.filter(
        (F.col("least") < F.col("node")) & (F.col("edges") > 1)
    ).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    return join_aggregate(edges, min_neighbours, "low", "left").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        join_aggregate(edges, min_neighbours, "high")
        .select(new_high.alias("high"), F.col("least").alias("low"))
        .distinct()
    )
