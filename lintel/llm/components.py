"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.operators.sizing import broadcast_if_small
from lintel.sources.workspace import materialize

EDGES_PER_TASK = 2_000_000
_BYTES_PER_EDGE = 32


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component, given edges between integer ids `a` and `b`.

    Roots and isolated nodes are omitted. The number of iterations is logarithmic in the size of the
    largest component. Neighbours are reduced with a partial min aggregation and never collected, so
    components can be arbitrarily large.
    """
    edges = input_edges.where(F.col("a") != F.col("b"))
    edges = materialize(
        edges.select(
            F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
        )
    )
    # The edge count never grows, so one count is enough to size partitions and broadcasts for all iterations.
    n_edges = edges.count()
    n_partitions = max(
        input_edges.sparkSession.sparkContext.defaultParallelism,
        n_edges // EDGES_PER_TASK,
    )

    def find_min_neighbours(current_edges: DataFrame) -> DataFrame:
        min_neighbours = (
            current_edges.groupBy("node")
            .agg(F.min("root").alias("smallest"))
            .coalesce(n_partitions)
        )
        return broadcast_if_small(min_neighbours, n_edges * _BYTES_PER_EDGE)

    edges = edges.coalesce(n_partitions)
    while not _is_star_forest(edges, n_partitions):
        edges = _large_star(edges, find_min_neighbours(edges))
        edges = materialize(
            _small_star(edges, find_min_neighbours(edges)).coalesce(n_partitions)
        )
    return edges


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(
        min_neighbours.withColumnRenamed("node", "root"), "root", "left"
    )
    return joined.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        edges.join(min_neighbours, "node")
        .select(source.alias("node"), F.col("smallest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame, n_partitions: int) -> bool:
    """Check for convergence: every non-root node must appear in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "end")
    )
    violation_flags = endpoints.groupBy("end").agg(
        ((F.max("has_root") == 1) & (F.count("*") > 1)).alias("tangled")
    )
    return (
        not violation_flags.coalesce(n_partitions).agg(F.bool_or("tangled")).first()[0]
    )
