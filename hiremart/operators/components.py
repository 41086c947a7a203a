"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
edges never grows, and a chain of n nodes takes about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from hiremart.operators.joins import join_null_safe
from hiremart.scratch import materialize, temporary_folder


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots have no row of their own.

    `input_edges` has two columns of the same orderable type. Direction, self-loops and duplicates are ignored.
    """
    with temporary_folder(input_edges.sparkSession, "components") as temp_dir:
        edges = materialize(_orient_edges(input_edges), temp_dir)
        while not _has_converged(edges):
            edges = materialize(_small_star(_large_star(edges)), temp_dir)
        return materialize(edges)


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient each edge from the larger `node` to the smaller `root`, dropping self-loops and duplicates."""
    endpoints = edges.toDF("a", "b").filter(col("a") != col("b"))
    return endpoints.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    ).distinct()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add each node's smallest neighbour as `lowest`.

    For a high-degree node, partial aggregation emits one minimum per task and adaptive execution splits the skewed join.
    """
    return join_null_safe(
        edges,
        edges.groupBy("node").agg(F.min("root").alias("lowest")),
        ["node"],
        "left",
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    bidirectional = edges.union(edges.select("root", "node"))
    larger_neighbours = _with_min_neighbour(bidirectional).filter(
        col("root") > col("node")
    )
    return larger_neighbours.select("root", least("node", "lowest")).toDF(
        "node", "root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return _orient_edges(_with_min_neighbour(edges).select(source_node, "lowest"))


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("edges"), bool_or(col("end") == 0).alias("points")
    )
    return degrees.filter(col("points") & (col("edges") > 1)).isEmpty()
