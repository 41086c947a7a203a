"""Near-duplicate detection for embeddings using a recall-audited neighbour graph and its connected components."""

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import FloatType

from hiremart.functions.arithmetic import or_zero
from hiremart.functions.columns import array_literal
from hiremart.llm.crowds import (
    BLOCK_SIZE,
    find_boundary_links,
    count_intra_cluster_links,
)
from hiremart.llm.descent import DescentSettings, NeighbourGraph
from hiremart.llm.grouping import find_connected_components
from hiremart.llm.vectors import group_by_dimension, is_finite_nonzero
from hiremart.operators.unions import union_all
from hiremart.scratch import materialize, temporary_folder

log = logging.getLogger(__name__)


def cluster_embeddings(
    df: DataFrame,
    settings: DescentSettings = DescentSettings(),
    audit_size: int = 2_000,
    min_recall: float = 0.97,
    max_attempts: int = 4,
    vector_col: str = "embedding",
    key_col: str = "vec_id",
) -> DataFrame:
    """Cluster near-duplicate embeddings by cosine similarity.

    Returns one row per integer key with `n_links`, `component_id` (the smallest key in its connected component),
    `kept` and `audited_recall`.

    A link is a pair whose double-precision cosine similarity is at least the threshold. The search is approximate:
    it has no false positives but may miss links. Identical vectors are deduplicated before the search, and nodes
    that overflow their neighbour list get exact link counts from the `crowds` module. Recall is estimated by
    comparing a sample of `audit_size` remaining nodes against all rows. While mean recall is below `min_recall`,
    the graph is reseeded and refined, up to `max_attempts` attempts in total.

    Vectors that are null, empty, zero or contain a null or non-finite element have no links, and vectors of
    different dimensions never link to each other. Duplicate keys use their smallest valid vector. Rows with a null
    key collapse into one row with no links, a null component and `kept` set to false. Other columns are ignored,
    and empty input returns no rows.
    """
    spark = df.sparkSession
    vectors = materialize(_hash_vectors_by_key(df, vector_col, key_col))
    with temporary_folder(spark, "embeddings") as temp_dir:
        grouped_vectors = vectors.dropna().groupBy("digest", "vector")
        nodes = materialize(
            grouped_vectors.agg(F.min("key").alias("node"), count("*").alias("copies")),
            temp_dir,
        )
        graph = NeighbourGraph(nodes, settings, temp_dir)
        for attempt in range(max(max_attempts, 1)):
            graph.improve(seed=attempt)
            node_stats = materialize(
                _summarize_node_links(nodes, graph, settings.threshold, temp_dir)
            )
            recall = audit_recall(
                nodes,
                node_stats.filter(~col("in_crowd")),
                settings.threshold,
                audit_size,
                seed=attempt,
            )
            if recall >= min_recall:
                break
        else:
            log.warning(
                "The audit shows a recall of %.3f, below the wanted %.3f",
                recall,
                min_recall,
            )
    component_id = coalesce("root", "key")
    return vectors.join(node_stats, "digest", "left").select(
        col("key").alias(key_col),
        or_zero(col("links") + col("copies") - 1).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("key")).eqNullSafe(True).alias("kept"),
        lit(recall).alias("audited_recall"),
    )


def audit_recall(
    nodes: DataFrame, link_counts: DataFrame, threshold: float, size: int, seed: int
) -> float:
    """Estimate mean per-node link recall on a hash-based sample of `size` nodes.

    `nodes` has the columns `node`, `vector` and `copies`, and `link_counts` has `node` and `links`. The sample is
    drawn from `link_counts` and compared against all of `nodes` in blocks to get the exact counts. Returns 1.0 if
    no sampled node has any true links.
    """
    sample_ids = (
        link_counts.select("node")
        .orderBy(xxhash64("node", lit(seed)), "node")
        .limit(size)
    )
    sample = nodes.join(broadcast(sample_ids), "node", "left_semi").toArrow()
    probes_by_dim = {
        unit_vectors.shape[1]: (indices, unit_vectors)
        for indices, unit_vectors in group_by_dimension(
            sample["vector"].combine_chunks()
        )
    }
    broadcast_probes = nodes.sparkSession.sparkContext.broadcast(probes_by_dim)

    def count_probe_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for start in range(0, len(batch), BLOCK_SIZE):
                block = batch.slice(start, BLOCK_SIZE)
                for row_indices, unit_vectors in group_by_dimension(block["vector"]):
                    probe_indices, probe_vectors = broadcast_probes.value.get(
                        unit_vectors.shape[1], (row_indices[:0], unit_vectors[:0])
                    )
                    totals[probe_indices] += (
                        probe_vectors @ unit_vectors.T >= threshold
                    ) @ block["copies"].to_numpy()[row_indices]
        yield pa.record_batch(
            {"probe": np.flatnonzero(totals), "links": totals[totals > 0]}
        )

    partial_counts = nodes.select("vector", "copies").mapInArrow(
        count_probe_links, "probe long, links long"
    )
    exact_counts = -sample["copies"].to_numpy()
    for probe, links in partial_counts.groupBy("probe").sum("links").collect():
        exact_counts[probe] += links
    expected_links = {
        node: links
        for node, links in zip(sample["node"].to_pylist(), exact_counts.tolist())
        if links > 0
    }
    audited = link_counts.filter(
        array_contains(array_literal(list(expected_links), "long"), col("node"))
    )
    recalls = [
        min(links / expected_links[node], 1.0)
        for node, links in audited.select("node", "links").collect()
    ]
    return math.fsum(recalls) / len(recalls) if recalls else 1.0


def _hash_vectors_by_key(df: DataFrame, vector_col: str, key_col: str) -> DataFrame:
    """Return the smallest valid `vector` and its 128-bit `digest` for each `key`, or nulls if it has none."""
    is_float = df.select(vector_col).schema[0].dataType.elementType == FloatType()
    vector = col(vector_col) if is_float else col(vector_col).cast("array<double>")
    valid_vector = when(col(key_col).isNotNull() & is_finite_nonzero(vector), vector)
    keyed = df.select(
        col(key_col).cast("long").alias("key"), valid_vector.alias("vector")
    )
    digest = struct(
        *(xxhash64(lit(half), "vector").alias(half) for half in ("high", "low"))
    )
    deduplicated = keyed.groupBy("key").agg(F.min("vector").alias("vector"))
    return deduplicated.withColumn("digest", when(col("vector").isNotNull(), digest))


def _summarize_node_links(
    nodes: DataFrame, graph: NeighbourGraph, threshold: float, temp_dir: str
) -> DataFrame:
    """Compute each node's connected component and link count.

    Returns `nodes` without `vector`, adding `in_crowd` (whether it is in a dense cluster), `root` (its component
    ID) and `links` (the sum of `copies` over all other nodes it links to).
    """
    components = find_connected_components(
        graph.connections().hint("rebalance", "neighbour")
    )
    links = graph.links()
    symmetric_links = links.select("node", "neighbour").union(
        links.select("neighbour", "node")
    )
    saturated_nodes = links.filter(col("crowded") & (col("position") == 1)).select(
        "node"
    )
    adjacent_nodes = symmetric_links.join(saturated_nodes, "node", "left_semi").select(
        col("neighbour").alias("node")
    )
    dense_nodes = (
        saturated_nodes.union(adjacent_nodes)
        .distinct()
        .withColumn("in_crowd", lit(True))
    )
    assignments = (
        nodes.drop("vector")
        .join(components, "node", "left")
        .join(dense_nodes, "node", "left")
    )
    assignments = materialize(
        assignments.withColumn("root", coalesce("root", "node")).fillna(
            {"in_crowd": False}
        ),
        temp_dir,
    )

    # Use the approximate neighbour lists only for links between nodes outside dense clusters.
    # Links with an endpoint in a dense cluster are counted exactly.
    sparse_nodes = assignments.filter(~col("in_crowd"))
    neighbour_weights = sparse_nodes.select(
        col("node").alias("neighbour"), col("copies").alias("links")
    )
    partial_counts = [
        symmetric_links.join(sparse_nodes, "node", "left_semi")
        .distinct()
        .join(neighbour_weights, "neighbour")
        .select("node", "links")
    ]
    dense_clusters = assignments.filter("in_crowd").select(
        col("root").alias("crowd"), "node"
    )
    if not dense_clusters.isEmpty():
        vectors = nodes.drop("digest")
        dense_clusters = materialize(dense_clusters.join(vectors, "node"), temp_dir)
        boundary_links = find_boundary_links(
            dense_clusters, vectors, threshold, temp_dir
        )
        partial_counts += [
            count_intra_cluster_links(dense_clusters, threshold, temp_dir),
            boundary_links.select("node", "links"),
        ]
        if not boundary_links.isEmpty():
            root_edges = assignments.select("node", "root").union(
                boundary_links.select("node", "root")
            )
            merged_components = find_connected_components(
                root_edges.filter(col("node") != col("root"))
            )
            assignments = (
                assignments.drop("root")
                .join(merged_components, "node", "left")
                .withColumn("root", coalesce("root", "node"))
            )
    link_counts = (
        union_all(partial_counts).groupBy("node").agg(F.sum("links").alias("links"))
    )
    return assignments.join(link_counts, "node", "left").withColumn(
        "links", or_zero(col("links"))
    )
