"""Exact counts of internal and boundary similarity links for dense clusters (`crowd`) with too many pairs to list."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    array_repeat,
    arrow_udf,
    ceil,
    col,
    cos,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from hiremart.llm.grouping import merge_components
from hiremart.llm.vectors import (
    group_by_dimension,
    is_finite_nonzero,
    collect_members,
    unpack_members,
)
from hiremart.operators.columns import empty_frame
from hiremart.scratch import materialize

BLOCK_SIZE = 1024
_ROUNDING_TOLERANCE = 1e-9
# acos loses half of its significant digits for cosines near 1.
_ANGLE_TOLERANCE = 1e-6
_BOUNDARY_LINK_SCHEMA = "node long, links long, root long"


def count_intra_cluster_links(
    clusters: DataFrame,
    threshold: float,
    scratch_dir: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return partial link counts within each cluster as (`node`, `links`) rows.

    Summing `links` by node gives the total `copies` of the other nodes it links to in its cluster.

    `clusters` has the columns `crowd`, `node`, `copies` and `vector`. Core nodes lie within half the threshold angle
    of the centroid. By the triangle inequality they all link to one another and need no pairwise comparison, so a
    compact cluster of any size takes one pass. Peripheral nodes are compared with the cluster block by block, without
    emitting individual pairs.
    """
    in_core = (
        _centroid_cosine() >= math.cos(math.acos(threshold) / 2) + _ROUNDING_TOLERANCE
    )
    flagged = clusters.join(
        _compute_centroids(clusters, scratch_dir), "crowd"
    ).withColumn("in_core", in_core)
    members = materialize(flagged.drop("centre"), scratch_dir)
    cluster_stats = members.groupBy("crowd").agg(
        F.sum(when(col("in_core"), col("copies"))).alias("core_copies"),
        ceil(count_if("in_core") / block_size).alias("core_blocks"),
        ceil(count_if(~col("in_core")) / block_size).alias("rim_blocks"),
    )
    with_stats = members.join(materialize(cluster_stats, scratch_dir), "crowd")
    core_links = with_stats.filter("in_core").select(
        "node", (col("core_copies") - col("copies")).alias("links")
    )
    return core_links.union(
        _count_peripheral_links(with_stats.filter(col("rim_blocks") > 0), threshold)
    )


def find_boundary_links(
    clusters: DataFrame,
    nodes: DataFrame,
    threshold: float,
    scratch_dir: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return (`node`, `links`, `root`) rows for both endpoints of all links that cross a cluster boundary.

    Summing `links` by node gives the total `copies` at the opposite endpoints. The (`node`, `root`) pairs form the
    same connected components as the links. `nodes` holds the `node`, `copies` and `vector` of every node, clustered
    or not. By the triangle inequality, a node can only link to a cluster if its angle to the centroid is at most the
    cluster radius plus the threshold angle. These candidates (`guests`) are compared with all cluster members
    (`hosts`) block by block.
    """

    def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_pairs = zip(
                unpack_members(batch["hosts"]), unpack_members(batch["guests"])
            )
            for (member_ids, copies, unit_vectors), (
                candidate_ids,
                candidate_copies,
                is_unclustered,
                candidate_vectors,
            ) in block_pairs:
                adjacency = unit_vectors @ candidate_vectors.T >= threshold
                node_ids, (member_idx, candidate_idx) = np.concatenate(
                    [member_ids, candidate_ids]
                ), np.nonzero(adjacency)
                roots = node_ids[
                    merge_components(
                        np.arange(len(node_ids)),
                        member_idx,
                        len(member_ids) + candidate_idx,
                    )
                ]
                # Avoid double counting: a candidate from another cluster is counted as a member of that cluster.
                links = np.concatenate(
                    [
                        adjacency @ candidate_copies,
                        (copies @ adjacency) * is_unclustered,
                    ]
                )
                has_link = np.concatenate(
                    [adjacency.any(axis=1), adjacency.any(axis=0)]
                )
                yield pa.record_batch(
                    {
                        "node": node_ids[has_link],
                        "links": links[has_link],
                        "root": roots[has_link],
                    }
                )

    centroids = _compute_centroids(clusters, scratch_dir)
    angle = acos(greatest(least(col("cosine"), lit(1.0)), lit(-1.0)))
    n_blocks = ceil(count("*") / block_size)
    similarities = clusters.join(centroids, "crowd").select(
        "crowd", _centroid_cosine().alias("cosine")
    )
    extents = similarities.groupBy("crowd").agg(
        F.max(angle).alias("radius"), n_blocks.alias("host_blocks")
    )
    extents = materialize(extents.join(centroids, "crowd"), scratch_dir)
    assignments = clusters.select("node", col("crowd").alias("home"))
    nearby_nodes = _find_candidate_nodes(
        nodes, extents, threshold, scratch_dir, block_size
    ).join(assignments, "node", "left")
    external_nodes = materialize(
        nearby_nodes.filter(~col("home").eqNullSafe(col("crowd"))), scratch_dir
    )
    if external_nodes.isEmpty():
        return empty_frame(clusters.sparkSession, _BOUNDARY_LINK_SCHEMA)
    block_counts = external_nodes.groupBy("crowd").agg(n_blocks.alias("guest_blocks"))
    block_counts = materialize(
        block_counts.join(extents.select("crowd", "host_blocks"), "crowd"), scratch_dir
    )

    def build_blocks(
        df: DataFrame, side: str, other_side: str, *columns: str
    ) -> DataFrame:
        block_id = pmod(xxhash64("node"), col(f"{side}_blocks")).alias(f"{side}_block")
        grouped = df.join(block_counts, "crowd").groupBy(
            "crowd", f"{other_side}_blocks", block_id
        )
        other_block_ids = explode(sequence(lit(0), col(f"{other_side}_blocks") - 1))
        return grouped.agg(
            collect_members("node", "copies", *columns).alias(f"{side}s")
        ).withColumn(f"{other_side}_block", other_block_ids)

    candidates = external_nodes.withColumn(
        "is_loose", col("home").isNull().cast("int")
    ).join(nodes, "node")
    member_blocks = build_blocks(clusters, "host", "guest")
    candidate_blocks = build_blocks(candidates, "guest", "host", "is_loose")
    block_pairs = member_blocks.hint("merge").join(
        candidate_blocks, ["crowd", "host_block", "guest_block"]
    )
    return materialize(
        block_pairs.select("hosts", "guests").mapInArrow(
            compare_blocks, _BOUNDARY_LINK_SCHEMA
        ),
        scratch_dir,
    )


def _find_candidate_nodes(
    nodes: DataFrame,
    extents: DataFrame,
    threshold: float,
    scratch_dir: str,
    block_size: int,
) -> DataFrame:
    """Return the (`crowd`, `node`) pairs close enough to link, by cross joining vector blocks with centroid blocks."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = pa.array(
                [*range(0, len(batch), block_size), len(batch)], pa.int32()
            )
            yield pa.record_batch(
                {"block": pa.ListArray.from_arrays(offsets, batch.to_struct_array())}
            )

    def match_centroids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, (cluster_ids, min_cosines, centroids) in zip(
                batch["block"], unpack_members(batch["centres"])
            ):
                node_ids, vectors = block.values.flatten()
                for indices, unit_vectors in group_by_dimension(vectors):
                    if unit_vectors.shape[1] == centroids.shape[1]:
                        row_idx, cluster_idx = np.nonzero(
                            unit_vectors @ centroids.T >= min_cosines
                        )
                        yield pa.record_batch(
                            {
                                "crowd": cluster_ids[cluster_idx],
                                "node": node_ids.to_numpy()[indices[row_idx]],
                            }
                        )

    min_cosine = (
        cos(
            least(col("radius") + math.acos(threshold) + _ANGLE_TOLERANCE, lit(math.pi))
        )
        - _ROUNDING_TOLERANCE
    )
    search_bounds = extents.select(
        "crowd", min_cosine.alias("reach"), col("centre").alias("vector")
    )
    block_id = pmod(xxhash64("crowd"), lit(extents.count() // block_size + 1))
    centroid_blocks = search_bounds.groupBy(size("vector"), block_id).agg(
        collect_members("crowd", "reach").alias("centres")
    )
    vectors = nodes.select("node", "vector")
    vector_blocks = vectors.mapInArrow(
        pack_blocks, f"block array<{vectors.schema.simpleString()}>"
    )
    return vector_blocks.crossJoin(
        materialize(centroid_blocks.select("centres"), scratch_dir)
    ).mapInArrow(match_centroids, "crowd long, node long")


def _centroid_cosine() -> Column:
    @arrow_udf("double")
    def cosine(vectors: pa.Array, centroids: pa.Array) -> pa.Array:
        result = np.zeros(len(vectors))
        for (indices, unit_vectors), (_, unit_centroids) in zip(
            group_by_dimension(vectors), group_by_dimension(centroids)
        ):
            result[indices] = np.einsum("ij,ij->i", unit_vectors, unit_centroids)
        return pa.array(result)

    return cosine("vector", "centre")


def _compute_centroids(clusters: DataFrame, scratch_dir: str) -> DataFrame:
    mean = vector_to_array(
        Summarizer.mean(array_to_vector(col("vector").cast("array<double>")))
    )
    means = clusters.groupBy("crowd").agg(mean.alias("mean"))
    # Any direction gives correct results, so the all-ones fallback is safe. The mean just prunes more comparisons.
    centroid = when(is_finite_nonzero(col("mean")), col("mean")).otherwise(
        array_repeat(lit(1.0), size("mean"))
    )
    return materialize(means.select("crowd", centroid.alias("centre")), scratch_dir)


def _count_peripheral_links(members: DataFrame, threshold: float) -> DataFrame:
    """Count links with at least one endpoint outside the core.

    Peripheral (`rim`) blocks are numbered upwards from 0, and core blocks downwards from -1.
    """

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_pairs = zip(
                unpack_members(batch["rim"]),
                unpack_members(batch["other"]),
                batch["other_block"].to_pylist(),
            )
            for (
                (nodes, copies, unit_vectors),
                (other_nodes, other_copies, other_vectors),
                other_block,
            ) in block_pairs:
                adjacency = (unit_vectors @ other_vectors.T >= threshold) & (
                    nodes[:, None] != other_nodes
                )
                yield pa.record_batch(
                    {"node": nodes, "links": adjacency @ other_copies}
                )
                if other_block < 0:
                    yield pa.record_batch(
                        {"node": other_nodes, "links": copies @ adjacency}
                    )

    node_hash = xxhash64("node")
    core_blocks = col("core_blocks")
    rim_blocks = col("rim_blocks")
    block_id = (
        when(col("in_core"), -1 - pmod(node_hash, core_blocks))
        .otherwise(pmod(node_hash, rim_blocks))
        .alias("block")
    )
    blocks = members.groupBy("crowd", core_blocks, rim_blocks, block_id).agg(
        collect_members("node", "copies").alias("members")
    )
    peripheral_blocks = blocks.filter(col("block") >= 0).select(
        "crowd", "block", explode(sequence(-core_blocks, rim_blocks - 1)), "members"
    )
    other_blocks = blocks.select(
        "crowd", explode(sequence(lit(0), rim_blocks - 1)), "block", "members"
    )
    join_keys = ["crowd", "rim_block", "other_block"]
    block_pairs = (
        peripheral_blocks.toDF(*join_keys, "rim")
        .hint("merge")
        .join(other_blocks.toDF(*join_keys, "other"), join_keys)
    )
    return block_pairs.mapInArrow(count_links, "node long, links long")
