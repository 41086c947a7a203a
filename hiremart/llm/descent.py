"""Approximate nearest-neighbour graph built with NN-descent (Dong, Charikar and Li, WWW 2011) using Spark joins.

Each node keeps a short list of its nearest known neighbours, initialized from random-projection LSH buckets. Each
round compares a node's neighbours and reverse neighbours with one another and keeps the best candidates. An edge with
cosine similarity at or above the threshold is a link. A list that fills up with links doubles in capacity.

To reduce shuffle size, comparisons use sketches: quantized vectors, a quarter the size of a float vector, with a known
error bound. Full vectors are joined in only for pairs whose similarity is within that bound of the threshold, so
quantization causes no false positives or false negatives.

`nodes` has the columns `node` and `vector`. The graph has one row per edge: `node`, `neighbour`, `cosine`, `fresh`
(added in the last round), `floor` (the similarity a candidate must exceed to enter the list) and `crowded` (the list
is full of links even at maximum capacity).
"""

import math
from collections.abc import Iterator
from itertools import starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    length,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from hiremart.llm.grouping import merge_components
from hiremart.llm.vectors import (
    group_by_dimension,
    collect_members,
    unpack_members,
    quantize,
    quantization_error_bound,
)
from hiremart.operators.ranking import top_per_group
from hiremart.operators.spreading import repartition_if_small
from hiremart.operators.unions import union_all
from hiremart.scratch import materialize

# A node appears in many groups per round, so a few candidates from each are enough to fill its neighbour list.
CANDIDATES_PER_GROUP = 2

# Sentinel floors outside the cosine range: _OPEN accepts every candidate and _CLOSED accepts none.
_OPEN, _CLOSED = -2.0, 2.0

_ENTRY, _PATH, _DOUBT = range(3)


class DescentSettings(NamedTuple):
    """NN-descent parameters.

    List capacity starts at `neighbours` and doubles up to `max_neighbours`, over at most `max_rounds` rounds.
    Initialization targets LSH buckets of `bucket_size` nodes and uses enough hash tables for a pair exactly at
    `threshold` to collide with probability `seed_recall`. Oversized buckets need a round to be fully compared.
    """

    threshold: float = 0.95
    neighbours: int = 6
    max_neighbours: int = 48
    max_rounds: int = 8
    bucket_size: int = 256
    seed_recall: float = 0.98


class NeighbourGraph:
    """Neighbour lists for all nodes, materialized under `folder` after every round."""

    def __init__(self, nodes: DataFrame, settings: DescentSettings, folder: str):
        if (
            not 0 < settings.threshold < 1
            or not 0 < settings.neighbours <= settings.max_neighbours
        ):
            raise ValueError(
                "The threshold must lie between 0 and 1, and neighbours between 1 and max_neighbours."
            )
        self._vectors = nodes.select("node", "vector")
        self._settings = settings
        self._folder = folder
        self._sketches = materialize(
            nodes.select("node", quantize("vector").alias("vector")), folder
        )
        self._paths: list[DataFrame] = []
        self.entries: DataFrame | None = None

    def improve(self, seed: int) -> None:
        """Add candidates from new random projections, then run NN-descent until high-similarity edges stop changing.

        The first round compares across the chunks of oversized buckets and runs a local join around every node. Later
        rounds join only around nodes with a fresh edge within twice the threshold angle, since only such an edge can
        connect the endpoints of a two-link path.
        """
        oversized_members = self._seed(seed)
        if self._settings.max_rounds and oversized_members is not None:
            self._compare_across_chunks(oversized_members)
        is_active = col("fresh") & ~col("crowded")
        for _ in range(self._settings.max_rounds):
            endpoints = self.entries.filter(is_active).select(
                explode(array("node", "neighbour")).alias("group")
            )
            if (centres := materialize(endpoints.distinct(), self._folder)).isEmpty():
                return
            self._offer(self._neighbourhoods(centres), CANDIDATES_PER_GROUP)
            is_active = (
                col("fresh")
                & ~col("crowded")
                & (col("cosine") >= 2 * self._settings.threshold**2 - 1)
            )

    def links(self) -> DataFrame:
        """Return the edges at or above the similarity threshold."""
        return self.entries.filter(col("cosine") >= self._settings.threshold)

    def connections(self) -> DataFrame:
        """Return edges that preserve the connectivity of all links found, including those that fit in no list."""
        return union_all(self._paths)

    def _offer(self, groups: DataFrame, offers: int, keep_fresh: bool = False) -> None:
        """Compare nodes within each `group` and update their lists from their links and top `offers` candidates."""
        results = self._settle_doubts(self._compare(groups, offers, sketched=True))
        self._paths.append(
            results.filter(col("kind") == _PATH).select("node", "neighbour")
        )
        candidates = (
            results.filter(col("kind") == _ENTRY)
            .drop("kind")
            .withColumn("fresh", lit(True))
        )
        if self.entries is None:
            self.entries = materialize(
                _select_top_neighbours(candidates, self._settings), self._folder
            )
            return
        existing = (
            self.entries if keep_fresh else self.entries.withColumn("fresh", lit(False))
        )
        affected = materialize(candidates.select("node").distinct(), self._folder)
        merged = candidates.union(
            existing.join(affected, "node", "left_semi").select(*candidates.columns)
        )
        edges = _select_top_neighbours(merged, self._settings).unionByName(
            existing.join(affected, "node", "left_anti")
        )
        self.entries = materialize(edges, self._folder)

    def _compare(self, groups: DataFrame, offers: int, sketched: bool) -> DataFrame:
        members = (
            groups.groupBy("group")
            .agg(collect_members("node", "floor").alias("members"))
            .select("members")
        )
        return materialize(
            _compare_members(members, self._settings, offers, sketched), self._folder
        )

    def _settle_doubts(self, results: DataFrame) -> DataFrame:
        """Recheck each group's uncertain members at full precision and append the confirmed links."""
        uncertain = results.filter(col("kind") == _DOUBT).select(
            "node", col("neighbour").alias("group")
        )
        if uncertain.isEmpty():
            return results
        full_vectors = materialize(uncertain.distinct(), self._folder).join(
            self._vectors, "node"
        )
        groups = full_vectors.withColumns(
            {"group": struct("group", size("vector")), "floor": lit(_OPEN)}
        )
        return results.union(self._compare(groups, offers=0, sketched=False))

    def _seed(self, seed: int) -> DataFrame | None:
        """Seed the graph by comparing nodes that share a random-hyperplane LSH bucket.

        Oversized buckets are salted into chunks. Returns their (`bucket`, `node`) rows, or None if there are none.
        """
        bucket_size = self._settings.bucket_size
        n_planes = math.ceil(math.log2(max(self._sketches.count() / bucket_size, 1)))
        p_collision = (1 - math.acos(self._settings.threshold) / math.pi) ** n_planes
        n_tables = (
            math.ceil(
                math.log(1 - self._settings.seed_recall) / math.log(1 - p_collision)
            )
            if n_planes
            else 1
        )

        @arrow_udf("array<long>")
        def compute_lsh_codes(vectors: pa.Array) -> pa.Array:
            codes = np.zeros((len(vectors), n_tables), dtype=np.int64)
            for indices, unit_vectors in group_by_dimension(vectors):
                normals = np.random.default_rng(seed).standard_normal(
                    (unit_vectors.shape[1], n_tables * n_planes)
                )
                codes[indices] = (unit_vectors @ normals > 0).reshape(
                    len(unit_vectors), n_tables, n_planes
                ) @ (1 << np.arange(n_planes))
            return pa.array(list(codes), pa.list_(pa.int64()))

        hashed = materialize(
            self._sketches.withColumn("codes", compute_lsh_codes("vector")),
            self._folder,
        )
        bucketed = hashed.select(
            "node", "vector", posexplode("codes").alias("table", "code")
        )
        bucketed = bucketed.select(
            "node", "vector", struct("table", "code", length("vector")).alias("bucket")
        )
        bucket_counts = bucketed.groupBy("bucket").count()
        oversized = materialize(
            bucket_counts.filter(col("count") > 2 * bucket_size), self._folder
        )
        salt = pmod(
            xxhash64("node", "bucket", lit(seed)), ceil(col("count") / bucket_size)
        )
        groups = bucketed.join(oversized, "bucket", "left").withColumn(
            "group", struct("bucket", salt)
        )
        n_candidates = max(
            CANDIDATES_PER_GROUP, math.ceil(self._settings.neighbours / n_tables)
        )
        self._offer(groups.withColumn("floor", lit(_OPEN)), n_candidates)
        return (
            None
            if oversized.isEmpty()
            else bucketed.join(oversized, "bucket").select("bucket", "node")
        )

    def _compare_across_chunks(self, bucketed: DataFrame) -> None:
        """Compare all nodes in each `bucket`, regardless of its size, using one group per pair of chunks.

        Crowded nodes are skipped because `crowds` finds all their links, so a large cluster of near-duplicates
        generates no groups.
        """
        uncrowded = self._floors().filter(col("floor") < _CLOSED)
        bucketed = materialize(bucketed.join(uncrowded, "node"), self._folder)
        if bucketed.isEmpty():
            return
        chunk_counts = bucketed.groupBy("bucket").agg(
            ceil(count("*") / self._settings.bucket_size).alias("chunks")
        )
        chunked = bucketed.join(materialize(chunk_counts, self._folder), "bucket").join(
            self._sketches, "node"
        )
        chunk = pmod(xxhash64("node", "bucket"), col("chunks"))
        other_chunk = col("other")
        paired = repartition_if_small(chunked, "node").withColumn(
            "other", explode(sequence(lit(0), col("chunks") - 1))
        )
        pair_key = struct(
            "bucket", least(chunk, other_chunk), greatest(chunk, other_chunk)
        )
        groups = paired.filter(
            (chunk != other_chunk) | (col("chunks") == 1)
        ).withColumn("group", pair_key)
        self._offer(groups, CANDIDATES_PER_GROUP, keep_fresh=True)

    def _floors(self) -> DataFrame:
        """Return each node's `floor`, defaulting to `_OPEN` for nodes without neighbours."""
        floors = self.entries.filter(col("position") == 1).select("node", "floor")
        return (
            self._sketches.select("node")
            .join(floors, "node", "left")
            .fillna({"floor": _OPEN})
        )

    def _neighbourhoods(self, centres: DataFrame) -> DataFrame:
        """Group each centre node with its nearest forward and reverse neighbours.

        Intermediate results are materialized so that Spark knows when they are small. Late rounds then shuffle only
        the vectors of the few active groups.
        """
        edges = self.entries.filter(~col("crowded")).select(
            "node", "neighbour", "cosine"
        )
        symmetric_edges = edges.union(edges.select("neighbour", "node", "cosine")).toDF(
            "group", "node", "cosine"
        )
        members = symmetric_edges.join(centres, "group").union(
            centres.select("group", "group", lit(_CLOSED))
        )
        deduped = members.groupBy("group", "node").agg(F.max("cosine").alias("cosine"))
        nearest = top_per_group(
            deduped,
            ["group"],
            [desc("cosine"), "node"],
            2 * self._settings.max_neighbours + 1,
        )
        selected = materialize(nearest.select("group", "node"), self._folder)
        floors = self.entries.filter(col("position") == 1).select("node", "floor")
        return materialize(selected.join(floors, "node"), self._folder).join(
            self._sketches, "node"
        )


def _select_top_neighbours(
    candidates: DataFrame, settings: DescentSettings
) -> DataFrame:
    """Keep each node's most similar neighbours, growing its list to fit its links plus one, up to `max_neighbours`."""
    deduped = candidates.groupBy("node", "neighbour").agg(
        F.max("cosine").alias("cosine"), F.min("fresh").alias("fresh")
    )
    ranked = top_per_group(
        deduped, ["node"], [desc("cosine"), "neighbour"], settings.max_neighbours
    )
    node_window = Window.partitionBy("node")
    n_links = count_if(col("cosine") >= settings.threshold).over(node_window)
    doublings = greatest(ceil(log2((col("links") + 0.5) / settings.neighbours)), lit(0))
    capacity = least(
        settings.neighbours * F.pow(2, doublings), lit(settings.max_neighbours)
    )
    with_capacity = ranked.withColumn("links", n_links).withColumn("length", capacity)
    last_cosine = F.max(when(col("position") == col("length"), col("cosine"))).over(
        node_window
    )
    is_crowded = col("links") >= settings.max_neighbours
    floor = when(is_crowded, _CLOSED).otherwise(coalesce(last_cosine, lit(_OPEN)))
    flagged = with_capacity.withColumns({"floor": floor, "crowded": is_crowded})
    return flagged.filter(col("position") <= col("length")).drop("links", "length")


def _uncertain_cosine_range(
    threshold: float, sketches: np.ndarray
) -> tuple[float, float]:
    """Return the minimum sketch cosines for a possible link and a guaranteed link, given the quantization error."""
    angle = math.acos(threshold)
    margin = 2 * quantization_error_bound(sketches)
    return math.cos(min(angle + margin, math.pi)), (
        math.cos(angle - margin) if margin < angle else _CLOSED
    )


def _compare_members(
    groups: DataFrame, settings: DescentSettings, offers: int, sketched: bool
) -> DataFrame:
    """Compare group members pairwise, emitting a bounded number of rows per member rather than all pairs.

    The meaning of `neighbour` depends on `kind`:

    - `_ENTRY`: a candidate for the node's list. `cosine` reaches the threshold only for a confirmed link.
    - `_PATH`: the first member of the group that is reachable through confirmed links.
    - `_DOUBT`: a group ID shared by the members that need a full-precision comparison.
    """
    threshold = settings.threshold

    def compare_group(
        nodes: np.ndarray, floors: np.ndarray, unit_vectors: np.ndarray
    ) -> Iterator[tuple]:
        cosines = unit_vectors @ unit_vectors.T
        np.fill_diagonal(cosines, _OPEN)
        lower, upper = (
            _uncertain_cosine_range(threshold, unit_vectors)
            if sketched
            else (threshold, threshold)
        )
        is_linked = cosines >= upper
        if (is_uncertain := (cosines >= lower) & ~is_linked).any():
            cosines[is_uncertain] = np.minimum(
                cosines[is_uncertain], math.nextafter(threshold, 0)
            )
            uncertain_nodes = nodes[is_uncertain.any(axis=1)]
            yield _DOUBT, uncertain_nodes, xxh64_intdigest(
                uncertain_nodes.tobytes()
            ) >> 1, _OPEN
        nearest = np.argsort(-cosines, axis=1)[:, : settings.max_neighbours]
        top_cosines = np.take_along_axis(cosines, nearest, axis=1)
        is_candidate = (top_cosines >= threshold) | (
            np.arange(top_cosines.shape[1]) < offers
        )
        rows, ranks = np.nonzero(is_candidate & (top_cosines > floors[:, None]))
        yield _ENTRY, nodes[rows], nodes[nearest[rows, ranks]], top_cosines[rows, ranks]
        if is_linked.any():
            roots = nodes[
                merge_components(np.arange(len(nodes)), *np.nonzero(is_linked))
            ]
            yield _PATH, nodes[roots != nodes], roots[roots != nodes], _OPEN

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                rows
                for group in unpack_members(batch["members"])
                for rows in compare_group(*group)
            ]
            if columns := list(
                map(np.concatenate, zip(*starmap(np.broadcast_arrays, results)))
            ):
                yield pa.record_batch(
                    columns, names=["kind", "node", "neighbour", "cosine"]
                )

    return groups.mapInArrow(
        compare_partition, "kind long, node long, neighbour long, cosine double"
    )
