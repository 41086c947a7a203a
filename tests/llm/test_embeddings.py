"""Test near-duplicate embedding detection against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from hiremart.llm.crowds import count_intra_cluster_links
from hiremart.llm.descent import DescentSettings, NeighbourGraph
from hiremart.llm.embeddings import audit_recall, cluster_embeddings
from hiremart.llm.vectors import (
    group_by_dimension,
    quantize,
    quantization_error_bound,
    normalize_rows,
)
from tests.llm.corpus import reference_connected_components, with_conflicting_columns
from tests.support import as_tuples, assert_rows_equal, make_df, simulate_executor_loss

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def cluster(rng, size, noise, dimension=24):
    centre = rng.standard_normal(dimension)
    return centre / np.linalg.norm(centre) + rng.standard_normal(
        (size, dimension)
    ) * noise / math.sqrt(dimension)


def brute_force_adjacency(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(len(matrix), dtype=bool)


def make_nodes_df(spark, matrix):
    return make_df(spark, enumerate(matrix.tolist()), "node long, vector array<double>")


def test_clusters_and_link_counts_match_brute_force(spark):
    rng = np.random.default_rng(0)
    chain = np.zeros((10, 24))
    chain[:, 0], chain[:, 1] = np.cos(np.arange(10) * 0.25), np.sin(
        np.arange(10) * 0.25
    )
    loose_cluster = cluster(rng, 200, noise=0.22)
    parts = [
        rng.standard_normal((400, 24)),
        chain,
        loose_cluster,
        np.repeat(loose_cluster[:2], 150, axis=0),
    ]
    parts += [cluster(rng, size, noise=0.1) for size in (2, 2, 2, 3, 9, 30, 150)]
    matrix = rng.permutation(np.vstack(parts))
    adjacency = brute_force_adjacency(matrix)
    roots = reference_connected_components(
        range(len(matrix)), np.argwhere(np.triu(adjacency)).tolist()
    )
    clusters_df = cluster_embeddings(
        make_df(spark, enumerate(matrix.tolist()), EMBEDDING_SCHEMA),
        DescentSettings(bucket_size=64),
    )
    simulate_executor_loss(spark)
    assert_rows_equal(
        clusters_df,
        [
            (node, adjacency[node].sum(), root, root == node, 1.0)
            for node, root in roots.items()
        ],
    )


def test_finds_all_near_duplicates_injected_into_dense_cone(spark, tmp_path):
    rng = np.random.default_rng(5)
    cone = cluster(rng, 1500, noise=0.33, dimension=128)
    matrix = np.vstack([cone, cone[:150] + rng.standard_normal((150, 128)) * 0.005])
    graph = NeighbourGraph(
        make_nodes_df(spark, matrix), DescentSettings(bucket_size=32), str(tmp_path)
    )
    graph.improve(seed=0)
    assert graph.links().count() == brute_force_adjacency(matrix).sum() >= 300
    assert_rows_equal(
        graph.links().select("node", "neighbour"),
        list(map(tuple, np.argwhere(brute_force_adjacency(matrix)).tolist())),
    )


def test_pairs_near_similarity_threshold_are_classified_correctly(spark, tmp_path):
    rng = np.random.default_rng(3)
    pairs = []
    for cosine in [0.95 + 1e-9, 0.95 - 1e-9] * 40:
        base, orthogonal = np.linalg.qr(rng.standard_normal((24, 2)))[0].T
        pairs += [base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal]
    matrix = np.array(pairs)
    graph = NeighbourGraph(
        make_nodes_df(spark, matrix), DescentSettings(max_rounds=0), str(tmp_path)
    )
    graph.improve(seed=0)
    assert brute_force_adjacency(matrix).sum() == 80
    assert_rows_equal(
        graph.links().select("node", "neighbour"),
        list(map(tuple, np.argwhere(brute_force_adjacency(matrix)).tolist())),
    )
    assert_rows_equal(
        graph.connections(), [(node + 1, node) for node in range(0, 160, 4)]
    )


def test_quantization_uses_one_byte_per_component_and_stays_within_error_bound(spark):
    rng = np.random.default_rng(4)
    vectors = [rng.standard_cauchy(dimension).tolist() for dimension in (1, 2, 24, 768)]
    vectors += [[-3.0, 4.0, 0.0], [127.0] + [0.499] * 99]
    df = make_df(spark, [(vector,) for vector in vectors], "vector array<double>")
    table = df.withColumn("sketch", quantize("vector")).toArrow()
    for (row_index,), unit_vectors in group_by_dimension(
        table["sketch"].combine_chunks()
    ):
        vector = table["vector"][row_index].as_py()
        assert len(table["sketch"][row_index].as_py()) == len(vector)
        assert (unit_vectors @ normalize_rows(np.array([vector])).T).item() >= math.cos(
            quantization_error_bound(unit_vectors)
        )


def test_descent_recovers_from_poor_seeding_and_grows_saturated_neighbour_lists(
    spark, tmp_path
):
    rng = np.random.default_rng(1)
    matrix = np.vstack([cluster(rng, 15, noise=0.1) for _ in range(20)])

    def improve_and_measure_recall(graph, seed):
        graph.improve(seed)
        found_links = as_tuples(graph.links().select("node", "neighbour"))
        assert brute_force_adjacency(matrix)[tuple(zip(*found_links))].all()
        return len(found_links) / brute_force_adjacency(matrix).sum()

    low_recall_settings = [
        DescentSettings(neighbours=2, max_rounds=rounds, bucket_size=2, seed_recall=0.7)
        for rounds in (0, 3)
    ]
    seeded, refined = (
        NeighbourGraph(make_nodes_df(spark, matrix), settings, str(tmp_path))
        for settings in low_recall_settings
    )
    assert improve_and_measure_recall(seeded, seed=0) < min(
        0.6, improve_and_measure_recall(seeded, seed=1)
    )
    assert improve_and_measure_recall(refined, seed=0) > 0.95
    assert refined.links().count() > 0.99 * brute_force_adjacency(matrix).sum()


def test_intra_cluster_link_counts_are_exact_across_blocks(spark, tmp_path):
    rng = np.random.default_rng(2)
    clusters = [
        cluster(rng, 90, noise=0.18),
        cluster(rng, 40, noise=0.02, dimension=5),
        np.array([[1.0], [-1.0]]),
    ]
    rows, expected = [], []
    for cluster_id, matrix in enumerate(clusters):
        copies = rng.integers(1, 4, len(matrix))
        expected += enumerate(
            (brute_force_adjacency(matrix) @ copies).tolist(), len(rows)
        )
        rows += [
            (cluster_id, len(rows) + i, int(copies[i]), vector)
            for i, vector in enumerate(matrix.tolist())
        ]
    members_df = make_df(
        spark, rows, "crowd long, node long, copies long, vector array<double>"
    )
    assert_rows_equal(
        count_intra_cluster_links(members_df, 0.95, str(tmp_path), block_size=16)
        .groupBy("node")
        .sum("links"),
        expected,
    )


def test_recall_audit_returns_fraction_of_links_found(spark):
    matrix = np.array([[1, 0], [1, 0.1], [1, 0.2], [0, 1]])
    link_count = when(col("node") < 2, 1).otherwise(0)
    nodes_df = make_nodes_df(spark, matrix).withColumns(
        {"copies": lit(1), "links": link_count}
    )
    assert audit_recall(nodes_df, nodes_df, 0.95, size=10, seed=0) == pytest.approx(
        1 / 3
    )


def test_clustering_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (10, [3.0, 4.0]),
        (10, [3.0, 4.0]),
        (11, [3e200, 4e200]),
        (12, [3e-200, 4e-200]),
        (-13, [3.0, 4.0]),
    ]
    rows = [
        *enumerate(invalid_vectors),
        *valid_rows,
        (14, [3.0, 4.0, 0.0]),
        (15, [-3.0, -4.0]),
        (None, [3.0, 4.0]),
    ]
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid_vectors)), 14, 15]
    ] + [(None, 0, None, False)]
    expected += [(vec_id, 3, -13, vec_id == -13) for vec_id in (10, 11, 12, -13)]
    assert_rows_equal(
        cluster_embeddings(
            with_conflicting_columns(make_df(spark, rows, EMBEDDING_SCHEMA))
        ).drop("audited_recall"),
        expected,
    )
