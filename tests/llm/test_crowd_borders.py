"""Test links that cross near-duplicate cluster boundaries against a brute-force pairwise comparison."""

import math

import numpy as np

from hiremart.llm import crowds
from hiremart.llm.descent import DescentSettings
from hiremart.llm.embeddings import audit_recall, cluster_embeddings
from hiremart.llm.vectors import normalize_rows
from tests.llm.corpus import reference_connected_components
from tests.llm.test_embeddings import EMBEDDING_SCHEMA, brute_force_adjacency, cluster
from tests.support import as_tuples, assert_rows_equal, make_df


def test_single_links_merge_outliers_and_second_cluster_into_dense_cluster(spark):
    rng = np.random.default_rng(6)
    axis = np.eye(64)[0]
    orthogonal = normalize_rows(rng.standard_normal((1500, 64)) * (np.arange(64) > 0))

    def rotate_towards(directions, angle):
        return math.cos(angle) * axis + math.sin(angle) * directions

    boundary_angle = 0.1 + math.acos(0.95) - 0.002
    second_cluster = (
        rotate_towards(orthogonal[0], boundary_angle + 0.1)
        + rng.standard_normal((150, 64)) * 0.001
    )
    matrix = np.vstack(
        [
            rotate_towards(orthogonal, 0.1),
            rotate_towards(orthogonal[:30], boundary_angle),
            second_cluster,
        ]
    )
    adjacency = brute_force_adjacency(matrix)
    assert adjacency[:1500, 1500:].sum() == 30
    embeddings_df = make_df(spark, enumerate(matrix.tolist()), EMBEDDING_SCHEMA)
    clusters_df = cluster_embeddings(
        embeddings_df, DescentSettings(bucket_size=64), max_attempts=1
    )
    assert clusters_df.filter("kept").count() == 1
    assert_rows_equal(
        clusters_df,
        [(i, adjacency[i].sum(), 0, i == 0, 1.0) for i in range(len(matrix))],
    )


def test_boundary_links_are_exact_across_blocks_and_dimensions(spark, tmp_path):
    rng = np.random.default_rng(7)
    rows, expected_counts, expected_edges = [], [], []
    for cluster_offset, matrix in [
        (0, cluster(rng, 120, noise=0.3)),
        (10, cluster(rng, 40, noise=0.6, dimension=5)),
    ]:
        labels, copies = rng.integers(-4, 5, len(matrix)), rng.integers(
            1, 4, len(matrix)
        )
        boundary_mask = (
            brute_force_adjacency(matrix)
            & (labels[:, None] != labels)
            & (np.maximum.outer(labels, labels) >= 0)
        )
        expected_counts += [
            (node, links)
            for node, links in enumerate((boundary_mask @ copies).tolist(), len(rows))
            if links
        ]
        expected_edges += (np.argwhere(boundary_mask) + len(rows)).tolist()
        for label, count, vector in zip(
            labels.tolist(), copies.tolist(), matrix.tolist()
        ):
            rows.append(
                (
                    cluster_offset + label if label >= 0 else None,
                    len(rows),
                    count,
                    vector,
                )
            )
    nodes_df = make_df(
        spark, rows, "crowd long, node long, copies long, vector array<double>"
    )
    boundary_df = crowds.find_boundary_links(
        nodes_df.dropna(), nodes_df.drop("crowd"), 0.95, str(tmp_path), block_size=4
    )
    assert_rows_equal(boundary_df.groupBy("node").sum("links"), expected_counts)
    edges = as_tuples(boundary_df.select("node", "root"))
    assert reference_connected_components(
        range(len(rows)), edges
    ) == reference_connected_components(range(len(rows)), expected_edges)


def test_recall_audit_samples_only_requested_nodes(spark):
    vectors = [[1.0, i / 1e4] for i in range(200)] + [[0.0, 1.0], [0.1, 1.0]]
    rows = [(i, 1, vector) for i, vector in enumerate(vectors)]
    nodes_df = make_df(spark, rows, "node long, copies long, vector array<double>")
    assert (
        audit_recall(
            nodes_df,
            make_df(spark, [(200, 0), (201, 0)], "node long, links long"),
            0.95,
            size=2,
            seed=0,
        )
        == 0
    )
