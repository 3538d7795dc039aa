from collections import Counter
from math import inf, nan

import numpy as np
import pytest

from airprox.llm import embeddings
from airprox.llm.cover_tree import CoverTree, find_close_node_pairs
from tests.llm.corpus import reference_connected_components, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(points):
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def make_point_cloud(dimensions, count):
    """Generate scattered points, a tight and a loose cluster, and exact and scaled duplicates."""
    rng = np.random.default_rng(dimensions)
    scattered = rng.normal(size=(count, dimensions))
    clusters = [
        scattered[centre_index] + spread * rng.normal(size=(count // 2, dimensions))
        for centre_index, spread in enumerate((0.01, 0.35))
    ]
    return rng.permutation(
        np.concatenate([scattered, *clusters, scattered[:9], 3 * scattered[:9]])
    )


def test_child_nodes_cover_parent_at_half_radius():
    tree = CoverTree.build(
        points := l2_normalize(make_point_cloud(3, 100)), np.arange(len(points))
    )
    assert (tree.points == points[tree.labels]).all()
    for node in np.flatnonzero(tree.radius > 1e-5):
        children = np.arange(*tree.child_bounds[node : node + 2])
        centres = tree.points[tree.start[children]]
        radius = tree.radius[node]
        assert [*tree.start[children], tree.stop[node]] == [
            tree.start[node],
            *tree.stop[children],
        ]
        assert (
            np.linalg.norm(
                tree.points[tree.start[node] : tree.stop[node]] - centres[0], axis=1
            ).max()
            <= radius
        )
        assert tree.radius[children].max() <= radius / 2 + 1e-9
        assert (
            np.linalg.norm(centres[:, None] - centres, axis=2)
            + 9 * np.eye(len(centres))
        ).min() > radius / 2


def test_tight_cluster_matches_at_root_node():
    tree = CoverTree.build(
        l2_normalize(1 + 0.01 * np.random.default_rng(0).normal(size=(500, 16))),
        np.arange(500),
    )
    assert [
        (left.tolist(), right.tolist())
        for left, right in find_close_node_pairs(tree, tree, 0.9)
    ] == [([0], [0])]


@pytest.mark.parametrize(
    ("dimensions", "min_cosine", "block_vectors"),
    [(3, 0.99, 30), (8, 0.9, 4096), (64, 0.9, 70)],
)
def test_edges_and_components_match_brute_force(
    spark, dimensions, min_cosine, block_vectors
):
    points = make_point_cloud(dimensions, 200)
    edges = list(
        map(
            tuple,
            np.argwhere(
                np.triu(l2_normalize(points) @ l2_normalize(points).T >= min_cosine, 1)
            ).tolist(),
        )
    )
    degree = Counter(node for edge in edges for node in edge)
    component_ids = reference_connected_components(range(len(points)), edges)
    vectors_df = spark.createDataFrame(list(enumerate(points.tolist())), SCHEMA)
    actual = embeddings.find_duplicate_classes(
        vectors_df, min_cosine, block_vectors
    ).collect()
    assert sorted(actual) == [
        (node, degree[node], component_id, node == component_id)
        for node, component_id in component_ids.items()
    ]

    representative_ids = set(np.unique(points, axis=0, return_index=True)[1].tolist())
    pairs = embeddings.find_similar_pairs(
        vectors_df, min_cosine, block_vectors
    ).collect()
    assert sorted(pair[:2] for pair in pairs) == [
        edge for edge in edges if representative_ids.issuperset(edge)
    ]


def test_handles_edge_case_vectors_and_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, nan],
        [inf, 1.0],
    ]
    valid_rows = [
        (20, [1e300, 1e300]),
        (21, [1e-320, 1e-320]),
        (21, [1e-320, 1e-320]),
        (None, [1.0, 1.1]),
        (22, [1.0, 1.0, 0.0]),
        (23, [-1.0, -1.0]),
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame([*enumerate(invalid_vectors), *valid_rows], SCHEMA)
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(len(invalid_vectors)), 22, 23)
    ]
    duplicates = [(vec_id, 3, 20, vec_id == 20) for vec_id in (20, 21, 21, None)]
    assert Counter(
        map(tuple, embeddings.find_duplicate_classes(vectors_df).collect())
    ) == Counter(singletons + duplicates)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_input_without_valid_vectors(spark, rows):
    assert embeddings.find_duplicate_classes(
        spark.createDataFrame(rows, SCHEMA)
    ).collect() == [(1, 0, 1, True)] * len(rows)
