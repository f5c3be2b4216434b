"""Tests that cover tree traversal finds the same similarity edges as a brute-force comparison of all vectors."""

import math
from collections import Counter

import numpy as np
import pytest

from spendloom.llm import cover_tree, queries
from spendloom.llm.cover_tree import (
    CoverTree,
    find_similar_pairs,
    cosine_to_distance,
    normalize_vectors,
)
from spendloom.llm.embedding_dedup import EmbeddingSimilarityGraph
from tests.builders import make_df
from tests.comparison import assert_rows
from tests.llm.corpora import (
    collect_and_check_collisions,
    reference_component_ids,
    read_table_rows,
    with_colliding_columns,
)

SCHEMA = "vec_id long, embedding array<double>"


def generate_clustered_vectors(
    count: int, dimensions: int, seed: int = 0
) -> np.ndarray:
    """Generate unit vectors in clusters about as wide as the distance threshold for an edge."""
    rng = np.random.default_rng(seed)
    centres = normalize_vectors(rng.normal(size=(12, dimensions)))[
        rng.integers(12, size=count)
    ]
    offsets = (
        rng.normal(size=(count, dimensions))
        * rng.uniform(0.1, 0.4, (count, 1))
        / dimensions**0.5
    )
    return normalize_vectors(centres + offsets)


def reference_edges(vectors: np.ndarray) -> list[tuple[int, int]]:
    return list(
        map(tuple, np.argwhere(np.triu(vectors @ vectors.T >= 0.95, 1)).tolist())
    )


def collect_close_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float = 0.95
) -> list[tuple[int, int]]:
    return sorted(
        pair
        for a, b in find_similar_pairs(left, right, min_cosine)
        for pair in zip(a.tolist(), b.tolist())
    )


@pytest.mark.parametrize("dimensions", [1, 2, 5, 64])
def test_traversal_yields_each_similar_pair_once(dimensions):
    vectors = generate_clustered_vectors(700, dimensions)
    full_tree, left, right = (
        CoverTree.build(subset) for subset in (vectors, vectors[:300], vectors[300:])
    )
    assert sorted(
        tuple(sorted(pair)) for pair in collect_close_pairs(full_tree, full_tree)
    ) == reference_edges(vectors)
    assert collect_close_pairs(left, right) == [
        (a, b - 300) for a, b in reference_edges(vectors) if a < 300 <= b
    ]


def test_tree_satisfies_nesting_separation_and_radius_halving_invariants():
    tree = CoverTree.build(generate_clustered_vectors(2000, 3))
    for node in np.flatnonzero(tree.n_children > 1):
        children = tree.children(node)
        assert tree.centre[children[0]] == tree.centre[node]
        assert tree.radius[children].max() <= tree.radius[node] / 2 + 1e-9
        if tree.radius[children].any():
            centres = tree.points[tree.centre[children]]
            assert (
                cosine_to_distance(centres @ centres.T)[
                    np.triu_indices(len(children), 1)
                ].min()
                > tree.radius[node] / 2
            )


def test_radius_bounds_prune_most_pairs_in_low_dimensions(monkeypatch):
    tree = CoverTree.build(generate_clustered_vectors(3000, 3))
    comparison_counts = []
    original_unpruned = cover_tree._unpruned

    def count_comparisons(left, left_nodes, right, right_nodes, *args):
        comparison_counts.append(len(left_nodes) * len(right_nodes))
        return original_unpruned(left, left_nodes, right, right_nodes, *args)

    monkeypatch.setattr(cover_tree, "_unpruned", count_comparisons)
    assert collect_close_pairs(tree, tree, 0.9999)
    assert sum(comparison_counts) < 0.05 * 3000**2


@pytest.mark.parametrize(("dimensions", "large"), [(4, True), (64, False)])
def test_edges_and_components_match_brute_force_across_cells(
    spark, request, dimensions, large
):
    if large:
        request.getfixturevalue("as_if_huge")
    distinct = generate_clustered_vectors(300, dimensions)
    vectors = np.vstack([distinct, distinct[[7] * 150]])
    graph = EmbeddingSimilarityGraph(
        make_df(spark, enumerate(vectors.tolist()), SCHEMA), cell_points=50
    )
    expected_edges = reference_edges(vectors)
    degrees = Counter(vec_id for edge in expected_edges for vec_id in edge)
    component_ids = reference_component_ids(range(len(vectors)), expected_edges)
    assert_rows(graph.pairs(), reference_edges(distinct))
    expected = [
        (
            vec_id,
            degrees[vec_id],
            component_id,
            vec_id == component_id,
            vec_id if vec_id < 300 else 7,
        )
        for vec_id, component_id in component_ids.items()
    ]
    assert_rows(graph.components().drop("embedding"), expected)


@pytest.mark.parametrize("bundle_bytes", [1, 2**30])
def test_float32_vectors_are_compared_in_float64_for_any_bundle_size(
    spark, bundle_bytes
):
    # Build pairs whose cosine similarity differs from the threshold only by float32 rounding error.
    rng = np.random.default_rng(1)
    base = normalize_vectors(rng.normal(size=(100, 16)))
    orthogonal = rng.normal(size=(100, 16))
    orthogonal = normalize_vectors(
        orthogonal - (orthogonal * base).sum(axis=1, keepdims=True) * base
    )
    vectors = (
        np.vstack([base, 0.95 * base + (1 - 0.95**2) ** 0.5 * orthogonal])
        .astype(np.float32)
        .astype(float)
    )
    expected_edges = reference_edges(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    )
    assert 20 < len(expected_edges) < 80
    df = make_df(
        spark, enumerate(vectors.tolist()), "vec_id long, embedding array<float>"
    )
    assert_rows(
        EmbeddingSimilarityGraph(df, cell_points=50, bundle_bytes=bundle_bytes).pairs(),
        expected_edges,
    )


def test_handles_edge_case_vectors_duplicate_rows_and_similarity_at_threshold(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    valid_rows = [
        (20, [1e300, 0.0]),
        (21, [1e-300, 0.0]),
        (None, [1.0, 0.0]),
        (22, [0.0, 1.0]),
        (22, [-0.0, 1.0]),
    ]
    valid_rows += [
        (30, [1, 0, 0, 0, 0]),
        (31, [19, 1, 1, 1, 6]),
        (32, [19, -1, -1, -1, -6.001]),
    ]
    df = with_colliding_columns(
        make_df(spark, [*enumerate(invalid_vectors), *valid_rows], SCHEMA),
        "n_links",
        "kept",
    )
    result = collect_and_check_collisions(EmbeddingSimilarityGraph(df).components())
    actual = [(row.vec_id, row.n_links, row.component_id, row.kept) for row in result]
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(len(invalid_vectors)), 32)
    ]
    expected += [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (None, 2, 20, False),
        *[(22, 1, 22, True)] * 2,
    ]
    assert Counter(actual) == Counter(
        [*expected, (30, 1, 30, True), (31, 1, 30, False)]
    )


def test_parallel_vectors_are_still_partitioned_into_cells(spark):
    df = make_df(spark, [(vec_id, [vec_id + 1.0, 0.0]) for vec_id in range(60)], SCHEMA)
    result = EmbeddingSimilarityGraph(df, cell_points=30).components()
    assert_rows(result.select("n_links", "component_id").distinct(), [(59, 0)])


def test_matches_brute_force_on_realistic_vectors(spark, medium_dir):
    rows = read_table_rows(medium_dir, "embeddings")
    ids = [row["vec_id"] for row in rows]
    vectors = np.array([row["embedding"] for row in rows])
    edges = [
        (ids[a], ids[b])
        for a, b in reference_edges(
            vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        )
    ]
    degrees = Counter(vec_id for edge in edges for vec_id in edge)
    component_ids = reference_component_ids(ids, edges)
    result = queries.embedding_duplicates(spark, medium_dir).select(
        "vec_id", "n_links", "component_id", "kept"
    )
    assert_rows(
        result,
        [
            (
                vec_id,
                degrees[vec_id],
                component_ids[vec_id],
                vec_id == component_ids[vec_id],
            )
            for vec_id in ids
        ],
    )
