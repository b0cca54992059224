import numpy as np
import pytest

from feira.llm import cover_tree
from feira.llm.embedding_dedup import group_embeddings, similar_pairs
from feira.sources.scratch import create_literal_df
from tests.llm.corpora import connected_components, with_conflicting_columns
from tests.support import collect_tuples


def generate_clustered_vectors(count, dim, seed=0):
    """Generate unit vectors, with a third in one tight cluster and the rest in looser clusters."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(30, dim))
    points = centres[rng.integers(30, size=count)] + rng.normal(
        size=(count, dim)
    ) * rng.uniform(0, 0.6, (count, 1))
    points[::3] = centres[0] + 0.03 * rng.normal(size=points[::3].shape)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def create_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "vec_id bigint, embedding array<double>")
    )


def test_cover_tree_levels_are_nested_with_halving_radii():
    tree = cover_tree.build(generate_clustered_vectors(900, 6), 0.9)
    max_radius = 4 * cover_tree.distance(0.9)
    for level in range(1, len(tree.bounds)):
        assert set(tree.bounds[level - 1]) <= set(tree.bounds[level])
        assert tree.radii[level].max() <= max_radius + 2 * cover_tree.SLACK
        max_radius /= 2
    assert sorted(tree.order) == list(range(900))


@pytest.mark.parametrize(
    ("width", "threshold"), [(2, 0.999), (3, 0.9), (8, 0.5), (64, 0.9), (5, -0.3)]
)
def test_dual_tree_traversal_finds_each_similar_pair_once(width, threshold):
    left, right = (
        cover_tree.build(half, threshold)
        for half in np.split(generate_clustered_vectors(1200, width), 2)
    )
    match_counts = np.zeros((600, 600), int)
    for rows, columns in cover_tree.find_similar_points(left, right, threshold):
        match_counts[rows, columns] += 1
    assert (match_counts == (left.points @ right.points.T >= threshold)).all()


@pytest.mark.parametrize("width", [2, 64, 1536])
def test_pairs_near_threshold_are_compared_in_double_precision(width):
    rng = np.random.default_rng(1)
    for margin in (1e-12, -1e-12) * 20:
        point, orthogonal = np.linalg.qr(rng.normal(size=(width, 2)))[0].T
        rotated = (0.9 + margin) * point + np.sqrt(1 - (0.9 + margin) ** 2) * orthogonal
        trees = (cover_tree.build(vector[None], 0.9) for vector in (point, rotated))
        assert len(list(cover_tree.find_similar_points(*trees, 0.9))) == (margin > 0)


def test_traversal_prunes_most_pairs(monkeypatch):
    tree = cover_tree.build(generate_clustered_vectors(6000, 3), 0.999)
    comparison_counts = []
    original_fn = cover_tree._highest_cosines

    def count_comparisons(left, right, level, rows, columns, radius):
        comparison_counts.append(len(rows) * len(columns))
        return original_fn(left, right, level, rows, columns, radius)

    monkeypatch.setattr(cover_tree, "_highest_cosines", count_comparisons)
    assert list(cover_tree.find_similar_nodes(tree, tree, 0.999))
    assert sum(comparison_counts) < 6000**2 / 3


def test_groups_and_pairs_match_brute_force_across_shards(spark):
    points = generate_clustered_vectors(600, 12)
    points = np.concatenate([points, points[:40]])
    vectors = create_vectors_df(spark, enumerate(points.tolist()))
    is_similar = points @ points.T >= 0.9
    edges = [(int(src), int(dst)) for src, dst in np.argwhere(np.triu(is_similar, 1))]
    labels = connected_components(range(len(points)), edges)
    expected = [
        (node, is_similar[node].sum() - 1, label, label == node)
        for node, label in sorted(labels.items())
    ]
    assert (
        collect_tuples(group_embeddings(vectors, shard_size=50, max_pivots=60))
        == expected
    )
    assert collect_tuples(similar_pairs(vectors, shard_size=70, max_pivots=200)) == [
        edge for edge in edges if edge[1] < 600
    ]


def test_handles_edge_case_vectors(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [1.0, -inf]] * 2
    valid_vectors = [
        [1.0, 0.0],
        [1e300, 1e299],
        [1e-300, 0.0],
        [0.0, 1.0],
        [1.0, 0.0, 0.0],
        [2.0, 0.1, 0.0],
        [1.0],
    ]
    rows = [
        *enumerate(valid_vectors),
        (3, [0.0, 1.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    assert collect_tuples(group_embeddings(create_vectors_df(spark, rows))) == [
        (None, 0, None, True),
        *((node, 2, 0, node == 0) for node in range(3)),
        *[(3, 1, 3, True)] * 2,
        *((node, 1, 4, node == 4) for node in (4, 5)),
        *((node, 0, node, True) for node in (6, *range(10, 22))),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(group_embeddings(create_vectors_df(spark, []))) == []
