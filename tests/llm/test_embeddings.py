import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import brute_force_components, with_extra_columns
from tests.support import create_df, collect_rows
from tillhouse.llm import cover_tree
from tillhouse.llm.cover_tree import (
    CoverTree,
    distances,
    halving_radii,
    cosine_to_distance,
    l2_normalize,
)
from tillhouse.llm.embeddings import near_duplicates, similar_pairs

VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int"


def generate_random_vectors(seed, count, dimensions):
    return (
        np.random.default_rng(seed)
        .standard_normal((count, dimensions))
        .astype(np.float32)
    )


def make_vector_rows():
    cluster = (
        np.array([1, 2, 3, 4]) + 0.4 * generate_random_vectors(1, 120, 4)
    ).astype(np.float32)
    rows = [
        (vector, i % 7 // 6)
        for i, vector in enumerate(generate_random_vectors(0, 350, 4).tolist())
    ]
    rows += [(vector, 0) for vector in cluster.tolist()] + [([1, 2, 3, 4], 0)] * 30
    rows += [([scale, 0, 0, 0], 0) for scale in range(1, 70)] + [
        ([1, 2, 3], 0),
        ([2, 4, 6], 0),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0, 0, 0],
        [1, None, 0, 0],
        [math.nan, 1, 0, 0],
        [math.inf, 0, 0, 0],
    ]
    rows += [(vector, 0) for vector in invalid_vectors * 2] + [([1, 2, 3, 4], None)] * 2
    rows_with_ids = [(7 * i % 1009, *row) for i, row in enumerate(rows)]
    return [*rows_with_ids, (None, [1, 2, 3, 4], 0), *[(-1, [5, 5], 3)] * 2]


def cosine_similarity(left_row, right_row):
    (_, a, left_label), (_, b, right_label) = left_row, right_row
    if (
        left_label is None
        or left_label != right_label
        or not a
        or not b
        or len(a) != len(b)
        or None in a + b
    ):
        return math.nan
    return sum(x * y for x, y in zip(a, b)) / (
        math.hypot(*a) * math.hypot(*b) or math.nan
    )


def test_cover_tree_satisfies_nesting_separation_and_covering_invariants():
    points = l2_normalize(generate_random_vectors(2, 400, 3))
    max_distance = cosine_to_distance(0.99)
    tree = CoverTree(points, max_distance)
    parent_centres = np.array([0])
    for radius, level in zip(halving_radii(max_distance), tree.levels):
        assert set(parent_centres) <= set(level.centres) and level.radii.max() <= radius
        sibling_mask = np.triu(level.parents[:, None] == level.parents, 1)
        assert (
            distances(points[level.centres], points[level.centres])[sibling_mask]
            > radius
        ).all()
        parent_centres = level.centres
    assert len(tree.levels[-1].centres) == len(points)


def test_traversal_is_exact_and_prunes_most_distance_computations(monkeypatch):
    points = l2_normalize(generate_random_vectors(3, 1600, 3))
    max_distance = cosine_to_distance(0.995)
    left_points = points[points[:, 0] > 0]
    right_points = points[points[:, 0] <= 0]
    trees = [CoverTree(subset, max_distance) for subset in (left_points, right_points)]
    distance_counts = []

    def spy_distances(a, b):
        distance_counts.append(len(a) * len(b))
        return distances(a, b)

    monkeypatch.setattr(cover_tree, "distances", spy_distances)
    left_idx, right_idx, _ = trees[0].pairs_with(trees[1], 0.995)
    assert (
        sorted(zip(left_idx, right_idx))
        == sorted(zip(*np.nonzero(left_points @ right_points.T >= 0.995)))
        != []
    )
    assert sum(distance_counts) < len(left_points) * len(right_points) / 4


@pytest.mark.parametrize("cell_size", [1024, 40])
def test_links_and_components_match_brute_force(spark, no_broadcast, cell_size):
    rows = make_vector_rows()
    vectors_df = with_extra_columns(
        create_df(spark, VECTORS_SCHEMA, rows), "digest", "node", "kept"
    )
    result_df = near_duplicates(vectors_df, 0.98, cell_size)
    expected = brute_force_components(
        [row[0] for row in rows],
        lambda a, b: cosine_similarity(rows[a], rows[b]) >= 0.98,
    )
    assert (
        Counter(collect_rows(result_df, "vec_id", "n_links", "component_id"))
        == expected
    )
    assert all(
        row.kept == (row.vec_id == row.component_id) for row in result_df.collect()
    )


def test_similar_pairs_returns_each_pair_once_with_cosine_similarity(spark):
    rows = [
        (i, vector, 0)
        for i, vector in enumerate(generate_random_vectors(4, 150, 3).tolist())
    ]
    actual = sorted(
        collect_rows(
            similar_pairs(create_df(spark, VECTORS_SCHEMA, rows), 0.9, cell_size=60)
        )
    )
    pairs = [(a[0], b[0], cosine_similarity(a, b)) for a in rows for b in rows if a < b]
    expected = [pair for pair in pairs if pair[2] >= 0.9]
    assert np.allclose(actual, expected, rtol=0, atol=1e-12)


def test_empty_input(spark):
    assert near_duplicates(create_df(spark, VECTORS_SCHEMA, [])).collect() == []
