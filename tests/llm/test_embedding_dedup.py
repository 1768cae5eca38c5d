import numpy as np
import pytest

from locusloom.llm.cover_tree import SCALES, CoverTree, find_similar_pairs
from locusloom.llm.embedding_dedup import find_embedding_duplicates
from tests.llm.corpus import sort_rows, brute_force_components, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_clustered_vectors(
    rng: np.random.Generator, n_vectors: int, dimension: int
) -> np.ndarray:
    """Sample vectors from Gaussian clusters that range from very tight to spanning the whole sphere."""
    centres = rng.normal(size=(6, dimension))
    cluster_ids = rng.integers(0, 6, n_vectors)
    std_devs = np.array([1e-9, 0.02, 0.2, 0.35, 1, 9])[cluster_ids, None]
    return centres[cluster_ids] + std_devs * rng.normal(size=(n_vectors, dimension))


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree, order = CoverTree.build(
        vectors := l2_normalize(
            make_clustered_vectors(np.random.default_rng(15), 500, 4)
        )
    )
    assert (tree.vectors == vectors[order]).all() and sorted(order) == list(range(500))
    ancestors = [
        np.maximum.accumulate(np.where(radii >= 0, np.arange(500), 0))
        for radii in tree.radii
    ]
    for level, scale in enumerate(SCALES):
        distances = np.linalg.norm(
            tree.vectors - tree.vectors[ancestors[level]], axis=1
        )
        assert (
            distances <= tree.radii[level, ancestors[level]]
        ).all() and distances.max() <= scale + 1e-5
        assert set(ancestors[level]) <= set(ancestors[level + 1])
        centres = np.unique(ancestors[level])
        centre_distances = np.linalg.norm(
            tree.vectors[centres, None] - tree.vectors[centres], axis=2
        )
        siblings = np.triu(np.equal.outer(*[ancestors[level - 1][centres]] * 2), 1)
        assert (centre_distances[siblings] > scale).all()


@pytest.mark.parametrize(
    "dimension, min_cosine", [(2, 0.9), (3, 0.99), (16, 0.9), (64, 0.3), (5, -0.5)]
)
def test_similar_pairs_match_brute_force(dimension, min_cosine):
    vectors = l2_normalize(
        make_clustered_vectors(np.random.default_rng(dimension), 700, dimension)
    )
    left = CoverTree.build(vectors[:400])[0]
    right = CoverTree.build(vectors[400:])[0]
    assert (
        find_similar_pairs(left, right, min_cosine)
        == (left.vectors @ right.vectors.T >= min_cosine)
    ).all()


@pytest.mark.parametrize("cell_size", [4096, 40])
def test_degrees_and_components_match_brute_force(spark, cell_size):
    rng = np.random.default_rng(16)
    # Each vector around the hub has the hub as its nearest neighbour, so distance alone cannot partition this cluster.
    hub = rng.normal(size=48)
    vectors = [
        *make_clustered_vectors(rng, 400, 3),
        hub,
        *(hub + 0.33 * rng.normal(size=(200, 48))),
        *[hub * 2] * 30,
    ]
    rows = [(vec_id, vector.tolist()) for vec_id, vector in enumerate(vectors)]
    rows += [
        (None, [1.0, 1.0]),
        (700, [1e300, 1e300]),
        (701, [1e-320, 1e-320]),
        (702, [5.0]),
        (702, [5.0]),
    ]
    normalized = [
        l2_normalize(np.array(vector) / np.abs(vector).max()) for _, vector in rows
    ]
    neighbours = [
        [
            j
            for j, b in enumerate(normalized)
            if i != j and len(a) == len(b) and a @ b >= 0.9
        ]
        for i, a in enumerate(normalized)
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    rows += list(enumerate(invalid_vectors, 800))
    labels = brute_force_components(
        [row[0] for row in rows], neighbours + [[]] * len(invalid_vectors)
    )
    embeddings = with_conflicting_columns(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
    )
    actual = find_embedding_duplicates(embeddings, 0.9, cell_size).collect()
    assert sort_rows(row[:3] for row in actual) == sort_rows(
        (row[0], *label) for row, label in zip(rows, labels)
    )
    assert sorted(row.vec_id for row in actual if row.kept) == sorted(
        {component for _, component in labels}
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_embedding_duplicates(
            spark.createDataFrame([], EMBEDDINGS_SCHEMA)
        ).collect()
        == []
    )
