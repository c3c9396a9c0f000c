"""Test the pivot index against brute-force pairwise comparison of synthetic vectors."""

from math import inf, nan

import numpy as np
import pytest

from ledgerloom.llm.embedding_dedup import (
    PivotIndex,
    count_candidates,
    embedding_duplicates,
)
from tests.llm.support import (
    reference_connected_components,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_multiset

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(rng, vectors, cosine):
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_adjacency(vectors):
    return (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )


def run_embedding_dedup(spark, vectors, **options):
    return embedding_duplicates(
        table(spark, VECTOR_SCHEMA, enumerate(vectors.tolist())), **options
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.normal(size=(2500, 64)))
    above_threshold = rotate_vectors(rng, base[:1500], 0.9001)
    below_threshold = rotate_vectors(rng, base[1500:], 0.8999)
    vectors = np.vstack([base, 3 * above_threshold, below_threshold])
    actual = np.array(
        [row.n_links for row in sorted(run_embedding_dedup(spark, vectors).collect())]
    )
    expected = brute_force_adjacency(vectors).sum(axis=1)
    assert (actual <= expected).all() and actual.sum() >= 0.97 * expected.sum() > 0


@pytest.mark.parametrize(
    ("width", "unrelated", "directions"),
    [(64, 0.65, 1), (64, 0.8, 1), (384, 0.65, 1), (384, 0.8, 1), (64, 0.75, 6)],
)
def test_anisotropic_vectors_produce_few_candidates(
    spark, width, unrelated, directions
):
    # Worst case: both vectors in a pair have the same component along the common direction.
    rng = np.random.default_rng(4)
    residuals = l2_normalize(rng.normal(size=(1500, width - directions)))
    cosine_above, cosine_below = (
        (cosine - unrelated) / (1 - unrelated) for cosine in (0.9001, 0.8999)
    )
    residuals = np.vstack(
        [
            residuals,
            rotate_vectors(rng, residuals[:1000], cosine_above),
            rotate_vectors(rng, residuals[1000:], cosine_below),
        ]
    )
    common = np.eye(directions)[np.arange(len(residuals)) % directions]
    vectors = np.hstack([unrelated**0.5 * common, (1 - unrelated) ** 0.5 * residuals])

    embeddings_df = table(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    actual = np.array(
        [row.n_links for row in sorted(embedding_duplicates(embeddings_df).collect())]
    )
    expected = brute_force_adjacency(vectors).sum(axis=1)
    assert (actual <= expected).all() and actual.sum() >= 0.95 * expected.sum() > 0
    assert (
        actual.sum() / 2
        <= count_candidates(embeddings_df)
        < 0.05 * len(vectors) ** 2 / 2
    )


@pytest.mark.parametrize("to_centre", [0.92, 0.94])
def test_recall_in_cluster_without_dense_core(spark, to_centre):
    rng = np.random.default_rng(5)
    base = l2_normalize(rng.normal(size=(2000, 64)))
    vectors = np.vstack([base[1:], rotate_vectors(rng, base[[0] * 1000], to_centre)])
    actual = np.array(
        [row.n_links for row in sorted(run_embedding_dedup(spark, vectors).collect())]
    )
    expected = brute_force_adjacency(vectors).sum(axis=1)
    assert (actual <= expected).all() and actual.sum() >= 0.97 * expected.sum() > 0


def test_skewed_cluster_has_exact_link_counts_across_blocks(spark):
    rng = np.random.default_rng(2)
    base = l2_normalize(rng.normal(size=(600, 32)))
    cluster = rotate_vectors(rng, base[[0] * 250], 0.995)
    chain = [base[1]]
    for _ in range(12):
        chain.append(rotate_vectors(rng, chain[-1], 0.94))
    border_points = rotate_vectors(rng, base[[0] * 20], 0.96)
    vectors = np.vstack([base, cluster, cluster[[0] * 50], border_points, chain])
    adjacency = brute_force_adjacency(vectors)
    component_ids = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (i, int(adjacency[i].sum()), root, i == root)
        for i, root in component_ids.items()
    ]
    assert_rows(
        run_embedding_dedup(spark, vectors, index=PivotIndex(block_size=64)), expected
    )


def test_splitting_long_index_lists_preserves_links(spark):
    rng = np.random.default_rng(3)
    base = l2_normalize(rng.normal(size=(30, 16)))
    vectors = np.vstack([rotate_vectors(rng, base, 0.95) for _ in range(3)])
    baseline = collect_multiset(run_embedding_dedup(spark, vectors))
    assert (
        collect_multiset(
            run_embedding_dedup(spark, vectors, index=PivotIndex(longest_list=22))
        )
        == baseline
    )
    assert {n_links for _, n_links, *_ in baseline} == {0, 1, 2}


def test_edge_case_rows(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 1.0]] * 2
    rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (None, [1.0, 1.0]),
        (22, [1.0, 1.0, 0.0]),
    ]
    rows += [
        (23, [-1.0, 0.0]),
        (23, [-1.0, -0.0]),
        (None, [0.0, -2.0]),
        *enumerate(invalid_vectors),
    ]
    embeddings_df = with_conflicting_columns(table(spark, VECTOR_SCHEMA, rows))
    expected = [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (None, 2, 20, False),
        (22, 0, 22, True),
    ]
    expected += [(23, 1, 23, True)] * 2 + [
        (n, 0, n, True) for n in (None, *range(len(invalid_vectors)))
    ]
    assert_rows(embedding_duplicates(embeddings_df), expected)


def test_empty_input(spark):
    assert embedding_duplicates(table(spark, VECTOR_SCHEMA, [])).count() == 0
