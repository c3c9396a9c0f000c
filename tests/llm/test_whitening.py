"""Test the sum-of-squares covariance against exact products, and the resulting whitening."""

from math import floor, inf, nan

import numpy as np
import pytest

from ledgerloom.llm import plans
from ledgerloom.llm.corpus import read_table
from ledgerloom.llm.whitening import (
    QuantizationGrid,
    Whitening,
    fit_whitening,
    identity_error,
    whiten,
)
from tests.llm.support import table, with_conflicting_columns
from tests.support import collect_multiset

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def compute_exact_moments(vectors, grid):
    """Return the centred quantized vectors scaled by row count, and the covariance, both exact."""
    points = np.array(
        [[floor(grid.scale * c) + grid.origin for c in v] for v in vectors], object
    )
    centred = len(points) * points - points.sum(axis=0)
    return centred, np.float64(centred.T @ centred / len(points) ** 3)


@pytest.mark.parametrize(
    ("spread", "shift"),
    [(1, 0), (1e-3, -1e9), (1e10, 0)],
    ids=["plain", "far away", "huge"],
)
def test_covariance_is_exact_regardless_of_partitioning(spark, spread, shift):
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * spread + shift
    ).tolist()
    vectors += vectors[:1] * 150
    embeddings = table(spark, VECTOR_SCHEMA, enumerate(vectors))
    centred, covariance = compute_exact_moments(vectors, QuantizationGrid())
    for partitions in (1, 5):
        model = fit_whitening(embeddings.repartition(partitions))
        assert model.rows == 450 and np.array_equal(model.covariance, covariance)

    whitened_df = whiten(embeddings, model)
    rows = sorted(whitened_df.collect())
    deviations = [
        sq_norm if sq_norm < 10**38 else None for sq_norm in (centred**2).sum(axis=1)
    ]
    assert [row.deviation for row in rows] == deviations
    assert np.allclose(
        np.cov([row.whitened for row in rows], rowvar=False, bias=True), np.eye(6)
    )
    assert identity_error(whitened_df) < 1e-9


def test_identity_error_is_computed_from_whitened_rows(spark):
    df = table(
        spark, "whitened array<double>", [([1.0, 1.5, None],), ([-1.0, -1.5, None],)]
    )
    assert identity_error(df) == 1.5


def test_handles_edge_case_rows(spark):
    invalid = [
        None,
        [],
        [1.0, None],
        [nan, 1.0],
        [1.0, -inf],
        [1e308, 0.0],
        [1.0],
        [0.5] * 5000,
    ]
    rows = [(None, [3.0, 7.0]), (20, [-1.0, 7.0]), (20, [-1.0, 7.0]), (21, [3.5, 7.9])]
    embeddings = with_conflicting_columns(
        table(spark, VECTOR_SCHEMA, [*rows, *enumerate(invalid)])
    )
    model = fit_whitening(embeddings, QuantizationGrid(scale=1))
    assert (model.rows, model.variances.tolist(), model.explained.tolist()) == (
        4,
        [4, 0],
        [1, 0],
    )
    result_df = whiten(embeddings, model, 8).selectExpr(
        "vec_id", "string(whitened)", "deviation"
    )
    positive = ("[1.0, null]", 64)
    negative = ("[-1.0, null]", 64)
    assert collect_multiset(result_df) == {
        (None, *positive): 1,
        (20, *negative): 2,
        (21, *positive): 1,
    }


def test_dimension_inference_ignores_invalid_vectors(spark):
    invalid = [[nan], [0.0, 0.0, None], [inf] * 4, [-1e308] * 5]
    embeddings = table(
        spark, VECTOR_SCHEMA, enumerate([[1.0, 2.0], [3.0, 5.0], *invalid * 3])
    )
    model = fit_whitening(embeddings)
    assert model.rows == 2 and collect_multiset(
        whiten(embeddings, model).select("vec_id")
    ) == {(0,): 1, (1,): 1}


@pytest.mark.parametrize("partitions", [1, 4])
def test_fits_most_common_dimension_and_breaks_ties_by_largest(spark, partitions):
    rng = np.random.default_rng(3)
    counts = {1: 5, 2: 30, 3: 30, 4: 29, 9: 29}
    vectors_by_dim = {
        dim: rng.normal(size=(n, dim)).tolist() for dim, n in counts.items()
    }
    embeddings = table(
        spark, VECTOR_SCHEMA, enumerate(sum(vectors_by_dim.values(), []))
    )
    model = fit_whitening(embeddings.repartition(partitions), max_dimensions=4)
    assert np.array_equal(
        model.covariance,
        compute_exact_moments(vectors_by_dim[3], QuantizationGrid())[1],
    )


def test_preserves_dimensions_with_zero_sums(spark):
    embeddings = table(
        spark, VECTOR_SCHEMA, enumerate([[2.0, 0.0, 0.0], [-2.0, 0.0, 0.0]])
    )
    model = fit_whitening(embeddings, QuantizationGrid(scale=1))
    assert model.sums.tolist() == [0, 0, 0] and model.variances.tolist() == [4, 0, 0]


@pytest.mark.parametrize("rows", [0, 200])
def test_loaded_model_matches_original_on_new_vectors(spark, tmp_path, rows):
    vectors = (np.random.default_rng(2).normal(size=(rows + 5, 3)) + 5e11).tolist()
    model = fit_whitening(
        table(spark, VECTOR_SCHEMA, enumerate(vectors[:rows])),
        QuantizationGrid(origin=-7),
    )
    model.save(spark, str(tmp_path / "model.npz"))
    loaded = Whitening.load(spark, str(tmp_path / "model.npz"))
    assert all(map(np.array_equal, loaded, model)) and all(loaded.sums > 2**64)
    new_df = table(spark, VECTOR_SCHEMA, enumerate(vectors[rows:]))
    assert sorted(whiten(new_df, loaded).collect()) == sorted(
        whiten(new_df, model).collect()
    )


def test_equal_variances_whiten_to_identity_covariance(spark):
    corners = table(
        spark,
        VECTOR_SCHEMA,
        enumerate([[1.0, 1.0], [1.0, -1.0], [-1.0, 1.0], [-1.0, -1.0]]),
    )
    model = fit_whitening(corners)
    assert (
        model.explained.tolist() == [0.5, 0.5]
        and identity_error(whiten(corners, model)) < 1e-12
    )
    with pytest.raises(ValueError, match="2 dimensions"):
        fit_whitening(corners, max_dimensions=1)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        ([(1, None), (2, [nan])], []),
        ([(1, [0.5])], [(1, 1, 1, 0, None, 0, 0)]),
    ],
    ids=["empty", "nothing usable", "no variance"],
)
def test_whitening_plan_handles_degenerate_input(spark, tmp_path, rows, expected):
    table(spark, VECTOR_SCHEMA, rows).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert (
        list(collect_multiset(plans.plan_embedding_whitening(spark, str(tmp_path))))
        == expected
    )


def test_whitening_plan_matches_numpy_reference(spark, tiny_dir):
    rows = read_table(spark, tiny_dir, "embeddings").orderBy("vec_id").collect()
    centred, covariance = compute_exact_moments(
        [row.embedding for row in rows], QuantizationGrid(1024, 100_000)
    )
    variances, eigenvectors = (
        array[..., :-9:-1] for array in np.linalg.eigh(covariance)
    )
    expected = np.float64(centred / len(rows)) @ eigenvectors / np.sqrt(variances)

    result_df = plans.plan_embedding_whitening(spark, tiny_dir)
    dtypes = [dtype for _, dtype in result_df.dtypes]
    assert dtypes == ["bigint", "int", "bigint", "bigint", "double", "double", "double"]
    actual = result_df.orderBy("vec_id", "component").toPandas()
    whitened = actual.whitened.to_numpy().reshape(-1, 8)
    assert np.allclose(
        whitened * np.sign(whitened[0] * expected[0]), expected, atol=1e-9
    )
    assert actual.component.tolist() == list(range(1, 9)) * len(rows)
    assert actual.deviation.tolist() == (centred**2).sum(axis=1).repeat(8).tolist()
    assert np.allclose(actual.explained[:8], variances / np.trace(covariance))
    assert set(actual.n) == {len(rows)} and actual.identity_error.max() < 1e-9
