"""PCA whitening of embeddings, using an exact covariance computed from sums of squares.

Vectors are quantized to integers and centered. Tasks compute the sum of squares of each dimension
and of each pairwise sum of dimensions, and the polarization identity gives the covariances:
cov(a, b) = (var(a + b) - var(a) - var(b)) / 2. In floating point this would cause catastrophic
cancellation, so it uses arbitrary-precision integers and divides only at the end. The matrix is
therefore bit-for-bit reproducible regardless of partitioning or task retries.
Fitting takes two passes and collects only the per-dimension sums and those d (d + 1) / 2 totals.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from io import BytesIO
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, posexplode

from ledgerloom.llm.batches import split_batches
from ledgerloom.sources.publishing import publish_file

_MAX_ENTRIES_PER_BATCH = 2**17

# Quantized values stay below this limit so that the sum of two centered values fits in int64.
_QUANTIZATION_LIMIT = 2**60

# Totals are split into digits of this many bits, so Spark can sum 2 ** 31 tasks without overflow.
_DIGIT_BITS = 32

_MATRIX_FIELDS = ("covariance", "variances", "axes")


class QuantizationGrid(NamedTuple):
    """Quantization parameters: a value c maps to the integer floor(``scale`` * c) + ``origin``."""

    scale: int = 2**20
    origin: int = 0

    @property
    def reach(self) -> float:
        """Exclusive upper bound on the magnitude of values that can be quantized."""
        return (_QUANTIZATION_LIMIT - abs(self.origin)) / self.scale


class Whitening(NamedTuple):
    """A whitening model fitted on ``rows`` quantized vectors with exact per-dimension ``sums``.

    ``covariance`` is the population covariance. ``variances`` are its eigenvalues in descending
    order. The columns of ``axes`` are its unit eigenvectors, each signed so that its
    largest-magnitude element is positive.
    """

    grid: QuantizationGrid
    rows: int
    sums: np.ndarray
    covariance: np.ndarray
    variances: np.ndarray
    axes: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """Explained variance ratio of each component, or 0 if the total variance is zero."""
        return self.variances / (np.trace(self.covariance) or 1)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single NumPy archive, so new vectors can use identical axes."""
        # Store the integers as strings because the sums can overflow int64.
        integers = list(map(str, [*self.grid, self.rows, *self.sums]))
        archive = BytesIO()
        matrices = {name: getattr(self, name) for name in _MATRIX_FIELDS}
        np.savez(archive, integers=integers, **matrices)
        publish_file(spark, path, archive.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load a model written by ``save``, with no loss of precision."""
        with np.load(
            BytesIO(spark.read.format("binaryFile").load(path).first().content)
        ) as npz:
            scale, origin, num_rows, *sums = map(int, npz["integers"])
            matrices = {name: npz[name] for name in _MATRIX_FIELDS}
        return cls(
            QuantizationGrid(scale, origin),
            num_rows,
            np.array(sums, object),
            **matrices,
        )


def fit_whitening(
    embeddings: DataFrame,
    grid: QuantizationGrid = QuantizationGrid(),
    max_dimensions: int = 4096,
) -> Whitening:
    """Fit the mean and principal components of the valid vectors in the ``embedding`` column.

    A vector is invalid if it is null or empty, or has an element that is null, non-finite or beyond
    2 ** 60 after quantization. Only valid vectors of the most common length are used, with ties
    going to the greater length. Rows are not deduplicated. Equal eigenvalues get arbitrary but
    deterministic orthogonal axes. Empty input produces no components. Other columns are ignored.
    ``max_dimensions`` limits the data collected to the driver; exceeding it raises ``ValueError``.
    """
    vectors_df = embeddings.select("embedding")
    totals_by_dim = _aggregate_exact_totals(
        vectors_df, grid, partial(_compute_count_and_sums, most=max_dimensions)
    )
    if not totals_by_dim:
        empty_matrix = np.zeros((0, 0))
        return Whitening(
            grid, 0, np.zeros(0, object), empty_matrix, np.zeros(0), empty_matrix
        )
    num_rows, dim = max((totals[0], dim) for dim, totals in totals_by_dim.items())
    if dim > max_dimensions:
        raise ValueError(
            f"the vectors have {dim} dimensions, and {max_dimensions} are allowed"
        )
    sums = _pad_with_zeros(totals_by_dim[dim][1:], dim)

    center = np.int64(sums // num_rows)
    vectors_df = vectors_df.where(F.size("embedding") == dim)
    sum_squares = _aggregate_exact_totals(
        vectors_df, grid, lambda points: _compute_sums_of_squares(points - center)
    )
    sum_squares = _pad_with_zeros(sum_squares.get(dim, []), dim * (dim + 1) // 2)
    covariance = _covariance_from_squares(sum_squares, sums % num_rows, num_rows)
    variances, axes = (array[..., ::-1] for array in np.linalg.eigh(covariance))
    variances[variances <= variances[0] * dim * np.finfo(float).eps] = 0
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), range(dim)])
    return Whitening(grid, num_rows, sums, covariance, variances, axes)


def whiten(
    embeddings: DataFrame, model: Whitening, components: int | None = None
) -> DataFrame:
    """Return ``vec_id``, ``whitened`` and ``deviation`` for each valid row of ``embeddings``.

    ``whitened`` is the centered vector projected onto the top ``components`` (default: all) and
    scaled to unit variance, with null for zero-variance components. ``deviation`` is the squared
    distance from the mean in quantized space, multiplied by ``model.rows`` squared to make it an
    exact integer; it is null beyond 38 digits. Duplicate rows and null ids are preserved.
    """
    num_rows = model.rows or 1
    center = np.int64(model.sums // num_rows)
    remainder = model.sums % num_rows
    zero_var_mask = model.variances[:components] == 0
    scaled_axes = model.axes[:, :components] / np.sqrt(
        model.variances[:components] + zero_var_mask
    )
    grid, dim = model.grid, len(center)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, points in _quantize_batches(batches, grid):
            centered = points - center
            whitened = (centered - np.float64(remainder / num_rows)) @ scaled_axes
            values = pa.array(whitened.ravel(), mask=np.tile(zero_var_mask, len(batch)))
            max_abs = int(np.abs(centered).max())
            centered = _upcast_if_needed(
                centered, dim * max_abs * max(max_abs, num_rows)
            )
            squared_norms = np.einsum("ij,ij->i", centered, centered).astype(object)
            cross_terms = (centered @ remainder.astype(centered.dtype)).astype(object)
            deviations = (
                num_rows * (num_rows * squared_norms - 2 * cross_terms)
                + remainder @ remainder
            )
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"],
                    "whitened": pa.ListArray.from_arrays(
                        np.arange(len(batch) + 1) * len(zero_var_mask), values
                    ),
                    "deviation": pa.array(
                        deviations, pa.decimal128(38), mask=deviations >= 10**38
                    ),
                }
            )

    schema = "vec_id long, whitened array<double>, deviation decimal(38, 0)"
    vectors_df = embeddings.select(col("vec_id").cast("long"), "embedding")
    return vectors_df.where(F.size("embedding") == dim).mapInArrow(transform, schema)


def identity_error(whitened_df: DataFrame) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity.

    Uses all rows. Zero-variance components are excluded, and the error is 0 if no others remain.
    """
    pairs_df = (
        whitened_df.select("whitened", posexplode("whitened").alias("i", "a"))
        .select("i", "a", posexplode("whitened").alias("j", "b"))
        .where("i <= j")
    )
    errors_df = pairs_df.groupBy("i", "j").agg(
        expr("abs(covar_pop(a, b) - int(i = j)) AS error")
    )
    return errors_df.agg(F.max("error")).first()[0] or 0.0


def _quantize_batches(
    batches: Iterator[pa.RecordBatch], grid: QuantizationGrid
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield small batches of valid rows of equal vector length, with their quantized vectors."""
    for raw_batch in split_batches(batches, "embedding", _MAX_ENTRIES_PER_BATCH):
        dims = pc.list_value_length(raw_batch["embedding"]).fill_null(0).to_numpy()
        for dim in filter(None, np.unique(dims)):
            batch = _filter_batch(raw_batch, dims == dim)
            values = (
                batch["embedding"]
                .flatten()
                .cast(pa.float64())
                .fill_null(np.nan)
                .to_numpy()
            )
            values = values.reshape(-1, dim)
            valid_mask = (np.abs(values) < grid.reach).all(axis=1)
            if valid_mask.any():
                points = (
                    np.floor(values[valid_mask] * grid.scale).astype(np.int64)
                    + grid.origin
                )
                yield _filter_batch(batch, valid_mask), points


def _filter_batch(batch: pa.RecordBatch, mask: np.ndarray) -> pa.RecordBatch:
    return batch if mask.all() else batch.filter(mask)


def _upcast_if_needed(points: np.ndarray, max_result: int) -> np.ndarray:
    """Upcast ``points`` to arbitrary-precision Python integers if a result could overflow int64."""
    return points if max_result < 2**63 else points.astype(object)


def _pad_with_zeros(totals: Sequence[int], size: int) -> np.ndarray:
    return np.r_[np.array(totals, object), np.zeros(size - len(totals), object)]


def _compute_count_and_sums(points: np.ndarray, most: int) -> np.ndarray:
    """Return the row count and per-dimension sums, or only the count above ``most`` dimensions."""
    if points.shape[1] > most:
        return np.array([len(points)])
    points = _upcast_if_needed(points, len(points) * int(np.abs(points).max()))
    return np.r_[len(points), points.sum(axis=0)]


def _compute_sums_of_squares(centered: np.ndarray) -> np.ndarray:
    """Return sums of squares of each dimension and pairwise sum, as a row-major upper triangle."""
    max_total = len(centered) * (2 * int(np.abs(centered).max())) ** 2
    columns = _upcast_if_needed(centered, max_total).T.copy()
    totals = []
    for i, column in enumerate(columns):
        pair_sums = columns[i:] + column
        pair_sums[0] = column
        totals.append(np.einsum("ij,ij->i", pair_sums, pair_sums))
    return np.concatenate(totals)


def _covariance_from_squares(
    sum_squares: np.ndarray, remainder: np.ndarray, num_rows: int
) -> np.ndarray:
    """Compute the covariance matrix from the totals of ``_compute_sums_of_squares``.

    The totals are taken about an integer center, where mean = center + remainder / num_rows.
    """
    i, j = np.triu_indices(len(remainder))
    is_diagonal = i == j
    centered_sums = np.where(is_diagonal, remainder[i], remainder[i] + remainder[j])
    # Variances scaled by num_rows ** 2, which keeps them exact integers.
    scaled_vars = num_rows * sum_squares - centered_sums**2
    diagonal = scaled_vars[is_diagonal]
    scaled_cov = np.where(
        is_diagonal, 2 * scaled_vars, scaled_vars - diagonal[i] - diagonal[j]
    )
    covariance = np.empty((len(remainder), len(remainder)))
    covariance[i, j] = covariance[j, i] = scaled_cov / (2 * num_rows**2)
    return covariance


def _aggregate_exact_totals(
    vectors_df: DataFrame,
    grid: QuantizationGrid,
    compute_totals: Callable[[np.ndarray], np.ndarray],
) -> dict[int, np.ndarray]:
    """Sum ``compute_totals`` over the quantized vectors of each length, omitting trailing zeros.

    Each task pre-aggregates its totals and emits them once, split into digits.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_totals = defaultdict(int)
        for _, points in _quantize_batches(batches, grid):
            partial_totals[points.shape[1]] += compute_totals(points).astype(object)
        for dim, totals in partial_totals.items():
            signs, remaining, shift = np.where(totals < 0, -1, 1), np.abs(totals), 0
            while len(indices := np.flatnonzero(remaining)):
                digits = signs[indices] * np.int64(remaining[indices] % 2**_DIGIT_BITS)
                dims, shifts = (np.full(len(indices), value) for value in (dim, shift))
                yield pa.record_batch(
                    {"width": dims, "place": indices, "shift": shifts, "digit": digits}
                )
                remaining, shift = remaining >> _DIGIT_BITS, shift + _DIGIT_BITS

    digits_df = vectors_df.mapInArrow(
        aggregate_partition, "width long, place long, shift long, digit long"
    )
    digit_sums = (
        digits_df.groupBy("width", "place", "shift")
        .agg(F.sum("digit").alias("total"))
        .toArrow()
    )
    totals_by_dim = {}
    for dim, group in digit_sums.to_pandas().groupby("width"):
        totals_by_dim[int(dim)] = totals = np.zeros(group["place"].max() + 1, object)
        terms = group["total"].to_numpy(object) << group["shift"].to_numpy(object)
        np.add.at(totals, group["place"].to_numpy(), terms)
    return totals_by_dim
