"""Fit a pivot-permutation index to a bounded sample of vectors.

Many embedding models place even unrelated texts close together, so pivots are not selected by a
fixed angle. They are the best-separated vectors in the sample, and are ranked after mean-centring.
The required signature length and overlap depend on how well linked pairs (those that meet the
cosine threshold) separate from the rest. Both are calibrated on synthetic pairs at the threshold
and on linked pairs from the sample.
"""

from math import acos, pi
from typing import NamedTuple

import numpy as np

SCORES_PER_BATCH = 2**21

_SIGNATURE_LENGTHS = (32, 64, 128, 240)
_MIN_INDEXED_PIVOTS = 8
_NUM_PROBES = 1024
_NUM_NEIGHBOURS = 32

# Signatures are lengthened until at most this fraction of unrelated pairs needs verification.
_CANDIDATE_FRACTION = 0.02

_MAX_CORES = 1024
_MIN_CORE_SIZE = 4

# Safety margin added to each core's cosine threshold to absorb rounding error.
_CORE_MARGIN = 1e-9

Pairs = tuple[np.ndarray, np.ndarray]


class Pivots(NamedTuple):
    """Pivots, stored as ``directions`` from their ``mean``, and the index parameters.

    A signature has ``described`` pivots, and the vector is added to the posting lists of the first
    ``posted``. Candidate pairs share at least ``min_shared`` pivots. Vectors within
    ``core_cosines`` of one of the ``core_centres`` form a cluster *core*: they all link to each
    other, and to no vector in another core.
    """

    mean: np.ndarray
    directions: np.ndarray
    core_centres: np.ndarray
    core_cosines: np.ndarray
    described: int = 1
    posted: int = 1
    min_shared: int = 1

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        """Return the similarity of each unit vector to each pivot."""
        return np.float32(self._resized(vectors) - self.mean) @ self.directions.T

    def cores(self, vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's 1-based core id, or 0 if it is in no core."""
        in_core = self._resized(vectors) @ self.core_centres.T >= self.core_cosines
        return in_core @ np.arange(1, in_core.shape[1] + 1)

    def _resized(self, vectors: np.ndarray) -> np.ndarray:
        dim = len(self.mean)
        return np.pad(vectors[:, :dim], [(0, 0), (0, max(dim - vectors.shape[1], 0))])


def fit_pivots(
    sample: np.ndarray, num_rows: int, min_cosine: float, recall: float
) -> Pivots:
    """Fit an index for ``num_rows`` vectors that reaches the target ``recall`` on test pairs."""
    vectors = np.zeros((len(sample), max(map(len, sample), default=1)))
    for unit_vector, raw_vector in zip(vectors, sample, strict=True):
        unit_vector[: len(raw_vector)] = l2_normalize(raw_vector[None])
    rng = np.random.default_rng(0)
    max_cosines, degrees, neighbours = _compute_neighbour_stats(
        vectors, min_cosine, rng
    )
    # Exclude near-duplicate pivots, which nearby vectors would rank in arbitrary order.
    pivot_ids = np.argsort(max_cosines, kind="stable")[: len(vectors) * 3 // 4]
    pivot_ids = pivot_ids[max_cosines[pivot_ids] < min_cosine]
    cores = _find_cluster_cores(vectors, degrees, min_cosine)
    if len(pivot_ids) <= _MIN_INDEXED_PIVOTS:
        # Every vector would be in every posting list, so a single list is equivalent.
        return Pivots(
            np.zeros(vectors.shape[1]),
            np.zeros((1, vectors.shape[1]), np.float32),
            *cores,
        )
    mean = vectors[pivot_ids].mean(axis=0)
    pivots = Pivots(mean, np.float32(l2_normalize(vectors[pivot_ids] - mean)), *cores)

    def compute_signatures(pairs: Pairs, *sources: np.ndarray) -> Pairs:
        """Compute signatures without each pair's source pivots, as most vectors are not pivots."""
        is_source = np.any([source[:, None] == pivot_ids for source in sources], axis=0)
        scores = (np.where(is_source, -np.inf, pivots.scores(side)) for side in pairs)
        return tuple(
            top_k_indices(s, min(_SIGNATURE_LENGTHS[-1], len(pivot_ids)))
            for s in scores
        )

    probe_ids = rng.integers(len(vectors), size=_NUM_PROBES)
    rotated, *direction_ids = _generate_threshold_pairs(
        vectors[probe_ids], vectors[pivot_ids], min_cosine, rng
    )
    test_sets = [
        compute_signatures(
            (vectors[probe_ids], rotated),
            probe_ids,
            *(pivot_ids[ids] for ids in direction_ids),
        )
    ]
    if (
        weights := degrees
        * (pivots.cores(vectors) * pivots.cores(vectors[neighbours]) == 0)
    ).any():
        linked = rng.choice(len(vectors), _NUM_PROBES, p=weights / weights.sum())
        test_sets.append(
            compute_signatures(
                (vectors[linked], vectors[neighbours[linked]]),
                linked,
                neighbours[linked],
            )
        )
    is_unrelated = vectors[probe_ids] @ vectors[probe_ids].T < min_cosine
    return pivots._replace(
        **_select_index_params(
            test_sets, is_unrelated, recall, num_rows, vectors.shape[1]
        )
    )


def top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` highest scores, in descending score order."""
    indices = scores.argpartition(-k)[:, -k:]
    return np.take_along_axis(
        indices, np.argsort(-np.take_along_axis(scores, indices, 1)), 1
    )


def count_shared_pivots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the pivots shared by each pair of left and right signatures, using an inverted index.

    In ``left``, -1 means no pivot.
    """
    is_indexed = (
        np.bincount(right.ravel(), minlength=int(max(left.max(), right.max())) + 2) > 0
    )
    list_ids = np.cumsum(is_indexed) * is_indexed
    posting_lists = np.zeros((is_indexed.sum() + 1, len(right)), np.uint8)
    posting_lists[list_ids[right], np.arange(len(right))[:, None]] = 1
    counts = np.zeros((len(left), len(right)), np.uint8)
    for column in list_ids[left].T:
        counts += posting_lists[column]
    return counts


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast rows to float64 and scale each by a power of two so that squaring cannot overflow."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize rows to unit length; zero rows stay zero."""
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(
        np.finfo(float).tiny
    )


def _compute_neighbour_stats(
    vectors: np.ndarray, min_cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each unit vector's max cosine with an earlier one, degree, and a random neighbour."""
    max_cosines, (degrees, neighbours) = np.empty(len(vectors)), np.zeros(
        (2, len(vectors)), np.intp
    )
    vectors, indices = np.float32(vectors), np.arange(len(vectors))
    for batch in filter(
        len, np.array_split(indices, len(vectors) ** 2 // SCORES_PER_BATCH + 1)
    ):
        cosines = vectors[batch] @ vectors.T
        max_cosines[batch] = cosines.max(
            axis=1, initial=-1, where=indices < batch[:, None]
        )
        is_linked = (cosines >= min_cosine) & (indices != batch[:, None])
        degrees[batch] = is_linked.sum(axis=1)
        for row in np.flatnonzero(degrees[batch]):
            neighbours[batch[row]] = rng.choice(np.flatnonzero(is_linked[row]))
    return max_cosines, degrees, neighbours


def _find_cluster_cores(
    vectors: np.ndarray, degrees: np.ndarray, min_cosine: float
) -> Pairs:
    """Return a centre and minimum cosine per cluster of unit vectors, prioritizing the largest."""
    angle = acos(min_cosine)
    excluded = degrees + 1 < _MIN_CORE_SIZE
    centres = np.empty((0, vectors.shape[1]))
    radii = np.empty(0)
    for seed in np.argsort(-degrees, kind="stable"):
        if not excluded[seed] and len(radii) < _MAX_CORES:
            members = vectors @ vectors[seed] >= min_cosine
            excluded |= members
            (centre,) = l2_normalize(vectors[members].sum(axis=0, keepdims=True))
            spread = np.arccos((vectors[members] @ centre).clip(-1, 1)).max()
            gaps = np.arccos((centres @ centre).clip(-1, 1)) - radii
            if (
                radius := min(angle / 2, 2 * spread + angle / 100, *(gaps - angle))
            ) > 0:
                centres = np.vstack([centres, centre])
                radii = np.append(radii, radius)
    return centres, np.cos(radii) + _CORE_MARGIN


def _generate_threshold_pairs(
    vectors: np.ndarray, pivots: np.ndarray, min_cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a rotated copy of each unit vector at ``min_cosine``, and its two direction pivots.

    Each vector is rotated about its neighbours' centroid, along the line between two of them. This
    keeps the copy in distribution, where linked and unrelated pairs are hardest to distinguish.
    """
    cosines = np.float32(vectors) @ np.float32(pivots).T
    unlinked_cosines = np.where(cosines < min_cosine, cosines, -1)
    neighbours = rng.permuted(
        top_k_indices(unlinked_cosines, min(_NUM_NEIGHBOURS, len(pivots))), axis=1
    ).T
    centroid = sum(pivots[neighbour] for neighbour in neighbours) / len(neighbours)
    radial = l2_normalize(vectors - centroid)
    tangent = pivots[neighbours[0]] - pivots[neighbours[1]]
    tangent = l2_normalize(tangent - radial * np.vecdot(tangent, radial)[:, None])
    radius = np.linalg.norm(vectors - centroid, axis=1, keepdims=True)
    angle = pi / 2
    for step in pi / 2 ** np.arange(2, 16):
        rotated = l2_normalize(
            centroid + radius * (np.cos(angle) * radial + np.sin(angle) * tangent)
        )
        angle = (
            angle
            + np.where(np.vecdot(rotated, vectors) > min_cosine, step, -step)[:, None]
        )
    return rotated, neighbours[0], neighbours[1]


def _select_index_params(
    test_sets: list[Pairs],
    is_unrelated: np.ndarray,
    recall: float,
    num_rows: int,
    dim: int,
) -> dict[str, int]:
    """Select the parameters that minimize shuffle size while reaching ``recall`` on every test set.

    The false negative budget is split evenly between pairs that share no posting list and pairs
    that share too few pivots. ``is_unrelated`` is a pairwise mask over the first test set's left
    signatures.
    """
    max_length = test_sets[0][0].shape[1]
    miss_rate = (1 - recall) / 2
    configs = []
    depths = [_compute_match_depths(*test_set) for test_set in test_sets]
    first_match_depths = (
        np.quantile(d.min(axis=1), 1 - miss_rate, method="higher") for d in depths
    )
    required_depth = int(max(_MIN_INDEXED_PIVOTS, *first_match_depths))
    for length in sorted(
        {min(max(length, required_depth), max_length) for length in _SIGNATURE_LENGTHS}
    ):
        overlaps = (
            np.quantile((d <= length).sum(1), miss_rate, method="lower") for d in depths
        )
        num_postings = min(required_depth, length)
        min_shared = max(int(min(overlaps)), 1)
        probes = test_sets[0][0]
        is_candidate = (
            count_shared_pivots(probes[:, :length], probes[:, :length]) >= min_shared
        )
        false_positive_rate = (is_candidate & is_unrelated).sum() / max(
            is_unrelated.sum(), 1
        )
        # A posting with a candidate is reshuffled with its vector, whose entries are twice as wide.
        shuffle_size = length + min(
            false_positive_rate * num_rows / num_postings, 1
        ) * (length + 2 * dim)
        configs.append(
            (
                max(false_positive_rate, _CANDIDATE_FRACTION),
                shuffle_size,
                length,
                num_postings,
                min_shared,
            )
        )
    return dict(zip(("described", "posted", "min_shared"), min(configs)[2:]))


def _compute_match_depths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each left pivot, return the shortest prefix length at which both signatures have it."""
    ranks = np.arange(1, left.shape[1] + 1, dtype=np.uint8)
    right_ranks = np.full((len(left), max(left.max(), right.max()) + 1), 255, np.uint8)
    np.put_along_axis(right_ranks, right, ranks[None], axis=1)
    return np.maximum(np.take_along_axis(right_ranks, left, 1), ranks)
