"""K-d trees over the letter counts of equal-length words, with batched range search.

Count vectors are unary-encoded as bits: one for "at least one e", one for "at least two", and so
on. Each bit is a splitting plane, and a bounding box consists of the bits set in all of its words
and the bits set in none. The L1 distance from a vector to a box is the number of bits that violate
these two masks.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Overflow bits for counts that no indexed word reaches. Two put a word outside any search range.
_SPARE_BITS = 2


def to_code_points(words: Sequence[str]) -> np.ndarray:
    """Convert equal-length words to a matrix of code points with one row per word."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(
        len(words), -1
    )


class CountTree(NamedTuple):
    """A k-d tree stored in breadth-first order. ``planes`` maps each bit to a letter and count.

    Each node splits on bit ``split``; its children are ``low`` (bit unset) and ``low + 1`` (bit
    set). ``low`` is 0 for leaves. The columns of ``required`` and ``barred`` are the nodes'
    bounding boxes.
    """

    planes: np.ndarray
    split: np.ndarray
    low: np.ndarray
    required: np.ndarray
    barred: np.ndarray

    @classmethod
    def grown(
        cls, code_points: np.ndarray, leaf_size: int = 1
    ) -> tuple["CountTree", np.ndarray]:
        """Build a tree with tight bounding boxes and return it with each word's leaf index.

        A node larger than ``leaf_size`` splits on its most balanced bit, unless all its words are
        anagrams.
        """
        planes = np.unique(_encode_letter_occurrences(code_points))
        bits = _build_bit_signatures(code_points, planes)
        leaves = np.empty(len(code_points), np.int64)
        word_ids = np.arange(len(code_points))
        sizes = np.array([len(code_points)])
        levels = []
        num_nodes = 0
        while len(word_ids):
            set_counts = np.add.reduceat(
                bits[word_ids], np.cumsum(sizes) - sizes, dtype=np.int32
            )
            unset_counts = np.int32(sizes[:, None]) - set_counts
            balance = np.minimum(set_counts, unset_counts)
            split_bits = balance.argmax(axis=1)
            should_split = (sizes > leaf_size) & balance.any(axis=1)
            word_nodes = np.repeat(np.arange(len(sizes)), sizes)
            child_offsets = 2 * (np.cumsum(should_split) - 1)
            leaves[word_ids], num_nodes = num_nodes + word_nodes, num_nodes + len(sizes)
            low = np.where(should_split, num_nodes + child_offsets, 0)
            levels.append(
                (
                    split_bits,
                    low,
                    _pack_bits(unset_counts == 0),
                    _pack_bits(set_counts == 0),
                )
            )

            word_ids = word_ids[should_split[word_nodes]]
            word_nodes = word_nodes[should_split[word_nodes]]
            child_nodes = (
                child_offsets[word_nodes] + bits[word_ids, split_bits[word_nodes]]
            )
            word_ids = word_ids[np.argsort(child_nodes, kind="stable")]
            sizes = np.bincount(child_nodes)
        return cls(planes, *map(np.hstack, zip(*levels))), leaves

    def covering(self) -> "CountTree":
        """Return a copy whose boxes are bounded only by splits, so every word falls in a leaf."""
        required, barred = np.zeros((2, len(self.low), 64 * len(self.required)), bool)
        letters = self.planes >> 32
        starts = letters.searchsorted(letters)
        ends = letters.searchsorted(letters, "right")
        for node in np.flatnonzero(self.low):
            low, bit = self.low[node], self.split[node]
            required[low : low + 2], barred[low : low + 2] = (
                required[node],
                barred[node],
            )
            # Counts are unary: an unset bit rules out higher counts; a set bit implies lower ones.
            barred[low, bit : ends[bit]] = required[low + 1, starts[bit] : bit + 1] = (
                True
            )
        return self._replace(required=_pack_bits(required), barred=_pack_bits(barred))

    def search(
        self, code_points: np.ndarray, surplus: int, deficit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return paired row and leaf indices for every leaf within range of each query word.

        The range is a two-part L1 distance: at most ``surplus`` letters more than the leaf's box
        allows, and ``deficit`` fewer than it requires. Consecutive anagrams share one lookup.
        """
        vectors = _pack_bits(_build_bit_signatures(code_points, self.planes))
        run_starts = np.flatnonzero(
            np.r_[True, (vectors[:, 1:] != vectors[:, :-1]).any(axis=0)]
        )
        vectors = vectors[:, run_starts]
        runs = np.arange(len(run_starts))
        nodes, matches = np.zeros_like(runs), []
        while len(runs):
            queries = vectors.take(runs, axis=1)
            in_range = _popcount(queries & self.barred.take(nodes, axis=1)) <= surplus
            in_range &= (
                _popcount(~queries & self.required.take(nodes, axis=1)) <= deficit
            )
            low = self.low[nodes]
            is_match = in_range & (low == 0)
            should_descend = in_range & (low > 0)
            matches.append((runs[is_match], nodes[is_match]))
            runs = np.tile(runs[should_descend], 2)
            nodes = np.r_[low[should_descend], low[should_descend] + 1]
        runs, leaves = map(np.concatenate, zip(*matches))
        match_ids, rows = expand_ranges(
            run_starts[runs], np.diff(run_starts, append=len(code_points))[runs]
        )
        return rows, leaves[match_ids]


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges given by ``starts`` and ``sizes`` into arrays of range indices and values."""
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - np.cumsum(sizes) + sizes)[range_ids],
    )


def _encode_letter_occurrences(code_points: np.ndarray) -> np.ndarray:
    """Pack each code point (high 32 bits) with its occurrence index in the word (low 32 bits)."""
    sorted_codes = np.sort(code_points, axis=1).astype(np.int64)
    positions = np.arange(code_points.shape[1])
    run_starts = np.where(np.diff(sorted_codes, axis=1, prepend=-1), positions, 0)
    return sorted_codes << 32 | positions - np.maximum.accumulate(run_starts, axis=1)


def _build_bit_signatures(code_points: np.ndarray, planes: np.ndarray) -> np.ndarray:
    occurrences = _encode_letter_occurrences(code_points)
    bit_indices = planes.searchsorted(occurrences)
    is_unknown = planes.take(bit_indices, mode="clip") != occurrences
    overflow_indices = (
        len(planes) - 1 + np.minimum(np.cumsum(is_unknown, axis=1), _SPARE_BITS)
    )
    bits = np.zeros(
        (len(code_points), (len(planes) + _SPARE_BITS + 63) // 64 * 64), bool
    )
    np.put_along_axis(
        bits, np.where(is_unknown, overflow_indices, bit_indices), True, axis=1
    )
    return bits


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.packbits(bits, axis=1).view(np.uint64).T)


def _popcount(packed: np.ndarray) -> np.ndarray:
    return np.bitwise_count(packed).sum(axis=0, dtype=np.int32)
