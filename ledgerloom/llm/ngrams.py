"""Integer encoding, sharding and compact serialization for word n-grams.

A token ID is a short code for a frequent word and a negative 64-bit hash for any other, so the full
vocabulary is never stored. N-grams are the columns of a matrix whose rows are the middle, first and
last word for trigrams, or the first and last for bigrams. In both layouts, dropping the last row
leaves the context. N-grams are shuffled as compressed arrays, at a few bytes each, because one
DataFrame row per n-gram would be several times the size of the text.
"""

import struct
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from xxhash import xxh64_intdigest

CODE_BITS = 21

# Special token codes, reserved below the word codes. Each text is padded with two leading STARTs
# and one trailing END. RARE is a placeholder for a hash wherever only a code fits.
START, END, RARE, FIRST_WORD = range(4)

# SplitMix64 multipliers, used to mix the bits of a key.
_HASH_MULTIPLIERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)

# When repeats are numbered, the position within a run is capped at this value.
MAX_RUN_LENGTH = 8

# Packed matrix header: n-gram order, number of stored rows and row length.
_HEADER_FORMAT = "<BBq"


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split non-null texts on whitespace, returning the words in order and their text indices."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    text_indices = pc.list_parent_indices(word_lists).to_numpy()
    non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        (words, text_indices)
        if non_empty.all()
        else (words.filter(non_empty), text_indices[non_empty])
    )


def tokenize_for_model(
    texts: pa.Array, number_repeats: bool
) -> tuple[pa.Array, np.ndarray]:
    """Like ``split_words``; with ``number_repeats``, "so so so" gives "so", "so 2" and "so 3"."""
    words, text_indices = split_words(texts)
    if not number_repeats or len(words) < 2:
        return words, text_indices
    equals_previous = pc.equal(words[1:], words[:-1]).to_numpy(zero_copy_only=False)
    is_repeat = np.r_[False, equals_previous & (text_indices[1:] == text_indices[:-1])]
    repeat_indices = np.flatnonzero(is_repeat)
    first_repeats = np.maximum.accumulate(
        np.where(is_repeat[repeat_indices - 1], 0, repeat_indices)
    )
    suffixes = pa.array(
        np.minimum(repeat_indices - first_repeats + 2, MAX_RUN_LENGTH)
    ).cast(words.type)
    numbered = pc.binary_join_element_wise(
        words.take(repeat_indices), suffixes, pa.scalar(" ", words.type)
    )
    return pc.replace_with_mask(words, is_repeat, numbered), text_indices


def extract_trigrams(token_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a trigram and a text index for each token in a sequence of END-terminated texts."""
    ends = np.flatnonzero(token_ids == END) + 1
    starts = np.r_[0, ends[:-1]]
    middle, first, _ = trigrams = np.tile(token_ids, (3, 1))
    middle[1:], middle[starts] = token_ids[:-1], START
    first[1:], first[starts] = middle[:-1], START
    return trigrams, np.repeat(np.arange(len(ends)), ends - starts)


class Codebook(NamedTuple):
    """Maps the sorted ``hashes`` of frequent words to ``codes``, and any word to its shards.

    A trigram's middle word is the shard key, because it is in both the trigram and bigram contexts.
    Most words share a ``home`` shard. A very frequent word is ``spread`` over consecutive shards
    starting there, partitioned by the preceding word. The RARE shards are partitioned by the rare
    word's own hash.
    """

    hashes: np.ndarray
    codes: np.ndarray
    home: np.ndarray
    spread: np.ndarray
    number_repeats: bool = False

    @classmethod
    def sharded(
        cls, words: pa.Array, counts: np.ndarray, shard_size: int
    ) -> "Codebook":
        """Assign words to shards of ``shard_size`` trigrams; ``counts`` lists special codes first."""
        # Zero is a sentinel greater than every hash, which keeps binary searches in bounds.
        hashes, indices = np.unique(np.r_[_hash_words(words), 0], return_index=True)
        first_shard = (np.cumsum(counts) - counts) // shard_size
        num_shards = counts // shard_size + 1
        return cls(
            hashes,
            *(
                array.astype(np.int32)
                for array in (indices + FIRST_WORD, first_shard, num_shards)
            )
        )

    @property
    def shards(self) -> int:
        """The number of shards."""
        return int((self.home + self.spread).max())

    def named(self, texts: pa.Array) -> np.ndarray:
        """Encode texts as token IDs (codes or hashes), appending END after each text."""
        words, text_indices = tokenize_for_model(texts, self.number_repeats)
        token_ids = np.full(len(words) + len(texts), END, np.int64)
        token_ids[np.arange(len(text_indices)) + text_indices] = self._names(words)
        return token_ids

    def trigrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a trigram and a text index for each word and end-of-text token."""
        return extract_trigrams(self.named(texts))

    def shard(self, middle: np.ndarray, salt: np.ndarray) -> np.ndarray:
        """Return a shard ID for each ``middle`` word, using ``salt`` to choose among its shards."""
        code = to_vocab_codes(middle)
        return self.home[code] + np.where(middle < 0, middle, salt) % self.spread[code]

    def shard_counts(self, middle: np.ndarray) -> np.ndarray:
        """Return the number of shards for each word."""
        return np.where(middle < 0, 1, self.spread[to_vocab_codes(middle)])

    def _names(self, words: pa.Array) -> np.ndarray:
        encoded = words.dictionary_encode()
        hashes = _hash_words(encoded.dictionary)
        indices = self.hashes.searchsorted(hashes)
        token_ids = np.where(
            self.hashes[indices] == hashes, self.codes[indices], hashes
        )
        return token_ids[encoded.indices.to_numpy()]


class NgramSumTable:
    """A task-local lookup table of ``values`` summed by n-gram.

    Sorted keys use a fraction of the memory of a hash table. A trailing sentinel entry holds the
    zeros returned for missing keys.
    """

    def __init__(self, ngrams: np.ndarray, *values: np.ndarray):
        keys = hash_ngrams(ngrams)
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        group_starts = np.flatnonzero(np.r_[len(keys) > 0, keys[1:] != keys[:-1]])
        self._keys = np.full(len(group_starts) + 1, np.iinfo(np.int64).max)
        keys.take(group_starts, out=self._keys[:-1], mode="clip")
        del keys
        self._sums = [np.zeros(len(group_starts) + 1, array.dtype) for array in values]
        for array, sums in zip(values, self._sums):
            np.add.reduceat(array[sort_order], group_starts, out=sums[:-1])

    def of(self, ngrams: np.ndarray) -> list[np.ndarray]:
        """Look up the sums for each of ``ngrams``, returning 0 for missing keys."""
        keys = hash_ngrams(ngrams)
        # Search in sorted order for cache locality: each key is found near the previous one.
        sort_order = np.argsort(keys)
        indices = np.empty(len(keys), np.intp)
        indices[sort_order] = self._keys.searchsorted(keys[sort_order])
        indices[self._keys[indices] != keys] = -1
        return [sums[indices] for sums in self._sums]


def to_vocab_codes(token_ids: np.ndarray) -> np.ndarray:
    """Return the token IDs with every hash replaced by RARE."""
    return np.where(token_ids < 0, RARE, token_ids)


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each n-gram. A unigram's key is its token ID."""
    key, *remaining_rows = (token_ids.view(np.uint64) for token_ids in ngrams)
    for token_ids in remaining_rows:
        for multiplier in _HASH_MULTIPLIERS:
            key = key >> 31 ^ key
            key *= multiplier
        key += token_ids
    return key.view(np.int64)


def count_ngrams(ngrams: np.ndarray, counts: np.ndarray | None = None) -> np.ndarray:
    """Return the distinct n-grams with a final row of their frequencies or summed ``counts``."""
    keys = hash_ngrams(ngrams)
    sort_order = np.argsort(keys)
    keys = keys[sort_order]
    group_starts = np.flatnonzero(np.r_[len(keys) > 0, keys[1:] != keys[:-1]])
    weights = np.ones(len(keys), np.int8) if counts is None else counts[sort_order]
    sums = np.add.reduceat(weights, group_starts)
    unique_indices = sort_order[group_starts]
    del keys, sort_order, group_starts, weights
    code_order = np.argsort(_combine_codes(ngrams)[unique_indices])
    table = np.empty((len(ngrams) + 1, len(unique_indices)), np.int64)
    ngrams.take(unique_indices[code_order], 1, out=table[:-1], mode="clip")
    table[-1] = sums[code_order]
    return table


def pack(table: np.ndarray, order: int = 0) -> bytes:
    """Byte-shuffle and compress a matrix whose first ``order`` rows are token IDs.

    Sorted rows are delta-encoded to keep their values small. Word hashes are stored last.
    """
    ngrams = table[:order]
    rows = np.ascontiguousarray(
        np.vstack([_combine_codes(ngrams), table[order:]]), "<i8"
    )
    is_sorted = (rows[:, 1:] >= rows[:, :-1]).all(axis=1)
    for row in np.flatnonzero(is_sorted):
        rows[row, 1:] = np.diff(rows[row])
    header = struct.pack(_HEADER_FORMAT, order, *rows.shape)
    byte_planes = (
        rows.view(np.uint8).reshape(*rows.shape, 8).transpose(0, 2, 1).tobytes()
    )
    del rows
    return zstandard.compress(
        b"".join([header, is_sorted, byte_planes, ngrams[ngrams < 0].astype("<i8")]), 1
    )


def unpack(packed: bytes) -> np.ndarray:
    """Deserialize a matrix produced by ``pack``."""
    raw = zstandard.decompress(packed)
    order, num_rows, num_cols = struct.unpack_from(_HEADER_FORMAT, raw)
    body = np.frombuffer(raw, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    is_sorted, byte_planes, hashes = np.split(
        body, [num_rows, num_rows + 8 * num_rows * num_cols]
    )
    rows = (
        byte_planes.reshape(num_rows, 8, num_cols)
        .transpose(0, 2, 1)
        .copy()
        .view("<i8")[:, :, 0]
    )
    for row in np.flatnonzero(is_sorted):
        np.cumsum(rows[row], out=rows[row])
    # Free intermediate buffers early: for a full shard they determine a worker's peak memory.
    hashes = hashes.copy()
    del raw, body, is_sorted, byte_planes
    table = rows.repeat([order] + [1] * (num_rows - 1), axis=0)
    del rows
    ngrams = table[:order]
    ngrams >>= CODE_BITS * np.arange(order)[::-1, None]
    ngrams &= 2**CODE_BITS - 1
    ngrams[ngrams == RARE] = hashes.view("<i8")
    return table


def unpack_all(packed_tables: Iterable[bytes], num_rows: int) -> np.ndarray:
    """Unpack and concatenate matrices of ``num_rows`` rows, independently of input order."""
    tables = list(map(unpack, sorted(packed_tables))) or [
        np.empty((num_rows, 0), np.int64)
    ]
    return np.hstack(tables) if len(tables) > 1 else tables[0]


def pack_by_shard(
    shard_ids: np.ndarray, table: np.ndarray, order: int
) -> Iterator[tuple[int, bytes]]:
    """Yield each distinct shard ID with its packed columns of ``table``, preserving their order."""
    sort_order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    for indices in filter(
        len, np.split(sort_order, np.flatnonzero(np.diff(shard_ids[sort_order])) + 1)
    ):
        yield int(shard_ids[indices[0]]), pack(table.take(indices, 1), order)


def _hash_words(words: pa.Array) -> np.ndarray:
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh64_intdigest, word_bytes), np.uint64, len(words))
    return hashes.view(np.int64) | -(2**63)


def _combine_codes(ngrams: np.ndarray) -> np.ndarray:
    combined = np.zeros(ngrams.shape[1], np.int64)
    for token_ids in ngrams:
        combined <<= CODE_BITS
        combined |= to_vocab_codes(token_ids)
    return combined
