"""Group spelling variants by mapping each word to a much more frequent one at edit distance 1.

One edit changes a word's letter counts by an L1 distance of at most two: a substitution adds a
letter and removes one, and an insertion only adds one. Each word is therefore queried against k-d
trees over the letter counts of words of the same length and one letter shorter. Candidates are then
verified by letter order, so no matching pair is missed.

The tree for each length has two tiers. The upper tier partitions the words into *cells*, and Spark
routes a query only to cells whose bounding boxes are in range. A task builds each cell's subtree.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from math import ceil
from operator import itemgetter
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    lit,
    regexp_extract_all,
    translate,
)

from ledgerloom.llm.batches import map_rows, split_batches, limit_arrow_batch_size
from ledgerloom.llm.count_tree import CountTree, expand_ranges, to_code_points
from ledgerloom.operators.joins import broadcast_if_small, join_skewed
from ledgerloom.scratch import Scratch, materialize

LATIN_RUN = r"[A-Za-zÀ-ÿ]+"

# A word's role in a cell: indexed entry (_RESIDENT), or a query against its own cell (_LOCAL),
# another cell of the same length (_VISITOR) or a cell of shorter words (_LONGER).
_RESIDENT, _LOCAL, _VISITOR, _LONGER = range(4)

_SAMPLED_PER_CELL = 64
_LONGEST_SAMPLED = 1024
_LETTERS_AT_ONCE = 2**15
_COMPARED_AT_ONCE = 2**22

# Size limits assume words of up to this length. Longer words count in proportion to their length.
_ORDINARY_LENGTH = 64

_CELL = ("length", "cell")
_POSTS = "word string, n long, length long, cell long, role long, anagram int"
_PAIRS = "word string, n long, other string, other_n long"


def extract_words(docs: DataFrame, pattern: str = LATIN_RUN) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every match in the full, ASCII-lowercased ``text``.

    Null and empty texts produce no rows. Input rows are not deduplicated.
    """
    lowercased = translate("text", ascii_uppercase, ascii_lowercase)
    matches = explode(regexp_extract_all(lowercased, lit(pattern), 0))
    return docs.select("doc_id", matches.alias("word"))


def group_spellings(
    occurrences: DataFrame,
    *,
    min_length: int = 5,
    min_count: int = 3,
    dominance: float = 2,
    **search_options: int,
) -> DataFrame:
    """Map each distinct ``word`` meeting ``min_length`` and ``min_count`` to a canonical spelling.

    Returns ``word``, ``form``, ``root``, ``n`` (word count), ``n_near`` (number of neighbours at
    edit distance 1) and ``form_n``. The form is the most frequent neighbour, provided it is at
    least ``dominance`` times as frequent as the word; ties are broken by code point order. The root
    is the canonical spelling, found by following forms transitively.

    Null and empty words are dropped, and long words are never truncated. Empty input returns no
    rows, and other columns are ignored. For ``search_options``, see ``find_single_edit_pairs``.
    """
    if dominance <= 1:
        raise ValueError("dominance must exceed 1, or forms could lead in a circle")
    # Check length in the aggregate: a filter would be pushed down and compute the words twice.
    count_expr = expr(f"if(length(word) >= {max(min_length, 1)}, count(*), NULL) AS n")
    word_counts = occurrences.groupBy("word").agg(count_expr)
    with Scratch(occurrences.sparkSession) as scratch:
        vocabulary = scratch.save(word_counts.filter(col("n") >= min_count))
        pairs = find_single_edit_pairs(vocabulary, scratch, **search_options)
        symmetric_expr = "stack(2, word, n, other, other_n, other, other_n, word, n)"
        candidate_expr = (
            f"if(other_n >= {dominance} * n, struct(-other_n AS rank, other), NULL)"
        )
        neighbour_stats = (
            pairs.selectExpr(f"{symmetric_expr} AS (word, n, other, other_n)")
            .groupBy("word")
            .agg(F.count("*").alias("n_near"), expr(f"min({candidate_expr}) AS best"))
        )
        stat_exprs = (
            "best.other AS form",
            "coalesce(n_near, 0) AS n_near",
            "-best.rank AS form_n",
        )
        joined = vocabulary.join(neighbour_stats, "word", "left")
        words = materialize(joined.selectExpr("word", "n", *stat_exprs))
        roots = materialize(_resolve_roots(words, scratch))
    return words.join(roots, "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def find_single_edit_pairs(
    vocabulary: DataFrame,
    scratch: Scratch,
    *,
    cell_words: int = 2**15,
    max_sample: int = 2**18,
) -> DataFrame:
    """Return unique word pairs that differ by one code point insertion, deletion or substitution.

    ``vocabulary`` must have distinct, non-empty ``word`` values with a count ``n``. The result has
    ``word``, ``n``, ``other`` and ``other_n``, and is valid for the lifetime of ``scratch``. A task
    indexes about ``cell_words`` words at a time, or proportionally fewer for words over 64 letters.
    The partition trees are built from at most ``max_sample`` words of up to 64 letters, plus 1/64
    as many of up to 1,024; no other words are collected to the driver. Neither setting affects the
    result.
    """
    if min(cell_words, max_sample) < 1:
        raise ValueError("sizes must be positive")
    spark = vocabulary.sparkSession
    trees = spark.sparkContext.broadcast(
        _build_partition_trees(vocabulary, cell_words, max_sample)
    )
    with limit_arrow_batch_size(spark):
        routed = vocabulary.select("word", "n").mapInArrow(
            partial(_route_words_to_cells, trees=trees), _POSTS
        )
        salted = _in_blocks(scratch.save(routed), cell_words, scratch).repartition(
            *_CELL, "block"
        )
        sorted_words = salted.sortWithinPartitions(*_CELL, "block", "role", "anagram")
        rows = sorted_words.select(*_CELL, "block", "role", "word", "n")
        return scratch.save(map_rows(rows, _search_cells, _PAIRS))


def _build_partition_trees(
    vocabulary: DataFrame, cell_words: int, max_sample: int
) -> dict[int, tuple]:
    """Build a tree per word length, with cells as leaves. A length with no tree uses one cell."""
    with_length = vocabulary.selectExpr("word", "length(word) AS length")
    with_length = with_length.filter(f"length <= {_LONGEST_SAMPLED}")
    counts = with_length.groupBy(expr(f"length > {_ORDINARY_LENGTH}")).count().collect()
    capacity = _cell_capacity_sql(cell_words)
    trees = {}
    for is_long, count in counts:
        limit = ceil(max_sample / _ORDINARY_LENGTH) if is_long else max_sample
        modulus = f"greatest({capacity} DIV {_SAMPLED_PER_CELL}, {ceil(count / limit)})"
        predicate = f"(length > {_ORDINARY_LENGTH}) = {is_long} AND pmod(xxhash64(word), {modulus}) = 0"
        sample = with_length.filter(predicate).selectExpr(
            "length", f"{capacity} DIV {modulus}", "word"
        )
        rows = zip(
            *(column.to_pylist() for column in sample.limit(limit).toArrow().columns)
        )
        for (length, leaf_size), group in groupby(sorted(rows), itemgetter(0, 1)):
            letters = to_code_points([word for *_, word in group])
            trees[length] = tuple(
                CountTree.grown(letters, max(leaf_size, 1))[0].covering()
            )
    return trees


def _cell_capacity_sql(cell_words: int) -> str:
    """Return a SQL expression for a cell's capacity in words of ``length`` letters."""
    max_letters = cell_words * _ORDINARY_LENGTH
    return f"greatest({max_letters} DIV greatest(length, {_ORDINARY_LENGTH}), 1)"


def _route_words_to_cells(
    batches: Iterator[pa.RecordBatch], trees: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Emit an index row for each word's own cell and a query row for each cell it must search."""

    def find_cells(
        letters: np.ndarray, length: int, *tolerances: int
    ) -> tuple[np.ndarray, np.ndarray]:
        if length in trees.value:
            return CountTree(*trees.value[length]).search(letters, *tolerances)
        return np.arange(len(letters)), np.zeros(len(letters), np.int64)

    for batch in split_batches(batches, "word", 8 * _LETTERS_AT_ONCE):
        lengths = pc.utf8_length(batch["word"]).to_numpy()
        for length in np.unique(lengths).tolist():
            words = batch.filter(lengths == length)
            letters, word_cells = to_code_points(words["word"].to_pylist()), np.empty(
                len(words), np.int64
            )
            words = words.append_column(
                "anagram", pa.array(_hash_rows(np.sort(letters, axis=1)))
            )
            local = rows, local_cells = find_cells(letters, length, 0, 0)
            word_cells[rows] = local_cells
            # Same-length matches are symmetric, so cross-cell queries only go to higher cell ids.
            rows, nearby = find_cells(letters, length, 1, 1)
            cross_cell = (
                rows[nearby > word_cells[rows]],
                nearby[nearby > word_cells[rows]],
            )
            shorter = find_cells(letters, length - 1, 1, 0)
            for role, (rows, cell_ids) in enumerate(
                (local, local, cross_cell, shorter)
            ):
                routed = words.take(rows)
                target_lengths = np.full(len(rows), length - (role == _LONGER))
                routing_cols = {
                    "length": target_lengths,
                    "cell": cell_ids,
                    "role": np.full(len(rows), role),
                }
                columns = {"word": routed["word"], "n": routed["n"], **routing_cols}
                yield pa.record_batch({**columns, "anagram": routed["anagram"]})


def _in_blocks(posts: DataFrame, cell_words: int, scratch: Scratch) -> DataFrame:
    """Salt oversized cells (e.g. many anagrams) into blocks, replicating queries to each block."""
    num_blocks = expr(f"count(*) DIV {_cell_capacity_sql(cell_words)} AS blocks")
    oversized = (
        posts.filter(f"role = {_RESIDENT}")
        .groupBy(*_CELL)
        .agg(num_blocks)
        .filter("blocks > 1")
    )
    salt_expr = f"if(role = {_RESIDENT}, array(pmod(xxhash64(word), blocks)), sequence(0, blocks - 1))"
    return (
        join_skewed(posts, broadcast_if_small(scratch.save(oversized)), _CELL, "left")
        .fillna({"blocks": 1})
        .withColumn("block", explode(expr(salt_expr)))
    )


def _search_cells(posts: Iterable[tuple]) -> Iterator[tuple]:
    """Build an index for each block, then probe it with the block's query rows in batches."""
    for (length, *_), block_rows in groupby(posts, itemgetter(0, 1, 2)):
        index = None
        for role, role_rows in groupby(block_rows, itemgetter(3)):
            word_counts = map(itemgetter(4, 5), role_rows)
            if role == _RESIDENT:
                index = _CellIndex(list(word_counts))
            elif index:
                for queries in batched(word_counts, _LETTERS_AT_ONCE // length + 1):
                    pairs = index.near(queries)
                    yield from (a + b for a, b in pairs if role != _LOCAL or a < b)


class _CellIndex:
    """A tree index of same-length words and their counts, with one set of anagrams per leaf.

    A single edit leaves one half of a word unchanged. Each leaf's words are indexed by both halves,
    so only candidates with a matching half are verified, however many anagrams there are.
    """

    def __init__(self, entries: list[tuple[str, int]]):
        self._residents = entries
        self._letters = to_code_points([word for word, _ in entries])
        self._tree, leaves = CountTree.grown(self._letters)
        self._head = self._letters.shape[1] // 2
        keys = np.stack(
            [leaves << 32 | half_hashes for half_hashes in self._halves(self._letters)]
        )
        self._listed = np.argsort(keys)
        self._keys = np.sort(keys)

    def near(
        self, queries: tuple[tuple[str, int], ...]
    ) -> Iterator[tuple[tuple, tuple]]:
        """Yield (query, indexed entry) pairs at edit distance 1.

        Query words must be the same length as the indexed words or one letter longer.
        """
        letters = to_code_points([word for word, _ in queries])
        length = letters.shape[1]
        indexed_length = self._letters.shape[1]
        rows, leaves = self._tree.search(
            letters, surplus=1, deficit=int(length == indexed_length)
        )
        for side, half_hashes in enumerate(self._halves(letters)):
            for hits, candidates in self._listed_under(
                side, leaves << 32 | half_hashes[rows]
            ):
                a = letters[rows[hits]]
                b = self._letters[candidates]
                prefix = _common_prefix_length(a, b)
                suffix = _common_prefix_length(a[:, ::-1], b[:, ::-1])
                is_single_edit = (prefix + suffix >= length - 1) & (prefix < length)
                # Deduplicate: a pair that matches on both halves is emitted only for the first.
                is_match = is_single_edit & ((prefix < self._head) == side)
                for query_idx, entry_idx in zip(
                    rows[hits[is_match]].tolist(), candidates[is_match].tolist()
                ):
                    yield queries[query_idx], self._residents[entry_idx]

    def _halves(self, letters: np.ndarray) -> Iterator[np.ndarray]:
        tail_length = self._letters.shape[1] - self._head
        return map(_hash_rows, (letters[:, : self._head], letters[:, -tail_length:]))

    def _listed_under(
        self, side: int, keys: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Look up ``keys`` and yield matching (key indices, entry indices) in bounded chunks."""
        starts = self._keys[side].searchsorted(keys)
        matched = np.flatnonzero(self._keys[side].take(starts, mode="clip") == keys)
        sizes = self._keys[side].searchsorted(keys[matched], "right") - starts[matched]
        chunk_ids = np.cumsum(sizes) * self._letters.shape[1] // _COMPARED_AT_ONCE
        for chunk in np.split(
            np.arange(len(matched)), np.flatnonzero(np.diff(chunk_ids)) + 1
        ):
            hits, positions = expand_ranges(starts[matched[chunk]], sizes[chunk])
            yield matched[chunk][hits], self._listed[side, positions]


def _hash_rows(letters: np.ndarray) -> np.ndarray:
    """Return a 31-bit hash of each row."""
    factors = np.random.default_rng(0).integers(
        2**64, size=letters.shape[1], dtype=np.uint64
    )
    return np.int32(letters @ factors >> 33)


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the length of the common prefix of ``a`` and ``b`` for each row."""
    return np.logical_and.accumulate(a[:, : b.shape[1]] == b, axis=1).sum(axis=1)


def _resolve_roots(words: DataFrame, scratch: Scratch) -> DataFrame:
    """Resolve each word with a form to its root by pointer jumping, doubling the hops each pass."""
    edges = words.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    changed = True
    while changed:
        next_hops = edges.selectExpr("word AS root", "root AS further")
        updated_edges = join_skewed(edges, next_hops, ["root"], "left").selectExpr(
            "word", "coalesce(further, root) AS root", "further IS NOT NULL AS moved"
        )
        edges, changed = scratch.save_measured(updated_edges, count_if("moved"))
    return edges.drop("moved")
