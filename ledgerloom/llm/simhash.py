"""Near-duplicate detection using SimHash and a self-join of binary tries.

The join traverses pairs of trie nodes top-down and prunes a pair as soon as the Hamming distance
between their prefixes exceeds the mismatch budget. The remaining leaf pairs become edges.

The budget grows with depth. Split the 64 bits into ``max_distance + 1`` blocks. For any two
matching fingerprints there is a block rotation with no mismatches in the first block, at most one
in the first two, and so on. Building one trie per rotation and traversing each under that budget
therefore finds every edge while visiting few pairs.

Spark joins handle the upper levels until both nodes of a pair are small. A task then traverses the
rest locally and returns only a spanning forest, which avoids emitting all pairs of a dense cluster.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    shiftrightunsigned,
)
from xxhash import xxh64_digest

from ledgerloom.llm.batches import map_rows, split_batches, limit_arrow_batch_size
from ledgerloom.llm.components import connected_components, union_components
from ledgerloom.llm.corpus import coalesce_empty, text_key
from ledgerloom.operators.joins import broadcast_if_small, join_skewed
from ledgerloom.scratch import Scratch, materialize

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**15
_LEVELS_PER_PASS = 6
_PAIRS_PER_BATCH = 2**16
_PATHS_PER_BATCH = 2**18


class _MismatchBudget(NamedTuple):
    """The maximum number of bit mismatches allowed between two paths at a given depth."""

    errors: int

    @property
    def block_bits(self) -> int:
        return 64 // (self.errors + 1)

    def at(self, depth):
        return np.clip((depth - 1) // self.block_bits, 0, self.errors)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed SimHash of UTF-8 text: the bitwise majority of its XXH64 shingle hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = map(xxh64_digest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while packed := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(packed, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def simhash_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    node_size: int = 2**16,
) -> DataFrame:
    """Assign each row of ``docs`` (``doc_id``, ``text``) to a component of near duplicates.

    Texts are ASCII-lowercased and match if their fingerprints are within Hamming distance
    ``max_distance``. Returns ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id`` (the
    smallest id in the connected component), ``kept`` (true for that document) and ``text_key``.
    ``node_size`` caps the fingerprints per trie node sent to a task and does not affect the result.

    A text shorter than a shingle counts as one shingle. Null and blank texts have fingerprint zero
    and are matched like any other. Ties in the bitwise majority resolve to 0. Duplicate rows get
    the same result. ``component_id`` is null only if all ids in the component are null. Empty input
    returns no rows, and other columns are ignored.
    """
    if shingle_words < 1 or node_size < 1 or not 0 <= max_distance < 64:
        raise ValueError("sizes must be positive, and max_distance between 0 and 63")

    def fingerprint_rows(rows: Iterable[tuple]) -> Iterator[tuple]:
        return (
            (doc_id, key, fingerprint(text, shingle_words))
            for doc_id, key, text in rows
        )

    texts = docs.select(
        col("doc_id").cast("long"), text_key(), coalesce_empty("text").cast("binary")
    )
    with limit_arrow_batch_size(docs.sparkSession), Scratch(
        docs.sparkSession
    ) as scratch:
        hashed = scratch.save(
            map_rows(texts, fingerprint_rows, "doc_id long, text_key long, node long")
        )
        # Materialize the edges: two Python steps in one task would double the workers per executor.
        edges = scratch.save(
            find_hamming_edges(hashed.select("node"), max_distance, node_size, scratch)
        )
        with_roots = join_skewed(
            hashed, connected_components(edges, scratch), ["node"], "left"
        )
        members = materialize(with_roots.withColumn("root", coalesce("root", "node")))
    canonical_docs = members.groupBy("root").agg(
        expr("min(struct(doc_id IS NULL, doc_id, text_key)) AS keeper")
    )
    return join_skewed(members, canonical_docs, ["root"]).selectExpr(
        "doc_id",
        "lower(lpad(hex(node), 16, '0')) AS fingerprint",
        "keeper.doc_id AS component_id",
        "doc_id <=> keeper.doc_id AND text_key = keeper.text_key AS kept",
        "text_key",
    )


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, node_size: int, scratch: Scratch
) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must have exactly one column.
    """
    budget = _MismatchBudget(max_distance)
    depth = budget.block_bits
    paths = (
        scratch.save(fingerprints.toDF("bits").distinct())
        .selectExpr(
            "bits", f"explode(sequence(0, {max_distance * depth}, {depth})) AS turn"
        )
        .selectExpr(
            "turn",
            "shiftleft(bits, turn) | shiftrightunsigned(bits, 64 - turn) AS path",
        )
    )
    pairs = _build_trie_nodes(paths, depth).selectExpr(
        "turn", "prefix low", "prefix high", "size larger"
    )
    edge_dfs = []
    while True:
        pairs, num_oversized = scratch.save_measured(
            pairs.filter("low <> high OR larger > 1"),
            count_if(col("larger") > node_size),
        )
        small_pairs = _join_descendant_paths(
            pairs.filter(f"larger <= {node_size}"), paths, depth
        )
        grouped = small_pairs.groupBy("turn", "low", "high").agg(
            collect_list("path").alias("paths")
        )
        resolve_pairs = partial(_resolve_pairs_locally, depth=depth, budget=budget)
        edge_dfs.append(grouped.mapInArrow(resolve_pairs, "node long, parent long"))
        if not num_oversized:
            return reduce(DataFrame.union, edge_dfs)
        pairs = pairs.filter(f"larger > {node_size}")
        active_nodes = _explode_pair_prefixes(pairs).select("turn", "prefix").distinct()
        active_paths = join_skewed(
            _add_prefix(paths, depth), active_nodes, active_nodes.columns
        )
        paths = scratch.save(active_paths.drop("prefix"))
        step = min(_LEVELS_PER_PASS, 64 - depth)
        depth += step
        pairs = _expand_child_pairs(
            pairs, _build_trie_nodes(paths, depth), step, int(budget.at(depth))
        )


def _add_prefix(paths: DataFrame, depth: int) -> DataFrame:
    return paths.withColumn("prefix", shiftrightunsigned("path", 64 - depth))


def _build_trie_nodes(paths: DataFrame, depth: int) -> DataFrame:
    return (
        _add_prefix(paths, depth)
        .groupBy("turn", "prefix")
        .agg(count("*").alias("size"))
    )


def _explode_pair_prefixes(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("prefix", expr("explode(array_distinct(array(low, high)))"))


def _join_descendant_paths(pairs: DataFrame, paths: DataFrame, depth: int) -> DataFrame:
    pair_prefixes = broadcast_if_small(_explode_pair_prefixes(pairs), bounded_by=pairs)
    return join_skewed(_add_prefix(paths, depth), pair_prefixes, ["turn", "prefix"])


def _expand_child_pairs(
    pairs: DataFrame, children: DataFrame, step: int, max_distance: int
) -> DataFrame:
    """Expand ``pairs`` by ``step`` levels, keeping existing node pairs within ``max_distance``."""
    low_children = children.withColumn("low", shiftrightunsigned("prefix", step))
    candidates = (
        join_skewed(pairs, low_children, ["turn", "low"])
        .withColumn("branch", expr(f"explode(sequence(0, {2**step - 1}))"))
        .selectExpr(
            "turn",
            "prefix low",
            f"shiftleft(high, {step}) | branch prefix",
            "size mine",
        )
        .filter(f"low <= prefix AND bit_count(low ^ prefix) <= {max_distance}")
    )
    return join_skewed(candidates, children, ["turn", "prefix"]).selectExpr(
        "turn", "low", "prefix AS high", "greatest(mine, size) AS larger"
    )


def _resolve_pairs_locally(
    batches: Iterator[pa.RecordBatch], depth: int, budget: _MismatchBudget
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "paths", _PATHS_PER_BATCH):
        for rotation in batch["turn"].unique().to_pylist():
            pairs = batch.filter(pc.field("turn") == rotation)
            paths = np.unique(
                pairs["paths"].flatten().to_numpy().view(np.uint64), sorted=True
            )
            prefixes, ranges = paths >> (64 - depth), []
            for side in ("low", "high"):
                keys = pairs[side].to_numpy().view(np.uint64)
                ranges += (
                    prefixes.searchsorted(keys),
                    prefixes.searchsorted(keys, "right") - 1,
                )
            labels = _traverse_node_pairs(paths, np.stack(ranges), budget)
            nodes = (paths >> rotation | paths << (64 - rotation) % 64).view(np.int64)
            has_parent = nodes != nodes[labels]
            yield pa.record_batch(
                {"node": nodes[has_parent], "parent": nodes[labels[has_parent]]}
            )


def _traverse_node_pairs(
    paths: np.ndarray, pairs: np.ndarray, budget: _MismatchBudget
) -> np.ndarray:
    """Traverse node pairs to the leaves and return component labels for the sorted ``paths``.

    A node is represented by the index range of its descendant paths, so ``pairs`` has four rows:
    the first and last index of each of the two nodes. Non-branching levels are skipped.
    """
    labels = run_ids = np.arange(len(paths))
    stack = [pairs]
    while stack:
        first, last, other_first, other_last = pairs = stack.pop()
        height = _bit_length(paths[first] ^ paths[last])
        other_height = _bit_length(paths[other_first] ^ paths[other_last])
        suffix_bits = np.maximum(height, other_height)
        distance = np.bitwise_count((paths[first] ^ paths[other_first]) >> suffix_bits)
        is_connected = (
            (labels[first] == labels[other_first])
            & (run_ids[first] == run_ids[last])
            & (run_ids[other_first] == run_ids[other_last])
        )
        is_candidate = (
            distance <= budget.at(64 - suffix_bits.astype(np.int64))
        ) & ~is_connected
        if (is_leaf := is_candidate & (suffix_bits == 0)).any():
            labels = union_components(labels, first[is_leaf], other_first[is_leaf])
            run_ids = np.cumsum(np.diff(labels, prepend=0) != 0)
        is_internal = is_candidate & ~is_leaf
        side = np.where(height >= other_height, 0, 2)
        children = _split_pair_nodes(
            paths,
            pairs[:, is_internal],
            side[is_internal],
            suffix_bits[is_internal] - 1,
        )
        for offset in range(0, children.shape[1], _PAIRS_PER_BATCH):
            stack.append(children[:, offset : offset + _PAIRS_PER_BATCH])
    return labels


def _split_pair_nodes(
    paths: np.ndarray, pairs: np.ndarray, side: np.ndarray, bit: np.ndarray
) -> np.ndarray:
    """Split each pair's node at row ``side`` into two children, dropping symmetric duplicates."""
    pair_idx = np.arange(pairs.shape[1])
    split_idx = paths.searchsorted(paths[pairs[side + 1, pair_idx]] >> bit << bit)
    left, right = pairs.copy(), pairs.copy()
    left[side + 1, pair_idx], right[side, pair_idx] = split_idx - 1, split_idx
    children = np.hstack((left, right))
    return children[:, children[0] < children[3]]


def _bit_length(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | values >> shift
    return np.bitwise_count(values)
