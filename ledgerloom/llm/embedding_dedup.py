"""Near-duplicate detection for embeddings using a pivot-permutation index.

A vector's signature is the ordered list of its nearest reference points (pivots), which the
``pivots`` module fits to the data. Each vector is added to the posting lists of its first few
pivots. Two vectors in a list form a candidate pair if their signatures share enough pivots, and
only candidate pairs are verified by cosine similarity. There are no false positives; false
negatives are possible, and the tests measure recall. Postings hold only signatures, and full
vectors are shuffled only to the block pairs where they have a candidate.

Three optimizations avoid quadratic work per posting list without losing candidates. Identical
vectors are indexed once. Vectors in the core of a dense cluster all match each other, so they are
counted without being compared. Very long lists are split by a secondary pivot. The remaining
vectors are compared in blocks, and each task returns counts and a spanning forest instead of pairs.
"""

from collections.abc import Iterator
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
)

from ledgerloom.llm.batches import SharedBroadcast
from ledgerloom.llm.components import connected_components, union_components
from ledgerloom.llm.pivots import (
    SCORES_PER_BATCH,
    Pivots,
    fit_pivots,
    top_k_indices,
    rescale_vectors,
    count_shared_pivots,
    l2_normalize,
)
from ledgerloom.operators.joins import broadcast_if_small, join_skewed
from ledgerloom.scratch import Scratch, materialize

_VALID_VECTOR_SQL = """exists(vector, x -> x <> 0)
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity'))"""

# Grouping keys for a posting list, and for a pair of its blocks compared in one task.
_POSTING_LIST_KEYS = ("pivot", "second", "width")
_BLOCK_PAIR_KEYS = (*_POSTING_LIST_KEYS, "low", "high")


class PivotIndex(NamedTuple):
    """Recall target and size limits for the pivot index.

    ``recall`` is the target recall for pairs exactly at the similarity threshold. Pivots are fitted
    on a hash-based sample that grows with the square root of the table size, up to ``max_pivots``
    vectors; nothing else is collected to the driver. Posting lists longer than ``longest_list`` are
    split, and each task compares two blocks of about ``block_size`` vectors. Neither of those two
    settings affects the result.
    """

    recall: float = 0.99
    max_pivots: int = 2**14
    longest_list: int = 2**15
    block_size: int = 1024


def embedding_duplicates(
    embeddings: DataFrame, min_cosine: float = 0.9, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Group the rows of ``embeddings`` (``vec_id``, ``embedding``) into near-duplicate components.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows found with
    cosine similarity of at least ``min_cosine``, in double precision), ``component_id`` (the
    smallest id in the connected component) and ``kept``.

    Null, empty and zero vectors, and those with a null or non-finite element, match nothing.
    Vectors of different dimensions never match. Duplicate rows match each other. A null id is used
    as the component id only if the component has no other id. Empty input returns no rows; other
    columns are ignored.
    """
    vectors = embeddings.selectExpr("vec_id", "embedding AS vector")
    with Scratch(embeddings.sparkSession) as scratch:
        indexed, pivots = _build_index(vectors, min_cosine, index, scratch)
        candidates = scratch.save(_generate_candidates(indexed, pivots, index, scratch))
        candidate_vectors = indexed.join(
            broadcast_if_small(candidates), ["node", "width"]
        )
        verified = candidate_vectors.groupBy(*_BLOCK_PAIR_KEYS).applyInArrow(
            lambda blocks: _verify_blocks(blocks, min_cosine, pivots.value),
            "node long, parent long, links long",
        )
        edges = scratch.save(verified.union(_build_core_edges(indexed)))
        roots = connected_components(edges.select("node", "parent"), scratch)
        link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
        nodes = materialize(
            indexed.select("node", "vector", "first_id", "copies")
            .join(broadcast_if_small(link_counts, bounded_by=edges), "node", "left")
            .join(broadcast_if_small(roots, bounded_by=edges), "node", "left")
            .withColumn("root", coalesce("root", "node"))
        )
    component_ids = nodes.groupBy("root").agg(F.min("first_id").alias("smallest"))
    return (
        join_skewed(
            vectors, join_skewed(nodes, component_ids, ["root"]), ["vector"], "left"
        )
        .selectExpr(
            "vec_id",
            "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
            "coalesce(smallest, vec_id) AS component_id",
        )
        .withColumn("kept", expr("vec_id <=> component_id"))
    )


def count_candidates(
    embeddings: DataFrame, min_cosine: float = 0.9, index: PivotIndex = PivotIndex()
) -> int:
    """Count the pairs of distinct vectors that ``embedding_duplicates`` would verify."""
    vectors = embeddings.selectExpr("vec_id", "embedding AS vector")
    with Scratch(embeddings.sparkSession) as scratch:
        candidates = _generate_candidates(
            *_build_index(vectors, min_cosine, index, scratch), index, scratch
        )
        return (candidates.agg(F.sum("candidates")).first()[0] or 0) // 2


def _build_index(
    vectors: DataFrame, min_cosine: float, index: PivotIndex, scratch: Scratch
) -> tuple[DataFrame, SharedBroadcast[Pivots]]:
    """Return the distinct valid vectors, each with a ``node`` id and signature, and the pivots."""
    if not (0 < min_cosine < 1 and min(index) > 0 and index.recall <= 1):
        raise ValueError(
            "min_cosine and recall must lie between 0 and 1, and sizes be positive"
        )
    if index.max_pivots > 2**15:
        raise ValueError("pivots are numbered in 15 bits")
    distinct_vectors, count = scratch.save_counted(
        vectors.filter(_VALID_VECTOR_SQL)
        .groupBy("vector")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    sample = _sample_vectors(distinct_vectors, count, index.max_pivots)
    pivots = SharedBroadcast(
        vectors.sparkSession, fit_pivots(sample, count, min_cosine, index.recall)
    )
    return scratch.save(_add_pivot_signatures(distinct_vectors, pivots)), pivots


def _sample_vectors(distinct_vectors: DataFrame, count: int, most: int) -> np.ndarray:
    """Sample the vectors with the lowest hashes, prefiltering by hash before the sort."""
    sample_size = min(12 * isqrt(count) + 1, most)
    hash_bucket = pmod(xxhash64("vector"), lit(max(count, 1)))
    prefiltered = distinct_vectors.select("vector").filter(
        hash_bucket < 2 * sample_size
    )
    return (
        prefiltered.orderBy(hash_bucket, "vector")
        .limit(sample_size)
        .toArrow()["vector"]
        .to_numpy()
    )


def _add_pivot_signatures(
    distinct_vectors: DataFrame, shared: SharedBroadcast[Pivots]
) -> DataFrame:
    """Add each vector's ``nearest`` pivots (closest first) and its cluster ``core``, if any."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pivots = shared.value
        chunk_size = (
            SCORES_PER_BATCH // (len(pivots.directions) + len(pivots.core_centres)) + 1
        )
        for batch in batches:
            for dim in batch["width"].unique().to_pylist():
                for chunk in pa.table(
                    batch.filter(pc.field("width") == dim)
                ).to_batches(chunk_size):
                    unit_vectors = l2_normalize(_to_matrix(chunk["vector"]))
                    signatures = np.int16(
                        top_k_indices(pivots.scores(unit_vectors), pivots.described)
                    )
                    core_ids = pivots.cores(unit_vectors)
                    chunk = chunk.append_column("nearest", pa.array(list(signatures)))
                    yield chunk.append_column(
                        "core", pa.array(core_ids, mask=core_ids == 0)
                    )

    vectors = distinct_vectors.withColumn("width", size("vector"))
    added_columns = "CAST(NULL AS array<smallint>) AS nearest", "bigint(NULL) AS core"
    return vectors.mapInArrow(
        compute_signatures, vectors.selectExpr("*", *added_columns).schema
    )


def _build_core_edges(indexed: DataFrame) -> DataFrame:
    members = indexed.filter("core IS NOT NULL")
    cores = members.groupBy("core", "width").agg(
        F.min("node").alias("parent"), F.sum("copies").alias("rows")
    )
    edges = join_skewed(members, cores, ["core", "width"], also="rows > copies")
    return edges.selectExpr("node", "parent", "rows - copies AS links")


def _generate_candidates(
    indexed: DataFrame,
    pivots: SharedBroadcast[Pivots],
    index: PivotIndex,
    scratch: Scratch,
) -> DataFrame:
    """Return one row per node and block pair with a nonzero ``candidates`` count."""
    postings = _build_postings(
        indexed.select("node", "width", "nearest", "core"), pivots.value, index
    )
    block_pairs = _build_block_pairs(postings, index.block_size, scratch)
    key_columns = [*_BLOCK_PAIR_KEYS, "block", "node"]

    def count_block_candidates(blocks: pa.Table) -> pa.Table:
        left, right, candidate_mask = _find_block_candidates(blocks, pivots.value)
        counts = np.zeros(len(blocks), np.int64)
        counts[left] += candidate_mask.sum(axis=1)
        counts[right] += candidate_mask.sum(axis=0)
        return (
            blocks.select(key_columns)
            .append_column("candidates", [counts])
            .filter(counts > 0)
        )

    schema = block_pairs.selectExpr(*key_columns, "0L AS candidates").schema
    return block_pairs.groupBy(*_BLOCK_PAIR_KEYS).applyInArrow(
        count_block_candidates, schema
    )


def _build_postings(
    signatures: DataFrame, pivots: Pivots, index: PivotIndex
) -> DataFrame:
    """Build posting lists keyed by ``pivot``, splitting long lists by a ``second`` pivot.

    A candidate pair shares several pivots besides the list's own, and the lowest-numbered of those
    cannot be among the last few of a sorted signature. Posting each vector under all the others
    therefore keeps every candidate pair together (prefix filtering).
    """
    postings = signatures.withColumn(
        "pivot", explode(F.slice("nearest", 1, pivots.posted))
    )
    is_long = f"count > {index.longest_list} AND {pivots.min_shared} > 1"
    # Safe to broadcast: at most one row per pivot.
    long_lists = broadcast(postings.groupBy("pivot").count().filter(is_long))
    prefix_length = pivots.described - pivots.min_shared + 1
    secondary_pivots_sql = f"nvl2(count, slice(sort_array(array_remove(nearest, pivot)), 1, {prefix_length}), array(-1))"
    return postings.join(long_lists, "pivot", "left").selectExpr(
        *postings.columns, f"explode({secondary_pivots_sql}) AS second"
    )


def _build_block_pairs(
    postings: DataFrame, block_size: int, scratch: Scratch
) -> DataFrame:
    """Replicate postings so each block pair in a list occurs once, skipping core-only pairs."""
    block_counts = scratch.save(
        postings.groupBy(*_POSTING_LIST_KEYS)
        .agg(F.count("*").alias("rows"), F.count("core").alias("in_cores"))
        .filter(f"rows > {block_size}")
        .withColumn("apart", expr(f"if(in_cores > {block_size}, in_cores, 0)"))
        .selectExpr(
            *_POSTING_LIST_KEYS,
            f"greatest(ceil((rows - apart) / {block_size}), 1) AS mixed_blocks",
            f"ceil(apart / {block_size}) AS core_blocks",
        )
    )
    block_sql = """if(core IS NULL OR core_blocks = 0, pmod(xxhash64(node), mixed_blocks),
                  mixed_blocks + pmod(xxhash64(node), core_blocks))"""
    partners_sql = (
        "sequence(0, mixed_blocks + if(block < mixed_blocks, core_blocks, 0) - 1)"
    )
    return (
        join_skewed(
            postings, broadcast_if_small(block_counts), _POSTING_LIST_KEYS, "left"
        )
        .fillna({"mixed_blocks": 1, "core_blocks": 0})
        .withColumn("block", expr(block_sql))
        .withColumn("partner", expr(f"explode({partners_sql})"))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .drop("partner", "mixed_blocks", "core_blocks")
    )


def _find_block_candidates(
    blocks: pa.Table, pivots: Pivots
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left and right row indices that have candidates, and a mask of candidate pairs.

    A pair that appears in several posting lists is counted only in the lowest-numbered one.
    """
    pivot, secondary_pivot, low, high = (
        blocks[name][0].as_py() for name in ("pivot", "second", "low", "high")
    )
    signatures = _to_matrix(blocks["nearest"])
    in_core = blocks["core"].is_valid().to_numpy()
    left, right = (
        np.flatnonzero(blocks["block"].to_numpy() == block_id)
        for block_id in (low, high)
    )
    if not (len(left) and len(right)):
        return left[:0], right[:0], np.zeros((0, 0), bool)

    def shares_lower_pivot(upper_bound: int, pivot_ids: np.ndarray) -> np.ndarray:
        lower_pivots = np.where(
            (pivot_ids < upper_bound) & (pivot_ids != pivot), pivot_ids, -1
        )
        return count_shared_pivots(lower_pivots[left], pivot_ids[right]) > 0

    candidate_mask = (
        count_shared_pivots(signatures[left], signatures[right]) >= pivots.min_shared
    )
    candidate_mask &= ~np.outer(in_core[left], in_core[right])
    if low == high:
        candidate_mask = np.triu(candidate_mask, 1)
    if candidate_mask.any():
        candidate_mask &= ~shares_lower_pivot(pivot, signatures[:, : pivots.posted])
        if secondary_pivot >= 0:
            candidate_mask &= ~shares_lower_pivot(secondary_pivot, signatures)
    row_mask = candidate_mask.any(axis=1)
    column_mask = candidate_mask.any(axis=0)
    return left[row_mask], right[column_mask], candidate_mask[row_mask][:, column_mask]


def _verify_blocks(blocks: pa.Table, min_cosine: float, pivots: Pivots) -> pa.Table:
    """Verify a block pair's candidates by exact cosine similarity and link the matches."""
    left, right, candidate_mask = _find_block_candidates(blocks, pivots)
    nodes = blocks["node"].to_numpy()
    copies = blocks["copies"].to_numpy()
    vectors = rescale_vectors(_to_matrix(blocks["vector"]))
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    cosines = (
        vectors[left]
        @ vectors[right].T
        / np.sqrt(np.outer(squared_norms[left], squared_norms[right]))
    )
    match_mask = candidate_mask & (cosines >= min_cosine)
    link_counts = np.zeros(len(blocks), np.int64)
    link_counts[left] += match_mask @ copies[right]
    link_counts[right] += copies[left] @ match_mask
    left_matches, right_matches = np.nonzero(match_mask)
    parents = nodes[
        union_components(
            np.arange(len(blocks)), left[left_matches], right[right_matches]
        )
    ]
    return pa.table({"node": nodes, "parent": parents, "links": link_counts}).filter(
        link_counts > 0
    )


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)
