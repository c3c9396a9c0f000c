"""Best-fit-decreasing packing of documents into training sequences of several allowed lengths.

Chunks are placed longest first, each into the open sequence with the tightest fit, regardless of
its capacity. If none has room, a new sequence is opened using the fitting capacity with the lowest
cost per token. Finally, each sequence is downsized to the cheapest capacity that fits its contents.

Documents are ordered by hash and split into fixed-size pools, so each pool is a representative
sample of lengths. Pools are packed independently. Only lengths are shuffled, never the text.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, greatest, lit

from ledgerloom.llm.batches import map_rows
from ledgerloom.llm.corpus import (
    assemble_token_sequences,
    text_key,
    word_count,
    tokenize_words,
)
from ledgerloom.operators.ordered import position, add_running_aggregates
from ledgerloom.scratch import materialize

_PLACEMENT_SCHEMA = """doc_id long, start long, length long, sequence_id long, offset long,
    capacity long, filled long, text_key long"""


def estimate_training_costs(capacities: Iterable[int]) -> dict[int, float]:
    """Estimate each capacity's cost as fixed overhead plus linear and quadratic attention terms."""
    return {capacity: 64 + capacity + capacity**2 / 65_536 for capacity in capacities}


DEFAULT_COSTS = estimate_training_costs((512, 1024, 2048, 4096, 8192))


class Bin(NamedTuple):
    """A packed sequence: its ``capacity`` and its ordered chunk indices (``pieces``)."""

    capacity: int
    pieces: list[int]


def pack_best_fit(lengths: Sequence[int], costs: Mapping[int, float]) -> list[Bin]:
    """Pack chunks into bins. ``lengths`` must be positive and at most the largest capacity."""
    by_cost_per_token = sorted(
        costs, key=lambda capacity: (costs[capacity] / capacity, capacity)
    )
    by_cost = sorted(costs, key=lambda capacity: (costs[capacity], capacity))
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for chunk_id in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        length = lengths[chunk_id]
        best_fit = bisect_left(open_bins, (length, 0))
        if best_fit < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit)
        else:
            free_space = _find_fitting_capacity(by_cost_per_token, length)
            bin_id = len(bins)
            bins.append([])
        bins[bin_id].append(chunk_id)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return [
        Bin(
            _find_fitting_capacity(by_cost, sum(lengths[i] for i in chunk_ids)),
            chunk_ids,
        )
        for chunk_ids in bins
    ]


def pack_sequences(
    docs: DataFrame,
    *,
    tokens: Column | None = None,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    pool_size: int = 8192,
) -> DataFrame:
    """Assign every token of ``docs`` (``doc_id``, ``text``) to exactly one sequence.

    ``tokens`` is the document length, by default its word count; for a specific tokenizer, pass the
    size of ``encode_text``. ``costs`` maps each allowed capacity to the cost of one sequence.

    Returns one row per chunk: ``doc_id``, the chunk's ``start`` and ``length`` in the document, its
    ``sequence_id`` and ``offset`` in that sequence, the sequence's ``capacity`` and ``filled``
    token count, and ``text_key``. Only documents longer than the largest capacity are split, at
    multiples of that capacity.

    A document without tokens (null, empty, or a count below 1) gets one row of length 0 and no
    sequence. Duplicate rows and null ids are packed normally. Ties are broken by hash, so the
    result does not depend on partitioning. Empty input returns no rows; other columns are ignored.
    """
    if not costs or min(costs) < 1 or pool_size < 1:
        raise ValueError("capacities and the pool size must be positive")
    tokens = word_count("text") if tokens is None else tokens
    sizes_df = materialize(
        docs.select(
            col("doc_id").cast("long"),
            text_key().alias("text_key"),
            greatest(tokens.cast("long"), lit(0)).alias("size"),
        ).selectExpr(
            "*", "xxhash64(*) AS lot", "monotonically_increasing_id() AS serial"
        )
    )
    pooled_df = (
        add_running_aggregates(sizes_df, [], ["lot", "serial"], place=position())
        .withColumn("pool", expr(f"(place - 1) DIV {pool_size}"))
        .repartition("pool")
        .sortWithinPartitions("place")
        .select("pool", "doc_id", "text_key", "size")
    )
    return map_rows(
        pooled_df, partial(_pack_pools, costs=dict(costs)), _PLACEMENT_SCHEMA
    )


def assemble_sequences(
    docs: DataFrame, placements: DataFrame, tokens: Column | None = None
) -> DataFrame:
    """Build sequences (``sequence_id``, ``capacity``, ``tokens``) from ``pack_sequences`` output.

    ``tokens`` is the array whose length was packed, by default the words. No padding is added.
    """
    tokens = tokenize_words("text") if tokens is None else tokens
    return assemble_token_sequences(
        docs, placements, ["sequence_id", "capacity"], tokens
    )


def _pack_pools(rows: Iterable[tuple], costs: Mapping[int, float]) -> Iterator[tuple]:
    max_capacity = max(costs)
    for pool, documents in groupby(rows, itemgetter(0)):
        chunk_sources, lengths = [], []
        for _, doc_id, key, size in documents:
            if not size:
                yield doc_id, 0, 0, None, None, None, None, key
            for start in range(0, size, max_capacity):
                chunk_sources.append((doc_id, key, start))
                lengths.append(min(max_capacity, size - start))
        for sequence_id, (capacity, chunk_ids) in enumerate(
            pack_best_fit(lengths, costs), pool << 32
        ):
            offset = 0
            filled = sum(lengths[i] for i in chunk_ids)
            for chunk_id in chunk_ids:
                doc_id, key, start = chunk_sources[chunk_id]
                yield doc_id, start, lengths[
                    chunk_id
                ], sequence_id, offset, capacity, filled, key
                offset += lengths[chunk_id]


def _find_fitting_capacity(capacities: Sequence[int], tokens: int) -> int:
    return next(capacity for capacity in capacities if capacity >= tokens)
