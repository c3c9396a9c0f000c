"""Sharding by extendible hashing, using only DataFrame functions.

A bucket holds the rows whose hashes share its bit prefix. Starting from one bucket with an empty
prefix, any bucket over the byte limit is split on its next bit, leaving the others unchanged. As
the corpus grows, a document therefore stays in its shard or moves to a descendant of that shard.

Splits are computed from hashes and sizes only, up to ``_PAGE_BITS`` levels per pass. Each pass
produces one directory page, indexed by hash prefixes as long as that of its deepest bucket.
"""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from ledgerloom.llm.corpus import coalesce_empty, text_key
from ledgerloom.operators.joins import broadcast_if_small
from ledgerloom.operators.ordered import position, add_running_aggregates
from ledgerloom.schemas import quoted
from ledgerloom.scratch import Scratch, materialize

_PAGE_BITS = 12
_HASH_BITS = 60
_ADDED = ("shard", "shard_depth", "doc_bytes")


class _DirectoryPage(NamedTuple):
    """Directory ``entries`` for ``depth``-bit hash prefixes, and the overflowing bucket count."""

    entries: DataFrame
    depth: int
    overflowing: int


def assign_shards(
    docs: DataFrame, max_bytes: int = 256 * 2**20, *, size: Column | None = None
) -> DataFrame:
    """Assign each row of ``docs`` (``doc_id``, ``text``) to a ``shard`` of at most ``max_bytes``.

    A shard is named "s" followed by its bit prefix; ``shard_depth`` is the prefix length.
    ``doc_bytes`` is ``size``, which defaults to the text's UTF-8 byte length; null counts as 0.
    Input columns with these three names are replaced, and all others are preserved.

    The hash covers both id and text, so null ids and duplicate texts do not cause skew. A document
    over the limit gets its own shard. Exact duplicate rows share a hash and cannot be split: if
    they exceed the limit, they go to overflow shards named like "s0110-2". Empty input returns no
    rows.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    size = octet_length(coalesce_empty("text")) if size is None else size
    size = greatest(size.cast("long"), lit(0))
    row_hash = shiftrightunsigned(xxhash64("doc_id", text_key(), size), 64 - _HASH_BITS)
    input_cols = [quoted(name) for name in docs.columns if name.lower() not in _ADDED]
    hashed = docs.select(
        struct(*input_cols).alias("row"),
        row_hash.alias("hash"),
        size.alias("doc_bytes"),
    )

    pages = list(_build_directory(hashed.drop("row"), max_bytes))
    sharded = hashed.withColumn("bucket", lit(None))
    for page in pages:
        join_condition = col("entry") == shiftright("hash", _HASH_BITS - page.depth)
        sharded = sharded.join(
            broadcast_if_small(page.entries), join_condition, "left"
        ).selectExpr(*hashed.columns, "coalesce(bucket, target) AS bucket")
    sharded = sharded.select("row", "doc_bytes", "bucket.*")
    if any(page.overflowing for page in pages):
        overflow_rows = _assign_overflow_shards(sharded.filter("overflows"), max_bytes)
        sharded = sharded.filter("NOT overflows").union(
            overflow_rows.select(*sharded.columns)
        )
    return sharded.select("row.*", *_ADDED)


def write_shards(docs: DataFrame, path: str, max_bytes: int = 256 * 2**20) -> DataFrame:
    """Write one Parquet file per shard to the new directory ``path`` and read the result back."""
    sharded = assign_shards(docs, max_bytes)
    sorted_docs = sharded.repartition("shard").sortWithinPartitions("shard", "doc_id")
    sorted_docs.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def _build_directory(sizes: DataFrame, max_bytes: int) -> Iterator[_DirectoryPage]:
    """Split oversized buckets iteratively, yielding one page of finalized buckets per pass."""
    output_scratch = Scratch(sizes.sparkSession)
    metrics = expr(
        "struct(max(depth), count_if(splits) AS splitting, count_if(overflows) AS overflowing)"
    )
    with Scratch(sizes.sparkSession) as scratch:
        for start_depth in range(0, _HASH_BITS, _PAGE_BITS):
            buckets, (depth, num_to_split, num_overflowing) = scratch.save_measured(
                _split_buckets(sizes, start_depth, max_bytes), metrics
            )
            entries = _build_directory_entries(buckets.filter("NOT splits"), depth or 0)
            yield _DirectoryPage(
                output_scratch.save(entries), depth or 0, num_overflowing
            )
            if not num_to_split:
                return
            join_condition = col("prefix") == shiftright("hash", _HASH_BITS - depth)
            pending_buckets = broadcast_if_small(buckets.filter("splits"))
            sizes = scratch.save(
                sizes.join(pending_buckets, join_condition, "left_semi")
            )


def _split_buckets(sizes: DataFrame, start_depth: int, max_bytes: int) -> DataFrame:
    """Split buckets up to ``_PAGE_BITS`` levels past ``start_depth``; some may need more splits."""
    end_depth = start_depth + _PAGE_BITS
    agg_exprs = (
        "sum(bytes) AS bytes",
        "sum(rows) AS rows",
        "min(low) AS low",
        "max(high) AS high",
    )
    nodes = (
        sizes.selectExpr(
            "doc_bytes AS bytes", "1 AS rows", "hash AS low", "hash AS high"
        )
        .groupBy(shiftright("low", _HASH_BITS - end_depth))
        .agg(*map(expr, agg_exprs))
        .withColumn("depth", expr(f"explode(sequence({start_depth}, {end_depth}))"))
        .groupBy("depth", expr(f"shiftright(low, {_HASH_BITS} - depth) AS prefix"))
        .agg(*map(expr, agg_exprs))
        .selectExpr(
            "depth",
            "prefix",
            f"bytes > {max_bytes} AND low < high AS splits",
            f"bytes > {max_bytes} AND low = high AND rows > 1 AS overflows",
        )
    )
    children = nodes.filter("splits").selectExpr(
        "depth + 1 AS depth", "explode(array(2 * prefix, 2 * prefix + 1)) AS prefix"
    )
    reachable = nodes.filter(f"depth = {start_depth}").union(
        nodes.join(children, children.columns, "left_semi")
    )
    return reachable.filter(f"NOT splits OR depth = {end_depth}")


def _build_directory_entries(buckets: DataFrame, depth: int) -> DataFrame:
    """Map each ``depth``-bit prefix to its bucket. Shallower buckets get multiple entries."""
    shift = f"{depth} - depth"
    return buckets.selectExpr(
        f"explode(sequence(shiftleft(prefix, {shift}), shiftleft(prefix + 1, {shift}) - 1)) entry",
        "struct('s' || lpad(bin(prefix), depth, '0') shard, depth shard_depth, overflows) target",
    )


def _assign_overflow_shards(duplicates: DataFrame, max_bytes: int) -> DataFrame:
    """Pack each bucket's rows, which all have the same size, into as few shards as possible."""
    with_ids = materialize(
        duplicates.withColumn("serial", monotonically_increasing_id())
    )
    part_expr = f"(place - 1) DIV greatest({max_bytes} DIV doc_bytes, 1)"
    numbered = add_running_aggregates(with_ids, ["shard"], ["serial"], place=position())
    return numbered.withColumn(
        "shard", expr(f"shard || '-' || CAST({part_expr} AS string)")
    )
