"""Exact deduplication using Grace hash partitioning.

Records are spilled to the shared scratch directory and partitioned into buckets by content hash.
Each bucket that fits in memory is loaded into an open-addressing hash table that compares full
contents, so hash collisions never cause false matches. Records in oversized buckets are spilled
and repartitioned with a new hash seed until every bucket fits.

Rehashing cannot split a large group of duplicates, so duplicates are pre-aggregated map-side before
each spill. A skewed group therefore shrinks at every level without being shuffled to a single task.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import groupby
from math import ceil
from operator import itemgetter

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from xxhash import xxh64_intdigest

from ledgerloom.llm.batches import map_rows, limit_arrow_batch_size
from ledgerloom.llm.corpus import coalesce_empty, text_key
from ledgerloom.operators.joins import broadcast_if_small
from ledgerloom.scratch import Scratch, materialize
from ledgerloom.session import get_shuffle_partitions

# Per-record memory overhead in the hash table, excluding content.
_RECORD_BYTES = 200

# Duplicates in an oversized bucket are salted into groups of about this size before the next spill.
_PARTY_SIZE = 16

# A spill file has one row per input record, with the id of the spilled ``record`` it was merged
# into. Only one row per ``record`` stores the content and aggregates.
_SPILL = """origin long, text_key long, record long,
    content binary, keep_id long, copies long, hash long, bytes long"""
_GROUPS = "record long, keep_id long, group_size long, text_sha256 string"


class ContentHashTable:
    """An open-addressing hash table with linear probing; entries are indexed in insertion order."""

    def __init__(self):
        self._slots: list[int | None] = [None] * 8
        self.hashes: list[int] = []
        self.contents: list[bytes] = []
        self.keep_ids: list[int | None] = []
        self.copies: list[int] = []
        self.size = 0

    def find(self, code: int, content: bytes) -> int | None:
        """Return the entry index for ``content`` with hash ``code``, or None if absent."""
        return self._slots[self._probe(code, content)]

    def add(self, code: int, content: bytes, keep_id: int | None, copies: int) -> int:
        """Upsert ``content``, summing ``copies`` and keeping the largest id; return its index."""
        slot = self._probe(code, content)
        entry = self._slots[slot]
        if entry is not None:
            self.copies[entry] += copies
            current_id = self.keep_ids[entry]
            if current_id is None or (keep_id is not None and keep_id > current_id):
                self.keep_ids[entry] = keep_id
            return entry
        entry = self._slots[slot] = len(self.contents)
        self.hashes.append(code)
        self.contents.append(content)
        self.keep_ids.append(keep_id)
        self.copies.append(copies)
        self.size += len(content) + _RECORD_BYTES
        if 2 * len(self.contents) > len(self._slots):
            self._grow()
        return entry

    def _probe(self, code: int, content: bytes) -> int:
        # Hashes in a bucket are equal modulo the bucket count, so use the high bits to pick a slot.
        slot = (code >> 32) % len(self._slots)
        while (entry := self._slots[slot]) is not None:
            if self.hashes[entry] == code and self.contents[entry] == content:
                break
            slot = (slot + 1) % len(self._slots)
        return slot

    def _grow(self) -> None:
        self._slots = [None] * (4 * len(self._slots))
        for entry, key in enumerate(zip(self.hashes, self.contents)):
            self._slots[self._probe(*key)] = entry


def find_exact_duplicates(
    docs: DataFrame, *, ignore_case: bool = True, bucket_bytes: int = 32 * 2**20
) -> DataFrame:
    """Assign each row of ``docs`` (``doc_id``, ``text``) to its group of exact duplicates.

    Returns ``doc_id``, ``keep_id`` (the group's largest id), ``group_size``, ``kept``,
    ``text_sha256`` (of the compared text) and ``text_key``. ``ignore_case`` lowercases ASCII only.
    ``bucket_bytes`` limits the hash table size per task and does not affect the result.

    Null text is treated as empty, and a text larger than the limit gets its own bucket. Duplicate
    rows are each counted and get the same result. A null id is kept only if its group has no other
    id. Empty input returns no rows; other columns are ignored.
    """
    records = docs.select(
        col("doc_id").cast("long").alias("origin"),
        text_key().alias("text_key"),
        coalesce_empty("text").cast("binary").alias("content"),
        col("doc_id").cast("long").alias("keep_id"),
        lit(1).alias("copies"),
    )
    with limit_arrow_batch_size(docs.sparkSession), Scratch(
        docs.sparkSession
    ) as scratch:
        groups = materialize(
            _group(records, scratch, bucket_bytes, ignore_case, level=0)
        )
    return groups.selectExpr(
        "origin AS doc_id",
        "keep_id",
        "group_size",
        "origin <=> keep_id AS kept",
        "text_sha256",
        "text_key",
    )


def _group(
    records: DataFrame, scratch: Scratch, limit: int, fold: bool, level: int
) -> DataFrame:
    """Compute group aggregates per record: spill, merge buckets that fit, recurse on the rest."""
    preaggregated = map_rows(
        records,
        partial(_aggregate_and_spill, limit=limit, fold=fold, seed=level),
        _SPILL,
    )
    spill, total_bytes = scratch.save_measured(preaggregated, F.sum("bytes"))
    num_buckets = max(
        ceil(2 * (total_bytes or 0) / limit),
        4 * get_shuffle_partitions(records.sparkSession),
    )
    bucketed = spill.filter("bytes IS NOT NULL").withColumn(
        "bucket", col("hash") % num_buckets
    )
    bucket_sizes = bucketed.groupBy("bucket").agg(
        expr("sum(bytes) AS load"), expr("count(*) AS rows")
    )
    oversized, num_oversized = scratch.save_counted(
        bucket_sizes.filter(f"load > {limit} AND rows > 1")
    )
    oversized = broadcast_if_small(oversized)

    within_limit = (
        bucketed.join(oversized, "bucket", "left_anti") if num_oversized else bucketed
    )
    merge_input = within_limit.select(
        "bucket", "record", "hash", "content", "keep_id", "copies"
    )
    groups = map_rows(
        merge_input.repartition("bucket").sortWithinPartitions("bucket"),
        _merge_spilled_buckets,
        _GROUPS,
    )
    if num_oversized:
        salt = expr(f"pmod(xxhash64(record), ceil(rows / {_PARTY_SIZE}))")
        overflow_records = (
            bucketed.join(oversized, "bucket")
            .repartition("hash", salt)
            .sortWithinPartitions("hash")
            .select("record", "text_key", "content", "keep_id", "copies")
        )
        overflow_groups = _group(
            overflow_records, scratch, limit, fold=False, level=level + 1
        )
        groups = groups.union(overflow_groups.drop("text_key"))
    return (
        spill.select("origin", "text_key", "record")
        .join(groups, "record")
        .drop("record")
    )


def _aggregate_and_spill(
    records: Iterable[tuple], limit: int, fold: bool, seed: int
) -> Iterator[tuple]:
    """Pre-aggregate duplicates within a partition, flushing the hash table whenever it is full."""
    base_record_id = TaskContext.get().partitionId() << 36
    table, members = ContentHashTable(), []
    for source_id, key, content, keep_id, copies in records:
        content = content.lower() if fold else content
        hash_code = xxh64_intdigest(content, seed) >> 1
        buffer_full = len(members) > max(limit // _RECORD_BYTES, _PARTY_SIZE)
        if buffer_full or (
            table.size > limit and table.find(hash_code, content) is None
        ):
            yield from _iter_spill_rows(table, members, base_record_id)
            base_record_id += len(table.contents)
            table, members = ContentHashTable(), []
        members.append((source_id, key, table.add(hash_code, content, keep_id, copies)))
    yield from _iter_spill_rows(table, members, base_record_id)


def _iter_spill_rows(
    table: ContentHashTable, members: list[tuple], base_record_id: int
) -> Iterator[tuple]:
    num_written = 0
    for source_id, key, entry in members:
        payload = (None,) * 5
        if entry == num_written:
            content = table.contents[entry]
            num_written = num_written + 1
            aggregates = table.keep_ids[entry], table.copies[entry]
            payload = (
                content,
                *aggregates,
                table.hashes[entry],
                len(content) + _RECORD_BYTES,
            )
        yield source_id, key, base_record_id + entry, *payload


def _merge_spilled_buckets(records: Iterable[tuple]) -> Iterator[tuple]:
    """Load one bucket at a time into a hash table and yield each record's group aggregates."""
    for _, bucket in groupby(records, itemgetter(0)):
        table = ContentHashTable()
        members = [(record_id, table.add(*values)) for _, record_id, *values in bucket]
        digests = [sha256(content).hexdigest() for content in table.contents]
        for record_id, entry in members:
            yield record_id, table.keep_ids[entry], table.copies[entry], digests[entry]
