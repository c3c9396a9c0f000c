"""Join helpers that handle unexpectedly large inputs and skewed keys."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, bool_or, desc, expr

from ledgerloom.schemas import BIGINT, quoted, build_schema
from ledgerloom.session import get_shuffle_partitions, create_small_dataframe

BROADCAST_LIMIT_BYTES = 8 * 2**20

# Target stored input bytes per partition in ``repartition_by_size``.
TASK_BYTES = 4 * 2**20

# Table sizes ignore filters, so cap the partition count unless the session setting is higher.
_MOST_TASKS = 10_000

# The size Spark reports for a source that it cannot measure, such as a database query.
_UNKNOWN_BYTES = 2**63 - 1

# Approximate number of rows per key that ``join_in_blocks`` joins to their matches in one task.
BLOCK_ROWS = 64

# Maximum 64-bit words in the bitmap that ``split_by_bloom_filter`` broadcasts; a power of two.
SIEVE_WORDS = 2**19


def is_small(rows: DataFrame) -> bool:
    """Return True if the stored size of ``rows`` is small enough to broadcast."""
    size = int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return size <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(
    rows: DataFrame, bounded_by: DataFrame | None = None
) -> DataFrame:
    """Add a broadcast hint to ``rows`` if its stored size is small; otherwise leave it to shuffle.

    Spark cannot estimate the size of a join result. In that case, pass the table to check instead
    as ``bounded_by``; the size of ``rows`` must be within a constant factor of it.
    """
    return (
        rows.hint("broadcast")
        if is_small(rows if bounded_by is None else bounded_by)
        else rows
    )


def is_large(rows: DataFrame) -> bool:
    """Return True if the source tables of ``rows`` exceed ``TASK_BYTES`` per core."""
    return (
        _estimate_num_partitions(rows)
        > rows.sparkSession.sparkContext.defaultParallelism
    )


def repartition_by_size(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition large ``rows`` by ``keys``, scaling the partition count with source table size.

    Spark sizes partitions by their compressed input, but an aggregate that keeps nearly every row
    needs many times that in memory. An explicit partition count prevents coalescing.
    """
    return (
        rows.repartition(_estimate_num_partitions(rows), *keys)
        if is_large(rows)
        else rows
    )


def copartition_by_size(
    rows: DataFrame, other: DataFrame, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Like ``repartition_by_size`` for both sides of a join on ``keys``, with no further shuffle.

    Spark does not split these partitions, so the keys must not be heavily skewed.
    """
    spark = rows.sparkSession
    num_partitions = max(
        _estimate_num_partitions(rows), _estimate_num_partitions(other)
    )
    if num_partitions <= spark.sparkContext.defaultParallelism:
        return rows, other
    # Spark would reshuffle for the join if there were fewer partitions than the session setting.
    num_partitions = max(num_partitions, get_shuffle_partitions(spark))
    return rows.repartition(num_partitions, *keys), other.repartition(
        num_partitions, *keys
    ).hint("merge")


def broadcast_or_copartition(
    rows: DataFrame, other: DataFrame, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Prepare both sides of a join: broadcast ``other`` if it is small, otherwise co-partition."""
    if is_small(other):
        return rows, other.hint("broadcast")
    return copartition_by_size(rows, other, *keys)


def _estimate_num_partitions(rows: DataFrame) -> int:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    tables = {
        leaf.semanticHash(): leaf for leaf in map(leaves.apply, range(leaves.size()))
    }
    sizes = (int(table.stats().sizeInBytes()) for table in tables.values())
    num_partitions = ceil(
        sum(size for size in sizes if size < _UNKNOWN_BYTES) / TASK_BYTES
    )
    return min(
        num_partitions, max(_MOST_TASKS, get_shuffle_partitions(rows.sparkSession))
    )


def join_skewed(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    also: str = "true",
) -> DataFrame:
    """Join on ``keys`` and the extra condition ``also`` so that Spark can split hot keys.

    Adaptive execution splits a skewed join partition only if both sides come straight from a
    shuffle and no later step relies on it. A plain join with an aggregate on the same key does not
    qualify, so a hot key lands in a single task. Null-safe equality hashes differently from any
    grouping, so this join always gets its own shuffles. Null keys match each other.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = " AND ".join(
        [*(f"{key} <=> {alias}" for key, alias in key_aliases.items()), f"({also})"]
    )
    return rows.join(other.withColumnsRenamed(key_aliases), expr(condition), how).drop(
        *key_aliases.values()
    )


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without a shuffle, into those that may match ``keys`` and those that cannot.

    The keys are hashed into a bitmap of bounded size, so any number of them can be broadcast;
    more keys only add false positives to the first result. Rows with the same key stay together.
    Columns match by name and must have the same types.
    """
    key_hash = f"xxhash64({', '.join(keys.columns)})"
    # Unlike modulo, a bitmask is never null, so Spark adds no filter that computes the keys twice.
    word = f"(shiftright({key_hash}, 6) & {SIEVE_WORDS - 1})"
    bit = f"shiftleft(1L, int({key_hash} & 63))"
    bitmap = keys.groupBy(expr(f"{word} AS _word")).agg(expr(f"bit_or({bit}) AS _bits"))
    bitmap = bitmap.hint("broadcast")
    is_set = expr(f"{word} = _word AND (_bits & {bit}) <> 0")
    return rows.join(bitmap, is_set, "left_semi"), rows.join(
        bitmap, is_set, "left_anti"
    )


def bloom_semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Run an exact semi join suited to few matches: most unmatched rows shuffle only their key."""
    key_cols = keys.columns
    if is_small(keys):
        return join_skewed(
            rows, keys.distinct().hint("broadcast"), key_cols, "left_semi"
        )
    tagged = rows.selectExpr(*key_cols, "1 AS _sides").union(
        keys.selectExpr(*key_cols, "2")
    )
    grouped = tagged.groupBy(*key_cols).agg(bit_or("_sides").alias("_sides"))
    matched_keys = grouped.filter("_sides = 3").drop("_sides")
    candidates, _ = split_by_bloom_filter(rows, matched_keys)
    return join_skewed(candidates, matched_keys, key_cols, "left_semi")


def join_in_blocks(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    row_id: str,
    also: str = "true",
) -> DataFrame:
    """Run a salted inner join for many-to-many keys whose output is too large for one task.

    Spark detects skew from a join's input, so it misses this row explosion. Each key's ``rows``
    are hashed into blocks by ``row_id``, and its ``other`` rows are replicated to every block.
    """
    block_counts = rows.groupBy(*keys).agg(
        expr(f"ceil(count(*) / {BLOCK_ROWS}) AS _blocks")
    )
    hashed_block = f"pmod(xxhash64({row_id}), _blocks)"
    all_blocks = "explode(sequence(0, _blocks - 1))"
    salted, replicated = (
        join_skewed(side, block_counts, keys)
        .withColumn("_block", expr(block))
        .drop("_blocks")
        for side, block in ((rows, hashed_block), (other, all_blocks))
    )
    # An explicit partition count stops Spark from coalescing small partitions.
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    block_keys = [*keys, "_block"]
    salted, replicated = (
        side.repartition(num_partitions, *block_keys) for side in (salted, replicated)
    )
    return salted.join(replicated, block_keys).filter(also).drop("_block")


class HotKeySalter:
    """Salts the most frequent keys to spread them over join tasks, under any session settings.

    The key of rank r has at most 1/r of the rows, so 1/r of the tasks is enough for it. At most
    as many keys as there are tasks can need salting, which bounds the broadcast size.
    """

    def __init__(self, keys: DataFrame):
        max_salts = 2 * get_shuffle_partitions(keys.sparkSession)
        key_df = keys.toDF("_busy")
        key_counts = key_df.groupBy("_busy").count().orderBy(desc("count"), "_busy")
        salt_counts = [
            (key, ceil(max_salts / rank))
            for rank, (key, _) in enumerate(key_counts.take(max_salts), 1)
        ]
        schema = build_schema(key_df.schema, _lanes=BIGINT)
        self._lanes = create_small_dataframe(
            keys.sparkSession, salt_counts, schema
        ).hint("broadcast")

    def dealt(self, rows: DataFrame, key: str) -> DataFrame:
        """Assign each row one of its key's salt values as ``_lane``."""
        return self._with_lane(
            rows, key, f"pmod(xxhash64({', '.join(rows.columns)}), {{}})"
        )

    def copied(self, rows: DataFrame, key: str) -> DataFrame:
        """Replicate each row once for every salt value (``_lane``) of its key."""
        return self._with_lane(rows, key, "explode(sequence(0, {} - 1))")

    def _with_lane(self, rows: DataFrame, key: str, salt_template: str) -> DataFrame:
        joined = rows.join(self._lanes, expr(f"{key} <=> _busy"), "left")
        return joined.selectExpr(
            *rows.columns, f"{salt_template.format('coalesce(_lanes, 1)')} AS _lane"
        )


def except_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows of ``left`` not in ``right``; columns match by name, nulls match.

    This is SQL's EXCEPT as one aggregate. Spark plans EXCEPT as an anti join, which would send all
    duplicates of a row to one task; here they are combined before the shuffle.
    """
    columns = [quoted(name) for name in left.columns]
    tagged_right = right.selectExpr(*columns, "true AS _known")
    tagged = left.selectExpr(*columns, "false AS _known").union(tagged_right)
    grouped = tagged.groupBy(*columns).agg(bool_or("_known").alias("_known"))
    return grouped.filter("NOT _known").drop("_known")


def find_row_count_mismatches(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between two tables; columns match by name."""
    columns = [quoted(name) for name in left.columns]
    signed = left.selectExpr(*columns, "1 AS _surplus").union(
        right.selectExpr(*columns, "-1")
    )
    signed = repartition_by_size(signed, *columns)
    count_diffs = signed.groupBy(*columns).agg(F.sum("_surplus").alias("_surplus"))
    return count_diffs.filter("_surplus <> 0").drop("_surplus")
