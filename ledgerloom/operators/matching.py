"""Detect related postings: duplicate entries, reversals and circular transfers.

Only postings with a timestamp, both accounts and both amounts are considered, after deduplication.
Two postings *mirror* each other if their debit and credit accounts and amounts are swapped.
"""

from collections import deque
from collections.abc import Callable, Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, expr, lag, lead, xxhash64

from ledgerloom.functions.days import micros_between, time_bucket
from ledgerloom.operators.joins import (
    broadcast_if_small,
    join_in_blocks,
    join_skewed,
    bloom_semi_join,
)
from ledgerloom.operators.ordered import (
    find_chained_rows,
    position,
    add_running_aggregates,
)
from ledgerloom.operators.postings import TRANSFER, deduplicate_postings
from ledgerloom.schemas import BIGINT, TEXT, build_schema
from ledgerloom.scratch import Scratch, materialize

REVERSAL_WINDOW = timedelta(days=7)

# A transfer is a complete posting between two different accounts.
IS_TRANSFER = """debet_account_rk <> credit_account_rk AND oper_date IS NOT NULL
                 AND debet_amount IS NOT NULL AND credit_amount IS NOT NULL"""

_MIRRORED = (
    "credit_account_rk AS debet_account_rk",
    "debet_account_rk AS credit_account_rk",
    "credit_amount AS debet_amount",
    "debet_amount AS credit_amount",
)

_PAIR = (
    "original.posting_id AS original_id",
    "reversal.posting_id AS reversal_id",
    "original.credit_amount AS amount",
    "reversal.moment - original.moment AS delay_micros",
)

_MICROSECOND = timedelta(microseconds=1)

# Matched pairs are run-length encoded. Cap the run length so that each exploded array stays small.
_LONGEST_RUN = 10_000
_RUNS = build_schema(
    family=TEXT,
    reversal_direction=BIGINT,
    original_no=BIGINT,
    reversal_no=BIGINT,
    pairs=BIGINT,
)


def find_duplicate_postings(
    postings: DataFrame, max_gap: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Find postings that repeat a previous posting's accounts and amounts within ``max_gap``.

    Consecutive duplicates form a chain. Each duplicate is returned with the ID of the chain's first
    posting and its offset from that posting.
    """
    complete_postings = postings.dropna(subset=["oper_date", *TRANSFER])
    candidates = _filter_mixed_groups(
        complete_postings, xxhash64(*TRANSFER), col("posting_id")
    )
    gap_micros = micros_between("before.oper_date", "oper_date")
    is_duplicate = gap_micros <= max_gap // _MICROSECOND
    return find_chained_rows(
        candidates, TRANSFER, ["oper_date", "posting_id"], is_duplicate
    ).select(
        "posting_id",
        col("first.posting_id").alias("first_posting_id"),
        col("link_no").cast("int").alias("copy_no"),
        gap_micros.alias("gap_micros"),
    )


def find_reversal_candidates(postings: DataFrame, of: DataFrame) -> DataFrame:
    """Return the ``postings`` that may mirror one in ``of``, by 64-bit hash and ignoring time."""
    transfer_hash = xxhash64(*TRANSFER)
    mirror_hashes = of.selectExpr(*_MIRRORED).select(transfer_hash.alias("code"))
    return bloom_semi_join(
        postings.withColumn("code", transfer_hash), mirror_hashes
    ).drop("code")


def mirror_pairs(
    originals: DataFrame, reversals: DataFrame, window: timedelta = REVERSAL_WINDOW
) -> DataFrame:
    """Join each transfer in ``originals`` to every later mirror posting within ``window``.

    The join key includes a time bucket as wide as the window, so a posting is only compared with
    mirror postings in its own bucket and the next one.
    """
    bucketed_originals = originals.withColumn(
        "slot", time_bucket("oper_date", window)
    ).selectExpr(
        *TRANSFER, "slot", "posting_id AS original_id", "oper_date AS booked_at"
    )
    bucketed_reversals = reversals.withColumn(
        "own_slot", time_bucket("oper_date", window)
    ).selectExpr(
        *_MIRRORED,
        "explode(array(own_slot - 1, own_slot)) AS slot",
        "posting_id AS reversal_id",
        "oper_date AS reversed_at",
    )
    return (
        join_in_blocks(
            bucketed_originals, bucketed_reversals, [*TRANSFER, "slot"], "original_id"
        )
        .withColumn("delay_micros", micros_between("booked_at", "reversed_at"))
        .filter(col("delay_micros").between(1, window // _MICROSECOND))
        .select("original_id", "reversal_id", "delay_micros")
    )


def find_reversed_posting_ids(
    postings: DataFrame, window: timedelta = REVERSAL_WINDOW
) -> DataFrame:
    """Return the IDs of the originals ``mirror_pairs`` would match, without building the pairs.

    With time buckets as wide as the window, it is enough to check the last mirror posting in a
    posting's own bucket and the first one in the next bucket.
    """
    bucketed = _find_bidirectional_transfers(postings).withColumn(
        "slot", time_bucket("oper_date", window)
    )
    mirror_bounds = (
        bucketed.selectExpr(
            *_MIRRORED,
            "oper_date",
            "stack(2, slot, true, slot - 1, false) AS (slot, own)",
        )
        .groupBy(*TRANSFER, "slot")
        .agg(
            expr("max(oper_date) FILTER (WHERE own) AS last_in_slot"),
            expr("min(oper_date) FILTER (WHERE NOT own) AS first_in_next"),
        )
    )
    within_window = (
        micros_between("oper_date", "first_in_next") <= window // _MICROSECOND
    )
    joined = join_skewed(bucketed, mirror_bounds, [*TRANSFER, "slot"])
    return joined.filter(expr("last_in_slot > oper_date") | within_window).select(
        "posting_id"
    )


def match_reversals(
    postings: DataFrame, window: timedelta = REVERSAL_WINDOW
) -> DataFrame:
    """Match each reversal one-to-one with its oldest unmatched mirror posting within ``window``.

    Identical and mirrored transfers form a *family* with two directions, which is split at gaps
    that no pair can span. Usually the k-th posting in one direction matches the k-th in the other;
    this holds exactly when all such pairs are within the window and not simultaneous. That fast
    path takes one aggregation. Only families where it fails fall back to sequential FIFO matching.
    """
    candidates = materialize(_number_reversal_candidates(postings, window))
    posting_struct = "struct(moment, posting_id, credit_amount)"
    pairs = (
        candidates.groupBy("family", "ordinal")
        .agg(
            expr(f"min({posting_struct}) AS original"),
            expr(f"max({posting_struct}) AS reversal"),
        )
        .filter("original.posting_id <> reversal.posting_id")
        .selectExpr("family", *_PAIR)
    )
    invalid_pairs = pairs.filter(
        ~col("delay_micros").between(1, window // _MICROSECOND)
    )
    fallback_families, fallback_count = Scratch(postings.sparkSession).save_counted(
        invalid_pairs.select("family").distinct()
    )
    if not fallback_count:
        return pairs.drop("family")
    fallback_families = broadcast_if_small(fallback_families)
    fast_path_pairs = pairs.join(fallback_families, "family", "left_anti").drop(
        "family"
    )
    return fast_path_pairs.union(
        _paired_in_order(
            candidates.join(fallback_families, "family", "left_semi"), window
        )
    )


def _paired_in_order(candidates: DataFrame, window: timedelta) -> DataFrame:
    """FIFO-match each family on counts per timestamp, then expand the ordinal ranges to pairs."""
    timestamp_counts = candidates.groupBy("family", "moment").agg(
        expr("count_if(direction = 0)"), expr("count_if(direction = 1)")
    )
    runs = (
        timestamp_counts.repartition("family")
        .sortWithinPartitions("family", "moment")
        .mapInArrow(_make_fifo_matcher(window), _RUNS)
    )
    pairs = runs.selectExpr("*", "explode(sequence(1, pairs)) AS step").selectExpr(
        "family AS pair_family",
        "reversal_direction",
        "1 - reversal_direction AS original_direction",
        "original_no + step AS original_no",
        "reversal_no + step AS reversal_no",
    )
    for role in ("original", "reversal"):
        join_condition = f"""{role}.family = pair_family AND {role}.direction = {role}_direction
                        AND {role}.ordinal = {role}_no"""
        pairs = pairs.join(
            candidates.selectExpr(f"struct(*) AS {role}"), expr(join_condition)
        )
    return pairs.selectExpr(*_PAIR)


def find_circular_transfers(
    postings: DataFrame, window: timedelta = timedelta(days=3)
) -> DataFrame:
    """Find three-account cycles within ``window`` where each posting forwards the amount received.

    Cycles are first detected among *routes*, the distinct combinations of accounts and amounts, and
    only then expanded to postings. Each middle route is joined to the side with fewer candidates
    first and the cycle is closed with an equi-join. This avoids a Cartesian product of a hot
    account's incoming and outgoing postings.
    """
    interval_sql = f"INTERVAL '{int(window.total_seconds())}' SECOND"
    transfers = materialize(_find_pass_through_candidates(postings))
    routes = materialize(
        transfers.groupBy(*TRANSFER, "feeders", "followers").agg(
            F.min("oper_date").alias("earliest"), F.max("oper_date").alias("latest")
        )
    )
    first_routes = routes.filter("followers > 0").selectExpr("struct(*) AS r1")
    middle_routes = routes.filter("feeders > 0 AND followers > 0").selectExpr(
        "struct(*) AS r2"
    )
    last_routes = routes.filter("feeders > 0").selectExpr("struct(*) AS r3")

    def are_consecutive(prev_route: str, next_route: str) -> Column:
        return expr(f"""
            {next_route}.debet_account_rk = {prev_route}.credit_account_rk
            AND {next_route}.debet_amount = {prev_route}.credit_amount
            AND {next_route}.latest > {prev_route}.earliest AND {next_route}.earliest <= {prev_route}.latest + {interval_sql}
        """)

    closes_cycle = expr("r3.credit_account_rk = r1.debet_account_rk")
    backward_paths = middle_routes.filter("r2.feeders <= r2.followers").join(
        first_routes, are_consecutive("r1", "r2")
    )
    forward_paths = middle_routes.filter("r2.feeders > r2.followers").join(
        last_routes, are_consecutive("r2", "r3")
    )
    cycles = backward_paths.join(
        last_routes, are_consecutive("r2", "r3") & closes_cycle
    ).unionByName(
        forward_paths.join(first_routes, are_consecutive("r1", "r2") & closes_cycle)
    )
    time_conditions = {
        1: f"p1.oper_date < r3.latest AND p1.oper_date + {interval_sql} >= r3.earliest",
        2: f"p2.oper_date > p1.oper_date AND p2.oper_date < p1.oper_date + {interval_sql}",
        3: f"p3.oper_date > p2.oper_date AND p3.oper_date <= p1.oper_date + {interval_sql}",
    }
    for hop, time_condition in time_conditions.items():
        keyed_cycles = cycles.selectExpr(
            "*", *(f"r{hop}.{column}" for column in TRANSFER)
        )
        candidates = transfers.selectExpr(*TRANSFER, f"struct(*) AS p{hop}")
        cycles = join_in_blocks(
            candidates, keyed_cycles, TRANSFER, f"p{hop}", time_condition
        ).drop(*TRANSFER)
    return cycles.selectExpr(
        "p1.posting_id AS first_id",
        "p2.posting_id AS second_id",
        "p3.posting_id AS third_id",
        "p1.debet_account_rk AS account_rk",
        "p1.debet_amount AS amount_sent",
        "p3.credit_amount AS amount_returned",
    )


def _filter_mixed_groups(postings: DataFrame, code: Column, value: Column) -> DataFrame:
    """Return deduplicated postings whose hash ``code`` occurs with more than one distinct ``value``.

    Few postings qualify, and finding them shuffles only hashes. A hash collision only adds a false
    positive, which the exact comparison downstream removes.
    """
    hashed = postings.withColumn("code", code)
    groups = hashed.groupBy("code").agg((F.min(value) < F.max(value)).alias("mixed"))
    mixed_hashes = broadcast_if_small(
        materialize(groups.filter("mixed").select("code"))
    )
    candidates = hashed.join(mixed_hashes, "code", "left_semi")
    return materialize(deduplicate_postings(candidates, "oper_date", *TRANSFER))


def _find_bidirectional_transfers(postings: DataFrame) -> DataFrame:
    """Return transfers that may have a mirror posting, ignoring time."""
    side_hashes = "xxhash64(debet_account_rk, debet_amount), xxhash64(credit_account_rk, credit_amount)"
    undirected_hash = expr(f"xxhash64(least({side_hashes}), greatest({side_hashes}))")
    return _filter_mixed_groups(
        postings.filter(IS_TRANSFER), undirected_hash, col("debet_account_rk")
    )


def _find_pass_through_candidates(postings: DataFrame) -> DataFrame:
    """Return transfers that may forward another transfer's amount or have their own forwarded.

    ``feeders`` and ``followers`` are upper bounds on the number of upstream and downstream
    postings, or null if there are none.
    """
    transfers = postings.filter(IS_TRANSFER).withColumns(
        {
            side: xxhash64(f"{side}_account_rk", f"{side}_amount")
            for side in ("debet", "credit")
        }
    )
    node_degrees = materialize(
        transfers.selectExpr(
            "stack(2, credit, true, debet, false) AS (junction, incoming)"
        )
        .groupBy("junction")
        .agg(
            expr("count_if(incoming) AS feeders"),
            expr("count_if(NOT incoming) AS followers"),
        )
        .filter("feeders > 0 AND followers > 0")
    )
    for side, degree_col in (("debet", "feeders"), ("credit", "followers")):
        degrees = broadcast_if_small(
            node_degrees.selectExpr(f"junction AS {side}", degree_col)
        )
        transfers = transfers.join(degrees, side, "left")
    candidates = transfers.filter("feeders > 0 OR followers > 0")
    return deduplicate_postings(
        candidates, "oper_date", *TRANSFER, "feeders", "followers"
    )


def _number_reversal_candidates(postings: DataFrame, window: timedelta) -> DataFrame:
    """Assign ``family``, ``direction`` and ``ordinal`` to transfers mirrored within ``window``.

    With time buckets as wide as the window, only each direction's first and last timestamp in the
    adjacent buckets is needed. Each window partition has one row per bucket, so its size is bounded
    by the date range.
    """
    window_micros = window // _MICROSECOND
    side_keys = "debet_account_rk || ' ' || debet_amount, credit_account_rk || ' ' || credit_amount"
    transfers = _find_bidirectional_transfers(postings).select(
        expr(f"least({side_keys}) || ' ' || greatest({side_keys}) AS family"),
        expr("int(debet_account_rk < credit_account_rk) AS direction"),
        micros_between("TIMESTAMP_NTZ'1970-01-01'", "oper_date").alias("moment"),
        time_bucket("oper_date", window).alias("slot"),
        "posting_id",
        "credit_amount",
    )
    timestamps = [
        expr(f"if(direction = {direction}, moment, NULL)") for direction in (0, 1)
    ]
    family_window = Window.partitionBy("family").orderBy("slot")
    starts_session = expr(
        f"(least(first[0] - before[1], first[1] - before[0]) <= {window_micros}) IS NOT TRUE"
    )
    bucket_bounds = (
        transfers.groupBy("family", "slot")
        .agg(array(*map(F.min, timestamps)), array(*map(F.max, timestamps)))
        .toDF("family", "slot", "first", "last")
        .withColumn("before", lag("last").over(family_window))
        .withColumn("after", lead("first").over(family_window))
        .withColumn("part", count_if(starts_session).over(family_window))
    )
    has_mirror = f"""first[1 - direction] IS NOT NULL
        OR least(moment - before[1 - direction], after[1 - direction] - moment) <= {window_micros}"""
    candidates = join_skewed(
        transfers, bucket_bounds, ["family", "slot"], also=has_mirror
    ).selectExpr(
        "family || ' ' || part AS family",
        "direction",
        "moment",
        "posting_id",
        "credit_amount",
    )
    order_by = ["moment", "posting_id"]
    return add_running_aggregates(
        materialize(candidates), ["family", "direction"], order_by, ordinal=position()
    )


def _make_fifo_matcher(window: timedelta) -> Callable:
    """Build a ``mapInArrow`` matcher over each family's counts per timestamp and direction.

    Each direction has a FIFO queue of unmatched postings from the last ``window``, stored as
    (timestamp, ordinal offset, count). New postings consume the opposite direction's queue from
    the front, and any remainder is appended to their own queue.
    """
    window_micros = window // _MICROSECOND

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_family = None
        for batch in batches:
            runs = []
            for family, timestamp, *counts in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                if family != current_family:
                    current_family = family
                    queues = (deque(), deque())
                    offsets = [0, 0]
                for direction, count in enumerate(counts):
                    mirror_queue = queues[1 - direction]
                    while (
                        mirror_queue and mirror_queue[0][0] < timestamp - window_micros
                    ):
                        mirror_queue.popleft()
                    while count and mirror_queue and mirror_queue[0][0] < timestamp:
                        queued_at, queued_offset, queued_count = mirror_queue.popleft()
                        run_length = min(count, queued_count, _LONGEST_RUN)
                        runs.append(
                            (
                                family,
                                direction,
                                queued_offset,
                                offsets[direction],
                                run_length,
                            )
                        )
                        offsets[direction] += run_length
                        count -= run_length
                        if run_length < queued_count:
                            mirror_queue.appendleft(
                                (
                                    queued_at,
                                    queued_offset + run_length,
                                    queued_count - run_length,
                                )
                            )
                    if count:
                        queues[direction].append((timestamp, offsets[direction], count))
                        offsets[direction] += count
            if runs:
                yield pa.record_batch(dict(zip(_RUNS.names, map(list, zip(*runs)))))

    return match_partition
