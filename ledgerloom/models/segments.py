"""Segment accounts by posting behaviour, using k-means on log-transformed counts.

Each iteration is one Spark aggregation over all distinct profiles, covering several independently
initialized runs at once, and only the centres are collected. Randomness is hash-based and sums use
integers, so the segments do not depend on partitioning.
"""

import json
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    expr,
    from_json,
    greatest,
    least,
    lit,
    min_by,
    posexplode,
)

from ledgerloom.functions.days import to_calendar_date
from ledgerloom.operators.joins import repartition_by_size
from ledgerloom.operators.postings import ACCOUNT_PAIR, deduplicate_postings, legs
from ledgerloom.scratch import Scratch, materialize

COUNT_COLUMNS = ("credit_legs", "debit_legs", "active_days", "counter_accounts")

_FEATURE_EXPRS = tuple(f"log1p({name})" for name in COUNT_COLUMNS)
_NUM_INITS = 8

# A run has converged once an iteration reduces its squared error by less than this fraction.
_CONVERGENCE_TOLERANCE = 0.005

# Fixed-point unit: coordinates are summed as integers, so summation order does not matter.
_UNIT = 1e-6

Centres = list[list[float]]


def build_account_profiles(postings: DataFrame) -> DataFrame:
    """Count each account's credit legs, debit legs, active days and distinct counterparties."""
    partial_counts = _aggregate_activity(postings).unionByName(
        _get_distinct_counterparties(postings), allowMissingColumns=True
    )
    totals = (expr(f"coalesce(sum({name}), 0) AS {name}") for name in COUNT_COLUMNS)
    return partial_counts.groupBy("account_rk").agg(*totals)


def segment_accounts(
    postings: DataFrame, num_segments: int = 6, seed: int = 0
) -> DataFrame:
    """Return account profiles with a ``segment``; higher numbers mean more active accounts."""
    feature_vector = array(*map(expr, _FEATURE_EXPRS)).alias("point")
    profiles = materialize(build_account_profiles(postings))
    with Scratch(postings.sparkSession) as scratch:
        points, num_points = scratch.save_counted(
            profiles.groupBy(feature_vector).count()
        )
        if not num_points:
            return profiles.withColumn("segment", lit(0))
        centres = _fit_kmeans(
            points, _init_kmeans_plus_plus(points, min(num_segments, num_points), seed)
        )
    assigned = _assign_nearest_centre(
        profiles.select("*", feature_vector), [sorted(centres, key=sum)]
    )
    return assigned.select(*profiles.columns, "segment")


def _aggregate_activity(postings: DataFrame) -> DataFrame:
    """Count legs and active days per account and 64-day bucket, using a bitmap of the days."""
    dated = postings.select(
        "posting_id", to_calendar_date("oper_date").alias("on_date"), *ACCOUNT_PAIR
    )
    return (
        legs(
            deduplicate_postings(
                repartition_by_size(dated, "posting_id"), "on_date", *ACCOUNT_PAIR
            )
        )
        .filter("account_rk IS NOT NULL")
        .groupBy("account_rk", expr("shiftright(unix_date(on_date), 6) AS stretch"))
        .agg(
            expr("count_if(side = 'credit') AS credit_legs"),
            expr("count_if(side = 'debit') AS debit_legs"),
            expr(
                "bit_count(bit_or(shiftleft(1L, unix_date(on_date) & 63))) AS active_days"
            ),
        )
    )


def _get_distinct_counterparties(postings: DataFrame) -> DataFrame:
    """Return one row per account and distinct counterparty, which may be the account itself."""
    sorted_pair = least(*ACCOUNT_PAIR).alias("one"), greatest(*ACCOUNT_PAIR).alias(
        "other"
    )
    pairs = postings.dropna(subset=ACCOUNT_PAIR).select(*sorted_pair).distinct()
    explode_pair_sql = (
        "explode(if(one = other, array(one), array(one, other))) AS account_rk"
    )
    return pairs.selectExpr(explode_pair_sql, "1 AS counter_accounts")


def _assign_nearest_centre(points: DataFrame, run_centres: list[Centres]) -> DataFrame:
    """Return each point's nearest ``segment`` and squared ``error`` for every run (``start``)."""
    squared_distance_sql = " + ".join(
        f"pow(point[{axis}] - centre[{axis}], 2)" for axis in range(len(_FEATURE_EXPRS))
    )
    candidates_sql = f"transform(centres, (centre, n) -> struct({squared_distance_sql} AS error, n AS segment))"
    centres_array = from_json(
        lit(json.dumps(run_centres)), "array<array<array<double>>>"
    )
    return points.select(
        "*", posexplode(centres_array).alias("start", "centres")
    ).selectExpr(
        *points.columns, "start", f"inline(array(array_min({candidates_sql})))"
    )


def _init_kmeans_plus_plus(
    points: DataFrame, num_segments: int, seed: int
) -> list[Centres]:
    """Initialize centres with k-means++, sampling points in proportion to their squared error."""
    run_centres: list[Centres] = [[] for _ in range(_NUM_INITS)]
    for centre_index in range(num_segments):
        uniform_sql = f"(pmod(xxhash64({seed}, {centre_index}, start, point), {2**53}) + 1) / {2**53}"
        sampling_key = expr(
            f"try_divide(-ln({uniform_sql}), count * coalesce(error, 1))"
        )
        sampled = (
            _assign_nearest_centre(points, run_centres)
            .groupBy("start")
            .agg(min_by("point", sampling_key))
        )
        for run, centre in sampled.dropna().collect():
            run_centres[run].append(centre)
    return run_centres


def _fit_kmeans(points: DataFrame, run_centres: list[Centres]) -> Centres:
    """Iterate Lloyd's algorithm until all runs converge, and return the lowest-error centres."""
    terms = ["error", *(f"point[{axis}]" for axis in range(len(_FEATURE_EXPRS)))]
    sums = [
        F.sum("count"),
        *(expr(f"sum(count * bigint({term} / {_UNIT}))") for term in terms),
    ]
    errors = [math.inf] * len(run_centres)
    while True:
        totals = (
            _assign_nearest_centre(points, run_centres)
            .groupBy("start", "segment")
            .agg(*sums)
            .collect()
        )
        prev_errors, errors, run_centres = (
            errors,
            [0] * len(run_centres),
            [[] for _ in run_centres],
        )
        for run, _, num_accounts, error, *coordinate_sums in sorted(totals):
            errors[run] += error
            run_centres[run].append(
                [total * _UNIT / num_accounts for total in coordinate_sums]
            )
        if all(
            curr >= (1 - _CONVERGENCE_TOLERANCE) * prev
            for prev, curr in zip(prev_errors, errors, strict=True)
        ):
            return run_centres[errors.index(min(errors))]
