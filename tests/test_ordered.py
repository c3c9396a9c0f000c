"""Test that running aggregates computed over slices match a sequential pass over each group."""

from decimal import Decimal
from itertools import groupby
from random import Random
from statistics import median_low

import pytest
from pyspark.sql.functions import col, expr, lit

from ledgerloom.functions.money import mean_to_kopecks
from ledgerloom.operators import ordered
from ledgerloom.schemas import BIGINT, MONEY, build_schema
from tests.support import assert_rows, make_dataframe

SCHEMA = build_schema(key=BIGINT, at=BIGINT, amount=MONEY)


def generate_sample_rows():
    rng = Random(5)
    amounts = [
        None,
        Decimal(1),
        Decimal("-0.00000001"),
        Decimal("123456789012.12345678"),
    ]
    timestamps = [None, *rng.sample(range(-500, 500), 400)]
    return [
        (rng.choice([1, 1, 1, None, rng.randrange(30)]), ts, rng.choice(amounts))
        for ts in timestamps
    ]


def groups(rows, keyed=True):
    def group_key(row):
        return str(row[0]) if keyed else ""

    sorted_rows = sorted(
        rows, key=lambda row: (group_key(row), row[1] is not None, row[1])
    )
    return [list(group) for _, group in groupby(sorted_rows, group_key)]


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize(
    ("slice_rows", "max_cuts"), [(1, 2**18), (7, 2**18), (2, 4), (10**9, 2**18)]
)
def test_running_aggregates_are_independent_of_slicing(
    spark, monkeypatch, keys, slice_rows, max_cuts
):
    monkeypatch.setattr(ordered, "SLICE_ROWS", slice_rows)
    monkeypatch.setattr(ordered, "MAX_CUTS", max_cuts)

    def aggregate(func, rows):
        amounts = [amount for _, _, amount in rows if amount is not None]
        return func(amounts) if amounts else None

    expected = [
        (
            *row,
            n,
            aggregate(sum, group[:n]),
            aggregate(sum, group),
            aggregate(max, group[:n]),
            aggregate(max, group[: n - 1]),
        )
        for group in groups(generate_sample_rows(), bool(keys))
        for n, row in enumerate(group, 1)
    ]
    amount = col("amount")
    result_df = ordered.add_running_aggregates(
        make_dataframe(spark, SCHEMA, generate_sample_rows()),
        keys,
        ["at"],
        place=ordered.position(),
        so_far=ordered.running_sum(amount),
        in_all=ordered.group_sum(amount),
        highest=ordered.running_max(amount),
        highest_before=ordered.preceding_max(amount),
    )
    assert_rows(result_df, expected)


def test_chains_span_slice_boundaries(spark, thin_slices):
    rows = generate_sample_rows()[1:]
    expected = []
    for group in groups(rows):
        first_ts, link_no = group[0][1], 0
        for (_, prev_ts, _), (_, ts, _) in zip(group, group[1:], strict=False):
            first_ts, link_no = (
                (first_ts, link_no + 1) if ts - prev_ts <= 9 else (ts, 0)
            )
            expected += [(ts, prev_ts, first_ts, link_no)] * bool(link_no)
    chained_df = ordered.find_chained_rows(
        make_dataframe(spark, SCHEMA, rows),
        ["key"],
        ["at"],
        expr("at - before.at <= 9"),
    )
    assert_rows(chained_df.select("at", "before.at", "first.at", "link_no"), expected)


def test_medians_are_exact(spark, thin_slices):
    rng = Random(3)
    rows = [
        (key, n, rng.randrange(40)) for key in range(1, 13) for n in range(key * key)
    ]
    expected = [
        (g[0][0], median_low(row[2] for row in g), len(g)) for g in groups(rows)
    ]
    assert_rows(
        ordered.compute_exact_medians(
            make_dataframe(spark, SCHEMA, rows), "key", "amount", "at"
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("total", "mean"),
    [
        ("0.155", "0.01"),
        ("-0.155", "-0.01"),
        ("0.1549999999999999", "0"),
        ("-0.1549999999999999", "0"),
    ],
)
def test_means_are_rounded_only_once(spark, total, mean):
    total_col = lit(Decimal(total)).cast("decimal(38,16)")
    assert spark.range(1).select(mean_to_kopecks(total_col, 31)).first()[0] == Decimal(
        mean
    )
