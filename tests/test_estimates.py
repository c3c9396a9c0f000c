"""Test sketches against exact counts and models against a holdout month."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from ledgerloom import Ledger
from ledgerloom.functions.days import days_between, days_of_month
from ledgerloom.models.anomalies import rank_anomalies
from ledgerloom.models.forecast import forecast_activity
from ledgerloom.models.reversal_risk import ReversalModel
from ledgerloom.models.segments import segment_accounts
from ledgerloom.models.suggestions import suggest_credit_accounts
from ledgerloom.operators import sketches
from ledgerloom.plans import estimates
from ledgerloom.plans.catalogue import discover_plans
from ledgerloom.plans.shared_sql import DISTINCT_POSTINGS, account_attribute_sql, legs
from ledgerloom.plans.streams_sql import STREAM_REVERSAL_PAIRS
from ledgerloom.schemas import POSTINGS
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_rows,
    collect_multiset,
    day,
    collect_distinct_rows,
    connect_duckdb,
    make_dataframe,
    write_tables,
)

FEBRUARY = day("2018-02-01")
BEFORE_FEBRUARY = "oper_date < TIMESTAMP_NTZ'2018-02-01'"


@pytest.fixture(scope="module")
def ledger(spark, small_dir):
    return Ledger.from_parquet(spark, small_dir)


@pytest.fixture(scope="module", params=["delivered", "odd"])
def postings(request, spark, ledger):
    if request.param == "delivered":
        return ledger.postings.repartition(5)
    null_account_posting = (
        9001,
        "2018-03-20",
        None,
        None,
        "987654321012345.12345678",
        -1,
    )
    return make_dataframe(
        spark,
        POSTINGS,
        [*generate_edge_case_tables(3)["ft_posting_f"], null_account_posting],
    )


def test_quantiles_are_observed_amounts_within_rank_tolerance(postings):
    amounts = defaultdict(list)
    for row in postings.filter("oper_date IS NOT NULL").collect():
        amounts[row.oper_date.date(), "credit"].append(row.credit_amount or 0)
        amounts[row.oper_date.date(), "debit"].append(row.debet_amount or 0)
    estimated = sketches.estimate_amount_quantiles(postings).collect()
    assert len(estimated) == len(amounts)
    for on_date, side, count, *quantiles in estimated:
        sorted_amounts = sorted(amounts[on_date, side])
        assert count == len(sorted_amounts) and quantiles == sorted(quantiles)
        for probability, value in zip(
            sketches.QUANTILES.values(), quantiles, strict=True
        ):
            ranks = range(
                bisect_left(sorted_amounts, value) + 1,
                bisect_right(sorted_amounts, value) + 1,
            )
            assert any(
                abs(rank - probability * count) <= 0.002 * count + 1 for rank in ranks
            )


def test_active_account_estimates_are_within_five_percent(postings):
    accounts_by_date = defaultdict(set)
    for row in postings.filter("oper_date IS NOT NULL").collect():
        accounts_by_date[row.oper_date.date()] |= {
            row.credit_account_rk,
            row.debet_account_rk,
        } - {None}
    estimated = sketches.active_accounts(postings).collect()
    assert sorted(row.on_date for row in estimated) == sorted(accounts_by_date)
    for end_date, *counts in estimated:
        for start_date, count in zip(
            (end_date, end_date - timedelta(6), end_date.replace(day=1)),
            counts,
            strict=True,
        ):
            exact_count = len(
                set().union(
                    *(
                        accounts_by_date.get(d, ())
                        for d in days_between(start_date, end_date)
                    )
                )
            )
            assert abs(count - exact_count) <= 0.05 * exact_count


def test_finds_heavy_hitters_when_accounts_exceed_sketch_capacity(spark, postings):
    long_tail_df = spark.range(10**6, 10**6 + 60_000, numPartitions=3).selectExpr(
        "id AS credit_account_rk", "if(id % 7 = 0, id % 50, -id) AS debet_account_rk"
    )
    pairs_df = postings.select(long_tail_df.columns).union(long_tail_df)
    exact_counts = Counter(
        account for row in pairs_df.collect() for account in row if account is not None
    )
    total = exact_counts.total()
    heavy_hitters = sketches.find_heavy_hitter_accounts(pairs_df).collect()
    assert {row.account_rk for row in heavy_hitters} >= {
        account for account, count in exact_counts.items() if count >= total / 1000
    }
    for account, estimate, total_legs in heavy_hitters:
        assert total_legs == total and exact_counts[account] >= total / 2000
        assert abs(estimate - exact_counts[account]) <= total / 2000


def test_forecast_beats_mean_baseline_without_data_leakage(ledger, small_dir):
    train_dates = days_between(day("2017-12-01"), day("2018-01-31"))
    forecast_dates = days_of_month(FEBRUARY)
    account_number_sql = account_attribute_sql(
        "account_number", "credit_account_rk", "oper_date::DATE"
    )
    credit_legs = connect_duckdb(small_dir).sql(
        f"SELECT left({account_number_sql}, 5), oper_date::DATE FROM {DISTINCT_POSTINGS}"
    )
    actual = Counter(row for row in credit_legs.fetchall() if None not in row)
    train_counts = Counter(
        code for code, on_date in actual.elements() if on_date < FEBRUARY
    )

    forecast = collect_multiset(forecast_activity(ledger, train_dates, forecast_dates))
    assert sorted(row[:2] for row in forecast) == sorted(
        (c, d) for c in train_counts for d in forecast_dates
    )
    forecast_sse = sum(
        (actual[code, on_date] - value) ** 2 for code, on_date, value in forecast
    )
    baseline_sse = sum(
        (actual[code, on_date] - train_counts[code] / 62) ** 2
        for code, on_date, _ in forecast
    )
    assert forecast_sse <= 0.3 * baseline_sse
    train_ledger = ledger.with_postings(ledger.postings.filter(BEFORE_FEBRUARY))
    assert (
        collect_multiset(forecast_activity(train_ledger, train_dates, forecast_dates))
        == forecast
    )


def test_suggestions_meet_holdout_hit_rate_without_data_leakage(ledger):
    suggestions = collect_multiset(suggest_credit_accounts(ledger.postings, FEBRUARY))
    suggestions_by_debit = defaultdict(set)
    for debit, _, credit in suggestions:
        suggestions_by_debit[debit].add(credit)
    assert {len(credits) for credits in suggestions_by_debit.values()} == {3}
    holdout_df = ledger.postings.filter(
        f"NOT {BEFORE_FEBRUARY} AND credit_account_rk IS NOT NULL"
    )
    eval_rows = [
        row
        for row in collect_distinct_rows(holdout_df)
        if row.debet_account_rk in suggestions_by_debit
    ]
    hits = sum(
        row.credit_account_rk in suggestions_by_debit[row.debet_account_rk]
        for row in eval_rows
    )
    assert hits >= 0.6 * len(eval_rows) > 600
    train_df = ledger.postings.filter(BEFORE_FEBRUARY)
    assert collect_multiset(suggest_credit_accounts(train_df, FEBRUARY)) == suggestions


def test_suggestions_with_only_two_credited_accounts(spark):
    rows = [
        (1, "2018-01-05", 7, 1),
        (2, "2018-01-05", 8, 2),
        (3, None, 9, 1),
        (4, "2018-01-05", 9, None),
    ]
    suggestions_df = suggest_credit_accounts(
        make_dataframe(spark, POSTINGS, rows), FEBRUARY
    )
    assert_rows(suggestions_df, [(1, 1, 7), (1, 2, 8), (2, 1, 8), (2, 2, 7)])


def test_reversal_risk_meets_holdout_auc_without_data_leakage(spark, ledger, small_dir):
    risks = dict(estimates.reversal_risk_model(spark, small_dir).collect())
    reversed_ids = {
        original_id
        for original_id, _, _ in connect_duckdb(small_dir)
        .sql(STREAM_REVERSAL_PAIRS)
        .fetchall()
    }
    unreversed_risks = sorted(
        risk for posting_id, risk in risks.items() if posting_id not in reversed_ids
    )
    ranks = [
        bisect_left(unreversed_risks, risks[posting_id])
        + bisect_right(unreversed_risks, risks[posting_id])
        for posting_id in reversed_ids & risks.keys()
    ]
    assert (
        len(ranks) >= 50
        and sum(ranks) / (2 * len(ranks) * len(unreversed_risks)) >= 0.7
    )
    assert all(0 <= risk <= 1 for risk in risks.values())
    train_df = ledger.postings.filter(BEFORE_FEBRUARY).repartition(3)
    assert ReversalModel.train(train_df, FEBRUARY) == ReversalModel.train(
        ledger.postings, FEBRUARY
    )


def test_segments_have_low_variance_and_are_deterministic(ledger, small_dir):
    segment_rows = collect_multiset(segment_accounts(ledger.postings))
    profiles = connect_duckdb(small_dir).sql(f"""
        SELECT account_rk, count(*) FILTER (side = 'credit'), count(*) FILTER (side = 'debit'),
               count(DISTINCT on_date), count(DISTINCT other_account_rk)
        FROM {legs(DISTINCT_POSTINGS)} WHERE account_rk IS NOT NULL GROUP BY account_rk
    """)
    assert sorted(row[:5] for row in segment_rows) == sorted(profiles.fetchall())

    matrix = np.array(list(segment_rows))
    features = np.log1p(matrix[:, 1:5])
    segments = matrix[:, 5]
    assert set(segments) == set(range(6))
    within_cluster_sse = sum(
        features[segments == n].var(axis=0).sum() * (segments == n).sum()
        for n in range(6)
    )
    assert within_cluster_sse <= 0.3 * features.var(axis=0).sum() * len(features)
    assert (
        collect_multiset(segment_accounts(ledger.postings.repartition(7)))
        == segment_rows
    )


def test_injected_anomalies_rank_high_with_expected_reason(spark, ledger):
    pair_counts_df = (
        ledger.postings.dropna()
        .groupBy("credit_account_rk", "debet_account_rk")
        .count()
    )
    credit, debit, _ = pair_counts_df.orderBy("count", ascending=False).first()
    noon = "2018-01-16 12:00"
    night = "2018-01-16 02:00"
    # Synthetic postings, each anomalous in exactly one feature.
    anomalies_by_reason = {
        "amount": (-1, noon, credit, debit, 10**12, 10**12, noon),
        "time": (-2, night, credit, debit, 2000, 2000, night),
        "lateness": (-3, noon, credit, debit, 2000, 2000, "2016-01-01"),
        "pair": (-4, noon, -77, debit, 2000, 2000, noon),
    }
    anomalies_df = make_dataframe(
        spark,
        POSTINGS,
        [
            *anomalies_by_reason.values(),
            (-5, night, -78, debit, 1, -(10**9), "2030-01-01"),
        ],
    )
    ranked = rank_anomalies(
        ledger.with_postings(ledger.postings.union(anomalies_df))
    ).collect()
    rows_by_id = {row.posting_id: row for row in ranked}

    assert sorted(row.anomaly_rank for row in ranked) == list(
        range(1, len(rows_by_id) + 1)
    )
    assert rows_by_id[-5].anomaly_rank == 1
    for reason, (posting_id, *_) in anomalies_by_reason.items():
        assert rows_by_id[posting_id].reason == reason
        assert rows_by_id[posting_id].anomaly_rank <= len(ranked) / 5


@pytest.mark.parametrize(
    "tables", [generate_edge_case_tables(4), {}], ids=["odd", "empty"]
)
def test_estimates_are_finite_and_non_null_on_edge_case_tables(spark, tmp_path, tables):
    data_dir = write_tables(tmp_path, tables)
    for plan in discover_plans().values():
        if plan.__module__ == estimates.__name__:
            rows = plan(spark, data_dir).collect()
            assert bool(rows) == bool(tables), plan.__name__
            for value in (value for row in rows for value in row):
                assert (
                    math.isfinite(value)
                    if isinstance(value, float)
                    else value is not None
                )
