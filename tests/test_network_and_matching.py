"""Compare iterative and order-dependent operators with brute-force Python implementations."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from random import Random

import pytest

from ledgerloom import Ledger
from ledgerloom.operators import grouping, matching, network
from ledgerloom.schemas import POSTINGS
from ledgerloom.session import setting
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_rows,
    collect_multiset,
    day,
    collect_distinct_rows,
    make_dataframe,
)

START = datetime(2018, 1, 16)


def transfer(posting_id, debit, credit, hours=0, amount=1):
    return posting_id, START + timedelta(hours=hours), credit, debit, amount, amount


def generate_sparse_network(seed):
    """Generate random transfers among many accounts, with nulls, duplicates and self-postings."""
    rng = Random(seed)
    accounts = [None, *range(-5, 70)]
    rows = [
        transfer(
            n, rng.choice(accounts), rng.choice(accounts), rng.randrange(-9, 200), n % 3
        )
        for n in range(260)
    ]
    return [*rows, *rows[:20], (999, None, 1, 2)]


def get_edges(postings):
    pairs = (
        (row.debet_account_rk, row.credit_account_rk)
        for row in collect_distinct_rows(postings)
    )
    return [pair for pair in pairs if None not in pair and pair[0] != pair[1]]


def reference_pairs(postings):
    unmatched, pairs = defaultdict(list), []
    valid_rows = (
        row
        for row in collect_distinct_rows(postings)
        if None not in row[:6] and row[2] != row[3]
    )
    for row in sorted(valid_rows, key=lambda row: (row.oper_date, row.posting_id)):
        legs = (row.debet_account_rk, row.debet_amount), (
            row.credit_account_rk,
            row.credit_amount,
        )
        for original in unmatched[legs[::-1]]:
            delay = row.oper_date - original.oper_date
            if timedelta(0) < delay <= timedelta(days=7):
                unmatched[legs[::-1]].remove(original)
                delay_micros = delay // timedelta(microseconds=1)
                pairs.append(
                    (
                        original.posting_id,
                        row.posting_id,
                        original.credit_amount,
                        delay_micros,
                    )
                )
                break
        else:
            unmatched[legs].append(row)
    return pairs


def generate_sparse_groups(seed):
    """Generate many small match groups with gaps both shorter and longer than seven days."""
    rng = Random(seed)
    return [
        transfer(
            n, *rng.sample((1, 2), 2), hours=24 * rng.randrange(60), amount=n % 150
        )
        for n in range(1400)
    ]


def generate_dense_groups(seed):
    """Generate three match groups with frequent ties, long queues and exact seven-day gaps."""
    rng = Random(seed)
    rows = []
    for posting_id in rng.sample(range(9999), 1500):
        step = rng.randrange(120)
        is_forward = rng.random() < (0.85 if step % 30 < 15 else 0.2)
        account_pair = (1, 2) if is_forward else (2, 1)
        rows.append(
            transfer(
                posting_id,
                *account_pair,
                hours=42 * step,
                amount=rng.choice([1, 1, 1, 2, 3])
            )
        )
    return rows


@pytest.mark.parametrize(
    "rows",
    [
        generate_edge_case_tables(2)["ft_posting_f"],
        generate_dense_groups(1),
        generate_sparse_groups(1),
        [],
    ],
    ids=len,
)
def test_reversals_are_matched_in_fifo_order(spark, thin_slices, monkeypatch, rows):
    monkeypatch.setattr(matching, "_LONGEST_RUN", 2)
    postings = make_dataframe(spark, POSTINGS, rows)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        assert_rows(matching.match_reversals(postings), reference_pairs(postings))


@pytest.mark.parametrize(
    "rows",
    [generate_edge_case_tables(2)["ft_posting_f"], generate_dense_groups(2)[:300]],
    ids=len,
)
def test_reversed_posting_ids_match_mirror_pair_originals(spark, rows):
    transfers = (
        make_dataframe(spark, POSTINGS, rows).filter(matching.IS_TRANSFER).distinct()
    )
    originals = (
        matching.mirror_pairs(transfers, transfers).select("original_id").distinct()
    )
    assert collect_multiset(
        matching.find_reversed_posting_ids(make_dataframe(spark, POSTINGS, rows))
    ) == collect_multiset(originals)


def test_large_group_of_in_window_reversals_skips_sequential_pass(spark, monkeypatch):
    monkeypatch.delattr(matching, "_paired_in_order")
    in_window_rows = [
        transfer(n, 1 + n % 2, 2 - n % 2, hours=n + 50 * (n % 2)) for n in range(1000)
    ]
    # Add much earlier postings: one that is never reversed, then two that compete for one reversal.
    early_rows = [(1, 2, -2000), (1, 2, -1000), (1, 2, -999), (2, 1, -998)]
    rows = in_window_rows + [
        transfer(n, *row) for n, row in enumerate(early_rows, 5000)
    ]
    postings = make_dataframe(spark, POSTINGS, rows)
    assert_rows(matching.match_reversals(postings), reference_pairs(postings))


def test_reversals_match_reference_on_small_dataset(spark, small_dir):
    postings = Ledger.from_parquet(spark, small_dir).postings
    assert_rows(matching.match_reversals(postings), reference_pairs(postings))


def test_two_way_groups_match_connected_components(spark):
    chain = [(n, n + 1) for n in range(1000, 1300)]
    star = [(2000, n) for n in range(1950, 2000)]
    random_pairs = Random(4).sample([(a, b) for a in range(60) for b in range(a)], 30)
    two_way_edges = [
        pair for a, b in chain + star + random_pairs for pair in ((a, b), (b, a))
    ]
    rows = [
        transfer(n, *pair)
        for n, pair in enumerate([*two_way_edges, (1300, 2000)], 1000)
    ]
    postings = make_dataframe(spark, POSTINGS, rows + generate_sparse_network(1))

    edges, groups = set(get_edges(postings)), {}
    for a, b in edges & {(b, a) for a, b in edges}:
        merged = groups.get(a, {a}) | groups.get(b, {b})
        groups.update(dict.fromkeys(merged, merged))
    expected = [(account, min(group), len(group)) for account, group in groups.items()]
    assert_rows(grouping.two_way_groups(postings), expected)


@pytest.mark.parametrize(
    "rows",
    [generate_sparse_network(2), [transfer(1, 1, 2), transfer(2, 2, 3)]],
    ids=len,
)
def test_flow_rank_matches_reference_pagerank(spark, rows):
    postings = make_dataframe(spark, POSTINGS, rows)
    edges = get_edges(postings)
    accounts = {a for edge in edges for a in edge}
    out_degree = Counter(debit for debit, _ in edges)
    scores = dict.fromkeys(accounts, 1 / len(accounts))
    for _ in range(20):
        dangling_mass = sum(
            score for account, score in scores.items() if not out_degree[account]
        )
        inflows = dict.fromkeys(accounts, dangling_mass / len(accounts))
        for debit, credit in edges:
            inflows[credit] += scores[debit] / out_degree[debit]
        scores = {
            account: 0.15 / len(accounts) + 0.85 * inflow
            for account, inflow in inflows.items()
        }
    assert dict(network.flow_rank(postings).collect()) == pytest.approx(
        scores, rel=1e-12
    )


def test_trace_funds_matches_breadth_first_search(spark):
    long_path = [transfer(2000 + n, 100 + n, 101 + n, hours=24 + n) for n in range(12)]
    late_short_path = [
        transfer(3000, None, 100, amount=50),
        transfer(3001, 100, 112, hours=90),
    ]
    downstream = [
        transfer(3002, 112, 113, hours=50),
        transfer(3003, 113, 114, hours=50),
    ]
    postings = make_dataframe(
        spark,
        POSTINGS,
        generate_sparse_network(3) + long_path + late_short_path + downstream,
    )

    valid_rows = [
        r
        for r in collect_distinct_rows(postings)
        if r.oper_date and r.credit_account_rk is not None
    ]
    start_day_rows = [row for row in valid_rows if row.oper_date.date() == START.date()]
    frontier = sorted(
        start_day_rows, key=lambda row: (-row.credit_amount, row.posting_id)
    )[:10]
    hop_counts = {}
    while frontier:
        hop_counts |= dict.fromkeys(frontier, max(hop_counts.values(), default=0) + 1)
        frontier = {
            row
            for row in valid_rows
            for prev in frontier
            if row.debet_account_rk == prev.credit_account_rk
            and row.oper_date > prev.oper_date
        } - hop_counts.keys()
    arrivals = defaultdict(list)
    for row, hops in hop_counts.items():
        arrivals[row.credit_account_rk].append((row.oper_date, hops))
    expected = [
        (account, *map(min, zip(*visits, strict=True)))
        for account, visits in arrivals.items()
    ]

    assert (112, START + timedelta(hours=35), 2) in expected and 114 not in arrivals
    assert_rows(network.trace_funds(postings, START.date()), expected)


def modularity(edges, labels):
    internal_edge_count = sum(labels[a] == labels[b] for a, b in edges)
    degree_sums = Counter(labels[account] for edge in edges for account in edge)
    return internal_edge_count / len(edges) - sum(
        (n / (2 * len(edges))) ** 2 for n in degree_sums.values()
    )


def test_communities_have_valid_labels_and_high_modularity_on_small_dataset(
    spark, small_dir
):
    postings = Ledger.from_parquet(spark, small_dir).postings
    labels = dict(grouping.communities(postings).collect())
    edges = get_edges(postings)
    assert labels.keys() == {account for edge in edges for account in edge}
    assert all(
        label <= account and labels[label] == label for account, label in labels.items()
    )
    assert modularity(edges, labels) >= 0.75


def test_planted_communities_are_detected_regardless_of_partitioning(spark):
    rng = Random(6)
    pairs = [(a, rng.randrange(a % 8, 160, 8)) for a in range(160) for _ in range(7)]
    pairs += [(a, rng.randrange(160)) for a in range(160) for _ in range(2)]
    postings = make_dataframe(
        spark, POSTINGS, [transfer(n, *pair) for n, pair in enumerate(pairs)]
    )
    edges = get_edges(postings)
    communities_df = grouping.communities(postings)
    planted_modularity = modularity(edges, {a: a % 8 for a in range(160)})
    assert (
        modularity(edges, dict(communities_df.collect()))
        >= 0.95 * planted_modularity
        > 0.6
    )
    assert collect_multiset(
        grouping.communities(postings.repartition(3))
    ) == collect_multiset(communities_df)


def test_empty_network_returns_no_rows(spark):
    postings = make_dataframe(spark, POSTINGS, [transfer(1, 5, 5, hours=-1), (2,)])
    for operator in (grouping.two_way_groups, grouping.communities, network.flow_rank):
        assert operator(postings).count() == 0
    assert network.trace_funds(postings, day("2018-01-16")).count() == 0
