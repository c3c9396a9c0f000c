"""Test statements and controls on the synthetic sample ledger against hand-calculated values."""

from random import Random

from ledgerloom.operators import balances, controls, matching
from ledgerloom.plans.audit import transfer_log_in_order
from ledgerloom.schemas import POSTINGS
from tests.hand_ledger import SAMPLE_TABLES, make_sample_ledger
from tests.support import assert_rows, day, make_dataframe, write_tables

NEW_YEAR = day("2018-01-01")


def with_postings(spark, *extra_rows):
    return make_sample_ledger(
        spark, ft_posting_f=[*SAMPLE_TABLES["ft_posting_f"] * 2, *extra_rows]
    )


def test_statement_running_balance_starts_from_opening_balance_on_normal_side(spark):
    ledger = with_postings(
        spark, (4, "2018-01-11", 2, 2, 1, 4), (5, "2017-12-31", 1, 2, 9, 9)
    )
    statements = balances.build_account_statements(ledger, NEW_YEAR)
    assert_rows(
        statements.select(
            "account_rk", "line_no", "posting_id", "side", "balance_after"
        ),
        [
            (1, 1, 1, "debit", 1100),
            (1, 2, 2, "credit", 920),
            (2, 1, 1, "credit", 12),
            (2, 2, 2, "debit", 9),
            (2, 3, 4, "credit", 10),
            (2, 4, 4, "debit", 6),
            (3, 1, 3, "credit", 65),
        ],
    )


def test_credits_settle_opening_balance_then_debits_in_fifo_order(spark):
    debits = (4, "2018-01-12", 9, 1, 0, 50), (5, "2018-01-21", 9, 1, 0, 7)
    ledger = with_postings(spark, *debits, (6, "2018-01-02", 1, 9, 950, 0))
    # Credits of 180 and 950 settle the 1,000 opening balance, the 100 debit and 30 of the next.
    open_items = balances.find_unsettled_debits(ledger, NEW_YEAR, day("2018-01-31"))
    assert_rows(open_items, [(4, 1, 50, 20, 19), (5, 1, 7, 7, 10)])


def test_reports_only_snapshots_that_do_not_reconcile_with_postings(spark):
    snapshots = [("2018-01-09", 1, 1100), ("2018-01-31", 1, 925), ("2018-01-31", 2, 9)]
    ledger = make_sample_ledger(
        spark, ft_balance_f=SAMPLE_TABLES["ft_balance_f"] + snapshots
    )
    expected = [(1, "2018-01-31", "2018-01-09", 1, 920, 925, 5)]
    assert_rows(balances.find_unreconciled_snapshots(ledger), expected)


def test_rate_increase_causes_revaluation_loss_on_opening_short_position(spark):
    positions = balances.compute_currency_positions(make_sample_ledger(spark), NEW_YEAR)
    assert_rows(
        positions.filter("currency_rk = 2 AND day(on_date) BETWEEN 9 AND 11"),
        [
            ("2018-01-09", 2, -12, 50, -600, 0),
            ("2018-01-10", 2, -9, 60, -540, -120),
            ("2018-01-11", 2, -9, 60, -540, 0),
        ],
    )


def test_dropped_legs_report_first_matching_reason(spark):
    rows = (
        (4, None, 1, None),
        (5, "2017-12-05", 1, None, 1, 1),
        (6, "2018-01-11", 1, 2, None, 1),
    )
    assert_rows(
        controls.find_dropped_legs(with_postings(spark, *rows)).select(
            "posting_id", "side", "reason"
        ),
        [
            (1, "debit", "debit_not_converted"),
            (3, "credit", "old_version"),
            (3, "debit", "unknown_account"),
            (4, "credit", "no_date"),
            (4, "debit", "no_date"),
            (5, "credit", "no_valid_version"),
            (5, "debit", "no_account"),
            (6, "credit", "no_amount"),
        ],
    )


def test_circular_transfers_must_match_amounts_and_close_within_three_days(spark):
    rows = [
        (1, "2018-01-01 10:00", 2, 1, 100, 2),
        (2, "2018-01-02 10:00", 3, 2, 100, 100),
        (3, "2018-01-04 10:00", 1, 3, 3, 100),
        (4, "2018-01-04 10:00:01", 1, 3, 3, 100),
        (5, "2018-01-02 10:00", 1, 3, 3, 100),
        (6, "2018-01-03 10:00", 1, 3, 3, 99),
        (7, "2018-01-03 10:00", 4, 3, 3, 100),
    ]
    cycles = matching.find_circular_transfers(make_dataframe(spark, POSTINGS, rows * 2))
    assert_rows(cycles, [(1, 2, 3, 1, 2, 3)])


def test_transfer_log_is_ordered_by_id(spark, tmp_path):
    rows = [(n, f"2018-01-{28 - n % 28:02}", f"entry {n}") for n in range(200)]
    data_dir = write_tables(
        tmp_path, {"import_export_logs": Random(1).sample(rows, len(rows))}
    )
    actual = transfer_log_in_order(spark, data_dir).collect()
    assert [row.message for row in actual] == [message for _, _, message in rows]
