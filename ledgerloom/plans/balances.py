"""Account-level balances, statements and positions, and turnover by ledger account."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.days import days_between
from ledgerloom.jobs.loads import load_daily_balances
from ledgerloom.operators import balances, ledger_views
from ledgerloom.operators.turnover import compute_account_turnover
from ledgerloom.operators.valuation import build_rate_calendar
from ledgerloom.plans.defaults import (
    QUARTER_END,
    QUARTER_START,
    REPORT_DATE,
    create_scratch_environment,
)
from ledgerloom.rules import CORRECTED
from ledgerloom.sources.ledger import Ledger


def account_daily_balances(
    spark: SparkSession, data_dir: str, month: date = REPORT_DATE
) -> DataFrame:
    """Store and return every account's balance for each day of a month."""
    warehouse, ledger = create_scratch_environment(spark, data_dir)
    load_daily_balances(warehouse, ledger, month)
    return warehouse.daily_balances.read()


def account_statement(
    spark: SparkSession, data_dir: str, first: date = QUARTER_START
) -> DataFrame:
    """Return each account's posting legs in chronological order, with a running balance."""
    return balances.build_account_statements(
        Ledger.from_parquet(spark, data_dir), first
    )


def average_daily_balances(
    spark: SparkSession, data_dir: str, month: date = REPORT_DATE
) -> DataFrame:
    """Compute each account's average, minimum and maximum end-of-day balance for a month."""
    return balances.compute_average_balances(
        Ledger.from_parquet(spark, data_dir), month
    )


def balance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots that do not reconcile with the previous snapshot plus intervening postings."""
    return balances.find_unreconciled_snapshots(Ledger.from_parquet(spark, data_dir))


def negative_balance_spells(
    spark: SparkSession, data_dir: str, month: date = REPORT_DATE
) -> DataFrame:
    """Find periods of consecutive days on which an account had a negative closing balance."""
    return balances.find_negative_balance_periods(
        Ledger.from_parquet(spark, data_dir), month
    )


def open_debit_ageing(
    spark: SparkSession,
    data_dir: str,
    first: date = QUARTER_START,
    as_of: date = QUARTER_END,
) -> DataFrame:
    """Return unsettled debits on asset accounts, with their age in days."""
    return balances.find_unsettled_debits(
        Ledger.from_parquet(spark, data_dir), first, as_of
    )


def dormant_accounts(
    spark: SparkSession, data_dir: str, as_of: date = QUARTER_END
) -> DataFrame:
    """Find open accounts with no postings in the 30 days ending on ``as_of``."""
    return balances.find_dormant_accounts(Ledger.from_parquet(spark, data_dir), as_of)


def exchange_rate_calendar(
    spark: SparkSession,
    data_dir: str,
    first: date = QUARTER_START,
    last: date = QUARTER_END,
) -> DataFrame:
    """Build a calendar with exactly one exchange rate per currency and day."""
    return build_rate_calendar(Ledger.from_parquet(spark, data_dir), first, last)


def currency_position_revaluation(
    spark: SparkSession, data_dir: str, month: date = REPORT_DATE
) -> DataFrame:
    """Compute the daily net position and revaluation gain or loss for each currency."""
    return balances.compute_currency_positions(
        Ledger.from_parquet(spark, data_dir), month
    )


def ledger_correspondence_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate posting amounts by month, debit ledger account and credit ledger account."""
    return ledger_views.build_correspondence_matrix(
        Ledger.from_parquet(spark, data_dir)
    )


def ledger_daily_turnover(
    spark: SparkSession,
    data_dir: str,
    first: date = QUARTER_START,
    last: date = QUARTER_END,
) -> DataFrame:
    """Compute corrected daily and month-to-date rouble turnover per ledger account."""
    ledger = Ledger.from_parquet(spark, data_dir)
    turnover = compute_account_turnover(ledger, days_between(first, last), CORRECTED)
    return ledger_views.compute_daily_ledger_turnover(turnover, ledger, first, last)


def top_accounts_by_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten accounts by corrected turnover per month and ledger account."""
    ledger = Ledger.from_parquet(spark, data_dir)
    return ledger_views.get_top_accounts(
        compute_account_turnover(ledger, rules=CORRECTED), ledger
    )
