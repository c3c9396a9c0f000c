"""Plans that run the streaming jobs by replaying a stored table as several micro-batches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import corrections
from ledgerloom.plans.defaults import (
    QUARTER_END,
    REPORT_DATE,
    create_scratch_environment,
)
from ledgerloom.scratch import materialize
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.streaming import intake, marts, monitors
from ledgerloom.streaming.feeds import replay


def stream_account_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the turnover mart from the posting stream."""
    job = marts.TurnoverRefresh(*create_scratch_environment(spark, data_dir))
    return job.catch_up(replay(spark, data_dir, "ft_posting_f"))


def trial_balance_refresh(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Incrementally refresh the report mart from the posting stream.

    The month of ``report_date`` is reported as of that date, and other months as of month end.
    """
    job = marts.TrialBalanceRefresh(
        *create_scratch_environment(spark, data_dir), report_dates=[report_date]
    )
    return job.catch_up(replay(spark, data_dir, "ft_posting_f"))


def trial_balance_source_changes(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Refresh the report mart from pending account changes and balance fixes, with no new postings.

    Months before the month of ``report_date`` are closed and keep their originally filed figures.
    """
    warehouse, ledger = create_scratch_environment(spark, data_dir)
    job = marts.TrialBalanceRefresh(warehouse, ledger, report_dates=[report_date])
    job.seed(ledger.postings)

    changes = corrections.validate_account_changes(ledger.table("stg_account_changes"))
    accounts = corrections.merge_account_history(
        ledger.accounts, changes.filter("reason IS NULL")
    )
    fixes = corrections.get_latest_valid_fixes(
        corrections.validate_balance_fixes(ledger.table("stg_balance_fixes"))
    )
    balances = corrections.upsert_balance_fixes(ledger.balances, fixes)
    for table_name, df in (("md_account_d", accounts), ("ft_balance_f", balances)):
        ledger = ledger.with_table(table_name, materialize(df))
    job.follow_sources(report_date, ledger)
    return job.result()


def stream_posting_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and deduplicate the posting stream, accepting or quarantining each posting."""
    job = intake.PostingIngestion(Warehouse.in_scratch(spark))
    return job.catch_up(replay(spark, data_dir, "ft_posting_f"))


def stream_report_file_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all report files and return the lines of each report's latest accepted version."""
    job = intake.ReportIngestion(Warehouse.in_scratch(spark))
    return job.catch_up(replay(spark, data_dir, "f101_files"))


def stream_account_upsert(
    spark: SparkSession, data_dir: str, as_of: date = QUARTER_END
) -> DataFrame:
    """Apply the account change stream to the ``as_of`` snapshot and return the open accounts."""
    warehouse, ledger = create_scratch_environment(spark, data_dir)
    job = intake.AccountIntake(warehouse).seed(ledger.accounts, as_of)
    return job.catch_up(replay(spark, data_dir, "stg_account_changes"))


def stream_posting_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum and maximum credit and debit amounts per day."""
    job = monitors.DailyMinMax(Warehouse.in_scratch(spark))
    return job.catch_up(replay(spark, data_dir, "ft_posting_f"))


def stream_intraday_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, maximum and closing cumulative net inflow per account and day."""
    job = monitors.IntradayPositions(Warehouse.in_scratch(spark))
    return job.catch_up(replay(spark, data_dir, "ft_posting_f"))


def stream_debit_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for accounts with at least four debits in a one-hour sliding window."""
    job = monitors.DebitVelocityMonitor(Warehouse.in_scratch(spark))
    return job.catch_up(replay(spark, data_dir, "ft_posting_f"))


def stream_reversal_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match postings to reversals that follow within seven days."""
    job = monitors.ReversalPairs(Warehouse.in_scratch(spark))
    return job.catch_up(replay(spark, data_dir, "ft_posting_f"))


def stream_unfinished_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for loads that did not finish within five minutes."""
    job = monitors.UnfinishedLoads(Warehouse.in_scratch(spark))
    return job.catch_up(replay(spark, data_dir, "lg_messages"))
