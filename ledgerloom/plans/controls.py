"""Data quality controls and audit findings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import controls, matching, profiling
from ledgerloom.plans.defaults import REPORT_DATE
from ledgerloom.schemas import LEDGER_TABLES
from ledgerloom.sources.ledger import Ledger, read_table


def dropped_legs_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find legs that the turnover load drops or leaves without a rouble amount, with the reason."""
    return controls.find_dropped_legs(Ledger.from_parquet(spark, data_dir))


def unreported_accounts(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Find accounts with a balance or postings that the trial balance omits, with the reason."""
    return controls.find_unreported_accounts(
        Ledger.from_parquet(spark, data_dir), report_date
    )


def double_entry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postings whose debit and credit amounts differ after conversion to roubles."""
    return controls.unbalanced_postings(Ledger.from_parquet(spark, data_dir))


def double_keyed_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate postings that were re-entered under a new ID within one minute."""
    return matching.find_duplicate_postings(
        Ledger.from_parquet(spark, data_dir).postings
    )


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each reversal one-to-one with its original posting."""
    return matching.match_reversals(Ledger.from_parquet(spark, data_dir).postings)


def circular_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find same-amount transfer cycles through three accounts that complete within three days."""
    return matching.find_circular_transfers(
        Ledger.from_parquet(spark, data_dir).postings
    )


def unusual_debit_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find debits whose amounts are high outliers for their account."""
    return controls.find_debit_outliers(Ledger.from_parquet(spark, data_dir).postings)


def monetary_unit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a monetary unit audit sample of postings at an interval of one million roubles."""
    return controls.sample_monetary_units(Ledger.from_parquet(spark, data_dir))


def version_interval_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find version overlaps, gaps and invalid intervals that duplicate or drop report amounts."""
    return profiling.audit_version_intervals(Ledger.from_parquet(spark, data_dir))


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each ledger table column: row, null and distinct counts and most frequent value."""
    tables = {name: read_table(spark, data_dir, name) for name in LEDGER_TABLES}
    return profiling.profile_tables(tables)
