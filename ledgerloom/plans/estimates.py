"""Plans for approximate statistics and for models trained through month end for use next month."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.days import (
    ONE_DAY,
    days_between,
    days_of_month,
    month_end,
    in_date_range,
)
from ledgerloom.models.anomalies import rank_anomalies
from ledgerloom.models.forecast import forecast_activity
from ledgerloom.models.reversal_risk import ReversalModel
from ledgerloom.models.segments import segment_accounts
from ledgerloom.models.suggestions import suggest_credit_accounts
from ledgerloom.operators import sketches
from ledgerloom.operators.matching import REVERSAL_WINDOW
from ledgerloom.plans.defaults import QUARTER_START, REPORT_DATE
from ledgerloom.sources.ledger import Ledger


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of amounts per day and side."""
    return sketches.estimate_amount_quantiles(
        Ledger.from_parquet(spark, data_dir).postings
    )


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, rolling seven-day and month-to-date active account counts."""
    return sketches.active_accounts(Ledger.from_parquet(spark, data_dir).postings)


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heavy-hitter accounts (at least 0.1% of all legs) with approximate counts."""
    return sketches.find_heavy_hitter_accounts(
        Ledger.from_parquet(spark, data_dir).postings
    )


def ledger_activity_forecast(
    spark: SparkSession,
    data_dir: str,
    train_start: date = QUARTER_START,
    last_month: date = REPORT_DATE,
) -> DataFrame:
    """Forecast daily credit postings per ledger account for the month after ``last_month``."""
    train_end = month_end(last_month)
    ledger = Ledger.from_parquet(spark, data_dir)
    return forecast_activity(
        ledger, days_between(train_start, train_end), days_of_month(train_end + ONE_DAY)
    )


def credit_account_suggestion(
    spark: SparkSession, data_dir: str, last_month: date = REPORT_DATE
) -> DataFrame:
    """Suggest three credit accounts for each debit account."""
    postings = Ledger.from_parquet(spark, data_dir).postings
    return suggest_credit_accounts(postings, month_end(last_month) + ONE_DAY)


def reversal_risk_model(
    spark: SparkSession, data_dir: str, last_month: date = REPORT_DATE
) -> DataFrame:
    """Score the reversal risk of next month's postings whose outcome is known by month end."""
    postings = Ledger.from_parquet(spark, data_dir).postings
    cutoff = month_end(last_month) + ONE_DAY
    postings_to_score = postings.filter(
        in_date_range("oper_date", cutoff, month_end(cutoff) - REVERSAL_WINDOW)
    )
    return ReversalModel.train(postings, cutoff).score(postings_to_score)


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into six segments by posting behaviour."""
    return segment_accounts(Ledger.from_parquet(spark, data_dir).postings)


def posting_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all postings by anomaly score, based on amount, time, entry delay and account pair."""
    return rank_anomalies(Ledger.from_parquet(spark, data_dir))
