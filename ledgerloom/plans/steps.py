"""The individual filters, joins and aggregations behind turnover and the trial balance.

Each plan runs one step on the source tables, so an unexpected value can be traced to its rows.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, expr, lit, when

from ledgerloom.functions.days import (
    ONE_DAY,
    days_of_month,
    month_end,
    month_start,
    in_dates,
)
from ledgerloom.functions.money import to_money, total, sum_or_zero
from ledgerloom.functions.text import ledger_code
from ledgerloom.operators.joins import broadcast_if_small
from ledgerloom.operators.postings import (
    aggregate_daily_amounts,
    get_dated_legs,
    min_max_aggregates,
    legs,
)
from ledgerloom.operators.trial_balance import (
    is_domestic,
    aggregate_monthly_facts,
    get_reported_accounts,
)
from ledgerloom.operators.turnover import compute_account_turnover
from ledgerloom.operators.valuation import AccountVersionJoiner, with_valid_rates
from ledgerloom.operators.versions import (
    END,
    START,
    join_valid,
    started_in_month_of,
    valid_on,
)
from ledgerloom.plans.defaults import REPORT_DATE
from ledgerloom.schemas import REPORT_LINE_KEYS
from ledgerloom.sources.ledger import Ledger


def posting_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each posting into a credit and a debit row, with null for the other side's amount."""
    return legs(Ledger.from_parquet(spark, data_dir).postings).selectExpr(
        "posting_id",
        "account_rk",
        "if(side = 'credit', amount, NULL) AS credit_amount",
        "if(side = 'debit', amount, NULL) AS debet_amount",
    )


def credits_then_debits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce ``posting_legs`` as a union of credits and debits, as a cross-check."""
    postings = Ledger.from_parquet(spark, data_dir).postings
    credits, debits = (
        postings.selectExpr(
            "posting_id", f"{side}_account_rk AS account_rk", f"{side}_amount"
        )
        for side in ("credit", "debet")
    )
    return credits.unionByName(debits, allowMissingColumns=True)


def postings_of_day(
    spark: SparkSession, data_dir: str, day: date = REPORT_DATE
) -> DataFrame:
    """Return all postings on ``day``, regardless of time."""
    return Ledger.from_parquet(spark, data_dir).postings_on([day])


def valid_account_versions(
    spark: SparkSession, data_dir: str, day: date = REPORT_DATE
) -> DataFrame:
    """Return the account versions valid on ``day``."""
    return Ledger.from_parquet(spark, data_dir).accounts.filter(valid_on(day))


def versions_started_in_month(
    spark: SparkSession, data_dir: str, day: date = REPORT_DATE
) -> DataFrame:
    """Return the account versions that start in the month; standard turnover counts only these."""
    return Ledger.from_parquet(spark, data_dir).accounts.filter(
        started_in_month_of(day)
    )


def accounts_with_report_period(
    spark: SparkSession, data_dir: str, day: date = REPORT_DATE
) -> DataFrame:
    """Map every account version to the report's column names and add the reporting period."""
    return Ledger.from_parquet(spark, data_dir).accounts.select(
        lit(month_start(day)).alias("from_date"),
        lit(month_end(day)).alias("to_date"),
        "account_rk",
        ledger_code().alias("ledger_account"),
        col("char_type").alias("characteristic"),
    )


def legs_with_account_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each leg to every version of its account that is valid on the posting date."""
    return _join_legs_to_accounts(Ledger.from_parquet(spark, data_dir))


def legs_with_daily_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend ``legs_with_account_version`` with the posting date's rates, or null if missing."""
    ledger = Ledger.from_parquet(spark, data_dir)
    return with_valid_rates(_join_legs_to_accounts(ledger), ledger.rates)


def accounts_with_rate(
    spark: SparkSession, data_dir: str, day: date = REPORT_DATE
) -> DataFrame:
    """Join accounts to exchange rates as of ``day``; missing rates are null, not forward-filled."""
    ledger = Ledger.from_parquet(spark, data_dir)
    return with_valid_rates(_get_accounts_as_of(ledger, day), ledger.rates)


def accounts_with_chapter(
    spark: SparkSession, data_dir: str, day: date = REPORT_DATE
) -> DataFrame:
    """Inner join accounts to the chart of accounts on account number prefix, as of ``day``."""
    ledger = Ledger.from_parquet(spark, data_dir)
    accounts = _get_accounts_as_of(ledger, day).withColumn(
        "ledger_account", ledger_code()
    )
    return join_valid(accounts, broadcast_if_small(ledger.chart), "ledger_account")


def accounts_with_currency(
    spark: SparkSession, data_dir: str, day: date = REPORT_DATE
) -> DataFrame:
    """Join accounts to their currency codes as of ``day``."""
    ledger = Ledger.from_parquet(spark, data_dir)
    return join_valid(
        _get_accounts_as_of(ledger, day),
        broadcast_if_small(ledger.currencies),
        "currency_rk",
    )


def accounts_by_currency_bucket(
    spark: SparkSession, data_dir: str, day: date = REPORT_DATE
) -> DataFrame:
    """Classify accounts as domestic ('rub') or foreign ('val'); null without a currency code."""
    bucket = when(is_domestic(), "rub").when(~is_domestic(), "val").alias("bucket")
    accounts = accounts_with_currency(spark, data_dir, day)
    return accounts.select("account_rk", "currency_code", bucket)


def accounts_with_prior_balance(
    spark: SparkSession, data_dir: str, day: date = REPORT_DATE
) -> DataFrame:
    """Left join the accounts valid on ``day`` to their prior month-end balance snapshots."""
    ledger = Ledger.from_parquet(spark, data_dir)
    return _get_accounts_as_of(ledger, day).join(
        _get_prior_balances(ledger, day), "account_rk", "left"
    )


def accounts_with_month_turnover(
    spark: SparkSession, data_dir: str, day: date = REPORT_DATE
) -> DataFrame:
    """Return the accounts valid on ``day`` with monthly rouble turnover and turnover day counts."""
    ledger = Ledger.from_parquet(spark, data_dir)
    facts = aggregate_monthly_facts(
        ledger.balances, compute_account_turnover(ledger, days_of_month(day)), [day]
    )
    joined = _get_accounts_as_of(ledger, day).join(facts, "account_rk", "left")
    return joined.select(
        "account_rk",
        "account_number",
        expr("coalesce(turnover_days, 0) AS turnover_days"),
        to_money("debits").alias("debet_amount_rub"),
        to_money("credits").alias("credit_amount_rub"),
    )


def unconverted_daily_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum credits and debits per day and account before joins; a side with no amounts is null."""
    daily_totals = aggregate_daily_amounts(
        Ledger.from_parquet(spark, data_dir).postings
    )
    return daily_totals.withColumns(
        {name: to_money(name) for name in ("credit_amount", "debet_amount")}
    )


def accounts_per_report_line(
    spark: SparkSession, data_dir: str, day: date = REPORT_DATE
) -> DataFrame:
    """Count distinct accounts and version combinations per report line."""
    accounts = get_reported_accounts(Ledger.from_parquet(spark, data_dir), [day])
    return accounts.groupBy(*REPORT_LINE_KEYS).agg(
        count_distinct("account_rk").alias("accounts"), count("*").alias("combinations")
    )


def unconverted_openings_by_bucket(
    spark: SparkSession, data_dir: str, day: date = REPORT_DATE
) -> DataFrame:
    """Sum opening balances per report line and currency bucket.

    Exchange rates and weighting by turnover days are not applied.
    """
    ledger = Ledger.from_parquet(spark, data_dir)
    balances = get_reported_accounts(ledger, [day]).join(
        _get_prior_balances(ledger, day), "account_rk", "left"
    )
    buckets = {"domestic_opening": is_domestic(), "foreign_opening": ~is_domestic()}
    return balances.groupBy(*REPORT_LINE_KEYS).agg(
        *(
            total(when(condition, col("balance_out")).otherwise(0)).alias(name)
            for name, condition in buckets.items()
        )
    )


def turnover_totals_by_ledger(
    spark: SparkSession, data_dir: str, day: date = REPORT_DATE
) -> DataFrame:
    """Sum monthly rouble turnover per ledger account; inactive accounts get 0 rather than null."""
    accounts = accounts_with_month_turnover(spark, data_dir, day)
    return accounts.groupBy(ledger_code().alias("ledger_account")).agg(
        sum_or_zero("debet_amount_rub").alias("turn_deb_total"),
        sum_or_zero("credit_amount_rub").alias("turn_cre_total"),
    )


def all_time_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the global min and max credit and debit, even without postings."""
    return Ledger.from_parquet(spark, data_dir).postings.agg(*min_max_aggregates())


def _get_accounts_as_of(ledger: Ledger, day: date) -> DataFrame:
    return (
        ledger.accounts.filter(valid_on(day))
        .drop(START, END)
        .withColumn("on_date", lit(day))
    )


def _join_legs_to_accounts(ledger: Ledger) -> DataFrame:
    dated_legs = get_dated_legs(ledger.postings).select(
        "posting_id", "side", "on_date", "account_rk"
    )
    return AccountVersionJoiner(ledger).valid(
        dated_legs, ledger.accounts.drop("account_number")
    )


def _get_prior_balances(ledger: Ledger, day: date) -> DataFrame:
    return ledger.balances.filter(
        in_dates("on_date", [month_start(day) - ONE_DAY])
    ).drop("on_date")
