"""Audit controls that explain omissions and errors in the standard figures."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least

from ledgerloom.functions.days import (
    ONE_DAY,
    to_calendar_date,
    month_end,
    month_start,
    in_dates,
)
from ledgerloom.functions.money import to_roubles, to_money, coalesce_zero
from ledgerloom.functions.text import ledger_code
from ledgerloom.operators.joins import broadcast_if_small, join_skewed
from ledgerloom.operators.ordered import (
    compute_exact_medians,
    add_running_aggregates,
    running_sum,
)
from ledgerloom.operators.postings import (
    ACCOUNT_PAIR,
    TRANSFER,
    deduplicate_postings,
    legs,
)
from ledgerloom.operators.turnover import get_eligible_versions
from ledgerloom.operators.valuation import AccountVersionJoiner, InForce
from ledgerloom.operators.versions import END, START, compact, build_timeline, valid_on
from ledgerloom.rules import STANDARD
from ledgerloom.scratch import materialize
from ledgerloom.sources.ledger import Ledger

# Eligibility levels of a leg's account on a given day; each level implies the previous ones.
_KNOWN, _VALID, _COUNTED, _CONVERTED = range(4)


def find_dropped_legs(ledger: Ledger) -> DataFrame:
    """Return legs that standard turnover drops or does not convert to roubles, with the reason."""
    reason_sql = f"""CASE WHEN on_date IS NULL THEN 'no_date'
                      WHEN account_rk IS NULL THEN 'no_account'
                      WHEN standing IS NULL THEN 'unknown_account'
                      WHEN standing = {_KNOWN} THEN 'no_valid_version'
                      WHEN standing = {_VALID} THEN 'old_version'
                      WHEN amount IS NULL THEN 'no_amount'
                      WHEN standing = {_COUNTED} AND side = 'debit' THEN 'debit_not_converted'
                 END"""
    dated = ledger.postings.withColumn("on_date", to_calendar_date("oper_date"))
    all_legs = legs(deduplicate_postings(dated, "on_date", *TRANSFER))
    return (
        AccountVersionJoiner(ledger)
        .valid(all_legs, materialize(_build_eligibility_timeline(ledger)), how="left")
        .selectExpr(
            "posting_id",
            "side",
            "on_date",
            "account_rk",
            "amount",
            f"{reason_sql} AS reason",
        )
        .filter("reason IS NOT NULL")
    )


def _build_eligibility_timeline(ledger: Ledger) -> DataFrame:
    """Build a timeline of each account's highest eligibility level for turnover and conversion."""
    eligible_versions = get_eligible_versions(ledger.accounts, STANDARD)
    rate_intervals = compact(
        ledger.rates.filter("rate <> 1"), "currency_rk", []
    ).selectExpr("currency_rk", f"{START} AS rated_from", f"{END} AS rated_until")
    convertible_versions = (
        eligible_versions.dropna()
        .join(
            broadcast_if_small(rate_intervals, bounded_by=ledger.rates), "currency_rk"
        )
        .withColumns(
            {START: greatest(START, "rated_from"), END: least(END, "rated_until")}
        )
    )
    known_accounts = ledger.accounts.withColumns(
        {START: expr(f"DATE'{date.min}'"), END: expr(f"DATE'{date.max}'")}
    )
    versions_by_level = {
        _KNOWN: known_accounts,
        _VALID: ledger.accounts,
        _COUNTED: eligible_versions,
        _CONVERTED: convertible_versions,
    }
    intervals = (
        versions.selectExpr("account_rk", START, END, f"{level} AS standing")
        for level, versions in versions_by_level.items()
    )
    return build_timeline(
        reduce(DataFrame.union, intervals), "account_rk", ["standing"], greatest=True
    )


def find_unreported_accounts(ledger: Ledger, report_date: date) -> DataFrame:
    """Return unreported accounts with an opening balance or legs in the month, and the reason."""
    start_date = month_start(report_date)
    month_postings = ledger.postings_between(start_date, month_end(report_date))
    activity = (
        ledger.balances.filter(in_dates("on_date", [start_date - ONE_DAY]))
        .unionByName(
            legs(deduplicate_postings(month_postings, *ACCOUNT_PAIR)),
            allowMissingColumns=True,
        )
        .filter("account_rk IS NOT NULL")
        .groupBy("account_rk")
        .agg(F.max("balance_out").alias("opening_balance"), count("side").alias("legs"))
    )

    def get_valid_keys(versions: DataFrame, key_col: str, flag_col: str) -> DataFrame:
        keys = (
            versions.filter(valid_on(report_date))
            .selectExpr(key_col, f"true AS {flag_col}")
            .distinct()
        )
        return broadcast_if_small(keys)

    reason_sql = """CASE WHEN count_if(valid) = 0 THEN 'no_valid_version'
                     WHEN count_if(valid AND in_chart) = 0 THEN 'no_ledger'
                     WHEN count_if(valid AND in_chart AND has_currency) = 0 THEN 'no_currency'
                     ELSE 'reported' END AS reason"""
    reasons = (
        ledger.accounts.withColumn("valid", valid_on(report_date))
        .withColumn("ledger_account", ledger_code())
        .join(
            get_valid_keys(ledger.chart, "ledger_account", "in_chart"),
            "ledger_account",
            "left",
        )
        .join(
            get_valid_keys(ledger.currencies, "currency_rk", "has_currency"),
            "currency_rk",
            "left",
        )
        .groupBy("account_rk")
        .agg(expr(reason_sql))
    )
    return (
        activity.join(reasons, "account_rk", "left")
        .fillna("unknown_account", "reason")
        .filter("reason <> 'reported'")
        .select("account_rk", "reason", "opening_balance", "legs")
    )


def unbalanced_postings(ledger: Ledger, tolerance: int = 1) -> DataFrame:
    """Find postings that lack an amount or whose sides differ by more than ``tolerance`` roubles.

    Few postings are flagged, so the result is deduplicated rather than the full input.
    """
    postings = ledger.postings.select(
        "posting_id", to_calendar_date("oper_date").alias("on_date"), *TRANSFER
    )
    as_of_lookup = InForce(ledger, "currency_rk", per_posting=True, foreign_only=True)
    for prefix, rub_col in (("credit_", "credit_rub"), ("debet_", "debit_rub")):
        # The salt is derived from all columns, so any column not dropped here would be shuffled.
        postings = (
            as_of_lookup.attributes_and_rate(postings, prefix)
            .withColumn(
                rub_col, to_money(to_roubles(f"{prefix}amount", f"{prefix}rate"))
            )
            .drop(
                *(
                    prefix + name
                    for name in ("account_rk", "amount", "currency_rk", "rate")
                )
            )
        )
    finding_sql = f"""CASE WHEN credit_rub IS NULL OR debit_rub IS NULL THEN 'missing_amount'
                       WHEN abs(difference) > {tolerance} THEN 'unbalanced' END"""
    return (
        postings.select("posting_id", "credit_rub", "debit_rub")
        .withColumn(
            "difference",
            to_money(coalesce_zero("credit_rub") - coalesce_zero("debit_rub")),
        )
        .withColumn("finding", expr(finding_sql))
        .filter("finding IS NOT NULL")
        .distinct()
    )


def find_debit_outliers(
    postings: DataFrame, mad_threshold: int = 10, min_postings: int = 10
) -> DataFrame:
    """Find debits more than ``mad_threshold`` median absolute deviations above the account median.

    Uses only positive debits, on accounts with at least ``min_postings``. Both medians are exact.
    """
    positive_debits = postings.filter(
        "debet_account_rk IS NOT NULL AND debet_amount > 0"
    )
    deduplicated = deduplicate_postings(
        positive_debits, "debet_account_rk AS account_rk", "debet_amount"
    )
    debits = materialize(deduplicated)
    medians = materialize(
        compute_exact_medians(debits, "account_rk", "debet_amount", "posting_id")
        .filter(f"terms >= {min_postings}")
        .selectExpr("account_rk", "median AS median_amount")
    )
    deviation = col("debet_amount") - col("median_amount")
    abs_deviation = to_money(F.abs(deviation))
    with_deviations = join_skewed(debits, medians, ["account_rk"]).withColumn(
        "distance", abs_deviation
    )
    account_stats = materialize(
        compute_exact_medians(with_deviations, "account_rk", "distance", "posting_id")
        .withColumnRenamed("median", "median_deviation")
        .join(medians, "account_rk")
    )
    return (
        join_skewed(debits, account_stats, ["account_rk"])
        .filter(deviation > col("median_deviation") * mad_threshold)
        .select(
            "posting_id",
            "account_rk",
            "debet_amount",
            "median_amount",
            "median_deviation",
        )
    )


def sample_monetary_units(ledger: Ledger, interval: int = 1_000_000) -> DataFrame:
    """Select a monetary unit sample: postings containing every ``interval``-th rouble, in id order.

    Selection probability is proportional to value; a posting worth a full interval is always taken.
    """
    dated = ledger.postings.withColumn("on_date", to_calendar_date("oper_date"))
    credits = deduplicate_postings(
        dated, "on_date", "credit_account_rk", "credit_amount"
    )
    as_of_lookup = InForce(ledger, "currency_rk", per_posting=True, foreign_only=True)
    with_rates = as_of_lookup.attributes_and_rate(credits, "credit_")
    value_rub = to_money(
        F.abs(to_roubles(coalesce_zero("credit_amount"), "credit_rate"))
    )
    posting_values = materialize(
        with_rates.select("posting_id", value_rub.alias("value_rub"))
    )
    hits_sql = f"bigint(so_far) DIV {interval} - bigint(so_far - value_rub) DIV {interval} AS hits"
    return (
        add_running_aggregates(
            posting_values, [], ["posting_id"], so_far=running_sum(col("value_rub"))
        )
        .selectExpr(
            "posting_id",
            "value_rub",
            "CAST(so_far AS decimal(28,8)) AS running_rub",
            hits_sql,
        )
        .filter("hits > 0")
    )
