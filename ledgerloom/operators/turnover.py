"""Daily credit and debit turnover per account, in account currency and in roubles."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, struct, when

from ledgerloom.functions.money import (
    to_roubles,
    to_roubles_if_foreign,
    to_money,
    coalesce_zero,
    multiply_money,
    total,
)
from ledgerloom.operators.joins import (
    broadcast_if_small,
    copartition_by_size,
    repartition_by_size,
    is_large,
    join_skewed,
)
from ledgerloom.operators.postings import aggregate_daily_amounts, get_dated_legs
from ledgerloom.operators.valuation import AccountVersionJoiner, with_valid_rates
from ledgerloom.operators.versions import (
    END,
    START,
    find_changed_intervals,
    clip_to_first_month,
    join_valid,
    valid_during,
)
from ledgerloom.rules import STANDARD, Rules
from ledgerloom.schemas import TURNOVER, TURNOVER_AMOUNTS
from ledgerloom.sources.ledger import Ledger


def compute_account_turnover(
    ledger: Ledger, days: Sequence[date] | None = None, rules: Rules = STANDARD
) -> DataFrame:
    """Compute turnover for ``days``, or for the full history, in a single batch.

    Returns one row per day and account with an eligible leg. Postings are not deduplicated.
    """
    postings = ledger.postings if days is None else ledger.postings_on(days)
    return turnover_from_sums(aggregate_daily_amounts(postings), ledger, days, rules)


def turnover_from_sums(
    sums: DataFrame,
    ledger: Ledger,
    days: Sequence[date] | None = None,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Compute turnover from the unconverted output of ``aggregate_daily_amounts``.

    ``sums`` may have several rows per day and account; ``days``, if given, are the days it covers.
    All legs of an account and day share the same versions and rates, so converting their exact sum
    is equivalent to converting each leg. A leg counts once per valid version and rate, and is
    dropped if no version matches. Amounts are rounded after summing.
    """
    accounts = get_eligible_versions(ledger.accounts, rules)
    rates = ledger.rates
    if days:
        in_period = valid_during(min(days), max(days))
        accounts = accounts.filter(in_period)
        rates = rates.filter(in_period)
    accounts = repartition_by_size(accounts, *accounts.columns)
    # Collapse duplicate versions into a multiplier so that they cannot fan out the join.
    versions = accounts.groupBy(*accounts.columns).agg(count("*").alias("copies"))
    if is_large(sums):
        # Force a sort-merge join: versions compress so well that Spark would broadcast millions.
        sums = repartition_by_size(sums, "account_rk")
        versions = versions.hint("merge")
    weighted = join_valid(sums, versions, "account_rk").withColumns(
        {
            column: multiply_money(column, "copies")
            for column in ("credit_amount", "debet_amount")
        }
    )
    return (
        with_valid_rates(weighted, rates)
        .groupBy("on_date", "account_rk")
        .agg(
            total("credit_amount").alias("credit_amount"),
            total(to_roubles("credit_amount")).alias("credit_amount_rub"),
            total("debet_amount").alias("debet_amount"),
            total(_debit_in_roubles("debet_amount", rules)).alias("debet_amount_rub"),
        )
    )


def get_eligible_versions(accounts: DataFrame, rules: Rules) -> DataFrame:
    """Return each account version's currency and the interval in which legs count as turnover."""
    versions = accounts.selectExpr("account_rk", "currency_rk", START, END)
    return versions if rules.any_account_version else clip_to_first_month(versions)


def find_revaluation_intervals(
    before: Ledger, after: Ledger, rules: Rules = STANDARD
) -> DataFrame:
    """Find the date intervals in which two ledgers may value an account's legs differently.

    These cover the days on which its eligible versions or its currency's rates differ. Changes to
    the account number or type do not affect turnover. An account's intervals may overlap.
    """
    old, new = (
        get_eligible_versions(ledger.accounts, rules) for ledger in (before, after)
    )
    rate_changes = find_changed_intervals(
        before.rates, after.rates, "currency_rk", ["rate"]
    )
    rate_changes = rate_changes.toDF("currency_rk", "first_day", "last_day")
    rate_changes = broadcast_if_small(
        rate_changes, bounded_by=before.rates.union(after.rates)
    )
    overlap = f"{START} <= last_day AND {END} >= first_day AND {START} <= {END}"
    repriced_intervals = join_skewed(
        new, rate_changes, ["currency_rk"], also=overlap
    ).selectExpr(
        "account_rk", f"greatest({START}, first_day)", f"least({END}, last_day)"
    )
    return find_changed_intervals(old, new, "account_rk", ["currency_rk"]).union(
        repriced_intervals.distinct()
    )


def valued_legs(ledger: Ledger, rules: Rules = STANDARD) -> DataFrame:
    """Return leg-level turnover detail in roubles: one row per leg, account version and rate."""
    versions = get_eligible_versions(ledger.accounts, rules)
    legs = get_dated_legs(ledger.postings).drop(
        "oper_date", "entered_at", "other_account_rk"
    )
    matched_legs = AccountVersionJoiner(ledger).valid(legs, versions)
    amount_rub = when(col("side") == "credit", to_roubles("amount")).otherwise(
        _debit_in_roubles("amount", rules)
    )
    return with_valid_rates(matched_legs, ledger.rates).select(
        "posting_id",
        "side",
        "on_date",
        "account_rk",
        "currency_rk",
        "rate",
        "amount",
        to_money(amount_rub).alias("amount_rub"),
    )


def classify_turnover_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows of ``after`` with a ``row_status`` of 'new', 'changed' or 'same'."""
    amounts = f"struct({', '.join(TURNOVER_AMOUNTS)})"
    before, after = copartition_by_size(before, after, "on_date", "account_rk")
    previous = before.selectExpr("on_date", "account_rk", f"{amounts} AS earlier")
    return after.join(previous, ["on_date", "account_rk"], "left").selectExpr(
        *TURNOVER.names,
        f"""CASE WHEN earlier IS NULL THEN 'new'
                 WHEN earlier <=> {amounts} THEN 'same'
                 ELSE 'changed' END AS row_status""",
    )


def compute_turnover_corrections(before: DataFrame, after: DataFrame) -> DataFrame:
    """Like ``classify_turnover_changes``, but also return 'removed' rows, with null amounts.

    ``credit_rub_change`` and ``debit_rub_change`` are the deltas in roubles, treating nulls as 0.
    """
    join_keys = ["on_date", "account_rk"]
    amounts = struct(*TURNOVER_AMOUNTS)
    status = """CASE WHEN earlier IS NULL THEN 'new'
                     WHEN later IS NULL THEN 'removed'
                     WHEN earlier <=> later THEN 'same'
                     ELSE 'changed' END AS row_status"""

    def compute_delta(column: str) -> Column:
        return to_money(
            coalesce_zero(f"later.{column}") - coalesce_zero(f"earlier.{column}")
        )

    before, after = copartition_by_size(before, after, *join_keys)
    previous = before.select(*join_keys, amounts.alias("earlier"))
    return (
        after.select(*join_keys, amounts.alias("later"))
        .join(previous, join_keys, "full")
        .select(
            *join_keys,
            "later.*",
            expr(status),
            compute_delta("credit_amount_rub").alias("credit_rub_change"),
            compute_delta("debet_amount_rub").alias("debit_rub_change"),
        )
    )


def _debit_in_roubles(column: str, rules: Rules) -> Column:
    return to_roubles(column) if rules.symmetric_fx else to_roubles_if_foreign(column)
