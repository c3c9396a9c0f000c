"""Monthly trial balance (Form 101): opening, turnover and closing per ledger account.

A report is built for a *report date*. Its month defines the period, while the date itself selects
the account, currency, chart and rate versions. Overlapping or duplicate versions and duplicate
balance rows all multiply the amounts; nothing is silently deduplicated.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last_day, trunc
from pyspark.sql.types import BooleanType

from ledgerloom.functions.days import (
    ONE_DAY,
    days_of_month,
    explode_dates,
    month_end,
    month_start,
    in_dates,
)
from ledgerloom.functions.money import MONEY_SQL, to_roubles, multiply_money
from ledgerloom.functions.text import ledger_code
from ledgerloom.operators.joins import (
    broadcast_if_small,
    join_skewed,
    find_row_count_mismatches,
)
from ledgerloom.operators.valuation import with_valid_rates
from ledgerloom.operators.versions import END, START, join_valid, valid_during, valid_on
from ledgerloom.rules import ASSET, DOMESTIC_CODES, LIABILITY, STANDARD, Rules
from ledgerloom.schemas import (
    BIGINT,
    DATE,
    MEASURES,
    MONEY,
    RATE,
    REPORT_LINE_KEYS,
    REPORT_PERIOD,
    TEXT,
    TURNOVER,
    build_schema,
)
from ledgerloom.session import create_small_dataframe
from ledgerloom.sources.ledger import Ledger

CLOSING_COLUMNS = ("balance_out_rub", "balance_out_val", "balance_out_total")

# Schema of the report inputs per account and month; see ``account_facts``.
ACCOUNT_FACTS = build_schema(
    account_rk=BIGINT,
    from_date=DATE,
    **dict.fromkeys(REPORT_LINE_KEYS, TEXT),
    domestic=BooleanType(),
    rate=RATE,
    balance_rows=BIGINT,
    opening=MONEY,
    turnover_days=BIGINT,
    debits=MONEY,
    credits=MONEY,
)
_TURNOVER_COLUMNS = ("turnover_days", "debits", "credits")


def trial_balance(
    ledger: Ledger,
    turnover: DataFrame,
    report_dates: Sequence[date],
    rules: Rules = STANDARD,
) -> DataFrame:
    """Build one report per report date, with all twelve measures, from daily ``turnover`` rows."""
    return build_report_from_facts(account_facts(ledger, turnover, report_dates), rules)


def build_report_from_facts(facts: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Aggregate ``account_facts`` rows into report lines."""
    lines = (
        _with_measures(facts, rules)
        .groupBy("from_date", *REPORT_LINE_KEYS)
        .agg(*_build_measure_aggregates())
        .withColumn("to_date", last_day("from_date"))
    )
    return with_closing_balances(lines).selectExpr(
        *REPORT_PERIOD, *REPORT_LINE_KEYS, *MEASURES
    )


def compute_trial_balance_by_account(
    ledger: Ledger, turnover: DataFrame, report_date: date, rules: Rules = STANDARD
) -> DataFrame:
    """Compute a single report, broken down by account.

    ``combinations`` counts the combinations of versions, rates, balance rows and turnover days
    behind each row, which shows where join fan-out multiplies the amounts.
    """
    count_columns = ("combinations", "turnover_days")
    lines = (
        _with_measures(account_facts(ledger, turnover, [report_date]), rules)
        .groupBy("account_rk", "from_date", *REPORT_LINE_KEYS)
        .agg(
            F.expr("sum(opening_weight * turnover_weight) AS combinations"),
            F.expr("CAST(coalesce(max(turnover_days), 0) AS INT) AS turnover_days"),
            *_build_measure_aggregates(),
        )
    )
    return with_closing_balances(lines).selectExpr(
        "account_rk", *REPORT_LINE_KEYS, *count_columns, *MEASURES
    )


def with_closing_balances(report: DataFrame) -> DataFrame:
    """Compute the three closing balances from opening balances and turnover, treating nulls as 0.

    A line that is neither an asset nor a liability gets null in both currency buckets and a total
    of 0.
    """

    def compute_closing(bucket: str) -> Column:
        opening = f"coalesce(balance_in_{bucket}, 0)"
        net_debit = f"(coalesce(turn_deb_{bucket}, 0) - coalesce(turn_cre_{bucket}, 0))"
        return F.expr(f"""
            CAST(CASE characteristic
                WHEN '{ASSET}' THEN {opening} + {net_debit}
                WHEN '{LIABILITY}' THEN {opening} - {net_debit}
            END AS {MONEY_SQL})""")

    total_sql = f"CAST(coalesce(balance_out_rub, 0) + coalesce(balance_out_val, 0) AS {MONEY_SQL})"
    buckets = {
        f"balance_out_{bucket}": compute_closing(bucket) for bucket in ("rub", "val")
    }
    return report.withColumns(buckets).withColumn(
        "balance_out_total", F.expr(total_sql)
    )


def covers_month(day: date) -> Column:
    """True for report lines whose period is exactly ``day``'s month."""
    return (col("from_date") == month_start(day)) & (col("to_date") == month_end(day))


def is_domestic() -> Column:
    """True for rouble currency codes, false for other codes and null if the code is null."""
    return col("currency_code").isin(*DOMESTIC_CODES)


def get_reported_accounts(ledger: Ledger, report_dates: Sequence[date]) -> DataFrame:
    """Return each combination of account, chart, currency and rate versions per report date."""
    if len({month_start(day) for day in report_dates}) != len(report_dates):
        raise ValueError("a month can have only one report date")
    in_period = valid_during(min(report_dates), max(report_dates))
    accounts = (
        ledger.accounts.filter(in_period)
        .withColumn("report_date", explode_dates(report_dates))
        .filter(valid_on(col("report_date")))
        .withColumn("ledger_account", ledger_code())
        .withColumnRenamed("char_type", "characteristic")
        .drop(START, END)
    )
    for key, versions in (
        ("ledger_account", ledger.chart),
        ("currency_rk", ledger.currencies),
    ):
        period_versions = broadcast_if_small(versions.filter(in_period))
        accounts = join_valid(accounts, period_versions, key, "report_date")
    return with_valid_rates(accounts, ledger.rates.filter(in_period), "report_date")


def aggregate_monthly_facts(
    balances: DataFrame, turnover: DataFrame, report_dates: Sequence[date]
) -> DataFrame:
    """Sum and count opening balances and turnover per account and month, in a single shuffle."""
    opening_days = [month_start(day) - ONE_DAY for day in report_dates]
    turnover_days = [
        day for report_date in report_dates for day in days_of_month(report_date)
    ]
    openings = balances.filter(in_dates("on_date", opening_days)).selectExpr(
        "account_rk", "on_date + 1 AS from_date", "true AS is_balance", "balance_out"
    )
    movements = _to_signed_turnover(
        turnover.filter(in_dates("on_date", turnover_days)), sign="1"
    )
    return (
        openings.unionByName(movements, allowMissingColumns=True)
        .filter("account_rk IS NOT NULL")
        .groupBy("account_rk", "from_date")
        .agg(
            F.expr("count_if(is_balance) AS balance_rows"),
            F.expr("sum(balance_out) AS opening"),
            *(F.expr(f"sum({name}) AS {name}") for name in _TURNOVER_COLUMNS),
        )
    )


def account_facts(
    ledger: Ledger, turnover: DataFrame, report_dates: Sequence[date]
) -> DataFrame:
    """Left join ``get_reported_accounts`` to ``aggregate_monthly_facts`` on account and month."""
    accounts = get_reported_accounts(ledger, report_dates).withColumns(
        {"from_date": trunc("report_date", "month"), "domestic": is_domestic()}
    )
    facts = aggregate_monthly_facts(ledger.balances, turnover, report_dates)
    joined = join_skewed(accounts, facts, ["account_rk", "from_date"], "left")
    return joined.selectExpr(*ACCOUNT_FACTS.names)


def corrected_facts(facts: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply turnover changes to ``account_facts``: ``sign`` 1 adds a row and -1 retracts one.

    Use only for new postings: retracting every row of a sum would leave 0 instead of null.
    """
    delta_aggs = (F.expr(f"sum({name}) AS more_{name}") for name in _TURNOVER_COLUMNS)
    deltas = (
        _to_signed_turnover(changes, "sign")
        .groupBy("account_rk", "from_date")
        .agg(*delta_aggs)
    )
    joined = join_skewed(
        facts, broadcast_if_small(deltas, changes), deltas.columns[:2], "left"
    )
    return joined.selectExpr(
        *ACCOUNT_FACTS.names[: -len(_TURNOVER_COLUMNS)],
        *(
            f"coalesce({name} + more_{name}, {name}, more_{name}) AS {name}"
            for name in _TURNOVER_COLUMNS
        ),
    )


def misstated_accounts(
    facts: DataFrame, ledger: Ledger, report_dates: Sequence[date]
) -> DataFrame:
    """Find accounts whose report lines, rates or openings in ``facts`` no longer match the ledger.

    Returns the ``account_rk`` and ``from_date`` of each mismatched row. Reads only the versions
    valid on the report dates and the months' opening balances.
    """
    empty_turnover = create_small_dataframe(facts.sparkSession, [], TURNOVER)
    snapshots = facts, account_facts(ledger, empty_turnover, report_dates)
    normalised = (
        df.drop(*_TURNOVER_COLUMNS).fillna(0, "balance_rows") for df in snapshots
    )
    return find_row_count_mismatches(*normalised).select("account_rk", "from_date")


def _to_signed_turnover(turnover: DataFrame, sign: str) -> DataFrame:
    return turnover.selectExpr(
        "account_rk",
        "trunc(on_date, 'month') AS from_date",
        f"{sign} AS turnover_days",
        f"if({sign} > 0, debet_amount_rub, -debet_amount_rub) AS debits",
        f"if({sign} > 0, credit_amount_rub, -credit_amount_rub) AS credits",
    )


def _with_measures(facts: DataFrame, rules: Rules) -> DataFrame:
    """Add ``balance_in``, ``turn_deb`` and ``turn_cre`` to each ``account_facts`` row.

    The report logically cross joins an account's balance rows with its turnover days. To avoid
    that join, each side's sum is weighted by the other side's row count.
    """
    opening_weight = "1" if rules.opening_once else "greatest(turnover_days, 1)"
    weighted = facts.selectExpr(
        "*",
        f"{opening_weight} AS opening_weight",
        "greatest(balance_rows, 1) AS turnover_weight",
    )
    foreign_rate = F.expr("if(domestic, NULL, rate)")
    return weighted.withColumns(
        {
            "balance_in": to_roubles(
                multiply_money("opening", "opening_weight"), foreign_rate
            ),
            "turn_deb": multiply_money("debits", "turnover_weight"),
            "turn_cre": multiply_money("credits", "turnover_weight"),
        }
    )


def _build_measure_aggregates() -> list[Column]:
    """Build the opening balance and turnover aggregates for each currency bucket.

    A row contributes 0 to the other bucket, so a bucket is null only if all rows belong to it and
    have null amounts. A row without a currency code is in neither bucket but counts in the total.
    """
    exprs = {}
    for measure in ("balance_in", "turn_deb", "turn_cre"):
        exprs[f"{measure}_rub"] = f"if(domestic, {measure}, 0)"
        exprs[f"{measure}_val"] = f"if(NOT domestic, {measure}, 0)"
        exprs[f"{measure}_total"] = (
            measure if measure == "balance_in" else f"coalesce({measure}, 0)"
        )
    return [
        F.expr(f"CAST(sum({expr}) AS {MONEY_SQL}) AS {name}")
        for name, expr in exprs.items()
    ]
