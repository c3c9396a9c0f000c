"""Postings and turnover by ledger account, using the account number effective on each day."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, lit, row_number, struct, trunc

from ledgerloom.functions.days import to_calendar_date, each_day, in_date_range
from ledgerloom.functions.money import to_roubles, to_money, coalesce_zero, sum_or_zero
from ledgerloom.functions.text import ledger_code
from ledgerloom.operators.postings import ACCOUNT_PAIR, deduplicate_postings
from ledgerloom.operators.valuation import InForce
from ledgerloom.operators.versions import valid_during
from ledgerloom.scratch import materialize
from ledgerloom.sources.ledger import Ledger


def with_ledger_account(rows: DataFrame, ledger: Ledger) -> DataFrame:
    """Add ``ledger_account`` by account and day, dropping rows without an account number."""
    enriched = InForce(ledger, "account_number").attributes(rows)
    return enriched.filter("account_number IS NOT NULL").withColumn(
        "ledger_account", ledger_code()
    )


def build_correspondence_matrix(ledger: Ledger) -> DataFrame:
    """Return the monthly posting count and rouble total for each debit and credit ledger pair.

    Amounts are valued on the credit side. A side without an account number has a null ledger, so
    every dated posting is counted.
    """
    dated_postings = ledger.postings.dropna(subset="oper_date").withColumn(
        "on_date", to_calendar_date("oper_date")
    )
    flows = (
        deduplicate_postings(dated_postings, "on_date", *ACCOUNT_PAIR, "credit_amount")
        .groupBy("on_date", *ACCOUNT_PAIR)
        .agg(
            count("*").alias("postings"), F.sum("credit_amount").alias("credit_amount")
        )
    )
    as_of_lookup = InForce(ledger, "account_number", "currency_rk", per_posting=True)
    return (
        as_of_lookup.attributes(
            as_of_lookup.attributes_and_rate(flows, "credit_"), "debet_"
        )
        .groupBy(
            trunc("on_date", "month").alias("from_date"),
            ledger_code("debet_account_number").alias("debit_ledger"),
            ledger_code("credit_account_number").alias("credit_ledger"),
        )
        .agg(
            F.sum("postings").alias("postings"),
            sum_or_zero(to_roubles("credit_amount", "credit_rate")).alias("amount_rub"),
        )
    )


def compute_daily_ledger_turnover(
    turnover: DataFrame, ledger: Ledger, start_date: date, end_date: date
) -> DataFrame:
    """Return rouble turnover per ledger account for every day in range, with month-to-date sums."""
    month_window = Window.partitionBy(
        "ledger_account", trunc("on_date", "month")
    ).orderBy("on_date")
    metrics = struct(
        count("*").alias("active_accounts"),
        sum_or_zero("debet_amount_rub").alias("debit_rub"),
        sum_or_zero("credit_amount_rub").alias("credit_rub"),
    )
    period_ledger = ledger.with_accounts(
        ledger.accounts.filter(valid_during(start_date, end_date))
    )
    return (
        with_ledger_account(
            turnover.filter(in_date_range("on_date", start_date, end_date)),
            period_ledger,
        )
        .groupBy("ledger_account", "on_date")
        .agg(metrics.alias("figures"))
        # The map has at most one entry for each day of the period.
        .groupBy("ledger_account")
        .agg(expr("map_from_entries(collect_list(struct(on_date, figures))) AS by_day"))
        .withColumn("on_date", each_day(lit(start_date), lit(end_date)))
        .selectExpr(
            "ledger_account",
            "on_date",
            *(
                f"coalesce(by_day[on_date].{name}, 0) AS {name}"
                for name in ("active_accounts", "debit_rub", "credit_rub")
            ),
        )
        .withColumns(
            {
                f"{name}_mtd": to_money(F.sum(name).over(month_window))
                for name in ("debit_rub", "credit_rub")
            }
        )
    )


def get_top_accounts(turnover: DataFrame, ledger: Ledger, top_n: int = 10) -> DataFrame:
    """Return the top accounts by turnover per month and ledger account, with their turnover share.

    Spark keeps only each task's top rows before it shuffles for the ranking, and the totals are a
    plain aggregate, so a ledger account that holds most accounts never lands in a single task.
    """
    group_keys = ["from_date", "ledger_account"]
    gross_turnover = coalesce_zero("credit_amount_rub") + coalesce_zero(
        "debet_amount_rub"
    )
    accounts = materialize(
        with_ledger_account(turnover, ledger)
        .withColumn("from_date", trunc("on_date", "month"))
        .groupBy(*group_keys, "account_rk")
        .agg(sum_or_zero(gross_turnover).alias("turnover_rub"))
    )
    rank_window = Window.partitionBy(*group_keys).orderBy(
        desc("turnover_rub"), "account_rk"
    )
    top_accounts = accounts.withColumn("place", row_number().over(rank_window)).filter(
        f"place <= {top_n}"
    )
    totals = accounts.groupBy(*group_keys).agg(
        F.sum("turnover_rub").alias("ledger_total")
    )
    return top_accounts.join(totals, group_keys).selectExpr(
        *group_keys,
        "place",
        "account_rk",
        "turnover_rub",
        "try_divide(double(turnover_rub), double(ledger_total)) AS turnover_share",
    )
