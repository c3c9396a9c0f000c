"""Suggest credit accounts for a posting, given its debit account."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    concat,
    count,
    desc,
    expr,
    lit,
    posexplode,
    reverse,
    row_number,
)

from ledgerloom.functions.days import to_calendar_date
from ledgerloom.operators.postings import ACCOUNT_PAIR, deduplicate_postings
from ledgerloom.scratch import materialize


def suggest_credit_accounts(
    postings: DataFrame, cutoff_date: date, top_k: int = 3
) -> DataFrame:
    """Rank the ``top_k`` credit accounts for each account debited before ``cutoff_date``.

    An account's own payees rank first, ordered by posting count, then bank-wide popularity, then
    recency. Any remaining slots fall back to the bank's most frequently credited accounts.
    """
    history = postings.filter(to_calendar_date("oper_date") < lit(cutoff_date)).dropna(
        subset=list(ACCOUNT_PAIR)
    )
    payees = materialize(
        deduplicate_postings(history, "oper_date", *ACCOUNT_PAIR)
        .groupBy(*ACCOUNT_PAIR)
        .agg(count("*").alias("postings"), F.max("oper_date").alias("last_paid"))
    )
    most_credited = (
        payees.groupBy("credit_account_rk")
        .agg(F.sum("postings").alias("postings"))
        .orderBy(desc("postings"), "credit_account_rk")
        .take(top_k)
    )
    popular_accounts = lit([row.credit_account_rk for row in most_credited]).cast(
        "array<bigint>"
    )
    rank_window = Window.partitionBy("debet_account_rk").orderBy(
        desc("postings"),
        array_position(reverse(popular_accounts), col("credit_account_rk")).desc(),
        desc("last_paid"),
        "credit_account_rk",
    )
    suggestions = F.slice(
        array_distinct(concat("own.credit_account_rk", popular_accounts)), 1, top_k
    )
    return (
        payees.withColumn("rank", row_number().over(rank_window))
        .filter(f"rank <= {top_k}")
        .groupBy("debet_account_rk")
        .agg(expr("sort_array(collect_list(struct(rank, credit_account_rk))) AS own"))
        .select(
            "debet_account_rk",
            posexplode(suggestions).alias("index", "credit_account_rk"),
        )
        .selectExpr("debet_account_rk", "index + 1 AS place", "credit_account_rk")
    )
