"""Approximate posting statistics using mergeable sketches, without shuffling posting rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    hll_sketch_agg,
    inline,
    percentile_approx,
    spark_partition_id,
)

from ledgerloom.functions.days import to_calendar_date
from ledgerloom.functions.money import coalesce_zero
from ledgerloom.operators.postings import ACCOUNT_PAIR, get_dated_legs, legs

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Per-task sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 1024


def estimate_amount_quantiles(
    postings: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the median, p90 and p99 amounts per day and side, to within ``rank_error``.

    The sketch uses doubles, which cannot represent every amount exactly. A second scan maps each
    estimate back to an exact amount in the data. Null amounts are treated as 0.
    """
    amounts = postings.filter("oper_date IS NOT NULL").select(
        to_calendar_date("oper_date").alias("transaction_date"),
        coalesce_zero("credit_amount").alias("credit"),
        coalesce_zero("debet_amount").alias("debit"),
    )

    def estimate_quantiles(side: str) -> Column:
        probabilities = list(QUANTILES.values())
        accuracy = int(1 / rank_error)
        return percentile_approx(
            col(side).cast("double"), probabilities, accuracy
        ).alias(f"{side}s")

    def build_stats_sql(side: str) -> str:
        quantile_exprs = (
            f"min({side}) FILTER (WHERE double({side}) = {side}s[{index}]) AS {name}"
            for index, name in enumerate(QUANTILES)
        )
        return f"struct('{side}' AS side, count(*) AS posting_rows, {', '.join(quantile_exprs)})"

    # Safe to broadcast: one row per calendar day, regardless of the number of postings.
    estimates = amounts.groupBy("transaction_date").agg(
        estimate_quantiles("credit"), estimate_quantiles("debit")
    )
    return (
        amounts.join(broadcast(estimates), "transaction_date")
        .groupBy("transaction_date")
        .agg(
            expr(
                f"array({build_stats_sql('credit')}, {build_stats_sql('debit')}) AS sides"
            )
        )
        .select("transaction_date", inline("sides"))
    )


def active_accounts(postings: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate daily, trailing 7-day and month-to-date distinct accounts for each posting day.

    Builds one HyperLogLog sketch per day, with ``2 ** precision`` registers, then merges them.
    """
    daily_sketches = (
        get_dated_legs(
            postings.filter("oper_date IS NOT NULL").select("oper_date", *ACCOUNT_PAIR)
        )
        .groupBy(col("on_date").alias("active_on"))
        .agg(hll_sketch_agg("account_rk", precision).alias("sketch"))
    )
    window_end_dates = (
        "explode(sequence(active_on, greatest(active_on + 6, last_day(active_on))))"
    )
    period_filters = {
        "accounts_day": "active_on = on_date",
        "accounts_7_days": "active_on >= on_date - 6",
        "accounts_month": "active_on >= trunc(on_date, 'month')",
    }
    estimate_sql = "hll_sketch_estimate(hll_union_agg(sketch, true) FILTER (WHERE {}))"
    estimates = (
        expr(estimate_sql.format(predicate)).alias(name)
        for name, predicate in period_filters.items()
    )
    return (
        daily_sketches.withColumn("on_date", expr(window_end_dates))
        .groupBy("on_date")
        .agg(F.max("active_on").alias("last_active"), *estimates)
        .filter("last_active = on_date")
        .drop("last_active")
    )


def find_heavy_hitter_accounts(postings: DataFrame, share: float = 0.001) -> DataFrame:
    """Return all accounts with at least ``share`` of all legs, and none with less than half that.

    A frequent-items sketch tracking k accounts has an error below 3.5 / k of all legs. With
    k = 20 / share, the error stays below a quarter of ``share``, which is the threshold's margin.
    """
    max_tracked = int(20 / share)
    top_k = int(2 / share)
    partial_sketches = (
        legs(postings.select(*ACCOUNT_PAIR))
        .filter("account_rk IS NOT NULL")
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(account_rk, {max_tracked}) AS sketch"),
            expr("count(*) AS legs"),
        )
    )
    top_k_sql = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
    )
    return (
        # Group by an always-true key. Unlike a global aggregate, this does not fail on empty input.
        partial_sketches.groupBy(col("legs") > 0)
        .agg(expr(f"{top_k_sql} AS leaders"), F.sum("legs").alias("total_legs"))
        .selectExpr("inline(leaders) AS (account_rk, estimated_legs)", "total_legs")
        .filter(col("estimated_legs") >= col("total_legs") * (0.75 * share))
    )
