"""Forecast the daily number of credit postings for each ledger account.

The bank-wide daily volume is the median for that weekday, with an uplift at month end. Each ledger
account is allocated its historical share of that volume, adjusted for its own weekday seasonality.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from statistics import median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ledgerloom.functions.days import month_end
from ledgerloom.operators.ledger_views import with_ledger_account
from ledgerloom.operators.postings import deduplicate_postings
from ledgerloom.scratch import materialize
from ledgerloom.sources.ledger import Ledger

WEEKDAYS = range(7)

# Number of postings at which a ledger account's own weekday seasonality gets 50% weight.
_SMOOTHING_POSTINGS = 200


def forecast_activity(
    ledger: Ledger, history_dates: Sequence[date], forecast_dates: Sequence[date]
) -> DataFrame:
    """Return ``predicted_postings`` per ledger account and forecast date, based on the history."""
    history = ledger.postings_on(history_dates)
    credits = deduplicate_postings(
        history, "date(oper_date) AS on_date", "credit_account_rk AS account_rk"
    )
    counts = materialize(
        with_ledger_account(credits.groupBy("account_rk", "on_date").count(), ledger)
        .groupBy("ledger_account", "on_date")
        .agg(F.sum("count").alias("count"))
    )

    volumes = dict.fromkeys(history_dates, 0) | dict(
        counts.groupBy("on_date").sum("count").collect()
    )
    total_volume = sum(volumes.values()) or 1
    weekday_shares = [
        sum(volume for day, volume in volumes.items() if day.weekday() == weekday)
        / total_volume
        for weekday in WEEKDAYS
    ]
    calendar_sql = ", ".join(
        f"(DATE'{day}', {volume / total_volume}D, {weekday_shares[day.weekday()]}D)"
        for day, volume in forecast_daily_volumes(volumes, forecast_dates).items()
    )
    weekday_counts_sql = ", ".join(
        f"sum(if(weekday(on_date) = {weekday}, count, 0))" for weekday in WEEKDAYS
    )
    seasonality_sql = f"""(by_weekday[weekday(on_date)] + {_SMOOTHING_POSTINGS})
                      / (postings * weekday_share + {_SMOOTHING_POSTINGS})"""
    return (
        counts.groupBy("ledger_account")
        .agg(
            F.sum("count").alias("postings"),
            expr(f"array({weekday_counts_sql}) AS by_weekday"),
        )
        .selectExpr(
            "*", f"inline(array({calendar_sql})) AS (on_date, day_share, weekday_share)"
        )
        .withColumn(
            "predicted_postings", expr(f"postings * day_share * {seasonality_sql}")
        )
        .select("ledger_account", "on_date", "predicted_postings")
    )


def forecast_daily_volumes(
    volumes: Mapping[date, int], forecast_dates: Sequence[date]
) -> dict[date, float]:
    """Forecast the bank-wide posting count per day, using medians for robustness to holidays."""
    regular_volumes = {
        day: volume for day, volume in volumes.items() if day != month_end(day)
    } or volumes
    weekday_medians = [
        median(
            [v for day, v in regular_volumes.items() if day.weekday() == weekday]
            or regular_volumes.values()
        )
        for weekday in WEEKDAYS
    ]
    month_ends = [day for day in volumes if day == month_end(day)]
    baseline = sum(weekday_medians[day.weekday()] for day in month_ends)
    uplift = sum(volumes[day] for day in month_ends) / baseline if baseline else 1.0
    return {
        day: weekday_medians[day.weekday()] * (uplift if day == month_end(day) else 1.0)
        for day in forecast_dates
    }
