"""Validate report lines against the chart of accounts and the reporting form's rules."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from ledgerloom.operators.joins import broadcast_if_small, join_skewed
from ledgerloom.operators.trial_balance import CLOSING_COLUMNS, with_closing_balances
from ledgerloom.operators.versions import join_valid
from ledgerloom.schemas import REPORT_LINE_KEYS, REPORT_PERIOD

# Maps each finding to the SQL predicate that is true when a line violates the rule.
_VALIDATION_RULES = {
    "period": "(day(from_date) = 1 AND to_date = last_day(from_date)) IS NOT TRUE",
    "ledger_account": "NOT in_chart",
    "chapter": "in_chart AND NOT in_chapter",
    "characteristic": "balance_out_rub IS NULL",
    "repeated": "line_no > first_line_no",
    "closing": f"NOT as_sent <=> struct({', '.join(CLOSING_COLUMNS)})",
}


def validate_report_lines(lines: DataFrame, chart: DataFrame) -> DataFrame:
    """Return one row per ``file_id``, ``line_no`` and ``finding``; valid lines produce no rows.

    A line must cover one full month, match a ledger account and chapter in the chart as of the
    period end, be an asset or a liability, be unique within its file, and have closing balances
    consistent with its opening balances and turnover.
    """
    line_keys = ["file_id", *REPORT_PERIOD, *REPORT_LINE_KEYS]
    chart_lookup = (
        chart.withColumn("listed", struct("chapter")).drop("chapter").distinct()
    )
    key_checks = (
        join_valid(
            lines,
            broadcast_if_small(chart_lookup, chart),
            "ledger_account",
            "to_date",
            "left",
        )
        .groupBy(*line_keys)
        .agg(
            expr("min(line_no) AS first_line_no"),
            expr("count(listed) > 0 AS in_chart"),
            expr("bool_or(listed <=> struct(chapter)) AS in_chapter"),
        )
    )
    # Recomputed closing buckets are null if and only if a line is neither asset nor liability.
    recomputed = with_closing_balances(
        lines.withColumn("as_sent", struct(*CLOSING_COLUMNS))
    )
    findings_sql = ", ".join(
        f"if({predicate}, '{name}', NULL)"
        for name, predicate in _VALIDATION_RULES.items()
    )
    return join_skewed(recomputed, key_checks, line_keys).selectExpr(
        "file_id",
        "line_no",
        f"explode(array_compact(array({findings_sql}))) AS finding",
    )
