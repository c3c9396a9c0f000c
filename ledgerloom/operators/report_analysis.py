"""Trial balance subtotals, rounding to thousands and comparisons between reports."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, substring

from ledgerloom.functions.money import MONEY_SQL
from ledgerloom.rules import ASSET, LIABILITY
from ledgerloom.schemas import MEASURES, REPORT, REPORT_LINE_KEYS, conform_to_schema

# The leading digits of a ledger account identify its group in the chart of accounts.
_GROUP_CODE_LENGTH = 3

_COALESCED_LINE_KEYS = [
    f"coalesce(earlier.{name}, later.{name}) AS {name}" for name in REPORT_LINE_KEYS
]


def compute_subtotals(report: DataFrame) -> DataFrame:
    """Compute subtotals by account 'group', 'characteristic' and 'chapter', plus an 'all' total."""
    levels = ("chapter", "characteristic", "account_group")
    aggregates = [
        F.expr("count(*) AS report_lines"),
        *(
            F.expr(f"CAST(coalesce(sum({name}), 0) AS {MONEY_SQL}) AS {name}")
            for name in MEASURES
        ),
    ]
    level_sql = """CASE WHEN grouping(account_group) = 0 THEN 'group'
                    WHEN grouping(characteristic) = 0 THEN 'characteristic'
                    ELSE 'chapter' END AS total_level"""
    subtotals = (
        report.withColumn(
            "account_group", substring("ledger_account", 1, _GROUP_CODE_LENGTH)
        )
        .groupingSets([levels, levels[:2], levels[:1]], *levels)
        .agg(F.expr(level_sql), *aggregates)
    )
    # Grouping sets return no rows for an empty report, so compute the grand total separately.
    grand_total = report.agg(lit("all").alias("total_level"), *aggregates)
    all_totals = subtotals.unionByName(grand_total, allowMissingColumns=True)
    return all_totals.selectExpr("total_level", *levels, "report_lines", *MEASURES)


def round_to_thousands(report: DataFrame) -> DataFrame:
    """Populate each measure's ``r_`` column in whole thousands, keeping every line balanced.

    Opening and closing balances are rounded half up, so one month's closing still equals the next
    month's opening. The rounding residual, at most two units, is applied to the larger turnover
    unless that would flip its sign. Each total is the sum of the two rounded currency buckets and
    the rounded remainder, since accounts without a currency code count only towards totals.
    """
    measures = ("balance_in", "turn_deb", "turn_cre", "balance_out")
    rounded_columns = {}
    for bucket in ("rub", "val"):
        opening, debit, credit, closing = (
            _round_thousands_sql(f"{name}_{bucket}") for name in measures
        )
        sign = (
            f"CASE characteristic WHEN '{ASSET}' THEN 1 WHEN '{LIABILITY}' THEN -1 END"
        )
        residual = (
            f"coalesce({sign} * ({closing} - {opening}) - ({debit} - {credit}), 0)"
        )
        adjust_debit = f"if({debit} >= {credit}, {debit} + {residual} >= 0, {credit} - {residual} < 0)"
        turnover = (
            f"{debit} + if({adjust_debit}, {residual}, 0)",
            f"{credit} - if({adjust_debit}, 0, {residual})",
        )
        for measure, value in zip(measures, (opening, *turnover, closing), strict=True):
            rounded_columns[f"r_{measure}_{bucket}"] = F.expr(value)
    totals = {}
    for name in measures:
        remainder = " - ".join(
            f"coalesce({name}_{suffix}, 0)" for suffix in ("total", "rub", "val")
        )
        totals[f"r_{name}_total"] = F.expr(
            f"r_{name}_rub + r_{name}_val + {_round_thousands_sql(remainder)}"
        )
    return conform_to_schema(
        report.withColumns(rounded_columns).withColumns(totals), REPORT
    )


def with_closing_difference(report: DataFrame, baseline: DataFrame) -> DataFrame:
    """Add ``closing_difference``: each line's closing balance minus its value in ``baseline``."""
    difference = _difference_sql("balance_out_total", "balance_out_total")
    return _join_report_lines(baseline, report, "right").selectExpr(
        "later.*", f"{difference} AS closing_difference"
    )


def check_balance_continuity(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Compare each line's closing balance with its opening balance in the next month's report."""
    found_in = """CASE WHEN later IS NULL THEN 'closing'
                       WHEN earlier IS NULL THEN 'opening'
                       ELSE 'both' END AS found_in"""
    balance_exprs = [
        expr
        for bucket in ("rub", "val")
        for expr in (
            f"earlier.balance_out_{bucket} AS closing_{bucket}",
            f"later.balance_in_{bucket} AS opening_{bucket}",
            f"{_difference_sql(f'balance_out_{bucket}', f'balance_in_{bucket}')} AS difference_{bucket}",
        )
    ]
    return _join_report_lines(previous, current, "full").selectExpr(
        *_COALESCED_LINE_KEYS, found_in, *balance_exprs
    )


def find_restated_lines(filed: DataFrame, current: DataFrame) -> DataFrame:
    """Return the lines whose totals have changed since the report was filed, with the differences."""
    changes = {
        "opening_change": "balance_in_total",
        "debit_change": "turn_deb_total",
        "credit_change": "turn_cre_total",
        "closing_change": "balance_out_total",
    }
    differences = _join_report_lines(filed, current, "full").selectExpr(
        *_COALESCED_LINE_KEYS,
        "earlier.balance_out_total AS filed_closing",
        *(
            f"{_difference_sql(measure, measure)} AS {name}"
            for name, measure in changes.items()
        ),
    )
    return differences.filter(" OR ".join(f"{name} <> 0" for name in changes))


def _join_report_lines(earlier: DataFrame, later: DataFrame, how: str) -> DataFrame:
    """Null-safe join two reports on their line keys, as the structs ``earlier`` and ``later``."""
    join_condition: Column = reduce(
        and_, (F.expr(f"earlier.{key} <=> later.{key}") for key in REPORT_LINE_KEYS)
    )
    return earlier.selectExpr("struct(*) AS earlier").join(
        later.selectExpr("struct(*) AS later"), join_condition, how
    )


def _round_thousands_sql(amount: str) -> str:
    return f"bigint(round(coalesce({amount}, 0), -3)) DIV 1000"


def _difference_sql(earlier_col: str, later_col: str) -> str:
    return f"CAST(coalesce(later.{later_col}, 0) - coalesce(earlier.{earlier_col}, 0) AS {MONEY_SQL})"
