"""Editions of branch reports: files that share a name, ordered by sending time and then id.

Inputs are the lines of accepted files, including headers, so that an edition without data lines
still counts.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, expr
from pyspark.sql.types import StructField

from ledgerloom.functions.money import MONEY_SQL
from ledgerloom.schemas import MEASURES, MONEY, REPORT, REPORT_LINE_KEYS, REPORT_PERIOD


def get_edition_bounds(lines: DataFrame) -> DataFrame:
    """Return the ids of each report's first and last edition, with one row per such file."""
    bounds = (
        lines.filter("line_no = 1")
        .groupBy("file_name")
        .agg(
            expr("min(struct(sent_at, file_id)).file_id AS first_id"),
            expr("max(struct(sent_at, file_id)).file_id AS last_id"),
        )
    )
    # Joining on file_id rather than file_name avoids skew when a report has very many editions.
    return bounds.selectExpr(
        "first_id",
        "last_id",
        "explode(array_distinct(array(first_id, last_id))) AS file_id",
    )


def add_edition_flags(lines: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """Add ``is_first`` and ``is_last``, reusing the result of ``get_edition_bounds`` if given."""
    bounds = get_edition_bounds(lines) if bounds is None else bounds
    return lines.join(bounds, "file_id", "left").selectExpr(
        *lines.columns,
        "file_id <=> first_id AS is_first",
        "file_id <=> last_id AS is_last",
    )


def get_latest_editions(lines: DataFrame) -> DataFrame:
    """Return the lines of each report's latest edition."""
    return add_edition_flags(lines).filter("is_last").drop("is_first", "is_last")


def consolidate(lines: DataFrame) -> DataFrame:
    """Aggregate the latest editions into one trial balance per period, with a ``files`` count."""
    return (
        get_latest_editions(lines)
        .filter("line_no > 1")
        .groupBy(*REPORT_PERIOD, *REPORT_LINE_KEYS)
        .agg(
            count_distinct("file_id").alias("files"),
            *(expr(f"CAST(sum({name}) AS {MONEY_SQL}) AS {name}") for name in MEASURES),
        )
    )


def diff_editions(lines: DataFrame) -> DataFrame:
    """Return the differences between each report's first and last edition.

    Lines are matched by ledger account, taking a file's earliest line for each. A line is 'added'
    or 'removed' as a whole; a matched line produces one 'changed' row per cell that differs.
    """
    line_struct = f"struct({', '.join(REPORT.names)})"
    cell_diffs = ", ".join(
        f"""struct('{field.name}' AS column_name, 'changed' AS edit,
                   {_format_cell_sql("old", field)} AS old_value, {_format_cell_sql("new", field)} AS new_value)"""
        for field in REPORT
    )
    line_diff = """struct(string(NULL) AS column_name, if(old IS NULL, 'added', 'removed') AS edit,
                           string(NULL) AS old_value, string(NULL) AS new_value)"""
    return (
        add_edition_flags(lines)
        .filter("line_no > 1 AND is_first <> is_last")
        .groupBy("file_name", "ledger_account")
        .agg(
            expr(f"min_by({line_struct}, line_no) FILTER (WHERE is_first) AS old"),
            expr(f"min_by({line_struct}, line_no) FILTER (WHERE is_last) AS new"),
        )
        .filter("NOT old <=> new")
        .selectExpr(
            "file_name",
            "ledger_account",
            f"inline(if(old IS NULL OR new IS NULL, array({line_diff}), array({cell_diffs})))",
        )
        .filter("edit <> 'changed' OR NOT old_value <=> new_value")
    )


def _format_cell_sql(struct_col: str, field: StructField) -> str:
    cell = f"{struct_col}.{field.name}"
    return (
        f"format_number({cell}, '0.00000000')"
        if field.dataType == MONEY
        else f"string({cell})"
    )
