"""Strict parsing of manually entered dates and amounts, and other string expressions.

Spark's casts are lenient: they accept '2018-1' as a date and '.5' as a number. These parsers
validate the format first. They return SQL strings so that they can also be used in SQL lambdas.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, regexp_extract_all

from ledgerloom.functions.days import DATE_PATTERN
from ledgerloom.functions.money import MONEY_SQL
from ledgerloom.rules import LEDGER_CODE_LENGTH

_DATE_TEXT_PATTERN = rf"\A *(?!0000){DATE_PATTERN} *\z"
_PLAIN_NUMBER_PATTERN = r"\A *[+-]?[0-9]++(?:\.[0-9]++)? *\z"
_SCIENTIFIC_NUMBER_PATTERN = r"\A *[+-]?[0-9]++(?:\.[0-9]++)?[eE][+-]?[0-9]++ *\z"

# Matches zero with any exponent, or any digits with an exponent of -100000 or less. A cast would
# reject these, or spend minutes computing the power of ten.
_ROUNDS_TO_ZERO_PATTERN = r"\A *[+-]?[0.]++[eE]|[eE]-0*[1-9][0-9]{5}"


def parse_date_sql(text_expr: str) -> str:
    """Return SQL that parses ``text_expr`` as a YYYY-MM-DD date, yielding null if it is invalid."""
    return f"CASE WHEN {text_expr} RLIKE r'{_DATE_TEXT_PATTERN}' THEN try_cast({text_expr} AS DATE) END"


def parse_money_sql(text_expr: str) -> str:
    """Return SQL that parses ``text_expr`` as an amount, yielding null on bad input or overflow."""
    cast_sql = f"try_cast({text_expr} AS {MONEY_SQL})"
    return f"""CASE
        WHEN {text_expr} RLIKE r'{_PLAIN_NUMBER_PATTERN}' THEN {cast_sql}
        WHEN {text_expr} RLIKE r'{_SCIENTIFIC_NUMBER_PATTERN}'
        THEN if({text_expr} RLIKE r'{_ROUNDS_TO_ZERO_PATTERN}', 0, {cast_sql})
    END"""


def ledger_code(account_number: str = "account_number") -> Column:
    """Extract the ledger account code from an account number's prefix, as a string."""
    return expr(f"left({account_number}, {LEDGER_CODE_LENGTH})")


def pieces(column: str, chunk_size: int) -> Column:
    """Split a string column into chunks of up to ``chunk_size`` characters in a single pass."""
    return regexp_extract_all(column, lit(f"(?s).{{1,{chunk_size}}}"), 0)
