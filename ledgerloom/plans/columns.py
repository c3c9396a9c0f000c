"""Derived columns used by the jobs, each returned alongside its source values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    date_add,
    date_format,
    date_sub,
    expr,
    last_day,
    lit,
    localtimestamp,
    nullif,
    substr,
    trunc,
)

from ledgerloom.functions.money import MONEY_SQL, to_roubles, to_money, coalesce_zero
from ledgerloom.functions.text import ledger_code, parse_date_sql
from ledgerloom.operators.logs import LOAD_DELETE, MESSAGE_WIDTH
from ledgerloom.operators.postings import completeness_status
from ledgerloom.operators.turnover import valued_legs
from ledgerloom.operators.versions import END, START
from ledgerloom.rules import CORRECTED, LEDGER_CODE_LENGTH
from ledgerloom.sources.ledger import Ledger, read_table


def account_number_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each account number into its ledger account prefix and the remaining suffix."""
    suffix = substr("account_number", lit(LEDGER_CODE_LENGTH + 1))
    return read_table(spark, data_dir, "md_account_d").select(
        "account_number",
        ledger_code().alias("ledger_account"),
        suffix.alias("personal_part"),
    )


def message_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending message's character count and whether it needs multiple log rows."""
    return read_table(spark, data_dir, "lg_pending").selectExpr(
        "request_id",
        "length(message) AS characters",
        f"characters > {MESSAGE_WIDTH} AS is_cut",
    )


def reload_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the reload log message for each posting's date, or null if the date is null."""
    message = concat(lit(LOAD_DELETE.format(day="")), expr("string(date(oper_date))"))
    postings = read_table(spark, data_dir, "ft_posting_f")
    return postings.select("posting_id", message.alias("message"))


def posting_day_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each posting's date as a YYYY-MM-DD string."""
    date_str = date_format(col("oper_date").cast("date"), "yyyy-MM-dd")
    return read_table(spark, data_dir, "ft_posting_f").select(
        "posting_id", date_str.alias("day_text")
    )


def account_key_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each account version's key to an unpadded string, as used in logs and exports."""
    accounts = read_table(spark, data_dir, "md_account_d")
    return accounts.selectExpr("account_rk", "string(account_rk) AS key_text")


def posting_month_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first day of each posting's reporting month."""
    postings = read_table(spark, data_dir, "ft_posting_f")
    return postings.select("posting_id", trunc("oper_date", "month").alias("from_date"))


def posting_month_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last day of each posting's reporting month."""
    postings = read_table(spark, data_dir, "ft_posting_f")
    return postings.select("posting_id", last_day("oper_date").alias("to_date"))


def days_around_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which adjacent account versions must end and start to avoid gaps."""
    return read_table(spark, data_dir, "md_account_d").select(
        "account_rk",
        date_sub(START, 1).alias("day_before"),
        date_add(END, 1).alias("day_after"),
    )


def fix_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manual correction's raw and parsed date (null unless a valid YYYY-MM-DD)."""
    fixes = read_table(spark, data_dir, "stg_balance_fixes")
    return fixes.selectExpr(
        "fix_id", "on_date AS date_text", f"{parse_date_sql('on_date')} AS fix_date"
    )


def stamped_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending message's request ID with the current local timestamp."""
    requests = read_table(spark, data_dir, "lg_pending")
    return requests.select("request_id", localtimestamp().alias("date_time"))


def amounts_or_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace null posting amounts with 0, as the min/max and balance calculations do."""
    amounts = (
        coalesce_zero(name).alias(name) for name in ("credit_amount", "debet_amount")
    )
    return read_table(spark, data_dir, "ft_posting_f").select("posting_id", *amounts)


def fixes_without_empty_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace empty strings in manual corrections with null, as a CSV round trip would."""
    normalized_columns = (
        nullif(name, lit("")).alias(name) for name in ("on_date", "balance_out")
    )
    return read_table(spark, data_dir, "stg_balance_fixes").select(
        "fix_id", *normalized_columns
    )


def posting_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's completeness status: accepted, or the first failed null check."""
    postings = read_table(spark, data_dir, "ft_posting_f")
    return postings.select("posting_id", completeness_status().alias("status"))


def credit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each posting's credit side as a turnover row, with a money-typed null debit."""
    return read_table(spark, data_dir, "ft_posting_f").selectExpr(
        "credit_account_rk AS account_rk",
        "credit_amount",
        f"CAST(NULL AS {MONEY_SQL}) AS debet_amount",
    )


def rounding_per_leg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each leg's exact and stored rouble amounts and the rounding difference."""
    exact_rub = to_roubles("amount")
    return valued_legs(Ledger.from_parquet(spark, data_dir), CORRECTED).select(
        "posting_id",
        "side",
        exact_rub.alias("exact_rub"),
        "amount_rub",
        (to_money(exact_rub) - exact_rub.cast("decimal(31,16)"))
        .cast("decimal(17,16)")
        .alias("rounding"),
    )
