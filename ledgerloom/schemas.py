"""Explicit schemas for the source tables, marts and logs. Schema inference is never used."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# MONEY * RATE yields decimal(38,16), the widest product Spark computes without precision loss.
MONEY = DecimalType(23, 8)
RATE = DecimalType(14, 8)

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()


def build_schema(*schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``schemas``, followed by ``columns``."""
    fields = [field for schema in schemas for field in schema]
    return StructType(
        fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to ``schema`` by column name, filling missing columns with null.

    Raises ``ValueError`` for columns not in the schema, as dropping them would silently lose data.
    """
    source_columns = {name.lower(): quoted(name) for name in df.columns}
    extra_columns = sorted(
        source_columns.keys() - {name.lower() for name in schema.names}
    )
    if extra_columns:
        raise ValueError(f"the target has no columns named {extra_columns}")
    return df.selectExpr(
        *(
            f"CAST({source_columns.get(field.name.lower(), 'NULL')} AS {field.dataType.simpleString()})"
            f" AS {quoted(field.name)}"
            for field in schema
        )
    )


VALIDITY_COLUMNS = {"data_actual_date": DATE, "data_actual_end_date": DATE}
ACCOUNT_ATTRIBUTES = {"account_number": TEXT, "char_type": TEXT, "currency_rk": BIGINT}

POSTINGS = build_schema(
    posting_id=BIGINT,
    oper_date=TIME,
    credit_account_rk=BIGINT,
    debet_account_rk=BIGINT,
    credit_amount=MONEY,
    debet_amount=MONEY,
    entered_at=TIME,
)

# Postings may be partitioned by the date of ``oper_date``, in "day=YYYY-MM-DD" directories.
DAY_PARTITION_COLUMN = "day"

BALANCES = build_schema(on_date=DATE, account_rk=BIGINT, balance_out=MONEY)
ACCOUNTS = build_schema(account_rk=BIGINT, **ACCOUNT_ATTRIBUTES, **VALIDITY_COLUMNS)
CURRENCIES = build_schema(currency_rk=BIGINT, currency_code=TEXT, **VALIDITY_COLUMNS)
RATES = build_schema(currency_rk=BIGINT, reduced_cource=RATE, **VALIDITY_COLUMNS)
CHART_OF_ACCOUNTS = build_schema(
    ledger_account=INT, chapter=TEXT, start_date=DATE, end_date=DATE
)

ACCOUNT_CHANGES = build_schema(
    change_id=BIGINT,
    account_rk=BIGINT,
    effective_date=DATE,
    change_type=TEXT,
    **ACCOUNT_ATTRIBUTES,
)
BALANCE_FIXES = build_schema(
    fix_id=BIGINT, account_rk=BIGINT, on_date=TEXT, balance_out=TEXT
)
REPORT_FILES = build_schema(
    file_id=BIGINT, file_name=TEXT, sent_at=TIME, csv_dialect=TEXT, csv_text=TEXT
)
LOAD_LOG = build_schema(
    record_id=BIGINT,
    date_time=TIME,
    pid=BIGINT,
    message=TEXT,
    message_type=INT,
    usename=TEXT,
    datname=TEXT,
    client_addr=TEXT,
    application_name=TEXT,
    backend_start=TIME,
)
LOG_REQUESTS = build_schema(request_id=BIGINT, message=TEXT, message_type=INT)
TRANSFER_LOG = build_schema(log_id=BIGINT, log_time=TIME, message=TEXT)

TURNOVER_MART = "dm_account_turnover_f"
TURNOVER_AMOUNTS = (
    "credit_amount",
    "credit_amount_rub",
    "debet_amount",
    "debet_amount_rub",
)
TURNOVER = build_schema(
    on_date=DATE, account_rk=BIGINT, **dict.fromkeys(TURNOVER_AMOUNTS, MONEY)
)

DAILY_BALANCES = build_schema(
    on_date=DATE,
    account_rk=BIGINT,
    char_type=TEXT,
    balance_in=MONEY,
    debet_amount=MONEY,
    credit_amount=MONEY,
    balance_out=MONEY,
)

# A trial balance line gives opening balance, debit turnover, credit turnover and closing balance,
# each for domestic currency, for foreign currency in roubles, and in total. In the storage and
# file exchange layout, every measure is followed by an unused placeholder column prefixed ``r_``.
REPORT_PERIOD = ("from_date", "to_date")
REPORT_LINE_KEYS = ("chapter", "ledger_account", "characteristic")
MEASURES = tuple(
    f"{metric}_{bucket}"
    for metric in ("balance_in", "turn_deb", "turn_cre", "balance_out")
    for bucket in ("rub", "val", "total")
)
REPORT_AMOUNTS = tuple(
    name for measure in MEASURES for name in (measure, f"r_{measure}")
)
REPORT = build_schema(
    **dict.fromkeys(REPORT_PERIOD, DATE),
    **dict.fromkeys(REPORT_LINE_KEYS, TEXT),
    **dict.fromkeys(REPORT_AMOUNTS, MONEY),
)
IMPORTED_REPORT = build_schema(build_schema(file_id=BIGINT, line_no=INT), REPORT)
REJECTED_FILES = build_schema(
    file_id=BIGINT, file_name=TEXT, status=TEXT, first_bad_line=INT
)

LEDGER_TABLES = {
    "ft_posting_f": POSTINGS,
    "ft_balance_f": BALANCES,
    "md_account_d": ACCOUNTS,
    "md_currency_d": CURRENCIES,
    "md_exchange_rate_d": RATES,
    "md_ledger_account_s": CHART_OF_ACCOUNTS,
}
INPUT_TABLES = {
    **LEDGER_TABLES,
    "stg_account_changes": ACCOUNT_CHANGES,
    "stg_balance_fixes": BALANCE_FIXES,
    "f101_files": REPORT_FILES,
    "lg_messages": LOAD_LOG,
    "lg_pending": LOG_REQUESTS,
    "import_export_logs": TRANSFER_LOG,
}
