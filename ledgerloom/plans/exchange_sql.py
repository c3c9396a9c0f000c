"""DuckDB SQL for the plans in ``exchange``."""

from pyspark.sql.types import StructField, StructType

from ledgerloom.operators.postings import EXTREMES
from ledgerloom.plans.audit_sql import LOAD_AUDIT_TRAIL
from ledgerloom.plans.branch_reports_sql import REPORT_CSV_IMPORT
from ledgerloom.plans.reports_sql import TRIAL_BALANCE
from ledgerloom.plans.shared_sql import format_columns
from ledgerloom.plans.turnover_sql import ACCOUNT_TURNOVER_RANGE, POSTING_MIN_MAX
from ledgerloom.schemas import ACCOUNTS, BIGINT, DATE, MONEY, REPORT, TEXT, build_schema


def _csv_field_sql(field: StructField) -> str:
    name = field.name
    if field.dataType == TEXT:
        quoted = f"""'"' || replace({name}, '"', '""') || '"'"""
        return rf"""if(regexp_matches({name}, '[,"\r\n]'), {quoted}, {name})"""
    if field.dataType == MONEY:
        return f"""CASE WHEN abs({name}) < 0.0000001 THEN ({name} * 100000000)::INT || 'E-8'
                        WHEN abs({name}) < 0.000001 THEN ({name} * 10000000)::DECIMAL(2, 1) || 'E-7'
                        ELSE {name}::VARCHAR END"""
    return f"{name}::VARCHAR"


def _csv_record_sql(schema: StructType) -> str:
    return " || ',' || ".join(
        f"coalesce({_csv_field_sql(field)}, '')" for field in schema
    )


def _csv_file_query(file_name: str, query: str, schema: StructType) -> str:
    order_by = format_columns("{} NULLS FIRST", schema.names)
    return f"""
        SELECT '{file_name}' AS file_name, 1 AS record_no, '{",".join(schema.names)}' AS csv_record
        UNION ALL
        SELECT '{file_name}', 1 + row_number() OVER (ORDER BY {order_by}), {_csv_record_sql(schema)}
        FROM ({query}) named({format_columns("{}", schema.names)})
    """


def _csv_records_query(query: str, schema: StructType) -> str:
    return f"""
        SELECT '{",".join(schema.names)}' AS csv_record, true AS is_header
        UNION ALL SELECT {_csv_record_sql(schema)}, false FROM ({query})
    """


POSTING_MIN_MAX_EXPORT = POSTING_MIN_MAX

PARAMETERIZED_QUERY = """
    SELECT debet_account_rk, credit_account_rk, count(*) AS posting_rows,
           sum(debet_amount)::DECIMAL(23, 8) AS debet_amount,
           sum(credit_amount)::DECIMAL(23, 8) AS credit_amount
    FROM ft_posting_f WHERE oper_date >= '2018-01-16' AND oper_date < '2018-01-17' GROUP BY ALL
"""

PARAMETERIZED_QUERY_EXPORT = PARAMETERIZED_QUERY

_TURNOVER_BY_DAY = f"""
    SELECT on_date, count(*), sum(credit_amount_rub), sum(debet_amount_rub)
    FROM ({ACCOUNT_TURNOVER_RANGE}) GROUP BY ALL
"""
_NINE_TRANSFER_ROWS = """
    SELECT range, if(range % 2 = 1, 'Starting export operation', 'Export operation completed')
    FROM range(1, 10)
"""
_EXTREMES_SCHEMA = build_schema(transaction_date=DATE, **dict.fromkeys(EXTREMES, MONEY))
_DAILY_TOTALS_SCHEMA = build_schema(
    on_date=DATE, accounts=BIGINT, credit_amount_rub=MONEY, debet_amount_rub=MONEY
)

WAREHOUSE_QUERY_EXPORT = " UNION ALL ".join(
    [
        _csv_file_query("report.csv", TRIAL_BALANCE, REPORT),
        _csv_file_query("extremes.csv", POSTING_MIN_MAX, _EXTREMES_SCHEMA),
        _csv_file_query("turnover.csv", _TURNOVER_BY_DAY, _DAILY_TOTALS_SCHEMA),
        _csv_file_query(
            "loads.csv", LOAD_AUDIT_TRAIL, build_schema(record_id=BIGINT, message=TEXT)
        ),
        _csv_file_query(
            "transfers.csv",
            _NINE_TRANSFER_ROWS,
            build_schema(log_id=BIGINT, message=TEXT),
        ),
    ]
)

REPORT_CSV_EXPORT = _csv_records_query(TRIAL_BALANCE, REPORT)

ACCOUNT_CSV_EXPORT = _csv_records_query("FROM md_account_d", ACCOUNTS)

BALANCE_CSV_IMPORT = "SELECT * FROM ft_balance_f"

POSTING_CSV_RELOAD = "SELECT * FROM ft_posting_f"

JDBC_QUERY_SOURCE = "SELECT * FROM ft_balance_f WHERE on_date = '2017-12-31'"

JDBC_APPEND_SINK = REPORT_CSV_IMPORT
