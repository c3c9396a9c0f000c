"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The reference queries use simple unions, fan-out joins and full-partition windows to independently
verify the single-scan, weighting and slicing optimizations in the Spark code.
"""

MONEY = "DECIMAL(23, 8)"

DISTINCT_POSTINGS = "(SELECT DISTINCT * FROM ft_posting_f)"

COMPLETE_POSTINGS = f"""(
    SELECT * FROM {DISTINCT_POSTINGS}
    WHERE oper_date IS NOT NULL AND credit_account_rk IS NOT NULL AND debet_account_rk IS NOT NULL
      AND credit_amount IS NOT NULL AND debet_amount IS NOT NULL
)"""

MIN_MAX_AGGREGATES = """
    min(coalesce(credit_amount, 0)) AS min_credit_amount,
    max(coalesce(credit_amount, 0)) AS max_credit_amount,
    min(coalesce(debet_amount, 0)) AS min_debit_amount,
    max(coalesce(debet_amount, 0)) AS max_debit_amount
"""

MERGED_ACCOUNTS = """
    WITH winners AS (
        SELECT DISTINCT ON (account_rk, effective_date) * FROM stg_account_changes
        WHERE account_rk IS NOT NULL AND effective_date <= '2050-12-31'
          AND change_type IN ('U', 'C')
        ORDER BY change_id DESC
    )
    SELECT account_rk, account_number, char_type, currency_rk, data_actual_date,
           CASE WHEN data_actual_date < first_change AND data_actual_end_date >= first_change
                THEN first_change - 1 ELSE data_actual_end_date END AS data_actual_end_date,
           NULL::BIGINT AS change_id
    FROM md_account_d
    LEFT JOIN (SELECT account_rk, min(effective_date) AS first_change FROM winners GROUP BY 1)
    USING (account_rk)
    WHERE first_change IS NULL OR data_actual_date IS NULL OR data_actual_date < first_change
    UNION ALL
    SELECT account_rk, account_number, char_type, currency_rk, effective_date,
           coalesce((SELECT min(n.effective_date) - 1 FROM winners n
                     WHERE n.account_rk = w.account_rk AND n.effective_date > w.effective_date),
                    DATE '2050-12-31'),
           change_id
    FROM winners w WHERE change_type = 'U'
"""


def legs(postings: str = "ft_posting_f") -> str:
    """Build a subquery that unpivots each posting row into a credit leg and a debit leg."""
    return f"""(
        SELECT posting_id, oper_date, oper_date::DATE AS on_date, 'credit' AS side,
               credit_account_rk AS account_rk, debet_account_rk AS other_account_rk,
               credit_amount AS amount
        FROM {postings}
        UNION ALL
        SELECT posting_id, oper_date, oper_date::DATE, 'debit',
               debet_account_rk, credit_account_rk, debet_amount
        FROM {postings}
    )"""


def valid(alias: str, day: str) -> str:
    """Build a predicate checking that the version in ``alias`` is valid on ``day``."""
    return f"{day} BETWEEN {alias}.data_actual_date AND {alias}.data_actual_end_date"


def as_of_lookup_sql(table: str, column: str, key: str, value: str, day: str) -> str:
    """Build a scalar subquery for ``column`` as of ``day`` where ``key`` equals ``value``."""
    return f"""(
        SELECT v.{column} FROM {table} v
        WHERE v.{key} = {value} AND v.{column} IS NOT NULL AND {valid("v", day)}
        ORDER BY v.data_actual_date DESC, v.{column} DESC LIMIT 1
    )"""


def account_attribute_sql(column: str, account: str, day: str) -> str:
    """Build a scalar subquery for an account attribute as of ``day``."""
    return as_of_lookup_sql("md_account_d", column, "account_rk", account, day)


def effective_rate_sql(currency: str, day: str) -> str:
    """Build a scalar subquery for a currency's exchange rate as of ``day``."""
    return as_of_lookup_sql(
        "md_exchange_rate_d", "reduced_cource", "currency_rk", currency, day
    )


def rate_or_default_sql(currency: str, day: str) -> str:
    """Build an expression for a currency's exchange rate as of ``day``, defaulting to 1."""
    return f"coalesce({effective_rate_sql(currency, day)}, 1)::DECIMAL(14, 8)"


def date_text(text: str) -> str:
    """Build an expression that parses ``text`` as a YYYY-MM-DD date, or null if invalid."""
    matches_format = (
        f"regexp_full_match({text}, ' *[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} *')"
    )
    return f"CASE WHEN {matches_format} AND trim({text}) >= '0001' THEN try_cast(trim({text}) AS DATE) END"


def parse_amount_sql(text: str) -> str:
    """Build an expression that parses ``text`` as an amount, or null if invalid."""
    matches_format = (
        f"regexp_full_match({text}, ' *[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)? *')"
    )
    return f"CASE WHEN {matches_format} THEN try_cast(trim({text}) AS {MONEY}) END"


def format_columns(template: str, columns) -> str:
    """Format ``template`` with each column name and join the results with commas."""
    return ", ".join(template.format(name) for name in columns)


def null_safe_equals_sql(left: str, right: str, columns) -> str:
    """Build a null-safe equality predicate on ``columns`` between two table aliases."""
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}" for name in columns
    )


RATE_CALENDAR = f"""
    WITH days AS (
        SELECT currency_rk, DATE '2017-12-01' + unnest(range(90))::INT AS on_date
        FROM (SELECT currency_rk FROM md_currency_d
              UNION SELECT currency_rk FROM md_exchange_rate_d)
        WHERE currency_rk IS NOT NULL
    ), dated AS (
        SELECT d.currency_rk, on_date,
               max(least(on_date, data_actual_end_date)) FILTER (reduced_cource IS NOT NULL)
                   AS rate_date,
               (count(*) FILTER (on_date <= data_actual_end_date))::INT AS valid_rows
        FROM days d LEFT JOIN md_exchange_rate_d r
          ON r.currency_rk = d.currency_rk AND reduced_cource IS NOT NULL
         AND data_actual_date <= on_date AND data_actual_date <= data_actual_end_date
        GROUP BY ALL
    )
    SELECT currency_rk, on_date,
           {effective_rate_sql("d.currency_rk", "rate_date")} AS rate, rate_date, valid_rows
    FROM dated d
"""
