"""DuckDB SQL for the plans in ``branch_reports``."""

from ledgerloom.plans.shared_sql import (
    MONEY,
    date_text,
    format_columns,
    parse_amount_sql,
    null_safe_equals_sql,
)
from ledgerloom.schemas import (
    MEASURES,
    REPORT,
    REPORT_AMOUNTS,
    REPORT_LINE_KEYS,
    REPORT_PERIOD,
)

COLUMNS = format_columns("{}", REPORT.names)

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^,"]*)'
_CLOSING_COLUMNS = MEASURES[9:]

# Defines the CTEs ``verdicts``, ``editions`` (accepted files) and ``accepted`` (their data lines).
PARSED_FILES = rf"""
    WITH texts AS (
        SELECT file_id, csv_dialect IS NOT DISTINCT FROM 'quoted' AS quoted,
               regexp_split_to_array(regexp_replace(csv_text, '\r?\n\z', ''), '\r?\n') AS parts
        FROM f101_files WHERE csv_text <> ''
    ), lines AS (
        SELECT *, regexp_full_match(line, '({_CSV_FIELD_PATTERN},)+') AS well_quoted,
               regexp_extract_all(line, '{_CSV_FIELD_PATTERN},', 1) AS fields
        FROM (SELECT file_id, quoted, unnest(parts) || ',' AS line,
                     generate_subscripts(parts, 1)::INT AS line_no FROM texts)
    ), fields AS (
        SELECT file_id, line_no, place,
               CASE WHEN quoted AND field = 'NULL' THEN NULL
                    WHEN field[1] = '"' THEN nullif(replace(field[2:-2], '""', '"'), '')
                    ELSE nullif(field, '') END AS text
        FROM (SELECT file_id, line_no, quoted, unnest(fields) AS field,
                     generate_subscripts(fields, 1) AS place FROM lines)
    ), header AS (
        SELECT file_id, place, if(strlen(text) = length(text), lower(text), '') AS name
        FROM fields WHERE line_no = 1
    ), cells AS (
        SELECT file_id, line_no, name, text,
               {date_text("text")} AS day, {parse_amount_sql("text")} AS amount
        FROM fields JOIN header USING (file_id, place) WHERE line_no > 1
    ), faults AS (
        SELECT file_id, 1 AS line_no, 'bad_header' AS fault FROM header GROUP BY file_id
        HAVING count(DISTINCT name) FILTER (name IN {tuple(REPORT.names)}) < count(*)
        UNION ALL
        SELECT l.file_id, l.line_no, if(l.line_no = 1, 'bad_header', 'bad_line')
        FROM lines l JOIN lines h ON h.file_id = l.file_id AND h.line_no = 1
        WHERE NOT l.well_quoted OR len(l.fields) <> len(h.fields)
        UNION ALL
        SELECT file_id, line_no, 'bad_value' FROM cells
        WHERE text IS NOT NULL AND (name IN {REPORT_PERIOD} AND day IS NULL
                                    OR name IN {REPORT_AMOUNTS} AND amount IS NULL)
    ), verdicts AS (
        SELECT file_id, if(parts IS NULL, 'empty', coalesce(fault, 'ok')) AS status,
               line_no AS first_bad_line, coalesce(len(parts) - 1, 0)::INT AS data_lines
        FROM f101_files LEFT JOIN texts USING (file_id)
        LEFT JOIN (SELECT DISTINCT ON (file_id) * FROM faults ORDER BY ALL) USING (file_id)
    ), editions AS (
        SELECT file_id, file_name, csv_dialect IS NOT DISTINCT FROM 'quoted' AS quoted,
               lag(file_id) OVER sent IS NULL AS is_first,
               lead(file_id) OVER sent IS NULL AS is_last
        FROM f101_files JOIN verdicts USING (file_id) WHERE status = 'ok'
        WINDOW sent AS (PARTITION BY file_name ORDER BY sent_at NULLS FIRST, file_id)
    ), accepted AS (
        SELECT editions.*, line_no,
               {format_columns("max(day) FILTER (name = '{0}') AS {0}", REPORT_PERIOD)},
               {format_columns("max(text) FILTER (name = '{0}') AS {0}", REPORT_LINE_KEYS)},
               {format_columns("max(amount) FILTER (name = '{0}') AS {0}", REPORT_AMOUNTS)}
        FROM editions JOIN cells USING (file_id) GROUP BY ALL
    )
"""

REPORT_FILE_VALIDATION = f"{PARSED_FILES} SELECT * FROM verdicts"

REPORT_CSV_IMPORT = f"""
    {PARSED_FILES} SELECT file_id, line_no, {COLUMNS} FROM accepted WHERE NOT quoted
"""

CSV_QUOTED_NULL_SOURCE = f"""
    {PARSED_FILES} SELECT file_id, line_no, {COLUMNS} FROM accepted WHERE quoted
"""

CSV_ROUNDTRIP_DIFF = f"""
    {PARSED_FILES}
    SELECT file_name, {COLUMNS} FROM accepted
    EXCEPT SELECT file_name, {COLUMNS} FROM accepted WHERE is_first
"""

LINES_NEW_IN_LAST_EDITION = f"""
    {PARSED_FILES}
    SELECT file_name, {COLUMNS} FROM accepted WHERE is_last
    EXCEPT SELECT file_name, {COLUMNS} FROM accepted WHERE is_first
"""

REPORT_EDIT_DIFF = f"""
    {PARSED_FILES}, earliest AS (
        FROM accepted
        QUALIFY row_number() OVER (PARTITION BY file_id, ledger_account ORDER BY line_no) = 1
    ), matched AS (
        SELECT coalesce(o.file_name, n.file_name) AS file_name,
               coalesce(o.ledger_account, n.ledger_account) AS ledger_account,
               CASE WHEN o.file_id IS NULL THEN 'added'
                    WHEN n.file_id IS NULL THEN 'removed' ELSE 'changed' END AS edit,
               [{format_columns("o.{}::VARCHAR", REPORT.names)}] AS old_values,
               [{format_columns("n.{}::VARCHAR", REPORT.names)}] AS new_values
        FROM (FROM earliest WHERE is_first) o
        FULL JOIN (FROM earliest WHERE is_last) n
               ON {null_safe_equals_sql("o", "n", ["file_name", "ledger_account"])}
    )
    FROM (
        SELECT file_name, ledger_account, unnest({REPORT.names}) AS column_name, edit,
               unnest(old_values) AS old_value, unnest(new_values) AS new_value
        FROM matched WHERE edit = 'changed'
    ) WHERE old_value IS DISTINCT FROM new_value
    UNION ALL
    SELECT file_name, ledger_account, NULL, edit, NULL, NULL FROM matched WHERE edit <> 'changed'
"""

REPORT_CONSOLIDATION = f"""
    {PARSED_FILES}
    SELECT {format_columns("{}", REPORT_PERIOD + REPORT_LINE_KEYS)}, count(DISTINCT file_id) AS files,
           {format_columns(f"sum({{0}})::{MONEY} AS {{0}}", MEASURES)}
    FROM accepted WHERE is_last GROUP BY ALL
"""

CONSOLIDATED_REPORT_LAYOUT = f"""
    SELECT {format_columns("{}", REPORT_PERIOD + REPORT_LINE_KEYS)},
           {format_columns(f"{{0}}, NULL::{MONEY} AS r_{{0}}", MEASURES)}
    FROM ({REPORT_CONSOLIDATION})
"""

BRANCH_LINES_OF_MONTH = f"""
    {PARSED_FILES}
    SELECT file_id, line_no, {COLUMNS} FROM accepted
    WHERE from_date = '2017-09-01' AND to_date = '2017-09-30'
"""

_CLOSING_BALANCE_TEMPLATE = f"""
    (coalesce(balance_in_{{0}}, 0) + CASE characteristic WHEN 'A' THEN 1 WHEN 'P' THEN -1 END
     * (coalesce(turn_deb_{{0}}, 0) - coalesce(turn_cre_{{0}}, 0)))::{MONEY} AS new_{{0}}
"""

RECOMPUTE_STORED_COLUMNS = f"""
    {PARSED_FILES}
    SELECT file_id, line_no, characteristic,
           {format_columns("new_{0} AS balance_out_{0}", ["rub", "val", "total"])},
           (new_rub, new_val, new_total) IS DISTINCT FROM ({format_columns("r.{}", _CLOSING_COLUMNS)}) AS changed
    FROM (
        SELECT *, {format_columns(_CLOSING_BALANCE_TEMPLATE, ["rub", "val"])},
               coalesce(new_rub + new_val, 0)::{MONEY} AS new_total
        FROM accepted
    ) r
"""

_IN_CHART = """
    FROM md_ledger_account_s c
    WHERE c.ledger_account::VARCHAR = r.ledger_account AND r.to_date BETWEEN start_date AND end_date
"""

REPORT_LINE_CONTROLS = f"""
    {PARSED_FILES}
    SELECT file_id, line_no, 'period' AS finding FROM accepted
    WHERE (from_date = date_trunc('month', to_date) AND to_date = last_day(to_date)) IS NOT TRUE
    UNION ALL SELECT file_id, line_no, 'ledger_account' FROM accepted r
    WHERE NOT EXISTS ({_IN_CHART})
    UNION ALL SELECT file_id, line_no, 'chapter' FROM accepted r
    WHERE EXISTS ({_IN_CHART}) AND NOT EXISTS ({_IN_CHART} AND {null_safe_equals_sql("c", "r", ["chapter"])})
    UNION ALL SELECT file_id, line_no, 'characteristic' FROM accepted
    WHERE coalesce(characteristic, '') NOT IN ('A', 'P')
    UNION ALL SELECT file_id, line_no, 'repeated' FROM accepted r
    WHERE EXISTS (FROM accepted e WHERE e.line_no < r.line_no
                  AND {null_safe_equals_sql("e", "r", ["file_id", *REPORT_PERIOD, *REPORT_LINE_KEYS])})
    UNION ALL SELECT file_id, line_no, 'closing' FROM ({RECOMPUTE_STORED_COLUMNS}) WHERE changed
"""
