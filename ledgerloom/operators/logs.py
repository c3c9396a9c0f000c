"""Message templates, message chunking and parsing for the two audit logs."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    posexplode,
    when,
)

from ledgerloom.functions.days import DATE_PATTERN, to_calendar_date, micros_between
from ledgerloom.functions.text import pieces, parse_date_sql
from ledgerloom.operators.joins import join_skewed
from ledgerloom.operators.ordered import (
    find_chained_rows,
    running_max,
    add_running_aggregates,
    running_sum,
)
from ledgerloom.schemas import TURNOVER_MART

# Maximum message length per load log row, in characters.
MESSAGE_WIDTH = 4000

# Severity levels of the load log.
NOTICE, WARNING, ERROR, DEBUG = 1, 2, 3, 4

# The four messages of a load. Log readers depend on this exact wording.
LOAD_BEGIN = "[BEGIN] fill(i_OnDate => date '{day}');"
LOAD_DELETE = "delete on_date = {day}"
LOAD_INSERT = "insert"
LOAD_END = "[END] inserted {rows} rows."

# The start and completion messages of a transfer, by direction.
TRANSFER_MESSAGES = {
    "export": ("Starting export operation", "Export operation completed"),
    "import": ("Starting import operation", "Import operation completed"),
}

SESSION_KEYS = ("pid", "backend_start")

# In a load's log rows, ``application_name`` ends with this marker and the target mart's name.
MART_MARKER = " loading "


def build_load_start_messages(day: date) -> list[str]:
    """Return the messages that a load of ``day`` logs before writing any data."""
    return [
        template.format(day=day.isoformat())
        for template in (LOAD_BEGIN, LOAD_DELETE, LOAD_INSERT)
    ]


def chunk_messages(requests: DataFrame, width: int = MESSAGE_WIDTH) -> DataFrame:
    """Return one row per ``message`` chunk, with ``piece_no``. Null or empty text yields none."""
    other_cols = [name for name in requests.columns if name != "message"]
    chunks = requests.select(
        *other_cols, posexplode(pieces("message", width)).alias("index", "message")
    )
    return chunks.selectExpr(*other_cols, "index + 1 AS piece_no", "message")


def pieces_before(requests: DataFrame, width: int = MESSAGE_WIDTH) -> DataFrame:
    """Return each non-empty request's chunk count (``pieces``) and offset (``pieces_before``).

    Offsets follow request id order. Only lengths are shuffled, not the messages.
    """
    chunk_counts = requests.filter("message <> ''").selectExpr(
        "request_id", f"int((length(message) - 1) DIV {width}) + 1 AS pieces"
    )
    running_totals = add_running_aggregates(
        chunk_counts, [], ["request_id"], so_far=running_sum(col("pieces"))
    )
    return running_totals.selectExpr(
        "request_id", "pieces", "so_far - pieces AS pieces_before"
    )


def reassemble_messages(log: DataFrame, width: int = MESSAGE_WIDTH) -> DataFrame:
    """Rebuild each original message, with its first row's id and time and its ``pieces`` count.

    A row continues the previous row in its session if that row is full-width and has the same
    timestamp. Chunk sequences are found without the text, and only continuation rows are grouped.
    """
    metadata = log.selectExpr(
        *SESSION_KEYS, "record_id", "date_time", f"length(message) = {width} AS full"
    )
    is_continuation = expr("before.full AND before.date_time = date_time")
    continuations = find_chained_rows(
        metadata, SESSION_KEYS, ["record_id"], is_continuation
    ).selectExpr("record_id", "first.record_id AS first_id")
    tail_chunks = (
        log.join(continuations, "record_id")
        .groupBy(col("first_id").alias("record_id"))
        .agg(
            expr("sort_array(collect_list(struct(record_id, message))).message AS tail")
        )
    )
    first_chunks = log.join(continuations.select("record_id"), "record_id", "left_anti")
    return first_chunks.join(tail_chunks, "record_id", "left").selectExpr(
        "record_id",
        "date_time",
        "1 + coalesce(array_size(tail), 0) AS pieces",
        "concat_ws('', message, tail) AS message",
    )


def with_session_end(log: DataFrame) -> DataFrame:
    """Add ``ended_at``, the latest timestamp in the row's session."""
    session_ends = log.groupBy(*SESSION_KEYS).agg(F.max("date_time").alias("ended_at"))
    return join_skewed(log, session_ends, SESSION_KEYS)


def filter_log_by_mart(log: DataFrame, mart: str) -> DataFrame:
    """Drop log rows that belong to loads of other marts.

    Rows that name no mart, as in logs from other programs, cannot be attributed and are all kept.
    """
    app_name = coalesce("application_name", lit(""))
    return log.filter(
        ~app_name.contains(MART_MARKER) | app_name.endswith(MART_MARKER + mart)
    )


def parse_load_steps(log: DataFrame) -> DataFrame:
    """Parse each message into its ``step``, load date and row count, if any, dropping the text."""
    first_date = f"regexp_extract(message, '{DATE_PATTERN}', 0)"
    row_count = (
        r"regexp_extract(message, r'\A\[END\] inserted ([0-9]{1,18}) rows\.\z', 1)"
    )
    step = f"""CASE WHEN startswith(message, '[BEGIN]') THEN 'begin'
                    WHEN startswith(message, '[END]') THEN 'end'
                    WHEN message = '{LOAD_INSERT}' THEN 'insert' END"""
    return log.withColumn("step", expr(step)).selectExpr(
        *SESSION_KEYS,
        "record_id",
        "date_time",
        "step",
        f"if(step = 'begin', {parse_date_sql(first_date)}, NULL) AS load_date",
        f"if(step = 'end', try_cast({row_count} AS BIGINT), NULL) AS rows_inserted",
    )


def summarise_load_runs(steps: DataFrame) -> DataFrame:
    """Return one row per load in ``parse_load_steps``, with date, duration, row count and status.

    A load spans its session's rows from one begin to the next. It is 'completed' if it has an end,
    'emptied' if it only reached the insert, and 'aborted' otherwise.
    """
    latest_begin_id = running_max(expr("if(step = 'begin', record_id, NULL)"))
    first_end = (
        "min(struct(record_id, date_time, rows_inserted)) FILTER (WHERE step = 'end')"
    )
    return (
        add_running_aggregates(
            steps.filter("step IS NOT NULL"),
            SESSION_KEYS,
            ["record_id"],
            begin_id=latest_begin_id,
        )
        .filter("begin_id IS NOT NULL")
        .groupBy(*SESSION_KEYS, "begin_id")
        .agg(
            expr("max(date_time) FILTER (WHERE step = 'begin') AS started_at"),
            expr("max(load_date) AS load_date"),
            expr("bool_or(step = 'insert') AS reached_insert"),
            expr(f"{first_end} AS finish"),
        )
        .withColumn("duration_micros", micros_between("started_at", "finish.date_time"))
        .selectExpr(
            "begin_id AS record_id",
            *SESSION_KEYS,
            "started_at",
            "load_date",
            "duration_micros",
            "finish.rows_inserted",
            """CASE WHEN finish IS NOT NULL THEN 'completed'
                    WHEN reached_insert THEN 'emptied'
                    ELSE 'aborted' END AS status""",
        )
    )


def find_stale_days(log: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the posting days whose turnover needs loading, according to the load log.

    A day is 'never_loaded' without a completed load, and 'outdated' if postings were entered after
    its last completed load began. ``missed_rows`` counts the posting rows not yet loaded.
    """
    runs = summarise_load_runs(parse_load_steps(filter_log_by_mart(log, TURNOVER_MART)))
    completed_runs = runs.filter("status = 'completed' AND load_date IS NOT NULL")
    # Safe to broadcast: one row per calendar day, regardless of log size.
    last_loads = broadcast(
        completed_runs.groupBy(col("load_date").alias("on_date")).agg(
            count("*").alias("loads"), F.max("started_at").alias("last_loaded_at")
        )
    )
    return (
        postings.filter("oper_date IS NOT NULL")
        .withColumn("on_date", to_calendar_date("oper_date"))
        .join(last_loads, "on_date", "left")
        .filter("loads IS NULL OR entered_at > last_loaded_at")
        .withColumn("finding", expr("if(loads IS NULL, 'never_loaded', 'outdated')"))
        .groupBy("on_date", "finding", "last_loaded_at")
        .agg(count("*").alias("missed_rows"))
    )


def suspect_loads(runs: DataFrame, max_duration: timedelta) -> DataFrame:
    """Return timestamped loads that exceeded ``max_duration`` ('slow') or lack an end ('no_end')."""
    max_micros = max_duration // timedelta(microseconds=1)
    alert = f"""CASE WHEN status <> 'completed' THEN 'no_end'
                     WHEN duration_micros > {max_micros} THEN 'slow' END AS alert"""
    flagged = runs.selectExpr("record_id", *SESSION_KEYS, "started_at", alert)
    return flagged.dropna(subset=["started_at", "alert"])


def find_overdue_loads(
    suspect_runs: DataFrame, now: datetime, max_duration: timedelta
) -> DataFrame:
    """Return the suspect loads that started more than ``max_duration`` before ``now``."""
    overdue = suspect_runs.filter(f"started_at < TIMESTAMP_NTZ'{now - max_duration}'")
    return overdue.select("record_id", "pid", "started_at", "alert")


def count_daily_transfers(log: DataFrame) -> DataFrame:
    """Count started and completed transfers per day and direction, with running ``unfinished``."""
    start_messages = [start for start, _ in TRANSFER_MESSAGES.values()]
    direction = coalesce(
        *(
            when(col("message").isin(*messages), name)
            for name, messages in TRANSFER_MESSAGES.items()
        )
    )
    is_start = col("message").isin(start_messages)
    running_window = Window.partitionBy("direction").orderBy("log_date")
    return (
        log.withColumns(
            {"log_date": col("log_time").cast("date"), "direction": direction}
        )
        .dropna(subset=["log_date", "direction"])
        .groupBy("log_date", "direction")
        .agg(
            count_if(is_start).alias("started"), count_if(~is_start).alias("completed")
        )
        .withColumn(
            "unfinished", F.sum(col("started") - col("completed")).over(running_window)
        )
    )
