"""Test that loads overwrite only their target periods, tolerate failures and log accurately."""

import pytest
from pyspark.errors import ArithmeticException

from ledgerloom import CORRECTED, Warehouse
from ledgerloom.jobs import loads
from ledgerloom.jobs.audit import log_message, append_log_messages
from ledgerloom.jobs.month_close import StepFailedError, close_month
from ledgerloom.operators import logs
from ledgerloom.plans.columns import stamped_requests
from ledgerloom.schemas import LOG_REQUESTS, POSTINGS, TURNOVER
from ledgerloom.sources.tables import Table
from tests.hand_ledger import (
    SAMPLE_TABLES,
    EXPECTED_SAMPLE_TURNOVER,
    OVERFLOWING_POSTING,
    make_sample_ledger,
)
from tests.support import (
    assert_rows,
    collect_multiset,
    day,
    files_of,
    make_dataframe,
    get_log_messages,
)

NINTH = day("2018-01-09")
TENTH = day("2018-01-10")
MID_JANUARY = day("2018-01-15")


def get_load_outcomes(warehouse):
    runs_df = logs.summarise_load_runs(
        logs.parse_load_steps(warehouse.load_log.read())
    ).orderBy("record_id")
    return [(run.load_date, run.rows_inserted, run.status) for run in runs_df.collect()]


def test_turnover_load_is_idempotent(spark, warehouse):
    for _ in range(2):
        counts = loads.load_turnover(
            warehouse, make_sample_ledger(spark), [NINTH, TENTH, MID_JANUARY]
        )
    assert counts == {NINTH: 2, TENTH: 2, MID_JANUARY: 0}
    assert_rows(warehouse.turnover.read(), EXPECTED_SAMPLE_TURNOVER)
    assert_rows(
        warehouse.load_log.read().select("record_id"), [(n,) for n in range(1, 25)]
    )


def test_load_logs_four_fully_populated_rows(spark, warehouse):
    loads.load_turnover(warehouse, make_sample_ledger(spark), [NINTH])
    assert get_log_messages(warehouse.load_log) == [
        "[BEGIN] fill(i_OnDate => date '2018-01-09');",
        "delete on_date = 2018-01-09",
        "insert",
        "[END] inserted 2 rows.",
    ]
    assert warehouse.load_log.read().dropna().count() == 4


def test_empty_result_clears_only_target_partition(spark, warehouse):
    loads.load_turnover(warehouse, make_sample_ledger(spark), [NINTH, TENTH])
    unaffected_files = files_of(warehouse.turnover, "on_date=2018-01-09")
    ledger_without_postings = make_sample_ledger(spark, ft_posting_f=[])
    assert loads.load_turnover(warehouse, ledger_without_postings, [TENTH]) == {
        TENTH: 0
    }
    assert_rows(warehouse.turnover.read(), EXPECTED_SAMPLE_TURNOVER[:2])
    assert files_of(warehouse.turnover, "on_date=2018-01-09") == unaffected_files


def test_failed_load_preserves_existing_rows_and_logs_no_completion(spark, warehouse):
    loads.load_turnover(warehouse, make_sample_ledger(spark), [TENTH])
    with pytest.raises(ArithmeticException):
        loads.load_turnover(
            warehouse,
            make_sample_ledger(spark, ft_posting_f=[OVERFLOWING_POSTING]),
            [TENTH],
        )
    assert_rows(warehouse.turnover.read(), EXPECTED_SAMPLE_TURNOVER[2:])
    assert [rows_inserted for _, rows_inserted, _ in get_load_outcomes(warehouse)] == [
        2,
        None,
    ]


def test_report_load_overwrites_only_target_month_and_preserves_it_on_failure(
    spark, warehouse
):
    ledger = make_sample_ledger(spark)
    december = day("2017-12-31")
    assert loads.load_months(warehouse, ledger, [december, MID_JANUARY]) == {
        december: 1,
        MID_JANUARY: 3,
    }
    rows_before = collect_multiset(warehouse.report.read())

    overflowing_ledger = make_sample_ledger(
        spark, ft_balance_f=[("2017-12-31", 2, 10**14)]
    )
    with pytest.raises(ArithmeticException):
        loads.load_reports(warehouse, overflowing_ledger, [MID_JANUARY])
    assert collect_multiset(warehouse.report.read()) == rows_before

    loads.load_reports(warehouse, ledger, [MID_JANUARY], CORRECTED)
    assert (
        warehouse.report.read().count() == 4
        and collect_multiset(warehouse.report.read()) != rows_before
    )

    loads.load_reports(
        warehouse, make_sample_ledger(spark, md_account_d=[]), [MID_JANUARY]
    )
    assert_rows(warehouse.report.read().select("to_date"), [(december,)])


def test_backfill_resumes_without_reloading_completed_days(spark, warehouse):
    unknown_account_posting = (4, "2018-01-15", 99, 99, 1, 1)
    ledger = make_sample_ledger(
        spark, ft_posting_f=[*SAMPLE_TABLES["ft_posting_f"], unknown_account_posting]
    )
    assert loads.backfill_turnover(warehouse, ledger, stop_after=NINTH) == [NINTH]
    completed_files = files_of(warehouse.turnover, "on_date=2018-01-09")
    partial_write_df = make_dataframe(
        spark, TURNOVER, [EXPECTED_SAMPLE_TURNOVER[2], ("2018-01-15", 1, 1)]
    )
    warehouse.turnover.append(partial_write_df)

    assert loads.backfill_turnover(warehouse, ledger, days_per_step=1) == [
        TENTH,
        MID_JANUARY,
    ]
    assert_rows(warehouse.turnover.read(), EXPECTED_SAMPLE_TURNOVER)
    assert files_of(warehouse.turnover, "on_date=2018-01-09") == completed_files
    assert_rows(
        loads.get_backfill_checkpoint_table(warehouse).read(),
        [(NINTH, 1, 2), (TENTH, 2, 2), (MID_JANUARY, 2, 0)],
    )

    files_before = files_of(warehouse.turnover) | files_of(warehouse.load_log)
    assert loads.backfill_turnover(warehouse, ledger) == []
    assert files_of(warehouse.turnover) | files_of(warehouse.load_log) == files_before


def test_late_postings_reload_only_affected_days(spark, warehouse):
    loads.load_turnover(warehouse, make_sample_ledger(spark), [NINTH, TENTH])
    unaffected_files = files_of(warehouse.turnover, "on_date=2018-01-10")
    late_postings = [(4, "2018-01-09 08:00", 2, None, 1, None, "2018-02-10")]
    ledger = make_sample_ledger(
        spark, ft_posting_f=SAMPLE_TABLES["ft_posting_f"] + late_postings
    )
    assert loads.reload_affected_days(
        warehouse, ledger, make_dataframe(spark, POSTINGS, late_postings)
    ) == {NINTH: 2}
    assert_rows(
        warehouse.turnover.read([NINTH]),
        [EXPECTED_SAMPLE_TURNOVER[0], (NINTH, 2, 3, 150)],
    )
    assert files_of(warehouse.turnover, "on_date=2018-01-10") == unaffected_files


def test_month_close_is_idempotent(spark, warehouse):
    for _ in range(2):
        totals_df = close_month(warehouse, make_sample_ledger(spark), MID_JANUARY)
    assert_rows(
        totals_df,
        [
            ("dm_account_turnover_f", 4, None, 180, 280, None),
            ("dm_f101_round_f", 3, 3270, 180, 280, 3010),
            ("dm_f101_round_f_v2", 3, 3270, 180, 280, 3010),
        ],
    )
    assert [status for _, _, status in get_load_outcomes(warehouse)] == [
        "completed"
    ] * 64
    round_trip_messages = [
        *logs.TRANSFER_MESSAGES["export"],
        *logs.TRANSFER_MESSAGES["import"],
    ]
    assert get_log_messages(warehouse.transfer_log) == round_trip_messages * 2


def test_month_close_stops_at_failed_step(spark, warehouse):
    with pytest.raises(StepFailedError) as exc_info:
        close_month(
            warehouse,
            make_sample_ledger(spark, ft_posting_f=[OVERFLOWING_POSTING]),
            MID_JANUARY,
        )
    assert exc_info.value.step == "load turnover"
    assert warehouse.report.is_new() and warehouse.transfer_log.is_new()
    errors_df = (
        warehouse.load_log.read()
        .filter(f"message_type = {logs.ERROR}")
        .orderBy("record_id")
    )
    assert "load turnover" in errors_df.first().message


def test_long_messages_are_chunked_and_reassembled(spark, warehouse, thin_slices):
    # Synthetic messages around the log's length limit, some with non-BMP Unicode characters.
    texts = [None, "", " ", "📄" * 3999, "я\n" * 2000 + "!", "📄" * 8001, "x" * 4000]
    log_message(warehouse, "first", logs.WARNING)
    requests_df = make_dataframe(
        spark,
        LOG_REQUESTS,
        [(10 * n, text, logs.DEBUG) for n, text in enumerate(texts)],
    )
    chunks_df = append_log_messages(warehouse, requests_df)

    assert_rows(
        chunks_df.groupBy("request_id").count(),
        [(20, 1), (30, 1), (40, 2), (50, 3), (60, 1)],
    )
    log_df = warehouse.load_log.read()
    expected_levels = [(1, logs.WARNING), *((n, logs.NOTICE) for n in range(2, 10))]
    assert_rows(log_df.select("record_id", "message_type"), expected_levels)
    reassembled = logs.reassemble_messages(log_df).orderBy("record_id").collect()
    assert [row.message for row in reassembled] == ["first", *texts[2:]]


def test_keep_levels_preserves_requested_log_levels(spark, warehouse):
    requests_df = make_dataframe(
        spark, LOG_REQUESTS, [(1, "a", logs.ERROR), (2, "b", None)]
    )
    append_log_messages(warehouse, requests_df, keep_levels=True)
    log_df = warehouse.load_log.read().select("message", "message_type")
    assert_rows(log_df, [("a", logs.ERROR), ("b", logs.NOTICE)])


def test_pending_messages_share_current_timestamp(spark, tiny_dir):
    def now():
        return spark.sql("SELECT localtimestamp()").first()[0]

    start_time = now()
    rows = stamped_requests(spark, tiny_dir).collect()
    (timestamp,) = {row.date_time for row in rows}
    assert start_time <= timestamp <= now()


def test_report_load_does_not_mark_its_date_as_loaded(spark, warehouse):
    postings = [*SAMPLE_TABLES["ft_posting_f"], (4, "2018-01-15", 1, 2, 1, 1)]
    ledger = make_sample_ledger(spark, ft_posting_f=postings)
    loads.load_turnover(warehouse, ledger, [NINTH])
    loads.load_reports(warehouse, ledger, [MID_JANUARY])
    assert_rows(
        logs.find_stale_days(warehouse.load_log.read(), ledger.postings),
        [(TENTH, "never_loaded", None, 2), (MID_JANUARY, "never_loaded", None, 1)],
    )


def test_load_does_not_read_target_table_or_log(spark, warehouse, monkeypatch):
    log_message(warehouse, "earlier")
    with monkeypatch.context() as patch:
        patch.delattr(Table, "read")
        reopened_warehouse = Warehouse(spark, warehouse.root)
        assert loads.load_turnover(
            reopened_warehouse, make_sample_ledger(spark), [NINTH]
        ) == {NINTH: 2}
    assert_rows(
        warehouse.load_log.read().select("record_id"), [(n,) for n in range(1, 6)]
    )
    max_lag_sql = "max(abs(timestampdiff(MINUTE, date_time, localtimestamp())))"
    assert warehouse.load_log.read().selectExpr(max_lag_sql).first()[0] < 5
