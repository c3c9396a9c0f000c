"""Streaming jobs produce the same tables despite crashes, batch replays and out-of-order data."""

import os
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom import Ledger
from ledgerloom.plans import streams_sql as sql
from ledgerloom.schemas import (
    ACCOUNT_CHANGES,
    INPUT_TABLES,
    LOAD_LOG,
    POSTINGS,
    REPORT_FILES,
)
from ledgerloom.sources import layers
from ledgerloom.streaming import intake, marts, monitors
from ledgerloom.streaming.feeds import read_feed, replay
from tests.hand_ledger import (
    SAMPLE_TABLES,
    EXPECTED_SAMPLE_TURNOVER,
    make_sample_ledger,
)
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    day,
    files_of,
    make_dataframe,
    get_log_messages,
    write_rows,
    write_tables,
)


def without_ledger(job_class):
    return lambda warehouse, ledger: job_class(warehouse)


def report_refresh(warehouse, ledger):
    return marts.TrialBalanceRefresh(
        warehouse, ledger, report_dates=[day("2018-01-15")]
    )


def account_intake(warehouse, ledger):
    return intake.AccountIntake(warehouse).seed(ledger.accounts, day("2018-02-28"))


# Job name -> (job factory, source table, SQL for the expected result).
JOBS = {
    "turnover": (marts.TurnoverRefresh, "ft_posting_f", sql.STREAM_ACCOUNT_TURNOVER),
    "report": (report_refresh, "ft_posting_f", sql.TRIAL_BALANCE_REFRESH),
    "postings": (
        without_ledger(intake.PostingIngestion),
        "ft_posting_f",
        sql.STREAM_POSTING_INGEST,
    ),
    "files": (
        without_ledger(intake.ReportIngestion),
        "f101_files",
        sql.STREAM_REPORT_FILE_IMPORT,
    ),
    "accounts": (account_intake, "stg_account_changes", sql.STREAM_ACCOUNT_UPSERT),
    "extremes": (
        without_ledger(monitors.DailyMinMax),
        "ft_posting_f",
        sql.STREAM_POSTING_MIN_MAX,
    ),
    "positions": (
        without_ledger(monitors.IntradayPositions),
        "ft_posting_f",
        sql.STREAM_INTRADAY_POSITION,
    ),
    "bursts": (
        without_ledger(monitors.DebitVelocityMonitor),
        "ft_posting_f",
        sql.STREAM_DEBIT_VELOCITY,
    ),
    "reversals": (
        without_ledger(monitors.ReversalPairs),
        "ft_posting_f",
        sql.STREAM_REVERSAL_PAIRS,
    ),
    "loads": (
        without_ledger(monitors.UnfinishedLoads),
        "lg_messages",
        sql.STREAM_UNFINISHED_LOADS,
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_crash_after_batch_write_does_not_lose_or_duplicate_rows(
    spark, warehouse, tmp_path, name
):
    make_job, table, expected_sql = JOBS[name]
    tables = generate_edge_case_tables(seed=7)
    data_dir = write_tables(tmp_path / "in", tables)
    ledger = Ledger.from_parquet(spark, data_dir)
    for part in range(2):
        write_rows(
            tmp_path / "feed" / f"{part}.parquet",
            INPUT_TABLES[table],
            tables[table][part::2],
        )
    stream_df = read_feed(
        spark, str(tmp_path / "feed"), INPUT_TABLES[table], files_per_batch=1
    )

    failing_job = make_job(warehouse, ledger)
    original_handle = failing_job.handle

    def write_then_crash(batch_df, batch_id):
        original_handle(batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("power cut")

    failing_job.handle = write_then_crash
    with pytest.raises(StreamingQueryException, match="power cut"):
        failing_job.catch_up(stream_df)
    assert_matches_sql(
        make_job(warehouse, ledger).catch_up(stream_df).toArrow(),
        data_dir,
        expected_sql,
    )


def test_running_refresh_rebuilds_only_affected_periods(spark, warehouse, tmp_path):
    december_posting = (7, "2017-12-05", 3, None, 40)
    write_rows(
        tmp_path / "feed/1.parquet",
        POSTINGS,
        [december_posting, *SAMPLE_TABLES["ft_posting_f"][1:]],
    )
    job = marts.TrialBalanceRefresh(warehouse, make_sample_ledger(spark))
    query = job.start(
        read_feed(spark, str(tmp_path / "feed"), POSTINGS), timedelta(seconds=0.2)
    )
    try:
        query.processAllAvailable()
        unaffected_files = files_of(warehouse.turnover) | files_of(
            warehouse.report, "from_date=2017-12-01"
        )
        log_offset = len(get_log_messages(warehouse.load_log))
        write_rows(
            tmp_path / "late.parquet", POSTINGS, SAMPLE_TABLES["ft_posting_f"][:1]
        )
        os.utime(tmp_path / "late.parquet", (10**9, 10**9))
        (tmp_path / "feed/2.parquet").hardlink_to(tmp_path / "late.parquet")
        query.processAllAvailable()
    finally:
        query.stop()

    assert unaffected_files < files_of(warehouse.turnover) | files_of(warehouse.report)
    assert_rows(
        warehouse.turnover.read(),
        [("2017-12-05", 3, 40, 40), *EXPECTED_SAMPLE_TURNOVER],
    )
    assert_rows(
        job.result().select("balance_out_total"), [(-40,), (1820,), (1120,), (70,)]
    )
    delete_messages = [
        text
        for text in get_log_messages(warehouse.load_log)[log_offset:]
        if text.startswith("delete")
    ]
    assert delete_messages == [
        "delete on_date = 2018-01-09",
        "delete on_date = 2018-01-31",
    ]


def test_refresh_extends_seeded_data_and_uses_new_rates(spark, warehouse, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", {**SAMPLE_TABLES, "md_exchange_rate_d": []}
    )
    ledger = Ledger.from_parquet(spark, data_dir)
    job = marts.TurnoverRefresh(warehouse, ledger).seed(ledger.postings)
    write_tables(data_dir, SAMPLE_TABLES)
    new_postings = [(4, "2018-01-09", 2, None, 1), (5, "2018-01-10", 1, None, 0)]
    job.handle(make_dataframe(spark, POSTINGS, new_postings), 0)
    assert_rows(
        job.result(),
        [
            EXPECTED_SAMPLE_TURNOVER[0],
            ("2018-01-09", 2, 3, 150),
            *EXPECTED_SAMPLE_TURNOVER[2:],
        ],
    )


def test_small_late_batch_revalues_only_affected_accounts(
    spark, warehouse, monkeypatch
):
    job = marts.TrialBalanceRefresh(warehouse, make_sample_ledger(spark))
    revalued_accounts = []
    job.handle(make_sample_ledger(spark).postings, 0)
    late_df = make_dataframe(
        spark, POSTINGS, [(4, "2018-01-09", 2, None, 1), (5, "2018-01-11", 2, None, 1)]
    )

    original_turnover_from_sums = marts.turnover_from_sums

    def spy_turnover_from_sums(sums_df, *args):
        revalued_accounts.extend(row.account_rk for row in sums_df.collect())
        return original_turnover_from_sums(sums_df, *args)

    monkeypatch.setattr(marts, "turnover_from_sums", spy_turnover_from_sums)
    monkeypatch.delattr(marts, "account_facts")
    job.handle(late_df, 1)
    assert set(revalued_accounts) - {None} == {2}
    changed_rows = [("2018-01-09", 2, 3, 150), ("2018-01-11", 2, 1, 60)]
    assert_rows(
        warehouse.turnover.read(),
        [EXPECTED_SAMPLE_TURNOVER[0], *changed_rows, *EXPECTED_SAMPLE_TURNOVER[2:]],
    )
    # The dollar account's opening balance of 600 now counts on three days; credits 210, debits 180.
    assert_rows(job.result().select("balance_out_total"), [(1820,), (1830,), (70,)])


def test_running_refresh_uses_corrected_opening_balance(spark, warehouse, tmp_path):
    data_dir = write_tables(tmp_path / "in", {**SAMPLE_TABLES, "ft_balance_f": []})
    ledger = Ledger.from_parquet(spark, data_dir)
    job = marts.TrialBalanceRefresh(warehouse, ledger).seed(ledger.postings)
    write_tables(data_dir, SAMPLE_TABLES)
    job.handle(make_dataframe(spark, POSTINGS, [(4, "2018-01-09", 2, None, 1)]), 0)
    assert_rows(job.result().select("balance_out_total"), [(1820,), (1170,), (70,)])


def test_compaction_merges_earlier_batches_and_is_idempotent(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(layers, "COMPACT_EVERY", 2)
    job = intake.PostingIngestion(warehouse)

    def make_batch(batch_id):
        rows = [(10 + n, "2018-01-09", 1, 2, 5, 5) for n in range(batch_id + 1)]
        return make_dataframe(spark, POSTINGS, [*rows, (batch_id, None)])

    job.handle(make_batch(0), 0)
    job.handle(make_batch(1), 1)
    job.handle(make_batch(2), 2)
    assert len(files_of(job.accepted.table)) == len(files_of(job.quarantine.table)) == 3
    for _ in range(2):
        job._take(make_batch(2), 2)
        assert (
            len(files_of(job.accepted.table))
            == len(files_of(job.quarantine.table))
            == 2
        )
        assert_rows(
            job.result().select("posting_id"), [(n,) for n in (0, 1, 2, 10, 11, 12)]
        )


def test_late_end_message_retracts_unfinished_load_alert(spark, warehouse):
    job = monitors.UnfinishedLoads(warehouse)
    job.handle(
        make_dataframe(spark, LOAD_LOG, [(1, "2018-01-01 10:00", 7, "[BEGIN]")]), 0
    )
    assert job.result().count() == 0
    job.handle(
        make_dataframe(
            spark, LOAD_LOG, [(3, "2018-01-01 10:06", 8, "another session")]
        ),
        1,
    )
    assert_rows(job.result(), [(1, 7, "2018-01-01 10:00", "no_end")])
    job.handle(
        make_dataframe(spark, LOAD_LOG, [(2, "2018-01-01 10:05", 7, "[END]")]), 2
    )
    assert job.result().count() == 0


def test_out_of_order_update_does_not_reopen_account(spark, warehouse):
    job = intake.AccountIntake(warehouse)
    changes = [
        (1, 5, "2018-03-01", "U"),
        (3, 5, "2018-03-09", "C"),
        (4, 5, "2018-03-05", "U"),
    ]
    open_account_counts = []
    for batch_id, change in enumerate(changes):
        job.handle(make_dataframe(spark, ACCOUNT_CHANGES, [change]), batch_id)
        open_account_counts.append(job.result().count())
    assert open_account_counts == [1, 0, 0]


def test_empty_report_version_supersedes_older_versions(spark, warehouse):
    job = intake.ReportIngestion(warehouse)
    report_files = [
        ("01", "chapter\nА"),
        ("09", "broken\nБ"),
        ("05", "chapter"),
        ("03", "chapter\nВ"),
    ]
    line_counts = []
    for n, (sent_day, text) in enumerate(report_files):
        job.handle(
            make_dataframe(
                spark, REPORT_FILES, [(n, "report", f"2017-12-{sent_day}", None, text)]
            ),
            n,
        )
        line_counts.append(job.result().count())
    assert line_counts == [1, 1, 0, 0]
    assert_rows(job.refused.read().select("file_id", "status"), [(1, "bad_header")])


@pytest.mark.parametrize(
    "files",
    [
        [""],
        *(
            [name.format(n) for n in range(3)]
            for name in ("{}.parquet", "day=2018-01-1{}/a")
        ),
    ],
    ids=["one file", "a folder", "folders by day"],
)
def test_replay_emits_all_rows_in_three_batches_without_copying_directories(
    spark, tmp_path, files
):
    rows = [(n,) for n in range(120)]
    table_path = tmp_path / "ft_posting_f.parquet"
    for part, name in enumerate(files):
        write_rows(table_path / name, POSTINGS, rows[part :: len(files)])
    stream_df = replay(spark, str(tmp_path), "ft_posting_f")
    batches = []
    writer = stream_df.select("_metadata.file_path").writeStream.trigger(
        availableNow=True
    )
    writer = writer.foreachBatch(lambda batch_df, _: batches.append(batch_df.collect()))
    writer.start(checkpointLocation=str(tmp_path / "checkpoint")).awaitTermination()
    assert stream_df.schema == POSTINGS and list(map(len, batches)) == [40, 40, 40]
    assert {str(table_path) in row.file_path for rows in batches for row in rows} == {
        table_path.is_dir()
    }


def test_restarted_refresh_includes_unaffected_days_in_report(spark, warehouse):
    marts.TrialBalanceRefresh(warehouse, make_sample_ledger(spark)).handle(
        make_sample_ledger(spark).postings, 0
    )
    job = marts.TrialBalanceRefresh(warehouse, make_sample_ledger(spark))
    job.handle(make_dataframe(spark, POSTINGS, [(5, "2018-01-11", 2, None, 1)]), 1)
    job.handle(make_dataframe(spark, POSTINGS, [(4, "2018-01-09", 2, None, 1)]), 2)
    assert_rows(job.result().select("balance_out_total"), [(1820,), (1830,), (70,)])


@pytest.mark.parametrize("step", ["store_turnover", "corrected_facts"])
def test_partially_written_batch_is_not_double_counted_on_retry(
    spark, warehouse, monkeypatch, step
):
    job = marts.TrialBalanceRefresh(warehouse, make_sample_ledger(spark))
    job.handle(make_sample_ledger(spark).postings, 0)
    late_df = make_dataframe(
        spark, POSTINGS, [(4, "2018-01-09", 2, None, 1), (5, "2018-01-11", 2, None, 1)]
    )

    def crash(*args):
        raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(marts, step, crash)
        job.handle(late_df, 1)
    job.handle(late_df, 1)
    assert_rows(job.result().select("balance_out_total"), [(1820,), (1830,), (70,)])
