"""Test that refresh jobs track source changes across restarts, even without new postings."""

import subprocess
import sys
from datetime import timedelta
from pathlib import Path

import pytest

from ledgerloom import Ledger, Warehouse
from ledgerloom.functions.days import month_end
from ledgerloom.jobs.loads import load_history, load_turnover
from ledgerloom.jobs.revaluation import correct_turnover, load_correctable_turnover
from ledgerloom.rules import Rules
from ledgerloom.schemas import BALANCES, INPUT_TABLES, POSTINGS, RATES
from ledgerloom.streaming import marts
from ledgerloom.streaming.feeds import read_feed
from tests.hand_ledger import SAMPLE_TABLES, make_sample_ledger
from tests.support import (
    collect_multiset,
    day,
    files_of,
    make_dataframe,
    get_log_messages,
    write_rows,
    write_tables,
)

JANUARY, FEBRUARY, MARCH = MONTHS = [day(f"2018-0{month}-01") for month in (1, 2, 3)]
AT_50, AT_60 = SAMPLE_TABLES["md_exchange_rate_d"]
AT_55 = (2, 55, *AT_50[2:])
FILED_CLOSING_BALANCES = [1820, 1120, 70]


@pytest.fixture
def restart(spark, warehouse, tmp_path):
    """Return a factory for new jobs on a warehouse seeded from the tables in ``tmp_path``."""

    def create_job(job_class=marts.TrialBalanceRefresh, **options):
        return job_class(
            warehouse, Ledger.from_parquet(spark, str(tmp_path)), **options
        )

    create_job().seed(
        Ledger.from_parquet(spark, write_tables(tmp_path, SAMPLE_TABLES)).postings
    )
    return create_job


def closings(job):
    return [
        row.balance_out_total
        for row in job.result().orderBy("ledger_account").collect()
    ]


def get_closings_after_posting(spark, job):
    job.handle(make_dataframe(spark, POSTINGS, [(4, "2018-01-10", 1, None, 20)]), 0)
    return closings(job)


def test_restart_with_unchanged_sources_skips_comparison_and_month_reaggregation(
    spark, restart, monkeypatch
):
    monkeypatch.delattr(marts, "account_facts")
    monkeypatch.delattr(marts, "misstated_accounts")
    monkeypatch.delattr(marts.Basis, "_store")
    for _ in ("first delivery", "replay"):
        assert get_closings_after_posting(spark, restart()) == [1800, 1120, 70]


def test_source_fingerprint_is_stable_across_processes(spark, tmp_path):
    data_dir = write_tables(tmp_path, SAMPLE_TABLES)
    script = f"""
from ledgerloom import Ledger, build_session
print(Ledger.from_parquet(build_session("local"), {data_dir!r}).stamp("md_account_d"))
"""
    repo_root = Path(__file__).parents[1]
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], cwd=repo_root, timeout=120
    )
    assert (
        Ledger.from_parquet(spark, data_dir).stamp("md_account_d")
        in stdout.decode().split()
    )


@pytest.mark.parametrize("other_job", ["load", "correction"])
def test_restart_revalidates_turnover_written_by_another_job(
    spark, warehouse, restart, other_job
):
    changed_rate_ledger = make_sample_ledger(spark, md_exchange_rate_d=[AT_55, AT_60])
    if other_job == "load":
        load_turnover(warehouse, changed_rate_ledger, [day("2018-01-09")])
    else:
        correct_turnover(warehouse, changed_rate_ledger)
    assert get_closings_after_posting(spark, restart()) == [1800, 1120, 70]


def test_turnover_only_refresh_propagates_to_report(spark, restart):
    postings_df = make_dataframe(spark, POSTINGS, [(4, "2018-01-10", 1, None, 20)])
    restart(marts.TurnoverRefresh).handle(postings_df, 0)
    job = restart()
    assert job.follow_sources() == [JANUARY] and closings(job) == [1800, 1120, 70]


def test_restart_with_changed_rules_restates_month(restart):
    job = restart(rules=Rules(opening_once=True))
    assert job.follow_sources() == [JANUARY] and closings(job) == [820, 520, 70]


def test_unchanged_sources_trigger_no_spark_jobs(spark, restart):
    tracker = spark.sparkContext.statusTracker()
    last_job_id = max(tracker.getJobIdsForGroup())
    assert (
        restart().follow_sources() == []
        and max(tracker.getJobIdsForGroup()) == last_job_id
    )


def test_rate_change_updates_only_affected_day_in_open_month(
    warehouse, restart, tmp_path
):
    write_rows(tmp_path / "md_exchange_rate_d.parquet", RATES, [AT_55, AT_60])
    job = restart()
    unaffected_files = files_of(warehouse.turnover, "on_date=2018-01-10")
    assert (
        job.follow_sources(since=day("2018-02-01")) == []
        and closings(job) == FILED_CLOSING_BALANCES
    )
    assert job.follow_sources(since=day("2018-01-31")) == [JANUARY]
    assert closings(job) == [1820, 1130, 70] and job.follow_sources() == []
    assert files_of(warehouse.turnover, "on_date=2018-01-10") == unaffected_files


def test_change_affecting_no_month_writes_and_logs_nothing(
    warehouse, restart, tmp_path
):
    def snapshot_warehouse():
        return *map(files_of, (warehouse.turnover, warehouse.report)), get_log_messages(
            warehouse.load_log
        )

    initial_snapshot = snapshot_warehouse()
    future_rate = (2, 99, "2030-01-01", "2030-12-31")
    write_rows(
        tmp_path / "md_exchange_rate_d.parquet", RATES, [AT_50, AT_60, future_rate]
    )
    assert restart().follow_sources() == [] and snapshot_warehouse() == initial_snapshot


def test_refresh_skips_months_without_ingested_postings(spark, warehouse, restart):
    december_ledger = make_sample_ledger(
        spark, ft_posting_f=[(7, "2017-12-05", 3, None, 40)]
    )
    load_correctable_turnover(warehouse, december_ledger, [day("2017-12-05")])
    files_before = files_of(warehouse.turnover)
    assert (
        restart().follow_sources() == []
        and files_of(warehouse.turnover) == files_before
    )


def test_refresh_recovers_from_failure_between_fact_and_report_writes(
    restart, tmp_path, monkeypatch
):
    write_rows(tmp_path / "ft_balance_f.parquet", BALANCES, [])
    # Simulate a failure in the report write.
    with monkeypatch.context() as patch, pytest.raises(NameError):
        patch.delattr(marts, "store_reports")
        restart().follow_sources()
    job = restart()
    assert closings(job) == FILED_CLOSING_BALANCES
    assert job.follow_sources() == [JANUARY] and closings(job) == [-180, -80, 0]


def test_running_refresh_applies_source_changes_while_feed_is_idle(
    spark, restart, tmp_path
):
    (tmp_path / "feed").mkdir()
    job, interval = restart(), timedelta(seconds=0.2)
    query = job.start(read_feed(spark, str(tmp_path / "feed"), POSTINGS), interval)
    write_rows(tmp_path / "md_exchange_rate_d.parquet", RATES, [AT_55, AT_60])
    original_follow_sources = job.follow_sources
    job.follow_sources = lambda since: original_follow_sources(since) or query.stop()
    try:
        job.follow_while(query, interval)
    finally:
        query.stop()
    assert closings(job) == [1820, 1130, 70]


def quarter(rates=(50, 60, 70), openings=(100, 200, 300), kinds="AAA"):
    """Build three months of input tables for a domestic and a foreign-currency account.

    The arguments set the foreign-currency account's values for each month.
    """
    periods = [(str(month), str(month_end(month))) for month in MONTHS]
    prior_month_ends = [str(month - timedelta(days=1)) for month in MONTHS]
    domestic, foreign = SAMPLE_TABLES["md_account_d"][:2]
    return SAMPLE_TABLES | {
        "ft_posting_f": [
            (n, start_date, 1, 2, 500, 10) for n, (start_date, _) in enumerate(periods)
        ],
        "md_account_d": [(*domestic[:4], *period) for period in periods]
        + [(*foreign[:2], kind, 2, *period) for kind, period in zip(kinds, periods)],
        "md_exchange_rate_d": [
            (2, rate, *period) for rate, period in zip(rates, periods)
        ],
        "ft_balance_f": [
            (on_date, 2, balance)
            for on_date, balance in zip(prior_month_ends, openings)
        ],
    }


def change_sources(folder, **changes):
    for name, rows in quarter(**changes).items():
        if rows != quarter()[name]:
            write_rows(folder / f"{name}.parquet", INPUT_TABLES[name], rows)


@pytest.fixture
def quarter_job(spark, warehouse, tmp_path):
    ledger = Ledger.from_parquet(spark, write_tables(tmp_path, quarter()))
    return marts.TrialBalanceRefresh(warehouse, ledger).seed(ledger.postings)


def assert_matches_full_load(warehouse, folder):
    expected_warehouse = Warehouse.in_scratch(warehouse.spark)
    load_history(expected_warehouse, Ledger.from_parquet(warehouse.spark, str(folder)))
    assert collect_multiset(warehouse.turnover.read()) == collect_multiset(
        expected_warehouse.turnover.read()
    )
    assert collect_multiset(warehouse.report.read()) == collect_multiset(
        expected_warehouse.report.read()
    )


@pytest.mark.parametrize(
    ("changes", "written"),
    [
        ({"rates": (55, 60, 70), "openings": (100, 200, 333)}, [JANUARY, MARCH]),
        ({"kinds": "APA"}, [FEBRUARY]),
    ],
    ids=["a rate and a balance", "an account"],
)
def test_months_are_compared_in_one_pass_and_rewritten_only_if_changed(
    warehouse, quarter_job, tmp_path, monkeypatch, changes, written
):
    def list_unaffected_files():
        patterns = [
            f"*/*={month:%Y-%m}-*/*" for month in MONTHS if month not in written
        ]
        return {
            file
            for pattern in patterns
            for file in (tmp_path / "warehouse").glob(pattern)
        }

    store_calls = []
    original_store = marts.Basis._store
    files_before = list_unaffected_files()
    monkeypatch.setattr(
        marts.Basis,
        "_store",
        lambda *args: store_calls.append(args[2]) or original_store(*args),
    )
    change_sources(tmp_path, **changes)
    assert (
        quarter_job.follow_sources() == written and quarter_job.follow_sources() == []
    )
    assert (
        store_calls == [set(MONTHS)]
        and files_before
        and list_unaffected_files() == files_before
    )
    assert_matches_full_load(warehouse, tmp_path)


def test_failed_refresh_preserves_completed_steps(
    warehouse, quarter_job, tmp_path, monkeypatch
):
    def fail_on_march_report(
        warehouse, reports, report_dates, original_store=marts.store_reports
    ):
        if max(report_dates) >= MARCH:
            raise OSError("made up for the test")
        original_store(warehouse, reports, report_dates)

    change_sources(tmp_path, rates=(51, 61, 71))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(marts, "store_reports", fail_on_march_report)
        quarter_job.follow_sources(months_per_step=2)
    assert quarter_job.follow_sources() == [MARCH]
    assert_matches_full_load(warehouse, tmp_path)
