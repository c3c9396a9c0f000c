"""Test that account and rate changes propagate to stored marts and revalue only affected rows."""

from collections import Counter
from random import Random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from ledgerloom import CORRECTED, Ledger, Warehouse
from ledgerloom.functions.days import days_between, days_of_month
from ledgerloom.jobs import revaluation
from ledgerloom.jobs.loads import load_turnover
from ledgerloom.jobs.revaluation import correct_turnover, load_correctable_turnover
from ledgerloom.operators.postings import collect_posting_days
from ledgerloom.operators.versions import find_changed_intervals
from ledgerloom.plans import streams_sql, turnover_sql
from ledgerloom.schemas import ACCOUNTS, POSTINGS, RATES
from ledgerloom.streaming import marts
from tests.hand_ledger import (
    SAMPLE_TABLES,
    EXPECTED_SAMPLE_TURNOVER,
    make_sample_ledger,
)
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    OPEN_END_DATE,
    assert_matches_sql,
    assert_rows,
    collect_multiset,
    day,
    files_of,
    make_dataframe,
    get_log_messages,
    write_rows,
    write_tables,
)

JANUARY = days_of_month(day("2018-01-01"))
ROUBLES, DOLLARS, OLD = SAMPLE_TABLES["md_account_d"]
AT_50, AT_60 = SAMPLE_TABLES["md_exchange_rate_d"]
RATE_70 = (2, 70, *AT_60[2:])
ROUBLES_CLOSED_EARLY = (*ROUBLES[:5], "2018-01-08")
RENEWED_VERSION = (*OLD[:4], "2018-01-01", OPEN_END_DATE)
DIMENSIONS = [name for name in SAMPLE_TABLES if name != "ft_posting_f"]


@pytest.fixture
def revalued(monkeypatch):
    """Record the (day of month, account) key of every account sum that is valued."""
    revalued_keys = set()
    original_turnover = marts.turnover_from_sums

    def spy_turnover(sums, *args):
        revalued_keys.update(
            (row.on_date.day, row.account_rk)
            for row in sums.collect()
            if row.account_rk
        )
        return original_turnover(sums, *args)

    for module in (marts, revaluation):
        monkeypatch.setattr(module, "turnover_from_sums", spy_turnover)
    return revalued_keys


@pytest.fixture
def loaded(spark, warehouse):
    load_correctable_turnover(warehouse, make_sample_ledger(spark), JANUARY)
    return warehouse


def get_reloaded_days(warehouse, offset=len(JANUARY)):
    delete_messages = [
        message
        for message in get_log_messages(warehouse.load_log)
        if message.startswith("delete")
    ]
    return [message[-10:] for message in delete_messages[offset:]]


def test_changed_intervals_match_day_by_day_comparison(spark):
    rng, days = Random(2), JANUARY[:12]

    def generate_version():
        key = rng.choice([*range(12), None])
        rate = rng.choice([1, 2, None])
        return key, rate, rng.choice([*days, None]), rng.choice([*days, None])

    def get_rates_as_of(versions, key, on_date):
        dated_versions = (row for row in versions if None not in row[2:])
        return Counter(
            rate
            for k, rate, start, end in dated_versions
            if k == key and start <= on_date <= end
        )

    shared = [generate_version() for _ in range(60)]
    before = [
        *shared,
        *(generate_version() for _ in range(15)),
        (20, 1, days[0], days[5]),
    ]
    after = [*shared, *shared[:6], (20, 1, days[0], days[2]), (20, 1, days[3], days[5])]
    tables = (make_dataframe(spark, RATES, rows) for rows in (before, after))
    intervals = find_changed_intervals(
        *tables, "currency_rk", ["reduced_cource"]
    ).collect()
    actual = sorted(
        (key, on_date)
        for key, *interval in intervals
        for on_date in days_between(*interval)
    )
    key_date_pairs = ((key, on_date) for key in range(21) for on_date in days)
    assert (
        actual
        == [
            pair
            for pair in key_date_pairs
            if get_rates_as_of(before, *pair) != get_rates_as_of(after, *pair)
        ]
        != []
    )


def test_rate_correction_revalues_only_affected_currency_and_days(
    spark, loaded, revalued
):
    unaffected_files = files_of(loaded.turnover, "on_date=2018-01-09")
    corrected_ledger = make_sample_ledger(spark, md_exchange_rate_d=[AT_50, RATE_70])
    assert correct_turnover(loaded, corrected_ledger) == {day("2018-01-10"): 2}
    assert revalued == {(10, 2)} and unaffected_files == files_of(
        loaded.turnover, "on_date=2018-01-09"
    )
    assert_rows(
        loaded.turnover.read(),
        [*EXPECTED_SAMPLE_TURNOVER[:3], ("2018-01-10", 2, None, None, 3, 210)],
    )

    files_before = files_of(loaded.turnover)
    revalued.clear()
    assert correct_turnover(loaded, corrected_ledger) == {} and not revalued
    assert files_of(loaded.turnover) == files_before and get_reloaded_days(loaded) == [
        "2018-01-10"
    ]


def test_changes_affecting_no_stored_rows_skip_revaluation(spark, loaded, revalued):
    renamed_account = (1, "20202001", "P", *ROUBLES[3:])
    split_versions = [
        (*DOLLARS[:5], "2018-01-09"),
        (*DOLLARS[:4], "2018-01-10", OPEN_END_DATE),
    ]
    rates = [
        AT_50,
        AT_60,
        (2, 99, "2030-01-01", OPEN_END_DATE),
        (7, 99, "2018-01-01", OPEN_END_DATE),
    ]
    corrected_ledger = make_sample_ledger(
        spark, md_account_d=[renamed_account, *split_versions], md_exchange_rate_d=rates
    )
    assert correct_turnover(loaded, corrected_ledger) == {} and not revalued


def test_correction_deletes_and_inserts_rows_including_on_empty_days(
    spark, warehouse, revalued
):
    postings = [*SAMPLE_TABLES["ft_posting_f"], (4, "2018-01-20", 3, None, 8)]
    load_correctable_turnover(
        warehouse, make_sample_ledger(spark, ft_posting_f=postings), JANUARY
    )
    accounts = [
        ROUBLES_CLOSED_EARLY,
        (*DOLLARS[:4], "2018-01-10", OPEN_END_DATE),
        RENEWED_VERSION,
    ]
    row_counts = correct_turnover(
        warehouse,
        make_sample_ledger(spark, ft_posting_f=postings, md_account_d=accounts),
    )
    assert {on_date.day: count for on_date, count in row_counts.items()} == {
        9: 0,
        10: 2,
        20: 1,
    }
    assert revalued == {(9, 1), (9, 2), (10, 1), (10, 3), (20, 3)}
    expected = [
        EXPECTED_SAMPLE_TURNOVER[3],
        ("2018-01-10", 3, 5, 5),
        ("2018-01-20", 3, 8, 8),
    ]
    assert_rows(warehouse.turnover.read(), expected)


def test_failed_correction_preserves_rows_and_valuation_basis(
    spark, warehouse, revalued
):
    postings = [*SAMPLE_TABLES["ft_posting_f"], (4, "2018-01-10", 2, None, 10**12)]

    def make_ledger(*rates):
        return make_sample_ledger(
            spark, ft_posting_f=postings, md_exchange_rate_d=rates
        )

    load_correctable_turnover(warehouse, make_ledger(AT_50, AT_60), JANUARY)
    files_before = files_of(warehouse.turnover)
    with pytest.raises((PySparkException, Py4JJavaError)):
        correct_turnover(
            warehouse, make_ledger((2, 999_999, "2018-01-01", OPEN_END_DATE))
        )
    assert files_of(warehouse.turnover) == files_before and not get_reloaded_days(
        warehouse
    )
    revalued.clear()
    correct_turnover(warehouse, make_ledger(AT_50, RATE_70))
    assert revalued == {(10, 2)}


def test_correction_interrupted_before_basis_commit_can_be_reverted(
    spark, loaded, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(revaluation.Basis, "settle", lambda *args: None)
        correct_turnover(
            loaded, make_sample_ledger(spark, md_exchange_rate_d=[AT_50, RATE_70])
        )
    correct_turnover(loaded, make_sample_ledger(spark))
    assert_rows(loaded.turnover.read(), EXPECTED_SAMPLE_TURNOVER)


@pytest.mark.parametrize("load", [load_turnover, load_correctable_turnover])
def test_correction_detects_day_reloaded_with_different_rates(spark, loaded, load):
    load(loaded, make_sample_ledger(spark, md_exchange_rate_d=[]), [day("2018-01-09")])
    assert correct_turnover(loaded, make_sample_ledger(spark)) == {day("2018-01-09"): 2}
    assert_rows(loaded.turnover.read(), EXPECTED_SAMPLE_TURNOVER)


def test_correction_is_noop_on_empty_warehouse(spark, warehouse):
    assert correct_turnover(warehouse, make_sample_ledger(spark)) == {}


def test_corrections_in_either_order_match_full_load(spark, tmp_path):
    tables = generate_edge_case_tables(seed=3)
    other_tables = generate_edge_case_tables(seed=4)
    updated_tables = {
        name: other_tables[name] for name in ("md_account_d", "md_exchange_rate_d")
    }
    old_ledger = Ledger.from_parquet(spark, write_tables(tmp_path / "old", tables))
    data_dir = write_tables(tmp_path / "new", tables | updated_tables)
    new_ledger = Ledger.from_parquet(spark, data_dir)
    for name in updated_tables:
        warehouse = Warehouse(spark, str(tmp_path / name))
        load_correctable_turnover(
            warehouse, old_ledger, collect_posting_days(old_ledger.postings), CORRECTED
        )
        assert correct_turnover(
            warehouse, old_ledger.with_table(name, new_ledger.table(name)), CORRECTED
        )
        assert correct_turnover(warehouse, new_ledger, CORRECTED)
        expected_sql = turnover_sql.ACCOUNT_TURNOVER_CORRECTED
        assert_matches_sql(warehouse.turnover.read().toArrow(), data_dir, expected_sql)


@pytest.fixture
def refresh(spark, warehouse, tmp_path):
    """Return a refresh job over the tables in ``tmp_path``, seeded with their postings."""
    ledger = Ledger.from_parquet(spark, write_tables(tmp_path, SAMPLE_TABLES))
    return marts.TrialBalanceRefresh(warehouse, ledger).seed(ledger.postings)


def create_single_posting_df(spark):
    return make_dataframe(spark, POSTINGS, [(4, "2018-01-10", 1, None, 20)])


def closings(job):
    return job.result().select("ledger_account", "balance_out_total")


def test_refresh_does_not_read_unchanged_sources(spark, refresh, revalued, monkeypatch):
    original_table, files_read = Ledger.table, set()

    def spy_table(ledger, name):
        files_read.update(
            path.rpartition("/")[2] for path in ledger.stored(name).inputFiles()
        )
        return original_table(ledger, name)

    monkeypatch.setattr(Ledger, "table", spy_table)
    refresh.handle(create_single_posting_df(spark), 0)
    assert files_read and files_read.isdisjoint(
        f"{name}.parquet" for name in DIMENSIONS
    )
    assert revalued == {(10, 1)}
    assert_rows(closings(refresh), [("10001", 1800), ("10002", 1120), ("10003", 70)])


@pytest.mark.parametrize(("small", "accounts"), [(True, {2}), (False, {1, 2})])
def test_small_batch_prunes_account_versions_before_join(
    spark, warehouse, monkeypatch, small, accounts
):
    ledger = make_sample_ledger(spark)
    joined_accounts = set()
    original_turnover = marts.turnover_from_sums
    job = marts.TurnoverRefresh(warehouse, ledger).seed(ledger.postings)

    def spy_turnover(sums, valuation_ledger, *args):
        joined_accounts.update(
            row.account_rk for row in valuation_ledger.accounts.collect()
        )
        return original_turnover(sums, valuation_ledger, *args)

    monkeypatch.setattr(marts, "turnover_from_sums", spy_turnover)
    monkeypatch.setattr(revaluation, "is_small", lambda df: small)
    job.handle(make_dataframe(spark, POSTINGS, [(4, "2018-01-10", 2, None, 1)]), 0)
    assert joined_accounts == accounts
    assert_rows(
        job.result(), [*EXPECTED_SAMPLE_TURNOVER[:3], ("2018-01-10", 2, 1, 60, 3, 180)]
    )


def test_rate_change_in_another_month_triggers_no_extra_revaluation(
    spark, refresh, revalued, tmp_path, monkeypatch
):
    future_rates = [
        (2, 61, "2018-02-01", "2018-02-28"),
        (2, 99, "2030-01-01", OPEN_END_DATE),
    ]
    write_rows(
        tmp_path / "md_exchange_rate_d.parquet", RATES, [AT_50, AT_60, *future_rates]
    )
    monkeypatch.delattr(marts, "account_facts")
    refresh.handle(create_single_posting_df(spark), 0)
    assert revalued == {(10, 1)}


@pytest.mark.parametrize("restarted", [False, True])
def test_account_change_revalues_only_affected_account(
    spark, warehouse, refresh, revalued, tmp_path, restarted
):
    redenominated_account = (*DOLLARS[:3], 1, *DOLLARS[4:])
    write_rows(
        tmp_path / "md_account_d.parquet",
        ACCOUNTS,
        [ROUBLES, redenominated_account, OLD],
    )
    if restarted:
        refresh = marts.TrialBalanceRefresh(
            warehouse, Ledger.from_parquet(spark, str(tmp_path))
        )
    refresh.handle(create_single_posting_df(spark), 0)
    assert revalued == {(10, 1), (9, 2), (10, 2)}
    # The account now has an opening balance of 10 on two days and a credit of 2.
    # Its debit has no rouble value.
    assert_rows(closings(refresh), [("10001", 1800), ("10002", 22), ("10003", 70)])
    assert collect_multiset(refresh.result().select("turn_deb_rub")) == {(None,): 3}


def test_refresh_matches_full_load_after_all_sources_change(spark, warehouse, tmp_path):
    tables = generate_edge_case_tables(seed=5)
    other_tables = generate_edge_case_tables(seed=6)
    initial_dimensions = {
        name: tables[name][::2] + other_tables[name][::3] for name in DIMENSIONS
    }
    ledger = Ledger.from_parquet(
        spark, write_tables(tmp_path, tables | initial_dimensions)
    )
    job = marts.TrialBalanceRefresh(warehouse, ledger, report_dates=[day("2018-01-15")])
    one_posting_per_month = list(
        {str(row[1])[:7]: row for row in tables["ft_posting_f"]}.values()
    )
    remaining_postings = Counter(tables["ft_posting_f"]) - Counter(
        one_posting_per_month
    )
    job.handle(make_dataframe(spark, POSTINGS, remaining_postings.elements()), 0)
    data_dir = write_tables(tmp_path, tables)
    job.handle(make_dataframe(spark, POSTINGS, one_posting_per_month), 1)
    turnover = warehouse.turnover.read().toArrow()
    assert_matches_sql(turnover, data_dir, streams_sql.STREAM_ACCOUNT_TURNOVER)
    assert_matches_sql(
        job.result().toArrow(), data_dir, streams_sql.TRIAL_BALANCE_REFRESH
    )


def test_only_tables_backed_by_single_file_source_have_fingerprint(spark, tmp_path):
    folder = tmp_path / "with space"
    ledger = Ledger.from_parquet(spark, write_tables(folder, SAMPLE_TABLES))
    fingerprint = ledger.stamp("md_account_d")
    assert (
        fingerprint is not None
        and ledger.reopened().stamp("md_account_d") == fingerprint
    )
    assert (
        ledger.with_accounts(ledger.accounts.limit(1)).stamp("md_account_d")
        != fingerprint
    )
    for accounts in (
        make_sample_ledger(spark).accounts,
        ledger.accounts.union(make_sample_ledger(spark).accounts),
    ):
        assert ledger.with_accounts(accounts).stamp("md_account_d") is None
    write_rows(folder / "md_account_d.parquet", ACCOUNTS, [DOLLARS, ROUBLES, OLD])
    assert ledger.reopened().stamp("md_account_d") != fingerprint
