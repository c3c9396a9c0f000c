"""Test that layered tables write incrementally and recover from crashes during compaction."""

import pytest

from ledgerloom.jobs import maintenance
from ledgerloom.schemas import ACCOUNT_CHANGES, ACCOUNTS, BALANCES
from ledgerloom.sources import layers
from ledgerloom.streaming.intake import AccountIntake
from tests.support import OPEN_END_DATE, assert_rows, day, files_of, make_dataframe


def count_stored_rows(spark, files):
    return spark.read.parquet(*map(str, files)).count()


def test_incremental_changes_do_not_rewrite_existing_files(spark, warehouse):
    accounts_df = make_dataframe(
        spark,
        ACCOUNTS,
        [(n, "1", "A", 1, "2018-01-01", OPEN_END_DATE) for n in range(1000)],
    )
    changes_df = make_dataframe(
        spark, ACCOUNT_CHANGES, [(n, 25 * n, "2018-03-01", "C") for n in range(40)]
    )
    job = AccountIntake(warehouse)
    history = maintenance.get_account_history_table(warehouse)
    job.seed(accounts_df, day("2018-02-28"))
    history.add(accounts_df, 0)
    files_before = files_of(job.decisions), files_of(history)

    job.handle(changes_df, 0)
    maintenance.merge_account_changes(warehouse, changes_df)
    assert (
        job.result().count()
        == history.read().filter("year(data_actual_end_date) > 2018").count()
    )
    assert files_before[0] < files_of(job.decisions) and files_before[1] < files_of(
        history
    )
    assert count_stored_rows(spark, files_of(job.decisions) - files_before[0]) == 40
    assert count_stored_rows(spark, files_of(history) - files_before[1]) == 80


@pytest.mark.parametrize("crash_in", ["write_partitions", "locate"])
def test_crash_during_compaction_causes_no_data_loss(
    spark, warehouse, monkeypatch, crash_in
):
    def open_table():
        return warehouse.layered(
            "balances", BALANCES, layers.latest_batch_resolver(["account_rk"])
        )

    def simulate_crash(*args):
        raise RuntimeError("power cut")

    table = open_table()
    table.add(
        make_dataframe(spark, BALANCES, [(None, n, 1) for n in (None, 1, 1, 2, 3)]), 0
    )
    deleted_keys_df = make_dataframe(spark, BALANCES, [(None, 3)]).select("account_rk")
    table.add(make_dataframe(spark, BALANCES, [(None, 2, 2)]), 1, deleted_keys_df)
    table.add(make_dataframe(spark, BALANCES, [(None, 4, 4)]), 2)
    expected = [(None, None, 1), (None, 1, 1), (None, 1, 1), (None, 2, 2), (None, 4, 4)]
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(layers, crash_in, simulate_crash)
        table.compact(before=2)

    reopened_table = open_table()
    files_after_crash = files_of(table)
    assert_rows(reopened_table.read(), expected)
    reopened_table.compact(before=2)
    assert_rows(reopened_table.read(), expected)
    assert (
        len(reopened_table.read().inputFiles()) == 2
        and reopened_table.next_batch_id() == 3
    )
    assert files_after_crash <= files_of(table)
