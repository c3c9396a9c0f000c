"""Tests for warehouse tables, the catalog, scratch storage and in-place updates."""

from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4

import pytest
from pyspark.errors import ArithmeticException, SparkRuntimeException
from pyspark.sql.functions import col, expr

from ledgerloom import Ledger
from ledgerloom.jobs import loads, maintenance
from ledgerloom.operators.turnover import compute_account_turnover
from ledgerloom.schemas import (
    ACCOUNT_CHANGES,
    BALANCE_FIXES,
    BALANCES,
    DATE,
    MONEY,
    TEXT,
    build_schema,
)
from ledgerloom.scratch import Scratch, materialize, get_checkpoint_dir
from ledgerloom.session import setting
from ledgerloom.sources import catalog
from ledgerloom.sources.folders import entries
from ledgerloom.sources.tables import Partitioning
from tests.hand_ledger import (
    SAMPLE_TABLES,
    EXPECTED_SAMPLE_TURNOVER,
    make_sample_ledger,
)
from tests.support import (
    OPEN_END_DATE,
    assert_rows,
    collect_multiset,
    day,
    files_of,
    make_dataframe,
    write_tables,
)


def with_failing_column(df, column):
    """Return ``df`` with ``column`` replaced by an expression that raises at execution time."""
    failing_expr = expr(f"if(rand() < 2, raise_error('lost'), {column})")
    return df.repartition(2).withColumn(column, failing_expr)


def test_append_matches_columns_by_name(spark, warehouse):
    table = warehouse.table("balances", BALANCES)
    assert table.read().count() == 0
    for _ in range(2):
        table.append(spark.sql("SELECT 1.5 AS BALANCE_OUT, 7 AS account_rk"))
    assert_rows(table.create().read(), [(None, 7, "1.5")] * 2)
    with pytest.raises(ValueError, match="stranger"):
        table.append(spark.sql("SELECT 1 AS stranger"))


def test_replace_all_clears_partitions_missing_from_new_data(spark, warehouse):
    table = warehouse.table("balances", BALANCES, Partitioning.by_month("on_date"))
    rows = [(None, 1, 1), ("1500-02-28", 2, 2), ("2018-01-31", 3, 3)]
    table.append(make_dataframe(spark, BALANCES, rows))
    table.replace_all(table.read().filter("account_rk < 3"))
    assert_rows(table.read(), rows[:2])
    assert_rows(table.read([None]), rows[:1])
    table.replace_all(table.read().filter("account_rk > 1"))
    assert_rows(table.read(), rows[1:2])


def test_merge_account_changes_is_idempotent_and_keeps_data_on_failure(
    spark, warehouse
):
    history = maintenance.get_account_history_table(warehouse)
    history.add(make_sample_ledger(spark).accounts, 0)
    changes_df = make_dataframe(
        spark,
        ACCOUNT_CHANGES,
        [
            (1, 1, "2018-02-01", "U", "outdated", "A", 1),
            (2, 1, "2018-02-01", "U", "10003009", "A", None),
            (3, 1, "2018-03-01", "C"),
            (4, 2, "2017-12-15", "C"),
            (5, 3, "2018-02-01", "u"),
            (5, 3, "2018-02-01", "u"),
            (6, 3, "2051-01-01", "C"),
        ],
    )
    expected = [
        (1, "10001001", "A", 1, "2018-01-01", "2018-01-31", None),
        (1, "10003009", "A", None, "2018-02-01", "2018-02-28", 2),
        (3, "10003001", "A", 1, "2017-12-01", OPEN_END_DATE, None),
    ]
    for _ in range(2):
        maintenance.merge_account_changes(warehouse, changes_df)
        assert_rows(history.read(), expected)
    rejected_df = (
        maintenance.refused_changes(warehouse).read().select("change_id", "reason")
    )
    assert_rows(rejected_df, [(5, "bad_type"), (6, "date_too_late")])

    with pytest.raises(SparkRuntimeException, match="lost"):
        maintenance.merge_account_changes(
            warehouse, with_failing_column(changes_df, "account_number")
        )
    assert_rows(history.read(), expected)


def test_apply_balance_fixes_is_idempotent_and_keeps_data_on_failure(spark, warehouse):
    snapshots = maintenance.get_balance_snapshots_table(warehouse)
    snapshots.append(
        make_dataframe(
            spark, BALANCES, [("2017-11-30", 1, 5), *[("2017-12-31", 1, 6)] * 2]
        )
    )
    november_files = files_of(snapshots, "month=2017-11-01")
    fixes_df = make_dataframe(
        spark,
        BALANCE_FIXES,
        [
            (1, 1, "2017-12-31", "1"),
            (2, 1, " 2017-12-31 ", "7.000000005"),
            (3, 1, "2017-12-31", "8,5"),
            (4, 2, "2017-12-31", "1e2"),
            (5, 2, "31.12.2017", "1"),
        ],
    )
    expected = [
        ("2017-11-30", 1, 5),
        ("2017-12-31", 1, "7.00000001"),
        ("2017-12-31", 2, 100),
    ]
    for _ in range(2):
        maintenance.apply_balance_fixes(warehouse, fixes_df)
        assert_rows(snapshots.read().select(BALANCES.names), expected)
    assert files_of(snapshots, "month=2017-11-01") == november_files
    rejected_df = maintenance.refused_fixes(warehouse).read().select("fix_id", "reason")
    assert_rows(rejected_df, [(3, "bad_amount"), (5, "bad_date")])

    with pytest.raises(SparkRuntimeException, match="lost"):
        maintenance.apply_balance_fixes(
            warehouse, with_failing_column(fixes_df, "balance_out")
        )
    assert_rows(snapshots.read().select(BALANCES.names), expected)


def test_recomputes_closing_balances_in_place(spark, warehouse):
    schema = build_schema(
        from_date=DATE, characteristic=TEXT, balance_in_rub=MONEY, turn_deb_rub=MONEY
    )
    reports = warehouse.report
    reports.append(
        make_dataframe(
            spark, schema, [("2017-08-01", "A", 10, 3), ("2017-09-01", "P", 10, 3)]
        )
    )
    for _ in range(2):
        maintenance.recompute_closing_balances(reports)
        assert_rows(
            reports.read().select("balance_in_rub", "balance_out_total"),
            [(10, 13), (10, 7)],
        )

    reports.append(
        make_dataframe(spark, schema, [("2017-10-01", "A", 9 * 10**14, 9 * 10**14)])
    )
    rows_before = collect_multiset(reports.read())
    with pytest.raises(ArithmeticException):
        maintenance.recompute_closing_balances(reports)
    assert collect_multiset(reports.read()) == rows_before


def test_catalog_tables_work_as_sources_and_keep_rows_on_rerun(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", SAMPLE_TABLES)
    namespace = f"bank_{uuid4().hex}"
    for _ in range(2):
        catalog.create_namespace(spark, namespace, str(tmp_path / "catalog"))
        catalog.register_sources(spark, data_dir, namespace)
        clone_name = catalog.clone_table(spark, f"{namespace}.ft_balance_f")
        spark.table(f"{namespace}.ft_balance_f").write.insertInto(clone_name)
    assert_rows(spark.table(clone_name), SAMPLE_TABLES["ft_balance_f"] * 2)
    assert_rows(
        compute_account_turnover(Ledger.from_catalog(spark, namespace)),
        EXPECTED_SAMPLE_TURNOVER,
    )


def test_published_marts_reflect_later_loads(spark, warehouse):
    namespace = f"marts_{uuid4().hex}"
    catalog.publish_marts(warehouse, namespace)
    assert (
        spark.sql(f"SHOW TABLES IN {namespace}").filter("NOT isTemporary").count() == 5
    )
    assert spark.table(f"{namespace}.lg_messages").count() == 0
    loads.load_turnover(warehouse, make_sample_ledger(spark), [day("2018-01-09")])
    catalog.publish_marts(warehouse, namespace)
    assert spark.table(f"{namespace}.dm_account_turnover_f").count() == 2
    assert spark.table(f"{namespace}.lg_messages").count() == 4


def test_bound_parameters_prevent_sql_injection(spark):
    query = "SELECT account_rk FROM md_account_d WHERE account_number = :number"
    assert (
        catalog.run_query(
            spark, make_sample_ledger(spark), query, number="10001001"
        ).count()
        == 1
    )
    # Simulate a SQL injection attempt.
    assert (
        catalog.run_query(
            spark, make_sample_ledger(spark), query, number="' OR '' = '"
        ).count()
        == 0
    )


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    materialized_df = materialize(spark.range(3))
    with Scratch(spark) as scratch:
        saved_df, row_count = scratch.save_counted(spark.range(5))
        scratch_dir = saved_df.inputFiles()[0].rpartition("/")[0]
        assert row_count == 5 and Path(get_checkpoint_dir(spark)).name in scratch_dir
    assert entries(spark, scratch_dir) == []
    assert materialized_df.count() == 3


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert get_checkpoint_dir(session) == "hdfs:///shared"


def test_overlapping_config_overrides_restore_original_value(spark):
    key = "spark.sql.shuffle.partitions"
    original = spark.conf.get(key)
    first = ExitStack()
    second = ExitStack()
    first.enter_context(setting(spark, key, "2"))
    second.enter_context(setting(spark, key, "3"))
    first.close()
    assert spark.conf.get(key) == "3"
    second.close()
    assert spark.conf.get(key) == original


@pytest.mark.parametrize(("rebalanced", "jobs"), [(True, 2), (False, 1)])
def test_table_self_overwrite_shuffles_only_when_rebalanced(
    spark, warehouse, rebalanced, jobs
):
    by_day = Partitioning("on_date", rebalanced=rebalanced)
    table = warehouse.table("own", BALANCES, by_day)
    tracker = spark.sparkContext.statusTracker()
    table.append(
        make_dataframe(spark, BALANCES, [("2018-01-31", 1, 10), ("2018-02-28", 1, 20)])
    )
    previous_job_id = max(tracker.getJobIdsForGroup())
    table.replace(table.read().withColumn("balance_out", col("balance_out") + 1))
    assert max(tracker.getJobIdsForGroup()) - previous_job_id == jobs
    assert_rows(table.read(), [("2018-01-31", 1, 11), ("2018-02-28", 1, 21)])
