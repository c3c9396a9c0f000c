"""Test physical plan properties needed at scale: pushdown, join strategy and skew handling."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, xxhash64

from ledgerloom import Ledger
from ledgerloom.functions.days import days_of_month
from ledgerloom.operators import joins, matching, ordered, valuation
from ledgerloom.operators.controls import unbalanced_postings
from ledgerloom.operators.turnover import compute_account_turnover, valued_legs
from ledgerloom.plans import balances, controls, reports, turnover
from ledgerloom.plans.defaults import REPORT_DATE
from ledgerloom.schemas import INPUT_TABLES, POSTINGS, conform_to_schema
from ledgerloom.scratch import materialize
from ledgerloom.session import SETTINGS
from ledgerloom.sources.ledger import read_table
from tests.hand_ledger import make_sample_ledger
from tests.support import day


@pytest.fixture
def cluster(spark):
    """Return a session with auto-broadcast disabled, so it plans as if every table were large."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    session.conf.set("spark.sql.debug.maxToStringFields", "200")
    return session


def get_final_plan(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("\n+- == Initial Plan")[0]


def test_monthly_turnover_uses_one_pruned_scan_and_aggregates_before_joins(
    cluster, tiny_dir
):
    ledger = Ledger.from_parquet(cluster, tiny_dir)
    plan = get_final_plan(compute_account_turnover(ledger, days_of_month(REPORT_DATE)))
    (scan,) = (line for line in plan.splitlines() if "ft_posting_f" in line)
    assert "GreaterThanOrEqual(oper_date,2018-01-01T00:00)" in scan
    assert "LessThan(oper_date,2018-02-01T00:00)" in scan
    assert "posting_id" not in scan and "entered_at" not in scan
    scan_stage = plan[: plan.index(scan)].rpartition("Exchange")[2]
    assert "partial_sum" in scan_stage and "Join" not in scan_stage


def test_sql_function_pushes_down_date_filter(cluster, tiny_dir):
    plan = get_final_plan(turnover.posting_min_max_from_sql(cluster, tiny_dir))
    assert "GreaterThanOrEqual(oper_date,2018-01-16T00:00)" in plan


def test_range_function_pushes_down_both_date_bounds_to_single_scan(cluster, tiny_dir):
    plan = get_final_plan(turnover.posting_min_max_function(cluster, tiny_dir))
    (scan,) = (line for line in plan.splitlines() if "ft_posting_f" in line)
    assert "GreaterThanOrEqual(oper_date,2018-01-01T00:00)" in scan
    assert "LessThan(oper_date,2018-02-01T00:00)" in scan


@pytest.mark.parametrize(
    "plan",
    [
        reports.trial_balance_corrected,
        turnover.fx_convert_legs,
        turnover.posting_min_max_function,
        balances.account_statement,
        balances.currency_position_revaluation,
        controls.circular_transfers,
        controls.monetary_unit_sample,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(cluster, tiny_dir, plan):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas", get_final_plan(plan(cluster, tiny_dir))
    )


def test_only_small_tables_are_broadcast(cluster, tiny_dir, monkeypatch):
    assert (
        get_final_plan(reports.closing_balances(cluster, tiny_dir)).count(
            "BroadcastHashJoin"
        )
        == 4
    )
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 100)
    assert "Broadcast" not in get_final_plan(
        reports.closing_balances(cluster, tiny_dir)
    )


def test_top_ten_limit_is_applied_before_shuffle(cluster, tiny_dir):
    plan = get_final_plan(balances.top_accounts_by_ledger(cluster, tiny_dir))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


def create_skewed_df(session):
    return session.range(300_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 5000) AS key"
    )


def largest_task_share(df):
    partition_stats = (
        df.groupBy(spark_partition_id()).agg(F.count("*"), F.max("figure")).collect()
    )
    return max(row[1] for row in partition_stats) / sum(
        row[1] for row in partition_stats
    )


@pytest.fixture
def many_tasks(cluster):
    cluster.conf.set("spark.sql.shuffle.partitions", "64")
    cluster.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    cluster.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    cluster.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    cluster.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    return cluster


def test_running_aggregates_distribute_hot_key_across_tasks(many_tasks):
    result_df = ordered.add_running_aggregates(
        create_skewed_df(many_tasks), ["key"], ["id"], figure=ordered.position()
    )
    assert largest_task_share(result_df) < 0.12
    assert "AS _index" not in get_final_plan(
        result_df
    ), "the cuts would be copied into every row"


def test_skew_join_distributes_hot_key_across_tasks(many_tasks):
    skewed_df = create_skewed_df(many_tasks).withColumn("figure", xxhash64("id"))
    totals_df = (
        skewed_df.groupBy("key").agg(F.sum("id").alias("total")).where("total > 0")
    )
    assert largest_task_share(skewed_df.join(totals_df, "key")) > 1 / 3
    assert largest_task_share(joins.join_skewed(skewed_df, totals_df, ["key"])) < 0.12


def generate_input_table(session, name, count, **columns):
    select_exprs = (f"{expr} AS {column}" for column, expr in columns.items())
    return conform_to_schema(
        session.range(count, numPartitions=4).selectExpr(*select_exprs),
        INPUT_TABLES[name],
    )


def transfers(session, count, debit, credit, credit_amount="1"):
    postings = generate_input_table(
        session,
        "ft_posting_f",
        count,
        posting_id="id",
        oper_date="TIMESTAMP_NTZ'2018-01-09' + INTERVAL 1 SECOND * id",
        debet_account_rk=debit,
        credit_account_rk=credit,
        debet_amount="1",
        credit_amount=credit_amount,
    )
    return materialize(postings)


@pytest.mark.parametrize("operator", [valued_legs, unbalanced_postings])
def test_hot_account_is_split_under_default_skew_settings(
    cluster, monkeypatch, operator
):
    for key in SETTINGS:
        if "skew" in key.lower():
            cluster.conf.unset(key)
    cluster.conf.set("spark.sql.shuffle.partitions", "32")
    cluster.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 1000)
    task_shares = []
    original_join = valuation.join_valid

    def spy_join(*args, **kwargs):
        joined_df = original_join(*args, **kwargs)
        task_shares.append(
            largest_task_share(
                joined_df.withColumn("figure", xxhash64(*joined_df.columns))
            )
        )
        return joined_df

    monkeypatch.setattr(valuation, "join_valid", spy_join)
    validity = {
        "data_actual_date": "'2018-01-01'",
        "data_actual_end_date": "'2018-12-31'",
    }
    accounts = generate_input_table(
        cluster, "md_account_d", 900, account_rk="id", currency_rk="2", **validity
    )
    postings = transfers(
        cluster, 30_000, "id % 900", "if(id % 3 = 0, 0, id % 900)", "3"
    )
    ledger = (
        make_sample_ledger(cluster)
        .with_table("md_account_d", accounts)
        .with_postings(postings)
    )
    assert operator(ledger).count() * len(task_shares) == 60_000
    assert max(task_shares) < 0.08


def test_many_to_many_joins_on_hot_keys_are_distributed_across_tasks(
    cluster, monkeypatch
):
    cluster.conf.set("spark.sql.shuffle.partitions", "32")
    monkeypatch.setattr(joins, "BLOCK_ROWS", 1)
    mirrored_df = transfers(cluster, 200, "id % 2", "1 - id % 2")
    circular_df = transfers(cluster, 120, "id DIV 40", "(id DIV 40 + 1) % 3")
    for result_df, expected_count in (
        (matching.mirror_pairs(mirrored_df, mirrored_df), 100**2),
        (matching.find_circular_transfers(circular_df), 40**3),
    ):
        result_pdf = result_df.withColumn("task", spark_partition_id()).toPandas()
        assert (
            len(result_pdf)
            == len(result_pdf.drop_duplicates(result_df.columns))
            == expected_count
        )
        assert result_pdf.task.value_counts(normalize=True).max() < 0.25
