"""Large-input code paths limit shuffles and task sizes, and match the small-input results.

All postings and accounts in this module are synthetic.
"""

import re
from datetime import date

import pytest

from ledgerloom.jobs import loads
from ledgerloom.jobs.revaluation import RevaluationScope
from ledgerloom.models import segments
from ledgerloom.operators import (
    controls,
    corrections,
    intraday,
    joins,
    postings,
    valuation,
)
from ledgerloom.operators.ledger_views import compute_daily_ledger_turnover
from ledgerloom.operators.turnover import (
    compute_account_turnover,
    classify_turnover_changes,
    compute_turnover_corrections,
)
from ledgerloom.operators.versions import find_changed_intervals, build_timeline
from ledgerloom.plans import (
    balances,
    balances_sql,
    reports,
    reports_sql,
    storage,
    storage_sql,
    streams,
    streams_sql,
    turnover,
    turnover_sql,
)
from ledgerloom.schemas import POSTINGS, TURNOVER, conform_to_schema
from ledgerloom.session import get_shuffle_partitions
from ledgerloom.sources import layers, tables
from ledgerloom.streaming import monitors
from tests.hand_ledger import make_sample_ledger
from tests.support import (
    assert_matches_sql,
    assert_rows,
    collect_multiset,
    make_dataframe,
)


def count_shuffled_rows(df):
    """Execute ``df`` and return the total number of shuffle records written."""

    def sum_shuffle_records(node):
        node_type = node.getClass().getSimpleName()
        children = node.children()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_shuffle_records(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_shuffle_records(node.plan())
        is_shuffle = node_type == "ShuffleExchangeExec"
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value() if is_shuffle else 0
        )
        return records_written + sum(
            sum_shuffle_records(children.apply(n)) for n in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def generate_one_way_postings(spark, num_rows):
    df = spark.range(num_rows, numPartitions=2).selectExpr(
        "id AS posting_id",
        "TIMESTAMP_NTZ'2018-01-09' + INTERVAL 1 MINUTE * id AS oper_date",
        "id % 20 AS credit_account_rk",
        "20 + id % 20 AS debet_account_rk",
        "id AS credit_amount",
        "id AS debet_amount",
    )
    return conform_to_schema(df, POSTINGS)


def test_legs_of_unskewed_accounts_are_shuffled_once(spark):
    legs_df = postings.get_dated_legs(generate_one_way_postings(spark, 2000))
    assert 4000 <= count_shuffled_rows(intraday.intraday_positions(legs_df)) < 4400


@pytest.mark.parametrize("busy_legs", [0, 4, 100])
def test_positions_do_not_depend_on_skew_threshold(spark, monkeypatch, busy_legs):
    monkeypatch.setattr(postings, "BUSY_LEGS", busy_legs)
    rows = [
        *[(1, "2018-01-09 10:00:00", 2, 1, 5, 5)] * 2,
        (2, "2018-01-09 10:00:30", 1, 1, 90, 83),
        (3, "2018-01-09 11:00:00", 2, 1, None, 7),
        (4, None, 1, 2, 1, 1),
    ]
    assert_rows(
        intraday.intraday_positions(
            postings.get_dated_legs(make_dataframe(spark, POSTINGS, rows))
        ),
        [
            (1, "2018-01-09", -5, "2018-01-09 10:00", 2, -5),
            (2, "2018-01-09", 5, "2018-01-09 10:00", 5, 5),
        ],
    )


def test_semi_join_drops_false_positives_from_saturated_bloom_filter(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(joins, "SIEVE_WORDS", 1)
    df = spark.range(600).selectExpr("nullif(id % 300, 0) AS key", "id")
    keys_df = spark.range(0, 900, 3).selectExpr("nullif(id, 0) AS key")
    assert collect_multiset(
        joins.bloom_semi_join(df, keys_df.union(keys_df))
    ) == collect_multiset(df.filter("id % 3 = 0"))


def test_sparse_update_resolver_matches_latest_batch_resolver(spark):
    df = spark.range(330).selectExpr(
        "nullif(id % 300, 1) AS key",
        "id DIV 300 AS batch_id",
        "if(id % 7 = 0, true, NULL) removal",
    )
    df = df.withColumnRenamed("removal", "is_removal")
    expected_df = layers.latest_batch_resolver(["key"])(df).select(df.columns)
    assert collect_multiset(
        layers.sparse_update_resolver(["key"])(df)
    ) == collect_multiset(expected_df)


@pytest.fixture
def every_table_is_large(spark, monkeypatch):
    monkeypatch.setattr(joins, "TASK_BYTES", 1)
    monkeypatch.setattr(joins, "_MOST_TASKS", spark.sparkContext.defaultParallelism + 1)


def test_aggregation_tasks_scale_linearly_with_posting_count(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(joins, "TASK_BYTES", 400)
    for factor in (2, 4):
        sums_df = postings.aggregate_daily_amounts(
            generate_one_way_postings(spark, 50 * cores * factor)
        )
        assert sums_df.rdd.getNumPartitions() == cores * factor


def test_skewed_account_is_preaggregated_before_shuffle(spark, monkeypatch, request):
    df = generate_one_way_postings(spark, 2000).replace(
        list(range(20)), 0, "credit_account_rk"
    )
    expected = collect_multiset(postings.aggregate_daily_amounts(df))
    request.getfixturevalue("every_table_is_large")
    monkeypatch.setattr(postings, "BUSY_LEGS", 500)
    sums_df = postings.aggregate_daily_amounts(df)
    assert 2000 <= count_shuffled_rows(sums_df) < 2200
    assert collect_multiset(sums_df) == expected


TURNOVER_PLANS = {
    streams.stream_account_turnover: streams_sql.STREAM_ACCOUNT_TURNOVER,
    streams.trial_balance_refresh: streams_sql.TRIAL_BALANCE_REFRESH,
    streams.trial_balance_source_changes: streams_sql.TRIAL_BALANCE_SOURCE_CHANGES,
    turnover.account_turnover_corrected: turnover_sql.ACCOUNT_TURNOVER_CORRECTED,
    turnover.turnover_late_reload: turnover_sql.TURNOVER_LATE_RELOAD,
    storage.report_only_rebuild: storage_sql.REPORT_ONLY_REBUILD,
    balances.top_accounts_by_ledger: balances_sql.TOP_ACCOUNTS_BY_LEDGER,
    storage.reports_with_one_month_redated: storage_sql.REPORTS_WITH_ONE_MONTH_REDATED,
    reports.trial_balance_all_months: reports_sql.TRIAL_BALANCE_ALL_MONTHS,
    turnover.turnover_dimension_correction: turnover_sql.TURNOVER_DIMENSION_CORRECTION,
    balances.ledger_daily_turnover: balances_sql.LEDGER_DAILY_TURNOVER,
}


@pytest.mark.parametrize("plan", TURNOVER_PLANS)
@pytest.mark.usefixtures("every_table_is_large")
def test_large_turnover_is_repartitioned_before_valuation(
    spark, tiny_dir, monkeypatch, plan
):
    repartitioned = []

    def spy_with_valid_rates(sums_df, rates):
        repartitioned.append(
            "REPARTITION_BY_NUM"
            in sums_df._jdf.queryExecution().executedPlan().toString()
        )
        return valuation.with_valid_rates(sums_df, rates)

    monkeypatch.setattr(
        "ledgerloom.operators.turnover.with_valid_rates", spy_with_valid_rates
    )
    monkeypatch.setattr(postings, "BUSY_LEGS", 100)
    assert_matches_sql(plan(spark, tiny_dir).toArrow(), tiny_dir, TURNOVER_PLANS[plan])
    assert repartitioned and all(repartitioned)


@pytest.mark.parametrize("broadcast_limit", [0, joins.BROADCAST_LIMIT_BYTES])
def test_only_reversal_candidates_are_paired(
    spark, warehouse, monkeypatch, broadcast_limit
):
    candidate_ids = set()
    original_mirror_pairs = monitors.mirror_pairs

    def spy_mirror_pairs(*dfs):
        candidate_ids.update(row.posting_id for df in dfs for row in df.collect())
        return original_mirror_pairs(*dfs)

    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    monkeypatch.setattr(monitors, "mirror_pairs", spy_mirror_pairs)
    job = monitors.ReversalPairs(warehouse)
    job.handle(generate_one_way_postings(spark, 200), 0)
    job.handle(
        make_dataframe(
            spark, POSTINGS, [(900, "2018-01-09 00:03:01", 23, 3, 3, 3)] * 2
        ),
        1,
    )
    job.handle(make_dataframe(spark, POSTINGS, []), 2)
    assert_rows(job.result(), [(3, 900, 1_000_000)])
    assert candidate_ids == {3, 900}


def test_postings_are_checked_against_one_interval_per_foreign_account(
    spark, monkeypatch
):
    lookup_dfs = []
    original_materialize = valuation.materialize

    def spy_materialize(intervals_df):
        lookup_dfs.append(original_materialize(intervals_df))
        return lookup_dfs[-1]

    monkeypatch.setattr(valuation, "materialize", spy_materialize)
    days = [f"2018-01-{number:02}" for number in range(1, 11)]
    # Account 1 is always in roubles; account 2 is in dollars until its last day.
    versions = [
        (n, "1", "A", 1 if d == days[-1] else n, d, d) for n in (1, 2) for d in days
    ]
    unbalanced_df = controls.unbalanced_postings(
        make_sample_ledger(spark, md_account_d=versions)
    )
    assert_rows(
        unbalanced_df,
        [(2, 180, 3, 177, "unbalanced"), (3, 5, None, 5, "missing_amount")],
    )
    assert [intervals_df.count() for intervals_df in lookup_dfs] == [1]


@pytest.mark.usefixtures("every_table_is_large")
def test_account_profiles_are_aggregated_without_expand_operator(spark):
    rows = [
        *[(1, "2018-01-09", 1, 2)] * 2,
        (2, "2018-01-09 10:00", 2, 1),
        (3, "2018-03-14", 1, 1),
        (4, "1969-12-31", 1, None),
        (5, None, None, 3),
    ]
    profiles_df = segments.build_account_profiles(make_dataframe(spark, POSTINGS, rows))
    assert_rows(profiles_df, [(1, 3, 2, 3, 2), (2, 1, 1, 1, 1), (3, 0, 1, 0, 0)])
    assert "Expand" not in profiles_df._jdf.queryExecution().executedPlan().toString()


def generate_daily_turnover(spark, num_rows):
    df = spark.range(num_rows, numPartitions=2).selectExpr(
        "DATE'2018-01-08' + int(id % 4) AS on_date",
        "id DIV 4 AS account_rk",
        "id AS credit_amount",
        "id AS credit_amount_rub",
    )
    return conform_to_schema(df, TURNOVER)


def generate_short_lived_versions(spark, num_rows):
    return spark.range(num_rows, numPartitions=2).selectExpr(
        "nullif(id DIV 3, 5) AS account_rk",
        "1 + id % 2 AS currency_rk",
        "DATE'2018-01-09' + int(id % 2) AS data_actual_date",
        "DATE'2018-01-10' AS data_actual_end_date",
    )


def get_max_fixed_partitions(df):
    """Return the largest partition count among the shuffles of ``df`` that AQE cannot coalesce."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return max(map(int, re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan)), default=0)


def assert_tasks_scale_with_input(spark, monkeypatch, compute):
    """Assert that ``compute(num_rows)`` adds one task per 50 rows and task sizing preserves its result."""
    min_tasks = max(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    expected = collect_multiset(compute(100 * min_tasks))
    monkeypatch.setattr(joins, "TASK_BYTES", 400)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    small_df = compute(100 * min_tasks)
    large_df = compute(200 * min_tasks)
    assert (
        get_max_fixed_partitions(large_df) - get_max_fixed_partitions(small_df)
        == 2 * min_tasks
    )
    assert expected and collect_multiset(small_df) == expected


@pytest.mark.parametrize("part", [0, 1], ids=["due", "carried"])
def test_revaluation_split_tasks_scale_with_input(spark, monkeypatch, part):
    def split_turnover(num_rows):
        df = generate_daily_turnover(spark, num_rows)
        days = [day for (day,) in df.select("on_date").take(4)]
        scope = RevaluationScope(
            partly=days,
            spans=generate_short_lived_versions(spark, num_rows).drop("currency_rk"),
        )
        return scope.split(lambda dates: df.filter(df.on_date.isin(*dates)))[part]

    assert_tasks_scale_with_input(spark, monkeypatch, split_turnover)


@pytest.mark.parametrize(
    "plan",
    [
        streams.trial_balance_refresh,
        streams.trial_balance_source_changes,
        turnover.turnover_dimension_correction,
    ],
)
@pytest.mark.usefixtures("every_table_is_large")
def test_revisions_too_large_to_broadcast_match_reference_sql(
    spark, tiny_dir, monkeypatch, plan
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    assert_matches_sql(plan(spark, tiny_dir).toArrow(), tiny_dir, TURNOVER_PLANS[plan])


def test_table_comparison_tasks_scale_with_input(spark, monkeypatch):
    def compare_tables(num_rows):
        df = generate_short_lived_versions(spark, num_rows)
        return joins.find_row_count_mismatches(df, df.filter("account_rk % 3 > 0"))

    assert_tasks_scale_with_input(spark, monkeypatch, compare_tables)


def test_account_version_count_tasks_scale_with_input(spark, monkeypatch):
    def compute_turnover(num_rows):
        ledger = make_sample_ledger(spark).with_postings(
            generate_one_way_postings(spark, 40)
        )
        return compute_account_turnover(
            ledger.with_accounts(generate_short_lived_versions(spark, num_rows))
        )

    assert_tasks_scale_with_input(spark, monkeypatch, compute_turnover)


def generate_turnover_snapshots(spark, num_rows):
    df = generate_daily_turnover(spark, num_rows)
    updated_df = df.withColumn("credit_amount_rub", df.credit_amount_rub % 500)
    return df.filter("account_rk % 3 > 0"), conform_to_schema(
        updated_df.filter("account_rk % 5 > 0"), TURNOVER
    )


def test_reload_comparison_tasks_scale_with_input(spark, monkeypatch):
    assert_tasks_scale_with_input(
        spark,
        monkeypatch,
        lambda n: classify_turnover_changes(*generate_turnover_snapshots(spark, n)),
    )


def test_balance_fix_upsert_tasks_scale_with_input(spark, monkeypatch):
    def upsert_fixes(num_rows):
        snapshots_df, fixes_df = (
            df.selectExpr("on_date", "account_rk", "credit_amount_rub AS balance_out")
            for df in generate_turnover_snapshots(spark, num_rows)
        )
        snapshots_df = snapshots_df.union(snapshots_df.replace(1, None, "account_rk"))
        return corrections.upsert_balance_fixes(
            snapshots_df, fixes_df.withColumn("fix_id", fixes_df.account_rk)
        )

    assert_tasks_scale_with_input(spark, monkeypatch, upsert_fixes)


def test_timeline_tasks_scale_with_input(spark, monkeypatch):
    def build_account_timeline(num_rows):
        return build_timeline(
            generate_short_lived_versions(spark, num_rows),
            "account_rk",
            ["currency_rk"],
        )

    assert_tasks_scale_with_input(spark, monkeypatch, build_account_timeline)


def test_large_partition_is_written_by_tasks_of_bounded_size(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "WRITE_TASK_BYTES", 50_000)
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    df = spark.range(100_000, numPartitions=20)
    original_size = spark.conf.get(advisory_size_key)
    table = warehouse.table("numbers", df.schema, tables.Partitioning.whole())
    table.replace_all(df)
    files_df = (
        table.read().selectExpr("input_file_name() AS file").groupBy("file").count()
    )
    row_counts = [row_count for _, row_count in files_df.collect()]
    assert sum(row_counts) == 100_000 and max(row_counts) <= 20_000
    assert spark.conf.get(advisory_size_key) == original_size


def test_report_aggregation_tasks_scale_with_stored_turnover(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(loads, "store_reports", lambda _, reports_df, dates: reports_df)

    def load_report(num_rows):
        monkeypatch.setattr(
            tables.Table, "read", lambda *_: generate_daily_turnover(spark, num_rows)
        )
        return loads.load_reports(
            warehouse, make_sample_ledger(spark), [date(2018, 1, 15)]
        )

    assert_tasks_scale_with_input(spark, monkeypatch, load_report)


def test_turnover_correction_tasks_scale_with_input(spark, monkeypatch):
    assert_tasks_scale_with_input(
        spark,
        monkeypatch,
        lambda n: compute_turnover_corrections(*generate_turnover_snapshots(spark, n)),
    )


def test_version_change_detection_tasks_scale_with_input(spark, monkeypatch):
    def compare_versions(num_rows):
        before_df = generate_short_lived_versions(spark, num_rows)
        after_df = before_df.filter("account_rk % 3 > 0 OR currency_rk = 1")
        return find_changed_intervals(
            before_df, after_df, "account_rk", ["currency_rk"]
        )

    assert_tasks_scale_with_input(spark, monkeypatch, compare_versions)


def test_daily_ledger_turnover_looks_up_only_versions_in_date_range(spark, monkeypatch):
    lookup_row_counts = []

    def spy_materialize(intervals_df):
        lookup_row_counts.append(intervals_df.count())
        return intervals_df

    monkeypatch.setattr(valuation, "materialize", spy_materialize)
    days = [f"2018-01-{number:02}" for number in range(1, 21)]
    ledger = make_sample_ledger(
        spark, md_account_d=[(1, "10001001", "A", 1, d, d) for d in days]
    )
    result_df = compute_daily_ledger_turnover(
        generate_daily_turnover(spark, 8), ledger, date(2018, 1, 9), date(2018, 1, 10)
    )
    assert_rows(
        result_df,
        [
            ("10001", "2018-01-09", 1, 0, 5, 0, 5),
            ("10001", "2018-01-10", 1, 0, 6, 0, 11),
        ],
    )
    assert lookup_row_counts == [2]
