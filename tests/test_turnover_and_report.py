"""Test turnover, the trial balance and daily min/max amounts against hand-calculated values."""

from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest

from ledgerloom import CORRECTED, STANDARD, Rules
from ledgerloom.functions.days import days_of_month
from ledgerloom.operators.postings import (
    compute_extremes_for_days,
    register_extremes_functions,
)
from ledgerloom.operators.report_analysis import round_to_thousands, compute_subtotals
from ledgerloom.operators.trial_balance import trial_balance, with_closing_balances
from ledgerloom.operators.turnover import compute_account_turnover
from ledgerloom.plans.reports import trial_balance_reclassification
from ledgerloom.plans.turnover import posting_min_max_function
from ledgerloom.schemas import MEASURES, MONEY, TEXT, build_schema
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
    make_dataframe,
    make_ledger,
    write_tables,
)

MID_JANUARY = day("2018-01-15")


def report(ledger, report_date=MID_JANUARY, rules=STANDARD):
    return trial_balance(
        ledger,
        compute_account_turnover(ledger, days_of_month(report_date), rules),
        [report_date],
        rules,
    )


def test_standard_turnover(spark):
    assert_rows(
        compute_account_turnover(make_sample_ledger(spark)), EXPECTED_SAMPLE_TURNOVER
    )


def test_date_range_turnover_equals_union_of_single_days(spark):
    ledger = make_sample_ledger(spark)
    days = [day("2018-01-09"), day("2018-01-10")]
    expected = collect_multiset(
        compute_account_turnover(ledger, days[:1])
    ) + collect_multiset(compute_account_turnover(ledger, days[1:]))
    assert collect_multiset(compute_account_turnover(ledger, days)) == expected


def test_symmetric_fx_rule_values_domestic_debits(spark):
    turnover_df = compute_account_turnover(
        make_sample_ledger(spark), rules=Rules(symmetric_fx=True)
    )
    assert_rows(
        turnover_df,
        [("2018-01-09", 1, None, None, 100, 100), *EXPECTED_SAMPLE_TURNOVER[1:]],
    )


def test_any_account_version_rule_includes_old_accounts(spark):
    turnover_df = compute_account_turnover(
        make_sample_ledger(spark), rules=Rules(any_account_version=True)
    )
    assert_rows(
        turnover_df, [*EXPECTED_SAMPLE_TURNOVER, ("2018-01-10", 3, 5, 5, None, None)]
    )


@pytest.mark.parametrize(
    ("rates", "amount", "roubles"),
    [
        pytest.param(
            [("0.5", OPEN_END_DATE)],
            "0.00000002",
            "0.00000001",
            id="rounded after summing",
        ),
        pytest.param(
            [("0.25", OPEN_END_DATE)], "0.00000002", "0.00000001", id="half goes up"
        ),
        pytest.param(
            [(2, OPEN_END_DATE), (3, OPEN_END_DATE)],
            "0.00000004",
            "0.0000001",
            id="overlap multiplies",
        ),
        pytest.param(
            [(7, None)], "0.00000002", "0.00000002", id="null end is never valid"
        ),
        pytest.param(
            [(7, "2018-01-08")], "0.00000002", "0.00000002", id="gap is not filled"
        ),
        pytest.param(
            [(7, "2018-01-09")], "0.00000002", "0.00000014", id="end is included"
        ),
    ],
)
def test_currency_conversion_of_two_tiny_credits(spark, rates, amount, roubles):
    ledger = make_sample_ledger(
        spark,
        ft_posting_f=[
            (posting_id, "2018-01-09", 2, None, "0.00000001") for posting_id in (1, 2)
        ],
        md_exchange_rate_d=[
            (2, rate, "2018-01-01", end_date) for rate, end_date in rates
        ],
    )
    assert_rows(compute_account_turnover(ledger), [("2018-01-09", 2, amount, roubles)])


def test_large_amounts_preserve_eight_decimal_places(spark):
    amount = Decimal("9876543210987.12345678")
    rate = Decimal("12.34567891")
    ledger = make_sample_ledger(
        spark,
        ft_posting_f=[(1, "2018-01-09", 2, None, amount)],
        ft_balance_f=[("2017-12-31", 2, amount)],
        md_exchange_rate_d=[(2, rate, "2018-01-01", OPEN_END_DATE)],
    )
    unscaled_value = (int(amount * 10**8) * int(rate * 10**8) + 5 * 10**7) // 10**8
    expected_rub = Decimal(unscaled_value).scaleb(-8)
    line_df = report(ledger).filter("ledger_account = '10002'")
    assert_rows(
        line_df.select("balance_in_val", "turn_cre_val", "balance_out_total"),
        [(expected_rub, expected_rub, 2 * expected_rub)],
    )


def test_standard_report(spark):
    assert_rows(
        report(make_sample_ledger(spark)).select("ledger_account", *MEASURES),
        [
            ("10001", 2000, 0, 2000, None, 0, 0, 180, 0, 180, 1820, 0, 1820),
            ("10002", 0, 1200, 1200, 0, 180, 180, 0, 100, 100, 0, 1120, 1120),
            ("10003", 70, 0, 70, None, 0, 0, None, 0, 0, 70, 0, 70),
        ],
    )


@pytest.mark.parametrize(
    ("rules", "closings"),
    [
        (Rules(symmetric_fx=True), [1920, 1120, 70]),
        (Rules(any_account_version=True), [1820, 1120, 65]),
        (Rules(opening_once=True), [820, 520, 70]),
        (CORRECTED, [920, 520, 65]),
    ],
)
def test_correction_rules_apply_independently(spark, rules, closings):
    lines = (
        report(make_sample_ledger(spark), rules=rules)
        .orderBy("ledger_account")
        .collect()
    )
    assert [line.balance_out_total for line in lines] == closings


def test_report_date_determines_opening_exchange_rate(spark):
    line = (
        report(make_sample_ledger(spark), day("2018-01-09"))
        .filter("ledger_account = '10002'")
        .first()
    )
    assert line.balance_in_total == 1000


def test_null_currency_code_contributes_only_to_totals(spark):
    ledger = make_sample_ledger(
        spark, md_currency_d=[(2, None, "2000-01-01", OPEN_END_DATE)]
    )
    assert_rows(
        report(ledger).select(*MEASURES), [(0, 0, 1200, 0, 0, 180, 0, 0, 100, 0, 0, 0)]
    )


def test_cyrillic_characteristic_has_no_closing_balance(spark):
    ledger = make_sample_ledger(
        spark, md_account_d=[(3, "10003001", "А", 1, "2017-12-01", OPEN_END_DATE)]
    )
    assert_rows(report(ledger).select(*MEASURES[-3:]), [(None, None, 0)])


def test_opening_balance_is_null_without_balance_rows(spark):
    line = (
        report(make_sample_ledger(spark, ft_balance_f=[]))
        .filter("ledger_account = '10001'")
        .first()
    )
    assert (line.balance_in_total, line.balance_out_total) == (None, -180)


def test_duplicate_balance_rows_multiply_turnover(spark):
    ledger = make_sample_ledger(spark, ft_balance_f=SAMPLE_TABLES["ft_balance_f"] * 2)
    line = report(ledger).filter("ledger_account = '10001'").first()
    assert (line.balance_in_total, line.turn_cre_total) == (4000, 360)


def test_two_report_dates_in_one_month_are_rejected(spark):
    ledger = make_sample_ledger(spark)
    with pytest.raises(ValueError, match="one report date"):
        trial_balance(
            ledger, compute_account_turnover(ledger), [MID_JANUARY, day("2018-01-31")]
        )


def test_report_reconciles_after_rounding_to_thousands(spark):
    rng = Random(1)
    measures = ("balance_in", "turn_deb", "turn_cre", "balance_out")
    amounts = [None, 0, "499.99999999", 500, 1499, 1500, 2400, 987654]
    schema = build_schema(characteristic=TEXT, **dict.fromkeys(MEASURES[:9], MONEY))
    rows = [(rng.choice("AAPPX"), *rng.choices(amounts, k=9)) for _ in range(2000)]
    for line in round_to_thousands(
        with_closing_balances(make_dataframe(spark, schema, rows))
    ).collect():
        for suffix in ("rub", "val"):
            exact = [
                (line[f"{measure}_{suffix}"] or Decimal(0)) / 1000
                for measure in measures
            ]
            rounded = [value.quantize(1, ROUND_HALF_UP) for value in exact]
            opening, debit, credit, closing = (
                line[f"r_{measure}_{suffix}"] for measure in measures
            )
            assert (opening, closing) == (rounded[0], rounded[3]) and min(
                debit, credit
            ) >= 0
            assert abs(debit - rounded[1]) + abs(credit - rounded[2]) <= 2
            if sign := {"A": 1, "P": -1}.get(line.characteristic):
                assert opening + sign * (debit - credit) == closing
        for measure in measures:
            assert (
                abs(1000 * line[f"r_{measure}_total"] - (line[f"{measure}_total"] or 0))
                <= 3000
            )


def test_rounded_totals_include_amounts_with_null_currency_code(spark):
    currencies = [
        (1, None, "2000-01-01", OPEN_END_DATE),
        SAMPLE_TABLES["md_currency_d"][1],
    ]
    rounded_df = round_to_thousands(
        report(make_sample_ledger(spark, md_currency_d=currencies))
    )
    rounded_columns = [f"r_balance_in_{suffix}" for suffix in ("rub", "val", "total")]
    assert_rows(
        rounded_df.select("ledger_account", "balance_in_total", *rounded_columns),
        [("10001", 2000, 0, 0, 2), ("10002", 1200, 0, 1, 1), ("10003", 70, 0, 0, 0)],
    )


def test_backdated_account_change_reclassifies_amounts_between_lines(spark, tmp_path):
    changes = [(1, 3, "2018-01-05", "U", "10001003", "A", 1), (2, 2, "2018-02-01", "C")]
    data_dir = write_tables(tmp_path, {**SAMPLE_TABLES, "stg_account_changes": changes})
    assert_rows(
        trial_balance_reclassification(spark, data_dir),
        [
            ("А", "10001", "A", 1820, 70, 0, 5, 65),
            ("А", "10003", "A", 70, -70, 0, 0, -70),
        ],
    )


def test_empty_report_has_grand_total(spark):
    assert_rows(
        compute_subtotals(report(make_ledger(spark))),
        [("all", None, None, None, *[0] * 13)],
    )


@pytest.mark.parametrize("expected", [("2018-01-10", 5, 180, 0, 3), ("2018-01-11",)])
def test_daily_min_max_matches_in_python_and_sql(spark, expected):
    postings_df = make_sample_ledger(spark).postings
    assert_rows(compute_extremes_for_days(postings_df, [day(expected[0])]), [expected])
    register_extremes_functions(postings_df)
    assert_rows(
        spark.sql(f"SELECT * FROM min_max_info(DATE'{expected[0]}')"), [expected]
    )


def test_min_max_sql_functions_are_correct_for_later_month(spark, tmp_path):
    postings = [*SAMPLE_TABLES["ft_posting_f"], (4, "2018-02-06 08:00", 1, 2, 7, 8)]
    session = spark.newSession()
    february_row = ("2018-02-06", 7, 7, 8, 8)
    january_df = posting_min_max_function(
        session, write_tables(tmp_path, {"ft_posting_f": postings})
    )
    assert january_df.count() == 31
    assert_rows(
        session.sql("SHOW USER FUNCTIONS"), [("min_max_between",), ("min_max_info",)]
    )
    assert_rows(
        session.sql("SELECT * FROM min_max_info(DATE'2018-02-06')"), [february_row]
    )
    range_df = session.sql(
        "SELECT * FROM min_max_between(DATE'2018-02-05', DATE'2018-02-06')"
    )
    assert_rows(range_df, [("2018-02-05",), february_row])
    reversed_range_query = (
        "SELECT * FROM min_max_between(DATE'2018-02-07', DATE'2018-02-05')"
    )
    assert_rows(session.sql(reversed_range_query), [])
