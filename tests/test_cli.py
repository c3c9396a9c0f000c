"""End-to-end tests for the CLI commands."""

import pytest

from ledgerloom.cli import build_parser, run
from ledgerloom.schemas import POSTINGS, RATES
from tests.hand_ledger import SAMPLE_TABLES, EXPECTED_SAMPLE_TURNOVER
from tests.support import assert_rows, files_of, write_rows, write_tables


@pytest.fixture
def command(spark, warehouse, tmp_path, capsys):
    common_args = [
        "--sources",
        write_tables(tmp_path / "in", SAMPLE_TABLES),
        "--warehouse",
        warehouse.root,
    ]

    def run_command(*args):
        run(
            spark.newSession(),
            build_parser().parse_args([*common_args, *map(str, args)]),
        )
        return capsys.readouterr().out

    return run_command


def records(folder):
    return [
        line
        for part in sorted(folder.glob("*.csv"))
        for line in part.read_text().splitlines()
    ]


def test_importing_edited_report_prints_differences(command, tmp_path):
    assert "1820.00000000" in command("trial-balance", "2018-01-15")
    command("export-report", tmp_path / "out")
    edited = "\n".join(records(tmp_path / "out")).replace("10002,P", "10002,X")
    (tmp_path / "edited.csv").write_text(edited)
    differences = command("import-report", tmp_path / "edited.csv")
    assert "10002" in differences and "10001" not in differences


def test_turnover_applies_correction_flag(command):
    assert (
        command("turnover", "2018-01-09", "2018-01-10")
        == "2018-01-09 2\n2018-01-10 2\n"
    )
    assert (
        command("--any-account-version", "turnover", "2018-01-10") == "2018-01-10 3\n"
    )


def test_rate_correction_updates_stored_turnover(command, warehouse, tmp_path):
    command("turnover", "2018-01-09", "2018-01-10", "--correctable")
    assert command("correct-turnover") == ""
    rates = [
        (2, 55, "2018-01-01", "2018-01-09"),
        SAMPLE_TABLES["md_exchange_rate_d"][1],
    ]
    write_rows(tmp_path / "rates.parquet", RATES, rates)
    assert (
        command("correct-turnover", "--rates", tmp_path / "rates.parquet")
        == "2018-01-09 2\n"
    )
    updated_row = ("2018-01-09", 2, 2, 110)
    assert_rows(
        warehouse.turnover.read(),
        [EXPECTED_SAMPLE_TURNOVER[0], updated_row, *EXPECTED_SAMPLE_TURNOVER[2:]],
    )


def test_export_extremes_and_export_query_write_csv(command, tmp_path):
    command("export-extremes", "2018-01-10", tmp_path / "out")
    assert records(tmp_path / "out")[1:] == [
        "2018-01-10,5.00000000,180.00000000,0E-8,3.00000000"
    ]
    query = "SELECT count(*) AS `old, open` FROM md_account_d WHERE data_actual_date < :on_date"
    command("export-query", query, "2018-01-01", tmp_path / "out")
    assert records(tmp_path / "out") == ['"old, open"', "1"]


def test_import_files_loads_quoted_csv_and_rejects_invalid_file(
    command, warehouse, tmp_path
):
    # Two synthetic branch files, one with a deliberately invalid date.
    (tmp_path / "files").mkdir()
    (tmp_path / "files/a.csv").write_text('"to_date"\n"2017-09-31"\n')
    (tmp_path / "files/b.csv").write_text('"chapter","turn_deb_rub"\n"Б",NULL\n')
    for _ in range(2):
        rejections = command("import-files", tmp_path / "files", "--dialect", "quoted")
        assert rejections.count("a.csv") == 1
    imported_df = warehouse.imported_reports.read().select(
        "file_id", "chapter", "turn_deb_rub"
    )
    assert_rows(imported_df, [(2, "Б", None), (4, "Б", None)])


def test_refresh_once_loads_turnover(command, warehouse, tmp_path):
    write_rows(tmp_path / "feed/1.parquet", POSTINGS, SAMPLE_TABLES["ft_posting_f"])
    command("refresh", tmp_path / "feed", "--once")
    assert_rows(warehouse.turnover.read(), EXPECTED_SAMPLE_TURNOVER)


def test_refresh_of_populated_marts_requires_seed(command, warehouse, tmp_path):
    command("turnover", "2018-01-09")
    write_rows(tmp_path / "feed/1.parquet", POSTINGS, [(4, "2018-01-09", 2, None, 1)])
    with pytest.raises(RuntimeError, match="seed"):
        command("refresh", tmp_path / "feed", "--once")
    for _ in range(2):
        command("refresh", tmp_path / "feed", "--once", "--seed")
    updated_row = ("2018-01-09", 2, 3, 150)
    assert_rows(
        warehouse.turnover.read(),
        [EXPECTED_SAMPLE_TURNOVER[0], updated_row, *EXPECTED_SAMPLE_TURNOVER[2:]],
    )


def test_runs_plan_by_name(spark, command, tmp_path):
    command("plan", "account_turnover_range", "--output", tmp_path / "result")
    assert_rows(spark.read.parquet(str(tmp_path / "result")), EXPECTED_SAMPLE_TURNOVER)


def test_plan_applies_or_rejects_day_and_correction_flags(spark, command, tmp_path):
    command(
        "plan",
        "account_turnover_daily",
        "--day",
        "2018-01-09",
        "--output",
        tmp_path / "day",
    )
    assert_rows(spark.read.parquet(str(tmp_path / "day")), EXPECTED_SAMPLE_TURNOVER[:2])
    correction_args = "--any-account-version", "plan", "account_turnover_corrected"
    command(*correction_args, "--output", tmp_path / "a")
    assert_rows(
        spark.read.parquet(str(tmp_path / "a")),
        [*EXPECTED_SAMPLE_TURNOVER, ("2018-01-10", 3, 5, 5)],
    )
    with pytest.raises(SystemExit, match="does not take corrections"):
        command("--opening-once", "plan", "distinct_posting_dates")
    with pytest.raises(SystemExit, match="does not take --day"):
        command("plan", "distinct_posting_dates", "--day", "2018-01-09")


def test_rebuild_report_does_not_recompute_turnover(command, warehouse, tmp_path):
    command("turnover", "2018-01-09")
    files_before = files_of(warehouse.turnover)
    # Deliberately corrupt the postings file; the rebuild must not read it.
    (tmp_path / "in/ft_posting_f.parquet").write_text("broken")
    command("rebuild-report", "2018-01-15")
    assert_rows(
        warehouse.report.read().select("balance_out_total"), [(1000,), (700,), (70,)]
    )
    assert files_of(warehouse.turnover) == files_before


def test_exports_marts_logs_and_table_function_to_single_file(command, tmp_path):
    command("turnover", "2018-01-09", "2018-01-10")
    expected = {
        "SELECT day(on_date) d FROM dm_account_turnover_f ORDER BY d DESC": "d 10 10 9 9",
        "SELECT count(*) AS n FROM lg_messages": "n 8",
        "SELECT max(log_id) AS n FROM import_export_logs": "n 5",
        "SELECT max_debit_amount m FROM min_max_info(DATE'2018-01-09')": "m 100.00000000",
        "SELECT chapter FROM dm_f101_round_f": "chapter",
    }
    for query, lines in expected.items():
        command("export-query", query, tmp_path / "out.csv", "--one-file")
        assert (tmp_path / "out.csv").read_bytes().decode() == f"{lines} ".replace(
            " ", "\r\n"
        )
    command("export-extremes", "2018-01-11", tmp_path / "out.csv", "--one-file")
    assert records(tmp_path)[1:] == ["2018-01-11,,,,"]


def test_rejects_invalid_date(command):
    with pytest.raises(SystemExit):
        command("close-month", "2018-02-30")


def test_scheduled_refresh_restates_report_after_rate_change(
    command, warehouse, tmp_path
):
    (tmp_path / "feed").mkdir()
    refresh_args = (
        "refresh",
        tmp_path / "feed",
        "--once",
        "--seed",
        "--follow-since",
        "2018-01-01",
    )
    assert command(*refresh_args) == ""
    rates = [
        (2, 55, "2018-01-01", "2018-01-09"),
        SAMPLE_TABLES["md_exchange_rate_d"][1],
    ]
    write_rows(tmp_path / "in" / "md_exchange_rate_d.parquet", RATES, rates)
    assert command(*refresh_args) == "restated 2018-01\n"
    assert_rows(
        warehouse.report.read().select("balance_out_total"), [(1820,), (1130,), (70,)]
    )


def test_verify_export_detects_corrupt_or_missing_export(command, tmp_path):
    command("export-extremes", "2018-01-10", tmp_path / "out")
    assert command("verify-export", tmp_path / "out").startswith("1 records, 1 files")
    # Deliberately corrupt the exported file.
    next((tmp_path / "out").glob("*.csv")).write_text("cut")
    for folder, expected_error in (("out", "holds 3 bytes"), ("absent", "no receipt")):
        with pytest.raises(SystemExit, match=expected_error):
            command("verify-export", tmp_path / folder)
