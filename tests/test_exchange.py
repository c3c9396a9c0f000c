"""CSV and JDBC exchange. All file contents, also the broken ones, are made up for the tests."""

import csv
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from ledgerloom import Ledger
from ledgerloom.functions.text import parse_money_sql
from ledgerloom.jobs import transfers
from ledgerloom.operators.joins import except_distinct
from ledgerloom.operators.logs import TRANSFER_MESSAGES
from ledgerloom.operators.turnover import compute_account_turnover
from ledgerloom.schemas import (
    BALANCES,
    BIGINT,
    DATE,
    MONEY,
    REPORT_FILES,
    TEXT,
    TIME,
    build_schema,
)
from ledgerloom.sources import csv_files
from ledgerloom.sources.csv_files import read_csv, read_export, read_records, write_csv
from ledgerloom.sources.jdbc import Database
from tests.hand_ledger import EXPECTED_SAMPLE_TURNOVER, make_sample_ledger
from tests.support import (
    assert_rows,
    collect_multiset,
    make_dataframe,
    get_log_messages,
)

MIXED_TYPES_SCHEMA = build_schema(note=TEXT, amount=MONEY, on_date=DATE, at=TIME)
EDGE_CASE_STRINGS = [
    " a ",
    "#b",
    'say "c"',
    "d,e",
    "f\ng",
    "h\r\ni",
    "j\rk",
    "Д\\",
    "NULL",
    "📄",
    None,
]


def test_csv_output_matches_expected_bytes(spark, tmp_path):
    rows = [
        (" Б", 0, "2018-01-31", "2018-01-31 23:59:59.999999"),
        ('a,"b"', "-1.5"),
        ("", "1e-7"),
    ]
    write_csv(
        make_dataframe(spark, MIXED_TYPES_SCHEMA, rows).coalesce(1),
        str(tmp_path / "out"),
    )
    (part_file,) = (tmp_path / "out").glob("*.csv")
    assert part_file.read_bytes().decode() == (
        "note,amount,on_date,at\r\n"
        " Б,0E-8,2018-01-31,2018-01-31 23:59:59.999999\r\n"
        '"a,""b""",-1.50000000,,\r\n'
        ",1.0E-7,,\r\n"
    )


@pytest.mark.parametrize("columns", [MIXED_TYPES_SCHEMA.names, ["note"], ["amount"]])
def test_csv_round_trip_is_lossless(spark, tmp_path, columns):
    # The timestamp falls in a daylight saving gap in the test time zone.
    rows = [
        (text, "-999999999999999.99999999", "2018-01-01", "2017-10-15 00:30")
        for text in EDGE_CASE_STRINGS
    ]
    source_df = (
        make_dataframe(spark, MIXED_TYPES_SCHEMA, [*rows, (), ()])
        .select(columns)
        .repartition(3)
    )
    write_csv(source_df, str(tmp_path / "out"))
    assert collect_multiset(
        read_csv(spark, str(tmp_path / "out"), source_df.schema)
    ) == collect_multiset(source_df)


def test_part_files_have_headers_and_parse_identically_across_readers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "RECORDS_PER_FILE", 3)
    texts = [*EDGE_CASE_STRINGS[:-1], "note", "end\r", '"\r\n"\n\n']
    source_df = make_dataframe(spark, build_schema(note=TEXT), zip(texts)).repartition(
        2
    )
    write_csv(source_df, str(tmp_path / "out"))
    parsed_records = []
    for part_file in (tmp_path / "out").glob("*.csv"):
        with part_file.open(newline="") as file:
            header, *records = csv.reader(file)
        assert header == ["note"] and len(records) <= 3
        parsed_records += records
    assert sorted(parsed_records) == sorted([text] for text in texts)
    assert collect_multiset(
        read_csv(spark, str(tmp_path / "out"), source_df.schema)
    ) == collect_multiset(source_df)
    raw_records = (
        read_records(spark, str(tmp_path / "out")).filter("NOT is_header").collect()
    )
    assert sorted(csv.reader(row.csv_record for row in raw_records)) == sorted(
        parsed_records
    )


def test_multiline_csv_is_reassembled_across_partitions(spark, tmp_path):
    # The long field spans entire input splits.
    texts = [
        *EDGE_CASE_STRINGS * 20,
        "".join(f'"{n}"\r\n' for n in range(300)),
        *EDGE_CASE_STRINGS * 20,
    ]
    path = tmp_path / "notes.csv"
    with path.open("w", newline="") as file:
        csv.writer(file).writerows([("id", "note"), *enumerate(texts)])
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")

    numbered_df = csv_files.read_numbered_records(session, str(path))
    records = sorted(
        numbered_df.selectExpr("*", "spark_partition_id() AS task").collect()
    )
    assert [row.record_no for row in records] == list(range(1, len(texts) + 2))
    assert (
        "".join(f"{row.csv_record}\r\n" for row in records)
        == path.read_bytes().decode()
    )
    assert len({row.task for row in records}) > 1
    parsed_df = read_csv(session, str(path), build_schema(id=BIGINT, note=TEXT))
    assert sorted(map(tuple, parsed_df.collect())) == list(enumerate(texts))


def test_query_export_supports_duplicate_column_names_and_complex_types(
    spark, warehouse, tmp_path
):
    query = """
        SELECT b.account_rk, a.account_rk, NULL AS nothing, array(1, 2) AS `a "list"`,
               named_struct('k', 'v') AS pair, X'0AFF' AS bytes, 0.5D AS half, true AS yes,
               INTERVAL 36 HOURS AS span, TIMESTAMP'2018-01-01 10:00:00.25' AS moment
        FROM ft_balance_f b JOIN md_account_d a ON a.account_rk = b.account_rk AND currency_rk = 2
    """
    path = str(tmp_path / "out")
    schema = transfers.export_query(warehouse, make_sample_ledger(spark), query, path)
    exported_df = read_export(spark, path, schema)
    source_df = spark.sql(query)
    assert exported_df.columns == source_df.columns
    serialized_values = ("[1,2]", '{"k":"v"}', "0AFF")
    assert list(collect_multiset(exported_df)) == [
        (2, 2, None, *serialized_values, *source_df.first()[6:])
    ]


def test_export_overwrites_only_previous_exports(spark, tmp_path):
    path = tmp_path / "out"
    write_csv(spark.range(100), str(path))
    write_csv(spark.range(0), str(path))
    assert [part_file.read_text() for part_file in path.glob("*.csv")] == ["id\n"]
    (path / "minutes.txt").write_text("keep me")
    for target in (path, path / "minutes.txt"):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(1), str(target))
    assert (path / "minutes.txt").read_text() == "keep me"


def test_import_matches_columns_by_header_and_appends(spark, warehouse, tmp_path):
    (tmp_path / "in.csv").write_text("BALANCE_OUT,account_rk\n0E-8,1\n,2\n")
    table = warehouse.table("balances", BALANCES)
    for _ in range(2):
        transfers.import_csv(warehouse, str(tmp_path / "in.csv"), table)
    assert_rows(table.read(), [(None, 1, 0), (None, 2, None)] * 2)
    assert (
        get_log_messages(warehouse.transfer_log)
        == list(TRANSFER_MESSAGES["import"]) * 2
    )


@pytest.mark.parametrize(
    "text",
    [
        'balance_out\n1\n"1,5"\n',
        "balance_out\n1e15\n",
        "on_date\n2018-02-30\n",
        "account_rk\n1.5\n",
        "account_rk,balance_out\n1\n",
        "account_rk,balance_out\n1,2,3\n",
        "account_rk,stranger\n1,2\n",
    ],
)
def test_invalid_import_writes_no_rows_and_logs_only_start(warehouse, tmp_path, text):
    (tmp_path / "in.csv").write_text(text)
    table = warehouse.table("balances", BALANCES)
    with pytest.raises((PySparkException, Py4JJavaError, ValueError)):
        transfers.import_csv(warehouse, str(tmp_path / "in.csv"), table)
    assert table.read().count() == 0
    assert get_log_messages(warehouse.transfer_log) == ["Starting import operation"]


def test_verify_copy_is_null_safe_subset_check(spark):
    source_df = make_dataframe(
        spark, MIXED_TYPES_SCHEMA, [("A", 1), ("B", None), ("deleted", 3)]
    )
    transfers.verify_copy(
        make_dataframe(spark, MIXED_TYPES_SCHEMA, [("A", "1.0"), ("B", None)] * 2),
        source_df,
    )
    homoglyph_df = make_dataframe(
        spark, MIXED_TYPES_SCHEMA, [("А", 1), ("А", 1), ("B", None)]
    )
    assert_rows(except_distinct(homoglyph_df, source_df), [("А", 1)])
    with pytest.raises(transfers.TransferMismatchError):
        transfers.verify_copy(homoglyph_df, source_df)


@pytest.mark.parametrize(
    "text", ["2018-02-30", "2018-1-16", "20180116", "2018-W03-2", "", "16.01.2018"]
)
def test_export_rejects_invalid_dates(spark, warehouse, tmp_path, text):
    with pytest.raises(ValueError):
        transfers.export_extremes(
            warehouse, make_sample_ledger(spark), text, str(tmp_path / "out")
        )
    assert warehouse.transfer_log.is_new() and not (tmp_path / "out").exists()


def test_parse_money_handles_edge_cases(spark):
    expected = {
        " +1.5E+3 ": 1500,
        "-0.000000005": Decimal("-0.00000001"),
        "0.0000000049999999999999999999999999999999999999999": 0,
        "0" * 60 + "7": 7,
        "1" + "0" * 60 + "e-60": 1,
        "0e99999999999": 0,
        "9e-99999999999": 0,
        "999999999999999.999999994": Decimal("999999999999999.99999999"),
        **dict.fromkeys(
            [
                "999999999999999.999999995",
                "1e99999999999",
                "1\n",
                ".5",
                "1_0",
                "Infinity",
            ]
        ),
    }
    input_df = make_dataframe(
        spark, build_schema(text=TEXT), [(text,) for text in expected]
    )
    assert (
        dict(input_df.selectExpr("text", parse_money_sql("text")).collect()) == expected
    )


def test_rejected_report_file_is_recorded_and_imports_no_rows(spark, warehouse):
    rows = [
        (1, "bad.csv", None, None, "turn_deb_rub\n1\nn/a"),
        (2, "good.csv", None, None, "chapter\nА"),
    ]
    for _ in range(2):
        transfers.import_report_files(
            warehouse, make_dataframe(spark, REPORT_FILES, rows)
        )
    assert_rows(
        warehouse.imported_reports.read().select("file_id", "chapter"), [(2, "А")] * 2
    )
    assert_rows(warehouse.refused_files.read(), [(1, "bad.csv", "bad_value", 3)] * 2)
    start_message, end_message = TRANSFER_MESSAGES["import"]
    assert (
        get_log_messages(warehouse.transfer_log)
        == [start_message, start_message, end_message] * 2
    )


def test_jdbc_append_matches_columns_by_name_and_partitioned_read_is_lossless(spark):
    schema = build_schema(key=BIGINT, note=TEXT, amount=MONEY)
    rows = [
        (None, " Б ", "0.00000001"),
        (-5, None, None),
        *[(10**12, "я" * 40_000, 1)] * 2,
    ]
    database = Database.embedded(spark)
    database.append("notes", make_dataframe(spark, schema, rows))
    database.append(
        "notes", make_dataframe(spark, schema, rows).select("amount", "key", "note")
    )
    assert_rows(database.query("SELECT * FROM notes", split_on="key"), rows * 2)
    assert (
        database.query("SELECT * FROM notes WHERE 1 = 0", split_on="key").count() == 0
    )


def test_turnover_from_jdbc_source_with_float_amounts_and_no_posting_ids(spark):
    database = Database.embedded(spark)
    ledger = make_sample_ledger(spark)
    postings_df = ledger.postings.selectExpr(
        "date(oper_date) AS oper_date",
        "CAST(credit_account_rk AS decimal(20,0)) AS credit_account_rk",
        "CAST(debet_account_rk AS decimal(20,2)) AS debet_account_rk",
        "float(credit_amount) AS credit_amount",
        "float(debet_amount + if(posting_id = 1, 99740.28, 0)) AS debet_amount",
    )
    database.create_table("dds.ft_posting_f", postings_df)
    for name in ("md_account_d", "md_exchange_rate_d"):
        database.create_table(f"dds.{name}", ledger.table(name))
    expected = [
        ("2018-01-09", 1, None, None, "99840.28"),
        *EXPECTED_SAMPLE_TURNOVER[1:],
    ]
    assert_rows(
        compute_account_turnover(Ledger.from_database(database, "dds")), expected
    )


def test_task_retry_does_not_duplicate_database_rows(spark, monkeypatch):
    original_insert = Database._insert
    pending_retries = [True]

    def insert_with_simulated_retry(database, rows, table, mode):
        original_insert(database, rows, table, mode)
        if mode == "append" and pending_retries and pending_retries.pop():
            original_insert(database, rows.limit(2), table, mode)

    monkeypatch.setattr(Database, "_insert", insert_with_simulated_retry)
    database = Database.embedded(spark)
    database.append("numbers", spark.range(5))
    assert not pending_retries
    assert collect_multiset(
        database.query("SELECT * FROM numbers")
    ) == collect_multiset(spark.range(5))
    user_tables_df = database.query(
        "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
    )
    assert_rows(user_tables_df, [("NUMBERS",)])
