"""Test that an export replaces the previous one only when complete. All failures are simulated."""

import csv
import shutil

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from ledgerloom.jobs.transfers import export_query, import_csv
from ledgerloom.operators.logs import TRANSFER_MESSAGES
from ledgerloom.sources import csv_files, publishing
from ledgerloom.sources.csv_files import (
    read_csv,
    read_export,
    write_csv,
    write_csv_file,
)
from ledgerloom.sources.publishing import IncompleteExport, validate_export
from tests.hand_ledger import make_sample_ledger
from tests.support import assert_rows, get_log_messages

START, COMPLETION = TRANSFER_MESSAGES["export"]
FAILING_QUERY = (
    "SELECT if(id < 39999, id, raise_error('last row')) AS n FROM range(0, 40000, 1, 4)"
)
PARAMETRIZE_ONE_FILE = pytest.mark.parametrize(
    "one_file", [False, True], ids=["folder", "file"]
)


def contents(path):
    """Map each file at or under ``path`` to its bytes, and each subfolder to ``False``."""
    entries = [path] if path.is_file() else path.rglob("*")
    return {entry: entry.is_file() and entry.read_bytes() for entry in entries}


def expect_query_failure():
    return pytest.raises((PySparkException, Py4JJavaError), match="last row")


@PARAMETRIZE_ONE_FILE
def test_failed_query_preserves_previous_export_and_retry_fully_replaces_it(
    spark, warehouse, tmp_path, one_file
):
    target = tmp_path / "out" / "it's 100%"
    tables_before = spark.catalog.listTables()

    def export(query):
        return export_query(
            warehouse, make_sample_ledger(spark), query, str(target), one_file
        )

    export("SELECT id AS old FROM range(0, 50, 1, 6)")
    contents_before = contents(target)
    with expect_query_failure():
        export(FAILING_QUERY)
    assert contents(target) == contents_before

    schema = export("SELECT id + 100 AS new FROM range(0, 2, 1, 2)")
    assert_rows(read_export(spark, str(target), schema), [(100,), (101,)])
    assert not any(b"old" in content for content in contents(target).values())
    assert one_file or (target / "_SUCCESS").exists()
    assert get_log_messages(warehouse.transfer_log) == [
        START,
        COMPLETION,
        START,
        START,
        COMPLETION,
    ]
    assert spark.catalog.listTables() == tables_before


@pytest.mark.parametrize("write", [write_csv, write_csv_file])
def test_first_export_is_atomic(spark, tmp_path, write):
    with expect_query_failure():
        write(spark.sql(FAILING_QUERY), str(tmp_path / "failed" / "out"))
    assert not (tmp_path / "failed" / "out").exists()
    for _ in range(2):
        write(spark.range(3), str(tmp_path / "done" / "out"))
        assert [entry.name for entry in (tmp_path / "done").iterdir()] == ["out"]


def test_failure_while_merging_part_files_preserves_existing_file(
    spark, tmp_path, monkeypatch
):
    target = tmp_path / "out.csv"
    original_write_file = publishing.write_file
    write_csv_file(spark.range(3), str(target))

    def fail_after_first_part(spark, path, header, parts):
        original_write_file(spark, path, header, parts[:1])
        raise OSError("disk full")

    monkeypatch.setattr(publishing, "write_file", fail_after_first_part)
    with pytest.raises(OSError, match="disk full"):
        write_csv_file(spark.range(10, 90), str(target))
    assert contents(tmp_path) == {target: b"id\r\n0\r\n1\r\n2\r\n"}


def test_overwrite_preserves_row_order_and_writes_header_to_every_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "RECORDS_PER_FILE", 1000)
    write_csv(spark.range(5), str(tmp_path / "out"))
    write_csv(spark.range(4500, 0, -1, 2), str(tmp_path / "out"))
    parts = sorted((tmp_path / "out").glob("part-*"))
    files = [list(csv.reader(part.read_text().splitlines())) for part in parts]
    assert {part.suffix for part in parts} == {".csv"} and [f[0] for f in files] == [
        ["id"]
    ] * 6
    assert [int(n) for records in files for (n,) in records[1:]] == list(
        range(4500, 0, -1)
    )


def test_export_can_overwrite_its_own_input(spark, tmp_path):
    path = str(tmp_path / "out")
    schema = write_csv(spark.range(4), path)
    write_csv(read_export(spark, path, schema).filter("id > 1"), path)
    assert_rows(read_export(spark, path, schema), [(2,), (3,)])


def test_single_file_export_does_not_overwrite_folder(spark, tmp_path):
    with pytest.raises(IsADirectoryError):
        write_csv_file(spark.range(1), str(tmp_path))


@pytest.mark.parametrize("write", [write_csv, write_csv_file])
def test_overwrites_export_on_non_local_file_system(spark, tmp_path, write):
    mount_key = f"fs.viewfs.mounttable.{write.__name__.replace('_', '-')}.link./out"
    spark.sparkContext._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    path = f"viewfs://{write.__name__.replace('_', '-')}/out/export"
    for row_count in (5, 2):
        schema = write(spark.range(row_count), path)
    assert_rows(read_export(spark, path, schema), [(0,), (1,)])


def copy_without_checksums(folder, target, exclude=()):
    """Copy the folder without checksum files, as a downstream consumer would receive it."""
    return shutil.copytree(
        folder, target, ignore=shutil.ignore_patterns(".*", *exclude)
    )


@pytest.mark.parametrize("rows", [0, 30])
def test_manifest_matches_contents_of_new_and_overwritten_exports(
    spark, tmp_path, rows
):
    for attempt in ("new", "replaced"):
        write_csv(spark.range(0, rows, 1, 3), str(tmp_path / "out"))
        sizes = [part.stat().st_size for part in (tmp_path / "out").glob("*.csv")]
        for folder in (
            tmp_path / "out",
            copy_without_checksums(tmp_path / "out", tmp_path / attempt),
        ):
            assert validate_export(spark, str(folder))[:3] == (
                rows,
                len(sizes),
                sum(sizes),
            )


@pytest.mark.parametrize(
    "fault", ["lost part", "lost marker", "doubled part", "no parts"]
)
def test_import_rejects_incomplete_export(spark, warehouse, tmp_path, fault):
    schema = write_csv(spark.range(0, 30, 1, 3), str(tmp_path / "out"))
    excludes_by_fault = {
        "lost part": ["part-00001*"],
        "lost marker": ["_SUCCESS"],
        "no parts": ["part-*"],
    }
    copy_dir = copy_without_checksums(
        tmp_path / "out", tmp_path / "copy", excludes_by_fault.get(fault, ())
    )
    if fault == "doubled part":
        shutil.copy(min(copy_dir.glob("*.csv")), copy_dir / "part-00000 (2).csv")
    table = warehouse.table("numbers", schema)
    with pytest.raises(IncompleteExport):
        import_csv(warehouse, str(copy_dir), table)
    assert table.is_new() and get_log_messages(warehouse.transfer_log) == [
        "Starting import operation"
    ]


def test_truncated_part_file_is_accepted_by_read_csv_but_rejected_by_read_export(
    spark, tmp_path
):
    schema = write_csv(spark.range(0, 3, 1, 1), str(tmp_path / "out"))
    (part,) = copy_without_checksums(tmp_path / "out", tmp_path / "copy").glob("*.csv")
    part.write_bytes(part.read_bytes().removesuffix(b"2\r\n"))
    assert_rows(read_csv(spark, str(part.parent), schema), [(0,), (1,)])
    with pytest.raises(IncompleteExport, match="10 bytes, and 13 were published"):
        read_export(spark, str(part.parent), schema)


def test_interrupted_overwrite_is_detected_and_retry_recovers(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path / "out")
    schema = write_csv(spark.range(5), path)
    with monkeypatch.context() as patch, pytest.raises(NameError):
        patch.delattr(publishing, "name_parts")
        write_csv(spark.range(2), path)
    with pytest.raises(IncompleteExport, match="lacks _SUCCESS"):
        read_csv(spark, path, schema)
    assert_rows(read_csv(spark, f"{path}/part-*", schema), [(0,), (1,)])
    write_csv(spark.range(1), path)
    assert_rows(read_csv(spark, path, schema), [(0,)])


def test_externally_written_folders_do_not_require_manifest(spark, tmp_path):
    df = spark.range(2)
    df.write.csv(str(tmp_path / "spark"), header=True)
    (tmp_path / "by hand").mkdir()
    (tmp_path / "by hand" / "numbers.csv").write_text("id\n0\n1\n")
    for name in ("spark", "by hand"):
        assert_rows(read_csv(spark, str(tmp_path / name), df.schema), [(0,), (1,)])
