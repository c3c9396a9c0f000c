"""Test that log archiving moves whole sessions, resumes after a failure and never reuses IDs."""

from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter

from ledgerloom.jobs.audit import log_message, logged_transfer
from ledgerloom.jobs.log_archive import archive_logs
from ledgerloom.schemas import LOAD_LOG, TRANSFER_LOG
from tests.support import assert_rows, files_of, make_dataframe

FEBRUARY = datetime(2018, 2, 1)

# Each entry is (record ID, timestamp, session ID, expected archive month).
ENTRIES = [
    (1, "2017-12-31 23:00", 7, "2018-01-01"),
    (2, "2018-01-01 01:00", 7, "2018-01-01"),
    (3, "2018-01-31 23:00", 8, None),
    (4, "2018-02-01 00:00", 8, None),
    (5, None, 9, None),
    (6, None, None, "2017-11-01"),
    (7, "2017-11-05", None, "2017-11-01"),
]
ARCHIVED = [(record_id, month) for record_id, _, _, month in ENTRIES]


@pytest.fixture
def logged(spark, warehouse):
    warehouse.load_log.append(
        make_dataframe(spark, LOAD_LOG, [entry[:3] for entry in ENTRIES])
    )
    warehouse.transfer_log.append(
        make_dataframe(spark, TRANSFER_LOG, [(1,), (9, "2018-01-31")])
    )
    return warehouse


def get_archive_months(log):
    return log.history().select(log.id_column, "archive_month")


def test_archiving_moves_whole_sessions_and_preserves_id_sequence(spark, logged):
    for cutoff in (datetime(2018, 1, 1), FEBRUARY):
        archive_logs(logged, cutoff)
    assert len(files_of(logged.load_log)) == 1
    logged.load_log.append(make_dataframe(spark, LOAD_LOG, []))
    log_message(logged, "later")
    with logged_transfer(logged, "export"):
        assert_rows(get_archive_months(logged.load_log), [*ARCHIVED, (8,)])
    assert_rows(
        get_archive_months(logged.transfer_log), [(1,), (9, "2018-01-01"), (10,), (11,)]
    )


def test_archiving_recovers_from_crash_after_live_log_is_truncated(
    spark, logged, monkeypatch
):
    original_write = DataFrameWriter.parquet

    def truncate_then_crash(writer, path, mode=None):
        if (path, mode) != (logged.load_log.path, "overwrite"):
            return original_write(writer, path, mode)
        original_write(make_dataframe(spark, LOAD_LOG, []).write, path, mode)
        raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(DataFrameWriter, "parquet", truncate_then_crash)
        archive_logs(logged, FEBRUARY)
    log_message(logged, "in between")
    archive_logs(logged, FEBRUARY)
    assert_rows(get_archive_months(logged.load_log), [*ARCHIVED, (8,)])
