"""Test the scratch table lifecycle and concurrent step execution."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial
from threading import Barrier
from time import sleep

import pytest

from ledgerloom.schemas import POSTINGS
from ledgerloom.scratch import materialize, scratch_scope
from ledgerloom.session import run_concurrently
from ledgerloom.sources.folders import is_file
from ledgerloom.streaming.feeds import StreamingJob, read_feed
from tests.support import write_rows


def is_stored(rows):
    return is_file(rows.sparkSession, rows.inputFiles()[0])


def test_scratch_scope_deletes_only_its_own_tables(spark):
    create_table = partial(materialize, spark.range(3))
    existing_table = create_table()
    with ThreadPoolExecutor() as pool, pytest.raises(KeyError), scratch_scope(spark):
        scoped_tables = [create_table(), *run_concurrently(spark, create_table)]
        other_thread_table = pool.submit(create_table).result()
        assert all(map(is_stored, scoped_tables))
        raise KeyError
    assert not any(map(is_stored, scoped_tables))
    assert all(map(is_stored, (existing_table, other_thread_table, create_table())))


def test_streaming_job_deletes_scratch_tables_after_batch(spark, warehouse, tmp_path):
    class MaterializingJob(StreamingJob):
        def handle(self, batch, batch_id):
            self.kept = materialize(batch)
            assert is_stored(self.kept)

        def result(self):
            return self.kept

    write_rows(tmp_path / "feed/1.parquet", POSTINGS, [(1,)])
    feed = read_feed(spark, str(tmp_path / "feed"), POSTINGS)
    assert not is_stored(MaterializingJob(warehouse, "keeper").catch_up(feed))


def test_steps_run_concurrently_and_all_finish_before_error_is_raised(spark):
    barrier, completed = Barrier(2, timeout=30), []

    def failing_step():
        barrier.wait()
        raise KeyError

    def slow_step():
        barrier.wait()
        sleep(0.2)
        completed.append(True)

    with pytest.raises(KeyError):
        run_concurrently(spark, failing_step, slow_step)
    assert completed and run_concurrently(spark, lambda: 1, lambda: 2) == [1, 2]
