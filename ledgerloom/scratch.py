"""Intermediate tables in the cluster's shared checkpoint directory.

Writing a result and reading it back truncates its lineage, protects it against executor loss and
gives the optimizer accurate size statistics. This module only deletes directories with random
names generated by this process.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from ledgerloom.sources.folders import locate

# This process's scratch directory, or the subdirectory of the innermost ``scratch_scope``.
_SCRATCH_DIR = ContextVar("scratch_folder", default=f"ledgerloom-{uuid4().hex}")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path. Data written there is retained until ``release_scratch``."""
    return f"{get_checkpoint_dir(spark)}/{_SCRATCH_DIR.get()}/{prefix}-{uuid4().hex}"


def release_scratch(spark: SparkSession) -> None:
    """Delete the scratch tables of the active scope, or of this process if no scope is active.

    Call this only once the tables are no longer needed.
    """
    fs, path = locate(spark, f"{get_checkpoint_dir(spark)}/{_SCRATCH_DIR.get()}")
    fs.delete(path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables created in the block. Other threads are unaffected."""
    token = _SCRATCH_DIR.set(f"{_SCRATCH_DIR.get()}/scope-{uuid4().hex}")
    try:
        yield
    finally:
        try:
            release_scratch(spark)
        finally:
            _SCRATCH_DIR.reset(token)


class Scratch:
    """Storage for one job's intermediate tables; as a context manager, it deletes them on exit.

    ``options`` are passed to the Parquet writer.
    """

    def __init__(self, spark: SparkSession, **options: str):
        self._spark, self._options = spark, options
        self._folder = new_scratch_path(spark, "steps")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        fs, path = locate(self._spark, self._folder)
        fs.delete(path, True)

    def new_path(self) -> str:
        """Return a unique path that is cleaned up along with this job's other scratch tables."""
        return f"{self._folder}/{uuid4().hex}"

    def save(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to Parquet and return a DataFrame backed by the written files."""
        path = self.new_path()
        rows.write.options(**self._options).parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def save_measured(self, rows: DataFrame, metric: Column):
        """Like ``save``, but also return an aggregate ``metric`` observed during the write."""
        observation = Observation()
        saved_df = self.save(rows.observe(observation, metric.alias("measure")))
        return saved_df, observation.get["measure"]

    def save_counted(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Like ``save``, but also return the row count."""
        return self.save_measured(rows, expr("count(*)"))


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a scratch table that outlives the calling function."""
    return Scratch(rows.sparkSession).save(rows)
