"""Spark session setup and utilities that work with any session."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# One settlement account can hold a third of all postings, so skew join optimization is forced.
# Spark detects skew by compressed size, and one account's rows compress well, so the skew
# thresholds are set low.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Writing many partitions or parsing files is expensive even on small inputs, so use every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

ADVISORY_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# Maps each overridden (session, key) to its original value, followed by the active overrides.
_ACTIVE_CONF_VALUES: dict[tuple[SparkSession, str], list[str | None]] = {}
_SETTINGS_LOCK = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's default config, overridden by ``settings``."""
    builder = SparkSession.builder.appName("ledgerloom")
    builder = builder.config(map={**SETTINGS, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a SQL config value; overrides from different threads may overlap."""
    with _SETTINGS_LOCK:
        values = _ACTIVE_CONF_VALUES.setdefault(
            (spark, key), [spark.conf.get(key, None)]
        )
        values.append(value)
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            del values[values.index(value, 1)]
            if len(values) == 1:
                del _ACTIVE_CONF_VALUES[spark, key]
            if values[-1] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, values[-1])


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently to keep cores busy during query planning and commits.

    Returns their results in order. Exceptions are raised only after all steps finish, so none is
    still writing when the caller cleans up. Cancelling the caller's jobs also cancels the steps'.
    """
    thread_targets = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_advisory_partition_bytes(spark: SparkSession) -> int:
    """Return the AQE advisory shuffle partition size in bytes."""
    size = spark.conf.get(ADVISORY_SIZE)
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few Python tuples, using Arrow to avoid a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
