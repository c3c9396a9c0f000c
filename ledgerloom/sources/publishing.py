"""Publish files so that a failed write leaves the previous output intact.

Output is first written to a hidden staging directory next to the target, on the same file system.
A file or a new directory is then published with a single rename. An existing directory is
overwritten like a mart partition: Spark replaces its files at job commit, after every task has
succeeded. This module only ever deletes the staging directory.

That replacement is not atomic, and neither is copying a directory to its recipient. The
``_SUCCESS`` file therefore holds a manifest, which readers verify with ``validate_export``.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from ledgerloom.schemas import TEXT, build_schema
from ledgerloom.session import setting, create_small_dataframe
from ledgerloom.sources.folders import (
    qualify_path,
    get_data_size_bytes,
    list_data_entries,
    digest,
    exists,
    is_file,
    locate,
    name_parts,
    read_small_file,
    rename,
    replace_file,
    write_file,
)

_MARKER = "_SUCCESS"
_RECEIPT = re.compile(r"(\d+) records, (\d+) files, (\d+) bytes, names (\w+)")

# Spark's default empty marker would flag a directory as complete before its files are renamed.
_WITHOUT_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


class IncompleteExport(OSError):
    """Raised when a directory's files do not match what was published."""


class ExportManifest(NamedTuple):
    """Summary of an export; ``size`` is in bytes, and ``names`` is a digest of the file names."""

    records: int
    files: int
    size: int
    names: str

    def __str__(self) -> str:
        return f"{self.records} records, {self.files} files, {self.size} bytes, names {self.names}"


def publish_file(
    spark: SparkSession, path: str, content: bytes, followed_by: Iterable[str] = ()
) -> None:
    """Like ``write_file``, but atomic: readers see either the complete old file or the new one."""
    with _staging_path(spark, path) as staging:
        write_file(spark, f"{staging}/file", content, followed_by)
        replace_file(spark, f"{staging}/file", path)


def publish_lines(
    lines: DataFrame, path: str, suffix: str, if_empty: str, **options: str
) -> None:
    """Overwrite the directory ``path`` with ``lines``, in files with the given ``suffix``.

    If there are no rows, the single line ``if_empty`` is written. ``options`` are passed to Spark's
    text writer. A directory is complete once it has its ``ExportManifest``, which an overwrite
    removes and rewrites last. Overwriting requires permission to create a table in the session's
    current database.
    """
    spark = lines.sparkSession
    observation = Observation()

    def write_export(directory: str, overwrite: Callable[[DataFrame], None]) -> None:
        overwrite(lines.observe(observation, count("*").alias("rows")))
        if not observation.get["rows"]:
            overwrite(
                create_small_dataframe(
                    spark, [(if_empty,)], build_schema(line=TEXT)
                ).coalesce(1)
            )
        name_parts(spark, directory, suffix)
        file_names = sorted(list_data_entries(spark, directory))
        manifest = ExportManifest(
            observation.get["rows"],
            len(file_names),
            get_data_size_bytes(spark, directory),
            digest(*file_names),
        )
        write_file(spark, f"{directory}/{_MARKER}", f"{manifest}\n".encode())

    with _staging_path(spark, path) as staging:
        if exists(spark, path):
            with _temporary_partition_table(spark, path, staging, options) as table:
                write_export(
                    path,
                    lambda df: df.selectExpr("*", "0").write.insertInto(table, True),
                )
        else:
            options |= _WITHOUT_MARKER
            write_export(
                staging,
                lambda df: df.write.save(staging, "text", "overwrite", **options),
            )
            rename(spark, staging, path)


def validate_export(
    spark: SparkSession, path: str, edited: bool = False
) -> ExportManifest | None:
    """Return the manifest of the directory ``path``, or raise ``IncompleteExport`` if incomplete.

    A directory with part files must have a success marker. If the marker holds a manifest, the file
    names must match it, and so must their total size unless the files may have been ``edited``.
    Part files are never opened. Single files, glob patterns and directories written by other tools
    have no manifest, and pass with a result of ``None``.
    """
    if is_file(spark, path):
        return None
    file_names = sorted(list_data_entries(spark, path))
    marker_path = f"{path}/{_MARKER}"
    if any(name.startswith("part-") for name in file_names) and not exists(
        spark, marker_path
    ):
        raise IncompleteExport(
            f"{path} lacks {_MARKER}; to read what is there, name {path}/part-*"
        )
    if not (match := _RECEIPT.match(read_small_file(spark, marker_path))):
        return None
    manifest = ExportManifest(*map(int, match.groups()[:-1]), match[4])
    if manifest.names != digest(*file_names):
        raise IncompleteExport(
            f"the {len(file_names)} files in {path} are not its own {manifest.files}"
        )
    if not edited and (size := get_data_size_bytes(spark, path)) != manifest.size:
        raise IncompleteExport(
            f"{path} holds {size} bytes, and {manifest.size} were published"
        )
    return manifest


@contextmanager
def _staging_path(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a unique path next to ``target`` that is hidden from readers and deleted on exit."""
    staging = f"{qualify_path(spark, target).rpartition('/')[0]}/.staging-{uuid4().hex}"
    try:
        yield staging
    finally:
        fs, hadoop_path = locate(spark, staging)
        fs.delete(hadoop_path, True)


@contextmanager
def _temporary_partition_table(
    spark: SparkSession, path: str, staging: str, options: dict
) -> Iterator[str]:
    """Yield the name of an external text table at ``staging`` whose only partition is ``path``.

    Spark clears a plain directory before writing, but preserves a partition until job commit.
    """
    table, options = f"publishing_{uuid4().hex}", {
        **options,
        "partitionOverwriteMode": "dynamic",
    }
    options_sql = ", ".join(f"{name} = :{name}" for name in options)
    spark.sql(
        f"""CREATE TABLE {table} (line STRING, part INT) USING text PARTITIONED BY (part)
            OPTIONS ({options_sql}) LOCATION :staging""",
        args={**options, "staging": staging},
    )
    try:
        add_partition_sql = (
            f"ALTER TABLE {table} ADD PARTITION (part = 0) LOCATION :path"
        )
        spark.sql(add_partition_sql, args={"path": qualify_path(spark, path)})
        # Without concurrent writers, Spark would sort by partition and lose the line order.
        with setting(spark, "spark.sql.maxConcurrentOutputFileWriters", "2"):
            yield table
    finally:
        spark.sql(f"DROP TABLE {table}")
