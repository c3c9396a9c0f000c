"""Directory and small-file utilities for any file system in the session's Hadoop configuration."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from functools import cache
from hashlib import sha256

from pyspark.sql import SparkSession

# Remote file system requests are I/O-bound, so many are sent concurrently.
_MAX_CONCURRENT_REQUESTS = 32

_HIDDEN_PREFIXES = ("_", ".")


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = _get_hadoop_class(spark, "fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify a path; the catalog would resolve a relative one against its own directory."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def create_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = locate(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory, failing if the target already exists."""
    fs, source = locate(spark, path)
    _, target = locate(spark, new_path)
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"cannot rename {path} to {new_path}")


def replace_file(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file written by ``write_file`` over ``new_path``; atomic on local disk and HDFS."""
    fs, source = locate(spark, path)
    _, target = locate(spark, new_path)
    if fs.getUri().getScheme() != "file":
        rename_enum = _get_hadoop_class(spark, "fs.Options$Rename")
        rename_options = spark.sparkContext._gateway.new_array(rename_enum, 1)
        rename_options[0] = rename_enum.OVERWRITE
        _get_hadoop_class(spark, "fs.FileUtil").rename(
            fs, source, target, rename_options
        )
    elif not fs.getRawFileSystem().rename(source, target):
        raise OSError(f"cannot rename {path} to {new_path}")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def entries(spark: SparkSession, path: str) -> list[str]:
    """List the names of a directory's immediate children; empty if it does not exist."""
    fs, hadoop_path = locate(spark, path)
    return (
        _names(spark, fs.listStatus(hadoop_path), 1) if fs.exists(hadoop_path) else []
    )


def list_nested_entries(spark: SparkSession, path: str, dir_glob: str) -> list[str]:
    """List the entries of the subdirectories matching ``dir_glob``, as "directory/name"."""
    fs, pattern = locate(spark, f"{path}/{dir_glob}/*")
    return _names(spark, fs.globStatus(pattern), 2)


def list_data_entries(spark: SparkSession, path: str) -> list[str]:
    """List a directory's entries, excluding the marker files and temporary output Spark skips."""
    return [
        name for name in entries(spark, path) if not name.startswith(_HIDDEN_PREFIXES)
    ]


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a regular file."""
    fs, hadoop_path = locate(spark, path)
    return fs.isFile(hadoop_path)


def get_file_statuses(
    spark: SparkSession, uris: Iterable[str]
) -> list[tuple[str, int, int]]:
    """Return the URI, size and modification time of each file without opening it."""
    uri_class = _get_java_class(spark._jvm, "java.net.URI")
    hadoop_conf = spark._jsc.hadoopConfiguration()
    path_class = _get_hadoop_class(spark, "fs.Path")

    def get_status(uri: str) -> tuple[str, int, int]:
        hadoop_path = path_class(uri_class(uri))
        status = hadoop_path.getFileSystem(hadoop_conf).getFileStatus(hadoop_path)
        return uri, status.getLen(), status.getModificationTime()

    return _map_concurrently(get_status, uris)


def get_data_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the entries listed by ``list_data_entries``."""

    def get_size(entry_path: str) -> int:
        fs, hadoop_path = locate(spark, entry_path)
        return fs.getContentSummary(hadoop_path).getLength()

    hidden_paths = [
        f"{path}/{name}"
        for name in entries(spark, path)
        if name.startswith(_HIDDEN_PREFIXES)
    ]
    return get_size(path) - sum(_map_concurrently(get_size, hidden_paths))


def digest(*values: object) -> str:
    """Return a SHA-256 digest of plain values, such as a long file list, to store as metadata."""
    return sha256(ascii(values).encode()).hexdigest()


def name_parts(spark: SparkSession, path: str, extension: str) -> None:
    """Change the extension of the part files that Spark's text writer just wrote to ``path``."""
    (fs, directory), path_class = locate(spark, path), _get_hadoop_class(
        spark, "fs.Path"
    )

    def rename_part(name: str) -> bool:
        new_name = name.removesuffix(".txt") + extension
        return fs.rename(path_class(directory, name), path_class(directory, new_name))

    if not all(_map_concurrently(rename_part, list_data_entries(spark, path))):
        raise OSError(f"cannot rename the files in {path}")


def write_file(
    spark: SparkSession, path: str, content: bytes, followed_by: Iterable[str] = ()
) -> None:
    """Create or overwrite ``path`` with ``content``, then append the files in ``followed_by``."""
    fs, hadoop_path = locate(spark, path)
    # The local file system would add a checksum file, which a later manual edit would invalidate.
    if fs.getUri().getScheme() == "file":
        fs = fs.getRawFileSystem()
    with closing(fs.create(hadoop_path, True)) as output_stream:
        output_stream.write(content, 0, len(content))
        for part_fs, part_path in (locate(spark, name) for name in followed_by):
            with closing(part_fs.open(part_path)) as input_stream:
                input_stream.transferTo(output_stream)


def read_small_file(spark: SparkSession, path: str) -> str:
    """Read a very small file as text, returning an empty string if it does not exist."""
    fs, hadoop_path = locate(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as input_stream:
        return input_stream.readAllBytes().decode()


def _map_concurrently(func: Callable[[str], object], items: Iterable[str]) -> list:
    with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
        return list(pool.map(func, items))


def _names(spark: SparkSession, statuses, depth: int) -> list[str]:
    """Return the last ``depth`` path components of each file status."""
    paths = _get_hadoop_class(spark, "fs.FileUtil").stat2Paths(statuses)
    if not paths:
        return []
    # Fetching the paths as a single "{a,b}" string takes one JVM call instead of four per path.
    serialized_paths = _get_java_class(
        spark._jvm, "org.apache.commons.lang3.ArrayUtils"
    ).toString(paths)
    parent = paths[0].toString().rsplit("/", depth)[0]
    return f",{serialized_paths[1:-1]}".split(f",{parent}/")[1:]


def _get_hadoop_class(spark: SparkSession, name: str):
    return _get_java_class(spark._jvm, f"org.apache.hadoop.{name}")


@cache
def _get_java_class(jvm, name: str):
    return getattr(jvm, name)
