"""Direct file I/O from tasks, for memory mapping and streaming that Spark's I/O does not support.

A ``file:`` path must be on a mount shared by all executors. HDFS, S3 and Google Cloud Storage are
accessed through Arrow, which reads credentials from the executor environment.
"""

import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs

_URI_SCHEME_PATTERN = re.compile("[a-z][a-z0-9+.-]+:(?=/)")


def is_local_path(path: str) -> bool:
    """Return True if ``path`` is a ``file:`` URI or has no URI scheme."""
    return path.startswith("file:") or not _URI_SCHEME_PATTERN.match(path)


def resolve_filesystem(path: str, use_mmap: bool = False) -> tuple[fs.FileSystem, str]:
    """Resolve a plain path or Hadoop URI to an Arrow filesystem and a path within it."""
    if is_local_path(path):
        local_path = os.path.abspath(re.sub("^file:/+", "/", path))
        return fs.LocalFileSystem(use_mmap=use_mmap), local_path
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))


def open_input_file(path: str, use_mmap: bool = False) -> pa.NativeFile:
    """Open a file for random-access reading."""
    filesystem, resolved_path = resolve_filesystem(path, use_mmap)
    return filesystem.open_input_file(resolved_path)


def mmap_array(path: str, dtype: str) -> np.ndarray:
    """Memory-map a flat binary file as a NumPy array. Remote files are downloaded instead."""
    with open_input_file(path, use_mmap=True) as file:
        return np.frombuffer(file.read_buffer(), dtype)


@contextmanager
def new_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to ``path`` on success, so task retries are safe."""
    filesystem, resolved_path = resolve_filesystem(path)
    temp_path = f"{resolved_path.rpartition('/')[0]}/.unfinished-{uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as file:
        yield file
    filesystem.move(temp_path, resolved_path)
