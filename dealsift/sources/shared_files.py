"""Direct file I/O from Spark tasks on the cluster's shared storage."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from dealsift.sources.storage import resolve_hadoop_path


def create_folder(spark: SparkSession, path: str) -> str:
    """Create a directory and return its fully qualified URI for use on any node. Fails if the path exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(f"{path} exists already")
    file_system.mkdirs(hadoop_path)
    return qualify_path(spark, path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a path's fully qualified URI, resolved against the session's default scheme and working directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def to_local_path(uri: str) -> str | None:
    """Return the local path for a URI on a mounted file system, or None for remote storage."""
    if uri.startswith("file:"):
        return re.sub(r"^file:/*", "/", uri)
    return None if "://" in uri else uri


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if path := to_local_path(uri):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


@contextmanager
def publish_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so failed or retried tasks never publish partial output."""
    file_system, path = _resolve_filesystem(uri)
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as stream:
        yield stream
    file_system.move(temp_path, path)
