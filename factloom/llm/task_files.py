"""Read and write files in shared storage from inside a task, for formats that Spark has no writer for.

Paths must be fully qualified Hadoop paths on a file system that Arrow supports: mounted, HDFS, S3, GCS or Azure.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from factloom.storage import files

_BUFFER_BYTES = 1 << 20


def resolve_output_dir(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path of an output directory, raising ``FileExistsError`` if it already exists."""
    if files.exists(spark, path):
        raise FileExistsError(path)
    return files.qualify_path(spark, path)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    scheme, _, rest = path.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, fs_path = _resolve_filesystem(path)
    return fs.open_input_file(fs_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and move it to ``path`` on success.

    A failed task leaves no partial output visible to readers, and a retry simply rewrites the same file.
    """
    fs, fs_path = _resolve_filesystem(path)
    parent_dir = fs_path.rpartition("/")[0]
    temp_path = f"{parent_dir}/_draft-{uuid4().hex}"
    fs.create_dir(parent_dir)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, fs_path)
