"""File operations on HDFS, object stores and local disk through the Hadoop FileSystem API."""

from collections.abc import Sequence
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1 << 20


def _get_hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.{name}")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_class(spark, "fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` in absolute form with its scheme, so it resolves identically in every process."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_paths(spark: SparkSession, *paths: str) -> None:
    """Check that all ``paths`` exist, raising a ``FileNotFoundError`` that lists any missing ones."""
    missing = [path for path in paths if not exists(spark, path)]
    if missing:
        raise FileNotFoundError(f"missing input: {', '.join(missing)}")


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified paths that match a Hadoop glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder, raising ``FileExistsError`` rather than overwriting ``target``."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.exists(target_path.getParent()):
        fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_filesystem_and_path(spark, source)[1], target_path):
        raise OSError(f"cannot rename {source} to {target}")


def read_small_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file, such as a commit record, into memory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_small_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically, so readers never see a partial write."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)
    rename(spark, temp_path, path)


class WorkFolder:
    """A uniquely named folder for intermediate files. It is the only kind of path this library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.path = f"{parent}/{prefix}-{uuid4().hex}"

    def join_parts(self, parts: Sequence[str]) -> str:
        """Concatenate part files in this folder into a single file and return its path.

        HDFS concatenates blocks without copying them. Elsewhere the driver streams the bytes through a small buffer.
        """
        if len(parts) == 1:
            return parts[0]
        merged_path = f"{parts[0].rpartition('/')[0]}/joined"
        fs, target = _get_filesystem_and_path(self._spark, merged_path)
        path_class = _get_hadoop_class(self._spark, "fs.Path")
        sources = self._spark.sparkContext._gateway.new_array(path_class, len(parts))
        for index, part in enumerate(parts):
            sources[index] = path_class(part)

        if fs.hasPathCapability(target, "fs.capability.paths.concat"):
            # Start with an empty target, since file systems differ in whether concat preserves its contents.
            fs.create(target, False).close()
            fs.concat(target, sources)
        else:
            with closing(fs.create(target, False)) as sink:
                for source in sources:
                    with closing(fs.open(source)) as stream:
                        _get_hadoop_class(self._spark, "io.IOUtils").copyBytes(
                            stream, sink, _COPY_BUFFER_BYTES
                        )
        return merged_path

    def remove(self) -> None:
        """Delete the folder recursively."""
        fs, hadoop_path = _get_filesystem_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)
