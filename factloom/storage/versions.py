"""Versioned Parquet tables with atomic, crash-safe commits.

Data is first written to a new folder, then referenced from a small numbered commit file. The highest number is
the current version, so partial writes are never read and no version is overwritten.
Each folder supports one writer at a time, which can optionally delete data it wrote for expired versions.
"""

import json
from collections import deque
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from factloom.storage import files
from factloom.storage.scratch import TEXT_CODEC


def _read_partitioned(
    spark: SparkSession,
    base_path: str,
    paths: Sequence[str],
    schema: StructType,
    partition_by: Sequence[str],
) -> DataFrame:
    """Read ``write_partitioned`` output from ``paths`` (folders at or under ``base_path``) using ``schema``."""
    df = (
        spark.read.schema(schema)
        .option("basePath", base_path)
        .parquet(*paths)
        .select(schema.names)
    )
    # Spark reads empty-string partition values back as null.
    return df.fillna("", list(partition_by)) if partition_by else df


def write_partitioned(
    rows: DataFrame, path: str, partition_by: Sequence[str], codec: str | None = None
) -> DataFrame:
    """Write a partitioned Parquet table and read it back. Skewed partitions are split across multiple files."""
    (rows.hint("rebalance", *partition_by) if partition_by else rows).write.partitionBy(
        *partition_by
    ).parquet(path, compression=codec)
    return _read_partitioned(rows.sparkSession, path, [path], rows.schema, partition_by)


def run_once(spark: SparkSession, folder: str, write_fn: Callable[[str], Any]) -> None:
    """Populate ``folder`` using ``write_fn`` unless it already exists. The folder appears only once complete."""
    if not files.exists(spark, folder):
        staging = files.WorkFolder(spark, folder.rpartition("/")[0], "_attempt")
        write_fn(staging.path)
        files.rename(spark, staging.path, folder)


def write_rejects(rejects: DataFrame, path: str) -> None:
    """Write rejected rows to Parquet, unless a previous attempt of the same job already wrote them."""
    run_once(rejects.sparkSession, path, rejects.write.parquet)


class CommitLog:
    """Numbered commit records for a folder. If ``keep`` is set, only that many versions are guaranteed readable."""

    def __init__(self, spark: SparkSession, folder: str, keep: int | None = None):
        if keep is not None and keep < 1:
            raise ValueError("the latest version must be kept")
        self.spark = spark
        self.folder = folder
        self.data = f"{folder}/data"
        self._latest: int | None = None
        self._own_parts: dict[str, files.WorkFolder] = {}
        self._kept_parts: deque[Sequence[str]] = deque(maxlen=keep or 0)

    def latest(self) -> int:
        """Return the latest committed version, or 0. Commits are listed once; later calls only check for newer ones."""
        if self._latest is None:
            paths = files.glob(self.spark, f"{self.folder}/commits/[0-9]*.json")
            self._latest = max(
                (int(path.rpartition("/")[2].removesuffix(".json")) for path in paths),
                default=0,
            )
        while files.exists(self.spark, self._path(next_version := self._latest + 1)):
            self._latest = next_version
        return self._latest

    def versions(self) -> range:
        """Return the committed versions, oldest first."""
        return range(1, self.latest() + 1)

    def record(self, version: int | None = None) -> dict[str, Any]:
        """Return the commit record for ``version`` (default: latest), or an empty dict if there are no commits."""
        version = version or self.latest()
        return (
            json.loads(files.read_small_file(self.spark, self._path(version)))
            if version
            else {}
        )

    def commit(self, record: dict[str, Any]) -> None:
        """Commit ``record`` as the next version."""
        files.write_small_file(
            self.spark, self._path(self.latest() + 1), json.dumps(record).encode()
        )

    def new_part(self) -> str:
        """Return a unique folder name for the next commit's data."""
        folder = files.WorkFolder(self.spark, self.data, "part=p")
        name = folder.path.rpartition("/")[2]
        if self._kept_parts.maxlen:
            self._own_parts[name] = folder
        return name

    def release_all_but(self, parts: Sequence[str]) -> None:
        """Retain the latest commit's ``parts`` and delete this writer's parts that no retained version references."""
        self._kept_parts.append(parts)
        for name in set(self._own_parts).difference(*self._kept_parts):
            self._own_parts.pop(name).remove()

    def _path(self, version: int) -> str:
        return f"{self.folder}/commits/{version:010d}.json"


class VersionedTable:
    """A table with atomic ``append`` and ``replace``. Each version stores metadata (``notes``), such as a batch ID."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        split_by: Sequence[str] = (),
        keep: int | None = None,
    ):
        self._log = CommitLog(spark, folder, keep)
        self._split_by = list(split_by)

    def version(self) -> int:
        """Return the current version number, or 0 if there are no commits."""
        return self._log.latest()

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.version() > 0

    def notes(self) -> dict[str, Any]:
        """Return the current version's commit metadata."""
        return self._log.record().get("notes", {})

    def part_count(self) -> int:
        """Return the number of parts (one per write) in the current version."""
        return len(self._log.record().get("parts", []))

    def read(self, version: int | None = None, first_part: int = 0) -> DataFrame:
        """Read ``version`` (default: current), skipping the parts before ``first_part``."""
        record = self._log.record(version)
        if not record:
            raise FileNotFoundError(f"no table in {self._log.folder}")
        part_paths = [
            f"{self._log.data}/{part}" for part in record["parts"][first_part:]
        ]
        schema = StructType.fromJson(record["schema"])
        return _read_partitioned(
            self._log.spark, self._log.data, part_paths, schema, record["split_by"]
        )

    def append(self, rows: DataFrame, **notes: Any) -> None:
        """Append ``rows`` to the table."""
        self._commit(rows, self._log.record().get("parts", []), notes)

    def replace(self, rows: DataFrame, first_part: int = 0, **notes: Any) -> None:
        """Replace all parts from ``first_part`` onward with ``rows``, which may be derived from this table."""
        self._commit(rows, self._log.record().get("parts", [])[:first_part], notes)

    def _commit(
        self, rows: DataFrame, base_parts: list[str], notes: dict[str, Any]
    ) -> None:
        part = self._log.new_part()
        write_partitioned(rows, f"{self._log.data}/{part}", self._split_by, TEXT_CODEC)
        self._log.commit(
            {
                "parts": [*base_parts, part],
                "schema": rows.schema.jsonValue(),
                "split_by": self._split_by,
                "notes": notes,
            }
        )
        self._log.release_all_but([*base_parts, part])
