"""Intermediate tables in the cluster's shared checkpoint folder.

Materializing a table truncates its lineage, makes generated IDs stable and protects against executor loss.
Reading it back gives Spark accurate size statistics, so it is broadcast only if it really is small. It also gets
its own shuffle in a join, which adaptive query execution (AQE) needs in order to split a skewed key.
"""

import atexit
import math
import shutil
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import Context, ContextVar
from functools import partial, reduce
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from factloom.storage import files

# Target shuffle size per chunk: the larger of PORTION_BYTES and CHUNK_FACTOR times the data every chunk reshuffles.
PORTION_BYTES = 4 << 30
CHUNK_FACTOR = 4
# Text-heavy tables compress much better with this codec than with Spark's default.
TEXT_CODEC = "zstd"

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_previous_settings: WeakKeyDictionary = WeakKeyDictionary()
_settings_lock = Lock()
_temporary_folders: ContextVar[list[files.WorkFolder]] = ContextVar("temporary_folders")


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="factloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def create_work_folder(spark: SparkSession, label: str) -> files.WorkFolder:
    """Return a new work folder in this Spark application's subfolder of the shared root."""
    return files.WorkFolder(
        spark,
        f"{get_shared_root(spark)}/factloom-{spark.sparkContext.applicationId}",
        label,
    )


def _create_table_folder(spark: SparkSession, label: str) -> files.WorkFolder:
    folder = create_work_folder(spark, label)
    _temporary_folders.get([]).append(folder)
    return folder


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Track the scratch tables created in this context and delete them on exit."""
    folders: list[files.WorkFolder] = []
    token = _temporary_folders.set(folders)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for folder in folders:
            folder.remove()


def lasting(build_fn: Callable[[], DataFrame]) -> DataFrame:
    """Build a reusable DataFrame whose scratch tables outlive any enclosing ``temporary_tables`` block."""
    return Context().run(build_fn)


def resolve_output_folder(spark: SparkSession, chosen: str | None) -> str:
    """Return ``chosen`` if provided, otherwise a new folder under the shared root."""
    return chosen or create_work_folder(spark, "output").path


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer knows is empty."""
    return (
        spark.range(1)
        .select([lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )


def write_table(
    rows: DataFrame, path: str, read_session: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` as a new Parquet table and read it back, using ``read_session`` if provided."""
    rows.write.parquet(path)
    return (read_session or rows.sparkSession).read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Compute ``rows`` once by writing it to shared scratch space and reading it back."""
    return write_table(
        rows, _create_table_folder(rows.sparkSession, "table").path, read_session
    )


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup. Overlapping contexts share a stack, so the last exit restores the original value."""
    with _settings_lock:
        previous_values = _previous_settings.setdefault(spark, [])
        previous_values.append(spark.conf.get(_SHUFFLE_CLEANUP_KEY))
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _settings_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_values.pop())


def materialize_steps(spark: SparkSession, steps: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of a multi-step job and clean up its intermediate data.

    Shuffle files are deleted when the step that wrote them ends, and scratch tables once the result is written.
    """
    path = _create_table_folder(spark, "table").path
    with _enable_shuffle_cleanup(spark), temporary_tables():
        return write_table(steps(), path)


def process_in_chunks(
    transform: Callable[..., DataFrame],
    tables: Sequence[DataFrame],
    key: Column,
    size: int,
    overhead_bytes: int,
) -> DataFrame:
    """Compute ``transform(*tables)``, in chunks if its estimated shuffle ``size`` in bytes is large.

    ``transform`` must process each value of the integer ``key`` independently. Each chunk frees its disk space
    before the next starts. ``overhead_bytes`` is the size of the data that every chunk reshuffles.
    """
    num_chunks = math.ceil(size / max(PORTION_BYTES, CHUNK_FACTOR * overhead_bytes))
    if num_chunks < 2:
        return transform(*tables)
    results = []
    for chunk_id in range(num_chunks):
        chunk_tables = [
            table.filter(pmod(key, lit(num_chunks)) == chunk_id) for table in tables
        ]
        results.append(
            materialize_steps(tables[0].sparkSession, partial(transform, *chunk_tables))
        )
    return reduce(DataFrame.union, results)


def materialize_partitioned(
    rows: DataFrame,
    column: str,
    values: Sequence[str],
    read_session: SparkSession | None = None,
    codec: str | None = None,
) -> list[DataFrame]:
    """Materialize ``rows`` partitioned by ``column``. Return one DataFrame per listed value, without that column."""
    spark = read_session or rows.sparkSession
    path = _create_table_folder(spark, "tables").path
    rows.write.partitionBy(column).parquet(path, compression=codec)
    schema = rows.drop(column).schema
    partition_folders = [f"{path}/{column}={value}" for value in values]
    return [
        (
            spark.read.schema(schema).parquet(folder)
            if files.exists(spark, folder)
            else empty_table(spark, schema)
        )
        for folder in partition_folders
    ]


class LoopState:
    """Checkpointed state of an iterative job. Each save truncates lineage and deletes the previous checkpoint."""

    def __init__(self) -> None:
        self._folder: files.WorkFolder | None = None
        self._schema = StructType()

    def save(
        self, rows: DataFrame, read_session: SparkSession | None = None
    ) -> DataFrame:
        """Checkpoint the new state and return it. The previous state can no longer be read."""
        folder = _create_table_folder(rows.sparkSession, "state")
        rows.write.parquet(folder.path)
        if self._folder:
            self._folder.remove()
        self._folder, self._schema = folder, rows.schema
        return self.read(read_session or rows.sparkSession)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the latest state."""
        return spark.read.schema(self._schema).parquet(self._folder.path)
