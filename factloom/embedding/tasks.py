"""Utilities for running this package's NumPy code in Spark tasks."""

import gc
import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from factloom.session import apply_defaults
from factloom.storage import files
from factloom.storage.scratch import create_work_folder

BatchFunction = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_PACKAGE = __name__.partition(".")[0]
_contexts_with_package: WeakSet = WeakSet()


def _add_sources(archive: zipfile.ZipFile, folder: Traversable, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so they don't need it installed."""
    if spark.sparkContext in _contexts_with_package:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        _add_sources(archive, resources.files(_PACKAGE), _PACKAGE)
    path = f"{create_work_folder(spark, _PACKAGE).path}.zip"
    files.write_small_file(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_package.add(spark.sparkContext)


@cache
def _freeze_imports(module_count: int) -> None:
    """Exclude loaded modules from the garbage collection that Python workers run after every task.

    Without this, GC takes longer than a small training step. The call is cached by ``module_count``, so it runs
    again to cover modules imported by earlier tasks.
    """
    gc.freeze()


def prepare_task_function(spark: SparkSession, func: Callable) -> Callable:
    """Ship this package to the executors and wrap ``func`` to freeze imports before it runs."""
    ship_package(spark)

    def wrapper(*args):
        _freeze_imports(len(sys.modules))
        return func(*args)

    return wrapper


def map_batches(
    df: DataFrame, func: BatchFunction, schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that depends on this package."""
    return df.mapInArrow(
        prepare_task_function(apply_defaults(df.sparkSession), func), schema
    )


def extend_schema(df: DataFrame, columns_ddl: str) -> StructType:
    """Return the schema of ``df`` with the columns in ``columns_ddl`` appended."""
    return StructType([*df.schema, *StructType.fromDDL(columns_ddl)])
