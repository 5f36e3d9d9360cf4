"""Text file I/O: unordered partitioned output, and readers and writers that preserve line order."""

import bz2
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from enum import StrEnum
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    url_encode,
    when,
)

from factloom.embedding.tasks import map_batches
from factloom.storage import files
from factloom.storage.scratch import materialize

# Level 2 uses 200 kB blocks, which fit in the CPU cache during compression and decompression.
_BZIP2_LEVEL = 2


class Layout(StrEnum):
    """Storage layout of an ordered text file. The chosen layout applies regardless of file size.

    ``FILE`` is a single file that any program can read. ``PARTS`` is a folder of the same name with numbered part
    files, which avoids a serial copy on object stores. ``read_in_order`` supports both.
    """

    FILE = "file"
    PARTS = "parts"


def write_fields(
    df: DataFrame,
    fields: Sequence[str],
    path: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> None:
    """Write ``fields`` as unordered tab-separated text, partitioned by the ``partition_by`` columns."""
    lines = df.select(*partition_by, concat_ws("\t", *fields).alias("value"))
    rebalanced = lines.hint("rebalance", *partition_by) if partition_by else lines
    rebalanced.write.partitionBy(*partition_by).text(path, compression=compression)


def encode_partition_folder(column: str) -> Column:
    """Build the partition folder name ``column=value/``, URL-encoding the value to prevent path traversal."""
    return concat(lit(f"{column}="), url_encode(col(column).cast("string")), lit("/"))


def decode_partition_folder(folder_col: str) -> Column:
    """Extract the partition value from a folder name built by ``encode_partition_folder``."""
    return url_decode(substring_index(folder_col, "=", -1))


def decode_path(path: Column) -> Column:
    """Percent-decode part of the ``_metadata.file_path`` URI."""
    return when(
        path.contains("%"), url_decode(replace(path, lit("+"), lit("%2B")))
    ).otherwise(path)


def _compress_bzip2_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compress consecutive lines of the same ``file`` into one row whose ``line`` is a complete bzip2 stream."""
    for batch in batches:
        for start, stop in pairwise(
            [0, *pc.run_end_encode(batch["file"]).run_ends.to_pylist()]
        ):
            text = (
                b"\n".join(batch["line"][start:stop].to_numpy(zero_copy_only=False))
                + b"\n"
            )
            stream = pa.array([bz2.compress(text, _BZIP2_LEVEL)], batch["line"].type)
            yield batch.slice(start, 1).drop_columns("line").append_column(
                "line", stream
            )


def _write_parts(ordered: DataFrame, folder: str, compression: str | None) -> None:
    """Write sorted ``file, line_no, line`` rows as text, partitioned by ``file`` with one part file per task."""
    if compression != "bzip2":
        ordered.drop("line_no").write.partitionBy("file").text(
            folder, compression=compression
        )
        return
    # Hadoop's bzip2 codec is several times slower. A bzip2 file can be any concatenation of streams, so an empty
    # stream serves as the line separator that the text writer requires.
    raw = ordered.withColumn("line", coalesce("line", lit("")).cast("binary"))
    streams = map_batches(
        raw, _compress_bzip2_batches, raw.schema.toNullable()
    ).sortWithinPartitions("file", "line_no")
    writer = streams.select("file", col("line").cast("string")).write.partitionBy(
        "file"
    )
    writer.option("encoding", "ISO-8859-1").text(
        folder, lineSep=bz2.compress(b"").decode("ISO-8859-1")
    )
    for path in files.glob(ordered.sparkSession, f"{folder}/file=*/part-*"):
        files.rename(ordered.sparkSession, path, f"{path}.bz2")


def write_in_order(
    lines: DataFrame,
    folder: str,
    compression: str | None = None,
    layout: Layout = Layout.FILE,
    expected: Sequence[str] = (),
) -> None:
    """Write each file's ``line`` values to ``folder/file_name`` in ascending ``line_no`` order.

    Lines are sorted and written in parallel as numbered part files, then concatenated if ``layout`` is ``FILE``.
    Files listed in ``expected`` are created even if they have no lines.
    """
    spark = lines.sparkSession
    staging = files.WorkFolder(spark, folder, "_staging")
    keyed = lines.select(F.hex("file_name").alias("file"), "line_no", "line")
    ordered = keyed.repartitionByRange("file", "line_no").sortWithinPartitions(
        "file", "line_no"
    )
    try:
        _write_parts(ordered, staging.path, compression)
        parts_by_file = defaultdict(list)
        for path in files.glob(spark, f"{staging.path}/file=*/part-*"):
            name, partition_id = re.search(
                r"/file=(\w+)/part-(\d+)[^/]*$", path
            ).groups()
            parts_by_file[bytes.fromhex(name).decode()].append(
                (int(partition_id), path)
            )
        for name, numbered_parts in parts_by_file.items():
            paths = [path for _, path in sorted(numbered_parts)]
            staged_path = (
                staging.join_parts(paths)
                if layout == Layout.FILE
                else paths[0].rpartition("/")[0]
            )
            files.rename(spark, staged_path, f"{folder}/{name}")
    finally:
        staging.remove()
    for name in set(expected) - set(parts_by_file):
        files.write_small_file(
            spark,
            f"{folder}/{name}" + ("" if layout == Layout.FILE else "/part-00000"),
            b"",
        )


def read_in_order(
    spark: SparkSession, folder_glob: str, file_names: Sequence[str]
) -> DataFrame:
    """Read the named files from all folders matching ``folder_glob`` as ``folder, file_name, line_no, line``.

    ``folder`` is the folder's base name and ``line_no`` is 1-based. Missing files produce no rows. Large files are
    read in parallel: lines are numbered within each split, then offset by the line count of the preceding splits.
    """
    paths = files.glob(spark, f"{folder_glob}/{{{','.join(file_names)}}}")
    raw_lines = spark.read.text(paths).select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("offset"),
        monotonically_increasing_id().alias("row"),
        col("value").alias("line"),
    )
    lines = materialize(raw_lines)
    path_pattern = f"/([^/]*)/({'|'.join(map(re.escape, file_names))})(?:/part-[^/]*)?$"
    splits = lines.groupBy("path", "offset").agg(
        count("*").alias("lines"),
        F.min("row").alias("first"),
        decode_path(regexp_extract("path", path_pattern, 1)).alias("folder"),
        regexp_extract("path", path_pattern, 2).alias("file_name"),
    )
    logical_path = regexp_replace("path", "/part-[^/]*$", "")
    file_window = Window.partitionBy(logical_path).orderBy(
        length("path"), "path", "offset"
    )
    line_offset = F.sum("lines").over(file_window) - col("lines") - col("first") + 1
    split_offsets = materialize(splits.withColumn("shift", line_offset))
    return lines.join(split_offsets, ["path", "offset"]).select(
        "folder", "file_name", (col("row") + col("shift")).alias("line_no"), "line"
    )
