"""Normalize WARC files that were compressed as a whole, and read the result in parallel.

A single gzip stream is not splittable. The normalizer decompresses it once, rewrites every record as a separate gzip
member, and lists the members in a sidecar index. This gives every task random access to any record.
"""

import gzip
import io
import json
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from factloom.embedding.tasks import map_batches
from factloom.llm import task_files
from factloom.session import get_shuffle_partitions
from factloom.storage import files
from factloom.storage.scratch import write_table

_REPORT_SCHEMA = "source string, archive string, records long, problem string"
_INDEX_SCHEMA = "archive string, offset long, length long, size long, record_type string, record_id string, target_uri string"
_RECORD_SCHEMA = "archive string, offset long, headers map<string, string>, http_headers map<string, string>, payload binary"

_DOUBLE_CRLF = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_CHUNK_BYTES = 1 << 20
_READ_BYTES = 4 << 20


class CorruptArchiveError(Exception):
    """Raised when a file is not a sequence of complete WARC records."""


def _fields(header: bytes) -> dict[str, str]:
    """Parse the fields after the first line of a WARC or HTTP header, lowercasing names and unfolding lines."""
    lines = (
        header.decode(errors="replace")
        .replace("\r\n", "\n")
        .replace("\n ", " ")
        .replace("\n\t", " ")
        .split("\n")
    )
    parts = (line.partition(":") for line in lines[1:])
    return {
        name.strip().lower(): value.strip(" \t")
        for name, colon, value in parts
        if colon
    }


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next record's header, including the terminating blank line. Return empty bytes at EOF."""
    while (line := stream.readline(_CHUNK_BYTES)).isspace():
        pass
    if line and not line.startswith(b"WARC/"):
        raise CorruptArchiveError("a record does not start with a version line")
    header = bytearray(line)
    while line.strip(b"\r\n"):
        line = stream.readline(_CHUNK_BYTES)
        if not line or len(header) > _CHUNK_BYTES:
            raise CorruptArchiveError("a record's head does not end")
        header += line
    return bytes(header)


def _compress_record(
    header: bytes, stream: BinaryIO, length: int, level: int
) -> Iterator[bytes]:
    """Compress a record as one gzip member. Large records stream in chunks; others are buffered until validated."""
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    buffer = compressor.compress(header)
    while length:
        chunk = stream.read(min(length, _CHUNK_BYTES))
        if not chunk:
            raise CorruptArchiveError("a record is cut off")
        length -= len(chunk)
        buffer += compressor.compress(chunk)
        if len(buffer) > _READ_BYTES:
            yield buffer
            buffer = b""
    if stream.readline(2).strip():
        raise CorruptArchiveError("a record is longer than it declares")
    yield buffer + compressor.compress(_DOUBLE_CRLF) + compressor.flush()


def _rewrite_records(
    stream: BinaryIO, archive: pa.NativeFile, level: int
) -> Iterator[dict]:
    """Copy records to ``archive`` and yield the index entry of each."""
    while header := _read_header(stream):
        fields, offset = _fields(header), archive.tell()
        if not fields.get("content-length", "").isdecimal():
            raise CorruptArchiveError("a record declares no length")
        length = int(fields["content-length"])
        for chunk in _compress_record(header, stream, length, level):
            archive.write(chunk)
        yield {
            "offset": offset,
            "length": archive.tell() - offset,
            "size": len(header) + length,
            "record_type": fields.get("warc-type"),
            "record_id": fields.get("warc-record-id"),
            "target_uri": fields.get("warc-target-uri"),
        }


def _normalize_file(source: str, output_dir: str, level: int) -> dict:
    stem = source.rpartition("/")[2].partition(".")[0]
    name = f"{stem}-{xxhash.xxh64_hexdigest(source.encode())}.warc.gz"
    report = {"source": source, "archive": name, "records": 0, "problem": None}
    # The index is committed last, so it always describes a fully written archive.
    with (
        io.BufferedReader(task_files.open_file(source), _CHUNK_BYTES) as raw,
        task_files.create_file(f"{output_dir}/{name}.idx") as index,
        task_files.create_file(f"{output_dir}/{name}") as archive,
    ):
        stream = (
            gzip.GzipFile(fileobj=raw) if raw.peek(2).startswith(_GZIP_MAGIC) else raw
        )
        try:
            for entry in _rewrite_records(stream, archive, level):
                index.write(json.dumps({"archive": name, **entry}).encode() + b"\n")
                report["records"] += 1
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            report["problem"] = str(error)
    return report


def normalize(
    spark: SparkSession, sources: str, output_dir: str, level: int = 6
) -> DataFrame:
    """Rewrite the files under the path or glob ``sources`` into a new ``output_dir``, each with an ``.idx`` file.

    A source may be one gzip stream, several, or uncompressed. Records are preserved byte for byte, and memory usage is
    independent of file and record size. Returns ``(source, archive, records, problem)`` per file, also saved under
    ``output_dir/report``. For a corrupt file, records before the corruption are kept and ``problem`` holds the error.
    """
    output_dir = task_files.resolve_output_dir(spark, output_dir)
    schema = to_arrow_schema(StructType.fromDDL(_REPORT_SCHEMA))

    def normalize_partition(batches):
        for batch in batches:
            reports = [
                _normalize_file(path, output_dir, level)
                for path in batch["path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(reports, schema)

    paths = spark.read.format("binaryFile").load(sources).select("path")
    return write_table(
        map_batches(paths, normalize_partition, _REPORT_SCHEMA), f"{output_dir}/report"
    )


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read a normalized directory's index: each record's location, uncompressed size, type, id and target URI."""
    entries = spark.read.schema(_INDEX_SCHEMA).json(
        archive_dir, pathGlobFilter="*.idx", mode="FAILFAST"
    )
    return entries.withColumn(
        "archive", concat(lit(f"{files.qualify_path(spark, archive_dir)}/"), "archive")
    )


def _group_adjacent_entries(entries: Iterable[dict]) -> Iterator[list[dict]]:
    """Group contiguous entries so that each group can be fetched with one read of bounded size."""
    group, size = [], 0
    for entry in entries:
        if group and (
            size > _READ_BYTES
            or entry["offset"] != group[-1]["offset"] + group[-1]["length"]
        ):
            yield group
            group, size = [], 0
        group.append(entry)
        size += entry["size"]
    if group:
        yield group


def _parse_record(member: bytes) -> dict:
    stream = io.BytesIO(zlib.decompress(member, _GZIP_WBITS))
    headers = _fields(_read_header(stream))
    block = stream.read(int(headers["content-length"]))
    if not headers.get("content-type", "").startswith("application/http"):
        return {"headers": headers, "payload": block}
    http_header, _, payload = block.partition(_DOUBLE_CRLF)
    return {
        "headers": headers,
        "http_headers": _fields(http_header),
        "payload": payload,
    }


def _fetch_records(
    schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for path, archive_entries in groupby(entries, itemgetter("archive")):
        with task_files.open_file(path) as archive:
            for group in _group_adjacent_entries(archive_entries):
                members = io.BytesIO(
                    archive.read_at(
                        sum(entry["length"] for entry in group), group[0]["offset"]
                    )
                )
                records = [
                    entry | _parse_record(members.read(entry["length"]))
                    for entry in group
                ]
                yield pa.RecordBatch.from_pylist(records, schema)


def read_records(index: DataFrame) -> DataFrame:
    """Read ``(archive, offset, headers, http_headers, payload)`` for any subset of the rows of ``read_index``.

    Only those records are read, and large archives are split across tasks. Header names are lowercased.
    """
    offset_bucket = expr(f"offset div {_READ_BYTES}")
    locations = index.select("archive", "offset", "length", "size")
    partitioned = locations.repartition(
        get_shuffle_partitions(index.sparkSession), "archive", offset_bucket
    )
    fetch = partial(_fetch_records, to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA)))
    return map_batches(
        partitioned.sortWithinPartitions("archive", "offset"), fetch, _RECORD_SCHEMA
    )
