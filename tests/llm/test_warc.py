"""Test exact WARC round trips. All records and URLs are synthetic, and some files are deliberately corrupted."""

import gzip
import json
import random

import pytest

from factloom.llm import warc, warc_writer
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import by_id, with_conflicting_columns


def record(record_id, block):
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:test:{record_id}>\r\nNote: folded\r\n line\r\n"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


BLOCKS = [
    b"",
    b"plain",
    record(99, b"a record inside a record"),
    b"\r\n\r\n",
    random.Random(0).randbytes(6 << 20),
]
RECORDS = [record(record_id, block) for record_id, block in enumerate(BLOCKS)]


def normalize(spark, tmp_path, files):
    source_dir = tmp_path / "crawl 100%"
    source_dir.mkdir()
    for name, content in files.items():
        (source_dir / name).write_bytes(content)
    report_df = warc.normalize(spark, str(source_dir), str(tmp_path / "out é"), level=1)
    return {row.source.rpartition("/")[2]: row for row in report_df.collect()}


def test_writes_each_record_as_separate_gzip_member_at_indexed_offset(spark, tmp_path):
    raw_warc = b"".join(RECORDS)
    split_mid_record = gzip.compress(raw_warc[:150], 1) + gzip.compress(
        raw_warc[150:], 1
    )
    reports = normalize(
        spark,
        tmp_path,
        {
            "a.warc.gz": gzip.compress(raw_warc, 1),
            "a.warc": raw_warc,
            "b.gz": split_mid_record,
        },
    )
    output_dir = tmp_path / "out é"
    assert len(reports) == 3
    for report in reports.values():
        content = (output_dir / report.archive).read_bytes()
        entries = map(
            json.loads, (output_dir / f"{report.archive}.idx").read_text().splitlines()
        )
        assert [
            gzip.decompress(content[entry["offset"] :][: entry["length"]])
            for entry in entries
        ] == RECORDS
        assert gzip.decompress(content) == raw_warc and (
            report.records,
            report.problem,
        ) == (5, None)

    index_df = warc.read_index(spark, str(output_dir)).filter(
        "record_id in ('<urn:test:0>', '<urn:test:2>', '<urn:test:3>')"
    )
    records_df = warc.read_records(index_df).selectExpr("headers['note']", "payload")
    assert_same_rows(
        collect_rows(records_df),
        [("folded line", BLOCKS[record_id]) for record_id in (0, 2, 3)] * 3,
    )
    with pytest.raises(FileExistsError):
        warc.normalize(spark, str(tmp_path / "crawl 100%"), str(output_dir))


def test_reports_corruption_and_keeps_preceding_records(spark, tmp_path):
    valid_records = RECORDS[0] + RECORDS[1]
    corrupt_files = {
        "cut_stream.gz": gzip.compress(valid_records + RECORDS[4], 1)[:100_000],
        "cut_record": valid_records + RECORDS[2][:-20],
        "cut_head": valid_records + RECORDS[2][:30],
        "no_length": valid_records + b"WARC/1.0\r\n\r\n",
        "wrong_length": valid_records + RECORDS[1].replace(b"Length: 5", b"Length: 2"),
        "junk": valid_records + b"junk\r\n",
    }
    reports = normalize(
        spark, tmp_path, corrupt_files | {"empty.gz": gzip.compress(b"")}
    )
    assert {
        name: (row.records, bool(row.problem)) for name, row in reports.items()
    } == {
        **dict.fromkeys(corrupt_files, (2, True)),
        "empty.gz": (0, False),
    }
    assert (
        warc.read_records(warc.read_index(spark, str(tmp_path / "out é"))).count() == 12
    )


def test_page_payloads_round_trip_and_urls_cannot_inject_headers(spark, tmp_path):
    html = "<p>é</p>\r\n\r\nWARC/1.1\r\n"
    rows = [
        (1, "http://a.example/x y\r\nWARC-Type: no", html),
        (2, None, html),
        (2, None, html),
        (3, "u", None),
    ]
    pages = spark.createDataFrame(
        [*rows, (None, "u", "no id")], "page_id long, url string, html string"
    )
    warc_writer.write_pages(
        with_conflicting_columns(pages, "payload", "original"),
        str(tmp_path / "whole"),
        min_revisit_bytes=5,
    )
    warc.normalize(spark, str(tmp_path / "whole"), str(tmp_path / "out"))
    records_df = warc.read_records(warc.read_index(spark, str(tmp_path / "out")))
    fields = [
        f"headers.warc-{name}"
        for name in ("record-id", "type", "target-uri", "refers-to")
    ]
    assert by_id(records_df, *fields[1:], "payload", key=fields[0]) == {
        "<urn:page:1>": (
            "revisit",
            "http://a.example/x%20y%0D%0AWARC-Type:%20no",
            "<urn:page:2>",
            b"",
        ),
        "<urn:page:2>": ("response", "about:blank", None, html.encode()),
        "<urn:page:3>": ("response", "u", None, b""),
    }
