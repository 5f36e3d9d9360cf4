"""Write web pages as WARC 1.1 records using Spark's built-in functions and text writer."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    lit,
    octet_length,
    regexp_extract,
    replace,
    sha1,
    sha2,
    unhex,
    when,
)

from factloom.llm.corpus import broadcast_if_small, deduplicate_by_key
from factloom.session import apply_defaults
from factloom.storage.scratch import materialize, materialize_steps

# The standard WARC profile for a revisit record whose payload is identical to that of another record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(id_column: str) -> Column:
    return concat(lit("<urn:page:"), col(id_column).cast("string"), lit(">"))


def extract_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id written by this module; null for any other id."""
    return regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``(page_id, original)`` for pages duplicating a higher-id page's payload. Only digests are shuffled."""

    def find_duplicates() -> DataFrame:
        large_pages = pages.filter(octet_length("payload") >= min_bytes)
        digests = materialize(
            large_pages.select("page_id", unhex(sha2("payload", 256)).alias("digest"))
        )
        originals = digests.groupBy("digest").agg(
            F.max("page_id").alias("original"), count("*").alias("n")
        )
        duplicates = digests.join(materialize(originals.filter("n > 1")), "digest")
        return duplicates.filter("page_id != original").select("page_id", "original")

    return materialize_steps(apply_defaults(pages.sparkSession), find_duplicates)


def _format_record(date: datetime) -> Column:
    is_revisit = col("original").isNotNull()
    template = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    header = format_string(template, octet_length("payload"))
    body = when(is_revisit, "").otherwise(col("payload"))
    uri = coalesce("url", lit("about:blank"))
    for character in " \t\r\n":
        uri = replace(uri, lit(character), lit(f"%{ord(character):02X}"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": lit(f"{date.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1("payload")),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": _record_id("original"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": (octet_length(header) + octet_length(body)).cast("string"),
    }
    lines = [concat(lit(f"{name}: "), value) for name, value in fields.items()]
    return concat(
        concat_ws("\r\n", lit("WARC/1.1"), *lines), lit("\r\n\r\n"), header, body
    )


def write_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    date: datetime | None = None,
) -> None:
    """Write one record per ``(page_id, url, html)`` row to the new directory ``path``, each file as one gzip stream.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest id is the response
    and the others are revisits of it. Null html becomes an empty payload, a null url becomes ``about:blank``, and
    whitespace in a url is percent-encoded. Ids are made unique by ``deduplicate_by_key``; other columns are ignored.
    """
    pages = deduplicate_by_key(
        pages.select("page_id", "url", "html"), "page_id", "html"
    )
    pages = pages.select("page_id", "url", coalesce("html", lit("")).alias("payload"))
    joined = pages.join(
        broadcast_if_small(_find_revisits(pages, min_revisit_bytes)), "page_id", "left"
    )
    writer = joined.select(_format_record(date or datetime.now(UTC))).write.option(
        "zlib.compress.level", "BEST_SPEED"
    )
    writer.text(path, compression="gzip", lineSep="\r\n\r\n")
