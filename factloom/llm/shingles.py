"""Word shingling and exact prefilters that select the candidate sets for a similarity join.

Unrelated documents are all at Jaccard distance 1 from each other, so pivots cannot separate them. These steps
therefore prune the sets that cannot match any other, and assign each remaining set to nearby pivots.
"""

from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    floor,
    log2,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from factloom.llm import postings, ragged
from factloom.llm.batches import map_documents, to_bytes_list
from factloom.llm.hashing import ngram_hashes
from factloom.llm.words import split_words
from factloom.storage.scratch import materialize

# The prefilter samples this multiple of (1 - threshold), the fraction of a set that a similar set may lack.
_PREFILTER_MARGIN = 2.5


def shingle_sets(texts: Sequence[bytes], shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``shingle_size``-word shingles, after ASCII lowercasing.

    A shorter text yields a single shingle of all its words, and a text without words yields none.
    """
    words = split_words([text.lower() for text in texts])
    hashes = words.hashes()
    shingles = ngram_hashes(hashes, shingle_size).view(np.int64)
    sets = []
    for start, end in pairwise(words.offsets.tolist()):
        if end - start < shingle_size:
            sets.append(ngram_hashes(hashes[start:end], end - start).view(np.int64))
        else:
            doc_shingles = np.sort(shingles[start : end - shingle_size + 1])
            sets.append(
                doc_shingles[np.append(True, doc_shingles[1:] != doc_shingles[:-1])]
            )
    return sets


def compute_set_digests(docs: DataFrame, shingle_size: int) -> DataFrame:
    """Return ``(doc_id, n_shingles, digest)``, where identical shingle sets have the same 128-bit digest."""

    def digest_batch(ids, texts):
        sets = shingle_sets(texts, shingle_size)
        digests = [xxhash.xxh3_128_digest(s) for s in sets]
        return pa.record_batch(
            {"doc_id": ids, "n_shingles": [len(s) for s in sets], "digest": digests}
        )

    return map_documents(
        docs, digest_batch, "doc_id long, n_shingles long, digest binary"
    )


def extract_shingle_sets(docs: DataFrame, shingle_size: int) -> DataFrame:
    """Return ``(id, shingles)`` for each document."""

    def shingle_batch(ids, texts):
        return pa.record_batch(
            {
                "id": ids,
                "shingles": pa.array(
                    shingle_sets(texts, shingle_size), pa.list_(pa.int64())
                ),
            }
        )

    return map_documents(docs, shingle_batch, "id long, shingles array<long>")


def _merge_by_shingle(records: postings.Columns) -> postings.Columns:
    order = np.argsort(records["shingle"])
    starts, counts = ragged.find_runs(records["shingle"][order])
    merged = postings.select(records, order[starts])
    merged["private"] &= counts == 1
    return merged


def count_private_shingles(
    docs: DataFrame, shingle_size: int, threshold: Fraction, total_shingles: int
) -> DataFrame:
    """Return ``(doc_id, n_private)``, a lower bound on the number of shingles unique to each document.

    The count is exact within a sample of the hash space that is large enough to show that an unrelated document
    cannot reach ``threshold`` with any other. Duplicate shingles are combined before the shuffle.
    """
    sample_rate = min(1.0, _PREFILTER_MARGIN * float(1 - threshold))
    n_buckets = postings.estimate_bucket_count(
        docs.sparkSession, sample_rate * total_shingles
    )

    def sample_shingles(batch):
        sets = shingle_sets(to_bytes_list(batch["text"]), shingle_size)
        shingles = np.concatenate(sets)
        ids = np.repeat(batch["doc_id"].to_numpy(), [len(s) for s in sets])
        return postings.select(
            {"shingle": shingles, "doc": ids},
            (shingles & 0xFFFF) < sample_rate * 0x10000,
        )

    def combine(records):
        records = _merge_by_shingle(
            {**records, "private": np.ones(len(records["doc"]), bool)}
        )
        # Sort by document id, since runs of equal ids compress well.
        records = postings.select(records, np.argsort(records["doc"]))
        return postings.pack(records, records["shingle"], n_buckets)

    def count_private(records):
        records = _merge_by_shingle(records)
        ids, counts = np.unique(records["doc"][records["private"]], return_counts=True)
        return postings.pack(
            {"doc": ids, "count": counts.astype(np.int32)}, ids, n_buckets
        )

    def sum_counts(records):
        ids, codes = np.unique(records["doc"], return_inverse=True)
        return pa.record_batch(
            {
                "doc_id": ids,
                "n_private": np.bincount(codes, records["count"]).astype(np.int64),
            }
        )

    schema = postings.packed_schema(shingle="long", doc="long", private="boolean")
    combined = postings.map_and_combine(
        docs.select("doc_id", "text"), sample_shingles, combine, schema
    )
    partial_counts = postings.reduce_buckets(
        combined, count_private, postings.packed_schema(doc="long", count="int")
    )
    return postings.reduce_buckets(
        partial_counts, sum_counts, "doc_id long, n_private long"
    )


def meets_ratio(count: Column, total: Column, min_ratio: Fraction) -> Column:
    """Check that ``count`` is at least ``min_ratio`` of ``total``, using integer arithmetic to avoid rounding."""
    return (
        count.cast("long") * min_ratio.denominator
        >= total.cast("long") * min_ratio.numerator
    )


def filter_shared_shingles(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``(id, size, shingles)`` with only the shingles that occur in multiple sets, rarest first.

    These and the original ``size`` determine every distance. Sets that share too few to reach ``threshold`` are dropped.
    """
    with_size = sets.withColumn("size", F.size("shingles"))
    exploded = with_size.select("id", "size", explode("shingles").alias("shingle"))
    shared_counts = materialize(exploded.groupBy("shingle").count().filter("count > 1"))
    rarest_first = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    shared_sets = (
        exploded.join(shared_counts, "shingle")
        .groupBy("id", "size")
        .agg(rarest_first.alias("shingles"))
    )
    return shared_sets.filter(meets_ratio(F.size("shingles"), col("size"), threshold))


def assign_candidate_pivots(shared_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``(pivot, id, boundary)`` such that any two similar sets share a pivot and are not both on its boundary.

    Uses prefix filtering: the rarest shingle that two similar sets share is in the prefix of both, and in a shorter
    prefix of the smaller one. For each shingle and size class, the lowest id with it in that shorter prefix is the pivot.
    """
    size, n_shared = col("size"), F.size("shingles")
    min_overlap = expr(
        f"(size * {threshold.numerator}L + {threshold.denominator - 1}) div {threshold.denominator}"
    )
    prefixes = shared_sets.select(
        "id",
        "size",
        n_shared.alias("shared"),
        sequence(floor(log2(min_overlap)), floor(log2(size))).alias("size_classes"),
        F.slice("shingles", 1, (n_shared - min_overlap + 1).cast("int")).alias("early"),
    )
    exploded = prefixes.withColumn("size_class", explode("size_classes")).select(
        "id",
        "size",
        "shared",
        "size_class",
        posexplode("early").alias("place", "shingle"),
    )
    in_short_prefix = meets_ratio(
        col("shared") - col("place"), size, 2 * threshold / (1 + threshold)
    )
    is_inner = in_short_prefix & (col("size_class") == floor(log2(size)))
    keyed = exploded.select(
        "id", xxhash64("shingle", "size_class").alias("key"), is_inner.alias("inner")
    )
    pivots = keyed.groupBy("key").agg(
        F.min(when(col("inner"), col("id"))).alias("pivot"), F.count("*").alias("n")
    )
    assignments = keyed.join(
        materialize(pivots.filter("pivot is not null and n > 1").drop("n")), "key"
    )
    return assignments.groupBy("pivot", "id").agg((~F.max("inner")).alias("boundary"))
