"""I-Match fingerprints, implemented with built-in Spark functions only.

Very common terms are uninformative and very rare ones are often noise, so the lexicon keeps the terms within a range
of inverse document frequency (IDF). A text's first signature is the hash of its sorted distinct lexicon terms: texts
that share it are near duplicates. The other signatures do the same for random subsets of the lexicon. An edit changes
a signature only if it affects a term in that subset, so smaller subsets tolerate larger edits.

No single subset size suits all texts: a short text has no terms in a small subset, and any edit to a long text affects
a large one. Subsets are therefore arranged in nested chains, which start with the full lexicon and sample a random
quarter at each level. For each chain, a text's signature uses the smallest subset that contains one of its terms.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    length,
    lit,
    log,
    lower,
    lpad,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from factloom.llm.corpus import broadcast_if_small
from factloom.session import apply_defaults
from factloom.storage.scratch import materialize_steps

_MIN_DRAW = -(2**31)


def _distinct_terms() -> Column:
    text = lower(coalesce("text", lit("")))
    return array_distinct(regexp_extract_all(text, lit(r"[\p{L}\p{M}\p{N}]+"), 0))


def build_lexicon(
    docs: DataFrame, min_idf: float = math.log(10), max_idf: float = math.log(10_000)
) -> DataFrame:
    """Return ``(term, idf)`` for terms whose IDF, ``ln(total rows / rows containing the term)``, is within the bounds.

    Terms are lowercased runs of letters and digits. Null and empty texts count as rows without terms.
    """
    doc_freqs = (
        docs.select(explode(_distinct_terms()).alias("term")).groupBy("term").count()
    )
    term_idfs = doc_freqs.select("term", log(docs.count() / col("count")).alias("idf"))
    lexicon = term_idfs.filter(col("idf").between(min_idf, max_idf))
    return materialize_steps(apply_defaults(docs.sparkSession), lambda: lexicon)


def _subset_upper_bound(draw: Column) -> Column:
    """Return the inclusive upper bound of the smallest subset containing the hash value ``draw``.

    Subsets cover the lowest 4, 16, 64, ... hash values.
    """
    bit_length = length(F.bin(draw.cast("long") - _MIN_DRAW))
    return (F.pow(4.0, ceil(bit_length / 2)) + (_MIN_DRAW - 1)).cast("int")


def _subset_signatures(codes: Column, min_hashes: Column) -> Column:
    """For each subset chain, hash the sorted ``codes`` that fall in the smallest subset containing any of them."""

    def hash_subset(upper_bound: Column, chain: Column) -> Column:
        return xxhash64(
            F.filter(codes, lambda code: F.hash(code, chain) <= upper_bound)
        )

    return transform(transform(min_hashes, _subset_upper_bound), hash_subset)


def fingerprint(
    docs: DataFrame,
    lexicon: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    n_chains: int = 24,
    min_terms: int = 5,
) -> DataFrame:
    """Return the ``keys`` and ``signatures`` of each text: one for the full lexicon, then one per subset chain.

    A text with fewer than ``min_terms`` lexicon terms would match unrelated texts, so its only signature is the hash of
    the text itself. Null text is treated as empty. Rows with identical keys and text are deduplicated, null keys are
    grouped like any other value, and other columns are ignored.
    """
    group_cols = [*(f"key_{index}" for index in range(len(keys))), "whole"]
    texts = docs.select(*keys, xxhash64(coalesce("text", lit(""))), "text").toDF(
        *group_cols, "text"
    )
    terms = texts.select(
        *group_cols, posexplode_outer(_distinct_terms()).alias("place", "term")
    )
    # Represent each term by a 32-bit hash code from here on, to keep the shuffle to a few bytes per term.
    codes = broadcast_if_small(
        lexicon.select(xxhash64("term").alias("hash"), F.hash("term").alias("code"))
    )
    joined = terms.join(codes, xxhash64("term") == col("hash"), "left")
    joined = joined.filter("code is not null or coalesce(place, 0) = 0")
    min_hashes = array(
        *(F.min(F.hash("code", lit(chain))) for chain in range(n_chains))
    )
    grouped = joined.groupBy(*group_cols).agg(
        sort_array(collect_set("code")).alias("codes"), min_hashes.alias("least")
    )
    subset_signatures = _subset_signatures(col("codes"), col("least"))
    signatures = when(
        size("codes") >= min_terms, concat(array(xxhash64("codes")), subset_signatures)
    )
    return grouped.select(*group_cols[:-1], signatures.otherwise(array("whole"))).toDF(
        *keys, "signatures"
    )


def signature_similarity(first: Column, second: Column) -> Column:
    """Return the fraction of matching signatures among positions where either text has one; 1 for identical texts.

    On average, this is somewhat below the Jaccard similarity of the texts' lexicon terms, regardless of text length.
    """
    matches = zip_with(
        first, second, lambda a, b: when(a.isNotNull() | b.isNotNull(), a.eqNullSafe(b))
    )
    return size(F.filter(matches, lambda is_match: is_match)) / size(
        array_compact(matches)
    )


def format_signatures(signatures: Column) -> Column:
    """Format the signatures as hyphen-separated hexadecimal values."""
    return lower(
        array_join(
            transform(signatures, lambda sig: lpad(F.hex(sig), 16, "0")), "-", ""
        )
    )
