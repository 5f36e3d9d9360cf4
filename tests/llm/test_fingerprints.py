"""Test I-Match fingerprints against term sets computed in plain Python."""

import math
from collections import Counter

import pytest
import regex
from pyspark.sql.functions import avg, col, concat, lit

from factloom.llm import corpus
from factloom.llm.fingerprints import (
    format_signatures,
    build_lexicon,
    fingerprint,
    signature_similarity,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    random_words,
    with_conflicting_columns,
)


def terms(text):
    return frozenset(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))


def test_fingerprints_match_iff_lexicon_terms_match(spark, monkeypatch, set_conf):
    word_lists = [["the", *random_words(seed, 40, 400)] for seed in range(60)]
    word_lists += [
        word_lists[0][::-1] * 2,
        [*word_lists[0][1:], "unique"],
        [word.upper() + "," for word in word_lists[1]],
    ]
    texts = [*map(" ".join, word_lists), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    doc_freqs = Counter(term for text in texts for term in terms(text))
    expected_lexicon = {
        term: idf
        for term, count in doc_freqs.items()
        if 1 <= (idf := math.log(len(texts) / count)) <= 3.5
    }
    docs = with_conflicting_columns(
        documents(spark, texts), "term", "codes", "whole", "count", "signatures"
    )
    lexicon = build_lexicon(docs, 1, 3.5)
    assert_same_rows(collect_rows(lexicon), list(expected_lexicon.items()))

    signatures_df = fingerprint(docs, lexicon).select(
        "doc_id", format_signatures(col("signatures")).alias("print")
    )
    actual = by_id(signatures_df, "print")
    lexicon_terms = [frozenset(terms(text) & expected_lexicon.keys()) for text in texts]
    expected = [
        doc_terms if len(doc_terms) >= 5 else text or ""
        for doc_terms, text in zip(lexicon_terms, texts)
    ]
    fingerprints = [actual[doc_id] for doc_id in range(len(texts))]
    assert list(map(fingerprints.index, fingerprints)) == list(
        map(expected.index, expected)
    )
    assert actual[0] == actual[60] == actual[61] != actual[1] == actual[62]

    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", -1)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert (
        by_id(fingerprint(docs, lexicon), format_signatures(col("signatures")))
        == actual
    )


def test_similarity_decreases_with_edit_count(spark):
    lexicon = spark.range(5000).select(concat(lit("w"), "id").alias("term"))
    rows = [
        (
            seed,
            num_edits,
            " ".join(
                random_words(seed, 200)[num_edits:]
                + random_words(100 + seed, num_edits)
            ),
        )
        for seed in range(20)
        for num_edits in (0, 2, 10, 80, 200)
    ]
    signatures_df = fingerprint(
        spark.createDataFrame(rows, ["seed", "edits", "text"]),
        lexicon,
        ["seed", "edits"],
    )
    pairs_df = signatures_df.join(
        signatures_df.where("edits = 0").toDF("seed", "none", "original"), "seed"
    )
    means = (
        pairs_df.groupBy("edits")
        .agg(avg(signature_similarity(col("signatures"), col("original"))))
        .collect()
    )
    identical, light_edit, moderate_edit, heavy_edit, unrelated = (
        mean for _, mean in sorted(means)
    )
    assert (
        identical == 1
        and light_edit > 0.9 > moderate_edit > 0.7
        and 0.45 > heavy_edit > 0.2
        and unrelated < 0.03
    )


def test_similarity_is_independent_of_text_length(spark):
    vocab_size = 200_000
    lexicon = spark.range(vocab_size).select(concat(lit("w"), "id").alias("term"))
    rows = [
        (
            seed,
            length,
            shift > 0,
            " ".join(random_words(seed, length + shift, vocab_size)[shift:]),
        )
        for seed in range(20)
        for length in (40, 400, 8000)
        for shift in (0, length // 20)
    ]
    keys = ["seed", "length", "edited"]
    signatures_df = fingerprint(
        spark.createDataFrame(rows, [*keys, "text"]), lexicon, keys
    )
    pairs_df = signatures_df.where("edited").join(
        signatures_df.where("not edited").withColumnRenamed("signatures", "own"),
        keys[:2],
    )
    means = (
        pairs_df.groupBy("length")
        .agg(avg(signature_similarity(col("signatures"), col("own"))))
        .collect()
    )
    assert [mean for _, mean in means] == pytest.approx([0.8] * 3, abs=0.1)


def test_fingerprint_deduplicates_rows_keeps_null_ids_and_avoids_python_udfs(
    spark, capsys
):
    docs = documents(spark, [(1, "a"), (1, "a"), (1, "b"), (None, None)])
    signatures_df = fingerprint(docs, build_lexicon(docs))
    assert Counter(key for key, _ in collect_rows(signatures_df)) == {1: 2, None: 1}
    signatures_df.explain()
    assert not regex.search("Python|Arrow|Pandas", capsys.readouterr().out)
