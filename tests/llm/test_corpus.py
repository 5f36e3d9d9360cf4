"""Test the helpers shared by the text operators."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from factloom.llm import postings, ragged
from factloom.llm.batches import split_batches_by_size
from factloom.llm.corpus import deduplicate_by_key
from factloom.llm.words import WORD_PATTERN, split_terms, split_words
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import documents, with_conflicting_columns


@settings(deadline=None)
@given(st.lists(st.text("ab\x00é😀 \n\x0b\x1c", max_size=40), max_size=6))
def test_word_hashes_match_iff_words_are_equal(texts):
    words = split_words([text.encode() for text in texts])
    expected = [re.findall(WORD_PATTERN, text) for text in texts]
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    all_words = sum(expected, [])
    hashes = words.hashes().tolist()
    assert len(set(all_words)) == len(set(hashes)) == len(set(zip(all_words, hashes)))


def test_terms_ignore_case_punctuation_and_invalid_bytes():
    first, second = np.split(
        split_terms(["ÉTÉ, x2!".encode(), "été".encode() + b"\xffX2"]).hashes(), 2
    )
    assert first.tolist() == second.tolist()


def test_sum_by_key_matches_dense_aggregation():
    rng = np.random.default_rng(0)
    keys = rng.zipf(1.5, 500) % 40
    row_indices = rng.integers(0, 30, 500)
    table = rng.normal(size=(30, 4))
    expected = np.zeros((40, 4))
    np.add.at(expected, keys, table[row_indices])
    unique_keys, sums = ragged.sum_by_key(keys, row_indices, table)
    assert unique_keys.tolist() == sorted(set(keys)) and np.allclose(
        sums, expected[unique_keys]
    )


def test_splits_batches_by_byte_size_without_dropping_rows():
    texts = ["abc", None, "x" * 50, "de", "f" * 9, "g" * 9]
    chunks = [
        batch["text"].to_pylist()
        for batch in split_batches_by_size(
            [pa.record_batch({"text": texts})], "text", 10
        )
    ]
    assert sum(chunks, []) == texts and all(
        sum(len(text or "") for text in chunk[:-1]) < 10 for chunk in chunks
    )


def test_deduplicate_by_key_keeps_max_text_per_id(spark):
    docs = documents(
        spark,
        [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (3, "c"), (None, "d")],
    )
    deduplicated_df = deduplicate_by_key(
        with_conflicting_columns(docs, "row", "order", "count")
    )
    assert_same_rows(
        collect_rows(deduplicated_df),
        [(*row, *["mine"] * 4) for row in [(1, "b"), (2, None), (3, "c")]],
    )


def test_all_postings_for_a_key_are_shuffled_to_one_bucket(spark):
    def emit_keys(batch):
        return {"key": np.arange(len(batch) * 150_000) % 1000}

    def count_by_key(records):
        return pa.record_batch(
            list(np.unique(records["key"], return_counts=True)), ["key", "count"]
        )

    docs = documents(spark, ["x" * (1 << 20)] * 7).coalesce(1)
    postings_df = postings.map_and_combine(
        docs,
        emit_keys,
        lambda records: postings.pack(records, records["key"], 300),
        "bucket long, key array<long>",
    )
    counts_df = postings.reduce_buckets(
        postings_df, count_by_key, "key long, count long"
    )
    assert sorted(collect_rows(counts_df)) == [(key, 7 * 150) for key in range(1000)]
