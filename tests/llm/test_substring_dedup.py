"""Test recompression and substring deduplication against a brute-force sliding-window lookup."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from factloom.llm import corpus, ragged, recompression
from factloom.llm.hashing import mix
from factloom.llm.substring_dedup import find_repeats
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    edited,
    random_words,
    with_conflicting_columns,
)

SYMBOLS = st.lists(st.integers(0, 3), max_size=30)


def compute_anchors(symbols, window):
    return recompression.select_anchors(
        mix(np.array(symbols)), np.arange(len(symbols) - window + 1), window
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(0, 9), min_size=1, max_size=60), SYMBOLS, SYMBOLS)
def test_anchor_is_independent_of_context_outside_window(passage, prefix, suffix):
    assert (
        compute_anchors(prefix + passage + suffix, len(passage))[len(prefix)]
        == compute_anchors(passage, len(passage))[0]
    )


@pytest.mark.parametrize(("window", "share"), [(13, 0.4), (50, 0.15)])
def test_anchors_are_sparse_and_rarely_collide(window, share):
    anchors = compute_anchors(np.random.default_rng(0).zipf(1.2, 50_000), window)
    run_anchors = anchors[ragged.find_runs(anchors)[0]]
    assert len(run_anchors) < share * len(anchors) and len(
        set(run_anchors)
    ) > 0.98 * len(run_anchors)


def get_deduplicated_words(texts, window):
    seen, results = set(), []
    for text in texts:
        words = (text or "").encode().split()
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed_indices = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        results.append(
            (
                len(words),
                len(removed_indices),
                [word for i, word in enumerate(words) if i not in removed_indices],
            )
        )
        seen.update(ngrams)
    return results


@pytest.mark.parametrize("window", [1, 4, 13, 50])
def test_removed_words_match_brute_force_reference(spark, set_conf, window):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "9")
    base = random_words(1, 200)
    word_lists = [edited(base, seed % 7, seed) for seed in range(25)]
    word_lists += [
        random_words(seed, seed % 9) + base[50 : 47 + window + seed % 6] + ["end"]
        for seed in range(40)
    ]
    word_lists += [random_words(seed, 150, vocabulary=2) for seed in range(30)]
    word_lists += [
        ["run"] * length + ["a", "b"] * length for length in (5, 12, 13, 14, 60, 61)
    ]
    texts = [*map(" ".join, word_lists), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    random.Random(window).shuffle(texts)
    results = by_id(
        find_repeats(documents(spark, texts), window),
        "n_words",
        "n_removed",
        "kept_text",
    )
    actual = {
        key: (n_words, n_removed, (text or "").encode().split())
        for key, (n_words, n_removed, text) in results.items()
    }
    assert actual == dict(enumerate(get_deduplicated_words(texts, window)))


@pytest.mark.parametrize("broadcast_rows", [-1, 100])
def test_preserves_whitespace_and_extra_columns_and_ignores_duplicate_rows(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", broadcast_rows)
    rows = [
        (1, "a b c a b c"),
        (1, "a b c a b c"),
        (2, " é\n\na  b\tc\nz a b c"),
        (3, None),
        (None, "é a b"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "removed", "n_words", "doubtful", "id"
    )
    assert by_id(find_repeats(docs, 3), "kept_text", "removed", "doubtful") == {
        1: ("a b c a b c", [], "mine"),
        2: (" é\n\nz ", [{"start": 1, "end": 4}, {"start": 5, "end": 8}], "mine"),
        3: (None, [], "mine"),
    }
