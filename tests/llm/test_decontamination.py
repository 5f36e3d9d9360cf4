"""Test the latent space against an exact SVD, and leak detection on documents with injected benchmark items."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from factloom.llm.decontamination import common_subsequence_length, find_leaks
from factloom.llm.latent_space import FEATURES, Passages, singular_vectors
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    edited,
    random_words,
    with_conflicting_columns,
)

SEQUENCES = st.lists(st.integers(0, 4), max_size=80)


@settings(deadline=None)
@given(SEQUENCES, SEQUENCES)
def test_lcs_length_matches_dynamic_programming_reference(first, second):
    table = np.zeros((len(first) + 1, len(second) + 1), int)
    for i, a in enumerate(first):
        for j, b in enumerate(second):
            table[i + 1, j + 1] = max(
                table[i, j] + (a == b), table[i, j + 1], table[i + 1, j]
            )
    assert common_subsequence_length(first, second) == table[-1, -1]


def test_randomized_svd_finds_leading_singular_vectors():
    rng = np.random.default_rng(0)
    matrix = (
        rng.normal(size=(300, 60)) * 0.6 ** np.arange(60) @ rng.normal(size=(60, 100))
    )
    probes = rng.normal(size=(100, 16))
    vectors = singular_vectors(probes, matrix.T @ matrix @ probes, 5)
    assert np.allclose(
        abs(np.linalg.svd(matrix).Vh[:5] @ vectors), np.eye(5), atol=0.01
    )


def test_passage_matrix_products_match_dense_products():
    passages = Passages(
        [
            " ".join(random_words(size, size, 30)).encode()
            for size in (0, 1, 32, 33, 100)
        ]
    )
    assert passages.owners.tolist() == [1, 2, 3, 3, 4, 4, 4, 4, 4, 4]
    dense = np.stack(
        [
            np.bincount(row, minlength=FEATURES)
            for row in passages.features(np.arange(10)).T
        ]
    )
    projection = np.random.default_rng(0).normal(size=(FEATURES, 3))
    total = np.zeros((FEATURES, 3))
    dense[:, 0] = projection[0] = 0
    passages.add_transposed(total, passages.times(projection))
    assert np.allclose(total, dense.T @ (dense @ projection))


def embed_in_document(words, seed):
    filler = random_words(1000 + seed, 40 + 37 * (seed % 9))
    return " ".join(filler[: 7 * seed % 90] + words + filler[7 * seed % 90 :])


def test_detects_exact_and_fuzzy_matches_across_blocks_without_false_positives(spark):
    items = [
        random_words(seed, length)
        for seed, length in enumerate([12, 15, 20, 33, 48, 60, 150, 400])
    ]
    contaminated, clean = [], []
    for item_id, item in enumerate(items):
        padded = [
            word
            for i, original in enumerate(item)
            for word in ([original, "um"] if i % 6 == 0 else [original])
        ]
        for variant in (
            item,
            [f"{word.upper()}!" for word in item],
            edited(item, len(item) // 5, 1),
            padded,
        ):
            contaminated.append(
                (item_id, embed_in_document(variant, len(contaminated)))
            )
        prefix = item[: len(item) // 3]
        if len(prefix) > 12:
            contaminated.append((item_id, embed_in_document(prefix, item_id)))
        clean += [
            embed_in_document(variant, item_id)
            for variant in ([], prefix[:12], item[::-1])
        ]
    contaminated.append((0, " ".join(random_words(99, 30_000) + items[0])))
    benchmark = spark.createDataFrame(
        list(enumerate(map(" ".join, items))), "item_id long, text string"
    )
    docs = documents(
        spark, [*(text for _, text in contaminated), *clean, *EDGE_CASE_TEXTS]
    )
    actual = by_id(
        find_leaks(docs, benchmark, block_bytes=2500).filter("leak is not null"),
        "leak.item_id",
    )
    assert actual == {
        doc_id: item_id for doc_id, (item_id, _) in enumerate(contaminated)
    }


def test_detects_all_near_duplicates_in_large_benchmark_including_short_items(spark):
    lengths = [1, 2, 3, 4, 6, 8, 10, 15, 20, 40]
    items = [
        [f"item{item_id}x{i}" for i in range(lengths[item_id % 10])]
        for item_id in range(3000)
    ]
    texts = []
    for item_id, item in enumerate(items):
        num_edits = 3 * len(item) // 10
        with_substitutions = edited(item, num_edits, item_id)
        with_deletions = [word for word in with_substitutions if word in item]
        with_insertions = [
            word
            for old, new in zip(item, with_substitutions)
            for word in dict.fromkeys([old, new])
        ]
        texts.append(
            embed_in_document(
                [item, with_substitutions, with_deletions, with_insertions][
                    item_id // 10 % 4
                ],
                item_id,
            )
        )
    halves = [" ".join(half) for half in (items[4][:3], items[4][3:])] * 10
    benchmark = spark.createDataFrame(
        list(enumerate(map(" ".join, items))), "item_id long, text string"
    )
    leaks_df = find_leaks(documents(spark, texts + halves), benchmark).filter(
        "leak is not null"
    )
    assert by_id(leaks_df, "leak.item_id") == {
        item_id: item_id for item_id in range(len(items))
    }


def test_long_ngram_match_is_flagged_regardless_of_overlap_ratio(spark):
    items = [random_words(1, 59), random_words(2, 400)]
    ngrams = [
        items[0][:40],
        items[1][:133],
        items[1][201:214],
        items[1][-13:],
        items[1][201:213],
    ]
    cross_item_ngrams = items[0][-7:] + items[1][:7], items[1][-7:] + items[0][:7]
    benchmark = spark.createDataFrame(
        list(enumerate(map(" ".join, items))), "item_id long, text string"
    )
    docs = documents(
        spark,
        [
            embed_in_document(ngram, seed)
            for seed, ngram in enumerate([*ngrams, *cross_item_ngrams])
        ],
    )
    assert by_id(
        find_leaks(docs, benchmark).filter("leak is not null"), "leak.item_id"
    ) == {0: 0, 1: 1, 2: 1, 3: 1}


def test_weak_match_is_flagged_only_when_answer_is_present(spark):
    question = random_words(1, 30)
    answer = ["forty", "two", "apples"]
    item = (5, " ".join(question), " ".join(answer))
    benchmark = spark.createDataFrame(
        [item, item, (6, *item[1:]), (7, None, None)], ["item_id", "text", "answer"]
    )
    paraphrase = edited(question, 12, 2)
    rows = [
        (1, " ".join(paraphrase + answer)),
        (1, " ".join(paraphrase + answer)),
        (None, " ".join(paraphrase)),
    ]
    leaks_df = find_leaks(
        with_conflicting_columns(documents(spark, rows), "leak", "item_id"), benchmark
    )
    result_df = leaks_df.select(
        "doc_id", "item_id", "leak.item_id", "leak.overlap", "leak.has_answer"
    ).toDF(*"abcde")
    assert_same_rows(
        collect_rows(result_df),
        [(1, "mine", 5, 0.6, True)] * 2 + [(None, "mine", None, None, None)],
    )
