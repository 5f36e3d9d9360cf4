"""Test the recurrent network with gradient checks and held-out accuracy. The "toxic" words are synthetic."""

import random

import numpy as np
import pytest

from factloom.llm import recurrent
from factloom.llm.toxicity import WINDOW, Windows, score_toxicity
from factloom.llm.toxicity_training import TrainingConfig, fit, sample_labeled_texts
from tests.compare import collect_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    random_words,
    with_conflicting_columns,
)

INSULTS = [
    f"grumble{suffix}" for suffix in ("fork", "snout", "wick", "bag", "toe", "pot")
]


def sample_text(seed, is_toxic):
    rng = random.Random(seed)
    words = random_words(seed, 10 + seed % 150, 300)
    for _ in range(2 * is_toxic):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words).encode()


@pytest.fixture(scope="module")
def model():
    labels = np.arange(400) % 4 == 0
    return fit(
        [sample_text(seed, is_toxic) for seed, is_toxic in enumerate(labels)],
        labels.astype(np.float32),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = recurrent.initial_weights(3, 2, rng)
    weights = {
        name: rng.normal(size=values.shape) for name, values in initial_weights.items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    mask = np.arange(5)[:, None] < [5, 1, 3, 5]
    logit_grads = rng.normal(size=4)
    weight_grads, input_grads = recurrent.logits_with_gradients(weights, inputs, mask)[
        1
    ](logit_grads)
    for values, gradient in [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(recurrent.logits(weights, inputs, mask) @ logit_grads)
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


@pytest.mark.parametrize("count", [0, 1, WINDOW, WINDOW + 1, 1000])
def test_windows_overlap_and_cover_the_whole_text(count):
    words = [b"n%d" % i for i in range(count)]
    windows = Windows([b" ".join(words)])
    window_words = [windows.text(i).split() for i in range(windows.counts[0])]
    assert {word for window in window_words for word in window} == set(words)
    assert all(
        len(set(first) & set(second)) >= 8
        for first, second in zip(window_words, window_words[1:])
    )


def test_classifies_held_out_texts_accurately(model):
    labels = np.arange(200) % 2 == 0
    scores = model.scores(
        [sample_text(seed, is_toxic) for seed, is_toxic in enumerate(labels, 1000)]
    )
    assert ((scores >= 0.5) == labels).mean() >= 0.99


def test_detects_unseen_toxic_word_variants_at_end_of_long_text(model):
    clean_text = " ".join(random_words(1, 50_000, 300))
    clean_score, toxic_score = model.scores(
        [clean_text.encode(), f"{clean_text} GRUMBLEHAT, grumblecake!".encode()]
    )
    assert clean_score < 0.5 < toxic_score


def test_model_learns_word_order():
    def generate_text(seed):
        words = random_words(seed, 8, 20)
        return " ".join(
            [
                *words[: seed % 7],
                "red" if seed % 2 else "fox",
                "fox" if seed % 2 else "red",
            ]
        ).encode()

    labels = (np.arange(600) % 2).astype(np.float32)
    classifier = fit(
        [generate_text(seed) for seed in range(400)],
        labels[:400],
        TrainingConfig(min_steps=60),
    )
    assert (
        (classifier.scores([generate_text(seed) for seed in range(400, 600)]) >= 0.5)
        == labels[400:]
    ).mean() > 0.95


def test_scores_every_row(spark, model):
    rows = [(None, "w1"), (1, "w2"), (1, "w2"), *enumerate(EDGE_CASE_TEXTS, 2)]
    scores = collect_rows(
        score_toxicity(
            with_conflicting_columns(documents(spark, rows), "score"), model
        ).select("text", "score")
    )
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[None] == dict(scores)[""] == 0


def test_sampling_respects_size_limits_and_removes_duplicates(spark):
    docs = documents(
        spark, ["bad", "bad", None, "no label", *(f"fine {i:05d}" for i in range(50))]
    )
    label_rows = [
        (0, 1),
        (1, 1),
        (1, 1),
        (2, 1),
        (3, None),
        (None, 1),
        (99, 1),
        *((key, 0) for key in range(4, 54)),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    for config, num_clean in [
        (TrainingConfig(sample_documents=7), 7),
        (TrainingConfig(sample_bytes=45), 4),
    ]:
        texts, sampled_labels = sample_labeled_texts(docs, labels_df, config)
        assert texts[0] == b"bad" and sampled_labels.tolist() == [1] + [0] * num_clean


def test_sampling_removes_near_duplicates(spark):
    docs = documents(
        spark, [" ".join(edited(random_words(0, 200), 2, seed)) for seed in range(40)]
    )
    assert sample_labeled_texts(
        docs, docs.selectExpr("doc_id", "1 as toxic"), TrainingConfig()
    )[1].tolist() == [1]
