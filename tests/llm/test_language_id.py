"""Test language identification and mixture estimation on three synthetic languages."""

import random

import numpy as np
import pytest

from factloom.llm.language_id import (
    fit_mixtures,
    identify_languages,
    train_language_model,
)
from tests.compare import collect_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, with_conflicting_columns

SYLLABLES = {
    "aa": "ka ri mo tu na el",
    "bb": "sch ung ber ei el zu",
    "cc": "ля до на ми ру жа",
}


def generate_text(language, num_words, seed=0):
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (language, generate_text(language, 200, seed))
        for language in SYLLABLES
        for seed in range(1, 6)
    ]
    return spark.createDataFrame(
        [*rows, (None, "unlabelled"), ("dd", None), ("ee", "123")], ["lang", "text"]
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled)


def test_expectation_maximization_matches_grid_search():
    likelihoods = (
        np.random.default_rng(0)
        .permuted(np.tile([[1], [0.05]], 300), axis=0)[:, :200]
        .astype(np.float32)
    )
    likelihoods[:, :80] = [[1], [0.05]]
    weights, log_likelihood = fit_mixtures(
        likelihoods, np.array([200]), np.ones((2, 1))
    )
    grid = np.linspace(0, 1, 1001)
    grid_log_likelihoods = np.log(np.column_stack([grid, 1 - grid]) @ likelihoods).sum(
        1
    )
    assert weights[0, 0] == pytest.approx(
        grid[grid_log_likelihoods.argmax()], abs=0.002
    )
    assert log_likelihood[0] == pytest.approx(grid_log_likelihoods.max(), abs=0.01)


@pytest.mark.parametrize(
    "counts",
    [{"aa": 3}, {"bb": 5000}, {"aa": 70, "bb": 30}, {"aa": 20, "bb": 30, "cc": 50}],
)
def test_predicts_languages_and_mixture_weights(model, counts):
    text = " ".join(
        generate_text(language, count) for language, count in counts.items()
    )
    ((language, score, mixture),) = model.predict([text.upper().encode()], penalty=4)
    assert mixture == pytest.approx(
        {name: count / sum(counts.values()) for name, count in counts.items()}, abs=0.03
    )
    assert language == max(counts, key=counts.get) and score == pytest.approx(
        mixture[language], abs=0.01
    )


def test_penalty_suppresses_language_of_single_foreign_word(model):
    text = f"{generate_text('aa', 100)} {generate_text('cc', 1)}".encode()
    assert model.predict([text], penalty=4)[0][2] == {"aa": 1}
    assert model.predict([text], penalty=0)[0][2].keys() >= {"aa", "cc"}


def test_handles_edge_case_rows(spark, model):
    assert model.languages == ("aa", "bb", "cc")
    rows = [(None, "́"), (1, "kari"), (1, "kari"), *enumerate(EDGE_CASE_TEXTS, 2)]
    predictions_df = identify_languages(
        with_conflicting_columns(documents(spark, rows), "score", "lang"), model
    )
    results = collect_rows(predictions_df.select("text", "lang_pred", "score"))
    assert len(results) == len(rows)
    for text, language, score in results:
        if any(map(str.isalpha, text or "")):
            assert language in model.languages and 0 < score <= 1
        else:
            assert (language, score) == ("und", 0)


def test_training_enforces_max_languages_and_accepts_empty_input(labelled):
    with pytest.raises(ValueError, match="more than 2"):
        train_language_model(labelled, max_languages=2)
    assert train_language_model(labelled.limit(0)).predict([b"text"], penalty=4) == [
        ("und", 0, {})
    ]
