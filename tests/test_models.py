"""Unit tests for the NumPy code that runs inside Spark tasks. No Spark session is required."""

import numpy as np
import pytest
from factloom.embedding.derivatives import Traced
from factloom.embedding.models import BUILT_IN, NORMS, PackedLayout, built_in_model
from factloom.embedding.objective import MarginLoss, SideBySide


def finite_differences(function, array):
    gradient = np.zeros_like(array)
    for index in np.ndindex(array.shape):
        perturbation = np.zeros_like(array)
        perturbation[index] = 1e-6
        gradient[index] = (
            function(array + perturbation) - function(array - perturbation)
        ) / 2e-6
    return gradient


def random_task(objective, rng):
    entities = rng.normal(size=(6, PackedLayout(objective.parameters, "entity").width))
    relations = rng.normal(
        size=(3, PackedLayout(objective.parameters, "relation").width)
    )
    return (
        entities,
        relations,
        np.hstack([rng.integers(6, size=(300, 4)), rng.integers(3, size=(300, 1))]),
    )


@pytest.mark.parametrize("norm", NORMS)
@pytest.mark.parametrize("name", BUILT_IN)
def test_gradients_match_finite_differences(name, norm):
    objective = MarginLoss(built_in_model(name, norm, dimension=3))
    entities, relations, pairs = random_task(objective, np.random.default_rng(0))
    actual = objective.differentiate(entities, relations, pairs)
    assert 0 < actual.active.sum() < len(pairs)
    expected_entity_grad = finite_differences(
        lambda x: objective.differentiate(x, relations, pairs).losses[0], entities
    )
    expected_relation_grad = finite_differences(
        lambda x: objective.differentiate(entities, x, pairs).losses[0], relations
    )
    assert np.allclose(actual.of_entities, expected_entity_grad, atol=1e-4)
    assert np.allclose(actual.of_relations, expected_relation_grad, atol=1e-4)


@pytest.mark.parametrize(
    "formula",
    [
        lambda x: np.tanh(x) * np.exp(-x) / np.sqrt(x),
        lambda x: np.sin(x) - np.cos(2 * x) + np.log(x),
        lambda x: x**3 + 2**x + x**x,
        lambda x: np.minimum(x, 1.0) + np.maximum(1.0, x.sum(0)),
        lambda x: x @ x.T @ x,
        lambda x: (x @ x.sum(0)) * (x.sum(0) @ x.T) + x.sum(1) @ x.sum(1),
    ],
)
def test_supported_operations_have_correct_gradients(formula):
    rng = np.random.default_rng(1)
    values = rng.uniform(0.5, 1.5, (2, 3))
    weights = rng.normal(size=formula(values).shape)
    traced = Traced(values)
    gradient = formula(traced).gradients(weights)(traced)
    assert np.allclose(
        gradient,
        finite_differences(lambda x: (weights * formula(x)).sum(), values),
        atol=1e-6,
    )


def test_error_names_unsupported_operation():
    with pytest.raises(TypeError, match="arctan"):
        np.arctan(Traced(np.ones(2)))


def test_unknown_model_is_rejected():
    with pytest.raises(ValueError, match="hyperplane"):
        built_in_model("rotation")


def test_combined_models_have_independent_losses_and_gradients():
    transfer_objective = MarginLoss(built_in_model("transfer", "l1", 3), margin=0.5)
    matrix_objective = MarginLoss(built_in_model("matrix", "l2", 2), margin=2.0)
    combined_objective = SideBySide([transfer_objective, matrix_objective])
    entities, relations, pairs = random_task(
        combined_objective, np.random.default_rng(2)
    )
    combined_result = combined_objective.differentiate(entities, relations, pairs)
    standalone_result = matrix_objective.differentiate(
        entities[:, 6:].copy(), relations[:, 6:].copy(), pairs
    )
    assert combined_result.losses[1] == standalone_result.losses[0]
    assert np.array_equal(
        combined_result.of_entities[:, 6:], standalone_result.of_entities
    )
    assert np.array_equal(
        combined_result.of_relations[:, 6:], standalone_result.of_relations
    )
