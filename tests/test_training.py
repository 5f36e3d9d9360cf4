"""Stochastic training has no single expected result, so it is evaluated on loss and held-out accuracy."""

import numpy as np
import pytest
from factloom.embedding.training import LossTarget, Settings
from factloom.operators.sampling import PairSampler
from factloom.sources.tables import read_training_set
from tests import brute_force, compare


def assert_covers_dictionaries(arrays, data_dir, params):
    entities, relations = brute_force.read_dictionary_ids(data_dir)
    expected_keys = {
        (param, key)
        for param in params
        for key in (entities if param in brute_force.ENTITY_PARAMS else relations)
    }
    assert arrays.keys() == expected_keys
    for (param, _), array in arrays.items():
        assert (
            len(array) == (10_000 if param == "matrix" else 100)
            and np.isfinite(array).all()
        )


def compute_expected_fresh_pairs(data_dir):
    return brute_force.sample_pairs(
        brute_force.read_valid_rows(data_dir),
        brute_force.read_dictionary_ids(data_dir)[0],
    )


@pytest.mark.parametrize(
    ("measured", "stops"),
    [
        ([], False),
        ([0.9], False),
        ([0.9, 0.4], True),
        ([0.6, 0.7], False),
        ([0.6, 0.7, 0.6], True),
    ],
)
def test_training_stops_at_target_loss_or_on_plateau(measured, stops):
    assert LossTarget(0.5, patience=2).ends_training(measured) == stops


def test_early_stopping_on_plateau_is_disabled_by_default():
    assert not LossTarget(0.5).ends_training([0.6] * 100)


def test_settings_reject_zero_batches():
    with pytest.raises(ValueError, match="positive"):
        Settings(batches=0)
