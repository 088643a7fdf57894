"""Tests for training forests on multiple row blocks, whose histograms are shuffled in packed form."""

import numpy as np
import pytest

from starsift.models import forest
from starsift.models.forest import ForestSettings, fit_forests
from tests.helpers import rows, make_vectors_df


@pytest.fixture(scope="module")
def train(spark):
    """Return training vectors with a few common features and many rare ones absent from most blocks."""
    rng = np.random.default_rng(0)
    matrix = rng.random((300, 60)) * (rng.random((300, 60)) < 0.4 / np.arange(1, 61))
    return make_vectors_df(spark, matrix, (matrix[:, 0] > 0) & (rng.random(300) < 0.6))


def test_forests_are_independent_of_row_and_tree_batching(train, monkeypatch):
    settings = [
        ForestSettings(9, 6, max_features=40),
        ForestSettings(12, 3, min_leaf=30, min_split=150),
    ]
    single_block_branches = [
        rows(model.branches) for model in fit_forests(train, 60, settings)
    ]
    monkeypatch.setattr(forest, "BLOCK_ENTRIES", 200)
    monkeypatch.setattr(forest, "_PLACES", 100)
    assert [
        rows(model.branches) for model in fit_forests(train, 60, settings)
    ] == single_block_branches
