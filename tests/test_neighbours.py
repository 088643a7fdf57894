"""Tests for nearest neighbour search and oversampling against a brute-force reference."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from starsift.cli import JOBS
from starsift.operators import balancing, neighbours, sweep
from starsift.operators.balancing import ClassSizes, find_nearest_reviews, smote
from starsift.plans.ratings import approx_user_neighbours
from tests.helpers import (
    assert_rows_equal,
    top_k_per_row,
    rows,
    normalize_rows,
    make_vectors_df,
)


@pytest.fixture
def tiny_tiles(monkeypatch):
    """Lower the limits so that a few dozen vectors exercise frequent features, wide vectors and a second pass."""
    monkeypatch.setattr(neighbours, "TILE_OFFERS", 6)
    monkeypatch.setattr(neighbours, "TILE_SEEKERS", 16)
    monkeypatch.setattr(neighbours, "WIDE_FEATURES", (8, 20))
    monkeypatch.setattr(neighbours, "APPROXIMATE_ENTRIES", 16)
    monkeypatch.setattr(neighbours, "APPROXIMATE_COPIES", 3)


def compute_user_similarities(ratings):
    similarities = normalize_rows(ratings) @ normalize_rows(ratings).T
    return similarities.where(
        (similarities > 0) & ~np.eye(len(similarities), dtype=bool)
    )


def make_sparse_vectors(seed, n, n_empty):
    rng = np.random.default_rng(seed)
    matrix = rng.random((n, 60)) * (rng.random((n, 60)) < 0.9 / np.arange(1, 61))
    matrix[np.arange(n), rng.integers(60, size=n)] = 1
    matrix[1:4] = matrix[0]
    matrix[n - n_empty :] = 0
    return normalize_rows(pd.DataFrame(matrix)).to_numpy()


def brute_force_neighbours(matrix, k=5):
    distances = pd.DataFrame(((matrix[:, None] - matrix) ** 2).sum(axis=2)).mask(
        np.eye(len(matrix), dtype=bool)
    )
    return [
        (*keys, round(-neg_distance, 6))
        for *keys, neg_distance in top_k_per_row(-distances, k)
    ]


@pytest.mark.parametrize(("n", "n_empty"), [(50, 0), (50, 2), (50, 8), (5, 1)])
def test_nearest_reviews_include_empty_and_orthogonal_vectors(
    spark, tiny_tiles, n, n_empty
):
    matrix = make_sparse_vectors(n_empty, n, n_empty)
    assert_rows_equal(
        find_nearest_reviews(make_vectors_df(spark, matrix)),
        brute_force_neighbours(matrix),
    )


@pytest.mark.parametrize(
    ("n", "n_empty", "exact"),
    [(300, 0, True), (300, 8, True), (300, 2, False), (5, 1, True)],
)
def test_large_input_is_searched_without_per_feature_replication(
    spark, monkeypatch, n, n_empty, exact
):
    monkeypatch.setattr(sweep, "MAX_COPIED_ENTRIES", 0)
    monkeypatch.delattr(neighbours._NeighbourSearch, "_meet")
    matrix = make_sparse_vectors(n_empty, n, n_empty)
    matrix[20:200:9] = matrix[0]
    assert_rows_equal(
        find_nearest_reviews(make_vectors_df(spark, matrix), exact=exact),
        brute_force_neighbours(matrix),
    )


def test_stalled_nn_descent_falls_back_to_exact_search(spark, tiny_tiles, monkeypatch):
    passes = []
    matrix = make_sparse_vectors(3, 120, 0)
    monkeypatch.setattr(balancing, "MIN_RECALL", 1.0)
    monkeypatch.setattr(
        neighbours._NeighbourSearch,
        "meet_neighbours",
        lambda _, ranked: passes.append(ranked) or ranked,
    )
    assert_rows_equal(
        find_nearest_reviews(make_vectors_df(spark, matrix), exact=False),
        brute_force_neighbours(matrix),
    )
    assert len(passes) == 1


def test_smote_interpolates_between_minority_neighbours(spark):
    matrix = np.vstack([make_sparse_vectors(0, 12, 1), make_sparse_vectors(1, 400, 0)])
    train_df = make_vectors_df(spark, matrix, np.arange(412) < 12)
    balanced = smote(train_df).collect()
    neighbour_pairs = {
        (base_id, neighbour_id)
        for base_id, _, neighbour_id, _ in brute_force_neighbours(matrix[:12])
    }
    synthetic = sorted(
        (row for row in balanced if row.synthetic_id), key=lambda row: row.synthetic_id
    )

    assert Counter(row.label for row in balanced) == {0: 400, 1: 400}
    assert [row.synthetic_id for row in synthetic] == list(range(1, 389))
    assert {row.base_id for row in synthetic} == set(range(12))
    assert np.mean([row.gap for row in synthetic]) == pytest.approx(0.5, abs=0.06)
    for row in synthetic:
        assert (row.base_id, row.neighbour_id) in neighbour_pairs
        interpolated = (1 - row.gap) * matrix[row.base_id] + row.gap * matrix[
            row.neighbour_id
        ]
        assert row.vector == pytest.approx(
            {i: interpolated[i] for i in np.flatnonzero(interpolated)}
        )
    assert (
        smote(train_df.repartition(5))
        .where("synthetic_id > 0")
        .orderBy("synthetic_id")
        .collect()
        == synthetic
    )


@pytest.mark.parametrize(
    ("sizes", "label", "shortfall"), [((2, 9), 0, 7), ((9, 1), 1, 0), ((4, 4), 0, 0)]
)
def test_oversampling_requires_at_least_two_minority_rows(sizes, label, shortfall):
    assert (ClassSizes(*sizes).minority_label, ClassSizes(*sizes).shortfall) == (
        label,
        shortfall,
    )
