"""Tests for chunked sparse matrix products against dense equivalents."""

import numpy as np
import pytest

from starsift.kernels import links
from starsift.kernels.links import (
    Links,
    top_k_scores,
    column_dot_products,
    kth_score_lower_bounds,
)


def to_sparse(matrix):
    return Links.of(*np.nonzero(matrix), matrix[matrix != 0])


def to_dense(entries, shape):
    matrix = np.zeros(shape)
    np.add.at(matrix, (entries.rows, entries.columns), entries.values)
    return matrix


def make_random_matrix(seed, shape, density):
    rng = np.random.default_rng(seed)
    return rng.pareto(2, shape) * (rng.random(shape) < density)


def test_packed_chunks_sum_to_dense_product(monkeypatch):
    monkeypatch.setattr(links, "_PRODUCTS", 50)
    left = make_random_matrix(0, (40, 9), 0.3)
    right = make_random_matrix(1, (40, 12), 0.3)
    partial_products = list(column_dot_products(to_sparse(left), to_sparse(right), 40))
    packed_chunks = [
        chunk
        for product in partial_products
        for chunk in product.pieces(product.rows % 3)["piece"]
    ]
    assert max(len(product.cells) for product in partial_products) < 50 + 12
    assert to_dense(Links.unpack(*packed_chunks).summed(), (9, 12)) == pytest.approx(
        left.T @ right
    )


@pytest.mark.parametrize("n_shelves", [1, 4, 40])
def test_returns_top_k_with_few_extra_candidates_for_any_shard_count(
    monkeypatch, n_shelves
):
    monkeypatch.setattr(links, "_SCORES", 1000)
    weights = make_random_matrix(2, (200, 400), 0.006)
    affinity = make_random_matrix(3, (400, 400), 0.3)
    k = 5
    top_affinities = affinity * (affinity >= np.sort(affinity)[:, [-20]])
    sparse_weights = to_sparse(weights)
    lower_bounds = kth_score_lower_bounds(
        sparse_weights, sparse_weights, len(weights), to_sparse(top_affinities), k
    )
    shards = (
        to_sparse(affinity * (np.arange(400) % n_shelves == shard_id))
        for shard_id in range(n_shelves)
    )
    candidates = Links.joined(
        *(
            top_k_scores(sparse_weights, sparse_weights, lower_bounds, shard, k, 1e6)
            for shard in shards
        )
    )

    scores = weights @ affinity * (weights == 0)
    top_k = candidates.only(candidates.places(candidates.values) < k)
    np.testing.assert_allclose(
        to_dense(top_k, scores.shape), scores * (scores >= np.sort(scores)[:, [-k]])
    )
    assert len(candidates.cells) < 1.2 * len(top_k.cells)
