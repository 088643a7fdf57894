"""Property-based tests for the per-task ranking kernels, using small matrices with many ties."""

import numpy as np
import pandas as pd
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from starsift.kernels.ranking import (
    find_top_k_candidates,
    top_k_neighbours_in_tile,
    top_k_unrated_items,
)
from tests.helpers import assert_rows_equal, top_k_per_row

N_ITEMS = 6


def matrix_strategy(n_rows):
    return arrays(
        float,
        (n_rows, N_ITEMS),
        elements=st.sampled_from([0.0, 0.0, 1.0, 2.0, 2.5]),
        fill=st.nothing(),
    )


def to_sparse_rows(matrix):
    """Return the column indices and values of each row's non-zero entries."""
    columns = pa.array([np.flatnonzero(row) for row in matrix], pa.list_(pa.int64()))
    return columns, pa.array([row[row > 0] for row in matrix], pa.list_(pa.float64()))


def make_users_table(weights):
    indices, values = to_sparse_rows(weights)
    users = pa.record_batch(
        {
            "user_id": range(len(weights)),
            "vias": indices,
            "weights": values,
            "rated": indices,
        }
    )
    return users.filter(weights.any(axis=1))


def best_unrated(weights, affinity, k):
    scores = pd.DataFrame(weights @ affinity)
    return top_k_per_row(scores.where((scores > 0) & (weights == 0)), k)


@settings(deadline=None)
@given(matrix_strategy(4), matrix_strategy(N_ITEMS), st.integers(1, 7))
def test_top_k_unrated_items_match_dense_matrix_product(weights, affinity, k):
    items = pa.array(range(N_ITEMS))
    padded_affinity = np.vstack([affinity, np.zeros(N_ITEMS)])
    batches = top_k_unrated_items(
        make_users_table(weights), items, items, padded_affinity, k, 0.0, 1e6
    )
    actual = [tuple(row.values()) for batch in batches for row in batch.to_pylist()]
    assert_rows_equal(actual, best_unrated(weights, affinity, k))


@settings(deadline=None)
@given(
    matrix_strategy(4),
    matrix_strategy(N_ITEMS),
    st.integers(1, 3),
    st.integers(1, N_ITEMS - 1),
)
def test_candidates_include_true_top_k_for_settled_users(weights, affinity, k, depth):
    ranks = np.argsort(np.argsort(-affinity, axis=1), axis=1)
    items, top_affinities = to_sparse_rows(affinity * (ranks < depth))
    cutoffs = affinity[ranks == depth]
    links = pa.table(
        {
            "via": range(N_ITEMS),
            "items": items,
            "affinities": top_affinities,
            "cutoff": cutoffs,
        }
    )
    candidates = find_top_k_candidates(
        pa.Table.from_batches([make_users_table(weights)]), links, k, 1e-6
    ).to_pylist()

    pending_users = {row["user_id"] for row in candidates if not row["settled"]}
    scores = {
        (row["user_id"], row["item_id"]): row["score"]
        for row in candidates
        if row["settled"]
    }
    assert all(
        weights[cell] == 0 and score in (None, (weights @ affinity)[cell])
        for cell, score in scores.items()
    )
    assert all(
        user in pending_users or (user, item) in scores
        for user, _, item, _ in best_unrated(weights, affinity, k)
    )


@settings(deadline=None)
@given(
    matrix_strategy(7), arrays(bool, 7), st.integers(1, 3), st.sampled_from([0.0, 4.0])
)
def test_tile_neighbours_are_top_k_candidates_above_threshold(
    vectors, is_candidate, k, threshold
):
    features, weights = to_sparse_rows(vectors)
    thresholds = pa.array([threshold] * 5 + [None] * 2)
    tile = pa.table(
        {
            "id": range(7),
            "features": features,
            "weights": weights,
            "offered": is_candidate,
            "bar": thresholds,
        }
    )
    dot_products = pd.DataFrame(vectors @ vectors.T)
    expected = top_k_per_row(
        dot_products.where(
            (dot_products > threshold) & is_candidate & ~np.eye(7, dtype=bool)
        )[:5],
        k,
    )

    actual = [
        tuple(row.values())
        for row in top_k_neighbours_in_tile(tile[::-1], k, 1e6).to_pylist()
    ]
    assert_rows_equal(
        actual,
        [
            (query_id, neighbour_id, score)
            for query_id, _, neighbour_id, score in expected
        ],
    )
