"""Tests for similarities, scores, candidates and re-ranking against hand-computed values and dense matrix products."""

import numpy as np
import pytest

from starsift.operators import candidates, collaborative, distribute
from starsift.operators.candidates import best_unrated, approx_top_k_unrated
from starsift.operators.collaborative import (
    item_based_scores,
    add_top_contributors,
    user_based_scores,
    user_based_steps,
)
from starsift.operators.components import rating_components
from starsift.operators.ratings import item_catalog, pivot_matrix, rating_matrix
from starsift.operators.reranking import item_sentiment, recommend
from starsift.plans.recommenders import approx_user_candidates
from starsift.sources.scratch import materialize
from starsift.sources.tables import create_local_df
from tests.helpers import (
    assert_rows_equal,
    top_k_per_row,
    make_ratings_df,
    make_random_ratings,
    rows,
    normalize_rows,
)

SCORERS = {"user": user_based_scores, "item": item_based_scores}


def make_rating_matrix(spark, **ratings_by_user):
    records = [
        (user, entry[0], int(entry[1]), "")
        for user, entries in ratings_by_user.items()
        for entry in entries.split()
    ]
    reviews_df = create_local_df(
        spark, records, "user_id string, item_id string, rating int, sentiment string"
    )
    return materialize(rating_matrix(reviews_df))


@pytest.fixture(scope="module")
def train(spark):
    return make_rating_matrix(
        spark, ann="A5 A3 B3 C0", bob="A3 C4", cat="B4 C2 D4", dan="E5"
    )


@pytest.fixture(scope="module")
def held_out(spark):
    return make_rating_matrix(
        spark, ann="C4 D5 F2", bob="B2 D3", cat="A5", dan="D1", eve="A4"
    )


@pytest.fixture
def with_hubs(monkeypatch):
    """Reduce the tile size so that the user who rated nearly every item is treated as a hub."""
    monkeypatch.setattr(distribute, "PAIR_TILE", 4)


def compute_dense_scores(ratings, method):
    if method == "user":
        return normalize_rows(ratings) @ normalize_rows(ratings).T @ ratings
    return ratings @ normalize_rows(ratings.T) @ normalize_rows(ratings.T).T


def test_duplicate_ratings_are_averaged_and_zero_means_unrated(train):
    pivoted_df = pivot_matrix(train, "user_id", "item_id", "rating", ["A", "C"])
    assert rows(pivoted_df) == [
        ("ann", 4.0, 0.0),
        ("bob", 3.0, 4.0),
        ("cat", 0.0, 2.0),
        ("dan", 0.0, 0.0),
    ]


@pytest.mark.parametrize(
    ("method", "scores"),
    [
        ("user", [2.72, 1.6, 2.506667, 1.066667, 2.4]),
        ("item", [3.219938, 2.4, 2.871084, 1.788854, 2.993313]),
    ],
)
def test_scores_of_unrated_items(train, method, scores):
    user_item_pairs = [
        ("ann", "C"),
        ("ann", "D"),
        ("bob", "B"),
        ("bob", "D"),
        ("cat", "A"),
    ]
    assert_rows_equal(
        SCORERS[method](train).unrated(),
        [(*pair, score) for pair, score in zip(user_item_pairs, scores)],
    )


@pytest.mark.parametrize("method", SCORERS)
@pytest.mark.parametrize("catalogue", ["broadcast", "blocks"])
def test_candidates_match_dense_product(
    spark, with_hubs, monkeypatch, method, catalogue
):
    if catalogue == "blocks":
        monkeypatch.setattr(candidates, "MAX_BROADCAST_CELLS", 0)
        monkeypatch.setattr(candidates, "FIRST_DEPTH", 1)
        monkeypatch.setattr(candidates, "BLOCK_LINKS", 160)
    ratings = make_random_ratings(3)
    scores = SCORERS[method](make_ratings_df(spark, ratings))
    dense_scores = compute_dense_scores(ratings, method)
    assert rows(scores.hubs) == [("u0",)]
    assert_rows_equal(
        best_unrated(scores, 3),
        top_k_per_row(dense_scores.filter((dense_scores > 0) & (ratings == 0)), 3),
    )


@pytest.mark.parametrize(
    ("method", "n_cells"), [("user", 400), ("item", 400), ("item", 100_000)]
)
def test_large_catalogue_is_ranked_without_joining_affinities_to_users(
    spark, with_hubs, monkeypatch, method, n_cells
):
    monkeypatch.setattr(candidates, "MAX_BROADCAST_ENTRIES", 0)
    monkeypatch.setattr(candidates, "MAX_BROADCAST_CELLS", n_cells)
    monkeypatch.delattr(candidates, "_contenders")
    ratings = make_random_ratings(3)
    scores = SCORERS[method](make_ratings_df(spark, ratings))
    dense_scores = compute_dense_scores(ratings, method)
    assert_rows_equal(
        best_unrated(scores, 3),
        top_k_per_row(dense_scores.filter((dense_scores > 0) & (ratings == 0)), 3),
    )


@pytest.mark.parametrize("method", SCORERS)
def test_blockwise_affinity_matches_pairwise_join(spark, monkeypatch, method):
    ratings_df = make_ratings_df(spark, make_random_ratings(3))
    expected_df = SCORERS[method](ratings_df).affinity
    monkeypatch.setattr(collaborative, "BLOCK_PAIRS", 200)
    monkeypatch.delattr(collaborative, "pair_up")
    assert_rows_equal(SCORERS[method](ratings_df).affinity, expected_df)


def test_top_contributors_account_for_hub_users(spark, with_hubs):
    ratings = make_random_ratings(5)
    ratings_df = make_ratings_df(spark, ratings)
    normalized = normalize_rows(ratings)
    scores = user_based_scores(ratings_df)
    affinity = normalized.T @ ratings
    for user, _, item, score, top_item, share in add_top_contributors(
        best_unrated(scores, 2), ratings_df, scores
    ).collect():
        contributions = normalized.loc[user] * affinity[item]
        assert (contributions[top_item], share * score) == pytest.approx(
            (contributions.max(), contributions.max()), abs=1e-6
        )


def test_approx_candidates_match_exact_count_with_high_recall(spark):
    ratings_df = make_ratings_df(spark, make_random_ratings(6))
    exact = rows(best_unrated(user_based_scores(ratings_df), 5))
    approx = rows(approx_top_k_unrated(user_based_steps(ratings_df), 5, depth=20))
    assert [row[:2] for row in approx] == [row[:2] for row in exact]
    assert len({row[::2] for row in approx} & {row[::2] for row in exact}) >= 0.9 * len(
        exact
    )


def test_predicted_sentiment_reranks_candidates(spark, train):
    records = (
        [("C", "Cup", prediction) for prediction in (1, 0, 1)]
        + [("D", "Dish", 1)] * 3
        + [("D", "Dish XL", 0)]
    )
    reviews_df = create_local_df(
        spark, records, "item_id string, item_name string, prediction int"
    )
    catalog_df = item_catalog(
        reviews_df.selectExpr("*", "'ann' AS user_id", "'Positive' AS sentiment")
    )
    candidates_df = materialize(best_unrated(user_based_scores(train)))

    expected = [
        ("ann", 1, "D", "Dish", 1.6, 4, 3, 0.75),
        ("ann", 2, "C", "Cup", 2.72, 3, 2, 2 / 3),
    ]
    assert_rows_equal(
        recommend(candidates_df, item_sentiment(reviews_df), catalog_df, "ann"),
        expected,
    )
    assert_rows_equal(
        recommend(candidates_df, item_sentiment(reviews_df), catalog_df, "cat"),
        [("cat", 1, "A", None, 2.4, 0, 0, 0.0)],
    )
    assert recommend(
        candidates_df, item_sentiment(reviews_df), catalog_df, "dan"
    ).isEmpty()


def test_long_chain_forms_one_connected_component(spark):
    items = [f"p{i:03d}" for i in np.random.default_rng(0).permutation(64)]
    edges = [(f"u{i}", item) for i in range(63) for item in items[i : i + 2]]
    ratings_df = create_local_df(
        spark, [*edges, ("p001", "z")], "user_id string, item_id string"
    )
    assert_rows_equal(
        rating_components(ratings_df),
        [*((item, "p000", 64, 63, 126) for item in items), ("z", "z", 1, 1, 1)],
    )
