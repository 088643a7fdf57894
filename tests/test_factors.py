"""Tests for matrix factorization models of ratings."""

import numpy as np
import pandas as pd
import pytest

from starsift.models import factors
from starsift.models.factors import (
    NUM_FACTORS,
    FactorModel,
    fit_implicit_als,
    fit_explicit_als,
)
from starsift.plans.recommenders import factor_recommendations, factorize_ratings
from starsift.sources.tables import create_local_df
from tests.helpers import (
    assert_rows_equal,
    top_k_per_row,
    make_ratings_df,
    make_random_ratings,
)


@pytest.mark.parametrize("block", [16, 1000])
def test_top_unrated_items_are_exact_for_any_block_size(spark, monkeypatch, block):
    monkeypatch.setattr(factors, "ITEM_BLOCK", block)
    ratings = make_random_ratings(0)
    rng = np.random.default_rng(0)
    user_factors, item_factors = (
        pd.DataFrame(
            rng.normal(size=(len(ids), NUM_FACTORS)) * rng.random((len(ids), 1)) ** 3,
            ids,
        )
        for ids in ratings.axes
    )
    factor_dfs = [
        create_local_df(
            spark,
            list(zip(pdf.index, pdf.to_numpy().tolist())),
            f"{key} string, factors array<double>",
        )
        for key, pdf in (("user_id", user_factors), ("item_id", item_factors))
    ]
    actual_df = FactorModel(0.0, *factor_dfs).best_unrated(
        make_ratings_df(spark, ratings), 4
    )
    expected = top_k_per_row(
        (1e9 * user_factors @ item_factors.T).where(ratings == 0), 4
    )
    assert_rows_equal(actual_df, [(*keys, score / 1e9) for *keys, score in expected])


def test_explicit_als_with_popular_item_is_independent_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(factors, "SWEEPS", 2)
    ratings_df = make_ratings_df(spark, make_random_ratings(1, n_users=400))
    single_partition_df, multi_partition_df = (
        fit_explicit_als(ratings_df.repartition(n)).predict(ratings_df) for n in (1, 7)
    )
    assert_rows_equal(multi_partition_df, single_partition_df)
    assert single_partition_df.where("cold").isEmpty()


def test_popular_item_factors_match_exact_least_squares_solution(spark, monkeypatch):
    monkeypatch.setattr(factors, "SWEEPS", 2)
    ratings = make_random_ratings(1, n_users=400)
    model = fit_implicit_als(make_ratings_df(spark, ratings).repartition(7))
    user_factors = pd.DataFrame(dict(model.users.drop("offset").collect()))[
        ratings.index
    ].to_numpy()
    item_ratings = ratings.p0.values
    ridge = (
        factors.IMPLICIT_REG_PARAM
        * np.count_nonzero(item_ratings)
        * np.eye(NUM_FACTORS)
    )
    expected = np.linalg.solve(
        user_factors * (1 + item_ratings) @ user_factors.T + ridge,
        user_factors @ ((1 + item_ratings) * (item_ratings > 0)),
    )
    assert model.items.where("item_id = 'p0'").first().factors == pytest.approx(
        expected, abs=1e-6
    )
