"""Build recommenders that generate each user's candidate items from neighbourhood or latent factor models."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.models.factors import fit_implicit_als, fit_explicit_als
from starsift.operators.candidates import (
    NUM_CANDIDATES,
    best_unrated,
    approx_top_k_unrated,
)
from starsift.operators.collaborative import (
    Scores,
    item_based_scores,
    item_based_steps,
    user_based_scores,
    user_based_steps,
)
from starsift.operators.ratings import (
    CELL,
    attach_item_names,
    display_names,
    item_catalog,
)
from starsift.operators.reranking import (
    NUM_RECOMMENDATIONS,
    pad_candidates,
    rerank_by_sentiment,
)
from starsift.plans.inputs import Inputs
from starsift.plans.scoring import predicted_sentiment
from starsift.session import run_concurrently
from starsift.sources.scratch import materialize
from starsift.sources.workspace import Workspace

__all__ = [
    "build_user_recommender",
    "build_item_recommender",
    "padded_user_candidates",
    "approx_user_candidates",
    "approx_item_candidates",
    "requested_user_scores",
    "factorize_ratings",
    "factor_recommendations",
]

SCORERS = {"user": user_based_scores, "item": item_based_scores}


def candidates(
    inputs: Inputs,
    users: DataFrame | None = None,
    method: str = "user",
    k: int = NUM_CANDIDATES,
) -> DataFrame:
    """Return the top `k` unrated items for each of `users` (default: all), based on the full training matrix."""
    scores = SCORERS[method](inputs.train_cells)
    return best_unrated(scores if users is None else scores.for_users(users), k)


def recommend_top_n(
    inputs: Inputs, users: DataFrame | None = None, n: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Re-rank the user-based `candidates` by the production model's sentiment and return the top `n` per user."""
    candidate_items, sentiment = run_concurrently(
        inputs.spark,
        lambda: candidates(inputs, users),
        lambda: predicted_sentiment(inputs),
    )
    return rerank_by_sentiment(candidate_items, sentiment, n)


def _with_item_names(recommendations: DataFrame, catalog: DataFrame) -> DataFrame:
    return attach_item_names(recommendations, catalog).select(
        "user_id", "rank", "item_id", "item_name", "score"
    )


def build_user_recommender(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `candidates` (each user's top 20 unrated items by user-based collaborative filtering) and `catalog`."""
    inputs = Inputs(spark, data_dir)
    out = Workspace(spark, output_dir)
    saved_candidates, catalog = run_concurrently(
        spark,
        lambda: out.table("candidates", bucket_by="user_id").replace(
            candidates(inputs)
        ),
        lambda: out.save("catalog", item_catalog(inputs.reviews)),
    )
    return _with_item_names(saved_candidates, catalog)


def build_item_recommender(
    spark: SparkSession, data_dir: str, k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return each user's top `k` unrated items by item-based collaborative filtering, with item names."""
    inputs = Inputs(spark, data_dir)
    return _with_item_names(
        candidates(inputs, method="item", k=k), display_names(inputs.reviews)
    )


def padded_user_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a fixed-length candidate list per training user, equivalent to sorting a row of a dense score matrix.

    User-based candidates come first, padded with zero-score items (including already rated ones) in ID order.
    """
    inputs = Inputs(spark, data_dir)
    return pad_candidates(materialize(candidates(inputs)), inputs.train_cells)


def approx_user_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each user's top 20 user-based candidates at a per-rating cost independent of catalog size."""
    return approx_top_k_unrated(user_based_steps(Inputs(spark, data_dir).train_cells))


def approx_item_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each user's top 20 item-based candidates using only each item's nearest neighbours."""
    return approx_top_k_unrated(item_based_steps(Inputs(spark, data_dir).train_cells))


def requested_user_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare user-based and item-based scores for the items in either method's top 20 for each requested user.

    A method's rank is null when the item is outside that method's top 20.
    """
    inputs = Inputs(spark, data_dir)
    cells, users = run_concurrently(
        spark, lambda: inputs.train_cells, lambda: materialize(inputs.requesters)
    )

    def rank_items(method: str) -> tuple[Scores, DataFrame]:
        scores = SCORERS[method](cells).for_users(users)
        return scores, best_unrated(scores).select(
            *CELL, F.col("rank").alias(f"{method}_rank")
        )

    (user_cf, user_ranks), (item_cf, item_ranks) = run_concurrently(
        spark, *(partial(rank_items, method) for method in SCORERS)
    )
    ranks = materialize(user_ranks.join(item_ranks, CELL, "full"))
    user_scores, item_scores = run_concurrently(
        spark, partial(user_cf.at, ranks), partial(item_cf.at, ranks)
    )
    return (
        user_scores.toDF(*CELL, "user_score")
        .join(item_scores.toDF(*CELL, "item_score"), CELL)
        .join(ranks, CELL)
    )


def factorize_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save an explicit ALS model on the training ratings, then predict held-out ratings with the saved model."""
    train, test = Inputs(spark, data_dir).train_and_test_cells()
    return (
        fit_explicit_als(train)
        .save(Workspace(spark, output_dir))
        .predict(test.select(*CELL, "rating"))
    )


def factor_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Generate 20 candidates per user with implicit ALS and re-rank them by sentiment.

    The factors are saved, and each user's top five items are written to `recommendations`.
    """
    inputs = Inputs(spark, data_dir, model_dir)
    out = Workspace(spark, output_dir)
    candidate_items, sentiment = run_concurrently(
        spark,
        lambda: fit_implicit_als(inputs.train_cells)
        .save(out)
        .best_unrated(inputs.train_cells),
        lambda: predicted_sentiment(inputs),
    )
    columns = ("user_id", "rank", "item_id", "candidate_rank", "score", "positive_rate")
    ranked = out.save(
        "reranked_candidates",
        rerank_by_sentiment(candidate_items, sentiment, NUM_CANDIDATES).select(
            *columns
        ),
    )
    out.save("recommendations", ranked.filter(F.col("rank") <= NUM_RECOMMENDATIONS))
    return ranked
