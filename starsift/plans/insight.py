"""Recommendation explanations and per-item exposure metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.numeric import rank_key
from starsift.operators.candidates import NUM_CANDIDATES, best_unrated
from starsift.operators.collaborative import add_top_contributors, user_based_scores
from starsift.operators.ratings import item_popularity
from starsift.operators.reranking import (
    NUM_RECOMMENDATIONS,
    candidate_reviews,
    rerank_by_sentiment,
)
from starsift.plans.inputs import Inputs
from starsift.plans.recommenders import candidates, recommend_top_n
from starsift.plans.scoring import predicted_sentiment
from starsift.session import run_concurrently
from starsift.sources.scratch import materialize

__all__ = [
    "explain_recommendations",
    "candidate_review_evidence",
    "recommendation_exposure",
]


def explain_recommendations(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Explain each recommendation with the item the user rated that contributes most to its score."""
    inputs = Inputs(spark, data_dir, model_dir)
    scores, sentiment = run_concurrently(
        spark,
        lambda: user_based_scores(inputs.train_cells),
        lambda: predicted_sentiment(inputs),
    )
    recommendations = rerank_by_sentiment(best_unrated(scores), sentiment).select(
        "user_id", "rank", "item_id", "score"
    )
    return add_top_contributors(
        materialize(recommendations), inputs.train_cells, scores
    )


def candidate_review_evidence(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Select the highest-confidence review in each predicted class for each candidate item."""
    inputs = Inputs(spark, data_dir, model_dir)
    scored = inputs.classify(candidate_reviews(candidates(inputs), inputs.labelled))
    uncertainty = rank_key("probability") * (1 - 2 * F.col("prediction"))
    most_confident = scored.groupBy("item_id", "prediction").agg(
        F.count("*").alias("n_reviews"),
        F.min(F.struct(uncertainty, "review_id", "probability")).alias("surest"),
    )
    evidence = materialize(
        most_confident.select(
            "item_id",
            "prediction",
            "n_reviews",
            "surest.review_id",
            "surest.probability",
        )
    )
    texts = inputs.reviews.select("review_id", "title", "text")
    return evidence.join(texts, "review_id").select(*evidence.columns, "title", "text")


def recommendation_exposure(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Count how often each rated item is a candidate, in the top five by score, and in the final recommendations.

    `n_promoted` counts the times an item is recommended only because of re-ranking.
    """
    inputs = Inputs(spark, data_dir, model_dir)
    is_top_by_score = F.col("candidate_rank") <= NUM_RECOMMENDATIONS
    is_recommended = F.col("rank") <= NUM_RECOMMENDATIONS
    exposure = (
        recommend_top_n(inputs, n=NUM_CANDIDATES)
        .groupBy("item_id")
        .agg(
            F.count("*").alias("n_candidate"),
            F.count_if(is_top_by_score).alias("n_top_by_score"),
            F.count_if(is_recommended).alias("n_recommended"),
            F.count_if(is_recommended & ~is_top_by_score).alias("n_promoted"),
        )
    )
    return (
        item_popularity(inputs.train_cells).join(exposure, "item_id", "left").fillna(0)
    )
