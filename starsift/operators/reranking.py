"""Re-ranking of collaborative filtering candidates into each user's top five recommendations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.numeric import safe_divide
from starsift.operators.candidates import NUM_CANDIDATES
from starsift.operators.distribute import top_k
from starsift.operators.ratings import attach_item_names, exclude_rated
from starsift.sources.scratch import materialize

NUM_RECOMMENDATIONS = 5
RECOMMENDATION_COLUMNS = (
    "user_id",
    "rank",
    "item_id",
    "item_name",
    "score",
    "n_reviews",
    "n_positive",
    "positive_rate",
)


def with_positive_rate(counts: DataFrame) -> DataFrame:
    """Add `positive_rate` as `n_positive / n_reviews` (0 without reviews), with no smoothing or minimum count."""
    return counts.withColumn("positive_rate", safe_divide("n_positive", "n_reviews"))


def item_sentiment(scored: DataFrame) -> DataFrame:
    """Aggregate each review's `prediction` into (item_id, n_reviews, n_positive, positive_rate)."""
    counts = scored.groupBy("item_id").agg(
        F.count("*").alias("n_reviews"), F.sum("prediction").alias("n_positive")
    )
    return with_positive_rate(counts)


def filter_scores_by_users(scores: DataFrame, users: DataFrame | str) -> DataFrame:
    """Filter scores to a single user or a DataFrame of users, matching `user_id` exactly."""
    if isinstance(users, str):
        return scores.filter(F.col("user_id") == users)
    return scores.join(users.select("user_id").distinct(), "user_id", "left_semi")


def candidate_reviews(candidates: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the reviews of candidate items, without duplicating them when users share a candidate."""
    return reviews.join(
        materialize(candidates.select("item_id").distinct()), "item_id", "left_semi"
    )


def rerank_by_sentiment(
    candidates: DataFrame, sentiment: DataFrame, n: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return each user's top `n` candidates by positive rate.

    The original `rank` is kept as `candidate_rank` and breaks ties.
    """
    with_sentiment = (
        candidates.withColumnRenamed("rank", "candidate_rank")
        .join(
            sentiment.select("item_id", "n_reviews", "n_positive", "positive_rate"),
            "item_id",
            "left",
        )
        .fillna(0, ["n_reviews", "n_positive", "positive_rate"])
    )
    return top_k(
        with_sentiment, ["user_id"], [F.desc("positive_rate"), "candidate_rank"], n
    )


def recommend(
    candidates: DataFrame,
    sentiment: DataFrame,
    catalog: DataFrame,
    users: DataFrame | str | None = None,
    n: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Re-rank candidates by `item_sentiment` and return the top `n` per user, with item names.

    `users` defaults to all users. For a single user id, the few candidate item ids are collected into a filter
    that can be pushed down to the sentiment and catalogue scans.
    """
    if users is not None:
        candidates = filter_scores_by_users(candidates, users)
    if isinstance(users, str):
        is_candidate = F.col("item_id").isin(
            [row.item_id for row in candidates.select("item_id").collect()]
        )
        sentiment = sentiment.filter(is_candidate)
        catalog = catalog.filter(is_candidate)
    return attach_item_names(
        rerank_by_sentiment(candidates, sentiment, n), catalog
    ).select(*RECOMMENDATION_COLUMNS)


def backfill_recommendations(
    ranked: DataFrame,
    users: DataFrame,
    fallback_items: Sequence,
    n: int,
    exclusions: DataFrame | None = None,
) -> DataFrame:
    """Pad the ranked lists of distinct `users` to `n` rows from a short list of `fallback_items`, in order.

    Items already in a user's list or `exclusions` are skipped. Added rows have `is_spare` set to true and
    nulls in the remaining columns. Lists that are already full are returned without re-ranking.
    """
    users_to_pad = materialize(
        users.select("user_id").join(
            ranked.filter(F.col("rank") == n), "user_id", "left_anti"
        )
    )
    flagged = ranked.withColumn("is_spare", F.lit(False))
    partial_lists = materialize(flagged.join(users_to_pad, "user_id", "left_semi"))
    items = F.lit(list(fallback_items)).cast(f"array<{dict(ranked.dtypes)['item_id']}>")
    fallbacks = exclude_rated(
        users_to_pad.select("user_id", F.posexplode(items).alias("rank", "item_id")),
        partial_lists,
    )
    fallbacks = (
        fallbacks if exclusions is None else exclude_rated(fallbacks, exclusions)
    )
    merged = partial_lists.unionByName(
        fallbacks.withColumn("is_spare", F.lit(True)), allowMissingColumns=True
    )
    unchanged = flagged.filter(F.col("rank") <= n).join(
        users_to_pad, "user_id", "left_anti"
    )
    return unchanged.unionByName(
        top_k(merged, ["user_id"], ["is_spare", "rank"], n)
    ).select(*flagged.columns)


def pad_candidates(
    candidates: DataFrame, ratings: DataFrame, k: int = NUM_CANDIDATES
) -> DataFrame:
    """Pad every user in `ratings` to `k` candidates, matching the result of a dense score matrix.

    Zero-score items, including already rated ones, are appended in item id order.
    """
    fallback_items = [
        row.item_id
        for row in ratings.select("item_id").distinct().orderBy("item_id").take(k)
    ]
    padded = backfill_recommendations(
        candidates, ratings.select("user_id").distinct(), fallback_items, k
    )
    return padded.fillna({"score": 0.0}).drop("is_spare")
