"""Operators for the sparse user-item rating matrix (one row per entry) and the product catalogue."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.labels import is_rated
from starsift.operators.distribute import global_top_k, top_k, with_group_aggregates
from starsift.operators.prepare import drop_anonymous, drop_unlabelled

CELL = ["user_id", "item_id"]


def filter_valid_ratings(reviews: DataFrame) -> DataFrame:
    """Keep reviews that have a sentiment, a user and a valid rating."""
    return drop_anonymous(drop_unlabelled(reviews)).filter(is_rated(F.col("rating")))


def rating_matrix(reviews: DataFrame, *by: str) -> DataFrame:
    """Average the valid ratings per user and item, returning (*by, user_id, item_id, rating, n_reviews)."""
    grouped = filter_valid_ratings(reviews).groupBy(*by, *CELL)
    return grouped.agg(F.avg("rating").alias("rating"), F.count("*").alias("n_reviews"))


def with_normalized_ratings(ratings: DataFrame, key: str) -> DataFrame:
    """Add `unit`, the rating L2-normalized per `key` (user or item)."""
    with_norms = with_group_aggregates(
        ratings, key, length=F.expr("sqrt(sum(rating * rating))")
    )
    return with_norms.withColumn("unit", F.try_divide("rating", "length")).drop(
        "length"
    )


def item_popularity(ratings: DataFrame) -> DataFrame:
    """Count the users who rated each item as (item_id, n_raters)."""
    return ratings.groupBy("item_id").agg(F.count("*").alias("n_raters"))


def most_rated_items(ratings: DataFrame, k: int) -> DataFrame:
    """Return (item_id, n_raters, rank) for the `k` items with the most raters, breaking ties by id."""
    return global_top_k(item_popularity(ratings), [F.desc("n_raters"), "item_id"], k)


def pivot_matrix(
    entries: DataFrame,
    row: str,
    column: str,
    value: str,
    pivot_values: Sequence,
    fill_value: float | None = 0.0,
) -> DataFrame:
    """Pivot to one row per `row` key and one column per pivot value, filling empty cells with `fill_value`."""
    pivoted = entries.groupBy(row).pivot(column, list(pivot_values)).agg(F.avg(value))
    return pivoted if fill_value is None else pivoted.fillna(fill_value)


def exclude_rated(scores: DataFrame, ratings: DataFrame) -> DataFrame:
    """Drop rows where the user has already rated the item."""
    return scores.join(ratings.select(*CELL), CELL, "left_anti")


def keep_rated(scores: DataFrame, ratings: DataFrame) -> DataFrame:
    """Keep rows where the user has rated the item."""
    return scores.join(ratings.select(*CELL), CELL, "left_semi")


def drop_cold_start_rows(test: DataFrame, train: DataFrame, key: str) -> DataFrame:
    """Drop test rows whose `key` (user or item) does not occur in `train`."""
    return test.join(train.select(key).distinct(), key, "left_semi")


def _filter_named_reviews(reviews: DataFrame) -> DataFrame:
    return drop_anonymous(drop_unlabelled(reviews)).filter("item_name IS NOT NULL")


def item_catalog(reviews: DataFrame) -> DataFrame:
    """List each item's names from labelled, non-anonymous reviews; `is_display` marks the name that sorts first."""
    names = (
        _filter_named_reviews(reviews)
        .groupBy("item_id", "item_name")
        .agg(F.count("*").alias("n_reviews"))
    )
    totals = with_group_aggregates(
        names, "item_id", n_names=F.count("n_reviews"), display_name=F.min("item_name")
    )
    return totals.selectExpr(
        "item_id",
        "item_name",
        "n_reviews",
        "int(n_names) AS n_names",
        "item_name = display_name AS is_display",
    )


def display_names(reviews: DataFrame) -> DataFrame:
    """Return only the display-name rows of `item_catalog`, without computing its counts."""
    names = _filter_named_reviews(reviews).select("item_id", "item_name").distinct()
    return top_k(names, ["item_id"], ["item_name"], 1).selectExpr(
        "item_id", "item_name", "true AS is_display"
    )


def attach_item_names(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add each item's display name, or null if it has none. Items with several names do not duplicate rows."""
    return df.join(
        catalog.filter("is_display").select("item_id", "item_name"), "item_id", "left"
    )
