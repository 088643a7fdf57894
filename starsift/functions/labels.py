"""Column expressions for interpreting sentiments, star ratings and predicted probabilities."""

from pyspark.sql import Column

# The two standard sentiment values, the star rating range, and the minimum rating that counts as positive.
POSITIVE, NEGATIVE = "Positive", "Negative"
MIN_STARS, MAX_STARS = 1, 5
MIN_POSITIVE_RATING = 4


def encode_label(sentiment: Column, positive_value: str = POSITIVE) -> Column:
    """Return 1 where the sentiment is exactly `positive_value`, and 0 otherwise."""
    return sentiment.eqNullSafe(positive_value).cast("int")


def is_rated(rating: Column, min_rating: float = MIN_STARS) -> Column:
    """Return whether a review has a star rating; null, zero and negative values count as unrated."""
    return rating.isNotNull() & (rating >= min_rating)


def predicted_label(probability: Column) -> Column:
    """Return 1 where the probability of class 1 exceeds 0.5, and 0 otherwise."""
    return (probability > 0.5).cast("int")
