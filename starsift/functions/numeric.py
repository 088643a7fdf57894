"""Numeric column expressions: ratios, and sort keys that are robust to floating-point error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores are ranked at six decimal places: smaller differences come from the summation order across tasks.
RANK_SCALE = 1e6


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or 0 where the denominator is 0 or either value is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def rank_key(score: Column | str, scale: float = RANK_SCALE) -> Column:
    """Quantize a score to an integer sort key with a resolution of `1 / scale`."""
    return F.floor((F.col(score) if isinstance(score, str) else score) * scale + 0.5)


def sigmoid(margin: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + F.exp(-margin))


def array_sum(values: Column) -> Column:
    """Sum an array of doubles in array order, so that equal arrays give identical sums."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
