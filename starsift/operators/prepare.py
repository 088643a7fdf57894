"""Row filters and column projections that prepare reviews for a job."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.labels import encode_label


def drop_unlabelled(reviews: DataFrame) -> DataFrame:
    """Drop reviews with a null `sentiment`; any other value is kept."""
    return reviews.filter("sentiment IS NOT NULL")


def drop_anonymous(reviews: DataFrame) -> DataFrame:
    """Drop reviews with a null `user_id`; an empty string counts as a valid user."""
    return reviews.filter("user_id IS NOT NULL")


def filter_by_sentiment(reviews: DataFrame, *values: str) -> DataFrame:
    """Keep reviews whose sentiment exactly matches one of `values`."""
    return reviews.filter(F.col("sentiment").isin(*values))


def with_label(reviews: DataFrame) -> DataFrame:
    """Add a `label` column that encodes the sentiment as 0 or 1."""
    return reviews.withColumn("label", encode_label(F.col("sentiment")))


def map_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in `mapping`."""
    return df.select(*mapping).toDF(*mapping.values())
