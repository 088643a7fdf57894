"""Tests for repairing rejected CSV records. All malformed records here are synthetic."""

from pyspark.sql import functions as F
from starsift.sources.repairs import parse_rating
from starsift.sources.tables import create_local_df
from tests.helpers import rows


def test_parse_rating_accepts_only_whole_stars_from_one_to_five(spark):
    valid_ratings = {
        "Five": 5,
        " 4 stars": 4,
        "1 star": 1,
        "3,00": 3,
        "2 / 5": 2,
        "two out of five stars": 2,
    }
    expected = {
        **valid_ratings,
        **dict.fromkeys(
            ["4,5", "3.5", "0", "10", "-1", "4/10", "fourteen", "5\n", "", None]
        ),
    }
    ratings_df = create_local_df(
        spark, [(rating,) for rating in expected], "rating string"
    )
    assert (
        dict(ratings_df.select("rating", parse_rating(F.col("rating"))).collect())
        == expected
    )
