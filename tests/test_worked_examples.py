"""Tests that run jobs on ten synthetic reviews and compare with hand-calculated results.

Every training user's rating vector has L2 norm 5. Ann's cosine similarity is 0.48 with both Bob and Cat, and the
item similarities are 0.48 for A and B, 0.8 for A and C, and 0.6 for B and D. The live model gives "good" the
probability 3/4 and "bad" 1/4, so the positive rates of A, B, C and D are 3/4, 1/2, 1 and 0.
"""

import hashlib
import math
from datetime import date
from itertools import count, islice

from starsift.cli import JOBS
from tests import shop
from tests.helpers import assert_rows_equal


def get_split_ids(held_out):
    hashed_ids = (
        (n, int(hashlib.md5(f"31:{n}".encode()).hexdigest()[:8], 16) / 2**32)
        for n in count()
    )
    return list(
        islice(
            (n for n, hash_fraction in hashed_ids if (hash_fraction < 0.3) == held_out),
            10,
        )
    )


TRAIN = get_split_ids(False)
TEST = get_split_ids(True)
REVIEWS = [
    (TRAIN[0], "ann", "A", 3, "good", "Positive"),
    (TRAIN[1], "ann", "B", 4, "good", "Positive"),
    (TRAIN[2], "bob", "A", 4, "bad", "Negative"),
    (TRAIN[3], "bob", "C", 3, "good", "Positive"),
    (TRAIN[4], "cat", "B", 3, "bad", "Positive"),
    (TRAIN[5], "cat", "D", 4, "bad lid", "Negative"),
    (TEST[6], "ann", "C", 5, "good", "Positive"),
    (TEST[7], "ann", "A", 5, "good", "Positive"),
    (TEST[8], "dan", "A", 5, "good", "Positive"),
    (TEST[9], "bob", "E", 4, "good", "Positive"),
]
REQUESTS = [
    (1, "ann", shop.START_TIME),
    (2, "bob", shop.at(days=3, seconds=1)),
    (3, "zed", shop.START_TIME),
]

COMMON_IDF = math.log(11 / 4) + 1
RARE_IDF = math.log(11 / 2) + 1
BAD_LID_NORM = math.hypot(COMMON_IDF, RARE_IDF, RARE_IDF)
FIRST_WEEK = date(2024, 1, 1)
SECOND_WEEK = date(2024, 1, 8)


def write_shop_data(data_dir, reviews):
    """Write the input tables with one review per day; held-out reviews are loaded 100 days after the others."""

    def build_review(
        day, review_id, user, item, rating, text="good", sentiment="Positive"
    ):
        content = dict(
            user_id=user,
            item_id=item,
            item_name=item.lower(),
            rating=rating,
            title=None,
            text=text,
        )
        timestamps = dict(
            reviewed_at=shop.at(days=day),
            loaded_at=shop.at(days=100 * (review_id in TEST)),
        )
        return shop.make_review(review_id, sentiment=sentiment, **content, **timestamps)

    return shop.write(
        data_dir,
        reviews=[build_review(day, *fields) for day, fields in enumerate(reviews)],
        rec_requests=REQUESTS * 2,
        saved_models=[(1, "sunny", 1.0), (2, "live", 0.0)],
        model_terms=[(2, "good", 1.0, math.log(3)), (2, "bad", 1.0, -math.log(3))],
    )


def assign_train_ids(*reviews):
    return [(review_id, *fields) for review_id, fields in zip(TRAIN, reviews)]


def test_sentiment_reranking_promotes_sixth_candidate_over_negative_item(
    spark, tmp_path
):
    positive_reviews = [("bob", item, 5) for item in "ACDEFG"]
    data_dir = write_shop_data(
        tmp_path,
        assign_train_ids(("ann", "A", 5), ("bob", "B", 5, "bad"), *positive_reviews),
    )
    expected = [("A", 2, 0, 0, 0, 0), ("B", 1, 1, 1, 0, 0), ("G", 1, 1, 0, 1, 1)]
    assert_rows_equal(
        JOBS["recommendation_exposure"](spark, data_dir),
        expected + [(item, 1, 1, 1, 1, 0) for item in "CDEF"],
    )


def test_centred_item_neighbours_require_positive_similarity(spark, tmp_path):
    # After mean-centring, A is (1, 1), B is (1, 0) and C is (-2, -1).
    ratings = (
        ("ann", "A", 5),
        ("ann", "B", 5),
        ("ann", "C", 2),
        ("bob", "A", 5),
        ("bob", "C", 3),
    )
    neighbours_df = JOBS["centred_item_neighbours"](
        spark, write_shop_data(tmp_path, assign_train_ids(*ratings))
    )
    assert_rows_equal(
        neighbours_df,
        [("A", 1, "B", math.sqrt(0.5), 1), ("B", 1, "A", math.sqrt(0.5), 1)],
    )


def test_three_complaints_in_a_week_raise_an_alert(spark, tmp_path):
    data_dir = write_shop_data(
        tmp_path,
        assign_train_ids(
            *[("ann", "A", 1, "bad")] * 3,
            *[("bob", "B", 1, "bad")] * 2,
            ("cat", "A", 5),
        ),
    )
    expected = [("A", FIRST_WEEK, 4, 3, True), ("B", FIRST_WEEK, 2, 2, False)]
    assert_rows_equal(JOBS["stream_weekly_sentiment"](spark, data_dir), expected)


def test_similarities_can_be_filtered_by_user_or_min_raters(spark, tmp_path):
    data_dir = write_shop_data(tmp_path, REVIEWS)
    assert_rows_equal(
        JOBS["user_neighbours"](spark, data_dir, user="ann"),
        [("ann", 1, "bob", 0.48), ("ann", 2, "cat", 0.48)],
    )
    expected_pairs = [
        ("A", "A", 2, 1.0),
        ("A", "B", 1, 0.48),
        ("B", "A", 1, 0.48),
        ("B", "B", 2, 1.0),
    ]
    assert_rows_equal(
        JOBS["item_similarity"](spark, data_dir, min_raters=2), expected_pairs
    )
