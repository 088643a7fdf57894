"""Tests for review profiling and model evaluation metrics."""

import math
from collections import Counter

import numpy as np
import pytest

from starsift.operators import metrics, profiling
from starsift.operators.terms import Analyzer
from starsift.plans.profile import approx_frequent_terms, approx_review_profile
from starsift.sources.tables import create_local_df
from tests import shop
from tests.helpers import assert_rows_equal, rows, run_sql, extract_ngrams


def make_lengths_df(spark, values):
    return create_local_df(spark, [(value,) for value in values], "n int")


@pytest.fixture
def scored(spark):
    return create_local_df(
        spark,
        [(0, 0)] * 2 + [(0, 1)] + [(1, 0)] * 2 + [(1, 1)] * 5,
        "label int, prediction int",
    )


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([1, 2, 2, 3, 12], (4.0, 2.100892)),
        ([1, 1, 1], (1.0, 0.0)),
        ([1, 2], (1.5, None)),
    ],
)
def test_skewness_is_corrected_for_sample_size(spark, values, expected):
    assert_rows_equal(
        profiling.length_stats(make_lengths_df(spark, values), "n"), [expected]
    )


@pytest.mark.parametrize("values", [[1, 2, 2, 3, 12], [3, 3], [0, 1, 2, 3, 4]])
def test_histograms_match_numpy(spark, values):
    counts, edges = (array.tolist() for array in np.histogram(values, 4))
    assert_rows_equal(
        profiling.histogram(make_lengths_df(spark, values), "n", 4),
        list(zip(range(4), edges, edges[1:], counts)),
    )


def test_value_shares_count_nulls_only_in_denominator(spark):
    shares_df = profiling.value_shares(make_lengths_df(spark, [5, 5, -1, None]), "n")
    assert_rows_equal(shares_df, [("n", "5", 2, 50.0), ("n", "-1", 1, 25.0)])


def test_frequent_terms_stay_within_error_bound(spark):
    rng = np.random.default_rng(0)
    texts = [" ".join(f"w{rank}" for rank in rng.zipf(1.3, 12)) for _ in range(600)]
    docs_df = create_local_df(
        spark, [(1, text) for text in texts] + [(0, "")], "label int, clean_text string"
    ).repartition(6)
    exact_counts = Counter(term for text in texts for term in extract_ngrams(text))
    actual = rows(profiling.frequent_terms(docs_df, Analyzer(()), k=30, error=0.002))

    max_error = 0.002 * exact_counts.total()
    assert [row[:2] for row in actual] == [(1, rank) for rank in range(1, 31)]
    assert all(
        0 <= exact_counts[term] - count <= max_error and total == exact_counts.total()
        for _, _, term, count, total in actual
    )
    top_terms = {row[2] for row in actual}
    assert (
        max(exact_counts[term] for term in exact_counts.keys() - top_terms)
        <= min(exact_counts[term] for term in top_terms) + max_error
    )


def test_frequent_terms_are_exact_on_small_dataset(spark, odd_dir):
    expected = []
    for label, texts in (
        run_sql(odd_dir, "clean_reviews").df().groupby("label").clean_text
    ):
        exact_counts = Counter(
            term for text in texts for term in extract_ngrams(text, shop.STOP_WORDS)
        )
        top_terms = sorted(
            exact_counts.items(), key=lambda entry: (-entry[1], entry[0])
        )[:100]
        expected += [
            (label, rank, *entry, exact_counts.total())
            for rank, entry in enumerate(top_terms, 1)
        ]
    assert_rows_equal(approx_frequent_terms(spark, odd_dir), expected)


def test_approx_item_profiles_are_close_to_exact(spark, odd_dir):
    reviews_by_item = (
        run_sql(odd_dir, "cleaned_texts")
        .filter("sentiment IS NOT NULL")
        .df()
        .groupby("item_id")
    )
    profiles = approx_review_profile(spark, odd_dir).collect()
    assert len(profiles) == reviews_by_item.ngroups
    for item, n_reviews, n_users, *quantiles in profiles:
        item_reviews = reviews_by_item.get_group(item)
        assert n_reviews == len(item_reviews)
        assert abs(n_users - item_reviews.user_id.nunique()) <= 1
        assert (
            quantiles
            == np.quantile(
                item_reviews.n_words, [0.5, 0.95], method="inverted_cdf"
            ).tolist()
        )


def test_classification_report(scored):
    assert_rows_equal(
        metrics.classification_report(scored),
        [
            ("0", 0.5, 0.666667, 0.571429, 3),
            ("1", 0.833333, 0.714286, 0.769231, 7),
            ("accuracy", 0.7, 0.7, 0.7, 10),
            ("macro", 0.666667, 0.690476, 0.670330, 10),
            ("weighted", 0.733333, 0.7, 0.709890, 10),
        ],
    )
    assert_rows_equal(
        metrics.binary_metrics(scored, positive=0), [(0.7, 0.5, 0.666667, 0.571429)]
    )


def test_metrics_are_zero_for_missing_class(scored):
    negatives_df = scored.filter("label = 0 AND prediction = 0")
    assert rows(metrics.confusion_matrix(negatives_df)) == [
        (0, 0, 2),
        (0, 1, 0),
        (1, 0, 0),
        (1, 1, 0),
    ]
    assert rows(metrics.binary_metrics(negatives_df)) == [(1.0, 0.0, 0.0, 0.0)]


def test_classifiers_rank_by_minority_recall_not_accuracy(scored):
    predictions_by_model = {
        "fair": scored,
        "gloomy": scored.selectExpr("label", "0 AS prediction"),
    }
    ranking_df = metrics.compare_classifiers(predictions_by_model)
    assert rows(ranking_df, "rank", "model", "accuracy") == [
        (1, "gloomy", 0.3),
        (2, "fair", 0.7),
    ]


def test_probability_equal_to_threshold_is_predicted_negative(spark):
    records = [(1, 0.07), (1, 0.29), (0, 0.0), (0, 1.0)]
    sweep_df = metrics.threshold_sweep(
        create_local_df(spark, records, "label int, probability double")
    )
    expected = [
        (percent, sum(p > percent / 100 for _, p in records))
        for percent in range(1, 100)
    ]
    assert rows(sweep_df, "threshold_percent", "n_called_positive") == expected


def test_ranking_metrics_count_users_without_recommendations_as_misses(spark):
    recs_df = create_local_df(
        spark,
        [("ann", "A", 1), ("ann", "B", 2)],
        "user_id string, item_id string, rank int",
    )
    relevant_df = create_local_df(
        spark, [("ann", "B"), ("bob", "A")], "user_id string, item_id string"
    )
    assert_rows_equal(
        metrics.ranking_metrics(recs_df, relevant_df, 5),
        [(2, 0.5, 0.1, 0.5, 0.5 / math.log2(3))],
    )


def test_rmse_ignores_ratings_without_predictions(spark):
    ratings_df = create_local_df(
        spark,
        [("ann", "A", 5.0), ("ann", "B", 1.0)],
        "user_id string, item_id string, rating double",
    )
    predictions_df = ratings_df.filter("item_id = 'A'").selectExpr(
        "user_id", "item_id", "3d AS prediction"
    )
    assert rows(metrics.rmse(predictions_df, ratings_df)) == [(1, 2.0)]
