"""End-to-end tests for training jobs: exact optima on edge-case data and held-out metrics on the sample tables."""

import numpy as np
import pytest

from starsift.models import features
from starsift.models.store import load_model
from starsift.operators import terms
from starsift.plans import training
from starsift.plans.complaints import complaint_topics
from starsift.plans.scoring import predict_sentiment
from starsift.sources.workspace import Workspace
from tests import shop
from tests.helpers import assert_rows_equal, fit_newton_logistic, rows


def fit_reference_model(vectors, train, balance_classes, penalty=1.0):
    labels = train.label.to_numpy()
    weights = (
        len(labels) / 2 / np.bincount(labels)[labels]
        if balance_classes
        else np.ones(len(labels))
    )
    return fit_newton_logistic(
        vectors.loc[train.index].to_numpy(), labels, weights, penalty
    )


def compute_auc(predictions):
    positives, negatives = (
        predictions.probability[predictions.label == label].to_numpy()
        for label in (1, 0)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def test_training_on_single_class_returns_no_rows(spark, tmp_path):
    data_dir = shop.write(
        tmp_path, reviews=[shop.make_review(review_id) for review_id in range(20)]
    )
    assert training.train_logistic_oversampled(spark, data_dir).collect() == []


def test_all_models_fit_with_single_empty_negative_review(spark, tmp_path):
    reviews = [shop.make_review(review_id, title=None) for review_id in range(1, 20)]
    data_dir = shop.write(
        tmp_path,
        reviews=[*reviews, shop.make_review(20, title=None, sentiment="Negative")],
    )
    ranking_df = training.select_sentiment_model(spark, data_dir)
    assert ranking_df.count() == 6
    assert ranking_df.where("tp < n_test").isEmpty()


def test_forest_grid_search_ranks_candidates_and_saves_best_model(
    spark, odd_dir, tmp_path
):
    ranking = (
        training.forest_grid_search(spark, odd_dir, str(tmp_path))
        .toPandas()
        .sort_values("rank")
    )
    assert ranking["rank"].tolist() == list(range(1, 217))
    assert ranking.mean_recall.round(12).is_monotonic_decreasing
    assert (
        load_model(Workspace(spark, tmp_path)).classifier.size.n_trees
        == ranking.n_trees.iloc[0]
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_topic_model_separates_two_complaint_types(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(terms, "MAX_BROADCAST_BYTES", broadcast_bytes)
    text_by_item = {
        "kettle": "leaks drips puddle wet",
        "radio": "static hiss crackle noise",
    }
    complaints = [
        dict(item_id=item, title=None, text=text, sentiment="Negative")
        for item, text in text_by_item.items()
    ]
    empty_review = dict(item_id="mute", title=None, sentiment="Negative")
    rare_term_review = dict(
        item_id="radio", title=None, text="zorb", sentiment="Negative"
    )
    reviews = [
        shop.make_review(review_id, **fields)
        for review_id, fields in enumerate(
            [*complaints * 20, empty_review, rare_term_review, {}]
        )
    ]
    topic_shares_df = complaint_topics(
        spark, shop.write(tmp_path, reviews=reviews), k=2
    )

    totals_df = topic_shares_df.groupBy("item_id", "n_reviews").sum("share")
    assert_rows_equal(
        totals_df, [("kettle", 20, 1.0), ("mute", 1, 1.0), ("radio", 21, 1.0)]
    )
    top_words = {
        row.item_id: set(row.typical_words.split()[:4])
        for row in topic_shares_df.where("share > 0.8").collect()
    }
    assert top_words == {item: set(text.split()) for item, text in text_by_item.items()}


@pytest.mark.slow
def test_oversampling_improves_minority_recall_in_model_selection(
    spark, medium_dir, tmp_path
):
    workspace = Workspace(spark, tmp_path)
    ranking = (
        training.select_sentiment_model(spark, medium_dir, workspace.folder)
        .toPandas()
        .set_index("model")
    )
    auc_by_model = {
        model: compute_auc(workspace.child(model).load("test_predictions").toPandas())
        for model in ranking.index
    }
    recall = ranking.minority_recall

    assert sorted(ranking["rank"]) == [1, 2, 3, 4, 5, 6]
    assert (
        recall.logistic >= 0.58 > recall.logistic_unbalanced
        and ranking.accuracy.logistic >= 0.8
    )
    assert recall.naive_bayes >= 0.55 and recall.boosted_trees >= 0.35
    assert (
        min(auc_by_model["forest"], auc_by_model["boosted_trees"]) >= 0.78
        and auc_by_model["tuned_forest"] >= 0.55
    )
    assert load_model(workspace.child("winner")).space.size > 0
