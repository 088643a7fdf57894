"""Tests for the sentiment classifiers on small datasets, covering exact solutions and model persistence."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starsift.errors import MissingModelError
from starsift.functions.text import WORDS
from starsift.kernels.forest import N_BINS, bootstrap_counts
from starsift.models import boosting, forest
from starsift.models.boosting import fit_boosted_trees
from starsift.models.features import Dataset
from starsift.models.forest import ForestSettings, fit_forests, fit_random_forest
from starsift.models.linear import load_linear_model
from starsift.operators.splits import Split
from starsift.operators.terms import Analyzer
from starsift.sources.tables import create_local_df
from starsift.sources.workspace import Workspace
from tests import shop
from tests.helpers import assert_rows_equal, rows, normalize_rows, make_vectors_df

PRODUCTS = ["soap", "lid", "cup", "pan", "mop", "bag"]
TEXTS = [f"great love {product}" for product in PRODUCTS * 4] + [
    f"awful smell {product}" for product in PRODUCTS
]
LABELS = np.array([1] * 24 + [0] * 6)


@pytest.fixture(scope="module")
def separable(spark):
    records = list(zip(range(30), LABELS.tolist(), TEXTS))
    docs_df = create_local_df(
        spark, records, "review_id bigint, label int, clean_text string"
    )
    return Dataset.prepare(docs_df, Analyzer((), WORDS), Split(0.0, 0))


@pytest.fixture(scope="module")
def noisy():
    """Return sparse vectors (some empty) and labels derived from two features plus noise."""
    rng = np.random.default_rng(0)
    matrix = normalize_rows(
        pd.DataFrame(rng.random((240, 9)) * (rng.random((240, 9)) < 0.3))
    ).to_numpy()
    return matrix, (matrix[:, 0] - matrix[:, 1] + rng.normal(0, 0.2, 240) > 0).astype(
        int
    )


def test_row_limit_is_stratified_and_deterministic(separable):
    limited = separable.limited(10)
    assert (limited.sizes.negative, limited.sizes.positive) == (2, 8)
    assert rows(
        replace(separable, train=separable.train.repartition(4)).limited(10).train
    ) == rows(limited.train)
    assert (limited.space, limited.test) == (separable.space, separable.test)
    assert separable.limited(30) is separable


def test_boosting_learns_from_rare_feature(spark):
    matrix = np.eye(12)[np.arange(3000) % 11]
    matrix[:12] = np.eye(12)[11]
    train_df = make_vectors_df(spark, matrix, np.arange(3000) >= 12)
    assert (
        fit_boosted_trees(train_df, n_trees=10)
        .predict(train_df)
        .where("prediction <> label")
        .isEmpty()
    )


def test_boosted_tree_uses_best_splits_and_newton_steps(spark, noisy):
    (matrix, labels), train_df = noisy, make_vectors_df(spark, *noisy)
    split_masks = [
        column >= threshold
        for column in np.ceil(np.sqrt(matrix) * N_BINS).T
        for threshold in np.unique(column)[:0:-1]
    ]

    def score_leaf(leaf):
        return (labels[leaf] - 0.5).sum() ** 2 / (leaf.sum() / 4 + 1)

    leaves = [np.ones(240, bool)]
    for _ in range(2):
        candidate_splits = [
            [[leaf], *([leaf & mask, leaf & ~mask] for mask in split_masks)]
            for leaf in leaves
        ]
        valid_splits = [
            [split for split in splits if min(map(np.sum, split)) >= 4]
            for splits in candidate_splits
        ]
        leaves = [
            child
            for splits in valid_splits
            for child in max(splits, key=lambda split: sum(map(score_leaf, split)))
        ]
    margins = sum(
        leaf * 0.3 * (labels[leaf] - 0.5).sum() / (leaf.sum() / 4 + 1)
        for leaf in leaves
    )

    predictions_df = fit_boosted_trees(
        train_df.repartition(5), n_trees=1, max_depth=2
    ).predict(train_df)
    assert_rows_equal(
        predictions_df.select("review_id", "probability"),
        list(enumerate(1 / (1 + np.exp(-margins)))),
    )


def test_boosting_learns_xor_of_two_features(spark):
    feature_a, feature_b = np.random.default_rng(0).random((2, 800)) < 0.5
    train_df = make_vectors_df(
        spark,
        np.column_stack([feature_a, feature_b, np.ones(800)]) / 2,
        feature_a ^ feature_b,
    )
    assert (
        fit_boosted_trees(train_df, n_trees=12)
        .predict(train_df)
        .where("prediction <> label")
        .isEmpty()
    )


def test_boosted_trees_are_independent_of_block_size(spark, noisy, monkeypatch):
    train_df = make_vectors_df(spark, *noisy)
    single_block_branches = fit_boosted_trees(train_df, n_trees=3, max_depth=3).branches
    monkeypatch.setattr(boosting, "BLOCK_ENTRIES", 200)
    monkeypatch.setattr(boosting, "TREES_PER_STORE", 2)
    assert fit_boosted_trees(train_df, n_trees=3, max_depth=3).branches.equals(
        single_block_branches
    )


def test_load_raises_when_no_models_are_saved(spark, tmp_path):
    with pytest.raises(MissingModelError, match="train one first"):
        load_linear_model(spark, shop.write(tmp_path, saved_models=[]), ())


def test_bootstrap_counts_are_poisson():
    counts = bootstrap_counts(np.arange(50_000), np.array([3]))
    assert (counts.mean(), counts.var()) == pytest.approx((1, 1), abs=0.03)


def test_stump_split_minimizes_impurity(spark, noisy):
    (matrix, labels), train_df = noisy, make_vectors_df(spark, *noisy)
    keys = np.array(
        [
            key
            for _, key in rows(
                train_df.select("review_id", F.xxhash64(F.lit(0), "row_key"))
            )
        ]
    )
    sample_weights = bootstrap_counts(keys, np.array([0]))
    bins = np.ceil(np.sqrt(matrix) * N_BINS)

    def compute_leaf_means(split_mask):
        means = [
            np.average(labels[side], weights=sample_weights[side] + 1e-12)
            for side in (split_mask, ~split_mask)
        ]
        return np.where(split_mask, *means)

    candidates = [
        compute_leaf_means(column >= threshold)
        for column in bins.T
        for threshold in np.unique(column)[1:]
    ]
    stump = fit_random_forest(
        train_df, 9, ForestSettings(n_trees=1, max_depth=1, max_features=9)
    )
    actual = np.array(
        [
            probability
            for _, probability in rows(
                stump.predict(train_df), "review_id", "probability"
            )
        ]
    )
    assert sample_weights @ (actual - labels) ** 2 == pytest.approx(
        min(sample_weights @ (candidate - labels) ** 2 for candidate in candidates)
    )


def test_forest_predictions_match_manual_tree_traversal(spark, noisy):
    train_df = make_vectors_df(spark, *noisy)
    model = fit_random_forest(
        train_df, 9, ForestSettings(n_trees=5, max_depth=4, min_leaf=3)
    )
    leaf_counts = model.group(0)[["n0", "n1"]].to_numpy().copy()
    node_ids = np.tile(np.arange(5)[:, None], 240)
    for node_id, branch in enumerate(model.group(0)[5:].itertuples(), 5):
        leaf_counts[branch.parent] -= branch.n0, branch.n1
        meets_threshold = (
            np.ceil(np.sqrt(noisy[0][:, branch.feature]) * N_BINS) >= branch.bin
        )
        node_ids[(node_ids == branch.parent) & meets_threshold] = node_id

    assert leaf_counts.sum(axis=1).min() >= 3
    probabilities = (leaf_counts[:, 1] / leaf_counts.sum(axis=1))[node_ids].mean(axis=0)
    assert_rows_equal(
        model.predict(train_df).select("review_id", "probability"),
        list(enumerate(probabilities)),
    )


def test_pruned_forest_matches_smaller_forest_regardless_of_partitioning(spark, noisy):
    train_df = make_vectors_df(spark, *noisy)
    large_settings = ForestSettings(n_trees=8, max_depth=4, min_leaf=2)
    small_settings = replace(large_settings, n_trees=5, max_depth=3, min_split=60)
    pruned_df = fit_random_forest(train_df, 9, large_settings).with_probabilities(
        train_df, [small_settings]
    )
    expected_df = fit_random_forest(train_df.repartition(5), 9, small_settings).predict(
        train_df
    )
    assert_rows_equal(
        pruned_df.selectExpr("review_id", "probabilities[0]"),
        expected_df.select("review_id", "probability"),
    )


def test_grouped_training_matches_ungrouped_and_splits_each_level_once(
    spark, noisy, monkeypatch, tmp_path
):
    train_df = make_vectors_df(spark, *noisy)
    settings = [ForestSettings(n_trees=4, max_depth=3), ForestSettings(2, 2)]
    ungrouped_models = fit_forests(train_df, 9, settings)
    monkeypatch.setattr(forest, "GROUP_BRANCHES", 20)
    split_levels = []
    original_split = forest._TreeGroupState.split

    def split_spy(state, level, splits):
        split_levels.extend(
            (state.settings, state.first_tree + tree, level)
            for tree in state.branches.tree.unique()
        )
        original_split(state, level, splits)

    monkeypatch.setattr(forest._TreeGroupState, "split", split_spy)
    grouped_models = fit_forests(train_df, 9, settings)

    assert len(split_levels) == len(set(split_levels)) == 4 * 3 + 2 * 2
    group_sizes = [
        size
        for _, size in grouped_models[0]
        .branches.groupBy("first_tree")
        .count()
        .collect()
    ]
    assert len(group_sizes) > 1 and max(group_sizes) <= 20
    for ungrouped, grouped in zip(ungrouped_models, grouped_models):
        assert_rows_equal(
            grouped.save(Workspace(spark, tmp_path)).predict(train_df),
            ungrouped.predict(train_df),
            tolerance=1e-12,
        )
