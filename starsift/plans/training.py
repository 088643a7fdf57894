"""Jobs for training, tuning and comparing sentiment classifiers.

The production classifier uses unigrams and bigrams. Candidate models are compared on unigrams, with a separate
train/test split. If the training set is missing a class, no model can be fitted and the job returns no rows.

Logistic regression and tree models are fitted on a deterministic stratified sample of at most `max_train_rows`
training reviews, which bounds the model size. The vocabulary and IDF are computed from all reviews, and every test
review is scored. Oversampling finds over 90% of the nearest neighbours, or all of them with `exact_neighbours`.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.models.boosting import fit_boosted_trees
from starsift.models.features import MAX_TRAIN_ROWS, Dataset, FeatureSpace
from starsift.models.forest import (
    DEFAULT_FOREST,
    TUNED_FOREST,
    ForestSettings,
    fit_forests,
    fit_random_forest,
)
from starsift.models.linear import LinearModel
from starsift.models.logistic import adapt_logistic, fit_logistic
from starsift.models.naive_bayes import fit_naive_bayes, word_likelihoods
from starsift.models.store import Classifier, save_model
from starsift.models.tagger import Tagger, fit_tagger
from starsift.models.tuning import (
    FOREST_GRID,
    best_point,
    cross_validate_forests,
    grid_search,
    rank_settings,
)
from starsift.operators import metrics
from starsift.operators.balancing import ClassSizes, smote
from starsift.operators.distribute import number_rows
from starsift.operators.prepare import drop_unlabelled, with_label
from starsift.operators.splits import (
    NUM_FOLDS,
    SENTIMENT_SPLIT,
    STUDY_SPLIT,
    stratified_folds,
)
from starsift.plans.features import balance_report, split_exact_size
from starsift.plans.inputs import Inputs
from starsift.session import (
    SHUFFLE_CLEANUP_SETTINGS,
    default_settings,
    run_concurrently,
)
from starsift.sources.scratch import materialize, scratch_scope
from starsift.sources.tables import create_empty_df
from starsift.sources.workspace import Workspace

__all__ = [
    "train_sentiment_model",
    "train_sentiment_in_context",
    "train_logistic_weighted",
    "train_logistic_partitioned",
    "adapt_sentiment_model",
    "train_logistic_unbalanced",
    "train_logistic_oversampled",
    "train_naive_bayes",
    "naive_bayes_likelihoods",
    "train_random_forests",
    "train_boosted_trees",
    "select_sentiment_model",
    "cross_validate_logistic",
    "cross_validate_balancing",
    "forest_grid_search",
]

PENALTIES = (1, 10, 100)
# Class balancing strategies, ordered from cheapest to most expensive.
BALANCING_STRATEGIES = ("none", "weights", "oversampling")
FORESTS = {"forest": DEFAULT_FOREST, "tuned_forest": TUNED_FOREST}

_PREDICTIONS_SCHEMA = "review_id bigint, label int, probability double, prediction int"
_FOLD_SCORES_SCHEMA = (
    "fold int, n_valid bigint, log_loss double, minority_recall double, chosen boolean"
)


def build_production_dataset(
    inputs: Inputs, exact_neighbours: bool = False, cleaned: DataFrame | None = None
) -> Dataset:
    """Build the unigram and bigram dataset for the production classifier. Pass `cleaned` to skip text cleaning."""
    docs = inputs.documents if cleaned is None else cleaned
    return Dataset.prepare(
        docs, inputs.words_and_pairs, SENTIMENT_SPLIT, exact_neighbours=exact_neighbours
    )


def build_study_dataset(inputs: Inputs, exact_neighbours: bool = False) -> Dataset:
    """Build the unigram dataset with the train/test split used to compare classifiers."""
    return Dataset.prepare(
        inputs.documents,
        inputs.single_words,
        STUDY_SPLIT,
        exact_neighbours=exact_neighbours,
    )


def assess(classifier: Classifier, data: Dataset, out: Workspace) -> DataFrame:
    """Save and return a classifier's `test_predictions`, and save their confusion matrix, report and metrics."""
    scored = out.save(
        "test_predictions",
        classifier.predict(data.test).select(
            "review_id", "label", "probability", "prediction"
        ),
    )
    out.save_all(
        confusion_matrix=metrics.confusion_matrix(scored),
        classification_report=metrics.classification_report(scored),
        metrics=metrics.binary_metrics(scored),
    )
    return scored


def _fit_oversampled_logistic(data: Dataset) -> LinearModel:
    return fit_logistic(data.balanced, data.space, name="logistic_oversampled")


def train_production_model(
    data: Dataset, out: Workspace
) -> tuple[LinearModel, DataFrame]:
    """Fit and save a classifier on oversampled data; return the reloaded classifier and its test predictions."""
    model, _ = run_concurrently(
        out.spark,
        lambda: _fit_oversampled_logistic(data),
        lambda: out.save("class_balance", balance_report(data.train, data.test)),
    )
    reloaded_model = save_model(model, data.space, out).classifier
    return reloaded_model, assess(reloaded_model, data, out)


def _train_and_evaluate(
    data: Dataset, out: Workspace, fit: Callable[[Dataset], Classifier]
) -> DataFrame:
    return (
        assess(fit(data), data, out)
        if data.sizes.minority
        else create_empty_df(out.spark, _PREDICTIONS_SCHEMA)
    )


def _evaluate_all(
    classifiers: Mapping[str, Classifier], data: Dataset, out: Workspace
) -> dict[str, DataFrame]:
    steps = (
        partial(assess, classifier, data, out.child(name))
        for name, classifier in classifiers.items()
    )
    return dict(zip(classifiers, run_concurrently(out.spark, *steps)))


def _fit_forests(data: Dataset) -> dict[str, Classifier]:
    return dict(
        zip(
            FORESTS, fit_forests(data.balanced, data.space.size, list(FORESTS.values()))
        )
    )


def train_sentiment_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_train_rows: int = MAX_TRAIN_ROWS,
    exact_neighbours: bool = False,
) -> DataFrame:
    """Train the production classifier (logistic regression on oversampled vectors) and score the test reviews.

    `output_dir` becomes a model directory that any job can use as its `model_dir`. The returned predictions
    come from the saved model, and the evaluation tables and class counts are saved alongside it.
    """
    data = build_production_dataset(Inputs(spark, data_dir), exact_neighbours).limited(
        max_train_rows
    )
    if not data.sizes.minority:
        return create_empty_df(spark, _PREDICTIONS_SCHEMA)
    return train_production_model(data, Workspace(spark, output_dir))[1]


def train_sentiment_in_context(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tagger_dir: str | None = None,
    max_train_rows: int = MAX_TRAIN_ROWS,
    exact_neighbours: bool = False,
) -> DataFrame:
    """Train the production classifier on contextual lemmas and split contractions, and score the test reviews.

    The tagger is fitted on the text of all reviews, or loaded from an earlier run's `tagger_dir`. It is saved
    with the classifier, so every job that uses `output_dir` as its `model_dir` applies the same preprocessing.
    """
    inputs = Inputs(spark, data_dir)
    out = Workspace(spark, output_dir)
    with scratch_scope() as retain:
        tokenized, candidates = inputs.tokenize(
            inputs.reviews.select("review_id", "sentiment", "title", "text")
        )
        tagger = (
            Tagger.load(Workspace(spark, tagger_dir))
            if tagger_dir
            else fit_tagger(tokenized, candidates).save(out)
        )
        cleaned = retain(
            tagger.clean(
                with_label(drop_unlabelled(tokenized)), candidates, inputs.stop_words
            )
        )

    def fit(data: Dataset) -> Classifier:
        model = fit_logistic(data.balanced, data.space, name="logistic_in_context")
        return save_model(
            replace(model, tagger_dir=tagger_dir or out.folder), data.space, out
        ).classifier

    return _train_and_evaluate(
        build_production_dataset(inputs, exact_neighbours, cleaned).limited(
            max_train_rows
        ),
        out,
        fit,
    )


def train_logistic_weighted(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_train_rows: int = MAX_TRAIN_ROWS,
) -> DataFrame:
    """Train and save the production classifier with class weights, which avoids the nearest-neighbour search."""
    out = Workspace(spark, output_dir)

    def fit(data: Dataset) -> Classifier:
        weights = data.sizes.row_weight()
        model = fit_logistic(
            data.train, data.space, row_weight=weights, name="logistic_weighted"
        )
        return save_model(model, data.space, out).classifier

    return _train_and_evaluate(
        build_production_dataset(Inputs(spark, data_dir)).limited(max_train_rows),
        out,
        fit,
    )


def train_logistic_partitioned(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the class-weighted classifier on the full training set, with no limit on rows or terms.

    The coefficients stay in a partitioned table throughout and are never collected into a single process.
    """
    out = Workspace(spark, output_dir)

    def fit(data: Dataset) -> Classifier:
        weights = data.sizes.row_weight()
        name = "logistic_partitioned"
        model = fit_logistic(
            data.train, data.space, row_weight=weights, name=name, max_gathered_terms=0
        )
        return save_model(model, data.space, out).classifier

    return _train_and_evaluate(
        build_production_dataset(Inputs(spark, data_dir)), out, fit
    )


def adapt_sentiment_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    penalty: float = 1.0,
) -> DataFrame:
    """Fine-tune the current classifier on these reviews, save it, and score the test reviews.

    The model keeps its vocabulary, IDF and tagger, and is fitted on the full training set with class weights. A higher
    `penalty` keeps the coefficients closer to their original values. The base model's test results go under `before`.
    """
    inputs = Inputs(spark, data_dir, model_dir)
    out = Workspace(spark, output_dir)
    base_model = inputs.model
    indexed_terms = number_rows(
        base_model.terms.select("term", "idf"), "term", "feature"
    )
    feature_space = FeatureSpace(inputs.words_and_pairs, materialize(indexed_terms))
    docs = inputs.model_input(inputs.labelled, base_model.tagger).select(
        "review_id", "label", "clean_text"
    )

    def fit(data: Dataset) -> Classifier:
        adapted_model, _ = run_concurrently(
            spark,
            lambda: adapt_logistic(
                base_model, data.train, feature_space, penalty, data.sizes.row_weight()
            ),
            lambda: assess(base_model, data, out.child("before")),
        )
        return save_model(adapted_model, feature_space, out).classifier

    return _train_and_evaluate(
        Dataset(feature_space, *SENTIMENT_SPLIT.apply(feature_space.vectorize(docs))),
        out,
        fit,
    )


def train_logistic_unbalanced(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_train_rows: int = MAX_TRAIN_ROWS,
) -> DataFrame:
    """Train the baseline (logistic regression without class balancing) and score the test reviews."""
    data = build_study_dataset(Inputs(spark, data_dir)).limited(max_train_rows)
    out = Workspace(spark, output_dir)
    return _train_and_evaluate(
        data, out, lambda data: fit_logistic(data.train, data.space)
    )


def train_logistic_oversampled(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_train_rows: int = MAX_TRAIN_ROWS,
    exact_neighbours: bool = False,
) -> DataFrame:
    """Train the baseline on oversampled vectors and score the test reviews, to isolate the effect of balancing."""
    data = build_study_dataset(Inputs(spark, data_dir), exact_neighbours).limited(
        max_train_rows
    )
    out = Workspace(spark, output_dir)
    return _train_and_evaluate(data, out, _fit_oversampled_logistic)


def train_naive_bayes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    exact_neighbours: bool = False,
) -> DataFrame:
    """Train multinomial naive Bayes on oversampled vectors and score the test reviews.

    Fitting takes a single pass, so synthetic vectors are aggregated as they are generated and never materialized.
    """

    def fit(data: Dataset) -> Classifier:
        balanced = smote(data.train, exact=data.exact_neighbours, sizes=data.sizes)
        return fit_naive_bayes(balanced, data.space, sizes=data.sizes.oversampled)

    with default_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
        data = build_study_dataset(Inputs(spark, data_dir), exact_neighbours)
        out = Workspace(spark, output_dir)
        return _train_and_evaluate(data, out, fit)


def naive_bayes_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return naive Bayes priors and per-class word likelihoods from the training set, without oversampling."""
    data = build_study_dataset(Inputs(spark, data_dir))
    return word_likelihoods(data.train, data.space)


def train_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_train_rows: int = MAX_TRAIN_ROWS,
    exact_neighbours: bool = False,
) -> DataFrame:
    """Train gradient-boosted trees on oversampled vectors and score the test reviews."""
    data = build_study_dataset(Inputs(spark, data_dir), exact_neighbours).limited(
        max_train_rows
    )
    out = Workspace(spark, output_dir)
    return _train_and_evaluate(data, out, lambda data: fit_boosted_trees(data.balanced))


def train_random_forests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_train_rows: int = MAX_TRAIN_ROWS,
    exact_neighbours: bool = False,
) -> DataFrame:
    """Train the default and tuned random forests on oversampled vectors and score the test reviews."""
    data = build_study_dataset(Inputs(spark, data_dir), exact_neighbours).limited(
        max_train_rows
    )
    if not data.sizes.minority:
        return create_empty_df(spark, f"model string, {_PREDICTIONS_SCHEMA}")
    return metrics.stack(
        _evaluate_all(_fit_forests(data), data, Workspace(spark, output_dir)), "model"
    )


def select_sentiment_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_train_rows: int = MAX_TRAIN_ROWS,
    exact_neighbours: bool = False,
) -> DataFrame:
    """Train six classifiers on the same split, rank them by minority-class recall, and save the best in `winner`.

    Each model's test predictions and reports are saved in a subdirectory named after the model.
    """
    data = build_study_dataset(Inputs(spark, data_dir), exact_neighbours).limited(
        max_train_rows
    )
    out = Workspace(spark, output_dir)
    if not data.sizes.minority:
        return metrics.compare_classifiers(
            {"none": create_empty_df(spark, _PREDICTIONS_SCHEMA)}
        ).limit(0)
    balanced = data.balanced
    feature_space = data.space
    model_groups = run_concurrently(
        spark,
        lambda: {
            "logistic_unbalanced": fit_logistic(
                data.train, feature_space, name="logistic_unbalanced"
            )
        },
        lambda: {"logistic": _fit_oversampled_logistic(data)},
        lambda: {"naive_bayes": fit_naive_bayes(balanced, feature_space)},
        lambda: {"boosted_trees": fit_boosted_trees(balanced)},
        lambda: _fit_forests(data),
    )
    classifiers = {
        name: classifier for group in model_groups for name, classifier in group.items()
    }
    ranking = out.save(
        "ranking",
        metrics.compare_classifiers(
            _evaluate_all(classifiers, data, out), data.sizes.minority_label
        ),
    )
    save_model(
        classifiers[ranking.filter("rank = 1").first().model],
        feature_space,
        out.child("winner"),
    )
    return ranking


def _tune_by_cross_validation(
    inputs: Inputs,
    out: Workspace,
    fit: Callable[..., Classifier],
    param_name: str,
    kind: str,
    values: Sequence,
) -> DataFrame:
    """Cross-validate `fit(data, value)` over one hyperparameter's `values`; refit the best on all folds and save it."""
    spark = inputs.spark
    feature_space, folds = run_concurrently(
        spark,
        lambda: FeatureSpace.fit(inputs.documents, inputs.single_words),
        lambda: materialize(
            split_exact_size(spark, inputs.data_dir).filter("split = 'train'")
        ),
    )
    class_sizes = ClassSizes.of(folds)
    if class_sizes.minority < NUM_FOLDS:
        return create_empty_df(spark, f"{param_name} {kind}, {_FOLD_SCORES_SCHEMA}")

    def fit_with_params(train_df: DataFrame, **params) -> Classifier:
        return fit(
            Dataset(feature_space, train_df, train_df.limit(0)), params[param_name]
        )

    cv_df = feature_space.vectorize(
        inputs.documents.join(folds.select("review_id", "fold"), "review_id")
    )
    scores, best_params, model = grid_search(
        cv_df, fit_with_params, {param_name: values}, class_sizes.minority_label
    )
    save_model(model, feature_space, out)
    return scores.select(
        F.col(param_name).cast(kind),
        "fold",
        "n_valid",
        "log_loss",
        F.col("recall").alias("minority_recall"),
        (F.col(param_name) == best_params[param_name]).alias("chosen"),
    )


def cross_validate_logistic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_train_rows: int = MAX_TRAIN_ROWS,
) -> DataFrame:
    """Tune the penalty of class-weighted logistic regression by three-fold cross-validated minority-class recall.

    Returns one row per penalty and fold. The best model is refitted on all training reviews and saved.
    """

    def fit(full_data: Dataset, penalty: int) -> Classifier:
        data = full_data.limited(max_train_rows)
        weights = data.sizes.row_weight()
        name = f"logistic_penalty_{penalty}"
        return fit_logistic(data.train, data.space, penalty, weights, name=name)

    return _tune_by_cross_validation(
        Inputs(spark, data_dir),
        Workspace(spark, output_dir),
        fit,
        "penalty",
        "int",
        PENALTIES,
    )


def cross_validate_balancing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_train_rows: int = MAX_TRAIN_ROWS,
    exact_neighbours: bool = False,
) -> DataFrame:
    """Cross-validate oversampling against class weights and no balancing, to check whether it is worth its cost.

    Synthetic rows are regenerated from each fold's training rows, so validation reviews do not leak into
    training. Returns one row per strategy and fold. The model with the best minority-class recall is refitted
    on all training reviews and saved; ties go to the cheaper strategy.
    """

    def fit(full_data: Dataset, strategy: str) -> Classifier:
        data = replace(full_data, exact_neighbours=exact_neighbours).limited(
            max_train_rows
        )
        train_df = data.balanced if strategy == "oversampling" else data.train
        weights = data.sizes.row_weight() if strategy == "weights" else None
        return fit_logistic(
            train_df,
            data.space,
            row_weight=weights,
            name=f"logistic_balancing_{strategy}",
        )

    inputs = Inputs(spark, data_dir)
    out = Workspace(spark, output_dir)
    return _tune_by_cross_validation(
        inputs, out, fit, "balancing", "string", BALANCING_STRATEGIES
    )


def forest_grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    label: int = 1,
    max_train_rows: int = MAX_TRAIN_ROWS,
    exact_neighbours: bool = False,
) -> DataFrame:
    """Rank all 216 forest configurations by three-fold recall for class `label`, then refit and save the best.

    Folds are assigned after oversampling, so a synthetic row may be validated on a forest trained on its source
    rows. This leakage inflates recall for the minority class, but not for the majority class.
    """
    data = build_study_dataset(Inputs(spark, data_dir), exact_neighbours).limited(
        max_train_rows
    )
    out = Workspace(spark, output_dir)
    schema = {
        **dict.fromkeys(FOREST_GRID, "int"),
        "mean_recall": "double",
        "std_recall": "double",
        "rank": "int",
    }
    if data.sizes.minority + data.sizes.shortfall < NUM_FOLDS:
        return create_empty_df(
            spark, ", ".join(f"{name} {dtype}" for name, dtype in schema.items())
        )
    train_df = data.balanced.select("row_key", "label", "vector")
    cv_df = materialize(stratified_folds(train_df, "row_key", STUDY_SPLIT.seed))
    scores = cross_validate_forests(cv_df, data.space.size, FOREST_GRID, label)

    best_model = fit_random_forest(
        cv_df, data.space.size, ForestSettings(**best_point(scores, FOREST_GRID))
    )
    assess(save_model(best_model, data.space, out).classifier, data, out)
    ranking = rank_settings(scores, FOREST_GRID).select(
        *(F.col(name).cast(dtype) for name, dtype in schema.items())
    )
    return out.save("ranking", ranking)
