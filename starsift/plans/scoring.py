"""Jobs for batch scoring and monitoring with saved sentiment classifiers."""

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.times import utc_month
from starsift.models.linear import LinearModel, predict_with_each, saved_models
from starsift.operators import metrics, reranking
from starsift.operators.distribute import global_top_k
from starsift.operators.prepare import with_label
from starsift.operators.ratings import attach_item_names, display_names
from starsift.plans.inputs import Inputs
from starsift.sources.scratch import materialize
from starsift.sources.tables import create_empty_df
from starsift.sources.workspace import Workspace

__all__ = [
    "predict_sentiment",
    "item_sentiment",
    "confusion_matrix",
    "classification_report",
    "threshold_sweep",
    "rating_sentiment_agreement",
    "monthly_model_drift",
    "explain_predictions",
    "compare_saved_models",
    "rescore_with_new_model",
]


def _score_labelled_reviews(inputs: Inputs) -> DataFrame:
    return inputs.classify(inputs.labelled)


def predicted_sentiment(inputs: Inputs) -> DataFrame:
    """Materialize per-item counts of labelled reviews and of those the current model predicts as positive."""
    return materialize(reranking.item_sentiment(_score_labelled_reviews(inputs)))


def _with_item_names(sentiment: DataFrame, inputs: Inputs) -> DataFrame:
    with_names = attach_item_names(sentiment, display_names(inputs.reviews))
    return with_names.select(
        "item_id", "item_name", "n_reviews", "n_positive", "positive_rate"
    )


def _score_with_each_model(models: list[LinearModel], inputs: Inputs) -> DataFrame:
    """Score labelled reviews into a `prediction_<index>` column per model. Models with the same tagger share a pass."""
    join_keys = ["review_id", "item_id", "label"]
    indices_by_tagger = defaultdict(list)
    for i, model in enumerate(models):
        indices_by_tagger[model.tagger_dir].append(i)

    def score_group(indices: list[int]) -> DataFrame:
        cleaned = inputs.model_input(
            inputs.labelled.select(*join_keys, "title", "text"),
            models[indices[0]].tagger,
        )
        scored = predict_with_each(
            [models[i] for i in indices], cleaned.select(*join_keys, "clean_text")
        )
        return scored.drop("clean_text").toDF(
            *join_keys, *(f"prediction_{i}" for i in indices)
        )

    return reduce(
        lambda left, right: left.join(right, join_keys),
        map(score_group, indices_by_tagger.values()),
    )


def predict_sentiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Classify every review, labelled or not, with the current model and save the result as `predictions`."""
    inputs = Inputs(spark, data_dir, model_dir)
    predictions = inputs.classify(inputs.reviews).select(
        "review_id", "probability", "prediction"
    )
    return Workspace(spark, output_dir).save("predictions", predictions)


def item_sentiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Save each item's predicted positive rate as `item_sentiment`, which is used to re-rank candidates."""
    inputs = Inputs(spark, data_dir, model_dir)
    sentiment = reranking.item_sentiment(_score_labelled_reviews(inputs))
    return Workspace(spark, output_dir).save(
        "item_sentiment", _with_item_names(sentiment, inputs)
    )


def confusion_matrix(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Count the labelled reviews by label and by the current model's prediction."""
    return metrics.confusion_matrix(
        _score_labelled_reviews(Inputs(spark, data_dir, model_dir))
    )


def classification_report(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Report the current model's precision, recall and F1 for each class, with accuracy and averages."""
    return metrics.classification_report(
        _score_labelled_reviews(Inputs(spark, data_dir, model_dir))
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Report negative reviews detected versus positive reviews misclassified at thresholds from 1% to 99%."""
    return metrics.threshold_sweep(
        _score_labelled_reviews(Inputs(spark, data_dir, model_dir))
    )


def rating_sentiment_agreement(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Count positive labels, positive predictions and label/prediction mismatches per star rating."""
    rated = _score_labelled_reviews(Inputs(spark, data_dir, model_dir)).filter(
        "rating IS NOT NULL"
    )
    return rated.groupBy("rating").agg(
        F.count("*").alias("n_reviews"),
        F.sum("label").alias("n_labelled_positive"),
        F.sum("prediction").alias("n_predicted_positive"),
        F.count_if(F.col("label") != F.col("prediction")).alias("n_disagree"),
        F.avg("probability").alias("mean_probability"),
    )


def monthly_model_drift(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Report accuracy, positive rate and out-of-vocabulary rate by UTC month, to show when to retrain the model."""
    inputs = Inputs(spark, data_dir, model_dir)
    cleaned = inputs.model_input(with_label(inputs.dated_reviews), inputs.model.tagger)
    diagnostics = inputs.model.inspect(
        cleaned.select("review_id", "reviewed_at", "sentiment", "label", "clean_text")
    )
    month = F.coalesce(utc_month(F.col("reviewed_at")), F.lit("unknown"))
    return diagnostics.groupBy(month.alias("month")).agg(
        F.count("*").alias("n_reviews"),
        F.count("sentiment").alias("n_labelled"),
        F.avg("prediction").alias("positive_rate"),
        F.expr(
            "avg(int(label = prediction)) FILTER (WHERE sentiment IS NOT NULL)"
        ).alias("accuracy"),
        F.try_divide(F.sum("unknown_words"), F.sum("words")).alias(
            "unknown_word_share"
        ),
    )


def explain_predictions(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, k: int = 3
) -> DataFrame:
    """Return the top `k` contributing terms for each review that the current model predicts as negative."""
    inputs = Inputs(spark, data_dir, model_dir)
    predictions = materialize(
        inputs.classify(inputs.reviews).select("review_id", "clean_text", "prediction")
    )
    return inputs.model.most_negative_terms(predictions.filter("prediction = 0"), k)


def compare_saved_models(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Rank all saved models by minority-class recall on the labelled reviews, breaking ties by newest model."""
    inputs = Inputs(spark, data_dir, model_dir)
    models = saved_models(spark, inputs.model_dir, inputs.stop_words)
    confusion_structs = [
        F.struct(
            F.lit(model.model_id).cast("bigint").alias("model_id"),
            F.lit(model.name).alias("model_name"),
            *(
                agg_expr.alias(name)
                for name, agg_expr in metrics.confusion_aggregates(
                    f"prediction_{i}"
                ).items()
            ),
        )
        for i, model in enumerate(models)
    ]
    if models:
        scored = _score_with_each_model(models, inputs)
        counts = scored.agg(F.array(*confusion_structs).alias("lines")).select(
            F.inline("lines")
        )
    else:
        counts = create_empty_df(
            spark,
            "model_id bigint, model_name string, tn bigint, fp bigint, fn bigint, tp bigint",
        )
    minority_recall = F.when(
        F.expr("tp + fn < tn + fp"), metrics.class_recall(1)
    ).otherwise(metrics.class_recall(0))
    model_metrics = (
        metrics.with_classification_metrics(counts)
        .withColumn("minority_recall", minority_recall)
        .drop(*metrics.CONFUSION_CELLS)
    )
    return global_top_k(
        model_metrics, [F.desc("minority_recall"), F.desc("model_id")], len(models)
    )


def rescore_with_new_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Roll out the latest model and report each item's change in sentiment from the previous model.

    Each model's results are saved as `item_sentiment_model_<id>`. The serving table `item_sentiment`
    switches to the new results only after both writes complete.
    """
    inputs = Inputs(spark, data_dir, model_dir)
    out = Workspace(spark, output_dir)
    new_model = inputs.model
    old_model = saved_models(spark, inputs.model_dir, inputs.stop_words)[:2][-1]
    item_changes = materialize(
        _score_with_each_model([old_model, new_model], inputs)
        .groupBy("item_id")
        .agg(
            F.count("*").alias("n_reviews"),
            F.sum("prediction_0").alias("old_positive"),
            F.sum("prediction_1").alias("new_positive"),
            F.count_if(F.expr("prediction_0 < prediction_1")).alias("n_to_positive"),
            F.count_if(F.expr("prediction_0 > prediction_1")).alias("n_to_negative"),
        )
    )
    versioned_tables = {
        f"item_sentiment_model_{model.model_id}": reranking.with_positive_rate(
            item_changes.select(
                "item_id", "n_reviews", F.col(column).alias("n_positive")
            )
        )
        for model, column in ((old_model, "old_positive"), (new_model, "new_positive"))
    }
    saved_tables = out.save_all(**versioned_tables)
    out.save(
        "item_sentiment",
        _with_item_names(
            saved_tables[f"item_sentiment_model_{new_model.model_id}"], inputs
        ),
    )
    return item_changes.selectExpr(
        "item_id",
        "n_reviews",
        "old_positive / n_reviews AS old_rate",
        "new_positive / n_reviews AS new_rate",
        "n_to_positive",
        "n_to_negative",
    )
