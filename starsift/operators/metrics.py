"""Evaluation metrics for classification, rating prediction and ranking. Division by zero returns 0."""

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.numeric import safe_divide
from starsift.operators.distribute import global_top_k

# The cells of a confusion matrix, as (label, prediction).
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def stack(tables: Mapping[object, DataFrame], key_col: str) -> DataFrame:
    """Union DataFrames with the same columns, prepending a `key_col` column that holds each one's key."""
    return reduce(
        DataFrame.unionByName,
        (df.select(F.lit(key).alias(key_col), "*") for key, df in tables.items()),
    )


def confusion_aggregates(prediction_col: str = "prediction") -> dict[str, Column]:
    """Build aggregate expressions that count the rows in each confusion matrix cell."""
    return {
        name: F.expr(f"count_if(label = {label} AND {prediction_col} = {predicted})")
        for name, (label, predicted) in CONFUSION_CELLS.items()
    }


def confusion_counts(predictions: DataFrame, *by: str) -> DataFrame:
    """Count (tn, fp, fn, tp) from the `label` and `prediction` columns, overall or per `by` group."""
    return predictions.groupBy(*by).agg(
        *(expr.alias(name) for name, expr in confusion_aggregates().items())
    )


def _class_metrics(label: int) -> dict[str, Column]:
    tp, fp, fn = map(F.col, ("tp", "fp", "fn") if label == 1 else ("tn", "fn", "fp"))
    return {
        "precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
        "support": tp + fn,
    }


def class_recall(label: int) -> Column:
    """Compute the recall of one class from the `confusion_counts` columns."""
    return (
        safe_divide("tp", F.expr("tp + fn"))
        if label == 1
        else safe_divide("tn", F.expr("tn + fp"))
    )


def _accuracy() -> Column:
    return safe_divide(F.expr("tn + tp"), F.expr("tn + fp + fn + tp"))


def with_classification_metrics(counts: DataFrame, positive: int = 1) -> DataFrame:
    """Add `accuracy` and the `positive` class's `precision`, `recall` and `f1` to the output of `confusion_counts`."""
    return counts.withColumns(
        {"accuracy": _accuracy(), **_class_metrics(positive)}
    ).drop("support")


def binary_metrics(predictions: DataFrame, positive: int = 1) -> DataFrame:
    """Return a single row of (accuracy, precision, recall, f1)."""
    return with_classification_metrics(confusion_counts(predictions), positive).drop(
        *CONFUSION_CELLS
    )


def _unpivot_summary(summary: DataFrame, rows: list[Mapping[str, Column]]) -> DataFrame:
    structs = (
        F.struct(*(value.alias(name) for name, value in row.items())) for row in rows
    )
    return summary.select(F.inline(F.array(*structs)))


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Return the confusion matrix as four rows of (label, prediction, n), including zero counts."""
    cells = [
        {"label": F.lit(label), "prediction": F.lit(prediction), "n": F.col(name)}
        for name, (label, prediction) in CONFUSION_CELLS.items()
    ]
    return _unpivot_summary(confusion_counts(predictions), cells)


def classification_report(predictions: DataFrame) -> DataFrame:
    """Return (line, precision, recall, f1, support) for `0`, `1`, `accuracy`, and the `macro` and `weighted` averages."""
    class_0 = _class_metrics(0)
    class_1 = _class_metrics(1)
    total = class_0["support"] + class_1["support"]
    summaries = {
        "accuracy": lambda name: _accuracy(),
        "macro": lambda name: (class_0[name] + class_1[name]) / 2,
        "weighted": lambda name: safe_divide(
            class_0[name] * class_0["support"] + class_1[name] * class_1["support"],
            total,
        ),
    }
    rows = [{"line": F.lit("0"), **class_0}, {"line": F.lit("1"), **class_1}] + [
        {
            "line": F.lit(row_name),
            **{name: summary(name) for name in ("precision", "recall", "f1")},
            "support": total,
        }
        for row_name, summary in summaries.items()
    ]
    return _unpivot_summary(confusion_counts(predictions), rows)


def compare_classifiers(
    predictions_by_model: Mapping[str, DataFrame], minority_label: int = 0
) -> DataFrame:
    """Rank models by minority-class recall, which accuracy hides on imbalanced data. Ties are broken by name."""
    metrics = stack(
        {name: confusion_counts(df) for name, df in predictions_by_model.items()},
        "model",
    ).select(
        "model",
        F.expr("tn + fp + fn + tp").alias("n_test"),
        *CONFUSION_CELLS,
        _accuracy().alias("accuracy"),
        class_recall(minority_label).alias("minority_recall"),
    )
    return global_top_k(
        metrics, [F.desc("minority_recall"), "model"], len(predictions_by_model)
    )


def threshold_sweep(predictions: DataFrame) -> DataFrame:
    """Compute per-class recall and class 1 precision at decision thresholds of 1%, 2%, ... 99%.

    A row is predicted positive if its `probability` exceeds the threshold. Rows are binned once by the number
    of thresholds they exceed, and all metrics are derived from that 100-bin histogram.
    """
    nearest_percent = F.floor(F.col("probability") * 100 + 0.5)
    n_exceeded = nearest_percent - (F.col("probability") <= nearest_percent / 100).cast(
        "int"
    )
    histogram = predictions.groupBy("label", n_exceeded.alias("cleared")).count()
    thresholds = histogram.agg(
        F.collect_list(F.struct(*histogram.columns)).alias("steps")
    ).select(
        F.explode(F.sequence(F.lit(1), F.lit(99))).alias("threshold_percent"), "steps"
    )

    def count_rows(label: int, prediction: int) -> Column:
        condition = f"step.label = {label} AND int(step.cleared >= threshold_percent) = {prediction}"
        return F.expr(
            f"aggregate(steps, 0L, (n, step) -> n + if({condition}, step.count, 0))"
        )

    return thresholds.withColumns(
        {name: count_rows(*cell) for name, cell in CONFUSION_CELLS.items()}
    ).select(
        "threshold_percent",
        F.expr("tp + fp").alias("n_called_positive"),
        class_recall(0).alias("recall_0"),
        class_recall(1).alias("recall_1"),
        safe_divide("tp", F.expr("tp + fp")).alias("precision_1"),
        ((class_recall(0) + class_recall(1)) / 2).alias("balanced_accuracy"),
    )


def rating_error(cells: DataFrame, prediction_col: str = "prediction") -> DataFrame:
    """Return one row of (n_cells, rmse, mae) for `prediction_col` against `rating`. Errors are null for empty input."""
    error = F.col(prediction_col) - F.col("rating")
    return cells.agg(
        F.count(error).alias("n_cells"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
    )


def rmse(predictions: DataFrame, actual: DataFrame | None = None) -> DataFrame:
    """Return (n_cells, rmse) for `prediction` against `rating`, taking the ratings from `actual` if given."""
    if actual is not None:
        predictions = actual.join(
            predictions.select("user_id", "item_id", "prediction"),
            ["user_id", "item_id"],
        )
    return rating_error(predictions).drop("mae")


def ranking_hits(recommendations: DataFrame, relevant: DataFrame) -> DataFrame:
    """Compute n_relevant, n_hits, first_hit_rank and DCG (`gain`) for each user with relevant items."""
    matched = relevant.join(
        recommendations.select("user_id", "item_id", "rank"),
        ["user_id", "item_id"],
        "left",
    )
    return matched.groupBy("user_id").agg(
        F.count("*").alias("n_relevant"),
        F.count("rank").alias("n_hits"),
        F.min("rank").alias("first_hit_rank"),
        F.zeroifnull(F.sum(1 / F.log2(F.col("rank") + 1))).alias("gain"),
    )


def ranking_metrics(
    recommendations: DataFrame, relevant: DataFrame, k: int
) -> DataFrame:
    """Compute mean hit rate, precision, recall and NDCG at `k`. Users with no recommendations score 0."""
    ideal_gains = [
        sum(1 / math.log2(rank + 1) for rank in range(1, n_hits + 1))
        for n_hits in range(k + 1)
    ]
    ideal_dcg = F.get(F.lit(ideal_gains), F.least("n_relevant", F.lit(k)).cast("int"))
    return ranking_hits(recommendations.filter(F.col("rank") <= k), relevant).agg(
        F.count("*").alias("n_users"),
        F.avg((F.col("n_hits") > 0).cast("double")).alias("hit_rate"),
        F.avg(F.col("n_hits") / k).alias("precision"),
        F.avg(F.col("n_hits") / F.col("n_relevant")).alias("recall"),
        F.avg(F.col("gain") / ideal_dcg).alias("ndcg"),
    )
