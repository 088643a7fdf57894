"""Streaming sentiment classification of reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.times import utc_week_start
from starsift.operators.changes import accumulate
from starsift.operators.reranking import with_positive_rate
from starsift.plans.inputs import Inputs
from starsift.session import run_concurrently
from starsift.sources.workspace import Workspace
from starsift.streaming.runner import open_stream, run_batches

__all__ = ["stream_review_sentiment", "stream_weekly_sentiment"]

# A week triggers an alert if it has at least this many negative reviews and they are the majority.
ALERT_MIN_NEGATIVE_REVIEWS = 3

_REVIEW_COLUMNS = ("review_id", "item_id", "title", "text", "reviewed_at", "loaded_at")
_WEEKLY_SCHEMA = "item_id string, week_start date, n_reviews bigint, n_negative bigint, alert boolean"
_TOTALS_SCHEMA = (
    "item_id string, n_reviews bigint, n_positive bigint, "
    "latest struct<loaded_at timestamp, review_id bigint>, positive_rate double"
)


def stream_review_sentiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    reviews_dir: str | None = None,
    keep_running: bool = False,
) -> DataFrame:
    """Append each incoming review's prediction to `predictions` and update each product's positive rate."""
    inputs = Inputs(spark, data_dir, model_dir)
    workspace = Workspace(spark, output_dir)
    predictions_table = workspace.table("predictions")
    totals_table = workspace.keyed_table(
        "sentiment_totals", ["item_id"], _TOTALS_SCHEMA
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        scored_df = inputs.classify(batch_df).select(
            "review_id", "item_id", "loaded_at", "probability", "prediction"
        )
        deltas = predictions_table.append(scored_df, tag).selectExpr(
            "item_id",
            "1 AS n_reviews",
            "prediction AS n_positive",
            "struct(loaded_at, review_id) AS latest",
        )
        accumulate(
            totals_table,
            deltas,
            tag,
            combine={"latest": F.max},
            derive=with_positive_rate,
        )

    stream = open_stream(inputs, "reviews", workspace, reviews_dir, _REVIEW_COLUMNS)
    run_batches(stream, workspace, "review_sentiment", process_batch, keep_running)
    return (
        totals_table.read()
        .withColumn("last_review_id", F.col("latest.review_id"))
        .drop("latest")
    )


def _add_alert_flag(weeks: DataFrame) -> DataFrame:
    n_negative = F.col("n_negative")
    return weeks.withColumn(
        "alert",
        (n_negative >= ALERT_MIN_NEGATIVE_REVIEWS)
        & (2 * n_negative > F.col("n_reviews")),
    )


def stream_weekly_sentiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    reviews_dir: str | None = None,
    keep_running: bool = False,
) -> DataFrame:
    """Maintain negative review counts and alert flags in `weekly_sentiment`, per product and UTC event-time week.

    A late review updates the week it was written in. Reviews with a null `reviewed_at` go to `undated_reviews`.
    """
    inputs = Inputs(spark, data_dir, model_dir)
    workspace = Workspace(spark, output_dir)
    undated_table = workspace.table("undated_reviews")
    weekly_table = workspace.keyed_table(
        "weekly_sentiment", ["item_id", "week_start"], _WEEKLY_SCHEMA
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        deltas = inputs.classify(batch_df.filter("reviewed_at IS NOT NULL")).select(
            "item_id",
            utc_week_start(F.col("reviewed_at")).alias("week_start"),
            F.lit(1).alias("n_reviews"),
            (1 - F.col("prediction")).alias("n_negative"),
        )
        undated_df = batch_df.filter("reviewed_at IS NULL")
        run_concurrently(
            spark,
            lambda: accumulate(weekly_table, deltas, tag, derive=_add_alert_flag),
            lambda: undated_table.append(undated_df, tag),
        )

    stream = open_stream(inputs, "reviews", workspace, reviews_dir, _REVIEW_COLUMNS)
    run_batches(stream, workspace, "weekly_sentiment", process_batch, keep_running)
    return weekly_table.read()
