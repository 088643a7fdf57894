"""Streaming jobs that process recommendation requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators.followups import recompute_affected_followups, with_week
from starsift.plans.inputs import DICTIONARY_TABLES, MODEL_TABLES, Inputs
from starsift.plans.recommenders import recommend_top_n
from starsift.session import run_concurrently
from starsift.sources.scratch import materialize
from starsift.sources.workspace import Workspace
from starsift.streaming.runner import open_stream, run_batches

__all__ = ["stream_answer_requests", "stream_request_followups"]

_REVIEW_COLUMNS = ("review_id", "user_id", "item_id", "rating", "reviewed_at")
_RESPONSES_SCHEMA = (
    "request_id bigint, user_id string, status string, n_items int, item_ids string"
)
_FOLLOWUPS_SCHEMA = "request_id bigint, user_id string, review_id bigint, item_id string, rating int, seconds_after bigint"


def _precompute_recommendations(inputs: Inputs) -> DataFrame:
    """Return (user_id, items) for every user in the training set; `items` is empty if there are no candidates."""
    ranked_items = F.sort_array(F.collect_list(F.struct("rank", "item_id")))
    recommendations = (
        recommend_top_n(inputs)
        .groupBy("user_id")
        .agg(ranked_items.item_id.alias("items"))
    )
    known_users = inputs.train_cells.select("user_id").distinct()
    return known_users.join(recommendations, "user_id", "left").withColumn(
        "items", F.coalesce("items", F.array())
    )


def stream_answer_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    requests_dir: str | None = None,
    keep_running: bool = False,
) -> DataFrame:
    """Append exactly one response per incoming request to `answers`, using precomputed recommendations.

    The status is `ok`, `no_candidates` for a known user with no recommendations, or `unknown_user`.
    """
    inputs = Inputs(spark, data_dir, model_dir)
    workspace = Workspace(spark, output_dir)
    run_tag = inputs.fingerprint("reviews", *DICTIONARY_TABLES, *MODEL_TABLES)
    recommendations, stream = run_concurrently(
        spark,
        lambda: workspace.stage(
            "recommendation_lists", run_tag, lambda: _precompute_recommendations(inputs)
        ),
        lambda: open_stream(inputs, "rec_requests", workspace, requests_dir),
    )
    responses_table = workspace.table("answers", _RESPONSES_SCHEMA)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        responses = (
            materialize(batch_df)
            .join(recommendations, "user_id", "left")
            .selectExpr(
                "request_id",
                "user_id",
                "if(items IS NULL, 'unknown_user', if(size(items) = 0, 'no_candidates', 'ok')) AS status",
                "zeroifnull(array_size(items)) AS n_items",
                "concat_ws(',', items) AS item_ids",
            )
        )
        responses_table.append(responses, tag)

    run_batches(
        stream.dropDuplicates(["request_id"]),
        workspace,
        "answer_requests",
        process_batch,
        keep_running,
    )
    return responses_table.read()


def stream_request_followups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    requests_dir: str | None = None,
    reviews_dir: str | None = None,
    keep_running: bool = False,
) -> DataFrame:
    """Maintain `followups` with the first review a user wrote within a week after each request.

    Each micro-batch matches its new requests and recomputes the stored requests that a new review could affect.
    """
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    request_stream, review_stream = run_concurrently(
        spark,
        lambda: open_stream(inputs, "rec_requests", workspace, requests_dir),
        lambda: open_stream(inputs, "reviews", workspace, reviews_dir, _REVIEW_COLUMNS),
    )
    requests = workspace.keyed_table(
        "seen_requests", ["request_id"], cluster_by=["week"]
    )
    reviews = workspace.keyed_table("seen_reviews", ["review_id"], cluster_by=["week"])
    followups = workspace.keyed_table("followups", ["request_id"], _FOLLOWUPS_SCHEMA)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        batch_df = materialize(
            with_week(batch_df, F.coalesce("requested_at", "reviewed_at"))
        )
        new_requests = batch_df.filter("request_id IS NOT NULL").select(
            *request_stream.columns, "week"
        )
        new_reviews = batch_df.filter("review_id IS NOT NULL").select(
            *_REVIEW_COLUMNS, "week"
        )
        run_concurrently(
            spark,
            lambda: requests.upsert(new_requests, tag),
            lambda: reviews.upsert(new_reviews, tag),
        )
        followups.upsert(recompute_affected_followups(requests, reviews, batch_df), tag)

    valid_requests = request_stream.filter("user_id IS NOT NULL").dropDuplicates(
        ["request_id"]
    )
    valid_reviews = review_stream.filter(
        "user_id IS NOT NULL AND reviewed_at IS NOT NULL"
    )
    run_batches(
        valid_requests.unionByName(valid_reviews, allowMissingColumns=True),
        workspace,
        "request_followups",
        process_batch,
        keep_running,
    )
    return followups.read()
