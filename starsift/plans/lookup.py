"""Serve recommendations from a saved recommender without retraining it."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.candidates import best_unrated
from starsift.operators.collaborative import score_new_users, user_based_scores
from starsift.operators.metrics import stack
from starsift.operators.ratings import attach_item_names, item_catalog, rating_matrix
from starsift.operators.reranking import (
    NUM_RECOMMENDATIONS,
    item_sentiment,
    recommend,
    filter_scores_by_users,
)
from starsift.plans.inputs import Inputs
from starsift.plans.recommenders import SCORERS, candidates
from starsift.session import run_concurrently
from starsift.sources.schemas import REVIEW_FIELDS, require_columns
from starsift.sources.scratch import materialize
from starsift.sources.tables import create_local_df, load_table
from starsift.sources.workspace import Workspace

__all__ = ["lookup_top_five", "recommend_for_new_users"]

_RECOMMENDER_TABLES = ("affinity", "hub_cells", "item_sentiment", "catalog")


def lookup_top_five(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lists_dir: str | None = None,
    user: str | None = None,
    method: str | None = None,
) -> DataFrame:
    """Look up the top five items, without re-ranking, for each request in `rec_requests` or for a single `user`.

    `method` is "user" or "item"; by default both are returned. Results are read from `user_lists`, `item_lists`
    and `catalog` in `lists_dir`. If `lists_dir` is omitted, these tables are first written to `output_dir`.
    User IDs must match exactly, and unknown users return no rows. The lists are bucketed by `user_id`, so a
    single-user lookup reads one bucket of each, and a batch lookup does not shuffle them.
    """
    if method not in (None, *SCORERS):
        raise ValueError(f"method is {' or '.join(SCORERS)}, not {method!r}")
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark, lists_dir or output_dir)

    def save_top_items(name: str) -> None:
        workspace.table(f"{name}_lists", bucket_by="user_id").replace(
            candidates(inputs, method=name, k=NUM_RECOMMENDATIONS)
        )

    if lists_dir is None:
        run_concurrently(
            spark,
            lambda: inputs.train_cells,
            lambda: workspace.save("catalog", item_catalog(inputs.reviews)),
        )
        run_concurrently(spark, *(partial(save_top_items, name) for name in SCORERS))
    requests = inputs.requests(user)

    def lookup_top_items(name: str) -> DataFrame:
        top_items = workspace.load(f"{name}_lists")
        return requests.join(
            top_items if user is None else filter_scores_by_users(top_items, user),
            "user_id",
        )

    results = stack(
        {name: lookup_top_items(name) for name in SCORERS if method in (None, name)},
        "method",
    )
    named_results = attach_item_names(results, workspace.load("catalog"))
    return named_results.select(
        "request_id", "user_id", "method", "rank", "item_id", "item_name", "score"
    )


def _save_recommender(inputs: Inputs, workspace: Workspace) -> None:
    """Write the recommender's tables under one run ID, then commit that ID to the `recommender` table."""
    run_id = uuid.uuid4().hex

    def save_scores() -> None:
        scores = user_based_scores(inputs.train_cells)
        workspace.table("affinity").replace(scores.affinity, run_id)
        workspace.table("hub_cells").replace(scores.hub_cells, run_id)

    run_concurrently(
        inputs.spark,
        save_scores,
        lambda: workspace.table("item_sentiment").replace(
            item_sentiment(inputs.classify(inputs.labelled)), run_id
        ),
        lambda: workspace.table("catalog").replace(
            item_catalog(inputs.reviews), run_id
        ),
    )
    workspace.save(
        "recommender", create_local_df(inputs.spark, [(run_id,)], "run string")
    )


def _load_new_user_ratings(inputs: Inputs, ratings_table: str | None) -> DataFrame:
    if ratings_table is None:
        train, test = inputs.train_and_test_cells()
        return test.join(train.select("user_id").distinct(), "user_id", "left_anti")
    columns = {name: REVIEW_FIELDS[name] for name in ("user_id", "item_id", "rating")}
    ratings = require_columns(
        load_table(inputs.spark, ratings_table.removesuffix(".parquet")),
        columns,
        ratings_table,
    )
    return rating_matrix(
        ratings.selectExpr(*columns, "'' AS sentiment").filter("item_id IS NOT NULL")
    )


def recommend_for_new_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    recommender_dir: str | None = None,
    ratings_table: str | None = None,
) -> DataFrame:
    """Recommend five items to users unseen in training, without modifying the recommender in `recommender_dir`.

    Their initial ratings (user_id, item_id, rating) are read from `ratings_table`; the default is the users who
    have only held-out ratings. New users are compared only with existing users, never with each other.
    If `recommender_dir` is omitted, a recommender is first saved to `output_dir`. The result is written to
    `new_user_recommendations`.
    """
    inputs = Inputs(spark, data_dir, model_dir)
    out = Workspace(spark, output_dir)
    recommender_workspace = Workspace(spark, recommender_dir or out.folder)
    if recommender_dir is None:
        _save_recommender(inputs, recommender_workspace)
    run_id = recommender_workspace.load("recommender").first().run
    readers = (
        partial(recommender_workspace.table(name).read, as_of=run_id)
        for name in _RECOMMENDER_TABLES
    )
    affinity, hub_cells, sentiment, catalog = run_concurrently(spark, *readers)

    scores = score_new_users(
        materialize(_load_new_user_ratings(inputs, ratings_table)), affinity, hub_cells
    )
    recommendations = recommend(best_unrated(scores), sentiment, catalog).drop(
        "n_reviews", "n_positive"
    )
    return out.save("new_user_recommendations", recommendations)
