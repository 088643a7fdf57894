"""Tests that streaming jobs match batch results regardless of arrival order or mid-batch restarts."""

import random

import pytest
from pyspark.sql import functions as F

from starsift.cli import JOBS
from starsift.operators.followups import first_review_after
from starsift.sources.tables import create_local_df
from starsift.sources.workspace import Workspace
from starsift.streaming.ratings import stream_rating_cells
from starsift.streaming.requests import stream_answer_requests, stream_request_followups
from starsift.streaming.sentiment import (
    stream_review_sentiment,
    stream_weekly_sentiment,
)
from tests.helpers import assert_matches_sql, rows

LANDING_OPTIONS = {
    "reviews": "reviews_dir",
    "rec_requests": "requests_dir",
    "review_changes": "changes_dir",
}


def test_replay_runs_multiple_batches_and_scores_each_review_once(
    spark, odd_dir, tmp_path
):
    workspace = Workspace(spark, tmp_path)
    for _ in range(2):
        stream_review_sentiment(spark, odd_dir, workspace.folder)
    assert len(workspace.table("predictions").versions()) == 3
    assert_matches_sql(
        workspace.load("predictions").drop("item_id", "loaded_at"),
        odd_dir,
        "predict_sentiment",
    )


def test_first_review_after_handles_request_bursts_across_time_scales(spark):
    rng = random.Random(0)
    timestamps = [
        rng.randrange(-3, 3) * 10 ** rng.randrange(12) + rng.randrange(3)
        for _ in range(400)
    ]
    requests = list(enumerate(timestamps[:360]))
    reviews = list(enumerate(timestamps[360:]))

    def make_events_df(records, id_col, time_col):
        events_df = create_local_df(
            spark, records, f"{id_col} bigint, at bigint"
        ).withColumn(time_col, F.timestamp_micros("at"))
        return events_df.selectExpr(
            id_col, time_col, "'guest' AS user_id", "'p' AS item_id", "5 AS rating"
        )

    result_df = first_review_after(
        make_events_df(requests, "request_id", "requested_at"),
        make_events_df(reviews, "review_id", "reviewed_at"),
    )
    later_reviews = {
        request: [
            (review_ts, review)
            for review, review_ts in reviews
            if review_ts > request_ts
        ]
        for request, request_ts in requests
    }
    assert rows(result_df, "request_id", "review_id") == [
        (request, min(matches)[1])
        for request, matches in later_reviews.items()
        if matches
    ]
