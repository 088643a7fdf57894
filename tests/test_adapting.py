"""Tests for adapting a saved classifier to new reviews."""

import numpy as np
import pandas as pd
import pytest
from starsift.plans.scoring import predict_sentiment
from starsift.plans.training import adapt_sentiment_model
from starsift.sources.workspace import Workspace
from tests.helpers import assert_rows_equal, rows


@pytest.mark.slow
def test_adapted_model_reduces_holdout_loss_and_is_used_for_scoring(
    spark, medium_dir, tmp_path
):
    def compute_balanced_log_loss(predictions_df):
        pdf = predictions_df.toPandas()
        return (
            -np.log((1 - pdf.label - pdf.probability).abs())
            .groupby(pdf.label)
            .mean()
            .mean()
        )

    workspace = Workspace(spark, tmp_path)
    adapted_df = adapt_sentiment_model(spark, medium_dir, workspace.folder)
    assert compute_balanced_log_loss(adapted_df) < compute_balanced_log_loss(
        workspace.child("before").load("test_predictions")
    )
    served_df = predict_sentiment(spark, medium_dir, model_dir=workspace.folder).join(
        adapted_df, "review_id", "left_semi"
    )
    assert_rows_equal(
        served_df.select("review_id", "probability"),
        adapted_df.select("review_id", "probability"),
    )
