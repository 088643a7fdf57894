"""Tests for publishing releases, resuming interrupted jobs and serving requests."""

import pytest

from starsift.errors import MissingTableError
from starsift.plans.lookup import lookup_top_five, recommend_for_new_users
from starsift.plans.profile import profile_reviews
from starsift.plans.scoring import (
    explain_predictions,
    item_sentiment,
    monthly_model_drift,
    rescore_with_new_model,
)
from starsift.sources.workspace import Workspace
from tests import shop
from tests.helpers import assert_matches_sql, assert_rows_equal, rows


def test_scoring_handles_empty_lexicons_and_intercept_only_model(spark, tmp_path):
    empty_tables = dict.fromkeys(
        ["stop_words", "word_tags", "word_lemmas", "word_exceptions", "model_terms"], []
    )
    data_dir = shop.write(
        tmp_path, saved_models=[(1, "constant", -0.5)], **empty_tables
    )
    for job in (explain_predictions, monthly_model_drift, rescore_with_new_model):
        assert_matches_sql(job(spark, data_dir), data_dir, job.__name__)


def test_profile_reviews_writes_all_report_tables(spark, odd_dir, tmp_path):
    profile_reviews(spark, odd_dir, str(tmp_path))
    for table_name in (
        "column_profile",
        "length_histogram",
        "value_shares",
        "top_words_by_sentiment",
    ):
        assert_matches_sql(
            Workspace(spark, tmp_path).load(table_name), odd_dir, table_name
        )


def test_lookup_top_five_filters_stored_lists_by_user_and_method(
    spark, odd_dir, tmp_path
):
    all_users_df = lookup_top_five(spark, odd_dir, str(tmp_path))
    user_df = lookup_top_five(
        spark, "", lists_dir=str(tmp_path), user="u3", method="item"
    )
    assert user_df.count() == 5
    assert_rows_equal(
        user_df.drop("request_id"),
        all_users_df.filter("user_id = 'u3' AND method = 'item'").drop("request_id"),
    )
    with pytest.raises(MissingTableError, match="user_lists"):
        lookup_top_five(spark, odd_dir, lists_dir=odd_dir)
