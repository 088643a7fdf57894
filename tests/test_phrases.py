"""Tests for phrase detection, plural normalization and contraction splitting on hand-computed examples."""

from math import log

import pytest
from pyspark.sql import functions as F

from starsift.functions.text import treebank_tokenize
from starsift.operators.phrases import (
    cloud_terms,
    count_unigrams_and_bigrams,
    find_phrases,
)
from starsift.plans.text import split_contractions
from starsift.sources.scratch import materialize
from starsift.sources.tables import create_local_df
from starsift.sources.workspace import Workspace
from tests.helpers import assert_rows_equal, compute_dense_tfidf, rows


def compute_ngram_counts(spark, stop_words=(), **texts_by_group):
    records = [
        (group, text) for group, texts in texts_by_group.items() for text in texts
    ]
    cleaned_df = create_local_df(spark, records, "mood string, clean_text string")
    return materialize(count_unigrams_and_bigrams(cleaned_df, stop_words, "mood"))


def test_plurals_are_normalized_per_group_and_stop_words_break_bigrams(spark):
    counts_df = compute_ngram_counts(
        spark,
        {"the"},
        good=["lid's the lids", "'glass,glas lids", "", "s"],
        bad=["lids don't"],
    )
    assert rows(counts_df) == [
        ("bad", "don't", None, 1),
        ("bad", "lids", "don't", 1),
        ("bad", "lids", None, 1),
        ("good", "glas", "lid", 1),
        ("good", "glas", None, 1),
        ("good", "glass", "glas", 1),
        ("good", "glass", None, 1),
        ("good", "lid", None, 3),
        ("good", "s", None, 1),
    ]


def test_phrase_counts_are_subtracted_from_unigram_counts(spark):
    texts = (
        ["dish soap"] * 8
        + ["dish soaps"] * 2
        + ["soap"] * 2
        + ["nice smell"]
        + ["nice"] * 26
    )
    counts_df = compute_ngram_counts(spark, good=texts, echo=["ha " * 30 + "ho"])
    phrases_df = find_phrases(counts_df, "mood")
    # Of 50 tokens, 10 are "dish" and 12 are "soap", so the contingency table is [[10, 0], [2, 38]].
    expected_score = 2 * (10 * log(10 / 2.4) + 2 * log(2 / 9.6) + 38 * log(38 / 30.4))
    assert_rows_equal(phrases_df, [("good", "dish", "soap", 10, 2.4, expected_score)])
    terms_df = cloud_terms(counts_df, phrases_df, "mood").filter("mood = 'good'")
    assert rows(terms_df, "term", "n") == [
        ("dish soap", 10),
        ("nice", 27),
        ("smell", 1),
        ("soap", 2),
    ]


def test_treebank_tokenize_splits_punctuation_and_contractions(spark):
    cases = {
        "can't,really": "ca|n't|,|really",
        "well-made and/or a.m a.m. x...y a---b": "well-made|and/or|a.m|a.m|.|x|...|y|a|--|-b",
        "it's\N{NO-BREAK SPACE}'s\tshouldn't've it’s": "it|'s|'s|shouldn't|'ve|it|’|s",
        "cannot wannabe (gonna's) a.,b [$&]": "can|not|wannabe|(|gon|na|'s|)|a.|,|b|[|$|&|]",
        " ": "",
    }
    texts_df = create_local_df(spark, [(text,) for text in cases], "text string")
    assert (
        dict(
            texts_df.select(
                "text", F.array_join(treebank_tokenize(F.col("text")), "|")
            ).collect()
        )
        == cases
    )


def test_saved_weights_match_tfidf_of_split_tokens(spark, odd_dir, tmp_path):
    expected_weights = compute_dense_tfidf(
        dict(
            rows(
                split_contractions(spark, odd_dir, str(tmp_path)), "review_id", "words"
            )
        )
    )
    workspace = Workspace(spark, tmp_path)
    assert workspace.load("vocabulary").count() == len(expected_weights.columns)
    saved_weights = {
        (row.review_id, row.term): row.weight
        for row in workspace.load("term_weights").collect()
    }
    assert saved_weights == pytest.approx(
        {key: weight for key, weight in expected_weights.stack().items() if weight}
    )
