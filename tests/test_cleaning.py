"""Tests for tokenization, part-of-speech tagging, lemmatization and text cleaning."""

from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starsift.functions import text
from starsift.kernels.text import content_token, map_tokens
from starsift.operators import lemmas
from starsift.operators.cleaning import clean_text, token_text
from starsift.operators.lemmas import Lexicon, lemmatize, tag_tokens
from starsift.operators.prepare import (
    drop_anonymous,
    drop_unlabelled,
    map_columns,
    with_label,
)
from starsift.sources.tables import create_local_df
from tests import shop
from tests.helpers import assert_rows_equal, rows


def make_lexicon(spark):
    return Lexicon(
        create_local_df(spark, shop.POS_TAGS, "token string, tag string"),
        create_local_df(spark, shop.LEMMAS, "lemma string, pos string"),
        create_local_df(
            spark, shop.LEMMA_EXCEPTIONS, "token string, pos string, lemma string"
        ),
    )


def make_untitled_reviews(spark, texts):
    records = [(review_id, None, body) for review_id, body in enumerate(texts)]
    return create_local_df(
        spark, records, "review_id bigint, title string, text string"
    )


def test_clean_text_without_lexicon(spark):
    cases = [
        ("Great!! This is NOT a bad soap.", "great bad soap", 3),
        ("Bought 2 packs, 3x better", "bought packs better", 3),
        ("well-made  (really)... !!!", "well-made really", 2),
        ("good.\nvalue", "good.\nvalue", 1),
        ("it is the", "", 1),
        ("x marks “nice” café", "marks “nice” café", 3),
        (None, "", 1),
    ]
    cleaned_df = clean_text(
        make_untitled_reviews(spark, [case[0] for case in cases]), shop.STOP_WORDS
    )
    assert_rows_equal(
        cleaned_df.select("text", "clean_text", text.word_count(F.col("clean_text"))),
        cases,
    )


def test_assigns_pos_tag_and_shortest_known_lemma(spark):
    expected = [
        ("loved", "VBD", "v", "love"),
        ("smelling", "VBG", "v", "smell"),
        ("bought", "VBD", "v", "buy"),
        ("boxes", "NNS", "n", "box"),
        ("axes", "NNS", "n", "ax"),
        ("oxen", "NNS", "n", "oxen"),
        ("cheaper", "JJR", "a", "cheap"),
        ("really", "RB", "r", "really"),
        ("might", "MD", "n", "might"),
        ("zorbs", "NN", "n", "zorbs"),
    ]
    lexicon = make_lexicon(spark)
    tagged_df = tag_tokens(
        create_local_df(spark, [row[:1] for row in expected], "token string"),
        lexicon.tags,
    )
    assert_rows_equal(
        lemmatize(tagged_df, lexicon.lemmas, lexicon.exceptions), expected
    )


def test_lexicon_over_broadcast_limit_gives_same_result(spark, monkeypatch):
    reviews_df = make_untitled_reviews(
        spark, [*shop.EDGE_CASE_TEXTS, "Loved, LOVED the boxes; were cheaper!"]
    )
    broadcast_result = rows(
        clean_text(reviews_df, shop.STOP_WORDS, make_lexicon(spark))
    )
    monkeypatch.setattr(lemmas, "MAX_BROADCAST_ROWS", 3)
    large_lexicon = make_lexicon(spark)

    assert large_lexicon.broadcast is None
    assert (
        rows(clean_text(reviews_df, shop.STOP_WORDS, large_lexicon)) == broadcast_result
    )
    assert broadcast_result[-1][-1] == "love love box be cheap"


@pytest.mark.parametrize("broadcast_rows", [None, 3, 1000])
def test_all_cleaning_paths_drop_tokens_with_recent_unicode_digits(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(lemmas, "MAX_BROADCAST_ROWS", broadcast_rows)
    reviews_df = make_untitled_reviews(
        spark, ["soap ab\N{KAWI DIGIT ZERO} cd\N{TANGSA DIGIT ZERO} lid"]
    )
    assert rows(
        clean_text(reviews_df, (), broadcast_rows and make_lexicon(spark)), "clean_text"
    ) == [("soap lid",)]


def test_batch_and_column_tokenizers_agree(spark):
    reviews_df = make_untitled_reviews(spark, shop.EDGE_CASE_TEXTS[1:])
    native_expr = F.array_join(text.content_tokens(F.col("text"), shop.STOP_WORDS), " ")
    assert_rows_equal(
        reviews_df.select("text", token_text(F.col("text"), shop.STOP_WORDS)),
        reviews_df.select("text", native_expr),
    )


@given(st.lists(st.text("aB1 .'\né", max_size=12), min_size=1, max_size=6))
def test_batch_cleaning_matches_row_by_row_cleaning(texts):
    clean_token = partial(content_token, {"ab"})
    expected = [
        " ".join(filter(None, map(clean_token, doc.split(" ")))) for doc in texts
    ]
    assert map_tokens(pa.array(texts), clean_token).to_pylist() == expected


def test_drops_only_nulls_and_requires_exact_match_for_positive_label(spark):
    records = [
        (1, "ann", "Positive"),
        (2, "", "positive"),
        (3, None, "Positive"),
        (4, "bob", None),
        (5, "cat", ""),
    ]
    reviews_df = create_local_df(
        spark, records, "review_id int, user_id string, sentiment string"
    )
    labelled_df = map_columns(
        with_label(drop_anonymous(drop_unlabelled(reviews_df))),
        {"review_id": "id", "label": "y"},
    )
    assert labelled_df.columns == ["id", "y"]
    assert rows(labelled_df) == [(1, 1), (2, 0), (5, 0)]


def test_large_batch_is_tokenized_in_chunks(monkeypatch):
    chunk_sizes, original_split = [], pc.split_pattern
    monkeypatch.setattr(
        pc,
        "split_pattern",
        lambda chunk, pattern: chunk_sizes.append(chunk.nbytes)
        or original_split(chunk, pattern),
    )
    texts = [f"soap {i % 7} " + "lid" * 100 for i in range(30_000)]
    assert map_tokens(pa.array(texts), str.upper).to_pylist() == [
        doc.upper() for doc in texts
    ]
    assert max(chunk_sizes) <= 2 << 20
