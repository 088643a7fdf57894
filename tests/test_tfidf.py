"""Tests for term extraction, TF-IDF weights and sparse vectors."""

from collections import Counter

import pyarrow as pa
import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from starsift.functions.text import WORDS
from starsift.functions.vectors import interpolate, project_vector, to_ml_vector
from starsift.kernels.terms import find_terms
from starsift.models.features import Dataset, FeatureSpace
from starsift.models.linear import LinearModel
from starsift.operators import terms
from starsift.operators.splits import Split
from starsift.operators.terms import Analyzer
from starsift.operators.tfidf import apply_tfidf, fit_tfidf
from starsift.sources.tables import create_local_df
from tests.helpers import assert_rows_equal, compute_dense_tfidf, rows, extract_ngrams

TEXTS = dict(
    enumerate(
        [
            "good soap good",
            "bad the soap",
            "soap",
            "",
            "the",
            "a\tb\nc d",
            "good soap good",
        ]
    )
)
ANALYZER = Analyzer({"the"})


def documents(spark, texts):
    return create_local_df(
        spark, list(texts.items()), "review_id bigint, clean_text string"
    )


@pytest.fixture(params=["broadcast", "blocks"])
def either_lookup(request, monkeypatch):
    if request.param == "blocks":
        monkeypatch.setattr(terms, "MAX_BROADCAST_BYTES", -1)
        monkeypatch.setattr(terms, "BLOCK_BYTES", 40)


@given(st.lists(st.text("ab \t\n ", max_size=14), max_size=5), st.integers(1, 3))
def test_ngrams_do_not_cross_document_boundaries(texts, max_n):
    result = find_terms(pa.array(texts, pa.string()), ["b"], (1, max_n))
    expected = [
        (row, term)
        for row, text in enumerate(texts)
        for term in extract_ngrams(text, ["b"], max_n)
    ]
    assert Counter(
        zip(result.rows.tolist(), result.distinct.take(result.codes).to_pylist())
    ) == Counter(expected)


def test_terms_column_lists_unigrams_then_bigrams(spark):
    terms_df = documents(spark, TEXTS).select("review_id", ANALYZER.terms())
    assert rows(terms_df) == [
        (review_id, extract_ngrams(text, ["the"])) for review_id, text in TEXTS.items()
    ]


def test_term_in_every_document_has_nonzero_weight(spark):
    docs_df = documents(spark, {1: "good soap good", 2: "bad soap", 3: "soap"})
    unigram_analyzer = Analyzer((), WORDS)
    vocabulary_df = fit_tfidf(docs_df, unigram_analyzer)
    assert_rows_equal(
        vocabulary_df, [("bad", 1, 1.693147), ("good", 1, 1.693147), ("soap", 3, 1.0)]
    )
    assert rows(fit_tfidf(docs_df, unigram_analyzer, min_df=2), "term") == [("soap",)]

    unseen_df = documents(spark, {4: "soap unseen", 5: "unseen"})
    assert_rows_equal(
        apply_tfidf(unseen_df, vocabulary_df, unigram_analyzer), [(4, "soap", 1, 1.0)]
    )


def test_weights_and_vectors_match_dense_tfidf(spark, either_lookup):
    docs_df = documents(spark, TEXTS)
    expected = [
        (*cell, weight)
        for cell, weight in compute_dense_tfidf(TEXTS, ["the"]).stack().items()
        if weight
    ]
    feature_space = FeatureSpace.fit(docs_df, ANALYZER)
    feature_names = dict(rows(feature_space.vocabulary, "feature", "term"))
    vectors_df = feature_space.vectorize(docs_df)
    entries = rows(vectors_df.select("review_id", F.explode("vector")))

    assert list(feature_names) == list(range(feature_space.size))
    assert_rows_equal(
        apply_tfidf(docs_df, feature_space.vocabulary, ANALYZER).drop("tf"), expected
    )
    assert_rows_equal(
        [
            (review_id, feature_names[feature], weight)
            for review_id, feature, weight in entries
        ],
        expected,
    )
    assert vectors_df.filter(
        "map_keys(vector) = sort_array(map_keys(vector))"
    ).count() == len(TEXTS)
    assert [entry[1:] for entry in entries if entry[0] == 0] == [
        entry[1:] for entry in entries if entry[0] == 6
    ]


def test_linear_model_ignores_unknown_terms(spark, either_lookup):
    weights = [
        ("good", 3.0, 1.0),
        ("bad", 4.0, -2.0),
        ("good bad", 12.0, -1.0),
        ("soap", 0.0, 9.0),
    ]
    model = LinearModel(
        "toy",
        0.0,
        create_local_df(spark, weights, "term string, idf double, coef double"),
        ["the"],
    )
    docs_df = documents(
        spark, {1: "bad new good", 2: "good the bad", 3: "soap", 4: "", 5: "good"}
    )

    inspected_df = model.inspect(docs_df.withColumn("seen_at", F.current_timestamp()))
    margin = F.log(F.col("probability") / (1 - F.col("probability")))
    assert_rows_equal(
        inspected_df.select(
            "review_id", margin, "prediction", "words", "unknown_words"
        ),
        [
            (1, -1.0, 0, 3, 1),
            (2, -17 / 13, 0, 2, 0),
            (3, 0.0, 0, 1, 0),
            (4, 0.0, 0, 0, 0),
            (5, 1.0, 1, 1, 0),
        ],
    )
    assert_rows_equal(
        model.most_negative_terms(docs_df, 1),
        [(1, 1, "bad", -1.6), (2, 1, "good bad", -12 / 13)],
    )


def test_vocabulary_can_be_fitted_on_train_split_only(spark):
    docs_df = documents(spark, {i: f"word{i}" for i in range(20)}).withColumn(
        "label", F.lit(1)
    )
    dataset = Dataset.prepare(docs_df, ANALYZER, Split(0.5, 1), fit_on="train")
    assert 0 < dataset.space.size == dataset.train.count() < 20
    assert dataset.test.filter("size(vector) > 0").isEmpty()


def test_vector_arithmetic(spark):
    records = [
        (1, {1: 1.0, 4: 2.0}, {0: 4.0, 4: 6.0}, 0.25),
        (2, {}, {}, 0.5),
        (3, {2: 1.0}, {5: 1.0}, 0.0),
    ]
    pairs_df = create_local_df(
        spark,
        records,
        "id int, a map<bigint, double>, b map<bigint, double>, gap double",
    )

    def evaluate(column):
        return [row[1] for row in rows(pairs_df.select("id", column))]

    assert evaluate(interpolate(pairs_df.a, pairs_df.b, pairs_df.gap)) == [
        {0: 1.0, 1: 0.75, 4: 3.0},
        {},
        {2: 1.0},
    ]
    projection = spark.sparkContext.broadcast(
        (np.array([1, 2, 4]), np.array([1, 0, 1]), np.array([0.5, 1, 2]))
    )
    assert evaluate(project_vector(pairs_df.a, projection)) == [{1: 4.5}, {}, {0: 1.0}]
    assert evaluate(to_ml_vector(pairs_df.a, 6)) == [
        SparseVector(6, record[1]) for record in records
    ]
