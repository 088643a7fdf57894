"""Test the held-out accuracy and rejection behaviour of language identification."""

import zlib
from itertools import groupby

import numpy as np
import pytest

import corpus_pipeline
from starsift.llm import jobs, language
from tests.helpers import assert_rows_equal, rows
from tests.llm.corpus import (
    write_data_dir,
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
    split_words,
)

TRAINING_DOCS = [
    (n, generate_text(n, 30 + 3 * n, lang), lang)
    for lang in ("en", "es")
    for n in range(60)
]


@pytest.fixture(scope="module")
def profiles(spark):
    return language.fit_language_profiles(
        documents(spark, [*TRAINING_DOCS, *make_edge_case_rows(), (0, "123", "xx")])
    )


def test_classifies_held_out_documents_accurately_and_accepts_typical_documents(
    spark, medium_dir
):
    ground_truth = {
        doc_id: (split_words(text), lang)
        for doc_id, text, lang, _ in read_sample_rows(medium_dir)
    }
    predictions = jobs.document_languages(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == ground_truth[row.doc_id][1]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.97
    )
    assert all(0 < row.score <= 1 for row in predictions) and len(predictions) == len(
        ground_truth
    )
    assert not [
        row
        for row in predictions
        if row.rejected and len(set(ground_truth[row.doc_id][0])) >= 30
    ]


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    relabelled_docs = [
        (n, text, "zz" if zlib.crc32(str(n).encode()) % 3 == 1 else lang)
        for n, text, lang in TRAINING_DOCS
    ]
    original_dir, relabelled_dir = (
        write_data_dir(tmp_path_factory.mktemp("docs"), docs)
        for docs in (TRAINING_DOCS, relabelled_docs[::-1])
    )
    assert rows(jobs.document_languages(spark, original_dir)) == rows(
        jobs.document_languages(spark, relabelled_dir)
    )


def test_rejects_only_unknown_languages_at_any_text_length(spark, profiles):
    docs = [
        (n, generate_text(1000 + n, n, lang), lang)
        for lang in ("en", "es", "de", "ru")
        for n in (15, 60, 400, 5000)
    ]
    for row in language.identify_language(documents(spark, docs), profiles).collect():
        assert row.rejected == (row.lang in ("de", "ru"))
        assert row.lang_pred == row.lang or (
            row.rejected and row.lang_pred in ("en", "es")
        )


def test_multi_script_language_gets_centroids_for_each_script(spark):
    docs_df = documents(
        spark,
        [(n, generate_text(n, 200, "ru" if n % 4 else "de"), "sr") for n in range(120)],
    )
    single_centroid, multi_centroid = (
        language.fit_language_profiles(docs_df, n_centroids) for n_centroids in (1, 4)
    )
    assert next(multi_centroid.blocks()).languages == ["sr"] * 4
    min_scores = [
        min(rows(language.identify_language(docs_df, model), "score"))[0]
        for model in (single_centroid, multi_centroid)
    ]
    assert min_scores[0] < 0.5 < 0.75 < min_scores[1]


def test_handles_edge_case_rows_and_conflicting_columns(spark, profiles):
    docs_df = add_conflicting_columns(
        documents(spark, make_edge_case_rows(10)), "score", "REJECTED", "_fields"
    )
    result_df = language.identify_language(docs_df, profiles)
    assert rows(profiles.languages, "lang") == [("en",), ("es",)]
    assert result_df.count() == docs_df.count() and rows(
        result_df.select("_fields").distinct()
    ) == [("mine",)]
    expected_undetermined = [(n, 0.0, True) for n in (10, 11, 12, 16)]
    assert (
        rows(result_df.filter("lang_pred = 'und'"), "doc_id", "score", "rejected")
        == expected_undetermined
    )

    identified_df = language.drop_unidentified(docs_df, profiles)
    assert identified_df.columns == docs_df.columns
    assert rows(identified_df.filter("length(text) > 100"), "doc_id") == [
        (9,),
        (9,),
        (9,),
        (17,),
        (None,),
    ]


@pytest.mark.parametrize("lessons", [TRAINING_DOCS, []])
def test_saved_profiles_reproduce_predictions_on_unlabelled_data(
    spark, tmp_path, lessons
):
    model_dir = str(tmp_path / "profiles")
    crawl_dir = str(tmp_path / "crawl")
    expected = rows(
        jobs.document_languages(
            spark, write_data_dir(tmp_path, lessons), output_dir=model_dir
        )
    )
    documents(spark, lessons).drop("lang").write.parquet(
        f"{crawl_dir}/documents.parquet"
    )
    assert (
        rows(jobs.document_languages(spark, crawl_dir, saved_model=model_dir))
        == expected
    )


def test_prediction_uses_full_text(spark, profiles):
    docs_df = documents(
        spark, [(1, f"{generate_text(1, 5) * 5000} {generate_text(2, 3000, 'es')}")]
    )
    assert language.identify_language(docs_df, profiles).first().lang_pred == "es"


def test_ties_are_broken_by_language_sort_order(spark):
    docs_df = documents(spark, [(1, "same words", "b"), (2, "same words", "a")])
    assert (
        rows(
            language.identify_language(
                docs_df, language.fit_language_profiles(docs_df)
            ),
            "lang_pred",
        )
        == [("a",)] * 2
    )


def test_empty_training_set_yields_undetermined_language(spark):
    empty_df = documents(spark, [])
    empty_profiles = language.fit_language_profiles(empty_df)
    assert language.identify_language(empty_df, empty_profiles).count() == 0
    result_df = language.identify_language(
        documents(spark, [(1, "words")]), empty_profiles
    )
    assert rows(result_df, "lang_pred", "score", "rejected") == [("und", 0.0, True)]


def test_scores_many_languages_in_blocks(spark):
    training_docs = [(n, generate_text(n, 40), f"dialect {n}") for n in range(300)]
    docs_df = add_conflicting_columns(
        documents(spark, [*training_docs, (300, None)]), "_verdict", "_rival"
    )
    model = language.fit_language_profiles(docs_df)
    assert [len(block.languages) for block in model.blocks()] == [256, 44]
    predictions = rows(
        language.identify_language(docs_df, model), "doc_id", "lang_pred"
    )
    assert predictions == [*((n, lang) for n, _, lang in training_docs), (300, "und")]
    assert rows(corpus_pipeline.keep_known_languages(spark, docs_df, "")) == rows(
        docs_df.filter("doc_id < 300")
    )


def test_predictions_match_dense_tfidf_cosine_similarity(spark):
    def count_hashed_ngrams(text):
        segments = (
            "".join(chars) if is_letter else " "
            for is_letter, chars in groupby(f" {text.lower()} ", str.isalpha)
        )
        normalized_text = "".join(segments)
        vector = np.zeros(language.N_FEATURES)
        for start in range(len(normalized_text)):
            ngram_hash = 0
            for character in normalized_text[start : start + language.MAX_NGRAM_LENGTH]:
                ngram_hash = (ngram_hash ^ ord(character)) * 0x9E3779B1 % 2**32
                vector[ngram_hash >> 32 - language.FEATURE_BITS] += 1
        return vector

    def l2_normalize(matrix):
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

    texts = [
        generate_text(-1),
        generate_text(-2, 9, "es").upper(),
        f"{generate_text(-3, 20)}, 42 {generate_text(-4, 25, 'es')}",
        generate_text(-5, 30, "de"),
    ]
    x_train, x_test = (
        np.array(list(map(count_hashed_ngrams, corpus)))
        for corpus in ([text for _, text, _ in TRAINING_DOCS], texts)
    )
    idf = np.log((1 + len(x_train)) / (1 + np.count_nonzero(x_train, axis=0))) + 1
    x_train, x_test = (
        l2_normalize((1 + np.log(matrix.clip(1))) * (matrix > 0) * idf)
        for matrix in (x_train, x_test)
    )
    similarities = x_test @ l2_normalize(x_train.reshape(2, 60, -1).sum(axis=1)).T

    model = language.fit_language_profiles(
        documents(spark, TRAINING_DOCS), centroids_per_language=1
    )
    result_df = language.identify_language(
        documents(spark, enumerate(texts)), model
    ).select("doc_id", "lang_pred", "score")
    assert_rows_equal(
        result_df,
        [
            (n, ("en", "es")[row.argmax()], row.max())
            for n, row in enumerate(similarities)
        ],
        tolerance=1e-5,
    )
