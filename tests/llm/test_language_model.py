"""Test language model scoring: exact counts, normalisation, and improvement over unigrams on held-out text."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starsift.llm import jobs, language_model
from starsift.llm.log_bilinear import Prior, ModelShape, Weights, log_probabilities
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


def tokenize(text):
    return [*split_words(text, lower=True), None]


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1


@pytest.mark.parametrize("broadcast_tokens", [0, 1_000_000])
def test_unigram_scores_match_reference_counts(
    spark, small_dir, tmp_path, monkeypatch, broadcast_tokens
):
    monkeypatch.setattr(language_model, "BROADCAST_TOKENS", broadcast_tokens)
    docs = [
        *read_sample_rows(small_dir),
        *make_edge_case_rows(),
        (7000, f"{'long' * 20} " * 500),
    ]
    counts = Counter(
        token for doc in docs if not is_held_out(doc[0]) for token in tokenize(doc[1])
    )
    total = counts.total()

    def make_expected_row(doc_id, text):
        token_counts = [counts[token] for token in tokenize(text)]
        score = sum(
            math.log10((count + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for count in token_counts
        )
        return (
            doc_id,
            is_held_out(doc_id),
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
            score,
        )

    scored_rows = jobs.language_model_scores(
        spark, write_data_dir(tmp_path, docs)
    ).collect()
    assert_rows_equal(
        [row[:6] for row in scored_rows], [make_expected_row(*doc[:2]) for doc in docs]
    )
    assert all(-math.inf < row.score < 0 for row in scored_rows)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, medium_dir):
    held_out = (
        jobs.language_model_scores(spark, medium_dir).filter("held_out").collect()
    )
    assert (
        sum(row.score - row.base_score for row in held_out)
        / sum(row.n_tokens for row in held_out)
        > 0.15
    )
    assert (
        10
        ** -(sum(row.score for row in held_out) / sum(row.n_tokens for row in held_out))
        < 5900
    )
    assert np.mean([row.score > row.base_score for row in held_out]) > 0.9


def test_symbol_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    shape = ModelShape(n_targets=2507, n_contexts=9, dimensions=4)
    weights = Weights(
        shape,
        rng.normal(0, 0.7, Weights.initial(shape, 0).matrix.shape).astype(np.float32),
    )
    prior = Prior(rng.random(2500), np.arange(2500) % 7)
    contexts = np.tile([[[3, 7]], [[0, 1]]], (1, 2500, 1))
    assert np.exp(
        log_probabilities(weights, prior, contexts, np.arange(2500))
    ).sum() == pytest.approx(1, abs=1e-5)


def test_score_matches_token_by_token_reference(spark):
    training_texts = [generate_text(n, 200) for n in range(40)]
    text = f"{generate_text(99, 30)} Unheard-of {'long' * 20}"
    model = language_model.fit_language_model(
        documents(spark, enumerate(training_texts)), n_words=50, dimensions=4
    )
    counts = Counter(
        token for training_text in training_texts for token in tokenize(training_text)
    )
    prior = model.lexicon.prior
    symbol_weights, group_weights = np.split(
        model.weights.targets.astype(float), [len(prior.masses)]
    )

    def get_symbol_and_embedding(token):
        _, symbol, feature_ids = model.lexicon.describe(pa.array([token or ""]))
        return symbol[0], model.weights.contexts[feature_ids[:, 0], :-2].sum(axis=0)

    expected_score = 0.0
    prev_token = None
    prev_prev_token = None
    for token in tokenize(text):
        predicted_embedding = (
            np.append(
                get_symbol_and_embedding(prev_token)[1],
                get_symbol_and_embedding(prev_prev_token)[1],
            )
            @ model.weights.mixers[:, :-2]
        )
        group_scores, symbol_scores = (
            masses * np.exp(targets[:, :-2] @ predicted_embedding + targets[:, -2])
            for masses, targets in (
                (np.bincount(prior.groups, prior.masses), group_weights),
                (prior.masses, symbol_weights),
            )
        )
        symbol = get_symbol_and_embedding(token)[0]
        group = prior.groups[symbol]
        p_token_given_symbol = (counts[token] + 0.5) / prior.masses[symbol]
        p_symbol_given_group = (
            symbol_scores[symbol] / symbol_scores[prior.groups == group].sum()
        )
        expected_score += math.log10(
            group_scores[group]
            / group_scores.sum()
            * p_symbol_given_group
            * p_token_given_symbol
        )
        prev_token, prev_prev_token = token, prev_token
    assert language_model.score_texts(
        documents(spark, [(1, text)]), model
    ).first().score == pytest.approx(expected_score)


def test_scores_are_independent_of_row_order_partitioning_and_batch_size(
    spark, monkeypatch
):
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 3000)
    training_docs = [
        (n % 150, generate_text(n, 100, ("en", "de")[n % 2])) for n in range(240)
    ]

    def fit_and_score(docs, n_partitions, batch_size):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", n_partitions)
        session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_size)
        model = language_model.fit_language_model(
            documents(session, docs).repartition(n_partitions), shifts=2
        )
        return rows(
            language_model.score_texts(documents(session, training_docs[:9]), model),
            "doc_id",
            "score",
        )

    assert_rows_equal(
        fit_and_score(training_docs, 1, 10_000),
        fit_and_score(training_docs[::-1], 32, 7),
        tolerance=1e-4,
    )


def test_learns_word_order_from_two_token_context(spark):
    def generate_phrases(seed, offset):
        open_ids = random.Random(seed).choices(range(8), k=100)
        return " ".join(f"open{n} and close{(n + offset) % 8}" for n in open_ids)

    model = language_model.fit_language_model(
        documents(spark, [(n, generate_phrases(n, 0)) for n in range(300)])
    )
    scored_df = language_model.score_texts(
        documents(
            spark, [(0, generate_phrases(999, 0)), (1, generate_phrases(999, 1))]
        ),
        model,
    )
    (_, matched_baseline, matched_score), (_, mismatched_baseline, mismatched_score) = (
        rows(scored_df, "doc_id", "base_score", "score")
    )
    assert matched_baseline == pytest.approx(mismatched_baseline, rel=0.01)
    assert (
        matched_score > matched_baseline / 2 and mismatched_score < matched_score - 100
    )


def test_known_and_unknown_word_probabilities_sum_to_one(spark):
    docs = [(n, generate_text(n)) for n in range(30)]
    model = language_model.fit_language_model(
        documents(spark, docs), n_words=50, n_subwords=20
    )
    token_counts = Counter(token for _, text in docs for token in tokenize(text))
    assert (model.n_tokens, model.n_types) == (token_counts.total(), len(token_counts))
    assert model.lexicon.prior.masses.sum() == token_counts.total() + 0.5 * (
        len(token_counts) + language_model.N_CLASSES
    )
    assert model.lexicon.prior.masses.min() >= 0.5

    batch_df = add_conflicting_columns(
        documents(spark, [*docs[:3], (3, None), docs[0]]),
        "row",
        "sums",
        "score",
        "token",
    )
    scores = rows(language_model.score_texts(batch_df, model), "doc_id", "score")
    assert scores[0] == scores[1]
    assert_rows_equal(
        language_model.score_texts(documents(spark, [docs[2]]), model).select(
            "doc_id", "score"
        ),
        [scores[3]],
    )


def test_saved_model_reproduces_scores_on_another_table(
    spark, tmp_path, tmp_path_factory
):
    docs = [(n, f"{generate_text(n)} {'long' * 20}") for n in range(30)]
    model_dir = str(tmp_path / "model")
    expected = rows(
        jobs.language_model_scores(
            spark, write_data_dir(tmp_path, docs), output_dir=model_dir
        )
    )
    crawl_dir = write_data_dir(tmp_path_factory.mktemp("crawl"), docs[:5])
    assert_rows_equal(
        jobs.language_model_scores(spark, crawl_dir, saved_model=model_dir),
        expected[:5],
    )


def test_empty_training_set_treats_all_tokens_as_unknown(spark):
    model = language_model.fit_language_model(documents(spark, []))
    assert language_model.score_texts(documents(spark, []), model).count() == 0
    scored_row = language_model.score_texts(
        documents(spark, [(1, "two words")]), model
    ).first()
    assert (scored_row.n_tokens, scored_row.n_known, scored_row.base_score) == (
        3,
        0,
        0.0,
    ) and scored_row.score < 0
