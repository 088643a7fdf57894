"""Test importance resampling against a reference implementation that hashes each feature individually."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import importance, jobs
from starsift.llm.hashed_features import FeatureHasher
from tests.helpers import assert_rows_equal, rows
from tests.llm.corpus import (
    write_data_dir,
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)

COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def split_words(text):
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def hash_ngrams(text, max_words, n_buckets=10_000):
    words = split_words(text)
    ngrams = (
        " ".join(words[start : start + n])
        for n in range(1, max_words + 1)
        for start in range(len(words) - n + 1)
    )
    return [zlib.crc32(ngram.encode()) % n_buckets for ngram in ngrams]


def reference_importance_scores(docs, targets, max_words, percent=10):
    features = [hash_ngrams(text, max_words) for _, text, *_ in docs]
    raw_counts = Counter(bucket for buckets in features for bucket in buckets)
    target_counts = Counter(
        bucket for text in targets for bucket in hash_ngrams(text, max_words)
    )
    n_raw = raw_counts.total() + 10_000
    n_target = target_counts.total() + 10_000
    log_ratios = [
        math.floor(
            1000
            * math.log(
                (target_counts[b] + 1) * n_raw / ((raw_counts[b] + 1) * n_target)
            )
        )
        for b in range(10_000)
    ]

    results = []
    for (doc_id, *_), buckets in zip(docs, features):
        weight = sum(log_ratios[bucket] for bucket in buckets) // max(len(buckets), 1)
        id_hash = int(
            hashlib.sha256(
                f"2024:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        results.append([doc_id, len(buckets), weight, weight + gumbel_noise, None])
    eligible = [
        result
        for result, (_, text, *_) in zip(results, docs)
        if len(split_words(text)) >= 20
    ]
    eligible.sort(
        key=lambda result: (-result[3], result[0] is None, result[0], result[1])
    )
    for rank, result in enumerate(eligible[: percent * len(eligible) // 100], 1):
        result[4] = rank
    return results


def make_texts_df(spark, texts):
    return documents(spark, [(None, text) for text in texts])


def test_job_matches_reference_implementation(spark, medium_dir):
    targets = pq.read_table(f"{medium_dir}/benchmark.parquet")["text"].to_pylist()
    result_df = jobs.importance_sample(spark, medium_dir)
    assert result_df.dtypes == [(name, "bigint") for name in COLUMNS]
    assert_rows_equal(
        result_df, reference_importance_scores(read_sample_rows(medium_dir), targets, 1)
    )


@pytest.mark.parametrize(("max_words", "head_size"), [(1, 50), (2, 1), (2, 5000)])
def test_edge_case_ranks_are_independent_of_head_size(spark, max_words, head_size):
    data = [
        *(
            (n, generate_text(n % 40, 15 + n % 20, "de" if n % 3 else "en"))
            for n in range(-5, 90)
        ),
        *make_edge_case_rows(),
    ]
    targets = [generate_text(1, lang="de"), None, "", "École 漢字"]
    docs_df = add_conflicting_columns(
        documents(spark, data),
        "score",
        "rank",
        "weight",
        "n_words",
        "_above",
        "_fields",
    )
    model = importance.fit_importance(
        docs_df, make_texts_df(spark, targets), max_words=max_words, head_size=head_size
    )
    assert max(len(model.hasher.words), len(model.hasher.pair_keys)) <= head_size
    assert (len(model.hasher.pair_keys) > 0) == (head_size == 5000)
    ranked_df = importance.rank_sampled(
        importance.score_documents(docs_df, model), percent=90
    )
    assert_rows_equal(
        ranked_df.select(*COLUMNS),
        reference_importance_scores(data, targets, max_words, percent=90),
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("aAb1 _\n@[`{é\x00\x80", max_size=12), min_size=1, max_size=4))
def test_head_and_tail_feature_buckets_match_reference(texts):
    head_features = ([b"a", b"b", "é".encode()], [b"a", b"b", b"a"], [b"b", b"b", b"1"])
    hasher = FeatureHasher.with_head(
        97, True, *(pa.array(column, pa.binary()) for column in head_features)
    )
    buckets_by_ngram_size = [
        np.split(buckets, counts.cumsum()[:-1])
        for buckets, counts in hasher.hash_texts(pa.array(texts))
    ]
    assert [
        [*unigrams, *bigrams] for unigrams, bigrams in zip(*buckets_by_ngram_size)
    ] == [hash_ngrams(text, 2, 97) for text in texts]


def test_ties_at_cutoff_prefer_lower_doc_ids(spark):
    scored_rows = [
        (None, 20, 20, 5),
        (9, 20, 20, 5),
        (3, 20, 20, 5),
        (3, 20, 20, 5),
        (7, 20, 20, 6),
        (1, 19, 19, 9),
    ]
    scored_df = spark.createDataFrame(
        scored_rows, "doc_id bigint, n_words bigint, n_features bigint, score bigint"
    )
    ranked_rows = rows(importance.rank_sampled(scored_df, percent=79), "doc_id", "rank")
    assert ranked_rows == [(1, None), (3, 2), (3, 3), (7, 1), (9, None), (None, None)]


def test_resample_favours_target_distribution_and_preserves_columns(spark):
    data = [
        (n, generate_text(n, lang=lang), lang)
        for n, lang in enumerate(["en", "es", "ru", "de"] * 50)
    ]
    docs_df = add_conflicting_columns(documents(spark, data), "rank", "document")
    model = importance.fit_importance(
        docs_df,
        make_texts_df(spark, [generate_text(-n, 5000, "de") for n in range(1, 20)]),
    )
    sampled_df = importance.resample(docs_df, model)
    assert sampled_df.columns == docs_df.columns
    language_counts = Counter(rows(sampled_df, "lang", "rank"))
    assert language_counts.total() == 20
    assert language_counts["de", "mine"] >= 8


def test_saved_model_with_incremental_update_matches_full_fit(spark, tmp_path):
    initial_rows = [(n, generate_text(n % 9, 30)) for n in range(60)]
    new_rows = make_edge_case_rows()
    targets = [generate_text(1), None]
    model_dir = str(tmp_path / "model")
    model = importance.fit_importance(
        documents(spark, initial_rows), make_texts_df(spark, targets)
    )
    importance.save_importance_model(
        spark,
        importance.update_raw_counts(model, documents(spark, new_rows)),
        model_dir,
    )
    result_df = jobs.importance_sample(
        spark,
        write_data_dir(tmp_path, [*initial_rows, *new_rows]),
        saved_model=model_dir,
    )
    assert_rows_equal(
        result_df, reference_importance_scores([*initial_rows, *new_rows], targets, 2)
    )


def test_kl_divergence_decreases_for_on_target_sample_and_increases_for_off_target_sample(
    spark,
):
    # The two words hash to different buckets (n_buckets=2), so the smoothed target distribution is 3/4 and 1/4.
    raw_df, on_target_df, off_target_df = (
        make_texts_df(spark, texts)
        for texts in (["a a", "d d", None], ["a a"], ["d d"])
    )
    model = importance.fit_importance(raw_df, on_target_df, n_buckets=2, max_words=1)
    reductions = [
        importance.kl_reduction(model, sampled_df)
        for sampled_df in (raw_df, on_target_df, off_target_df)
    ]
    log_ratio_high = math.log(3 / 2)
    log_ratio_low = math.log(1 / 2)
    assert reductions == pytest.approx(
        [
            0,
            (3 * log_ratio_high + log_ratio_low) / 4,
            (3 * log_ratio_low + log_ratio_high) / 4,
        ]
    )


def test_empty_input_yields_zero_log_ratios_and_empty_sample(spark, tmp_path):
    empty_df = documents(spark, [])
    importance.save_importance_model(
        spark, importance.fit_importance(empty_df, empty_df), str(tmp_path)
    )
    model = importance.load_importance_model(spark, str(tmp_path))
    assert not model.gains.any()
    assert importance.resample(empty_df, model).count() == 0
    with pytest.raises(ValueError, match="max_words"):
        importance.fit_importance(empty_df, empty_df, max_words=3)
