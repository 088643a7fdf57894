"""Per-stage and end-to-end tests for the corpus pipeline. The credential is synthetic."""

import base64
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starsift.sources.scratch import materialize
from tests.llm.corpus import (
    write_data_dir,
    documents,
    reference_token_ids,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)

CLEAN_DOCS = [
    (n, generate_text(n, 150, lang), lang, f"source{n % 3}")
    for n, lang in enumerate(["en", "es"] * 30)
]
FOREIGN_LANGUAGE_DOC = (100, generate_text(100, 150, "ru"), None, "source0")
DUPLICATE_DOC = (101, CLEAN_DOCS[0][1].upper(), "en", "source1")
LEAKED_SECRET_DOC = (
    102,
    f"{generate_text(102)} {base64.b64encode(b'api_key=0123456789').decode()}",
    None,
    "source1",
)


@pytest.fixture(scope="module")
def outputs(spark):
    docs_df = documents(
        spark,
        [
            *CLEAN_DOCS,
            FOREIGN_LANGUAGE_DOC,
            DUPLICATE_DOC,
            LEAKED_SECRET_DOC,
            *make_edge_case_rows(),
        ],
    ).withColumn("n_chars", F.length("text"))
    stage_dfs = [
        add_conflicting_columns(
            docs_df,
            "score",
            "rejected",
            "fingerprint",
            "secrets",
            "size",
            "_key",
            "_original",
            "offset",
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], "")))
    return stage_dfs


def count_doc_ids(df):
    return Counter(row.doc_id for row in df.collect())


def test_all_stages_except_last_preserve_schema(outputs):
    assert all(df.dtypes == outputs[0].dtypes for df in outputs[1:-1])


def test_filters_drop_foreign_and_duplicate_documents_and_keep_clean_ones(outputs):
    filtered_ids = count_doc_ids(outputs[1])
    deduplicated_ids = count_doc_ids(outputs[2])
    assert FOREIGN_LANGUAGE_DOC[0] not in filtered_ids and 1_000_000 not in filtered_ids
    assert filtered_ids - deduplicated_ids == {DUPLICATE_DOC[0]: 1, 999_999: 1}
    assert {doc[0] for doc in CLEAN_DOCS} | {LEAKED_SECRET_DOC[0], None} <= set(
        deduplicated_ids
    )


def test_redaction_modifies_only_document_with_secret(outputs):
    (changed_row,) = set(outputs[3].collect()) - set(outputs[2].collect())
    assert (changed_row.text, changed_row.n_chars) == (
        f"{generate_text(102)} [REDACTED]",
        len(generate_text(102)) + 11,
    )
    assert count_doc_ids(outputs[3]) == count_doc_ids(outputs[2])


def test_every_sampled_copy_is_packed(outputs):
    assert max(count_doc_ids(outputs[4].filter("doc_id < 1000")).values()) == 3
    expected_token_counts = Counter()
    packed_token_counts = Counter()
    for row in outputs[4].collect():
        expected_token_counts[row.doc_id] += len(reference_token_ids(row.text, 2))
    for row in outputs[5].collect():
        packed_token_counts[row.doc_id] += len(row.ids) // 4
    assert packed_token_counts == expected_token_counts


def test_sample_data_packs_sequences_near_capacity(spark, small_dir):
    lengths_df = (
        corpus_pipeline.run(spark, small_dir)
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("fill"))
    )
    mean_length, max_length = lengths_df.agg(F.avg("fill"), F.max("fill")).first()
    assert 990 < mean_length <= max_length <= 1024


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_dir(tmp_path, [])).count() == 0
