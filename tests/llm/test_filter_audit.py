"""Test the filter audit against a brute-force reference that applies the filters in every order."""

import re
from collections import Counter
from itertools import permutations

import duckdb
import pytest

from starsift.llm import jobs
from starsift.llm.filter_audit import (
    audit_filters,
    rank_orders_by_cost,
    trace_documents,
)
from tests.helpers import assert_rows_equal, rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
    split_words,
)


def make_labels_df(spark, labels):
    return spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")


def get_failed_filters(doc_id, text, docs):
    text, words = text or "", split_words(text)
    duplicate_ids = [
        other_id
        for other_id, other_text, *_ in docs
        if (other_text or "") == text and other_id is not None
    ]
    failures = (
        len(words) < 50,
        100 * len(set(words)) < 65 * len(words),
        100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        re.search("[#$%&*|]", text),
        any(doc_id is None or other_id < doc_id for other_id in duplicate_ids),
    )
    return {letter for letter, failed in zip("ABCDE", failures) if failed}


def reference_filter_audit(docs, labels):
    quality_ids, toxic_ids = (
        {label[0] for label in labels if label[column] == 1} - {None}
        for column in (1, 2)
    )
    filter_results = [
        (source or "", doc_id, get_failed_filters(doc_id, text, docs))
        for doc_id, text, _, source in docs
    ]
    steps, shapley = [], Counter()
    for group in {group for group, _, _ in filter_results}:
        group_docs = [
            (doc_id, failures)
            for doc_group, doc_id, failures in filter_results
            if doc_group == group
        ]
        for order in map("".join, permutations("ABCDE")):
            remaining_docs = group_docs
            for step, letter in enumerate(order, 1):
                removed_ids = [
                    doc_id for doc_id, failures in remaining_docs if letter in failures
                ]
                remaining_docs = [
                    (doc_id, failures)
                    for doc_id, failures in remaining_docs
                    if letter not in failures
                ]
                failure_sets = [
                    failures for _, failures in group_docs if letter in failures
                ]
                removed_by_label = (
                    sum(doc_id in labelled_ids for doc_id in removed_ids)
                    for labelled_ids in (quality_ids, toxic_ids)
                )
                counts = (
                    len(remaining_docs),
                    len(removed_ids),
                    len(failure_sets) - len(removed_ids),
                    failure_sets.count({letter}),
                    *removed_by_label,
                )
                steps.append((group, order, step, *counts))
                shapley[group, letter] += len(removed_ids)
    return [
        (group, order, step, *counts, shapley[group, order[step - 1]])
        for group, order, step, *counts in steps
    ]


def make_numbered_words(n_words, n_distinct):
    return " ".join(f"w{min(n, n_distinct - 1)}" for n in range(n_words))


def test_audit_matches_reference_for_edge_cases_and_threshold_boundaries(spark):
    boundary_texts = [
        make_numbered_words(*sizes)
        for sizes in ((49, 49), (50, 50), (100, 65), (100, 64))
    ]
    boundary_texts += [
        "A" + "😀" * 19,
        "A" + "😀" * 18,
        "É" * 9,
        generate_text(1) + " |",
        "BUY $$ " * 40,
        "BUY $$ " * 40,
        "",
        generate_text(-4),
    ]
    docs = [
        *(
            (n, text, None, ("a", "", "b")[n % 3])
            for n, text in enumerate(boundary_texts)
        ),
        *make_edge_case_rows(),
    ]
    docs += [(None, "no id", None, "a")] * 2
    labels = [
        (0, 1, 0),
        (0, 1, 1),
        (3, None, 1),
        (8, 0, None),
        (9, 1, 1),
        (999_999, 1, 0),
        (None, 1, 1),
        (77, 1, 1),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, docs), "part", "mask", "words", "quality", "origin"
    )
    assert_rows_equal(
        audit_filters(
            docs_df, add_conflicting_columns(make_labels_df(spark, labels), "part")
        ),
        reference_filter_audit(docs, labels),
    )


def test_job_matches_equivalent_sql(spark, medium_dir):
    with duckdb.connect() as conn:
        for table in ("documents", "labels"):
            conn.read_parquet(f"{medium_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(jobs.FILTER_INTERACTIONS_SQL)
        result_df = jobs.filter_interactions(spark, medium_dir)
        assert result_df.dtypes == list(
            zip(expected.columns, ["string", "string", "int", *["bigint"] * 7])
        )
        assert_rows_equal(result_df, expected.fetchall())


def test_custom_rules_and_grouping_work_beyond_cte_recursion_row_limit(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.cteRecursionRowLimit", 3)
    docs_df = documents(
        session, [(1, "x", "en"), (2, "x", "en"), (3, "y", "en"), (4, "y", "en")]
    )
    audit_df = audit_filters(
        docs_df,
        make_labels_df(session, [(2, 1, 0)]),
        {"x": "nullif(text, 'y') = 'x'"},
        "c",
        "lang",
    )
    assert rows(audit_df) == [
        ("en", "cx", 1, 2, 2, 0, 1, 1, 0, 3),
        ("en", "cx", 2, 1, 1, 1, 1, 0, 0, 3),
        ("en", "xc", 1, 2, 2, 0, 1, 1, 0, 3),
        ("en", "xc", 2, 1, 1, 1, 1, 0, 0, 3),
    ]


def test_audit_handles_empty_input_and_rejects_duplicate_filter_letters(spark):
    docs_df = documents(spark, [])
    labels_df = make_labels_df(spark, [])
    assert audit_filters(docs_df, labels_df).collect() == []
    with pytest.raises(ValueError, match="letter"):
        audit_filters(docs_df, labels_df, copy_letter="A")


@pytest.mark.parametrize("order", ["EDCBA", "DB"])
def test_trace_reports_first_failed_filter_per_document(spark, order):
    texts = [
        generate_text(1),
        generate_text(1),
        generate_text(2).upper() + " #",
        "a " * 60,
        "$",
    ]
    data = [
        *((n, text, "en", "web") for n, text in enumerate(texts)),
        *make_edge_case_rows(),
    ]
    expected = []
    for doc_id, text, _, source in data:
        failures = "".join(
            letter
            for letter in order
            if letter in get_failed_filters(doc_id, text, data)
        )
        expected.append(
            (
                doc_id,
                source or "",
                failures,
                failures[:1] or None,
                order.index(failures[0]) + 1 if failures else None,
            )
        )
    assert_rows_equal(
        trace_documents(
            add_conflicting_columns(documents(spark, data), "fails", "step", "mask"),
            order,
        ),
        expected,
    )
    assert trace_documents(documents(spark, []), order).collect() == []


@pytest.mark.parametrize("order", ["", "AA", "AZ"])
def test_trace_rejects_invalid_filter_order(spark, order):
    with pytest.raises(ValueError, match="each once"):
        trace_documents(documents(spark, []), order)


def test_lowest_cost_order_runs_cheap_filter_before_more_selective_expensive_filter(
    spark,
):
    docs_df = documents(spark, list(enumerate(["x", "xx", "xy", "z"])))
    audit_df = audit_filters(
        docs_df,
        make_labels_df(spark, []),
        {"X": "text LIKE '%x%'", "Y": "text LIKE '%y%'"},
    )
    # X removes three of the four documents and Y removes one; the zero-cost deduplication filter removes none.
    assert rows(
        rank_orders_by_cost(audit_df, {"X": 10, "Y": 1}), "rank", "filter_order", "cost"
    ) == [
        (1, "EYX", 34),
        (2, "YEX", 34),
        (3, "YXE", 34),
        (4, "EXY", 41),
        (5, "XEY", 41),
        (6, "XYE", 41),
    ]
    assert rank_orders_by_cost(audit_df.limit(0), {}).collect() == []
