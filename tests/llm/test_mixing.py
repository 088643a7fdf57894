"""Tests for source mixing, using hand-computed targets and a per-source sort as the sampling reference."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starsift.llm import frames, jobs, mixing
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


def test_targets_are_capped_at_three_epochs_and_excess_is_redistributed(
    spark, tmp_path
):
    sizes = {"Z": 700, "a": 10, "b": 0, "é": 50, None: 240}
    docs = [
        (n, generate_text(n, size), None, source)
        for n, (source, size) in enumerate(sizes.items())
    ]
    # The weights are 1, 2, 3, 1, 2. Sources a and b hit the cap first, then é, leaving 820 words for the others.
    targets = {"Z": 820 / 3, "a": 30.0, "b": 0.0, "é": 150.0, None: 1640 / 3}
    sampled_sizes = {"Z": 0, "a": 30, "b": 0, "é": 150, None: 480}
    result = jobs.source_mix(spark, write_data_dir(tmp_path, docs)).select(
        "source", "source_size", "target", "taken"
    )
    assert_rows_equal(
        result,
        [
            (source, sizes[source], targets[source], sampled_sizes[source])
            for source in sizes
        ],
    )


@pytest.mark.parametrize("broadcast_groups", [0, 100])
def test_samples_full_epochs_then_remainder_in_key_order(
    spark, medium_dir, monkeypatch, broadcast_groups
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_GROUPS", broadcast_groups)
    docs = [
        (n, text, None, "hot" if n % 2 else source)
        for n, text, _, source in read_sample_rows(medium_dir)
    ]
    keyed_df = mixing.compute_sampling_keys(documents(spark, docs))
    rows_by_source = defaultdict(list)
    for row in (
        mixing.mix_report(keyed_df, jobs.plan_source_mix(keyed_df))
        .orderBy("key")
        .collect()
    ):
        rows_by_source[row.source].append(row)

    assert sum(
        source_rows[0].target for source_rows in rows_by_source.values()
    ) == pytest.approx(sum(len(split_words(doc[1])) for doc in docs))
    for source_rows in rows_by_source.values():
        epochs, budget = divmod(source_rows[0].target, source_rows[0].source_size)
        for row in source_rows:
            assert row.copies == epochs + (row.size / 2 < budget) <= 3
            budget -= row.size
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2
        )


def test_higher_quality_documents_are_sampled_more_often(spark):
    keyed_df = mixing.compute_sampling_keys(
        documents(
            spark,
            [
                (n, generate_text(n, 100) if n % 2 else "spam " * 100)
                for n in range(2000)
            ],
        )
    )
    targets_df = mixing.with_target_sizes(
        mixing.compute_source_sizes(keyed_df).withColumn("weight", F.lit(1.0)),
        share=0.1,
    )
    report_df = mixing.mix_report(keyed_df, mixing.plan_mix(keyed_df, targets_df))
    sampled_counts = Counter(
        row.doc_id % 2 for row in report_df.filter("copies > 0").collect()
    )
    assert (
        sampled_counts.total() == 200
        and 2.5 < sampled_counts[1] / sampled_counts[0] < 6
    )


def test_apply_mix_replicates_rows_as_reported_regardless_of_partitioning(
    spark, small_dir
):
    docs_df = add_conflicting_columns(
        documents(spark, [*read_sample_rows(small_dir), *make_edge_case_rows()]),
        "size",
        "key",
        "_own",
        "n_rows",
    )
    keyed_df = mixing.compute_sampling_keys(docs_df)
    repartitioned_keyed_df = mixing.compute_sampling_keys(docs_df.repartition(5))
    report_rows = mixing.mix_report(keyed_df, jobs.plan_source_mix(keyed_df)).collect()
    mixed_df = mixing.apply_mix(docs_df, jobs.plan_source_mix(repartitioned_keyed_df))

    assert len(report_rows) == docs_df.count() and mixed_df.columns == docs_df.columns
    assert_rows_equal(
        mixed_df.select("doc_id"),
        [(row.doc_id,) for row in report_rows for _ in range(row.copies)],
    )
    assert set(mixed_df.collect()) <= set(docs_df.collect())


def test_empty_or_blank_input_samples_nothing(spark, tmp_path_factory):
    for docs, expected in ([], []), ([(1, None), (2, " ")], [(0.0, 0), (0.0, 0)]):
        data_dir = write_data_dir(tmp_path_factory.mktemp("docs"), docs)
        assert rows(jobs.source_mix(spark, data_dir), "target", "taken") == expected
