"""Tests for skew-resistant operators and the dataset splits built on them."""

import hashlib

import pytest
from pyspark.sql import functions as F

from starsift.operators import distribute
from starsift.operators.distribute import (
    collect_bounded,
    number_rows,
    pair_up,
    materialize_small,
    with_group_aggregates,
)
from starsift.operators.splits import Split, stratified_folds, train_test_split
from starsift.session import default_settings
from tests.helpers import get_physical_plan, rows


def seeded_md5(seed, key):
    return hashlib.md5(f"{seed}:{key}".encode()).hexdigest()


def test_hot_key_is_fully_joined_across_multiple_partitions(spark, monkeypatch):
    monkeypatch.setattr(distribute, "PAIR_TILE", 4)
    left_df = spark.range(60).selectExpr("if(id < 40, 0, id % 7) AS key", "id AS a")
    right_df = left_df.toDF("key", "b").filter("b % 3 > 0")
    pairs_df = pair_up(left_df, right_df, "key", ("a", "b"))
    assert rows(pairs_df) == rows(left_df.join(right_df, "key"))
    assert len(set(rows(pairs_df.filter("key = 0").select(F.spark_partition_id())))) > 1


def test_group_aggregates_support_aqe_skew_join(spark, capsys):
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    skewed_df = spark.range(30_000).selectExpr("if(id % 10 > 0, 0, id) AS key", "id")
    with default_settings(spark, skew_join_settings):
        totals_df = with_group_aggregates(skewed_df, "key", n=F.count("id"))
        assert {row.n for row in totals_df.collect()} == {1, 27_001}
        assert "skew=true" in get_physical_plan(totals_df, capsys)


def test_does_not_collect_beyond_row_limit(spark, monkeypatch):
    monkeypatch.setattr(distribute, "MAX_PINNED_ROWS", 5)
    assert collect_bounded(spark.range(6), 5) is None
    assert len(collect_bounded(spark.range(5), 5)) == 5
    assert rows(materialize_small(spark.range(6))) == rows(spark.range(6))


@pytest.mark.parametrize("partitions", [1, 5])
def test_rows_are_numbered_in_hash_order(spark, partitions):
    numbered_df = number_rows(
        spark.range(200).repartition(partitions), "id", "place", seed=4
    )
    assert rows(numbered_df, "place", "id") == list(
        enumerate(sorted(range(200), key=lambda key: seeded_md5(4, key)))
    )


def test_split_assignment_depends_only_on_key(spark):
    train_df, test_df = Split(0.3, 31, ("id",)).apply(spark.range(-50, 50))
    expected_test_ids = {
        key for key in range(-50, 50) if int(seeded_md5(31, key)[:8], 16) / 2**32 < 0.3
    }
    assert {row.id for row in test_df.collect()} == expected_test_ids
    assert {row.id for row in train_df.collect()} == set(
        range(-50, 50)
    ) - expected_test_ids


@pytest.mark.parametrize(
    ("n", "test_size", "n_test"), [(15, 0.2, 3), (16, 0.2, 4), (100, 0.07, 7)]
)
def test_exact_split_rounds_test_size_up(spark, n, test_size, n_test):
    train_df, test_df = train_test_split(
        spark.range(n), "id", test_size, seed=0, exact=True
    )
    assert test_df.count() == n_test
    assert rows(train_df.union(test_df)) == rows(spark.range(n))


def test_stratified_folds_are_balanced_within_each_label(spark):
    labelled_df = spark.range(50).selectExpr("id", "int(id >= 7) AS label")
    fold_sizes_df = (
        stratified_folds(labelled_df, "id", seed=0).groupBy("label", "fold").count()
    )
    assert rows(fold_sizes_df) == [
        (0, 0, 3),
        (0, 1, 2),
        (0, 2, 2),
        (1, 0, 15),
        (1, 1, 14),
        (1, 2, 14),
    ]
