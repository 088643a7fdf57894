"""Tests for intermediate disk usage and cleanup in jobs that oversample."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from starsift.operators import terms
from starsift.operators.balancing import ClassSizes, smote
from starsift.plans.training import train_naive_bayes
from starsift.session import SHUFFLE_CLEANUP_SETTINGS, default_settings
from starsift.sources.scratch import materialize
from tests.helpers import wait_until, make_vectors_df


@pytest.fixture
def stored_vectors(spark, monkeypatch):
    """Record the path, columns and labels of each labelled vector table written during the test."""
    original_parquet = DataFrameWriter.parquet
    written_tables = []

    def parquet_spy(writer, path, *args, **kwargs):
        original_parquet(writer, path, *args, **kwargs)
        if {"label", "vector"} <= set(writer._df.columns):
            written_tables.append(
                (
                    path,
                    writer._df.columns,
                    {row.label for row in spark.read.parquet(path).collect()},
                )
            )

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return written_tables


def list_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).rglob("shuffle_*.data")
    }


def test_shuffle_files_are_cleaned_up_after_materialize(spark):
    initial_files = list_shuffle_files(spark)
    with default_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
        materialized_df = materialize(spark.range(1000).repartition(4))
    assert wait_until(lambda: list_shuffle_files(spark) <= initial_files)
    assert materialized_df.count() == 1000


@pytest.mark.parametrize("n_positive", [1, 6])
def test_oversampled_class_sizes_match_smote_output(spark, n_positive):
    train_df = make_vectors_df(spark, np.eye(8), np.arange(8) < n_positive)
    assert ClassSizes.of(train_df).oversampled == ClassSizes.of(smote(train_df))
