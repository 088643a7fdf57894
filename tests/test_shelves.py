"""Tests for aggregating an affinity matrix directly into shards (`shelves`), checked against dense matrix products."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from starsift.kernels.links import Links
from starsift.operators import candidates, collaborative, distribute, shelves
from starsift.operators.candidates import best_unrated
from starsift.operators.collaborative import add_top_contributors
from starsift.plans.recommenders import SCORERS
from starsift.sources.tables import create_local_df
from tests.helpers import (
    assert_rows_equal,
    top_k_per_row,
    make_ratings_df,
    make_random_ratings,
    rows,
)
from tests.test_collaborative import compute_dense_scores

RATINGS = make_random_ratings(3)


@pytest.fixture(scope="module")
def shelved(spark):
    """Return scores for both methods, with limits low enough to produce several shards and a hub."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(distribute, "PAIR_TILE", 4)
        patch.setattr(collaborative, "BLOCK_PAIRS", 200)
        patch.setattr(shelves, "SHELF_LINKS", 200)
        return {
            method: scorer(make_ratings_df(spark, RATINGS))
            for method, scorer in SCORERS.items()
        }


def reference_top_three(method):
    dense_scores = compute_dense_scores(RATINGS, method)
    return top_k_per_row(dense_scores.filter((dense_scores > 0) & (RATINGS == 0)), 3)


def test_shards_have_bounded_size_and_disjoint_items(shelved):
    packed_shards = shelved["user"].shelves.packed.toArrow()
    shard_items = [
        Links.unpack(*row).columns
        for row in zip(packed_shards["shelf"], packed_shards["loops"])
    ]
    assert len(shard_items) > 2 and max(map(len, shard_items)) <= 200 + RATINGS.shape[1]
    assert sorted(np.concatenate([np.unique(items) for items in shard_items])) == list(
        range(RATINGS.shape[1])
    )


@pytest.mark.parametrize("method", SCORERS)
def test_ranking_reuses_existing_affinity_shards(shelved, monkeypatch, method):
    monkeypatch.setattr(candidates, "MAX_BROADCAST_ENTRIES", 0)
    monkeypatch.delattr(collaborative, "shelve")
    monkeypatch.delattr(candidates, "_contenders")
    assert rows(shelved[method].hubs) == [("u0",)]
    assert_rows_equal(best_unrated(shelved[method], 3), reference_top_three(method))


def test_sharded_ranking_uses_few_user_blocks_and_does_not_write_partial_results(
    spark, shelved, monkeypatch
):
    write_parquet = DataFrameWriter.parquet
    written_columns = []
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: written_columns.extend(writer._df.columns)
        or write_parquet(writer, path),
    )
    monkeypatch.setattr(candidates, "MAX_BROADCAST_ENTRIES", 0)
    monkeypatch.setattr(candidates, "task_count", lambda _: 200)
    monkeypatch.setattr(distribute, "task_count", lambda _: 200)
    recs_df = best_unrated(shelved["user"], 3)

    assert_rows_equal(recs_df, reference_top_three("user"))
    assert "bars" in written_columns and "piece" not in written_columns
    assert (
        recs_df.filter(
            "pmod(pmod(hash(user_id), 200), 4) <> spark_partition_id()"
        ).count()
        == 0
    )
    assert (
        candidates._plan_user_blocks(spark, 201 * candidates.USERS_PER_BLOCK).count
        == 400
    )


@pytest.mark.parametrize("method", SCORERS)
def test_requested_pairs_are_scored_without_affinity_join(spark, shelved, method):
    request_matrix = (
        RATINGS.reindex(
            index=[*RATINGS.index, "stranger"], columns=[*RATINGS.columns, "unsold"]
        ).fillna(0)
        + 1
    )
    result_df = replace(shelved[method], affinity=None).at(
        make_ratings_df(spark, request_matrix)
    )
    assert_rows_equal(
        result_df,
        [
            (*cell, score)
            for cell, score in compute_dense_scores(RATINGS, method).stack().items()
            if score
        ],
    )

    single_pair_df = shelved[method].at(
        create_local_df(spark, [("u0", "p0")], "user_id string, item_id string")
    )
    assert_rows_equal(
        single_pair_df,
        [("u0", "p0", compute_dense_scores(RATINGS, method).loc["u0", "p0"])],
    )


def test_top_contributors_are_computed_without_affinity_join(spark, shelved):
    ratings_df = make_ratings_df(spark, RATINGS)
    scores = shelved["user"]
    recs_df = create_local_df(
        spark,
        reference_top_three("user"),
        "user_id string, rank int, item_id string, score double",
    )
    result_df = add_top_contributors(
        recs_df, ratings_df, replace(scores, affinity=None)
    )
    assert_rows_equal(
        result_df,
        add_top_contributors(recs_df, ratings_df, replace(scores, shelves=None)),
        1e-12,
    )
