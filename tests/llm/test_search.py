"""Tests for the Voronoi top-k join, with brute-force search as the reference."""

import math

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starsift.llm import jobs, search
from tests.helpers import assert_rows_equal, rows
from tests.llm.corpus import add_conflicting_columns


def table(spark, vectors):
    return spark.createDataFrame(list(vectors), "vec_id bigint, vector array<bigint>")


def brute_force_top_k(queries, data, k):
    def get_top_k(query_id, query):
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in data
            if vec_id != query_id
        ]
        return [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]

    return [row for query in queries for row in get_top_k(*query)]


def clustered(n=1500):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(12, 8))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    return centroids[rng.integers(12, size=n)] + rng.normal(0, 3, (n, 8))


def of_all_lengths(n=1500):
    rng = np.random.default_rng(2)
    return rng.normal(size=(n, 2)) * rng.exponential(50, (n, 1))


def full_of_ties(n=1500):
    vectors = np.random.default_rng(3).integers(-1, 2, (n, 3))
    vectors[::3] = 1
    return vectors


@pytest.mark.parametrize("make", [clustered, of_all_lengths, full_of_ties])
def test_results_match_brute_force_across_tile_boundaries(spark, monkeypatch, make):
    monkeypatch.setattr(search, "TILE_QUERIES", 16)
    monkeypatch.setattr(search, "TILE_VECTORS", 200)
    data = list(enumerate(make().astype(int).tolist()))
    top_k_df = search.top_inner_products(
        table(spark, data[::10]), table(spark, data), 5
    )
    assert rows(top_k_df) == brute_force_top_k(data[::10], data, 5)


def test_pruning_limits_replication_of_clustered_data(spark, monkeypatch):
    recorded_counts = []
    original_tiles = search._tiles

    def tiles_spy(queries, replicas, n_queries):
        recorded_counts.extend([replicas.count(), len(n_queries)])
        return original_tiles(queries, replicas, n_queries)

    monkeypatch.setattr(search, "TILE_QUERIES", 10)
    monkeypatch.setattr(search, "_tiles", tiles_spy)
    data = list(enumerate(clustered().astype(int).tolist()))
    search.top_inner_products(table(spark, data[::10]), table(spark, data), 5)
    assert recorded_counts[1] >= 10 and recorded_counts[0] < 3 * len(data)


def test_handles_duplicate_rows_large_scores_and_conflicting_columns(spark):
    data = [(1, [2**30 + 1, 1])] * 8 + [
        (2, [2**30 + 1, 2]),
        (3, [-5]),
        (3, [7]),
        (4, []),
    ]
    df_with_nulls = add_conflicting_columns(
        table(spark, [*data, (None, [9]), (5, None), (6, [None])]),
        "id",
        "cell",
        "score",
    )
    top_k_df = search.top_inner_products(
        df_with_nulls.filter("vec_id < 3"), df_with_nulls, 3
    )
    assert rows(top_k_df) == brute_force_top_k(data[7:9], data, 3)
    with pytest.raises(OverflowError):
        search.top_inner_products(table(spark, [(0, [2**40])]), df_with_nulls, 3)


def test_empty_input_or_self_match_returns_no_rows(spark):
    empty_df = table(spark, [])
    single_row_df = table(spark, [(0, [1])])
    assert [
        search.top_inner_products(*inputs, 5).count()
        for inputs in (
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        )
    ] == [0] * 3


def assert_job_matches_sql(spark, data_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/embeddings.parquet").create_view("embeddings")
        assert_rows_equal(
            jobs.nearest_embeddings(spark, str(data_dir)),
            conn.sql(jobs.NEAREST_EMBEDDINGS_SQL).fetchall(),
        )


def test_job_matches_reference_sql_on_sample_data(spark, medium_dir):
    assert_job_matches_sql(spark, medium_dir)


def test_job_matches_reference_sql_on_edge_case_vectors(spark, tmp_path):
    invalid_vectors = {100: [math.nan, 1], 150: None, 1: [math.inf, 1], 2: [None, 1]}
    vectors = {0: [0.0, 0.0], -50: [-0.001, 0.5], 3: [1, 2], **invalid_vectors}
    columns = {
        "vec_id": list(vectors),
        "embedding": pa.array(vectors.values(), pa.list_(pa.float32())),
    }
    pq.write_table(pa.table(columns), tmp_path / "embeddings.parquet")
    assert_job_matches_sql(spark, tmp_path)
