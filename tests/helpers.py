"""DataFrame comparison helpers and dense NumPy reference implementations of the library's sparse computations."""

import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from starsift.equivalent_sql import equivalent_sql
from starsift.sources.tables import Table


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return _sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def _sort_rows(records) -> list[tuple]:
    def sort_key(record):
        non_float_keys = [
            (value is None, value) for value in record if not isinstance(value, float)
        ]
        return non_float_keys, [value for value in record if isinstance(value, float)]

    return sorted(map(tuple, records), key=sort_key)


def assert_rows_equal(
    actual: DataFrame | list, expected: DataFrame | list, tolerance: float = 1e-6
) -> None:
    """Assert that both inputs have the same rows, ignoring order and comparing floats within `tolerance`."""
    actual, expected = (
        rows(side) if isinstance(side, DataFrame) else _sort_rows(side)
        for side in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == [
            pytest.approx(v, abs=tolerance) if isinstance(v, float) else v
            for v in expected_row
        ]


def run_sql(data_dir: str, name: str) -> duckdb.DuckDBPyRelation:
    """Run the library's equivalent SQL for `name` in DuckDB against the Parquet files in `data_dir`."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return duckdb.connect().from_arrow(
            conn.sql(equivalent_sql(name)).to_arrow_table()
        )


def assert_matches_sql(result_df: DataFrame, data_dir: str, name: str) -> None:
    expected = run_sql(data_dir, name)
    assert result_df.columns == expected.columns
    assert_rows_equal(result_df, expected.fetchall(), tolerance=1e-8)


def run_concurrent_subtests(spark, subtests, names, check) -> None:
    """Run `check(session, name)` as concurrent subtests, since jobs on tiny tables spend most of their time waiting."""
    with ThreadPoolExecutor(max_workers=5) as pool:
        for name, future in [
            (name, pool.submit(check, spark.newSession(), name)) for name in names
        ]:
            with subtests.test(name):
                future.result()


def wait_until(condition, timeout_seconds: float = 10) -> bool:
    """Poll `condition()` until it is true or the timeout expires, and return its result. Use for async Spark work."""
    deadline = time.monotonic() + timeout_seconds
    while not condition() and time.monotonic() < deadline:
        time.sleep(0.1)
    return condition()


def get_physical_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@contextmanager
def stopped_before_writing(table: str, skip: int = 0):
    """Inject a failure when the enclosed job writes to `table`, allowing the first `skip` writes to succeed."""
    original_write, attempts = Table._write, []

    def failing_write(self, *args):
        if self.path.endswith(f"/{table}"):
            attempts.append(self.path)
            if len(attempts) > skip:
                raise RuntimeError("stopped on purpose")
        return original_write(self, *args)

    with mock.patch.object(Table, "_write", failing_write), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def extract_ngrams(text: str, stop_words=(), max_n: int = 2) -> list[str]:
    words = [
        word.decode()
        for word in text.encode().split()
        if word.decode() not in stop_words
    ]
    return [
        " ".join(words[start : start + n])
        for n in range(1, max_n + 1)
        for start in range(len(words) - n + 1)
    ]


def compute_dense_tfidf(texts: dict, stop_words=(), max_n: int = 2) -> pd.DataFrame:
    """Compute L2-normalised TF-IDF vectors, with one row per key of `texts` and one column per term."""
    counts = pd.DataFrame(
        [Counter(extract_ngrams(text, stop_words, max_n)) for text in texts.values()],
        index=list(texts),
    )
    idf = np.log((1 + len(texts)) / (1 + counts.count())) + 1
    return normalize_rows(counts.fillna(0) * idf)


def normalize_rows(matrix: pd.DataFrame) -> pd.DataFrame:
    return matrix.div(np.linalg.norm(matrix, axis=1), axis=0).fillna(0)


def top_k_per_row(scores: pd.DataFrame, k: int) -> list[tuple]:
    """Return (row, rank, column, score) for the top `k` non-null scores in each row."""
    ranked = []
    for row_label, row in scores.iterrows():
        top_k = sorted(
            row.dropna().items(), key=lambda entry: (-round(entry[1], 6), entry[0])
        )[:k]
        ranked += [
            (row_label, rank, column, float(score))
            for rank, (column, score) in enumerate(top_k, 1)
        ]
    return ranked


def fit_newton_logistic(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray, penalty: float = 1.0, prior=0.0
):
    """Fit logistic regression by Newton's method, L2-regularised towards `prior`, and return a probability function."""
    prior_mean = np.append(np.zeros(x.shape[1]) + prior, 0.0)
    x, ridge = np.column_stack([x, np.ones(len(x))]), np.append(
        np.full(x.shape[1], float(penalty)), 0.0
    )
    beta = np.zeros(len(ridge))
    for _ in range(12):
        p = 1 / (1 + np.exp(-x @ beta))
        hessian = x.T @ (x * (weights * p * (1 - p))[:, None]) + np.diag(ridge)
        beta -= np.linalg.solve(
            hessian, x.T @ (weights * (p - y)) + ridge * (beta - prior_mean)
        )
    return lambda vectors: 1 / (1 + np.exp(-(vectors @ beta[:-1] + beta[-1])))


def make_random_ratings(
    seed: int, n_users: int = 60, n_items: int = 40
) -> pd.DataFrame:
    """Generate a user-item matrix with a popular item, a power user, users with identical ratings and an isolated user."""
    rng = np.random.default_rng(seed)
    rating_probs = np.append(0.6, np.full(n_items - 1, 0.07)) * np.ones((n_users, 1))
    rating_probs[0] = 0.8
    matrix = rng.choice([1.0, 3.0, 4.5, 5.0, 5.0], rating_probs.shape) * (
        rng.random(rating_probs.shape) < rating_probs
    )
    matrix[2:8] = matrix[1]
    matrix[-1], matrix[:, -1] = 0, 0
    matrix[-1, -1] = 5
    ratings = pd.DataFrame(
        matrix, [f"u{n}" for n in range(n_users)], [f"p{n}" for n in range(n_items)]
    )
    return ratings.loc[ratings.any(axis=1), ratings.any()]


def make_ratings_df(spark, ratings: pd.DataFrame) -> DataFrame:
    nonzero_ratings = [
        (user, item, float(rating))
        for (user, item), rating in ratings.stack().items()
        if rating
    ]
    return spark.createDataFrame(
        pd.DataFrame(nonzero_ratings), "user_id string, item_id string, rating double"
    )


def make_vectors_df(spark, matrix: np.ndarray, labels=None) -> DataFrame:
    """Convert a dense matrix to a DataFrame of (review_id, row_key, label, vector)."""
    labels = np.zeros(len(matrix), int) if labels is None else labels
    records = [
        (
            row_idx,
            f"row {row_idx}",
            int(label),
            {int(col_idx): float(row[col_idx]) for col_idx in np.flatnonzero(row)},
        )
        for row_idx, (row, label) in enumerate(zip(matrix, labels))
    ]
    schema = "review_id bigint, row_key string, label int, vector map<bigint, double>"
    return spark.createDataFrame(pd.DataFrame(records), schema)
