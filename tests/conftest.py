"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from starsift.session import build_session
from tests import shop

pytest.register_assert_rewrite("tests.helpers")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "4g",
        # Results must not depend on the session time zone, so the tests use one far from UTC.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    """Sample dataset with 1,000 reviews."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Sample dataset with 10,000 reviews, large enough for model evaluation."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Minimal dataset covering every edge case that the jobs must handle."""
    return shop.write(tmp_path_factory.mktemp("odd shop"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Dataset with dictionaries and models, but no reviews, review files, changes or requests."""
    data_dir = tmp_path_factory.mktemp("empty")
    (data_dir / "reviews.csv").write_text(shop.CSV_HEADER)
    return shop.write(
        data_dir, reviews=[], review_files=[], review_changes=[], rec_requests=[]
    )
