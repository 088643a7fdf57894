"""Read and write bucketed Parquet directories, preserving the bucketing across Spark sessions.

An equality filter on the bucket key reads a single bucket and skips row groups using their statistics. A join on
the key avoids shuffling the table. Spark only reads bucketing metadata from its catalog, so the bucket spec is
stored alongside the data files and the directory is temporarily registered as an external table for query planning.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starsift.session import task_count
from starsift.sources import filesystem

_LAYOUT_FILE = "_buckets.json"


@contextmanager
def _temp_catalog_table(
    spark: SparkSession, path: str, columns: str, key: str, n_buckets: int
) -> Iterator[str]:
    table_name = f"spark_catalog.default.starsift_{uuid.uuid4().hex}"
    location = (
        filesystem.to_absolute_path(spark, path)
        .replace("\\", "\\\\")
        .replace("'", r"\'")
    )
    spark.sql(
        f"CREATE TABLE {table_name} ({columns}) USING parquet "
        "OPTIONS ('mapreduce.fileoutputcommitter.marksuccessfuljobs' = 'true') "
        f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {n_buckets} BUCKETS LOCATION '{location}'"
    )
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def write_bucketed(df: DataFrame, path: str, key: str) -> None:
    """Write `df` to a new directory, bucketed and sorted by `key`, with one bucket per task.

    Input partitioned on `key` with `repartition_fixed` produces one file per bucket.
    """
    spark = df.sparkSession
    bucket_spec = {
        "columns": df.schema.toNullable().toDDL(),
        "key": key,
        "n_buckets": task_count(spark),
    }
    filesystem.write_text(spark, f"{path}/{_LAYOUT_FILE}", json.dumps(bucket_spec))
    with _temp_catalog_table(spark, path, **bucket_spec) as table_name:
        df.write.insertInto(table_name)


def is_bucketed(spark: SparkSession, path: str) -> bool:
    """Return whether the directory was written by `write_bucketed`."""
    return filesystem.exists(spark, f"{path}/{_LAYOUT_FILE}")


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """Read a bucketed directory, exposing its bucket spec to the query planner."""
    with _temp_catalog_table(
        spark, path, **json.loads(filesystem.read_text(spark, f"{path}/{_LAYOUT_FILE}"))
    ) as table_name:
        return spark.table(table_name)
