"""Management of the named tables in a job's output directory."""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.session import run_concurrently
from starsift.sources import filesystem
from starsift.sources.scratch import make_unique_path
from starsift.sources.tables import KeyedTable, Table, load_table, save_table

log = logging.getLogger(__name__)


class Workspace:
    """A job's output folder; without one, a new folder under `spark.checkpoint.dir`."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = (
            str(output_dir).rstrip("/")
            if output_dir
            else make_unique_path(spark, "output")
        )

    def path(self, name: str) -> str:
        """Return the path of `name` within this workspace."""
        return f"{self.folder}/{name}"

    def child(self, name: str) -> "Workspace":
        """Return a nested workspace in the subdirectory `name`."""
        return Workspace(self.spark, self.path(name))

    def table(
        self, name: str, schema: str | None = None, bucket_by: str | None = None
    ) -> Table:
        """Return a table that supports replace and append."""
        return Table(self.spark, self.path(name), schema, bucket_by=bucket_by)

    def keyed_table(
        self,
        name: str,
        keys: Sequence[str],
        schema: str | None = None,
        cluster_by: Sequence[str] | None = None,
    ) -> KeyedTable:
        """Return a table that supports upserts on `keys`."""
        return KeyedTable(self.spark, self.path(name), keys, schema, cluster_by)

    def load(self, name: str) -> DataFrame:
        """Read the current contents of a table."""
        return load_table(self.spark, self.path(name))

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table's contents with `df` and read it back."""
        return save_table(df, self.path(name))

    def save_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Replace several independent tables concurrently and read them back."""
        write_tasks = (partial(self.save, name, df) for name, df in tables.items())
        return dict(zip(tables, run_concurrently(self.spark, *write_tasks)))

    def stage(
        self,
        name: str,
        tag: str,
        build_fn: Callable[[], DataFrame],
        bucket_by: str | None = None,
    ) -> DataFrame:
        """Build and save a table with `build_fn`, or reuse it if it was last saved under the same run `tag`."""
        table = self.table(name, bucket_by=bucket_by)
        if not table.has(tag):
            return table.replace(build_fn(), tag=tag)
        log.info("%s is already stored for run %s", table.path, tag)
        return table.read(as_of=tag)


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Hash file metadata into a tag that changes when a file under `paths` is added, removed or rewritten.

    File contents are not read. Jobs tag their stages with it to resume on unchanged inputs and recompute on new ones.
    """
    existing_paths = [
        filesystem.escape_glob(path) for path in paths if filesystem.exists(spark, path)
    ]
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(existing_paths)
    )
    digest = (
        files_df.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()[0]
        or 0
    )
    return f"{digest % 2**64:016x}"
