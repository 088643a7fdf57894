"""Versioned Parquet tables with atomic writes.

Every write goes to a new numbered directory under the table's path, and is committed once Spark writes its
`_SUCCESS` marker. Nothing is overwritten or deleted, so an interrupted job leaves the previous version
readable. A write may carry a tag, such as a micro-batch ID; a second write with the same tag is skipped,
which makes reruns and restarts idempotent. Replacing the table invalidates all earlier tags, so reverting
to earlier inputs writes their results again. Concurrent writers to a table are not supported.
"""

import json
import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from starsift.errors import MissingTableError
from starsift.session import default_settings, task_count
from starsift.sources import filesystem
from starsift.sources.buckets import is_bucketed, read_bucketed, write_bucketed

FULL, APPEND, UPSERT = "full", "append", "upsert"
# Every UPSERTS_PER_CHECK upserts, compact the table if the ratio of upserted to base rows reaches the threshold.
UPSERTS_PER_CHECK = 16
REWRITE_THRESHOLD = 0.1

_VERSION_NAME_PATTERN = re.compile(rf"(\d+)-({FULL}|{APPEND}|{UPSERT})(?:-(\w+))?")
# Tag for a full version produced by compaction, which leaves the contents unchanged.
_REWRITTEN = "rewritten"
_LAYOUT_FILE = "_layout.json"
_UPSERT_FIELDS = [
    StructField("_version", LongType()),
    StructField("_removed", BooleanType()),
]

log = logging.getLogger(__name__)


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so that reading it starts no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).limit(len(rows))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


@dataclass(frozen=True, order=True)
class TableVersion:
    """Metadata for one table write: version number, kind, tag and directory."""

    number: int
    kind: str
    tag: str | None
    path: str


class Table:
    """A versioned table that supports replace and append. Given a schema, it reads as empty until the first write.

    With `bucket_by`, full versions are bucketed by that column, and the input should already be partitioned on it
    with `repartition_fixed`. Readers detect the bucketing automatically.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        write_options: Mapping[str, Any] | None = None,
        bucket_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self._write_options = {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
            **(write_options or {}),
        }
        self._declared = schema
        self._bucket_by = bucket_by
        self._finished: set[TableVersion] = set()
        self._schemas: dict[TableVersion, StructType] = {}

    def versions(self) -> list[TableVersion]:
        """Return the committed versions, oldest first."""
        all_versions = self._started()
        self._finished.update(
            version
            for version in set(all_versions) - self._finished
            if filesystem.exists(self.spark, f"{version.path}/_SUCCESS")
        )
        return [version for version in all_versions if version in self._finished]

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self.versions())

    def has(self, tag: str | None) -> bool:
        """Return whether a write with this tag was committed and the table has not been replaced since."""
        return tag not in (None, _REWRITTEN) and any(
            version.tag == tag for version in self._since_replaced()
        )

    def generation(self, source: str) -> str:
        """Return the current generation tag if the table was built from `source`, or a new tag otherwise.

        Downstream tables write under this tag, so they are rebuilt whenever this table is.
        """
        for base_version in self._since_replaced()[:1]:
            if base_version.tag and base_version.tag.rpartition("_")[0] == source:
                return base_version.tag
        return f"{source}_{self._next_number()}"

    def read(self, as_of: str | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot at the write tagged `as_of`. Later writes don't affect it."""
        versions = self._in_effect(as_of)
        if versions:
            return self._combine(versions)
        if self._declared is None:
            raise MissingTableError(f"no finished table at {self.path}")
        return create_empty_df(self.spark, self._declared)

    def replace(self, rows: DataFrame, tag: str | None = None) -> DataFrame:
        """Replace the table's contents with `rows` and read them back."""
        self._write(rows, FULL, tag)
        return self.read(as_of=tag)

    def append(self, rows: DataFrame, tag: str | None = None) -> DataFrame:
        """Append `rows` to the table and read back only the appended rows."""
        return self._scan([self._write(rows, APPEND, tag)])

    def _started(self) -> list[TableVersion]:
        matches = (
            _VERSION_NAME_PATTERN.fullmatch(name)
            for name in filesystem.list_folder(self.spark, self.path)
        )
        return sorted(
            TableVersion(int(m[1]), m[2], m[3], f"{self.path}/{m[0]}")
            for m in matches
            if m
        )

    def _since_replaced(self) -> list[TableVersion]:
        versions = self.versions()
        replacements = (
            i
            for i, version in enumerate(versions)
            if version.kind == FULL and version.tag != _REWRITTEN
        )
        return versions[max(replacements, default=0) :]

    def _next_number(self) -> int:
        return max((version.number for version in self._started()), default=0) + 1

    def _write(self, rows: DataFrame, kind: str, tag: str | None) -> TableVersion:
        if self.has(tag):
            return self._in_effect(tag)[-1]
        version_number = self._next_number()
        dir_name = f"{version_number:06d}-{kind}" + (f"-{tag}" if tag else "")
        if not _VERSION_NAME_PATTERN.fullmatch(dir_name):
            raise ValueError(
                f"a tag holds only letters, digits and underscores, unlike {tag!r}"
            )
        version = TableVersion(version_number, kind, tag, f"{self.path}/{dir_name}")
        with default_settings(self.spark):
            self._store(rows, version)
        log.info("stored %s", version.path)
        self._schemas[version] = rows.schema
        return version

    def _store(self, rows: DataFrame, version: TableVersion) -> None:
        if self._bucket_by and version.kind == FULL:
            write_bucketed(rows, version.path, self._bucket_by)
        else:
            rows.write.options(**self._write_options).parquet(version.path)

    def _in_effect(self, as_of: str | None = None) -> list[TableVersion]:
        """Return the latest full version and the incremental writes after it, up to `as_of` if given."""
        versions = self.versions()
        if as_of is not None:
            tags = [version.tag for version in versions]
            if as_of not in tags:
                raise MissingTableError(
                    f"no finished version {as_of!r} of the table at {self.path}"
                )
            versions = versions[: len(tags) - tags[::-1].index(as_of)]
        base_index = max(
            (i for i, version in enumerate(versions) if version.kind == FULL), default=0
        )
        return versions[base_index:]

    def _scan(
        self, versions: Sequence[TableVersion], schema: StructType | None = None
    ) -> DataFrame:
        schema = schema or self._schemas.get(versions[0])
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(*(version.path for version in versions))

    def _combine(self, versions: Sequence[TableVersion]) -> DataFrame:
        if len(versions) == 1 and is_bucketed(self.spark, versions[0].path):
            return read_bucketed(self.spark, versions[0].path)
        return self._scan(versions)


def _layout(spark: SparkSession, full: TableVersion) -> dict:
    return json.loads(filesystem.read_text(spark, f"{full.path}/{_LAYOUT_FILE}"))


class KeyedTable(Table):
    """A merge-on-read table with one row per non-null key that supports upserts and deletes.

    An upsert writes only the changed rows, which are merged with the latest full version at read time.
    Once the upserts grow large relative to that version, the table is compacted to keep reads cheap.
    Full versions are hash-partitioned on `cluster_by` (the keys by default), so `look_up` can prune partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: str | None = None,
        cluster_by: Sequence[str] | None = None,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.cluster_by = list(cluster_by or keys)

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows that match a materialized `keys_df` on `cluster_by`, using partition pruning."""
        versions = self._in_effect()
        keys_df = keys_df.select(*self.cluster_by)
        if not versions:
            return self.read()
        buckets = (
            keys_df.select(self._bucket(_layout(self.spark, versions[0])["buckets"]))
            .distinct()
            .collect()
        )
        return self._combine(versions, [bucket for (bucket,) in buckets]).join(
            keys_df, self.cluster_by, "left_semi"
        )

    def upsert(
        self, rows: DataFrame, tag: str | None = None, delete_when: Column | None = None
    ) -> None:
        """Atomically upsert `rows` by key, deleting the keys of rows that match `delete_when`."""
        if self.has(tag):
            return
        is_deleted = (
            F.lit(False) if delete_when is None else delete_when.eqNullSafe(True)
        )
        versions = self._in_effect()
        if not versions:
            self._write(rows.where(~is_deleted), FULL, tag)
            return
        if self._is_due_for_rewrite(versions):
            self._write(self.read(), FULL, _REWRITTEN)
        metadata_columns = {
            "_version": F.lit(self._next_number()).cast("long"),
            "_removed": is_deleted,
        }
        self._write(rows.withColumns(metadata_columns), UPSERT, tag)

    def _is_due_for_rewrite(self, versions: Sequence[TableVersion]) -> bool:
        base_version, *upserts = versions
        if not upserts or len(upserts) % UPSERTS_PER_CHECK:
            return False
        return (
            self._scan(upserts).count()
            >= REWRITE_THRESHOLD * self._combine([base_version]).count()
        )

    def _bucket(self, n_buckets: int) -> Column:
        cluster_columns = (F.col(name).cast("string") for name in self.cluster_by)
        return F.pmod(F.xxhash64(*cluster_columns), F.lit(n_buckets)).cast("int")

    def _store(self, rows: DataFrame, version: TableVersion) -> None:
        if version.kind != FULL:
            super()._store(rows, version)
            return
        n_buckets = task_count(self.spark)
        bucketed_df = rows.withColumn("_bucket", self._bucket(n_buckets)).hint(
            "rebalance", "_bucket"
        )
        layout = dict(
            keys=self.keys, buckets=n_buckets, schema=bucketed_df.schema.jsonValue()
        )
        filesystem.write_text(
            self.spark, f"{version.path}/{_LAYOUT_FILE}", json.dumps(layout)
        )
        bucketed_df.write.options(**self._write_options).parquet(
            version.path, mode="append", partitionBy="_bucket"
        )

    def _combine(
        self, versions: Sequence[TableVersion], buckets: Sequence[int] | None = None
    ) -> DataFrame:
        base_version, *upserts = versions
        base_df = self._scan(
            [base_version],
            StructType.fromJson(_layout(self.spark, base_version)["schema"]),
        )
        base_df = (
            base_df
            if buckets is None
            else base_df.where(F.col("_bucket").isin(buckets))
        ).drop("_bucket")
        if not upserts:
            return base_df
        changes_df = self._scan(
            upserts, StructType(base_df.schema.fields + _UPSERT_FIELDS)
        )
        unchanged_df = base_df.join(
            changes_df.select(*self.keys), self.keys, "left_anti"
        ).select(*base_df.columns)
        if len(upserts) > 1:
            version_rank = F.row_number().over(
                Window.partitionBy(*self.keys).orderBy(F.desc("_version"))
            )
            changes_df = changes_df.withColumn("_age", version_rank).where("_age = 1")
        return unchanged_df.unionByName(
            changes_df.where("NOT _removed").select(*base_df.columns)
        )


def save_table(df: DataFrame, path: str, bucket_by: str | None = None) -> DataFrame:
    """Replace the contents of the table at `path` with `df` and read it back.

    With `bucket_by`, a point lookup on that column reads one file, and joining on it needs no shuffle.
    """
    output_df = (
        df.repartition(task_count(df.sparkSession), bucket_by) if bucket_by else df
    )
    return Table(df.sparkSession, path, bucket_by=bucket_by).replace(output_df)


def resolve_table_path(spark: SparkSession, path: str) -> str:
    """Return the plain Parquet path `<path>.parquet` if it exists, or the versioned table path otherwise."""
    parquet_path = f"{path}.parquet"
    return parquet_path if filesystem.exists(spark, parquet_path) else path


def load_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a plain Parquet or versioned table, so that one job's output directory can be another's input."""
    resolved_path = resolve_table_path(spark, path)
    if resolved_path != path:
        return spark.read.parquet(resolved_path)
    table = Table(spark, path)
    full_versions = [version for version in table.versions() if version.kind == FULL]
    if full_versions and filesystem.exists(
        spark, f"{full_versions[-1].path}/{_LAYOUT_FILE}"
    ):
        table = KeyedTable(spark, path, _layout(spark, full_versions[-1])["keys"])
    return table.read()
