"""Skew-resistant grouping, ranking and join operators."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import (
    Column,
    DataFrame,
    GroupedData,
    PandasCogroupedOps,
    SparkSession,
    Window,
)
from pyspark.sql import functions as F

from starsift.functions.sampling import digest
from starsift.session import task_count
from starsift.sources.scratch import materialize

# Maximum rows for a derived table to be inlined in the query plan instead of written out.
MAX_PINNED_ROWS = 50_000
# Target rows per join side in each tile (salt combination) of `pair_up`.
PAIR_TILE = 512
# Minimum rows per task for iterative training; smaller tasks are dominated by overhead.
MIN_ITERATION_ROWS = 25_000

# Spark's default minimum file split size for a scan task.
_MIN_SPLIT_BYTES = 4 << 20


def repartition_fixed(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` with a fixed partition count, so AQE cannot coalesce before a step that multiplies rows."""
    return df.repartition(task_count(df.sparkSession), *keys)


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Apply `repartition_fixed` if the scan is too small to use all cores. Use before expensive per-row work."""
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    n_splits = size_bytes / _MIN_SPLIT_BYTES
    return (
        repartition_fixed(df, key)
        if 0.5 < n_splits < df.sparkSession.sparkContext.defaultParallelism / 2
        else df
    )


def iteration_partitions(
    spark: SparkSession, n_rows: int, min_rows: int = MIN_ITERATION_ROWS
) -> int:
    """Choose a partition count that limits task overhead when training runs for hundreds of iterations."""
    return max(1, min(task_count(spark), n_rows // min_rows))


@dataclass(frozen=True)
class Blocks:
    """A balanced partitioning of rows into blocks that each fit in one task's memory."""

    count: int

    @classmethod
    def for_load(cls, spark: SparkSession, load: int, per_block: int) -> "Blocks":
        """Split `load` into blocks of at most `per_block`, rounding up to a multiple of the cluster's core count."""
        cores = spark.sparkContext.defaultParallelism
        return cls(cores * max(1, math.ceil(load / per_block / cores)))

    @classmethod
    def for_iteration(
        cls, spark: SparkSession, n_rows: int, load: int, per_block: int
    ) -> "Blocks":
        """Split `load` into blocks of at most `per_block`, using at least `iteration_partitions` blocks."""
        return cls(
            max(math.ceil(load / per_block), iteration_partitions(spark, n_rows))
        )

    @classmethod
    def fewest(
        cls,
        spark: SparkSession,
        n_rows: int,
        load: int,
        per_block: int,
        min_rows: int = MIN_ITERATION_ROWS,
    ) -> "Blocks":
        """Like `for_load`, but avoid blocks smaller than `min_rows` unless `per_block` requires them."""
        preferred_count = min(
            cls.for_load(spark, load, per_block).count, n_rows // min_rows
        )
        return cls(max(1, math.ceil(load / per_block), preferred_count))

    def deal(self, df: DataFrame, key: str) -> DataFrame:
        """Assign each row a `_block` by hashing its `key`."""
        return df.withColumn(
            "_block", F.pmod(F.xxhash64(key), F.lit(self.count)).cast("int")
        )

    def place(self, df: DataFrame) -> DataFrame:
        """Repartition by `_block`. Blocks are assigned round-robin, which balances better than hash partitioning."""
        return df.repartitionById(
            min(self.count, task_count(df.sparkSession)), "_block"
        )

    def group(self, df: DataFrame) -> GroupedData:
        """Group rows by `_block`."""
        return self.place(df).groupBy("_block")

    def cogroup(
        self, left: DataFrame, right: DataFrame, key: str
    ) -> PandasCogroupedOps:
        """Cogroup two DataFrames, which may share lineage, by the `_block` of their `key`."""
        left_groups, right_groups = (
            self.group(self.deal(df, key).toDF(*df.columns, "_block"))
            for df in (left, right)
        )
        return left_groups.cogroup(right_groups)


def cross_join_blocks(left: DataFrame, right: DataFrame) -> DataFrame:
    """Cross join two materialized tables with one row per packed block. Tasks read blocks directly from storage."""
    return left.crossJoin(right.hint("shuffle_replicate_nl"))


def collect_bounded(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect `df` to the driver as an Arrow table, or return None if it has more than `max_rows` rows."""
    head = df.limit(max_rows + 1).toArrow()
    return head.combine_chunks() if len(head) <= max_rows else None


def materialize_small(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that is usually small. If it is empty, Spark optimizes away joins with it."""
    rows = collect_bounded(df, MAX_PINNED_ROWS)
    if rows is None:
        return materialize(df)
    return df.sparkSession.createDataFrame(rows, df.schema).limit(len(rows))


def with_group_aggregates(df: DataFrame, key: str, **agg_exprs: Column) -> DataFrame:
    """Add per-group aggregates as columns on each row. `key` must not be null.

    A window would sort a skewed group in a single task, so groups are aggregated map-side and joined back.
    Also grouping by the key's hash gives the join its own exchange on both sides, the only plan shape in
    which AQE splits a skewed partition.
    """
    aggregates = [expr.alias(name) for name, expr in agg_exprs.items()]
    per_group = (
        df.groupBy(key, F.xxhash64(key).alias("_hash")).agg(*aggregates).drop("_hash")
    )
    return df.join(per_group, key)


def drop_existing_keys(
    batch: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `batch` whose key is not in the much larger `existing` table.

    `existing` is first semi-joined to the batch's keys, so it is scanned but need not be shuffled.
    """
    existing_keys = (
        existing.select(*keys)
        .join(batch.select(*keys).distinct(), list(keys), "left_semi")
        .distinct()
    )
    return batch.join(existing_keys, list(keys), "left_anti").select(*batch.columns)


def top_k(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top `k` rows of each group, ranked from 1.

    For `k` up to 1,000, Spark limits each group to `k` rows in every map task, before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(rank, row_number).where(F.col(rank) <= k)


def global_top_k(
    df: DataFrame, order: Sequence[Column | str], k: int, rank: str = "rank"
) -> DataFrame:
    """Return the top `k` rows overall, ranked from 1. The single-partition window only receives those `k` rows."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn(rank, F.row_number().over(Window.orderBy(*order)))
    )


def number_rows(
    df: DataFrame, key: str, name: str, seed: int | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Add a consecutive zero-based index within each `by` group, ordered by the hash of `key`.

    If `seed` is given, the hash is `digest(seed, key)`. The hash prefix splits rows into balanced buckets that
    are numbered in parallel; only the bucket sizes are collected. `by` must be low-cardinality and non-null.
    `df` is read twice.
    """
    spark = df.sparkSession
    prefix_length = 1 + math.ceil(math.log(task_count(spark), 16))
    if seed is None:
        key_hash = F.xxhash64(key)
        prefix = F.shiftright("_digest", 64 - 4 * prefix_length)
    else:
        key_hash = digest(seed, key)
        prefix = F.substring("_digest", 1, prefix_length)
    bucketed = df.withColumn("_digest", key_hash).withColumn("_bucket", prefix)
    bucket_keys = [*by, "_bucket"]

    bucket_counts = bucketed.groupBy(*bucket_keys).agg(F.count("*").alias("_first"))
    sizes = bucket_counts.toArrow().to_pandas().sort_values(bucket_keys)
    sizes["_first"] = (sizes.groupby(list(by)) if by else sizes)[
        "_first"
    ].cumsum() - sizes["_first"]
    offsets = spark.createDataFrame(
        pa.Table.from_pandas(sizes, preserve_index=False), bucket_counts.schema
    )

    row_number = F.row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("_digest", key)
    )
    return bucketed.join(F.broadcast(offsets), bucket_keys).select(
        *df.columns, (F.col("_first") + row_number - 1).alias(name)
    )


def group_sizes(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Count the rows per join key on each side, returning (key, left_size, right_size)."""
    combined = left.select(key, F.lit(True).alias("is_left")).union(
        right.select(key, F.lit(False))
    )
    return combined.groupBy(key).agg(
        F.count_if("is_left").alias("left_size"),
        F.count_if(~F.col("is_left")).alias("right_size"),
    )


def filter_skewed_groups(sizes: DataFrame) -> DataFrame:
    """Filter the output of `group_sizes` to keys whose join output exceeds one tile (`PAIR_TILE**2` rows)."""
    return materialize_small(
        sizes.where(
            F.col("left_size").cast("double") * F.col("right_size") > PAIR_TILE**2
        )
    )


def pair_up(
    left: DataFrame,
    right: DataFrame,
    key: str,
    id_cols: tuple[str, str],
    skewed_groups: DataFrame | None = None,
) -> DataFrame:
    """Run the many-to-many join of a sparse matrix product, salting skewed keys to spread them across tasks.

    A skewed key's rows are split into a grid of tiles by hashing `id_cols`, the left and right columns that
    identify rows within that key. Each tile becomes a separate join key.
    """
    skewed_groups = (
        filter_skewed_groups(group_sizes(left, right, key))
        if skewed_groups is None
        else skewed_groups
    )
    salt_counts = skewed_groups.select(
        key,
        F.ceil(F.col("left_size") / PAIR_TILE).alias("_n_row"),
        F.ceil(F.col("right_size") / PAIR_TILE).alias("_n_column"),
    )

    def add_salt(
        df: DataFrame, id_col: str, salt_col: str, replica_col: str
    ) -> DataFrame:
        n_salts, n_replicas = (
            F.coalesce(f"_n{axis}", F.lit(1)) for axis in (salt_col, replica_col)
        )
        salted = df.join(salt_counts, key, "left").select(
            *df.columns,
            F.pmod(F.xxhash64(id_col), n_salts).alias(salt_col),
            F.explode(F.sequence(F.lit(0), n_replicas - 1)).alias(replica_col),
        )
        return repartition_fixed(salted, key, "_row", "_column")

    salted_left = add_salt(left, id_cols[0], "_row", "_column")
    salted_right = add_salt(right, id_cols[1], "_column", "_row")
    return salted_left.join(salted_right, [key, "_row", "_column"]).drop(
        "_row", "_column"
    )
