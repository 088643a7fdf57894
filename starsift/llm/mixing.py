"""Mix sources in target proportions by weighted sampling (Efraimidis and Spirakis, IPL 2006).

Each source first contributes as many full epochs as fit in its target. The remaining budget is filled by
weighted sampling without replacement: each document gets an exponential key divided by its quality weight,
and documents are selected in key order until their cumulative size reaches the budget.

To avoid sorting a whole source in one task, keys are grouped into narrow buckets. The bucket totals identify
the boundary bucket where the budget runs out, and only that bucket is sorted. The result is one cutoff key
per source, so the texts themselves are never shuffled.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.llm.batches import count_distinct, map_texts, split_words, struct_array
from starsift.llm.frames import unique_column_name, with_group_columns
from starsift.session import task_count
from starsift.sources.scratch import materialize

MAX_EPOCHS = 3
SEED = 0

# Buckets per task and per unit of log key. Regardless of the weights, one unit holds at most 1/e of the keys.
_BUCKETS_PER_TASK = 8


def _compute_size_and_quality(texts: pa.Array) -> pa.StructArray:
    words, doc_indices = split_words(texts)
    size = np.bincount(doc_indices, minlength=len(texts))
    return struct_array(
        size=size,
        quality=np.log(2 + count_distinct(words, doc_indices, len(texts)))
        / np.log(2 + size),
    )


def size_and_quality(text: Column | str) -> Column:
    """Return a struct of the text's `size` in words and its `quality` weight in (0, 1].

    The weight is lexical diversity on a log scale (Herdan's C), which is nearly independent of length:
    about 0.9 for prose, and 0.2 for a single repeated word.
    """
    return map_texts(_compute_size_and_quality, "size bigint, quality double", text)


def _log_sampling_key(quality: Column, seed: int) -> Column:
    """Return the log of an exponential key with rate `quality`, derived from a hash of the id and text."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2.0**52
    return F.log(-F.log(uniform) / quality)


def compute_sampling_keys(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """Materialize (doc_id, source, size, quality, key) for every row of `docs`, including duplicates.

    Null or empty text has size 0, and long texts are not truncated. Other columns are ignored regardless of
    their names, and empty input gives an empty result.
    """
    with_stats = docs.select(
        "doc_id", "source", "text", size_and_quality("text").alias("own")
    )
    return materialize(
        with_stats.select(
            "doc_id",
            "source",
            "own.*",
            _log_sampling_key(F.col("own.quality"), seed).alias("key"),
        )
    )


def compute_source_sizes(keyed_docs: DataFrame) -> DataFrame:
    """Materialize (source, n_rows, source_size), grouping null sources as a single source."""
    return materialize(
        keyed_docs.groupBy("source").agg(
            F.count("*").alias("n_rows"), F.sum("size").alias("source_size")
        )
    )


def assign_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add a `weight` to each row from `compute_source_sizes`, cycling through `weights` by source name, nulls last."""
    by_name = F.col("source").asc_nulls_last()
    partitioned = materialize(
        sources.repartitionByRange(by_name).withColumn("part", F.spark_partition_id())
    )
    rows_before = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    # One row per shuffle partition.
    partition_offsets = F.broadcast(
        partitioned.groupBy("part").count().select("part", rows_before.alias("first"))
    )
    row_index = (
        F.col("first")
        + F.row_number().over(Window.partitionBy("part").orderBy(by_name))
        - 1
    )
    weight = F.lit([float(weight) for weight in weights])[row_index % len(weights)]
    return materialize(
        partitioned.join(partition_offsets, "part").select(
            *sources.columns, weight.alias("weight")
        )
    )


def with_target_sizes(
    sources: DataFrame, share: float = 1.0, max_epochs: int = MAX_EPOCHS
) -> DataFrame:
    """Add each source's `target` size by allocating `share` times the total size in proportion to `weight`.

    Targets are capped at `max_epochs` times the source size, and the excess is redistributed among the other
    sources until none exceeds its cap. A source with a null or non-positive weight gets a target of 0.
    """
    weight = F.greatest("weight", F.lit(0.0))
    cap = max_epochs * F.col("source_size")
    scale = 0.0
    while True:
        is_capped = scale * weight >= cap
        remaining = share * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", F.least(scale * weight, cap))
        scale = next_scale


def _is_within_budget(size_before: Column) -> Column:
    """Check whether a document's midpoint is within the budget, which keeps the total as close to it as possible."""
    return size_before + F.col("size") / 2 < F.col("budget")


def plan_mix(keyed_docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each source's full `epochs` and partial-epoch cutoff `last_key` to the output of `with_target_sizes`."""
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    plan = targets.withColumn("epochs", epochs).withColumn("group", F.struct("source"))
    budgets = plan.select(
        "group",
        (F.col("target") - F.col("epochs") * F.col("source_size")).alias("budget"),
    )
    bucket = F.floor(
        F.col("key") * _BUCKETS_PER_TASK * task_count(keyed_docs.sparkSession)
    )
    bucketed = keyed_docs.filter("size > 0").select(
        F.struct("source").alias("group"), bucket.alias("bucket"), "key", "size"
    )

    def size_before(order_col: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy("group").orderBy(order_col)
        ) - F.col("size")

    buckets = (
        bucketed.groupBy("group", "bucket")
        .agg(F.sum("size").alias("size"))
        .join(budgets, "group")
    )
    remaining = buckets.withColumn("budget", F.col("budget") - size_before("bucket"))
    boundary_buckets = materialize(
        remaining.filter("budget > 0 AND budget <= size").select(
            "group", "bucket", "budget"
        )
    )

    boundary_keys = bucketed.join(boundary_buckets, ["group", "bucket"]).groupBy(
        "group", "key", "budget"
    )
    flagged = boundary_keys.agg(F.sum("size").alias("size")).withColumn(
        "taken", _is_within_budget(size_before("key"))
    )
    # If no document in the boundary bucket is selected, the cutoff falls just before its first key.
    cutoffs = flagged.groupBy("group").agg(
        F.max(F.when(F.col("taken"), F.col("key"))).alias("last_key"),
        F.min("key").alias("first_key"),
    )
    selection = F.struct("epochs", "first_key", "last_key").alias("selection")
    return materialize(
        plan.join(cutoffs, "group", "left").select(*targets.columns, selection)
    )


def _num_copies(selection: Column, size: Column, key: Column) -> Column:
    is_sampled = (size > 0) & (
        (key < selection["first_key"]) | (key <= selection["last_key"])
    )
    return selection["epochs"] + F.when(is_sampled, 1).otherwise(0)


def mix_report(keyed_docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the source's size, weight and target, `copies` and words `taken` to each row from `compute_sampling_keys`.

    Each source's word count is within half a document of its target, and results are deterministic regardless of
    partitioning. Rows with the same id and text share a key, so they are selected or excluded together. Documents
    with no words appear only in full epochs, and long documents are never truncated. Existing columns with the
    same names as the new ones are replaced, and empty input gives an empty result.
    """
    with_plan = with_group_columns(keyed_docs, plan, "source")
    copies = _num_copies(F.col("selection"), F.col("size"), F.col("key"))
    return with_plan.withColumns(
        {"copies": copies, "taken": copies * F.col("size")}
    ).drop("selection")


def apply_mix(docs: DataFrame, plan: DataFrame, seed: int = SEED) -> DataFrame:
    """Replicate each row of `docs` by its number of `copies` in `mix_report`, preserving all columns.

    `seed` must match the seed used to compute the plan's sampling keys.
    """
    stats_col, selection_col, copy_col = (
        unique_column_name(docs, name) for name in ("own", "selection", "copy")
    )
    selections = plan.select(
        "source", "n_rows", F.col("selection").alias(selection_col)
    )
    with_plan = with_group_columns(
        docs.withColumn(stats_col, size_and_quality("text")), selections, "source"
    )
    copies = _num_copies(
        F.col(selection_col),
        F.col(stats_col)["size"],
        _log_sampling_key(F.col(stats_col)["quality"], seed),
    )
    return with_plan.withColumn(
        copy_col, F.explode(F.array_repeat(F.lit(0), copies.cast("int")))
    ).drop(stats_col, selection_col, copy_col)
