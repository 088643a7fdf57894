"""Select documents that resemble a target corpus using importance resampling (Xie et al., NeurIPS 2023).

Both corpora are summarized as hashed feature counts; see `hashed_features`. A bucket's *gain* is the log
ratio of its smoothed probabilities in the target and raw corpora, and a document's *weight* is the mean gain of
its features. Adding Gumbel noise and taking the top *scores* samples without replacement in proportion to
the exponential of the weight. Gains, weights and scores are fixed-point integers (scaled by 1000), so sums do
not depend on aggregation order.

Computing weights never shuffles text: tasks emit one row per frequent feature, and then one per bucket.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsift.llm.batches import (
    map_texts,
    broadcast_model,
    iter_slices,
    struct_array,
    text_or_empty,
)
from starsift.llm.frames import unique_column_name, with_struct_fields
from starsift.llm.hashed_features import FeatureHasher, frequent_features
from starsift.session import BATCH_BYTES, run_concurrently
from starsift.sources.scratch import materialize, scratch_scope
from starsift.sources.workspace import Workspace

N_BUCKETS = 10_000
SEED = 2024
# Sample SAMPLE_PERCENT percent of the documents that have at least MIN_WORDS words.
SAMPLE_PERCENT = 10
MIN_WORDS = 20
# Limits for the head (the most frequent features): maximum number of words and of pairs, and bytes per word.
HEAD_SIZE = 200_000
HEAD_WORD_BYTES = 32

_FIXED_POINT_SCALE = 1000
_MODEL_TABLE = "importance_model"


@dataclass(frozen=True)
class ImportanceModel:
    """A feature hasher and the exact per-bucket feature counts of the raw and target corpora."""

    hasher: FeatureHasher
    raw_counts: np.ndarray
    target_counts: np.ndarray

    @property
    def gains(self) -> np.ndarray:
        """Per-bucket log ratio of target to raw probability, add-one smoothed, scaled by 1000 and floored."""
        raw = self.raw_counts + 1
        target = self.target_counts + 1
        ratios = target * float(raw.sum()) / (raw * float(target.sum()))
        return np.array(
            [math.floor(_FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios],
            np.int64,
        )


def fit_hasher(
    docs: DataFrame, n_buckets: int, max_words: int, head_size: int = HEAD_SIZE
) -> FeatureHasher:
    """Fit a hasher whose head contains features that occur at least once per `head_size` words of `docs`.

    At most `head_size` words or pairs can meet this threshold, which bounds the broadcast size. Each batch emits
    only the features that meet it locally, so the long tail is never shuffled.
    """
    if max_words not in (1, 2):
        raise ValueError(
            "features are single words (max_words=1), or words and word pairs (max_words=2)"
        )

    def count_frequent_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], BATCH_BYTES):
                yield frequent_features(
                    batch["text"][row_slice], max_words == 2, 1 / head_size
                )

    partial_counts = docs.select(text_or_empty()).mapInArrow(
        count_frequent_features, "first binary, second binary, count bigint"
    )
    short_features = partial_counts.filter(
        F.zeroifnull(F.greatest(F.length("first"), F.length("second")))
        <= HEAD_WORD_BYTES
    )
    with scratch_scope():
        feature_counts = materialize(
            short_features.groupBy("first", "second").agg(F.sum("count").alias("count"))
        )
        n_words = feature_counts.agg(F.zeroifnull(F.max("count"))).first()[0]
        head = feature_counts.filter(
            F.col("first").isNotNull() & (F.col("count") >= n_words / head_size)
        ).toArrow()
    is_word = pc.field("second").is_null()
    words = head.filter(is_word)
    pairs = head.filter(~is_word)
    columns = (
        column.combine_chunks()
        for column in (words["first"], pairs["first"], pairs["second"])
    )
    return FeatureHasher.with_head(n_buckets, max_words == 2, *columns)


def count_bucket_features(docs: DataFrame, hasher: FeatureHasher) -> np.ndarray:
    """Count features per bucket over the full text of all documents. Each task emits one partial sum per bucket."""
    broadcast_hasher = broadcast_model(docs.sparkSession, hasher)
    n_buckets = hasher.n_buckets

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                for buckets, _ in broadcast_hasher.value.hash_texts(
                    batch["text"][row_slice]
                ):
                    totals += np.bincount(buckets, minlength=n_buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    partial_counts = docs.select(text_or_empty()).mapInArrow(
        count_partition, "bucket bigint, count bigint"
    )
    bucket_counts = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    totals = np.zeros(n_buckets, np.int64)
    broadcast_hasher.unpersist()
    totals[bucket_counts["bucket"].to_numpy()] = bucket_counts["count"].to_numpy()
    return totals


def fit_importance(
    raw_docs: DataFrame,
    target_docs: DataFrame,
    n_buckets: int = N_BUCKETS,
    max_words: int = 2,
    head_size: int = HEAD_SIZE,
) -> ImportanceModel:
    """Fit a model by counting n-grams of 1 to `max_words` words in the `text` column of both corpora.

    Null and empty texts have no features, texts are never truncated, duplicate rows each count, and other
    columns are ignored. An empty corpus is treated as uniformly distributed over the buckets.
    """
    hasher = fit_hasher(raw_docs, n_buckets, max_words, head_size)
    totals = run_concurrently(
        raw_docs.sparkSession,
        lambda: count_bucket_features(raw_docs, hasher),
        lambda: count_bucket_features(target_docs, hasher),
    )
    return ImportanceModel(hasher, *totals)


def update_raw_counts(model: ImportanceModel, new_docs: DataFrame) -> ImportanceModel:
    """Return the model with `new_docs` added to its raw counts. The counts match those of a full refit."""
    return replace(
        model,
        raw_counts=model.raw_counts + count_bucket_features(new_docs, model.hasher),
    )


def kl_reduction(model: ImportanceModel, sampled_docs: DataFrame) -> float:
    """Return the reduction in KL divergence; positive if the sample is closer to the target than the raw corpus is.

    Computed as KL(target, raw) - KL(target, sampled) in nats, over the smoothed bucket probabilities. Null, empty
    and duplicate texts and empty inputs are handled as in `fit_importance`.
    """
    all_counts = (
        model.target_counts,
        model.raw_counts,
        count_bucket_features(sampled_docs, model.hasher),
    )
    target_probs, raw_probs, sampled_probs = (
        (counts + 1) / (counts + 1).sum() for counts in all_counts
    )
    return float(target_probs @ np.log(sampled_probs / raw_probs))


def save_importance_model(
    spark: SparkSession, model: ImportanceModel, folder: str
) -> None:
    """Save the hasher and counts to `folder` as a single row, bounded in size by the head size and bucket count."""

    def to_single_row_array(value: int | np.ndarray | pa.Array) -> pa.Array:
        return (
            pa.array([value])
            if np.isscalar(value)
            else pa.ListArray.from_arrays([0, len(value)], value)
        )

    fields = {
        **vars(model.hasher),
        "raw_counts": model.raw_counts,
        "target_counts": model.target_counts,
    }
    model_table = pa.table(
        {name: to_single_row_array(value) for name, value in fields.items()}
    )
    Workspace(spark, folder).save(_MODEL_TABLE, spark.createDataFrame(model_table))


def load_importance_model(spark: SparkSession, folder: str) -> ImportanceModel:
    """Load a model written by `save_importance_model`."""
    n_buckets, with_pairs, *list_scalars = (
        column[0] for column in Workspace(spark, folder).load(_MODEL_TABLE).toArrow()
    )
    words, states, pair_keys, pair_buckets, *counts = (
        scalar.values for scalar in list_scalars
    )
    head = words, states.to_numpy(), pair_keys, pair_buckets.to_numpy()
    return ImportanceModel(
        FeatureHasher(n_buckets.as_py(), with_pairs.as_py(), *head),
        *map(np.asarray, counts),
    )


def gumbel_noise(seed: int) -> Column:
    """Derive standard Gumbel noise from the SHA-256 of `<seed>:<doc_id>`, scaled by 1000 and floored."""
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    return F.floor(-_FIXED_POINT_SCALE * F.log(-F.log(uniform)))


def score_documents(
    docs: DataFrame, model: ImportanceModel, seed: int = SEED
) -> DataFrame:
    """Add or replace the `n_words`, `n_features`, `weight` and `score` columns, computed over the full `text`.

    A text that is null, empty or has no words has no features and weight 0. The noise depends only on `doc_id`
    (null is treated as an empty string), so duplicate rows get equal scores. Empty input yields empty output.
    """
    broadcast_params = broadcast_model(docs.sparkSession, (model.hasher, model.gains))

    def compute_weights(texts: pa.Array) -> pa.StructArray:
        hasher, gains = broadcast_params.value
        features = hasher.hash_texts(texts)
        n_features = sum(counts for _, counts in features)
        total_gain = sum(
            np.diff(
                np.cumulative_sum(gains[buckets], include_initial=True)[
                    counts.cumsum()
                ],
                prepend=0,
            )
            for buckets, counts in features
        )
        return struct_array(
            n_words=features[0][1],
            n_features=n_features,
            weight=total_gain // np.maximum(n_features, 1),
        )

    weighted_docs = with_struct_fields(
        docs,
        map_texts(
            compute_weights, "n_words bigint, n_features bigint, weight bigint", "text"
        ),
    )
    return weighted_docs.withColumn("score", F.col("weight") + gumbel_noise(seed))


def rank_sampled(
    scored_docs: DataFrame, percent: int = SAMPLE_PERCENT, min_words: int = MIN_WORDS
) -> DataFrame:
    """Add `rank` to the output of `score_documents`: 1, 2, 3, ... for sampled rows, and null for the rest.

    Of the N rows with at least `min_words` words, the top floor(`percent` * N / 100) by score are sampled. Ties are
    broken by ascending `doc_id`, nulls last; duplicate rows get consecutive ranks. An existing `rank` is replaced.

    Scores are logarithms scaled by 1000, so there are fewer than 120,000 distinct values regardless of row count,
    and the noise keeps any one value below 0.04% of the distinct ids. A score histogram gives each value's rank
    offset. Only rows at or above the cutoff score are shuffled, to be numbered in a window partitioned by score.
    """
    docs = materialize(scored_docs)
    is_eligible = F.col("n_words") >= min_words
    offset_col = unique_column_name(scored_docs, "above")
    histogram = (
        docs.filter(is_eligible)
        .groupBy("score")
        .count()
        .toArrow()
        .sort_by([("score", "descending")])
    )
    scores, counts = (column.to_numpy() for column in histogram.columns)
    rank_offsets = counts.cumsum() - counts
    sample_size = percent * int(counts.sum()) // 100
    unranked_docs = docs.withColumn("rank", F.lit(None).cast("bigint"))
    if not sample_size:
        return unranked_docs

    offset_table = pa.table({"score": scores, offset_col: rank_offsets}).filter(
        rank_offsets < sample_size
    )
    is_candidate = is_eligible & (F.col("score") >= offset_table["score"][-1].as_py())
    score_window = Window.partitionBy("score").orderBy(
        F.asc_nulls_last("doc_id"), "n_features"
    )
    rank = F.col(offset_col) + F.row_number().over(score_window)
    candidates = docs.filter(is_candidate).join(
        F.broadcast(docs.sparkSession.createDataFrame(offset_table)), "score"
    )
    return unranked_docs.filter(~is_candidate).unionByName(
        candidates.withColumn("rank", F.when(rank <= sample_size, rank)).drop(
            offset_col
        )
    )


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    percent: int = SAMPLE_PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Return the sampled documents with exactly the columns of `docs`, whatever their names; see `rank_sampled`."""
    nested_docs = docs.select(F.struct("*").alias("document"), "doc_id", "text")
    ranked_docs = rank_sampled(
        score_documents(nested_docs, model, seed).drop("text"), percent, min_words
    )
    return ranked_docs.filter(F.col("rank").isNotNull()).select("document.*")
