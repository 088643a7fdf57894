"""Class imbalance handling with SMOTE oversampling or class weights."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.numeric import RANK_SCALE, rank_key
from starsift.functions.sampling import hash_uniform, hash_randint
from starsift.functions.vectors import interpolate
from starsift.operators.distribute import number_rows, repartition_fixed, top_k
from starsift.operators.profiling import class_counts
from starsift.operators.sweep import nearest_vectors
from starsift.session import run_concurrently
from starsift.sources.scratch import materialize

# Number of nearest neighbours that SMOTE samples from, and its random seed.
NUM_NEIGHBOURS = 5
OVERSAMPLING_SEED = 2
# Minimum recall of the approximate search, measured on a sample. The margin keeps overall recall above 0.9.
MIN_RECALL = 0.94
# Upper bound on the average number of synthetic rows that share one shuffled copy of a review pair's vectors.
DRAWS_PER_COPY = 64


@dataclass(frozen=True)
class ClassSizes:
    """Row counts for label 0 (negative) and label 1 (positive)."""

    negative: int
    positive: int

    @classmethod
    def of(cls, df: DataFrame) -> "ClassSizes":
        """Count the rows of `df` by label."""
        counts = dict(class_counts(df).collect())
        return cls(counts.get(0, 0), counts.get(1, 0))

    @property
    def total(self) -> int:
        """The total row count."""
        return self.negative + self.positive

    @property
    def minority_label(self) -> int:
        """The label of the minority class, or 0 on a tie."""
        return int(self.positive < self.negative)

    @property
    def minority(self) -> int:
        """The size of the minority class. A model cannot be trained if it is 0."""
        return min(self.negative, self.positive)

    @property
    def shortfall(self) -> int:
        """The number of rows that oversampling adds. Interpolation requires at least two minority rows."""
        return abs(self.positive - self.negative) if self.minority >= 2 else 0

    @property
    def oversampled(self) -> "ClassSizes":
        """The class sizes after oversampling."""
        return (
            ClassSizes(self.total - self.minority, self.total - self.minority)
            if self.shortfall
            else self
        )

    def row_weight(self) -> Column:
        """Return a balanced weight column, where each class's weights sum to half the total row count."""
        return (
            self.total
            / 2
            / F.when(F.col("label") == 1, self.positive).otherwise(self.negative)
        )


def find_nearest_reviews(
    df: DataFrame, k: int = NUM_NEIGHBOURS, exact: bool = True
) -> DataFrame:
    """Return the `k` nearest neighbours of each `vector` as (review_id, rank, neighbour_id, squared_distance).

    Vectors must have norm 1 or 0. The squared distance between unit vectors is `2 - 2 * cosine`, so a cosine
    search finds the pairs that share a term. All other pairs tie at the sum of their norms, with ties broken
    by smallest id, so adding the first `k + 1` ids of each norm as candidates for every review covers them.
    If `exact` is False, the search may stop once its measured recall reaches `MIN_RECALL`.
    """
    norms = df.select(
        "review_id", (F.size("vector") > 0).cast("double").alias("length")
    )
    fallback_rows = top_k(norms, ["length"], ["review_id"], k + 1).collect()
    # With k empty reviews at distance 1, no pair with a cosine similarity below 0.5 can be in the top k.
    min_similarity = 0.5 if sum(row.length == 0 for row in fallback_rows) >= k else 0.0

    vectors = df.selectExpr("review_id AS id", "vector")
    similarities = nearest_vectors(
        vectors, k, exact, min_similarity, scale=2 * RANK_SCALE, min_recall=MIN_RECALL
    )
    pairs = similarities.selectExpr(
        "id AS review_id", "neighbour_id", "2 - 2 * similarity AS distance"
    )
    if fallback_rows:
        fallback_candidates = [
            F.struct(F.lit(row.review_id), F.col("length") + row.length)
            for row in fallback_rows
        ]
        pairs = pairs.union(
            norms.select("review_id", F.inline(F.array(*fallback_candidates)))
        )

    distances = (
        pairs.filter("review_id <> neighbour_id")
        .repartition("review_id")
        .groupBy("review_id", "neighbour_id")
        .agg((F.min(rank_key("distance")) / RANK_SCALE).alias("squared_distance"))
    )
    neighbours = top_k(
        distances, ["review_id"], ["squared_distance", "neighbour_id"], k
    )
    return neighbours.select("review_id", "rank", "neighbour_id", "squared_distance")


def generate_synthetic_rows(
    train: DataFrame,
    k: int = NUM_NEIGHBOURS,
    seed: int = OVERSAMPLING_SEED,
    exact: bool = False,
    sizes: ClassSizes | None = None,
) -> DataFrame:
    """Generate the synthetic minority rows needed to balance `train` (review_id, label, vector).

    Each row has a 1-based `synthetic_id` and interpolates, by a uniform random fraction `gap`, from a uniformly
    sampled minority row `base_id` to `neighbour_id`, one of its `k` nearest neighbours (Chawla et al., JAIR 2002).
    Neighbours come from `find_nearest_reviews` and are approximate unless `exact` is True.
    """
    sizes = sizes or ClassSizes.of(train)
    minority = materialize(
        train.filter(F.col("label") == sizes.minority_label).select(
            "review_id", "vector"
        )
    )
    neighbours, row_indices = run_concurrently(
        train.sparkSession,
        lambda: find_nearest_reviews(minority, k, exact),
        lambda: number_rows(minority.select("review_id"), "review_id", "place"),
    )
    samples = train.sparkSession.range(1, sizes.shortfall + 1).select(
        F.col("id").alias("synthetic_id"),
        hash_randint(max(sizes.minority, 1), f"{seed}:base", "id").alias("place"),
        (
            1
            + hash_randint(
                max(min(k, sizes.minority - 1), 1), f"{seed}:neighbour", "id"
            )
        ).alias("rank"),
        hash_uniform(f"{seed}:gap", "id").alias("gap"),
    )
    n_pairs = max(sizes.minority * min(k, sizes.minority - 1), 1)
    salt = F.expr(f"synthetic_id DIV {DRAWS_PER_COPY * n_pairs}")
    sampled_pairs = samples.join(
        neighbours.join(row_indices, "review_id"), ["place", "rank"]
    ).withColumn("copy", salt)
    return (
        repartition_fixed(sampled_pairs, "review_id", "neighbour_id", "copy")
        .groupBy("review_id", "neighbour_id", "copy")
        .agg(F.collect_list(F.struct("synthetic_id", "gap")).alias("draws"))
        .join(minority.toDF("neighbour_id", "neighbour"), "neighbour_id")
        .join(minority, "review_id")
        .select("review_id", "vector", "neighbour_id", "neighbour", F.inline("draws"))
        .select(
            "synthetic_id",
            F.lit(sizes.minority_label).alias("label"),
            F.col("review_id").alias("base_id"),
            "neighbour_id",
            "gap",
            interpolate(F.col("vector"), F.col("neighbour"), F.col("gap")).alias(
                "vector"
            ),
        )
    )


def union_synthetic_rows(train: DataFrame, synthetic: DataFrame) -> DataFrame:
    """Union the real and synthetic rows and add a unique `row_key`."""
    combined = train.select("review_id", "label", "vector").unionByName(
        synthetic, allowMissingColumns=True
    )
    return combined.withColumn(
        "row_key",
        F.expr("coalesce('review:' || review_id, 'synthetic:' || synthetic_id)"),
    )


def smote(
    train: DataFrame,
    k: int = NUM_NEIGHBOURS,
    seed: int = OVERSAMPLING_SEED,
    exact: bool = False,
    sizes: ClassSizes | None = None,
) -> DataFrame:
    """Return the original (review_id, label, vector) rows plus those from `generate_synthetic_rows`."""
    return union_synthetic_rows(
        train, generate_synthetic_rows(train, k, seed, exact, sizes)
    )
