"""Matrix factorization models for ratings, fitted by alternating least squares (ALS).

MLlib's solver collects all ratings of a user or item in one task, so a very popular item would overload it. Here each
key's normal equations are a regular aggregate with map-side partial sums, so even skewed keys are solved exactly.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.labels import MAX_STARS, MIN_STARS
from starsift.functions.numeric import array_sum
from starsift.operators.candidates import NUM_CANDIDATES, multiply_and_rank
from starsift.operators.distribute import repartition_fixed, top_k
from starsift.operators.ratings import CELL
from starsift.sources.scratch import IterationCheckpointer, materialize
from starsift.sources.workspace import Workspace

NUM_FACTORS = 10
# Pseudo-counts of ratings at the global mean, which shrink the biases of items and users with few ratings.
BIAS_DAMPING = {"item_id": 8.0, "user_id": 5.0}
BIAS_ITERATIONS = 2
EXPLICIT_REG_PARAM = 0.5
IMPLICIT_REG_PARAM = 0.5
# Number of item factor vectors per broadcast block.
ITEM_BLOCK = 1 << 16
# Number of ALS iterations. Each solves for the user factors, then the item factors.
SWEEPS = 5

_TRIU_INDICES = np.triu_indices(NUM_FACTORS)
_RATING_MIDPOINT = (MIN_STARS + MAX_STARS) / 2


def _dot(first: str, second: str) -> Column:
    return array_sum(F.zip_with(first, second, lambda a, b: a * b))


@dataclass(frozen=True, eq=False)
class FactorModel:
    """A global `mean` plus `users` and `items` tables, each with a bias (`offset`) and latent `factors`."""

    mean: float
    users: DataFrame
    items: DataFrame

    def predict(self, cells: DataFrame) -> DataFrame:
        """Add a `prediction` from 1 to 5 and a `cold` flag for unknown users or items, whose terms count as zero."""
        joined = cells.join(
            self.users.toDF("user_id", "user_offset", "user_factors"), "user_id", "left"
        ).join(
            self.items.toDF("item_id", "item_offset", "item_factors"), "item_id", "left"
        )
        components = (
            F.col("user_offset"),
            F.col("item_offset"),
            _dot("user_factors", "item_factors"),
        )
        estimate = self.mean + sum(map(F.zeroifnull, components))
        return joined.select(
            *cells.columns,
            F.expr("user_offset IS NULL OR item_offset IS NULL").alias("cold"),
            F.least(F.greatest(estimate, F.lit(MIN_STARS)), F.lit(MAX_STARS)).alias(
                "prediction"
            ),
        )

    def best_unrated(self, cells: DataFrame, k: int = NUM_CANDIDATES) -> DataFrame:
        """Return (user_id, rank, item_id, score) for each user's top `k` items by dot product, excluding `cells`.

        Items are broadcast in blocks, in descending order of factor norm. A user is pruned once no remaining
        item can beat their k-th score (Teflioudi et al., "LEMP", SIGMOD 2015), so the result is exact
        without scoring every user against the long tail.
        """
        norm = F.sqrt(_dot("factors", "factors"))
        users = self.users
        items = self.items.withColumn("length", norm)
        top_items = None
        while True:
            block_df = items.orderBy(F.desc("length"), "item_id").limit(ITEM_BLOCK)
            block = block_df.toArrow().sort_by("item_id")
            matrix = (
                block["factors"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(-1, NUM_FACTORS)
                .T
            )
            block_ids = F.broadcast(block_df.select("item_id"))
            rated = (
                cells.join(block_ids, "item_id")
                .groupBy("user_id")
                .agg(F.collect_list("item_id").alias("rated"))
            )
            user_vectors = (
                repartition_fixed(users, "user_id")
                .join(rated, "user_id", "left")
                .selectExpr(
                    "user_id",
                    f"sequence(1L, {NUM_FACTORS}) AS vias",
                    "factors AS weights",
                    "rated",
                )
            )
            candidates = multiply_and_rank(
                user_vectors,
                pa.array(range(1, NUM_FACTORS + 1)),
                block["item_id"].combine_chunks(),
                matrix,
                k,
                -np.inf,
                None,
            )
            if top_items is not None:
                candidates = top_k(
                    top_items.union(candidates),
                    ["user_id"],
                    [F.desc("score"), "item_id"],
                    k,
                )
            if len(block) < ITEM_BLOCK:
                return candidates

            top_items = materialize(candidates)
            items = items.join(block_ids, "item_id", "left_anti")
            thresholds = top_items.filter(F.col("rank") == k).select("user_id", "score")
            can_improve = F.col("score").isNull() | (
                F.col("score") <= norm * block["length"].to_numpy().min() + 1e-9
            )
            users = materialize(
                users.join(thresholds, "user_id", "left")
                .filter(can_improve)
                .drop("score")
            )
            if users.isEmpty():
                return top_items
            items = materialize(items)

    def save(self, folder: Workspace) -> "FactorModel":
        """Save the factors and biases, and return the reloaded model."""
        mean_df = folder.spark.range(1, numPartitions=1).select(
            F.lit(self.mean).alias("mean")
        )
        folder.save_all(
            user_factors=self.users, item_factors=self.items, global_offset=mean_df
        )
        return FactorModel.load(folder)

    @staticmethod
    def load(folder: Workspace) -> "FactorModel":
        """Load a model written by `save`."""
        mean = folder.load("global_offset").first()[0]
        return FactorModel(
            mean, folder.load("user_factors"), folder.load("item_factors")
        )


def _weighted_gram_matrix(weight: str) -> Column:
    """Aggregate the upper triangle of the Gram matrix of `factors`, weighting each row by `weight`."""
    sums = (
        f"sum({weight} * factors[{row}] * factors[{column}])"
        for row, column in zip(*_TRIU_INDICES)
    )
    return F.expr(f"array({', '.join(sums)})")


def _solve_factors(
    key: str, cells: DataFrame, others: DataFrame, penalty: float, implicit: bool
) -> DataFrame:
    """Return the least-squares (key, factors) for the `target` in `cells`, holding the factors in `others` fixed.

    If `implicit`, all pairs are fitted, as 1 if observed and 0 otherwise, and the target adds to an observation's weight.
    The penalty scales with the key's rating count. Single precision masks differences in summation order across tasks.
    """
    global_gram, (rows, columns) = (
        others.agg(_weighted_gram_matrix("1D")).first()[0] if implicit else 0.0
    ), _TRIU_INDICES

    @F.arrow_udf("array<float>")
    def solve(gram: pa.Array, rhs: pa.Array, n_ratings: pa.Array) -> pa.Array:
        sums = gram.flatten().to_numpy().reshape(-1, len(rows))
        matrices = np.empty((len(rhs), NUM_FACTORS, NUM_FACTORS))
        regularization = np.outer(penalty * n_ratings.to_numpy(), rows == columns)
        matrices[:, rows, columns] = matrices[:, columns, rows] = (
            sums + global_gram + regularization
        )
        solutions = np.linalg.solve(
            matrices, rhs.flatten().to_numpy().reshape(-1, NUM_FACTORS, 1)
        ).astype(np.float32)
        return pa.ListArray.from_arrays(
            np.arange(len(rhs) + 1, dtype=np.int32) * NUM_FACTORS, solutions.ravel()
        )

    gram_weight, rhs_weight = (
        ("target", "(1 + target)") if implicit else ("1D", "target")
    )
    rhs = F.expr(
        f"array({', '.join(f'sum({rhs_weight} * factors[{i}])' for i in range(NUM_FACTORS))})"
    )
    equations = (
        cells.join(others, others.columns[0])
        .groupBy(key)
        .agg(_weighted_gram_matrix(gram_weight), rhs, F.count("*"))
    )
    return equations.toDF(key, "squares", "pulls", "n").select(
        key, solve("squares", "pulls", "n").alias("factors")
    )


def _factorize(
    cells: DataFrame, penalty: float, implicit: bool, seed: int
) -> list[DataFrame]:
    """Run ALS on materialized `cells` with a `target` column; return (user_id, factors) and (item_id, factors)."""
    if cells.isEmpty():
        return [
            cells.select(key, F.array().cast("array<double>").alias("factors"))
            for key in CELL
        ]
    initial_factors = F.expr(
        f"transform(sequence(1, {NUM_FACTORS}), n -> xxhash64({seed}, n, item_id) / pow(2, 64)) AS factors"
    )
    items, checkpointer = cells.select("item_id").distinct().select(
        "item_id", initial_factors
    ), IterationCheckpointer(n_kept=2)
    for _ in range(SWEEPS):
        users = checkpointer.advance(
            _solve_factors, "user_id", cells, items, penalty, implicit
        )
        items = checkpointer.advance(
            _solve_factors, "item_id", cells, users, penalty, implicit
        )
    return [
        df.withColumn("factors", F.col("factors").cast("array<double>"))
        for df in (users, items)
    ]


def _fit_biases(cells: DataFrame, mean: float) -> dict[str, DataFrame]:
    """Fit item and user biases alternately, each as the damped mean residual after subtracting the other."""
    biases: dict[str, DataFrame] = {}
    for key, other_key in [
        ("item_id", "user_id"),
        ("user_id", "item_id"),
    ] * BIAS_ITERATIONS:
        ratings = (
            cells.join(biases[other_key], other_key)
            if other_key in biases
            else cells.withColumn("offset", F.lit(0.0))
        )
        bias = F.sum(F.col("rating") - mean - F.col("offset")) / (
            F.count("*") + BIAS_DAMPING[key]
        )
        biases[key] = materialize(
            ratings.groupBy(key).agg(F.round(bias, 10).alias("offset"))
        )
    return biases


def fit_explicit_als(cells: DataFrame, seed: int = 0) -> FactorModel:
    """Fit star ratings as the global mean, plus damped user and item biases, plus factors for the residuals."""
    mean = cells.agg(F.round(F.avg("rating"), 10)).first()[0] or _RATING_MIDPOINT
    biases = _fit_biases(cells, mean)
    residuals = (
        cells.join(biases["user_id"].toDF("user_id", "user_offset"), "user_id")
        .join(biases["item_id"].toDF("item_id", "item_offset"), "item_id")
        .select(
            *CELL, (F.expr("rating - user_offset - item_offset") - mean).alias("target")
        )
    )
    factors = _factorize(
        materialize(residuals), EXPLICIT_REG_PARAM, implicit=False, seed=seed
    )
    return FactorModel(
        mean, *(biases[key].join(df, key) for key, df in zip(CELL, factors))
    )


def fit_implicit_als(cells: DataFrame, seed: int = 0) -> FactorModel:
    """Fit implicit-feedback ALS on rated items, with ratings as confidence (Hu, Koren and Volinsky, ICDM 2008)."""
    factors = _factorize(
        cells.selectExpr(*CELL, "rating AS target"),
        IMPLICIT_REG_PARAM,
        implicit=True,
        seed=seed,
    )
    return FactorModel(
        0.0,
        *(
            df.selectExpr(key, "0d AS offset", "factors")
            for key, df in zip(CELL, factors)
        ),
    )
