"""Deterministic train/test splits and cross-validation folds."""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.sampling import hash_uniform
from starsift.operators.distribute import number_rows
from starsift.sources.scratch import materialize

NUM_FOLDS = 3


@dataclass(frozen=True)
class Split:
    """An unstratified split that holds out rows whose uniform hash of `seed` and `key` is below `test_size`."""

    test_size: float
    seed: int
    key: tuple[str, ...] = ("review_id",)

    def is_test(self) -> Column:
        """Return whether a row is in the test set, based only on its key."""
        return hash_uniform(self.seed, *self.key) < self.test_size

    def side(self) -> Column:
        """Return a column labelling each row as `test` or `train`."""
        return F.when(self.is_test(), "test").otherwise("train")

    def apply(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into (train, test) DataFrames."""
        is_test = self.is_test()
        return df.filter(~is_test), df.filter(is_test)


# Holdout splits for the production classifier, the classifier comparison, and the recommenders.
SENTIMENT_SPLIT = Split(test_size=0.2, seed=0)
STUDY_SPLIT = Split(test_size=0.2, seed=23)
RATING_SPLIT = Split(test_size=0.3, seed=31)


def train_test_split(
    df: DataFrame, key: str, test_size: float, seed: int, exact: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into (train, test) with a hash filter, or with exactly `ceil(test_size * n)` test rows if `exact`."""
    if not exact:
        return Split(test_size, seed, (key,)).apply(df)
    shuffled = materialize(number_rows(df, key, "_place", seed))
    is_test = F.col("_place") < math.ceil(Fraction(str(test_size)) * shuffled.count())
    return shuffled.filter(~is_test).drop("_place"), shuffled.filter(is_test).drop(
        "_place"
    )


def stratified_folds(
    df: DataFrame, key: str, seed: int, n_folds: int = NUM_FOLDS
) -> DataFrame:
    """Assign a `fold` round-robin within each label, so that a label's fold sizes differ by at most one."""
    numbered = number_rows(df, key, "fold", seed, by=["label"])
    return numbered.withColumn("fold", (F.col("fold") % n_folds).cast("int"))
