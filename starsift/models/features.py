"""Labelled feature vectors for training sentiment classifiers."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.balancing import (
    ClassSizes,
    generate_synthetic_rows,
    union_synthetic_rows,
)
from starsift.operators.distribute import number_rows
from starsift.operators.splits import Split
from starsift.operators.terms import Analyzer
from starsift.operators.tfidf import fit_tfidf, tfidf_vectors
from starsift.sources.scratch import materialize, scratch_scope

# Default cap on the number of labelled reviews used to train a classifier.
MAX_TRAIN_ROWS = 1_000_000
_LIMIT_SEED = 5


@dataclass(frozen=True, eq=False)
class FeatureSpace:
    """A fitted vocabulary (term, df, idf, feature) with feature indices from 0 to `size - 1`."""

    analyzer: Analyzer
    vocabulary: DataFrame

    @classmethod
    def fit(cls, docs: DataFrame, analyzer: Analyzer) -> "FeatureSpace":
        """Fit the full vocabulary of `docs`. The same set of terms always gets the same feature indices."""
        with scratch_scope() as keep:
            terms = materialize(fit_tfidf(docs, analyzer))
            return cls(analyzer, keep(number_rows(terms, "term", "feature")))

    @cached_property
    def size(self) -> int:
        """The number of terms."""
        return self.vocabulary.count()

    def vectorize(self, docs: DataFrame) -> DataFrame:
        """Add a TF-IDF `vector` column to `docs` and materialize the result."""
        return materialize(tfidf_vectors(docs, self.vocabulary, self.analyzer))


@dataclass(frozen=True, eq=False)
class Dataset:
    """Training and test sets of (review_id, label, clean_text, vector) in a shared feature space.

    With `exact_neighbours`, oversampling uses exact nearest-neighbour search, whose cost may approach quadratic.
    """

    space: FeatureSpace
    train: DataFrame
    test: DataFrame
    exact_neighbours: bool = False

    @classmethod
    def prepare(
        cls,
        docs: DataFrame,
        analyzer: Analyzer,
        split: Split,
        fit_on: str = "all",
        exact_neighbours: bool = False,
    ) -> "Dataset":
        """Vectorize and split `docs`.

        With `fit_on="all"`, test texts (but never test labels) contribute to the vocabulary and its IDF.
        `fit_on="train"` excludes them.
        """
        space = FeatureSpace.fit(
            {"all": docs, "train": split.apply(docs)[0]}[fit_on], analyzer
        )
        train, test = split.apply(
            space.vectorize(docs.select("review_id", "label", "clean_text"))
        )
        return cls(space, train, test, exact_neighbours)

    @cached_property
    def sizes(self) -> ClassSizes:
        """The class sizes of the training set."""
        return ClassSizes.of(self.train)

    def limited(self, max_rows: int) -> "Dataset":
        """Downsample the training set to at most `max_rows` rows, leaving the vocabulary and test set unchanged.

        Sampling is stratified by label and keeps at least one row per class. Rows are selected by a hash of their id,
        so the sample is reproducible.
        """
        if max_rows < 2:
            raise ValueError("a classifier needs at least two rows to learn from")
        if self.sizes.total <= max_rows:
            return self
        n_minority = -(-max_rows * self.sizes.minority // self.sizes.total)
        quota = F.when(
            F.col("label") == self.sizes.minority_label, n_minority
        ).otherwise(max_rows - n_minority)
        ranked_ids = number_rows(
            self.train.select("review_id", "label"),
            "review_id",
            "place",
            _LIMIT_SEED,
            by=["label"],
        )
        sampled_ids = materialize(
            ranked_ids.filter(F.col("place") < quota).select("review_id")
        )
        return replace(
            self,
            train=materialize(self.train.join(sampled_ids, "review_id", "left_semi")),
        )

    @cached_property
    def balanced(self) -> DataFrame:
        """The training set oversampled with synthetic rows, which are computed once from training data only."""
        with scratch_scope() as keep:
            synthetic = keep(
                generate_synthetic_rows(
                    self.train, exact=self.exact_neighbours, sizes=self.sizes
                )
            )
        return union_synthetic_rows(self.train, synthetic)
