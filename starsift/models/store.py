"""Save and load any type of text classifier together with its vocabulary."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.models.boosting import BoostedTrees
from starsift.models.features import FeatureSpace
from starsift.models.forest import Forest
from starsift.models.linear import LinearModel, load_linear_model
from starsift.models.tagger import Tagger
from starsift.operators.terms import Analyzer
from starsift.session import run_concurrently
from starsift.sources.workspace import Workspace


class Classifier(Protocol):
    """Common interface for fitted sentiment classifiers."""

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `probability` and `prediction` columns."""

    def save(self, folder: Workspace) -> "Classifier":
        """Save the classifier, and return the reloaded copy."""


@dataclass(frozen=True, eq=False)
class SentimentModel:
    """A classifier and the feature space it was trained on."""

    classifier: Classifier
    space: FeatureSpace

    @property
    def tagger(self) -> Tagger | None:
        """The tagger required to clean input texts. Tree models always use part-of-speech tags from the dictionary."""
        return (
            self.classifier.tagger if isinstance(self.classifier, LinearModel) else None
        )

    def prepare(self) -> None:
        """Eagerly broadcast model data where the classifier supports it."""
        if isinstance(self.classifier, LinearModel):
            self.classifier.prepare()

    def predict(self, reviews: DataFrame) -> DataFrame:
        """Add `probability` and `prediction` to reviews with a `clean_text`."""
        if isinstance(self.classifier, LinearModel):
            return self.classifier.predict(reviews)
        return self.classifier.predict(
            self.space.vectorize(reviews.drop("vector"))
        ).drop("vector")


def save_model(
    classifier: Classifier, space: FeatureSpace, folder: Workspace
) -> SentimentModel:
    """Save the vocabulary and classifier, then the `model_card` metadata, and return the reloaded model."""
    vocabulary, saved_classifier = run_concurrently(
        folder.spark,
        lambda: folder.save("vocabulary", space.vocabulary),
        lambda: classifier.save(folder),
    )
    model_card = folder.spark.range(1, numPartitions=1).select(
        F.lit(type(classifier).__name__).alias("kind"),
        F.lit(sorted(space.analyzer.stop_words))
        .cast("array<string>")
        .alias("stop_words"),
        F.lit(list(space.analyzer.ngram_range)).alias("ngram_range"),
    )
    folder.save("model_card", model_card)
    return SentimentModel(saved_classifier, FeatureSpace(space.analyzer, vocabulary))


def is_tree_model(folder: Workspace) -> bool:
    """Return whether the latest classifier written to `folder` by `save_model` is tree-based."""
    model_card = folder.table("model_card")
    return (
        model_card.exists() and model_card.read().first().kind != LinearModel.__name__
    )


def load_model(folder: Workspace) -> SentimentModel:
    """Load a model written by `save_model`."""
    model_type, stop_words, ngram_range = folder.load("model_card").first()
    loaders = {
        LinearModel.__name__: lambda: load_linear_model(
            folder.spark, folder.folder, stop_words
        ),
        Forest.__name__: lambda: Forest.load(folder),
        BoostedTrees.__name__: lambda: BoostedTrees.load(folder),
    }
    space = FeatureSpace(
        Analyzer(frozenset(stop_words), tuple(ngram_range)), folder.load("vocabulary")
    )
    return SentimentModel(loaders[model_type](), space)
