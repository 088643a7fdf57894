"""Linear sentiment classifiers in their serving format: an intercept and a table of term coefficients."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from starsift.errors import MissingModelError
from starsift.functions.numeric import rank_key, sigmoid
from starsift.kernels.terms import (
    evidence_and_coverage,
    evidence_per_model,
    linear_evidence,
)
from starsift.models.tagger import Tagger
from starsift.operators.metrics import stack
from starsift.operators.terms import Analyzer, TermLookup
from starsift.operators.tfidf import with_weights
from starsift.session import run_concurrently
from starsift.sources import filesystem
from starsift.sources.schemas import read_input
from starsift.sources.scratch import materialize
from starsift.sources.workspace import Workspace

# Subfolder of the model folder that holds the taggers of context-aware models, keyed by model id.
_TAGGERS = "taggers"


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A linear classifier over `terms` (term, idf, coef): margin = intercept + dot(normalized TF-IDF vector, coef).

    A model trained with context-aware lemmatization has a `tagger_dir`, and texts must be cleaned with its `tagger`.
    """

    name: str
    intercept: float
    terms: DataFrame
    stop_words: Collection[str]
    model_id: int | None = None
    tagger_dir: str | None = None

    @cached_property
    def tagger(self) -> Tagger | None:
        """The tagger used to clean the training texts, or None if part-of-speech tags came from the dictionary."""
        return (
            Tagger.load(Workspace(self.terms.sparkSession, self.tagger_dir))
            if self.tagger_dir
            else None
        )

    @cached_property
    def lookup(self) -> TermLookup:
        """The term lookup used to score texts."""
        return TermLookup(self.terms, Analyzer(self.stop_words))

    def prepare(self) -> None:
        """Eagerly broadcast the term table if it is small enough, so the broadcast can overlap with other work."""
        _ = self.lookup.broadcast

    def predict(self, reviews: DataFrame) -> DataFrame:
        """Add the `probability` of class 1 and the `prediction` to reviews with a `clean_text`."""
        return self._decide(
            self.lookup.add_column(reviews, "evidence", DoubleType(), linear_evidence)
        )

    def inspect(self, reviews: DataFrame) -> DataFrame:
        """Like `predict`, but also add each review's total (`words`) and out-of-vocabulary (`unknown_words`) counts."""
        result_schema = StructType.fromDDL(
            "evidence double, words bigint, unknown_words bigint"
        )
        scored = self.lookup.add_column(
            reviews, "findings", result_schema, evidence_and_coverage
        )
        return self._decide(scored.select("*", "findings.*").drop("findings"))

    def most_negative_terms(self, reviews: DataFrame, k: int) -> DataFrame:
        """Return (review_id, rank, term, contribution) for up to `k` terms that lower each review's margin most."""

        def to_sortable_struct(entry: Column) -> Column:
            contribution = entry.weight * entry.coef
            return F.struct(
                rank_key(contribution),
                entry.term.alias("term"),
                contribution.alias("contribution"),
            )

        negative_terms = F.transform(
            F.filter("weights", lambda entry: entry.weight * entry.coef < 0),
            to_sortable_struct,
        )
        top_terms = with_weights(
            reviews.select("review_id", "clean_text"), self.lookup
        ).select("review_id", F.posexplode(F.slice(F.sort_array(negative_terms), 1, k)))
        return top_terms.selectExpr(
            "review_id", "pos + 1 AS rank", "col.term", "col.contribution"
        )

    def save(self, folder: Workspace) -> "LinearModel":
        """Save this model as the latest version in a model folder, and return the reloaded model.

        The terms and the model's own copy of its tagger are written first. The model goes live only once its row is
        appended to the `saved_models` table, and an id consumed by an interrupted save is never reused.
        """
        terms_table = folder.table("model_terms")
        models_table = folder.table("saved_models")
        next_id = len(terms_table.versions()) + 1
        model_id = F.lit(next_id).cast("bigint").alias("model_id")
        terms_table.append(self.terms.select(model_id, "term", "idf", "coef"))
        if self.tagger:
            self.tagger.save(folder.child(f"{_TAGGERS}/{next_id}"))
        models_table.append(
            folder.spark.range(1, numPartitions=1).select(
                model_id,
                F.lit(self.name).alias("model_name"),
                F.lit(self.intercept).alias("intercept"),
                F.current_timestamp().alias("saved_at"),
            )
        )
        return load_linear_model(folder.spark, folder.folder, self.stop_words)

    def _decide(self, scored: DataFrame) -> DataFrame:
        margin = self.intercept + F.col("evidence")
        output_columns = {
            "probability": sigmoid(margin),
            "prediction": (margin > 0).cast("int"),
        }
        return scored.withColumns(output_columns).drop("evidence")


def predict_with_each(models: Sequence[LinearModel], reviews: DataFrame) -> DataFrame:
    """Add `prediction_<position>` for each model, extracting terms only once. The models must share their stop words."""
    all_terms = stack(
        {position: model.terms for position, model in enumerate(models)}, "position"
    )
    # An IDF of 0 gives a term no weight, the same as being outside the model's vocabulary.
    pivoted = (
        all_terms.groupBy("term")
        .pivot("position", list(range(len(models))))
        .max("idf", "coef")
    )
    lookup_df = pivoted.toDF(
        "term", *(f"{name}_{i}" for i in range(len(models)) for name in ("idf", "coef"))
    )
    lookup = TermLookup(
        materialize(lookup_df.fillna(0.0)), Analyzer(models[0].stop_words)
    )

    scored = lookup.add_column(
        reviews, "evidence", ArrayType(DoubleType()), evidence_per_model
    )
    predictions = {
        f"prediction_{position}": (
            model.intercept + F.col("evidence")[position] > 0
        ).cast("int")
        for position, model in enumerate(models)
    }
    return scored.withColumns(predictions).drop("evidence")


def saved_models(
    spark: SparkSession, folder: str, stop_words: Collection[str]
) -> list[LinearModel]:
    """Load a folder's models in descending id order. Only one row per model is collected; terms are read lazily."""
    model_rows, terms = run_concurrently(
        spark,
        lambda: read_input(spark, folder, "saved_models")
        .select("model_id", "model_name", "intercept")
        .collect(),
        lambda: read_input(spark, folder, "model_terms"),
    )
    tagger_dirs = {
        key: f"{folder}/{_TAGGERS}/{key}"
        for key in filesystem.list_folder(spark, f"{folder}/{_TAGGERS}")
    }

    def build_model(model_id: int, name: str, intercept: float) -> LinearModel:
        model_terms = terms.filter(terms.model_id == model_id).select(
            "term", "idf", "coef"
        )
        return LinearModel(
            name,
            intercept,
            model_terms,
            stop_words,
            model_id,
            tagger_dirs.get(str(model_id)),
        )

    return [build_model(*row) for row in sorted(model_rows, reverse=True)]


def load_linear_model(
    spark: SparkSession,
    folder: str,
    stop_words: Collection[str],
    model_id: int | None = None,
) -> LinearModel:
    """Load a saved model by id. Defaults to the live model, which has the highest id."""
    for model in saved_models(spark, folder, stop_words):
        if model_id in (None, model.model_id):
            return model
    requested = "any model" if model_id is None else f"model {model_id}"
    raise MissingModelError(
        f"saved_models in {folder} does not hold {requested}; train one first"
    )
